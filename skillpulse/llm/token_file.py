"""Token ids of a corpus as binary blocks with compact document boundaries.

A stored corpus is a Parquet folder of blocks in ascending order of document
id.  A block holds the concatenated ids of its documents as one little-endian
array and the boundaries between them in Elias-Fano code, so that an offset
takes a few bits instead of a 64-bit table entry.  ``read_offsets`` lists all
documents and so decodes whole blocks.
Spark commits the folder, so it may lie in any store that Spark can write.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import read_table
from . import elias_fano
from .byte_bpe import batch_encoder
from .token_counts import tokenizer_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0  # stands after every document
BLOCK_TOKENS = 1 << 20  # a block closes once it holds so many ids; it always holds whole documents
BATCH_BYTES = 4 << 20

BLOCK_SCHEMA = (
    "part int, block int, n_docs bigint, n_null_ids bigint, n_tokens bigint, first_id bigint, "
    "id_bytes int, doc_ids binary, boundaries binary, ids binary"
)
DOCUMENT_SCHEMA = "doc_id bigint, part int, block int, block_start bigint, n_tokens bigint, ids_crc32 bigint"


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of about ``BATCH_BYTES`` of text, at least one row each."""
    n = max(1, min(batch.num_rows, batch.num_rows * BATCH_BYTES // max(1, batch.column("text").nbytes)))
    for low in range(0, batch.num_rows, n):
        yield batch.slice(low, n)


def _pack(part: int, block: int, doc_ids: list[pa.Array], counts: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    names = pa.concat_arrays(doc_ids)
    known = names.drop_null().to_numpy(zero_copy_only=False).astype(np.int64)  # nulls come first
    first_id = int(known[0]) if len(known) else 0
    ends = np.cumsum(np.concatenate(counts))
    tokens = np.concatenate(ids)
    row = {
        "part": part, "block": block, "n_docs": len(names), "n_null_ids": names.null_count, "n_tokens": len(tokens),
        "first_id": first_id, "id_bytes": tokens.itemsize,
        "doc_ids": elias_fano.encode(known.astype(np.uint64) - np.uint64(first_id % (1 << 64))),
        "boundaries": elias_fano.encode(np.concatenate([[0], ends])), "ids": tokens.tobytes(),
    }
    types = {"part": pa.int32(), "block": pa.int32(), "id_bytes": pa.int32(), "doc_ids": pa.binary(), "boundaries": pa.binary(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([v], types.get(k, pa.int64())) for k, v in row.items()], list(row))


def _encode_blocks(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, part, block = batch_encoder(path), TaskContext.get().partitionId(), 0
    doc_ids, counts, ids, size = [], [], [], 0
    for batch in (piece for whole in batches for piece in _slices(whole)):
        tokens, n = encoder.encode(batch.column("text"))
        with_end = np.full(len(tokens) + len(n), end_id, encoder.dtype)
        with_end[np.arange(len(tokens)) + np.repeat(np.arange(len(n)), n)] = tokens
        doc_ids.append(batch.column("doc_id")), counts.append(n + 1), ids.append(with_end)
        size += len(with_end)
        if size >= BLOCK_TOKENS:
            yield _pack(part, block, doc_ids, counts, ids)
            doc_ids, counts, ids, size, block = [], [], [], 0, block + 1
    if doc_ids:
        yield _pack(part, block, doc_ids, counts, ids)


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> str:
    """Encode all texts and store them under a new ``path`` in ascending order of doc_id.

    ``docs`` needs doc_id (long) and text; ``tokenizer`` is a byte-level BPE
    file of the tokenizers library that every worker can read.  ``end_id``
    follows every document; null and empty texts consist of it alone.  Null
    ids come first, rows with equal ids stand next to each other in an order
    that depends on their text only, and an empty table gives an empty file.
    """
    ordered = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange(F.col("doc_id").asc_nulls_first(), "tie")
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "tie")
        .select("doc_id", "text")
    )
    blocks = ordered.mapInArrow(lambda batches: _encode_blocks(batches, tokenizer, end_id), BLOCK_SCHEMA)
    blocks.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return path


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            bounds = elias_fano.Sequence(row["boundaries"]).decode().astype(np.int64)
            ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
            known = elias_fano.Sequence(row["doc_ids"]).decode() + np.uint64(row["first_id"] % (1 << 64))
            names = pa.concat_arrays([pa.nulls(row["n_null_ids"], pa.int64()), pa.array(known.astype(np.int64))])
            n = len(names)
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [names, pa.array(np.full(n, row["part"], np.int32)), pa.array(np.full(n, row["block"], np.int32)),
                 pa.array(bounds[:-1]), pa.array(np.diff(bounds)), pa.array(crc, pa.int64())],
                ["doc_id", "part", "block", "block_start", "n_tokens", "ids_crc32"],
            )


def read_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Place of every document in a stored corpus: doc_id, start, n_tokens and a checksum of its ids.

    ``start`` counts the ids of all documents before it.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # Starts of parts first (a row for each task that wrote), then of the blocks within them.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocks.select("part", "block", "n_tokens")
        .withColumn("in_part", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start")), "part")
        .select("part", "block", (F.col("part_start") + F.col("in_part")).alias("block_offset"))
    )
    return (
        blocks.mapInArrow(_read_blocks, DOCUMENT_SCHEMA)
        .join(starts, ["part", "block"])
        .select("doc_id", (F.col("block_offset") + F.col("block_start")).alias("start"), "n_tokens", "ids_crc32")
    )


def store_documents(docs: DataFrame, tokenizer: str | None = None, path: str | None = None) -> DataFrame:
    """Write a token file of ``docs`` (by default in a fresh run folder) and return its offsets as read back."""
    spark = docs.sparkSession
    path = path or f"{new_run_dir(spark, 'token-file')}/blocks"
    return read_offsets(spark, write_token_file(docs, path, tokenizer or tokenizer_path(TOKENIZER_FILE)))


def document_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token file of all documents and return where each one stands in it."""
    return store_documents(read_table(spark, folder, "documents"))
