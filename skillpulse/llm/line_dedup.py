"""Drop lines that an earlier document already holds.

Only hashes of lines travel: range-partitioned by hash and sorted by document
and position, they stream past once, and whatever isn't in the first document
of its hash is marked.  The result is a small compressed bitmap for each
document, which is then applied to its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..sources.writer import write_and_reload

MIN_CHARS = 10  # shorter keys may repeat
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LAST_ID = (1 << 63) - 1

MARK_SCHEMA = "kind string, hash_a bigint, hash_b bigint, doc bigint, text_hash bigint, position int"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the sorted lines of one partition that aren't in the first document of their hash.

    ``repeat`` marks are final.  Lines of the first hash that are in its first
    document here may still repeat one of the partition before: they are
    marked ``opening``.  One ``closing`` mark names the last hash and its
    first document.
    """
    names = ["hash_a", "hash_b", "doc", "text_hash", "position"]
    key = first_doc = opening_key = opening_doc = None
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, doc = (batch.column(c).to_numpy() for c in names[:3])
        begins = np.concatenate([[(int(a[0]), int(b[0])) != key], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        if key is None:
            opening_key, opening_doc = (int(a[0]), int(b[0])), int(doc[0])
        at = np.maximum.accumulate(np.where(begins, np.arange(len(a)), -1))
        first = np.where(at >= 0, doc[at], doc[0] if first_doc is None else first_doc)
        key, first_doc = (int(a[-1]), int(b[-1])), int(first[-1])
        opening = (a == opening_key[0]) & (b == opening_key[1]) & (doc == opening_doc)
        for kind, chosen in (("repeat", doc != first), ("opening", opening)):
            part = batch.select(names).filter(pa.array(chosen))
            yield pa.RecordBatch.from_arrays([pa.array([kind] * part.num_rows, pa.string()), *part.columns], ["kind", *names])
    if key is not None:
        row = ["closing", *key, first_doc, None, None]
        types = [pa.string(), *[pa.int64()] * 4, pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], ["kind", *names])


def _pack_bitmap(positions: pa.Array) -> pa.Array:
    """Compressed bitmap of the lines to keep, up to the last one that goes."""
    bitmaps = []
    for dropped in positions:
        dropped = np.asarray(dropped.values)
        keep = np.ones(dropped.max() + 1, np.uint8)
        keep[dropped] = 0
        bitmaps.append(zlib.compress(len(keep).to_bytes(8, "little") + np.packbits(keep).tobytes()))
    return pa.array(bitmaps, pa.binary())


def _apply_bitmap(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    kept = []
    for text, bitmap in zip(texts, bitmaps):
        if not bitmap.is_valid:
            kept.append(text.as_py())
            continue
        raw = zlib.decompress(bitmap.as_py())
        keep = np.unpackbits(np.frombuffer(raw, np.uint8, offset=8), count=int.from_bytes(raw[:8], "little"))
        lines = text.as_py().split("\n")
        kept.append("\n".join([x for x, k in zip(lines, keep) if k] + lines[len(keep):]))
    return pa.array(kept, pa.string())


for _function in (_pack_bitmap, _apply_bitmap):
    _function.__annotations__ = {name: pa.Array for name in _function.__annotations__}


def line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Which lines of which documents to keep.

    A line's key is the line without white space at its ends and with A-Z
    lower-cased.  Keys of at least ``min_chars`` characters stay only in the
    smallest doc_id that holds them, as often as they stand there.  Returns
    doc_id, text_hash, n_dropped and keep, for documents that lose any line.
    Null ids count as one document after all others, and rows with equal ids
    as parts of one document.
    """
    line_key = F.translate(F.btrim(F.col("line"), F.lit(WHITE_SPACE)), UPPER, LOWER)
    lines = (
        docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"), F.xxhash64("text").alias("text_hash"),
                    F.posexplode(_lines(F.col("text"))).alias("position", "line"))
        .withColumn("key", line_key).where(F.length("key") >= min_chars)
        .select(F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b"), "doc", "text_hash", "position")
    )
    # The document is part of the range, so that a line found everywhere is spread over partitions too.
    marks = write_and_reload(
        lines.repartitionByRange("hash_a", "hash_b", "doc")
        .sortWithinPartitions("hash_a", "hash_b", "doc", "text_hash", "position")
        .mapInArrow(_marks, MARK_SCHEMA),
        "line-dedup", "marks",
    )
    earlier = marks.where("kind = 'closing'").groupBy("hash_a", "hash_b").agg(F.min("doc").alias("first_doc"))
    continued = marks.where("kind = 'opening'").join(earlier, ["hash_a", "hash_b"]).where("doc > first_doc")
    place = ["doc", "text_hash", "position"]
    return (
        marks.where("kind = 'repeat'").select(place).union(continued.select(place))
        .groupBy("doc", "text_hash").agg(F.collect_set("position").alias("dropped"))
        .select(
            F.when(F.col("doc") != LAST_ID, F.col("doc")).alias("doc_id"), "text_hash",
            F.size("dropped").cast("long").alias("n_dropped"), F.arrow_udf(_pack_bitmap, "binary")("dropped").alias("keep"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Every input row as a struct ``doc`` with its ``kept_text`` and ``n_dropped`` lines."""
    found = bitmaps.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), "n_dropped", "keep")
    same = F.col("doc.doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("doc.text") == F.col("found_hash"))
    joined = docs.select(F.struct("*").alias("doc")).join(found, same, "left")
    # Only texts that lose lines go through Python.
    losing = F.when(F.col("keep").isNotNull(), F.col("doc.text"))
    cut = F.arrow_udf(_apply_bitmap, "string")(losing, F.col("keep"))
    return joined.select(
        "doc", F.when(F.col("keep").isNotNull(), cut).otherwise(F.col("doc.text")).alias("kept_text"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with every repeated line removed from its text (see ``line_bitmaps``); null texts stay null."""
    kept = apply_bitmaps(docs, line_bitmaps(docs, min_chars))
    return kept.select(*[F.col("kept_text").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them repeat an earlier document, and a digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = apply_bitmaps(docs, line_bitmaps(docs))
    return kept.select(
        "doc.doc_id", F.size(_lines(F.col("doc.text"))).cast("long").alias("n_lines"), "n_dropped",
        F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"),
    )


DOCUMENT_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           unnest(range(len(string_split(coalesce(text, ''), chr(10))))) AS position
    FROM documents
), keyed AS (
    SELECT doc_id, position, line,
           translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS repeated FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (repeated) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT repeated), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
