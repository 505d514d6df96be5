"""Count tokens through a cache of content digests.

A text's token count depends only on its bytes and the tokenizer file.  The
cache holds one row for each pair of their digests; texts are joined to it,
only distinct misses are encoded, and their counts are appended.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import read_table

TOKENIZER_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
ENCODE_BYTES = 1 << 20  # texts encoded at once; their ids are dropped as soon as they are counted

CACHE_SCHEMA = "tokenizer string, content string, n_tokens bigint"


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def _processor(model_path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def _encode_counts(batches: Iterator[pa.RecordBatch], model_path: str) -> Iterator[pa.RecordBatch]:
    processor = _processor(model_path)
    for batch in batches:
        texts, counts, low = batch.column("text"), [], 0
        while low < len(texts):
            high, size = low, 0
            while high < len(texts) and (high == low or size < ENCODE_BYTES):
                size += len(texts[high].as_buffer() or b"")
                high += 1
            counts += map(len, processor.encode(texts[low:high].to_pylist(), num_threads=1))
            low = high
        yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])


def _read_cache(spark: SparkSession, cache_path: str, version: str) -> DataFrame:
    # Two runs that append at the same time may both store a text; its counts are equal.
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    return stored.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, model_path: str, cache_path: str, text_column: str = "text") -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` to every row of ``docs``.

    ``model_path`` is a SentencePiece model that driver and workers can read.
    ``cache_path`` is a Parquet folder that all executors share; it is made
    if missing, and a later run encodes only texts that it does not hold yet.
    Counts exclude begin and end tokens.  Null counts as the empty text,
    which has none.  Equal texts are encoded once, and repeated rows stay.
    Input columns named n_bytes or n_tokens are replaced.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as model:
        version = hashlib.sha256(model.read()).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    text = F.coalesce(F.col(text_column), F.lit(""))
    misses = (
        docs.select(F.sha2(text, 256).alias("content"), text.alias("text"))
        .join(_read_cache(spark, cache_path, version), "content", "left_anti")
        .dropDuplicates(["content"])
    )
    (
        misses.mapInArrow(lambda batches: _encode_counts(batches, model_path), "content string, n_tokens bigint")
        .select(F.lit(version).alias("tokenizer"), "content", "n_tokens")
        .write.mode("append").parquet(cache_path)
    )
    added = ("n_bytes", "n_tokens")
    return (
        docs.select(
            F.struct("*").alias("row"),
            F.sha2(text, 256).alias("content"),
            F.octet_length(text).cast("long").alias("n_bytes"),
        )
        .join(_read_cache(spark, cache_path, version), "content", "left")
        .select(*[F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in added], *added)
    )


def document_token_counts(spark: SparkSession, folder: str, model_path: str | None = None, cache_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit.

    Without ``cache_path`` the run starts a cache of its own and so encodes
    every distinct text; give a lasting folder to carry counts over to later runs.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(
        docs, model_path or tokenizer_path(TOKENIZER_FILE), cache_path or f"{new_run_dir(spark, 'token-counts')}/cache"
    )
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
