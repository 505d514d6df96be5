"""A current-state table of postings: the latest fetch of every vacancy.

Storage is a folder of immutable versions plus a ledger of applied batches.
A merge writes a new version from the previous one and the batch, then
appends one ledger row; the ledger row is the commit.  A batch id that is
already in the ledger is skipped, so re-running a batch (for example after
a restart) changes nothing, and batches may arrive in any order.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSTING_COLUMNS = [
    "vacancy_id", "title", "salary", "city", "employer", "publish_date", "requirements", "responsibilities",
    "schedule", "experience", "employment", "url", "job_category", "fetched_at",
]


def _ledger(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{table}/_ledger")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "does not exist" in str(err):
            return None
        raise


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest committed version, or ``None`` for a table never written."""
    ledger = _ledger(spark, table)
    if ledger is None:
        return None
    head = ledger.orderBy(F.desc("seq")).limit(1).collect()
    return spark.read.parquet(head[0]["version_path"]) if head else None


def fingerprint(batch: DataFrame) -> str:
    """Content id of a batch: row count and an order-free sum of row hashes."""
    row = batch.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*[F.col(c) for c in batch.columns]).cast("decimal(38,0)")).alias("h"),
    ).collect()[0]
    return f"{row['n']}-{row['h']}"


def source_id(batch: DataFrame) -> str:
    """Id of a batch from the files it reads and its rows.

    Equal rows in two files are two batches, and one file read again is the
    same batch.  Rows that come from no file are known by their content only.
    """
    files = hashlib.sha256("\n".join(sorted(batch.inputFiles())).encode()).hexdigest()
    return f"{files[:32]}-{fingerprint(batch)}"


def reduce_latest(rows: DataFrame, count_column: str = "n_fetches") -> DataFrame:
    """Collapse rows to one per vacancy: values of the latest fetch, fetch counts summed."""
    record = F.struct(*[F.col(c) for c in POSTING_COLUMNS])
    reduced = rows.groupBy("vacancy_id").agg(
        F.max_by(record, "fetched_at").alias("r"), F.sum(count_column).cast("long").alias(count_column)
    )
    return reduced.select(*[F.col("r").getField(c).alias(c) for c in POSTING_COLUMNS], count_column)


def is_applied(spark: SparkSession, table: str, batch_id: str) -> bool:
    ledger = _ledger(spark, table)
    return ledger is not None and ledger.where(F.col("batch_id") == batch_id).limit(1).count() > 0


def commit_version(spark: SparkSession, table: str, df: DataFrame, batch_id: str) -> DataFrame:
    """Write ``df`` as the next version and record it in the ledger (the commit point)."""
    ledger = _ledger(spark, table)
    seq = 0 if ledger is None else (ledger.agg(F.max("seq")).collect()[0][0] + 1)
    version_path = f"{table}/versions/{seq:08d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version_path)
    spark.createDataFrame([(seq, batch_id, version_path)], "seq long, batch_id string, version_path string") \
        .write.mode("append").parquet(f"{table}/_ledger")
    return spark.read.parquet(version_path)


def merge_latest(spark: SparkSession, table: str, batch: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Upsert a batch of postings into the current table and return the new current table.

    A batch is applied once.  Without a ``batch_id`` it is known by its source
    (see ``source_id``); give one for rows that don't come from files.
    """
    batch_id = batch_id or source_id(batch.select(*POSTING_COLUMNS))
    if is_applied(spark, table, batch_id):
        return read_current(spark, table)
    incoming = batch.where(F.col("vacancy_id").isNotNull()).select(*POSTING_COLUMNS).withColumn("n_fetches", F.lit(1))
    current = read_current(spark, table)
    rows = incoming if current is None else current.unionByName(incoming)
    return commit_version(spark, table, reduce_latest(rows), batch_id)


def upsert_keys(spark: SparkSession, table: str, batch: DataFrame, keys: list[str], batch_id: str) -> DataFrame:
    """Replace the rows of every key present in ``batch`` (running totals from a stream)."""
    if is_applied(spark, table, batch_id):
        return read_current(spark, table)
    current = read_current(spark, table)
    rows = batch if current is None else current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
    return commit_version(spark, table, rows, batch_id)
