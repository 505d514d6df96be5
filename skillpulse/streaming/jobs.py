"""Streaming landing, mention, weekly-count and current-posting jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import dates
from ..operators.clean import clean_vacancies
from ..operators.skills import MENTION_COLUMNS, explode_skills, extract_skills
from ..sources import current
from ..sources.landing import flatten_search_hits


def read_landing(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet files in ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, available_now: bool = True):
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def stream_landing(pages: DataFrame, rules: Sequence[tuple[str, str]], sink: str, checkpoint: str,
                   available_now: bool = True):
    """Flatten streamed search pages and append them to a raw vacancy file sink.

    The file sink records each committed batch, so a page is written once
    even when the job stops after reading it; no watermark, so late pages
    are kept.
    """
    flat = flatten_search_hits(pages, rules)
    writer = flat.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink) \
        .outputMode("append")
    return _run(writer, available_now)


def mention_stream(postings: DataFrame, terms: Sequence[tuple[str, str]]) -> DataFrame:
    """Stateless cleaning and matching of streamed postings into mention rows."""
    return explode_skills(extract_skills(clean_vacancies(postings), terms)).select(*MENTION_COLUMNS)


def stream_skill_mentions(postings: DataFrame, terms: Sequence[tuple[str, str]], sink: str, checkpoint: str,
                          available_now: bool = True):
    """Append mention rows of streamed postings to a file sink (exactly once across restarts)."""
    writer = mention_stream(postings, terms).writeStream.format("parquet") \
        .option("checkpointLocation", checkpoint).option("path", sink).outputMode("append")
    return _run(writer, available_now)


WEEKLY_KEYS = ["year", "week", "skill"]


def stream_weekly_counts(postings: DataFrame, terms: Sequence[tuple[str, str]], table: str, checkpoint: str,
                         available_now: bool = True):
    """Running weekly mention counts per skill, merged into a versioned weekly table.

    The aggregation state lives in the checkpoint; each micro-batch emits
    the groups it changed (update mode) and replaces them in the table.
    There is no watermark, so late rows still update their week.
    """
    mentions = mention_stream(postings, terms).where(F.col("publish_date").isNotNull())
    counts = mentions.withColumns({
        "year": dates.iso_year("publish_date"), "week": dates.iso_week("publish_date"),
    }).groupBy(*WEEKLY_KEYS).agg(
        F.count(F.lit(1)).alias("vacancy_count"),
        F.sum(F.col("salary_numeric").isNotNull().cast("long")).alias("salaried"),
    )
    spark = postings.sparkSession

    def merge(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(
            *WEEKLY_KEYS, "vacancy_count",
            (F.col("salaried") / F.col("vacancy_count")).alias("has_salary_ratio"),
        )
        current.upsert_keys(spark, table, rows, WEEKLY_KEYS, f"epoch-{epoch}")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _run(writer, available_now)


def stream_latest_postings(postings: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Merge every micro-batch of fetched postings into the current-posting table.

    The merge keeps the row with the latest ``fetched_at``, so an older fetch
    arriving later never wins; the ledger skips a replayed epoch.
    """
    spark = postings.sparkSession

    def merge(batch: DataFrame, epoch: int) -> None:
        current.merge_latest(spark, table, batch, f"epoch-{epoch}")

    writer = postings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _run(writer, available_now)
