"""What a crawler has seen: versions of every vacancy, and how far its tables cover each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TEXT_COLUMNS = [
    "title", "salary", "city", "employer", "publish_date", "requirements", "responsibilities", "schedule", "experience", "employment", "url",
    "job_category",
]


def vacancy_history(postings: DataFrame) -> DataFrame:
    """Every version of each vacancy with the time it was valid.

    A version is an unbroken run of fetches that agree in all text columns,
    where null equals only null.  Rows with the same vacancy_id and fetched_at
    are one fetch; should they differ, the first in the order of a hash
    counts.  Rows without a vacancy_id have no history.  One shuffle by
    vacancy serves all windows.
    """
    fetches = Window.partitionBy("vacancy_id").orderBy("fetched_at", "content_hash")
    versions = Window.partitionBy("vacancy_id").orderBy("fetched_at")
    everything = Window.partitionBy("vacancy_id")
    content = F.struct(*TEXT_COLUMNS)
    before = F.lag("content").over(versions)
    return (
        postings.where("vacancy_id IS NOT NULL").select("vacancy_id", "fetched_at", content.alias("content"), F.xxhash64(content).alias("content_hash"))
        .withColumn("earlier", F.lag("fetched_at").over(fetches)).where("earlier IS NULL OR earlier <> fetched_at")
        .withColumns({"place": F.row_number().over(versions), "n_fetches": F.count(F.lit(1)).over(everything), "before": before})
        .where(F.col("before").isNull() | ~F.col("content").eqNullSafe(F.col("before")))
        .select(
            "vacancy_id", F.row_number().over(versions).cast("int").alias("version"), F.col("fetched_at").alias("valid_from"),
            F.lead("fetched_at").over(versions).alias("valid_to"), F.lead("fetched_at").over(versions).isNull().alias("is_current"),
            (F.coalesce(F.lead("place").over(versions), F.col("n_fetches") + 1) - F.col("place")).cast("long").alias("fetches"), "content.*",
        )
    )


def _number(ident: Column) -> Column:
    """An id of digits as a number; null for any other text."""
    return F.when(ident.rlike(r"\A[0-9]+\z"), ident.try_cast("long"))


def crawl_coverage(pages: DataFrame, details: DataFrame, postings: DataFrame) -> DataFrame:
    """How often each vacancy stands in search results, detail records and the raw table, and when it was seen.

    Every sighting becomes a small row and all are counted in one aggregate,
    which matches the three tables like a full outer join without joining
    them.  Ids that are null or not all digits share the row without a vacancy_id.
    """
    seen = {
        "search_items": pages.select(F.explode("items.id").alias("id"), "fetched_at").select(_number(F.col("id")).alias("vacancy_id"), "fetched_at"),
        "detail_records": details.select(_number(F.col("id")).alias("vacancy_id"), "fetched_at"),
        "raw_rows": postings.select("vacancy_id", "fetched_at"),
    }
    sightings = reduce(DataFrame.union, [df.select("vacancy_id", F.lit(name).alias("source"), "fetched_at") for name, df in seen.items()])
    return sightings.groupBy("vacancy_id").agg(
        *[F.count_if(F.col("source") == name).alias(name) for name in seen],
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
    )


def vacancies_to_fetch(coverage: DataFrame) -> DataFrame:
    """Vacancies found by a search that the raw table lacks."""
    return coverage.where("vacancy_id IS NOT NULL AND search_items > 0 AND raw_rows = 0").select("vacancy_id")
