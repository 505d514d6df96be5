"""Named input tables and the small dictionaries that steer the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def spread(rows: DataFrame) -> DataFrame:
    """The same rows over all cores, if they come in fewer parts than there are cores.

    Text work on a small file would otherwise run in one task.  A large table
    has parts enough and isn't shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows


def skill_terms(terms_df: DataFrame) -> list[tuple[str, str]]:
    """(term, skill) pairs of the skill dictionary, lower-cased terms, fixed order."""
    # Written by hand and turned into expressions, so it is read whole; it doesn't grow with the data.
    rows = (
        terms_df.where(F.col("term").isNotNull() & F.col("skill").isNotNull())
        .select(F.lower("term").alias("term"), "skill")
        .distinct()
        .orderBy("term", "skill")
        .collect()
    )
    return [(r["term"], r["skill"]) for r in rows]


def title_rules(rules_df: DataFrame) -> list[tuple[str, str]]:
    """(keyword, category) pairs in priority order (lowest rank first)."""
    rows = rules_df.where(F.col("keyword").isNotNull()).select("rule_rank", "keyword", "category").orderBy("rule_rank").collect()
    return [(r["keyword"].lower(), r["category"]) for r in rows]
