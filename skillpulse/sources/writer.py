"""Writing result tables into fresh run folders and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new location; an existing path is an error, never overwritten."""
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_and_reload(df: DataFrame, job: str, name: str, run_dir: str | None = None) -> DataFrame:
    """Persist a result as Parquet under a fresh run folder and return the stored table.

    Reading the stored table back cuts the lineage, so later steps and
    retries after a lost executor start from the written files.
    """
    spark: SparkSession = df.sparkSession
    base = run_dir or new_run_dir(spark, job)
    path = write_table(df, f"{base}/{name}")
    return spark.read.parquet(path)
