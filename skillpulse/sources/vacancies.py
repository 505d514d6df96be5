"""The raw vacancy table: schema, checked reads and schema-violation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .checked import SchemaMismatch, read_checked

RAW_SCHEMA = T.StructType([
    T.StructField("vacancy_id", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in [
        "title", "salary", "city", "employer", "publish_date", "requirements", "responsibilities",
        "schedule", "experience", "employment", "url", "job_category",
    ]],
])
FETCHED_AT = T.StructField("fetched_at", T.TimestampNTZType())
CORRUPT = "_corrupt_record"


def empty_to_null(df: DataFrame) -> DataFrame:
    """Empty text cells become null; white space only is kept."""
    return df.select(*[
        F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def read_vacancies(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw vacancies with the fixed 13-column schema (plus ``fetched_at`` when stored).

    Every Parquet file must carry exactly these columns and types (see
    ``read_checked``); CSV files are
    read with the schema, a header and quoted multi-line cells, and rows
    that do not parse keep their text in ``_corrupt_record``.
    """
    if fmt == "csv":
        schema = T.StructType(RAW_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])
        df = (
            spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
            .option("encoding", "UTF-8").csv(path)
        )
        # The header holds both 'job' and 'Job', which a case-insensitive
        # header read would rename, so read the first line as data.
        first = spark.read.option("header", False).option("multiLine", True).option("escape", '"').csv(path).first()
        header = [(h or "").lstrip("﻿") for h in (first or [])]
        expected = ["index", "title", "salary", "city", "job", "publish_date", "requirements", "responsibilities",
                    "schedule", "experience", "employment", "url", "Job"]
        if header != expected and header != [f.name for f in RAW_SCHEMA.fields]:
            raise SchemaMismatch(f"CSV header {header} does not match the raw vacancy layout")
        return empty_to_null(df)
    return empty_to_null(read_checked(spark, path, RAW_SCHEMA, T.StructType([FETCHED_AT])))


def schema_violations(raw: DataFrame) -> DataFrame:
    """Rows that break the schema: unparsed CSV rows or a missing vacancy id."""
    bad = F.col("vacancy_id").isNull()
    if CORRUPT in raw.columns:
        bad = bad | F.col(CORRUPT).isNotNull()
    return raw.where(bad)


def write_vacancies_csv(df: DataFrame, path: str) -> str:
    """Write raw vacancies as CSV with the job site's header names."""
    renamed = df.select(
        F.col("vacancy_id").alias("index"), "title", "salary", "city", F.col("employer").alias("job"),
        "publish_date", "requirements", "responsibilities", "schedule", "experience", "employment", "url",
        F.col("job_category").alias("Job"),
    )
    # The CSV writer trims cells by default; white space only is a value here.
    (renamed.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path
