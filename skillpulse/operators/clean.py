"""Cleaning of raw vacancies and the per-vacancy salary and missing-value reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates, salary, text
from .quantiles import quantiles

# Experience labels as the job site writes them, and their English names.
EXPERIENCE_LABELS = {
    "Нет опыта": "No experience",
    "От 1 года до 3 лет": "1-3 years",
    "От 3 до 6 лет": "3-6 years",
    "Более 6 лет": "6+ years",
}

RAW_COLUMNS = [
    "vacancy_id", "title", "salary", "city", "employer", "publish_date", "requirements",
    "responsibilities", "schedule", "experience", "employment", "url", "job_category",
]

CLEAN_COLUMNS = [
    "vacancy_id", "publish_date", "salary_numeric", "has_salary", "experience_clean",
    "requirements_clean", "responsibilities_clean", "full_text", "clean_text", "day_of_week",
    "day_of_month", "month", "week_of_year", "text_length", "word_count", "city_clean", "title",
    "salary", "city", "employer", "experience", "job_category", "fetched_at",
]


def experience_map():
    return F.create_map(*[F.lit(x) for kv in EXPERIENCE_LABELS.items() for x in kv])


def clean_vacancies(raw: DataFrame, min_salary: float = salary.MIN_SALARY,
                    max_salary: float = salary.MAX_SALARY) -> DataFrame:
    """Parse dates and salaries, map experience, strip markup and build normalized text.

    One narrow projection: no shuffle.  Raw columns other than
    ``publish_date`` (which becomes a date) are kept unchanged.
    """
    pub = dates.parse_publish_date("publish_date")
    sal = salary.mask_outliers(salary.parse_salary("salary"), min_salary, max_salary)
    df = raw.withColumns({
        "publish_date_raw": F.col("publish_date"),
        "publish_date": pub,
        "salary_numeric": sal,
        "requirements_clean": text.strip_html("requirements"),
        "responsibilities_clean": text.strip_html("responsibilities"),
    })
    df = df.withColumns({
        "has_salary": F.col("salary_numeric").isNotNull().cast("int"),
        "experience_clean": F.coalesce(F.try_element_at(experience_map(), F.col("experience")), F.lit("Unknown")),
        "full_text": F.concat(F.col("requirements_clean"), F.lit(" "), F.col("responsibilities_clean")),
        "day_of_week": F.date_format("publish_date", "EEEE"),
        "day_of_month": F.dayofmonth("publish_date").cast("int"),
        "month": F.month("publish_date").cast("int"),
        "week_of_year": dates.iso_week("publish_date"),
        "city_clean": F.trim("city"),
    })
    # Normalized text is the same with whitespace as it was, so that needn't be collapsed for those who read no other text.
    df = df.withColumn("clean_text", text.normalize_text(F.concat(text.remove_tags("requirements"), F.lit(" "), text.remove_tags("responsibilities"))))
    return df.withColumns({
        "text_length": F.length("clean_text").cast("int"),
        "word_count": text.word_count("clean_text"),
    })


def missing_stats(raw: DataFrame) -> DataFrame:
    """Null count and percent (2 decimals, half up) of every column; one aggregate pass."""
    cols = raw.columns
    agg = raw.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)],
    )
    stacked = agg.select(
        "__n",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"))
            for i, c in enumerate(cols)
        ])).alias("s"),
    )
    return stacked.select(
        F.col("s.column_name").alias("column_name"),
        F.col("s.missing").cast("long").alias("missing"),
        F.round(F.try_divide(100.0 * F.col("s.missing"), F.col("__n")), 2).alias("pct"),
    )


def filter_iqr(clean: DataFrame, column: str = "salary_numeric", multiplier: float = 1.5) -> DataFrame:
    """Rows whose value lies within ``multiplier`` IQRs of the quartiles (bounds included).

    The quartiles are exact and interpolated; their one row is broadcast to
    every partition.
    """
    reach = multiplier * (F.col("q3") - F.col("q1"))
    stats = quantiles(clean, column, {"q1": 0.25, "q3": 0.75}).select((F.col("q1") - reach).alias("__lo"), (F.col("q3") + reach).alias("__hi"))
    return (
        clean.where(F.col(column).isNotNull())
        .crossJoin(F.broadcast(stats))
        .where((F.col(column) >= F.col("__lo")) & (F.col(column) <= F.col("__hi")))
        .drop("__lo", "__hi")
    )


def salary_zscore(clean: DataFrame, value: str = "salary_numeric", group: str = "city") -> DataFrame:
    """(value - group mean) / group sample deviation, per row.

    Group statistics come from a partial aggregate joined back on the key,
    so a hot city never lands whole in one task.
    """
    stats = clean.groupBy(group).agg(
        F.avg(value).alias("__mean"), F.stddev_samp(value).alias("__sd"), F.count(value).alias("__n")
    )
    joined = clean.join(stats, clean[group].eqNullSafe(stats[group]), "left").drop(stats[group])
    z = F.when(
        F.col(value).isNotNull() & F.col(group).isNotNull() & (F.col("__n") >= 2) & (F.col("__sd") != 0),
        (F.col(value) - F.col("__mean")) / F.col("__sd"),
    )
    return joined.withColumn("salary_zscore", z).drop("__mean", "__sd", "__n")
