"""Jobs of the weekly demand family, each reading a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean as clean_ops
from ..operators import demand as demand_ops
from ..operators import rules
from ..operators import skills as skill_ops
from ..sources.writer import write_and_reload
from . import inputs

_KEY = ["year", "week", "skill"]


def clean_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every postings row and store the clean vacancy table."""
    df = inputs.clean(spark, folder).select(*clean_ops.CLEAN_COLUMNS)
    return write_and_reload(df, "clean_vacancies", "clean_vacancies")


def extract_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dictionary skills named in each vacancy's normalized text."""
    return inputs.with_skills(spark, folder).select("vacancy_id", "skills")


def skill_mentions(spark: SparkSession, folder: str, min_frequency: int = 10) -> DataFrame:
    """Mention rows of frequent skills, stored as the mention table."""
    df = inputs.mentions(spark, folder, min_frequency)
    return write_and_reload(df, "skill_mentions", "skill_mentions")


def frequent_skills(spark: SparkSession, folder: str, min_frequency: int = 10) -> DataFrame:
    """Skills with at least ``min_frequency`` mentions, with their counts."""
    exploded = skill_ops.explode_skills(inputs.with_skills(spark, folder).select("vacancy_id", "skills"))
    return skill_ops.frequent_skills(exploded, min_frequency)


def weekly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly demand per (ISO week, skill), stored as the weekly demand table."""
    return write_and_reload(inputs.weekly(spark, folder), "weekly_demand", "weekly_demand")


def demand_index(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.indexed(spark, folder).select(
        *_KEY, "vacancy_count", *demand_ops.WEIGHTS.keys(), "demand_index"
    )


def demand_level(spark: SparkSession, folder: str, n_classes: int = 5) -> DataFrame:
    return inputs.levels(spark, folder, n_classes).select(*_KEY, "demand_index", "demand_level", "level_label")


def demand_features(spark: SparkSession, folder: str) -> DataFrame:
    return demand_ops.demand_features(inputs.weekly(spark, folder))


def demand_lags(spark: SparkSession, folder: str) -> DataFrame:
    return demand_ops.demand_lags(inputs.weekly(spark, folder)).select(
        *_KEY, "vacancy_count", "lag_1", "lag_2", "lag_3", "lag_4"
    )


def demand_rolling(spark: SparkSession, folder: str) -> DataFrame:
    return demand_ops.demand_rolling(inputs.weekly(spark, folder)).select(
        *_KEY, "rolling_2", "rolling_4", "rolling_8"
    )


def demand_growth(spark: SparkSession, folder: str) -> DataFrame:
    return demand_ops.demand_growth(inputs.weekly(spark, folder)).select(*_KEY, "vacancy_growth", "is_growing")


def skill_stats(spark: SparkSession, folder: str) -> DataFrame:
    return demand_ops.skill_stats(inputs.weekly(spark, folder)).select(
        *_KEY, "skill_avg_vacancies", "skill_std_vacancies", "skill_max_vacancies",
        "skill_min_vacancies", "skill_avg_salary", "skill_avg_employers",
    )


def temporal_split(spark: SparkSession, folder: str, n_test_weeks: int = 4) -> DataFrame:
    return demand_ops.temporal_split(inputs.weekly(spark, folder), n_test_weeks).select(*_KEY, "split")


def skill_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per-skill demand trends, stored as the skill trends report."""
    df = demand_ops.skill_trends(inputs.levels(spark, folder)).select(
        "skill", "total_vacancies", "avg_weekly_vacancies", "avg_salary", "high_demand_weeks"
    )
    # Files keep no order between them, so the stored report is sorted again.
    return write_and_reload(df, "skill_trends", "skill_trends").orderBy(F.desc("total_vacancies"), "skill")


def skill_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return demand_ops.skill_profiles(inputs.levels(spark, folder)).select(
        "skill", "total_vacancies", "avg_weekly_vacancies", "avg_salary", "high_demand_weeks", "avg_demand_index"
    )


def top_skills(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return demand_ops.top_skills(inputs.weekly(spark, folder), n)


def top_skill_series(spark: SparkSession, folder: str, skills: list[str] | None = None, n: int = 8) -> DataFrame:
    return demand_ops.top_skill_series(inputs.indexed(spark, folder), skills, n)


def top_skills_by_category(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return skill_ops.top_skills_by_category(inputs.with_skills(spark, folder), n)


def approx_weekly_employers(spark: SparkSession, folder: str) -> DataFrame:
    return demand_ops.approx_weekly_employers(inputs.mentions(spark, folder)).select(*_KEY, "approx_employers")


def city_skill_demand(spark: SparkSession, folder: str) -> DataFrame:
    return demand_ops.city_skill_demand(inputs.mentions(spark, folder)).select(
        "year", "week", "city", "skill", "vacancy_count", "avg_salary", "unique_employers"
    )


def employer_skill_share(spark: SparkSession, folder: str, min_vacancies: int = 100) -> DataFrame:
    return skill_ops.employer_skill_share(inputs.with_skills(spark, folder), min_vacancies)


def skill_rules(spark: SparkSession, folder: str, min_support: float = 0.002, min_confidence: float = 0.2) -> DataFrame:
    """Which skill employers ask for next to those a candidate has."""
    return rules.skill_rules(inputs.with_skills(spark, folder), min_support, min_confidence)


def skill_salary_premium(spark: SparkSession, folder: str, min_frequency: int = 10) -> DataFrame:
    """What each skill is worth at equal experience."""
    return rules.skill_salary_premium(inputs.with_skills(spark, folder), min_frequency)


def market_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row of headline market figures."""
    clean = inputs.clean(spark, folder)
    levels = inputs.levels(spark, folder)
    base = clean.agg(
        F.count(F.lit(1)).alias("vacancies"),
        F.countDistinct("city_clean").alias("cities"),
        F.countDistinct("employer").alias("employers"),
        F.min("publish_date").alias("first_date"),
        F.max("publish_date").alias("last_date"),
    )
    weekly_stats = levels.agg(
        F.countDistinct("skill").alias("skills_tracked"),
        F.sum("vacancy_count").cast("long").alias("total_mentions"),
    )
    trends = demand_ops.skill_trends(levels)
    top = demand_ops.top_skills(levels, 10).select("skill")
    top_salary = trends.join(F.broadcast(top), "skill", "left_semi").agg(
        F.avg("avg_salary").alias("top10_avg_salary")
    )
    return base.crossJoin(weekly_stats).crossJoin(top_salary).select(
        "vacancies", "cities", "employers", "first_date", "last_date", "skills_tracked",
        "top10_avg_salary", "total_mentions",
    )
