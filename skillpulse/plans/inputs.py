"""Shared first stages of the jobs: clean vacancies, skills, mentions, weekly demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import clean as clean_ops
from ..operators import demand as demand_ops
from ..operators import skills as skill_ops
from ..sources import tables
from ..sources.writer import write_and_reload


def clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_ops.clean_vacancies(tables.spread(tables.read_table(spark, folder, "postings")))


def terms(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    return tables.skill_terms(tables.read_table(spark, folder, "skill_terms"))


def with_skills(spark: SparkSession, folder: str) -> DataFrame:
    return skill_ops.extract_skills(clean(spark, folder), terms(spark, folder))


def stored_skills(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Some columns of ``with_skills``, stored: texts are cleaned and matched once, however often the rows are read."""
    return write_and_reload(with_skills(spark, folder).select(*columns), "named_skills", "vacancies")


def mentions(spark: SparkSession, folder: str, min_frequency: int = 10) -> DataFrame:
    kept = [c for c in skill_ops.MENTION_COLUMNS if c != "skill"]
    return skill_ops.skill_mentions(stored_skills(spark, folder, *kept, "skills"), min_frequency)


def weekly(spark: SparkSession, folder: str, min_frequency: int = 10) -> DataFrame:
    """The weekly demand table, stored: index, levels and features each read it several times."""
    return write_and_reload(demand_ops.weekly_demand(mentions(spark, folder, min_frequency)), "weekly_table", "weekly")


def indexed(spark: SparkSession, folder: str) -> DataFrame:
    return demand_ops.demand_index(weekly(spark, folder))


def levels(spark: SparkSession, folder: str, n_classes: int = 5) -> DataFrame:
    return demand_ops.demand_level(indexed(spark, folder), n_classes)
