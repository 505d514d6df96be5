"""Skill extraction, mention rows and overall skill frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.skills import match_skills

MENTION_COLUMNS = ["vacancy_id", "publish_date", "salary_numeric", "city", "employer", "job_category", "skill"]


def extract_skills(clean: DataFrame, terms: Sequence[tuple[str, str]], text_column: str = "clean_text",
                   output: str = "skills") -> DataFrame:
    """Add the sorted distinct skills named in ``text_column`` (empty list if none)."""
    return clean.withColumn(output, match_skills(F.col(text_column), terms))


def explode_skills(with_skills: DataFrame, skills_column: str = "skills") -> DataFrame:
    """One row per (row, skill); rows with no skill vanish.

    ``explode`` would make the optimizer infer ``size(skills) > 0`` and push
    it below the projection, re-running cleaning and matching inside the
    scan filter.  ``explode_outer`` plus a filter on the generated column
    keeps the match computed once per row.
    """
    return (
        with_skills.withColumn("skill", F.explode_outer(skills_column))
        .where(F.col("skill").isNotNull())
        .drop(skills_column)
    )


def frequent_skills(mentions: DataFrame, min_frequency: int = 10) -> DataFrame:
    """Skills with at least ``min_frequency`` mention rows, with the count."""
    return (
        mentions.groupBy("skill").agg(F.count(F.lit(1)).alias("mentions"))
        .where(F.col("mentions") >= min_frequency)
    )


def skill_mentions(with_skills: DataFrame, min_frequency: int = 10, columns: Sequence[str] = MENTION_COLUMNS) -> DataFrame:
    """Mention rows of skills seen at least ``min_frequency`` times overall.

    The kept-skill list is bounded by the dictionary, so it is broadcast
    for a shuffle-free semi join against the mention rows.
    """
    exploded = explode_skills(with_skills).select(*columns)
    if min_frequency <= 0:
        return exploded
    keep = frequent_skills(exploded, min_frequency).select("skill")
    return exploded.join(F.broadcast(keep), "skill", "left_semi").select(*columns)


def top_skills_by_category(with_skills: DataFrame, n: int = 10, category: str = "job_category") -> DataFrame:
    """The ``n`` most mentioned skills per category; null and '' are categories too."""
    from pyspark.sql import Window

    counts = (
        explode_skills(with_skills.select(category, "skills"))
        .groupBy(category, "skill").agg(F.count(F.lit(1)).alias("mentions"))
    )
    w = Window.partitionBy(category).orderBy(F.desc("mentions"), F.asc("skill"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(category, F.col("rank").cast("int").alias("rank"), "skill", "mentions")
    )


def employer_skill_share(with_skills: DataFrame, min_vacancies: int = 100) -> DataFrame:
    """Share of each big employer's rows that name each skill.

    Employer totals are a partial aggregate; only employers above the
    threshold survive, and their (employer, skill) counts are joined on the
    employer key (adaptive execution splits a hot employer).
    """
    base = with_skills.where(F.col("employer").isNotNull() & (F.col("employer") != ""))
    totals = base.groupBy("employer").agg(F.count(F.lit(1)).alias("total")).where(F.col("total") >= min_vacancies)
    per_skill = explode_skills(base.select("employer", "skills")).groupBy("employer", "skill").agg(
        F.count(F.lit(1)).alias("vacancies")
    )
    return per_skill.join(totals, "employer").select(
        "employer", "skill", "vacancies", "total", (F.col("vacancies") / F.col("total")).alias("share")
    )
