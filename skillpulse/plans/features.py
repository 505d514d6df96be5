"""Per-vacancy feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from . import inputs


def experience_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.experience_features(inputs.clean(spark, folder)).select(
        "vacancy_id", "experience_level", "is_junior", "is_senior"
    )


def skill_flags(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    ws = inputs.with_skills(spark, folder)
    vocab = feat.top_skill_vocabulary(ws, n)
    return feat.skill_flags(ws, vocabulary=vocab).select(
        "vacancy_id", "skills_count", *[feat.flag_name(s) for s in vocab]
    )


def tfidf(spark: SparkSession, folder: str, max_features: int = 100) -> DataFrame:
    return feat.tfidf(inputs.clean(spark, folder), max_features)


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    return feat.label_encode(inputs.clean(spark, folder)).select(
        "vacancy_id", *[f"{c}_encoded" for c in feat.LABEL_COLUMNS]
    )


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    return feat.one_hot(inputs.clean(spark, folder))


def scale_numeric(spark: SparkSession, folder: str, method: str = "standard") -> DataFrame:
    return feat.scale_numeric(inputs.clean(spark, folder), method=method).select(
        "vacancy_id", *[f"{c}_scaled" for c in feat.SCALE_COLUMNS]
    )


def group_context(spark: SparkSession, folder: str) -> DataFrame:
    return feat.group_context(inputs.clean(spark, folder)).select(
        "vacancy_id", "category_salary_mean", "category_salary_std", "city_salary_mean",
        "category_count", "category_freq", "employer_count",
    )


def stratified_split(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    clean = inputs.clean(spark, folder)
    return feat.stratified_split(clean, "job_category", test_size, seed).select("vacancy_id", "job_category", "split")
