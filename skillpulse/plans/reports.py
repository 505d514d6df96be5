"""Report jobs over clean vacancies and weekly demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import clean as clean_ops
from ..operators import demand, reports, timeseries
from ..operators.models import cluster_skills
from ..session import new_run_dir
from ..sources import reports as stored
from ..sources import tables
from ..sources.writer import write_and_reload
from . import inputs


def city_stats(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    return reports.city_stats(inputs.clean(spark, folder), n)


def city_salary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_salary(inputs.clean(spark, folder))


def salary_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.salary_box_stats(inputs.clean(spark, folder))


def salary_by_experience_city(spark: SparkSession, folder: str) -> DataFrame:
    """Salary quartiles for each city and experience level."""
    return reports.salary_by_experience_city(inputs.clean(spark, folder))


def city_map_points(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_map_points(inputs.clean(spark, folder), tables.read_table(spark, folder, "city_geo"))


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_shares(inputs.clean(spark, folder))


def missing_stats(spark: SparkSession, folder: str) -> DataFrame:
    return clean_ops.missing_stats(tables.read_table(spark, folder, "postings"))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.correlation_matrix(inputs.indexed(spark, folder))


def histogram(spark: SparkSession, folder: str, bins: int = 40) -> DataFrame:
    return reports.histogram(inputs.weekly(spark, folder), "vacancy_count", bins)


def density(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    return reports.density(inputs.indexed(spark, folder), "demand_index", points)


def filter_iqr(spark: SparkSession, folder: str) -> DataFrame:
    return clean_ops.filter_iqr(inputs.clean(spark, folder)).select(
        "vacancy_id", "salary_numeric", "city_clean", "employer"
    )


def salary_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return clean_ops.salary_zscore(inputs.clean(spark, folder)).select(
        "vacancy_id", "city", "salary_numeric", "salary_zscore"
    )


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Store the skill reports, then read them back as one row for each skill."""
    run = new_run_dir(spark, "reports")
    # All reports start from the weekly table, which is derived once.
    weekly = write_and_reload(inputs.weekly(spark, folder), "reports", "weekly_demand", run)
    levels = write_and_reload(demand.demand_level(demand.demand_index(weekly)), "reports", "demand_level", run)
    stored.write_report(demand.skill_trends(levels), run, "skill_trends")
    stored.write_report(timeseries.stationarity(weekly), run, "stationarity")
    stored.write_report(cluster_skills(demand.skill_profiles(levels)), run, "skill_clusters")
    stored.write_report(timeseries.backtest_baselines(levels), run, "forecast_backtest_baselines")
    return stored.read_reports(spark, run)


def classify_title(spark: SparkSession, folder: str) -> DataFrame:
    rules = tables.title_rules(tables.read_table(spark, folder, "title_rules"))
    return reports.classify_titles(tables.read_table(spark, folder, "postings"), rules)


# Reference SQL (DuckDB, tables registered under their names) stating the
# results of the report jobs above; the test suite compares both.
_PARSED_SALARY = ("list_avg(list_transform(regexp_extract_all(coalesce(salary, ''), '[0-9]+'), "
                  "lambda x: CAST(x AS DOUBLE)))")

MISSING_STATS_SQL = """
WITH n AS (SELECT count(*) AS total FROM postings),
m AS (
  UNPIVOT (SELECT
      count(*) - count(vacancy_id) AS vacancy_id, count(*) - count(title) AS title,
      count(*) - count(salary) AS salary, count(*) - count(city) AS city,
      count(*) - count(employer) AS employer, count(*) - count(publish_date) AS publish_date,
      count(*) - count(requirements) AS requirements, count(*) - count(responsibilities) AS responsibilities,
      count(*) - count(schedule) AS schedule, count(*) - count(experience) AS experience,
      count(*) - count(employment) AS employment, count(*) - count(url) AS url,
      count(*) - count(job_category) AS job_category, count(*) - count(fetched_at) AS fetched_at
    FROM postings)
  ON COLUMNS(*) INTO NAME column_name VALUE missing)
SELECT column_name, CAST(missing AS BIGINT) AS missing, round(100.0 * missing / total, 2) AS pct FROM m, n
"""

CITY_STATS_SQL = f"""
SELECT trim(city) AS city, count(*) AS vacancies, avg({_PARSED_SALARY}) AS avg_salary
FROM postings WHERE city IS NOT NULL
GROUP BY 1 ORDER BY vacancies DESC, city LIMIT 8
"""

CITY_SALARY_SQL = f"""
WITH s AS (SELECT trim(city) AS city, {_PARSED_SALARY} AS sal FROM postings)
SELECT city, avg(sal) AS avg_salary, count(*) AS n FROM s
WHERE sal > 50000 AND city IS NOT NULL GROUP BY city HAVING count(*) >= 5
ORDER BY avg_salary DESC, city LIMIT 10
"""

CITY_MAP_POINTS_SQL = """
WITH c AS (SELECT trim(city) AS city, count(*) AS vacancies FROM postings WHERE city IS NOT NULL GROUP BY 1),
m AS (SELECT c.city, c.vacancies, g.lat, g.lon FROM c JOIN city_geo g ON g.city = c.city)
SELECT city, vacancies, lat, lon,
       round(100.0 * vacancies / sum(vacancies) OVER (), 1) AS pct,
       10 + 55.0 * vacancies / max(vacancies) OVER () AS bubble_size
FROM m
"""

CLASSIFY_TITLE_SQL = """
SELECT p.vacancy_id, p.title,
       coalesce((SELECT r.category FROM title_rules r
                 WHERE p.title IS NOT NULL AND contains(lower(p.title), r.keyword)
                 ORDER BY r.rule_rank LIMIT 1), 'Other') AS category
FROM postings p
"""

CATEGORY_SHARES_SQL = """
WITH v AS (
  SELECT 'city' AS dimension, trim(city) AS value FROM postings
  UNION ALL SELECT 'experience', CASE experience WHEN 'Нет опыта' THEN 'No experience'
      WHEN 'От 1 года до 3 лет' THEN '1-3 years' WHEN 'От 3 до 6 лет' THEN '3-6 years'
      WHEN 'Более 6 лет' THEN '6+ years' ELSE 'Unknown' END FROM postings
  UNION ALL SELECT 'schedule', schedule FROM postings
  UNION ALL SELECT 'employment', employment FROM postings),
c AS (SELECT dimension, value, count(*) AS vacancies FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT dimension, value, vacancies, 100.0 * vacancies / sum(vacancies) OVER (PARTITION BY dimension) AS pct FROM c
"""

SALARY_BY_EXPERIENCE_CITY_SQL = f"""
WITH s AS (
  SELECT trim(city) AS city, CASE experience WHEN 'Нет опыта' THEN 'No experience' WHEN 'От 1 года до 3 лет' THEN '1-3 years'
         WHEN 'От 3 до 6 лет' THEN '3-6 years' WHEN 'Более 6 лет' THEN '6+ years' ELSE 'Unknown' END AS experience_clean,
         {_PARSED_SALARY} AS salary
  FROM postings)
SELECT city, experience_clean, count(*) AS n, quantile_cont(salary, 0.25) AS q1, quantile_cont(salary, 0.5) AS median,
       quantile_cont(salary, 0.75) AS q3
FROM s WHERE salary > 50000 AND city IS NOT NULL GROUP BY 1, 2
"""
