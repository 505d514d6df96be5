"""Ingestion jobs: landing search pages, reading raw vacancies, current postings, streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import history
from ..session import new_run_dir
from ..sources import current, landing, tables, vacancies
from ..sources.writer import write_and_reload, write_table
from ..streaming import jobs as stream_jobs
from . import inputs


def _rules(spark: SparkSession, folder: str):
    return tables.title_rules(tables.read_table(spark, folder, "title_rules"))


def flatten_search_hits(spark: SparkSession, folder: str) -> DataFrame:
    pages = tables.read_table(spark, folder, "search_hits")
    return landing.flatten_search_hits(pages, _rules(spark, folder))


def land_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten every landed item, overlay detail records and store the raw vacancy table."""
    pages = tables.read_table(spark, folder, "search_hits")
    details = tables.read_table(spark, folder, "vacancy_details")
    raw = landing.land_vacancies(pages, details, _rules(spark, folder))
    path = write_table(raw, new_run_dir(spark, "land_vacancies") + "/raw_vacancies")
    return spark.read.parquet(path)


def read_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    return vacancies.read_vacancies(spark, tables.table_path(folder, "postings"))


def latest_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all postings into a fresh current table; one row per vacancy."""
    table = new_run_dir(spark, "latest_postings") + "/current_postings"
    return current.merge_latest(spark, table, tables.read_table(spark, folder, "postings"))


def vacancy_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each vacancy with the time it was valid, stored as the history table."""
    return write_and_reload(history.vacancy_history(tables.read_table(spark, folder, "postings")), "vacancy_history", "vacancy_history")


def crawl_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Where each vacancy was seen; also stores the list of vacancies still to fetch."""
    run = new_run_dir(spark, "crawl_coverage")
    landed = [tables.read_table(spark, folder, name) for name in ("search_hits", "vacancy_details", "postings")]
    coverage = write_and_reload(history.crawl_coverage(*landed), "crawl_coverage", "coverage", run)
    write_table(history.vacancies_to_fetch(coverage), f"{run}/to_fetch")
    return coverage


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One input table as a stream of its files, whether it is a folder of part files or a single file."""
    table = tables.read_table(spark, folder, name)
    path = tables.table_path(folder, name)
    single = [f.rsplit("/", 1)[-1] for f in table.inputFiles()] == [path.rsplit("/", 1)[-1]]
    place, pattern = (folder, f"{name}.parquet") if single else (path, "*.parquet")
    return stream_jobs.read_landing(spark, place, pattern, table.schema, max_files_per_trigger)


def stream_landing(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream_landing")
    pages = stream_table(spark, folder, "search_hits")
    stream_jobs.stream_landing(pages, _rules(spark, folder), f"{run}/raw_vacancies", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/raw_vacancies")


def stream_skill_mentions(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream_skill_mentions")
    postings = stream_table(spark, folder, "postings")
    stream_jobs.stream_skill_mentions(postings, inputs.terms(spark, folder), f"{run}/mentions", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/mentions")


def stream_weekly_counts(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream_weekly_counts")
    postings = stream_table(spark, folder, "postings")
    stream_jobs.stream_weekly_counts(postings, inputs.terms(spark, folder), f"{run}/weekly", f"{run}/_checkpoint")
    return current.read_current(spark, f"{run}/weekly")


def stream_latest_postings(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream_latest_postings")
    postings = stream_table(spark, folder, "postings")
    stream_jobs.stream_latest_postings(postings, f"{run}/current", f"{run}/_checkpoint")
    return current.read_current(spark, f"{run}/current").select(
        "vacancy_id", "salary", "city", "employer", "publish_date", "fetched_at", "n_fetches"
    )


# Reference SQL (DuckDB) for the checked read and the current-posting table.
READ_VACANCIES_SQL = """
SELECT vacancy_id, nullif(title, '') AS title, nullif(salary, '') AS salary, nullif(city, '') AS city,
       nullif(employer, '') AS employer, nullif(publish_date, '') AS publish_date,
       nullif(requirements, '') AS requirements, nullif(responsibilities, '') AS responsibilities,
       nullif(schedule, '') AS schedule, nullif(experience, '') AS experience,
       nullif(employment, '') AS employment, nullif(url, '') AS url, nullif(job_category, '') AS job_category,
       fetched_at
FROM postings
"""

LATEST_POSTINGS_SQL = """
SELECT vacancy_id, title, salary, city, employer, publish_date, requirements, responsibilities, schedule,
       experience, employment, url, job_category, fetched_at, n_fetches
FROM (
  SELECT *, count(*) OVER (PARTITION BY vacancy_id) AS n_fetches,
         row_number() OVER (PARTITION BY vacancy_id ORDER BY fetched_at DESC) AS rn
  FROM postings WHERE vacancy_id IS NOT NULL)
WHERE rn = 1
"""

VACANCY_HISTORY_SQL = """
WITH fetches AS (
  SELECT DISTINCT ON (vacancy_id, fetched_at) *,
         struct_pack(a := title, b := salary, c := city, d := employer, e := publish_date, f := requirements, g := responsibilities,
                     h := schedule, i := experience, j := employment, k := url, l := job_category) AS content
  FROM postings WHERE vacancy_id IS NOT NULL),
marked AS (
  SELECT *, row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w AS is_new
  FROM fetches WINDOW w AS (PARTITION BY vacancy_id ORDER BY fetched_at)),
numbered AS (
  SELECT *, CAST(sum(CAST(is_new AS INT)) OVER (PARTITION BY vacancy_id ORDER BY fetched_at) AS INT) AS version FROM marked),
versions AS (
  SELECT vacancy_id, version, min(fetched_at) AS valid_from, count(*) AS fetches, any_value(content) AS r FROM numbered GROUP BY 1, 2)
SELECT vacancy_id, version, valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current, fetches,
       r.a, r.b, r.c, r.d, r.e, r.f, r.g, r.h, r.i, r.j, r.k, r.l
FROM versions WINDOW w AS (PARTITION BY vacancy_id ORDER BY version)
"""

CRAWL_COVERAGE_SQL = """
WITH ids AS (
  SELECT unnest(items).id AS id, fetched_at, 1 AS s, 0 AS d, 0 AS r FROM search_hits
  UNION ALL SELECT id, fetched_at, 0, 1, 0 FROM vacancy_details
  UNION ALL SELECT CAST(vacancy_id AS VARCHAR), fetched_at, 0, 0, 1 FROM postings),
n AS (SELECT CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS vacancy_id, * FROM ids)
SELECT vacancy_id, CAST(sum(s) AS BIGINT) AS search_items, CAST(sum(d) AS BIGINT) AS detail_records, CAST(sum(r) AS BIGINT) AS raw_rows,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM n GROUP BY 1
"""
