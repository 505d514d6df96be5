"""Compare jobs with their reference SQL run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from skillpulse.plans import ingest, reports

TABLES = ["postings", "city_geo", "title_rules", "skill_terms", "search_hits", "vacancy_details"]
CASES = {
    "missing_stats": (reports.missing_stats, reports.MISSING_STATS_SQL),
    "city_stats": (reports.city_stats, reports.CITY_STATS_SQL),
    "city_salary": (reports.city_salary, reports.CITY_SALARY_SQL),
    "city_map_points": (reports.city_map_points, reports.CITY_MAP_POINTS_SQL),
    "classify_title": (reports.classify_title, reports.CLASSIFY_TITLE_SQL),
    "category_shares": (reports.category_shares, reports.CATEGORY_SHARES_SQL),
    "read_vacancies": (ingest.read_vacancies, ingest.READ_VACANCIES_SQL),
    "vacancy_history": (ingest.vacancy_history, ingest.VACANCY_HISTORY_SQL),
    "crawl_coverage": (ingest.crawl_coverage, ingest.CRAWL_COVERAGE_SQL),
    "salary_by_experience_city": (reports.salary_by_experience_city, reports.SALARY_BY_EXPERIENCE_CITY_SQL),
    "latest_postings": (ingest.latest_postings, ingest.LATEST_POSTINGS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    got = job(spark, folder).collect()
    key = lambda row: tuple((x is None, str(x)) for x in row)
    exp_rows = sorted((tuple(_norm(v) for v in r) for r in expected), key=key)
    got_rows = sorted((tuple(_norm(v) for v in r) for r in got), key=key)
    assert got_rows == exp_rows
