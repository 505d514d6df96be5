import os

import pytest
from pyspark.sql import functions as F

from skillpulse.sources import current, vacancies
from skillpulse.streaming import jobs

RULES = [("разработчик", "Developer"), ("ui", "Designer")]
ITEM = ("struct<id:string,name:string,published_at:string,alternate_url:string,url:string,"
        "salary:struct<`from`:bigint,`to`:bigint,currency:string>,area:struct<name:string>,"
        "employer:struct<name:string>,snippet:struct<requirement:string,responsibility:string>,"
        "schedule:struct<name:string>,experience:struct<name:string>,employment:struct<name:string>,"
        "professional_roles:array<struct<name:string>>>")


def _item(i, name, roles=None, url=None, salary=(0, 500, "KZT")):
    return (str(i), name, "2024-03-05T01:30:00+0500", url, f"https://api/{i}", salary, ("Алматы",), ("Acme",),
            ("<b>Python</b>,  SQL", None), ("Полный день",), ("Нет опыта",), ("Полная занятость",), roles or [])


def _pages(spark, pages):
    return spark.createDataFrame(pages, f"page_id long, fetched_at timestamp, items array<{ITEM}>")


def test_read_vacancies_checks_schema(spark, scratch):
    df = spark.createDataFrame([(1, "", " ", None)], "vacancy_id long, title string, salary string, city string")
    path = os.path.join(scratch, "bad")
    df.write.parquet(path)
    with pytest.raises(vacancies.SchemaMismatch):
        vacancies.read_vacancies(spark, path)


def test_csv_round_trip_with_quotes_and_cyrillic(spark, scratch):
    cols = [f.name for f in vacancies.RAW_SCHEMA.fields]
    row = (7, 'Python "senior"', "от 1 KZT", "Алматы", "Acme, LLP", "05-03-2024", "line1\nline2", "", " ", "Нет опыта",
           "x", "u", "Developer")
    vacancies.write_vacancies_csv(spark.createDataFrame([row], vacancies.RAW_SCHEMA), os.path.join(scratch, "csv"))
    back = vacancies.read_vacancies(spark, os.path.join(scratch, "csv"), fmt="csv").collect()
    assert len(back) == 1
    got = back[0]
    assert got["title"] == 'Python "senior"' and got["requirements"] == "line1\nline2"
    assert got["schedule"] == " " and got["responsibilities"] is None and got["vacancy_id"] == 7
    assert vacancies.schema_violations(spark.createDataFrame([row], vacancies.RAW_SCHEMA)).count() == 0
    assert cols[0] == "vacancy_id"


def _postings(spark, rows):
    import datetime as dt

    full = [(vid, None, sal, None, None, None, None, None, None, None, None, None, None, dt.datetime(2024, 1, day))
            for vid, sal, day in rows]
    schema = ", ".join(f"{c} {'bigint' if c == 'vacancy_id' else 'timestamp' if c == 'fetched_at' else 'string'}"
                       for c in current.POSTING_COLUMNS)
    return spark.createDataFrame(full, schema)


def test_merge_latest_is_idempotent_and_order_free(spark, scratch):
    a = _postings(spark, [(1, "old", 1), (1, "old", 1), (2, "x", 3)])
    b = _postings(spark, [(1, "new", 2)])
    t1 = os.path.join(scratch, "t1")
    current.merge_latest(spark, t1, a, "a")
    current.merge_latest(spark, t1, b, "b")
    out1 = {r["vacancy_id"]: (r["salary"], r["n_fetches"]) for r in current.merge_latest(spark, t1, b, "b").collect()}
    t2 = os.path.join(scratch, "t2")
    current.merge_latest(spark, t2, b)
    out2 = {r["vacancy_id"]: (r["salary"], r["n_fetches"]) for r in current.merge_latest(spark, t2, a).collect()}
    assert out1 == out2 == {1: ("new", 3), 2: ("x", 1)}


def test_equal_rows_from_two_files_are_two_batches(spark, scratch):
    table, paths = os.path.join(scratch, "counted"), [os.path.join(scratch, f"fetch-{i}") for i in (1, 2)]
    for path in paths:
        _postings(spark, [(1, "a", 1)]).coalesce(1).write.parquet(path)
    for path in [*paths, paths[0]]:
        merged = current.merge_latest(spark, table, spark.read.parquet(path))
    assert [r["n_fetches"] for r in merged.collect()] == [2]


def test_stream_landing_resumes_without_repeats(spark, scratch):
    import datetime as dt

    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    t = dt.datetime(2024, 3, 6)
    first = _pages(spark, [(1, t, [_item(1, "a"), _item(2, "b")])])
    second = _pages(spark, [(2, t, [_item(3, "c")]), (3, t - dt.timedelta(days=30), [_item(4, "d")])])
    first.coalesce(1).write.parquet(os.path.join(land, "batch1"))
    schema = first.schema
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")

    def run():
        stream = spark.readStream.schema(schema).parquet(os.path.join(land, "*"))
        jobs.stream_landing(stream, RULES, sink, ck)

    run()
    run()
    second.coalesce(1).write.parquet(os.path.join(land, "batch2"))
    run()
    rows = spark.read.parquet(sink).collect()
    assert sorted((r["page_id"], r["position"]) for r in rows) == [(1, 0), (1, 1), (2, 0), (3, 0)]
