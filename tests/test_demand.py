import datetime as dt

import pytest
from pyspark.sql import functions as F

from skillpulse.operators import demand

WEEKLY = "year_week string, year int, week int, skill string, vacancy_count bigint, avg_salary double, " \
         "unique_cities bigint, unique_employers bigint, has_salary_ratio double"


def _weekly(spark, rows):
    return spark.createDataFrame(rows, WEEKLY)


def test_demand_index_worked_example(spark):
    wk = _weekly(spark, [
        ("2024_W01", 2024, 1, "a", 2, 300000.0, 1, 2, 1.0),
        ("2024_W02", 2024, 2, "a", 4, None, 2, 3, 0.0),
        ("2024_W01", 2024, 1, "b", 1, 500000.0, 1, 1, 1.0),
    ])
    rows = {(r["skill"], r["week"]): r for r in demand.demand_level(demand.demand_index(wk)).collect()}
    assert rows[("a", 1)]["demand_index"] == pytest.approx(0.421141, abs=1e-6)
    assert rows[("a", 2)]["demand_index"] == pytest.approx(0.679203, abs=1e-6)
    assert rows[("b", 1)]["demand_index"] == pytest.approx(0.379184, abs=1e-6)
    assert rows[("a", 2)]["salary_score"] == 0.5
    assert rows[("a", 1)]["growth_score"] == 0.5
    assert [rows[k]["demand_level"] for k in [("a", 1), ("a", 2), ("b", 1)]] == [2, 4, 0]
    assert rows[("a", 2)]["level_label"] == "Очень высокий"


def test_weekly_demand_groups_and_drops_undated(spark):
    d = dt.date
    mentions = spark.createDataFrame([
        (1, d(2024, 12, 30), 300000.0, "Алматы", "E1", "Dev", "python"),
        (2, d(2024, 12, 31), None, "Алматы ", "", "Dev", "python"),
        (2, d(2024, 12, 31), None, "Алматы ", "", "Dev", "python"),
        (3, None, 100000.0, "Астана", "E2", "Dev", "python"),
        (4, d(2024, 1, 1), None, None, None, "Dev", "sql"),
    ], "vacancy_id long, publish_date date, salary_numeric double, city string, employer string, "
       "job_category string, skill string")
    rows = {(r["year_week"], r["skill"]): r for r in demand.weekly_demand(mentions).collect()}
    assert set(rows) == {("2025_W01", "python"), ("2024_W01", "sql")}
    p = rows[("2025_W01", "python")]
    assert (p["vacancy_count"], p["avg_salary"], p["unique_cities"], p["unique_employers"]) == (3, 300000.0, 2, 2)
    assert p["has_salary_ratio"] == pytest.approx(1 / 3)
    s = rows[("2024_W01", "sql")]
    assert (s["unique_cities"], s["unique_employers"], s["avg_salary"]) == (0, 0, None)
    cal = {r["year_week"] for r in demand.weekly_demand(mentions, week_year="calendar").collect()}
    assert "2024_W01" in cal and "2025_W01" not in cal


def test_weekly_demand_adds_up_cities_before_the_shuffle(spark):
    rows = [(dt.date(2024, 5, 6 + i % 7), None if i % 4 else 1000.0 * i, f"c{i % 3}" if i % 5 else None, f"e{i % 11}", "sql") for i in range(200)]
    mentions = spark.createDataFrame(rows, "publish_date date, salary_numeric double, city string, employer string, skill string")
    weekly = demand.weekly_demand(mentions)
    found = weekly.collect()
    assert [(r["vacancy_count"], r["avg_salary"], r["unique_cities"], r["unique_employers"], r["has_salary_ratio"]) for r in found] == [
        (200, 98000.0, 3, 11, 0.25)]
    # Sets of cities for every employer kept Spark from adding up rows by hash.
    assert "ObjectHashAggregate" not in weekly._jdf.queryExecution().executedPlan().toString()


def test_windows_step_over_gaps(spark):
    wk = _weekly(spark, [(f"2024_W{w:02d}", 2024, w, "a", c, None, 1, 1, 0.0) for w, c in [(1, 1), (2, 2), (5, 3), (9, 4)]])
    lag = {r["week"]: r for r in demand.demand_lags(wk).collect()}
    assert (lag[5]["lag_1"], lag[5]["lag_2"], lag[5]["lag_3"]) == (2, 1, None)
    roll = {r["week"]: r for r in demand.demand_rolling(wk).collect()}
    assert roll[9]["rolling_2"] == 3.5 and roll[9]["rolling_8"] == 2.5 and roll[1]["rolling_4"] == 1.0
    growth = {r["week"]: r for r in demand.demand_growth(wk).collect()}
    assert growth[1]["vacancy_growth"] == 0.0 and growth[2]["vacancy_growth"] == 1.0 and growth[2]["is_growing"] == 1


def test_temporal_split_needs_enough_weeks(spark):
    wk = _weekly(spark, [(f"2024_W{w:02d}", 2024, w, "a", 1, None, 1, 1, 0.0) for w in range(1, 5)])
    with pytest.raises(ValueError):
        demand.temporal_split(wk, 4)
    wk5 = _weekly(spark, [(f"2024_W{w:02d}", 2024, w, "a", 1, None, 1, 1, 0.0) for w in range(1, 6)])
    split = {r["week"]: r["split"] for r in demand.temporal_split(wk5, 4).collect()}
    assert split == {1: "train", 2: "test", 3: "test", 4: "test", 5: "test"}


def test_skill_trends_salary_modes(spark):
    lv = spark.createDataFrame([("a", 1, 2, 300000.0, 3), ("a", 2, 4, None, 1)],
                               "skill string, week int, vacancy_count bigint, avg_salary double, demand_level int")
    skip = demand.skill_trends(lv).collect()[0]
    zero = demand.skill_trends(lv, missing_salary="zero").collect()[0]
    assert skip["avg_salary"] == 300000.0 and zero["avg_salary"] == 150000.0
    assert skip["total_vacancies"] == 6 and skip["high_demand_weeks"] == 1


def test_frequent_skill_threshold(spark):
    from skillpulse.operators.skills import frequent_skills

    m = spark.createDataFrame([("a",)] * 9 + [("b",)] * 10, "skill string")
    assert [r["skill"] for r in frequent_skills(m, 10).collect()] == ["b"]


def test_plan_has_no_python_udf(spark, smoke_dir):
    from skillpulse.plans import inputs

    plan = inputs.levels(spark, smoke_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_texts_are_matched_once_for_all_weekly_features(spark, smoke_dir):
    from skillpulse.plans import demand as jobs
    from skillpulse.plans import inputs

    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    matched = plan(inputs.with_skills(spark, smoke_dir))
    assert "regexp_replace" in matched and "EvalPython" not in matched
    assert "regexp_replace" not in plan(jobs.demand_features(spark, smoke_dir))
