"""Models on small tables made up for the tests."""

import pytest
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import functions as F

from skillpulse.operators import explain, forecasting, models


def vacancies(spark, rows):
    """Clean vacancies with their skills, from (skills, text, city, category)."""
    table = spark.createDataFrame(rows, "skills array<string>, clean_text string, city_clean string, job_category string")
    return table.withColumns({"experience_clean": F.lit("1-3 years"), "schedule": F.lit(None).cast("string"), "employment": F.lit("full")})


def weekly(spark, n_weeks=60):
    rows = [(s, 2023 + (w // 52), w % 52 + 1, 5 + w % 4, (0.3 if s == "a" else 0.6) + 0.1 * (-1) ** w) for s in "ab" for w in range(n_weeks)]
    return spark.createDataFrame(rows + [("new", 2024, n_weeks - 52, 1, 0.5)], "skill string, year int, week int, vacancy_count bigint, demand_index double")


def test_forecasts_use_earlier_weeks_only(spark):
    table = weekly(spark)
    forecasts, trial, _ = forecasting.forecast_next_week(table)
    found = {r.skill: r for r in forecasts.collect()}
    assert set(found) == {"a", "b", "new"} and {(r.year, r.week) for r in found.values()} == {(2024, 9)}
    assert found["a"].last_index == pytest.approx(0.2) and found["a"].predicted_index == pytest.approx(0.4, abs=0.05)
    errors = trial.first()
    assert errors.naive_mae == pytest.approx(0.2) and errors.test_mae < 0.05
    # Another value in a week changes inputs of later weeks only.
    changed = table.withColumn("demand_index", F.when((F.col("year") == 2024) & (F.col("week") == 3), 0.0).otherwise(F.col("demand_index")))
    inputs = lambda df: {(r.skill, r.year, r.week): r[3:] for r in forecasting.past_features(df).select("skill", "year", "week", *forecasting.INPUTS).collect()}
    before, after = inputs(table), inputs(changed)
    assert {(y, w) for (s, y, w) in before if before[s, y, w] != after[s, y, w]} == {(2024, w) for w in range(4, 10)}


def test_sampled_shapley_values(spark):
    rows = [(str(i), float(i % 7), float(i % 3), float(i % 5), (i % 7) * 2.0 + (i % 3) * (i % 5)) for i in range(40)]
    table = models.assemble(spark.createDataFrame(rows, "row_key string, a double, b double, c double, label double"), ["a", "b", "c"]).repartition(3)
    background = explain.background_sample(table, 10).checkpoint()
    linear = LinearRegression().fit(table)
    values = lambda df: {(r.row_key, r.feature): (r.value, r.phi) for r in df.collect()}
    exact, sampled = (values(f(linear, table, background, ["a", "b", "c"])) for f in (explain.linear_shapley, lambda *x: explain.sampled_shapley(*x, orders=10)))
    assert exact.keys() == sampled.keys() and all(sampled[k] == pytest.approx(exact[k]) for k in exact)
    forest = RandomForestRegressor(numTrees=5, seed=1).fit(table)
    phis = values(explain.sampled_shapley(forest, table, background, ["a", "b", "c"], orders=10))
    base = forest.transform(background).agg(F.avg("prediction")).first()[0]
    for r in forest.transform(table).collect():
        assert sum(phis[r.row_key, f][1] for f in "abc") + base == pytest.approx(r.prediction)
