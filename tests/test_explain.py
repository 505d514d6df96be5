import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from skillpulse.operators import explain, models


@pytest.mark.parametrize("kind", ["gbt", "forest"])
def test_tree_shapley_adds_up(spark, kind):
    rows = [(str(i), float(i % 7), float((i * 3) % 5), float(i % 2), float((i % 7) * 2 + (i % 2) * 3 + ((i * 3) % 5 > 2)))
            for i in range(80)]
    df = spark.createDataFrame(rows, "row_key string, a double, b double, c double, label double")
    table = models.assemble(df, ["a", "b", "c"])
    est = GBTRegressor(maxIter=10, maxDepth=3, seed=1) if kind == "gbt" else RandomForestRegressor(numTrees=5, maxDepth=3, seed=1)
    model = est.fit(table)
    phis = explain.tree_shapley(model, table, ["a", "b", "c"])
    base = explain.expected_value(explain.extract_trees(model))
    sums = {r["row_key"]: r["s"] for r in phis.groupBy("row_key").agg(F.sum("phi").alias("s")).collect()}
    preds = {r["row_key"]: r["prediction"] for r in model.transform(table).collect()}
    for key, pred in preds.items():
        assert sums[key] + base == pytest.approx(pred, rel=1e-6, abs=1e-9)


def test_linear_shapley_adds_up(spark):
    from pyspark.ml.regression import LinearRegression

    rows = [(str(i), float(i), float(i % 3), 2.0 * i - (i % 3)) for i in range(30)]
    table = models.assemble(spark.createDataFrame(rows, "row_key string, a double, b double, label double"), ["a", "b"])
    model = LinearRegression().fit(table)
    bg = explain.background_sample(table, 100)
    phis = explain.linear_shapley(model, table, bg, ["a", "b"])
    sums = {r["row_key"]: r["s"] for r in phis.groupBy("row_key").agg(F.sum("phi").alias("s")).collect()}
    mean_pred = model.transform(bg).agg(F.avg("prediction")).collect()[0][0]
    for r in model.transform(table).collect():
        assert sums[r["row_key"]] + mean_pred == pytest.approx(r["prediction"], abs=1e-6)


def test_rows_of_one_part_are_explained_by_all_cores(spark):
    rows = [(str(i), float(i % 5), float(i % 5 > 2)) for i in range(40)]
    table = models.assemble(spark.createDataFrame(rows, "row_key string, a double, label double").coalesce(1), ["a"])
    phis = explain.tree_shapley(GBTRegressor(maxIter=2, maxDepth=1, seed=1).fit(table), table, ["a"])
    assert phis.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism > 1
    assert phis.count() == 40
