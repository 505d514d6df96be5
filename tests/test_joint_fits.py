"""Classifiers fitted together: boosted trees of several folds and forests grown in parts."""

import numpy as np
from pyspark.ml.functions import array_to_vector

from skillpulse.operators import models
from skillpulse.plans.models import tune_forest


def labelled_rows(spark, n=240):
    """Three classes told apart by two flags, a constant feature and a noisy one; made up for the test."""
    rows = [(i, [float(i % 3 == 1), float(i % 3 == 2), 1.0, float(i * 7 % 11)], float(i % 3), "abc"[i % 3], i // 3 % 3) for i in range(n)]
    made = spark.createDataFrame(rows, "id long, x array<double>, label_index double, job_category string, fold int")
    return made.withColumn("features", array_to_vector("x")).drop("x").checkpoint()


def test_forest_parts_vote_like_one_forest(spark):
    rows = labelled_rows(spark)
    assert models.forest_parts([200, 50, 100, 50]) == [50, 50, 100]
    parts = [models.fit_forest_part(rows, trees, i, {"maxDepth": 2}) for i, trees in enumerate([1, 3])]
    forest = models.JoinedForests(parts)
    for row in forest.votes(rows).select("features", forest.prediction(1).alias("one"), forest.prediction(2).alias("both")).limit(12).collect():
        shares = [np.array(p.predictProbability(row["features"]).toArray()) for p in parts]
        assert row["one"] == shares[0].argmax()
        assert row["both"] == (shares[0] + 3 * shares[1]).argmax()


def test_forest_search_scores_every_setting(spark):
    settings = [{"maxDepth": d, "numTrees": n} for d in (1, 4) for n in (2, 12)]
    scores = tune_forest(labelled_rows(spark), ["a", "b", "c"], settings, 3)
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert scores[3] == 1.0 and scores[0] < 1.0
