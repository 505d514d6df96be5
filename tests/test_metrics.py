import itertools
import random

import pytest

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from skillpulse.operators import metrics, models


def test_regression_metrics(spark):
    df = spark.createDataFrame([("m", 1.0, 2.0), ("m", 3.0, 3.0), ("m", 0.0, 1.0), ("m", None, 1.0)],
                               "model string, label double, prediction double")
    r = metrics.regression_metrics(df).collect()[0]
    assert r["n"] == 3
    assert r["mae"] == pytest.approx(2 / 3)
    assert r["rmse"] == pytest.approx((2 / 3) ** 0.5)
    var = sum((y - 4 / 3) ** 2 for y in [1, 3, 0]) / 3
    assert r["r2"] == pytest.approx(1 - (2 / 3) / var)
    assert r["mape"] == pytest.approx(100 * (1.0 / 1 + 0 / 3) / 2)


def test_confusion_and_reports_against_counting(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abc"), rnd.choice("abcd")) for _ in range(200)] + [(None, "a")]
    df = spark.createDataFrame(rows, "label string, prediction string")
    cm = {(r["actual"], r["predicted"]): r["count"] for r in metrics.confusion_matrix(df).collect()}
    classes = sorted({x for pair in rows for x in pair if x is not None})
    assert set(cm) == set(itertools.product(classes, classes))
    clean = [r for r in rows if r[0] is not None]
    for a, p in itertools.product(classes, classes):
        assert cm[(a, p)] == sum(1 for r in clean if r == (a, p))
    rep = {r["class_name"]: r for r in metrics.class_report(df).collect()}
    assert rep["d"]["recall"] == 0.0 and rep["d"]["support"] == 0
    summary = {r["average"]: r for r in metrics.classification_metrics(df).collect()}
    acc = sum(1 for a, p in clean if a == p) / len(clean)
    assert summary["micro"]["f1"] == pytest.approx(acc) and summary["weighted"]["accuracy"] == pytest.approx(acc)


def test_roc_auc_matches_pair_count(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(60):
        label = rnd.choice(["x", "y"])
        s = round(rnd.random(), 1)
        rows += [(label, "x", s), (label, "y", round(1 - s, 1))]
    df = spark.createDataFrame(rows, "label string, class string, score double")
    got = {r["class_name"]: r["auc"] for r in metrics.roc_auc(df).collect()}

    def brute(pairs):
        pos = [s for lab, s in pairs if lab]
        neg = [s for lab, s in pairs if not lab]
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        return wins / (len(pos) * len(neg))

    for c in ["x", "y"]:
        assert got[c] == pytest.approx(brute([(lab == c, s) for lab, k, s in rows if k == c]))
    assert got["micro"] == pytest.approx(brute([(lab == k, s) for lab, k, s in rows]))


def test_residual_range(spark):
    df = spark.createDataFrame([("a", 1.0, 0.5), ("b", 2.0, 3.0), ("c", None, 1.0)],
                               "row_key string, label double, prediction double")
    rows = metrics.residuals(df).collect()
    assert len(rows) == 2 and {r["min_residual"] for r in rows} == {-1.0} and {r["max_residual"] for r in rows} == {0.5}


def test_margins_become_probabilities_of_known_classes(spark):
    rows = spark.createDataFrame([([0.0, 0.0],), ([1000.0, -1000.0],)], "margins array<double>")
    even, sure = [r[0] for r in rows.select(models.margin_probabilities(F.col("margins"), ["cook", "driver"])).collect()]
    assert even == {"cook": 0.5, "driver": 0.5} and sure == {"cook": 1.0, "driver": 0.0}


def test_support_vector_margins_give_probabilities(spark):
    rows = [(float(i % 3), Vectors.dense([float(i % 3 == k) for k in range(3)])) for i in range(30)]
    table = spark.createDataFrame(rows, ["label_index", "features"]).coalesce(1)
    scored = models.classifier("svm", 30, params={"maxIter": 5}).fit(table).transform(table)
    found = scored.select("prediction", models.margin_probabilities(vector_to_array("rawPrediction"), ["0", "1", "2"]).alias("p")).collect()
    assert all(sum(r.p.values()) == pytest.approx(1) and max(r.p, key=r.p.get) == str(int(r.prediction)) for r in found)
