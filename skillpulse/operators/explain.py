"""Shapley-value explanations of trained models.

Tree models: the trees are read from the fitted MLlib model (a bounded
structure: trees x nodes), broadcast to the tasks, and every row is
explained with path-dependent TreeSHAP (Lundberg et al. 2020) in
``mapInPandas``.  Linear models: with an independent background sample the
Shapley value of feature j is ``coef_j * (x_j - mean_j)``, exact and
computed with column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import spread


def _read_node(node, tree: dict) -> int:
    """Append one MLlib node (and its subtree) to flat arrays; returns its index."""
    idx = len(tree["value"])
    tree["value"].append(float(node.prediction()))
    tree["cover"].append(float(node.impurityStats().count()))
    kind = node.getClass().getSimpleName()
    tree["left"].append(-1)
    tree["right"].append(-1)
    tree["feature"].append(-1)
    tree["threshold"].append(0.0)
    if kind == "InternalNode":
        split = node.split()
        tree["feature"][idx] = int(split.featureIndex())
        tree["threshold"][idx] = float(split.threshold())
        tree["left"][idx] = _read_node(node.leftChild(), tree)
        tree["right"][idx] = _read_node(node.rightChild(), tree)
    return idx


def extract_trees(model) -> list[tuple[float, dict]]:
    """(weight, flat tree) for a single tree, forest (mean) or boosted ensemble (weighted sum)."""
    if hasattr(model, "trees"):
        trees = model.trees
        weights = list(model.treeWeights) if hasattr(model, "treeWeights") else [1.0] * len(trees)
        if type(model).__name__.startswith("RandomForest"):
            weights = [1.0 / len(trees)] * len(trees)
    else:
        trees, weights = [model], [1.0]
    out = []
    for w, t in zip(weights, trees):
        flat = {"value": [], "cover": [], "left": [], "right": [], "feature": [], "threshold": []}
        _read_node(t._java_obj.rootNode(), flat)
        out.append((float(w), {k: np.asarray(v) for k, v in flat.items()}))
    return out


def expected_value(trees: list[tuple[float, dict]]) -> float:
    total = 0.0
    for w, t in trees:
        leaves = t["left"] < 0
        total += w * float(np.sum(t["value"][leaves] * t["cover"][leaves]) / t["cover"][0])
    return total


def _extend(m, pz, po, pi):
    m = [row[:] for row in m]
    ln = len(m)
    m.append([pi, pz, po, 1.0 if ln == 0 else 0.0])
    for i in range(ln - 1, -1, -1):
        m[i + 1][3] += po * m[i][3] * (i + 1) / (ln + 1)
        m[i][3] = pz * m[i][3] * (ln - i) / (ln + 1)
    return m


def _unwind(m, i):
    ln = len(m)
    n = m[-1][3]
    out = [row[:] for row in m[:-1]]
    z, o = m[i][1], m[i][2]
    for j in range(ln - 2, -1, -1):
        if o != 0:
            t = out[j][3]
            out[j][3] = n * ln / ((j + 1) * o)
            n = t - out[j][3] * z * (ln - (j + 1)) / ln
        else:
            out[j][3] = out[j][3] * ln / (z * (ln - (j + 1)))
    for j in range(i, ln - 1):
        out[j][0], out[j][1], out[j][2] = m[j + 1][0], m[j + 1][1], m[j + 1][2]
    return out


def tree_shap_row(x: np.ndarray, tree: dict, phi: np.ndarray, weight: float) -> None:
    """Add one tree's path-dependent Shapley values for row ``x`` into ``phi``."""
    left, right, feat, thr = tree["left"], tree["right"], tree["feature"], tree["threshold"]
    cover, value = tree["cover"], tree["value"]

    def recurse(j, m, pz, po, pi):
        m = _extend(m, pz, po, pi)
        if left[j] < 0:
            for i in range(1, len(m)):
                w = sum(row[3] for row in _unwind(m, i))
                phi[m[i][0]] += weight * w * (m[i][2] - m[i][1]) * value[j]
            return
        d = feat[j]
        hot, cold = (left[j], right[j]) if x[d] <= thr[j] else (right[j], left[j])
        iz = io = 1.0
        k = next((idx for idx in range(1, len(m)) if m[idx][0] == d), None)
        if k is not None:
            iz, io = m[k][1], m[k][2]
            m = _unwind(m, k)
        recurse(hot, m, iz * cover[hot] / cover[j], io, d)
        recurse(cold, m, iz * cover[cold] / cover[j], 0.0, d)

    recurse(0, [], 1.0, 1.0, -1)


def tree_shapley(model, rows: DataFrame, feature_names: Sequence[str], key: str = "row_key",
                 features: str = "features") -> DataFrame:
    """(row_key, feature, value, phi) for every row and feature of a tree model."""
    spark = rows.sparkSession
    ship_package(spark)
    trees = extract_trees(model)
    shared = spark.sparkContext.broadcast(trees)
    names = list(feature_names)

    def explain(batches):
        local = shared.value
        for pdf in batches:
            keys, vals, feats, phis = [], [], [], []
            for k, x in zip(pdf[key], pdf["__x"]):
                x = np.asarray(x, float)
                phi = np.zeros(len(names))
                for w, t in local:
                    tree_shap_row(x, t, phi, w)
                keys.extend([k] * len(names))
                feats.extend(names)
                vals.extend(x.tolist())
                phis.extend(phi.tolist())
            yield pd.DataFrame({key: keys, "feature": feats, "value": vals, "phi": phis})

    # Explaining a row takes far longer than moving it, and a table of few rows may stand in one part.
    arr = spread(rows.select(F.col(key).cast("string").alias(key), vector_to_array(features).alias("__x")))
    return arr.mapInPandas(explain, f"{key} string, feature string, value double, phi double")


def linear_shapley(model, rows: DataFrame, background: DataFrame, feature_names: Sequence[str],
                   key: str = "row_key", features: str = "features") -> DataFrame:
    """Exact Shapley values of a linear model against a background sample."""
    coef = [float(c) for c in model.coefficients.toArray()]
    means = background.select(vector_to_array(features).alias("__x")).select(
        *[F.avg(F.col("__x")[i]).alias(f"m{i}") for i in range(len(coef))]
    )
    arr = rows.select(F.col(key).cast("string").alias(key), vector_to_array(features).alias("__x")).crossJoin(
        F.broadcast(means)
    )
    entries = F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col("__x")[i].alias("value"),
                 (F.lit(coef[i]) * (F.col("__x")[i] - F.col(f"m{i}"))).alias("phi"))
        for i, name in enumerate(feature_names)
    ])
    return arr.select(key, F.explode(entries).alias("e")).select(key, "e.feature", "e.value", "e.phi")


def sampled_shapley(model, rows: DataFrame, background: DataFrame, feature_names: Sequence[str], orders: int = 20,
                    key: str = "row_key", features: str = "features", seed: int = 42) -> DataFrame:
    """Shapley values of any model that predicts numbers, from sampled feature orders.

    Each order starts at a row of the background and takes over the features
    of the explained row one by one; a feature's value is the mean change of
    the prediction when its turn comes.  Every second order is the reverse of
    the one before, which halves the noise.  A row's values add up to its
    prediction minus the mean prediction of the background rows used.  The
    model itself runs as any MLlib model does, on rows spread over the cluster.
    """
    names, draw = list(feature_names), np.random.default_rng(seed)
    start = [r[0].toArray().tolist() for r in background.select(features).limit(orders).collect()]
    plans = []
    for i in range(orders):
        order = plans[-1][0][::-1] if i % 2 else draw.permutation(len(names)).tolist()
        plans.append((order, start[i % len(start)]))
    # One row for each sampled order.
    plan = rows.sparkSession.createDataFrame(plans, "turns array<int>, start array<double>").withColumn("plan", F.monotonically_increasing_id())
    mixed = F.transform("start", lambda x, i: F.when(F.array_position(F.col("turns"), i) <= F.col("step"), F.col("x")[i]).otherwise(x))
    states = (
        rows.select(F.col(key).cast("string").alias(key), vector_to_array(features).alias("x")).crossJoin(F.broadcast(plan))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(len(names)))).alias("step"))
        .select(key, "plan", "step", "turns", "x", array_to_vector(mixed).alias(features))
    )
    scored = model.transform(states).select(key, "plan", F.struct("step", "prediction").alias("at"), "turns", "x")
    changes = scored.groupBy(key, "plan").agg(F.sort_array(F.collect_list("at"))["prediction"].alias("p"), F.first("turns").alias("turns"), F.first("x").alias("x"))
    turn = F.posexplode("turns").alias("place", "i")
    return (
        changes.select(key, "p", "x", turn)
        .groupBy(key, "i").agg(F.first(F.col("x")[F.col("i")]).alias("value"), F.avg(F.col("p")[F.col("place") + 1] - F.col("p")[F.col("place")]).alias("phi"))
        .select(key, F.element_at(F.array(*[F.lit(n) for n in names]), F.col("i") + 1).alias("feature"), "value", "phi")
    )


def background_sample(rows: DataFrame, n: int = 100, seed: int = 42, key: str = "row_key") -> DataFrame:
    """A seeded sample of exactly ``n`` rows (fewer if the table is smaller): a hash order, top n."""
    return rows.withColumn("__h", F.xxhash64(F.lit(seed), F.col(key))).orderBy("__h").limit(n).drop("__h")


def shapley_summary(phis: DataFrame, max_display: int = 20) -> DataFrame:
    """Features ranked by mean |phi| over all rows, ties by name."""
    agg = phis.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    top = agg.orderBy(F.desc("mean_abs_phi"), F.asc("feature")).limit(max_display)
    # At most max_display rows remain.
    w = Window.orderBy(F.desc("mean_abs_phi"), F.asc("feature"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_abs_phi")
