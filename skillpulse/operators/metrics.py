"""Evaluation tables over any table of labels and predictions.

None of these needs a trained model: they take (label, prediction) or
(label, class, score) rows, so the same code scores MLlib output, formula
forecasts or hand-made rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, group: str = "model", label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """n, R² (1 - MSE / population variance), MAE, RMSE and MAPE per group."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    err = y - p
    rows = df.where(y.isNotNull() & p.isNotNull())
    out = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("__mse"),
        F.var_pop(y).alias("__var"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.when(y != 0, F.abs(err) / F.abs(y))).alias("__ape"),
    )
    return out.select(
        group, "n",
        F.when(F.col("__var") > 0, 1 - F.col("__mse") / F.col("__var")).alias("r2"),
        "mae", F.sqrt("__mse").alias("rmse"), (100 * F.col("__ape")).alias("mape"),
    )


def _pairs(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return df.select(F.col(label).cast("string").alias("actual"), F.col(prediction).cast("string").alias("predicted")) \
        .where(F.col("actual").isNotNull() & F.col("predicted").isNotNull())


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Count per (actual, predicted) over every pair of classes seen, zero-filled."""
    pairs = _pairs(df, label, prediction)
    counts = pairs.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count"))
    classes = pairs.select(F.col("actual").alias("class_name")).union(pairs.select("predicted")).distinct()
    grid = classes.withColumnRenamed("class_name", "actual").crossJoin(classes.withColumnRenamed("class_name", "predicted"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def class_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class; any 0/0 is 0."""
    pairs = _pairs(df, label, prediction)
    actual = pairs.groupBy(F.col("actual").alias("class_name")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(F.col("actual") == F.col("predicted")).alias("tp")
    )
    predicted = pairs.groupBy(F.col("predicted").alias("class_name")).agg(F.count(F.lit(1)).alias("npred"))
    joined = actual.join(predicted, "class_name", "full_outer").fillna(0, ["support", "tp", "npred"])
    p = F.when(F.col("npred") > 0, F.col("tp") / F.col("npred")).otherwise(F.lit(0.0))
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    out = joined.withColumns({"precision": p, "recall": r})
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return out.withColumn("f1", f1).select(
        "class_name", "precision", "recall", "f1", F.col("support").cast("long").alias("support")
    )


def classification_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and weighted, macro and micro precision, recall and F1."""
    report = class_report(df, label, prediction)
    pairs = _pairs(df, label, prediction)
    acc = pairs.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"))
    weighted = report.agg(
        *[(F.sum(F.col(m) * F.col("support")) / F.sum("support")).alias(m) for m in ("precision", "recall", "f1")]
    ).withColumn("average", F.lit("weighted"))
    macro = report.agg(*[F.avg(m).alias(m) for m in ("precision", "recall", "f1")]).withColumn("average", F.lit("macro"))
    micro = acc.select(*[F.col("accuracy").alias(m) for m in ("precision", "recall", "f1")]).withColumn(
        "average", F.lit("micro")
    )
    rows = weighted.unionByName(macro).unionByName(micro)
    return rows.crossJoin(F.broadcast(acc)).select("average", "accuracy", "precision", "recall", "f1")


def roc_auc(df: DataFrame, label: str = "label", klass: str = "class", score: str = "score",
            bucket_bits: int = 16) -> DataFrame:
    """One-vs-rest ROC area per class plus the pooled 'micro' average; ties count one half.

    AUC = (sum over positives of the negatives scoring below them, plus
    half the tied ones) / (positives x negatives).  Scores are grouped in
    hash-free value buckets: bucket totals per class give the negatives of
    all lower buckets, and only rows of one (class, bucket) are ordered
    together, so a class with most of the rows still spreads over tasks.
    """
    base = df.select(
        F.col(klass).cast("string").alias("class_name"),
        (F.col(label).cast("string") == F.col(klass).cast("string")).alias("pos"),
        F.col(score).cast("double").alias("s"),
    ).where(F.col("s").isNotNull() & F.col("class_name").isNotNull() & F.col("pos").isNotNull())
    base = base.unionByName(base.withColumn("class_name", F.lit("micro")))
    scale = float(2 ** bucket_bits)
    counts = base.groupBy("class_name", "s").agg(
        F.count_if("pos").alias("np"), F.count_if(~F.col("pos")).alias("nn")
    ).withColumn("b", F.floor(F.col("s") * scale))
    per_bucket = counts.groupBy("class_name", "b").agg(F.sum("nn").alias("bn"))
    lower = Window.partitionBy("class_name").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("below_buckets", F.coalesce(F.sum("bn").over(lower), F.lit(0)))
    within = Window.partitionBy("class_name", "b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    scored = counts.join(per_bucket.select("class_name", "b", "below_buckets"), ["class_name", "b"]).withColumn(
        "below", F.col("below_buckets") + F.coalesce(F.sum("nn").over(within), F.lit(0))
    )
    agg = scored.groupBy("class_name").agg(
        F.sum(F.col("np") * (F.col("below") + 0.5 * F.col("nn"))).alias("__u"),
        F.sum("np").cast("long").alias("positives"), F.sum("nn").cast("long").alias("negatives"),
    )
    return agg.select(
        "class_name",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("__u") / (F.col("positives") * F.col("negatives"))).alias("auc"),
        "positives", "negatives",
    )


def residuals(df: DataFrame, key: str = "row_key", label: str = "label", prediction: str = "prediction") -> DataFrame:
    rows = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull()).select(
        F.col(key).cast("string").alias("row_key"), F.col(label).cast("double").alias("label"),
        F.col(prediction).cast("double").alias("prediction"),
    ).withColumn("residual", F.col("label") - F.col("prediction"))
    rng = rows.agg(F.min("residual").alias("min_residual"), F.max("residual").alias("max_residual"))
    return rows.crossJoin(F.broadcast(rng))
