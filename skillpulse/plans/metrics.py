"""Evaluation jobs over prediction tables derived from the input tables.

The demand predictions here are two formula forecasts of the weekly index
(the skill's previous row, and the skill's mean), and the class predictions
are the title-rule categories against the posted profession; both need no
training, so the metric code is exercised on whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import metrics
from ..operators.demand import series_window
from ..sources import tables
from ..functions.skills import classify_title
from . import inputs


def demand_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """(model, row_key, label, prediction) rows of two formula forecasts of the demand index."""
    idx = inputs.indexed(spark, folder)
    key = F.concat_ws("|", F.col("year_week"), F.col("skill"))
    prev = idx.select(F.lit("previous_row").alias("model"), key.alias("row_key"), F.col("demand_index").alias("label"),
                      F.lag("demand_index").over(series_window()).alias("prediction"))
    mean = idx.select(F.lit("skill_mean").alias("model"), key.alias("row_key"), F.col("demand_index").alias("label"),
                      F.avg("demand_index").over(Window.partitionBy("skill")).alias("prediction"))
    return prev.unionByName(mean)


def title_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """(label, prediction): posted profession against the title-rule category, clean rows."""
    rules = tables.title_rules(tables.read_table(spark, folder, "title_rules"))
    clean = inputs.clean(spark, folder)
    return clean.select(F.col("job_category").alias("label"), classify_title("title", rules).alias("prediction"))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.regression_metrics(demand_predictions(spark, folder))


def residuals(spark: SparkSession, folder: str) -> DataFrame:
    preds = demand_predictions(spark, folder).where(F.col("model") == "previous_row")
    return metrics.residuals(preds)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_matrix(title_predictions(spark, folder))


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.class_report(title_predictions(spark, folder))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.classification_metrics(title_predictions(spark, folder))


def class_scores(spark: SparkSession, folder: str) -> DataFrame:
    """(label, class, score): share of each posted profession among rows of the same title category."""
    preds = title_predictions(spark, folder).where(F.col("label").isNotNull())
    shares = preds.groupBy("prediction", "label").agg(F.count(F.lit(1)).alias("n"))
    shares = shares.withColumn("score", F.col("n") / F.sum("n").over(Window.partitionBy("prediction")))
    classes = preds.select(F.col("label").alias("class")).distinct()
    grid = shares.select("prediction").distinct().crossJoin(F.broadcast(classes))
    table = grid.join(shares.select("prediction", F.col("label").alias("class"), "score"), ["prediction", "class"], "left") \
        .fillna(0.0, ["score"])
    return preds.join(table, "prediction").select("label", "class", "score")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_auc(class_scores(spark, folder))
