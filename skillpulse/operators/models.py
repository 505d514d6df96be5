"""MLlib training and scoring: demand, salary and profession models.

Models train on DataFrames with a single ``features`` vector column built by
``VectorAssembler``; the assembler keeps the feature names.  Tree models
will not match other libraries number for number, so quality is checked
against floors rather than exact values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier, LinearSVC, LogisticRegression, OneVsRest, RandomForestClassificationModel, RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from . import boosting, features, metrics

SEED = 42
ROWS_PER_PART = 20_000
T = TypeVar("T")
REGRESSORS = ["ridge", "random_forest", "gradient_boosting"]
CLASSIFIERS = ["logistic", "random_forest", "gradient_boosting"]


def assemble(df: DataFrame, feature_cols: Sequence[str], output: str = "features") -> DataFrame:
    """Zero-fill the inputs and pack them into one vector column."""
    filled = df.fillna(0, subset=list(feature_cols))
    return VectorAssembler(inputCols=list(feature_cols), outputCol=output).transform(filled)


def regressor(name: str, train: DataFrame, label: str = "label", params: dict | None = None):
    """An MLlib estimator for a model name; ridge uses a penalty equal to alpha = 1."""
    params = params or {}
    if name == "ridge":
        stats = train.agg(F.stddev_pop(label).alias("sd"), F.count(F.lit(1)).alias("n")).collect()[0]
        alpha = params.get("alpha", 1.0)
        reg = alpha * (stats["sd"] or 0.0) / max(stats["n"], 1)
        return LinearRegression(labelCol=label, regParam=reg, elasticNetParam=0.0, standardization=False,
                                solver="normal")
    if name == "random_forest":
        return RandomForestRegressor(labelCol=label, numTrees=params.get("numTrees", 100),
                                     maxDepth=params.get("maxDepth", 12), featureSubsetStrategy="all", seed=SEED)
    if name == "gradient_boosting":
        return GBTRegressor(labelCol=label, maxIter=params.get("maxIter", 100), maxDepth=params.get("maxDepth", 3),
                            stepSize=params.get("stepSize", 0.1), seed=SEED)
    raise ValueError(f"unknown regressor {name}")


def classifier(name: str, n_rows: int, label: str = "label_index", params: dict | None = None):
    params = params or {}
    if name == "logistic":
        return LogisticRegression(labelCol=label, family="multinomial", maxIter=params.get("maxIter", 1000),
                                  regParam=params.get("regParam", 1.0 / max(n_rows, 1)), standardization=False)
    if name == "random_forest":
        return RandomForestClassifier(labelCol=label, numTrees=params.get("numTrees", 100),
                                      maxDepth=params.get("maxDepth", 10), seed=SEED)
    if name == "gradient_boosting":
        base = GBTClassifier(maxIter=params.get("maxIter", 100), maxDepth=params.get("maxDepth", 5),
                             stepSize=params.get("stepSize", 0.1), seed=SEED)
        return OneVsRest(classifier=base, labelCol=label, parallelism=params.get("parallelism", 8))
    if name == "svm":
        return OneVsRest(classifier=LinearSVC(maxIter=params.get("maxIter", 100), regParam=params.get("regParam", 0.01)),
                         labelCol=label, parallelism=params.get("parallelism", 8))
    raise ValueError(f"unknown classifier {name}")


def regression_scores(model, df: DataFrame, label: str = "label") -> dict:
    pred = model.transform(df).select(F.lit("m").alias("model"), F.col(label).alias("label"), "prediction")
    row = metrics.regression_metrics(pred).collect()[0]
    return {"r2": row["r2"], "mae": row["mae"], "rmse": row["rmse"], "mape": row["mape"]}


def fit_regressors(train: DataFrame, test: DataFrame, names: Sequence[str] = REGRESSORS, label: str = "label"):
    """Fit each named regressor; returns {name: (model, train scores, test scores)}."""
    def fit(name: str) -> tuple:
        model = regressor(name, train, label).fit(train)
        return model, regression_scores(model, train, label), regression_scores(model, test, label)

    return dict(zip(names, run_together([partial(fit, name) for name in names])))


def index_labels(df: DataFrame, label: str, output: str = "label_index"):
    """Index labels alphabetically and return (indexed frame, indexer model).

    Rows without a label stay, with a null index; they add no class.
    """
    labeled = df.where(F.col(label).isNotNull() & (F.col(label) != ""))
    model = StringIndexer(inputCol=label, outputCol=output, stringOrderType="alphabetAsc").fit(labeled)
    place = F.array_position(F.array(*[F.lit(x) for x in model.labels]), F.col(label))
    classes = model.transform(labeled).schema[output].metadata
    return df.withColumn(output, F.when(place > 0, place - 1).cast("double").alias(output, metadata=classes)), model


def with_class_names(pred: DataFrame, labels: Sequence[str], index_col: str = "prediction",
                     output: str = "predicted") -> DataFrame:
    names = F.array(*[F.lit(x) for x in labels])
    return pred.withColumn(output, F.element_at(names, F.col(index_col).cast("int") + 1))


def prediction_scores(predicted: DataFrame, labels: Sequence[str], label: str) -> tuple[dict, DataFrame]:
    """Accuracy and weighted F1 of rows with a prediction, and their labels beside the predicted names."""
    pred = with_class_names(predicted, labels).select(F.col(label).alias("label"), F.col("predicted").alias("prediction"))
    rows = {r["average"]: r for r in metrics.classification_metrics(pred).collect()}
    w = rows.get("weighted")
    return {"accuracy": w["accuracy"] if w else None, "f1_weighted": w["f1"] if w else None}, pred


def class_scores(model, df: DataFrame, labels: Sequence[str], label: str) -> tuple[dict, DataFrame]:
    return prediction_scores(model.transform(df), labels, label)


def compact(rows: DataFrame, n_rows: int) -> DataFrame:
    """The same rows in one part for every ``ROWS_PER_PART``, if they have more parts than that.

    Training starts thousands of short jobs, and tiny tasks cost more than the work in them.
    """
    return rows.coalesce(max(1, -(-n_rows // ROWS_PER_PART)))


def run_together(jobs: Sequence[Callable[[], T]], threads: int = 8) -> list[T]:
    """Results of independent jobs, several of which run at once.

    A fit on a small table is a long row of short Spark jobs, so one alone leaves most cores idle.
    """
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(lambda job: job(), jobs))


def fit_without(rows: DataFrame, n_classes: int, left_out: Sequence[int | None], names: Sequence[str]) -> dict:
    """A model of every name for each fold left out (None: all rows are used), as {(name, fold): model}.

    Boosted models grow together; all others are independent fits.
    """
    def one(name: str, fold: int | None) -> dict:
        kept = rows if fold is None else rows.where(F.col("fold") != fold)
        n = kept.count()
        return {(name, fold): classifier(name, n).fit(compact(kept, n))}

    def boosted() -> dict:
        used = F.array(*[F.lit(True) if fold is None else F.col("fold") != fold for fold in left_out])
        fits = boosting.fit_together(rows.withColumn("used", used), n_classes, len(left_out))
        return {("gradient_boosting", fold): model for fold, model in zip(left_out, fits)}

    jobs = [boosted] if "gradient_boosting" in names else []
    jobs += [partial(one, name, fold) for name in names if name != "gradient_boosting" for fold in left_out]
    return {key: model for found in run_together(jobs) for key, model in found.items()}


def fit_classifiers(train: DataFrame, test: DataFrame, labels: Sequence[str], label: str,
                    names: Sequence[str] = CLASSIFIERS):
    """Fit each named classifier; returns {name: (model, train scores, test scores, test predictions)}."""
    fits = fit_without(train, len(labels), [None], names)

    def score(name: str) -> tuple:
        model = fits[name, None]
        test_s, test_pred = class_scores(model, test, labels, label)
        return model, class_scores(model, train, labels, label)[0], test_s, test_pred

    return dict(zip(names, run_together([partial(score, name) for name in names])))


class JoinedForests:
    """Forests grown apart that vote as one, each with the weight of its trees."""

    def __init__(self, parts: Sequence[RandomForestClassificationModel]):
        self.parts = list(parts)

    def votes(self, rows: DataFrame) -> DataFrame:
        """Add the class shares of every part as arrays votes_0, votes_1 and so on."""
        for i, part in enumerate(self.parts):
            quiet = part.copy().setPredictionCol("").setRawPredictionCol("").setProbabilityCol(f"votes_{i}")
            rows = quiet.transform(rows).withColumn(f"votes_{i}", vector_to_array(f"votes_{i}"))
        return rows

    def prediction(self, n_parts: int) -> Column:
        """Class with the most votes in the first ``n_parts`` parts; ties go to the first class."""
        total = F.transform(F.col("votes_0"), lambda v: v * self.parts[0].getNumTrees)
        for i in range(1, n_parts):
            trees = self.parts[i].getNumTrees
            total = F.zip_with(total, F.col(f"votes_{i}"), lambda t, v: t + v * trees)
        return (F.array_position(total, F.array_max(total)) - 1).cast("double")


def forest_parts(sizes: Sequence[int]) -> list[int]:
    """Trees to add for each of the growing forest sizes."""
    sizes = sorted(set(sizes))
    return [size - before for before, size in zip([0, *sizes], sizes)]


def fit_forest_part(rows: DataFrame, trees: int, number: int, params: dict) -> RandomForestClassificationModel:
    """Part ``number`` of a forest: its own seed, so that parts differ."""
    n = rows.count()
    return classifier("random_forest", n, params={**params, "numTrees": trees}).setSeed(SEED + number).fit(compact(rows, n))


def margin_probabilities(margins: Column, labels: Sequence[str]) -> Column:
    """Class-to-probability map from one margin per class (an array): their softmax."""
    powers = F.transform(margins, lambda x: F.exp(x - F.array_max(margins)))
    total = F.aggregate(powers, F.lit(0.0), lambda a, x: a + x)
    return F.map_from_arrays(F.array(*[F.lit(x) for x in labels]), F.transform(powers, lambda x: x / total))


def probabilities(model, df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Prediction (highest probability, ties by class name) and a class-to-probability map."""
    scored = model.transform(df).withColumn("__p", vector_to_array("probability"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in labels]).alias("c"), F.col("__p").alias("p"))
    best = F.array_sort(pairs, lambda a, b: F.when(a.p > b.p, -1).when(a.p < b.p, 1)
                        .when(a.c < b.c, -1).when(a.c > b.c, 1).otherwise(0))
    return scored.withColumns({
        "prediction_name": F.element_at(best, 1).getField("c"),
        "probabilities": F.map_from_entries(F.transform(pairs, lambda z: F.struct(z.c, z.p))),
    }).drop("__p")


def kmeans_elbow(df: DataFrame, ks: Sequence[int] = range(2, 9), restarts: int = 10, threads: int = 8):
    """k-means inertia for each k (best of ``restarts`` seeds) and the elbow choice.

    The chosen k is the one at the end of the largest inertia drop.  The
    fits are independent Spark jobs and run concurrently.
    """
    df = df.cache()
    jobs = [(k, SEED + r) for k in ks for r in range(restarts)]

    def fit(job):
        k, seed = job
        model = KMeans(k=k, seed=seed, maxIter=300, tol=1e-4, featuresCol="features").fit(df)
        return k, seed, model.summary.trainingCost, model

    results = run_together([partial(fit, job) for job in jobs], threads)
    best = {}
    for k, seed, cost, model in results:
        if k not in best or cost < best[k][0] - 1e-12:
            best[k] = (cost, model)
    ks = sorted(best)
    inertias = [best[k][0] for k in ks]
    drops = [inertias[i] - inertias[i + 1] for i in range(len(ks) - 1)]
    chosen = ks[drops.index(max(drops)) + 1] if drops else ks[0]
    return chosen, {k: best[k][0] for k in ks}, best[chosen][1]


CLUSTER_LABELS = ["High Demand", "Growing", "Niche", "Stable", "Emerging"]


def name_clusters(assigned: DataFrame, order_by: str = "avg_demand_index") -> DataFrame:
    """Number clusters 0.. by mean ``order_by`` descending and attach their labels."""
    means = assigned.groupBy("raw_cluster").agg(F.avg(order_by).alias("__m"))
    # One row per cluster: at most k rows.
    w = Window.orderBy(F.desc("__m"), F.asc("raw_cluster"))
    ids = means.select("raw_cluster", (F.row_number().over(w) - 1).cast("int").alias("cluster"))
    labels = F.array(*[F.lit(x) for x in CLUSTER_LABELS])
    label = F.when(F.col("cluster") < len(CLUSTER_LABELS), F.element_at(labels, F.col("cluster") + 1)).otherwise(
        F.concat(F.lit("Cluster "), F.col("cluster").cast("string"))
    )
    return assigned.join(F.broadcast(ids), "raw_cluster").withColumn("cluster_label", label).drop("raw_cluster")


def cluster_skills(profiles: DataFrame) -> DataFrame:
    """Skills in k-means clusters of their standardized profiles, k by the elbow, named by mean demand."""
    ensure_checkpoint_dir(profiles.sparkSession)
    cols = ["total_vacancies", "avg_weekly_vacancies", "avg_salary", "high_demand_weeks", "avg_demand_index"]
    table = assemble(features.scale_numeric(profiles, cols, suffix="_z"), [c + "_z" for c in cols]).checkpoint()
    _, _, model = kmeans_elbow(table)
    return name_clusters(model.transform(table).withColumnRenamed("prediction", "raw_cluster")).select(
        "skill", "total_vacancies", "high_demand_weeks", "avg_weekly_vacancies", "avg_salary", "avg_demand_index", "cluster", "cluster_label"
    )


def feature_importance(model, feature_names: Sequence[str], top_n: int = 20):
    """(rank, feature, importance) rows of a tree model, ties by name; [] for linear models."""
    if not hasattr(model, "featureImportances"):
        return []
    imp = model.featureImportances.toArray()
    pairs = sorted(zip(feature_names, imp), key=lambda x: (-x[1], x[0]))[:top_n]
    return [(i + 1, name, float(v)) for i, (name, v) in enumerate(pairs)]


def save_model(model, feature_names: Sequence[str], path: str) -> str:
    """Store a fitted model with its feature names (as a pipeline holding the assembler)."""
    assembler = VectorAssembler(inputCols=list(feature_names), outputCol="features", handleInvalid="keep")
    PipelineModel(stages=[assembler, model]).write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)

