"""Training, evaluation and explanation jobs on the demand and vacancy model tables."""

from __future__ import annotations

import json
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import demand as demand_ops
from ..operators import clean as clean_ops
from ..operators import explain
from ..operators import features as feat
from ..operators import forecasting
from ..operators import metrics
from ..operators import models
from ..operators import neighbours
from ..operators import profession
from ..operators import skills
from ..session import ensure_checkpoint_dir, new_run_dir
from ..sources import current, landing
from ..sources.tables import read_table, title_rules
from ..sources.writer import write_and_reload, write_table
from . import inputs

TFIDF_FEATURES = 50
VACANCY_BASE = ["skills_count", "experience_clean_encoded", "city_clean_encoded", "schedule_encoded",
                "employment_encoded", "experience_level", "is_junior", "is_senior"]


# ---------------------------------------------------------------- demand table

def demand_table(spark: SparkSession, folder: str, n_test_weeks: int = 4) -> DataFrame:
    """Weekly model rows with the 24 features, the index label and a train/test tag (checkpointed)."""
    ensure_checkpoint_dir(spark)
    return model_rows(inputs.weekly(spark, folder), n_test_weeks)


def model_rows(weekly: DataFrame, n_test_weeks: int = 4) -> DataFrame:
    """``demand_table`` of weekly rows that are at hand."""
    table = demand_ops.temporal_split(demand_ops.demand_features(weekly), n_test_weeks)
    table = table.withColumns({
        "label": F.col("demand_index"),
        "row_key": F.concat_ws("|", "year_week", "skill"),
    })
    return models.assemble(table, demand_ops.DEMAND_FEATURES).checkpoint()


def _split(table: DataFrame):
    return table.where(F.col("split") == "train"), table.where(F.col("split") == "test")


def _rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


REGRESSION_SCHEMA = ("model string, test_weeks int, train_r2 double, test_r2 double, train_mae double, "
                     "test_mae double, test_rmse double, test_mape double")


def _regression_rows(fits: dict, n_test_weeks: int) -> list[dict]:
    return [{"model": name, "test_weeks": n_test_weeks, "train_r2": tr["r2"], "test_r2": te["r2"],
             "train_mae": tr["mae"], "test_mae": te["mae"], "test_rmse": te["rmse"], "test_mape": te["mape"]}
            for name, (_, tr, te) in fits.items()]


def demand_regression(spark: SparkSession, folder: str, n_test_weeks: int = 4) -> DataFrame:
    """Fit ridge, forest and boosting on the demand index; save the best model and the metrics report."""
    train, test = _split(demand_table(spark, folder, n_test_weeks))
    fits = models.fit_regressors(train, test)
    rows = _regression_rows(fits, n_test_weeks)
    best = max(rows, key=lambda r: (r["test_r2"] if r["test_r2"] is not None else float("-inf")))
    run = new_run_dir(spark, "demand_regression")
    models.save_model(fits[best["model"]][0], demand_ops.DEMAND_FEATURES, f"{run}/best_model")
    report = _rows(spark, rows, REGRESSION_SCHEMA)
    write_table(report.coalesce(1), f"{run}/model_metrics", fmt="csv")
    return report


def _gbt_demand(spark: SparkSession, folder: str):
    train, _ = _split(demand_table(spark, folder))
    model = models.regressor("gradient_boosting", train).fit(train)
    return model, train


def feature_importance(spark: SparkSession, folder: str, top_n: int = 20) -> DataFrame:
    model, _ = _gbt_demand(spark, folder)
    rows = models.feature_importance(model, demand_ops.DEMAND_FEATURES, top_n)
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def tree_shapley(spark: SparkSession, folder: str) -> DataFrame:
    """Exact TreeSHAP values of the boosted demand model on every training row."""
    model, train = _gbt_demand(spark, folder)
    return explain.tree_shapley(model, train, demand_ops.DEMAND_FEATURES)


def shapley_summary(spark: SparkSession, folder: str, max_display: int = 20) -> DataFrame:
    return explain.shapley_summary(tree_shapley(spark, folder), max_display)


def model_shapley(spark: SparkSession, folder: str, name: str = "ridge") -> DataFrame:
    """Shapley values of a demand model against a 100-row training background.

    A linear model has a closed form; for any other, feature orders are sampled.
    """
    train, _ = _split(demand_table(spark, folder))
    model = models.regressor(name, train).fit(train)
    background = explain.background_sample(train, 100)
    if not hasattr(model, "coefficients"):
        return explain.sampled_shapley(model, train, background, demand_ops.DEMAND_FEATURES)
    return explain.linear_shapley(model, train, background, demand_ops.DEMAND_FEATURES)


def time_series_cv(spark: SparkSession, folder: str, folds: int = 5,
                   names=("ridge", "random_forest", "gradient_boosting")) -> DataFrame:
    """Expanding-window folds cut by week: fold i trains on weeks before block i, tests on block i."""
    rows = weekly_folds(demand_table(spark, folder), folds, names)
    return spark.createDataFrame(rows, "model string, fold int, r2 double, r2_std double")


def weekly_folds(table: DataFrame, folds: int, names) -> list[dict]:
    """Scores of every model and fold, then their mean and deviation as fold -1; all fits are independent."""
    weeks = [(r["year"], r["week"]) for r in table.select("year", "week").distinct().orderBy("year", "week").collect()]
    size = len(weeks) // (folds + 1)
    first = len(weeks) - size * folds

    def score(name: str, fold: int) -> float | None:
        start = first + (fold - 1) * size
        lo, hi = weeks[start], weeks[start + size - 1]
        wk = F.col("year") * 100 + F.col("week")
        train = table.where(wk < lo[0] * 100 + lo[1])
        test = table.where((wk >= lo[0] * 100 + lo[1]) & (wk <= hi[0] * 100 + hi[1]))
        return models.regression_scores(models.regressor(name, train).fit(train), test)["r2"]

    found = models.run_together([partial(score, name, fold) for name in names for fold in range(1, folds + 1)])
    rows = []
    for n, name in enumerate(names):
        scores = found[n * folds : (n + 1) * folds]
        rows += [{"model": name, "fold": i, "r2": r2, "r2_std": None} for i, r2 in enumerate(scores, 1)]
        valid = [s for s in scores if s is not None]
        mean = sum(valid) / len(valid) if valid else None
        std = (sum((s - mean) ** 2 for s in valid) / len(valid)) ** 0.5 if valid else None
        rows.append({"model": name, "fold": -1, "r2": mean, "r2_std": std})
    return rows


def compare_regressors(spark: SparkSession, folder: str) -> DataFrame:
    table = demand_table(spark, folder)
    fits = models.fit_regressors(*_split(table))
    cv = {r["model"]: r["r2"] for r in weekly_folds(table, 5, models.REGRESSORS) if r["fold"] == -1}
    rows = sorted(
        ({"model": n, "train_r2": tr["r2"], "test_r2": te["r2"], "train_mae": tr["mae"], "test_mae": te["mae"],
          "test_rmse": te["rmse"], "cv_mean_r2": cv.get(n)} for n, (_, tr, te) in fits.items()),
        key=lambda r: (-(r["test_r2"] if r["test_r2"] is not None else float("-inf")), r["model"]),
    )
    for i, r in enumerate(rows):
        r["rank"] = i + 1
    return spark.createDataFrame(rows, "model string, train_r2 double, test_r2 double, train_mae double, "
                                       "test_mae double, test_rmse double, cv_mean_r2 double, rank int").select(
        "model", "rank", "train_r2", "test_r2", "train_mae", "test_mae", "test_rmse", "cv_mean_r2")


def demand_level_classifier(spark: SparkSession, folder: str, n_test_weeks: int = 4) -> DataFrame:
    """Classify the weekly demand level; write the report and the best model's confusion matrix."""
    table = demand_table(spark, folder, n_test_weeks).withColumns({
        "label_index": F.col("demand_level").cast("double"),
        "level": F.col("demand_level").cast("string"),
    })
    train, test = _split(table)
    labels = [str(i) for i in range(5)]
    fits = models.fit_classifiers(train, test, labels, "level")
    rows = [{"model": n, "accuracy": round(te["accuracy"], 4), "f1_weighted": round(te["f1_weighted"], 4)}
            for n, (_, _, te, _) in fits.items()]
    best = max(rows, key=lambda r: r["accuracy"])["model"]
    run = new_run_dir(spark, "demand_level_classifier")
    report = spark.createDataFrame(rows, "model string, accuracy double, f1_weighted double")
    write_table(report.coalesce(1), f"{run}/classification_report", fmt="csv")
    write_table(metrics.confusion_matrix(fits[best][3]).coalesce(1), f"{run}/confusion_matrix", fmt="csv")
    return report


# --------------------------------------------------------------- vacancy table

def vacancy_table(spark: SparkSession, folder: str, labeled_only: bool = True, seed: int = 42) -> tuple[DataFrame, list, list]:
    """Per-vacancy model rows: skill flags, TF-IDF, codes, experience flags; label and split.

    Returns (table, feature names, class labels).  Vocabularies are fitted
    on labeled rows.  The table is checkpointed because several fits reuse it.
    """
    ensure_checkpoint_dir(spark)
    split_key = ["vacancy_id", "fetched_at", "title", "salary", "city", "employer", "clean_text"]
    # Vocabularies, codes and the split each read these rows again.
    ws = inputs.stored_skills(spark, folder, *split_key, *profession.INPUTS, "salary_numeric", "text_length", "word_count")
    labeled = ws.where(F.col("job_category").isNotNull() & (F.col("job_category") != ""))
    base = labeled if labeled_only else ws
    vocab = feat.top_skill_vocabulary(labeled, 30)
    tf_vocab, _ = feat.tfidf_vocabulary(labeled, max_features=TFIDF_FEATURES)
    rows = feat.skill_flags(base, vocabulary=vocab)
    rows = feat.experience_features(feat.label_encode(rows, ["experience_clean", "city_clean", "schedule", "employment"]))
    rows = feat.tfidf_dense(rows, tf_vocab).withColumn("tfidf_vec", array_to_vector("tfidf"))
    rows = feat.stratified_split(rows, "job_category", 0.2, seed, key_columns=split_key)
    flag_cols = [feat.flag_name(s) for s in vocab]
    cols = ["skills_count", *flag_cols, "tfidf_vec", "experience_clean_encoded", "city_clean_encoded",
            "schedule_encoded", "employment_encoded", "experience_level", "is_junior", "is_senior"]
    names = ["skills_count", *flag_cols, *[f"tfidf_{t}" for t, _ in tf_vocab], "experience_clean_encoded",
             "city_clean_encoded", "schedule_encoded", "employment_encoded", "experience_level", "is_junior",
             "is_senior"]
    table = models.assemble(rows, cols).withColumn("row_key", F.concat_ws("|", F.col("vacancy_id").cast("string"),
                                                                          F.xxhash64(*split_key).cast("string")))
    indexed, indexer = models.index_labels(table.select(
        "row_key", "vacancy_id", "job_category", "split", "features", "salary_numeric", "experience_level",
        "text_length", "word_count"
    ), "job_category")
    return indexed.checkpoint(), names, list(indexer.labels)


CLASSIFICATION_SCHEMA = "model string, accuracy double, f1_weighted double"


def profession_classifier(spark: SparkSession, folder: str, names=models.CLASSIFIERS) -> DataFrame:
    table, _, labels = vacancy_table(spark, folder)
    train, test = _split(table)
    fits = models.fit_classifiers(train, test, labels, "job_category", names)
    return spark.createDataFrame(
        [{"model": n, "accuracy": round(te["accuracy"], 4), "f1_weighted": round(te["f1_weighted"], 4)}
         for n, (_, _, te, _) in fits.items()], CLASSIFICATION_SCHEMA)


def score_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the logistic profession model on labeled rows, save it, and score every vacancy row."""
    table, names, labels = vacancy_table(spark, folder, labeled_only=False)
    train, _ = _split(table.where(F.col("label_index").isNotNull()))
    model = models.classifier("logistic", train.count()).fit(train)
    run = new_run_dir(spark, "score_vacancies")
    model.write().save(f"{run}/profession_model")
    scored = models.probabilities(model, table, labels)
    return scored.select("vacancy_id", F.col("prediction_name").alias("prediction"), "probabilities")


def score_search_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the profession model, save it, load it back, and predict the profession of every landed search item."""
    path = new_run_dir(spark, "score_search_hits") + "/profession_pipeline"
    profession.fit_profession_pipeline(inputs.with_skills(spark, folder)).write().save(path)
    rules = title_rules(read_table(spark, folder, "title_rules"))
    items = clean_ops.clean_vacancies(landing.flatten_search_hits(read_table(spark, folder, "search_hits"), rules))
    scored = profession.score(models.load_model(path), skills.extract_skills(items, inputs.terms(spark, folder)))
    return scored.select("page_id", "position", "vacancy_id", F.col("predicted").alias("prediction"), "probability")


def next_week_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Every skill's demand index in the coming week; stores the forecasts, the trial and the model."""
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "next_week_demand")
    indexed = write_and_reload(inputs.indexed(spark, folder), "next_week_demand", "demand_index", run)
    forecasts, trial, model = forecasting.forecast_next_week(indexed)
    models.save_model(model, forecasting.INPUTS, f"{run}/model")
    forecasts = write_and_reload(forecasts, "next_week_demand", "forecasts", run)
    # The trial is a single row.
    return forecasts.crossJoin(F.broadcast(write_and_reload(trial, "next_week_demand", "trial", run)))


def stratified_cv(spark: SparkSession, folder: str, folds: int = 5, names=("logistic",)) -> DataFrame:
    """Stratified folds of all labeled vacancies; weighted F1 per fold plus mean and deviation."""
    table, _, labels = vacancy_table(spark, folder)
    return cross_validate(spark, table, labels, folds, names)


def fold_score(folded: DataFrame, fold: int, labels: list[str], name: str, params: dict | None = None) -> float:
    """Weighted F1 on one fold of a classifier fitted on all others."""
    fit_rows = folded.where(F.col("fold") != fold)
    n = fit_rows.count()
    model = models.classifier(name, n, params=params).fit(models.compact(fit_rows, n))
    return models.class_scores(model, folded.where(F.col("fold") == fold), labels, "job_category")[0]["f1_weighted"]


def fold_scores(folded: DataFrame, fits: dict, labels: list[str], folds: int, names) -> dict[str, list[float]]:
    """Weighted F1 of every model on the fold that it has not seen."""
    def score(name: str, fold: int) -> float:
        return models.class_scores(fits[name, fold], folded.where(F.col("fold") == fold), labels, "job_category")[0]["f1_weighted"]

    found = models.run_together([partial(score, name, fold) for name in names for fold in range(folds)])
    return {name: found[i * folds : (i + 1) * folds] for i, name in enumerate(names)}


def mean_and_deviation(scores: list[float]) -> tuple[float, float]:
    mean = sum(scores) / len(scores)
    return mean, (sum((s - mean) ** 2 for s in scores) / len(scores)) ** 0.5


def cross_validate(spark: SparkSession, table: DataFrame, labels: list[str], folds: int, names) -> DataFrame:
    """Fit each named classifier on every fold's complement and score it on the fold."""
    folded = feat.stratified_folds(table, "job_category", folds, 42, key_columns=["row_key"]).checkpoint()
    fits = models.fit_without(folded, len(labels), range(folds), names)
    rows = []
    for name, scores in fold_scores(folded, fits, labels, folds, names).items():
        rows += [(name, k + 1, score, None) for k, score in enumerate(scores)]
        rows.append((name, -1, *mean_and_deviation(scores)))
    return spark.createDataFrame(rows, "model string, fold int, f1_weighted double, f1_std double")


def compare_classifiers(spark: SparkSession, folder: str, names=models.CLASSIFIERS, folds: int = 5) -> DataFrame:
    """Rank classifiers by test F1; the models of all training rows and of every fold are fitted together."""
    table, _, labels = vacancy_table(spark, folder)
    train, test = _split(table)
    folded = feat.stratified_folds(train, "job_category", folds, 42, key_columns=["row_key"]).checkpoint()
    fits = models.fit_without(folded, len(labels), [None, *range(folds)], names)
    by_fold = fold_scores(folded, fits, labels, folds, names)
    rows = []
    for name in names:
        seen, unseen = (models.class_scores(fits[name, None], part, labels, "job_category")[0] for part in (folded, test))
        rows.append((name, seen["accuracy"], unseen["accuracy"], seen["f1_weighted"], unseen["f1_weighted"], *mean_and_deviation(by_fold[name])))
    rows.sort(key=lambda row: (-row[4], row[0]))
    return spark.createDataFrame(
        [(name, rank, *scores) for rank, (name, *scores) in enumerate(rows, 1)],
        "model string, rank int, train_accuracy double, test_accuracy double, train_f1 double, test_f1 double, cv_mean double, cv_std double",
    )


def skill_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """k-means on standardized skill profiles, k by the elbow; write the k-means report."""
    named = models.cluster_skills(demand_ops.skill_profiles(inputs.levels(spark, folder)))
    run = new_run_dir(spark, "skill_clusters")
    write_table(named.coalesce(1), f"{run}/kmeans_skills", fmt="csv")
    return named


SALARY_FEATURES = ["skills_count", "experience_level", "is_junior", "is_senior", "city_clean_encoded",
                   "schedule_encoded", "employment_encoded", "text_length", "word_count"]


def salary_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge and forest salary models on rows with a salary; features exclude anything salary-derived."""
    ensure_checkpoint_dir(spark)
    split_key = ["vacancy_id", "fetched_at", "title", "salary", "clean_text"]
    ws = inputs.stored_skills(
        spark, folder, *split_key, *profession.INPUTS, "salary_numeric", "text_length", "word_count"
    ).where(F.col("salary_numeric").isNotNull())
    vocab = feat.top_skill_vocabulary(ws, 30)
    rows = feat.experience_features(feat.label_encode(feat.skill_flags(ws, vocabulary=vocab),
                                                      ["city_clean", "schedule", "employment"]))
    cols = SALARY_FEATURES + [feat.flag_name(s) for s in vocab]
    rows = feat.stratified_split(rows, "job_category", 0.2, 42, key_columns=split_key)
    table = models.assemble(rows.withColumn("label", F.col("salary_numeric")), cols).checkpoint()
    train, test = _split(table)
    fits = models.fit_regressors(train, test, ["ridge", "random_forest"])
    return spark.createDataFrame([
        {"model": n, "test_r2": te["r2"], "test_mae": te["mae"], "test_rmse": te["rmse"], "test_mape": te["mape"]}
        for n, (_, _, te) in fits.items()
    ], "model string, test_r2 double, test_mae double, test_rmse double, test_mape double")


DEFAULT_GRIDS = {
    "random_forest": {"numTrees": [50, 100, 200], "maxDepth": [5, 10, 30]},
    "logistic": {"regParam": [0.0001, 0.001, 0.01, 0.1]},
    "gradient_boosting": {"maxIter": [50, 100], "maxDepth": [3, 5]},
}


def tune_forest(folded: DataFrame, labels: list[str], settings: list[dict], cv: int) -> list[float]:
    """Mean weighted F1 of every forest setting.

    The first trees of a forest are a smaller forest.  So for each fold and
    each choice of the other parameters only the largest forest is grown, in
    parts that end where a smaller one does.
    """
    other_of = lambda s: json.dumps({k: v for k, v in s.items() if k != "numTrees"}, sort_keys=True)
    others = dict.fromkeys(map(other_of, settings))
    parts = models.forest_parts([s["numTrees"] for s in settings])
    sizes = [sum(parts[: i + 1]) for i in range(len(parts))]
    grown = [(other, fold) for other in others for fold in range(cv)]
    fits = models.run_together([
        partial(models.fit_forest_part, folded.where(F.col("fold") != fold), trees, i, json.loads(other))
        for other, fold in grown for i, trees in enumerate(parts)
    ])

    def score(number: int) -> dict:
        other, fold = grown[number]
        forest = models.JoinedForests(fits[number * len(parts) : (number + 1) * len(parts)])
        unseen = folded.where(F.col("fold") == fold).select("job_category", "features")
        votes = forest.votes(unseen).drop("features").checkpoint()
        return {
            (other, size, fold): models.prediction_scores(votes.withColumn("prediction", forest.prediction(i + 1)), labels, "job_category")[0]["f1_weighted"]
            for i, size in enumerate(sizes)
        }

    found = {key: f1 for scores in models.run_together([partial(score, i) for i in range(len(grown))]) for key, f1 in scores.items()}
    return [sum(found[other_of(s), s["numTrees"], fold] for fold in range(cv)) / cv for s in settings]


def tune_classifier(spark: SparkSession, folder: str, model: str = "random_forest", grid: dict | None = None,
                    search: str = "grid", n_iter: int = 10, cv: int = 3, seed: int = 42) -> DataFrame:
    """Grid or seeded random search by mean weighted F1 over stratified folds.

    The best setting is fitted again on all training rows and stored.
    """
    import itertools
    import random

    grid = grid or DEFAULT_GRIDS[model]
    keys = sorted(grid)
    settings = [dict(zip(keys, values)) for values in itertools.product(*[grid[k] for k in keys])]
    if search == "random" and len(settings) > n_iter:
        settings = random.Random(seed).sample(settings, n_iter)
    table, _, labels = vacancy_table(spark, folder)
    train, _ = _split(table)
    folded = feat.stratified_folds(train, "job_category", cv, seed, key_columns=["row_key"]).checkpoint()
    if model == "random_forest" and "numTrees" in grid:
        means = tune_forest(folded, labels, settings, cv)
    else:
        scores = models.run_together([partial(fold_score, folded, k, labels, model, params) for params in settings for k in range(cv)])
        means = [sum(scores[i * cv : (i + 1) * cv]) / cv for i in range(len(settings))]
    best = max(range(len(settings)), key=lambda i: (means[i], -i))
    n = train.count()
    refit = models.classifier(model, n, params=settings[best]).fit(models.compact(train, n))
    refit.write().save(new_run_dir(spark, "tune_classifier") + "/best_model")
    return spark.createDataFrame(
        [(model, json.dumps(params, sort_keys=True), means[i], i == best) for i, params in enumerate(settings)],
        "model string, params string, mean_f1 double, is_best boolean")


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Train and validation scores at growing nested training sizes, mean and deviation over folds.

    Regression: ridge on the demand table, R², 8 sizes from 0.2, 3 folds.
    Classification: logistic on the vacancy table, weighted F1, 10 sizes from 0.1, 5 folds.
    """
    out = []

    def run(table, model_name, n_folds, sizes, score, fit_of, key):
        ranked = table.withColumn("__u", F.xxhash64(F.lit(42), F.col(key)))
        folded = ranked.withColumn("fold", F.pmod(F.col("__u"), F.lit(n_folds)).cast("int")).checkpoint()
        per_size = {}
        for k in range(n_folds):
            pool = folded.where(F.col("fold") != k)
            val = folded.where(F.col("fold") == k)
            # Nested subsets: rows whose seeded rank within their fold falls
            # below a growing cut.  The rank is bucketed by hash, so no fold
            # is sorted in one task; it is stored once for all sizes.
            ordered = feat.seeded_rank(pool, "fold", 42, key_columns=[key]).withColumn(
                "__q", F.when(F.col("__m") > 1, (F.col("__rank") - 1) / (F.col("__m") - 1)).otherwise(F.lit(0.0))
            ).drop("__rank", "__m", "__cls").checkpoint()

            def measure(frac):
                sub = ordered.where(F.col("__q") <= frac)
                model = fit_of(sub)
                return sub.count(), score(model, sub), score(model, val)

            for frac, scores in zip(sizes, models.run_together([partial(measure, frac) for frac in sizes])):
                per_size.setdefault(frac, []).append(scores)
        for frac, vals in per_size.items():
            tr = [v[1] for v in vals]
            va = [v[2] for v in vals]
            mean = lambda xs: sum(xs) / len(xs)
            std = lambda xs: (sum((x - mean(xs)) ** 2 for x in xs) / len(xs)) ** 0.5
            out.append({"model": model_name, "train_size": int(round(mean([v[0] for v in vals]))),
                        "train_mean": mean(tr), "train_std": std(tr), "val_mean": mean(va), "val_std": std(va)})

    demand = demand_table(spark, folder)
    run(demand, "ridge", 3, [0.2 + i * 0.8 / 7 for i in range(8)],
        lambda m, d: models.regression_scores(m, d)["r2"],
        lambda d: models.regressor("ridge", d).fit(d), "row_key")
    vac, _, labels = vacancy_table(spark, folder)
    run(vac, "logistic", 5, [0.1 + i * 0.9 / 9 for i in range(10)],
        lambda m, d: models.class_scores(m, d, labels, "job_category")[0]["f1_weighted"],
        lambda d: models.classifier("logistic", 1000).fit(d), "row_key")
    return spark.createDataFrame(out, "model string, train_size bigint, train_mean double, train_std double, "
                                      "val_mean double, val_std double")


def svm_classifier(spark: SparkSession, folder: str, n_components: int = 200, gamma: float | None = None) -> DataFrame:
    """Kernel-approximating SVM: random Fourier features, one-vs-rest linear SVMs, softmax of margins.

    The Fourier map (Rahimi and Recht 2007) runs as an Arrow-batched pandas
    function; the SVMs train in MLlib.  The test rows are stored with their
    predicted class and the probability of every class.
    """
    from pyspark.ml.functions import vector_to_array

    from ..session import ship_package

    ship_package(spark)
    table, names, labels = vacancy_table(spark, folder)
    dim = len(names)
    gamma = gamma or 1.0 / dim
    rng = np.random.default_rng(42)
    w = rng.normal(scale=np.sqrt(2 * gamma), size=(dim, n_components))
    b = rng.uniform(0, 2 * np.pi, size=n_components)
    shared = spark.sparkContext.broadcast((w, b))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def fourier(x: pd.Series) -> pd.Series:
        wm, bv = shared.value
        mat = np.vstack(x.to_numpy())
        z = np.sqrt(2.0 / wm.shape[1]) * np.cos(mat @ wm + bv)
        return pd.Series(list(z))

    mapped = table.withColumn("features", array_to_vector(fourier(vector_to_array("features")))).checkpoint()
    train, test = _split(mapped)
    model = models.classifier("svm", train.count()).fit(train)
    predicted = models.with_class_names(model.transform(test), labels).select(
        "vacancy_id", "job_category", "predicted",
        models.margin_probabilities(vector_to_array("rawPrediction"), labels).alias("probabilities"),
    )
    write_table(predicted, new_run_dir(spark, "svm_classifier") + "/predictions")
    scores, _ = models.class_scores(model, test, labels, "job_category")
    return spark.createDataFrame([{"model": "svm", "accuracy": round(scores["accuracy"], 4),
                                   "f1_weighted": round(scores["f1_weighted"], 4)}], CLASSIFICATION_SCHEMA)


def knn_classifier_exact(spark: SparkSession, folder: str, n_flags: int = 30) -> DataFrame:
    """The profession that the five most similar other vacancies have, by their commonest skills."""
    latest = clean_ops.clean_vacancies(current.merge_latest(spark, new_run_dir(spark, "knn_classifier") + "/current", read_table(spark, folder, "postings")))
    named = write_and_reload(
        skills.extract_skills(latest, inputs.terms(spark, folder)).select("vacancy_id", "job_category", "skills"), "knn_classifier", "skills"
    )
    vocabulary = feat.top_skill_vocabulary(named, n_flags)
    rows = named.select(
        F.col("vacancy_id").alias("id"), F.col("job_category").alias("own_label"),
        F.when(F.col("job_category") != "", F.col("job_category")).alias("label"), neighbours.bit_pattern("skills", vocabulary).alias("pattern"),
    )
    return neighbours.vote(rows, len(vocabulary)).select(F.col("id").alias("vacancy_id"), F.col("own_label").alias("label"), "prediction", "votes", "farthest")


def vacancy_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features vector, label and split of every vacancy row, with or without a label."""
    table, _, _ = vacancy_table(spark, folder, labeled_only=False)
    return table.select("vacancy_id", "job_category", "split", "features")


def forecast_backtest(spark: SparkSession, folder: str, n_test: int = 4) -> DataFrame:
    """Each skill's last rows held out: persistence, 4-row mean, ARIMA and a boosting regressor."""
    from ..operators import timeseries as ts

    table = demand_table(spark, folder)
    tagged = ts.holdout(table, n_test, 6).checkpoint()
    train = tagged.where(~F.col("is_test"))
    gb = models.regressor("gradient_boosting", train).fit(train)
    gb_scores = gb.transform(tagged.where(F.col("is_test"))).groupBy("skill").agg(
        F.round(F.avg(F.abs(F.col("label") - F.col("prediction"))), 5).alias("mae_gb"),
        F.round(F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))), 5).alias("rmse_gb"),
    )
    base = ts.backtest_baselines(table.select("skill", "year", "week", "demand_index"), n_test)
    ar = ts.backtest_arima(table.select("skill", "year", "week", "demand_index"), n_test)
    return base.join(ar, "skill", "left").join(gb_scores, "skill", "left").select(
        "skill", "n_train", "n_test", "mae_persistence", "rmse_persistence", "mae_ma4", "rmse_ma4",
        "arima_order", "mae_arima", "rmse_arima", "arima_aic", "mae_gb", "rmse_gb",
    )


def skill_detail(spark: SparkSession, folder: str, skill: str | None = None) -> DataFrame:
    """One skill's trend row with its baseline backtest errors (default: the top skill)."""
    from ..operators import timeseries as ts

    levels = inputs.levels(spark, folder).checkpoint()
    trends = demand_ops.skill_trends(levels)
    if skill is None:
        top = demand_ops.top_skills(levels, 1).collect()
        skill = top[0]["skill"] if top else ""
    back = ts.backtest_baselines(levels).select("skill", "mae_persistence", "mae_ma4")
    return trends.where(F.col("skill") == skill).join(back, "skill", "left").select(
        "skill", "total_vacancies", "avg_weekly_vacancies", "avg_salary", "high_demand_weeks",
        "mae_persistence", "mae_ma4",
    )


def skill_training_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole training job: reports, graph files, models and forecasts under one run folder.

    Returns one row per written output with its row count.
    """
    from ..operators import graph
    from ..operators import timeseries as ts

    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "skill_training_run")
    outputs = []

    def store(name, df, fmt="parquet"):
        write_table(df, f"{run}/{name}", fmt=fmt)
        outputs.append((name, spark.read.format(fmt).load(f"{run}/{name}").count() if fmt != "csv"
                        else spark.read.option("header", True).csv(f"{run}/{name}").count()))

    from ..operators import skills as skill_ops

    kept = [c for c in skill_ops.MENTION_COLUMNS if c != "skill"]
    ws = inputs.stored_skills(spark, folder, *kept, "skills")
    weekly = demand_ops.weekly_demand(skill_ops.skill_mentions(ws)).checkpoint()
    levels = demand_ops.demand_level(demand_ops.demand_index(weekly)).checkpoint()
    store("weekly_demand", weekly)
    store("skill_trends", demand_ops.skill_trends(levels).coalesce(1), "csv")
    nodes = graph.skill_nodes(ws.select("skills"), 5).checkpoint()
    edges = graph.skill_edges(ws.select("skills"), 5).checkpoint()
    merged = graph.merge_communities(graph.greedy_modularity(nodes, edges))
    store("graph_nodes", nodes.join(merged, "skill").select(
        F.col("skill").alias("id"), F.col("skill").alias("label"), "size", F.col("community").alias("group")), "json")
    store("graph_links", edges, "json")
    store("adf_results", ts.stationarity(weekly).coalesce(1), "csv")
    store("forecasts", ts.forecast_arima(weekly))
    train, test = _split(model_rows(weekly))
    fits = models.fit_regressors(train, test)
    rows = _regression_rows(fits, 4)
    best = max(rows, key=lambda r: r["test_r2"] if r["test_r2"] is not None else float("-inf"))
    models.save_model(fits[best["model"]][0], demand_ops.DEMAND_FEATURES, f"{run}/best_model")
    store("model_metrics", spark.createDataFrame(rows, REGRESSION_SCHEMA).coalesce(1), "csv")
    return spark.createDataFrame(outputs, "output string, rows bigint")
