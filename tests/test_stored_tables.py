"""Jobs on tables stored as folders, scores for every vacancy, and the order of stored reports."""

import pytest

from skillpulse.operators import features, metrics, models
from skillpulse.plans import demand, ingest
from skillpulse.plans import models as model_jobs


def test_streams_read_a_table_of_part_files(spark, smoke_dir, scratch):
    for name in ("postings", "skill_terms", "title_rules", "search_hits"):
        table = spark.read.parquet(f"{smoke_dir}/{name}.parquet")
        table.repartition(4).write.parquet(f"{scratch}/{name}.parquet")
    parts = ingest.stream_skill_mentions(spark, scratch)
    assert parts.count() == ingest.stream_skill_mentions(spark, smoke_dir).count() > 0
    assert ingest.stream_landing(spark, scratch).count() == ingest.stream_landing(spark, smoke_dir).count() > 0


def test_missing_labels_add_no_class(spark):
    rows = spark.createDataFrame([("b",), ("a",), (None,), ("",), ("b",)], "label string")
    indexed, model = models.index_labels(rows, "label")
    assert list(model.labels) == ["a", "b"]
    assert sorted((r.label or "", r.label_index) for r in indexed.where("label_index IS NOT NULL").collect()) == [("a", 0.0), ("b", 1.0), ("b", 1.0)]
    assert indexed.count() == 5 and indexed.schema["label_index"].metadata["ml_attr"]["vals"] == ["a", "b"]


def test_confusion_matrix_fills_pairs_never_seen(spark):
    rows = spark.createDataFrame([("a", "a"), ("a", "b"), ("c", "a")], "label string, prediction string")
    counts = {(r.actual, r.predicted): r["count"] for r in metrics.confusion_matrix(rows).collect()}
    assert len(counts) == 9 and counts["a", "b"] == counts["c", "a"] == counts["a", "a"] == 1 and sum(counts.values()) == 3


def test_skill_trends_keep_their_order(spark, smoke_dir):
    totals = [r.total_vacancies for r in demand.skill_trends(spark, smoke_dir).collect()]
    assert totals == sorted(totals, reverse=True)


def test_every_clean_vacancy_has_features(spark, smoke_dir):
    features = model_jobs.vacancy_features(spark, smoke_dir)
    clean = demand.clean_vacancies(spark, smoke_dir)
    assert features.count() == clean.count()
    assert features.where("job_category IS NULL OR job_category = ''").count() > 0


def plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_salary_models_learn_from_stored_vacancies(spark, smoke_dir, monkeypatch):
    class Fitted(Exception):
        pass

    def stop(rows, *args, **kwargs):
        raise Fitted(plan(rows))

    monkeypatch.setattr(features, "top_skill_vocabulary", stop)
    with pytest.raises(Fitted) as found:
        model_jobs.salary_regression(spark, smoke_dir)
    assert "regexp_replace" not in str(found.value)


def test_weekly_folds_score_each_block_of_later_weeks(spark):
    rows = [(2024, week, float(week + skill), float(week + skill) / 50) for week in range(1, 13) for skill in range(6)]
    table = models.assemble(spark.createDataFrame(rows, "year int, week int, x double, label double"), ["x"]).cache()
    found = model_jobs.weekly_folds(table, 3, ["ridge"])
    assert [r["fold"] for r in found] == [1, 2, 3, -1]
    scores = [r["r2"] for r in found]
    assert scores[3] == pytest.approx(sum(scores[:3]) / 3) and min(scores) > 0.5
