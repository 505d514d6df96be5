import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skillpulse.operators import features as feat


def test_stratified_split_exact_counts(spark):
    rows = [(i, "big") for i in range(103)] + [(1000 + i, "small") for i in range(7)] + [(2000, None)] * 3
    df = spark.createDataFrame(rows, "vacancy_id long, job_category string")
    split = feat.stratified_split(df, "job_category", 0.2, 42)
    counts = Counter((r["job_category"], r["split"]) for r in split.collect())
    assert counts[("big", "test")] == round(0.2 * 103)
    assert counts[("small", "test")] == round(0.2 * 7)
    assert counts[(None, "test")] == round(0.2 * 3)
    again = Counter((r["job_category"], r["split"]) for r in feat.stratified_split(df, "job_category", 0.2, 42).collect())
    assert again == counts


def test_folds_spread_each_class(spark):
    df = spark.createDataFrame([(i, "c" if i % 3 else "d") for i in range(50)], "vacancy_id long, job_category string")
    folds = feat.stratified_folds(df, "job_category", 5, 42).collect()
    for cls in ["c", "d"]:
        per = Counter(r["fold"] for r in folds if r["job_category"] == cls)
        assert max(per.values()) - min(per.values()) <= 1


def test_tfidf_matches_direct_computation(spark):
    docs = ["python sql python", "sql java", "python java sql", "go", "python sql", "java go go"]
    df = spark.createDataFrame(list(enumerate(docs)), "vacancy_id long, clean_text string")
    vocab, n = feat.tfidf_vocabulary(df, max_features=5, min_df=2, max_df=0.95)
    weights = feat.with_tfidf_weights(df, vocab).select("vacancy_id", F.explode("__tfidf").alias("e")).collect()
    got = {(r["vacancy_id"], r["e"]["term"]): r["e"]["weight"] for r in weights}
    # Direct computation of the same definition.
    toks = [re.findall(r"\b\w\w+\b", d) for d in docs]
    terms = [t + [f"{a} {b}" for a, b in zip(t, t[1:])] for t in toks]
    df_count = Counter(x for t in terms for x in set(t))
    tf_total = Counter(x for t in terms for x in t)
    kept = [x for x in df_count if 2 <= df_count[x] <= 0.95 * n]
    top = sorted(kept, key=lambda x: (-tf_total[x], x))[:5]
    idf = {x: math.log((1 + n) / (1 + df_count[x])) + 1 for x in top}
    assert sorted(v for v, _ in vocab) == sorted(top)
    for i, t in enumerate(terms):
        c = Counter(x for x in t if x in idf)
        raw = {x: c[x] * idf[x] for x in c}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for x, v in raw.items():
            assert got[(i, x)] == pytest.approx(v / norm)
        assert sum(1 for k in got if k[0] == i) == len(raw)


def test_label_encode_and_one_hot(spark):
    df = spark.createDataFrame([(1, "b", "x"), (2, None, "y"), (3, "", "x")],
                               "vacancy_id long, experience_clean string, schedule string")
    enc = {r["vacancy_id"]: r["experience_clean_encoded"] for r in feat.label_encode(df, ["experience_clean"]).collect()}
    assert enc == {3: 0, 1: 1, 2: 2}
    oh = feat.one_hot(df, ["experience_clean"]).collect()
    assert len(oh) == 6 and sum(r["flag"] for r in oh if r["vacancy_id"] == 2) == 0


def test_scale_numeric_constant_and_median(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, None, 5.0), (3, 3.0, 5.0)], "vacancy_id long, a double, b double")
    rows = {r["vacancy_id"]: r for r in feat.scale_numeric(df, ["a", "b"]).collect()}
    assert rows[2]["a_scaled"] == pytest.approx(0.0) and rows[1]["b_scaled"] == 0.0
    assert rows[1]["a_scaled"] == pytest.approx(-(1.5 ** 0.5))


def test_experience_levels(spark):
    df = spark.createDataFrame([("Unknown",), ("6+ years",), ("No experience",)], "experience_clean string")
    rows = [tuple(r) for r in feat.experience_features(df).select("experience_level", "is_junior", "is_senior").collect()]
    assert rows == [(-1, 1, 0), (3, 0, 1), (0, 1, 0)]


def test_seeded_rank_equals_window_rank_by_seeded_hash(spark):
    from pyspark.sql import Window

    df = spark.createDataFrame([(f"k{i}", i % 3) for i in range(300)], "row_key string, fold int")
    ranked = feat.seeded_rank(df, "fold", 42, key_columns=["row_key"], bucket_bits=3)
    got = {r["row_key"]: (r["__rank"], r["__m"]) for r in ranked.collect()}
    h = df.withColumn("__u", F.xxhash64(F.lit(42), F.col("row_key")))
    ref = h.withColumns({
        "r": F.row_number().over(Window.partitionBy("fold").orderBy("__u")),
        "m": F.count(F.lit(1)).over(Window.partitionBy("fold")),
    })
    assert got == {r["row_key"]: (r["r"], r["m"]) for r in ref.collect()}
