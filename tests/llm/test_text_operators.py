"""Text operators against brute-force versions on small rows made up for the tests."""

import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skillpulse.llm import (
    decontaminate, elias_fano, language_id, line_dedup, mixing, ngram_join, samples, token_counts, token_file, toxicity, url_filter,
)

LONG = " ".join(f"w{i % 977}" for i in range(30_000))
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    (1, BASE), (2, BASE.upper()), (3, BASE + " tail"), (4, BASE.replace("word30", "other")), (5, None), (6, ""), (7, " \t\n"),
    (8, "one two"), (9, "ONE  two\n"), (10, LONG), (11, LONG + " end"), (12, "éa É b <|endoftext|> x  "), (12, "same id, other text"),
    (None, BASE), (None, "no name"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with nulls, repeated ids, and columns named like those the operators work with."""
    rows = [(i, t, "s", "x", 1, 2) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string, copies int, word int").repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("job, sql", [
    (url_filter.page_verdicts, url_filter.PAGE_VERDICTS_SQL),
    (decontaminate.contamination_report, decontaminate.CONTAMINATION_REPORT_SQL),
    (line_dedup.document_lines, line_dedup.DOCUMENT_LINES_SQL),
])
def test_job_matches_sql(spark, smoke_dir, job, sql):
    con = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{smoke_dir}/{table}.parquet')")
    assert Counter(map(tuple, job(spark, smoke_dir).collect())) == Counter(con.execute(sql).fetchall())


def test_similar_groups_match_brute_force(docs):
    def grams(text):
        w = words(text)
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [(i, grams(t)) for i, t in TEXTS]
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    names = lambda g: [i for (i, _), h in zip(sets, group) if h == g and i is not None]
    expected = Counter((i, len(s), min(names(g), default=None)) for (i, s), g in zip(sets, group))
    assert Counter(map(tuple, ngram_join.similar_groups(docs).collect())) == expected
    assert ngram_join.similar_groups(docs.limit(0)).count() == 0


def test_near_duplicates_leave_one_row_of_each_group(spark, docs):
    kept = ngram_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    names = {r.doc_id: r.text for r in kept.collect()}
    assert sorted(((r.doc_id is None, r.doc_id or 0) for r in kept.collect())) == [(False, i) for i in (1, 5, 6, 7, 8, 10, 12, 12)] + [(True, 0)]
    assert names[None] == "no name"
    # Under the id 5 stand a copy of document 1 and a text that document 7 nearly repeats.
    other = " ".join(f"other{i}" for i in range(60))
    rows = [(1, BASE), (5, BASE + " x"), (5, other), (7, other + " y"), (8, other), (9, "twice"), (9, "twice"), (None, None), (None, None)]
    kept = ngram_join.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, BASE), (5, other), (9, "twice"), (None, None), (None, None)])


def test_passages_are_removed_as_documents_or_spans(spark, docs):
    items = spark.createDataFrame([(1, "Word3, word4 word5"), (2, ""), (3, None)], "item_id long, text string")
    clean = decontaminate.decontaminate(docs, items)
    assert clean.columns == docs.columns and clean.count() == len(TEXTS) - 5
    cut = decontaminate.decontaminate(docs, items, "spans").where("doc_id = 1").first()
    assert cut.text == BASE.replace(" word3 word4 word5", "")
    assert decontaminate.decontaminate(docs, items.limit(0)).count() == len(TEXTS)


def test_spans_are_cut_from_texts_with_capitals(spark):
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    texts = ["NASA said one two three four end", "ONE, Two THREE four! Zürich", "Ünder One Two Three Four"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = {r.doc_id: r.text for r in decontaminate.decontaminate(docs, items, "spans").collect()}
    assert cut == {0: "NASA said end", 1: "! Zürich", 2: "Ünder"}


def test_a_score_does_not_depend_on_other_texts(spark):
    rows = [("the cat and the dog sat on the mat", "en"), ("der hund und die katze sind im haus", "de")] * 10
    model = language_id.train_language_model(spark.createDataFrame(rows, "text string, label string"))
    texts = ["", "the dog", "", None, "im haus", "x", ""]
    together = model.logits(pa.array(texts, pa.string()))
    for text, logits in zip(texts, together):
        assert np.array_equal(model.logits(pa.array([text], pa.string()))[0], logits)


def test_documents_without_known_languages_are_not_dropped_silently(spark):
    docs = spark.createDataFrame([(i, "some text", None, 1) for i in range(5)], "doc_id long, text string, lang string, language int")
    with pytest.raises(ValueError):
        language_id.keep_identified(docs)
    assert language_id.keep_identified(docs.limit(0)).count() == 0
    rows = [(i, "the cat and the dog sat on the mat" if i % 2 else "der hund und die katze im haus", "de" if i % 2 == 0 else "en", i) for i in range(40)]
    kept = language_id.keep_identified(spark.createDataFrame(rows + [(50, None, "en", 0), (51, "", None, 0), (None, "the cat", None, 0)], docs.schema))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(40), None}


def test_lines_stay_in_the_first_document_only(spark):
    rows = [(1, "A common line\nx\na common line "), (2, "x\n a COMMON line\nnew text here"), (3, None), (None, "a common line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept == {1: rows[0][1], 2: "x\nnew text here", 3: None, None: ""}


def test_a_line_found_everywhere_is_dropped_across_partitions(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('the same line in all\\nown ', id, ' line') AS text")
    kept = line_dedup.drop_repeated_lines(docs.repartition(7))
    assert kept.where("text LIKE 'the same%'").select("doc_id").collect() == [(0,)]


def test_longest_rule_wins(spark):
    urls = ["https://a.Example.NET/en/1?q#f", "http://example.net/fr/", "x.net/en/", None, "http://anet/", "http://b.org/fr", "http://b.org/fr/x"]
    judged = url_filter.judge_urls(
        spark.createDataFrame([(u, "mine") for u in urls], "url string, digest string"), url_filter.rule_table(spark, url_filter.DEFAULT_RULES)
    )
    assert judged.columns == ["url", "digest", "host", "path", "rule", "verdict"]
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert found == {
        urls[0]: ("a.example.net", "/en/1", "example.net/en/", "allow"), urls[1]: ("example.net", "/fr/", "net/", "block"),
        urls[2]: ("", "", None, "allow"), None: ("", "", None, "allow"), urls[4]: ("anet", "/", None, "allow"),
        urls[5]: ("b.org", "/fr", None, "allow"), urls[6]: ("b.org", "/fr/x", "org/fr/", "allow"),
    }


def test_mixture_meets_budgets(spark):
    rows = [(i, "w " * (i % 7), "abc"[i % 17 // 8] if i % 5 else None) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mixture(docs, slice_rows=40).collect()
    assert len(plan) == 500
    total, taken, target, size = sum(r["size"] for r in plan), Counter(), {}, {}
    for r in plan:
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
        assert 0 <= r.taken <= 3 * r["size"]
    assert abs(sum(target.values()) - total) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 0.5 and target[s] <= 3 * size[s] for s in target)
    again = mixing.plan_mixture(docs.repartition(5), slice_rows=40).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, plan))
    assert mixing.plan_mixture(docs.limit(0)).count() == 0
    assert mixing.mix_documents(docs).columns == docs.columns


def test_mixture_takes_rows_with_null_and_repeated_ids_as_planned(spark):
    rows = [(None, "w " * (i % 7), "a") for i in range(40)] + [(1, "same text", "b")] * 30 + [(1, "other text", "b"), (1, "same text", "c")]
    rows += [(1, "same text", None), (2, None, "c")] + [(i, "x y z", "c") for i in range(3, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    planned, mixed = Counter(), Counter()
    for r in mixing.plan_mixture(docs).where("taken > 0").collect():
        planned[r.doc_id, r.source, r["size"]] += int(r.taken / r["size"] + 0.5)
    for r in mixing.mix_documents(docs).collect():
        mixed[r.doc_id, r.source, len(r.text.split())] += 1
    assert mixed == +planned and sum(mixed[None, "a", n] for n in range(7)) > 0
    assert mixed[1, "b", 2] % 31  # the budget ends between rows of one id


def test_token_counts_equal_the_library_and_fill_the_cache(spark, docs, scratch):
    import sentencepiece

    path = token_counts.tokenizer_path(token_counts.TOKENIZER_FILE)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = Counter((i, len((t or "").encode()), len(processor.encode(t or ""))) for i, t in TEXTS)
    for _ in range(2):  # the second run finds every text in the cache
        counted = token_counts.count_tokens(docs, path, f"{scratch}/cache")
        assert Counter(map(tuple, counted.select("doc_id", "n_bytes", "n_tokens").collect())) == expected
        assert spark.read.parquet(f"{scratch}/cache").count() == len({t or "" for _, t in TEXTS})


def test_token_file_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_counts.tokenizer_path(token_file.TOKENIZER_FILE))
    rows = sorted(token_file.store_documents(docs).collect(), key=lambda r: r.start)
    ids = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in TEXTS]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == Counter((i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in ids)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in TEXTS), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    assert token_file.store_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("values", [[], [0, 0, 7], [2**40, 2**40 + 1], sorted(hash((i, 3)) % 10**6 for i in range(2000)), [0] * 900 + [5] * 900])
def test_elias_fano_gives_back_every_value(values):
    sequence = elias_fano.Sequence(elias_fano.encode(np.array(values, np.uint64)))
    assert sequence.decode().tolist() == values == [sequence.select(i) for i in range(len(values))]


def test_languages_are_identified_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    judged = language_id.document_languages(spark, folder).join(truth, "doc_id").where("held_out AND lang IS NOT NULL AND text IS NOT NULL")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_texts_without_letters_have_no_language(spark):
    rows = [("the cat and the dog sat on the mat", "en"), ("der hund und die katze sind im haus", "de")] * 10
    model = language_id.train_language_model(spark.createDataFrame(rows, "text string, label string"))
    texts = spark.createDataFrame([(None,), ("",), ("12 %",), ("the dog",)], "text string")
    found = texts.select(language_id.language_column(model, F.col("text")).alias("l")).select("l.lang").collect()
    assert [r.lang for r in found] == ["und", "und", "und", "en"]


def test_toxic_words_are_learned(spark):
    # Made-up insults in made-up sentences.
    rows = [(f"text {i} with plain words a{i} b{i % 9}" + (" you gronk" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    languages = language_id.fit_language_model(pa.table({"text": [], "label": []}))
    model = toxicity.train_toxicity_model(spark.createDataFrame(rows, "text string, label int"), languages)
    texts = spark.createDataFrame([("text here with you gronk",), ("some plain text",), (None,), ("",)], "text string")
    scores = [r[0] for r in texts.select(toxicity.toxicity_column(model, languages, F.col("text"))).collect()]
    assert scores[0] >= 0.5 > max(scores[1:]) and scores[2] == scores[3]


def test_toxicity_is_learned_from_every_labelled_text(spark, monkeypatch):
    # A made-up insult in a few of many made-up sentences, which several tasks learn from.
    rows = [(i, f"text a{i % 97} with plain words b{i % 9}" + (" you gronk" if i % 200 == 0 else ""), int(i % 200 == 0)) for i in range(8000)]
    seen = spark.sparkContext.accumulator(0)
    learn = toxicity._learn

    def counted(*args):
        seen.add(1)
        learn(*args)

    monkeypatch.setattr(toxicity, "_learn", counted)
    texts = spark.createDataFrame(rows, "doc_id long, text string, label int")
    languages = language_id.fit_language_model(pa.table({"text": [], "label": []}))
    assert toxicity.train_toxicity_model(texts, languages) is not None
    held = texts.where(F.pmod(F.xxhash64("text"), F.lit(5)) == 0).count()
    assert seen.value == toxicity.EPOCHS * (len(rows) - held)


def test_labels_are_drawn_from_another_table(spark):
    docs = spark.createDataFrame([(i, "same text" if i % 2 else f"text {i}") for i in range(400)] + [(None, "no id"), (400, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(0, 500)] + [(7, 1), (8, None)], "doc_id long, label int")
    everything = samples.attach_labels(docs, labels, 1000)
    assert everything.count() == 400
    drawn = samples.attach_labels(docs, labels, 50)
    sizes = {r["label"]: r["count"] for r in drawn.groupBy("label").count().collect()}
    assert sizes["1"] == 40 and 20 < sizes["0"] < 90
    assert samples.labelled_sample(drawn, 50).num_rows == sum(sizes.values())
    assert samples.attach_labels(docs, labels.limit(0), 50).count() == 0
