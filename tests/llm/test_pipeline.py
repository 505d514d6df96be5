"""The whole pipeline on a small corpus made up for the test, with null and repeated ids."""

from pyspark.sql import functions as F

import corpus_pipeline
from skillpulse.sources.tables import read_table

WORDS = {"en": "the cat dog house and sat on that mat with this hat", "de": "der hund und die katze sind nicht im haus mit einem hut"}


def sentence(lang, number, length=40):
    """Words of one language in an order of its own for every number."""
    words = WORDS[lang].split()
    return " ".join(words[(number * 7 + k * k * (number % 5 + 1) + k * number) % len(words)] + (f" {chr(97 + number % 26)}{chr(97 + k % 26)}" if k % 3 == 0 else "") for k in range(length))


def test_every_text_without_near_copy_survives_the_first_stages(spark, scratch):
    texts = [(i % 50 if i % 9 else None, sentence(lang, i), lang, "ab"[i % 2]) for i in range(120) for lang in [("en", "de")[i % 2]]]
    leak = " ".join(sentence("en", 1).split()[5:25])
    texts += [(200, sentence("en", 2) + " tail", "en", "a"), (200, "a dog said " + leak + " and this is that", "en", "b"), (201, None, "en", "a")]
    spark.createDataFrame(texts, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text")).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = read_table(spark, scratch, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        kept[name] = sorted(r.text for r in docs.collect())
    everything = sorted(t for _, t, _, _ in texts if t)
    assert kept["language ID"] == everything
    assert kept["n-gram Jaccard join"] == sorted(set(everything) - {sentence("en", 2) + " tail"})
    assert kept["benchmark decontamination"] == [t for t in kept["n-gram Jaccard join"] if leak not in t]
    placed = corpus_pipeline.run(spark, scratch).collect()
    assert placed and all(r.n_tokens > 1 for r in placed)
