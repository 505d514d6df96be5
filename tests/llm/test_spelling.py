"""Spelling variants against a brute-force version, on words made up for the tests."""

import random
from collections import Counter

from skillpulse.llm import spelling


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def judge(counts):
    near = {w: [x for x in counts if is_near(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return Counter((w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts)


def test_variants_match_brute_force(spark):
    draw = random.Random(5)
    words = {"".join(draw.choices("abcé", k=draw.randint(6, 8))) for _ in range(700)} | {"z" * 2000, "z" * 1999, "lonely"}
    counts = {w: draw.choice([5, 5, 6, 25, 30, 130, 700, 4000]) for w in sorted(words)}
    # A chain of forms, each five times as frequent as the one before.
    counts |= {"chain" + "x" * k: 5**k for k in range(1, 9)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert Counter(map(tuple, spelling.spelling_variants(table).collect())) == judge(counts)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    rows = [(1, "Élan-vital ÉLANS ÉLANSX_élansx7élansx"), (1, None), (None, ""), (2, "wörterbuch " * 30_000), (3, "Wörterbuch\nshort " * 4)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, word int")
    found = dict(map(tuple, spelling.word_counts(docs, min_count=1).collect()))
    assert found == {"Élansx": 1, "élansx": 2, "wörterbuch": 30_004}
    assert dict(map(tuple, spelling.word_counts(docs).collect())) == {"wörterbuch": 30_004}
