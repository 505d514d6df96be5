"""Exact copies against a brute-force version, on small rows made up for the tests."""

from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from skillpulse.llm import exact_dedup

LONG = "many words\n" * 20_000
TEXTS = [
    (3, "a b"), (1, "a \t\nb"), (2, "a b "), (7, "A b"), (4, None), (5, ""), (6, " "), (6, "\n\n"), (8, LONG), (9, LONG.replace("\n", "\r\n")),
    (1, "another text under one id"), (1, "another text under one id"), (None, "a b"), (None, "nameless"), (None, "nameless"), (10, " "),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with nulls, repeated ids, and columns named like those the operator works with."""
    rows = [(i, t, "s", k, None) for k, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, group_size int, hash map<string,int>").repartition(3)


def contents():
    space = str.maketrans("\t\n\x0b\x0c\r", "     ")
    for i, text in TEXTS:
        text = (text or "").translate(space)
        while "  " in text:
            text = text.replace("  ", " ")
        yield i, text


@pytest.mark.parametrize("hash_of", [exact_dedup.content_hash, lambda content: F.unhex(F.hex(F.length(content) % 2)), lambda content: F.unhex(F.lit("00"))])
def test_groups_match_brute_force_even_if_hashes_collide(docs, hash_of):
    groups = defaultdict(list)
    for i, text in contents():
        groups[text].append(i)
    first = {text: min((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    expected = Counter((i, first[t], len(groups[t]), i == first[t]) for i, t in contents())
    found = exact_dedup.group_copies(docs, hash_of).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert Counter(map(tuple, found)) == expected
    assert exact_dedup.group_copies(docs.limit(0), hash_of).count() == 0


def test_one_row_of_each_text_stays(docs):
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    texts = dict(zip(range(len(TEXTS)), (t for _, t in contents())))
    assert Counter(texts[r.group_size] for r in rows) == Counter(set(texts.values()))
    assert {r.doc_id for r in rows if texts[r.group_size] == "a b"} == {1}


def test_job_matches_sql(spark, smoke_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{smoke_dir}/documents.parquet')")
    assert Counter(map(tuple, exact_dedup.document_copies(spark, smoke_dir).collect())) == Counter(con.execute(exact_dedup.DOCUMENT_COPIES_SQL).fetchall())
