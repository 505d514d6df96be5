"""Exact Jaccard join of documents on word n-grams by vertical partitioning.

The universe of n-gram hashes is cut into fragments.  Each fragment counts on
its own, and the counts are summed:

1. Fragments count the n-grams that only one document has.  A document with
   more of them than its least overlap allows links to nothing and drops out.
   On ordinary text that leaves the copies and little else.
2. Of the rest, documents that share one of their rarest n-grams become
   candidates.  Fragments count the partial overlaps of each candidate pair,
   and their sum decides.

Copies with equal n-gram sets are one class.  Classes around a rare n-gram are
first compared with the most typical one only; pairs are listed just where
that leaves a class apart, so a group of thousands of near copies gives about
as many pairs as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import read_table
from ..sources.writer import write_and_reload
from .components import connected_components
from .id_filter import semi_join
from .row_choice import one_row_per_group, text_hash
from .text_hash import mix, small_batches, text_bytes, word_hashes

NGRAM_WORDS = 5
SIMILARITY_PERCENT = 80
SCREENED_SHARE = 0.4  # part of the universe in which lone n-grams are counted; any share gives the same result
FRAGMENT_CHARS = 24_000_000  # characters of text for each fragment, about four million n-grams
MIN_FRAGMENTS = 24
OVERLAP_BITS = 3  # a set is stored and compared in eight fragments, by the leading bits of its n-grams

SIGNATURE_SCHEMA = (
    "doc_id bigint, text_hash bigint, n bigint, key_a bigint, key_b bigint, fragment int, owners binary, counts binary, lone binary, shared binary"
)
SET_SCHEMA = "node bigint, key_b bigint, n bigint, fragment int, grams array<bigint>"


def ngram_sets(texts: pa.Array, n: int = NGRAM_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of every text, one set after the other and each sorted, and the size of each set."""
    data, offsets = text_bytes(texts)
    with np.errstate(over="ignore"):
        words, n_words = word_hashes(data, offsets)
        factors = mix(np.arange(1, n + 1, dtype=np.uint64))
        first = np.cumsum(n_words) - n_words
        runs = reduce(np.add, (words[k : len(words) - n + 1 + k] * factors[k] for k in range(n))) if len(words) >= n else words[:0]
        runs = mix(runs)
        sets = []
        for start, size in zip(first.tolist(), n_words.tolist()):
            if size >= n:
                sets.append(np.unique(runs[start : start + size - n + 1]))
            else:  # a short text is one n-gram of all its words; its length keeps it apart from longer ones
                short = (words[start : start + size] * factors[:size]).sum(dtype=np.uint64) + np.uint64(size)
                sets.append(mix(mix(np.array([short], np.uint64)))[: min(size, 1)])
    return (np.concatenate(sets) if sets else words[:0]), np.array([len(s) for s in sets], np.int64)


def _set_keys(grams: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that name a set of n-grams, whatever text it comes from."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(grams ^ np.uint64(salt)))]) for salt in (11, 13)]
    ends = np.cumsum(sizes)
    return tuple((s[ends] - s[ends - sizes]).view(np.int64) for s in sums)


def _signatures(batches: Iterator[pa.RecordBatch], fragments: int, screened: int) -> Iterator[pa.RecordBatch]:
    """A row for each document, and a row for each screened fragment of a batch of documents.

    Fragment rows hold 32 bits of every n-gram that one document of the batch
    has, with the keys and counts of these documents, and once those that several have.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n", pa.int64()), ("key_a", pa.int64()), ("key_b", pa.int64()), ("fragment", pa.int32())]
                       + [(c, pa.binary()) for c in ("owners", "counts", "lone", "shared")])
    for batch in small_batches(batches):
        grams, sizes = ngram_sets(batch.column("text"))
        keys = _set_keys(grams, sizes)
        rows = pa.table([batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes), *map(pa.array, keys)], ["doc_id", "text_hash", "n", "key_a", "key_b"])
        yield from _widen(rows, schema)
        owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        fragment = ((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int32)
        inside = fragment < screened
        owner, fragment, code = owner[inside], fragment[inside], grams[inside]
        order = np.argsort(code, kind="stable")
        code, owner, fragment = code[order], owner[order], fragment[order]
        begins = np.concatenate([[True], code[1:] != code[:-1]]) if len(code) else np.zeros(0, bool)
        alone = begins & np.concatenate([begins[1:], [True]])[: len(begins)]
        found = []
        bounds = np.searchsorted(fragment, np.arange(screened + 1))
        for f, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
            part = slice(low, high)
            lone, who = code[part][alone[part]].astype("<u4"), owner[part][alone[part]]
            by_owner = np.argsort(who, kind="stable")
            who, counts = np.unique(who[by_owner], return_counts=True)
            several = code[part][begins[part] & ~alone[part]].astype("<u4")
            found.append((f, keys[0][who].astype("<i8").tobytes(), counts.astype("<u4").tobytes(), lone[by_owner].tobytes(), several.tobytes()))
        yield from _widen(pa.table(
            [pa.array(c, t) for c, t in zip(zip(*found), [pa.int32()] + [pa.binary()] * 4)],
            ["fragment", "owners", "counts", "lone", "shared"],
        ), schema)


def _widen(table: pa.Table, schema: pa.Schema) -> list[pa.RecordBatch]:
    columns = [table[f.name].cast(f.type) if f.name in table.column_names else pa.nulls(len(table), f.type) for f in schema]
    return pa.table(columns, schema=schema).to_batches()


def _count_lone(fragment: pd.DataFrame) -> pd.DataFrame:
    """How many n-grams of one fragment only a single document has, for each document with any."""
    join = lambda column, kind: np.concatenate([np.frombuffer(x, kind) for x in fragment[column]])
    lone, owners, counts = join("lone", "<u4"), join("owners", "<i8"), join("counts", "<u4")
    # Two different n-grams with the same 32 bits only make a document look less lone than it is.
    codes, seen = np.unique(np.concatenate([lone, join("shared", "<u4"), join("shared", "<u4")]), return_counts=True)
    single = (seen == 1)[np.searchsorted(codes, lone)] if len(lone) else np.zeros(0, bool)
    ends = np.cumsum(counts, dtype=np.int64)
    total = np.concatenate([[0], np.cumsum(single)])
    lonely = total[ends] - total[ends - counts]
    return pd.DataFrame({"key_a": owners, "lone": lonely})[lonely > 0]


def least_overlap(n: Column, percent: int = SIMILARITY_PERCENT) -> Column:
    """Fewest common n-grams that a set of ``n`` has with any set it links to."""
    return F.ceil(n * percent / 100)


def _pair_overlap(n_a: Column, n_b: Column, percent: int = SIMILARITY_PERCENT) -> Column:
    """Common n-grams that two sets need: 100 * common >= percent * union."""
    return F.ceil((n_a + n_b) * percent / (100 + percent))


def _screen(docs: DataFrame, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Set size and class of every document, and one document of each class that may link to another."""
    store = lambda df, name: write_and_reload(df, "ngram-join", name, run_dir)
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    fragments = max(MIN_FRAGMENTS, -(-characters // FRAGMENT_CHARS))
    screened = max(1, round(fragments * SCREENED_SHARE))
    signatures = store(
        docs.select("doc_id", text_hash("text").alias("text_hash"), "text").mapInArrow(lambda b: _signatures(b, fragments, screened), SIGNATURE_SCHEMA), "signatures"
    )
    members = signatures.where("fragment IS NULL").select("doc_id", "text_hash", "n", "key_a", "key_b")
    lone = (
        signatures.where("fragment IS NOT NULL").select("fragment", "owners", "counts", "lone", "shared")
        .groupBy("fragment").applyInPandas(_count_lone, "key_a bigint, lone bigint")
        .groupBy("key_a").agg(F.sum("lone").alias("lone"))
    )
    hopeful = (
        members.where("n > 0").join(lone, "key_a", "left")
        .where(F.col("n") - F.coalesce("lone", F.lit(0)) >= least_overlap(F.col("n")))
        .groupBy("key_a", "key_b").agg(F.min("doc_id").alias("doc_id"))
    )
    return members, store(hopeful, "hopeful")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of every text, a row for each fragment that has any."""
    for batch in small_batches(batches):
        grams, sizes = ngram_sets(batch.column("text"))
        key_a, key_b = _set_keys(grams, sizes)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        fragment = (grams >> np.uint64(64 - OVERLAP_BITS)).astype(np.int32)
        begins = np.flatnonzero(np.diff(owner << OVERLAP_BITS | fragment, prepend=-1))
        who = owner[begins]
        yield pa.RecordBatch.from_arrays(
            [pa.array(key_a[who]), pa.array(key_b[who]), pa.array(sizes[who]), pa.array(fragment[begins]),
             pa.ListArray.from_arrays(pa.array(np.append(begins, len(grams)), pa.int32()), pa.array(grams.view(np.int64)))],
            ["node", "key_b", "n", "fragment", "grams"],
        )


def _prefixes(sets: DataFrame) -> DataFrame:
    """The rarest n-grams of every class, enough of them that linked classes share one.

    Returns node, n, gram, own (n-grams that no other class has) and ahead (those
    shared with others from this one on, in ascending order of frequency).

    N-grams that no other class has can't be shared, but count towards the
    number; a class made of too many drops out.
    """
    entries = sets.select("node", "n", F.explode("grams").alias("gram"))
    common = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("frequency")).where("frequency > 1")
    kept = (
        entries.join(common, "gram").groupBy("node", "n")
        .agg(F.array_sort(F.collect_list(F.struct("frequency", "gram"))).alias("common"))
        .withColumn("n_common", F.size("common").cast("long"))
        .withColumn("spare", F.col("n_common") - least_overlap(F.col("n")) + 1)
        .where("spare > 0")
    )
    return kept.select(
        "node", "n", "n_common", F.posexplode(F.slice("common", F.lit(1), F.col("spare").cast("int"))["gram"]).alias("place", "gram")
    ).select("node", "n", "gram", (F.col("n") - F.col("n_common")).alias("own"), (F.col("n_common") - F.col("place")).alias("ahead"))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b, needed) whose overlap, summed over all fragments, is large enough."""
    side = lambda name: sets.select(F.col("node").alias(name), "fragment", F.col("grams").alias(f"grams_{name}"))
    return (
        pairs.join(side("a"), "a").join(side("b"), ["b", "fragment"])
        .select("a", "b", "needed", F.size(F.array_intersect("grams_a", "grams_b")).alias("partial"))
        .groupBy("a", "b", "needed").agg(F.sum("partial").alias("overlap"))
        .where("overlap >= needed").select("a", "b")
    )


def _side(cells: DataFrame, name: str) -> DataFrame:
    """Columns of one side of a self-join, all but the n-gram renamed."""
    return cells.select("gram", *[F.col(c).alias(f"{name}_{c}") for c in cells.columns if c != "gram"])


def _pairs(cells: DataFrame) -> DataFrame:
    """Distinct pairs that may link, from columns a_* and b_*.

    A pair is sure to meet at the first n-gram that both have.  All that they
    share is ahead of it on either side, so a pair with less ahead than it
    needs doesn't link or has met before.
    """
    needed = _pair_overlap(F.col("a_n"), F.col("b_n"))
    return (
        cells.where(F.least("a_ahead", "b_ahead") >= needed)
        .select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b"), needed.alias("needed"))
        .where("a < b").distinct()
    )


def _grouped_rows(docs: DataFrame) -> DataFrame:
    """Every row's doc_id, text_hash, n and component_id, with group_a and group_b, which name its group whatever ids it has."""
    run_dir = new_run_dir(docs.sparkSession, "ngram-join")
    store = lambda df, name: write_and_reload(df, "ngram-join", name, run_dir)
    members, hopeful = _screen(docs, run_dir)
    texts = semi_join(docs.select("doc_id", "text"), hopeful.select("doc_id"))
    classes = hopeful.select(F.col("key_a").alias("node"), "key_b")
    sets = texts.select("text").mapInArrow(_sets, SET_SCHEMA).join(classes, ["node", "key_b"], "left_semi")
    sets = store(sets.dropDuplicates(["node", "fragment"]), "sets")
    cells = store(_prefixes(sets), "cells")

    # The most typical class of a cell is the one with the fewest n-grams of its own.
    typical = cells.groupBy("gram").agg(
        F.min(F.struct("own", "node", "n", "ahead")).alias("typical"), F.count(F.lit(1)).alias("size"),
    ).where("size > 1").select("gram", "typical.*")
    first_links = store(_linked(_pairs(_side(typical, "a").join(_side(cells, "b"), "gram")), sets), "first-links")

    # What is still apart in a cell is compared with all others there; the cell's largest part isn't compared with itself.
    parts = connected_components(first_links).withColumnRenamed("id", "node")
    placed = store(cells.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed")
    largest = placed.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("size"), F.min("n").alias("least_n")).groupBy("gram").agg(
        F.max(F.struct("size", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("n_parts"), F.min("least_n").alias("least_n")
    ).where("n_parts > 1")
    # A class with too little ahead even for the cell's smallest set has no partner here.
    mixed = placed.join(largest, "gram").where(F.col("ahead") >= _pair_overlap(F.col("n"), F.col("least_n")))
    apart = _side(mixed.where("component <> largest"), "a").join(_side(mixed, "b"), "gram").where("a_component <> b_component")
    more_links = _linked(_pairs(apart), sets)

    groups = connected_components(first_links.union(more_links)).withColumnRenamed("id", "key_a")
    # The smallest doc_id of every class, then of every component; a class without links is its own.
    named = members.where("n > 0").groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first_id")).join(groups, "key_a", "left")
    component_ids = named.where("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(component_ids, "component", "left").select(
        "key_a", "key_b", F.coalesce("component_id", "first_id").alias("component_id"), F.coalesce("component", "key_a").alias("group_a"),
        F.when(F.col("component").isNull(), F.col("key_b")).otherwise(0).alias("group_b"),
    )
    return members.join(named, ["key_a", "key_b"], "left").select(
        "doc_id", "text_hash", "n", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "group_a", "group_b"
    )


def similar_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of word 5-grams have a Jaccard similarity of 0.8 or more.

    ``docs`` needs doc_id (long) and text.  Returns one row for each input row:
    doc_id, n_shingles (distinct n-grams) and component_id, the smallest doc_id
    that links reach.  Words are split at ASCII white space, with A-Z
    lower-cased.  A text of one to four words is a single n-gram; one without
    words, null included, has none and links to nothing.  Rows that repeat an
    id are separate texts under one name.  Rows with a null id link like any
    other, but never name a component; one of them alone has the component
    null.  Every link counts: none is skipped because a group or a passage is
    common.  Only groups are returned, not links or their number: pairs that
    other links already join are never compared, so that a group of thousands
    of near copies doesn't cost millions of comparisons.
    """
    return _grouped_rows(docs).select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Drop near duplicates: one row of every group stays, the one with the smallest doc_id (null last).

    Rows are judged one by one, so ids may be null or repeat: texts under one
    id that aren't similar all stay, and of rows repeated in full one does.
    Texts without words stay.  All columns are returned unchanged.
    """
    rows = _grouped_rows(docs).where("n > 0")
    return one_row_per_group(docs, write_and_reload(rows, "ngram-join", "rows"), ["group_a", "group_b"])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of word 5-grams and near-duplicate group of every document."""
    return similar_groups(read_table(spark, folder, "documents"))
