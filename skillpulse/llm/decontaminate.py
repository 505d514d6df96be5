"""Find benchmark passages in training documents and remove them.

The normalised n-grams of the benchmark form a small hash table that is
broadcast, and the token windows of every document are looked up in it.  A
document is cut into blocks of half a window first: a window can only match if
the benchmark holds the whole block inside it, so most windows need no hash of
their own.  A hit counts only if the words themselves agree.  Everything is
column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
BROADCAST_WINDOWS = 2_000_000  # about 400 MB of windows; a larger benchmark is joined by shuffling

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; an empty array for null."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every distinct window of the benchmark items: its hash, its words, and the items that hold it.

    An item with fewer words than ``window`` is one window of all its words;
    one without words has none.  Rows with equal item ids count as one item.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1))
    return (
        words.where(F.size("words") > 0)
        .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("window_words"))
        .groupBy("window_words")
        .agg(F.collect_set("item").alias("items"))
        .select(F.xxhash64("window_words").alias("window_hash"), "window_words", "items")
    )


def _block_words(length: int | Column) -> int | Column:
    """Size of blocks so small that any ``length`` consecutive words cover a whole one."""
    return (length + 1) // 2 if isinstance(length, int) else ((length + 1) / 2).cast("int")


def benchmark_blocks(windows: DataFrame) -> DataFrame:
    """Hashes of all word runs in ``windows`` that can be the first whole block of a document in them."""
    length = F.size("window_words")
    size = _block_words(length)
    hashes = F.transform(F.sequence(F.lit(1), size), lambda i: F.xxhash64(length, F.slice("window_words", i, size)))
    return windows.select(F.explode(hashes).alias("block_hash")).distinct()


def _document_blocks(words: Column, length: int) -> Column:
    """Start (from 1) and hash of the blocks that a text is cut into for windows of ``length`` words."""
    size = _block_words(length)
    hashes = F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1, F.lit(size)),
        lambda i: F.struct(i.alias("block"), F.lit(length).alias("length"), F.xxhash64(F.lit(length), F.slice(words, i, size)).alias("block_hash")),
    )
    return F.when(F.size(words) >= length, hashes).otherwise(F.array().cast("array<struct<block:int,length:int,block_hash:bigint>>"))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents that hold benchmark windows, one row for each distinct (doc_id, text).

    Returns doc_id, text_hash, hit_words (0-based positions of the words
    inside any occurrence, sorted) and items (ids, sorted as strings).
    """
    windows = benchmark_windows(benchmark, window)
    # The benchmark is a set of test items, not corpus data; its size is still checked before it is broadcast.
    n_windows, lengths = windows.agg(F.count(F.lit(1)), F.sort_array(F.collect_set(F.size("window_words")))).first()
    blocks = benchmark_blocks(windows)
    if n_windows <= BROADCAST_WINDOWS:
        windows, blocks = F.broadcast(windows), F.broadcast(blocks)
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    # Nearly all windows have the full length; each shorter item adds its own length to the scan.
    cut = F.flatten(F.array(*[_document_blocks(F.col("words"), length) for length in lengths or [window]]))
    # A passage covers a whole block of its document, so windows are read only around blocks that the benchmark holds.
    first = F.greatest(F.lit(1), F.col("block") - _block_words(F.col("length")) + 1)
    around = (
        words.select("doc_id", "text_hash", "words", F.inline(cut))
        .select(
            "doc_id", "text_hash", "length", "block_hash", first.alias("first"),
            F.slice("words", first, F.col("block") + F.col("length") - first).alias("near_words"),
        )
        .join(blocks, "block_hash", "left_semi")
    )
    room = F.size("near_words") - F.col("length")
    hits = (
        around.select("*", F.explode(F.when(room >= 0, F.sequence(F.lit(0), room))).alias("skipped"))
        .select(
            "doc_id", "text_hash", "length", (F.col("first") + F.col("skipped")).alias("start"),
            F.slice("near_words", F.col("skipped") + 1, F.col("length")).alias("words"),
        )
        .withColumn("window_hash", F.xxhash64("words"))
        .join(windows, "window_hash")
        .where(F.col("words") == F.col("window_words"))
    )
    # Positions are distinct within a document, so a group is never larger than its text.
    return (
        hits.groupBy("doc_id", "text_hash")
        .agg(
            F.collect_set(F.struct("start", "length")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select(
            "doc_id", "text_hash", "items",
            F.array_sort(F.array_distinct(F.flatten(F.transform(
                "spans", lambda s: F.sequence(s["start"] - 1, s["start"] + s["length"] - 2)
            )))).alias("hit_words"),
        )
    )


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every input row as a struct ``doc`` with its ``hit_words`` and ``items`` (null where it is clean)."""
    found = find_passages(docs, benchmark, window).select(
        F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), "hit_words", "items"
    )
    rows = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("doc.text") == F.col("found_hash"))
    return rows.join(found, same, "left").select("doc", "hit_words", "items")


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", window: int = WINDOW_WORDS) -> DataFrame:
    """Remove benchmark passages: whole ``documents`` that hold one, or only the ``spans``.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns pass through whatever their names.  Null and empty texts are
    clean.  Repeated rows and null ids are judged by their own text.  With
    ``spans``, the words of a passage go together with what stands before
    each of them, and the rest of the text is untouched.  An empty benchmark
    removes nothing.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    marked = mark_contamination(docs, benchmark, window)
    if remove == "documents":
        return marked.where(F.col("hit_words").isNull()).select("doc.*")
    # The text keeps its capitals here, so that A-Z belong to words too.
    word, separator = ANY_CASE_WORD, ANY_CASE_WORD.replace("[^", "[")[:-1]
    pieces = F.regexp_extract_all(F.col("doc.text"), F.lit(f"{separator}*+{word}"), F.lit(0))
    tail = F.regexp_extract(F.col("doc.text"), f"{separator}*$", 0)
    hit = F.map_from_arrays("hit_words", "hit_words")
    rest = F.filter(pieces, lambda piece, i: ~F.map_contains_key(hit, i))
    text = F.when(F.col("hit_words").isNull(), F.col("doc.text")).otherwise(F.concat(F.array_join(rest, ""), tail))
    return marked.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words, hit words and benchmark items found in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    benchmark = read_table(spark, folder, "benchmark")
    found = find_passages(docs, benchmark).select(
        F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), F.size("hit_words").alias("n_hit"), "items"
    )
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(found, same, "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


CONTAMINATION_REPORT_SQL = r"""
WITH doc_words AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                       '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, list_slice(words, i, i + 9) AS w
    FROM (SELECT item_id, words, unnest(range(1, greatest(2, len(words) - 8))) AS i FROM item_words WHERE len(words) > 0)
), places AS (
    SELECT doc_id, n, i, list_slice(words, i, i + n - 1) AS w
    FROM (SELECT doc_id, words, n, unnest(range(1, len(words) - n + 2)) AS i
          FROM doc_words, (SELECT DISTINCT len(w) AS n FROM windows))
), hits AS (
    SELECT doc_id, item_id, i, n FROM places JOIN windows USING (w)
), hit_words AS (
    SELECT doc_id, count(DISTINCT p) AS n_hit FROM (SELECT doc_id, unnest(range(i, i + n)) AS p FROM hits) GROUP BY doc_id
), hit_items AS (
    SELECT doc_id, count(*) AS n_items, string_agg(item, ',' ORDER BY item) AS items
    FROM (SELECT DISTINCT doc_id, CAST(item_id AS VARCHAR) AS item FROM hits) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(n_hit, 0) > 0 AS contaminated
FROM doc_words LEFT JOIN hit_words USING (doc_id) LEFT JOIN hit_items USING (doc_id)
"""
