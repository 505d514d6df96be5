"""Find and drop exact copies of texts.

Documents are grouped by a 128-bit hash of their content, and the smallest id
of each group stays.  Only texts of groups with several documents are read a
second time: their bytes are compared, so that two texts that merely share a
hash are never taken for copies.  Everything is column expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import read_table
from ..sources.writer import write_and_reload
from .id_filter import mark_possible
from .row_choice import one_row_per_group, text_hash

# Runs of ASCII white space other than a single space; the rest needs no replacement.
LONG_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def content_of(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), LONG_SPACE, " ")


def content_hash(content: Column) -> Column:
    """128 bits of the content's SHA-256."""
    return F.unhex(F.left(F.sha2(content, 256), F.lit(32)))


def _contents(docs: DataFrame, hash_of: Callable[[Column], Column]) -> DataFrame:
    content = docs.select("doc_id", text_hash("text").alias("text_hash"), content_of(F.col("text")).alias("content"))
    return content.withColumn("hash", hash_of(F.col("content")))


def group_copies(docs: DataFrame, hash_of: Callable[[Column], Column] = content_hash) -> DataFrame:
    """The group of equal texts that every document belongs to.

    ``docs`` needs doc_id (long) and text; other columns are ignored.  Texts
    are equal if they are identical once every run of ASCII white space is
    one space; null counts as empty.  Returns a row for each input row:
    doc_id, text_hash, keep_id (smallest doc_id of the group; null only if
    all are), group_size, kept (whether doc_id is keep_id) and text_sha256.
    Rows that repeat an id are judged by their own texts.
    """
    run_dir = new_run_dir(docs.sparkSession, "exact-dedup")
    digests = write_and_reload(
        _contents(docs, hash_of).select("doc_id", "text_hash", "hash", F.sha2("content", 256).alias("text_sha256")), "exact-dedup", "digests", run_dir
    )
    sizes = [F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    groups = digests.groupBy("hash").agg(*sizes)

    # Copies are combined before the shuffle, so a text travels about once however often it stands in a group.
    copied = digests.join(groups.where("group_size > 1"), "hash", "left_semi").select("doc_id")
    suspects = _contents(mark_possible(docs.select("doc_id", "text"), copied).where("possible").select("row.*"), hash_of)
    texts = suspects.groupBy("hash", "content").agg(*sizes)
    collisions = write_and_reload(
        texts.groupBy("hash").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("hash"), "exact-dedup", "collisions", run_dir
    )
    grouped = digests.join(groups, "hash")
    if not collisions.isEmpty():
        apart = suspects.join(collisions, "hash", "left_semi").join(texts, ["hash", "content"])
        grouped = grouped.join(collisions, "hash", "left_anti").select("doc_id", "text_hash", "keep_id", "group_size", "text_sha256").union(
            apart.select("doc_id", "text_hash", "keep_id", "group_size", F.sha2("content", 256))
        )
    return grouped.select(
        "doc_id", "text_hash", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all its columns unchanged.

    The row with the smallest doc_id stays; of rows that repeat id and text, exactly one.
    """
    return one_row_per_group(docs, group_copies(docs), ["text_sha256"])


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and whether the document stays."""
    return group_copies(read_table(spark, folder, "documents")).drop("text_hash")


DOCUMENT_COPIES_SQL = r"""
WITH contents AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER (PARTITION BY content) AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY content) AS kept, sha256(content) AS text_sha256
FROM contents
"""
