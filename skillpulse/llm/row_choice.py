"""Keep one row of every group of documents, whatever ids repeat.

A row is known by its doc_id together with a hash of its text, so that
different texts under one id are judged apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.writer import write_and_reload
from .id_filter import mark_possible


def text_hash(text: Column | str) -> Column:
    """The hash that tells texts under one doc_id apart."""
    return F.xxhash64(text)


def one_row_per_group(docs: DataFrame, rows: DataFrame, group: list[str]) -> DataFrame:
    """``docs`` without all but the first row of every group.

    ``rows`` has doc_id, text_hash and the ``group`` columns for each row of
    ``docs``; rows that it doesn't list stay.  The first row is the one with
    the smallest doc_id, null last, then the smallest text_hash.  If several
    rows share both, the first of them in the order of their JSON text stays.
    """
    run_dir = new_run_dir(docs.sparkSession, "row-choice")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = rows.groupBy(*group).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1").drop("size")
    judged = (
        rows.join(first, group).select("doc_id", "text_hash", (place == F.col("first")).alias("stays"))
        .groupBy("doc_id", "text_hash").agg(F.bool_or("stays").alias("stays"), F.count(F.lit(1)).alias("copies"))
        .where("NOT stays OR copies > 1")
    )
    judged = write_and_reload(judged, "row-choice", "judged", run_dir).toDF("judged_id", "judged_hash", "stays", "copies")
    marked = mark_possible(docs, judged.select("judged_id"))
    same = F.col("row.doc_id").eqNullSafe(F.col("judged_id")) & (text_hash("row.text") == F.col("judged_hash"))
    possible = marked.where("possible").select("row")
    kept = marked.where("NOT possible").select("row").union(possible.join(judged, same, "left_anti"))
    repeated = judged.where("stays")
    if not repeated.isEmpty():
        one_each = (
            possible.join(repeated, same).groupBy("judged_id", "judged_hash")
            .agg(F.min_by("row", F.to_json("row")).alias("row")).select("row")
        )
        kept = kept.union(one_each)
    return kept.select("row.*")
