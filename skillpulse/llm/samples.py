"""Labelled texts for fitting classifiers: all of them, or bounded samples for a fit on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .id_filter import mark_possible


def is_held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _place(columns: list[str], seed: int) -> Column:
    """Where a row stands from 0 to 1 in a pseudo-random order that depends only on its values."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 32)) / F.lit(float(1 << 32))


def labelled_sample(texts: DataFrame, per_label: int, seed: int = 0) -> pa.Table:
    """About ``per_label`` whole texts of every label, or all where there are fewer.

    ``texts`` has the columns text and label; rows with a null in either are
    ignored.  With a column doc_id, copies of one text are drawn one by one,
    otherwise all or none of them are.
    """
    columns = [c for c in ("doc_id", "text") if c in texts.columns]
    texts = texts.select(*columns, F.col("label").cast("string").alias("label")).dropna(subset=["text", "label"])
    counts = texts.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # One row for each class of the model to fit, so texts needn't be shuffled to meet it.
    table = texts.join(F.broadcast(counts), "label").where(_place(columns, seed) * F.col("n") < per_label).select("text", "label").toArrow()
    return table.sort_by([("label", "ascending"), ("text", "ascending")])


def attach_labels(docs: DataFrame, labels: DataFrame, per_label: int | None = None, seed: int = 0) -> DataFrame:
    """Documents with their labels from another table: all that have one, or those that ``labelled_sample`` draws.

    The draw is made on ids, so that texts aren't shuffled.  ``docs`` has
    doc_id and text, ``labels`` doc_id and label; returns all three.
    """
    if per_label is None:
        known = labels.select("doc_id", F.col("label").cast("string").alias("label")).dropna().distinct()
        # Texts of documents that surely have no label aren't shuffled.
        possible = mark_possible(docs.where("text IS NOT NULL").select("doc_id", "text"), known.select("doc_id")).where("possible")
        return possible.select("row.*").join(known, "doc_id")
    drawn = (
        docs.where("text IS NOT NULL").select("doc_id", _place(["doc_id", "text"], seed).alias("place"))
        .join(labels.select("doc_id", F.col("label").cast("string").alias("label")).dropna(), "doc_id")
    )
    counts = drawn.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    drawn = drawn.join(F.broadcast(counts), "label").where(F.col("place") * F.col("n") < per_label).select("doc_id", "place", "label").distinct()
    # About ``per_label`` ids for each label, however many documents there are.
    return (
        docs.select("doc_id", "text", _place(["doc_id", "text"], seed).alias("place"))
        .join(F.broadcast(drawn), ["doc_id", "place"]).select("doc_id", "text", "label")
    )
