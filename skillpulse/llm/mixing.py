"""Mix sources to target weights, each cut at its exact word budget.

Documents get hash-random keys and are sorted by key within their source.
Running totals of document sizes then give every document its place in the
source's budget: whole epochs first, then the part of the last epoch up to
the cut.  A source is sorted in slices of its key range, so one that holds a
third of the corpus is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..sources.writer import write_and_reload

WORD = r"[^\x20\x09-\x0D]+"
WEIGHT_CYCLE = (1, 2, 3)  # weights of the sources in code-point order, repeating
MAX_EPOCHS = 3
SLICE_ROWS = 100_000  # documents sorted together in one task
SEED = 17


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word budget of every source from a table of ``source`` and ``size``.

    All sources share the corpus size by weight.  None gets more than
    ``max_epochs`` times its own size; the excess is shared again by weight
    among the others.  Returns source, source_size, n_docs and target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    # One row for each source from here on.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    totals = totals.withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    totals = totals.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    # Sources reach their caps in order of cap by weight.  With the first k at their caps, the rest
    # share what is left at a rate for each unit of weight; the largest such rate is the final one.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rate = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    return (
        totals.withColumn("rate", rate)
        .withColumn("target", F.least("cap", F.col("weight") * F.max("rate").over(everything)))
        .select("source", "source_size", "n_docs", "target")
    )


def _text_name(docs: DataFrame) -> Column:
    """Tells rows with one id apart by source and text; never null."""
    return F.xxhash64(docs["source"].isNull(), docs["source"], docs["text"])


def plan_mixture(docs: DataFrame, **options) -> DataFrame:
    """How much of every document the mixture takes.

    ``docs`` needs doc_id, text and source; the options are those of
    ``source_targets``, ``seed`` and ``slice_rows``.  Returns one row for each
    input row: doc_id, source, size (words), source_size, target (the source's
    budget) and taken (words taken, repeats counted).  The sum of ``taken``
    over a source is its target rounded to whole words, so at most one
    document of a source is taken in part.  Null text has size 0 and gives
    nothing; a null source is a source of its own, after the others.  Rows
    with equal ids are separate documents in a fixed order of size.  An empty
    table gives an empty plan.  The same input gives the same plan.
    """
    return _named_plan(docs, **options).drop("text_name")


def _named_plan(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHT_CYCLE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """The plan with the text name of every row."""
    sizes = write_and_reload(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _text_name(docs).alias("text_name")), "mixture", "sizes"
    )
    targets = source_targets(sizes, weights, max_epochs)
    keyed = (
        sizes.join(targets.withColumnRenamed("source", "target_source"), F.col("source").eqNullSafe(F.col("target_source")))
        .drop("target_source")
        # Rows without an id are told apart by their text.
        .withColumn("key", F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text_name"))))
        # Keys are uniform over 64 bits, so equal slices of the range hold about equally many rows.
        .withColumn("slice", F.floor((F.col("key") / F.lit(2.0**64) + 0.5) * F.ceil(F.col("n_docs") / slice_rows)))
    )
    slice_totals = keyed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slice_totals.select(
        F.col("source").alias("start_source"),
        F.col("slice").alias("start_slice"),
        F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start"),
    )
    inside = (
        Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size", "text_name").rowsBetween(Window.unboundedPreceding, -1)
    )
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = budget - F.col("epochs") * F.col("source_size")
    return (
        keyed.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("start_source")) & (F.col("slice") == F.col("start_slice")))
        .withColumn("epochs", epochs)
        .withColumn("extra", F.greatest(F.lit(0), F.least("size", rest - F.col("slice_start") - F.col("before"))))
        .select(
            "doc_id", "source", "size", "source_size", "target",
            (F.col("epochs") * F.col("size") + F.col("extra")).cast("long").alias("taken"), "text_name",
        )
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: every document as often as the plan takes it.

    Documents are written whole: a document that the budget cuts is kept for
    that epoch if more than half of it is inside.  Documents without words
    have no place in a budget of words and are left out.  Rows with a null or
    repeated doc_id are taken like any other.  All columns are returned.
    """
    # Rows with the same id, source and text are planned together.  Their numbers of copies differ by
    # one at most, so dealing out the sum evenly gives each row what the plan takes.
    names = [F.xxhash64("doc_id").alias("id_name"), "text_name"]
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("long")
    plan = (
        _named_plan(docs, **options).select(*names, copies.alias("copies"))
        .groupBy("id_name", "text_name").agg(F.sum("copies").alias("total"), F.count(F.lit(1)).alias("n_rows"))
        .where("total > 0")
    )
    # Without an order the window keeps the join's partitions and sorting, so texts are shuffled once.
    so_far = Window.partitionBy("id_name", "text_name").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The document travels as one struct, so its column names can't clash with the plan's.
    return (
        docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id").alias("id_name"), _text_name(docs).alias("text_name"))
        .join(plan, ["id_name", "text_name"])
        .withColumn("place", F.count(F.lit(1)).over(so_far))
        .withColumn("copies", F.expr("int(total div n_rows + if(place <= total % n_rows, 1, 0))"))
        .select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy"))
        .select("doc.*")
    )


def mixture_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Size, source budget and taken words of every document."""
    plan = plan_mixture(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")
