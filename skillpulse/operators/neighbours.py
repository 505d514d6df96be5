"""Exact nearest-neighbour votes over rows of 0/1 flags.

Rows with equal flags are one bit pattern, and only patterns are searched.  A
pattern looks up those that differ from it in no bit, in one, in two and so on,
by equi-joins, and stops as soon as enough voters are certain.  Rows are never
compared with each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.writer import write_and_reload

NEIGHBOURS = 5
BLOCK_PATTERNS = 10_000


def bit_pattern(items: str, vocabulary: Sequence[str]) -> Column:
    """A number with one bit for each name of ``vocabulary`` that an array holds."""
    bits = [F.when(F.array_contains(items, name), F.lit(1 << i)).otherwise(F.lit(0)) for i, name in enumerate(vocabulary)]
    return reduce(lambda a, b: a + b, bits, F.lit(0)).cast("long")


def _ring(patterns: DataFrame, radius: int, n_bits: int) -> DataFrame:
    """Every pattern with all patterns that differ from it in exactly ``radius`` bits, each once."""
    ring = patterns.select("pattern", F.col("pattern").alias("other"), F.lit(-1).alias("bit"))
    for left in reversed(range(radius)):
        # Bits are flipped in ascending order, leaving room for those to come.
        ring = ring.select("pattern", "other", F.explode(F.sequence(F.col("bit") + 1, F.lit(n_bits - 1 - left))).alias("bit")).select(
            "pattern", F.col("other").bitwiseXOR(F.expr("shiftleft(1L, bit)")).alias("other"), "bit"
        )
    return ring.select("pattern", "other")


def _in_ring(patterns: DataFrame, voters: DataFrame, radius: int, n_bits: int) -> DataFrame:
    """The given patterns with every pattern of a voter that differs in exactly ``radius`` bits."""
    # A ring has many times the rows that Spark expects of it, far too many to send through the driver.
    return _ring(patterns, radius, n_bits).hint("merge").join(voters, "other")


def _all_in_blocks(patterns: DataFrame, voters: DataFrame, n_voters: int) -> DataFrame:
    """The given patterns against every pattern of a voter, block by block."""
    n_blocks = -(-n_voters // BLOCK_PATTERNS)
    block = voters.select(F.pmod(F.xxhash64("other"), F.lit(n_blocks)).alias("block"), "other", "voters")
    return patterns.select("pattern", F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)")).alias("block")).join(block, "block").drop("block")


def nearest_voters(rows: DataFrame, n_bits: int, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` + 1 nearest voters of every bit pattern: pattern and voters, an array of (distance, id, label).

    ``rows`` has id, pattern and label; rows with a label vote.  Ties go to
    smaller ids.  One voter more than asked for is found, as a row isn't its
    own neighbour.
    """
    run_dir = new_run_dir(rows.sparkSession, "nearest-voters")
    store = lambda df, name: write_and_reload(df, "nearest-voters", name, run_dir)
    first = Window.partitionBy("pattern").orderBy("id")
    voters = store(
        rows.where("label IS NOT NULL").withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
        .groupBy(F.col("pattern").alias("other")).agg(F.array_sort(F.collect_list(F.struct("id", "label"))).alias("voters")), "voters",
    )
    n_voters, n_rows = voters.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("voters")), F.lit(0))).first()
    open_patterns, rings, radius = store(rows.select("pattern").distinct(), "patterns"), [], 0
    while n_voters:
        # Once a ring has more patterns than there are, looking at those there are is less work.
        last = comb(n_bits, radius) > n_voters
        candidates = _all_in_blocks(open_patterns, voters, n_voters) if last else _in_ring(open_patterns, voters, radius, n_bits)
        distance = F.bit_count(F.col("pattern").bitwiseXOR(F.col("other")))
        found = candidates.select("pattern", distance.alias("distance"), "voters").where(F.col("distance") >= radius)
        # The nearest k + 1 voters stand in the nearest k + 1 patterns, taken by distance and smallest id.
        near = Window.partitionBy("pattern").orderBy("distance", F.col("voters")[0]["id"])
        rings.append(store(found.withColumn("place", F.row_number().over(near)).where(F.col("place") <= k + 1).drop("place"), f"ring-{radius}"))
        certain = reduce(DataFrame.union, rings).groupBy("pattern").agg(F.sum(F.size("voters")).alias("n")).where(F.col("n") >= min(k + 1, n_rows))
        open_patterns, radius = store(open_patterns.join(certain, "pattern", "left_anti"), f"open-{radius}"), radius + 1
        if last or open_patterns.isEmpty():
            break
    if not rings:
        return rows.select("pattern").distinct().withColumn("voters", F.expr("cast(array() AS array<struct<distance:int,id:bigint,label:string>>)"))
    placed = F.transform("voters", lambda v: F.struct("distance", v["id"].alias("id"), v["label"].alias("label")))
    return reduce(DataFrame.union, rings).select("pattern", placed.alias("voters")).groupBy("pattern").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("voters"))), 1, k + 1).alias("voters")
    )


def vote(rows: DataFrame, n_bits: int, k: int = NEIGHBOURS) -> DataFrame:
    """The commonest label among the ``k`` nearest other voters of each row.

    ``rows`` is as for ``nearest_voters``, with unique ids.  Adds prediction
    (ties by code point; null without voters), votes and farthest (the largest
    distance among them).
    """
    # Few patterns and many rows: adaptive execution broadcasts the patterns or splits a common one.
    judged = rows.join(nearest_voters(rows, n_bits, k), "pattern", "left").withColumn(
        "voters", F.slice(F.filter("voters", lambda v: v["id"] != F.col("id")), 1, k)
    )
    labels = F.transform("voters", lambda v: v["label"])
    counted = F.transform(F.array_distinct(labels), lambda x: F.struct((-F.size(F.filter(labels, lambda y: y == x))).alias("votes"), x.alias("label")))
    best = F.array_min(counted)
    return judged.withColumn("best", best).select(
        *rows.columns, F.col("best.label").alias("prediction"), F.coalesce(-F.col("best.votes"), F.lit(0)).cast("int").alias("votes"),
        F.array_max("voters")["distance"].cast("int").alias("farthest"),
    )
