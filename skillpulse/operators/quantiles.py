"""Exact quantiles and ranks of values from running totals over ranges of them.

Equal values are counted before anything else.  The counts are range-partitioned
by value, so that each task orders one range only, and the totals of the ranges
before give every value its place.  No task sees all values of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.writer import write_and_reload


def _same(left: Sequence[str], right: Sequence[str]) -> Column:
    """Null-safe equality of several columns."""
    condition = F.lit(True)
    for a, b in zip(left, right):
        condition = condition & F.col(a).eqNullSafe(F.col(b))
    return condition


def value_places(df: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Each distinct non-null value of a group, with the rows and the distinct values up to it.

    Returns the group columns, value, upto (rows with this value or a smaller
    one), n (rows of the group) and rank (from 1, among the distinct values).
    """
    keys = [f"key_{i}" for i in range(len(groups))]
    named = df.where(F.col(value).isNotNull()).select(*[F.col(g).alias(k) for g, k in zip(groups, keys)], F.col(value).alias("value"))
    counts = named.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("rows"))
    # Stored, because a range keeps its number only as long as the partitioning isn't repeated.
    ranged = write_and_reload(counts.repartitionByRange(*keys, "value").withColumn("range", F.spark_partition_id()), "value-places", "ranges")
    totals = ranged.groupBy(*keys, "range").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("values"))
    # One row for each range and group.
    group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    earlier = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(k).alias(f"start_{k}") for k in keys], F.col("range").alias("start_range"), F.sum("rows").over(group).alias("n"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"), F.coalesce(F.sum("values").over(earlier), F.lit(0)).alias("values_before"),
    )
    inside = Window.partitionBy(*keys, "range").orderBy("value")
    placed = ranged.withColumns({"here": F.sum("rows").over(inside), "place": F.row_number().over(inside)})
    same = _same(keys, [f"start_{k}" for k in keys]) & (F.col("range") == F.col("start_range"))
    return placed.join(starts, same).select(
        *[F.col(k).alias(g) for g, k in zip(groups, keys)], "value", (F.col("rows_before") + F.col("here")).alias("upto"), "n",
        (F.col("values_before") + F.col("place")).alias("rank"),
    )


def quantiles(df: DataFrame, value: str, shares: dict[str, float], groups: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of the non-null values of each group, linearly interpolated.

    ``shares`` maps output columns to shares from 0 to 1: a share p lies at
    position p * (n - 1) of the ordered values.  Returns the group columns, n
    and one column for each share.  Groups without values have no row; without
    ``groups`` there is always one row, with nulls if there are no values.
    """
    places = value_places(df, value, groups)
    position = {name: F.lit(float(p)) * (F.col("n") - 1) for name, p in shares.items()}
    # The value at a 0-based position is the smallest one that more rows than that reach.
    value_at = lambda place: F.min(F.when(F.col("upto") > place, F.col("value")))
    low = [value_at(F.floor(at)).alias(f"low_{name}") for name, at in position.items()]
    high = [value_at(F.ceil(at)).alias(f"high_{name}") for name, at in position.items()]
    found = places.groupBy(*groups).agg(F.max("n").alias("n"), *low, *high)
    between = lambda name: F.col(f"low_{name}") + (F.col(f"high_{name}") - F.col(f"low_{name}")) * (position[name] - F.floor(position[name]))
    return found.select(*groups, F.coalesce("n", F.lit(0)).alias("n"), *[between(name).alias(name) for name in shares])
