"""Split a large table by a compact filter over ids before it is joined.

The filter is a bitmap of hashed ids with a fixed number of bits, so it can
always be broadcast.  Rows outside it surely have none of the ids and needn't
be shuffled for the exact join that follows.  A crowded bitmap lets more rows
through to that join but never changes its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 20  # rows of the bitmap, of 64 bits each


def mark_possible(rows: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Every row of ``rows`` as a struct ``row`` with ``possible``: false if the only column of ``ids`` surely lacks its id.

    Null is an id like any other.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(64 * FILTER_WORDS))
    bit = lambda p: F.expr(f"shiftleft(1L, cast({p} % 64 AS INT))")
    words = (
        ids.select(place(F.col(f"`{ids.columns[0]}`")).alias("place"))
        .groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.bit_or(bit("place")).alias("bits"))
    )
    marked = rows.select(F.struct("*").alias("row")).withColumn("place", place(F.col(f"row.`{id_column}`")))
    return (
        marked.withColumn("word", F.floor(F.col("place") / 64)).join(F.broadcast(words), "word", "left")
        .select("row", (F.coalesce("bits", F.lit(0)).bitwiseAND(bit("place")) != 0).alias("possible"))
    )


def semi_join(rows: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Rows whose id is in the only column of ``ids``."""
    possible = mark_possible(rows, ids, id_column).where("possible").select("row")
    wanted = ids.toDF("wanted_id")
    return possible.join(wanted, F.col(f"row.`{id_column}`").eqNullSafe(F.col("wanted_id")), "left_semi").select("row.*")
