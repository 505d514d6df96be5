"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.writer import write_and_reload


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id in a table of links (columns a and b, long).

    Returns id and component.  Each round replaces links by links to the
    smallest neighbour, first for larger and then for smaller neighbours, so
    that every component ends as a star around its smallest id after a number
    of rounds that grows with the logarithm of its diameter.  A hub's links
    are never gathered: minima are combined before each shuffle.
    """
    run_dir = new_run_dir(links.sparkSession, "components")
    store = lambda df, name: write_and_reload(df, "components", name, run_dir)
    links = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state, step = None, 0
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = store(both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), f"large-{step}")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        links = store(
            small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b"))).distinct(), f"small-{step}",
        )
        # The links are stable once a round leaves their number and checksum as they were.
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state, step = now, step + 1
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("id"), "component").distinct())
