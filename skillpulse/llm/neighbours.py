"""Approximate nearest neighbours with a forest of hash prefixes.

Every tree gives each vector a long string of bits, the sides of random planes
it lies on, and keeps the vectors sorted by it.  A query descends to its
longest matching prefix in all trees at once, then ascends in step to shorter
prefixes for more candidates, which are ranked by their exact cosine.  It stops
when further candidates no longer change the nearest ones.

The index is cut into shards of bounded size.  A shard's trees are built in one
task, and the queries stream past them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

NEIGHBOURS = 5
QUERY_STEP = 50  # ids divisible by it are queries
SHARD_ROWS = 20_000
TREES = 64
BITS = 16
QUIET_ASCENTS = 3  # ascents without a change that end a search; data with clusters need no more
CANDIDATE_SHARE = 0.45  # of a shard, ends any search: without clusters in the data, fewer candidates miss neighbours

FOUND_SCHEMA = "vector_key bigint, vec_id bigint, score double"


class PrefixForest:
    """Sorted arrays of hash strings over the rows of one matrix."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 0):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * bits))
        self.trees, self.bits = trees, bits
        strings = self._strings(self.vectors / self.norms[:, None])
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=0)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        sides = (vectors @ self.planes > 0).reshape(len(vectors), self.trees, self.bits)
        return sides @ (1 << np.arange(self.bits)[::-1])

    def matches(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the rows stand that share each prefix of each query, in every tree: first and end, by length, query and tree."""
        strings = self._strings(queries / np.sqrt((queries**2).sum(axis=1))[:, None])
        low = np.zeros((self.bits + 1, len(queries), self.trees), np.int64)
        high = np.full_like(low, len(self.ids))
        for length in range(1, self.bits + 1):
            shift = self.bits - length
            for tree in range(self.trees):
                prefix = strings[:, tree] >> shift
                low[length, :, tree] = np.searchsorted(self.strings[:, tree], prefix << shift)
                high[length, :, tree] = np.searchsorted(self.strings[:, tree], (prefix + 1) << shift)
        return low, high

    def search(self, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and cosines of the ``k`` nearest candidates of each query; ties go to smaller ids.

        All trees ascend together to shorter prefixes.  The search ends when
        several ascents in a row leave the nearest as they were, or when the
        trees have offered a fixed share of all rows.
        """
        norms = np.sqrt((queries**2).sum(axis=1))
        low, high = self.matches(queries)
        for q, (query, norm) in enumerate(zip(queries, norms)):
            seen = np.zeros(len(self.ids), bool)
            rows, score, quiet, n_seen = np.zeros(0, np.int64), np.zeros(0), 0, 0
            for length in reversed(range(self.bits + 1)):
                offered = np.zeros(len(self.ids), bool)
                for tree, (first, end) in enumerate(zip(low[length, q].tolist(), high[length, q].tolist())):
                    offered[self.order[first:end, tree]] = True
                new = np.flatnonzero(offered & ~seen)
                seen, n_seen = offered, n_seen + len(new)
                all_rows = np.concatenate([rows, new])
                all_scores = np.concatenate([score, (self.vectors[new] @ query) / (self.norms[new] * norm)])
                best = np.lexsort((all_rows, -all_scores))[:k]
                quiet = quiet + 1 if len(rows) == k and np.array_equal(all_rows[best], rows) else 0
                rows, score = all_rows[best], all_scores[best]
                if quiet == QUIET_ASCENTS or (len(rows) == k and n_seen >= CANDIDATE_SHARE * len(self.ids)):
                    break
            yield self.ids[rows], score


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("vector")
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _search_shards(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive by shard, its index rows first: gather these, then answer the queries as they stream in."""
    shard, ids, vectors, forest = None, [], [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("dimension", "shard", "is_query")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts[:-1], cuts[1:]):
            part, here = batch.slice(low, high - low), tuple(keys[:2, low])
            if here != shard:
                shard, ids, vectors, forest = here, [], [], None
            if not keys[2, low]:
                ids.append(part.column("vec_id").to_numpy()), vectors.append(_matrix(part))
                continue
            if not ids:
                continue
            forest = forest or PrefixForest(np.concatenate(ids), np.concatenate(vectors))
            found = list(forest.search(_matrix(part), k))
            sizes = [len(f) for f, _ in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part.column("vector_key").to_numpy(), sizes)),
                 pa.array(np.concatenate([f for f, _ in found])), pa.array(np.concatenate([s for _, s in found]))],
                ["vector_key", "vec_id", "score"],
            )


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(index: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest index rows found for every query, by cosine.

    Both tables have vec_id (long) and embedding (array of numbers).  A query
    isn't its own neighbour: rows with its id are left out.  Returns query_id,
    rank (from 1), vec_id and score, the cosine in double precision; ties go
    to the smaller vec_id.  Null and zero vectors and those with a null or
    non-finite component take no part, and only vectors of equal length are
    compared.  A query with fewer than ``k`` candidates gets them all.
    Repeated rows count once; an id with several vectors is as near as the
    nearest of them.
    """
    vectors = lambda df: df.where("vec_id IS NOT NULL").select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        _usable(F.col("vector"))
    ).withColumn("vector_key", F.xxhash64("vector")).dropDuplicates(["vec_id", "vector_key"])
    # Equal vectors are equally near: of each, the smallest ids are all that can be among the k nearest.
    equal = Window.partitionBy("vector_key").orderBy("vec_id")
    index = vectors(index).withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1).drop("place")
    asked = vectors(queries)
    shards = max(1, -(-index.count() // SHARD_ROWS))
    sharded = index.select(
        F.size("vector").alias("dimension"), F.pmod(F.xxhash64(F.lit(3), "vec_id"), F.lit(shards)).alias("shard"),
        F.lit(0).alias("is_query"), "vec_id", "vector_key", "vector",
    )
    streamed = asked.dropDuplicates(["vector_key"]).select(
        F.size("vector").alias("dimension"), F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"),
        F.lit(1).alias("is_query"), "vec_id", "vector_key", "vector",
    )
    found = (
        sharded.union(streamed).repartition(2 * shards, "dimension", "shard")
        .sortWithinPartitions("dimension", "shard", "is_query")
        .mapInArrow(lambda batches: _search_shards(batches, k + 1), FOUND_SCHEMA)
    )
    nearest = lambda key: Window.partitionBy(key).orderBy(F.col("score").desc(), "vec_id")
    merged = found.withColumn("place", F.row_number().over(nearest("vector_key"))).where(F.col("place") <= k + 1)
    return (
        asked.select(F.col("vec_id").alias("query_id"), "vector_key").join(merged, "vector_key")
        .where("query_id <> vec_id")
        .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(nearest("query_id"))).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other embeddings of every 50th one, among all of them."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % QUERY_STEP == 0))
