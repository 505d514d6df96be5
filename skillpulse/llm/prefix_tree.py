"""Merge conversations that open alike into a tree of shared prefixes.

Conversations are sorted by their turns across the cluster, so the members of
every prefix stand in one interval.  The sorted rows are cut into blocks.  In a
block, neighbours' common prefix lengths (LCPs) go into a sparse table for
range minima, and each prefix finds both ends of its interval by binary search,
independently of all others.  Sums over intervals then describe the subtree
below a prefix.  Prefixes that reach over several blocks are added up by key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.writer import write_and_reload
from .text_hash import mix

BLOCK_SCHEMA = (
    "part int, block int, conv_ids array<bigint>, sizes array<int>, hash_a array<bigint>, hash_b array<bigint>, "
    "lengths array<bigint>, lcp_before int, lcp_after int"
)
NODE_SCHEMA = (
    "key_a bigint, key_b bigint, parent_a bigint, parent_b bigint, depth bigint, conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved bigint, ends_sha256 string, first_end bigint, open_ends binary"
)
NO_ENDS = hashlib.sha256(b"").hexdigest()


def gather_turns(rows: DataFrame) -> DataFrame:
    """Conversations from a table of turns: conv_id and turns, an array of (role, text).

    Turns are ordered by turn, null first; ties by role, then text.  A null
    role or text becomes empty.  Rows without a conv_id belong to no conversation.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    # A conversation is one record, so its turns are gathered whole.
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


def _common(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> int:
    """Length of the common prefix of two paths, each given as two arrays of hashes."""
    n = min(len(a[0]), len(b[0]))
    apart = np.flatnonzero((a[0][:n] != b[0][:n]) | (a[1][:n] != b[1][:n]))
    return int(apart[0]) if len(apart) else n


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sorted rows into one row a block, with the LCPs at its edges; null at the edges of the partition."""
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("conv_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
                        ("hash_a", pa.list_(pa.int64())), ("hash_b", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("lcp_before", pa.int32()), ("lcp_after", pa.int32())])
    part, waiting, last = TaskContext.get().partitionId(), None, None
    for number, batch in enumerate(b for b in batches if b.num_rows):
        path = batch.column("path")
        sizes, turns = path.value_lengths().to_numpy(zero_copy_only=False), path.flatten()
        a, b, lengths = (turns.field(i).to_numpy(zero_copy_only=False) for i in range(3))
        first = (a[: sizes[0]], b[: sizes[0]])
        before = None if last is None else _common(last, first)
        if waiting is not None:
            yield pa.RecordBatch.from_pylist([waiting | {"lcp_after": before}], schema)
        waiting = {"part": part, "block": number, "conv_ids": batch.column("conv_id").to_numpy(), "sizes": sizes, "hash_a": a, "hash_b": b,
                   "lengths": lengths, "lcp_before": before}
        last = (a[len(a) - sizes[-1] :].copy(), b[len(b) - sizes[-1] :].copy())
    if waiting is not None:
        yield pa.RecordBatch.from_pylist([waiting | {"lcp_after": None}], schema)


class RangeMinimum:
    """Minima of any range of an array in constant time, from a sparse table."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (half := 1 << (len(self.levels) - 1)) * 2 <= len(values):
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def smallest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Minima over the ranges from ``low`` to ``high``, both included."""
        level = np.frexp(high - low + 1)[1] - 1
        result = np.empty(len(low), self.levels[0].dtype)
        for k in np.unique(level).tolist():
            at = level == k
            result[at] = np.minimum(self.levels[k][low[at]], self.levels[k][high[at] + 1 - (1 << k)])
        return result


def extents(lcps: RangeMinimum, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share the first ``depth`` turns of each ``row``.

    ``lcps`` holds at i the LCP of rows i - 1 and i.  Both ends are found by
    binary search over range minima, for all candidates at once.
    """
    n = len(lcps.levels[0])
    left, right = row.copy(), row.copy()
    for k in reversed(range(len(lcps.levels))):
        minima, step = lcps.levels[k], 1 << k
        start = left - step + 1
        left = np.where((start >= 1) & (minima[np.maximum(start, 0)] >= depth), left - step, left)
        start = right + 1
        right = np.where((start + step <= n) & (minima[np.minimum(start, n - step)] >= depth), right + step, right)
    return left, right


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])


def _ends(conv_ids: np.ndarray, new_path: np.ndarray, open_first: bool, open_last: bool) -> tuple[list, list, list]:
    """For every distinct whole path of a block: digest of its conv_ids, or the ids themselves if the next block may have more."""
    digests, first_ids, texts = [], [], []
    bounds = [*np.flatnonzero(new_path).tolist(), len(conv_ids)]
    for low, high in zip(bounds[:-1], bounds[1:]):
        ids = ",".join(map(str, conv_ids[low:high].tolist())).encode()
        is_open = (open_first and low == 0) or (open_last and high == len(conv_ids))
        digests.append(None if is_open else hashlib.sha256(ids).hexdigest())
        first_ids.append(int(conv_ids[low]) if is_open else None)
        texts.append(ids if is_open else None)
    return digests, first_ids, texts


def _block_nodes(conv_ids, sizes, hashes, lengths, before, after) -> pa.RecordBatch:
    """Every prefix in one block of sorted conversations, described by the rows of this block."""
    n, rows = len(sizes), np.arange(len(sizes))
    start = np.cumsum(sizes) - sizes
    owner = np.repeat(rows, sizes)
    depth_of = np.arange(len(owner)) - start[owner]  # turns before each turn

    # LCPs of neighbours: where a turn first differs from the one above it.
    above = start[owner - 1] + depth_of
    same = (owner > 0) & (depth_of < sizes[owner - 1])
    for h in hashes:
        same &= h[np.where(same, above, 0)] == h
    apart = np.flatnonzero(~same)[::-1]
    lcp = np.append(sizes, after)
    lcp[owner[apart]] = depth_of[apart]
    lcp[0] = before

    # A row brings in the prefixes longer than its LCP; the first row of a block all of its prefixes.
    least = np.where(rows == 0, 0, lcp[:n] + 1)
    brought = sizes + 1 - least
    row = np.repeat(rows, brought)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(brought) - brought, brought) + least[row]
    left, right = extents(RangeMinimum(lcp[:n]), row, depth)

    chars = _sums(lengths)
    opening = lambda r, d: chars[start[r] + np.maximum(d, 0)] - chars[start[r]]  # code points of the first d turns
    whole = opening(rows, sizes)
    total, added = _sums(whole), _sums(whole - opening(rows, lcp[:n]))
    n_convs = right - left + 1
    distinct = added[right + 1] - added[left + 1] + whole[left] - opening(left, np.maximum(depth - 1, lcp[left]))
    saved = total[right + 1] - total[left] - n_convs * opening(left, depth - 1) - distinct

    branches = rows[(rows > 0) & (sizes > lcp[:n])]
    branches = np.sort(lcp[branches] * (n + 1) + branches)
    below = np.searchsorted(branches, depth * (n + 1) + right, "right") - np.searchsorted(branches, depth * (n + 1) + left, "right")
    n_children = below + ((sizes[left] > depth) & (lcp[left] <= depth))
    leaves = _sums((lcp[1:] < sizes).astype(np.int64))

    # A prefix is named by the sum of its turns' hashes, each mixed with its place; the root by zeros.
    keys = []
    with np.errstate(over="ignore"):
        for h in hashes:
            steps = _sums(mix(h.view(np.uint64) + mix(depth_of.astype(np.uint64) + np.uint64(1))))
            name = lambda d: (steps[start[row] + np.maximum(d, 0)] - steps[start[row]]).view(np.int64)
            keys.append((name(depth), name(depth - 1)))

    new_path = (rows == 0) | (lcp[:n] < sizes)
    columns = {"ends_sha256": [], "first_end": [], "open_ends": []}
    found = _ends(conv_ids, new_path, before >= sizes[0], after >= sizes[-1])
    is_end = pa.array(np.where(depth == sizes[row], np.cumsum(new_path)[row] - 1, -1))
    is_end = pa.compute.if_else(pa.compute.greater_equal(is_end, 0), is_end, None)
    for (name_, values), kind in zip(zip(columns, found), (pa.string(), pa.int64(), pa.binary())):
        columns[name_] = pa.array(values, kind).take(is_end)
    columns = {
        "key_a": keys[0][0], "key_b": keys[1][0], "parent_a": keys[0][1], "parent_b": keys[1][1], "depth": depth,
        "conv_id": RangeMinimum(conv_ids).smallest(left, right), "n_convs": n_convs, "n_children": n_children,
        "n_leaves": leaves[right + 1] - leaves[left], "saved": saved,
    } | columns
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v.astype(np.int64)) for k, v in columns.items()})


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            values = lambda name: batch.column(name)[i].values.to_numpy(zero_copy_only=False).astype(np.int64)
            yield _block_nodes(
                values("conv_ids"), values("sizes"), [values("hash_a"), values("hash_b")], values("lengths"),
                batch.column("lcp_before")[i].as_py(), batch.column("lcp_after")[i].as_py(),
            )


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids of each prefix, from sorted pieces that are read one by one."""
    key = state = None
    row = lambda: pa.RecordBatch.from_pylist([{"key_a": key[0], "key_b": key[1], "joined_sha256": state.hexdigest()}])
    for batch in batches:
        for a, b, ids in zip(*(batch.column(c) for c in ("key_a", "key_b", "open_ends"))):
            if (a.as_py(), b.as_py()) != key:
                if state is not None:
                    yield row()
                key, state = (a.as_py(), b.as_py()), hashlib.sha256(ids.as_py())
            else:
                state.update(b"," + ids.as_py())
    if state is not None:
        yield row()


def _edge_lcps(blocks: DataFrame) -> DataFrame:
    """LCPs between the last conversation of every partition and the first of the next, a row for each partition."""
    turns = F.arrays_zip("hash_a", "hash_b")
    size = lambda i: F.element_at("sizes", i)
    # One row for each partition, whatever the number of conversations.
    order = Window.orderBy("part")
    edges = blocks.groupBy("part").agg(
        F.max(F.when(F.col("lcp_before").isNull(), F.slice(turns, F.lit(1), size(1)))).alias("first"),
        F.max(F.when(F.col("lcp_after").isNull(), F.slice(turns, F.size(turns) - size(-1) + 1, size(-1)))).alias("last"),
    ).withColumn("previous", F.lag("last").over(order))
    apart = F.array_position(F.transform(F.arrays_zip("previous", "first"), lambda t: t["previous"].eqNullSafe(t["first"])), False)
    edges = edges.withColumn("edge_before", F.when(F.col("previous").isNull(), -1).when(apart > 0, apart - 1).otherwise(F.size("previous")).cast("int"))
    return edges.select("part", "edge_before", F.coalesce(F.lead("edge_before").over(order), F.lit(-1)).alias("edge_after"))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """The tree of all distinct openings of ``conversations``.

    ``conversations`` has conv_id (long) and turns, an array of (role, text)
    (see ``gather_turns``); null turns count as none, null roles and texts as
    empty, and rows without a conv_id are left out.  Every distinct sequence
    of first turns is a node, from the root without turns down.  Its members
    are the conversations that start with it.  Returns a row for each node:

    conv_id (smallest member), depth (turns), parent_conv_id (the parent's
    conv_id), n_convs (members), n_children, n_leaves (nodes without children
    in its subtree, itself included), saved_tokens (code points that sharing
    saves in its subtree: each node's last text once for every member but the
    first) and ends_sha256 (digest of the ascending conv_ids that end at this
    node, joined by commas).  No conversations make no tree.
    """
    run_dir = new_run_dir(conversations.sparkSession, "prefix-tree")
    store = lambda df, name: write_and_reload(df, "prefix-tree", name, run_dir)
    empty = F.lit("")
    hashed = lambda t: (F.coalesce(t["role"], empty), F.coalesce(t["text"], empty))
    path = F.transform("turns", lambda t: F.struct(
        F.xxhash64(*hashed(t)).alias("a"), F.xxhash64(F.lit(1), *hashed(t)).alias("b"), F.length(hashed(t)[1]).cast("long").alias("length")
    ))
    none = F.array().cast("array<struct<a:bigint,b:bigint,length:bigint>>")
    # The id is part of the range, so that copies of one conversation are spread over partitions too.
    blocks = store(
        conversations.where("conv_id IS NOT NULL").select("conv_id", F.coalesce(path, none).alias("path"))
        .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(_blocks, BLOCK_SCHEMA), "blocks",
    )
    whole = blocks.join(F.broadcast(_edge_lcps(blocks)), "part").select(
        "conv_ids", "sizes", "hash_a", "hash_b", "lengths",
        F.coalesce("lcp_before", "edge_before").alias("lcp_before"), F.coalesce("lcp_after", "edge_after").alias("lcp_after"),
    )
    pieces = store(whole.mapInArrow(_nodes, NODE_SCHEMA), "pieces")
    key = ["key_a", "key_b"]
    digests = (
        pieces.where("open_ends IS NOT NULL").select(*key, "first_end", "open_ends").repartition(*key).sortWithinPartitions(*key, "first_end")
        .mapInArrow(_digest_runs, "key_a bigint, key_b bigint, joined_sha256 string")
    )
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    nodes = store(
        pieces.groupBy(*key, "parent_a", "parent_b", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
        .join(digests, key, "left"), "nodes",
    )
    parents = nodes.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, ["parent_a", "parent_b", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("joined_sha256", "ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
