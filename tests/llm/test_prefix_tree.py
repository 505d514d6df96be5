"""The tree of shared openings against a brute-force version.  All chat turns are made up for the tests."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from skillpulse.llm import prefix_tree

HELLO, HOW, BYE = ("user", "hello"), ("assistant", "how can I help?"), ("user", "")
CONVERSATIONS = {
    10: [HELLO, HOW], 2: [HELLO, HOW], 100: [HELLO, HOW, BYE], 4: [HELLO], 5: [], 6: [("assistant", "hello")], 7: [HELLO, HOW, BYE, HELLO],
    8: [BYE] * 300, 9: [BYE] * 299 + [HELLO], 11: [("user", "é" * 50_000)], **{i: [HELLO, HOW, ("user", "again")] for i in range(20, 60)},
}


def tree(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, rows = {}, {}, Counter()
    for path in sorted(members, key=len, reverse=True):
        m = members[path]
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = (len(m) - 1) * len(path[-1][1] if path else "") + sum(saved[c] for c in children[path])
        ends = ",".join(str(c) for c in m if len(conversations[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        rows[m[0], len(path), parent, len(m), len(children[path]), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return rows


@pytest.mark.parametrize("rows_in_a_block", [1, 3, 10_000])
def test_tree_matches_brute_force_for_any_block_size(spark, rows_in_a_block):
    table = spark.createDataFrame([*CONVERSATIONS.items(), (None, [HELLO])], "conv_id long, turns array<struct<role:string,text:string>>")
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_in_a_block), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert Counter(map(tuple, prefix_tree.prefix_tree(table).collect())) == tree(CONVERSATIONS)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (None, 1, "user", "lost"), (1, 2, "user", "c"), (2, None, None, None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in prefix_tree.gather_turns(table).collect()}
    assert found == {1: [("", "a"), ("user", ""), ("user", "c"), ("user", "c")], 2: [("", "")]}
    assert prefix_tree.prefix_tree(prefix_tree.gather_turns(table.limit(0))).count() == 0


def test_extents_match_a_plain_scan():
    lcp = np.random.default_rng(1).integers(0, 4, 50)
    row, depth = np.repeat(np.arange(50), 5), np.tile(np.arange(5), 50)
    left, right = prefix_tree.extents(prefix_tree.RangeMinimum(lcp), row, depth)
    for r, d, low, high in zip(row, depth, left, right):
        assert low == max([i for i in range(1, r + 1) if lcp[i] < d], default=0)
        assert high == min([i for i in range(r + 1, 50) if lcp[i] < d], default=50) - 1
