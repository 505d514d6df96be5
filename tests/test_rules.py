"""Skill rules, skill pay and neighbour votes against brute-force versions, on vacancies made up for the tests."""

import random
from collections import Counter
from itertools import combinations

import pytest

from skillpulse.operators import neighbours, quantiles, rules


def test_rules_match_brute_force(spark):
    draw = random.Random(3)
    rows = [draw.sample("abcdefg", draw.choice([0, 1, 2, 3, 5])) for _ in range(300)] + [list("wxyz")] * 9
    found = {tuple(r)[:3]: (r.confidence, r.lift) for r in rules.skill_rules(spark.createDataFrame([(r,) for r in rows], "skills array<string>"), 0.02, 0.3).collect()}
    named = lambda items: sum(set(items) <= set(r) for r in rows)
    expected = {}
    for size in range(1, 5):
        for known in combinations("abcdefgwxyz", size):
            for x in sorted(set("abcdefgwxyz") - set(known)):
                both = named([*known, x])
                if both >= 0.02 * len(rows) and both / named(known) >= 0.3:
                    expected[", ".join(known), x, both] = (both / named(known), both / named(known) / (named([x]) / len(rows)))
    assert found.keys() == expected.keys() and any(k.count(",") == 2 for k, _, _ in found)
    assert all(found[k] == pytest.approx(expected[k]) for k in found)


def test_skill_pay_is_compared_at_equal_experience(spark):
    rows = [("A", 200000.0, ["s"]), ("A", 400000.0, ["s"]), ("A", 200000.0, []), ("B", 600000.0, ["s", "t"]), ("B", 400000.0, []), ("B", 600000.0, []),
            ("C", 900000.0, ["s"]), ("D", None, ["s"]), ("D", 1.0, []), ("E", None, ["u"] * 1)]
    table = spark.createDataFrame(rows, "experience_clean string, salary_numeric double, skills array<string>")
    found = {r.skill: tuple(r)[1:] for r in rules.skill_salary_premium(table, 1).collect()}
    assert found == {"s": pytest.approx((3, 400000, 300000, 1 / 3)), "t": pytest.approx((1, 600000, 500000, 0.2))}
    assert {r.skill for r in rules.skill_salary_premium(table, 2).collect()} == {"s"}


@pytest.mark.parametrize("n_rows, n_bits", [(400, 12), (60, 12), (4, 5), (700, 6)])
def test_votes_match_brute_force(spark, n_rows, n_bits):
    draw = random.Random(n_rows)
    rows = [(i, sum(1 << b for b in range(n_bits) if draw.random() < 0.2), draw.choice(["x", "y", "z", None])) for i in range(n_rows)]
    rows.append((n_rows, (1 << n_bits) - 1, "far"))
    expected = Counter()
    for i, pattern, label in rows:
        near = sorted(((pattern ^ p).bit_count(), j, x) for j, p, x in rows if j != i and x)[:5]
        votes = Counter(x for _, _, x in near)
        best = min(votes, key=lambda x: (-votes[x], x), default=None)
        expected[i, pattern, label, best, votes[best], near[-1][0] if near else None] += 1
    table = spark.createDataFrame(rows, "id long, pattern long, label string").repartition(3)
    assert Counter(map(tuple, neighbours.vote(table, n_bits).collect())) == expected


def test_votes_without_voters(spark):
    table = spark.createDataFrame([(1, 3, None), (2, 1, None)], "id long, pattern long, label string")
    assert sorted(map(tuple, neighbours.vote(table, 2).collect())) == [(1, 3, None, None, 0, None), (2, 1, None, None, 0, None)]


def test_quantiles_are_exact_whatever_the_ranges(spark):
    draw = random.Random(1)
    rows = [(g, draw.choice([None, 7.0, draw.random() * 100])) for g in [None, "a", "a", "b"] * 200] + [("one", 5.0), ("none", None)]
    table = spark.createDataFrame(rows, "g string, x double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.g: (r.n, r.q, r.m) for r in quantiles.quantiles(table, "x", {"q": 0.25, "m": 0.9}, ["g"]).collect()}
        whole = quantiles.quantiles(table, "x", {"m": 0.5}).first()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")

    def at(values, p):
        values = sorted(values)
        low = int(p * (len(values) - 1))
        high = min(low + 1, len(values) - 1)
        return values[low] + (values[high] - values[low]) * (p * (len(values) - 1) - low)

    groups = {g: [x for h, x in rows if h == g and x is not None] for g in (None, "a", "b", "one")}
    assert found == {g: (len(v), pytest.approx(at(v, 0.25)), pytest.approx(at(v, 0.9))) for g, v in groups.items()}
    assert whole.m == pytest.approx(at([x for v in groups.values() for x in v], 0.5))
    assert quantiles.quantiles(table.limit(0), "x", {"m": 0.5}).first().m is None
