"""Neighbour search against brute force."""

import numpy as np

from skillpulse.llm import neighbours


def test_search_finds_nearly_all_true_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((6000, 32))
    vectors[100:140] = vectors[99]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(6000, None), (6050, [0.0] * 32), (6100, [float("nan")] * 32), (6150, [None] * 32), (6200, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    found = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 6000, 50))
    norms, hits = np.linalg.norm(vectors, axis=1), 0
    for q, result in found.items():
        cosine = vectors @ vectors[q] / norms / norms[q]
        cosine[q] = -2
        hits += len({v for v, _ in result.values()} & set(np.argsort(-cosine, kind="stable")[:5].tolist()))
        assert sorted(result) == [1, 2, 3, 4, 5] and all(abs(cosine[v] - s) < 1e-9 for v, s in result.values())
    assert hits >= 0.9 * 5 * len(found)
    assert [found[100][k][0] for k in range(1, 6)] == [99, 101, 102, 103, 104]
