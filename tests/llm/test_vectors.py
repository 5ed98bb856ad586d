"""Near-duplicate and nearest vectors against brute force, with unusable vectors among them."""

import numpy as np

from pedalflow.llm import near_vectors, nearest
from pedalflow.llm.links import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [(9001, None, 1), (9002, [], 1), (9003, [0.0] * 16, 1), (9004, [float("nan")] * 16, 1), (9005, [None] + [1.0] * 15, 1),
       (9006, [1.0, 2.0], 1)]


def vectors():
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 16))
    near = np.concatenate([base, base[:20] + 0.02 * rng.standard_normal((20, 16)), np.repeat(base[:3], 40, axis=0) * 2,
                           base[:20] + 0.05 * rng.standard_normal((20, 16))])
    return near.astype(np.float32), [None if i % 17 == 5 else i % 20 % 3 for i in range(len(near))]


def test_links_equal_brute_force(spark):
    values, labels = vectors()
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(values, labels))] + ODD
    unit = values.astype(float) / np.linalg.norm(values.astype(float), axis=1)[:, None]
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    linked = (unit @ unit.T >= 0.98) & same
    np.fill_diagonal(linked, False)
    lowest = np.arange(len(values))
    for _ in range(len(values)):
        lowest = np.minimum(lowest, np.where(linked, lowest[None, :], len(values)).min(axis=1))
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for i in range(len(values)):
        assert (got[i].n_links, got[i].component_id) == (linked[i].sum(), lowest[i])
    assert all(got[i].n_links == 0 and got[i].kept for i, _, _ in ODD)


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(0, 300)]
    hub = [(1000, i) for i in range(1001, 1200)]
    got = connected_components(spark.createDataFrame(chain + hub + [(5000, 5000)], "a long, b long")).collect()
    assert {r.component for r in got if r.node <= 300} == {0} and {r.component for r in got if r.node >= 1000} == {1000}
    assert len(got) == 301 + 200


def test_nearest_reach_recall_and_order(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 16)) * 3
    values = (centres[rng.integers(0, 12, 3000)] + rng.standard_normal((3000, 16))).astype(np.float32)
    values[100:140] = values[99]
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(values)] + ODD, SCHEMA)
    got = nearest.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=20).collect()
    exact, hits = values.astype(float), 0
    by_query = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        by_query.setdefault(r.query_id, []).append(r)
        assert abs(r.score - exact[r.query_id] @ exact[r.vec_id]) < 1e-9 if r.vec_id < 3000 else True
    for query in range(0, 3000, 20):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:20]
        found = by_query[query]
        assert [r["rank"] for r in found] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
        hits += len({r.vec_id for r in found} & set(best.tolist()))
    assert hits >= 0.9 * 20 * 150


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [0.5, 0.5], 1), (2, [0.0, 1.0], 1)] + ODD[:4], SCHEMA)
    got = nearest.nearest_neighbours(few, few.where("vec_id = 0"), k=20).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 1, 0.5), (2, 2, 0.0)]
    none = few.where("vec_id < 0")
    assert nearest.nearest_neighbours(none, none).count() == near_vectors.near_duplicate_vectors(none).count() == 0
