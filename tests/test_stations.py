"""Station analytics against brute-force Python versions on small made-up trips."""

import datetime as dt
import random
import statistics

import numpy as np
import pytest

from pedalflow.functions.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from pedalflow.operators import graph, profile, stations


@pytest.fixture(scope="module")
def trips(spark):
    rng = random.Random(3)
    ids = ["AA100", "AA101", "AA102", "BB200", "CC300"]
    rows = []
    start = dt.datetime(2024, 5, 1)
    for i in range(400):
        s = rng.choice(ids[:4] + ["AA100"] * 4)  # one hot station
        e = rng.choice(ids)
        t0 = start + dt.timedelta(minutes=37 * i)
        secs = rng.choice([60, 61, 300, 300, 900, 3600, 7200])
        name = f"{s} name" if rng.random() > 0.05 else f"{s} other"
        rows.append((f"{i:016X}", rng.choice(["classic_bike", "electric_bike"]), t0, t0 + dt.timedelta(seconds=secs),
                     name, s, f"{e} name", e, 40.7 + rng.random() / 10, -74.0 - rng.random() / 10,
                     40.7, -74.0, rng.choice(["member", "casual"])))
    rows += rows[:10]  # exact repeats count as separate trips
    return spark.createDataFrame(rows, TRIP_SCHEMA).select(*TRIP_COLUMNS).cache()


def test_exact_median_and_stats(trips):
    data = trips.collect()
    groups = {}
    for r in data:
        groups.setdefault((r["rideable_type"], r["member_casual"]), []).append(
            int((r["ended_at"] - r["started_at"]).total_seconds()))
    for r in stations.duration_by_type(trips).collect():
        vals = groups[(r["bike_type"], r["user_type"])]
        assert r["rides"] == len(vals)
        assert r["median_seconds"] == statistics.median(vals)
        assert (r["min_seconds"], r["max_seconds"]) == (min(vals), max(vals))
        assert r["mean_seconds"] == pytest.approx(sum(vals) / len(vals))


def test_net_flow_and_directory(trips):
    data = trips.collect()
    flow = {(r["station_id"], r["day"]): (r["departures"], r["arrivals"], r["net"])
            for r in stations.daily_net_flow(trips).collect()}
    dep, arr = {}, {}
    for r in data:
        k = (r["start_station_id"], r["started_at"].date())
        dep[k] = dep.get(k, 0) + 1
        k = (r["end_station_id"], r["ended_at"].date())
        arr[k] = arr.get(k, 0) + 1
    for k in set(dep) | set(arr):
        assert flow[k] == (dep.get(k, 0), arr.get(k, 0), arr.get(k, 0) - dep.get(k, 0))
    names = {}
    for r in data:
        for sid, name in ((r["start_station_id"], r["start_station_name"]), (r["end_station_id"], r["end_station_name"])):
            names.setdefault(sid, {}).setdefault(name, 0)
            names[sid][name] += 1
    for r in stations.station_directory(trips).collect():
        best = sorted(names[r["station_id"]].items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        assert r["name"] == best and r["sightings"] == sum(names[r["station_id"]].values())


def test_top_pairs_and_heavy_hitters(trips):
    pairs = stations.station_pairs(trips)
    top = stations.top_station_pairs(pairs, k=3).collect()
    ranked = sorted(((-r["rides"], r["start_station_id"], r["end_station_id"]) for r in pairs.collect()))[:3]
    assert [(r["rank"], -r["rides"], r["start_station_id"], r["end_station_id"]) for r in top] == \
        [(i + 1, *x) for i, x in enumerate(ranked)]
    hot = {r["station_id"]: r["rides"] for r in profile.heavy_hitters(trips, "start_station_id", 0.3).collect()}
    assert list(hot) == ["AA100"]


def brute_force_rank(edges, damping=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[ix[b], ix[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = r[out == 0].sum()
        contrib = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = (1 - damping) / n + damping * (contrib + spread / n)
    return dict(zip(nodes, r))


def test_flow_rank_matches_power_iteration(spark):
    edges = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("A", "A", 1), ("B", "D", 2), ("E", "A", 1)]
    rows = []
    base = dt.datetime(2024, 1, 1)
    for a, b, w in edges:
        for k in range(w):
            rows.append(("X" * 16, "classic_bike", base, base + dt.timedelta(minutes=5 + k), "n", a, "n", b,
                         40.0, -74.0, 40.0, -74.0, "member"))
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    got = {r["station_id"]: r["score"] for r in graph.station_flow_rank(df).collect()}
    want = brute_force_rank(edges)
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-6)
