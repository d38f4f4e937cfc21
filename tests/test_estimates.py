"""Estimating and sampling jobs checked against exact brute-force answers, and graph search against a
breadth-first search in Python."""

from __future__ import annotations

import math
import os
from collections import deque

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.plans import pricing
from skyledger.plans.routes import unit_prices
from skyledger.plans.views import WarehouseViews


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_users_within_bounds(spark, mid_dir):
    got = {r.destination: (r.users_estimate, r.bookings) for r in jobs.approx_distinct_users_by_destination(spark, mid_dir).collect()}
    b = WarehouseViews(spark, mid_dir).bookings.where(F.col("user_id").isNotNull())
    exact = {r.destination: (r.u, r.n) for r in b.groupBy("destination").agg(F.count_distinct("user_id").alias("u"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(exact)
    for dest, (u, n) in exact.items():
        est, bookings = got[dest]
        assert bookings == n
        if u <= 100:
            assert est == u
        else:
            assert abs(est - u) <= 0.05 * u


def test_heavy_routes_within_bounds(spark, mid_dir):
    got = {r.flight_number: r.bookings_estimate for r in jobs.approx_heavy_routes(spark, mid_dir).collect()}
    detail = WarehouseViews(spark, mid_dir).bookings_detail
    exact = {r.route: r.n for r in detail.groupBy("route").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    for route, n in exact.items():
        if n >= 0.01 * total:
            assert route in got
        if n < 0.009 * total:
            assert route not in got
    for route, est in got.items():
        assert abs(est - exact[route]) <= 0.001 * total


def test_price_quantiles_within_rank_bounds(spark, mid_dir):
    got = {r.flight_number: r for r in jobs.approx_price_quantiles_by_route(spark, mid_dir).collect()}
    v = WarehouseViews(spark, mid_dir)
    units = unit_prices(pricing.with_converted_price(v.bookings_detail, v.rates))
    per_route: dict[str, list[float]] = {}
    for r in units.collect():
        per_route.setdefault(r.flight_number, []).append(r.unit_price)
    assert set(got) == set(per_route)
    for route, values in per_route.items():
        values.sort()
        n = len(values)
        assert got[route].n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == getattr(got[route], col)]
            assert ranks, f"{route} {col} is not one of the route's prices"
            if n <= 100:
                assert target in ranks
            else:
                assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_stratified_sample_bounds_and_reproducible(spark, mid_dir):
    sample = jobs.stratified_booking_sample(spark, mid_dir)
    again = jobs.stratified_booking_sample(spark, mid_dir)
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    b = WarehouseViews(spark, mid_dir).bookings
    n_by = {r.destination: r.n for r in b.groupBy("destination").agg(F.count(F.lit(1)).alias("n")).collect()}
    k_by = {r.destination: r.k for r in sample.groupBy("destination").agg(F.count(F.lit(1)).alias("k")).collect()}
    for dest, n in n_by.items():
        k = k_by.get(dest, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sample.exceptAll(b).count() == 0


def test_reachability_equals_python_bfs(spark, small_dir):
    got = {(r.origin, r.destination): r.hops for r in jobs.airport_reachability(spark, small_dir).collect()}
    s = WarehouseViews(spark, small_dir).schedule
    edges: dict[str, set[str]] = {}
    for r in s.select("departure_airport", "destination_airport").distinct().collect():
        a, b = r
        if a in ("UNKNOWN", "") or b in ("UNKNOWN", "") or a == b:
            continue
        edges.setdefault(a, set()).add(b)
    want = {}
    for origin in edges:
        seen, queue = {origin: 0}, deque([origin])
        while queue:
            node = queue.popleft()
            for nxt in edges.get(node, ()):
                if nxt not in seen:
                    seen[nxt] = seen[node] + 1
                    queue.append(nxt)
        want.update({(origin, d): h for d, h in seen.items() if d != origin})
    assert got == want


def test_reachability_on_a_made_up_chain(spark):
    from skyledger.operators.graph import shortest_hops

    # A made-up route network: a chain A->B->C->D, a shortcut A->C and a cycle back to A.
    edges = spark.createDataFrame([("A", "B"), ("B", "C"), ("C", "D"), ("A", "C"), ("D", "A"), ("B", "B")], "src string, dst string")
    got = {(r.origin, r.destination): r.hops for r in shortest_hops(edges).collect()}
    assert got[("A", "D")] == 2 and got[("B", "A")] == 3 and ("B", "B") not in got
    assert len(got) == 12
