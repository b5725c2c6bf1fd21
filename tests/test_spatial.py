"""Spatial operators against brute force on small made-up points."""

from __future__ import annotations

import math
import random
from staylens.operators.spatial import connected_components, pairs_within, star_edges


def _haversine(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    dp, dl = p2 - p1, math.radians(lo2) - math.radians(lo1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _points():
    rng = random.Random(5)
    pts = []
    # Made-up locations: tight clusters, the date line, both poles, repeats.
    centres = [(48.85, 2.35), (0.0, 179.9995), (0.0, -179.9995), (89.9999, 10.0), (-89.9999, -120.0), (35.0, 139.0)]
    for i in range(240):
        c = centres[i % len(centres)]
        lat = max(-90.0, min(90.0, c[0] + rng.uniform(-0.01, 0.01)))
        lon = c[1] + rng.uniform(-0.01, 0.01)
        lon = ((lon + 180.0) % 360.0) - 180.0
        pts.append((i, lat, lon))
    pts.append((1000, 48.85, 2.35))
    pts.append((1001, 48.85, 2.35))
    return pts


def test_pairs_within_equals_brute_force(spark):
    pts = _points()
    df = spark.createDataFrame(pts, "id long, latitude double, longitude double")
    for km in (0.05, 0.5, 1.0, 3.0):
        got = {(r.id_a, r.id_b) for r in pairs_within(df, km).collect()}
        want = {
            (a[0], b[0])
            for a in pts
            for b in pts
            if a[0] < b[0] and _haversine(a[1:], b[1:]) <= km
        }
        assert got == want, km


def _components_brute(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def test_connected_components_equal_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(260)]
    # A long chain, so several rounds are needed.
    edges += [(1000 + i, 1001 + i) for i in range(60)]
    vertices = {v for e in edges for v in e if e[0] != e[1]}
    want = _components_brute([e for e in edges if e[0] != e[1]], vertices)
    got = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert {r.id: r.component for r in got.collect()} == want


def test_star_edges_give_group_components(spark):
    rows = [(1, "a"), (5, "a"), (3, "a"), (2, "b"), (9, "c"), (4, "c")]
    edges = star_edges(spark.createDataFrame(rows, "id long, k string"), "id", ["k"])
    assert sorted(tuple(r) for r in edges.collect()) == [(3, 1), (5, 1), (9, 4)]
