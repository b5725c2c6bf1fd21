"""Location queries over the catalogue against brute force in plain Python.

The catalogue holds a few hundred hotels, so every pair can be checked
directly; larger radii than the defaults make the pair and group sets
non-trivial.
"""

from __future__ import annotations

import math
import os

import pytest

BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"


def _haversine(la1, lo1, la2, lo2):
    p1, p2 = math.radians(la1), math.radians(la2)
    dp, dl = p2 - p1, math.radians(lo2) - math.radians(lo1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _geohash(lat, lon, n):
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, out, even = [], [], True
    while len(out) < n:
        if even:
            mid = (lon_lo + lon_hi) / 2
            bits.append(1 if lon >= mid else 0)
            lon_lo, lon_hi = (mid, lon_hi) if lon >= mid else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bits.append(1 if lat >= mid else 0)
            lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
        even = not even
        if len(bits) == 5:
            out.append(BASE32[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


def _located(rows):
    return [
        r
        for r in rows
        if r["latitude"] is not None
        and r["longitude"] is not None
        and -90.0 <= r["latitude"] <= 90.0
        and -180.0 <= r["longitude"] <= 180.0
    ]


@pytest.fixture(scope="module")
def sf01():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.1")


def test_hotels_listed_at_one_spot_form_one_group(spark):
    from pyspark.sql import functions as F

    from staylens.operators.spatial import connected_components, pairs_within, star_edges

    # Made-up points: 300 listings at one coordinate, a chain of near points
    # leading away from it, and isolated points.
    rows = [(i, 10.0, 20.0) for i in range(300)]
    rows += [(1000 + k, 10.0 + 0.0006 * (k + 1), 20.0) for k in range(5)]
    rows += [(2000 + k, -30.0 + k, 100.0) for k in range(5)]
    pts = spark.createDataFrame(rows, "id long, latitude double, longitude double")
    same = star_edges(pts, "id", ["latitude", "longitude"])
    spots = pts.groupBy("latitude", "longitude").agg(F.min("id").alias("id"))
    near = pairs_within(spots, 0.1).select(F.col("id_a").alias("src"), F.col("id_b").alias("dst"))
    assert same.count() <= 300 and near.count() < 50
    comps = {r["id"]: r["component"] for r in connected_components(same.unionByName(near)).collect()}
    assert {comps[i] for i in range(300)} | {comps[1000 + k] for k in range(5)} == {0}
    assert all(2000 + k not in comps for k in range(5))
    # Each chain step is within 0.1 km, but the chain's end is not, so it
    # joins the group only through the chain.
    assert _haversine(10.0, 20.0, 10.0006, 20.0) < 0.1 < _haversine(10.0, 20.0, 10.003, 20.0)
