"""Spatial joins and grouping without cross joins.

``pairs_within`` finds all point pairs within a great-circle distance by
bucketing points on a 3-D grid over the sphere (cell edge = the chord of the
distance): two points that close always sit in neighbouring cells, so one
side is offered to its 27 neighbour cells and the pairs come from an
equi-join on the cell, followed by the exact distance test.  The grid has no
poles or date line to special-case.

``connected_components`` labels each vertex with the smallest vertex id of
its component by min-label propagation with pointer jumping, cutting the
lineage with a reliable checkpoint each round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.geo import chord_km, haversine_km, unit_xyz

_NEIGHBOURS = list(itertools.product((-1, 0, 1), repeat=3))


def _cells(points: DataFrame, cell_km: float, id_col: str, lat: str, lon: str) -> DataFrame:
    x, y, z = unit_xyz(F.col(lat), F.col(lon))
    size = F.lit(cell_km)
    return points.select(
        F.col(id_col).alias("pid"),
        F.col(lat).alias("plat"),
        F.col(lon).alias("plon"),
        F.floor(x / size).alias("cx"),
        F.floor(y / size).alias("cy"),
        F.floor(z / size).alias("cz"),
    )


def pairs_within(points: DataFrame, km: float, id_col: str = "id", lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Unordered pairs (id_a < id_b) whose great-circle distance is at most ``km``.

    Points must have valid coordinates (|lat| <= 90, |lon| <= 180).
    """
    cell_km = max(chord_km(km) * (1 + 1e-9), 1e-9)
    cells = _cells(points, cell_km, id_col, lat, lon)
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz")) for dx, dy, dz in _NEIGHBOURS])
    a = cells.select(
        F.col("pid").alias("id_a"),
        F.col("plat").alias("lat_a"),
        F.col("plon").alias("lon_a"),
        F.explode(offsets).alias("o"),
        "cx",
        "cy",
        "cz",
    ).select(
        "id_a",
        "lat_a",
        "lon_a",
        (F.col("cx") + F.col("o.dx")).alias("nx"),
        (F.col("cy") + F.col("o.dy")).alias("ny"),
        (F.col("cz") + F.col("o.dz")).alias("nz"),
    )
    b = cells.select(
        F.col("pid").alias("id_b"), F.col("plat").alias("lat_b"), F.col("plon").alias("lon_b"), "cx", "cy", "cz"
    )
    joined = a.join(
        b, (F.col("nx") == F.col("cx")) & (F.col("ny") == F.col("cy")) & (F.col("nz") == F.col("cz"))
    ).where(F.col("id_a") < F.col("id_b"))
    dist = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return joined.select("id_a", "id_b", dist.alias("distance_km")).where(F.col("distance_km") <= F.lit(km))


def star_edges(df: DataFrame, id_col: str, keys: list) -> DataFrame:
    """Link every member of a key group to the group's smallest id.

    Gives the same components as linking all pairs in the group, with one
    edge per member instead of a quadratic number.
    """
    grouped = df.groupBy(*keys).agg(F.min(id_col).alias("root"))
    return df.join(grouped, keys).select(F.col(id_col).alias("src"), F.col("root").alias("dst")).where(
        F.col("src") != F.col("dst")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges(src, dst)``; component = min id.

    Each round takes the smallest label among a vertex and its neighbours,
    then jumps every label to its own label's label.  Rounds repeat until no
    label changes; each round's labels are checkpointed to the shared
    checkpoint folder so the plan stays short and survives lost executors.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = both.select(F.col("src").alias("id")).distinct().withColumn("label", F.col("id")).checkpoint(eager=True)
    while True:
        offered = both.join(labels, both["src"] == labels["id"]).select(F.col("dst").alias("id"), "label")
        spread = labels.unionByName(offered).groupBy("id").agg(F.min("label").alias("label"))
        hop = spread.select(F.col("id").alias("hop_id"), F.col("label").alias("hop_label"))
        jumped = spread.join(hop, spread["label"] == hop["hop_id"], "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("hop_label"), F.col("label"))).alias("label")
        )
        nxt = jumped.checkpoint(eager=True)
        changed = (
            nxt.alias("n")
            .join(labels.alias("o"), "id")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = nxt
        if changed == 0:
            return labels.select("id", F.col("label").alias("component"))
