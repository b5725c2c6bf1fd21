"""Hotel topic and catalogue queries against their reference SQL."""

from __future__ import annotations

import pytest


def test_history_of_a_hot_hotel_equals_brute_force(spark):
    import datetime as dt

    from staylens.operators.catalogue import catalogue_history

    # Made-up hotel messages: hotel 1 is re-sent 400 times over two topic
    # partitions, alternating names in runs, with timestamps running backwards.
    rows = []
    base = dt.datetime(2020, 1, 1)
    for i in range(400):
        part, off = i % 2, i // 2
        name = f"Inn {(i // 7) % 3}"
        rec = f"1,{name},NL,Delft,Main St 1,4.35,52.01,u15pm"
        ts = base - dt.timedelta(minutes=i)
        rows.append((b"1", f"h\n{rec}\nx".encode(), "hotels", part, off, ts, 0))
    for j in range(2, 40):
        rec = f"{j},Hotel {j},NL,Delft,Side St {j},4.3,52.0,u15pm"
        rows.append((str(j).encode(), f"h\n{rec}\nx".encode(), "hotels", j % 2, 1000 + j, base, 0))
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    msgs = spark.createDataFrame(rows, schema)
    got = catalogue_history(msgs).where("id = 1").orderBy("version").collect()

    ordered = sorted((r for r in rows if r[0] == b"1"), key=lambda r: (r[3], r[4]))
    want, prev = [], None
    for r in ordered:
        name = r[1].decode().split("\n")[1].split(",")[1]
        if name != prev:
            want.append((name, r[5]))
            prev = name
    assert [g.version for g in got] == list(range(1, len(want) + 1))
    assert [(g.name, g.valid_from) for g in got] == want
    assert [g.valid_to for g in got] == [w[1] for w in want[1:]] + [None]
    assert [g.is_current for g in got] == [False] * (len(want) - 1) + [True]
    others = catalogue_history(msgs).where("id <> 1")
    assert others.count() == 38 and others.where("version = 1 AND is_current").count() == 38
