"""Small made-up inputs with the results written out by hand."""

from __future__ import annotations

import pytest

from staylens.operators.bookings import with_stay
from staylens.operators.decode import decode_hotels, extract_records
from staylens.plans.report import stay_report
from staylens.sources.topics import TOPIC_SCHEMA

STAYS = [
    ("2016-01-02", "2016-01-01", -1, 1),
    ("2016-01-01", "2016-01-01", 0, 1),
    ("2016-01-01", "2016-01-02", 1, 1),
    ("2016-01-01", "2016-01-03", 2, 2),
    ("2016-01-01", "2016-01-08", 7, 2),
    ("2016-01-01", "2016-01-09", 8, 3),
    ("2016-01-01", "2016-01-15", 14, 3),
    ("2016-01-01", "2016-01-16", 15, 4),
    ("2016-01-01", "2016-01-31", 30, 4),
    ("2016-01-01", "2016-02-01", 31, 0),
    ("2016-02-28", "2016-03-01", 2, 2),
    ("2016-03-12", "2016-03-14", 2, 2),
    ("2016-02-30", "2016-03-03", 2, 2),
    ("2016-12-31", "2016-13-01", 1, 1),
    ("2016-03-00", "2016-03-02", 2, 2),
    ("2016-1-5", "2016-01-07 23:00", 2, 2),
    (None, "2016-01-02", None, 0),
    ("2016-01-01", "n/a", None, 0),
    ("2016/01/01", "2016-01-02", None, 0),
    ("2016-01", "2016-01-02", None, 0),
]


def test_stay_classes(spark):
    rows = [(i, ci, co) for i, (ci, co, _, _) in enumerate(STAYS)]
    got = with_stay(spark.createDataFrame(rows, "i int, srch_ci string, srch_co string")).orderBy("i").collect()
    assert [(r.srch_ci, r.srch_co, r.nights, r.stay_type) for r in got] == STAYS


def messages(spark, texts, topic="t"):
    rows = [(None, bytearray(t.encode()), topic, 0, i, None, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


# Record, address and geohash as originally repaired, and with the whole address kept.
HOTELS = [
    ("1,Inn,US,Reno,1 Main St,-119.8,39.5,9r4v", ("1 Main St", -119.8, 39.5, "9r4v"), ("1 Main St", -119.8, 39.5, "9r4v")),
    ("2,Inn,US,Reno,Main St,Unit B,-119.8,39.5,9r4v", ("Main StUnit B", -119.8, 39.5, "9r4v"), ("Main St,Unit B", -119.8, 39.5, "9r4v")),
    ("3,Inn,US,Reno,A,B,C,-119.8,39.5,9r4v", ("AC", -119.8, 39.5, "9r4v"), ("A,B,C", -119.8, 39.5, "9r4v")),
    ("4,Inn,IT,Rome,Via Po,12,12.5,41.9,sr2y", ("Via Po", 12.0, 12.5, "41.9,sr2y"), ("Via Po,12", 12.5, 41.9, "sr2y")),
    ("5,Inn,US,Reno,Main St,NA,NA,9r4v", None, None),
    ("x,Inn,US,Reno,Main St,1.0,2.0,9r4v", None, None),
    ("7,Inn,US", None, None),
]


@pytest.mark.parametrize("literal,want", [(True, [h[1] for h in HOTELS]), (False, [h[2] for h in HOTELS])])
def test_hotel_records(spark, literal, want):
    got = decode_hotels(messages(spark, [f"header\n{h[0]}\n" for h in HOTELS]), literal).orderBy("offset").collect()
    assert [(r.address, r.longitude, r.latitude, r.geohash) if r.is_valid else None for r in got] == want


def test_record_lies_between_two_line_breaks(spark):
    got = extract_records(messages(spark, ["h\nR\n", "h\nR\nS\n", "h\nR", "R"])).orderBy("offset").collect()
    assert [r.record for r in got] == ["R", "R", None, None]


BOOKING = "id string, hotel_id string, srch_ci string, srch_co string, srch_children_cnt string, year int"


@pytest.mark.parametrize("texts,kept", [
    (["7,2016-01-05,0.1"], True),
    (["7,2016-01-05,0"], False),
    (["7,2016-01-05,NaN"], False),
    (["7,2016-01-05,5", "7,2016-01-05,-1"], False),
    (["7,2016-01-05,-1", "7,2016-01-05,5"], True),
    (["7,2016-1-5,5"], False),
    (["8,2016-01-05,5"], False),
])
def test_warm_check_in(spark, texts, kept):
    b = spark.createDataFrame([("1", "7", "2016-01-05", "2016-01-06", "0", 2016)], BOOKING)
    assert stay_report(b, messages(spark, texts)).count() == kept


def golden(spark):
    nights = [("1", 1), ("1", 3), ("1", 5), ("1", 10), ("1", 40), ("2", 20)]
    rows = [(str(i), h, "2016-01-01", f"2016-01-{1 + n}", "1" if i == 0 else "0", 2016) for i, (h, n) in enumerate(nights)]
    return spark.createDataFrame(rows, BOOKING), messages(spark, [f"{h},2016-01-01,4.5" for h in (1, 2, 3)])


def test_report(spark):
    assert sorted(map(tuple, stay_report(*golden(spark)).collect())) == [(1, 5, 1, 1, 1, 2, 1, 0), (2, 1, 0, 0, 0, 0, 0, 1)]
    assert list(map(tuple, stay_report(*golden(spark), literal=True).collect())) == [(1, 5, 1, 1, 1, 2, 2, 2)]
