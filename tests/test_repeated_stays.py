"""Stays counted once although their booking rows repeat, on made-up bookings with results written by hand."""

from __future__ import annotations

import re
from datetime import date

import pytest

from staylens.operators.bookings import row_digest
from staylens.plans import bookings
from staylens.sources.bookings import BOOKING_COLUMNS

# id, user_id, hotel_id, srch_ci, srch_co, srch_rm_cnt, channel
ROWS = [
    ("1", "7", "10", "2016-03-01", "2016-03-04", "1", "a"),
    ("1", "7", "10", "2016-03-01", "2016-03-04", "1", "a"),  # the same row again
    ("1", "7", "10", "2016-03-01", "2016-03-04", "1", None),  # other rows under the same id
    ("1", "7", "10", "2016-03-01", "2016-03-04", "1", ""),
    ("2", " 7", "x", "2016-03-03", "2016-03-06", "two", "a"),
    ("3", "7", "11", "2016-03-06", "2016-03-07", "2", "a"),
    ("4", "7", None, "2016-03-09", "2016-03-10", None, "a"),
    (None, None, "10", "2016-03-02", "2016-03-03", "-3", "a"),
    (None, None, "10", "2016-03-02", "2016-03-03", "-3", "a"),
    ("5", "8", "10", "2016-02-30", "2016-03-02", None, "a"),
    ("6", "8", "10", "2016-03-05", "2016-03-05", "1", "a"),  # no night
    ("7", "8", "10", None, "2016-03-05", "1", "a"),
    ("8", "8", "11", "2016-01-01", "2016-02-01", "1", "a"),  # 31 nights
]


@pytest.fixture()
def data_dir(spark, scratch):
    names = ["id", "user_id", "hotel_id", "srch_ci", "srch_co", "srch_rm_cnt", "channel"]
    rows = [(*(dict(zip(names, r, strict=True)).get(c) for c in BOOKING_COLUMNS), 2016) for r in ROWS]
    made = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in BOOKING_COLUMNS) + ", year int")
    made.repartition(3).write.parquet(f"{scratch}/bookings.parquet")
    return scratch


def ran(df):
    """The rows, sorted, and the plan that gave them."""
    rows = sorted(map(tuple, df.collect()))
    return rows, df._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]


def shuffled_columns(plan):
    return set(re.findall(r"(\w+)#\d+", " ".join(re.findall(r"Exchange hashpartitioning\(.*", plan))))


def test_digest_tells_rows_apart(spark):
    rows = [("a", "b"), ("ab", ""), ("", "ab"), ("ab", None), (None, "ab"), (None, None), ("-", "-"), ("", ""), ("1:a", "b"), ("a", "1:b"), ("é", "b")]
    made = spark.createDataFrame(rows + rows, "x string, y string").select(row_digest(["x", "y"]).alias("d"))
    digests = [bytes(r.d) for r in made.collect()]
    assert digests[: len(rows)] == digests[len(rows) :]
    assert len(set(digests)) == len(rows)
    assert {len(d) for d in digests} == {16}


def test_guest_trips(spark, data_dir):
    rows, plan = ran(bookings.guest_trips(spark, data_dir))
    assert rows == [
        (7, date(2016, 3, 1), date(2016, 3, 7), 5, 2, 6, 2, 3),
        (7, date(2016, 3, 9), date(2016, 3, 10), 1, 0, 1, 1, 0),
        (8, date(2016, 3, 1), date(2016, 3, 2), 1, 1, 1, 1, 0),
    ]
    assert plan.count("FileScan") == 1  # the stays are read and shuffled once for both uses
    assert not shuffled_columns(plan) & {"date_time", "srch_destination_id", "channel"}


def test_busiest_night(spark, data_dir):
    rows, plan = ran(bookings.peak_concurrent_stays(spark, data_dir))
    assert rows == [(10, 4, date(2016, 3, 1), 3), (11, 1, date(2016, 3, 6), 1)]
    assert not shuffled_columns(plan) & {"date_time", "srch_destination_id", "channel"}


def test_nightly_occupancy(spark, data_dir):
    rows, plan = ran(bookings.hotel_nightly_occupancy(spark, data_dir))
    assert rows == [
        (10, date(2016, 3, 1), 4, 4),
        (10, date(2016, 3, 2), 4, 0),
        (10, date(2016, 3, 3), 3, 3),
        (11, date(2016, 3, 6), 1, 2),
    ]
    assert "night" not in shuffled_columns(plan)  # no row per stay and night is moved
