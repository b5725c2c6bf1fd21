"""Channel overlaps from daily summaries, against exact counts."""

from __future__ import annotations

import datetime as dt

import pytest

from staylens.operators.guests import channel_days, shared_guests

SCHEMA = "user_id string, channel string, date_time string"


def close(row, a: set, b: set) -> bool:
    near = lambda found, n, of: abs(found - n) <= 0.05 * of
    sides = near(row.guests_a, len(a), len(a)) and near(row.guests_b, len(b), len(b))
    return sides and near(row.guests_both, len(a & b), len(a | b))


def test_days_merge_into_periods_beyond_the_size_of_a_sketch(spark):
    """Made-up guests: 60,000 a channel over ten days, a third of them in both; repeats change nothing."""
    rows = spark.range(120_000).selectExpr(
        "CAST(id % 80000 AS string) AS user_id", "IF(id < 60000, ' 1', '2') AS channel", "concat('2016-01-', 10 + id % 10, ' 08:00:00') AS date_time"
    )
    odd = spark.createDataFrame([("x", "1", "2016-01-10 08:00:00"), ("1", None, "2016-01-10 08:00:00"), ("1", "3", "today")], SCHEMA)
    days = channel_days(rows.union(rows).union(odd))
    assert days.count() == 20
    one = {i % 80_000 for i in range(60_000)}
    two = {i % 80_000 for i in range(60_000, 120_000)}
    (row,) = shared_guests(days).collect()
    assert close(row, one, two)
    assert shared_guests(days.where("channel = 1")).count() == 0
