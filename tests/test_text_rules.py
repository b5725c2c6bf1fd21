"""Fixed results of the text rules for dates, numbers and child counts."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from staylens.functions.dates import lenient_date, strict_date
from staylens.functions.numbers import parse_long
from staylens.functions.stay import has_children, stay_type


def _one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column("t").alias("r")).first().r


@pytest.mark.parametrize(
    ("text", "expected"),
    [("2016-01-05", date(2016, 1, 5)), ("2016-01-05\n", None), ("2016-02-30", None), ("2016-1-5", None), (None, None)],
)
def test_strict_date(spark, text, expected):
    assert _one(spark, text, strict_date) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2016-02-30", "2016-03-01"),
        ("2016-13-01", "2017-01-01"),
        ("2016-1-5 23:00", "2016-01-05"),
        ("0000-01-01", "0000-01-01"),
        ("2016/01/05", None),
        ("2016-01", None),
    ],
)
def test_lenient_date(spark, text, expected):
    assert _one(spark, text, lambda c: lenient_date(c).cast("string")) == expected


@pytest.mark.parametrize(("text", "expected"), [("07", 7), ("7\n", None), ("7\r", None), (" 7", None), ("7", 7)])
def test_message_ids_are_whole_texts(spark, text, expected):
    assert _one(spark, text, parse_long) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [("1.0", True), (" 2", True), ("0.5", False), ("-1", False), ("x", False), ("3000000000", True), (None, False)],
)
def test_has_children(spark, text, expected):
    assert _one(spark, text, has_children) is expected


@pytest.mark.parametrize(
    ("nights", "expected"), [(-3, 1), (0, 1), (1, 1), (2, 2), (7, 2), (8, 3), (14, 3), (15, 4), (30, 4), (31, 0), (None, 0)]
)
def test_stay_type(spark, nights, expected):
    assert spark.range(1).select(stay_type(F.lit(nights).cast("int")).alias("r")).first().r == expected
