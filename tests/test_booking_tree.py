"""Bookings kept as a tree of CSV files give the same reports as a Parquet table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staylens.plans import inputs, report


@pytest.fixture()
def tree(spark, odd, scratch):
    """A data folder with bookings only as ``bookings/year=…/*.csv``."""
    # A text column that is empty and one that is NULL look the same in CSV.
    b = spark.read.parquet(os.path.join(odd, "bookings.parquet"))
    b.repartition(3).write.partitionBy("year").option("header", True).option("sep", ";").csv(f"{scratch}/bookings")
    for name in ("hotel_messages", "weather_messages"):
        os.symlink(os.path.join(odd, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    return scratch


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_report_from_csv_equals_parquet(spark, odd, tree):
    got = report.hotel_stay_report(spark, tree)
    assert _rows(got) == _rows(report.hotel_stay_report(spark, odd))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_year_filter_reads_one_folder(spark, tree):
    b = inputs.bookings(spark, tree).where(F.col("year") == 2016)
    assert all("year=2016" in f for f in b.select(F.input_file_name()).distinct().toPandas().iloc[:, 0])
