"""The three raw inputs of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.store import is_folder
from staylens.sources.bookings import read_bookings
from staylens.sources.tables import table_path
from staylens.sources.topics import read_topic


def booking_tree(spark: SparkSession, data_dir: str) -> str | None:
    """The ``bookings/`` tree of CSV files, if the data folder has one."""
    tree = os.path.join(data_dir, "bookings")
    return tree if is_folder(spark, tree) else None


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bookings: string columns plus the integer ``year`` partition.

    A CSV tree comes before a Parquet table of the same data folder.
    """
    return read_bookings(spark, booking_tree(spark, data_dir) or table_path(data_dir, "bookings"))


def hotel_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot of the hotel topic (whole topic, earliest to latest)."""
    return read_topic(spark, replay_path=table_path(data_dir, "hotel_messages"))


def weather_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot of the weather topic (whole topic, earliest to latest)."""
    return read_topic(spark, replay_path=table_path(data_dir, "weather_messages"))
