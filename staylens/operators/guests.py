"""Daily guest summaries of marketing channels, from which any period is answered.

A summary is a theta sketch: a sample of hashed guest ids whose size is limited however many
guests there are.  Sketches of days merge into that of a period, and those of two channels
intersect, so the bookings are read once and never for an answer.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import strict_timestamp
from staylens.functions.numbers import parse_long

#: Sketches keep up to 2 ** 14 ids, at most 130 kB; their standard error is 0.8%.
LOG_SIZE = 14


def channel_days(bookings: DataFrame) -> DataFrame:
    """A summary of the guests of each channel and day of booking: ``channel, day, guests``.

    Rows whose guest, channel or booking time cannot be read are left out.
    """
    read = bookings.select(
        parse_long("channel", trim=True).alias("channel"),
        F.to_date(strict_timestamp("date_time")).alias("day"),
        parse_long("user_id", trim=True).alias("guest"),
    )
    return read.dropna().groupBy("channel", "day").agg(F.theta_sketch_agg("guest", LOG_SIZE).alias("guests"))


def shared_guests(summaries: DataFrame, first: date | None = None, last: date | None = None) -> DataFrame:
    """Guests of each two channels in a period, both days included, and how many they share."""
    if first:
        summaries = summaries.where(F.col("day") >= F.lit(first))
    if last:
        summaries = summaries.where(F.col("day") <= F.lit(last))
    whole = summaries.groupBy("channel").agg(F.theta_union_agg("guests", LOG_SIZE).alias("guests"))
    channels = summaries.agg(F.collect_set("channel")).scalar()
    sides = [whole.select(F.col("channel").alias(f"channel_{s}"), F.col("guests").alias(f"sketch_{s}")) for s in "ab"]
    pairs = summaries.select(F.col("channel").alias("channel_a")).distinct().withColumn("channel_b", F.explode(channels))
    both = F.theta_intersection("sketch_a", "sketch_b")
    return (
        pairs.where("channel_a < channel_b")
        .join(sides[0], "channel_a")
        .join(sides[1], "channel_b")
        .select(
            "channel_a",
            "channel_b",
            F.theta_sketch_estimate("sketch_a").cast("long").alias("guests_a"),
            F.theta_sketch_estimate("sketch_b").cast("long").alias("guests_b"),
            F.theta_sketch_estimate(both).cast("long").alias("guests_both"),
        )
    )
