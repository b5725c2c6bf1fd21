"""The warm-check-in filter: bookings meet the daily weather table.

A booking is kept when its hotel id (trimmed, read as a 64-bit integer) has a
winning weather reading for exactly its check-in text, above the threshold
and not NaN.  The weather table is unique on its key, so the equi-join never
multiplies bookings; Spark plans it as a broadcast join when the warm days
are measured small at run time and as a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.stay import has_children
from staylens.operators.bookings import hotel_key, with_stay
from staylens.operators.report import partial_counts
from staylens.operators.weather import warm_days


def keyed_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings with ``hotel_key`` (parsed id) that could match a reading."""
    return bookings.withColumn("hotel_key", hotel_key()).where(
        F.col("hotel_key").isNotNull() & F.col("srch_ci").isNotNull()
    )


def join_weather(keyed: DataFrame, weather: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the reading of (hotel_key, srch_ci) to each booking."""
    w = weather.select(
        F.col("hotel_id").alias("w_hotel_id"),
        F.col("wthr_date").alias("w_date"),
        "avg_temp",
    )
    cond = (F.col("hotel_key") == F.col("w_hotel_id")) & (F.col("srch_ci") == F.col("w_date"))
    return keyed.join(w, cond, how).drop("w_hotel_id", "w_date")


def warm_marked(bookings: DataFrame, weather: DataFrame, above: float = 0.0) -> DataFrame:
    """Kept bookings, one row per kept booking row, with stay class and reading."""
    kept = join_weather(keyed_bookings(bookings), warm_days(weather, above))
    return with_stay(kept).select(
        "id",
        F.col("hotel_key").alias("hotel_id"),
        "srch_ci",
        "srch_co",
        "nights",
        "stay_type",
        has_children("srch_children_cnt").alias("has_children"),
        "avg_temp",
        *[c for c in ("year",) if c in bookings.columns],
    )


def checkin_partials(bookings: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Reduce bookings to partial report counts per (hotel_key, srch_ci, *extra).

    This aggregate runs map-side before any shuffle, so the join that follows
    moves at most one row per hotel and check-in day per task.
    """
    marked = with_stay(keyed_bookings(bookings)).withColumn(
        "has_children", has_children("srch_children_cnt")
    )
    return marked.groupBy("hotel_key", "srch_ci", *extra_keys).agg(*partial_counts())


def warm_partials(
    bookings: DataFrame,
    weather: DataFrame,
    above: float = 0.0,
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Partial counts of the bookings kept by the warm filter.

    An inner join against the warm days (unique per hotel-day) keeps exactly
    the matching partial counts.  Unlike a semi join, Catalyst does not push
    it below the aggregate, so booking rows are always reduced before they
    are shuffled.
    """
    partials = checkin_partials(bookings, extra_keys)
    warm = warm_days(weather, above).select(
        F.col("hotel_id").alias("w_hotel_id"), F.col("wthr_date").alias("w_date")
    )
    cond = (F.col("hotel_key") == F.col("w_hotel_id")) & (F.col("srch_ci") == F.col("w_date"))
    return partials.join(warm, cond, "inner").drop("w_hotel_id", "w_date")
