"""The daily weather table and the warm-day filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import strict_date
from staylens.operators.decode import decode_weather
from staylens.operators.latest import latest_by_position

WEATHER_KEY = ["hotel_id", "wthr_date"]


def valid_weather(messages: DataFrame) -> DataFrame:
    """Decoded weather messages that passed every check."""
    return decode_weather(messages).where("is_valid")


def weather_table(messages: DataFrame, keep_position: bool = False) -> DataFrame:
    """One reading per (hotel_id, raw date text), the last write winning.

    Readings are never averaged; cold days and NaN readings are kept.  The
    result is hash-partitioned on the key, so a join on the same key reuses
    that partitioning without another shuffle.
    """
    return latest_by_position(valid_weather(messages), WEATHER_KEY, ["avg_temp"], keep_order=keep_position)


def is_warm(avg_temp: Column, above: float = 0.0) -> Column:
    """Strictly above the threshold; NaN and NULL are never warm."""
    return F.coalesce((avg_temp > F.lit(above)) & ~F.isnan(avg_temp), F.lit(False))


def warm_days(weather: DataFrame, above: float = 0.0) -> DataFrame:
    """Hotel-days whose winning reading is above ``above`` (applied after dedup)."""
    return weather.where(is_warm(F.col("avg_temp"), above))


def dated_readings(weather: DataFrame, drop_nan: bool = True) -> DataFrame:
    """Weather rows whose date text is a real ``yyyy-MM-dd`` date, as ``day``."""
    out = weather.withColumn("day", strict_date("wthr_date")).where(F.col("day").isNotNull())
    if drop_nan:
        out = out.where(~F.isnan("avg_temp"))
    return out
