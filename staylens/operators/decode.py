"""Decoding topic messages into typed rows.

Decoders never fail on bad input: each adds ``is_valid`` and a ``reason`` and
keeps the raw text, so one malformed message cannot stop a job.  They keep
``partition``, ``offset`` and ``timestamp`` so later steps can pick the last
write per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.numbers import DECIMAL_PATTERN, parse_long, parse_number, strip_ws
from staylens.functions.text import binary_text, utc_text

ENVELOPE = ["topic", "partition", "offset", "timestamp"]


def message_text(messages: DataFrame) -> DataFrame:
    """Each message's payload as text and its timestamp as a UTC string."""
    return messages.select(
        "topic",
        "partition",
        "offset",
        binary_text("value").alias("text"),
        utc_text("timestamp").alias("ts"),
    )


def record_of(text: Column) -> Column:
    """The line strictly between the first and second newline; NULL without both."""
    lines = F.split(text, "\n", 3)
    return F.when(F.size(lines) == 3, F.get(lines, 1))


def extract_records(messages: DataFrame) -> DataFrame:
    """Cut the hotel record out of every hotel message and flag unframed ones."""
    rec = record_of(binary_text("value"))
    return messages.select("partition", "offset", rec.alias("record"), rec.isNotNull().alias("framed"))


# ---------------------------------------------------------------- weather

# ``hotel,date,avg`` with a whole number, any text without a comma, and a number or NaN.
WEATHER_PATTERN = r"^[+-]?[0-9]+,[^,]*,[+-]?(NaN|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"


def decode_weather(messages: DataFrame) -> DataFrame:
    """Decode ``hotel,date,avg`` weather messages.

    The text is cut at its first two commas; ``avg`` keeps any further commas
    (so a decimal comma makes it unreadable).  ``wthr_date`` stays raw text.
    Valid when all three parts read: a signed 64-bit hotel id and a number or
    NaN.  ``reason`` names the first failing check.
    """
    text = binary_text("value")
    parts = F.split(text, ",", 3)
    n = F.coalesce(F.size(parts), F.lit(0))
    hotel_id = parse_long(F.get(parts, 0))
    wthr_date = F.when(n == 3, F.get(parts, 1))
    avg_temp = parse_number(F.get(parts, 2))
    reason = (
        F.when(text.isNull() | (n < 3), F.lit("too_few_fields"))
        .when(hotel_id.isNull(), F.lit("bad_hotel_id"))
        .when(avg_temp.isNull(), F.lit("bad_avg"))
    )
    # The same as having no reason, but a filter on it splits no text.
    fits = F.substring_index(text, ",", 1).try_cast("bigint").isNotNull()
    is_valid = F.coalesce(text.rlike(WEATHER_PATTERN), F.lit(False)) & fits
    return messages.select(
        *ENVELOPE,
        hotel_id.alias("hotel_id"),
        wthr_date.alias("wthr_date"),
        avg_temp.alias("avg_temp"),
        is_valid.alias("is_valid"),
        reason.alias("reason"),
        text.alias("raw"),
    )


# ---------------------------------------------------------------- hotels

HOTEL_FIELDS = ["id", "name", "country", "city", "address", "longitude", "latitude", "geohash"]


def _coordinate(c: Column) -> Column:
    """A coordinate: a decimal number (no NaN), white space around allowed."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def decode_hotels(messages: DataFrame, literal: bool = False) -> DataFrame:
    """Decode hotel messages into the eight hotel fields.

    The record is the second line of the payload.  By default id, name,
    country and city are read from the left (first four commas) and geohash,
    latitude and longitude from the right, so an address containing commas
    is kept whole.  ``literal=True`` applies the original repair instead: the
    first seven commas split the record, and only when longitude or latitude
    then fail to read are the last three tokens taken from the right, with the
    token before them glued onto the address.  A comma in the name shifts
    fields in both modes.
    """
    text = binary_text("value")
    rec = record_of(text)
    tokens = F.split(rec, ",")
    n = F.size(tokens)
    enough = rec.isNotNull() & (n >= 8)
    left = F.split(rec, ",", 5)
    id_text = F.get(left, 0)
    hotel_id = parse_long(id_text)

    right_geohash = F.try_element_at(tokens, F.lit(-1))
    right_lat = F.try_element_at(tokens, F.lit(-2))
    right_lon = F.try_element_at(tokens, F.lit(-3))

    if not literal:
        address = F.array_join(F.slice(tokens, F.lit(5), F.greatest(n - 7, F.lit(1))), ",")
        lon_text, lat_text, geohash = right_lon, right_lat, right_geohash
    else:
        f = F.split(rec, ",", 8)
        first_ok = _coordinate(F.get(f, 5)).isNotNull() & _coordinate(F.get(f, 6)).isNotNull()
        lon_text = F.when(first_ok, F.get(f, 5)).otherwise(right_lon)
        lat_text = F.when(first_ok, F.get(f, 6)).otherwise(right_lat)
        geohash = F.when(first_ok, F.get(f, 7)).otherwise(right_geohash)
        address = F.when(first_ok, F.get(f, 4)).otherwise(
            F.concat(F.get(f, 4), F.try_element_at(tokens, F.lit(-4)))
        )

    longitude = _coordinate(lon_text)
    latitude = _coordinate(lat_text)
    reason = (
        F.when(rec.isNull(), F.lit("unframed"))
        .when(n < 8, F.lit("too_few_fields"))
        .when(hotel_id.isNull(), F.lit("bad_id"))
        .when(longitude.isNull() | latitude.isNull(), F.lit("bad_coordinates"))
    )

    def field(c: Column) -> Column:
        return F.when(enough, c)

    return messages.select(
        *ENVELOPE,
        field(hotel_id).alias("id"),
        field(F.get(left, 1)).alias("name"),
        field(F.get(left, 2)).alias("country"),
        field(F.get(left, 3)).alias("city"),
        field(address).alias("address"),
        field(longitude).alias("longitude"),
        field(latitude).alias("latitude"),
        field(geohash).alias("geohash"),
        rec.alias("raw"),
        reason.isNull().alias("is_valid"),
        reason.alias("reason"),
        text.alias("text"),
    )
