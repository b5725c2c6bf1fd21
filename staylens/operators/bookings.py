"""Booking-level derivations: keys, stay classes, typing and quality rules.

All rules work on the raw string columns and return NULL (or a flag) for
unreadable values, so dirty rows are counted or quarantined, never fatal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import lenient_date, stay_nights, strict_date, strict_timestamp
from staylens.functions.numbers import parse_integer, parse_long, parse_whole, strip_ws
from staylens.functions.stay import stay_type


def hotel_key() -> Column:
    """The booking's hotel id, trimmed and read as a 64-bit integer."""
    return parse_long(F.col("hotel_id"), trim=True)


def with_stay(bookings: DataFrame) -> DataFrame:
    """Add ``check_in``, ``check_out`` (lenient dates), ``nights`` and ``stay_type``."""
    return (
        bookings.withColumn("check_in", lenient_date("srch_ci"))
        .withColumn("check_out", lenient_date("srch_co"))
        .withColumn("nights", stay_nights(F.col("check_in"), F.col("check_out")))
        .withColumn("stay_type", stay_type(F.col("nights")))
    )


def classify_stays(bookings: DataFrame) -> DataFrame:
    """One ``(row_id, nights, stay_type)`` row per booking row, repeats kept."""
    return with_stay(bookings).select(F.col("id").alias("row_id"), "nights", "stay_type")


def typed_columns() -> list[Column]:
    """Typed projections of the raw booking columns (``year`` excluded)."""
    pkg = strip_ws("is_package")
    return [
        parse_long(F.col("id"), trim=True).alias("booking_id"),
        parse_long(F.col("hotel_id"), trim=True).alias("hotel_id"),
        strict_timestamp("date_time").alias("booked_at"),
        strict_date("srch_ci").alias("check_in"),
        strict_date("srch_co").alias("check_out"),
        parse_integer("srch_adults_cnt").alias("adults"),
        parse_integer("srch_children_cnt").alias("children"),
        parse_integer("srch_rm_cnt").alias("rooms"),
        F.when(pkg == "1", F.lit(True)).when(pkg == "0", F.lit(False)).alias("is_package"),
    ]


def typed_bookings(bookings: DataFrame) -> DataFrame:
    """Project bookings to typed columns; unreadable values become NULL."""
    return bookings.select(*typed_columns(), F.col("year"))


# Quality rules, in the order they are reported.
QUALITY_RULES = [
    "null_id",
    "bad_hotel_id",
    "bad_check_in",
    "bad_check_out",
    "stay_out_of_range",
    "bad_children",
    "year_mismatch",
]


def quality_checks() -> dict[str, Column]:
    """Each quality rule as a never-NULL boolean column (true = rule broken)."""
    ci = strict_date("srch_ci")
    co = strict_date("srch_co")
    nights = F.datediff(co, ci)
    children = parse_whole("srch_children_cnt")
    checks = {
        "null_id": F.col("id").isNull() | (strip_ws("id") == ""),
        "bad_hotel_id": hotel_key().isNull(),
        "bad_check_in": ci.isNull(),
        "bad_check_out": co.isNull(),
        "stay_out_of_range": ci.isNotNull() & co.isNotNull() & ((nights < 0) | (nights > 30)),
        "bad_children": children.isNull() | (children < 0),
        "year_mismatch": ci.isNotNull() & (F.year(ci) != F.col("year")),
    }
    return {r: F.coalesce(checks[r], F.lit(False)) for r in QUALITY_RULES}


def breaks_any_rule() -> Column:
    """True when the row breaks at least one quality rule."""
    checks = list(quality_checks().values())
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def quality_reasons() -> Column:
    """Every quality rule the row breaks, in rule order (empty when clean).

    Built by concatenating one-element arrays, so it stays inside generated
    code (no lambda).
    """
    none = F.array().cast("array<string>")
    parts = [F.when(c, F.array(F.lit(r))).otherwise(none) for r, c in quality_checks().items()]
    return F.concat(*parts)


def split_quarantine(bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bookings into (clean rows, rejected rows with ``reasons``).

    Both sides filter on the rule checks themselves; the reasons array is
    built only for rejected rows.
    """
    bad = breaks_any_rule()
    clean = bookings.where(~bad)
    rejected = bookings.where(bad).withColumn("reasons", quality_reasons())
    return clean, rejected


def dedup_rows(bookings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct booking rows over all columns (NULLs compare equal).

    ``columns`` names those that are needed of each row.  Rows are still told apart by all
    columns, but the others are only part of a digest, so far less is shuffled.
    """
    if columns is None:
        return bookings.distinct()
    return bookings.select(*columns, row_digest(bookings.columns).alias("_row")).distinct().drop("_row")


def row_digest(columns: list[str]) -> Column:
    """Sixteen bytes that stand for all values of a row in ``columns``.

    A query that must tell repeated rows from similar ones, but needs few of their columns,
    shuffles these and the digest instead of whole rows.  A value follows its length and NULL
    has a sign of its own, so only equal rows give equal text.  Of that text's SHA-256 digest
    128 bits are kept; that two of a trillion different rows share them has a chance below 1e-14.
    """
    values = [F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-")) for c in (F.col(x).cast("string") for x in columns)]
    return F.unhex(F.substring(F.sha2(F.concat(*values), 256), 1, 32))
