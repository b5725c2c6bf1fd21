"""Text helpers for message payloads and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_text(c: Column | str) -> Column:
    """Message bytes as a string (UTF-8); NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def utc_wall_clock(c: Column | str) -> Column:
    """An instant as a TIMESTAMP_NTZ holding its UTC wall-clock time.

    Built from the epoch microseconds, so the result does not depend on the
    session time zone.
    """
    col = F.col(c) if isinstance(c, str) else c
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), epoch)


def utc_text(c: Column | str) -> Column:
    """Render an instant in UTC as ``yyyy-MM-dd HH:mm:ss[.fraction]``.

    The fraction keeps no trailing zeros and is left out when zero.
    """
    return utc_wall_clock(c).cast("string")
