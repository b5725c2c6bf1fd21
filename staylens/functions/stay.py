"""Stay-length classes and the child-count rule for bookings."""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.numbers import strip_ws


class StayType(IntEnum):
    """Stay-length classes, by number of nights."""

    ERRONEOUS = 0  # unreadable dates, or more than 30 nights
    SHORT = 1  # under 2 nights, zero and negative included
    STANDARD = 2  # 2 to 7 nights
    STANDARD_EXTENDED = 3  # 8 to 14 nights
    LONG = 4  # 15 to 30 nights


def stay_type(nights: Column) -> Column:
    """Map a night count to its :class:`StayType` (0 when NULL or over 30)."""
    return (
        F.when(nights.isNull(), F.lit(int(StayType.ERRONEOUS)))
        .when(nights < 2, F.lit(int(StayType.SHORT)))
        .when(nights <= 7, F.lit(int(StayType.STANDARD)))
        .when(nights <= 14, F.lit(int(StayType.STANDARD_EXTENDED)))
        .when(nights <= 30, F.lit(int(StayType.LONG)))
        .otherwise(F.lit(int(StayType.ERRONEOUS)))
    )


# Optional sign and digits, optionally followed by '.' and digits.
CHILD_COUNT_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"


def _whole(c: Column | str) -> Column:
    # The whole-number group needs a digit, so it is empty exactly when the
    # text does not match: one regular-expression pass decides both.
    whole = F.regexp_extract(strip_ws(c), CHILD_COUNT_PATTERN, 1)
    return F.when(whole != "", whole)


def child_count(c: Column | str) -> Column:
    """The child count as a numeric comparison reads it.

    Surrounding white space is ignored and a fraction is truncated
    (``'1.0'`` is 1, ``'0.5'`` is 0); anything else is NULL.
    """
    return _whole(c).try_cast("int")


def has_children(c: Column | str) -> Column:
    """True when the child count reads as above zero; never NULL."""
    return F.coalesce(_whole(c).try_cast("decimal(38,0)") > 0, F.lit(False))
