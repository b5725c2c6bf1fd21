"""Number reading with explicit, engine-independent rules.

Spark's own casts are more lenient than the feeds' contracts (a cast to
BIGINT trims spaces, a cast to DOUBLE accepts ``1.5d`` or ``inf``), so each
reader first checks the text against a pattern and only then casts with
``try_cast``, which turns overflow into NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space: space, tab, CR, LF, FF, VT.
WHITESPACE = " \t\r\n\f\u000b"

# A signed decimal integer, leading zeros allowed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number as written in the feeds: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Not-a-number as the feeds spell it.
NAN_PATTERN = r"^[+-]?NaN\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def parse_long(c: Column | str, trim: bool = False) -> Column:
    """Read a signed decimal integer into BIGINT; NULL unless it fits 64 bits.

    ``trim=True`` strips surrounding white space first (booking fields);
    message fields are read without trimming.
    """
    s = strip_ws(c) if trim else _col(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def parse_integer(c: Column | str, trim: bool = True) -> Column:
    """Read a signed decimal integer into INT; NULL when unreadable or too big."""
    s = strip_ws(c) if trim else _col(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def parse_whole(c: Column | str) -> Column:
    """Read a signed integer of up to 38 digits into DECIMAL, white space around allowed."""
    s = strip_ws(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("decimal(38,0)"))


def parse_number(c: Column | str) -> Column:
    """Read a decimal number or ``NaN`` into DOUBLE, white space around allowed."""
    s = strip_ws(c)
    return (
        F.when(s.rlike(NAN_PATTERN), F.lit(float("nan")))
        .when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
    )
