"""Date reading: the lenient check-in rule and strict ISO dates.

The lenient rule reproduces a lenient ``yyyy-MM-dd`` parser: optional leading
spaces or tabs, three fields of one to four digits separated by ``-``, and
anything after the day's digits ignored.  Month and day overflow roll over in
either direction (``2016-02-30`` is 1 March, month 13 is January of the next
year, day 0 is the last day of the previous month).  Signed fields, other
separators, a missing day or a field of five or more digits are unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading blanks, then year-month-day of 1-4 digits each; the day must not be
# followed by a further digit.
LENIENT_DATE_PATTERN = r"^[ \t]*([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4})(?![0-9])"

# ``\z`` is the very end; ``$`` would also match before a last line break.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
STRICT_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(c: Column | str) -> Column:
    """Read a date with the lenient roll-over rule; NULL when unreadable.

    One regular-expression match cuts the date prefix and a split on ``-``
    yields the three fields.  The fields are bound once through a one-element
    ``transform``: a filter on a derived column (``nights``, the stay class)
    is pushed below the projection with the expression inlined, and filters
    get no common-subexpression elimination, so without the binding the
    regular expression would run once per field reference.

    A real date written as ``yyyy-MM-dd`` reads the same under both rules and
    is cast at once, which takes a fraction of the time.
    """
    parts = F.split(F.regexp_extract(_col(c), LENIENT_DATE_PATTERN, 0), "-")

    def roll(p: Column) -> Column:
        y, m, d = (F.get(p, i).try_cast("int") for i in range(3))
        return F.date_add(F.add_months(F.make_date(y, F.lit(1), F.lit(1)), m - 1), d - 1)

    return F.coalesce(strict_date(c), F.get(F.transform(F.array(parts), roll), 0))


def strict_date(c: Column | str) -> Column:
    """Read a real calendar date written exactly as ``yyyy-MM-dd``.

    The pattern fixes the shape, so a plain cast to DATE (NULL for an
    impossible day such as ``2015-02-29``) reads it; a cast is much cheaper
    than a formatter-based parse.
    """
    s = _col(c)
    return F.when(s.rlike(STRICT_DATE_PATTERN), s.try_cast("date"))


def strict_timestamp(c: Column | str) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` as a UTC instant (TIMESTAMP).

    Built from epoch seconds, so the result does not depend on the session
    time zone.  Impossible dates or times give NULL.
    """
    s = _col(c)
    day = strict_date(F.substring(s, 1, 10))
    hh = F.substring(s, 12, 2).cast("int")
    mi = F.substring(s, 15, 2).cast("int")
    ss = F.substring(s, 18, 2).cast("int")
    ok = s.rlike(STRICT_TIMESTAMP_PATTERN) & day.isNotNull() & (hh < 24) & (mi < 60) & (ss < 60)
    seconds = F.unix_date(day).cast("bigint") * 86400 + hh * 3600 + mi * 60 + ss
    return F.when(ok, F.timestamp_seconds(seconds))


def stay_nights(check_in: Column, check_out: Column) -> Column:
    """Calendar days from check-in to check-out (may be zero or negative)."""
    return F.datediff(check_out, check_in)
