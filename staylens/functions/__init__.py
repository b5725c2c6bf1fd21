"""Column expressions built only from ``pyspark.sql.functions``.

Everything here returns a :class:`pyspark.sql.Column`, so the expressions stay
inside whole-stage code generation and never call back into Python.
"""

from staylens.functions.dates import lenient_date, stay_nights, strict_date, strict_timestamp
from staylens.functions.numbers import parse_integer, parse_long, parse_number, strip_ws
from staylens.functions.stay import StayType, child_count, has_children, stay_type
from staylens.functions.text import binary_text, utc_text

__all__ = [
    "StayType",
    "binary_text",
    "child_count",
    "has_children",
    "lenient_date",
    "parse_integer",
    "parse_long",
    "parse_number",
    "stay_nights",
    "stay_type",
    "strict_date",
    "strict_timestamp",
    "strip_ws",
    "utc_text",
]
