"""Booking files.

Bookings arrive as ``;``-separated CSV with a header, one folder per year
(``year=2016/``).  Every column is read as a nullable string, exactly as
written; typing happens later, with rules that flag instead of failing.  The
same rows may also be stored as Parquet with the same string columns and an
integer ``year``; both layouts give the same DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column order of a booking file; positions are fixed (id 0, srch_ci 12,
# srch_co 13, srch_children_cnt 15, hotel_id 19).
BOOKING_COLUMNS = [
    "id",
    "date_time",
    "site_name",
    "posa_continent",
    "user_location_country",
    "user_location_region",
    "user_location_city",
    "orig_destination_distance",
    "user_id",
    "is_mobile",
    "is_package",
    "channel",
    "srch_ci",
    "srch_co",
    "srch_adults_cnt",
    "srch_children_cnt",
    "srch_rm_cnt",
    "srch_destination_id",
    "srch_destination_type_id",
    "hotel_id",
]

BOOKING_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in BOOKING_COLUMNS])


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_bookings(spark: SparkSession, path: str, sep: str = ";", fmt: str | None = None) -> DataFrame:
    """Read bookings from a CSV folder tree or a Parquet file/folder.

    CSV is read with its header and no type inference, so every column is a
    string; the ``year=`` folder names become the integer ``year`` column and
    a ``year`` predicate prunes folders.  ``fmt`` forces ``"csv"`` or
    ``"parquet"``; by default a path ending in ``.parquet`` is Parquet.
    """
    fmt = fmt or ("parquet" if _is_parquet(path) else "csv")
    if fmt == "parquet":
        return spark.read.parquet(path)
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    # Select by header name, never by position, and keep year last.
    cols = [F.col(c) for c in BOOKING_COLUMNS if c in df.columns]
    extra = [F.col(c) for c in df.columns if c not in BOOKING_COLUMNS]
    return df.select(*cols, *extra)


BOOKING_STREAM_SCHEMA = T.StructType(BOOKING_CSV_SCHEMA.fields + [T.StructField("year", T.IntegerType(), True)])


def read_bookings_stream(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    fmt: str = "csv",
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read booking files as they arrive in ``path``, with the explicit all-string schema.

    A streaming file source cannot infer a schema, so CSV files must carry
    the header of :data:`BOOKING_COLUMNS`; ``year`` comes from ``year=``
    folder names (CSV) or from the files themselves (Parquet).
    """
    reader = spark.readStream.schema(BOOKING_STREAM_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.parquet(path)
    return reader.option("header", True).option("sep", sep).csv(path)


def bookings_for_year(bookings: DataFrame, year: int = 2016) -> DataFrame:
    """Keep one year partition; prunes folders for CSV, row groups for Parquet."""
    return bookings.where(F.col("year") == F.lit(year))
