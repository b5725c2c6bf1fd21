"""Readers for the three raw inputs: bookings and the two message topics."""

from staylens.sources.bookings import BOOKING_COLUMNS, bookings_for_year, read_bookings, read_bookings_stream
from staylens.sources.tables import read_table, table_path
from staylens.sources.topics import TOPIC_SCHEMA, read_topic, read_topic_stream

__all__ = [
    "BOOKING_COLUMNS",
    "TOPIC_SCHEMA",
    "bookings_for_year",
    "read_bookings",
    "read_bookings_stream",
    "read_table",
    "read_topic",
    "read_topic_stream",
    "table_path",
]
