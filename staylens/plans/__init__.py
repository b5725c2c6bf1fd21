"""End-to-end queries.

Each query is a function ``(spark, data_dir, **params) -> DataFrame`` that
reads the raw inputs from ``data_dir`` (``bookings``, ``hotel_messages`` and
``weather_messages``) and returns a lazy DataFrame; nothing is collected.
"""
