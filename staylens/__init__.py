"""staylens: hotel booking and weather analytics on Spark DataFrames.

The library reads raw booking files and snapshots (or live reads) of two
message topics -- a hotel catalogue feed and a daily weather feed -- decodes
and deduplicates them, keeps the bookings whose check-in day was warm, classes
every stay by its length and reports per-hotel counts.  Every step is a
DataFrame transformation built from Spark's own functions, so Catalyst prunes
columns, pushes filters into the scans and plans the shuffles.

Sub-packages:

* ``functions`` -- column expressions (number and date parsing, stay classes,
  geohash, distances).
* ``sources``   -- readers for bookings and topics, batch and streaming.
* ``operators`` -- table-level transformations (decoding, last-write-wins,
  weather filter, report measures, data quality).
* ``plans``     -- end-to-end queries: ``fn(spark, data_dir) -> DataFrame``.
* ``streaming`` -- Structured Streaming jobs that keep tables current.
"""

__version__ = "0.1.0"
