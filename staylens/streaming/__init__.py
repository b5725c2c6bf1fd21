"""Structured Streaming jobs that keep the tables current.

Every job reads its topic or booking files from the earliest data, keeps
its progress in a checkpoint folder and writes idempotently (versioned
upserts or Spark's exactly-once file sink), so it can be stopped and
restarted at any point without loss or double counting.
"""
