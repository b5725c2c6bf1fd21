"""Message topics, read whole as a batch or incrementally as a stream.

Live reads use Spark's Kafka source (``spark-sql-kafka`` must be on the
classpath) from the earliest to the latest offsets.  A replay reads a stored
snapshot with the same envelope schema, so every decoder works on both.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import ge, lt, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The Kafka record envelope.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)


def _in_partition(offsets: dict[int, int], compare) -> Column:
    """Rows whose offset compares with their partition's; partitions without one give no rows."""
    one = [(F.col("partition") == p) & compare(F.col("offset"), o) for p, o in offsets.items()]
    return reduce(or_, one, F.lit(False))


def from_offsets(messages: DataFrame, start: dict[int, int]) -> DataFrame:
    """Messages at or after each partition's start offset; a partition without one is read whole."""
    return messages.where(_in_partition(start, ge) | ~F.col("partition").isin(list(start)))


def until_offsets(messages: DataFrame, end: dict[int, int]) -> DataFrame:
    """Messages before each partition's end offset; a partition without one is left out."""
    return messages.where(_in_partition(end, lt))


def read_topic(
    spark: SparkSession,
    topic: str | None = None,
    bootstrap_servers: str | None = None,
    replay_path: str | None = None,
    start: dict[int, int] | None = None,
) -> DataFrame:
    """Read a topic as a bounded DataFrame, up to its latest offsets.

    Give ``replay_path`` to read a stored snapshot, or ``bootstrap_servers``
    and ``topic`` to read the live topic.  ``start`` holds the first offset to
    read of each partition (a live read needs one for every partition, -2 being
    the earliest); without it the topic is read from the earliest offsets.
    """
    if replay_path is not None:
        return from_offsets(spark.read.schema(TOPIC_SCHEMA).parquet(replay_path), start or {})
    if not (topic and bootstrap_servers):
        raise ValueError("read_topic needs replay_path, or topic and bootstrap_servers")
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", json.dumps({topic: start}) if start else "earliest")
        .option("endingOffsets", "latest")
        .load()
    )


def read_topic_stream(
    spark: SparkSession,
    topic: str | None = None,
    bootstrap_servers: str | None = None,
    replay_dir: str | None = None,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Read a topic as an unbounded stream, starting from the earliest offsets.

    ``replay_dir`` replays stored snapshot files (optionally only those whose
    names match ``file_pattern``) as they appear in the folder.
    """
    if replay_dir is not None:
        reader = spark.readStream.schema(TOPIC_SCHEMA)
        if file_pattern:
            reader = reader.option("pathGlobFilter", file_pattern)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(replay_dir)
    if not (topic and bootstrap_servers):
        raise ValueError("read_topic_stream needs replay_dir, or topic and bootstrap_servers")
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()
