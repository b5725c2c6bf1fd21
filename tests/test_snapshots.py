"""Reading stored topics between offsets: at once, as a stream, and with stops between."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from staylens.sources.snapshots import TopicSnapshot, read_stretch, register, stored_offsets, stream_stretch
from staylens.sources.topics import TOPIC_SCHEMA


def messages(spark, offsets: dict[int, range]):
    """Made-up messages with the given offsets in each partition."""
    rows = [(p, o) for p, wanted in offsets.items() for o in wanted]
    made = spark.createDataFrame(rows, "partition int, offset long")
    value = F.concat_ws(",", "partition", "offset").cast("binary")
    given = {"value": value, "topic": F.lit("t"), "timestamp": F.timestamp_seconds("offset"), "partition": F.col("partition"), "offset": F.col("offset")}
    return made.select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA))


def places(df) -> list[tuple]:
    return sorted((r.partition, r.offset, bytes(r.value)) for r in df.collect())


def expected(offsets: dict[int, range]) -> list[tuple]:
    return sorted((p, o, f"{p},{o}".encode()) for p, wanted in offsets.items() for o in wanted)


def test_batch_keeps_to_its_offsets(spark, scratch):
    path = os.path.join(scratch, "t")
    messages(spark, {0: range(5, 40), 1: range(0, 30, 3)}).coalesce(1).write.parquet(path)
    messages(spark, {1: range(30, 50)}).coalesce(1).write.mode("append").parquet(path)
    assert stored_offsets(path) == {0: (5, 40), 1: (0, 50)}
    assert places(read_stretch(spark, path)) == expected({0: range(5, 40), 1: [*range(0, 30, 3), *range(30, 50)]})
    assert places(read_stretch(spark, path, {0: 10, 1: 27}, {0: 12, 1: 32})) == expected({0: range(10, 12), 1: [27, 30, 31]})
    assert places(read_stretch(spark, path, {0: 38}, {0: 99})) == expected({0: range(38, 40)})
    assert places(read_stretch(spark, path, {}, {})) == []


def test_each_row_group_is_read_by_one_task(spark, scratch):
    path = os.path.join(scratch, "t")
    messages(spark, {0: range(300), 1: range(200)}).coalesce(1).write.parquet(path)
    messages(spark, {0: range(300, 400)}).coalesce(1).write.mode("append").parquet(path)
    register(spark)

    def read(**offsets: str):
        return spark.read.format(TopicSnapshot.name()).options(path=path, offsetsPerTask="10", **offsets).load()

    assert read().rdd.getNumPartitions() == 2
    assert places(read()) == expected({0: range(400), 1: range(200)})
    late = read(startingOffsets='{"0": 350}', endingOffsets='{"0": 360}')
    assert late.rdd.getNumPartitions() == 1
    assert places(late) == expected({0: range(350, 360)})


def test_stream_resumes_at_the_next_offset(spark, scratch):
    path, out, state = (os.path.join(scratch, n) for n in ("t", "out", "state"))
    messages(spark, {0: range(20), 1: range(7)}).write.parquet(path)

    def run(**offsets) -> None:
        query = stream_stretch(spark, path, **offsets).writeStream.format("parquet").option("checkpointLocation", state)
        query.trigger(availableNow=True).start(out).awaitTermination()

    run(start={0: 3, 1: 0}, end={0: 10, 1: 4})
    assert places(spark.read.parquet(out)) == expected({0: range(3, 10), 1: range(4)})
    run()  # goes on from there, without the offsets given first
    messages(spark, {1: range(7, 9), 2: range(4)}).write.mode("append").parquet(path)
    run()
    run()
    assert places(spark.read.parquet(out)) == expected({0: range(3, 20), 1: range(9), 2: range(4)})
