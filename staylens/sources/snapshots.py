"""Stored topics as a Spark data source that reads from one offset to another.

``spark.read`` and ``spark.readStream`` take the format ``topic_snapshot`` once
:func:`register` has made it known.  Options:

* ``path``: a Parquet file or folder with the columns of a topic;
* ``startingOffsets``: JSON, the first offset to read of each partition; a partition
  without one is read from its beginning;
* ``endingOffsets``: JSON, the offset of each partition before which to stop; if given, a
  partition without one is left out.  Otherwise all that is stored is read;
* ``offsetsPerTask``: row groups of a file go to one task up to so many messages (default
  1,000,000); a larger row group has a task of its own.

Each task opens one file and reads row groups that no other task reads, so the work grows
with the messages stored, not with the number of stretches times all files.

A stream keeps the offsets reached in its checkpoint.  Started again, with later ending
offsets or after the folder has grown, it goes on at the next offset.

Row groups are chosen by the Parquet footers.  Where no ending offsets are given, the last
stored ones come from there too; only row groups that mix partitions need a look at two of
their columns.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from staylens.sources.topics import TOPIC_SCHEMA

ROWS = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", "UTC")),
        ("timestampType", pa.int32()),
    ]
)


@dataclass
class Stretch(InputPartition):
    """Row groups of one file, and the offsets to take of each topic partition, the end excluded."""

    file: ds.ParquetFileFragment
    schema: pa.Schema
    offsets: dict[int, tuple[int, int]]


def _dataset(path: str) -> ds.Dataset:
    """Any file system that Arrow knows: local, HDFS, S3, ..."""
    fs, inside = pafs.FileSystem.from_uri(re.sub("^(?:file:)?/+", "file:///", path))
    return ds.dataset(inside, filesystem=fs, format="parquet")


def _bounds(file: ds.ParquetFileFragment, group: int) -> tuple[tuple[int, int], tuple[int, int]] | None:
    """The least and greatest partition and offset of a row group, if its footer tells."""
    held = file.metadata.row_group(group)
    columns = {c.path_in_schema: c.statistics for c in map(held.column, range(held.num_columns))}
    partition, offset = columns["partition"], columns["offset"]
    if partition and offset and partition.has_min_max and offset.has_min_max:
        return (partition.min, partition.max), (offset.min, offset.max)
    return None


def stored_offsets(path: str) -> dict[int, tuple[int, int]]:
    """The first stored offset of each partition, and the one after its last."""
    found: dict[int, tuple[int, int]] = {}

    def add(partition: int, first: int, last: int) -> None:
        a, b = found.get(partition, (first, last + 1))
        found[partition] = min(a, first), max(b, last + 1)

    for file in _dataset(path).get_fragments():
        for i in range(file.metadata.num_row_groups):
            bounds = _bounds(file, i)
            if bounds and bounds[0][0] == bounds[0][1]:
                add(bounds[0][0], *bounds[1])
            else:
                rows = file.subset(row_group_ids=[i]).to_table(columns=["partition", "offset"])
                ends = rows.group_by("partition").aggregate([("offset", "min"), ("offset", "max")])
                for row in ends.to_pylist():
                    add(row["partition"], row["offset_min"], row["offset_max"])
    return found


class _Reader:
    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.start, self.end = (
            {int(p): int(o) for p, o in json.loads(options[name]).items()} if name in options else None
            for name in ("startingOffsets", "endingOffsets")
        )
        self.step = int(options.get("offsetsPerTask", 1_000_000))

    def first(self) -> dict[int, int]:
        return self.start if self.start is not None else {p: first for p, (first, _) in stored_offsets(self.path).items()}

    def last(self) -> dict[int, int]:
        return self.end if self.end is not None else {p: end for p, (_, end) in stored_offsets(self.path).items()}

    def stretches(self, start: dict[int, int], end: dict[int, int]) -> list[Stretch]:
        """The row groups that can hold wanted offsets, each in one task."""
        wanted = {p: (start.get(p, 0), e) for p, e in end.items() if start.get(p, 0) < e}
        if not wanted:
            return []
        stored, found = _dataset(self.path), []

        def holds(bounds: tuple[tuple[int, int], tuple[int, int]] | None) -> bool:
            if bounds is None:
                return True
            (p0, p1), (o0, o1) = bounds
            return any(p0 <= p <= p1 and o0 < e and o1 >= a for p, (a, e) in wanted.items())

        for file in stored.get_fragments():
            task, rows = [], 0
            for i in range(file.metadata.num_row_groups):
                if not holds(_bounds(file, i)):
                    continue
                more = file.metadata.row_group(i).num_rows
                if task and rows + more > self.step:
                    found.append(Stretch(file.subset(row_group_ids=task), stored.schema, wanted))
                    task, rows = [], 0
                task.append(i)
                rows += more
            if task:
                found.append(Stretch(file.subset(row_group_ids=task), stored.schema, wanted))
        return found

    def read(self, stretch: Stretch | None) -> Iterator[pa.RecordBatch]:
        if stretch is None:  # what Spark asks for where there are no partitions
            return
        partition, at = ds.field("partition"), ds.field("offset")
        wanted = reduce(or_, [(partition == p) & (at >= a) & (at < e) for p, (a, e) in stretch.offsets.items()])
        for batch in stretch.file.to_batches(schema=stretch.schema, columns=ROWS.names, filter=wanted):
            if batch.num_rows:
                yield batch.cast(ROWS)


class _BatchReader(_Reader, DataSourceReader):
    def partitions(self) -> list[Stretch]:
        return self.stretches(self.first(), self.last())


class _StreamReader(_Reader, DataSourceStreamReader):
    """Offsets are kept as text keys, as the checkpoint stores JSON."""

    def initialOffset(self) -> dict:
        return {str(p): o for p, o in self.first().items()}

    def latestOffset(self) -> dict:
        return {str(p): o for p, o in self.last().items()}

    def partitions(self, start: dict, end: dict) -> list[Stretch]:
        return self.stretches(*({int(p): int(o) for p, o in offsets.items()} for offsets in (start, end)))


class TopicSnapshot(DataSource):
    """The data source ``topic_snapshot``."""

    @classmethod
    def name(cls) -> str:
        return "topic_snapshot"

    def schema(self) -> StructType:
        return TOPIC_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _BatchReader(self.options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to a session."""
    spark.dataSource.register(TopicSnapshot)


def _options(path: str, start: dict[int, int] | None, end: dict[int, int] | None) -> dict[str, str]:
    given = {"startingOffsets": start, "endingOffsets": end}
    return {"path": path, **{name: json.dumps(offsets) for name, offsets in given.items() if offsets is not None}}


def read_stretch(
    spark: SparkSession, path: str, start: dict[int, int] | None = None, end: dict[int, int] | None = None
) -> DataFrame:
    """Stored messages between two offsets of each partition."""
    register(spark)
    return spark.read.format(TopicSnapshot.name()).options(**_options(path, start, end)).load()


def stream_stretch(
    spark: SparkSession, path: str, start: dict[int, int] | None = None, end: dict[int, int] | None = None
) -> DataFrame:
    """The same messages as a stream that its checkpoint lets resume."""
    register(spark)
    return spark.readStream.format(TopicSnapshot.name()).options(**_options(path, start, end)).load()
