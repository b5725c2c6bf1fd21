"""Shards in key order, and files that the tasks of a job write into a shared folder.

Shards are cut at keys of a fixed sample, so the same table always gives the same
shards, however Spark reads it.  Tasks write under temporary names.  When the job has
ended, the files that its successful tasks reported get their final names and the
manifest is written last; what a lost or repeated task left stays unreferenced.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shards of one job at most; more data makes them larger.
MAX_SHARDS = 10_000
SAMPLED_PER_SHARD = 20


def in_shards(rows: DataFrame, key: str, size: Column, shard_bytes: int, *order: str) -> tuple[DataFrame, int]:
    """Rows in partitions by ascending ``key`` (not null), sorted by ``key`` and ``order`` within.

    Column ``shard`` numbers the partitions.  The driver gets at most
    ``MAX_SHARDS * SAMPLED_PER_SHARD`` keys: those with the smallest hashes.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    n = int(min(MAX_SHARDS, max(1, -(-total // shard_bytes))))
    sample = rows.select(key).orderBy(F.xxhash64(key), key).limit(n * SAMPLED_PER_SHARD)
    keys = np.sort(np.array([r[0] for r in sample.collect()], np.int64))
    cuts = keys[[len(keys) * i // n for i in range(1, n)]] if len(keys) else keys

    @F.pandas_udf("int")
    def shard(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, values.to_numpy(), "right").astype("int32"))

    return rows.withColumn("shard", shard(key)).repartitionById(n, F.col("shard")).sortWithinPartitions(key, *order), n


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder or file (local, HDFS, S3, ...) and the path in it."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def temporary_name(folder: str, name: str) -> str:
    """A path in the folder's file system that no other attempt of a task writes to."""
    fs, path = filesystem(folder)
    fs.create_dir(posixpath.join(path, "_temporary"), recursive=True)
    return posixpath.join(path, "_temporary", f"{name}.{uuid.uuid4().hex}")


def commit(folder: str, files: list[dict], names: tuple[str, ...] = ("name",)) -> list[dict]:
    """Give reported files their final names, then write ``manifest.json``.

    Each entry has, for each of ``names``, the final name, and under ``temporary_``
    and that name the path written.
    """
    fs, path = filesystem(folder)
    fs.create_dir(path, recursive=True)
    for entry in files:
        for name in names:
            fs.move(entry.pop(f"temporary_{name}"), posixpath.join(path, entry[name]))
    with fs.open_output_stream(made := temporary_name(folder, "manifest.json")) as out:
        out.write(json.dumps({"files": files}).encode())
    fs.move(made, posixpath.join(path, "manifest.json"))
    return files


def one_task_each(spark: SparkSession, entries: list[dict], schema: str) -> DataFrame:
    """A partition for every manifest entry."""
    rows: Iterator[tuple] = ((i, *entry.values()) for i, entry in enumerate(entries))
    return spark.createDataFrame([*rows], f"task int, {schema}").repartitionById(max(1, len(entries)), F.col("task"))
