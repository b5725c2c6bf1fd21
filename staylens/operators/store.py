"""Versioned Parquet tables without a table format.

A table lives in ``root/version=NNNNNNNN/`` folders; a version counts as
committed once Spark has written its ``_SUCCESS`` marker, so readers never see
a half-written one and a crashed write is simply written again.  A report
writes its whole result as each version; an upsert writes only the rows that
one batch brought (see :mod:`staylens.operators.upsert`).  Old versions are left
in place; nothing is deleted.

Writers that run at the same time need numbers that differ: :func:`new_version` makes them
from the time and chance, since not every file system lets only one of two writers create a file.
"""

from __future__ import annotations

import secrets
import time

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def version_path(root: str, version: int, kind: str = "version") -> str:
    return f"{root.rstrip('/')}/{kind}={version:08d}"


def committed_versions(spark: SparkSession, root: str, kind: str = "version") -> list[int]:
    """Committed version numbers of the table at ``root``, ascending."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(f"{kind}=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """The newest committed version (optionally the newest below ``below``)."""
    vs = [v for v in committed_versions(spark, root) if below is None or v < below]
    return vs[-1] if vs else None


def next_version(spark: SparkSession, root: str) -> int:
    """The number after the newest committed version."""
    return (latest_version(spark, root) or 0) + 1


def new_version(spark: SparkSession, root: str) -> int:
    """A number after the newest committed version that no other writer has."""
    return max(time.time_ns() // 1_000_000 << 20, next_version(spark, root)) + secrets.randbelow(1 << 20)


def announce_merge(spark: SparkSession, root: str, version: int) -> None:
    """Say that the versions up to this one are about to be merged."""
    fs, p, _ = _fs(spark, version_path(f"{root.rstrip('/')}/_merging", version, "merged"))
    fs.create(p, True).close()


def last_merge(spark: SparkSession, root: str) -> int:
    """The last version of any merge that has been announced, whether or not it is written; 0 if none."""
    fs, p, _ = _fs(spark, f"{root.rstrip('/')}/_merging")
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return max((int(n.split("=", 1)[1]) for n in names), default=0)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of files."""
    fs, p, _ = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, version))


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version, or None for an empty table."""
    v = latest_version(spark, root)
    return None if v is None else read_version(spark, root, v)


def write_version(df: DataFrame, root: str, version: int, kind: str = "version") -> None:
    """Write ``df`` as version ``version`` (overwriting an uncommitted attempt)."""
    df.write.mode("overwrite").parquet(version_path(root, version, kind))


def written(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back, with its columns in the same order."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
