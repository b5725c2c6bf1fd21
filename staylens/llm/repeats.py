"""Long passages that repeat within or across documents.

A byte is removed if it lies in a string of 100 bytes that also starts earlier: in a
document with a smaller key, or earlier in the same one.

The index is sparse.  Of the 32-byte strings in each window of 100 bytes only the one
with the smallest hash is kept, so equal windows keep the same one.  Suffixes that
start at kept strings, ordered by hash, form the index's arrays.  New batches are
sorted, scanned against the existing levels and added; levels of similar size merge,
so each suffix moves a logarithmic number of times.  Runs of windows whose whole
surroundings occur earlier are settled by that.  Runs that only share the kept string
with another place are settled window by window.

Spark spreads both steps over buckets of hashes.  Copies within a batch are settled
where they are read, so one bucket gets few rows of a passage that many documents hold.
Strings are compared by 64-bit hashes.

Results for odd input: a null or empty text has no bytes; texts below 100 bytes lose
nothing; a null key counts as the smallest; different texts with one key are ordered by
a hash of the text; a row that is there twice is one document and gives two equal rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import work_dir

LENGTH, GRAM = 100, 32
BUCKET_BYTES = 64 << 20
#: Bytes of text hashed at once; longer texts are read in overlapping parts.
PART = 4 << 20
NULL_KEY = -(2**63)
MIX = [
    np.uint64(x)
    for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)
]
#: A run of ``n`` windows from byte ``x`` on that keep the same string ``gram``; ``around`` is a hash of all their bytes.
RUN = np.dtype([("gram", "<u8"), ("key", "<i8"), ("around", "<u4"), ("tag", "<i4"), ("x", "<i4"), ("n", "<i4"), ("told", "?")])


def _hashes(data: np.ndarray) -> dict[int, np.ndarray]:
    """Hashes of all strings of 32 and 64 bytes, each from two halves."""
    h = (data.astype(np.uint64) + np.uint64(1)) * MIX[0]
    h ^= h >> np.uint64(29)
    found, n = {}, 1
    for m in MIX:
        h = h[:-n] * m + h[n:]
        h ^= h >> np.uint64(31)
        n *= 2
        if n >= GRAM:
            found[n] = h
    return found


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    n = 1
    while 2 * n <= width:
        values = np.minimum(values[:-n], values[n:])
        n *= 2
    return np.minimum(values[: len(values) - (width - n)], values[width - n :]) if width > n else values


def _parts(rows: Iterator[tuple[int, int, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Joined texts, and for each the key, tag, place in the text, start and end in the joined bytes."""
    texts, where, size = [], [], 0
    for key, tag, text in rows:
        for x in range(0, max(len(text) - LENGTH + 1, 0), PART):
            part = text[x : x + PART + LENGTH - 1]
            texts.append(part)
            where.append((key, tag, x, size, size + len(part)))
            size += len(part)
            if size >= PART:
                yield np.frombuffer(b"".join(texts), np.uint8), np.array(where, np.int64)
                texts, where, size = [], [], 0
    if texts:
        yield np.frombuffer(b"".join(texts), np.uint8), np.array(where, np.int64)


def runs(data: np.ndarray, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of windows in joined texts, and which of them may hold a window twice."""
    hashes = _hashes(data)
    mixed = hashes[GRAM] * MIX[1]
    grams = _smallest(mixed, LENGTH - GRAM + 1)
    key, tag, place, start, end = where.T
    edges = np.zeros(len(data) + 1, np.int8)
    edges[start] += 1
    edges[end - LENGTH + 1] -= 1
    inside = np.cumsum(edges[: len(grams)], dtype=np.int8) > 0
    new = inside.copy()
    new[1:] &= grams[1:] != grams[:-1]
    new[start] = True
    at = np.flatnonzero(new)
    of = np.searchsorted(start, at, "right") - 1
    n = np.minimum(np.append(at[1:], len(data)), end[of] - LENGTH + 1) - at
    last = at + n + LENGTH - 1 - 64
    h = hashes[64]
    around = h[at] * MIX[2] + h[(at + last) // 2] * MIX[3] + h[last] * MIX[4] + n.astype(np.uint64)
    found = np.zeros(len(at), RUN)
    found["gram"], found["key"], found["tag"], found["x"], found["n"] = grams[at], key[of], tag[of], place[of] + at - start[of], n
    # longer runs (text that repeats a few bytes) are not covered by three hashes: they get a value of their own
    found["around"] = np.where(n <= 2 * 64 - LENGTH + 65, around >> np.uint64(32), found["x"] ^ found["tag"])
    # a run that goes on after its kept string has left the window holds that string again
    on = np.flatnonzero((mixed[: len(grams) - 1] == grams[:-1]) & inside[1:] & ~new[1:] & inside[:-1])
    twice = np.zeros(len(at), bool)
    twice[np.searchsorted(at, on, "right") - 1] = True
    return found, twice


def _later(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where ``a`` stands after ``b``."""
    tag, x = (a["tag"] > b["tag"]) | ((a["tag"] == b["tag"]) & (a["x"] > b["x"])), a["key"] == b["key"]
    return (a["key"] > b["key"]) | (x & tag)


class Levels:
    """Sorted arrays of runs with distinct kept strings, each about twice as long as the next.

    ``settled`` gets ``(rows, whole)``: runs that occur earlier as a whole, and runs
    that must be looked at window by window.
    """

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []
        self.settled: list[tuple[np.ndarray, bool]] = []

    def tell(self, rows: np.ndarray, whole: bool) -> None:
        if len(rows):
            self.settled.append((rows, whole))

    def add(self, batch: np.ndarray) -> None:
        batch = self._folded(batch)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level["gram"], batch["gram"]), len(level) - 1)
            hit = level["gram"][at] == batch["gram"]
            if hit.any():
                at, new = at[hit], batch[hit]
                old = level[at]
                same, later = new["around"] == old["around"], _later(new, old)
                self.tell(new[same & later], True)
                self.tell(old[same & _later(old, new)], True)
                apart = ~same
                self.tell(new[apart & ~new["told"]], False)
                self.tell(old[apart & ~old["told"]], False)
                # an earlier run takes its copy's place; if the string has other surroundings too, it is looked at as well
                known = old["told"] | new["told"] | apart
                first = np.where(same & ~later, new, old)
                self.tell(first[same & known & ~first["told"]], False)
                first["told"] = known
                level[at] = first
                batch = batch[~hit]
        if len(batch):
            self.levels.append(batch)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            both = np.concatenate([self.levels.pop(), self.levels.pop()])
            self.levels.append(both[np.argsort(both["gram"], kind="stable")])

    def _folded(self, batch: np.ndarray) -> np.ndarray:
        """A batch sorted by kept string, one run for each; copies within it are settled."""
        batch = batch[np.argsort(batch["gram"], kind="stable")]
        equal = batch["gram"][1:] == batch["gram"][:-1]
        if not equal.any():
            return batch
        shared = np.append(equal, False) | np.append(False, equal)
        some = batch[shared]
        some = some[np.lexsort((some["x"], some["tag"], some["key"], some["around"], some["gram"]))]
        gram = np.append(True, some["gram"][1:] != some["gram"][:-1])
        kind = gram | np.append(True, some["around"][1:] != some["around"][:-1])
        first = some[np.flatnonzero(kind)[np.cumsum(kind) - 1]]
        self.tell(some[_later(some, first)], True)
        told = np.logical_or.reduceat(some["told"], np.flatnonzero(kind))
        firsts, gram = some[kind], gram[kind]
        starts = np.flatnonzero(gram)
        several = (np.add.reduceat(np.ones(len(gram), int), starts) > 1) | np.logical_or.reduceat(told, starts)
        known = several[np.cumsum(gram) - 1]
        self.tell(firsts[known & ~firsts["told"]], False)
        firsts["told"] = known
        both = np.concatenate([batch[~shared], firsts[gram]])
        return both[np.argsort(both["gram"], kind="stable")]


def _blobs(rows: np.ndarray, bucket: np.ndarray, settled: int) -> Iterator[pa.RecordBatch]:
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for some in np.split(order, cuts) if len(order) else ():
        yield pa.RecordBatch.from_pydict({"bucket": [int(bucket[some[0]])], "settled": [settled], "rows": [rows[some].tobytes()]})


def _keyed(documents: DataFrame, key: str, text: str) -> DataFrame:
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    return documents.select(
        F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(NULL_KEY)).alias("_key"),
        F.hash(whole).alias("_tag"),
        whole.cast("binary").alias("_text"),
    )


def _rows_of(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
    return zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True)


def _settled_runs(rows: DataFrame, buckets: int) -> DataFrame:
    """``_key, _tag, x, n, whole`` of every run of windows that another place shares in part or whole."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, where in _parts(_rows_of(batch)):
                local = Levels()
                found, twice = runs(data, where)
                local.tell(found[twice], False)
                found["told"] = twice
                local.add(found)
                for level in local.levels:
                    yield from _blobs(level, (level["gram"] % np.uint64(buckets)).astype(np.int64), 0)
                for found, whole in local.settled:
                    yield from _blobs(found, found["key"] % buckets, 1 + whole)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, waiting, size = Levels(), [], 0

        def told() -> Iterator[pa.RecordBatch]:
            for rows, whole in levels.settled:
                columns = [pa.array(np.ascontiguousarray(rows[n])) for n in ("key", "tag", "x", "n")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(rows), whole))], ["_key", "_tag", "x", "n", "whole"])
            levels.settled = []

        for batch in batches:
            for _, settled, blob in _rows_of(batch):
                part = np.frombuffer(blob, RUN)
                if settled:
                    levels.tell(part, settled == 2)
                    continue
                waiting.append(part)
                size += len(part)
                if size >= 1 << 18:
                    levels.add(np.concatenate(waiting))
                    waiting, size = [], 0
            yield from told()
        if waiting:
            levels.add(np.concatenate(waiting))
        yield from told()

    blobs = rows.mapInArrow(sample, "bucket long, settled long, rows binary")
    return blobs.repartitionById(buckets, F.col("bucket").cast("int")).mapInArrow(
        index, "_key long, _tag int, x int, n int, whole boolean"
    )


HEAD = np.dtype([("key", "<i8"), ("tag", "<i8"), ("x", "<i8"), ("n", "<i8")])


def _settled_windows(joined: DataFrame, buckets: int) -> DataFrame:
    """Windows that occur earlier, among the runs in column ``runs`` of each text."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[int, list[list[bytes]]] = {}
            for (key, tag, text), found in zip(_rows_of(batch), batch.column(3), strict=True):
                for x, n in {(r["x"], r["n"]) for r in found.as_py()}:
                    for at in range(x, x + n, PART):
                        many = min(PART, x + n - at)
                        hashes = _hashes(np.frombuffer(text, np.uint8, many + LENGTH - 1, at))
                        h = hashes[64]
                        prints = h[:many] * MIX[2] + h[LENGTH - 64 : LENGTH - 64 + many] * MIX[3]
                        gram = int(_smallest(hashes[GRAM][: LENGTH - GRAM + 1] * MIX[1], LENGTH - GRAM + 1)[0])
                        heads, all_prints = out.setdefault(gram % buckets, [[], []])
                        heads.append(np.array([(key, tag, at, many)], HEAD).tobytes())
                        all_prints.append(prints.tobytes())
            for bucket, (heads, all_prints) in out.items():
                yield pa.RecordBatch.from_pydict({"bucket": [bucket], "heads": [b"".join(heads)], "prints": [b"".join(all_prints)]})

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = [(h, p) for batch in batches for _, h, p in _rows_of(batch)]
        if not both:
            return
        heads = np.frombuffer(b"".join(h for h, _ in both), HEAD)
        prints = np.frombuffer(b"".join(p for _, p in both), np.uint64)
        del both
        start = np.cumsum(heads["n"]) - heads["n"]
        order = np.lexsort((heads["x"], heads["tag"], heads["key"]))
        some = heads[order]
        once = np.append(True, some[1:] != some[:-1])  # a document may be there twice
        heads, start = some[once], start[order][once]
        ends = np.cumsum(heads["n"])
        prints = prints[np.repeat(start - ends + heads["n"], heads["n"]) + np.arange(ends[-1])]
        order = np.argsort(prints, kind="stable")
        again = np.zeros(len(prints) + 1, bool)
        again[order[1:]] = prints[order[1:]] == prints[order[:-1]]
        breaks = np.zeros(len(again), bool)
        breaks[ends] = breaks[0] = True
        begin = np.flatnonzero(again & (breaks | ~np.append(False, again[:-1])))
        stop = np.flatnonzero(again[:-1] & (breaks[1:] | ~again[1:])) + 1
        of = np.searchsorted(ends, begin, "right")
        x = heads["x"][of] + begin - (ends - heads["n"])[of]
        columns = [heads["key"][of], heads["tag"][of].astype(np.int32), x.astype(np.int32), (stop - begin).astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["_key", "_tag", "x", "n"])

    blobs = joined.mapInArrow(windows, "bucket long, heads binary, prints binary")
    return blobs.repartitionById(buckets, F.col("bucket").cast("int")).mapInArrow(first, "_key long, _tag int, x int, n int")


def _listed(found: DataFrame) -> DataFrame:
    """One row per document: a text has no more runs than bytes, so its list is bounded by the text."""
    return found.groupBy("_key", "_tag").agg(F.collect_list(F.struct("x", "n")).alias("runs"))


def with_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``_key, _tag, _text`` of every document with ``runs``: its windows (from ``x``, ``n`` of them) that occur earlier."""
    spark = documents.sparkSession
    rows = _keyed(documents, key, text)
    size = rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    buckets = max(1, -(-size // bucket_bytes))
    _settled_runs(rows, buckets).write.parquet(folder := work_dir(spark, "repeats"))
    settled = spark.read.schema("_key long, _tag int, x int, n int, whole boolean").parquet(folder)
    parts = rows.join(_listed(settled.where("not whole")), ["_key", "_tag"]).select("_key", "_tag", "_text", "runs")
    found = settled.where("whole").select("_key", "_tag", "x", "n").unionByName(_settled_windows(parts, buckets))
    return rows.join(_listed(found), ["_key", "_tag"], "left")


def spans(found: list[dict] | None) -> list[tuple[int, int]]:
    """The removed byte ranges of a text, apart and in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((r["x"], r["x"] + r["n"] + LENGTH - 1) for r in found or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _kept(text: bytes, removed: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for span in removed for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def repeat_report(documents: DataFrame, key: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Per document: bytes, removed bytes, removed ranges and the SHA-256 of what is left."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for (doc, _, data), found in zip(_rows_of(batch), batch.column(3), strict=True):
                removed = spans(found.as_py())
                left = _kept(data, removed)
                rows.append((None if doc == NULL_KEY else doc, len(data), len(data) - len(left), len(removed), hashlib.sha256(left).hexdigest()))
            kinds = [pa.int64()] * 4 + [pa.string()]
            names = [key, "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    return with_repeats(documents, key, text, bucket_bytes).mapInArrow(
        report, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The documents, all columns, without repeated passages; a character cut in two goes as a whole."""

    names = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value, found in zip(batch.column(text), batch.column("_runs"), strict=True):
                removed = spans(found.as_py())
                whole = value.as_py()
                texts.append(_kept(whole.encode(), removed).decode("utf-8", "ignore") if removed else whole)
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, text, pa.array(texts, pa.string())).select(names)

    found = with_repeats(documents, key, text, bucket_bytes).where("runs is not null").dropDuplicates(["_key", "_tag"])
    found = found.select("_key", "_tag", F.col("runs").alias("_runs"))
    tagged = documents.withColumn("_key", F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(NULL_KEY)))
    tagged = tagged.withColumn("_tag", F.hash(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))))
    return tagged.join(found, ["_key", "_tag"], "left").drop("_key", "_tag").mapInArrow(cut, documents.schema)
