"""Fill-in-the-middle texts: a middle part moved behind the text around it.

A text is cut at two of its boundaries (between characters, words or lines) into
prefix, middle and suffix.  A model trained on ``<P>`` prefix ``<S>`` suffix ``<M>``
middle (form ``psm``), or with the suffix first (form ``spm``), learns to fill gaps.

The boundaries are kept as a compressed set of byte positions, so that a cut after any
number of units is looked up without decoding the text or listing its characters.

The cuts and the form depend on the seed and the key alone: a task that runs again gives
the same texts, and so do other partitions.

Results for odd input: a null or empty text, and one that holds a marker, stays plain; a
null key counts as an empty one; rows with the same key are cut by the same numbers; an
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKERS = ("<P>", "<S>", "<M>")
BLOCK = 1 << 16
#: Positions from which a bitmap of a block is smaller than a list.
LISTED = BLOCK // 16


def _starts(text: np.ndarray, before: int, unit: str) -> np.ndarray:
    """Which bytes of a block begin a unit; ``before`` is the byte before the block."""
    if unit == "characters":
        return (text & 0xC0) != 0x80
    shifted = np.concatenate([[np.uint8(before)], text])[:-1]
    if unit == "lines":
        return shifted == ord("\n")
    if unit == "words":
        blank = [(x == 32) | ((x >= 9) & (x <= 13)) for x in (shifted, text)]
        return blank[0] & ~blank[1]
    raise ValueError(f"unknown unit: {unit}")


class _Listed:
    def __init__(self, at: np.ndarray) -> None:
        self.at = at.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.at[rank])


class _Bitmap:
    def __init__(self, at: np.ndarray) -> None:
        found = np.zeros(BLOCK, bool)
        found[at] = True
        self.bits = np.packbits(found)

    def select(self, rank: int) -> int:
        return int(np.flatnonzero(np.unpackbits(self.bits))[rank])


class _Runs:
    def __init__(self, at: np.ndarray, firsts: np.ndarray) -> None:
        self.starts, self.before = at[firsts].astype(np.uint16), firsts.astype(np.uint16)

    def select(self, rank: int) -> int:
        i = np.searchsorted(self.before, rank, "right") - 1
        return int(self.starts[i]) + rank - int(self.before[i])


def _container(at: np.ndarray) -> _Listed | _Bitmap | _Runs:
    """Positions within a block in the form that takes the least memory."""
    firsts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    if 2 * len(firsts) < min(len(at), LISTED):
        return _Runs(at, firsts)
    return _Listed(at) if len(at) <= LISTED else _Bitmap(at)


class Boundaries:
    """The byte positions at which a UTF-8 text may be cut, its start and end included.

    Blocks of 65,536 bytes hold their positions as a list, a bitmap or runs.  The
    number of positions before each block leads to the block of any position.
    """

    def __init__(self, text: bytes, unit: str = "characters") -> None:
        data = np.frombuffer(text, np.uint8)
        self.blocks, self.keys, counts = [], [], [0]
        for start in range(0, len(text) + 1, BLOCK):
            found = _starts(data[start : start + BLOCK], text[start - 1] if start else 0, unit)
            if start == 0 and len(found):
                found[0] = True
            if len(found) < BLOCK:
                found = np.append(found, True)
            if len(at := np.flatnonzero(found)):
                self.blocks.append(_container(at))
                self.keys.append(start)
                counts.append(len(at))
        self.before = np.cumsum(counts)

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, rank: int) -> int:
        """The position with ``rank`` positions before it."""
        i = int(np.searchsorted(self.before, rank, "right")) - 1
        return self.keys[i] + self.blocks[i].select(rank - int(self.before[i]))


def _check(markers: Sequence[str]) -> None:
    """Markers must stay recognisable wherever a text is cut."""
    for a in markers:
        for b in markers:
            if not a or (a is not b and a in b) or any(a.endswith(b[:i]) for i in range(1, min(len(a), len(b)))):
                raise ValueError(f"markers may not overlap: {a!r}, {b!r}")


def infilled(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    plain_percent: int = 10,
    spm_percent: int = 20,
    markers: Sequence[str] = MARKERS,
    unit: str = "characters",
) -> DataFrame:
    """Each document's text for training, one row per document.

    ``n`` counts the units of the text; ``form`` is ``psm``, ``spm`` or ``plain``;
    ``prefix_<unit>`` and ``middle_<unit>`` count the units of the parts (null if plain);
    ``output`` is the text to train on.
    """
    _check(markers)
    p, s, m = (x.encode() for x in markers)
    held = re.compile(b"|".join(map(re.escape, (p, s, m))))

    def parts(name: str, whole: bytes) -> tuple[int, str, int | None, int | None, bytes]:
        h = struct.unpack(">4I", hashlib.sha256(f"{seed}:{name}".encode()).digest()[:16])
        boundaries = Boundaries(whole, unit)
        n = len(boundaries) - 1
        if not whole or h[2] % 100 >= 100 - plain_percent or held.search(whole):
            return n, "plain", None, None, whole
        first, last = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        a, b = boundaries.select(first), boundaries.select(last)
        prefix, middle, suffix = whole[:a], whole[a:b], whole[b:]
        if h[3] % 100 < spm_percent:
            return n, "spm", first, last - first, b"".join((s, suffix, p, prefix, m, middle))
        return n, "psm", first, last - first, b"".join((p, prefix, s, suffix, m, middle))

    names = ["n", "form", f"prefix_{unit}", f"middle_{unit}", "output"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [parts(k.as_py(), t.as_py()) for k, t in zip(batch.column(1), batch.column(2), strict=True)]
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            arrays = [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["key", *names])

    kind = documents.select(F.col(f"`{key}`")).schema[0].dataType.simpleString()
    rows = documents.select(
        F.col(f"`{key}`").alias("key"),
        F.coalesce(F.col(f"`{key}`").cast("string"), F.lit("")).alias("name"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).cast("binary").alias("text"),
    ).mapInArrow(cut, f"key {kind}, n long, form string, `{names[2]}` long, `{names[3]}` long, output binary")
    return rows.withColumn("output", F.col("output").cast("string")).withColumnRenamed("key", key)


def restored(output: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "|".join(re.sub(r"(\W)", r"\\\1", x) for x in markers))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
