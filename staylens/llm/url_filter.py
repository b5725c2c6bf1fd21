"""Allow and block lists for urls.

A list is kept as one sorted array of 64-bit xxhash digests with the full strings
behind it.  The file reaches every executor through ``SparkContext.addFile`` and is
memory-mapped there, so that the workers of a machine share one copy.  For each
batch of urls, all strings that could be listed (every parent domain with every
path start of a listed length) are hashed and found by one vectorised binary
search; a hit counts only if the stored string is the same.

A rule is written ``host/path``.  It fits its host and all subdomains if the url's
path starts with the rule's path; the longest fitting rule wins.  Urls that no rule
fits are blocked if a label of their host, or a hyphenated part of one, is a listed
word, and allowed otherwise.

Results for odd input: a url that is null or has no ``://`` has an empty host and
path, fits no rule and is allowed; repeated rows each give a row; an empty rule
list leaves the listed words.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in host names of sites that a text corpus does without.
BLOCKED_WORDS = (
    "adult casino escort gambling malware phishing pills poker porn sex slots spam torrent viagra warez xxx".split()
)
BLOCK, ALLOW, WORD = b"b", b"a", b"w"


class DigestArray:
    """Sorted 64-bit digests in a memory-mapped file, each with its full string.

    Layout: the number of entries, the digests, the end of each string, the strings
    (64-bit little-endian numbers, then bytes).
    """

    def __init__(self, path: str) -> None:
        self.data = np.memmap(path, np.uint8, "r")
        n = int(self.data[:8].view("<u8")[0])
        self.keys = self.data[8 : 8 + 8 * n].view("<u8")
        self.ends = self.data[8 + 8 * n : 8 + 16 * n].view("<u8")
        self.strings = self.data[8 + 16 * n :]

    @staticmethod
    def write(strings: Iterable[bytes], path: str) -> None:
        entries = sorted((xxhash.xxh3_64_intdigest(s), s) for s in set(strings))
        with open(path, "wb") as out:
            out.write(np.array([len(entries)], "<u8").tobytes())
            out.write(np.array([k for k, _ in entries], "<u8").tobytes())
            out.write(np.cumsum([len(s) for _, s in entries], dtype="<u8").tobytes())
            out.writelines(s for _, s in entries)

    def string(self, at: int) -> bytes:
        return self.strings[int(self.ends[at - 1]) if at else 0 : int(self.ends[at])].tobytes()

    def listed(self, probes: list[bytes]) -> np.ndarray:
        """Which of the probes are in the list."""
        hit = np.zeros(len(probes), bool)
        if not len(self.keys) or not probes:
            return hit
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, probes), np.uint64, len(probes))
        at = np.searchsorted(self.keys, digests)
        for i in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == digests):
            place = int(at[i])  # entries with equal digests stand next to each other
            while place < len(self.keys) and self.keys[place] == digests[i] and not hit[i]:
                hit[i] = self.string(place) == probes[i]
                place += 1
        return hit


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) up to the first ``/ ? #``, and the path up to ``? #``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def _probes(host: str, path: str, lengths: list[int]) -> Iterator[str]:
    """Every ``host/path`` rule that could fit, the longest first."""
    labels = host.split(".")
    rules = {
        f"{'.'.join(labels[i:])}{path[:n]}" for i in range(len(labels)) for n in lengths if n <= len(path) and labels[i:]
    }
    return iter(sorted(rules, key=lambda r: (-len(r), r)))


def filter_urls(
    pages: DataFrame,
    block: Iterable[str],
    allow: Iterable[str],
    words: Iterable[str] = BLOCKED_WORDS,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """One row per page: ``host, path, rule, verdict`` (``allow`` or ``block``).

    A rule in both lists allows.  The lists pass through the driver, and each
    machine maps one copy of the file; they are configuration, not data.
    """
    spark = pages.sparkSession
    name = f"url-digests-{uuid.uuid4().hex}"
    block, allow = {*block}, {*allow}
    lengths = sorted({len(r) - r.index("/") for r in (*block, *allow)})
    made = os.path.join(tempfile.mkdtemp(prefix="staylens-"), name)
    DigestArray.write(
        [*(BLOCK + r.encode() for r in block - allow), *(ALLOW + r.encode() for r in allow), *(WORD + w.encode() for w in words)],
        made,
    )
    spark.sparkContext.addFile(made)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = DigestArray(SparkFiles.get(name))
        for batch in batches:
            parts = [host_and_path(x.as_py()) for x in batch.column(1)]
            probes: list[bytes] = []
            of: list[tuple[int, str | None, str]] = []
            for i, (host, path) in enumerate(parts):
                for rule in _probes(host, path, lengths):
                    probes += [ALLOW + rule.encode("utf-8", "replace"), BLOCK + rule.encode("utf-8", "replace")]
                    of += [(i, rule, "allow"), (i, rule, "block")]
                for word in {w for label in host.split(".") for w in (label, *label.split("-")) if w}:
                    probes.append(WORD + word.encode("utf-8", "replace"))
                    of.append((i, None, "block"))
            rules: list[str | None] = [None] * len(parts)
            verdicts: list[str | None] = [None] * len(parts)
            for at in np.flatnonzero(lists.listed(probes)):
                i, rule, verdict = of[at]
                if verdicts[i] is None:  # probes are in order of precedence
                    rules[i], verdicts[i] = rule, verdict
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([h for h, _ in parts], pa.string()),
                    pa.array([p for _, p in parts], pa.string()),
                    pa.array(rules, pa.string()),
                    pa.array([v or "allow" for v in verdicts], pa.string()),
                ],
                [key, "host", "path", "rule", "verdict"],
            )

    narrow = pages.select(F.col(f"`{key}`"), F.col(f"`{url}`").cast("string").alias("_url"))
    kind = narrow.schema[0].dataType.simpleString()
    return narrow.mapInArrow(judge, f"`{key}` {kind}, host string, path string, rule string, verdict string")
