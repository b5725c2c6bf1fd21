"""Benchmark items that leaked into training documents.

The items form a BM25 inverted index.  Every passage of every document is a query.  As in
block-max WAND, bounds come first: the best score that an item of each block could get
from the passage's words.  Only blocks that can reach the threshold are scored.  For each item found, one of the
passages that reach the threshold must also hold the item's question and its answer: most
of the word triples of each.

Scores are shares: an item's score for its own text is 1, so one threshold serves short
and long items.  The last line or sentence of an item counts as its answer.

Items below ``MIN_WORDS`` words are searched as exact word sequences; one of a single
common word is found wherever that word stands.  Such finds are reported, but they cost
a document its place only if few documents hold the item.  In scripts without spaces
every character is a word.

Results for odd input: null and empty texts, and items without any word, leak nothing;
repeated items are each reported; repeated documents each report their items; empty
tables give an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import checkpoint_dir

K1, B = 1.2, 0.75
THRESHOLD, OVERLAP = 0.6, 0.6
MIN_WORDS, BLOCK = 5, 4
#: Share of documents up to which a short item in them counts as a leak, not as a common phrase.
MAX_SHORT_SHARE = 0.001
#: Items in one index, which every executor gets a copy of; more items make more indexes.
MAX_ITEMS = 2_000
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Blanks and punctuation outside ASCII.
_SIGNS = re.compile("[\u00a0\u00a1\u00ab\u00b7\u00bb\u00bf\u2000-\u200b\u2010-\u206f\u3000-\u3003\u3008-\u301f\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
#: Thai to Myanmar, Khmer, kana, Bopomofo and Han: scripts without spaces between words.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u312f\u31a0-\u31bf\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def words_of(text: str) -> list[bytes]:
    """Words in lower case; in scripts without spaces, characters."""
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", _SIGNS.sub(" ", text))
    return text.encode("utf-8", "replace").translate(_TO_WORDS).split()


def _triples(words: list[bytes]) -> set[tuple[bytes, ...]]:
    n = min(3, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def question_and_answer(text: str) -> tuple[set, set]:
    """Word triples of an item up to its last line or sentence, and of that last part."""
    parts = [w for line in text.split("\n") if (w := words_of(line))]
    if len(parts) < 2:
        parts = [w for sentence in re.split(r"(?<=[.?!:])\s+|(?<=[。？！：])", text) if (w := words_of(sentence))]
    return _triples([w for part in parts[:-1] or parts for w in part]), _triples(parts[-1] if parts else [])


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places in several ranges."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


class _Words(dict):
    """Word numbers; all other words share the number after the last."""

    def __missing__(self, word: bytes) -> int:
        return len(self)


class Index:
    """An inverted index of items with the best impact of each word in each block of items."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        sizes = {text: len(words_of(text or "")) for _, text in items}
        self.short: dict[tuple[bytes, ...], list[int]] = {}
        for key, text in items:
            if 0 < sizes[text] < MIN_WORDS:
                self.short.setdefault(tuple(words_of(text)), []).append(key)
        self.first_words, self.short_sizes = {run[0] for run in self.short}, {len(run) for run in self.short}
        # items of like size share a block, so that its best impacts stay close to each item's own
        items = sorted(((k, t) for k, t in items if sizes[t] >= MIN_WORDS), key=lambda i: (sizes[i[1]], i[1], str(i[0])))
        counts = [Counter(words_of(text)) for _, text in items]
        self.items = [(key, *question_and_answer(text)) for key, text in items]
        self.longest = max((sum(c.values()) for c in counts), default=0)
        mean = sum(sum(c.values()) for c in counts) / max(1, len(counts))
        df = Counter(w for c in counts for w in c)
        self.words = _Words({w: i for i, w in enumerate(df)})
        rows = []
        for item, c in enumerate(counts):
            size = K1 * (1 - B + B * sum(c.values()) / mean)
            impacts = {w: np.log1p((len(items) - df[w] + 0.5) / (df[w] + 0.5)) * n * (K1 + 1) / (n + size) for w, n in c.items()}
            total = sum(impacts.values())
            rows += [(self.words[w], item, v / total) for w, v in impacts.items()]
        rows.sort()
        word, self.item = (np.array([r[i] for r in rows], np.int64) for i in (0, 1))
        self.impact = np.array([r[2] for r in rows])
        self.starts = np.searchsorted(word, np.arange(len(df) + 1))
        #: The best impact of each word in each block of items.
        self.block_best = np.zeros((len(df), -(-len(items) // BLOCK)), np.float32)
        np.maximum.at(self.block_best, (word, self.item // BLOCK), self.impact)

    def found(self, ids: np.ndarray, blocks: np.ndarray) -> dict[int, float]:
        """Items in some of the blocks whose score for a passage reaches the threshold; ``ids`` are its words."""
        ids = np.unique(ids)
        ids = ids[ids < len(self.words)]
        at = _ranges(self.starts[ids], self.starts[ids + 1])
        at = at[blocks[self.item[at] // BLOCK]]
        scores = np.bincount(self.item[at], self.impact[at])
        return {int(i): float(scores[i]) for i in np.flatnonzero(scores >= THRESHOLD)}

    def leaks(self, text: str) -> Iterator[tuple[int, float, float, float, bool]]:
        """Item key, score, shares of question and answer, and whether it is short, for each item in a text."""
        words = words_of(text)
        if self.short:
            starts = [at for at, word in enumerate(words) if word in self.first_words]
            for run in {tuple(words[at : at + n]) for at in starts for n in self.short_sizes} & self.short.keys():
                yield from ((key, 1.0, 1.0, 1.0, True) for key in self.short[run])
        if not words or not self.items:
            return
        ids = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        # passages overlap by the longest item, so that each item lies in one as a whole
        step = max(64, self.longest)
        starts = np.arange(0, max(1, len(ids) - step), step)
        half, word = np.divmod(np.unique(np.arange(len(ids)) // step * (len(self.words) + 1) + ids), len(self.words) + 1)
        half, word = half[word < len(self.words)], word[word < len(self.words)]
        if not len(half):
            return
        first = np.flatnonzero(np.append(True, half[1:] != half[:-1]))
        bounds = np.zeros((len(starts) + 1, self.block_best.shape[1]), np.float32)
        bounds[half[first]] = np.add.reduceat(self.block_best[word], first)
        reached = bounds[:-1] + bounds[1:] >= THRESHOLD
        found: dict[int, tuple[float, float, float]] = {}
        for at in np.flatnonzero(reached.any(1)):
            start = int(starts[at])
            passage, seen = words[start : start + 2 * step], {}
            for item, score in self.found(ids[start : start + 2 * step], reached[at]).items():
                shares = []
                for part in self.items[item][1:]:
                    n = len(next(iter(part)))
                    if n not in seen:
                        seen[n] = set(zip(*(passage[i:] for i in range(n)), strict=False))
                    shares.append(len(part & seen[n]) / len(part))
                # the score ignores word order, so the passage with the best one need not hold the item
                if min(shares) >= OVERLAP:
                    found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, *shares))
        for item, values in found.items():
            yield self.items[item][0], *values, False


def _slices(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    while part := [*islice(items, size)]:
        yield part


def benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    max_items: int = MAX_ITEMS,
) -> DataFrame:
    """A row for each document and item found in it: score, shares of question and answer, and whether the item is ``short``."""
    rows = documents.select(F.col(f"`{key}`").cast("long"), F.col(f"`{text}`").cast("string").alias("_text"))
    items = benchmark.select(F.col(f"`{item}`").cast("long"), F.col(f"`{item_text}`").cast("string")).toLocalIterator()
    names = [key, item, "score", "question_share", "answer_share", "short"]
    schema = pa.schema([*((n, pa.int64()) for n in names[:2]), *((n, pa.float64()) for n in names[2:5]), (names[5], pa.bool_())])

    def searched(part: list[tuple[int, str]]) -> DataFrame:
        index = rows.sparkSession.sparkContext.broadcast(Index(part))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(doc.as_py(), *leak) for doc, value in zip(*batch.columns, strict=True) for leak in index.value.leaks(value.as_py() or "")]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], f.type) for i, f in enumerate(schema)], schema=schema)

        return rows.mapInArrow(search, f"`{key}` long, `{item}` long, score double, question_share double, answer_share double, short boolean")

    parts = [searched([tuple(r) for r in part]) for part in _slices(items, max_items)] or [searched([])]
    return reduce(DataFrame.unionByName, parts)


def without_leaks(
    documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", max_short_share: float = MAX_SHORT_SHARE
) -> DataFrame:
    """The documents, all columns, in which no benchmark item was found.

    An item of fewer than ``MIN_WORDS`` words that more than ``max_short_share`` of all
    documents hold (and more than one) is a common phrase and drops none of them.
    """
    checkpoint_dir(documents.sparkSession)
    found = benchmark_leaks(documents, benchmark, key, text).select(F.col(f"`{key}`").alias("_leaked"), "item_id", "short").checkpoint()
    common = (
        found.where("short")
        .groupBy(F.col("item_id").alias("_common"))
        .agg(F.count_distinct("_leaked").alias("n"))
        .where(F.col("n") > max(1, max_short_share * documents.count()))
    )
    leaked = found.join(common, F.col("short") & F.col("item_id").eqNullSafe(F.col("_common")), "left_anti").select("_leaked").distinct()
    return documents.join(leaked, F.col(f"`{key}`").eqNullSafe(F.col("_leaked")), "left_anti")
