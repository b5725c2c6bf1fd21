"""What each quality filter removes, for every order in which the filters can run.

Filters overlap: a document that fails three of them is removed by whichever runs
first, and the other two look useless.  The audit counts documents once by the set of
filters that they fail, and then reads the effect of every order from those counts.

The counts of a part of the corpus form a decision diagram.  Each level tests one filter,
and every node carries the number of documents below it.  Going from one order to the next
swaps two neighbouring levels.  The path on which every filter is passed then gives the
steps of the order: what leaves the path at a level is what that filter removes.

Results for odd input: a null or empty text has no words; a null part counts as an empty
string; a document without labels is neither good nor toxic, and of repeated labels any
that is 1 counts; of rows with the same key and text one counts as the original; an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A: few words, B: few distinct words, C: many capitals, D: signs of markup, E: copy of an earlier text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT, SIGNS = 100, 80, 10, b"#$%&*|"
CAPITALS, INSIDE_CHARACTERS = bytes(range(65, 91)), bytes(range(128, 192))
#: More filters have too many orders to list.
MAX_FILTERS = 8


def failed_filters(text: bytes) -> int:
    """The filters A to D that a text fails, as bits 1, 2, 4 and 8."""
    words = text.split()  # splits bytes at ASCII blanks only
    characters = len(text.translate(None, INSIDE_CHARACTERS))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > MAX_CAPITALS_PERCENT * characters) << 2
        | (len(text.translate(None, SIGNS)) < len(text)) << 3
    )


def _judged(documents: DataFrame, key: str, text: str, part: str) -> DataFrame:
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() for x in batch.column(2)]
            failed = pa.array(map(failed_filters, texts), pa.int32())
            digests = pa.array([hashlib.blake2b(x, digest_size=16).digest() for x in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], failed, digests], ["key", "part", "failed", "digest"])

    rows = documents.select(
        F.col(f"`{key}`").alias("key"),
        F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    return rows.mapInArrow(judge, f"key {rows.schema['key'].dataType.simpleString()}, part string, failed int, digest binary")


def failure_counts(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang"
) -> DataFrame:
    """Documents by part and set of failed filters: ``part, failed, documents, good, toxic``.

    Copies of one text are added up before they are sent to the task that picks the
    original, so a text that a third of all documents share is a few rows there.
    """
    known = labels.groupBy(F.col(f"`{key}`").alias("of")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    copies = (
        _judged(documents, key, text, part)
        .join(known, F.col("key") == F.col("of"), "left")
        .groupBy(
            *("digest", "part", "failed"),
            F.coalesce("good", F.lit(False)).cast("int").alias("good"),
            F.coalesce("toxic", F.lit(False)).cast("int").alias("toxic"),
        )
        .agg(F.count("*").alias("n"), F.min("key").alias("first"))
    )
    order = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")
    originals = (F.row_number().over(order) == 1).cast("long")
    split = F.array(
        F.struct(F.col("failed"), F.col("originals").alias("n")),
        F.struct(F.col("failed").bitwiseOR(COPY).alias("failed"), (F.col("n") - F.col("originals")).alias("n")),
    )
    return (
        copies.withColumn("originals", originals)
        .select("part", "good", "toxic", F.inline(split))
        .where("n > 0")
        .groupBy("part", "failed")
        .agg(
            F.sum("n").alias("documents"),
            F.sum(F.col("n") * F.col("good")).alias("good"),
            F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
        )
    )


NOTHING = 0


class FailureDiagram:
    """Counts by set of failed filters; a level that no document below fails is left out.

    A node is ``(filter, passed, failed)``; a leaf has no filter.  ``totals`` holds the
    counts below each node.  Equal nodes are stored once.
    """

    def __init__(self, counts: dict[int, tuple[int, ...]], n_filters: int) -> None:
        self.order = list(range(n_filters))
        width = len(next(iter(counts.values())))
        self.nodes: list[tuple[int, int, int]] = [(-1, NOTHING, NOTHING)]
        self.totals = [(0,) * width]
        self.known: dict[tuple, int] = {}
        self.root = self._built(counts, 0)

    def _stored(self, node: tuple[int, int, int], total: tuple[int, ...]) -> int:
        at = self.known.setdefault((node, total), len(self.nodes))
        if at == len(self.nodes):
            self.nodes.append(node)
            self.totals.append(total)
        return at

    def _node(self, tested: int, passed: int, failed: int) -> int:
        if failed == NOTHING:
            return passed
        total = tuple(a + b for a, b in zip(self.totals[passed], self.totals[failed], strict=True))
        return self._stored((tested, passed, failed), total)

    def _built(self, counts: dict[int, tuple[int, ...]], level: int) -> int:
        if not counts:
            return NOTHING
        if level == len(self.order):
            return self._stored((-1, NOTHING, NOTHING), next(iter(counts.values())))
        sides: tuple[dict, dict] = ({}, {})
        for mask, count in counts.items():
            sides[mask >> self.order[level] & 1][mask] = count
        return self._node(self.order[level], *(self._built(side, level + 1) for side in sides))

    def branches(self, node: int, tested: int) -> tuple[int, int]:
        """The nodes of the documents that pass and that fail a filter."""
        return self.nodes[node][1:] if self.nodes[node][0] == tested else (node, NOTHING)

    def swap(self, level: int) -> None:
        """Exchange a level with the one below it."""
        upper, lower = self.order[level : level + 2]
        above, done = set(self.order[:level]), {}

        def swapped(node: int) -> int:
            tested, passed, failed = self.nodes[node]
            if node not in done and tested in above:
                done[node] = self._node(tested, swapped(passed), swapped(failed))
            elif node not in done:
                (pp, pf), (fp, ff) = (self.branches(x, lower) for x in self.branches(node, upper))
                done[node] = self._node(lower, self._node(upper, pp, fp), self._node(upper, pf, ff))
            return done[node]

        self.root = swapped(self.root)
        self.order[level : level + 2] = lower, upper

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """Along the path on which all is passed: filter, counts kept and counts removed."""
        node = self.root
        for tested in self.order:
            node, failed = self.branches(node, tested)
            yield tested, self.totals[node], self.totals[failed]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Levels to swap with the next one, so that ``n`` filters go through all their orders."""
    inner, down = neighbour_swaps(n - 1) if n > 1 else iter(()), True
    while n > 1:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        if (level := next(inner, None)) is None:
            return
        yield level + down
        down = not down


def audited_orders(counts: dict[int, tuple[int, int, int]], filters: Sequence[str]) -> list[tuple]:
    """Rows of the audit for one part; see :func:`audit`."""
    diagram = FailureDiagram(counts, len(filters))
    orders = {tuple(diagram.order): [*diagram.steps()]}
    for level in neighbour_swaps(len(filters)):
        diagram.swap(level)
        orders[tuple(diagram.order)] = [*diagram.steps()]
    failing, alone, shares = {}, {}, dict.fromkeys(range(len(filters)), 0)
    for steps in orders.values():
        failing[steps[0][0]], alone[steps[-1][0]] = steps[0][2][0], steps[-1][2][0]
        for tested, _, removed in steps:
            shares[tested] += removed[0]
    return [
        ("".join(filters[i] for i in order), step, kept, n, failing[f] - n, alone[f], good, toxic, shares[f])
        for order, steps in sorted(orders.items())
        for step, (f, (kept, *_), (n, good, toxic)) in enumerate(steps, 1)
    ]


def audit(counts: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step.

    ``counts`` has ``part, failed, documents, good, toxic``, where bit i of ``failed``
    stands for the i-th filter.  Of the documents of the part, ``kept`` are left after the
    step and ``removed`` go in it; ``redundant`` fail its filter but went before;
    ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are the removed
    ones so labelled; ``shapley`` adds up what the filter removes over all orders.
    """
    if len(filters) > MAX_FILTERS:
        raise ValueError(f"at most {MAX_FILTERS} filters can be audited in all orders")
    numbers = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in numbers)
    kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * len(numbers)]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                rows = audited_orders({x["failed"]: (x["documents"], x["good"], x["toxic"]) for x in sets}, filters)
                columns = zip(*((part, *row) for row in rows), strict=True)
                arrays = [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["part", "filter_order", "step", *numbers])

    sets = F.collect_list(F.struct("failed", "documents", "good", "toxic"))  # at most 2 ** len(filters)
    return counts.groupBy("part").agg(sets).mapInArrow(report, schema)
