"""Near-duplicate documents: a Jaccard join on sets of word n-grams.

The join follows chosen paths.  In each run every set walks down a tree: at each node
the smallest of its tokens under the node's own hash picks the branch, so two sets take
the same branch with a probability equal to their similarity.  Sets that end in the same
small bucket are compared, all of them, on their whole sets.  Texts in a bucket that is
still large walk again, down to more tokens and in as many runs as those need.  What is
large even then is compared block by block, each block with every other.  So pairs at
the threshold are found with the wanted probability, however large their buckets are.

Copies with equal sets are joined first and stand as one text.  In a bucket of many
texts that are all alike, each text is linked to one found before it rather than to
every other, which is enough to tell the groups.  Then all texts of a group are compared
block by block, and each gets the number of those it is similar to.

Results for odd input: words are what white space separates, in lower case; a text with
fewer words than ``n`` is one n-gram; null and empty texts are similar to nothing; null
keys count as the smallest; rows with one key and different texts are told apart by
their sets; a row that is there twice is a copy of itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.spatial import connected_components
from staylens.session import work_dir

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.999
#: Tokens that pick a bucket, and those for texts in buckets from ``LARGE`` texts on.
DEPTH, DEEPER, LARGE = 3, 5, 2_000
#: Texts compared all with all for links, and texts in a block.
SMALL, BLOCK = 32, 1_000
NULL_KEY = -(2**63)
M1, M2, M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def runs_for(recall: float, similarity: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``."""
    return ceil(log(1 - recall) / log(1 - similarity**depth))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * M2
    h = (h ^ (h >> np.uint64(27))) * M3
    return h ^ (h >> np.uint64(31))


def ngrams(text: str, n: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))
    n = min(n, len(ids))
    h = np.zeros(len(ids) - n + 1, np.uint64)
    for i in range(n):
        h = h * M1 + ids[i : len(ids) - n + 1 + i]
    return np.unique(_mixed(h))


def _paths(tokens: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The bucket of each run."""
    least = np.array([_mixed(tokens ^ s).min() for s in seeds.ravel()] if len(tokens) > 10_000 else _mixed(tokens ^ seeds.reshape(-1, 1)).min(1), np.uint64)
    path = np.arange(len(seeds), dtype=np.uint64)
    for least_at_level in least.reshape(seeds.shape).T:
        path = _mixed(path * M1 + least_at_level)
    return path.view(np.int64)


class Bucket:
    """Compares texts that are held at once."""

    def __init__(self, similarity: float) -> None:
        self.similarity = similarity

    def counts(self, sets: list[np.ndarray], copies: np.ndarray, sides: np.ndarray) -> np.ndarray:
        """For each text the copies of those similar to it; texts on one side other than 0 are not compared."""
        sizes = np.array([len(t) for t in sets])
        _, tokens, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        column = np.where(df > 1, np.cumsum(df > 1) - 1, -1)[tokens]
        text = np.repeat(np.arange(len(sets)), sizes)[column >= 0]
        column = column[column >= 0]
        order = np.argsort(column, kind="stable")
        text, column = text[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            low, high = np.searchsorted(column, (at, at + 4096))
            held = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - at)), np.float32)
            held[text[low:high], column[low:high] - at] = 1
            common += held @ held.T
        alike = common >= self.similarity * (sizes[:, None] + sizes - common) - 1e-9
        alike &= (sides[:, None] != sides) | (sides == 0)
        np.fill_diagonal(alike, False)
        return np.array([copies[row].sum() for row in alike], np.int64)

    def links(self, texts: list[tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
        """Links that connect all texts which similar ones connect."""
        if len(texts) < 2:
            return []
        sizes = np.array([len(t) for _, t in texts])
        starts = np.cumsum(sizes) - sizes
        vocabulary, tokens = np.unique(np.concatenate([t for _, t in texts]), return_inverse=True)
        marked = np.zeros(len(vocabulary), bool)

        def alike(one: int, others: np.ndarray) -> np.ndarray:
            """Which of the others reach the similarity."""
            near = np.minimum(sizes[others], sizes[one]) >= self.similarity * np.maximum(sizes[others], sizes[one])
            others = others[near]
            if not len(others):
                return others
            own = tokens[starts[one] : starts[one] + sizes[one]]
            marked[own] = True
            ends = np.cumsum(sizes[others])
            at = np.repeat(starts[others] - ends + sizes[others], sizes[others]) + np.arange(ends[-1])
            common = np.add.reduceat(marked[tokens[at]].astype(np.int64), ends - sizes[others])
            marked[own] = False
            return others[common >= self.similarity * (sizes[one] + sizes[others] - common) - 1e-9]

        found: list[tuple[int, int]] = []
        everyone = np.arange(len(texts))
        if len(texts) <= SMALL:
            for one in everyone[:-1]:
                found += [(one, other) for other in alike(one, everyone[one + 1 :])]
        else:
            # every text is compared with those that no group has yet: a dense group leaves few after its first
            left = everyone
            while len(left):
                waiting, left = [left[0]], left[1:]
                while waiting and len(left):
                    one = waiting.pop()
                    new = alike(one, left)
                    found += [(one, other) for other in new]
                    waiting += list(new)
                    left = np.setdiff1d(left, new, assume_unique=True)
        return [(texts[a][0], texts[b][0]) for a, b in found]


def _key_of(key: str) -> Column:
    return F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(NULL_KEY))


def _texts(documents: DataFrame, key: str, text: str) -> DataFrame:
    whole = F.col(f"`{text}`").cast("string")
    return documents.select(_key_of(key).alias("_key"), F.xxhash64(whole).alias("_row"), whole.alias("_text"))


def _walked(rows: DataFrame, seeds: np.ndarray, n: int) -> DataFrame:
    """``_key, _row, node`` (a hash of the set; null for an empty one) and the bucket of each run, stored."""
    schema = "_key long, _row long, node long, paths array<long>"

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, paths = [], []
            for value in batch.column(2):
                tokens = ngrams(value.as_py() or "", n)
                nodes.append(xxhash.xxh3_64_intdigest(tokens.tobytes()) - 2**63 if len(tokens) else None)
                paths.append(_paths(tokens, seeds) if len(tokens) else [])
            columns = [*batch.columns[:2], pa.array(nodes, pa.int64()), pa.array(paths, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["_key", "_row", "node", "paths"])

    rows.mapInArrow(walk, schema).write.parquet(folder := work_dir(rows.sparkSession, "similar"))
    return rows.sparkSession.read.schema(schema).parquet(folder)


def _buckets(walked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node, _key, path`` with one row for each set and run, and the ``texts`` of each path that has several."""
    one = walked.where("node is not null").groupBy("node").agg(F.min_by(F.struct("_key", "paths"), "_key").alias("r"))
    at = one.select("node", F.col("r._key").alias("_key"), F.explode("r.paths").alias("path"))
    return at, at.groupBy("path").agg(F.count("*").alias("texts")).where("texts > 1")


def _in_blocks(members: DataFrame, *more: str) -> DataFrame:
    """Members of each ``path`` dealt into blocks; every two blocks, and each by itself, get a path of their own."""
    blocks = F.ceil(F.col("texts") / F.lit(BLOCK))
    dealt = members.withColumn("own", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    return dealt.select("node", "_key", F.xxhash64("path", F.least("own", "other"), F.greatest("own", "other")).alias("path"), side.alias("side"), *more)


def _compared(rows: DataFrame, members: DataFrame, n: int, told: Callable[[list[tuple]], list[tuple[int, int]]]) -> DataFrame:
    """``a, b`` as ``told`` gives them for the ``(node, side, copies, tokens)`` of each path."""
    wanted = members.groupBy("_key", "node").agg(F.collect_list(F.struct("path", "side", "copies")).alias("paths"))
    sent = pa.schema([("path", pa.int64()), ("node", pa.int64()), ("side", pa.int32()), ("copies", pa.int64()), ("tokens", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, node, paths in zip(*(batch.column(c).to_pylist() for c in ("_text", "node", "paths")), strict=True):
                tokens = ngrams(value or "", n)
                if len(tokens) and xxhash.xxh3_64_intdigest(tokens.tobytes()) - 2**63 == node:  # a key may have several texts
                    short = (tokens >> np.uint64(32)).astype(np.uint32).tobytes()
                    out += [{**p, "node": node, "tokens": short} for p in paths]
                if len(out) > 1000:
                    yield pa.RecordBatch.from_pylist(out, sent)
                    out = []
            yield pa.RecordBatch.from_pylist(out, sent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tell(held: list[tuple]) -> pa.RecordBatch:
            found = told(held) if len(held) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        path, held = None, []
        for batch in batches:
            for at, node, side, copies, tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != path:
                    yield tell(held)
                    path, held = at, []
                if not held or held[-1][0] != node:  # a row may be there twice
                    held.append((node, side, copies, np.frombuffer(tokens, np.uint32)))
        yield tell(held)

    sets = rows.join(wanted, "_key").mapInArrow(send, "path long, node long, side int, copies long, tokens binary")
    return sets.repartition("path").sortWithinPartitions("path", "node").mapInArrow(compare, "a long, b long")


def similar_links(rows: DataFrame, walked: DataFrame, similarity: float, recall: float, n: int) -> DataFrame:
    """Distinct links ``a < b`` that connect the nodes whose sets reach the similarity."""
    at, shared = _buckets(walked)
    alone = (F.lit(0).alias("side"), F.lit(1).cast("long").alias("copies"))
    met = at.join(shared.where(F.col("texts") < LARGE), "path").select("node", "_key", "path", *alone)
    crowded = at.join(shared.where(F.col("texts") >= LARGE), "path").select("_key").distinct()
    seeds = np.random.default_rng(6).integers(0, 2**64, (runs_for(recall, similarity, DEEPER), DEEPER), np.uint64)
    deeper, shared = _buckets(_walked(rows.join(crowded, "_key", "left_semi"), seeds, n))
    met = met.unionByName(_in_blocks(deeper.join(shared, "path")).withColumn("copies", alone[1]))

    def told(held: list[tuple]) -> list[tuple[int, int]]:
        return [(min(x), max(x)) for x in Bucket(similarity).links([(node, tokens) for node, _, _, tokens in held])]

    return _compared(rows, met, n, told).distinct()


def similar_counts(rows: DataFrame, members: DataFrame, similarity: float, n: int) -> DataFrame:
    """``node, others``: the copies of all texts of its group that each is similar to."""

    def told(held: list[tuple]) -> list[tuple[int, int]]:
        nodes, sides, copies, sets = zip(*held, strict=True)
        return [*zip(nodes, Bucket(similarity).counts(list(sets), np.array(copies), np.array(sides)).tolist(), strict=True)]

    found = _compared(rows, _in_blocks(members, "copies"), n, told)
    return found.groupBy(F.col("a").alias("node")).agg(F.sum("b").alias("others"))


def _grouped(rows: DataFrame, n: int, similarity: float, recall: float) -> tuple[DataFrame, DataFrame]:
    """The walked rows, and ``node, first, copies, group`` of each set."""
    spark = rows.sparkSession
    recall = (1 + recall) / 2  # a pair can be missed in small buckets or in large ones
    seeds = np.random.default_rng(5).integers(0, 2**64, (runs_for(recall, similarity), DEPTH), np.uint64)
    walked = _walked(rows, seeds, n)
    similar_links(rows, walked, similarity, recall, n).write.parquet(folder := work_dir(spark, "similar"))
    links = spark.read.schema("a long, b long").parquet(folder)
    nodes = walked.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("_key").alias("first"))
    groups = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return walked, nodes.join(groups, nodes["node"] == groups["id"], "left").select("node", "first", "copies", F.col("component").alias("group"))


def similar_documents(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    n: int = WORDS,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
) -> DataFrame:
    """One row per document: ``class_id``, the smallest key of its group, and ``n_links``.

    ``n_links`` counts the documents of the group that it is similar to, copies included.
    """
    rows = _texts(documents, key, text)
    walked, nodes = _grouped(rows, n, similarity, recall)
    groups = nodes.where("group is not null").groupBy("group").agg(F.min("first").alias("least"), F.count("*").alias("texts"))
    members = nodes.join(groups, "group").select("node", F.col("first").alias("_key"), F.col("group").alias("path"), "texts", "copies")
    known = (
        nodes.join(groups, "group", "left")
        .join(similar_counts(rows, members, similarity, n), "node", "left")
        .select("node", F.coalesce("least", "first").alias("class_id"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    )
    unmarked = lambda c: F.nullif(F.col(c), F.lit(NULL_KEY))
    return walked.select("_key", "node").join(known, "node", "left").select(
        unmarked("_key").alias(key),
        F.nullif(F.coalesce("class_id", "_key"), F.lit(NULL_KEY)).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def one_of_each(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    n: int = WORDS,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
) -> DataFrame:
    """The documents, all columns, with exactly one row of each group of near duplicates: that with the smallest key."""
    walked, nodes = _grouped(_texts(documents, key, text), n, similarity, recall)
    of = walked.join(nodes.select("node", F.coalesce("group", "node").alias("group")), "node").select("_key", "_row", "group")
    kept = of.groupBy("group").agg(F.min(F.struct("_key", "_row")).alias("kept"))
    dropped = of.join(kept, "group").where(F.struct("_key", "_row") != F.col("kept")).select("_key", "_row").distinct()
    marked = documents.withColumns({"_key": _key_of(key), "_row": F.xxhash64(F.col(f"`{text}`").cast("string"))})
    left = marked.join(dropped, ["_key", "_row"], "left_anti")
    twice = walked.where("node is not null").groupBy("_key", "_row").count().where("count > 1").select("_key", "_row")
    if not twice.isEmpty():
        once = left.join(twice, ["_key", "_row"], "left_semi").dropDuplicates(["_key", "_row"])
        left = left.join(twice, ["_key", "_row"], "left_anti").unionByName(once)
    return left.select(*(F.col(f"`{c}`") for c in documents.columns))
