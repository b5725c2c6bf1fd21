"""Quality rules for documents, and boilerplate lines found across documents.

Rules on the single text (its words, symbols, repeated lines and repeated word
triples) are followed by a count over the whole corpus: lines are normalised and
hashed, and each host's lines are counted by the distinct documents that hold them.
Lines in more than a share of the host's documents are boilerplate.  They are removed,
and documents with nearly nothing else are rejected.

Copies of one article also share their lines, but nothing else stands beside them.  So
only documents that are mostly their own count as evidence against a line: a footer in
many articles goes, while the copies of an article keep their text.

Results for odd input: a null or empty text has no words and is rejected; a null
host is a host of its own; rows with the same key, text and host get the same
result, one row each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.session import checkpoint_dir

#: Share of a host's documents, and number of documents, from which a line in them is boilerplate.
MIN_SHARE, MIN_DOCUMENTS = 0.1, 10
#: Share of a document's characters in frequent lines up to which it is mostly its own.
MAX_SHARED = 0.5
#: Share of a text's characters that must be left without boilerplate lines.
MIN_LEFT = 0.1
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter(map(numbers.setdefault, words, count()), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    _, pairs = np.unique(ids[:-1] * len(words) + ids[1:], return_inverse=True)
    triples = pairs[:-1] * len(words) + ids[2:]
    order = np.argsort(triples, kind="stable")
    same = np.diff(triples[order]) == 0
    twice = np.zeros(len(triples), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i : i + len(twice)] |= twice
    return int(covered.sum())


def measure(text: str) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and repeated words of one text."""
    words = text.encode("utf-8", "replace").split()  # splits bytes at ASCII blanks only
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _measured(documents: DataFrame) -> DataFrame:
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measure(x.as_py() or "") for x in batch.column(2)], np.int64).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, rows.T)], ["_key", "_row", *names])

    kind = documents.schema["_key"].dataType.simpleString()
    schema = f"_key {kind}, _row long, " + ", ".join(f"{n} long" for n in names)
    return documents.select("_key", "_row", "_text").mapInArrow(read, schema)


def _normalised(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line)))


def _rows(documents: DataFrame, key: str, text: str, host: str, *more: Column) -> DataFrame:
    return documents.select(
        *more,
        F.col(f"`{key}`").alias("_key"),
        F.col(f"`{host}`").cast("string").alias("_host"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("_text"),
    ).withColumn("_row", F.xxhash64("_text", "_host"))


def boilerplate(rows: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """The boilerplate lines of each row that has any: ``_key, _row, at, line, chars``.

    Only lines in at least ``MIN_DOCUMENTS`` documents meet the sizes of the hosts, so a
    host with a third of all documents sends few rows there.
    """
    checkpoint_dir(rows.sparkSession)
    lines = (
        rows.select("_key", "_row", "_host", F.length("_text").alias("whole"), F.posexplode(F.split("_text", "\n", -1)).alias("at", "text"))
        .where(F.trim("text") != "")
        .select("_key", "_row", "_host", "whole", "at", _normalised(F.col("text")).alias("line"), F.length("text").alias("chars"))
    )
    hosts = rows.groupBy(F.col("_host").alias("of")).agg((F.count("*") * min_share).alias("limit"))
    frequent = (
        lines.groupBy("_host", "line", "_row")  # copies of a text count once
        .agg(F.lit(1).alias("one"))
        .groupBy("_host", "line")
        .agg(F.count("one").alias("documents"))
        .where(F.col("documents") >= MIN_DOCUMENTS)
        .join(hosts, F.col("_host").eqNullSafe(F.col("of")) & (F.col("documents") >= F.col("limit")))
        .select(F.col("_host").alias("on"), F.col("line").alias("found"), "limit")
    )
    same = F.col("_host").eqNullSafe(F.col("on")) & (F.col("line") == F.col("found"))
    held = lines.join(frequent, same).drop("on", "found").dropDuplicates(["_key", "_row", "at"]).checkpoint()
    own = (
        held.groupBy("_key", "_row", "_host", "whole")
        .agg(F.sum("chars").alias("shared"), F.collect_set(F.struct("line", "limit")).alias("lines"))
        .where(F.col("shared") <= MAX_SHARED * F.col("whole"))
        .select("_host", "_row", F.inline("lines"))
    )
    against = (
        own.groupBy(F.col("_host").alias("on"), F.col("line").alias("found"), "limit")
        .agg(F.count_distinct("_row").alias("documents"))
        .where((F.col("documents") >= F.col("limit")) & (F.col("documents") >= MIN_DOCUMENTS))
    )
    return held.join(against, same).select("_key", "_row", "at", "line", "chars")


def judge_documents(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
    min_share: float = MIN_SHARE,
    min_left: float = MIN_LEFT,
) -> DataFrame:
    """One row per document: measures, ``base_failed`` and ``kept``."""
    rows = _rows(documents, key, text, host)
    lost = (
        boilerplate(rows, min_share)
        .groupBy(F.col("_key").alias("of"), F.col("_row").alias("of_row"))
        .agg(F.sum("chars").alias("lost"))
    )
    same = F.col("_key").eqNullSafe(F.col("of")) & (F.col("_row") == F.col("of_row"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        _measured(rows)
        .join(lost, same, "left")
        .withColumn("base_failed", failed)
        .withColumn("left_chars", F.greatest(F.col("word_chars") - F.coalesce("lost", F.lit(0)), F.lit(0)))
        .select(
            F.col("_key").alias(key),
            *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"),
            (~F.col("base_failed") & (F.col("left_chars") >= min_left * F.col("word_chars"))).alias("kept"),
        )
    )


def clean_documents(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
    min_share: float = MIN_SHARE,
    min_left: float = MIN_LEFT,
) -> DataFrame:
    """The documents that pass, all columns, without their boilerplate lines."""
    rows = _rows(documents, key, text, host)
    found = (
        boilerplate(rows, min_share)
        .groupBy(F.col("_key").alias("_of"), F.col("_row").alias("_of_row"))
        .agg(F.collect_set("line").alias("_lines"))
    )
    joined = _rows(documents, key, text, host, F.struct("*").alias("document")).join(
        found, F.col("_key").eqNullSafe(F.col("_of")) & (F.col("_row") == F.col("_of_row")), "left"
    )
    left = F.array_join(
        F.filter(F.split("_text", "\n", -1), lambda x: ~F.array_contains("_lines", _normalised(x)) | (F.trim(x) == "")), "\n"
    )
    names, at = documents.columns, documents.columns.index(text)

    def passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column(0).flatten()
            columns[at], keep = batch.column(1), []
            for before, after in zip(batch.column(2), batch.column(1), strict=True):
                n_words, chars, _, _, repeated = measure(before.as_py())
                rest = len(after.as_py()) if before.as_py() != after.as_py() else chars
                keep.append(
                    n_words >= MIN_WORDS and 100 * repeated <= MAX_REPEATED_PERCENT * n_words and rest >= min_left * chars
                )
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(keep, pa.bool_()))

    cleaned = F.when(F.col("_lines").isNull(), F.col("_text")).otherwise(left)
    return joined.select("document", cleaned.alias("cleaned"), "_text").mapInArrow(passes, documents.schema)
