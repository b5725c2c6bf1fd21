"""Pairs of texts that differ by a few edits, without comparing all texts.

An edit inserts, deletes or replaces one character.  If a text is cut into one part more than
edits are allowed, two texts within that many edits share at least one whole part, moved by at
most as many places.  Texts therefore meet in an equi-join on their parts, and only those that
meet are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_label(*texts: str) -> Column:
    """Texts in lower case joined by spaces, each trimmed and with single spaces."""
    return F.concat_ws(" ", *(F.trim(F.regexp_replace(F.lower(t), r"\s+", " ")) for t in texts))


def similar_texts(texts: DataFrame, group: str, text: str, max_edits: int = 2) -> DataFrame:
    """Pairs of different texts of one group: ``group, shorter, longer, edits``.

    Repeated texts count once, so a name that many rows share costs no more than any other.
    Null groups and texts have no pairs.  Of texts of equal length the smaller is ``shorter``.
    """
    parts = max_edits + 1
    distinct = texts.select(F.col(group).alias("in_group"), F.col(text).alias("label")).dropna().distinct().withColumn("n", F.length("label"))

    def numbers(first: int, last: int) -> Column:
        return F.explode(F.array(*map(F.lit, range(first, last + 1))))

    def part(length: Column) -> tuple[Column, Column]:
        """Where a part of a text of some length starts, and how long it is."""
        start, end = (F.floor(length * (F.col("part") + i) / parts).cast("int") for i in (0, 1))
        return start, end - start

    start, size = part(F.col("n"))
    held = distinct.withColumn("part", numbers(0, max_edits)).select(
        F.col("in_group").alias(group), F.col("label").alias("shorter"), F.col("n").alias("length"), "part", F.substring("label", start + 1, size).alias("piece")
    )
    start, size = part(F.col("length"))
    place = start + F.col("moved")
    offered = (
        distinct.withColumn("fewer", numbers(0, max_edits))
        .withColumn("length", F.col("n") - F.col("fewer"))
        .withColumn("part", numbers(0, max_edits))
        .withColumn("moved", numbers(-max_edits, max_edits))
        .where((F.col("length") >= 0) & (place >= 0) & (place + size <= F.col("n")))
        .select(F.col("in_group").alias(group), F.col("label").alias("longer"), "length", "part", F.substring("label", place + 1, size).alias("piece"))
    )
    ordered = (F.length("shorter") < F.length("longer")) | (F.col("shorter") < F.col("longer"))
    edits = F.levenshtein("shorter", "longer", max_edits)
    return (
        held.join(offered, [group, "length", "part", "piece"])
        .where(ordered)
        .select(group, "shorter", "longer", edits.alias("edits"))
        .where("edits >= 0")
        .distinct()
    )
