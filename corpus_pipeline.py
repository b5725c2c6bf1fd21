"""From raw documents to token ids: the stages of a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before kept.
All but the last return the columns of ``documents``.  Between stages the documents are
written as Parquet in the shared folder and read again, so a lost executor costs at most
the stage that it worked on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import leaks, pieces, quality, repeats, similar
from staylens.session import work_dir
from staylens.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return _measured(quality.clean_documents(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similar.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds."""
    return _measured(repeats.remove_repeats(docs))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return leaks.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as SentencePiece ids; the model is in the folder that ``TOKENIZER_DIR`` names."""
    return pieces.with_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        result = stage(spark, docs, data_dir)
        result.write.parquet(folder := work_dir(spark, "corpus"))
        docs = spark.read.schema(result.schema).parquet(folder)
    return docs
