"""The operators of this package on the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one result over whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    filter_audit,
    html_text,
    infill,
    leaks,
    license_scan,
    personal_data,
    pieces,
    quality,
    repeats,
    similar,
    token_files,
    url_filter,
    warc,
)
from staylens.session import work_dir
from staylens.sources.tables import read_table

#: Sites that are blocked, and the parts of them that are allowed all the same.
BLOCKED = ("net/", "example.com/de/")
ALLOWED = ("example.net/en/", "org/fr/")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices, labels and restriction score of every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), BLOCKED, ALLOWED)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge_documents(read_table(spark, data_dir, "documents"))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives in the shared folder, as read back from them."""
    folder = work_dir(spark, "archives")
    files = warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, files)


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end: int = 1) -> DataFrame:
    """Every document's token ids written to binary files in the shared folder, as read back from them."""
    folder = work_dir(spark, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_tokens(read_table(spark, data_dir, "documents"), folder, tokenizer, end)
    return token_files.read_tokens(spark, folder, files)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when passages of 100 bytes that occur earlier are removed."""
    return repeats.repeat_report(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and how many documents it is linked to."""
    return similar.similar_documents(read_table(spark, data_dir, "documents"))


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return leaks.benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, checked by decoding them."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.with_pieces(documents, model).withColumn("n_ids", F.size("ids"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove in each language, in every order in which they can run."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return filter_audit.audit(filter_audit.failure_counts(documents, labels))


def document_infill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, given by its digest and that of the text restored from it."""
    made = infill.infilled(read_table(spark, data_dir, "documents"))
    return made.select(
        *("doc_id", "n", "form"),
        F.col("prefix_characters").alias("prefix_chars"),
        F.col("middle_characters").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data every document holds, and where."""
    base = F.filter("spans", lambda c: c["base"])
    return personal_data.personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(personal_data.counted(base, kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(personal_data.listed(base), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"),
    )
