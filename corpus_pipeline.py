"""Prepares a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps; its result is written as
Parquet and read again as the next stage's input.  The last stage returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm import bpe, decontamination, line_rules, secrets, set_join
from airgrid.llm.tables import small_side, stored
from airgrid.sources.tables import read_table

MAX_BROADCAST_IDS = 4_000_000


def with_char_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` counted from the texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is in ``dropped``; the texts are shuffled only if that is a long list."""
    ids = small_side(stored(dropped.select("doc_id"), "dropped"), MAX_BROADCAST_IDS)
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the line and repetition rules reject, and cut boilerplate lines from the others.

    Characters are counted anew.  An id whose rows are judged differently stays.
    """
    return with_char_counts(line_rules.clean_texts(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    groups = set_join.near_duplicate_groups(docs)
    return without(docs, groups.filter("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark."""
    leaks = decontamination.benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, leaks)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts, and count their characters anew; every document stays."""
    ranks = bpe.Tokenizer(bpe.ranks_path()).content
    return with_char_counts(secrets.mask_secrets(docs, ranks, path="source"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: ``token_ids`` are packed little-endian unsigned 32-bit integers."""
    encoded = bpe.encode_column(docs, bpe.Tokenizer(bpe.ranks_path()))
    return encoded.select("doc_id", "lang", "source", F.expr("CAST(length(token_ids) DIV 4 AS LONG)").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
