"""The corpus operators as jobs over a folder of tables: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm import alignment, bpe, decontamination, licenses, line_rules, ngram_model, quality_model, secrets, set_join, token_counts, toxicity, urls
from airgrid.sources.tables import read_table


def id_remainder(divisor: int) -> Column:
    """The remainder that deals documents out to training and held-out parts."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return the number of tokens and digests of both sides."""
    tokenizer = bpe.Tokenizer(bpe.ranks_path())
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_column(docs, tokenizer).select("doc_id", "token_ids")
    return bpe.decode_column(encoded, tokenizer).select(
        "doc_id",
        F.expr("CAST(length(token_ids) DIV 4 AS LONG)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document repeats a benchmark item."""
    return decontamination.benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every context limit keeps of the documents' tokens."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.context_limits(token_counts.length_histogram(docs, bpe.Tokenizer(bpe.ranks_path())))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All key-like strings in the documents, and which of them are secrets."""
    docs = read_table(spark, data_dir, "documents").withColumn("path", F.col("source"))
    return secrets.find_secrets(docs, bpe.Tokenizer(bpe.ranks_path()).content)


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the documents' quality, learnt from two thirds of the labels."""
    part = id_remainder(3)
    labels = read_table(spark, data_dir, "labels").filter(part != 1)
    labels = labels.select("doc_id", F.col("quality").alias("label"), (part == 2).alias("calibrates"))
    return quality_model.score_quality(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id", (part == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure all documents and judge them by repetition and by their host's boilerplate."""
    return line_rules.line_rules(read_table(spark, data_dir, "documents"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all documents under a bigram model of six sevenths of them."""
    docs, held_out = read_table(spark, data_dir, "documents"), id_remainder(7) == 2
    scores = ngram_model.score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates."""
    return set_join.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.license_scan(read_table(spark, data_dir, "documents"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"))


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the documents' toxicity, learnt from three quarters of the labels."""
    held_out = id_remainder(4) == 2
    labels = read_table(spark, data_dir, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How byte-level and piece tokens meet in every document."""
    sides = alignment.ByteTokens(bpe.ranks_path()), alignment.PieceTokens(alignment.pieces_path())
    return alignment.align_tokenizers(read_table(spark, data_dir, "documents"), *sides)
