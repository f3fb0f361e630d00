"""Token totals for every context limit, from an exact histogram of encoded lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.llm.bpe import Tokenizer, encode_column
from airgrid.llm.tables import stored

SPAN = 1024


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``n_tokens`` and ``n_docs``: how many texts encode to each length; null and empty texts to 0."""
    encoded = encode_column(docs.select("text"), tokenizer)
    return encoded.groupBy(F.expr("CAST(length(token_ids) DIV 4 AS LONG)").alias("n_tokens")).agg(F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context limit keeps, for every length that occurs; no rows for an empty histogram.

    Returns ``context_limit``, ``n_docs`` of exactly that length, ``docs_within`` (not longer), ``share_within`` (the
    quantile this length is), ``total_tokens`` and ``kept_tokens``, the total after each text is cut at the limit.  A limit
    between two rows keeps the lower row's ``kept_tokens`` plus its number of longer texts for every further token.

    Longer texts are summed inside spans of lengths, and over whole spans after that, so no task
    holds more than a span or one row for each span.
    """
    histogram = stored(histogram.withColumn("span", F.expr(f"n_tokens DIV {SPAN}")), "lengths")
    above = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.sum(F.col("n_docs") * F.col("n_tokens"))
    spans = (
        histogram.groupBy("span")
        .agg(F.sum("n_docs").alias("docs"), tokens.alias("tokens"))
        .select(
            "span",
            *(F.coalesce(F.sum(x).over(above), F.lit(0)).alias(f"{x}_above") for x in ("docs", "tokens")),
            *(F.sum(x).over(whole).alias(f"{x}_in_all") for x in ("docs", "tokens")),
        )
    )
    longer = Window.partitionBy("span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = histogram.join(spans, "span").select(
        "*",
        (F.col("docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))).alias("longer"),
        (F.col("tokens_above") + F.coalesce(F.sum(F.col("n_docs") * F.col("n_tokens")).over(longer), F.lit(0))).alias("longer_tokens"),
    )
    return sums.select(
        F.col("n_tokens").alias("context_limit"),
        "n_docs",
        (F.col("docs_in_all") - F.col("longer")).alias("docs_within"),
        ((F.col("docs_in_all") - F.col("longer")) / F.col("docs_in_all")).alias("share_within"),
        F.col("tokens_in_all").alias("total_tokens"),
        (F.col("tokens_in_all") - F.col("longer_tokens") + F.col("longer") * F.col("n_tokens")).alias("kept_tokens"),
    )
