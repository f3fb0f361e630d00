"""Rolling word-window hashes as plain Spark expressions, and joins of them to short reference texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"


def words_between(text: Column, separators: str) -> Column:
    """The lower-case words of a text, split at runs of ``separators``; null or blank gives none."""
    bare = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(separators))
    pattern = "[" + "".join(f"\\x{ord(c):02X}" for c in separators) + "]+"
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, pattern))


def with_window_hashes(df: DataFrame, size: int) -> DataFrame:
    """Add ``hashes``, one per start of a window of ``size`` words, and ``n_words``, from ``words``.

    The last ``size - 1`` entries belong to no whole window; ``whole_windows`` tells them apart.
    """
    rest = "".join(f", get(words, i + {k})" for k in range(1, size))
    return df.withColumn("n_words", F.size("words").cast("long")).withColumn(
        "hashes", F.expr(f"transform(words, (w, i) -> xxhash64(w{rest}))")
    )


def whole_windows(size: int) -> Column:
    """Whether ``position`` starts a whole window."""
    return F.col("position") <= F.col("n_words") - size


def text_table(spark: SparkSession, rows: list[tuple[str, ...]], names: list[str]) -> DataFrame:
    """A table of the given strings, made inside Spark's JVM."""
    values = [F.struct(*(F.lit(value).alias(name) for name, value in zip(names, row))) for row in rows]
    return spark.range(1).select(F.inline(F.array(*values)))
