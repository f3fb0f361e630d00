"""Data-quality operators: step changes between consecutive readings of a site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def step_changes(df: DataFrame, col: str = "temperature", threshold: float = 5.0, by: list[str] | None = None) -> DataFrame:
    """Rows whose ``col`` differs from the previous row of the site by more than ``threshold``.

    The previous row is the previous reported hour, whatever the gap; a site's
    first row never qualifies.  Output: site_code, ts, value, prev, diff.
    """
    by = by or ["site_code"]
    w = Window.partitionBy(*by).orderBy("ts")
    s = df.select(*by, "ts", F.col(col).alias("value")).withColumn("prev", F.lag("value").over(w))
    s = s.withColumn("diff", F.abs(F.col("value") - F.col("prev")))
    return s.filter(F.col("diff") > F.lit(threshold)).select(*by, "ts", "value", "prev", "diff")


def slice_series(
    df: DataFrame,
    sites: list[str] | None = None,
    start=None,
    end=None,
    year: int | None = None,
) -> DataFrame:
    """Rows of the given sites, inside a time range closed at both ends, or of one year.

    Each condition is a plain predicate, so it reaches the Parquet scan as a
    pushed filter when the input is a stored table.
    """
    cond = F.lit(True)
    if sites is not None:
        cond = cond & F.col("site_code").isin(sites)
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("ts") <= F.lit(end))
    if year is not None:
        cond = cond & (F.year("ts") == year)
    return df.filter(cond)
