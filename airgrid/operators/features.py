"""Per-site features: clipping, lags, previous-day statistics, calendar dummies, scaling.

Every step is a window partitioned by site, so a table that is already
hash-partitioned by site (the panel is) needs no further shuffle.  A site's
window holds one row per hour of its record, which bounds its size whatever the
number of sites or instruments.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.functions.columns import epoch_seconds, one_hot_columns
from airgrid.functions.vocabulary import WEATHER_COLUMNS

SITE = ["site_code"]
DAY_SECONDS = 86400


def _w(by):
    return Window.partitionBy(*by) if by else Window.partitionBy()


def sigma_clip(df: DataFrame, col: str = "value", sigma: float = 10.0, by: list[str] | None = SITE) -> DataFrame:
    """Keep rows with ``col < mean + sigma * sample sd`` of their group.

    Upper side only, strict, one pass.  A group with one row (sd null) or with
    constant values loses all its rows.  With ``by`` empty the whole table is
    one group; its mean and sd come from a scalar subquery, not a window, so
    the rows are never gathered into one partition.
    """
    # A mean of equal values may round to just above them, so constant groups are told by their range.
    limit = F.avg(col) + F.lit(sigma) * F.stddev_samp(col)
    if by:
        w = _w(by)
        varies = F.max(col).over(w) > F.min(col).over(w)
        limit = F.avg(col).over(w) + F.lit(sigma) * F.stddev_samp(col).over(w)
        return df.withColumn("_limit", F.when(varies, limit)).filter(F.col(col) < F.col("_limit")).drop("_limit")
    bound = df.agg(F.when(F.max(col) > F.min(col), limit).alias("limit")).scalar()
    return df.filter(F.col(col) < bound)


def time_lag(df: DataFrame, col: str = "y", days: int = 1, name: str | None = None, by: list[str] = SITE) -> DataFrame:
    """``col`` of the same site exactly ``days`` days earlier, by timestamp, not by row.

    A range frame of width zero at ``-days * 86400`` seconds picks the row at
    that exact instant or nothing; keys are unique per site and hour.
    """
    name = name or f"{col}_{24 * days}h"
    sec = epoch_seconds("ts")
    off = -DAY_SECONDS * days
    w = Window.partitionBy(*by).orderBy(sec).rangeBetween(off, off)
    return df.withColumn(name, F.max(col).over(w))


PREV_STATS = ["prev_mean", "prev_sum", "prev_min", "prev_max", "prev_std"]


def prev_day_stats(df: DataFrame, col: str = "y", by: list[str] = SITE) -> DataFrame:
    """Mean, sum, min, max and population sd of ``col`` on the latest earlier date with rows.

    Daily statistics are computed with a window over (site, date); the latest
    earlier day is the last row of a range frame that ends one day before the
    row's own date.  Missing days are skipped and no rows are invented.
    """
    day = F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date"))
    keyed = df.withColumn("_day", day)
    dw = Window.partitionBy(*by, "_day")
    stats = F.struct(
        F.avg(col).over(dw).alias("prev_mean"),
        F.sum(col).over(dw).alias("prev_sum"),
        F.min(col).over(dw).alias("prev_min"),
        F.max(col).over(dw).alias("prev_max"),
        F.stddev_pop(col).over(dw).alias("prev_std"),
    )
    keyed = keyed.withColumn("_stats", stats)
    earlier = Window.partitionBy(*by).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("_prev", F.last("_stats").over(earlier))
    return keyed.withColumns({c: F.col(f"_prev.{c}") for c in PREV_STATS}).drop("_day", "_stats", "_prev")


def prev_day_aggregate(
    df: DataFrame,
    aggregate: Callable[[Column], Column] = F.median,
    col: str = "y",
    name: str = "prev_value",
    by: list[str] = SITE,
) -> DataFrame:
    """``aggregate`` of ``col`` over the latest earlier date with rows at the same site.

    ``aggregate`` is any Spark aggregate function, built in or a grouped-aggregate Pandas
    function.  Missing days are skipped; a site's first day gets null.
    """
    day = F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date"))
    keyed = df.withColumn("_day", day)
    keyed = keyed.withColumn("_own", aggregate(F.col(col)).over(Window.partitionBy(*by, "_day")))
    earlier = Window.partitionBy(*by).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    return keyed.withColumn(name, F.last("_own").over(earlier)).drop("_day", "_own")


def minmax_scale(
    df: DataFrame, col: str = "y", out: str = "y_scaled", by: list[str] = SITE, keep_range: bool = False
) -> DataFrame:
    """``(x - min) / (max - min)`` per group; 0 when the group is constant."""
    w = _w(by)
    lo, hi = F.min(col).over(w), F.max(col).over(w)
    df = df.withColumns({"_lo": lo, "_hi": hi})
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise(
        (F.col(col) - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    )
    df = df.withColumn(out, scaled)
    if keep_range:
        return df.withColumnsRenamed({"_lo": "min", "_hi": "max"})
    return df.drop("_lo", "_hi")


def standard_scale(df: DataFrame, cols: list[str] = WEATHER_COLUMNS, by: list[str] = SITE) -> DataFrame:
    """Z-score per group with the population sd; 0 where the sd is 0."""
    w = _w(by)
    out = {}
    for c in cols:
        mu, sd = F.avg(c).over(w), F.stddev_pop(c).over(w)
        out[c] = F.when(sd == 0, F.lit(0.0)).otherwise((F.col(c) - mu) / sd)
    return df.withColumns(out)


def forward_fill(df: DataFrame, cols: list[str] = WEATHER_COLUMNS, by: list[str] = SITE) -> DataFrame:
    """Each null takes the latest earlier non-null value of its column at the site."""
    w = Window.partitionBy(*by).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


CALENDAR_COLUMNS = (
    [f"hour_{h}" for h in range(24)] + [f"weekday_{d}" for d in range(7)] + [f"month_{m}" for m in range(1, 13)]
)
FEATURE_COLUMNS = WEATHER_COLUMNS + PREV_STATS + ["y_24h", "y_48h"] + CALENDAR_COLUMNS
FEATURE_TABLE_COLUMNS = ["site_code", "ts", *WEATHER_COLUMNS, "y", "y_scaled", *PREV_STATS, "y_24h", "y_48h", *CALENDAR_COLUMNS]


def model_features(dataset: DataFrame, sigma: float = 10.0, short: bool = False) -> DataFrame:
    """The per-site feature matrix of one pollutant.

    Steps: clip the target per site, previous-day statistics, 24 and 48 hour
    lags, calendar dummies, drop incomplete rows, min-max scale the target over
    the remaining rows.  Clipping comes first, so a clipped value is also
    missing as a lag.  Every step looks only backwards in time or at the row
    itself, except the final scaling, which by design uses the site's range.
    ``short=True`` leaves out the dummies and previous-day statistics.
    """
    df = dataset.select("site_code", "ts", *WEATHER_COLUMNS, F.col("value").alias("y"))
    df = sigma_clip(df, "y", sigma, SITE)
    if not short:
        df = prev_day_stats(df, "y")
    df = time_lag(df, "y", 1)
    df = time_lag(df, "y", 2)
    # Calendar dummies are never null (ts never is), so rows are dropped on
    # the other columns and the 43 dummies are added afterwards; this keeps
    # the null filter small for the optimizer.
    nullable = [*WEATHER_COLUMNS, "y", "y_24h", "y_48h"] + ([] if short else PREV_STATS)
    df = df.dropna(how="any", subset=nullable)
    df = minmax_scale(df, "y", "y_scaled")
    if short:
        return df.select("site_code", "ts", *WEATHER_COLUMNS, "y", "y_scaled", "y_24h", "y_48h")
    return df.select(*FEATURE_TABLE_COLUMNS[: FEATURE_TABLE_COLUMNS.index("hour_0")], *one_hot_columns("ts"))
