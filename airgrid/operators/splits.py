"""Per-site train / validation / holdout splits and cross-validation folds.

Positions come from ``row_number`` over a window partitioned by site and
ordered by time (or by a seeded hash), so sizes are exact and the result does
not depend on partitioning or input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SITE = ["site_code"]


def _positions(df: DataFrame, by: list[str], order) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumns({"_i": F.row_number().over(w), "_n": F.count(F.lit(1)).over(Window.partitionBy(*by))})


def shuffle_key(seed: int, by: list[str] = SITE) -> F.Column:
    """A seeded pseudo-random order key of each row, stable across runs."""
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") for c in by] + [F.col("ts").cast("string")]
    return F.md5(F.concat_ws("|", *parts))


def time_split(df: DataFrame, train: float = 0.8, by: list[str] = SITE) -> DataFrame:
    """First ``floor(train * n)`` rows of each site train, the rest test; adds ``seq``."""
    p = _positions(df, by, ["ts"])
    split = F.when(F.col("_i") <= F.floor(F.lit(train) * F.col("_n")), "train").otherwise("test")
    return p.withColumns({"seq": F.col("_i").cast("bigint"), "split": split}).drop("_i", "_n")


def random_split(df: DataFrame, test: float = 0.25, seed: int = 23, by: list[str] = SITE) -> DataFrame:
    """Exactly ``ceil(test * n)`` test rows per site, chosen by a seeded hash order."""
    p = _positions(df, by, [shuffle_key(seed, by), "ts"])
    split = F.when(F.col("_i") <= F.ceil(F.lit(test) * F.col("_n")), "test").otherwise("train")
    return p.withColumn("split", split).drop("_i", "_n")


def holdout_split(
    df: DataFrame,
    mode: str = "time",
    holdout: float = 0.1,
    train: float = 0.8,
    validation: float = 0.25,
    seed: int = 23,
    by: list[str] = SITE,
) -> DataFrame:
    """Train, validation and a final holdout per site.

    Rows after ``floor((1 - holdout) * n)`` are held out.  In time mode the rest
    splits at ``floor(train * n)`` of the full n (100 rows give 80/10/10).  In
    random mode the first ``m = floor((1 - holdout) * n)`` rows split with exactly
    ``ceil(validation * m)`` validation rows in a seeded hash order.
    """
    p = _positions(df, by, ["ts"])
    cut = F.floor(F.lit(1.0 - holdout) * F.col("_n"))
    is_hold = F.col("_i") > cut
    if mode == "time":
        split = F.when(is_hold, "holdout").when(F.col("_i") <= F.floor(F.lit(train) * F.col("_n")), "train")
        return p.withColumn("split", split.otherwise("validation")).drop("_i", "_n")
    if mode != "random":
        raise ValueError(f"unknown split mode {mode!r}")
    p = p.withColumn("_hold", is_hold)
    w = Window.partitionBy(*by, "_hold").orderBy(shuffle_key(seed, by), "ts")
    p = p.withColumns({"_j": F.row_number().over(w), "_m": cut})
    split = F.when(F.col("_hold"), "holdout").when(
        F.col("_j") <= F.ceil(F.lit(validation) * F.col("_m")), "validation"
    )
    return p.withColumn("split", split.otherwise("train")).drop("_i", "_n", "_hold", "_j", "_m")


def kfold(df: DataFrame, k: int = 3, by: list[str] = SITE) -> DataFrame:
    """Contiguous folds 1..k in time order, the first ``m mod k`` one row larger."""
    w = Window.partitionBy(*by).orderBy("ts")
    return df.withColumn("fold", F.ntile(k).over(w).cast("int"))
