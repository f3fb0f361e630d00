"""Forecast error metrics as aggregate expressions.

Each metric is an aggregate over ``(actual, predicted)`` columns, so a whole
score table is a single ``groupBy``.  Medians use Spark's exact ``median`` when
a group is one forecast run (bounded by its hours); pooled groups use the
bucketed exact ranks of ``airgrid.operators.ranks``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.operators.ranks import exact_quantiles

METRICS = ["mae", "mse", "mdae", "r2", "mape", "mdape"]


def abs_error(y: str = "actual", p: str = "predicted") -> F.Column:
    return F.abs(F.col(y) - F.col(p))


def pct_error(y: str = "actual", p: str = "predicted") -> F.Column:
    """``|y - p| / y`` where ``y > 0``, else null."""
    return F.when(F.col(y) > 0, F.abs(F.col(y) - F.col(p)) / F.col(y))


def mae(y: str = "actual", p: str = "predicted") -> F.Column:
    return F.avg(abs_error(y, p))


def mse(y: str = "actual", p: str = "predicted") -> F.Column:
    return F.avg(F.pow(F.col(y) - F.col(p), 2))


def mdae(y: str = "actual", p: str = "predicted") -> F.Column:
    return F.median(abs_error(y, p))


def r2(y: str = "actual", p: str = "predicted") -> F.Column:
    """``1 - SSE/SST``; with constant actuals 1 for a perfect fit and 0 otherwise."""
    m, v = mse(y, p), F.var_pop(y)
    return F.when(v == 0, F.when(m == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(F.lit(1.0) - m / v)


def mape(y: str = "actual", p: str = "predicted") -> F.Column:
    return F.avg(pct_error(y, p))


def mdape(y: str = "actual", p: str = "predicted") -> F.Column:
    return F.median(pct_error(y, p))


def score_aggs(y: str = "actual", p: str = "predicted") -> list[F.Column]:
    """MAE, MSE, MdAE, R2, MAPE, MdAPE, the mean actual and the row count."""
    return [
        mae(y, p).alias("mae"),
        mse(y, p).alias("mse"),
        mdae(y, p).alias("mdae"),
        r2(y, p).alias("r2"),
        mape(y, p).alias("mape"),
        mdape(y, p).alias("mdape"),
        F.avg(y).alias("mean"),
        F.count(F.lit(1)).alias("n"),
    ]


def score_table(pairs: DataFrame, by: list[str], y: str = "actual", p: str = "predicted") -> DataFrame:
    """Scores per group of a bounded size, such as one site's forecast run."""
    return pairs.groupBy(*by).agg(*score_aggs(y, p))


def pooled_score_table(
    pairs: DataFrame, by: list[str], y: str = "actual", p: str = "predicted", extra: list[F.Column] | None = None
) -> DataFrame:
    """Scores per group of any size: medians come from distributed exact ranks."""
    moments = pairs.groupBy(*by).agg(
        mae(y, p).alias("mae"),
        mse(y, p).alias("mse"),
        r2(y, p).alias("r2"),
        mape(y, p).alias("mape"),
        F.avg(y).alias("mean"),
        F.count(F.lit(1)).alias("n"),
        *(extra or []),
    )
    errors = pairs.select(*by, abs_error(y, p).alias("mdae"), pct_error(y, p).alias("mdape"))
    long = errors.unpivot(by, ["mdae", "mdape"], "_metric", "_v")
    med = exact_quantiles(long, [*by, "_metric"], "_v", [0.5], ["_m"])
    wide = med.groupBy(*by).agg(
        F.max(F.when(F.col("_metric") == "mdae", F.col("_m"))).alias("mdae"),
        F.max(F.when(F.col("_metric") == "mdape", F.col("_m"))).alias("mdape"),
    )
    return moments.join(wide, by, "left")


def align_predictions(actual: DataFrame, predicted: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Pair actual and predicted values of the same site and hour (inner join on the key)."""
    key = key or ["site_code", "ts"]
    return actual.join(predicted, key, "inner")


def sort_rows(df: DataFrame, cols: list[str], ascending: bool | list[bool] = True) -> DataFrame:
    """Order rows by ``cols`` with missing values last."""
    flags = ascending if isinstance(ascending, list) else [ascending] * len(cols)
    order = [F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in zip(cols, flags)]
    return df.orderBy(*order)
