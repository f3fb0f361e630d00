"""Profiles: summary statistics, box plot and violin numbers, histograms, correlations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.operators.ranks import average_rank, quantiles_from_ranks, value_ranks
from airgrid.session import checkpointed

QUARTILES = [0.25, 0.5, 0.75]


def to_long(df: DataFrame, cols: list[str], keys: list[str] | None = None, name: str = "column") -> DataFrame:
    """Unpivot ``cols`` into (``name``, value) rows, keeping ``keys``."""
    return df.select(*(keys or []), *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        keys or [], cols, name, "value"
    )


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample sd, min, exact quartiles and max per column, in long form."""
    long = to_long(df, cols).filter(F.col("value").isNotNull())
    moments = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = quantiles_from_ranks(value_ranks(long, ["column"], "value"), ["column"], "value", QUARTILES, ["p25", "p50", "p75"])
    return moments.join(q.drop("n"), "column", "left").select(
        "column", "n", "mean", "sd", "min", "p25", "p50", "p75", "max"
    )


def box_stats(long: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers at the furthest points inside, and outlier counts per group.

    Quartiles come from exact distributed ranks; the per-group quartile table
    is then joined back to the rows (one row per group, so it is broadcast at
    runtime when small) for the whisker and outlier aggregates.
    """
    rows = long.filter(F.col(value).isNotNull())
    ranks = value_ranks(rows, by, value)
    q = quantiles_from_ranks(ranks, by, value, QUARTILES, ["q1", "median", "q3"])
    q = q.withColumns(
        {
            "iqr": F.col("q3") - F.col("q1"),
            "_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    # The distinct-value table carries the counts, so whiskers and outliers
    # are aggregated over it rather than over every row.
    joined = ranks.select(*by, value, "cnt").join(q, by, "inner")
    inside = (F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi"))
    w = joined.groupBy(*by).agg(
        F.min(F.when(inside, F.col(value))).alias("whisker_lo"),
        F.max(F.when(inside, F.col(value))).alias("whisker_hi"),
    )
    out = joined.join(w, by, "inner").groupBy(*by).agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.first("iqr").alias("iqr"),
        F.first("whisker_lo").alias("whisker_lo"),
        F.first("whisker_hi").alias("whisker_hi"),
        F.sum(
            F.when((F.col(value) < F.col("whisker_lo")) | (F.col(value) > F.col("whisker_hi")), F.col("cnt")).otherwise(0)
        ).alias("outliers"),
    )
    return out.withColumns({"n": F.col("n").cast("bigint"), "outliers": F.col("outliers").cast("bigint")})


def histogram(df: DataFrame, col: str, max_bins: int = 50) -> DataFrame:
    """Density histogram with Freedman-Diaconis bins, at most ``max_bins``.

    ``h = 2 IQR n^(-1/3)``; bins = 1 below two values, ``floor(sqrt(n))`` when
    h = 0, else ``ceil((max - min) / h)``.  Bins are equal-width over
    [min, max] (or [min - 0.5, min + 0.5] for a constant); each is [lo, hi)
    except the last, which includes its upper edge.
    """
    vals = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    q = quantiles_from_ranks(value_ranks(vals, [], "v"), [], "v", [0.25, 0.75], ["q1", "q3"])
    stats = vals.agg(F.min("v").alias("mn"), F.max("v").alias("mx"))
    st = q.withColumns({"mn": stats.select("mn").scalar(), "mx": stats.select("mx").scalar()})
    h = 2.0 * (F.col("q3") - F.col("q1")) * F.pow(F.col("n").cast("double"), -1.0 / 3.0)
    raw_bins = (
        F.when(F.col("n") < 2, F.lit(1))
        .when(h == 0, F.floor(F.sqrt(F.col("n").cast("double"))))
        .otherwise(F.ceil((F.col("mx") - F.col("mn")) / h))
    )
    # No values, no bins; least() would otherwise turn a null bin count into max_bins.
    st = st.filter(F.col("n") > 0).withColumn("bins", F.least(raw_bins.cast("int"), F.lit(max_bins)))
    st = st.withColumns(
        {
            "lo0": F.when(F.col("mx") == F.col("mn"), F.col("mn") - 0.5).otherwise(F.col("mn")),
            "hi0": F.when(F.col("mx") == F.col("mn"), F.col("mn") + 0.5).otherwise(F.col("mx")),
        }
    ).withColumn("width", (F.col("hi0") - F.col("lo0")) / F.col("bins"))
    edges = st.select(
        "n", "bins", "lo0", "hi0", "width", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin")
    ).withColumns(
        {
            "lo": F.col("lo0") + (F.col("bin") - 1) * F.col("width"),
            "hi": F.when(F.col("bin") == F.col("bins"), F.col("hi0")).otherwise(F.col("lo0") + F.col("bin") * F.col("width")),
        }
    )
    bins_c, lo0_c, width_c = st.select("bins").scalar(), st.select("lo0").scalar(), st.select("width").scalar()
    guess = F.least(F.greatest(F.floor((F.col("v") - lo0_c) / width_c).cast("int") + 1, F.lit(1)), bins_c)
    lo_g = lo0_c + (guess - 1) * width_c
    hi_g = lo0_c + guess * width_c
    fixed = (
        F.when((F.col("v") < lo_g) & (guess > 1), guess - 1)
        .when((F.col("v") >= hi_g) & (guess < bins_c), guess + 1)
        .otherwise(guess)
    )
    counts = vals.groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    out = edges.join(counts, "bin", "left").withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))
    return out.select(
        F.col("bin").cast("int").alias("bin"),
        "lo",
        "hi",
        "count",
        (F.col("count") / (F.col("n") * (F.col("hi") - F.col("lo")))).alias("density"),
    )


def density_profile(df: DataFrame, col: str, by: str, grid: int = 100) -> DataFrame:
    """Gaussian kernel density per group on ``grid`` points, Scott's bandwidth.

    Groups need at least two values and a positive sample sd.  The bandwidth
    is ``s n^(-1/5)`` and the grid spans min - 2 bw .. max + 2 bw.  Equal
    values are counted once with a weight before the grid is expanded, so the
    work is (distinct values x grid points), summed map-side.
    """
    vals = df.select(F.col(by).alias("g"), F.col(col).alias("v")).filter(F.col("v").isNotNull())
    stats = (
        vals.groupBy("g")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("v").alias("s"),
            F.min("v").alias("mn"),
            F.max("v").alias("mx"),
        )
        .filter((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("bw", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
        .withColumns({"x0": F.col("mn") - 2 * F.col("bw"), "x1": F.col("mx") + 2 * F.col("bw")})
    )
    points = stats.select(
        "g", "n", "bw", "x0", "x1", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("k")
    ).withColumn("x", F.col("x0") + F.col("k") * (F.col("x1") - F.col("x0")) / (grid - 1))
    weighted = vals.groupBy("g", "v").agg(F.count(F.lit(1)).alias("w"))
    joined = weighted.join(points.select("g", "k", "x", "bw", "n"), "g", "inner")
    z = (F.col("x") - F.col("v")) / F.col("bw")
    phi = F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    dens = joined.groupBy("g", "k").agg(
        F.first("x").alias("x"),
        F.first("n").alias("n"),
        F.first("bw").alias("bw"),
        F.sum(F.col("w") * phi).alias("_s"),
    )
    return dens.select(
        F.col("g").cast("int").alias(by),
        F.col("k").cast("int").alias("k"),
        "x",
        (F.col("_s") / (F.col("n") * F.col("bw"))).alias("density"),
        F.col("n").cast("bigint").alias("n"),
        "bw",
    )


def _pairs(cols: list[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(cols) for b in cols[i:]]


def _pearson_rows(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """Long-form Pearson matrix over pairwise complete rows, symmetric, 1 on the diagonal."""
    aggs = []
    for a, b in _pairs(cols):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        ca, cb = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [
            F.count_if(both).alias(f"n|{a}|{b}"),
            F.covar_samp(ca, cb).alias(f"c|{a}|{b}"),
            F.stddev_samp(ca).alias(f"sa|{a}|{b}"),
            F.stddev_samp(cb).alias(f"sb|{a}|{b}"),
        ]
    one = df.agg(*aggs)
    entries = []
    for a, b in _pairs(cols):
        n = F.col(f"`n|{a}|{b}`")
        r = F.try_divide(F.col(f"`c|{a}|{b}`"), F.col(f"`sa|{a}|{b}`") * F.col(f"`sb|{a}|{b}`"))
        valid = (n >= 2) & (F.col(f"`sa|{a}|{b}`") > 0) & (F.col(f"`sb|{a}|{b}`") > 0)
        r = F.when(valid, F.lit(1.0) if a == b else F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
        entries.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), n.alias("n"), r.alias(label)))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), n.alias("n"), r.alias(label)))
    return one.select(F.explode(F.array(*entries)).alias("e")).select(
        F.col("e.a").alias("a"), F.col("e.b").alias("b"), F.col("e.n").cast("bigint").alias("n"), F.col(f"e.{label}").alias(label)
    )


def corr_pearson(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over its complete rows.

    Built from ``covar_samp`` and ``stddev_samp``, so a constant column gives
    null instead of an error.
    """
    return _pearson_rows(df, cols, "r")


def rank_columns(df: DataFrame, cols: list[str], key: list[str]) -> DataFrame:
    """Replace each column by its average rank over the column's non-null rows.

    Ranks come from the bucketed distributed ranks of all columns at once; each
    column's rank table is then joined back on the value.
    """
    long = to_long(df, cols)
    ranks = value_ranks(long, ["column"], "value").withColumn("rank", average_rank())
    out = df.select(*key, *cols)
    for c in cols:
        rc = ranks.filter(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("rank").alias(f"_r_{c}"))
        out = out.join(rc, F.col(c).cast("double") == F.col(f"_v_{c}"), "left").drop(f"_v_{c}")
    return out.select(*key, *[F.col(f"_r_{c}").alias(c) for c in cols])


def corr_spearman(df: DataFrame, cols: list[str], key: list[str]) -> DataFrame:
    """Spearman correlation: Pearson correlation of average ranks.

    When every column is complete, ranks are taken once per column.  Otherwise
    each pair is ranked over its own complete rows, as the definition demands.
    """
    # Ranks are joined back on the value itself, so both sides must see the
    # very same values: the input is materialised once.
    df = checkpointed(df.select(*key, *cols))
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    if all(nulls[c] == 0 for c in cols):
        return _pearson_rows(rank_columns(df, cols, key), cols, "rho")
    parts = []
    for a, b in _pairs(cols):
        sub = df.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
        pair_cols = [a] if a == b else [a, b]
        ranked = rank_columns(sub, pair_cols, key)
        parts.append(_pearson_rows(ranked, pair_cols, "rho").filter(
            ((F.col("a") == a) & (F.col("b") == b)) | ((F.col("a") == b) & (F.col("b") == a))
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def corr_compare(pearson: DataFrame, spearman: DataFrame, digits: int = 6) -> DataFrame:
    """Per ordered pair with a != b: whether rho > r after rounding both."""
    j = pearson.select("a", "b", "r").join(spearman.select("a", "b", "rho"), ["a", "b"], "inner").filter(
        F.col("a") != F.col("b")
    )
    higher = F.when(
        F.col("r").isNotNull() & F.col("rho").isNotNull(), F.round("rho", digits) > F.round("r", digits)
    )
    return j.select("a", "b", "r", "rho", higher.alias("higher"))


def null_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Missing values per column and the table size, one pass."""
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return one.selectExpr(f"stack({len(cols)}, {stack}) as (column, nulls)", "_rows as rows").select(
        "column", F.col("nulls").cast("bigint").alias("nulls"), F.col("rows").cast("bigint").alias("rows")
    )
