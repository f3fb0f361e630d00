"""Profiles of one pollutant's modelling dataset, and the simple per-site views of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.functions.columns import one_hot_columns
from airgrid.functions.vocabulary import MIN_COVERAGE_ROWS, WEATHER_COLUMNS
from airgrid.operators import features as Fe
from airgrid.operators import profile as Pr
from airgrid.operators.metrics import score_table
from airgrid.plans.preparation import dataset, pollutant_datasets
from airgrid.session import checkpointed

PROFILE_COLUMNS = WEATHER_COLUMNS + ["value"]
DATASET_COLUMNS = ["site_code", "ts", *WEATHER_COLUMNS, "value"]


def clipped(spark: SparkSession, data_dir: str, pollutant: str = "88101", min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """One pollutant's rows with extreme highs removed over the whole table (10 sample sd).

    Profiles read these rows in several branches (statistics, then bins or
    ranks), so they are checkpointed once to the shared folder: the chain from
    the raw readings runs a single time and every branch sees the same values.
    """
    return checkpointed(Fe.sigma_clip(dataset(spark, data_dir, pollutant, min_rows), "value", 10.0, by=None))


def sigma_clip_target(
    spark: SparkSession,
    data_dir: str,
    pollutant: str = "88101",
    sigma: float = 10.0,
    by: str | None = "site",
    min_rows: int = MIN_COVERAGE_ROWS,
) -> DataFrame:
    """Rows with ``value < mean + sigma * sample sd``, per site or over the whole table."""
    ds = dataset(spark, data_dir, pollutant, min_rows)
    return Fe.sigma_clip(ds, "value", sigma, by=["site_code"] if by == "site" else None)


def daily_mean(spark: SparkSession, data_dir: str, pollutant: str = "88101", min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Mean of the target and weather columns per calendar date across all sites."""
    c = clipped(spark, data_dir, pollutant, min_rows)
    return c.groupBy(F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(x).alias(x) for x in PROFILE_COLUMNS]
    )


def box_stats(spark: SparkSession, data_dir: str, pollutant: str = "88101", min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Box plot numbers of the target by hour of day and by month."""
    c = clipped(spark, data_dir, pollutant, min_rows)
    levels = F.array(
        F.struct(F.lit("hour").alias("dim"), F.hour("ts").alias("level")),
        F.struct(F.lit("month").alias("dim"), F.month("ts").alias("level")),
    )
    long = c.select(F.inline(levels), "value")
    b = Pr.box_stats(long, ["dim", "level"], "value")
    return b.select(
        "dim", F.col("level").cast("int"), "n", "q1", "median", "q3", "iqr", "whisker_lo", "whisker_hi", "outliers"
    )


def density_profile(
    spark: SparkSession, data_dir: str, pollutant: str = "88101", grid: int = 100, min_rows: int = MIN_COVERAGE_ROWS
) -> DataFrame:
    """Gaussian kernel density of the target per hour of day on a fixed grid."""
    c = clipped(spark, data_dir, pollutant, min_rows).withColumn("hour", F.hour("ts"))
    return Pr.density_profile(c, "value", "hour", grid)


def histogram_target(
    spark: SparkSession, data_dir: str, pollutant: str = "88101", max_bins: int = 50, min_rows: int = MIN_COVERAGE_ROWS
) -> DataFrame:
    """Density histogram of the target with Freedman-Diaconis bins, at most fifty."""
    return Pr.histogram(clipped(spark, data_dir, pollutant, min_rows), "value", max_bins)


def corr_pearson(spark: SparkSession, data_dir: str, pollutant: str = "88101", min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Pearson correlation matrix of the weather columns and the target, long form."""
    return Pr.corr_pearson(clipped(spark, data_dir, pollutant, min_rows), PROFILE_COLUMNS)


def corr_spearman(spark: SparkSession, data_dir: str, pollutant: str = "88101", min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Spearman rank correlation matrix, ties at their average rank."""
    return Pr.corr_spearman(clipped(spark, data_dir, pollutant, min_rows), PROFILE_COLUMNS, ["site_code", "ts"])


def corr_compare(spark: SparkSession, data_dir: str, pollutant: str = "88101", min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """For each pair of different columns, whether Spearman exceeds Pearson."""
    c = clipped(spark, data_dir, pollutant, min_rows)
    return Pr.corr_compare(Pr.corr_pearson(c, PROFILE_COLUMNS), Pr.corr_spearman(c, PROFILE_COLUMNS, ["site_code", "ts"]))


def lag_target(
    spark: SparkSession, data_dir: str, pollutant: str = "88101", days: int = 1, min_rows: int = MIN_COVERAGE_ROWS
) -> DataFrame:
    """Target value of the same site exactly ``days`` days earlier, by timestamp."""
    ds = dataset(spark, data_dir, pollutant, min_rows).select("site_code", "ts", F.col("value").alias("y"))
    return Fe.time_lag(ds, "y", days, "lag")


def prev_day_stats(spark: SparkSession, data_dir: str, pollutant: str = "88101", min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Statistics of the latest earlier day with data, per site."""
    ds = dataset(spark, data_dir, pollutant, min_rows).select("site_code", "ts", F.col("value").alias("y"))
    return Fe.prev_day_stats(ds, "y").select("site_code", "ts", "y", *Fe.PREV_STATS)


def one_hot_calendar(spark: SparkSession, data_dir: str, pollutant: str = "88101", min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Hour, weekday and month indicator columns over fixed domains."""
    ds = dataset(spark, data_dir, pollutant, min_rows)
    return ds.select("site_code", "ts", *one_hot_columns("ts"))


def top_sites_by_rows(
    spark: SparkSession, data_dir: str, pollutant: str = "88101", k: int = 4, min_rows: int = MIN_COVERAGE_ROWS
) -> DataFrame:
    """All rows of the ``k`` sites with the most rows, ties by site code."""
    ds = dataset(spark, data_dir, pollutant, min_rows)
    return top_sites(ds, k).select("site_code", "ts", "site_rank", *WEATHER_COLUMNS, "value")


def top_sites(ds: DataFrame, k: int) -> DataFrame:
    """Rows of the ``k`` largest sites with their rank.

    The per-site counts are one row per site; the top-k of that table is
    computed with a limited global sort and joined back (broadcast: k rows).
    """
    counts = ds.groupBy("site_code").agg(F.count(F.lit(1)).alias("_rows"))
    top = counts.orderBy(F.col("_rows").desc(), F.col("site_code").asc()).limit(k)
    w = Window.orderBy(F.col("_rows").desc(), F.col("site_code").asc())
    ranked = top.withColumn("site_rank", F.row_number().over(w).cast("int")).drop("_rows")
    return ds.join(F.broadcast(ranked), "site_code", "inner")


def pick_site(ds: DataFrame, seed: int = 7) -> DataFrame:
    """All rows of one site, drawn with chance proportional to its row count.

    One row is drawn uniformly by taking the smallest seeded hash of the row
    key, a global ``min_by`` that is combined map-side; its site's rows are
    then kept.  The draw does not depend on partitioning or input order.
    """
    key = F.xxhash64(F.lit(seed), F.col("site_code"), F.col("ts").cast("string"))
    chosen = ds.agg(F.min_by("site_code", F.struct(key, F.col("site_code"), F.col("ts"))).alias("site_code"))
    return ds.join(F.broadcast(chosen), "site_code", "left_semi")


def sample_site(
    spark: SparkSession, data_dir: str, pollutant: str = "88101", seed: int = 7, min_rows: int = MIN_COVERAGE_ROWS
) -> DataFrame:
    """All rows of one site, picked with chance proportional to its row count."""
    return pick_site(dataset(spark, data_dir, pollutant, min_rows), seed).select(*DATASET_COLUMNS)


def persistence_pairs(ds: DataFrame, days: int = 1) -> DataFrame:
    """(y, p) where p is the same site's value exactly ``days`` days earlier."""
    lagged = Fe.time_lag(ds.select("site_code", "ts", F.col("value").alias("y")), "y", days, "p")
    return lagged.filter(F.col("p").isNotNull())


def persistence_baseline(
    spark: SparkSession, data_dir: str, pollutant: str = "88101", days: int = 1, min_rows: int = MIN_COVERAGE_ROWS
) -> DataFrame:
    """Scores of 'same hour yesterday' as a forecast of each site's pollutant."""
    pairs = persistence_pairs(dataset(spark, data_dir, pollutant, min_rows), days)
    return score_table(pairs, ["site_code"], "y", "p")


def all_pollutant_rows(spark: SparkSession, data_dir: str, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Modelling rows of every pollutant."""
    return pollutant_datasets(spark, data_dir, None, min_rows)
