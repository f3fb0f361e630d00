"""Raw long-form readings: validation, normalisation, instrument averaging and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.functions.columns import (
    calendar_parts,
    clean_measurement,
    convert_value,
    file_group_of,
    file_year_of,
    local_timestamp,
    site_code,
)
from airgrid.functions.vocabulary import MIN_COVERAGE_ROWS, PARAMETER_NAMES, PARAMETERS
from airgrid.session import bounded_broadcast

# Up to 200 partitions are written without keeping their rows in memory, so the task that reads the raw rows stays small.
MAX_HOUR_PARTITIONS, MAX_SITE_PARTITIONS = 200, 4096
_TIME_OK = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"


def with_keys(raw: DataFrame) -> DataFrame:
    """Add ``site_code``, ``ts``, ``file_group``, ``year`` and a NaN-free ``value``."""
    return raw.withColumns(
        {
            "site_code": site_code("state_name", "county_name", "site_num"),
            "ts": local_timestamp("date_local", "time_local"),
            "file_group": file_group_of("source_file"),
            "year": file_year_of("source_file"),
            "value": clean_measurement("sample_measurement"),
        }
    )


def valid_readings(raw: DataFrame) -> DataFrame:
    """Rows with a real local date and time and a complete site code, with their keys."""
    return with_keys(raw).filter(F.col("ts").isNotNull() & F.col("site_code").isNotNull())


def keep_sites(df: DataFrame, sites: DataFrame, site_col: str = "site_code") -> DataFrame:
    """Rows whose site is in the allow-list (exact text match).

    A left semi join; the list is broadcast when it holds at most a million
    sites, and joined by shuffle otherwise.
    """
    allowed = sites.select(F.col(sites.columns[0]).alias(site_col)).distinct()
    return df.join(bounded_broadcast(allowed, 1_000_000), site_col, "left_semi")


def normalize_readings(raw: DataFrame, compat: bool = False) -> DataFrame:
    """Row-level cleanup: site code, local timestamp, calendar parts and SI units.

    Invalid rows are dropped, repeated rows stay.
    """
    v = valid_readings(raw)
    cal = calendar_parts("ts")
    return v.select(
        "site_code",
        "ts",
        cal["date"].alias("date"),
        cal["year"].alias("year"),
        cal["month"].alias("month"),
        cal["hour"].alias("hour"),
        cal["weekday"].alias("weekday"),
        "parameter_name",
        "poc",
        convert_value("parameter_name", "value", compat).alias("value"),
    )


QUARANTINE_REASONS = ["bad_date", "no_site", "unknown_parameter", "no_value"]


def quarantine_reason(raw: DataFrame) -> DataFrame:
    """Add ``reason``: the first check a row fails, in a fixed order, or null."""
    date_ok = local_timestamp("date_local", "time_local").isNotNull() & F.col("time_local").rlike(_TIME_OK)
    site_ok = F.col("state_name").isNotNull() & F.col("county_name").isNotNull() & F.col("site_num").isNotNull()
    known = F.col("parameter_name").isin(PARAMETER_NAMES)
    has_value = F.col("sample_measurement").isNotNull() & ~F.isnan("sample_measurement")
    reason = (
        F.when(~date_ok, "bad_date")
        .when(~site_ok, "no_site")
        .when(~F.coalesce(known, F.lit(False)), "unknown_parameter")
        .when(~has_value, "no_value")
    )
    return raw.withColumn("reason", reason)


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Rows that cannot be used, with all input columns and their reason."""
    return quarantine_reason(raw).filter(F.col("reason").isNotNull())


def quarantine_counts(raw: DataFrame) -> DataFrame:
    """Rows per quarantine reason, in one pass (reason null counts the clean rows)."""
    return quarantine_reason(raw).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def deal_readings(valid: DataFrame, sites: int | None = None) -> DataFrame:
    """The columns of ``valid`` that averages need, dealt out by site and hour.

    ``_parameter`` is the place of the parameter in ``PARAMETERS``.  The rows are much narrower than the averages: a
    task holds only the averages of its share of the hours, however much of the table it has read.  The number of
    ``sites`` sets how many shares there are.
    """
    names = F.array(*[F.lit(name) for name, _ in PARAMETERS])
    place = F.array_position(names, F.col("parameter_name")).cast("int").alias("_parameter")
    shares = [min(2 * sites, MAX_HOUR_PARTITIONS)] if sites else []
    return valid.select("file_group", "year", "site_code", "ts", place, "value").repartition(*shares, "site_code", "ts")


def average_instruments(valid: DataFrame, sites: int | None = None) -> DataFrame:
    """One row per (file_group, year, site_code, ts), one mean column per parameter.

    Each column averages the non-missing values of every instrument and every
    delivered copy of that site, hour and parameter.  The pivot values are fixed,
    so there is no discovery job.
    """
    values = [
        F.avg(F.when(F.col("_parameter") == F.lit(i), F.col("value"))).alias(column)
        for i, (_, column) in enumerate(PARAMETERS, 1)
    ]
    return deal_readings(valid, sites).groupBy("file_group", "year", "site_code", "ts").agg(*values)


def coverage_counts(wide: DataFrame) -> DataFrame:
    """Hourly rows per (file_group, year, site_code)."""
    return wide.groupBy("file_group", "year", "site_code").agg(F.count(F.lit(1)).alias("hours"))


def ensure_coverage(wide: DataFrame, min_rows: int = MIN_COVERAGE_ROWS, sites: int | None = None) -> DataFrame:
    """Keep (file_group, year, site_code) with strictly more than ``min_rows`` rows.

    The rows are hash-partitioned by ``site_code`` and counted with a window
    over (file_group, year, site_code), which that partitioning already
    satisfies.  This avoids a second scan of the raw table for the counts, and
    the output stays clustered by site for the per-site steps that follow.  A
    window partition holds at most one row per hour of one site-year.  With the
    number of ``sites``, there are two partitions for each, so a task has few of them at any data volume; the
    rows compress so well that partitions joined by their size would need much memory.
    """
    w = Window.partitionBy("file_group", "year", "site_code")
    return (
        deal_sites(wide, sites)
        .withColumn("_hours", F.count(F.lit(1)).over(w))
        .filter(F.col("_hours") > F.lit(min_rows))
        .drop("_hours")
    )


def deal_sites(rows: DataFrame, sites: int | None = None) -> DataFrame:
    """``rows`` with each site's together, in two partitions for each of the ``sites``, if their number is given."""
    return rows.repartition(min(2 * sites, MAX_SITE_PARTITIONS), "site_code") if sites else rows.repartition("site_code")


def ingest_hourly(
    raw: DataFrame,
    sites: DataFrame | None,
    min_rows: int = MIN_COVERAGE_ROWS,
) -> DataFrame:
    """Raw readings to wide hourly tables per file group and year.

    Valid rows only, allow-listed sites only (skipped when ``sites`` is None),
    instruments averaged, one column per parameter, poorly covered site-years
    dropped.  The result is hash-partitioned by ``site_code``.
    """
    v = valid_readings(raw)
    if sites is not None:
        v = keep_sites(v, sites)
    n_sites = None if sites is None else sites.count()
    return ensure_coverage(average_instruments(v, n_sites), min_rows, n_sites).select(
        "file_group", "year", "site_code", "ts", *[c for _, c in PARAMETERS]
    )


def ingest_drop_report(raw: DataFrame, sites: DataFrame, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Raw rows dropped by the date, site, allow-list and coverage checks: (check, rows)."""
    allowed = sites.select(F.col(sites.columns[0]).alias("site_code")).distinct().withColumn("listed", F.lit(True))
    k = with_keys(raw).join(allowed, "site_code", "left")
    check = (
        F.when(F.col("ts").isNull(), "bad_date")
        .when(F.col("site_code").isNull(), "no_site")
        .when(F.col("listed").isNull(), "not_listed")
        .otherwise("passed")
    )
    flagged = k.groupBy(check.alias("check")).agg(F.count(F.lit(1)).alias("rows"))
    per_site_year = (
        k.filter(check == "passed")
        .groupBy("file_group", "year", "site_code")
        .agg(F.count_distinct("ts").alias("hours"), F.count(F.lit(1)).alias("rows"))
    )
    low = per_site_year.filter(F.col("hours") <= min_rows).agg(
        F.lit("low_coverage").alias("check"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")
    )
    return flagged.unionByName(low)


def latest_revisions(valid: DataFrame) -> DataFrame:
    """Latest revision per (site_code, ts, parameter_name, poc).

    The latest ``date_of_last_change`` wins; ties go to the largest measurement,
    missing values lowest.  A single keyed aggregation of ``max(struct)``, so the
    result does not depend on input order and re-applying a delivery changes
    nothing.
    """
    revised = F.try_to_date(F.col("date_of_last_change"), "yyyy-MM-dd")
    best = F.max(F.struct(revised.alias("changed"), F.col("value").alias("m")))
    return (
        valid.groupBy("site_code", "ts", "parameter_name", "poc")
        .agg(best.alias("b"))
        .select(
            "site_code",
            "ts",
            "parameter_name",
            "poc",
            F.col("b.m").alias("sample_measurement"),
            F.col("b.changed").alias("date_of_last_change"),
        )
    )


def merge_revisions(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Merge a reduced delivery into the stored revision table by key.

    Both inputs have the ``latest_revisions`` schema; the merge keeps, per key,
    the same winner ``latest_revisions`` would pick, so it is idempotent.
    """
    both = stored.unionByName(delivery)
    best = F.max(F.struct(F.col("date_of_last_change").alias("changed"), F.col("sample_measurement").alias("m")))
    return (
        both.groupBy("site_code", "ts", "parameter_name", "poc")
        .agg(best.alias("b"))
        .select(
            "site_code",
            "ts",
            "parameter_name",
            "poc",
            F.col("b.m").alias("sample_measurement"),
            F.col("b.changed").alias("date_of_last_change"),
        )
    )
