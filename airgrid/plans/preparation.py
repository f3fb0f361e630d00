"""Preparation jobs: ingest, weather table, pollutant datasets, and their checks.

The chain is one lazy plan: raw rows are averaged once per site and hour, with
the weather and pollutant groups side by side, then hash-partitioned by site,
and groups that cover too little of a site-year are dropped.  Writers for each stage store their output partitioned so a rerun
only processes what is new.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airgrid.functions.columns import stem_of
from airgrid.functions.vocabulary import (
    MIN_COVERAGE_ROWS,
    POLLUTANT_GROUPS,
    WEATHER_COLUMNS,
    WEATHER_GROUPS,
)
from airgrid.operators import panel as P
from airgrid.operators import readings as R
from airgrid.plans.inputs import allowlist, exclusion_rules, readings
from airgrid.session import checkpointed
from airgrid.sources.tables import write_partitioned

# ---------------------------------------------------------------- ingest


def ingested(
    spark: SparkSession,
    data_dir: str,
    min_rows: int = MIN_COVERAGE_ROWS,
    use_allowlist: bool = True,
    table: str = "hourly_readings",
) -> DataFrame:
    """Wide hourly rows per (file_group, year, site_code, ts) of the raw readings in ``table``."""
    sites = allowlist(spark, data_dir) if use_allowlist else None
    return R.ingest_hourly(readings(spark, data_dir, table), sites, min_rows)


def ingest_hourly_readings(spark: SparkSession, data_dir: str, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Raw readings to per-file wide hourly tables of allow-listed, well covered sites."""
    return ingested(spark, data_dir, min_rows)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def run_ingest(
    spark: SparkSession, raw: DataFrame, sites: DataFrame, out_dir: str, min_rows: int = MIN_COVERAGE_ROWS
) -> DataFrame:
    """Ingest only source files whose stem has no output yet, and write them.

    Output is Parquet partitioned by ``file_group`` and ``year``; dynamic
    partition overwrite replaces only the partitions written.  Processed stems
    are recorded in ``<out_dir>/_stems`` (ignored by readers of the table), so a
    rerun with the same files adds nothing.  Returns the drop report of the
    files processed in this run: rows per check.
    """
    manifest = f"{out_dir.rstrip('/')}/_stems"
    files = raw.select("source_file").distinct().withColumn("stem", stem_of("source_file"))
    done = _read_or_none(spark, manifest)
    pending = files if done is None else files.join(done.select("stem"), "stem", "left_anti")
    names = [r["source_file"] for r in pending.select("source_file").collect()]
    report_schema = "check string, rows bigint"
    if not names:
        return spark.createDataFrame([], report_schema)
    todo = raw.filter(F.col("source_file").isin(names))
    write_partitioned(R.ingest_hourly(todo, sites, min_rows), out_dir, ["file_group", "year"])
    stems = spark.createDataFrame([(n.split(".")[0],) for n in names], "stem string")
    stems.write.mode("append").parquet(manifest)
    return R.ingest_drop_report(todo, sites, min_rows)


def distinct_sites_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct sites, years and site-years per file group of the ingested tables."""
    ing = ingested(spark, data_dir).select("file_group", "year", "site_code").distinct()
    return ing.groupBy("file_group").agg(
        F.count_distinct("site_code").alias("sites"),
        F.count_distinct("year").alias("years"),
        F.count(F.lit(1)).alias("site_years"),
    )


def history(ing: DataFrame, min_years: int = 4) -> DataFrame:
    """Per file group, sites present in at least ``min_years`` distinct years."""
    return (
        ing.select("file_group", "site_code", "year")
        .distinct()
        .groupBy("file_group", "site_code")
        .agg(F.count(F.lit(1)).alias("years"))
        .filter(F.col("years") >= min_years)
    )


def sites_with_history(spark: SparkSession, data_dir: str, min_years: int = 4) -> DataFrame:
    """Per file group, sites present in at least four yearly files after coverage filtering."""
    return history(ingested(spark, data_dir), min_years)


def _group_flags(hist: DataFrame) -> DataFrame:
    groups = WEATHER_GROUPS + POLLUTANT_GROUPS
    return hist.groupBy("site_code").agg(
        *[F.max(F.col("file_group") == F.lit(g)).alias(f"in_{g}") for g in groups]
    ).fillna(False)


def _all_weather() -> F.Column:
    cond = F.lit(True)
    for g in WEATHER_GROUPS:
        cond = cond & F.col(f"in_{g}")
    return cond


def sites_in_all_weather_groups(spark: SparkSession, data_dir: str, min_years: int = 4) -> DataFrame:
    """Sites with history in all four weather groups, and how many also qualify per pollutant."""
    flags = _group_flags(sites_with_history(spark, data_dir, min_years)).filter(_all_weather())
    counts = flags.agg(
        F.count(F.lit(1)).alias("WEATHER"), *[F.count_if(F.col(f"in_{g}")).alias(g) for g in POLLUTANT_GROUPS]
    )
    scopes = ["WEATHER"] + POLLUTANT_GROUPS
    stack = ", ".join(f"'{s}', `{s}`" for s in scopes)
    return counts.selectExpr(f"stack({len(scopes)}, {stack}) as (scope, sites)").select(
        "scope", F.col("sites").cast("bigint")
    )


def available_sites(spark: SparkSession, data_dir: str, min_years: int = 4, store: str | None = None) -> DataFrame:
    """The site allow-list: all four weather groups and at least one pollutant group.

    Built from an ingest without the allow-list (coverage still applied).
    With ``store`` the list is written there as the table ingestion reads.
    """
    hist = history(ingested(spark, data_dir, use_allowlist=False), min_years)
    flags = _group_flags(hist)
    any_pollutant = F.lit(False)
    for g in POLLUTANT_GROUPS:
        any_pollutant = any_pollutant | F.col(f"in_{g}")
    sites = flags.filter(_all_weather() & any_pollutant).select("site_code")
    if store is not None:
        sites.write.mode("overwrite").parquet(store)
        return spark.read.parquet(store)
    return sites


# ---------------------------------------------------------------- weather


def panel(
    spark: SparkSession,
    data_dir: str,
    min_rows: int = MIN_COVERAGE_ROWS,
    pollutants: list[str] | None = None,
    table: str = "hourly_readings",
) -> DataFrame:
    """The site-hour panel of weather and pollutant groups."""
    chosen = pollutants if pollutants is not None else []
    return P.panel_of_readings(readings(spark, data_dir, table), allowlist(spark, data_dir), chosen, min_rows)


def joined(spark: SparkSession, data_dir: str, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """The four weather groups joined on (site_code, ts), renamed and converted, dew point kept."""
    return P.joined_weather(panel(spark, data_dir, min_rows))


def build_weather_table(spark: SparkSession, data_dir: str, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """The clean weather table: joined, complete, SI units, exclusions and bounds applied."""
    return P.build_weather(panel(spark, data_dir, min_rows), exclusion_rules(spark, data_dir))


def write_weather_table(spark: SparkSession, data_dir: str, path: str, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Write the weather table and return the row count after each step of that same run.

    Each step carries an ``observe`` metric, so the counts are collected by the
    write job itself instead of by extra scans.
    """
    rules = exclusion_rules(spark, data_dir)
    names = ["joined", "complete", "excluded", "pressure", "wind"]
    obs = {n: Observation(n) for n in names}
    df = P.joined_weather(panel(spark, data_dir, min_rows)).observe(obs["joined"], F.count(F.lit(1)).alias("rows"))
    df = P.drop_incomplete(df, WEATHER_COLUMNS).observe(obs["complete"], F.count(F.lit(1)).alias("rows"))
    df = P.exclude_periods(df, rules).observe(obs["excluded"], F.count(F.lit(1)).alias("rows"))
    df = df.filter(P.pressure_ok()).observe(obs["pressure"], F.count(F.lit(1)).alias("rows"))
    df = df.filter(P.wind_ok()).observe(obs["wind"], F.count(F.lit(1)).alias("rows"))
    df.select(*P.KEY, *WEATHER_COLUMNS).write.mode("overwrite").parquet(path)
    counts = [(n, i + 1, int(obs[n].get["rows"])) for i, n in enumerate(names)]
    rows = [(n, s, c, 0 if i == 0 else counts[i - 1][2] - c) for i, (n, s, c) in enumerate(counts)]
    return spark.createDataFrame(rows, "step string, seq int, rows bigint, removed bigint")


def weather_filter_audit(spark: SparkSession, data_dir: str, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Rows left after each cleaning step of the weather table and rows removed by it."""
    return P.weather_filter_audit(panel(spark, data_dir, min_rows), exclusion_rules(spark, data_dir))


def weather_null_profile(spark: SparkSession, data_dir: str, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Missing values per column of the joined weather table before any row is dropped."""
    from airgrid.operators.profile import null_profile

    return null_profile(joined(spark, data_dir, min_rows), WEATHER_COLUMNS + ["dew_point"])


def missing_wind_speed(
    spark: SparkSession, data_dir: str, col: str = "wind_speed", min_rows: int = MIN_COVERAGE_ROWS
) -> DataFrame:
    """Per site and year of the joined weather table: rows missing ``col`` and all rows."""
    j = joined(spark, data_dir, min_rows)
    per = j.groupBy("site_code", F.year("ts").alias("year")).agg(
        F.count_if(F.col(col).isNull()).alias("missing"), F.count(F.lit(1)).alias("rows")
    )
    return per.filter(F.col("missing") > 0).select(
        "site_code", F.col("year").cast("int"), F.col("missing").cast("bigint"), F.col("rows").cast("bigint")
    )


def weather_complete_ratio(spark: SparkSession, data_dir: str, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Share of joined weather rows with all five weather values present."""
    j = joined(spark, data_dir, min_rows)
    complete = F.lit(True)
    for c in WEATHER_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    t = j.agg(F.count(F.lit(1)).alias("rows"), F.count_if(complete).alias("complete"))
    return t.select(
        F.col("rows").cast("bigint"),
        F.col("complete").cast("bigint"),
        F.when(F.col("rows") > 0, F.col("complete") / F.col("rows")).alias("ratio"),
    )


def forward_fill_weather(spark: SparkSession, data_dir: str, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Joined weather rows with each missing value carried forward from the site's past."""
    from airgrid.operators.features import forward_fill

    j = joined(spark, data_dir, min_rows).select(*P.KEY, *WEATHER_COLUMNS)
    return forward_fill(j, WEATHER_COLUMNS)


def exclusion_rule_hits(spark: SparkSession, data_dir: str, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Weather rows each distinct exclusion rule removes (0 when none)."""
    complete = P.drop_incomplete(joined(spark, data_dir, min_rows), WEATHER_COLUMNS)
    per = complete.groupBy("site_code", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    rules = P.distinct_rules(exclusion_rules(spark, data_dir))
    return rules.join(per, ["site_code", "year", "month"], "left").select(
        "site_code", "year", "month", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def describe_weather(spark: SparkSession, data_dir: str, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Count, mean, sample sd, min, quartiles and max of each weather column."""
    from airgrid.operators.profile import describe

    weather = checkpointed(build_weather_table(spark, data_dir, min_rows))
    return describe(weather, WEATHER_COLUMNS)


def exceedance_counts(spark: SparkSession, data_dir: str, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Low-pressure and high-wind rows by site, site-year and site-year-month.

    Counted after the exclusions and before the two bounds; one rollup covers
    all three levels, and the grand total is left out.
    """
    steps = P.weather_steps(panel(spark, data_dir, min_rows), exclusion_rules(spark, data_dir))
    ex = steps["excluded"]
    rules = F.array(
        F.when(F.col("pressure") < P.MIN_PRESSURE_PA, F.lit("low_pressure")),
        F.when(F.col("wind_speed") > P.MAX_WIND_SPEED, F.lit("high_wind")),
    )
    hits = ex.select(
        "site_code", F.year("ts").alias("year"), F.month("ts").alias("month"), F.explode(rules).alias("rule")
    ).filter(F.col("rule").isNotNull())
    rolled = hits.rollup("rule", "site_code", "year", "month").agg(F.count(F.lit(1)).alias("rows"))
    return rolled.filter(F.col("site_code").isNotNull()).select(
        "rule", "site_code", F.col("year").cast("int"), F.col("month").cast("int"), F.col("rows").cast("bigint")
    )


def step_changes_table(weather: DataFrame, col: str = "temperature", threshold: float = 5.0) -> DataFrame:
    from airgrid.operators.quality import step_changes

    return step_changes(weather, col, threshold)


def step_changes(
    spark: SparkSession, data_dir: str, col: str = "temperature", threshold: float = 5.0, min_rows: int = MIN_COVERAGE_ROWS
) -> DataFrame:
    """Weather rows whose ``col`` differs from the site's previous row by more than ``threshold``."""
    return step_changes_table(build_weather_table(spark, data_dir, min_rows), col, threshold)


def step_summary(spark: SparkSession, data_dir: str, big: float = 20.0, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Temperature jumps per site and hour of day: count, share of rises, large jumps."""
    s = step_changes(spark, data_dir, min_rows=min_rows)
    return s.groupBy("site_code", F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("jumps"),
        F.avg((F.col("prev") < F.col("value")).cast("double")).alias("rise_share"),
        F.count_if(F.col("diff") > big).alias("big_jumps"),
    ).select("site_code", F.col("hour").cast("int"), "jumps", "rise_share", F.col("big_jumps").cast("bigint"))


def fault_days(
    spark: SparkSession, data_dir: str, threshold: float = 20.0, sites: list[str] | None = None,
    min_rows: int = MIN_COVERAGE_ROWS,
) -> DataFrame:
    """Distinct (site, date) with a temperature jump above ``threshold``, with the jump count."""
    s = step_changes(spark, data_dir, min_rows=min_rows).filter(F.col("diff") > threshold)
    if sites is not None:
        s = s.filter(F.col("site_code").isin(sites))
    return s.groupBy("site_code", F.to_date("ts").alias("date")).agg(F.count(F.lit(1)).alias("jumps"))


def fault_days_as_rules(days: DataFrame) -> DataFrame:
    """Fault days as exclusion rules (site_code, year, month), each once."""
    return days.select("site_code", F.year("date").alias("year"), F.month("date").alias("month")).distinct()


# ---------------------------------------------------------------- pollutant datasets


def pollutant_datasets(
    spark: SparkSession,
    data_dir: str,
    pollutants: list[str] | None = None,
    min_rows: int = MIN_COVERAGE_ROWS,
    table: str = "hourly_readings",
) -> DataFrame:
    """Modelling rows of the chosen pollutants (all eight by default)."""
    chosen = pollutants if pollutants is not None else POLLUTANT_GROUPS
    pan = panel(spark, data_dir, min_rows, chosen, table)
    return P.build_datasets(pan, exclusion_rules(spark, data_dir), chosen)


def build_pollutant_datasets(spark: SparkSession, data_dir: str, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Weather plus each pollutant, longest run of consecutive years per site."""
    return pollutant_datasets(spark, data_dir, None, min_rows)


def write_pollutant_datasets(spark: SparkSession, data_dir: str, root: str, min_rows: int = MIN_COVERAGE_ROWS) -> list[str]:
    """Write one dataset per pollutant under ``root``, partitioned by pollutant.

    A pollutant without rows still gets its partition folder with an empty
    table of the right schema.  Returns the pollutants that had rows.
    """
    df = build_pollutant_datasets(spark, data_dir, min_rows)
    write_partitioned(df, root, ["pollutant"])
    written = _read_or_none(spark, root)
    present = set()
    if written is not None and "pollutant" in written.columns:
        present = {str(r["pollutant"]) for r in written.select("pollutant").distinct().collect()}
    empty = spark.createDataFrame([], df.drop("pollutant").schema)
    for tok in POLLUTANT_GROUPS:
        if tok not in present:
            empty.write.mode("overwrite").parquet(f"{root.rstrip('/')}/pollutant={tok}")
    return sorted(present)


def dataset(
    spark: SparkSession,
    data_dir: str,
    pollutant: str = "88101",
    min_rows: int = MIN_COVERAGE_ROWS,
    table: str = "hourly_readings",
) -> DataFrame:
    """The modelling rows of one pollutant."""
    return pollutant_datasets(spark, data_dir, [pollutant], min_rows, table).filter(F.col("pollutant") == pollutant)


def year_coverage(spark: SparkSession, data_dir: str, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Rows per pollutant, site and year 2010-2017 before the longest-run step; null when none."""
    chosen = POLLUTANT_GROUPS
    pan = panel(spark, data_dir, min_rows, chosen)
    extra = [c for c in pan.columns if "__" in c or c.startswith("has_")]
    weather = P.weather_steps(pan, exclusion_rules(spark, data_dir), False, extra)["wind"]
    return P.year_coverage(P.pollutant_rows(weather, chosen))


def longest_year_run(spark: SparkSession, data_dir: str, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Each pollutant and site's longest run of consecutive years with data."""
    return P.longest_year_runs(year_coverage(spark, data_dir, min_rows))
