"""Site-hour panel: the weather table and the per-pollutant modelling datasets.

Instead of joining twelve per-group tables on (site_code, ts), the ingested
rows of all groups are aggregated once by (site_code, ts).  The same hour of
the four weather groups and of every pollutant group lands in one output row,
with a presence flag per group, which is exactly what the inner joins compute
but without a join.  From raw readings, the groups are put side by side before the rows of a site come
together, so the task that counts a site's hours holds one row for each hour, not one for each group.  The panel is
hash-partitioned by ``site_code``, and every later per-site window (clipping, lags, previous-day statistics,
splits, scaling) reuses that without another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.operators.readings import deal_readings, deal_sites, keep_sites, valid_readings
from airgrid.session import bounded_broadcast
from airgrid.functions.vocabulary import (
    FIRST_YEAR,
    GROUP_COLUMNS,
    KNOT_IN_MS,
    LAST_YEAR,
    MAX_WIND_SPEED,
    MIN_COVERAGE_ROWS,
    MIN_PRESSURE_PA,
    PARAMETER_COLUMNS,
    POLLUTANTS,
    WEATHER_COLUMNS,
    WEATHER_GROUPS,
    WEATHER_SOURCE,
)

KEY = ["site_code", "ts"]


def _present(group: str) -> F.Column:
    return F.coalesce(F.max(F.when(F.col("file_group") == F.lit(group), F.lit(True))), F.lit(False))


def _sources(pollutants: list[str] | None) -> tuple[list[str], dict[str, tuple[str, str]]]:
    """The file groups of a panel, and for each of its value columns the group and the parameter column it comes from."""
    chosen = [tok for tok, _, _ in POLLUTANTS if pollutants is None or tok in pollutants]
    values = {c: (WEATHER_SOURCE[c], c) for c in WEATHER_COLUMNS + ["dew_point"]}
    values |= {f"{tok}__{c}": (tok, c) for tok in chosen for c in GROUP_COLUMNS[tok]}
    return WEATHER_GROUPS + chosen, values


def site_hour_panel(ingested: DataFrame, pollutants: list[str] | None = None) -> DataFrame:
    """One row per (site_code, ts): weather values, pollutant values and group flags.

    ``ingested`` is the output of ``ingest_hourly``, which is already
    hash-partitioned by site, so this aggregation needs no shuffle of its own.
    Stored ingest partitions read back from disk should be passed through
    ``.repartition("site_code")`` first.  Column ``has_<group>`` says whether the
    group has a row at that hour.
    """
    groups, values = _sources(pollutants)
    aggs = [_present(g).alias(f"has_{g}") for g in groups]
    aggs += [F.avg(F.when(F.col("file_group") == F.lit(g), F.col(c))).alias(name) for name, (g, c) in values.items()]
    return (
        ingested.filter(F.col("file_group").isin(groups))
        .groupBy(*KEY)
        .agg(*aggs)
    )


def panel_of_readings(
    raw: DataFrame, sites: DataFrame, pollutants: list[str] | None = None, min_rows: int = MIN_COVERAGE_ROWS
) -> DataFrame:
    """``site_hour_panel`` of ``ingest_hourly(raw, sites, min_rows)``, without a row for each group and hour.

    Readings are averaged into one row per (site_code, file year, ts) with all groups side by side.  A group's hours
    are counted per site and file year, and where they are too few the group counts as absent.  Files of different
    years may share an hour, so their rows are joined last.
    """
    groups, values = _sources(pollutants)
    n_sites = sites.count()
    valid = keep_sites(valid_readings(raw).filter(F.col("file_group").isin(groups)), sites)

    def average(group: str, column: str) -> F.Column:
        place = F.lit(PARAMETER_COLUMNS.index(column) + 1)
        return F.avg(F.when((F.col("file_group") == F.lit(group)) & (F.col("_parameter") == place), F.col("value")))

    hours = deal_readings(valid, n_sites).groupBy("site_code", "year", "ts").agg(
        *[_present(g).alias(f"has_{g}") for g in groups], *[average(g, c).alias(name) for name, (g, c) in values.items()]
    )
    w = Window.partitionBy("site_code", "year")
    counted = deal_sites(hours, n_sites).withColumns({f"_{g}": F.count_if(F.col(f"has_{g}")).over(w) > F.lit(min_rows) for g in groups})
    covered = counted.select(
        *KEY,
        *[(F.col(f"has_{g}") & F.col(f"_{g}")).alias(f"has_{g}") for g in groups],
        *[F.when(F.col(f"_{g}"), F.col(name)).alias(name) for name, (g, _) in values.items()],
    )
    covered = covered.filter(F.array_contains(F.array(*[f"has_{g}" for g in groups]), True))
    return covered.groupBy(*KEY).agg(*[F.max(f"has_{g}").alias(f"has_{g}") for g in groups], *[F.avg(name).alias(name) for name in values])


def convert_weather(df: DataFrame, compat: bool = False) -> DataFrame:
    """Pa, Celsius and m/s.  ``compat=True`` divides knots by 0.5144 instead."""
    wind = F.col("wind_speed") / KNOT_IN_MS if compat else F.col("wind_speed") * KNOT_IN_MS
    return df.withColumns(
        {
            "pressure": F.col("pressure") * 100.0,
            "temperature": (F.col("temperature") - 32.0) * 5.0 / 9.0,
            "wind_speed": wind,
        }
    )


def joined_weather(panel: DataFrame, compat: bool = False, extra: list[str] | None = None) -> DataFrame:
    """The inner join of the four weather groups, renamed and converted.

    Keeps ``dew_point`` (unconverted) and any ``extra`` panel columns.
    """
    all_four = F.col("has_WIND") & F.col("has_TEMP") & F.col("has_PRESS") & F.col("has_RH_DP")
    cols = KEY + WEATHER_COLUMNS + ["dew_point"] + (extra or [])
    return convert_weather(panel.filter(all_four).select(*cols), compat)


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop a row when any of ``cols`` is missing."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def distinct_rules(rules: DataFrame) -> DataFrame:
    """Exclusion rules, each (site_code, year, month) once."""
    return rules.select("site_code", F.col("year").cast("int"), F.col("month").cast("int")).distinct()


def exclude_periods(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop rows whose (site_code, year, month) of ts is listed in ``rules``.

    A short rule table is broadcast, so the anti join keeps the site partitioning of
    ``df``; a long one is joined by shuffling.
    """
    keyed = df.withColumns({"_y": F.year("ts"), "_m": F.month("ts")})
    r = distinct_rules(rules).withColumnsRenamed({"year": "_y", "month": "_m"})
    return keyed.join(bounded_broadcast(r), ["site_code", "_y", "_m"], "left_anti").drop("_y", "_m")


def pressure_ok(min_pressure: float = MIN_PRESSURE_PA) -> F.Column:
    return F.col("pressure") >= F.lit(min_pressure)


def wind_ok(max_wind: float = MAX_WIND_SPEED) -> F.Column:
    return F.col("wind_speed") <= F.lit(max_wind)


def weather_steps(panel: DataFrame, rules: DataFrame, compat: bool = False, extra: list[str] | None = None):
    """The cleaning steps of the weather table, in order, as named DataFrames."""
    joined = joined_weather(panel, compat, extra)
    complete = drop_incomplete(joined, WEATHER_COLUMNS)
    excluded = exclude_periods(complete, rules)
    pressure = excluded.filter(pressure_ok())
    wind = pressure.filter(wind_ok())
    return {"joined": joined, "complete": complete, "excluded": excluded, "pressure": pressure, "wind": wind}


def build_weather(panel: DataFrame, rules: DataFrame, compat: bool = False) -> DataFrame:
    """The clean weather table: one row per (site_code, ts) with five SI values."""
    return weather_steps(panel, rules, compat)["wind"].select(*KEY, *WEATHER_COLUMNS)


def weather_filter_audit(panel: DataFrame, rules: DataFrame, compat: bool = False) -> DataFrame:
    """Rows left after each cleaning step and rows removed by it, in one pass.

    Every step is a predicate on the joined rows, so one aggregation of
    cumulative conditional counts gives all five numbers.
    """
    joined = joined_weather(panel, compat)
    keyed = joined.withColumns({"_y": F.year("ts"), "_m": F.month("ts")})
    r = distinct_rules(rules).withColumnsRenamed({"year": "_y", "month": "_m"}).withColumn("_rule", F.lit(True))
    flagged = keyed.join(bounded_broadcast(r), ["site_code", "_y", "_m"], "left")
    complete = F.lit(True)
    for c in WEATHER_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    kept = complete & F.col("_rule").isNull()
    steps = [
        ("joined", F.lit(True)),
        ("complete", complete),
        ("excluded", kept),
        ("pressure", kept & pressure_ok()),
        ("wind", kept & pressure_ok() & wind_ok()),
    ]
    counts = flagged.agg(*[F.count_if(cond).alias(name) for name, cond in steps])
    parts = []
    for i, (name, _) in enumerate(steps):
        removed = "CAST(0 AS BIGINT)" if i == 0 else f"`{steps[i - 1][0]}` - `{name}`"
        parts.append(f"'{name}', {i + 1}, `{name}`, {removed}")
    long = counts.selectExpr(f"stack({len(steps)}, {', '.join(parts)}) as (step, seq, rows, removed)")
    return long.select(
        "step",
        F.col("seq").cast("int").alias("seq"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("removed").cast("bigint").alias("removed"),
    )


def pollutant_rows(weather: DataFrame, pollutants: list[str] | None = None) -> DataFrame:
    """Attach each pollutant to the clean weather rows of the same site and hour.

    ``weather`` carries the panel's pollutant columns.  A row is kept for a
    pollutant when its group has every parameter present; ``value`` is the
    group's modelled parameter (nitrate for speciation).
    """
    chosen = [p for p in POLLUTANTS if pollutants is None or p[0] in pollutants]
    entries = []
    for tok, value_col, required in chosen:
        ok = F.col(f"has_{tok}")
        for c in required:
            ok = ok & F.col(f"{tok}__{c}").isNotNull()
        entries.append(F.when(ok, F.struct(F.lit(tok).alias("pollutant"), F.col(f"{tok}__{value_col}").alias("value"))))
    arr = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return weather.select(*KEY, *WEATHER_COLUMNS, F.explode(arr).alias("p")).select(
        F.col("p.pollutant").alias("pollutant"), *KEY, *WEATHER_COLUMNS, F.col("p.value").alias("value")
    )


def year_counts(rows: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Rows per (pollutant, site_code, calendar year) inside ``first..last``."""
    return (
        rows.withColumn("year", F.year("ts"))
        .filter(F.col("year").between(first, last))
        .groupBy("pollutant", "site_code", "year")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def year_coverage(rows: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Every year ``first..last`` of every (pollutant, site_code) with rows; null when empty.

    Rows are counted per (pollutant, site_code, year); a second, small
    aggregation gathers each series' counts into a map (at most one entry per
    calendar year), from which the grid of years is expanded.  One pass over
    the rows, no join.
    """
    per_year = rows.groupBy("pollutant", "site_code", F.year("ts").alias("year")).agg(F.count(F.lit(1)).alias("rows"))
    in_range = F.col("year").between(first, last)
    per_series = per_year.groupBy("pollutant", "site_code").agg(
        F.map_from_entries(F.collect_list(F.when(in_range, F.struct("year", "rows")))).alias("_rows")
    )
    grid = per_series.withColumn("year", F.explode(F.sequence(F.lit(first), F.lit(last))))
    return grid.select(
        "pollutant",
        "site_code",
        F.col("year").cast("int").alias("year"),
        F.try_element_at(F.col("_rows"), F.col("year")).cast("bigint").alias("rows"),
    )


def longest_year_runs(counts: DataFrame) -> DataFrame:
    """Per (pollutant, site_code), the longest run of consecutive present years.

    ``counts`` has (pollutant, site_code, year, rows) with rows null for an
    absent year.  Equal lengths go to the latest run.  Runs are islands of
    ``year - row_number()``; the table has at most a handful of rows per series.
    """
    present = counts.filter(F.col("rows").isNotNull())
    w = Window.partitionBy("pollutant", "site_code").orderBy("year")
    islands = present.withColumn("island", F.col("year") - F.row_number().over(w))
    runs = islands.groupBy("pollutant", "site_code", "island").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("years"),
        F.sum("rows").alias("rows"),
    )
    best = runs.groupBy("pollutant", "site_code").agg(
        F.max_by(F.struct("first_year", "last_year", "years", "rows"), F.struct("years", "last_year")).alias("b")
    )
    return best.select(
        "pollutant",
        "site_code",
        F.col("b.first_year").cast("int").alias("first_year"),
        F.col("b.last_year").cast("int").alias("last_year"),
        F.col("b.years").cast("int").alias("years"),
        F.col("b.rows").cast("bigint").alias("rows"),
    )


def longest_run_bounds(years: F.Column) -> F.Column:
    """(first, last) of the latest longest run of consecutive values in a sorted int array."""
    init = F.struct(
        F.lit(None).cast("int").alias("prev"),
        F.lit(0).alias("cur_start"),
        F.lit(0).alias("cur_len"),
        F.lit(0).alias("best_start"),
        F.lit(0).alias("best_len"),
    )

    def step(acc, x):
        cont = acc["prev"].isNotNull() & (x == acc["prev"] + 1)
        start = F.when(cont, acc["cur_start"]).otherwise(x)
        length = F.when(cont, acc["cur_len"] + 1).otherwise(F.lit(1))
        better = length >= acc["best_len"]
        return F.struct(
            x.alias("prev"),
            start.alias("cur_start"),
            length.alias("cur_len"),
            F.when(better, start).otherwise(acc["best_start"]).alias("best_start"),
            F.when(better, length).otherwise(acc["best_len"]).alias("best_len"),
        )

    best = F.aggregate(years, init, step)
    return F.struct(best["best_start"].alias("first"), (best["best_start"] + best["best_len"] - 1).alias("last"))


def keep_longest_run(rows: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Rows of each (pollutant, site_code) inside its longest run of consecutive years.

    One window over (pollutant, site_code), which the site partitioning of the
    rows already satisfies, gathers the distinct years of the series (at most
    one per calendar year in range) and folds them into the latest longest
    run; no join and no second pass over the rows are needed.
    """
    y = F.year("ts")
    w = Window.partitionBy("pollutant", "site_code")
    years = F.array_sort(F.collect_set(F.when(y.between(first, last), y)).over(w))
    bounds = longest_run_bounds(years)
    return (
        rows.withColumn("_run", bounds)
        .filter(y.between(F.col("_run.first"), F.col("_run.last")))
        .drop("_run")
    )


DATASET_COLUMNS = ["pollutant", *KEY, *WEATHER_COLUMNS, "value"]


def build_datasets(
    panel: DataFrame, rules: DataFrame, pollutants: list[str] | None = None, compat: bool = False
) -> DataFrame:
    """Modelling rows: clean weather plus each pollutant, longest run of years only."""
    extra = [c for c in panel.columns if "__" in c or c.startswith("has_")]
    weather = weather_steps(panel, rules, compat, extra)["wind"]
    return keep_longest_run(pollutant_rows(weather, pollutants)).select(*DATASET_COLUMNS)
