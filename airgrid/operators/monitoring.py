"""Monitoring of sites and instruments: air quality index, rolling coverage, instrument agreement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.functions.columns import epoch_seconds
from airgrid.functions.vocabulary import MIN_COVERAGE_ROWS

# Index values, and per pollutant the daily measure and the levels at which it reaches them.
INDEX_STEPS = [50, 100, 150, 200, 300, 500]
INDEX_LEVELS: list[tuple[str, str, list[float]]] = [
    ("PM2.5 - Local Conditions", "mean", [12, 35.4, 55.4, 150.4, 250.4, 500.4]),
    ("PM10 Total 0-10um STP", "mean", [54, 154, 254, 354, 424, 604]),
    ("Ozone", "eight_hours", [0.054, 0.07, 0.085, 0.105, 0.2]),
    ("Carbon monoxide", "eight_hours", [4.4, 9.4, 12.4, 15.4, 30.4, 50.4]),
    ("Sulfur dioxide", "peak", [35, 75, 185, 304, 604, 1004]),
    ("Nitrogen dioxide (NO2)", "peak", [53, 100, 360, 649, 1249, 2049]),
]
MIN_DAY_HOURS = 18
MIN_WINDOW_HOURS = 6


def index_of(value: Column, levels: list[float]) -> Column:
    """The index of a pollutant's measure: linear between its levels, from 0 at 0 to the last one's index."""
    index, low, below = F.when(value <= 0, F.lit(0.0)), 0.0, 0
    for level, step in zip(levels, INDEX_STEPS):
        index = index.when(value <= level, below + (value - low) / (level - low) * (step - below))
        low, below = level, step
    return index.when(value > low, F.lit(float(below)))


def daily_air_quality_index(valid: DataFrame) -> DataFrame:
    """Per ``site_code`` and ``date`` the highest index (``aqi``) and its ``pollutant``, from valid readings.

    Instruments and repeated rows are averaged per hour.  Particulates count by their daily mean, ozone and carbon
    monoxide by their highest eight-hour mean, the other gases by their peak.  Days without a measure have no row;
    the pollutant listed first wins a tie.
    """
    hours = (
        valid.filter(F.col("parameter_name").isin([name for name, _, _ in INDEX_LEVELS]))
        .groupBy("site_code", "parameter_name", "ts")
        .agg(F.avg("value").alias("value"))
        .filter("value IS NOT NULL")
    )
    ahead = Window.partitionBy("site_code", "parameter_name").orderBy(epoch_seconds("ts")).rangeBetween(0, 8 * 3600 - 1)
    hours = hours.withColumn("eight_hours", F.when(F.count("value").over(ahead) >= MIN_WINDOW_HOURS, F.avg("value").over(ahead)))
    measures = []
    for name, kind, _ in INDEX_LEVELS:
        own = F.when(F.col("parameter_name") == name, F.col("eight_hours" if kind == "eight_hours" else "value"))
        measures.append((F.when(F.count(own) >= MIN_DAY_HOURS, F.avg(own)) if kind == "mean" else F.max(own)).alias(name))
    days = hours.groupBy("site_code", F.to_date("ts").alias("date")).agg(*measures)
    indices = [
        F.when(F.col(f"`{name}`").isNotNull(), F.struct(index_of(F.col(f"`{name}`"), levels).alias("aqi"), F.lit(-i).alias("rank"), F.lit(name).alias("pollutant")))
        for i, (name, _, levels) in enumerate(INDEX_LEVELS)
    ]
    highest = days.select("site_code", "date", F.array_max(F.array(*indices)).alias("highest"))
    return highest.filter("highest IS NOT NULL").select("site_code", "date", "highest.aqi", "highest.pollutant")


def rolling_coverage(valid: DataFrame, days: int = 30, min_rows: int = MIN_COVERAGE_ROWS) -> DataFrame:
    """Hours reported in the ``days`` days up to each date, per ``file_group`` and ``site_code``.

    Every date from a site's first to its last reading in the group has a row.  ``covered`` tells whether the group
    has more than ``min_rows`` hours of the site in the date's calendar year.  After the count per day, all
    windows share one partitioning by group and site.
    """
    series = ["file_group", "site_code"]
    daily = valid.groupBy(*series, F.to_date("ts").alias("date")).agg(F.count_distinct("ts").alias("own")).repartition(*series)
    following = F.lead("date").over(Window.partitionBy(*series).orderBy("date"))
    dates = daily.withColumn("until", F.coalesce(F.date_sub(following, 1), "date")).select(
        *series, "own", F.posexplode(F.sequence("date", "until")).alias("gap", "date")
    )
    dates = dates.select(*series, "date", F.when(F.col("gap") == 0, F.col("own")).otherwise(0).alias("own"), F.unix_date("date").alias("day"))
    recent = Window.partitionBy(*series).orderBy("day").rangeBetween(1 - days, 0)
    year = Window.partitionBy(*series, F.year("date"))
    return dates.select(*series, "date", F.sum("own").over(recent).alias("hours"), (F.sum("own").over(year) > min_rows).alias("covered"))


def instrument_agreement(revised: DataFrame) -> DataFrame:
    """Each instrument against the mean of the others in the same hour: ``hours``, ``bias`` and ``mae``.

    ``revised`` has one row per site, hour, parameter and instrument.  Hours in which fewer than two
    instruments have a value are left out.  Rows that are dealt out by site and hour are compared where they are.
    """
    hour = Window.partitionBy("site_code", "ts", "parameter_name")
    own = F.col("sample_measurement").alias("own")
    together = (
        revised.filter("sample_measurement IS NOT NULL")
        .select("site_code", "parameter_name", "ts", "poc", own)
        .withColumns({"total": F.sum("own").over(hour), "n": F.count(F.lit(1)).over(hour)})
        .filter("n > 1")
    )
    departure = F.col("own") - (F.col("total") - F.col("own")) / (F.col("n") - 1)
    return (
        together.groupBy("site_code", "parameter_name", F.col("poc").cast("int").alias("poc"))
        .agg(F.count(F.lit(1)).alias("hours"), F.avg(departure).alias("bias"), F.avg(F.abs(departure)).alias("mae"))
    )
