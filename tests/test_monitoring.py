"""Monitoring operators, download progress and the pooled model on small made-up rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from airgrid.operators import features, monitoring

DAY = dt.datetime(2015, 3, 1)
HOUR = dt.timedelta(hours=1)
VALID = "site_code string, parameter_name string, ts timestamp_ntz, value double, file_group string"


def test_index_is_linear_between_levels(spark):
    values = spark.createDataFrame([(x,) for x in (-1.0, 0.0, 6.0, 12.0, 23.7, 9999.0)], "v double")
    got = [r[0] for r in values.select(monitoring.index_of(F.col("v"), monitoring.INDEX_LEVELS[0][2])).collect()]
    assert got == pytest.approx([0, 0, 25, 50, 75, 500])
    ozone = spark.range(1).select(monitoring.index_of(F.lit(0.9), monitoring.INDEX_LEVELS[2][2])).first()[0]
    assert ozone == 300


def test_air_quality_index_of_a_day(spark):
    pm, ozone, no2 = "PM2.5 - Local Conditions", "Ozone", "Nitrogen dioxide (NO2)"
    rows = [("a", pm, DAY + i * HOUR, 12.0, "x") for i in range(18)]
    rows += [("a", no2, DAY, 53.0, "x"), ("a", no2, DAY, None, "x")]  # a tie, which the pollutant listed first wins
    rows += [("b", pm, DAY + i * HOUR, 400.0, "x") for i in range(17)]  # too few hours
    rows += [("c", ozone, DAY + (20 + i) * HOUR, 0.054, "x") for i in range(6)]  # six hours reach into the next day
    got = {(r.site_code, r.date.day): (round(r.aqi, 6), r.pollutant) for r in monitoring.daily_air_quality_index(spark.createDataFrame(rows, VALID)).collect()}
    assert got == {("a", 1): (50.0, pm), ("c", 1): (50.0, ozone)}


def test_rolling_coverage_shows_an_outage(spark):
    days = [dt.datetime(2015, 1, 1), dt.datetime(2015, 2, 15)]
    rows = [("a", "p", day + i * HOUR, None, "WIND") for day in days for i in range(24)] * 2
    got = {r.date: (r.hours, r.covered) for r in monitoring.rolling_coverage(spark.createDataFrame(rows, VALID), min_rows=47).collect()}
    assert len(got) == 46
    assert {got[dt.date(2015, 1, 1) + dt.timedelta(i)] for i in range(30)} == {(24, True)}
    assert {got[dt.date(2015, 1, 31) + dt.timedelta(i)] for i in range(15)} == {(0, True)}
    assert got[dt.date(2015, 2, 15)] == (24, True)


def test_instruments_against_the_others(spark):
    rows = [("a", "p", DAY, poc, value) for poc, value in ((1, 1.0), (2, 2.0), (3, 6.0), (4, None))]
    rows += [("a", "p", DAY + HOUR, 1, 5.0)]  # alone in its hour
    revised = spark.createDataFrame(rows, "site_code string, parameter_name string, ts timestamp_ntz, poc int, sample_measurement double")
    got = {r.poc: (r.hours, r.bias, r.mae) for r in monitoring.instrument_agreement(revised).collect()}
    assert got == {1: (1, -3.0, 3.0), 2: (1, -1.5, 1.5), 3: (1, 4.5, 4.5)}


def test_previous_day_aggregate_skips_gaps_and_takes_any_function(spark):
    rows = [("a", DAY + i * HOUR, y) for i, y in enumerate((1.0, 2.0, 9.0))] + [("a", DAY + 48 * HOUR, 4.0)]
    df = spark.createDataFrame(rows, "site_code string, ts timestamp_ntz, y double")
    assert [r.prev_value for r in features.prev_day_aggregate(df).orderBy("ts").collect()] == [None, None, None, 2.0]
    for function, column in ((F.avg, "prev_mean"), (F.sum, "prev_sum"), (F.stddev_pop, "prev_std")):
        both = features.prev_day_stats(features.prev_day_aggregate(df, function))
        assert both.filter(~F.col("prev_value").eqNullSafe(F.col(column))).isEmpty()
