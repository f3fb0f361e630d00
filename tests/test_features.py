"""Features with answers worked out by hand, on made-up hours of one or two sites."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airgrid.functions.columns import one_hot_columns
from airgrid.functions.vocabulary import WEATHER_COLUMNS
from airgrid.operators import features as Fe

START = dt.datetime(2014, 1, 30)


def hours(spark, values, column="value", site="A_B_1.0"):
    """One row for each hour from START on; None leaves the hour out."""
    rows = [(site, START + dt.timedelta(hours=i), float(v)) for i, v in enumerate(values) if v is not None]
    return spark.createDataFrame(rows, f"site_code string, ts timestamp_ntz, {column} double")


def test_forward_fill_stays_inside_its_site(spark):
    rows = [("a", 0, None, 5.0), ("a", 1, 2.0, None), ("a", 2, None, None), ("a", 9, None, 7.0), ("b", 3, None, None)]
    df = spark.createDataFrame(
        [(s, START + dt.timedelta(hours=h), x, y) for s, h, x, y in reversed(rows)], "site_code string, ts timestamp_ntz, x double, y double"
    )
    found = [(r.site_code, r.x, r.y) for r in Fe.forward_fill(df, ["x", "y"]).orderBy("site_code", "ts").collect()]
    assert found == [("a", None, 5.0), ("a", 2.0, 5.0), ("a", 2.0, 5.0), ("a", 2.0, 7.0), ("b", None, None)]


def test_standard_scale_uses_the_population_deviation(spark):
    df = hours(spark, [1, 2, 3], "x").unionByName(hours(spark, [4, 4], "x", "flat"))
    found = [r.x for r in Fe.standard_scale(df, ["x"]).orderBy("site_code", "ts").collect()]
    assert found == pytest.approx([-1.5**0.5, 0, 1.5**0.5, 0, 0])


def test_calendar_columns_mark_one_value_each(spark):
    row = hours(spark, [None] * 5 + [1]).select(*one_hot_columns("ts")).first().asDict()
    # 30 January 2014 was a Thursday.
    assert {name for name, value in row.items() if value} == {"hour_5", "weekday_3", "month_1"}
    assert set(row) == set(Fe.CALENDAR_COLUMNS)


def test_feature_matrix_by_hand(spark):
    # Day d has the values 100 d + hour; the third day lacks its last hour.
    values = [100 * day + hour for day in range(4) for hour in range(24)]
    values[71] = None
    df = hours(spark, values).select("*", *(F.lit(1.0).alias(c) for c in WEATHER_COLUMNS))
    found = {r.ts: r for r in Fe.model_features(df).collect()}
    # Two days of lags are needed, and the last hour of the fourth day has no value 24 hours before.
    assert len(found) == 23 + 23 and min(found) == START + dt.timedelta(days=2)
    row = found[START + dt.timedelta(days=3, hours=7)]
    assert (row.y, row.y_24h, row.y_48h) == (307, 207, 107)
    third = [200 + hour for hour in range(23)]
    assert (row.prev_min, row.prev_max, row.prev_sum) == (200, 222, sum(third))
    assert row.prev_mean == pytest.approx(211) and row.prev_std == pytest.approx((sum((x - 211) ** 2 for x in third) / 23) ** 0.5)
    # Scaled over the rows that are left: 200 to 322.
    assert row.y_scaled == pytest.approx((307 - 200) / 122)
    assert (row.month_2, row.month_1, row.hour_7, row.weekday_6) == (1, 0, 1, 1)
