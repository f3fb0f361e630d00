"""Checks on query plans: what a task holds must not grow with the table."""

from __future__ import annotations

import re

import pytest

from airgrid.operators import panel
from airgrid.operators.readings import ingest_hourly
from airgrid.plans import preparation, profiles

FROM_READINGS = [
    "fault_days",
    "build_pollutant_datasets",
    "year_coverage",
    "step_changes",
    "exceedance_counts",
    "weather_null_profile",
    "forward_fill_weather",
    "exclusion_rule_hits",
    "build_weather_table",
    "describe_weather",
    "weather_filter_audit",
    "step_summary",
    "longest_year_run",
    "weather_complete_ratio",
    "missing_wind_speed",
    "lag_target",
    "persistence_baseline",
    "prev_day_stats",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FROM_READINGS)
def test_readings_are_dealt_out_before_they_are_averaged(spark, sf0001, monkeypatch, name):
    monkeypatch.setattr(preparation, "checkpointed", lambda df: df)
    job = getattr(preparation, name, None) or getattr(profiles, name)
    plan = plan_of(job(spark, sf0001))
    exchanges = re.findall(r"Exchange hashpartitioning\((site_code#\d+(?:, ts#\d+)?), \d+\), REPARTITION_BY_NUM", plan)
    assert {re.sub(r"#\d+", "", keys) for keys in exchanges} == {"site_code, ts", "site_code"}
    # The groups of an hour are side by side before the rows of a site come together.
    below = re.search(r"Exchange hashpartitioning\(site_code#\d+, \d+\), REPARTITION_BY_NUM.*?keys=\[(.*?)\]", plan, re.DOTALL)
    assert "ts#" in below.group(1) and "file_group" not in below.group(1)


def test_panel_of_readings_equals_panel_of_stored_groups(spark):
    # Made-up readings: two instruments, a poorly covered group and hours that files of two years share.
    hours = spark.range(60).selectExpr("id", "date_format(timestamp'2014-12-31 00:00:00' + make_dt_interval(0, CAST(id AS INT)), 'yyyy-MM-dd HH:mm') AS t")
    kinds = [("WIND", "Wind Speed - Resultant"), ("WIND", "Wind Direction - Resultant"), ("TEMP", "Outdoor Temperature"), ("PRESS", "Barometric pressure"),
             ("RH_DP", "Relative Humidity "), ("88101", "PM2.5 - Local Conditions"), ("44201", "Ozone")]
    kinds = spark.createDataFrame([(g, p, y, poc, n) for g, p in kinds for y in (2014, 2015) for poc in (1, 2) for n in (1, 2)],
                                  "file_group string, parameter_name string, year int, poc int, site_num int")
    raw = hours.crossJoin(kinds).filter("year = 2014 OR id > 20").filter("file_group <> 'TEMP' OR site_num = 1 OR id % 5 = 0").selectExpr(
        "'A' AS state_name", "'B' AS county_name", "site_num", "parameter_name", "substr(t, 1, 10) AS date_local", "substr(t, 12) AS time_local",
        "concat('hourly_', file_group, '_', year, '.csv') AS source_file",
        "CASE WHEN id % 11 = 0 THEN NULL ELSE CAST(id * poc + year % 7 + length(parameter_name) AS DOUBLE) END AS sample_measurement",
    )
    sites = spark.createDataFrame([("A_B_1.0",), ("A_B_2.0",)], "site_code string")
    for min_rows in (0, 30, 45):
        whole = panel.site_hour_panel(ingest_hourly(raw, sites, min_rows), ["88101"])
        found = panel.panel_of_readings(raw, sites, ["88101"], min_rows).select(whole.columns)
        assert found.count() == whole.count() > 0
        assert found.exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty()
