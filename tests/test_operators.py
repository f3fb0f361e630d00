"""Hand-computed cases for the operators' semantic decisions, on small rows built here.

All readings, sites and values in this file are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from airgrid.functions.columns import convert_value, format_percent, local_timestamp, site_code
from airgrid.operators import features as Fe
from airgrid.operators import panel as P
from airgrid.operators import readings as R
from airgrid.operators import splits as S
from airgrid.operators.metrics import pooled_score_table, score_table
from airgrid.operators.profile import corr_pearson, corr_spearman, histogram
from airgrid.operators.quality import step_changes


def ts(day: int, hour: int = 0, year: int = 2024, month: int = 1) -> dt.datetime:
    return dt.datetime(year, month, day, hour)


def test_site_code_keeps_all_parts_and_nulls(spark):
    df = spark.createDataFrame([("Nevada", "Clark", 540), ("Nevada", None, 540)], "s string, c string, n int")
    got = [r[0] for r in df.select(site_code("s", "c", "n")).collect()]
    assert got == ["Nevada_Clark_540.0", None]


def test_local_timestamp_ignores_zone_and_rejects_junk(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [("2017/03/12", "02:00"), ("2013-02-30", "01:00"), ("NaT", "01:00"), ("", "00:00"),
                ("2014-13-01", "00:00"), ("2024-01-01", "24:00"), ("2024-01-01", "23:59"), ("31/12/2012", "00:00")]
        df = spark.createDataFrame(rows, "d string, t string")
        got = [r[0] for r in df.select(local_timestamp("d", "t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2017, 3, 12, 2), None, None, None, None, None, dt.datetime(2024, 1, 1, 23, 59), None]


def test_weekday_starts_on_monday(spark):
    df = spark.createDataFrame([(ts(1),)], "ts timestamp_ntz")
    assert df.select(F.weekday("ts")).first()[0] == 0


def test_unit_conversion(spark):
    df = spark.createDataFrame(
        [("Barometric pressure", 1013.0), ("Outdoor Temperature", 68.0), ("Wind Speed - Resultant", 10.0), ("Ozone", 0.03)],
        "p string, v double",
    )
    got = [r[0] for r in df.select(convert_value("p", "v")).collect()]
    assert got[0] == pytest.approx(101300) and got[1] == pytest.approx(20) and got[2] == pytest.approx(5.144)
    assert got[3] == 0.03
    compat = df.filter(F.col("p").startswith("Wind")).select(convert_value("p", "v", compat=True)).first()[0]
    assert compat == pytest.approx(19.4401, abs=1e-4)


def _raw(spark, rows):
    """Raw rows: (state, county, site_num, parameter, date, time, value, poc, source_file)."""
    schema = ("state_name string, county_name string, site_num int, parameter_name string, date_local string, "
              "time_local string, sample_measurement double, poc int, source_file string, date_of_last_change string")
    return spark.createDataFrame(rows, schema)


def test_instruments_are_averaged_skipping_missing(spark):
    rows = [("A", "B", 1, "Ozone", "2014-01-01", "05:00", v, poc, "hourly_44201_2014.csv", "2015-01-01")
            for v, poc in ((10.0, 1), (20.0, 2), (None, 3), (float("nan"), 4))]
    wide = R.average_instruments(R.valid_readings(_raw(spark, rows)))
    assert wide.first()["ozone"] == 15.0


def test_coverage_is_strict(spark):
    base = dt.datetime(2014, 1, 1)
    rows = []
    for site, hours in (("S1", 7888), ("S2", 7889)):
        rows += [("2014", site, base + dt.timedelta(hours=h)) for h in range(hours)]
    wide = spark.createDataFrame(rows, "year string, site_code string, ts timestamp_ntz").withColumn("file_group", F.lit("TEMP"))
    kept = {r[0] for r in R.ensure_coverage(wide, 7888).select("site_code").distinct().collect()}
    assert kept == {"S2"}


def test_latest_revision_wins(spark):
    # Made-up deliveries of one reading revised twice, plus a tie on the revision date.
    rows = [("A", "B", 1, "Ozone", "2014-01-01", "05:00", 1.0, 1, "hourly_44201_2014.csv", "2014-02-01"),
            ("A", "B", 1, "Ozone", "2014-01-01", "05:00", 2.0, 1, "hourly_44201_2014.csv", "2014-03-01"),
            ("A", "B", 1, "Ozone", "2014-01-01", "05:00", 3.0, 1, "hourly_44201_2014.csv", "2014-01-01"),
            ("A", "B", 1, "Ozone", "2014-01-01", "06:00", float("nan"), 1, "hourly_44201_2014.csv", "2014-03-01"),
            ("A", "B", 1, "Ozone", "2014-01-01", "06:00", 4.0, 1, "hourly_44201_2014.csv", "2014-03-01")]
    got = {r["ts"].hour: r["sample_measurement"] for r in R.latest_revisions(R.valid_readings(_raw(spark, rows))).collect()}
    assert got == {5: 2.0, 6: 4.0}
    once = R.latest_revisions(R.valid_readings(_raw(spark, rows)))
    twice = R.merge_revisions(once, once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_quarantine_reasons_in_order(spark):
    rows = [("A", "B", 1, "Ozone", "2014-02-30", "05:00", 1.0, 1, "f", "x"),
            ("A", None, 1, "Ozone", "2014-01-01", "05:00", 1.0, 1, "f", "x"),
            ("A", "B", 1, "Relative Humidity", "2014-01-01", "05:00", 1.0, 1, "f", "x"),
            ("A", "B", 1, "Ozone", "2014-01-01", "05:00", float("nan"), 1, "f", "x"),
            ("A", "B", 1, "Ozone", "2014-01-01", "05:00", 1.0, 1, "f", "x")]
    got = [r["reason"] for r in R.quarantine_reason(_raw(spark, rows)).collect()]
    assert got == ["bad_date", "no_site", "unknown_parameter", "no_value", None]


def test_weather_bounds_and_exclusions(spark):
    rows = [("S", ts(1, 0, 2011, 4), 72500.0, 1.0), ("S", ts(1, 1, 2011, 5), 72499.0, 1.0),
            ("S", ts(1, 2, 2011, 5), 80000.0, 92.5), ("S", ts(1, 3, 2011, 5), 80000.0, 92.6),
            ("S", ts(1, 4, 2011, 5), 80000.0, 1.0)]
    df = spark.createDataFrame(rows, "site_code string, ts timestamp_ntz, pressure double, wind_speed double")
    rules = spark.createDataFrame([("S", 2011, 4), ("S", 2011, 4)], "site_code string, year int, month int")
    out = P.exclude_periods(df, rules).filter(P.pressure_ok()).filter(P.wind_ok())
    assert sorted(r["ts"].hour for r in out.collect()) == [2, 4]


def test_sigma_clip_drops_single_and_constant_sites(spark):
    rows = [("one", ts(1), 5.0)] + [("flat", ts(1, h), 3.0) for h in range(5)] + [("ok", ts(1, h), float(h)) for h in range(5)]
    df = spark.createDataFrame(rows, "site_code string, ts timestamp_ntz, y double")
    kept = {r[0] for r in Fe.sigma_clip(df, "y", 10.0).select("site_code").distinct().collect()}
    assert kept == {"ok"}
    glob = Fe.sigma_clip(df, "y", 0.5, by=None)
    mean, sd = np.mean([r[2] for r in rows]), np.std([r[2] for r in rows], ddof=1)
    assert glob.count() == sum(1 for r in rows if r[2] < mean + 0.5 * sd)


def test_sigma_clip_drops_groups_whose_mean_rounds_up(spark):
    # The mean of three times 0.1 is just above 0.1.
    df = spark.createDataFrame([("s", 0.1)] * 3, "site_code string, value double")
    assert Fe.sigma_clip(df).count() == 0 and Fe.sigma_clip(df, by=None).count() == 0


def test_step_changes_compare_previous_row(spark):
    df = spark.createDataFrame([("S", ts(1, 0), 10.0), ("S", ts(1, 5), 15.0), ("S", ts(3, 1), 21.0)],
                               "site_code string, ts timestamp_ntz, temperature double")
    out = step_changes(df, "temperature", 5.0).collect()
    assert [(r["value"], r["prev"]) for r in out] == [(21.0, 15.0)]


def test_longest_run_ties_go_to_latest(spark):
    def runs(years):
        rows = [("88101", "S", y, 1) for y in years]
        counts = spark.createDataFrame(rows, "pollutant string, site_code string, year int, rows bigint")
        r = P.longest_year_runs(counts).first()
        return r["first_year"], r["last_year"]

    assert runs([2010, 2011, 2012, 2014, 2015]) == (2010, 2012)
    assert runs([2010, 2011, 2013, 2014]) == (2013, 2014)


def test_lag_is_by_timestamp_not_row(spark):
    df = spark.createDataFrame([("S", ts(1, 5), 1.0), ("S", ts(2, 5), 2.0), ("S", ts(2, 6), 3.0)],
                               "site_code string, ts timestamp_ntz, y double")
    got = {(r["ts"].day, r["ts"].hour): r["lag"] for r in Fe.time_lag(df, "y", 1, "lag").collect()}
    assert got == {(1, 5): None, (2, 5): 1.0, (2, 6): None}


def test_previous_day_skips_empty_days(spark):
    df = spark.createDataFrame([("S", ts(1, 1), 2.0), ("S", ts(1, 2), 4.0), ("S", ts(3, 7), 9.0)],
                               "site_code string, ts timestamp_ntz, y double")
    out = {(r["ts"].day, r["ts"].hour): r for r in Fe.prev_day_stats(df, "y").collect()}
    d3 = out[(3, 7)]
    assert (d3.prev_mean, d3.prev_sum, d3.prev_min, d3.prev_max, d3.prev_std) == (3.0, 6.0, 2.0, 4.0, 1.0)
    assert out[(1, 1)].prev_mean is None and df.count() == 3


def test_later_rows_do_not_change_earlier_features(spark):
    rows = [("S", ts(d, h), float((d * 7 + h) % 11)) for d in range(1, 6) for h in range(0, 24, 3)]
    df = spark.createDataFrame(rows, "site_code string, ts timestamp_ntz, y double")
    before = Fe.time_lag(Fe.prev_day_stats(df, "y"), "y", 1).filter(F.col("ts") < ts(4))
    changed = df.withColumn("y", F.when(F.col("ts") >= ts(4), F.col("y") + 100).otherwise(F.col("y")))
    after = Fe.time_lag(Fe.prev_day_stats(changed, "y"), "y", 1).filter(F.col("ts") < ts(4))
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))


def test_minmax_scale(spark):
    df = spark.createDataFrame([("a", ts(1, 0), 2.0), ("a", ts(1, 1), 4.0), ("a", ts(1, 2), 10.0), ("b", ts(1, 0), 5.0)],
                               "site_code string, ts timestamp_ntz, y double")
    got = {(r[0], r[1].hour): r[2] for r in Fe.minmax_scale(df).select("site_code", "ts", "y_scaled").collect()}
    assert got == {("a", 0): 0.0, ("a", 1): 0.25, ("a", 2): 1.0, ("b", 0): 0.0}


def _series(spark, n: int):
    return spark.createDataFrame([("S", dt.datetime(2014, 1, 1) + dt.timedelta(hours=i)) for i in range(n)],
                                 "site_code string, ts timestamp_ntz")


def _sizes(df, col="split"):
    return {r[0]: r[1] for r in df.groupBy(col).count().collect()}


def test_split_sizes(spark):
    assert _sizes(S.time_split(_series(spark, 10))) == {"train": 8, "test": 2}
    assert _sizes(S.random_split(_series(spark, 10))) == {"train": 7, "test": 3}
    assert _sizes(S.holdout_split(_series(spark, 100))) == {"train": 80, "validation": 10, "holdout": 10}
    rnd = S.holdout_split(_series(spark, 100), "random")
    assert _sizes(rnd) == {"train": 67, "validation": 23, "holdout": 10}
    assert {r["ts"] for r in rnd.filter("split = 'holdout'").collect()} == {
        r["ts"] for r in S.holdout_split(_series(spark, 100)).filter("split = 'holdout'").collect()
    }
    assert sorted(_sizes(S.kfold(_series(spark, 7), 3), "fold").items()) == [(1, 3), (2, 2), (3, 2)]


def test_random_split_ignores_partitioning(spark):
    a = S.random_split(_series(spark, 50)).filter("split = 'test'").select("ts")
    b = S.random_split(_series(spark, 50).repartition(7).orderBy(F.rand(3))).filter("split = 'test'").select("ts")
    assert sorted(a.collect()) == sorted(b.collect())


def test_forecast_metrics(spark):
    df = spark.createDataFrame([("S", 0.0, 1.0), ("S", 2.0, 1.0), ("S", 4.0, 7.0)], "g string, actual double, predicted double")
    for r in (score_table(df, ["g"]).first(), pooled_score_table(df, ["g"]).first()):
        assert r.mae == pytest.approx(5 / 3) and r.mse == pytest.approx(11 / 3) and r.mdae == pytest.approx(1)
        assert r.r2 == pytest.approx(-0.375) and r.mape == pytest.approx(0.625) and r.mdape == pytest.approx(0.625)
    flat = spark.createDataFrame([("S", 2.0, 2.0), ("S", 2.0, 2.0)], "g string, actual double, predicted double")
    assert score_table(flat, ["g"]).first().r2 == 1.0


def test_percent_text(spark):
    df = spark.createDataFrame([(0.125,), (0.1,)], "x double")
    assert [r[0] for r in df.select(format_percent("x")).collect()] == ["12.5%", "10.0%"]


def test_correlations(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=60)
    rows = [(i, float(x), float(2 * x + rng.normal() * 0.3), 5.0) for i, x in enumerate(a)]
    df = spark.createDataFrame(rows, "k int, a double, b double, c double")
    r = {(x.a, x.b): x.r for x in corr_pearson(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")] == pytest.approx(np.corrcoef(a, [x[2] for x in rows])[0, 1]) and r[("a", "b")] == r[("b", "a")]
    assert r[("a", "c")] is None and r[("a", "a")] == 1.0
    rho = {(x.a, x.b): x.rho for x in corr_spearman(df, ["a", "b"], ["k"]).collect()}
    ra = np.argsort(np.argsort(a))
    rb = np.argsort(np.argsort([x[2] for x in rows]))
    assert rho[("a", "b")] == pytest.approx(np.corrcoef(ra, rb)[0, 1])


def test_histogram_densities_integrate_to_one(spark):
    rng = np.random.default_rng(2)
    df = spark.createDataFrame([(float(v),) for v in rng.gamma(2.0, 3.0, 500)], "y double")
    h = histogram(df, "y").collect()
    assert len(h) <= 50 and sum(r["count"] for r in h) == 500
    assert sum(r.density * (r.hi - r.lo) for r in h) == pytest.approx(1.0)
    const = histogram(spark.createDataFrame([(3.0,), (3.0,)], "y double"), "y").collect()
    assert [(r.lo, r.hi, r["count"]) for r in const] == [(2.5, 3.5, 2)]


def test_posterior_matches_brute_force_integration():
    from airgrid.operators import bayes as B

    rng = np.random.default_rng(6)
    x = rng.normal(size=(30, 2))
    y = 1.0 + x @ np.array([0.5, -2.0]) + rng.normal(size=30) * 0.7
    data = np.c_[x, y]
    mean = data.mean(0)
    xtx, xty, yty = B.gram_from_stats(30, mean, (data - mean).T @ (data - mean))
    b_mean, b_sd, e_mean, _ = B.posterior(30, xtx, xty, yty)
    design = np.c_[np.ones(30), x]
    # Brute force: the same model on a coarse grid over eps, with the Gaussian conditional in closed form.
    grid = np.linspace(0.2, 3.0, 3000)
    logp, mus = [], []
    for e in grid:
        prec = design.T @ design / e**2 + np.eye(3) / 1e4
        mu = np.linalg.solve(prec, design.T @ y / e**2)
        ll = -30 * math.log(e) - y @ y / (2 * e**2) + 0.5 * mu @ prec @ mu - 0.5 * np.linalg.slogdet(prec)[1]
        logp.append(ll - math.log1p((e / 5) ** 2))
        mus.append(mu)
    wts = np.exp(np.array(logp) - max(logp))
    wts /= wts.sum()
    assert b_mean == pytest.approx(wts @ np.array(mus), rel=1e-3)
    assert e_mean == pytest.approx(wts @ grid, rel=1e-3)


def test_slice_series_is_closed_at_both_ends(spark):
    from airgrid.operators.quality import slice_series

    df = spark.createDataFrame([("S", ts(d)) for d in range(1, 6)] + [("T", ts(2))], "site_code string, ts timestamp_ntz")
    got = slice_series(df, ["S"], ts(2), ts(4)).collect()
    assert sorted(r.ts.day for r in got) == [2, 3, 4]


def test_rows_outside_the_longest_run_are_dropped(spark):
    def kept(years):
        rows = [("88101", "S", dt.datetime(y, 6, 1)) for y in years]
        df = spark.createDataFrame(rows, "pollutant string, site_code string, ts timestamp_ntz")
        return sorted(r.ts.year for r in P.keep_longest_run(df.repartition(3, "site_code")).collect())

    assert kept([2010, 2011, 2012, 2014, 2015]) == [2010, 2011, 2012]
    assert kept([2010, 2011, 2013, 2014]) == [2013, 2014]
    assert kept([2009, 2011, 2018]) == [2011]
