"""Jobs compared with their reference SQL in DuckDB, plus rerun, restart and plan checks."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airgrid.plans import  preparation
from airgrid.plans.sql import reference_sql
from tests.compare import assert_same


def _lowered(name: str, min_rows: int) -> str:
    return reference_sql(name).replace("count(*) > 7888", f"count(*) > {min_rows}")


def test_ingest_matches_reference_sql(spark, sf001):
    df = preparation.ingest_hourly_readings(spark, sf001, min_rows=300)
    assert df.count() > 0
    assert_same(df, _lowered("ingest_hourly_readings", 300), sf001)


@pytest.mark.parametrize("name", ["build_weather_table", "build_pollutant_datasets", "weather_filter_audit"])
def test_preparation_chain_matches_reference_sql(spark, data_root, name):
    sf01 = os.path.join(data_root, "sf0.1")
    df = getattr(preparation, name)(spark, sf01, min_rows=300)
    assert df.count() > 0
    assert_same(df, _lowered(name, 300), sf01)


def test_ingest_rerun_adds_nothing(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="airgrid-ingest-"), "interim")
    raw = spark.read.parquet(os.path.join(sf0001, "hourly_readings.parquet"))
    sites = spark.read.parquet(os.path.join(sf0001, "site_allowlist.parquet"))
    first = raw.filter(F.col("source_file").contains("_2014"))
    report = preparation.run_ingest(spark, first, sites, out, min_rows=10)
    assert report.count() > 0
    written = spark.read.parquet(out).count()
    assert preparation.run_ingest(spark, first, sites, out, min_rows=10).count() == 0
    assert spark.read.parquet(out).count() == written
    preparation.run_ingest(spark, raw, sites, out, min_rows=10)
    assert spark.read.parquet(out).count() == preparation.ingest_hourly_readings(spark, sf0001, min_rows=10).count()


def _split_source(src: str, parts: int) -> list[str]:
    """Write the readings as ``parts`` files, delivered one after another."""
    table = pq.read_table(os.path.join(src, "hourly_readings.parquet"))
    size = -(-table.num_rows // parts)
    folder = tempfile.mkdtemp(prefix="airgrid-stream-src-")
    paths = []
    for i in range(parts):
        paths.append(os.path.join(folder, f"part-{i}.parquet"))
        pq.write_table(table.slice(i * size, size), paths[-1])
    return paths


def test_plans_stay_in_the_jvm(spark, sf001):
    """Relational steps carry no Python UDF and no single-partition exchange."""
    df = preparation.build_pollutant_datasets(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "hourly_readings" in line]
    assert scan and all("date_of_last_change" not in line for line in scan)


def test_picked_site_is_complete(spark):
    from airgrid.plans.profiles import pick_site

    # Made-up rows: three sites of different sizes.
    rows = [(s, dt.datetime(2014, 1, 1, h)) for s, k in (("a", 3), ("b", 10), ("c", 20)) for h in range(k)]
    ds = spark.createDataFrame(rows, "site_code string, ts timestamp_ntz")
    picks = []
    for seed in range(60):
        got = pick_site(ds, seed).collect()
        sites = {r.site_code for r in got}
        assert len(sites) == 1
        site = sites.pop()
        assert len(got) == sum(1 for s, _ in rows if s == site)
        picks.append(site)
    assert picks.count("c") > picks.count("a")
    assert pick_site(ds.repartition(5), 3).collect()[0].site_code == pick_site(ds, 3).collect()[0].site_code
