"""The input tables of the jobs, read from one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airgrid.sources.tables import read_table


def readings(spark: SparkSession, data_dir: str, table: str = "hourly_readings") -> DataFrame:
    """Raw long-form hourly readings as delivered; ``full_year_readings`` has the same form."""
    return read_table(spark, data_dir, table)


def all_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``hourly_readings`` and ``full_year_readings`` together; hours in both come twice."""
    return readings(spark, data_dir).unionByName(readings(spark, data_dir, "full_year_readings"))


def allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites the preparation keeps (``site_code``)."""
    return read_table(spark, data_dir, "site_allowlist")


def exclusion_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known faulty (site_code, year, month) periods of the weather table."""
    return read_table(spark, data_dir, "exclusion_rules")


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw HTML of the download listing pages."""
    return read_table(spark, data_dir, "listing_pages")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files already present in the working folders."""
    return read_table(spark, data_dir, "landed_files")


def stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved forecasts of finished experiment runs."""
    return read_table(spark, data_dir, "stored_predictions")
