"""Readers and writers for Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of the raw long-form hourly readings, in delivery order.
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("state_code", T.StringType()),
        T.StructField("county_code", T.StringType()),
        T.StructField("site_num", T.IntegerType()),
        T.StructField("parameter_code", T.StringType()),
        T.StructField("poc", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("datum", T.StringType()),
        T.StructField("parameter_name", T.StringType()),
        T.StructField("date_local", T.StringType()),
        T.StructField("time_local", T.StringType()),
        T.StructField("date_gmt", T.StringType()),
        T.StructField("time_gmt", T.StringType()),
        T.StructField("sample_measurement", T.DoubleType()),
        T.StructField("units_of_measure", T.StringType()),
        T.StructField("mdl", T.DoubleType()),
        T.StructField("uncertainty", T.DoubleType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("method_name", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("county_name", T.StringType()),
        T.StructField("date_of_last_change", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("pollutant", T.StringType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("split", T.StringType()),
        T.StructField("actual", T.DoubleType()),
        T.StructField("predicted", T.DoubleType()),
    ]
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read an interim, combined or processed table; partition columns are discovered."""
    return spark.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Write Snappy Parquet partitioned by ``by``, replacing only the partitions written.

    Dynamic partition overwrite leaves every other partition of ``path`` alone,
    which is what makes the staged jobs incremental.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*by)
        .parquet(path)
    )
