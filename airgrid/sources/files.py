"""Raw deliveries: header CSV files and ZIP archives of them, and stored groups.

Both scans return the fixed readings schema (``airgrid.sources.tables``) with
the delivering file's name in ``source_file``, so every later job sees the
same columns whichever way the rows arrived.
"""

from __future__ import annotations

import io
import os
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.session import ship_package
from airgrid.sources.tables import READINGS_SCHEMA

# Column headers of the delivered hourly CSV files, in the schema's order.
CSV_HEADERS = [
    "State Code", "County Code", "Site Num", "Parameter Code", "POC", "Latitude", "Longitude", "Datum",
    "Parameter Name", "Date Local", "Time Local", "Date GMT", "Time GMT", "Sample Measurement",
    "Units of Measure", "MDL", "Uncertainty", "Qualifier", "Method Name", "State Name", "County Name",
    "Date of Last Change",
]


def _typed(df: DataFrame, source: F.Column) -> DataFrame:
    """Text columns selected by header name and cast to the readings schema."""
    cols = []
    for header, field in zip(CSV_HEADERS, READINGS_SCHEMA.fields):
        col = F.col(f"`{header}`") if header in df.columns else F.lit(None)
        cols.append(col.try_cast(field.dataType).alias(field.name))
    return df.select(*cols, source.alias("source_file"))


def scan_hourly_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read header CSV files of long-form readings as the fixed schema.

    Everything is read as text and cast by name with ``try_cast``, so a
    malformed number becomes null instead of failing the job; the file name
    comes from the reader's metadata column.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(paths)
    return _typed(raw, F.col("_metadata.file_name"))


def scan_zipped_csv(spark: SparkSession, paths: str | list[str], chunk_rows: int = 200_000) -> DataFrame:
    """Read the CSV members of ZIP archives straight from the archives.

    Each archive is one task (a ZIP cannot be split); its members are read in
    chunks of ``chunk_rows`` rows, so a large member never sits in memory whole.
    """
    ship_package(spark)
    binary = spark.read.format("binaryFile").load(paths).select("path", "content")
    text_schema = ", ".join(f"`{h}` string" for h in CSV_HEADERS) + ", source_file string"

    def members(batches):
        for pdf in batches:
            for content in pdf["content"]:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for info in archive.infolist():
                        if info.is_dir() or not info.filename.lower().endswith(".csv"):
                            continue
                        with archive.open(info) as fh:
                            for chunk in pd.read_csv(fh, dtype=str, chunksize=chunk_rows, keep_default_na=False):
                                out = pd.DataFrame({h: chunk[h] if h in chunk else None for h in CSV_HEADERS})
                                out = out.replace({"": None})
                                out["source_file"] = os.path.basename(info.filename)
                                yield out

    text = binary.mapInPandas(members, text_schema)
    return _typed(text, F.col("source_file"))


def scan_group(spark: SparkSession, root: str, group: str, years: tuple[int, int] | None = None) -> DataFrame:
    """One file group's stored hourly tables, pruned to its partitions (and years)."""
    df = spark.read.parquet(root).filter(F.col("file_group") == F.lit(group))
    if years is not None:
        df = df.filter(F.col("year").between(*years))
    return df


def union_tables(frames: list[DataFrame]) -> DataFrame:
    """Append tables by column name; missing columns become null and duplicates are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
