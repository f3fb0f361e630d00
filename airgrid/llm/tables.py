"""Helpers around stages: Arrow functions per partition, stored intermediate tables, small sides."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airgrid.session import ship_package, work_dir

BATCH_BYTES = 4 << 20


def per_batch(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Apply ``function`` to Arrow record batches of ``df`` on the executors.

    Batches of more than ``max_bytes`` are passed on in slices, which bounds the memory that
    ``function`` takes to a multiple of that or of the longest row.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, batch.num_rows * max_bytes // max(max_bytes, batch.nbytes))
            for start in range(0, batch.num_rows, rows):
                yield function(batch.slice(start, rows))

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder in the cluster's shared folder and read it again.

    This cuts the lineage, so a lost executor never repeats the stages before it,
    and later readers fetch only the columns they use.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``df`` has a column of that name."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows, else leave the join to shuffle.

    Only for sides with a few short columns, so that the row bound also bounds the bytes.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def frequent_from(counts: DataFrame, max_rows: int) -> int:
    """The smallest power of two that ``n`` reaches in at most ``max_rows`` rows of ``counts``."""
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).cast("int")).count().collect())
    least, rows = max(sizes, default=0) + 1, 0
    while least > 0 and rows + sizes.get(least - 1, 0) <= max_rows:
        least -= 1
        rows += sizes.get(least, 0)
    return 1 << least
