"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables.

    This is the folder named in ``spark.checkpoint.dir``.  Only a session on one
    machine may leave it out; it gets a fresh temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="airgrid-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared folder, unique per call."""
    return f"{shared_dir(spark)}/airgrid-{purpose}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    spark = df.sparkSession
    shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Larger inputs are returned
    unchanged, so the join falls back to a shuffle (or to the adaptive
    planner's own runtime broadcast decision).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def run_together(spark: SparkSession, job: Callable[[Any], Any], items: Iterable[Any], most: int = 4) -> Iterator[tuple[Any, Any]]:
    """Each of ``items`` with the result of ``job`` for it, as soon as that is there; up to ``most`` run at once.

    Many short Spark jobs in a row leave most of a cluster idle, since each waits for the last task of the one before.
    If a job fails, the error is raised after the results of the others.
    """
    error = None
    with ThreadPoolExecutor(most) as pool:
        started = {pool.submit(inheritable_thread_target(spark)(job), item): item for item in items}
        for done in as_completed(started):
            if done.exception() is None:
                yield started[done], done.result()
            else:
                error = error or done.exception()
    if error is not None:
        raise error


def ship_package(spark: SparkSession) -> None:
    """Make ``airgrid`` importable in the Python workers of this session.

    Jobs that run Pandas functions on executors need the package there.  The
    package sources are zipped once per Spark context and added with
    ``addPyFile``, which distributes them to every executor.
    """
    import os
    import zipfile

    import airgrid

    sc = spark.sparkContext
    if getattr(sc, "_airgrid_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(airgrid.__file__))
    fd, path = tempfile.mkstemp(prefix="airgrid-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as z:
        for dirpath, _, names in os.walk(root):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)
    sc._airgrid_shipped = True
