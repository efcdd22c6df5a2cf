"""Shared work locations and lineage cuts."""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock = threading.Lock()
_dropping: dict[SparkSession, list] = {}  # open blocks of a session, and its setting before the first one
_written: dict[str, str] = {}  # folder names and paths of the tables that this process stored
# One row or few in a row group, of which a reader holds one at a time.
FEW_ROWS = {"parquet.block.size": 4 << 20, "parquet.page.size.row.check.min": 1}


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Jobs write intermediate and output tables here. The location comes from
    ``spark.checkpoint.dir`` (or the context's checkpoint directory) so it
    lives on storage every executor can reach; the library never picks a
    machine-local temporary folder itself.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder "
            "before running jobs that write tables"
        )
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def grouped_for(df: DataFrame, partition: str) -> DataFrame:
    """Deal rows to tasks by the column that names their folder before a partitioned write.

    Files per folder then follow its size: a large folder is split between
    tasks, and small ones don't get a file from every task.
    """
    return df.hint("rebalance", F.col(partition))


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as soon as it ends. Threads may run such blocks side by side."""
    with _lock:
        _dropping.setdefault(spark, [0, spark.conf.get(CLEANUP)])[0] += 1
        spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        with _lock:
            _dropping[spark][0] -= 1
            if not _dropping[spark][0]:
                spark.conf.set(CLEANUP, _dropping.pop(spark)[1])


def store(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` as compressed Parquet to a new folder in the shared checkpoint directory and read it back.

    Shuffle files of the write go as soon as it ends. The table stays until ``release`` drops it.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    with dropping_shuffles(spark):
        df.write.options(compression="zstd", **options).parquet(path)
    _written[os.path.basename(path)] = path
    return spark.read.schema(df.schema).parquet(path)


def release(*tables: DataFrame) -> None:
    """Delete tables that ``store`` returned in this process, once nothing reads them any more."""
    for table in tables:
        for name in {os.path.basename(os.path.dirname(f)) for f in table.inputFiles()}:
            path = _written.pop(name, None)
            if path:
                spark = table.sparkSession
                folder = spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a compressed table in the shared checkpoint directory.

    Used after a stage whose result is small but whose plan is large (the
    daily covariates, the balanced panel), so later self-joins and fits do
    not re-plan or re-run the feed scans, and a lost executor recomputes
    from the table instead of from the raw feeds. Its size is known, so joins broadcast small ones.
    """
    return store(df, "stage")


def materialize_large(df: DataFrame) -> DataFrame:
    """Cut lineage like ``materialize``, for rows of many megabytes, which are read a few at a time."""
    return store(df, "stage", **FEW_ROWS)
