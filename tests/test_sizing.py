"""Stored stages leave no shuffle files behind."""

import os
from multiprocessing.pool import ThreadPool
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from counterpane.functions import sizing


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = [files.apply(i).getName() for i in range(files.size())]
    return {n for n in names if n.startswith("shuffle_")}


@pytest.mark.parametrize("cut", [sizing.materialize, sizing.materialize_large])
def test_shuffle_files_go_with_the_write(spark, cut):
    before, setting = _shuffle_files(spark), spark.conf.get(sizing.CLEANUP)
    with ThreadPool(3) as pool:
        cuts = pool.map(lambda n: cut(spark.range(1000).selectExpr(f"id % {n} AS k").groupBy("k").count()), [5, 6, 7])
    assert not _shuffle_files(spark) - before
    assert spark.conf.get(sizing.CLEANUP) == setting
    assert [x.count() for x in cuts] == [5, 6, 7]


def test_released_tables_leave_the_checkpoint_folder(spark):
    kept, gone = [sizing.materialize_large(spark.range(3).selectExpr("id", "repeat('x', 100) AS model")) for _ in range(2)]
    folders = [os.path.dirname(urlparse(t.inputFiles()[0]).path) for t in (kept, gone)]
    sizing.release(gone)
    assert [os.path.exists(f) for f in folders] == [True, False]


def test_long_rows_are_stored_a_few_to_a_row_group(spark):
    rows = spark.range(0, 12, 1, 1).select("id", F.udf(os.urandom, "binary")(F.lit(3 << 20)).alias("model"))
    files = sizing.materialize_large(rows).inputFiles()
    groups = pq.ParquetFile(urlparse(files[0]).path).metadata
    assert groups.num_rows == 12 and groups.num_row_groups >= 6
