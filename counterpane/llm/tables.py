"""Stored intermediate tables, running totals and connected components on Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from counterpane.functions.sizing import _written, release, store

# Largest row count of a side that may be sent to every executor.
SMALL_ROWS = 50_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the shared checkpoint directory and read it back.

    Later steps restart from these files when an executor is lost, and a table
    that two steps read is computed once. The folder stays until its owner clears
    the checkpoint directory, because the returned DataFrame reads it lazily, or
    until ``release`` drops it. Shuffle files of the write go as soon as it ends.
    """
    return store(df, name)


def small_side(df: DataFrame) -> DataFrame:
    """Hint a broadcast for a stored table after counting it; beyond SMALL_ROWS, leave a shuffle join."""
    return F.broadcast(df) if df.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS else df


def running_total(df: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the rows of the same keys that come before.

    One key may hold any share of the rows. Rows are range-partitioned by keys
    and order, so a large key spans many tasks. Each task sums its own rows, and
    only one total for each key and task is carried on to the next tasks.
    ``order`` must be unique within a key.
    """
    spread = df.repartitionByRange(*keys, *order).withColumn("_task", F.spark_partition_id())
    spread = stored(spread, "ordered")
    totals = spread.groupBy(*keys, "_task").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, "_task", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_carried"))
    own = Window.partitionBy(*keys, "_task").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = spread.withColumn("_own", F.coalesce(F.sum(value).over(own), F.lit(0)))
    match = [out[k].eqNullSafe(carried[k]) for k in [*keys, "_task"]]
    return out.join(carried, match).select(
        *[out[c] for c in df.columns], (F.col("_own") + F.col("_carried")).cast("long").alias(name)
    )


def components(edges: DataFrame) -> DataFrame:
    """Smallest id that each id of the links (a, b) can reach: columns id, component. Ids that reach none smaller are left out.

    Alternates two contractions until nothing changes: every id links its larger
    neighbours, then its smaller ones, to its smallest neighbour. The number of
    passes grows with the logarithm of the chain length, and a hub's links
    are only minimised and joined, never gathered in one row.
    """

    def smallest(links: DataFrame) -> DataFrame:
        return links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))

    def written(links: DataFrame) -> tuple[DataFrame, dict]:
        """The stored links, and their count and checksum, taken while they are written."""
        sums = Observation()
        checksum = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        links = stored(links.distinct().observe(sums, F.count("*").alias("n"), checksum.alias("checksum")), "links")
        return links, sums.get

    links, sums = written(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v")
        small = large.join(smallest(large), "u")
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(small.select("u", F.col("m").alias("v")))
        before, old = sums, links
        links, sums = written(small.where("u <> v"))
        release(old)
        if sums == before:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component"))


def let(value: Column, body) -> Column:
    """Bind ``value`` once and use it many times in ``body``, also inside nested lambdas."""
    return F.transform(F.array(value), body)[0]
