"""Keep daily tables current by recomputing only the days a load touches.

The merge is a dynamic partition overwrite: the target table is
partitioned by its merge key (``date``, or ``panel_id``), the recomputed
rows of the touched keys replace those partitions, and untouched
partitions are never rewritten. Recomputing a day from the normalised
store (not from the load alone) makes a repeated or late load converge to
the same table as a full batch run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterpane.functions.sizing import materialize
from counterpane.operators import documents as D
from counterpane.operators import events as E
from counterpane.operators import groups as G
from counterpane.settings import DocumentRules, EventRules, StudyDates
from counterpane.streaming.ingest import read_store, table_exists


def overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace exactly the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def _touched(spark: SparkSession, store_path: str, load: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """All days that the records of a load stand on, or stood on before an earlier delivery came; and the store's rows of these days."""
    stored = spark.read.parquet(store_path).join(load.select(key), key, "left_semi").select("date")
    days = materialize(load.select("date").unionByName(stored).distinct())  # bounded by the calendar
    return days, read_store(spark, store_path, key).join(F.broadcast(days), "date", "left_semi")


def initialise_daily_table(daily_filled: DataFrame, path: str) -> None:
    """Write the empty-day calendar rows once, so days without data exist."""
    overwrite_partitions(daily_filled, path, "date")


def merge_document_days(
    spark: SparkSession,
    store_path: str,
    table_path: str,
    load: DataFrame,
    dates: StudyDates = StudyDates(),
    rules: DocumentRules = DocumentRules(),
) -> None:
    """Recompute the daily document metrics of the days in ``load`` and merge them by date.

    ``store_path`` is the normalised document table (one row per record
    id, partitioned by date), to which the load was already appended; the touched days are re-aggregated from it.
    The day set of a load is bounded by the calendar.
    """
    days, docs = _touched(spark, store_path, D.normalize_documents(load, dates, rules), "gkg_record_id")
    tagged = D.us_context(D.tag_documents(docs, rules))
    daily = D.daily_document_aggregates(tagged, rules)
    filled = days.join(daily, "date", "left").select(
        "date",
        *[
            (F.coalesce(F.col(c), F.lit(0)).cast(daily.schema[c].dataType).alias(c) if c in D.ZERO_ON_EMPTY_DAY else F.col(c))
            for c in daily.columns
            if c != "date"
        ],
    )
    overwrite_partitions(materialize(filled), table_path, "date")


def merge_event_days(
    spark: SparkSession,
    store_path: str,
    table_path: str,
    load: DataFrame,
    dates: StudyDates = StudyDates(),
    rules: EventRules = EventRules(),
) -> None:
    """Recompute the daily event metrics of every event day the load touches and merge them."""
    days, events = _touched(spark, store_path, E.normalize_events(load, dates, rules), "global_event_id")
    daily = E.daily_event_aggregates(events, rules)
    filled = days.join(daily, "date", "left").select(
        "date",
        *[
            (F.coalesce(F.col(c), F.lit(0)).cast(daily.schema[c].dataType).alias(c) if c in E.EVENT_ZERO_ON_EMPTY_DAY else F.col(c))
            for c in daily.columns
            if c != "date"
        ],
    )
    overwrite_partitions(materialize(filled), table_path, "date")


def merge_panel_slices(
    spark: SparkSession,
    table_path: str,
    quarantine_path: str,
    batch: DataFrame,
    dates: StudyDates = StudyDates(),
) -> None:
    """Merge a batch of whole ``(panel_id, date)`` aggregate slices into the exclusive series table.

    The batch is validated (rejects go to the quarantine table), turned
    into exclusive series, and merged by panel: each touched panel's
    partition becomes its old rows outside the touched dates plus the new
    rows. A slice delivered again replaces its earlier values.
    """
    clean, quarantine = G.ingest_aggregates(batch)
    quarantine.write.mode("append").parquet(quarantine_path)
    fresh = G.exclusive_series(G.complete_levels(G.aggregate_cells(clean)), dates)
    fresh = fresh.select("panel_id", "date", "series", "n", "nusers", "fake_merged", "not_fake")
    touched = clean.select("panel_id", "date").distinct()
    merged = fresh
    if table_exists(spark, table_path):
        old = spark.read.parquet(table_path)
        panels = touched.select("panel_id").distinct()
        kept = old.join(panels, "panel_id", "left_semi").join(touched, ["panel_id", "date"], "left_anti")
        merged = kept.select(fresh.columns).unionByName(fresh)
    overwrite_partitions(materialize(merged), table_path, "panel_id")
