"""Explicit schemas and scans of the raw input tables.

Every reader takes the folder that holds the tables; nothing here names a
fixed location. Schemas are declared, never inferred, so a drifting file
fails loudly instead of changing types downstream.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from counterpane.functions.columns import lit_date

NEWS_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("gkg_record_id", T.StringType()),
        T.StructField("partition_date", T.DateType()),
        T.StructField("date_added", T.TimestampNTZType()),
        T.StructField("source_collection", T.LongType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("document_identifier", T.StringType()),
        T.StructField("v2_themes", T.StringType()),
        T.StructField("v2_locations", T.StringType()),
        T.StructField("v2_persons", T.StringType()),
        T.StructField("v2_organizations", T.StringType()),
        T.StructField("v2_tone", T.StringType()),
        T.StructField("translation_info", T.StringType()),
    ]
)

NEWS_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("global_event_id", T.LongType()),
        T.StructField("partition_date", T.DateType()),
        T.StructField("sql_date", T.LongType()),
        T.StructField("event_code", T.StringType()),
        T.StructField("event_root_code", T.StringType()),
        T.StructField("quad_class", T.LongType()),
        T.StructField("is_root_event", T.LongType()),
        T.StructField("num_mentions", T.LongType()),
        T.StructField("num_sources", T.LongType()),
        T.StructField("num_articles", T.LongType()),
        T.StructField("goldstein_scale", T.DoubleType()),
        T.StructField("avg_tone", T.DoubleType()),
        T.StructField("actor1_name", T.StringType()),
        T.StructField("action_geo_country_code", T.StringType()),
        T.StructField("source_url", T.StringType()),
    ]
)

GROUP_AGGREGATES_SCHEMA = T.StructType(
    [
        T.StructField("panel_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("group", T.StringType()),
        T.StructField("stat", T.StringType()),
    ]
    + [
        T.StructField(m, T.DoubleType())
        for m in (
            "n",
            "nusers",
            "fake_merged",
            "not_fake",
            "fake_merged_initiation",
            "fake_merged_rt",
            "not_fake_conservative",
            "not_fake_liberal",
            "not_fake_shopping",
            "not_fake_sports",
        )
    ]
)

COLLECTION_OUTAGES_SCHEMA = T.StructType(
    [
        T.StructField("level", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("reason", T.StringType()),
    ]
)

STUDY_PERIODS_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

SCHEMAS = {
    "news_docs": NEWS_DOCS_SCHEMA,
    "news_events": NEWS_EVENTS_SCHEMA,
    "group_aggregates": GROUP_AGGREGATES_SCHEMA,
    "collection_outages": COLLECTION_OUTAGES_SCHEMA,
    "study_periods": STUDY_PERIODS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table inside a tables folder (``<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def scan_partitions(
    df: DataFrame, start: dt.date | str, end: dt.date | str, column: str = "partition_date"
) -> DataFrame:
    """Inclusive load-day range scan.

    Written as a bare comparison on the partition column so that Spark
    prunes partitions of a partitioned layout and pushes the range into
    the parquet reader otherwise.
    """
    return df.where((F.col(column) >= lit_date(start)) & (F.col(column) <= lit_date(end)))
