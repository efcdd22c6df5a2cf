"""Tolerant reader for CSV exports of the group aggregates.

Exports vary in length: old ones lack the newest columns, and damaged lines have too many
fields. Missing last fields are null, and longer lines are set aside with their text. Quoted texts may hold
commas, quotes and line breaks, so a file is read by one task: split large exports into several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterpane.operators.groups import ingest_aggregates
from counterpane.sources.tables import GROUP_AGGREGATES_SCHEMA

RAW = "_record"
QUOTED = r'"(?:[^"]|"")*"'
EMPTY = "\u0001empty\u0001"  # stands for a quoted empty text while reading, to tell it from a missing value


def read_export(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read all CSV files under ``path``, each with a header, by the declared schema.

    Returns the rows, and the rejected records as ``record`` (their text) and ``reason``: ``surplus_fields``
    or, where a number can't be read, ``bad_number``.
    """
    fields = GROUP_AGGREGATES_SCHEMA.fields
    schema = ", ".join([f"`{f.name}` string" for f in fields] + [f"{RAW} string"])
    lines = spark.read.csv(
        path, schema=schema, header=True, multiLine=True, lineSep="\n", quote='"', escape='"', emptyValue=EMPTY, mode="PERMISSIVE",
        columnNameOfCorruptRecord=RAW, recursiveFileLookup=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    texts = [F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name)).alias(f.name) for f in fields]
    # The reader gives the text of each record whose length isn't the schema's.
    count = F.size(F.split(F.regexp_replace(RAW, QUOTED, ""), ",", -1))
    numbers = [f for f in fields if f.dataType.typeName() != "string"]
    unread = F.lit(False)
    for f in numbers:
        unread |= F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
    reason = F.when(count > len(fields), "surplus_fields").when(unread, "bad_number")
    lines = lines.select(*texts, RAW).withColumn("reason", reason)
    rows = lines.where("reason IS NULL").select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields])
    text = F.coalesce(RAW, F.to_csv(F.struct(*[f.name for f in fields]), {"escape": '"'}))
    return rows, lines.where("reason IS NOT NULL").select(text.alias("record"), "reason")


def ingest_export(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read an export and validate its rows like the aggregates table: accepted rows, and all rejected records with a reason."""
    rows, rejected = read_export(spark, path)
    accepted, invalid = ingest_aggregates(rows)
    fields = ["panel_id", "raw_date", *[f.name for f in GROUP_AGGREGATES_SCHEMA.fields if f.name not in ("panel_id", "date")]]
    text = F.to_csv(F.struct(*fields), {"escape": '"'})
    return accepted, rejected.unionByName(invalid.select(text.alias("record"), "reason"))
