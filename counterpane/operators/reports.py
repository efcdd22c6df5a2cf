"""Published report tables: headline effects, validation accuracy and the decomposition of the effect."""

from __future__ import annotations

import datetime as dt
import functools
import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Display names of the decomposition's members; others keep their own name.
LABELS = {
    "nfns": "Non-fake-news sharers",
    "suspended": "Suspended",
    "ha": "High activity",
    "ma": "Medium activity",
    "la": "Low activity",
    "treated": "Suspended groups",
    "untreated": "Non-suspended groups",
}
PERIOD_ORDER = ("rollout", "fully_treated", "rollout_and_post")
EFFECTS = ["counterfactual_total", "observed_total", "prevented", "reduction"]
ACCURACY = ["horizon_days", "wape", "bias_share", "wave_corr"]
COLUMNS = ["panel_id", "report", "section", "position", "name", "label", "start_date", "end_date", *EFFECTS, "share", *ACCURACY]


def _ranked(rows: DataFrame, *order: Column) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("panel_id", "section").orderBy(*order, "name"))
    return rows.withColumn("position", place)


def headline(summary: DataFrame) -> DataFrame:
    """Effect of each reporting period, in the order of PERIOD_ORDER."""
    rows = summary.select(
        "panel_id", F.lit("headline").alias("section"), F.col("period").alias("name"), F.col("period").alias("label"),
        "start_date", "end_date", *EFFECTS,
    )
    return _ranked(rows, F.array_position(F.array(*[F.lit(p) for p in PERIOD_ORDER]), F.col("name")))


def validation(scores: DataFrame, folds: dict[int, tuple[dt.date, dt.date]]) -> DataFrame:
    """Accuracy over each fold's whole window, then the mean over folds."""
    days = [(end - start).days + 1 for start, end in folds.values()]
    windows = [(str(k), start, end, n) for (k, (start, end)), n in zip(folds.items(), days)]
    windows.append(("mean", None, None, round(sum(days) / len(days))))
    known = scores.sparkSession.createDataFrame(windows, "fold string, start_date date, end_date date, horizon_days int")
    rows = scores.where(F.col("horizon") == "full").join(F.broadcast(known), "fold").select(
        "panel_id", F.lit("validation").alias("section"), F.col("fold").alias("name"), F.col("fold").alias("label"),
        "start_date", "end_date", *ACCURACY,
    )
    return _ranked(rows, F.col("name") == "mean", F.col("name").try_cast("int"))


def decomposition(parts: DataFrame) -> DataFrame:
    """Effect by grouping, level and channel, smallest first, with display labels."""
    labels = F.create_map(*[F.lit(x) for pair in LABELS.items() for x in pair])
    rows = parts.select(
        "panel_id", F.col("dimension").alias("section"), F.col("member").alias("name"),
        F.coalesce(F.try_element_at(labels, F.col("member")), F.col("member")).alias("label"), *EFFECTS, "share",
    )
    return _ranked(rows, F.col("prevented").asc_nulls_last())


def write_reports(reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each report to its own folder, in order of position, and return all of them in one table.

    Columns that a report doesn't have are null in the common table.
    """
    read = []
    for name, rows in reports.items():
        path = os.path.join(out_dir, name)
        rows.orderBy("panel_id", "section", "position").write.parquet(path)
        read.append(rows.sparkSession.read.schema(rows.schema).parquet(path).withColumn("report", F.lit(name)))
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), read).select(COLUMNS)
