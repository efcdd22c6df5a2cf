"""Placebo tests: the effect estimate repeated at start dates when nothing had happened."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def placebo_starts(panel_start: dt.date, start: dt.date, days: int, history: int = 90, step: int = 10) -> list[dt.date]:
    """Every ``step``-th day that leaves ``history`` days before it and whose window of ``days`` ends before ``start``."""
    first = panel_start + dt.timedelta(history)
    last = start - dt.timedelta(days)
    return [first + dt.timedelta(k) for k in range(0, (last - first).days + 1, step)]


def mean_before(cells: DataFrame) -> DataFrame:
    """Add the forecast ``c``: the series' mean over all days before start_date."""
    own = Window.partitionBy("panel_id", "series", "start_date")
    return cells.withColumn("c", F.avg(F.when(F.col("date") < F.col("start_date"), F.col("o"))).over(own))


def placebo_effects(
    panel: DataFrame,
    start: dt.date,
    placebos: list[dt.date],
    days: int,
    measure: str = "fake_merged",
    forecast: Callable[[DataFrame], DataFrame] = mean_before,
) -> DataFrame:
    """Effect over ``days`` days from the real ``start`` and from each placebo start, one row per panel and start.

    ``forecast`` gets panel_id, series, start_date, date and o, without days after the window, and adds the
    counterfactual ``c``. Only cells with both o and c count. ``extreme_share`` is the share of a panel's placebos
    whose relative reduction is at least as large, in either direction, as the real one.
    """
    starts = F.array(*[F.lit(d) for d in [start, *placebos]])
    cells = panel.select("panel_id", "series", "date", F.col(measure).alias("o"), F.explode(starts).alias("start_date"))
    end = F.date_add("start_date", days - 1)
    cells = forecast(cells.where(F.col("date") <= end))
    counts = (F.col("date") >= F.col("start_date")) & F.col("o").isNotNull() & F.col("c").isNotNull()
    totals = cells.groupBy("panel_id", "start_date").agg(
        F.sum(F.when(counts, F.col("c"))).alias("counterfactual_total"),
        F.sum(F.when(counts, F.col("o"))).cast("double").alias("observed_total"),
    )
    prevented = F.col("counterfactual_total") - F.col("observed_total")
    rows = totals.withColumns({"placebo": F.col("start_date") != F.lit(start), "prevented": prevented})
    rows = rows.withColumn("reduction", F.try_divide("prevented", "counterfactual_total"))
    own = Window.partitionBy("panel_id")
    real = F.max(F.when(~F.col("placebo"), F.abs("reduction"))).over(own)
    rows = rows.withColumn("_extreme", F.when(F.col("placebo"), (F.abs("reduction") >= real).cast("double")))
    return rows.select(
        "panel_id", "start_date", end.alias("end_date"), "placebo", "counterfactual_total", "observed_total",
        "prevented", "reduction", F.avg("_extreme").over(own).alias("extreme_share"),
    )
