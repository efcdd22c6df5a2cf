"""Forecast accuracy, validation folds, residuals and resampling blocks.

A forecast is a long table of ``(panel_id, series, date, a, p)`` cells
(actual and predicted outcome). Scoring reduces cells to daily totals per
evaluation window first; windows over complete days then run per
``(panel_id, window)`` partition, whose size is bounded by the window's
days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterpane.functions.columns import lit_date, safe_corr, safe_div
from counterpane.settings import StudyDates

METRICS = ("wape", "bias_share", "mean_error", "total_error", "rmse", "change_corr", "wave_corr", "mean_series_wape")


def lagged_forecast(panel: DataFrame, days: int = 7, measure: str = "fake_merged") -> DataFrame:
    """A naive forecast: each cell's outcome ``days`` calendar days earlier."""
    w = Window.partitionBy("panel_id", "series").orderBy("date")
    prev = F.when(F.datediff("date", F.lag("date", days).over(w)) == days, F.lag(measure, days).over(w))
    return panel.select("panel_id", "series", "date", F.col(measure).alias("a"), prev.alias("p"))


def _windowed(cells: DataFrame, windows: list[tuple]) -> DataFrame:
    """Tag cells with every evaluation window ``(fold, horizon, start, end)`` holding their date."""
    tags = F.array(
        *[
            F.when(
                (F.col("date") >= lit_date(s)) & (F.col("date") <= lit_date(e)),
                F.struct(F.lit(str(fold)).alias("fold"), F.lit(h).alias("horizon")),
            )
            for fold, h, s, e in windows
        ]
    )
    return cells.select("*", F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("_w")).select(
        "*", "_w.fold", "_w.horizon"
    ).drop("_w")


def score_windows(cells: DataFrame, windows: list[tuple], n_series: int = 15) -> DataFrame:
    """Accuracy metrics per panel and evaluation window.

    On complete days (actual and forecast present in all series), with
    ``e = F - A`` of the daily totals: WAPE, bias share, mean and total
    error, RMSE, the correlation of day-to-day changes between consecutive
    complete days, and the correlation of waves (total less its mean over
    the current and previous six complete days, needing four). The mean
    per-series WAPE uses every valid cell of the window.
    """
    tagged = _windowed(cells, windows)
    keys = ["panel_id", "fold", "horizon"]
    valid = F.col("a").isNotNull() & F.col("p").isNotNull()
    daily = tagged.groupBy(*keys, "date").agg(
        F.sum("a").alias("A"), F.sum("p").alias("F"), F.count_if(valid).alias("_valid")
    ).where(F.col("_valid") == n_series)
    w = Window.partitionBy(*keys).orderBy("date")
    w7 = w.rowsBetween(-6, 0)
    daily = daily.select(
        *keys,
        "date",
        "A",
        "F",
        (F.col("F") - F.col("A")).alias("e"),
        (F.col("A") - F.lag("A", 1).over(w)).alias("dA"),
        (F.col("F") - F.lag("F", 1).over(w)).alias("dF"),
        F.when(F.count("A").over(w7) >= 4, F.col("A") - F.avg("A").over(w7)).alias("wA"),
        F.when(F.count("F").over(w7) >= 4, F.col("F") - F.avg("F").over(w7)).alias("wF"),
    )
    agg = daily.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("complete_days"),
        safe_div(F.sum(F.abs("e")), F.sum(F.abs("A"))).alias("wape"),
        safe_div(F.abs(F.sum("e")), F.sum(F.abs("A"))).alias("bias_share"),
        F.avg("e").alias("mean_error"),
        F.sum("e").alias("total_error"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        safe_corr("dA", "dF").alias("change_corr"),
        safe_corr("wA", "wF").alias("wave_corr"),
    )
    per_series = (
        tagged.where(valid)
        .groupBy(*keys, "series")
        .agg(safe_div(F.sum(F.abs(F.col("p") - F.col("a"))), F.sum(F.abs("a"))).alias("sw"))
        .groupBy(*keys)
        .agg(F.avg("sw").alias("mean_series_wape"))
    )
    all_keys = tagged.select(*keys).distinct()
    out = all_keys.join(agg, keys, "left").join(per_series, keys, "left")
    return out.withColumn("complete_days", F.coalesce("complete_days", F.lit(0)))


def forecast_score(cells: DataFrame, start: dt.date, end: dt.date, n_series: int = 15) -> DataFrame:
    """Accuracy of a forecast of all series on one validation window, per panel."""
    s = score_windows(cells, [(1, "full", start, end)], n_series)
    return s.select("panel_id", "complete_days", *METRICS)


def validation_windows(folds: dict, first_days: int = 60) -> list[tuple]:
    """``(fold, horizon, start, end)`` for the full window and its first days of every fold."""
    out = []
    for fold, (s, e) in folds.items():
        out.append((fold, "full", s, e))
        out.append((fold, f"first{first_days}", s, min(e, s + dt.timedelta(days=first_days - 1))))
    return out


def fold_validation_summary(cells: DataFrame, folds: dict, first_days: int = 60, n_series: int = 15) -> DataFrame:
    """Scores per fold and horizon, plus an unweighted mean row over folds."""
    s = score_windows(cells, validation_windows(folds, first_days), n_series)
    cols = ["complete_days", "wape", "bias_share", "rmse", "change_corr", "wave_corr", "mean_series_wape"]
    per = s.select("panel_id", "fold", "horizon", *cols)
    mean = per.groupBy("panel_id", "horizon").agg(
        F.sum("complete_days").cast("int").alias("complete_days"), *[F.avg(c).alias(c) for c in cols[1:]]
    ).select("panel_id", F.lit("mean").alias("fold"), "horizon", *cols)
    return per.unionByName(mean)


def prediction_residuals(cells: DataFrame, folds: dict, n_series: int = 15) -> DataFrame:
    """Per-cell log residuals in each fold window, with a complete-day flag."""
    tagged = _windowed(cells, [(f, "full", s, e) for f, (s, e) in folds.items()])
    res = tagged.select(
        "panel_id",
        F.col("fold").cast("int").alias("fold"),
        "series",
        "date",
        (F.log1p("a") - F.log1p("p")).alias("residual"),
    )
    w = Window.partitionBy("panel_id", "fold", "date")
    return res.withColumn("complete_day", F.count("residual").over(w) == n_series)


def residual_blocks(residuals: DataFrame, length: int = 14) -> DataFrame:
    """Centred runs of ``length`` consecutive complete days per fold, pooled across folds."""
    complete = residuals.where("complete_day")
    wc = Window.partitionBy("panel_id", "fold", "series")
    centred = complete.select(
        "panel_id", "fold", "series", "date", (F.col("residual") - F.avg("residual").over(wc)).alias("centred")
    )
    days = complete.select("panel_id", "fold", "date").distinct()
    wd = Window.partitionBy("panel_id", "fold").orderBy("date")
    ahead = days.select("panel_id", "fold", "date", F.lead("date", length - 1).over(wd).alias("_end"))
    starts = ahead.where(F.datediff("_end", "date") == length - 1).select(
        "panel_id", "fold", F.col("date").alias("block_start")
    )
    cells = starts.select(
        "panel_id", "fold", "block_start", F.explode(F.sequence(F.lit(0), F.lit(length - 1))).alias("offset")
    ).withColumn("date", F.date_add("block_start", F.col("offset")))
    return cells.join(centred, ["panel_id", "fold", "date"]).select(
        "panel_id", "fold", "block_start", F.col("offset").cast("int").alias("offset"), "series", "date", "centred"
    )


def blocked_splits(target_dates: DataFrame, n_splits: int = 3) -> DataFrame:
    """Expanding-window splits: runs of sorted dates, split i trains on runs 1..i and validates on i + 1.

    ``target_dates`` is bounded by the calendar (one row per day), so the
    single ordered window over it is small.
    """
    w = Window.partitionBy(F.lit(0)).orderBy("date")
    runs = target_dates.select("date", F.ntile(n_splits + 1).over(w).alias("run"))
    splits = runs.select(
        "date", "run", F.explode(F.sequence(F.lit(1), F.lit(n_splits))).alias("split")
    )
    role = F.when(F.col("run") <= F.col("split"), F.lit("train")).when(F.col("run") == F.col("split") + 1, F.lit("validate"))
    out = splits.select(F.col("split").cast("int").alias("split"), "date", role.alias("role")).where(F.col("role").isNotNull())
    has_validation = out.groupBy("split").agg(F.count_if(F.col("role") == "validate").alias("_v")).where("_v > 0")
    return out.join(has_validation.select("split"), "split", "left_semi")


def target_dates(outage_days: DataFrame, spark, start: dt.date, end: dt.date) -> DataFrame:
    """Every date in ``[start, end]`` outside all outage intervals."""
    from counterpane.functions.columns import date_spine

    return date_spine(spark, start, end).join(outage_days.select("date").distinct(), "date", "left_anti")


def bridge_calibration(
    cells: DataFrame,
    fit_end: dt.date,
    days: int = 28,
    decay: float = 0.9,
    shrink_days: float = 15.0,
) -> DataFrame:
    """Recency-weighted log bias per series, shrunk toward its level and the panel.

    Weights are ``decay^age`` over the last ``days`` fit days, normalised over
    all those days; the series' effective sample size ``1 / sum w^2`` sets
    the shrinkage ``e / (e + shrink_days)``.
    """
    norm = sum(decay**a for a in range(days))
    start = fit_end - dt.timedelta(days=days - 1)
    rows = cells.where((F.col("date") >= lit_date(start)) & (F.col("date") <= lit_date(fit_end)))
    age = F.datediff(lit_date(fit_end), F.col("date"))
    w = F.pow(F.lit(decay), age) / F.lit(norm)
    valid = F.col("a").isNotNull() & F.col("p").isNotNull()
    r = F.log1p("a") - F.log1p("p")
    base = rows.select(
        "panel_id", "series", F.substring_index("series", "_", -1).alias("level"),
        F.when(valid, w).alias("w"), F.when(valid, r).alias("r"),
    )
    per = base.groupBy("panel_id", "series", "level").agg(
        F.count("w").cast("int").alias("valid_days"),
        F.sum(F.col("w") * F.col("r")).alias("swr"),
        F.sum("w").alias("sw"),
        F.sum(F.col("w") * F.col("w")).alias("sww"),
    )
    lw = Window.partitionBy("panel_id", "level")
    pw = Window.partitionBy("panel_id")
    level_mean = F.try_divide(F.sum("swr").over(lw), F.sum("sw").over(lw))
    overall = F.try_divide(F.sum("swr").over(pw), F.sum("sw").over(pw))
    out = per.select(
        "panel_id",
        "series",
        "valid_days",
        F.when(F.col("valid_days") > 0, F.try_divide(F.col("swr"), F.col("sw"))).alias("series_mean"),
        F.coalesce(F.when(F.sum("valid_days").over(lw) > 0, level_mean), overall).alias("level_mean"),
        F.when(F.col("valid_days") > 0, F.try_divide(F.lit(1.0), F.col("sww"))).alias("effective_days"),
    )
    out = out.withColumn("shrink", F.col("effective_days") / (F.col("effective_days") + F.lit(shrink_days)))
    bias = F.when(
        F.col("series_mean").isNull(), F.col("level_mean")
    ).otherwise(F.col("level_mean") + F.col("shrink") * (F.col("series_mean") - F.col("level_mean")))
    return out.withColumn("bias", bias)
