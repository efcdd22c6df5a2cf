"""Per-series state of the log outcome: lags, trailing means, slopes, spread.

Windows are partitioned by ``(panel_id, series)`` and ordered by date; on
the complete panel a frame of ``n`` rows is ``n`` calendar days. All the
state features of a series share one sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterpane.functions.columns import clip, damped_horizon, lit_date, logit
from counterpane.settings import StudyDates

# Slope windows: (days, minimum non-NULL values).
SLOPE_WINDOWS = ((3, 3), (7, 3), (14, 7))
STATE_FEATURES = (
    "lag0", "lag1", "lag2", "lag3", "lag7", "lag14", "lag28",
    "mean3", "mean7", "mean14", "slope3", "slope7", "slope14", "sd7", "diff1", "diff7",
)


def _series_window(keys=("panel_id", "series")):
    return Window.partitionBy(*keys).orderBy("date")


def log_outcome(panel: DataFrame, measure: str = "fake_merged") -> DataFrame:
    """``ln(1 + outcome)`` per cell with its day position on the calendar."""
    return panel.select("panel_id", "series", "date", F.log1p(F.col(measure)).alias("x"))


def _slope(x: str, w: Window, n: int, m: int) -> Column:
    frame = w.rowsBetween(-(n - 1), 0)
    pos = F.unix_date(F.col("date")).cast("double")
    return F.when(F.count(x).over(frame) >= max(m, 3), F.regr_slope(F.col(x), pos).over(frame))


def rolling_slope(logs: DataFrame, windows=SLOPE_WINDOWS, keys=("panel_id", "series")) -> DataFrame:
    """Least-squares slope of x on day position over trailing windows; gaps keep positions."""
    w = _series_window(keys)
    wide = logs.select(*keys, "date", *[_slope("x", w, n, m).alias(f"s{n}") for n, m in windows])
    entries = F.array(*[F.struct(F.lit(n).alias("window"), F.col(f"s{n}").alias("slope")) for n, _ in windows])
    return wide.select(*keys, "date", F.explode(entries).alias("e")).select(*keys, "date", "e.window", "e.slope")


def state_wide(logs: DataFrame, keys=("panel_id", "series"), value: str = "x") -> DataFrame:
    """The sixteen state features as columns; uses no day after the row's date."""
    w = _series_window(keys)

    def mean(n, m):
        frame = w.rowsBetween(-(n - 1), 0)
        return F.when(F.count(value).over(frame) >= m, F.avg(value).over(frame))

    lags = {f"lag{k}": (F.col(value) if k == 0 else F.lag(value, k).over(w)) for k in (0, 1, 2, 3, 7, 14, 28)}
    sd7 = w.rowsBetween(-6, 0)
    cols = {
        **lags,
        "mean3": mean(3, 2),
        "mean7": mean(7, 3),
        "mean14": mean(14, 7),
        "slope3": _slope(value, w, 3, 3),
        "slope7": _slope(value, w, 7, 3),
        "slope14": _slope(value, w, 14, 7),
        "sd7": F.when(F.count(value).over(sd7) >= 4, F.stddev_samp(value).over(sd7)),
    }
    wide = logs.select(*keys, "date", *[c.alias(k) for k, c in cols.items()])
    return wide.withColumns({"diff1": F.col("lag0") - F.col("lag1"), "diff7": F.col("lag0") - F.col("lag7")})


def state_features(logs: DataFrame, keys=("panel_id", "series")) -> DataFrame:
    """Long form of :func:`state_wide`: one row per key, date and feature."""
    wide = state_wide(logs, keys)
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in STATE_FEATURES])
    return wide.select(*keys, "date", F.explode(entries).alias("e")).select(*keys, "date", "e.feature", "e.value")


def damped_projection(
    state: DataFrame,
    dates: StudyDates = StudyDates(),
    max_horizon: int = 120,
    stride: int = 10,
    damping: float = 0.97,
) -> DataFrame:
    """Project the log outcome from each anchor by its weekly slope with a damped horizon."""
    anchors = state.where(F.datediff("date", lit_date(dates.panel_start)) % stride == 0)
    rows = anchors.select(
        "panel_id",
        "series",
        F.col("date").alias("anchor_date"),
        "lag0",
        "slope7",
        F.explode(F.sequence(F.lit(1), F.lit(max_horizon))).alias("horizon"),
    )
    rows = rows.withColumn("target_date", F.date_add("anchor_date", F.col("horizon")))
    rows = rows.where(F.col("target_date") <= lit_date(dates.panel_end))
    damped = damped_horizon(F.col("horizon"), damping)
    return rows.select(
        "panel_id",
        "series",
        "anchor_date",
        "horizon",
        "target_date",
        damped.alias("damped"),
        (F.col("lag0") + F.col("slope7") * damped).alias("projection"),
    )


def smoothed_rate(panel: DataFrame, fit_end: dt.date, k: float = 25.0) -> DataFrame:
    """Shrunken logit rate per cell, pulled toward the series' pre-fit average rate."""
    w = Window.partitionBy("panel_id", "series")
    y, n = F.col("fake_merged"), F.col("n")
    fit = (F.col("date") <= lit_date(fit_end)) & y.isNotNull() & n.isNotNull()
    sy = F.sum(F.when(fit, y)).over(w)
    sn = F.sum(F.when(fit, n)).over(w)
    raw = F.when(F.coalesce(sn, F.lit(0.0)) == 0, F.lit(0.001)).otherwise(F.try_divide(sy, sn))
    prior = clip(raw, 1e-5, 0.95)
    with_prior = panel.select("panel_id", "series", "date", "fake_merged", "n", prior.alias("prior"))
    q = (F.col("fake_merged") + F.lit(k) * F.col("prior")) / (F.col("n") + F.lit(k))
    target = F.when((F.col("n") > 0) & F.col("fake_merged").isNotNull(), logit(q))
    return with_prior.select("panel_id", "series", "date", "prior", target.alias("target"))
