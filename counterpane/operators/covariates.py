"""Daily news and event metrics as a long covariate table, and its features.

The covariates are few (about a hundred features over a few hundred days)
but are derived from the full document and event feeds, so every step
stays a Spark plan on long data: one row per ``(block, feature, date)``.
Fitted statistics (medians, means, scales, loadings) are small tables
joined back, fitted only on dates up to the fit end.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterpane.functions.columns import lit_date, log1p_pos, logit, safe_corr
from counterpane.operators.pca import component_scores, moment_table, principal_components
from counterpane.settings import StudyDates

DOCUMENT_METRIC_COLUMNS = (
    "us_document_count",
    "us_mean_tone",
    "us_tone_sd",
    "us_negative_share",
    "us_positive_share",
    "election_document_count",
    "election_share",
    "election_tone",
    "election_negative_intensity",
)


def _unpivot(df: DataFrame, block: str, columns) -> DataFrame:
    entries = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]
    )
    return df.select(F.lit(block).alias("block"), "date", F.explode(entries).alias("e")).select(
        "block", "e.feature", "date", "e.value"
    )


def _long_named(df: DataFrame, block: str, name_cols, metrics) -> DataFrame:
    name = F.concat_ws("_", *[F.col(c) for c in name_cols])
    entries = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    )
    return df.select(name.alias("_name"), "date", F.explode(entries).alias("e")).select(
        F.lit(block).alias("block"),
        F.concat_ws("_", F.col("_name"), F.col("e.metric")).alias("feature"),
        "date",
        "e.value",
    )


def covariate_features(
    document_daily: DataFrame,
    actor_daily: DataFrame,
    event_daily: DataFrame,
    event_family: DataFrame,
    event_category: DataFrame,
    dates: StudyDates = StudyDates(),
) -> DataFrame:
    """Route the daily metrics into four named blocks on the panel calendar."""
    parts = [
        _unpivot(document_daily, "election_attention", DOCUMENT_METRIC_COLUMNS),
        _long_named(actor_daily, "political_actors", ["actor", "scope"], ["document_count", "share", "mean_tone"]),
        _unpivot(event_daily, "event_environment", [c for c in event_daily.columns if c != "date"]),
        _long_named(event_family, "event_environment", ["family"], ["event_count", "event_share", "mention_weighted_goldstein"]),
        _long_named(event_category, "event_categories", ["category"], ["event_count", "article_share", "tone"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where((F.col("date") >= lit_date(dates.panel_start)) & (F.col("date") <= lit_date(dates.panel_end)))


def stabilize_features(long: DataFrame) -> DataFrame:
    """Logit for shares, ``ln(1 + max(x, 0))`` for counts and volumes, identity otherwise."""
    f = F.col("feature")
    is_share = f.endswith("_share")
    is_count = f.contains("_count") | f.contains("_mentions") | f.contains("_articles")
    return long.withColumn(
        "transformed",
        F.when(is_share, logit(F.col("value"))).when(is_count, log1p_pos(F.col("value"))).otherwise(F.col("value")),
    )


def eligible_features(stabilized: DataFrame, fit_end: dt.date, min_obs: int = 30) -> DataFrame:
    """Features with at least ``min_obs`` non-NULL, not all equal values up to the fit end."""
    fit = stabilized.where(F.col("date") <= lit_date(fit_end))
    per = fit.groupBy("block", "feature").agg(
        F.count("transformed").alias("values"),
        F.coalesce(F.min("transformed") < F.max("transformed"), F.lit(False)).alias("distinct_values"),
    )
    return per.withColumn("eligible", (F.col("values") >= min_obs) & F.col("distinct_values"))


def block_coverage(long: DataFrame) -> DataFrame:
    """Features, missing cells, features with gaps and median observed days per block."""
    per = long.groupBy("block", "feature").agg(
        F.count_if(F.col("value").isNull()).alias("missing"), F.count("value").alias("observed")
    )
    return per.groupBy("block").agg(
        F.count(F.lit(1)).alias("features"),
        F.sum("missing").alias("missing_cells"),
        F.count_if(F.col("missing") > 0).alias("features_with_gap"),
        F.floor(F.median("observed")).cast("long").alias("median_observed_days"),
    )


def _eligible_rows(stabilized: DataFrame, eligible: DataFrame) -> DataFrame:
    # The eligibility table has one row per feature of the fixed catalogue.
    names = F.broadcast(eligible.where("eligible").select("block", "feature"))
    return stabilized.join(names, ["block", "feature"], "left_semi")


def distribution_summary(stabilized: DataFrame, eligible: DataFrame, dates: StudyDates = StudyDates()) -> DataFrame:
    """Median across eligible features of each one's median and 95th percentile of abs(x)."""
    rows = _eligible_rows(stabilized, eligible).where(
        (F.col("date") >= lit_date(dates.panel_start)) & (F.col("date") <= lit_date(dates.fit_end))
    )
    per = rows.groupBy("block", "feature").agg(
        F.percentile("value", 0.5).alias("raw_median"),
        F.percentile(F.abs("value"), 0.95).alias("raw_p95_abs"),
        F.percentile("transformed", 0.5).alias("transformed_median"),
        F.percentile(F.abs("transformed"), 0.95).alias("transformed_p95_abs"),
    )
    cols = ["raw_median", "raw_p95_abs", "transformed_median", "transformed_p95_abs"]
    return per.groupBy("block").agg(F.count(F.lit(1)).alias("features"), *[F.median(c).alias(c) for c in cols])


def feature_redundancy(
    stabilized: DataFrame, eligible: DataFrame, dates: StudyDates = StudyDates(), threshold: float = 0.9
) -> DataFrame:
    """Per block: eligible features, pairs with abs correlation above the threshold, and the largest."""
    rows = _eligible_rows(stabilized, eligible).where(
        (F.col("date") >= lit_date(dates.panel_start)) & (F.col("date") <= lit_date(dates.fit_end))
    )
    a = rows.select("block", "date", F.col("feature").alias("fa"), F.col("transformed").alias("xa"))
    b = rows.select("block", "date", F.col("feature").alias("fb"), F.col("transformed").alias("xb"))
    pairs = a.join(b, ["block", "date"]).where(F.col("fa") < F.col("fb"))
    corr = pairs.groupBy("block", "fa", "fb").agg(safe_corr("xa", "xb").alias("r"))
    per_block = corr.groupBy("block").agg(
        F.count_if(F.abs("r") > threshold).alias("pairs_over"), F.max(F.abs("r")).alias("max_abs_correlation")
    )
    counts = eligible.where("eligible").groupBy("block").agg(F.count(F.lit(1)).alias("features"))
    return counts.join(per_block, "block", "left").select(
        "block",
        "features",
        F.coalesce("pairs_over", F.lit(0)).cast("long").alias("pairs_over"),
        "max_abs_correlation",
    )


def standardize(long: DataFrame, keys: list[str], value: str, fit_end: dt.date) -> DataFrame:
    """Median-fill then z-score per key with statistics fitted on dates up to ``fit_end``.

    The mean is taken after filling and the SD is the population SD; an SD
    of 0 becomes 1. Later dates never change the fitted statistics.
    """
    fit = F.col("date") <= lit_date(fit_end)
    med = long.where(fit).groupBy(*keys).agg(F.median(value).alias("_m"))
    filled = long.join(med, keys, "left").withColumn("filled", F.coalesce(F.col(value), F.col("_m")))
    stats = filled.where(fit).groupBy(*keys).agg(
        F.avg("filled").alias("_u"), F.stddev_pop("filled").alias("_s")
    )
    out = filled.join(stats, keys, "left")
    scale = F.when((F.col("_s") == 0) | F.col("_s").isNull(), F.lit(1.0)).otherwise(F.col("_s"))
    return out.withColumn("z", (F.col("filled") - F.col("_u")) / scale).withColumn("_scale", scale)


def standardize_features(stabilized: DataFrame, eligible: DataFrame, fit_end: dt.date) -> DataFrame:
    """Fill and z-score eligible covariates, fitted up to the fit end, for all dates."""
    rows = _eligible_rows(stabilized, eligible)
    return standardize(rows, ["block", "feature"], "transformed", fit_end).select(
        "block", "feature", "date", "filled", "z"
    )


def block_pca(standardized: DataFrame, fit_end: dt.date, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """Per block, up to ``k`` components fitted on dates up to the fit end.

    Returns ``(scores, loadings)``; scores cover every date.
    """
    fit = standardized.where(F.col("date") <= lit_date(fit_end))
    loadings = principal_components(moment_table(fit, ["block"], "date", "feature", "z"), ["block"], k)
    scores = component_scores(standardized, loadings, ["block"], "date", "feature", "z")
    return scores.select("block", "component", "date", "score", "explained_ratio"), loadings


def covariate_lags(scores: DataFrame) -> DataFrame:
    """Lagged component scores that never use the same day."""
    w = Window.partitionBy("block", "component").orderBy("date")
    w_prev = w.rowsBetween(-7, -1)

    def back(k):
        return F.when(F.datediff("date", F.lag("date", k).over(w)) == k, F.lag("score", k).over(w))

    return scores.select(
        "block",
        "component",
        "date",
        back(1).alias("lag1"),
        back(3).alias("lag3"),
        back(7).alias("lag7"),
        F.when(F.count("score").over(w_prev) >= 5, F.avg("score").over(w_prev)).alias("mean_prev7"),
        (back(1) - back(8)).alias("change_lag"),
    )


def lag_diagnostics(lags: DataFrame, outcome: DataFrame, dates: StudyDates = StudyDates()) -> DataFrame:
    """Correlations among lagged components and with the panel's daily total outcome."""
    pre = (F.col("date") >= lit_date(dates.panel_start)) & (F.col("date") <= lit_date(dates.fit_end))
    joined = outcome.where(pre).join(lags.where(pre), "date")
    return joined.groupBy("panel_id", "block", "component").agg(
        safe_corr("lag1", "lag3").alias("corr_lag1_lag3"),
        safe_corr("lag1", "lag7").alias("corr_lag1_lag7"),
        safe_corr("y", "lag1").alias("corr_y_lag1"),
        safe_corr("y", "lag3").alias("corr_y_lag3"),
        safe_corr("y", "lag7").alias("corr_y_lag7"),
    )


def _nth_weekday(d, month: int, weekday: int, n: int):
    return (F.month(d) == month) & (F.weekday(d) == weekday) & (F.ceil(F.dayofmonth(d) / 7.0) == n)


def _fixed_holiday(d):
    md = F.date_format(d, "MM-dd")
    return md.isin("01-01", "07-04", "11-11", "12-25")


def holiday_flag(d) -> "F.Column":
    """Observed US federal holidays as a column expression (Monday = 0)."""
    fixed = (_fixed_holiday(d) & (F.weekday(d) < 5)) | (
        (F.weekday(d) == 4) & _fixed_holiday(F.date_add(d, 1))
    ) | ((F.weekday(d) == 0) & _fixed_holiday(F.date_sub(d, 1)))
    last_monday_may = (F.month(d) == 5) & (F.weekday(d) == 0) & (F.dayofmonth(d) > 24)
    return (
        fixed
        | _nth_weekday(d, 1, 0, 3)
        | _nth_weekday(d, 2, 0, 3)
        | last_monday_may
        | _nth_weekday(d, 9, 0, 1)
        | _nth_weekday(d, 10, 0, 2)
        | _nth_weekday(d, 11, 3, 4)
    )


def calendar_features(periods: DataFrame, extra_days: int = 9) -> DataFrame:
    """Weekend, observed holiday and weekly and yearly cycles for the study calendar."""
    bounds = periods.agg(F.min("start_date").alias("s"), F.max("end_date").alias("e"))
    days = bounds.select(
        F.explode(F.sequence("s", F.date_add("e", extra_days), F.expr("interval 1 day"))).alias("date")
    )
    d = F.col("date")
    wd = F.weekday(d)
    tau = 2.0 * math.pi
    return days.select(
        "date",
        wd.cast("int").alias("weekday"),
        (wd >= 5).alias("weekend"),
        holiday_flag(d).alias("holiday"),
        F.sin(F.lit(tau) * wd / 7.0).alias("dow_sin"),
        F.cos(F.lit(tau) * wd / 7.0).alias("dow_cos"),
        F.sin(F.lit(tau) * F.dayofyear(d) / 365.25).alias("doy_sin"),
        F.cos(F.lit(tau) * F.dayofyear(d) / 365.25).alias("doy_cos"),
    )
