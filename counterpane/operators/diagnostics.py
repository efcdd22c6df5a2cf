"""Series, donor and persistence diagnostics on the balanced panel.

Every window is partitioned by panel and series (or rollup member) and
ordered by date. The panel is complete, so a row frame of ``n`` rows is
exactly ``n`` calendar days; days before the panel start simply do not
exist. Windows with the same partitioning and order share one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterpane.functions.columns import lit_date, safe_corr, safe_div, weekday0
from counterpane.settings import StudyDates


def safe_corr_over(x: Column, y: Column, w: Window, min_pairs: int = 2) -> Column:
    """Windowed Pearson correlation, NULL below ``min_pairs`` pairs or at zero variance."""
    sxx = F.regr_sxx(y, x).over(w)
    syy = F.regr_syy(y, x).over(w)
    sxy = F.regr_sxy(y, x).over(w)
    cnt = F.regr_count(y, x).over(w)
    return F.when((cnt >= min_pairs) & (sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))


def rollup_series(panel: DataFrame, measures=("n", "nusers", "fake_merged")) -> DataFrame:
    """Daily sums overall, per grouping and per level.

    Each cell is expanded into its three memberships and summed once; a sum
    is NULL only when every member value is NULL, so partial days give
    partial sums.
    """
    members = F.array(
        F.struct(F.lit("overall").alias("dimension"), F.lit("all").alias("member")),
        F.struct(F.lit("grouping").alias("dimension"), F.col("grouping").alias("member")),
        F.struct(F.lit("level").alias("dimension"), F.col("level").alias("member")),
    )
    return (
        panel.select("panel_id", "date", F.explode(members).alias("m"), *measures)
        .groupBy("panel_id", "date", "m.dimension", "m.member")
        .agg(*[F.sum(c).alias(c) for c in measures])
    )


def relationship_summary(panel: DataFrame) -> DataFrame:
    """Outcome against volume and users per series before treatment, with level means."""
    rows = panel.where(
        (F.col("period") == "pretreatment")
        & F.col("fake_merged").isNotNull()
        & F.col("n").isNotNull()
        & F.col("nusers").isNotNull()
        & F.col("rate").isNotNull()
    )
    ly, ln, lu = F.log1p("fake_merged"), F.log1p("n"), F.log1p("nusers")
    per = rows.groupBy("panel_id", "series", "level").agg(
        safe_corr(ly, ln).alias("corr_outcome_volume"),
        safe_corr(ly, lu).alias("corr_outcome_users"),
        safe_corr(F.col("rate"), ln).alias("corr_rate_volume"),
        F.when(F.avg("fake_merged") != 0, safe_div(F.stddev_samp("fake_merged"), F.avg("fake_merged"))).alias(
            "cv_count"
        ),
        F.when(F.avg("rate") != 0, safe_div(F.stddev_samp("rate"), F.avg("rate"))).alias("cv_rate"),
    )
    value_cols = ["corr_outcome_volume", "corr_outcome_users", "corr_rate_volume", "cv_count", "cv_rate"]
    means = per.groupBy("panel_id", "level").agg(*[F.avg(c).alias(c) for c in value_cols]).select(
        "panel_id", F.concat(F.lit("mean_"), F.col("level")).alias("series"), *value_cols
    )
    return per.select("panel_id", "series", *value_cols).unionByName(means)


def overall_outcome(rollup: DataFrame, measure: str = "fake_merged") -> DataFrame:
    return rollup.where(F.col("dimension") == "overall").select("panel_id", "date", F.col(measure).alias("x"))


def weekday_profile(rollup: DataFrame, pretreatment_days: DataFrame) -> DataFrame:
    """Mean and sample SD of the daily total outcome by weekday before treatment."""
    x = overall_outcome(rollup).join(pretreatment_days, "date", "left_semi").where(F.col("x").isNotNull())
    return x.groupBy("panel_id", weekday0(F.col("date")).alias("weekday")).agg(
        F.count("x").alias("days"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd")
    )


def donor_correlations(panel: DataFrame, dates: StudyDates = StudyDates(), start=None) -> DataFrame:
    """Correlation of each treated series with each untreated donor, in levels and 7-day changes."""
    start = start or dates.panel_start
    w = Window.partitionBy("panel_id", "series").orderBy("date")
    x = panel.select(
        "panel_id", "date", "series", "grouping", "level", F.col("fake_merged").alias("x"),
        F.lag("fake_merged", 7).over(w).alias("x7"),
        F.lag("date", 7).over(w).alias("d7"),
    ).where((F.col("date") >= lit_date(start)) & (F.col("date") <= lit_date(dates.fit_end)))
    ok7 = F.datediff("date", "d7") == 7
    x = x.withColumn("c7", F.when(ok7, F.col("x") - F.col("x7")))
    t = x.where(F.col("grouping") == "suspended").select(
        "panel_id", "date", F.col("series").alias("treated"), F.col("level").alias("t_level"),
        F.col("x").alias("tx"), F.col("c7").alias("tc"),
    )
    d = x.where(F.col("grouping") != "suspended").select(
        "panel_id", "date", F.col("series").alias("donor"), F.col("level").alias("d_level"),
        F.col("x").alias("dx"), F.col("c7").alias("dc"),
    )
    pairs = t.join(d, ["panel_id", "date"])
    return pairs.groupBy("panel_id", "treated", "donor").agg(
        F.first(F.col("t_level") == F.col("d_level")).alias("same_level"),
        F.regr_count("tx", "dx").alias("pairs"),
        safe_corr("tx", "dx").alias("corr_level"),
        safe_corr("tc", "dc").alias("corr_change7"),
    )


def base_mean(dates: StudyDates = StudyDates()) -> Column:
    """Mean outcome of a cell's series over the base window."""
    in_base = (F.col("date") >= lit_date(dates.index_base_start)) & (F.col("date") <= lit_date(dates.fit_end))
    return F.avg(F.when(in_base, F.col("fake_merged"))).over(Window.partitionBy("panel_id", "series"))


def index_to_mean(panel: DataFrame, dates: StudyDates = StudyDates()) -> DataFrame:
    """Each cell's outcome as a percentage of its series' base-window mean."""
    base = base_mean(dates)
    return panel.select(
        "panel_id",
        "series",
        "date",
        "grouping",
        "level",
        F.when(base != 0, F.lit(100.0) * safe_div(F.col("fake_merged"), base)).alias("index"),
    )


def donor_average_path(indexed: DataFrame) -> DataFrame:
    """Per level and day: the treated index beside the plain mean of donor indices."""
    donor = F.col("grouping") != "suspended"
    return indexed.groupBy("panel_id", "level", "date").agg(
        F.max(F.when(~donor, F.col("index"))).alias("treated_index"),
        F.avg(F.when(donor, F.col("index"))).alias("donor_mean_index"),
        F.count(F.when(donor, F.col("index"))).cast("int").alias("donors"),
    )


def autocorrelation(rollup: DataFrame, dates: StudyDates = StudyDates(), lags=(1, 7, 14, 28), measure="fake_merged"):
    """Pearson correlation of each rollup member with itself ``lag`` days earlier, before treatment."""
    w = Window.partitionBy("panel_id", "dimension", "member").orderBy("date")
    with_lags = rollup.select(
        "panel_id",
        "dimension",
        "member",
        "date",
        F.col(measure).alias("x"),
        *[
            F.when(F.datediff("date", F.lag("date", k).over(w)) == k, F.lag(measure, k).over(w)).alias(f"_l{k}")
            for k in lags
        ],
    )
    lagged = with_lags.where(
        (F.col("date") >= lit_date(dates.panel_start)) & (F.col("date") <= lit_date(dates.fit_end))
    ).select(
        "panel_id",
        "dimension",
        "member",
        "date",
        "x",
        F.explode(F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_l{k}").alias("xl")) for k in lags])).alias("l"),
    )
    return lagged.groupBy("panel_id", "dimension", "member", "l.lag").agg(
        F.regr_count("x", "l.xl").alias("pairs"), safe_corr("x", "l.xl").alias("autocorrelation")
    ).select("panel_id", "dimension", "member", F.col("lag").cast("int").alias("lag"), "pairs", "autocorrelation")


def rolling_summary(rollup: DataFrame) -> DataFrame:
    """7- and 14-day means, 7-day SD (full windows only) and 1- and 7-day changes of the total."""
    x = overall_outcome(rollup)
    w = Window.partitionBy("panel_id").orderBy("date")
    w7, w14 = w.rowsBetween(-6, 0), w.rowsBetween(-13, 0)

    def lagged(k):
        return F.when(F.datediff("date", F.lag("date", k).over(w)) == k, F.lag("x", k).over(w))

    return x.select(
        "panel_id",
        "date",
        F.col("x").alias("total"),
        F.when(F.count("x").over(w7) == 7, F.avg("x").over(w7)).alias("mean7"),
        F.when(F.count("x").over(w14) == 14, F.avg("x").over(w14)).alias("mean14"),
        F.when(F.count("x").over(w7) == 7, F.stddev_samp("x").over(w7)).alias("sd7"),
        (F.col("x") - lagged(1)).alias("change1"),
        (F.col("x") - lagged(7)).alias("change7"),
    )


def local_waves(rollup: DataFrame, measure: str = "fake_merged") -> DataFrame:
    """Deviation from the 28-day local mean, smoothed over a week, for total and groupings."""
    x = rollup.where(F.col("dimension").isin("overall", "grouping")).select(
        "panel_id", "dimension", "member", "date", F.col(measure).alias("x")
    )
    w = Window.partitionBy("panel_id", "dimension", "member").orderBy("date")
    w28, w7 = w.rowsBetween(-27, 0), w.rowsBetween(-6, 0)
    based = x.withColumn("base", F.when(F.count("x").over(w28) >= 14, F.avg("x").over(w28)))
    waved = based.withColumn("wave", F.when(F.col("base") != 0, safe_div(F.col("x"), F.col("base")) - 1.0))
    return waved.select(
        "panel_id",
        "dimension",
        "member",
        "date",
        "base",
        "wave",
        F.when(F.count("wave").over(w7) >= 4, F.avg("wave").over(w7)).alias("smooth_wave"),
    )


def rolling_correlation(rollup: DataFrame, n: int = 56, min_pairs: int = 35, measure: str = "fake_merged"):
    """Trailing ``n``-day correlation of the treated grouping with each donor grouping."""
    g = rollup.where(F.col("dimension") == "grouping")
    t = g.where(F.col("member") == "suspended").select("panel_id", "date", F.col(measure).alias("tx"))
    d = g.where(F.col("member") != "suspended").select(
        "panel_id", "date", F.col("member").alias("donor"), F.col(measure).alias("dx")
    )
    pairs = d.join(t, ["panel_id", "date"], "left")
    w = Window.partitionBy("panel_id", "donor").orderBy("date").rowsBetween(-(n - 1), 0)
    return pairs.select(
        "panel_id",
        "donor",
        "date",
        F.regr_count("tx", "dx").over(w).cast("int").alias("pairs"),
        safe_corr_over(F.col("dx"), F.col("tx"), w, min_pairs).alias("correlation"),
    )
