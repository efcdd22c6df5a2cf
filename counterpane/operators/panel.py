"""The balanced panel: every panel x day x series, with gap status flags.

Outages and periods are expanded into per-day tables first (bounded by the
calendar length times the number of levels or periods), so flagging a
panel cell is an equi-join on ``(level, date)`` or ``date`` instead of a
range join, and overlapping intervals can never duplicate a cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterpane.functions.columns import lit_date, safe_div
from counterpane.settings import LEVELS, PANEL_MEASURES, SERIES_GROUPINGS, StudyDates

# Periods that label panel cells, in priority order (first match wins).
LABELLED_PERIODS = ("pretreatment", "rollout", "fully_treated")


def _day_sequence(start, end):
    return F.explode(F.sequence(start, end, F.expr("interval 1 day")))


def outage_days(outages: DataFrame, dates: StudyDates = StudyDates(), levels=LEVELS) -> DataFrame:
    """Distinct ``(level, date)`` pairs inside any outage interval and the panel window.

    Intervals are clipped to the panel window before expansion, and only
    known levels are kept, so the result has at most
    ``len(levels) x panel days`` rows whatever the outage table holds.
    """
    lo, hi = lit_date(dates.panel_start), lit_date(dates.panel_end)
    clipped = outages.where(F.col("level").isin(*levels)).select(
        "level",
        F.greatest(F.col("start_date"), lo).alias("s"),
        F.least(F.col("end_date"), hi).alias("e"),
    )
    days = clipped.where(F.col("s") <= F.col("e")).select("level", _day_sequence(F.col("s"), F.col("e")).alias("date"))
    return days.distinct()


def target_date_exclusions(outages: DataFrame, dates: StudyDates = StudyDates()) -> DataFrame:
    """Dates on which some series is disrupted, with the sorted levels that cause it."""
    return outage_days(outages, dates).groupBy("date").agg(F.sort_array(F.collect_set("level")).alias("levels"))


def period_days(periods: DataFrame, dates: StudyDates = StudyDates(), labelled=LABELLED_PERIODS) -> DataFrame:
    """One row per panel date with the first labelled period whose range holds it.

    Ranges are clipped to the panel window, so the result has at most one
    row per panel day.
    """
    rank = F.lit(len(labelled))
    for i, p in reversed(list(enumerate(labelled))):
        rank = F.when(F.col("period") == p, F.lit(i)).otherwise(rank)
    lo, hi = lit_date(dates.panel_start), lit_date(dates.panel_end)
    clipped = periods.where(F.col("period").isin(*labelled)).select(
        "period", rank.alias("rank"), F.greatest(F.col("start_date"), lo).alias("s"), F.least(F.col("end_date"), hi).alias("e")
    )
    days = clipped.where(F.col("s") <= F.col("e")).select(
        "period", "rank", _day_sequence(F.col("s"), F.col("e")).alias("date")
    )
    return days.groupBy("date").agg(F.min_by("period", "rank").alias("period"))


def _series_grid():
    return F.array(
        *[
            F.struct(
                F.lit(f"{g}_{lv}").alias("series"),
                F.lit(g).alias("grouping"),
                F.lit(lv).alias("level"),
            )
            for g in SERIES_GROUPINGS
            for lv in LEVELS
        ]
    )


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Keys that occur more than once (empty when the keys are unique)."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def assert_unique(df: DataFrame, keys, what: str) -> None:
    """Raise if ``keys`` repeat in ``df`` (runs one aggregate job)."""
    dup = duplicate_keys(df, keys).limit(1).collect()
    if dup:
        raise ValueError(f"{what} repeats key {list(keys)}: {dup[0].asDict()}")


def balanced_panel(
    exclusive: DataFrame,
    outages: DataFrame,
    periods: DataFrame,
    dates: StudyDates = StudyDates(),
    measures=PANEL_MEASURES,
) -> DataFrame:
    """Complete panel with status flags, cleaned measures, output total and rate.

    * ``structural_zero``: treated series on or after the treated start with
      no source row; its measures become 0.
    * ``disruption``: the date is inside an outage of the series' level;
      measures become NULL even when a value was observed.
    * ``ordinary_missing``: no source row, neither structural nor disrupted.
    """
    grid = (
        exclusive.select("panel_id")
        .distinct()
        .select("panel_id", _day_sequence(lit_date(dates.panel_start), lit_date(dates.panel_end)).alias("date"))
        .select("panel_id", "date", F.explode(_series_grid()).alias("s"))
        .select("panel_id", "date", "s.series", "s.grouping", "s.level")
    )
    src = exclusive.select("panel_id", "date", "series", F.lit(True).alias("_src"), *measures)
    # Both day tables are bounded by the panel calendar (see their
    # docstrings), so broadcasting them is safe at any data volume.
    out_days = F.broadcast(outage_days(outages, dates).withColumn("_disrupted", F.lit(True)))
    per_days = F.broadcast(period_days(periods, dates))
    cells = (
        grid.join(src, ["panel_id", "date", "series"], "left")
        .join(out_days, ["level", "date"], "left")
        .join(per_days, ["date"], "left")
    )
    present = F.col("_src").isNotNull()
    structural = (F.col("grouping") == "suspended") & (F.col("date") >= lit_date(dates.treated_start)) & ~present
    disruption = F.col("_disrupted").isNotNull()
    flags = cells.withColumns(
        {
            "treated": F.col("grouping") == "suspended",
            "period": F.coalesce(F.col("period"), F.lit("outside")),
            "source_row_present": present,
            "structural_zero": structural,
            "disruption": disruption,
            "ordinary_missing": ~present & ~structural & ~disruption,
        }
    )
    cleaned = flags.withColumns(
        {
            m: F.when(F.col("disruption"), F.lit(None).cast("double"))
            .when(F.col("structural_zero"), F.lit(0.0))
            .otherwise(F.col(m))
            for m in measures
        }
    )
    return cleaned.select(
        "panel_id",
        "date",
        "series",
        "grouping",
        "level",
        "treated",
        "period",
        "source_row_present",
        "structural_zero",
        "disruption",
        "ordinary_missing",
        *measures,
        (F.col("fake_merged") + F.col("not_fake")).alias("output_total"),
        F.when(F.col("n") != 0, safe_div(F.col("fake_merged"), F.col("n"))).alias("rate"),
    )


def status_summary(panel: DataFrame) -> DataFrame:
    """Cell counts by status per panel, period and level."""
    return panel.groupBy("panel_id", "period", "level").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if("source_row_present").alias("source_rows"),
        F.count_if("disruption").alias("disruptions"),
        F.count_if("structural_zero").alias("structural_zeros"),
        F.count_if("ordinary_missing").alias("ordinary_gaps"),
    )


def balance_check(panel: DataFrame, dates: StudyDates = StudyDates()) -> DataFrame:
    """Per series: calendar coverage, observed days and whether the panel is balanced."""
    expected = (dates.panel_end - dates.panel_start).days + 1
    per = panel.groupBy("panel_id", "series").agg(
        F.count_distinct("date").alias("grid_days"),
        F.count_if("source_row_present").alias("source_days"),
        F.count_if(~F.col("structural_zero") & ~F.col("disruption")).alias("expected_source_days"),
        (F.count_if("ordinary_missing") == 0).alias("fully_observed"),
    )
    w = Window.partitionBy("panel_id")
    return per.withColumn(
        "balanced", F.bool_and(F.col("grid_days") == F.lit(expected)).over(w)
    ).select("panel_id", "series", "grid_days", "source_days", "expected_source_days", "balanced", "fully_observed")


def source_coverage(tables: dict) -> DataFrame:
    """First and last day, rows, columns and NULL cells of each raw table.

    ``tables`` maps a source name to ``(DataFrame, date column expression)``.
    One aggregate per table, then a union of single rows.
    """
    out = None
    for name, (df, date_expr) in tables.items():
        row = df.agg(
            F.min(date_expr).alias("first_date"),
            F.max(date_expr).alias("last_date"),
            F.count(F.lit(1)).alias("rows"),
            sum(F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns).alias("missing_cells"),
        ).select(
            F.lit(name).alias("source"),
            "first_date",
            "last_date",
            "rows",
            F.lit(len(df.columns)).alias("columns"),
            F.col("missing_cells").cast("long").alias("missing_cells"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def scale_summary(panel: DataFrame, measures=("n", "nusers", "fake_merged")) -> DataFrame:
    """Exact median, mean and maximum of each measure per series before treatment."""
    rows = panel.where((F.col("period") == "pretreatment") & ~F.col("disruption"))
    long = rows.select(
        "panel_id",
        "series",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in measures])).alias("e"),
    ).select("panel_id", "series", "e.measure", "e.x")
    return long.groupBy("panel_id", "series", "measure").agg(
        F.count("x").alias("values"),
        F.median("x").alias("median"),
        F.avg("x").alias("mean"),
        F.max("x").alias("max"),
    )


def days_of_period(periods: DataFrame, name: str) -> DataFrame:
    """The dates of one named period, both ends included."""
    return (
        periods.where(F.col("period") == name)
        .select(_day_sequence(F.col("start_date"), F.col("end_date")).alias("date"))
        .distinct()
    )


# Reference SQL (DuckDB dialect) of the disrupted target dates over the raw
# ``collection_outages`` view, for the default panel calendar.
TARGET_DATE_EXCLUSIONS_SQL = """
WITH clipped AS (
    SELECT level,
           greatest(start_date, DATE '2019-11-30') AS s,
           least(end_date, DATE '2021-05-06') AS e
    FROM collection_outages
    WHERE level IN ('ha', 'ma', 'la')
),
days AS (
    SELECT DISTINCT level, CAST(d AS DATE) AS date
    FROM clipped, unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
    WHERE s <= e
)
SELECT date, list_sort(list(level)) AS levels
FROM days
GROUP BY date
"""
