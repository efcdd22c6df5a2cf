"""Overlapping group aggregates to mutually exclusive daily series.

The aggregates overlap: B contains A and D, and every level total
contains B, F, nfns and a suspended population that has no row of its own.
Set algebra on the measures recovers the exclusive parts. It is written as
signed sums over a small coefficient table, evaluated per
``(panel_id, date, level)`` in one grouped pass, so adding a part or a
grouping changes data, not code. Panels are independent and every
operator keys on ``panel_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpane.functions.columns import lit_date, safe_div
from counterpane.settings import KNOWN_GROUPINGS, LEVELS, MEASURES, SERIES_GROUPINGS, StudyDates

# Signed coefficients of the derived parts: residual = B - A - D,
# suspended = level total - B - F - nfns.
SET_COEFFICIENTS = {
    "residual": {"B": 1.0, "A": -1.0, "D": -1.0},
    "suspended": {"total": 1.0, "B": -1.0, "F": -1.0, "nfns": -1.0},
}

VALID_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
STATS = ("total", "avg")


def _parsed_date():
    text = F.col("date")
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date")
    return F.when(text.rlike(VALID_DATE), parsed)


def ingest_aggregates(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate raw aggregate rows.

    Returns ``(clean, quarantine)``. Clean rows have a real calendar date
    written exactly ``yyyy-MM-dd`` and a statistic that lower-cases to
    ``total`` or ``avg``; repeated rows are kept for summing. Rejected rows
    keep their raw date text and a reason.
    """
    staged = raw.withColumns({"parsed_date": _parsed_date(), "stat_lc": F.lower(F.col("stat"))})
    reason = F.when(F.col("parsed_date").isNull(), F.lit("bad_date")).when(
        ~F.col("stat_lc").isin(*STATS) | F.col("stat_lc").isNull(), F.lit("bad_stat")
    )
    staged = staged.withColumn("reason", reason)
    clean = staged.where(F.col("reason").isNull()).select(
        "panel_id",
        F.col("parsed_date").alias("date"),
        "group",
        F.col("stat_lc").alias("stat"),
        *MEASURES,
    )
    quarantine = staged.where(F.col("reason").isNotNull()).select(
        "panel_id", F.col("date").alias("raw_date"), "group", "stat", "reason", *MEASURES
    )
    return clean, quarantine


def split_group_key(df: DataFrame) -> DataFrame:
    """Add ``grouping``, ``level`` and ``series`` from the raw group key.

    ``ha``/``ma``/``la`` are level totals (grouping ``total``); a key
    ``<grouping>_<level>`` splits on its last underscore. Keys of neither
    form get NULL grouping and level.
    """
    g = F.col("group")
    level_alt = "|".join(LEVELS)
    grouping_alt = "|".join(KNOWN_GROUPINGS)
    is_total = g.isin(*LEVELS)
    is_split = g.rlike(f"^({grouping_alt})_({level_alt})$")
    grouping = F.when(is_total, F.lit("total")).when(is_split, F.regexp_extract(g, r"^(.*)_([a-z]+)$", 1))
    level = F.when(is_total, g).when(is_split, F.regexp_extract(g, r"^(.*)_([a-z]+)$", 2))
    return df.withColumns({"grouping": grouping, "level": level}).withColumn(
        "series", F.concat_ws("_", "grouping", "level")
    )


def aggregate_cells(clean: DataFrame) -> DataFrame:
    """Sum repeated rows per panel, day, group and statistic.

    Each measure is the sum of its non-NULL values, 0 when all are NULL.
    Rows whose group key is not one of the eighteen known keys are left
    out here (``aggregate_key_check`` reports them).
    """
    summed = clean.groupBy("panel_id", "date", "group", "stat").agg(
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in MEASURES]
    )
    return (
        split_group_key(summed)
        .where(F.col("grouping").isNotNull())
        .select("panel_id", "date", "stat", "grouping", "level", "series", *MEASURES)
    )


def _cell_grid():
    return F.array(
        *[
            F.struct(F.lit(g).alias("grouping"), F.lit(lv).alias("level"))
            for g in ("total",) + KNOWN_GROUPINGS
            for lv in LEVELS
        ]
    )


def complete_levels(cells: DataFrame) -> DataFrame:
    """All eighteen grouping x level cells for every panel day and statistic.

    Present cells keep their measures; absent ones get zeros and
    ``added = true``. The grid is generated by exploding a fixed
    eighteen-element array per key, then left-joined to the cells.
    """
    keys = cells.select("panel_id", "date", "stat").distinct()
    grid = keys.select("panel_id", "date", "stat", F.explode(_cell_grid()).alias("c")).select(
        "panel_id", "date", "stat", "c.grouping", "c.level"
    )
    present = cells.select("panel_id", "date", "stat", "grouping", "level", F.lit(True).alias("_present"), *MEASURES)
    joined = grid.join(present, ["panel_id", "date", "stat", "grouping", "level"], "left")
    return joined.select(
        "panel_id",
        "date",
        "stat",
        "grouping",
        "level",
        F.col("_present").isNull().alias("added"),
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in MEASURES],
    )


def signed_parts(complete: DataFrame, measures=MEASURES, parts=("residual", "suspended")) -> DataFrame:
    """Wide signed sums per ``(panel_id, date, stat, level)``: ``<part>__<measure>``."""
    aggs = []
    for part in parts:
        coefs = SET_COEFFICIENTS[part]
        coef = F.lit(0.0)
        for grouping, c in coefs.items():
            coef = F.when(F.col("grouping") == grouping, F.lit(c)).otherwise(coef)
        for m in measures:
            aggs.append(F.sum(coef * F.col(m)).alias(f"{part}__{m}"))
    return complete.groupBy("panel_id", "date", "stat", "level").agg(*aggs)


def _long_parts(wide: DataFrame, part: str, measures, value_name: str) -> DataFrame:
    entries = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(f"{part}__{m}").alias(value_name)) for m in measures]
    )
    return wide.select("panel_id", "date", "level", F.explode(entries).alias("e")).select(
        "panel_id", "date", "level", "e.*"
    )


def subtract_subsets(complete: DataFrame, measures=MEASURES) -> DataFrame:
    """B less its sub-groups A and D, per panel, day, level and measure.

    Negative results are kept and flagged: they mean the sub-groups overlap
    more than the subtraction assumes.
    """
    wide = signed_parts(complete.where(F.col("stat") == "total"), measures, ("residual",))
    return _long_parts(wide, "residual", measures, "residual").withColumn("negative", F.col("residual") < 0)


def complement_suspended(complete: DataFrame, measures=MEASURES) -> DataFrame:
    """Suspended activity: level total less B, F and nfns, for every date."""
    wide = signed_parts(complete.where(F.col("stat") == "total"), measures, ("suspended",))
    return _long_parts(wide, "suspended", measures, "suspended")


def average_cells(clean: DataFrame) -> DataFrame:
    """Per-user averages by panel, day, grouping and level; repeated rows are averaged, not summed."""
    means = clean.where(F.col("stat") == "avg").groupBy("panel_id", "date", "group").agg(*[F.avg(m).alias(m) for m in MEASURES])
    return split_group_key(means).where(F.col("grouping").isNotNull()).select("panel_id", "date", "grouping", "level", *MEASURES)


def residual_averages(complete: DataFrame, averages: DataFrame, measures=MEASURES) -> DataFrame:
    """Per-user averages of the B residual and of the suspended group.

    ``averages`` comes from ``average_cells``. A part has no average on days on which
    the average of one of its groups with users is absent.

    ``avg`` rows are totals divided by users, so ``avg x users`` restores a
    total. The derived average of a part is the signed sum of
    ``avg_g * users_g`` over the signed sum of ``users_g``, with users
    taken from the ``total`` rows; NULL when the part has no users.
    """
    totals = complete.where(F.col("stat") == "total").select(
        "panel_id", "date", "grouping", "level", F.col("nusers").alias("_users")
    )
    avgs = totals.join(averages, ["panel_id", "date", "grouping", "level"], "left")
    aggs = []
    for part, coefs in SET_COEFFICIENTS.items():
        coef = F.lit(0.0)
        for grouping, c in coefs.items():
            coef = F.when(F.col("grouping") == grouping, F.lit(c)).otherwise(coef)
        aggs.append(F.sum(coef * F.col("_users")).alias(f"{part}__users"))
        for m in measures:
            absent = (coef != 0) & (F.col("_users") != 0) & F.col(m).isNull()
            aggs.append(F.when(~F.bool_or(absent), F.sum(coef * F.coalesce(F.col(m), F.lit(0.0)) * F.col("_users"))).alias(f"{part}__{m}"))
    wide = avgs.groupBy("panel_id", "date", "level").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(part).alias("part"),
                F.lit(m).alias("measure"),
                F.col(f"{part}__users").alias("users"),
                F.when(F.col(f"{part}__users") != 0, safe_div(F.col(f"{part}__{m}"), F.col(f"{part}__users"))).alias(
                    "average"
                ),
            )
            for part in SET_COEFFICIENTS
            for m in measures
        ]
    )
    return wide.select("panel_id", "date", "level", F.explode(entries).alias("e")).select(
        "panel_id", "date", "level", "e.*"
    )


def exclusive_series(
    complete: DataFrame, dates: StudyDates = StudyDates(), stat: str = "total", measures=MEASURES
) -> DataFrame:
    """The fifteen exclusive series per panel and day.

    A, D, F and nfns come straight from the completed cells; the suspended
    complement is emitted only before the treated-start date, after which
    that population is gone. The B residual is not a series.
    """
    base = complete.where(F.col("stat") == stat)
    known = base.where(F.col("grouping").isin("A", "D", "F", "nfns")).select(
        "panel_id", "date", "grouping", "level", *measures
    )
    wide = signed_parts(base.where(F.col("date") < lit_date(dates.treated_start)), measures, ("suspended",))
    suspended = wide.select(
        "panel_id",
        "date",
        F.lit("suspended").alias("grouping"),
        "level",
        *[F.col(f"suspended__{m}").alias(m) for m in measures],
    )
    out = known.unionByName(suspended)
    return out.select(
        "panel_id", "date", "grouping", "level", F.concat_ws("_", "grouping", "level").alias("series"), *measures
    )


def negative_residual_check(complete: DataFrame, measures=("n", "nusers", "fake_merged", "not_fake")) -> DataFrame:
    """Panel days where a derived part is negative, for the key measures."""
    wide = signed_parts(complete.where(F.col("stat") == "total"), measures)
    entries = F.array(
        *[
            F.struct(F.lit(part).alias("part"), F.lit(m).alias("measure"), F.col(f"{part}__{m}").alias("value"))
            for part in ("residual", "suspended")
            for m in measures
        ]
    )
    return (
        wide.select("panel_id", "date", "level", F.explode(entries).alias("e"))
        .select("panel_id", "date", "level", "e.*")
        .where(F.col("value") < 0)
    )


def series_cohorts(series: DataFrame) -> DataFrame:
    """Named cohorts of the series: by grouping, level, series, treated, untreated, all.

    ``series`` holds one row per series with its ``grouping`` and
    ``level`` (the distinct series of the exclusive table); each series
    expands into its five memberships.
    """
    treated = F.col("grouping") == "suspended"
    names = F.array(
        F.concat(F.lit("grouping="), F.col("grouping")),
        F.concat(F.lit("level="), F.col("level")),
        F.concat(F.lit("series="), F.col("series")),
        F.when(treated, F.lit("treated")).otherwise(F.lit("untreated")),
        F.lit("all"),
    )
    return (
        series.select("series", "grouping", "level")
        .distinct()
        .select(F.explode(names).alias("cohort"), "series", "grouping", "level", treated.alias("treated"))
    )


def _expected_keys():
    groups = list(LEVELS) + [f"{g}_{lv}" for g in KNOWN_GROUPINGS for lv in LEVELS]
    return F.array(*[F.struct(F.lit(g).alias("group"), F.lit(s).alias("stat")) for g in groups for s in STATS])


def aggregate_key_check(clean: DataFrame, dates: StudyDates = StudyDates()) -> DataFrame:
    """Keys that repeat, are absent, or name an unknown group.

    Expected keys per panel are every panel date x the eighteen groups x
    both statistics, generated by exploding a date sequence and a fixed
    key array per panel, then anti-joined to the keys that occur.
    """
    counts = clean.groupBy("panel_id", "date", "group", "stat").agg(F.count(F.lit(1)).alias("rows"))
    known = F.col("group").isin(*(list(LEVELS) + [f"{g}_{lv}" for g in KNOWN_GROUPINGS for lv in LEVELS]))
    repeated = counts.where(known & (F.col("rows") > 1)).withColumn("issue", F.lit("repeated"))
    unknown = counts.where(~known).withColumn("issue", F.lit("unknown_group"))
    in_window = (F.col("date") >= lit_date(dates.panel_start)) & (F.col("date") <= lit_date(dates.panel_end))
    expected = (
        clean.select("panel_id")
        .distinct()
        .select(
            "panel_id",
            F.explode(F.sequence(lit_date(dates.panel_start), lit_date(dates.panel_end), F.expr("interval 1 day"))).alias(
                "date"
            ),
        )
        .select("panel_id", "date", F.explode(_expected_keys()).alias("k"))
        .select("panel_id", "date", "k.group", "k.stat")
    )
    absent = (
        expected.join(counts.where(known & in_window), ["panel_id", "date", "group", "stat"], "left_anti")
        .withColumn("rows", F.lit(0).cast("long"))
        .withColumn("issue", F.lit("absent"))
    )
    cols = ["panel_id", "date", "group", "stat", "issue", "rows"]
    return repeated.select(cols).unionByName(unknown.select(cols)).unionByName(absent.select(cols))


def series_grouping_order() -> list[str]:
    return list(SERIES_GROUPINGS)
