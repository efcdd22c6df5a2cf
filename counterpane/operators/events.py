"""Coded events: normalise, credit to the event day and aggregate by day.

As for documents, this is a single lazy plan: a range-filtered scan, one
de-duplication shuffle on the event id and one partial/final aggregate by
event day. Skewed root codes and countries only change the size of
conditional sums, not the grouping key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpane.functions.columns import date_spine, lit_date, safe_div
from counterpane.operators.documents import fill_calendar
from counterpane.settings import EventRules, StudyDates
from counterpane.sources.tables import scan_partitions


def _yyyymmdd(d) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def normalize_events(
    raw: DataFrame,
    dates: StudyDates = StudyDates(),
    rules: EventRules = EventRules(),
    keep_partition: bool = False,
    keep_delivery: bool = False,
) -> DataFrame:
    """Keep US events loaded and dated inside the window, once per event id.

    Both the load day and the event day must fall in the window; the event
    day bound is compared on the raw integer so the predicate reaches the
    parquet reader. A repeated delivery keeps its earliest load, then the lowest
    values in column order; ``keep_delivery`` returns what was compared in column ``delivery``.
    """
    rows = scan_partitions(raw, dates.feed_start, dates.feed_end).where(
        (F.col("sql_date") >= _yyyymmdd(dates.feed_start))
        & (F.col("sql_date") <= _yyyymmdd(dates.feed_end))
        & (F.col("action_geo_country_code") == rules.country)
    )
    order = ["partition_date", "sql_date", "event_code", "event_root_code", "quad_class", "is_root_event", "num_mentions", "num_sources",
             "num_articles", "goldstein_scale", "avg_tone"]
    first = rows.groupBy("global_event_id").agg(F.min(F.struct(*order)).alias("delivery")).select("global_event_id", "delivery", "delivery.*")
    cols = [
        "global_event_id",
        F.try_to_timestamp(F.col("sql_date").cast("string"), F.lit("yyyyMMdd")).cast("date").alias("date"),
        F.lpad(F.col("event_root_code"), 2, "0").alias("root_code"),
        "quad_class",
        "is_root_event",
        *[F.coalesce(F.col(w).cast("double"), F.lit(0.0)).alias(w) for w in ("num_mentions", "num_sources", "num_articles")],
        "goldstein_scale",
        "avg_tone",
    ]
    if keep_partition:
        cols.append("partition_date")
    if keep_delivery:
        cols.append("delivery")
    return first.select(*cols)


def _weighted_mean(x: Column, w: Column, flag: Column | None = None) -> Column:
    cond = x.isNotNull() if flag is None else (flag & x.isNotNull())
    return F.try_divide(F.sum(F.when(cond, x * w)), F.sum(F.when(cond, w)))


def daily_event_aggregates(events: DataFrame, rules: EventRules = EventRules()) -> DataFrame:
    """All 53 daily event metrics in one grouped pass (days with events only)."""
    g, tone, m, a = F.col("goldstein_scale"), F.col("avg_tone"), F.col("num_mentions"), F.col("num_articles")
    root = F.col("is_root_event") == 1
    aggs = [
        F.count(F.lit(1)).alias("us_event_count"),
        F.count_if(root).alias("us_root_event_count"),
        F.sum(m).alias("us_event_mentions"),
        F.sum("num_sources").alias("us_event_source_mentions"),
        F.sum(a).alias("us_event_articles"),
        F.avg(g).alias("us_mean_goldstein"),
        _weighted_mean(g, m).alias("us_mention_weighted_goldstein"),
        F.avg(tone).alias("us_mean_event_tone"),
        _weighted_mean(tone, a).alias("us_article_weighted_event_tone"),
        safe_div(F.count_if(F.col("quad_class") == 3), F.count(F.lit(1))).alias("verbal_conflict_share"),
        safe_div(F.count_if(F.col("quad_class") == 4), F.count(F.lit(1))).alias("material_conflict_share"),
    ]
    code = F.col("root_code")
    for cat, rc in rules.categories.items():
        flag = code == rc
        aggs += [
            F.count_if(flag).alias(f"{cat}_event_count"),
            F.count_if(flag & root).alias(f"{cat}_root_event_count"),
            F.try_divide(F.sum(F.when(flag, a).otherwise(0.0)), F.sum(a)).alias(f"{cat}_article_share"),
            _weighted_mean(tone, a, flag).alias(f"{cat}_tone"),
        ]
    for fam, codes in rules.families.items():
        flag = code.isin(list(codes))
        aggs += [
            F.count_if(flag).alias(f"{fam}_event_count"),
            safe_div(F.count_if(flag), F.count(F.lit(1))).alias(f"{fam}_event_share"),
            _weighted_mean(g, m, flag).alias(f"{fam}_mention_weighted_goldstein"),
        ]
    return events.groupBy("date").agg(*aggs)


# Event columns that are 0, not NULL, on a day without events.
EVENT_ZERO_ON_EMPTY_DAY = (
    "us_event_count",
    "us_root_event_count",
    "us_event_mentions",
    "us_event_source_mentions",
    "us_event_articles",
)


def event_daily_table(
    raw: DataFrame, spark, dates: StudyDates = StudyDates(), rules: EventRules = EventRules()
) -> DataFrame:
    """The complete daily event covariate table (53 metrics per day)."""
    daily = daily_event_aggregates(normalize_events(raw, dates, rules), rules)
    return fill_calendar(daily, spark, dates.feed_start, dates.feed_end, EVENT_ZERO_ON_EMPTY_DAY)


EVENT_DAILY_COLUMNS = (
    "date",
    "us_event_count",
    "us_root_event_count",
    "us_event_mentions",
    "us_event_source_mentions",
    "us_event_articles",
    "us_mean_goldstein",
    "us_mention_weighted_goldstein",
    "us_mean_event_tone",
    "us_article_weighted_event_tone",
    "verbal_conflict_share",
    "material_conflict_share",
)


def event_daily_metrics(daily_table: DataFrame) -> DataFrame:
    """Volume, weights, scores, tone and conflict shares of US events per day."""
    return daily_table.select(*EVENT_DAILY_COLUMNS)


def event_metric_vintages(raw: DataFrame, vintages: list[dt.date], dates: StudyDates = StudyDates(), rules: EventRules = EventRules()) -> DataFrame:
    """Daily event metrics as they were known on each vintage day, beside their final values.

    An event counts for a vintage once its first delivery was loaded. All vintages are
    aggregated in one pass: each event is credited to every vintage that knew it. One row per vintage, date up to the vintage, and metric.
    """
    events = normalize_events(raw, dates, rules, keep_partition=True)
    knew = F.filter(F.array(*map(lit_date, vintages)), lambda v: (v >= F.col("partition_date")) & (v >= F.col("date")))
    events = events.withColumn("vintage", F.explode(F.concat(knew, F.array(F.lit(None).cast("date")))))  # null: final
    daily = daily_event_aggregates(events.withColumn("date", F.struct("vintage", "date")), rules)
    metrics = EVENT_DAILY_COLUMNS[1:]
    daily = daily.select("date.*", F.struct(*[F.col(c).cast("double").alias(c) for c in metrics]).alias("m"))
    known, final = daily.withColumnRenamed("m", "known"), daily.where("vintage IS NULL").select("date", F.col("m").alias("final"))
    days = reduce(DataFrame.unionByName, [
        date_spine(raw.sparkSession, dates.feed_start, v).select(lit_date(v).alias("vintage"), "date") for v in vintages
    ])
    both = days.join(known, ["vintage", "date"], "left").join(final, "date", "left")
    empty = {c: F.lit(0.0 if c in EVENT_ZERO_ON_EMPTY_DAY else None).cast("double") for c in metrics}
    cells = [F.struct(F.lit(c).alias("metric"), *[F.coalesce(f"{x}.{c}", empty[c]).alias(x) for x in ("known", "final")]) for c in metrics]
    return both.select("vintage", "date", F.explode(F.array(*cells)).alias("c")).select("vintage", "date", "c.*")


def event_category_daily(daily_table: DataFrame, rules: EventRules = EventRules()) -> DataFrame:
    """Long table: one row per day and root-code category."""
    entries = [
        F.struct(
            F.lit(cat).alias("category"),
            F.lit(rc).alias("root_code"),
            F.col(f"{cat}_event_count").alias("event_count"),
            F.col(f"{cat}_root_event_count").alias("root_event_count"),
            F.col(f"{cat}_article_share").alias("article_share"),
            F.col(f"{cat}_tone").alias("tone"),
        )
        for cat, rc in rules.categories.items()
    ]
    return daily_table.select("date", F.explode(F.array(*entries)).alias("e")).select("date", "e.*")


def event_family_daily(daily_table: DataFrame, rules: EventRules = EventRules()) -> DataFrame:
    """Long table: one row per day and event family."""
    entries = [
        F.struct(
            F.lit(fam).alias("family"),
            F.col(f"{fam}_event_count").alias("event_count"),
            F.col(f"{fam}_event_share").alias("event_share"),
            F.col(f"{fam}_mention_weighted_goldstein").alias("mention_weighted_goldstein"),
        )
        for fam in rules.families
    ]
    return daily_table.select("date", F.explode(F.array(*entries)).alias("e")).select("date", "e.*")


def late_event_audit(events_with_load: DataFrame) -> DataFrame:
    """Per event day: events and how many arrived 1-7, 8-60 or over 60 days late."""
    delay = F.datediff("partition_date", "date")
    return events_with_load.groupBy("date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay == 0).alias("same_day"),
        F.count_if((delay >= 1) & (delay <= 7)).alias("late_1_7"),
        F.count_if((delay >= 8) & (delay <= 60)).alias("late_8_60"),
        F.count_if(delay > 60).alias("late_over_60"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


# Reference SQL (DuckDB dialect) of the late-arrival audit over the raw
# ``news_events`` view, for the default study window and country.
LATE_EVENT_AUDIT_SQL = """
WITH kept AS (
    SELECT global_event_id, partition_date, sql_date
    FROM news_events
    WHERE partition_date BETWEEN DATE '2019-11-30' AND DATE '2021-05-15'
      AND sql_date BETWEEN 20191130 AND 20210515
      AND action_geo_country_code = 'US'
),
first_load AS (
    SELECT global_event_id, partition_date, sql_date,
           row_number() OVER (PARTITION BY global_event_id ORDER BY partition_date, sql_date) AS r
    FROM kept
),
dated AS (
    SELECT partition_date, CAST(try_strptime(CAST(sql_date AS VARCHAR), '%Y%m%d') AS DATE) AS date
    FROM first_load WHERE r = 1
)
SELECT date,
       count(*) AS events,
       count(*) FILTER (WHERE date_diff('day', date, partition_date) = 0) AS same_day,
       count(*) FILTER (WHERE date_diff('day', date, partition_date) BETWEEN 1 AND 7) AS late_1_7,
       count(*) FILTER (WHERE date_diff('day', date, partition_date) BETWEEN 8 AND 60) AS late_8_60,
       count(*) FILTER (WHERE date_diff('day', date, partition_date) > 60) AS late_over_60,
       CAST(max(date_diff('day', date, partition_date)) AS INTEGER) AS max_delay_days
FROM dated
GROUP BY date
"""
