"""News documents: normalise, tag, keep the US context and aggregate by day.

The whole chain is one lazy plan: a pruned, range-filtered scan, a
de-duplication shuffle on the record id, narrow projections for the tags,
and one partial/final aggregate per day. Per-day groups are combined
map-side, so a hot day or a dominant outlet never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpane.functions.columns import date_spine, safe_div, try_double
from counterpane.settings import DocumentRules, StudyDates
from counterpane.sources.tables import scan_partitions

# Documents whose US context comes from a location entry of type 1-5 whose
# country field is exactly US.
US_LOCATION_PATTERN = r"(^|;)[1-5]#[^#;]*#US(#|;|$)"
# Character offsets appended to packed names, e.g. "Red Party,3241".
OFFSET_PATTERN = r",\d+"


def row_hash(columns: list[str]) -> Column:
    """A hash of the columns that also tells nulls from values."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def _strip_offsets(c: Column) -> Column:
    return F.regexp_replace(F.coalesce(c, F.lit("")), OFFSET_PATTERN, "")


def web_documents(raw: DataFrame, dates: StudyDates = StudyDates(), rules: DocumentRules = DocumentRules()) -> DataFrame:
    """Deliveries of web news in the load-day window, as they came."""
    docs = scan_partitions(raw, dates.feed_start, dates.feed_end).where(F.col("source_collection") == 1)
    if not rules.include_translated:
        docs = docs.where(F.coalesce(F.col("translation_info"), F.lit("")) == "")
    return docs


def first_loaded(docs: DataFrame) -> DataFrame:
    """One row per record: that of the earliest load day, ties by the other columns in table order."""
    rest = [c for c in docs.columns if c not in ("gkg_record_id", "partition_date")]
    first = docs.groupBy("gkg_record_id").agg(F.min(F.struct("partition_date", *rest)).alias("d"))
    return first.select("gkg_record_id", "d.*")


def normalize_documents(
    raw: DataFrame,
    dates: StudyDates = StudyDates(),
    rules: DocumentRules = DocumentRules(),
    keep_partition: bool = False,
    keep_delivery: bool = False,
) -> DataFrame:
    """Scan the load-day window and normalise each delivered document once.

    Keeps web news (collection 1) and, unless ``include_translated``,
    untranslated rows. A record id delivered several times yields one row,
    the earliest delivery by ``(date_added, partition_date)``; ties are settled by a hash of the row, which
    ``keep_delivery`` returns with both in column ``delivery``.
    """
    docs = web_documents(raw, dates, rules)
    content = ["source_name", "v2_tone", "v2_themes", "v2_persons", "v2_organizations", "v2_locations"]
    order = ["date_added", "partition_date", row_hash(content).alias("tie")]
    first = docs.groupBy("gkg_record_id").agg(F.min(F.struct(*order, *content)).alias("d")).select("gkg_record_id", "d.*")
    cols = [
        "gkg_record_id",
        F.col("partition_date").alias("date"),
        F.when(F.coalesce(F.col("source_name"), F.lit("")) == "", F.lit("unknown"))
        .otherwise(F.col("source_name"))
        .alias("source"),
        try_double(F.get(F.split(F.col("v2_tone"), ","), 0)).alias("tone"),
        F.concat(F.lit(";"), F.upper(_strip_offsets(F.col("v2_themes"))), F.lit(";")).alias("themes"),
        F.lower(_strip_offsets(F.col("v2_persons"))).alias("persons"),
        F.lower(_strip_offsets(F.col("v2_organizations"))).alias("organizations"),
        F.coalesce(F.col("v2_locations"), F.lit("")).alias("locations"),
    ]
    if keep_partition:
        cols.append("partition_date")
    if keep_delivery:
        cols.append(F.struct("date_added", "partition_date", "tie").alias("delivery"))
    return first.select(*cols)


def _any_substring(c: Column, phrases) -> Column:
    out = F.lit(False)
    for p in phrases:
        out = out | c.contains(p)
    return out


def _any_token(themes: Column, tokens) -> Column:
    out = F.lit(False)
    for t in tokens:
        out = out | themes.contains(f";{t};")
    return out


def tag_documents(docs: DataFrame, rules: DocumentRules = DocumentRules()) -> DataFrame:
    """Add the primitive and topic flags of every normalised document."""
    themes, persons, orgs = F.col("themes"), F.col("persons"), F.col("organizations")
    election = themes.contains(f";{rules.election_theme};")
    actor_cols = {
        name: _any_substring(persons, phrases) for name, phrases in rules.actors.items()
    }
    party_cols = {
        name: _any_substring(orgs, phrases) for name, phrases in rules.parties.items()
    }
    all_actor_phrases = [p for ps in rules.actors.values() for p in ps]
    topics = {
        "election": election,
        "administration": election
        & (_any_substring(orgs, rules.election_bodies) | _any_token(themes, rules.administration_themes)),
        "litigation": election & (_any_substring(orgs, rules.courts) | _any_token(themes, rules.litigation_themes)),
        "integrity_security": election
        & (_any_token(themes, rules.integrity_themes) | _any_substring(orgs, rules.voting_vendors)),
        "technology": election & _any_substring(orgs, rules.voting_vendors),
        "mobilization": election
        & (_any_token(themes, rules.conflict_themes) | _any_substring(orgs, rules.extremist_groups)),
        "platform": election & (_any_token(themes, rules.media_themes) | _any_substring(orgs, rules.platforms)),
    }
    out = docs.withColumns(
        {
            "is_election": election,
            "has_us_location": F.col("locations").rlike(US_LOCATION_PATTERN),
            "mentions_actor": _any_substring(persons, all_actor_phrases),
            "mentions_institution": _any_substring(orgs, rules.institutions),
        }
    )
    out = out.withColumns({f"topic_{k}": v for k, v in topics.items()})
    out = out.withColumns({f"actor_{k}": v for k, v in {**actor_cols, **party_cols}.items()})
    return out


def topic_names() -> list[str]:
    return ["election", "administration", "litigation", "integrity_security", "technology", "mobilization", "platform"]


def actor_names(rules: DocumentRules = DocumentRules()) -> list[str]:
    return list(rules.actors) + list(rules.parties)


def us_context(tagged: DataFrame) -> DataFrame:
    """Documents with a US location, a tracked actor or a tracked institution."""
    return tagged.where(F.col("has_us_location") | F.col("mentions_actor") | F.col("mentions_institution"))


def us_context_documents(docs: DataFrame, rules: DocumentRules = DocumentRules()) -> DataFrame:
    """Normalised documents in a US context with their context reasons."""
    return us_context(tag_documents(docs, rules)).select(
        "gkg_record_id",
        "date",
        "source",
        "tone",
        "is_election",
        "has_us_location",
        "mentions_actor",
        "mentions_institution",
    )


def daily_document_aggregates(
    context_docs: DataFrame, rules: DocumentRules = DocumentRules(), source_rsd: float = 0.01
) -> DataFrame:
    """All daily document metrics in one grouped pass (days with documents only).

    Distinct outlets use HyperLogLog++ with relative SD ``source_rsd``;
    its sketches merge map-side, so a dominant outlet does not skew the
    shuffle.
    """
    tone = F.col("tone")
    aggs = [
        F.count(F.lit(1)).alias("us_document_count"),
        F.approx_count_distinct("source", source_rsd).alias("us_source_count"),
        F.avg(tone).alias("us_mean_tone"),
        F.stddev_samp(tone).alias("us_tone_sd"),
        safe_div(F.count_if(tone < 0), F.count(tone)).alias("us_negative_share"),
        safe_div(F.count_if(tone > 0), F.count(tone)).alias("us_positive_share"),
    ]
    for t in topic_names():
        flag = F.col(f"topic_{t}")
        prefix = "election" if t == "election" else f"election_{t}"
        aggs += [
            F.count_if(flag).alias(f"{prefix}_document_count"),
            safe_div(F.count_if(flag), F.count(F.lit(1))).alias(f"{prefix}_share"),
            F.approx_count_distinct(F.when(flag, F.col("source")), source_rsd).alias(f"{prefix}_source_count"),
            F.avg(F.when(flag, tone)).alias(f"{prefix}_tone"),
            F.avg(F.when(flag & (tone < 0), -tone)).alias(f"{prefix}_negative_intensity"),
        ]
    for a in actor_names(rules):
        for scope, flag in (("any", F.col(f"actor_{a}")), ("election", F.col(f"actor_{a}") & F.col("is_election"))):
            aggs += [
                F.count_if(flag).alias(f"{a}_{scope}_document_count"),
                safe_div(F.count_if(flag), F.count(F.lit(1))).alias(f"{a}_{scope}_share"),
                F.avg(F.when(flag, tone)).alias(f"{a}_{scope}_mean_tone"),
            ]
    return context_docs.groupBy("date").agg(*aggs)


# Columns that are 0, not NULL, on a calendar day without documents.
ZERO_ON_EMPTY_DAY = ("us_document_count", "us_source_count", "us_negative_share", "us_positive_share")


def fill_calendar(daily: DataFrame, spark, start, end, zero_cols=ZERO_ON_EMPTY_DAY) -> DataFrame:
    """Left-join daily rows onto a complete calendar, zero-filling some columns."""
    spine = date_spine(spark, start, end)
    joined = spine.join(daily, "date", "left")
    return joined.select(
        "date",
        *[
            (F.coalesce(F.col(c), F.lit(0)).cast(daily.schema[c].dataType).alias(c) if c in zero_cols else F.col(c))
            for c in daily.columns
            if c != "date"
        ],
    )


def document_daily_table(
    raw: DataFrame,
    spark,
    dates: StudyDates = StudyDates(),
    rules: DocumentRules = DocumentRules(),
) -> DataFrame:
    """The complete daily document covariate table (65 metrics per day)."""
    tagged = us_context(tag_documents(normalize_documents(raw, dates, rules), rules))
    daily = daily_document_aggregates(tagged, rules)
    return fill_calendar(daily, spark, dates.feed_start, dates.feed_end)


def document_daily_metrics(daily_table: DataFrame) -> DataFrame:
    """Volume and tone of US-context documents, overall and on the election theme."""
    return daily_table.select(
        "date",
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


def document_source_reach(context_docs: DataFrame, spark, dates: StudyDates = StudyDates()) -> DataFrame:
    """Distinct outlets per day, overall and on the election theme, counted exactly.

    Documents are first reduced to one row per day and outlet, so an outlet
    with most documents weighs no more than others in the second step. A day without
    documents has 0 outlets and no election count.
    """
    outlets = context_docs.groupBy("date", "source").agg(F.bool_or("is_election").alias("election"))
    daily = outlets.groupBy("date").agg(
        F.count(F.lit(1)).alias("us_source_count"), F.count_if("election").alias("election_source_count")
    )
    return fill_calendar(daily, spark, dates.feed_start, dates.feed_end, ("us_source_count",))


def actor_daily_metrics(daily_table: DataFrame, rules: DocumentRules = DocumentRules()) -> DataFrame:
    """Long table of actor mentions: one row per day, actor and scope."""
    entries = []
    for a in actor_names(rules):
        for scope in ("any", "election"):
            entries.append(
                F.struct(
                    F.lit(a).alias("actor"),
                    F.lit(scope).alias("scope"),
                    F.col(f"{a}_{scope}_document_count").alias("document_count"),
                    F.col(f"{a}_{scope}_share").alias("share"),
                    F.col(f"{a}_{scope}_mean_tone").alias("mean_tone"),
                )
            )
    return daily_table.select("date", F.explode(F.array(*entries)).alias("e")).select("date", "e.*")


def election_topic_daily(daily_table: DataFrame) -> DataFrame:
    """Long table of the seven election topics: one row per day and topic.

    ``document_count`` is NULL on days without any US-context document.
    """
    entries = []
    for t in topic_names():
        prefix = "election" if t == "election" else f"election_{t}"
        entries.append(
            F.struct(
                F.lit(t).alias("topic"),
                F.col(f"{prefix}_document_count").alias("document_count"),
                F.col(f"{prefix}_share").alias("share"),
                F.col(f"{prefix}_source_count").alias("source_count"),
                F.col(f"{prefix}_tone").alias("tone"),
                F.col(f"{prefix}_negative_intensity").alias("negative_intensity"),
            )
        )
    return daily_table.select("date", F.explode(F.array(*entries)).alias("e")).select("date", "e.*")


def source_daily_volume(context_docs: DataFrame) -> DataFrame:
    """Documents per outlet and day, their share of the day and the outlet's rank.

    The per-(date, source) aggregate is combined map-side; the day totals
    and dense ranks are windows over one day's outlets, which are at most
    the number of distinct outlets, never the number of documents.
    """
    per = context_docs.groupBy("date", "source").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("is_election")).alias("election_documents"),
    )
    from pyspark.sql import Window

    day = Window.partitionBy("date")
    return per.select(
        "date",
        "source",
        "documents",
        safe_div(F.col("documents"), F.sum("documents").over(day)).alias("day_share"),
        "election_documents",
        F.dense_rank().over(day.orderBy(F.desc("documents"))).cast("int").alias("rank_in_day"),
    )


def document_quarantine(raw: DataFrame, dates: StudyDates = StudyDates()) -> DataFrame:
    """Raw rows that normalisation drops or silently repairs, one reason each.

    Reasons in priority order: a repeated delivery of an id, an unusable
    tone, a missing outlet, an empty theme list. ``occurrences`` counts the
    rows sharing the id and the reason.
    """
    from pyspark.sql import Window

    rows = scan_partitions(raw, dates.feed_start, dates.feed_end)
    order = Window.partitionBy("gkg_record_id").orderBy("date_added", "partition_date")
    tone_text = F.get(F.split(F.col("v2_tone"), ","), 0)
    reason = (
        F.when(F.row_number().over(order) > 1, F.lit("repeated_delivery"))
        .when(try_double(tone_text).isNull(), F.lit("bad_tone"))
        .when(F.coalesce(F.col("source_name"), F.lit("")) == "", F.lit("missing_source"))
        .when(F.coalesce(F.col("v2_themes"), F.lit("")) == "", F.lit("empty_themes"))
    )
    flagged = rows.select("gkg_record_id", "partition_date", reason.alias("reason")).where(F.col("reason").isNotNull())
    return flagged.groupBy("gkg_record_id", "reason").agg(
        F.min("partition_date").alias("partition_date"), F.count(F.lit(1)).alias("occurrences")
    ).select("gkg_record_id", "partition_date", "reason", "occurrences")


def late_document_audit(raw: DataFrame) -> DataFrame:
    """Per load day: documents, those published on earlier days and the largest delay."""
    distinct = raw.groupBy("gkg_record_id").agg(
        F.min(F.struct("partition_date", "date_added")).alias("d")
    ).select("d.partition_date", F.to_date("d.date_added").alias("published"))
    delay = F.datediff("partition_date", "published")
    return distinct.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(delay > 0).alias("late_documents"),
        F.coalesce(F.max(F.when(delay > 0, delay)), F.lit(0)).cast("int").alias("max_delay_days"),
    ).withColumn("late_share", safe_div(F.col("late_documents"), F.col("documents")))
