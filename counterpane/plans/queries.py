"""Named queries of the study, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as
``<name>.parquet``. Every function reads whole tables, runs the study with
its default parameters and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import os as _os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterpane.operators import documents as docs_ops
from counterpane.operators import events as event_ops
from counterpane.settings import DocumentRules, EventRules, StudyDates
from counterpane.sources.tables import read_table

DATES = StudyDates()
DOC_RULES = DocumentRules()
EVENT_RULES = EventRules()


# ---------------------------------------------------------------- documents
def document_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untranslated web-news documents in the window, once per record id."""
    return docs_ops.normalize_documents(read_table(spark, tables_dir, "news_docs"), DATES, DOC_RULES)


def us_context_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised documents with a US context and their context flags."""
    return docs_ops.us_context_documents(document_normalize(spark, tables_dir), DOC_RULES)


def _document_daily_table(spark, tables_dir):
    return docs_ops.document_daily_table(read_table(spark, tables_dir, "news_docs"), spark, DATES, DOC_RULES)


def document_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume and tone of US-context documents on a complete calendar."""
    return docs_ops.document_daily_metrics(_document_daily_table(spark, tables_dir))


def document_source_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct outlets per day, overall and on the election theme."""
    return docs_ops.document_source_reach(us_context_documents(spark, tables_dir), spark, DATES)


def actor_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mentions, share and tone of candidates and parties."""
    return docs_ops.actor_daily_metrics(_document_daily_table(spark, tables_dir), DOC_RULES)


def election_topic_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count, share, outlets, tone and negative intensity of seven election topics."""
    return docs_ops.election_topic_daily(_document_daily_table(spark, tables_dir))


def document_daily_covariates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 65-metric daily document table."""
    return _document_daily_table(spark, tables_dir)


def document_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw document rows that normalisation drops or repairs, with a reason.

    Writes the normalised documents and the quarantine side by side and
    returns the quarantine read back.
    """
    raw = read_table(spark, tables_dir, "news_docs")
    root = work_dir(spark, "document_quarantine")
    grouped_for(docs_ops.normalize_documents(raw, DATES, DOC_RULES), "date").write.partitionBy("date").parquet(_os.path.join(root, "documents"))
    docs_ops.document_quarantine(raw, DATES).write.parquet(_os.path.join(root, "quarantine"))
    return spark.read.parquet(_os.path.join(root, "quarantine")).select(
        "gkg_record_id", "partition_date", "reason", "occurrences"
    )


def late_document_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day, documents published on earlier days and the largest delay."""
    return docs_ops.late_document_audit(read_table(spark, tables_dir, "news_docs"))


def source_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US-context documents per outlet and day with share and dense rank."""
    tagged = docs_ops.us_context(docs_ops.tag_documents(document_normalize(spark, tables_dir), DOC_RULES))
    return docs_ops.source_daily_volume(tagged)


# ------------------------------------------------------------------- events
def event_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US events loaded and dated in the window, once per event id."""
    return event_ops.normalize_events(read_table(spark, tables_dir, "news_events"), DATES, EVENT_RULES)


def _event_daily_table(spark, tables_dir):
    return event_ops.event_daily_table(read_table(spark, tables_dir, "news_events"), spark, DATES, EVENT_RULES)


def event_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume, weights, scores, tone and conflict shares of US events."""
    return event_ops.event_daily_metrics(_event_daily_table(spark, tables_dir))


def event_category_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics of nine root-code categories."""
    return event_ops.event_category_daily(_event_daily_table(spark, tables_dir), EVENT_RULES)


def event_family_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics of the contentious and violent event families."""
    return event_ops.event_family_daily(_event_daily_table(spark, tables_dir), EVENT_RULES)


def event_metric_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily event metrics as known at each forecast fit end, beside their final values."""
    ends = sorted({*[start - _dt.timedelta(days=1) for start, _ in FOLDS.values()], DATES.fit_end})
    return event_ops.event_metric_vintages(read_table(spark, tables_dir, "news_events"), ends, DATES, EVENT_RULES)


def event_daily_covariates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 53-metric daily event table."""
    return _event_daily_table(spark, tables_dir)


def late_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day, how many US events arrived in later loads and how late."""
    ev = event_ops.normalize_events(read_table(spark, tables_dir, "news_events"), DATES, EVENT_RULES, keep_partition=True)
    return event_ops.late_event_audit(ev)


# ---------------------------------------------------------- group aggregates
from counterpane.functions.sizing import grouped_for, materialize, materialize_large, work_dir
from counterpane.operators import diagnostics as diag
from counterpane.operators import placebo, screening, synthetic
from counterpane.operators import groups as group_ops
from counterpane.operators import panel as panel_ops


def _clean_aggregates(spark, tables_dir):
    return group_ops.ingest_aggregates(read_table(spark, tables_dir, "group_aggregates"))[0]


def _complete(spark, tables_dir):
    return group_ops.complete_levels(group_ops.aggregate_cells(_clean_aggregates(spark, tables_dir)))


def aggregates_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated aggregate rows: parsed dates, lower-cased statistic, repeats kept.

    Rejected rows are written to a quarantine table with their raw date
    text and a reason.
    """
    clean, quarantine = group_ops.ingest_aggregates(read_table(spark, tables_dir, "group_aggregates"))
    quarantine.write.parquet(_os.path.join(work_dir(spark, "aggregates_ingest"), "quarantine"))
    return clean


def aggregates_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate rows rejected by validation, with the raw date text and a reason."""
    return group_ops.ingest_aggregates(read_table(spark, tables_dir, "group_aggregates"))[1]


def aggregate_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated aggregate rows summed, group keys split into grouping and level."""
    return group_ops.aggregate_cells(_clean_aggregates(spark, tables_dir))


def complete_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eighteen grouping x level cells per panel day and statistic."""
    return _complete(spark, tables_dir)


def subtract_subsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """B less A and D per panel, day, level and measure."""
    return group_ops.subtract_subsets(_complete(spark, tables_dir))


def complement_suspended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspended activity as the level total less every known group."""
    return group_ops.complement_suspended(_complete(spark, tables_dir))


def residual_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-weighted per-user averages of the B residual and the suspended group."""
    return group_ops.residual_averages(
        _complete(spark, tables_dir), group_ops.average_cells(_clean_aggregates(spark, tables_dir))
    )


def _exclusive(spark, tables_dir):
    return group_ops.exclusive_series(_complete(spark, tables_dir), DATES)


def exclusive_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen mutually exclusive daily series per panel."""
    return _exclusive(spark, tables_dir)


def negative_residual_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel days where a derived part is negative."""
    return group_ops.negative_residual_check(_complete(spark, tables_dir))


def series_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort memberships of the series present in the exclusive table."""
    return group_ops.series_cohorts(_exclusive(spark, tables_dir))


def aggregate_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated, absent and unknown aggregate keys before summing."""
    return group_ops.aggregate_key_check(_clean_aggregates(spark, tables_dir), DATES)


# -------------------------------------------------------------------- panel
def _panel(spark, tables_dir):
    return panel_ops.balanced_panel(
        _exclusive(spark, tables_dir),
        read_table(spark, tables_dir, "collection_outages"),
        read_table(spark, tables_dir, "study_periods"),
        DATES,
    )


def balanced_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete daily panel with status flags, written partitioned by panel and read back."""
    exclusive = _exclusive(spark, tables_dir)
    panel_ops.assert_unique(exclusive, ["panel_id", "date", "series"], "exclusive series")
    panel = panel_ops.balanced_panel(
        exclusive,
        read_table(spark, tables_dir, "collection_outages"),
        read_table(spark, tables_dir, "study_periods"),
        DATES,
    )
    path = work_dir(spark, "balanced_panel")
    panel.write.mode("errorifexists").partitionBy("panel_id").parquet(path)
    return spark.read.schema(panel.schema).parquet(path).select(*panel.columns)


def status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells by status per panel, period and level."""
    return panel_ops.status_summary(_panel(spark, tables_dir))


def balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar coverage and observed days per series."""
    return panel_ops.balance_check(_panel(spark, tables_dir), DATES)


def source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day, rows, columns and NULL cells of each raw feed."""
    docs = read_table(spark, tables_dir, "news_docs")
    events = read_table(spark, tables_dir, "news_events")
    aggs = read_table(spark, tables_dir, "group_aggregates")
    return panel_ops.source_coverage(
        {
            "news_docs": (docs, F.col("partition_date")),
            "news_events": (events, F.col("partition_date")),
            "group_aggregates": (aggs, group_ops._parsed_date()),
        }
    )


def scale_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, mean and maximum of volume, users and outcome per series before treatment."""
    return panel_ops.scale_summary(_panel(spark, tables_dir))


def target_date_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates disrupted in some series, which may not serve as forecast targets."""
    return panel_ops.target_date_exclusions(read_table(spark, tables_dir, "collection_outages"), DATES)


# -------------------------------------------------------------- diagnostics
def _rollup(spark, tables_dir):
    return diag.rollup_series(_panel(spark, tables_dir))


def rollup_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sums overall, by grouping and by level."""
    return _rollup(spark, tables_dir)


def relationship_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each series' outcome moves with volume and users before treatment."""
    return diag.relationship_summary(_panel(spark, tables_dir))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday mean and spread of the total outcome before treatment."""
    pre = panel_ops.days_of_period(read_table(spark, tables_dir, "study_periods"), "pretreatment")
    return diag.weekday_profile(_rollup(spark, tables_dir), pre)


def donor_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treated-versus-donor correlations in levels and weekly changes."""
    return diag.donor_correlations(_panel(spark, tables_dir), DATES)


def index_to_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome as a percentage of the series' own pre-treatment mean."""
    return diag.index_to_mean(_panel(spark, tables_dir), DATES).select("panel_id", "series", "date", "index")


def donor_average_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treated indexed path beside the mean of donor indexed paths, per level."""
    return diag.donor_average_path(diag.index_to_mean(_panel(spark, tables_dir), DATES))


def synthetic_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each suspended series beside the mix of untreated series that tracked it before treatment; writes the mix."""
    panel = _panel_cached(spark, tables_dir)
    path = work_dir(spark, "donor_weights")
    synthetic.donor_weights(diag.index_to_mean(panel, DATES), DATES).write.parquet(path)
    return synthetic.synthetic_control(panel, spark.read.parquet(path), DATES)


def theme_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the daily share of every news theme leads each panel's outcome before treatment."""
    raw = docs_ops.first_loaded(docs_ops.web_documents(read_table(spark, tables_dir, "news_docs"), DATES, DOC_RULES))
    normal = docs_ops.normalize_documents(raw, DATES, DOC_RULES)
    context = docs_ops.us_context(docs_ops.tag_documents(normal, DOC_RULES))
    overall = _rollup(spark, tables_dir).where("dimension = 'overall'").select("panel_id", "date", F.col("fake_merged").alias("y"))
    days = panel_ops.days_of_period(read_table(spark, tables_dir, "study_periods"), "pretreatment")
    return screening.theme_screening(context.select("date", "themes"), overall, days)


def placebo_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The effect estimate at the real start and at earlier ones, when nothing had happened."""
    days = (DATES.panel_end - DATES.rollout_start).days + 1
    starts = placebo.placebo_starts(DATES.panel_start, DATES.rollout_start, days)
    return placebo.placebo_effects(_panel(spark, tables_dir), DATES.rollout_start, starts, days)


def autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag 1, 7, 14 and 28 autocorrelation of every rollup member before treatment."""
    return diag.autocorrelation(_rollup(spark, tables_dir), DATES)


def rolling_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed level, spread and changes of the daily total outcome."""
    return diag.rolling_summary(_rollup(spark, tables_dir))


def local_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short-run waves of total and grouping outcomes."""
    return diag.local_waves(_rollup(spark, tables_dir))


def rolling_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing eight-week correlation of the treated grouping with each donor grouping."""
    return diag.rolling_correlation(_rollup(spark, tables_dir))


# --------------------------------------------------------------- covariates
from counterpane.operators import covariates as cov_ops


def _covariates(spark, tables_dir):
    doc_table = _document_daily_table(spark, tables_dir)
    ev_table = _event_daily_table(spark, tables_dir)
    long = cov_ops.covariate_features(
        docs_ops.document_daily_metrics(doc_table),
        docs_ops.actor_daily_metrics(doc_table, DOC_RULES),
        event_ops.event_daily_metrics(ev_table),
        event_ops.event_family_daily(ev_table, EVENT_RULES),
        event_ops.event_category_daily(ev_table, EVENT_RULES),
        DATES,
    )
    return materialize(long)


def covariate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily news and event metrics as a long table in four covariate blocks."""
    return _covariates(spark, tables_dir)


def _stabilized(spark, tables_dir):
    return cov_ops.stabilize_features(_covariates(spark, tables_dir))


def stabilize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Covariates with their variance-stabilising transform."""
    return _stabilized(spark, tables_dir)


def eligible_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Covariates with enough varying history before the fit end."""
    return cov_ops.eligible_features(_stabilized(spark, tables_dir), DATES.fit_end)


def block_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features, missing cells and observed days per covariate block."""
    return cov_ops.block_coverage(_covariates(spark, tables_dir))


def distribution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical centre and tail of eligible covariates before and after stabilising."""
    st = _stabilized(spark, tables_dir)
    return cov_ops.distribution_summary(st, cov_ops.eligible_features(st, DATES.fit_end), DATES)


def feature_redundancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearly collinear pairs of eligible covariates per block."""
    st = _stabilized(spark, tables_dir)
    return cov_ops.feature_redundancy(st, cov_ops.eligible_features(st, DATES.fit_end), DATES)


def _standardized(spark, tables_dir):
    st = _stabilized(spark, tables_dir)
    return cov_ops.standardize_features(st, cov_ops.eligible_features(st, DATES.fit_end), DATES.fit_end)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median-filled, z-scored eligible covariates fitted up to the fit end."""
    return _standardized(spark, tables_dir)


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend, holiday and cyclical calendar covariates."""
    return cov_ops.calendar_features(read_table(spark, tables_dir, "study_periods"))


def block_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five principal component scores per covariate block."""
    return cov_ops.block_pca(_standardized(spark, tables_dir), DATES.fit_end)[0]


def _covariate_lags(spark, tables_dir):
    return cov_ops.covariate_lags(cov_ops.block_pca(_standardized(spark, tables_dir), DATES.fit_end)[0])


def covariate_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lagged component scores that never use the same day."""
    return _covariate_lags(spark, tables_dir)


def lag_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lagged components against each other and the panel's total outcome."""
    y = diag.overall_outcome(_rollup(spark, tables_dir)).withColumnRenamed("x", "y")
    return cov_ops.lag_diagnostics(_covariate_lags(spark, tables_dir), y, DATES)


# ------------------------------------------------------ state and factors
import datetime as _dt
from counterpane.operators import reports as report_ops
from counterpane.operators import evaluation as eval_ops
from counterpane.operators import models as model_ops
from counterpane.operators import state as state_ops

# Validation folds of the study: fold -> (first, last) validation day.
FOLDS = {1: (_dt.date(2020, 9, 8), _dt.date(2021, 1, 5)), 2: (_dt.date(2020, 11, 7), _dt.date(2021, 1, 5))}


def _panel_cached(spark, tables_dir):
    return materialize(_panel(spark, tables_dir))


def smoothed_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shrunken logit outcome rate per series and day."""
    return state_ops.smoothed_rate(_panel(spark, tables_dir), DATES.fit_end)


def rolling_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 3-, 7- and 14-day least-squares slopes of the log outcome."""
    return state_ops.rolling_slope(state_ops.log_outcome(_panel(spark, tables_dir)))


def state_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen lag, mean, slope, spread and change features per series and day."""
    return state_ops.state_features(state_ops.log_outcome(_panel(spark, tables_dir)))


def damped_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped-trend projection of each series' log outcome from every anchor day."""
    wide = state_ops.state_wide(state_ops.log_outcome(_panel(spark, tables_dir)))
    return state_ops.damped_projection(wide, DATES)


def rate_to_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link-scale predictions turned into counts in rate and count mode."""
    from counterpane.functions.columns import clip, sigmoid

    panel = _panel_cached(spark, tables_dir)
    rate = state_ops.smoothed_rate(panel, DATES.fit_end).select("panel_id", "series", "date", F.col("target").alias("z_rate"))
    cells = panel.select("panel_id", "series", "date", F.col("n").alias("exposure"), F.log1p("fake_merged").alias("z_count"))
    cells = cells.join(rate, ["panel_id", "series", "date"])
    modes = F.array(
        F.struct(F.lit("rate").alias("mode"), F.col("z_rate").alias("z")),
        F.struct(F.lit("count").alias("mode"), F.col("z_count").alias("z")),
    )
    long = cells.select("panel_id", "series", "date", "exposure", F.explode(modes).alias("m")).select(
        "panel_id", "series", "date", "m.mode", "m.z", "exposure"
    )
    return long.withColumn("count", model_ops.to_counts(F.col("z"), F.col("exposure"), F.col("mode")))


def _naive_cells(spark, tables_dir):
    return eval_ops.lagged_forecast(_panel_cached(spark, tables_dir), 7)


def bridge_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency-weighted, shrunk log bias of a one-week-lag forecast over the last 28 fit days."""
    return eval_ops.bridge_calibration(_naive_cells(spark, tables_dir), DATES.fit_end)


def forecast_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of a one-week-lag forecast on the second validation window."""
    s, e = FOLDS[2]
    return eval_ops.forecast_score(_naive_cells(spark, tables_dir), s, e)


def fold_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores per validation fold and horizon with a mean row."""
    return eval_ops.fold_validation_summary(_naive_cells(spark, tables_dir), FOLDS)


def _residuals(spark, tables_dir):
    return eval_ops.prediction_residuals(_naive_cells(spark, tables_dir), FOLDS)


def prediction_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cell log residuals of the fold forecasts."""
    return _residuals(spark, tables_dir)


def residual_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred 14-day residual blocks pooled across folds."""
    return eval_ops.residual_blocks(_residuals(spark, tables_dir))


def blocked_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanding-window validation splits over undisrupted target dates."""
    out_days = panel_ops.outage_days(read_table(spark, tables_dir, "collection_outages"), DATES)
    dates = eval_ops.target_dates(out_days, spark, DATES.panel_start + _dt.timedelta(days=1), DATES.fit_end)
    return eval_ops.blocked_splits(dates, 3)


# ------------------------------------------------------------------ models
def _one_day_design(spark, tables_dir):
    panel = _panel_cached(spark, tables_dir)
    logs = state_ops.log_outcome(panel)
    wide = state_ops.state_wide(logs)
    return model_ops.one_day_design(logs, wide, DATES.fit_end)


def ridge_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-target ridge (alpha 100) of next-day log outcomes on standardised state."""
    z_train, y_train, _, _ = _one_day_design(spark, tables_dir)
    return model_ops.fit_ridge(model_ops.cross_moments(z_train, y_train), 100.0)


def elastic_net_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-target elastic net (alpha 1, l1 ratio 0.5) of next-day log outcomes."""
    z_train, y_train, _, _ = _one_day_design(spark, tables_dir)
    return model_ops.fit_elastic_net(model_ops.cross_moments(z_train, y_train), 1.0, 0.5)


def knn_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-nearest-neighbour forecasts of next-day log outcomes after the fit end."""
    z_train, y_train, z_all, _ = _one_day_design(spark, tables_dir)
    z_query = z_all.where(
        (F.col("date") >= F.lit(DATES.fit_end.isoformat()).cast("date"))
        & (F.col("date") <= F.lit((DATES.panel_end - _dt.timedelta(days=1)).isoformat()).cast("date"))
    )
    return model_ops.knn_regress(z_train, y_train, z_query, 10)


# -------------------------------------------------------------- forecaster
from counterpane.plans import forecasting as fc_plan


def _prepared(spark, tables_dir, fit_end=None, mode="rate"):
    panel = _panel_cached(spark, tables_dir)
    prep = fc_plan.prepare(
        panel,
        _covariates(spark, tables_dir),
        read_table(spark, tables_dir, "study_periods"),
        read_table(spark, tables_dir, "collection_outages"),
        fit_end or DATES.fit_end,
        mode,
        DATES,
    )
    return panel, prep


def _fitted(spark, tables_dir, candidate=fc_plan.Candidate(), fit_end=None):
    panel, prep = _prepared(spark, tables_dir, fit_end, candidate.mode)
    fit = fc_plan.fit_two_stage(prep, candidate)
    return panel, fc_plan.attach_count_bias(fit, panel)


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct multi-horizon design rows of both stages, with targets, disrupted target dates excluded."""
    _, prep = _prepared(spark, tables_dir)
    cols = ["panel_id", "anchor_date", "horizon", "target_date", "features", "targets"]
    return prep["stage1"].select(F.lit("stage1").alias("stage"), *cols).unionByName(
        prep["stage2"].select(F.lit("stage2").alias("stage"), *cols)
    )


def forecast_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Design rows without targets from the fit end for horizons 1 to 120, past the calendar end."""
    _, prep = _prepared(spark, tables_dir)
    anchors = prep["factor_state"].select("panel_id", "date").where(F.col("date") == F.lit(DATES.fit_end.isoformat()).cast("date"))
    last = DATES.fit_end + _dt.timedelta(days=120)
    s1 = fc_plan._rows(prep["factor_state"], prep["external"], None, None, last, DATES, fc_plan.ForecastSettings(), anchors)
    s2 = fc_plan._rows(prep["outcome_state"], prep["external"], None, None, last, DATES, fc_plan.ForecastSettings(), anchors)
    cols = ["panel_id", "anchor_date", "horizon", "target_date", "missing_external", "features"]
    return s1.select(F.lit("stage1").alias("stage"), *cols).unionByName(s2.select(F.lit("stage2").alias("stage"), *cols))


def crossfit_stage1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-fold stage-one factor forecasts for late target dates."""
    _, prep = _prepared(spark, tables_dir)
    fit = fc_plan.fit_two_stage(prep)
    return fit["oof"].select(
        "panel_id", "anchor_date", "horizon", "target_date", F.posexplode("oof").alias("k", "prediction")
    ).select("panel_id", "anchor_date", "horizon", "target_date", (F.col("k") + 1).alias("component"), "prediction")


def horizon_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts of every series for horizons 1 to 120 from the fit end."""
    _, fit = _fitted(spark, tables_dir)
    out = fc_plan.forecast(fit, DATES.fit_end, 120)
    return out.select("panel_id", "series", "anchor_date", "horizon", "target_date", "exposure", "z", "count")


def counterfactual_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No-suspension counterfactual per series and day from rollout start to the analysis end."""
    _, fit = _fitted(spark, tables_dir)
    return fc_plan.counterfactual(fit, DATES)


# ---------------------------------------------------------------- anomalies
from counterpane.operators import anomalies as anomaly_ops


def anomalous_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows with the cluster and anomaly flag of their pretreatment day.

    Each pretreatment day's 120-value activity profile is reduced to two
    principal components and clustered (seeded k-means, four clusters);
    days in the smallest cluster are anomalous.
    """
    exclusive = materialize(_exclusive(spark, tables_dir))
    found = anomaly_ops.anomalous_days(exclusive, DATES)
    panel = panel_ops.balanced_panel(
        exclusive, read_table(spark, tables_dir, "collection_outages"), read_table(spark, tables_dir, "study_periods"), DATES
    )
    return anomaly_ops.attach_anomalies(panel, materialize(found["flags"]), DATES)


# ----------------------------------------------------------------- reports
from counterpane.plans import study as study_plan


def effect_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole effects job on the two-stage counterfactual; writes the report tables, returns the summary.

    The resampled bands use the same forecaster's residuals on the
    validation folds.
    """
    panel, fit = _fitted(spark, tables_dir)
    periods = read_table(spark, tables_dir, "study_periods")
    residuals = study_plan.fold_residuals(
        panel, _covariates(spark, tables_dir), periods, read_table(spark, tables_dir, "collection_outages"),
        FOLDS, fit["candidate"], DATES,
    )
    cells = study_plan.effect_cells(fc_plan.counterfactual(fit, DATES), panel)
    return study_plan.effect_report_job(spark, cells, residuals, periods, work_dir(spark, "effect_report"), DATES)


def study_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study from raw feeds to effect tables with the default dates, groups and keyword lists."""
    return study_plan.run_study(spark, tables_dir, work_dir(spark, "study"), FOLDS, DATES, DOC_RULES, EVENT_RULES)
