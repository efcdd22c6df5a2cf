"""The study end to end: raw feeds to effect report tables, and the effects job alone.

``run_study`` chains the three feed jobs (documents, events, group
aggregates), builds the balanced panel and the covariate blocks from the
written tables, backtests the chosen forecaster on the validation folds
(whose residuals feed the resampled bands), fits it up to the fit end,
forecasts the no-intervention counterfactual and writes the effect
report. Every step reads what the previous one wrote, so a lost executor
recomputes from stored tables, not from the raw feeds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterpane.functions.sizing import materialize
from counterpane.operators import covariates as cov_ops
from counterpane.operators import documents as docs_ops
from counterpane.operators import effects as eff_ops
from counterpane.operators import evaluation as eval_ops
from counterpane.operators import events as event_ops
from counterpane.operators import groups as group_ops
from counterpane.operators import panel as panel_ops
from counterpane.plans import backtest as bt_plan
from counterpane.plans import forecasting as fc
from counterpane.plans import jobs as job_ops
from counterpane.settings import DocumentRules, EventRules, ForecastSettings, StudyDates
from counterpane.sources.tables import read_table

REPORT_TABLES = ("effect_summary", "effect_decomposition", "daily_effect", "daily_bands", "effect_intervals")


def effect_cells(counterfactual: DataFrame, panel: DataFrame, measure: str = "fake_merged") -> DataFrame:
    """Counterfactual ``c`` beside the observed outcome ``o`` with each series' grouping and level."""
    obs = panel.select("panel_id", "series", "grouping", "level", "treated", "date", F.col(measure).alias("o"))
    cf = counterfactual.select("panel_id", "series", "date", F.col("counterfactual").alias("c"))
    return cf.join(obs, ["panel_id", "series", "date"])


def effect_report_job(spark: SparkSession, cells: DataFrame, residuals: DataFrame, periods: DataFrame, out_dir: str,
                      dates: StudyDates = StudyDates(), settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """Write the period summary, decomposition, daily path, daily bands and intervals; return the summary.

    The bands resample centred blocks of the validation residuals (plus
    each series' fold drift) around the counterfactual path.
    """
    cells = materialize(cells)
    eff_periods = eff_ops.effect_periods(periods)
    blocks = materialize(eval_ops.residual_blocks(residuals, settings.block_length))
    drift = eff_ops.fold_drift(residuals)
    # Made anew for each table that reads them: they are far larger than what they are made from.
    draws = eff_ops.block_bootstrap(
        cells.select("panel_id", "series", "date", "c"), blocks, drift, dates.rollout_start, dates.panel_end,
        settings.draws, settings.seed, settings.block_length,
    )
    cohorts = group_ops.series_cohorts(cells.select("series", "grouping", "level"))
    tables = {
        "effect_summary": eff_ops.effect_summary(cells, eff_periods),
        "effect_decomposition": eff_ops.effect_decomposition(cells, dates.treated_start, dates.panel_end),
        "daily_effect": eff_ops.daily_effect(cells, dates.rollout_start, dates.panel_end),
        "daily_bands": eff_ops.daily_bands(draws, cells.select("panel_id", "series", "date", "o")),
        "effect_intervals": eff_ops.effect_intervals(draws, cells, eff_periods, cohorts),
    }
    for name in REPORT_TABLES:
        tables[name].write.mode("errorifexists").parquet(os.path.join(out_dir, name))
    return spark.read.parquet(os.path.join(out_dir, "effect_summary"))


def fold_residuals(panel, covariates, periods, outages, folds: dict, candidate: fc.Candidate,
                   dates: StudyDates = StudyDates(), settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """Log residuals of one candidate's forecasts on every validation fold."""
    run = bt_plan.run_backtest(panel, covariates, periods, outages, folds, [candidate], dates, settings)
    out = None
    for fold, (s, e) in sorted(folds.items()):
        cells = run["cells"].where(F.col("fold") == fold).select("panel_id", "series", "date", "a", "p")
        part = eval_ops.prediction_residuals(cells, {fold: (s, e)})
        out = part if out is None else out.unionByName(part)
    return materialize(out)


def covariates_from_tables(document_daily: DataFrame, event_daily: DataFrame, dates: StudyDates,
                           doc_rules: DocumentRules, event_rules: EventRules) -> DataFrame:
    """The four covariate blocks from the written daily document and event tables."""
    return materialize(
        cov_ops.covariate_features(
            docs_ops.document_daily_metrics(document_daily),
            docs_ops.actor_daily_metrics(document_daily, doc_rules),
            event_ops.event_daily_metrics(event_daily),
            event_ops.event_family_daily(event_daily, event_rules),
            event_ops.event_category_daily(event_daily, event_rules),
            dates,
        )
    )


def run_study(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    folds: dict,
    dates: StudyDates = StudyDates(),
    doc_rules: DocumentRules = DocumentRules(),
    event_rules: EventRules = EventRules(),
    candidate: fc.Candidate = fc.Candidate(),
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Run every stage of the study and return the written effect summary.

    ``dates`` fixes the feed window, panel calendar, fit end and treatment
    dates; ``doc_rules`` and ``event_rules`` hold the keyword, theme and
    code lists; ``folds`` maps each validation fold to its first and last
    day. Tables land in sub-folders of ``out_dir``.
    """
    docs = job_ops.document_covariates_job(spark, tables_dir, os.path.join(out_dir, "documents"), dates, doc_rules)
    events = job_ops.event_covariates_job(spark, tables_dir, os.path.join(out_dir, "events"), dates, event_rules)
    series = job_ops.exclusive_series_job(spark, tables_dir, os.path.join(out_dir, "series"), dates)
    periods = read_table(spark, tables_dir, "study_periods")
    outages = read_table(spark, tables_dir, "collection_outages")
    totals = series.where(F.col("stat") == "total").drop("stat")
    panel_path = os.path.join(out_dir, "panel")
    panel_ops.balanced_panel(totals, outages, periods, dates).write.mode("errorifexists").partitionBy("panel_id").parquet(panel_path)
    panel = spark.read.parquet(panel_path)
    covariates = covariates_from_tables(docs, events, dates, doc_rules, event_rules)
    residuals = fold_residuals(panel, covariates, periods, outages, folds, candidate, dates, settings)
    prep = fc.prepare(panel, covariates, periods, outages, dates.fit_end, candidate.mode, dates, settings)
    fit = fc.attach_count_bias(fc.fit_two_stage(prep, candidate, settings), panel, settings)
    counterfactual = fc.counterfactual(fit, dates, settings)
    cells = effect_cells(counterfactual, panel)
    return effect_report_job(spark, cells, residuals, periods, os.path.join(out_dir, "effects"), dates, settings)
