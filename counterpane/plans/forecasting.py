"""The two-stage direct multi-horizon forecaster and its counterfactual.

Stage one forecasts the panel's latent activity factors from their own
state, target-date covariates and horizon terms. Stage two forecasts every
series' outcome (a smoothed logit rate or a log count) from the outcome
and factor state, covariates, horizon terms, the stage-one factors and the
activity they imply. Stage two trains on out-of-fold stage-one factors
(cross-fitting), so it learns from factor forecasts as noisy as the ones it
will see. One-day-ahead forecasts over the last fit days give recency-
weighted biases that decay with the horizon.

Either stage can use any family of :mod:`counterpane.operators.learners`. Several
families are fitted side by side, so all their pairs share one chain of Spark jobs. Each panel chooses
its own settings by a random search on the days before the bridge window, and the choice travels as
rows into the fits. Everything is keyed by ``panel_id`` and the families of both stages.
"""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from counterpane.functions.columns import clip, lit_date, log1p_pos, logit, sigmoid
from counterpane.functions.sizing import materialize, materialize_large
from counterpane.operators import covariates as cov_ops
from counterpane.operators import design as design_ops
from counterpane.operators import evaluation as eval_ops
from counterpane.operators import factors as factor_ops
from counterpane.operators import learners
from counterpane.operators import panel as panel_ops
from counterpane.operators import search
from counterpane.operators import state as state_ops
from counterpane.settings import ForecastSettings, StudyDates


# Earlier design rows that a cross-fit needs.
MIN_CROSSFIT_ROWS = 100


@dataclass(frozen=True)
class Candidate:
    """One model candidate: a family per stage and an outcome mode. Without params each panel searches for its own."""

    stage1: str = "ridge"
    stage1_params: dict | None = None
    stage2: str = "ridge"
    stage2_params: dict | None = None
    mode: str = "rate"
    factor_decay: float = 0.97
    count_decay: float = 0.99

    @property
    def name(self) -> str:
        return f"{self.stage1}-{self.stage2}-{self.mode}"


def _units(df: DataFrame, unit: str, value: str) -> DataFrame:
    return df.select("panel_id", F.col(unit).cast("string").alias("unit"), "date", F.col(value).alias("x"))


def _pack_targets(df: DataFrame) -> DataFrame:
    return design_ops.pack(df.withColumnRenamed("unit", "feature").withColumnRenamed("x", "value"), ["panel_id", "date"], name="y").select(
        "panel_id", "date", "y"
    )


def external_covariates(covariates: DataFrame, periods: DataFrame, fit_end: dt.date) -> DataFrame:
    """Covariate arrays per date, every transform refitted up to ``fit_end``."""
    st = cov_ops.stabilize_features(covariates)
    z = cov_ops.standardize_features(st, cov_ops.eligible_features(st, fit_end), fit_end)
    lags = cov_ops.covariate_lags(cov_ops.block_pca(z, fit_end)[0])
    return materialize(design_ops.external_features(lags, cov_ops.calendar_features(periods)))


def outcome_series(panel: DataFrame, fit_end: dt.date, mode: str, prior_weight: float = 25.0) -> DataFrame:
    """Per-cell stage-two outcome: smoothed logit rate or ``ln(1 + max(count, 0))``."""
    if mode == "rate":
        out = state_ops.smoothed_rate(panel, fit_end, prior_weight).select("panel_id", "series", "date", F.col("target").alias("x"))
    else:
        out = panel.select("panel_id", "series", "date", log1p_pos(F.col("fake_merged")).alias("x"))
    return out.select("panel_id", F.col("series").alias("unit"), "date", "x")


def prepare_activity(
    panel: DataFrame,
    covariates: DataFrame,
    periods: DataFrame,
    outages: DataFrame,
    fit_end: dt.date,
    dates: StudyDates = StudyDates(),
    settings: ForecastSettings = ForecastSettings(),
    external: DataFrame | None = None,
) -> dict:
    """Transforms refitted to ``fit_end`` and stage one's design rows, which both outcome modes share."""
    ext = external if external is not None else external_covariates(covariates, periods, fit_end)
    f = factor_ops.activity_factors(panel, fit_end)
    factor_scores = materialize(_units(f["scores"].withColumn("unit", F.concat(F.lit("f"), F.col("component"))), "unit", "score"))
    factor_state = materialize(
        design_ops.state_arrays(factor_scores.withColumnRenamed("unit", "component"), ["panel_id", "component"], "component")
    )
    excluded = panel_ops.outage_days(outages, dates).select("date").distinct()
    stage1 = _rows(factor_state, ext, _pack_targets(factor_scores), excluded, fit_end, dates, settings)
    return {
        "fit_end": fit_end, "external": ext, "factor_scores": factor_scores, "factor_state": factor_state,
        "stage1": materialize(stage1), "recon": materialize(_reconstruction(f["loadings"], f["scales"])), "excluded": excluded,
    }


def prepare_outcome(activity: dict, panel: DataFrame, mode: str = "rate", dates: StudyDates = StudyDates(),
                    settings: ForecastSettings = ForecastSettings()) -> dict:
    """Add stage two's outcome, state and design rows for one outcome mode to ``prepare_activity``'s tables."""
    fit_end = activity["fit_end"]
    outcome = materialize(outcome_series(panel, fit_end, mode, settings.rate_prior_weight))
    outcome_state = materialize(design_ops.combine_states(
        design_ops.state_arrays(outcome.withColumnRenamed("unit", "series"), ["panel_id", "series"], "series"), activity["factor_state"]
    ))
    stage2 = _rows(outcome_state, activity["external"], _pack_targets(outcome), activity["excluded"], fit_end, dates, settings)
    stage2 = materialize(stage2)
    _check_alignment(activity["stage1"], stage2)
    priors = state_ops.smoothed_rate(panel, fit_end, settings.rate_prior_weight).select("panel_id", "series", "prior").distinct()
    return activity | {"mode": mode, "outcome": outcome, "outcome_state": outcome_state, "stage2": stage2, "priors": priors}


def _check_alignment(stage1: DataFrame, stage2: DataFrame) -> None:
    """Fail if the stages' design rows differ in panel, anchor, target or horizon."""
    keys = ["panel_id", "anchor_date", "target_date", "horizon"]
    sides = [rows.select(*keys, F.lit(n).alias("n")) for rows, n in ((stage1, 1), (stage2, -1))]
    if not sides[0].unionByName(sides[1]).groupBy(*keys).agg(F.sum("n").alias("n")).where("n <> 0").isEmpty():
        raise ValueError("the design rows of stage one and stage two don't match")


def prepare(
    panel: DataFrame,
    covariates: DataFrame,
    periods: DataFrame,
    outages: DataFrame,
    fit_end: dt.date,
    mode: str = "rate",
    dates: StudyDates = StudyDates(),
    settings: ForecastSettings = ForecastSettings(),
    external: DataFrame | None = None,
) -> dict:
    """Transforms refitted to ``fit_end`` and both stages' design rows."""
    activity = prepare_activity(panel, covariates, periods, outages, fit_end, dates, settings, external)
    return prepare_outcome(activity, panel, mode, dates, settings)


def _rows(state, ext, targets, excluded, last_target, dates, settings, anchor_dates=None, steps=None):
    n_ext = ext.select(F.size("ext")).first()[0]
    n_state = state.select(F.size("state")).first()[0]
    rows = design_ops.direct_rows(
        state, ext, targets, excluded, last_target, dates.panel_start, settings.anchor_stride,
        settings.max_horizon, settings.damping, anchor_dates, steps,
    )
    return design_ops.pad_missing_external(rows, n_ext, n_state)


def _reconstruction(loadings: DataFrame, scales: DataFrame) -> DataFrame:
    """Per panel, feature-ordered arrays of means, SDs and loadings (features x components)."""
    per_feature = loadings.groupBy("panel_id", "feature").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("component", "loading"))), lambda s: s["loading"]).alias("L")
    ).join(scales, ["panel_id", "feature"])
    return per_feature.groupBy("panel_id").agg(
        F.sort_array(F.collect_list(F.struct("feature", "series", "measure", "mean", "sd", "L"))).alias("_r")
    ).select(
        "panel_id",
        F.transform("_r", lambda s: s["series"]).alias("r_series"),
        F.transform("_r", lambda s: s["measure"]).alias("r_measure"),
        F.transform("_r", lambda s: s["mean"]).alias("r_mean"),
        F.transform("_r", lambda s: s["sd"]).alias("r_sd"),
        F.transform("_r", lambda s: s["L"]).alias("r_L"),
    )


def _reconstructed_logs(factors_col: str) -> "F.Column":
    """``ln(1 + max(exp(v) - 1, 0)) = max(v, 0)`` per reconstructed feature, v = u + s * f.L."""
    return F.transform(
        F.sequence(F.lit(0), F.size("r_mean") - 1),
        lambda i: F.greatest(
            F.col("r_mean")[i]
            + F.col("r_sd")[i] * F.aggregate(F.zip_with(F.col(factors_col), F.col("r_L")[i], lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v),
            F.lit(0.0),
        ),
    )


def _augment(rows: DataFrame, recon: DataFrame, factors_col: str) -> DataFrame:
    """Append stage-one factors and the log activity they imply to stage-two features."""
    j = rows.join(recon, "panel_id")
    logs = _reconstructed_logs(factors_col)
    j = j.withColumn("_logs", F.when(F.col(factors_col).isNotNull() & F.forall(F.col(factors_col), lambda v: v.isNotNull()), logs))
    j = j.withColumn(
        "features",
        F.when(F.col("_logs").isNotNull(), design_ops.finite_or_zero(F.concat("features", F.col(factors_col), "_logs"))),
    )
    return j.drop("_logs", "r_series", "r_measure", "r_mean", "r_sd", "r_L")


def _complete_targets(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("targets").isNotNull() & F.forall("targets", lambda v: v.isNotNull() & ~F.isnan(v)))


def crossfit_runs(target_dates: list[dt.date], warmup: int = 90) -> list[tuple[dt.date, dt.date]]:
    """First and last day of two runs with equally many target dates, from ``warmup`` days after the first one."""
    days = sorted(set(target_dates))
    late = [d for d in days if (d - days[0]).days >= warmup]
    half = (len(late) + 1) // 2
    return [(run[0], run[-1]) for run in (late[:half], late[half:]) if run]


def choose_settings(designs: DataFrame, families: dict[str, dict | None], last: dt.date) -> DataFrame:
    """Each design's setting of every family: the given one, or the best of a search on target dates up to ``last``."""
    searched = tuple(f for f, params in families.items() if params is None)
    chosen = [search.random_search(designs, searched, last).where("chosen").select(*learners.KEYS, "family", "params")] if searched else []
    for family, params in families.items():
        if params is not None:
            given = F.create_map(*[F.lit(v) for k, x in params.items() for v in (k, float(x))])
            chosen.append(designs.select(*learners.KEYS, F.lit(family).alias("family"), given.alias("params")))
    return materialize(functools.reduce(DataFrame.unionByName, chosen))


def fit_stage_one(activity: dict, families: dict[str, dict | None], settings: ForecastSettings = ForecastSettings()) -> dict:
    """Fit and cross-fit stage one with every family of ``families``.

    Each run of target dates is predicted by a fit on strictly earlier
    targets. A panel with fewer than MIN_CROSSFIT_ROWS of these has no
    prediction for that run.
    """
    rows = _complete_targets(activity["stage1"]).withColumn("lane", F.lit(""))
    bridge_start = activity["fit_end"] - dt.timedelta(days=settings.bridge_days - 1)
    # At most one row for each day of the calendar.
    runs = crossfit_runs([r[0] for r in rows.select("target_date").distinct().collect()])
    if not runs:
        raise ValueError("the panel is too short to cross-fit stage one")
    ends = {"final": None, "bridge": bridge_start - dt.timedelta(days=1)}
    ends |= {f"cf{k}": start - dt.timedelta(days=1) for k, (start, _) in enumerate(runs, 1)}
    designs = materialize_large(learners.pack(rows, ["anchor_date"]))
    chosen = choose_settings(designs, families, ends["bridge"])
    models = materialize_large(learners.fit(designs, chosen, ends, settings.trees, settings.seed))
    oof = []
    for k, (start, end) in enumerate(runs, 1):
        earlier = rows.where(F.col("target_date") < lit_date(start)).groupBy("panel_id").count()
        able = earlier.where(F.col("count") >= MIN_CROSSFIT_ROWS).select("panel_id")
        run = rows.where(F.col("target_date").between(lit_date(start), lit_date(end))).join(able, "panel_id", "left_semi")
        run = run.select("panel_id", "lane", "anchor_date", "horizon", "target_date", "features")
        oof.append(learners.predict(run, models.where(F.col("fit") == f"cf{k}"), "oof"))
    oof = functools.reduce(DataFrame.unionByName, oof).drop("lane").withColumnRenamed("family", "stage1")
    return {"models": models, "oof": materialize(oof), "designs": designs, "settings": chosen, "bridge_start": bridge_start}


def fit_stage_two(prepared: dict, first: dict, families: dict[str, dict | None], factor_decay: float, count_decay: float,
                  settings: ForecastSettings = ForecastSettings()) -> dict:
    """Fit stage two with every family on the factors of every stage-one family, and calibrate on the bridge window."""
    keys = ["panel_id", "anchor_date", "horizon"]
    # The short factors are hashed, so that the long design rows needn't be sorted.
    factors = first["oof"].select(*keys, F.col("stage1").alias("lane"), "oof").hint("shuffle_hash")
    rows = prepared["stage2"].join(factors, keys)
    rows = _complete_targets(_augment(rows, prepared["recon"], "oof")).where(F.col("features").isNotNull())
    designs = materialize_large(learners.pack(rows, ["anchor_date"]))
    ends = {"final": None, "bridge": first["bridge_start"] - dt.timedelta(days=1)}
    chosen = choose_settings(designs, families, ends["bridge"])
    models = materialize_large(learners.fit(designs, chosen, ends, settings.trees, settings.seed))
    fit = {
        "prepared": prepared, "mode": prepared["mode"], "factor_decay": factor_decay, "count_decay": count_decay, "oof": first["oof"],
        "stage1_models": first["models"], "stage2_models": models, "stage1_designs": first["designs"], "stage2_designs": designs,
        "stage1_settings": first["settings"], "stage2_settings": chosen,
    }
    return fit | _calibrate(fit, first["bridge_start"], settings)


def fit_two_stage(prepared: dict, candidate: Candidate = Candidate(), settings: ForecastSettings = ForecastSettings()) -> dict:
    """Fit one candidate: tune and fit both stages, cross-fit stage one, and calibrate on the bridge window."""
    first = fit_stage_one(prepared, {candidate.stage1: candidate.stage1_params}, settings)
    families = {candidate.stage2: candidate.stage2_params}
    fit = fit_stage_two(prepared, first, families, candidate.factor_decay, candidate.count_decay, settings)
    return fit | {"candidate": candidate}


def only(fit: dict, stage1: str, stage2: str) -> dict:
    """The part of a fit that belongs to one pair of families."""
    one, two = F.col("stage1") == stage1, F.col("stage2") == stage2
    return fit | {
        "stage1_models": fit["stage1_models"].where(F.col("family") == stage1),
        "stage2_models": fit["stage2_models"].where((F.col("lane") == stage1) & (F.col("family") == stage2)),
        "factor_bias": fit["factor_bias"].where(one), "count_bias": fit["count_bias"].where(one & two),
    }


def _one_step_rows(prepared, state_key, start, end, settings):
    anchors = prepared[state_key].select("panel_id", "date").where(
        (F.col("date") >= lit_date(start - dt.timedelta(days=1))) & (F.col("date") <= lit_date(end - dt.timedelta(days=1)))
    )
    return _rows(prepared[state_key], prepared["external"], None, None, end, StudyDates(), settings, anchor_dates=anchors, steps=1)


def _predict_counts(prepared, fit, stage1_rows, stage2_rows, which: str, factor_bias=None, count_bias=None,
                    decay_offset: int = 0):
    """Stage one, reconstruction, stage two and the count link, with decaying bias corrections.

    The decays are the fit's, or the rows' own where they have columns factor_decay and count_decay. Cells
    carry the families of both stages.
    """
    own = [c for c in ("factor_decay", "count_decay") if c in stage1_rows.columns]
    factor_decay, count_decay = [F.col(c) for c in own] or [F.lit(fit["factor_decay"]), F.lit(fit["count_decay"])]
    keys = ["panel_id", "anchor_date", "horizon", "target_date", *own]
    of = F.col("fit") == which
    f = learners.predict(stage1_rows.select(*keys, F.lit("").alias("lane"), "features"), fit["stage1_models"].where(of), "factors")
    f = f.drop("lane").withColumnRenamed("family", "stage1")
    if factor_bias is not None:
        f = f.join(factor_bias, ["panel_id", "stage1"]).withColumn(
            "factors",
            F.zip_with("factors", "factor_bias", lambda a, b: a + b * F.pow(factor_decay, F.col("horizon") - 1 + decay_offset)),
        ).drop("factor_bias")
    s2 = _augment(stage2_rows.select(*keys, "features").join(f, keys), prepared["recon"], "factors")
    z = learners.predict(s2.withColumnRenamed("stage1", "lane"), fit["stage2_models"].where(of), "z")
    z = z.withColumnsRenamed({"lane": "stage1", "family": "stage2"})
    keys += ["stage1", "stage2"]
    z = z.join(prepared["recon"], "panel_id")
    # Exposure: reconstructed posts per series, the "n" features in catalogue order.
    exposure = F.transform(
        F.filter(F.sequence(F.lit(0), F.size("r_mean") - 1), lambda i: F.col("r_measure")[i] == "n"),
        lambda i: F.greatest(
            F.expm1(F.col("r_mean")[i] + F.col("r_sd")[i] * F.aggregate(F.zip_with("factors", F.col("r_L")[i], lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)),
            F.lit(0.0),
        ),
    )
    names = F.transform(F.filter(F.sequence(F.lit(0), F.size("r_mean") - 1), lambda i: F.col("r_measure")[i] == "n"), lambda i: F.col("r_series")[i])
    cells = z.select(*keys, "factors", F.arrays_zip(names.alias("series"), exposure.alias("exposure"), F.col("z").alias("z")).alias("c"))
    cells = cells.select(*keys, "factors", F.explode("c").alias("c")).select(*keys, "factors", "c.series", "c.exposure", "c.z")
    if fit["mode"] == "rate":
        raw = F.col("exposure") * sigmoid(F.col("z"))
    else:
        e = F.greatest(F.expm1("z"), F.lit(0.0))
        raw = F.when(e > F.col("exposure"), F.col("exposure")).otherwise(e)
    cells = cells.withColumn("raw_count", raw)
    if count_bias is not None:
        cells = cells.join(count_bias, ["panel_id", "stage1", "stage2", "series"], "left").withColumn(
            "count",
            F.greatest(
                F.expm1(F.log1p("raw_count") + F.coalesce("bias", F.lit(0.0)) * F.pow(count_decay, F.col("horizon") - 1 + decay_offset)),
                F.lit(0.0),
            ),
        ).drop("bias")
    else:
        cells = cells.withColumn("count", F.col("raw_count"))
    return cells


def _calibrate(fit, bridge_start, settings):
    prepared = fit["prepared"]
    fit_end = prepared["fit_end"]
    s1 = _one_step_rows(prepared, "factor_state", bridge_start, fit_end, settings)
    s2 = _one_step_rows(prepared, "outcome_state", bridge_start, fit_end, settings)
    cells = materialize(_predict_counts(prepared, fit, s1, s2, "bridge"))
    age = F.datediff(lit_date(fit_end), F.col("target_date"))
    norm = sum(settings.bridge_decay**a for a in range(settings.bridge_days))
    w = F.pow(F.lit(settings.bridge_decay), age) / F.lit(norm)
    actual_f = _pack_targets(prepared["factor_scores"]).withColumnRenamed("date", "target_date")
    fb = cells.select("panel_id", "stage1", "target_date", "factors").distinct().join(actual_f, ["panel_id", "target_date"])
    fb = fb.select("panel_id", "stage1", w.alias("w"), F.zip_with("y", "factors", lambda a, p: a - p).alias("err"))
    fb = fb.select("panel_id", "stage1", "w", F.posexplode("err").alias("k", "e")).groupBy("panel_id", "stage1", "k").agg(
        F.coalesce(F.sum(F.col("w") * F.col("e")), F.lit(0.0)).alias("b")
    )
    factor_bias = fb.groupBy("panel_id", "stage1").agg(F.transform(F.sort_array(F.collect_list(F.struct("k", "b"))), lambda s: s["b"]).alias("factor_bias"))
    return {"factor_bias": materialize(factor_bias), "bridge_cells": cells}


def attach_count_bias(fit: dict, panel: DataFrame, settings: ForecastSettings = ForecastSettings()) -> dict:
    """Series count biases from the bridge forecasts (recency-weighted, shrunk to the level)."""
    cells = fit["bridge_cells"].select("panel_id", "stage1", "stage2", "series", F.col("target_date").alias("date"), F.col("count").alias("p"))
    cells = cells.join(panel.select("panel_id", "series", "date", F.col("fake_merged").alias("a")), ["panel_id", "series", "date"])
    # The calibration works by panel; a struct keeps the families apart.
    keyed = cells.withColumn("panel_id", F.struct("panel_id", "stage1", "stage2"))
    cal = eval_ops.bridge_calibration(keyed, fit["prepared"]["fit_end"], settings.bridge_days, settings.bridge_decay, settings.shrink_days)
    cal = cal.select("panel_id.*", *[c for c in cal.columns if c != "panel_id"])
    fit["count_bias"] = materialize(cal.select("panel_id", "stage1", "stage2", "series", "bias"))
    fit["calibration"] = cal
    return fit


def forecast_rows(prepared: dict, anchor: dt.date, horizon: int, settings: ForecastSettings = ForecastSettings(),
                  factor_state: DataFrame | None = None, outcome_state: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Design rows of both stages for horizons ``1..horizon`` from one anchor; they hold for every fit."""
    fs = factor_state if factor_state is not None else prepared["factor_state"]
    os_ = outcome_state if outcome_state is not None else prepared["outcome_state"]
    anchors = fs.select("panel_id", "date").where(F.col("date") == lit_date(anchor))
    last = anchor + dt.timedelta(days=horizon)
    return tuple(
        materialize(_rows(x, prepared["external"], None, None, last, StudyDates(), settings, anchor_dates=anchors, steps=horizon))
        for x in (fs, os_)
    )


def forecast(fit: dict, anchor: dt.date, horizon: int, settings: ForecastSettings = ForecastSettings(),
             factor_state: DataFrame | None = None, outcome_state: DataFrame | None = None, decay_offset: int = 0,
             rows: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Counts per series for horizons ``1..horizon`` from one anchor, with decaying bias corrections.

    ``rows`` are the design rows of ``forecast_rows``, where several fits or decays share them.
    """
    s1, s2 = rows or forecast_rows(fit["prepared"], anchor, horizon, settings, factor_state, outcome_state)
    return _predict_counts(fit["prepared"], fit, s1, s2, "final", fit["factor_bias"], fit.get("count_bias"), decay_offset)


def counterfactual(fit: dict, dates: StudyDates = StudyDates(), settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """Forecast across the rollout from the fit end, then onward from the rollout's last day.

    The second leg rebuilds the factor and outcome state from observed
    history up to the fit end plus the first leg's forecasts on the
    rollout days (rates from the bias-corrected counts), and continues the bias decay where the first leg ended.
    """
    prepared = fit["prepared"]
    fit_end = prepared["fit_end"]
    rollout_end = dates.treated_start - dt.timedelta(days=1)
    leg1_h = (rollout_end - fit_end).days
    leg1 = materialize(forecast(fit, fit_end, leg1_h, settings))
    hist_f = prepared["factor_scores"].where(F.col("date") <= lit_date(fit_end))
    fc_f = leg1.select("panel_id", "target_date", "factors").distinct().select(
        "panel_id", F.col("target_date").alias("date"), F.posexplode("factors").alias("k", "x")
    ).select("panel_id", F.concat(F.lit("f"), (F.col("k") + 1).cast("string")).alias("unit"), "date", "x")
    factors2 = hist_f.unionByName(fc_f)
    hist_o = prepared["outcome"].where(F.col("date") <= lit_date(fit_end))
    if fit["mode"] == "rate":
        k = settings.rate_prior_weight
        rate = (F.col("count") + k * F.col("prior")) / (F.col("exposure") + k)
        fc_o = leg1.join(prepared["priors"], ["panel_id", "series"]).select(
            "panel_id", F.col("series").alias("unit"), F.col("target_date").alias("date"), logit(clip(rate, 1e-5, 1 - 1e-5)).alias("x")
        )
    else:
        fc_o = leg1.select("panel_id", F.col("series").alias("unit"), F.col("target_date").alias("date"), F.log1p("count").alias("x"))
    outcome2 = hist_o.unionByName(fc_o)
    fs2 = design_ops.state_arrays(factors2.withColumnRenamed("unit", "component"), ["panel_id", "component"], "component")
    os2 = design_ops.combine_states(design_ops.state_arrays(outcome2.withColumnRenamed("unit", "series"), ["panel_id", "series"], "series"), fs2)
    leg2_h = (dates.panel_end - rollout_end).days
    leg2 = forecast(fit, rollout_end, leg2_h, settings, materialize(fs2), materialize(os2), decay_offset=leg1_h)
    cols = ["panel_id", "series", F.col("target_date").alias("date"), F.col("count").alias("counterfactual")]
    return leg1.select(*cols).unionByName(leg2.select(*cols))
