"""Synthetic controls: the mix of untreated series that best tracks a treated one before treatment."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpane.operators.diagnostics import base_mean, index_to_mean
from counterpane.settings import StudyDates

WEIGHTS = "panel_id long, series string, fit_days int, fit_rmse double, weights map<string,double>"


def simplex_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Non-negative weights with sum 1 that minimise the squared error of ``x @ weights`` against ``y``.

    Starts from the best single column. While some column would lower the error, it joins the mix, and
    columns whose weight would turn negative leave it.
    """
    gram, cross = x.T @ x, x.T @ y
    weights = np.zeros(len(cross))
    weights[np.argmin(np.diag(gram) - 2 * cross)] = 1
    tolerance = 1e-10 * max(np.abs(gram).max(), 1)
    for _ in range(100 * len(cross)):
        slope = gram @ weights - cross
        slope -= slope @ weights
        if slope.min() >= -tolerance:
            break
        used = weights > 0
        used[slope.argmin()] = True
        while True:
            ids = np.flatnonzero(used)
            system = np.ones((len(ids) + 1, len(ids) + 1))
            system[:-1, :-1], system[-1, -1] = gram[np.ix_(ids, ids)], 0
            best = np.zeros(len(cross))
            best[ids] = np.linalg.lstsq(system, np.append(cross[ids], 1), rcond=None)[0][:-1]
            out = used & (best <= 0)
            if not out.any():
                weights = best
                break
            share = weights[out] / np.maximum(weights[out] - best[out], 1e-300)
            weights = np.maximum(weights + share.min() * (best - weights), 0)
            weights[np.flatnonzero(out)[share.argmin()]] = 0
            used &= weights > 0
    return weights


def donor_weights(indexed: DataFrame, dates: StudyDates = StudyDates()) -> DataFrame:
    """Weight of every donor for each treated series of each panel, with the days and the error of the fit.

    ``indexed`` holds ``index_to_mean``'s columns. A fit uses the base window's days on which all indices are known; series without any
    index are no donors. A panel's series and days are bounded, so each panel is one task.
    """

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        treated = sorted(cells.loc[cells["grouping"] == "suspended", "series"].unique())
        wide = cells.pivot(index="date", columns="series", values="index")
        donors = [s for s in wide if s not in treated and wide[s].notna().any()]
        base = wide.loc[(wide.index >= dates.index_base_start) & (wide.index <= dates.fit_end)]
        rows = []
        for series in treated:
            days = base[[series, *donors]].dropna().to_numpy(float)
            rmse, weights = None, {}
            if len(days) and donors:
                found = simplex_weights(days[:, 1:], days[:, 0])
                rmse = float(np.sqrt(np.mean((days[:, 0] - days[:, 1:] @ found) ** 2)))
                weights = dict(zip(donors, found.tolist()))
            rows.append([int(cells["panel_id"].iloc[0]), series, len(days), rmse, weights])
        return pd.DataFrame(rows, columns=["panel_id", "series", "fit_days", "fit_rmse", "weights"])

    return indexed.select("panel_id", "series", "grouping", "date", "index").groupBy("panel_id").applyInPandas(fit, WEIGHTS)


def synthetic_control(panel: DataFrame, weights: DataFrame, dates: StudyDates = StudyDates()) -> DataFrame:
    """Observed and synthetic outcome of each treated series on every day, and their gap.

    The synthetic outcome is null on days when the index of any donor is unknown.
    """
    indices = index_to_mean(panel, dates).select("panel_id", "date", F.col("series").alias("donor"), "index")
    mix = weights.select("panel_id", "series", F.explode("weights").alias("donor", "weight")).join(indices, ["panel_id", "donor"])
    mix = mix.groupBy("panel_id", "series", "date").agg(
        F.when(F.count("index") == F.count(F.lit(1)), F.sum(F.col("weight") * F.col("index"))).alias("mixed")
    )
    treated = panel.withColumn("base", base_mean(dates)).select("panel_id", "series", "date", F.col("fake_merged").alias("observed"), "base")
    cells = treated.join(weights.drop("weights"), ["panel_id", "series"]).join(mix, ["panel_id", "series", "date"], "left")
    cells = cells.withColumn("synthetic", F.col("base") / 100 * F.col("mixed"))
    return cells.select("panel_id", "series", "date", "observed", "synthetic", (F.col("synthetic") - F.col("observed")).alias("gap"), "fit_days", "fit_rmse")
