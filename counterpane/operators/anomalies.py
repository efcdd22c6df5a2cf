"""Anomalous pretreatment days from each panel's cross-series activity profile.

Every pretreatment day of a panel is a point with one coordinate per
series and measure (the outcome split and its sub-channels, unscaled,
gaps filled with 0). The points are compressed to two principal
components from distributed moment sums, then clustered with seeded
k-means; the days of the smallest cluster are anomalous.

A panel's point cloud is bounded by its calendar (one point per
pretreatment day, two coordinates), so the clustering runs in one task
per panel while panels run in parallel; the rows behind the points never
leave Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from counterpane.functions.columns import lit_date
from counterpane.operators.pca import component_scores, moment_table, principal_components
from counterpane.settings import StudyDates, series_names

# Measures of the activity profile: volume, users and the sub-channels of the outcome and of other posts.
PROFILE_MEASURES = (
    "n",
    "nusers",
    "fake_merged_initiation",
    "fake_merged_rt",
    "not_fake_conservative",
    "not_fake_liberal",
    "not_fake_shopping",
    "not_fake_sports",
)


def activity_profile(exclusive: DataFrame, dates: StudyDates = StudyDates(), measures=PROFILE_MEASURES) -> DataFrame:
    """Long ``(panel_id, date, feature, x)`` over every pretreatment day, series and measure.

    The grid is the panel calendar up to the fit end; a series or day with
    no source row contributes 0, so every day has the same coordinates.
    """
    names = series_names()
    grid = (
        exclusive.select("panel_id")
        .distinct()
        .select("panel_id", F.explode(F.sequence(lit_date(dates.panel_start), lit_date(dates.fit_end), F.expr("interval 1 day"))).alias("date"))
        .select("panel_id", "date", F.explode(F.array(*[F.lit(s) for s in names])).alias("series"))
    )
    src = exclusive.where(F.col("date") <= lit_date(dates.fit_end)).groupBy("panel_id", "date", "series").agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    cells = grid.join(src, ["panel_id", "date", "series"], "left")
    entries = F.array(
        *[F.struct(F.concat(F.col("series"), F.lit(f":{m}")).alias("feature"), F.coalesce(F.col(m), F.lit(0.0)).alias("x")) for m in measures]
    )
    return cells.select("panel_id", "date", F.explode(entries).alias("e")).select("panel_id", "date", "e.feature", "e.x")


def kmeans_labels(points: np.ndarray, k: int, seed: int, n_init: int = 10, max_iter: int = 300) -> np.ndarray:
    """Lloyd's k-means with k-means++ starts; the labelling with the lowest inertia wins.

    Labels are renumbered by cluster centre (lexicographic), so they do not
    depend on the order of the starts.
    """
    n = len(points)
    k = int(min(k, len(np.unique(points, axis=0))))
    if n == 0 or k <= 1:
        return np.zeros(n, dtype=int)
    rng = np.random.default_rng(seed)
    best = None
    for _ in range(n_init):
        centres = [points[rng.integers(n)]]
        for _ in range(1, k):
            d2 = np.min(((points[:, None, :] - np.asarray(centres)[None]) ** 2).sum(-1), axis=1)
            total = d2.sum()
            centres.append(points[rng.choice(n, p=d2 / total)] if total > 0 else points[rng.integers(n)])
        c = np.asarray(centres, dtype=float)
        for _ in range(max_iter):
            labels = np.argmin(((points[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
            moved = np.array([points[labels == j].mean(0) if np.any(labels == j) else c[j] for j in range(k)])
            if np.allclose(moved, c):
                break
            c = moved
        labels = np.argmin(((points[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
        inertia = float(((points - c[labels]) ** 2).sum())
        if best is None or inertia < best[0] - 1e-12:
            best = (inertia, labels, c)
    _, labels, c = best
    order = np.lexsort(c.T[::-1])
    rank = np.empty(k, dtype=int)
    rank[order] = np.arange(k)
    return rank[labels]


CLUSTER_SCHEMA = T.StructType(
    [
        T.StructField("panel_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("cluster_size", T.IntegerType()),
        T.StructField("anomalous", T.BooleanType()),
    ]
)


def cluster_days(scores: DataFrame, clusters: int = 4, seed: int = 42) -> DataFrame:
    """k-means cluster of each day's component scores per panel; the smallest cluster is anomalous.

    Ties between equally small clusters go to the lowest cluster number.
    """
    wide = scores.groupBy("panel_id", "date").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("component", "score"))), lambda s: s["score"]).alias("p")
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date").reset_index(drop=True)
        pts = np.vstack(pdf["p"].to_numpy()).astype(float)
        labels = kmeans_labels(pts, clusters, seed)
        sizes = np.bincount(labels)
        present = np.flatnonzero(sizes)
        smallest = present[np.argmin(sizes[present])]
        return pd.DataFrame(
            {
                "panel_id": pdf["panel_id"].astype("int64"),
                "date": pdf["date"],
                "cluster": labels.astype("int32"),
                "cluster_size": sizes[labels].astype("int32"),
                "anomalous": labels == smallest,
            }
        )

    return wide.groupBy("panel_id").applyInPandas(run, CLUSTER_SCHEMA)


def anomalous_days(exclusive: DataFrame, dates: StudyDates = StudyDates(), components: int = 2, clusters: int = 4,
                   seed: int = 42) -> dict:
    """Profile, two-component scores and cluster flags of every pretreatment day."""
    profile = activity_profile(exclusive, dates)
    loadings = principal_components(moment_table(profile, ["panel_id"], "date", "feature", "x"), ["panel_id"], components)
    scores = component_scores(profile, loadings, ["panel_id"], "date", "feature", "x")
    return {"scores": scores, "flags": cluster_days(scores, clusters, seed)}


def attach_anomalies(panel: DataFrame, flags: DataFrame, dates: StudyDates = StudyDates()) -> DataFrame:
    """Each day's flag on all of its pretreatment panel rows; later rows were not assessed (NULL)."""
    f = flags.select("panel_id", "date", F.col("cluster").alias("anomaly_cluster"), F.col("anomalous").alias("_a"))
    out = panel.join(f, ["panel_id", "date"], "left")
    pre = F.col("date") <= lit_date(dates.fit_end)
    return out.withColumn("anomalous", F.when(pre, F.coalesce(F.col("_a"), F.lit(False)))).drop("_a")
