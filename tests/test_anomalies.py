import datetime as dt
import itertools

import numpy as np
import pandas as pd

from counterpane.operators import anomalies
from counterpane.settings import StudyDates, series_names

DATES = StudyDates(
    feed_start=dt.date(2020, 1, 1), feed_end=dt.date(2020, 2, 29),
    panel_start=dt.date(2020, 1, 1), panel_end=dt.date(2020, 2, 29),
    fit_end=dt.date(2020, 1, 31), rollout_start=dt.date(2020, 2, 1),
    treated_start=dt.date(2020, 2, 5), index_base_start=dt.date(2020, 1, 1),
)
PLANTED = {dt.date(2020, 1, 9), dt.date(2020, 1, 20)}
GAP_DAY = dt.date(2020, 1, 15)


def _exclusive(spark):
    rng = np.random.default_rng(7)
    rows = []
    for pid in (1, 2):
        for d in pd.date_range("2020-01-01", "2020-02-29").date:
            for s in series_names():
                if pid == 2 and s == "A_ha" and d == GAP_DAY:
                    continue  # a gap: counts as 0 in the profile
                # A_ha is a small series, so its gap is not itself an outlier.
                base = 1000.0 if d in PLANTED else (0.3 if s == "A_ha" else 10.0)
                noise = 0.1 if s == "A_ha" else 1.0
                vals = {m: base + rng.normal(0, noise) for m in anomalies.PROFILE_MEASURES}
                rows.append({"panel_id": pid, "date": d, "series": s, **vals})
    return spark.createDataFrame(pd.DataFrame(rows))


def test_planted_days_form_the_smallest_cluster(spark):
    exclusive = _exclusive(spark)
    flags = anomalies.anomalous_days(exclusive, DATES)["flags"].toPandas()
    assert set(flags["panel_id"]) == {1, 2}
    assert len(flags) == 2 * 31
    for pid, g in flags.groupby("panel_id"):
        assert set(g.loc[g["anomalous"], "date"]) == PLANTED


def test_profile_fills_gaps_with_zero(spark):
    profile = anomalies.activity_profile(_exclusive(spark), DATES).toPandas()
    assert len(profile) == 2 * 31 * 15 * len(anomalies.PROFILE_MEASURES)
    gap = profile[(profile["panel_id"] == 2) & (profile["date"] == GAP_DAY) & profile["feature"].str.startswith("A_ha:")]
    assert len(gap) == len(anomalies.PROFILE_MEASURES)
    assert (gap["x"] == 0.0).all()


def test_flags_only_pretreatment_rows(spark):
    exclusive = _exclusive(spark)
    flags = anomalies.anomalous_days(exclusive, DATES)["flags"]
    panel = exclusive.select("panel_id", "date", "series")
    out = anomalies.attach_anomalies(panel, flags, DATES).toPandas()
    assert len(out) == exclusive.count()
    late = out[out["date"] > DATES.fit_end]
    assert late["anomalous"].isna().all()
    early = out[out["date"] <= DATES.fit_end]
    assert early["anomalous"].notna().all()
    assert set(early.loc[early["anomalous"].astype(bool), "date"]) == PLANTED


def _inertia(points, labels):
    return sum(((points[labels == j] - points[labels == j].mean(0)) ** 2).sum() for j in set(labels))


def test_kmeans_reaches_the_best_two_way_split():
    rng = np.random.default_rng(3)
    points = np.vstack([rng.normal(0, 1, (5, 2)), rng.normal(6, 1, (4, 2))])
    labels = anomalies.kmeans_labels(points, 2, seed=1)
    best = min(
        _inertia(points, np.array(assign))
        for assign in itertools.product([0, 1], repeat=len(points))
        if 0 < sum(assign) < len(points)
    )
    assert abs(_inertia(points, labels) - best) < 1e-9


def test_kmeans_with_fewer_distinct_points_than_clusters():
    points = np.array([[1.0, 1.0], [1.0, 1.0], [2.0, 2.0]])
    labels = anomalies.kmeans_labels(points, 4, seed=0)
    assert len(set(labels)) == 2
    assert labels[0] == labels[1] != labels[2]
