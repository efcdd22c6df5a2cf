import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from counterpane.operators import events, synthetic
from counterpane.plans import queries
from counterpane.sources.tables import read_table


@pytest.mark.parametrize("seed", range(8))
def test_weights_equal_a_slow_solver(seed):
    rng = np.random.default_rng(seed)
    x = 100 + rng.normal(0, 20, (200, 6)) @ rng.normal(size=(6, 6))
    x[:, 5] = x[:, 2]  # twice the same donor
    y = x @ rng.dirichlet(np.ones(6)) + rng.normal(0, 5, 200) + seed
    found = synthetic.simplex_weights(x, y)
    assert found.min() >= 0 and abs(found.sum() - 1) < 1e-9
    slow = np.full(6, 1 / 6)  # multiplicative steps stay inside the simplex
    rate = 1 / np.linalg.norm(x.T @ x, 2)
    for _ in range(60000):
        slow = slow - rate * (x.T @ (x @ slow - y))
        ordered = np.sort(slow)[::-1]
        above = (np.cumsum(ordered) - 1) / np.arange(1, 7)
        slow = np.maximum(slow - above[np.flatnonzero(ordered > above)[-1]], 0)
    error = lambda w: np.sqrt(np.mean((x @ w - y) ** 2))
    assert error(found) <= error(slow) * (1 + 1e-9) and abs(error(found) - error(slow)) < 1e-3 * error(slow)


def test_synthetic_paths(spark):
    """Invented series: the treated one is half of one donor and half of another until treatment."""
    days = [dt.date(2020, 3, 1) + dt.timedelta(days=i) for i in range(400)]
    rng = np.random.default_rng(1)
    a, b, c = (rng.integers(50, 150, 400).astype(float) for _ in range(3))
    rows = []
    for i, d in enumerate(days):
        half = (a[i] / a[:311].mean() + b[i] / b[:311].mean()) * 40
        for series, grouping, v in [("suspended_ha", "suspended", half if i < 311 else 0.0), ("A_ha", "A", a[i]), ("B_ha", "B", b[i] * 9), ("D_ha", "D", c[i]), ("F_ha", "F", 0.0)]:
            rows.append((1, series, grouping, "ha", d, None if i == 350 and series == "D_ha" else float(v)))
    panel = spark.createDataFrame(rows, "panel_id long, series string, grouping string, level string, date date, fake_merged double")
    weights = synthetic.donor_weights(synthetic.index_to_mean(panel)).collect()
    assert len(weights) == 1 and weights[0].fit_days == 311 and weights[0].fit_rmse < 1e-6
    assert {k: round(v, 6) for k, v in weights[0].weights.items()} == {"A_ha": 0.5, "B_ha": 0.5, "D_ha": 0.0}
    out = {r.date: r for r in synthetic.synthetic_control(panel, spark.createDataFrame(weights, synthetic.WEIGHTS)).collect()}
    assert len(out) == 400 and out[days[350]].synthetic is None
    want = (a[399] / a[:311].mean() + b[399] / b[:311].mean()) * 40
    assert abs(out[days[399]].synthetic - want) < 1e-6 * want and out[days[399]].gap == out[days[399]].synthetic


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vintages_equal_separate_batches(spark, data_root, folder):
    raw = read_table(spark, os.path.join(data_root, folder), "news_events").cache()
    ends = [dt.date(2020, 9, 7), dt.date(2021, 1, 5)]
    got = {(r.vintage, r.date, r.metric): (r.known, r.final) for r in events.event_metric_vintages(raw, ends).collect()}
    final = {r.date: r for r in events.event_daily_metrics(events.event_daily_table(raw, spark)).collect()}
    close = lambda a, b: a is b or a == pytest.approx(b, rel=1e-9, abs=1e-12)
    n = 0
    for end in ends:
        early = events.event_daily_table(raw.where(F.col("partition_date") <= F.lit(end)), spark)
        for r in events.event_daily_metrics(early).where(F.col("date") <= F.lit(end)).collect():
            for metric in events.EVENT_DAILY_COLUMNS[1:]:
                known, last = got[end, r.date, metric]
                assert close(known, r[metric]) and close(last, final[r.date][metric])
                n += 1
    assert n == len(got)
