import datetime as dt
import math
import re

import pytest
from counterpane.operators import evaluation as V

D0 = dt.date(2020, 11, 1)


def test_score_example(spark):
    # Actual totals 100, 200; predicted 110, 170 (one series, made-up values).
    rows = [(1, "s", D0, 100.0, 110.0), (1, "s", D0 + dt.timedelta(days=1), 200.0, 170.0)]
    cells = spark.createDataFrame(rows, "panel_id long, series string, date date, a double, p double")
    r = V.forecast_score(cells, D0, D0 + dt.timedelta(days=1), n_series=1).first()
    assert r.wape == pytest.approx(40 / 300) and r.bias_share == pytest.approx(20 / 300)
    assert r.mean_error == pytest.approx(-10) and r.rmse == pytest.approx(500**0.5)


def test_blocked_splits_example(spark):
    dates = spark.createDataFrame([(D0 + dt.timedelta(days=i),) for i in range(10)], "date date")
    got = V.blocked_splits(dates, 3).collect()
    idx = {D0 + dt.timedelta(days=i): i + 1 for i in range(10)}
    by = {}
    for r in got:
        by.setdefault((r.split, r.role), []).append(idx[r.date])
    assert sorted(by[(1, "train")]) == [1, 2, 3] and sorted(by[(1, "validate")]) == [4, 5, 6]
    assert sorted(by[(2, "train")]) == list(range(1, 7)) and sorted(by[(2, "validate")]) == [7, 8]
    assert sorted(by[(3, "train")]) == list(range(1, 9)) and sorted(by[(3, "validate")]) == [9, 10]


def test_bridge_calibration_effective_days(spark):
    end = dt.date(2021, 1, 5)
    rows = [(1, "A_ha", end - dt.timedelta(days=i), 10.0, 9.0) for i in range(28)]
    cells = spark.createDataFrame(rows, "panel_id long, series string, date date, a double, p double")
    r = V.bridge_calibration(cells, end).first()
    assert r.effective_days == pytest.approx(17.110182, abs=1e-6) and r.shrink == pytest.approx(0.532858, abs=1e-6)


def test_residual_blocks_example(spark):
    # 30 consecutive days, the 15th incomplete: blocks start on days 1, 16 and 17.
    rows = []
    for i in range(30):
        rows.append((1, 1, "s", D0 + dt.timedelta(days=i), 0.1 * i, i != 14))
    res = spark.createDataFrame(rows, "panel_id long, fold int, series string, date date, residual double, complete_day boolean")
    starts = sorted({r.block_start for r in V.residual_blocks(res).collect()})
    assert starts == [D0, D0 + dt.timedelta(days=15), D0 + dt.timedelta(days=16)]


def _shuffles(df):
    """What the plan deals rows by, once for each shuffle."""
    return re.findall(r"hashpartitioning\((.*)\)", df._jdf.queryExecution().executedPlan().toString())
