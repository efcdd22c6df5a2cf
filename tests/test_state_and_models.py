import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from counterpane.functions.columns import damped_horizon
from counterpane.operators import models as M
from counterpane.operators import state as S

D0 = dt.date(2020, 1, 1)


def test_rolling_slope_example(spark):
    # x = 1, NULL, 4, 2, 9 over a 5-day window has slope 1.6.
    xs = [1.0, None, 4.0, 2.0, 9.0]
    df = spark.createDataFrame(
        [(1, "s", D0 + dt.timedelta(days=i), x) for i, x in enumerate(xs)],
        "panel_id long, series string, date date, x double",
    )
    got = S.rolling_slope(df, windows=((5, 3),)).orderBy("date").collect()
    assert [r.slope for r in got[:3]] == [None, None, None]
    assert got[4].slope == pytest.approx(1.6)


def test_smoothed_rate_example(spark):
    # Prior 0.04 from the fit days; y = 1, n = 10 gives logit(2/35); n = 0 gives NULL.
    rows = [(1, "s", D0, 4.0, 100.0), (1, "s", D0 + dt.timedelta(days=1), 1.0, 10.0), (1, "s", D0 + dt.timedelta(days=2), 0.0, 0.0)]
    df = spark.createDataFrame(rows, "panel_id long, series string, date date, fake_merged double, n double")
    out = S.smoothed_rate(df, D0).orderBy("date").collect()
    assert out[0].prior == pytest.approx(0.04)
    assert out[1].target == pytest.approx(-2.803360, abs=1e-6)
    assert out[2].target is None


def test_damped_horizon(spark):
    got = spark.range(1).select(*[damped_horizon(F.lit(h)).alias(f"h{h}") for h in (1, 2, 120)]).first()
    assert got.h1 == pytest.approx(1.0) and got.h2 == pytest.approx(1.97) and got.h120 == pytest.approx(32.471374, abs=1e-6)


def _design(spark, seed=3, m=60, p=4, q=2):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(m, p)) * np.array([1.0, 2.0, 0.5, 3.0])
    Y = X @ rng.normal(size=(p, q)) + rng.normal(size=(m, q))
    mu, sd = X.mean(0), X.std(0)
    Z = (X - mu) / sd
    z_rows = [(1, D0 + dt.timedelta(days=i), f"f{j}", float(Z[i, j])) for i in range(m) for j in range(p)]
    y_rows = [(1, D0 + dt.timedelta(days=i), f"t{k}", float(Y[i, k])) for i in range(m) for k in range(q)]
    z = spark.createDataFrame(z_rows, "panel_id long, date date, feature string, z double")
    y = spark.createDataFrame(y_rows, "panel_id long, date date, target_series string, y double")
    return Z, Y, z, y


def _coefs(df):
    out = {}
    for r in df.collect():
        out[(r.target_series, r.feature)] = r.coefficient
    return out


def test_ridge_matches_closed_form(spark):
    Z, Y, z, y = _design(spark)
    alpha = 5.0
    got = _coefs(M.fit_ridge(M.cross_moments(z, y), alpha))
    Zc, Yc = Z - Z.mean(0), Y - Y.mean(0)
    W = np.linalg.solve(Zc.T @ Zc + alpha * np.eye(Z.shape[1]), Zc.T @ Yc)
    for k in range(Y.shape[1]):
        assert got[(f"t{k}", M.INTERCEPT)] == pytest.approx(Y[:, k].mean() - Z.mean(0) @ W[:, k])
        for j in range(Z.shape[1]):
            assert got[(f"t{k}", f"f{j}")] == pytest.approx(W[j, k], rel=1e-9, abs=1e-12)
    # Laws: residuals sum to zero and Z'r = alpha * w.
    w = np.array([got[("t0", f"f{j}")] for j in range(Z.shape[1])])
    r = Y[:, 0] - got[("t0", M.INTERCEPT)] - Z @ w
    assert abs(r.sum()) < 1e-8
    assert np.allclose(Z.T @ r, alpha * w, atol=1e-8)


def test_elastic_net_optimality(spark):
    Z, Y, z, y = _design(spark)
    alpha, rho = 0.3, 0.5
    got = _coefs(M.fit_elastic_net(M.cross_moments(z, y), alpha, rho))
    m = Z.shape[0]
    for k in range(Y.shape[1]):
        w = np.array([got[(f"t{k}", f"f{j}")] for j in range(Z.shape[1])])
        b = got[(f"t{k}", M.INTERCEPT)]
        r = Y[:, k] - b - Z @ w
        assert abs(r.mean()) < 1e-8
        grad = -(Z.T @ r) / m + alpha * (1 - rho) * w
        for j in range(Z.shape[1]):
            if abs(w[j]) > 1e-10:
                assert grad[j] + alpha * rho * np.sign(w[j]) == pytest.approx(0.0, abs=1e-8)
            else:
                assert abs(grad[j]) <= alpha * rho + 1e-8


def test_knn_matches_brute_force(spark):
    Z, Y, z, y = _design(spark, m=30)
    train_days = 20
    zt = z.where(F.col("date") < F.lit(D0 + dt.timedelta(days=train_days)))
    yt = y.where(F.col("date") < F.lit(D0 + dt.timedelta(days=train_days)))
    zq = z.where(F.col("date") >= F.lit(D0 + dt.timedelta(days=train_days)))
    got = {(r.date, r.target_series): r for r in M.knn_regress(zt, yt, zq, 3).collect()}
    for i in range(train_days, 30):
        dist = np.sqrt(((Z[:train_days] - Z[i]) ** 2).sum(1))
        order = sorted(range(train_days), key=lambda j: (dist[j], j))[:3]
        for k in range(Y.shape[1]):
            r = got[(D0 + dt.timedelta(days=i), f"t{k}")]
            assert r.neighbours == 3
            assert r.prediction == pytest.approx(Y[order, k].mean())


def test_rate_to_counts_bounds(spark):
    df = spark.createDataFrame(
        [(50.0, 10.0, "rate"), (-50.0, 10.0, "rate"), (5.0, 10.0, "count"), (-3.0, 10.0, "count"), (None, 10.0, "count")],
        "z double, e double, mode string",
    )
    got = [r.c for r in df.select(M.to_counts(F.col("z"), F.col("e"), F.col("mode")).alias("c")).collect()]
    assert got[0] == pytest.approx(10.0 / (1 + math.exp(-30)))
    assert got[2] == 10.0 and got[3] == 0.0 and got[4] is None
