"""Linear and nearest-neighbour regressors fitted per panel.

Every pass over design rows is a Spark join or aggregate: the design is
long (one row per panel, row date and feature), standardisation is a
grouped aggregate joined back, and the fits consume only cross-product
sums ``Z'Z`` and ``Z'Y`` per panel. Those sums are sized by the feature
count, so the per-panel solve in numpy (closed form for ridge, coordinate
descent for the elastic net) never sees the rows themselves. Many panels
fit in parallel, one group each.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from counterpane.functions.columns import lit_date
from counterpane.operators import neighbours

INTERCEPT = "(intercept)"


def next_day_design(state_wide: DataFrame, logs: DataFrame, features=("lag0", "mean7", "slope7")):
    """One-day-ahead design: state of every series on day d, log outcome of every series on d + 1.

    Returns ``(x_long, y_long)`` with columns ``(panel_id, date, feature, x)``
    and ``(panel_id, date, target_series, y)``; ``date`` is the row day d.
    """
    entries = F.array(
        *[F.struct(F.concat(F.col("series"), F.lit(f":{f}")).alias("feature"), F.col(f).alias("x")) for f in features]
    )
    x_long = state_wide.select("panel_id", "date", F.explode(entries).alias("e")).select(
        "panel_id", "date", "e.feature", "e.x"
    )
    y_long = logs.select(
        "panel_id", F.date_sub("date", 1).alias("date"), F.col("series").alias("target_series"), F.col("x").alias("y")
    )
    return x_long, y_long


def complete_rows(x_long: DataFrame, y_long: DataFrame | None, n_features: int, n_targets: int | None) -> DataFrame:
    """Row keys ``(panel_id, date)`` whose features (and targets) are all non-NULL."""
    fx = x_long.groupBy("panel_id", "date").agg(F.count("x").alias("_nx")).where(F.col("_nx") == n_features)
    if y_long is None:
        return fx.select("panel_id", "date")
    fy = y_long.groupBy("panel_id", "date").agg(F.count("y").alias("_ny")).where(F.col("_ny") == n_targets)
    return fx.join(fy, ["panel_id", "date"]).select("panel_id", "date")


def standardize_design(x_train: DataFrame, x_all: DataFrame) -> tuple[DataFrame, DataFrame]:
    """z-score features with the training rows' mean and population SD (SD 0 becomes 1)."""
    stats = x_train.groupBy("panel_id", "feature").agg(F.avg("x").alias("mu"), F.stddev_pop("x").alias("sd"))
    stats = stats.withColumn("sd", F.when((F.col("sd") == 0) | F.col("sd").isNull(), F.lit(1.0)).otherwise(F.col("sd")))
    z = x_all.join(stats, ["panel_id", "feature"]).withColumn("z", (F.col("x") - F.col("mu")) / F.col("sd"))
    return z.select("panel_id", "date", "feature", "z"), stats


def cross_moments(z: DataFrame, y: DataFrame) -> DataFrame:
    """Per panel: ``Z'Z`` (upper triangle), ``Z'Y``, column sums and row counts, as one long table.

    Columns: ``panel_id, kind, a, b, value, rows`` with kind ``zz``, ``zy``,
    ``z`` (sum of z), ``y`` (sum of y) and ``yy`` (sum of y squared).
    """
    a = z.select("panel_id", "date", F.col("feature").alias("a"), F.col("z").alias("za"))
    b = z.select("panel_id", "date", F.col("feature").alias("b"), F.col("z").alias("zb"))
    zz = a.join(b, ["panel_id", "date"]).where(F.col("a") <= F.col("b")).groupBy("panel_id", "a", "b").agg(
        F.sum(F.col("za") * F.col("zb")).alias("value"), F.count(F.lit(1)).alias("rows")
    ).withColumn("kind", F.lit("zz"))
    yt = y.select("panel_id", "date", F.col("target_series").alias("b"), "y")
    zy = a.join(yt, ["panel_id", "date"]).groupBy("panel_id", "a", "b").agg(
        F.sum(F.col("za") * F.col("y")).alias("value"), F.count(F.lit(1)).alias("rows")
    ).withColumn("kind", F.lit("zy"))
    zs = a.groupBy("panel_id", "a").agg(F.sum("za").alias("value"), F.count(F.lit(1)).alias("rows")).select(
        "panel_id", "a", F.lit("").alias("b"), "value", "rows", F.lit("z").alias("kind")
    )
    ys = yt.groupBy("panel_id", "b").agg(F.sum("y").alias("value"), F.count(F.lit(1)).alias("rows")).select(
        "panel_id", F.lit("").alias("a"), "b", "value", "rows", F.lit("y").alias("kind")
    )
    cols = ["panel_id", "kind", "a", "b", "value", "rows"]
    return zz.select(cols).unionByName(zy.select(cols)).unionByName(zs.select(cols)).unionByName(ys.select(cols))


COEF_SCHEMA = T.StructType(
    [
        T.StructField("panel_id", T.LongType()),
        T.StructField("target_series", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
    ]
)


def _unpack(pdf: pd.DataFrame):
    feats = sorted(set(pdf.loc[pdf["kind"] == "z", "a"]))
    targets = sorted(set(pdf.loc[pdf["kind"] == "y", "b"]))
    fi = {f: i for i, f in enumerate(feats)}
    ti = {t: i for i, t in enumerate(targets)}
    p, q = len(feats), len(targets)
    m = float(pdf.loc[pdf["kind"] == "y", "rows"].max())
    zz = np.zeros((p, p))
    zy = np.zeros((p, q))
    zs = np.zeros(p)
    ys = np.zeros(q)
    for kind, a, b, v in zip(pdf["kind"], pdf["a"], pdf["b"], pdf["value"]):
        if kind == "zz":
            zz[fi[a], fi[b]] = zz[fi[b], fi[a]] = v
        elif kind == "zy":
            zy[fi[a], ti[b]] = v
        elif kind == "z":
            zs[fi[a]] = v
        else:
            ys[ti[b]] = v
    # Centre the sums so the intercept is free.
    zbar, ybar = zs / m, ys / m
    gram = zz - m * np.outer(zbar, zbar)
    cross = zy - m * np.outer(zbar, ybar)
    return feats, targets, m, zbar, ybar, gram, cross


def _emit(panel_id, feats, targets, w, b):
    rows = []
    for j, t in enumerate(targets):
        rows.append((panel_id, t, INTERCEPT, float(b[j])))
        for i, f in enumerate(feats):
            rows.append((panel_id, t, f, float(w[i, j])))
    return pd.DataFrame(rows, columns=COEF_SCHEMA.fieldNames())


def fit_ridge(moments: DataFrame, alpha: float) -> DataFrame:
    """Multi-target ridge with a free intercept: minimises ``SSE + alpha * |w|^2`` per target."""

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        feats, targets, m, zbar, ybar, gram, cross = _unpack(pdf)
        w = np.linalg.solve(gram + alpha * np.eye(len(feats)), cross)
        b = ybar - zbar @ w
        return _emit(int(pdf["panel_id"].iloc[0]), feats, targets, w, b)

    return moments.groupBy("panel_id").applyInPandas(solve, COEF_SCHEMA)


def _coordinate_descent(g: np.ndarray, c: np.ndarray, l1: float, l2: float, tol: float = 1e-13, max_iter: int = 100000):
    p = len(c)
    w = np.zeros(p)
    diag = np.diag(g) + l2
    for _ in range(max_iter):
        delta = 0.0
        for j in range(p):
            rho = c[j] - g[j] @ w + g[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / diag[j] if diag[j] > 0 else 0.0
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta < tol:
            break
    return w


def fit_elastic_net(moments: DataFrame, alpha: float, l1_ratio: float) -> DataFrame:
    """Per-target elastic net with a free intercept.

    Minimises ``SSE / 2m + alpha * l1_ratio * |w|_1 + alpha * (1 - l1_ratio) / 2 * |w|^2``
    by cyclic coordinate descent on the centred Gram matrix.
    """

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        feats, targets, m, zbar, ybar, gram, cross = _unpack(pdf)
        g, c = gram / m, cross / m
        w = np.column_stack(
            [_coordinate_descent(g, c[:, j], alpha * l1_ratio, alpha * (1.0 - l1_ratio)) for j in range(len(targets))]
        ) if targets else np.zeros((len(feats), 0))
        b = ybar - zbar @ w
        return _emit(int(pdf["panel_id"].iloc[0]), feats, targets, w, b)

    return moments.groupBy("panel_id").applyInPandas(solve, COEF_SCHEMA)


def predict_linear(z: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Predictions per row and target: intercept + sum of z * coefficient."""
    slopes = coefficients.where(F.col("feature") != INTERCEPT)
    icpt = coefficients.where(F.col("feature") == INTERCEPT).select(
        "panel_id", "target_series", F.col("coefficient").alias("b")
    )
    summed = z.join(slopes, ["panel_id", "feature"]).groupBy("panel_id", "date", "target_series").agg(
        F.sum(F.col("z") * F.col("coefficient")).alias("s")
    )
    return summed.join(icpt, ["panel_id", "target_series"]).select(
        "panel_id", "date", "target_series", (F.col("b") + F.col("s")).alias("prediction")
    )


def knn_regress(z_train: DataFrame, y_train: DataFrame, z_query: DataFrame, k: int) -> DataFrame:
    """Mean target of the ``k`` nearest training rows by Euclidean distance.

    Rows are packed into feature-ordered arrays. A panel's rows, which the
    calendar bounds, meet in one task that leaves out most pairs by their distances to a
    few pivots. Ties go to the earlier training date.
    """

    def pack(df):
        return df.groupBy("panel_id", "date").agg(
            F.transform(F.sort_array(F.collect_list(F.struct("feature", "z"))), lambda s: s["z"]).alias("z")
        )

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        train, query = rows[rows["train"]].sort_values("date"), rows[~rows["train"]]
        if not len(train) or not len(query):
            return pd.DataFrame(columns=["panel_id", "date", "train_date"])
        found, _ = neighbours.nearest(np.vstack(train["z"].to_numpy()), np.vstack(query["z"].to_numpy()), k)
        each = found.shape[1]
        return pd.DataFrame({
            "panel_id": np.repeat(query["panel_id"].to_numpy(), each), "date": np.repeat(query["date"].to_numpy(), each),
            "train_date": train["date"].to_numpy()[found.ravel()],
        })

    rows = pack(z_train).withColumn("train", F.lit(True)).unionByName(pack(z_query).withColumn("train", F.lit(False)))
    nearest = rows.groupBy("panel_id").applyInPandas(search, "panel_id long, date date, train_date date")
    ys = y_train.withColumnRenamed("date", "train_date")
    joined = nearest.join(ys, ["panel_id", "train_date"])
    return joined.groupBy("panel_id", "date", "target_series").agg(
        F.count(F.lit(1)).cast("int").alias("neighbours"), F.avg("y").alias("prediction")
    )


def one_day_design(panel_logs: DataFrame, state_wide_df: DataFrame, fit_end: dt.date, n_series: int = 15):
    """Training design of the one-day-ahead stand-in: standardised features and targets.

    Returns ``(z_train, y_train, z_all, stats)``.
    """
    x_long, y_long = next_day_design(state_wide_df, panel_logs)
    n_features = 3 * n_series
    train_keys = complete_rows(
        x_long.where(F.date_add("date", 1) <= lit_date(fit_end)),
        y_long.where(F.date_add("date", 1) <= lit_date(fit_end)),
        n_features,
        n_series,
    )
    x_train = x_long.join(train_keys, ["panel_id", "date"], "left_semi")
    y_train = y_long.join(train_keys, ["panel_id", "date"], "left_semi")
    all_keys = complete_rows(x_long, None, n_features, None)
    x_all = x_long.join(all_keys, ["panel_id", "date"], "left_semi")
    z_all, stats = standardize_design(x_train, x_all)
    z_train = z_all.join(train_keys, ["panel_id", "date"], "left_semi")
    return z_train, y_train, z_all, stats


def to_counts(z, exposure, mode) -> "F.Column":
    """Link-scale prediction to a count.

    ``rate``: exposure times the logistic of z clipped to +-30.
    ``count``: ``exp(z) - 1`` clipped to ``[0, exposure]``.
    NULL when z or the exposure is NULL.
    """
    from counterpane.functions.columns import clip, sigmoid

    as_rate = exposure * sigmoid(z)
    raw = clip(F.expm1(z), 0.0, None)
    as_count = F.when(raw > exposure, exposure).otherwise(raw)
    out = F.when(mode == "rate", as_rate).otherwise(as_count)
    return F.when(z.isNull() | exposure.isNull(), F.lit(None).cast("double")).otherwise(out)
