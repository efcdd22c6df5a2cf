"""Principal components per key from distributed moment sums.

Rows never leave Spark: the cross-product sums ``n, sum x_i, sum x_i x_j``
are a grouped aggregate over a self-join of the long feature table on
``(key, row)``. Only the resulting p x p moment table of each key (sized
by the feature count, not by the rows) reaches one task, where numpy
solves the eigenproblem. Scores are a join of the long table to the
loadings and a grouped sum.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def moment_table(long: DataFrame, keys: list[str], row: str, feature: str, value: str) -> DataFrame:
    """Per key and feature pair: ``n``, ``sum x_i``, ``sum x_j``, ``sum x_i x_j``.

    ``long`` must hold one non-NULL value per ``(key, row, feature)``.
    """
    a = long.select(*keys, row, F.col(feature).alias("fi"), F.col(value).alias("xi"))
    b = long.select(*keys, row, F.col(feature).alias("fj"), F.col(value).alias("xj"))
    pairs = a.join(b, keys + [row]).where(F.col("fi") <= F.col("fj"))
    return pairs.groupBy(*keys, "fi", "fj").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("xi").alias("si"),
        F.sum("xj").alias("sj"),
        F.sum(F.col("xi") * F.col("xj")).alias("sij"),
    )


def _eig_schema(keys_schema: list[T.StructField]) -> T.StructType:
    return T.StructType(
        keys_schema
        + [
            T.StructField("component", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("loading", T.DoubleType()),
            T.StructField("center", T.DoubleType()),
            T.StructField("explained_ratio", T.DoubleType()),
            T.StructField("eigenvalue", T.DoubleType()),
        ]
    )


def principal_components(moments: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Loadings of the top components per key from a moment table.

    Components are unit eigenvectors of the sample covariance in decreasing
    eigenvalue order, ``min(k, features, rows - 1)`` of them, each signed so
    that its largest-magnitude loading is positive.
    """
    key_fields = [moments.schema[c] for c in keys]
    schema = _eig_schema([T.StructField(f.name, f.dataType) for f in key_fields])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        feats = sorted(set(pdf["fi"]) | set(pdf["fj"]))
        idx = {f: i for i, f in enumerate(feats)}
        p = len(feats)
        n = float(pdf["n"].max())
        sums = np.zeros(p)
        cross = np.zeros((p, p))
        for fi, fj, si, sj, sij in zip(pdf["fi"], pdf["fj"], pdf["si"], pdf["sj"], pdf["sij"]):
            i, j = idx[fi], idx[fj]
            cross[i, j] = cross[j, i] = sij
            if i == j:
                sums[i] = si
        mean = sums / n
        cov = (cross - n * np.outer(mean, mean)) / max(n - 1.0, 1.0)
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(vals)[::-1]
        vals, vecs = vals[order], vecs[:, order]
        total = float(np.sum(vals))
        n_comp = int(min(k, p, max(n - 1, 0)))
        out = []
        key_vals = {c: pdf[c].iloc[0] for c in keys}
        for c in range(n_comp):
            v = vecs[:, c]
            if v[np.argmax(np.abs(v))] < 0:
                v = -v
            ratio = float(vals[c] / total) if total > 0 else None
            for f, i in idx.items():
                out.append({**key_vals, "component": c + 1, "feature": f, "loading": float(v[i]),
                            "center": float(mean[i]), "explained_ratio": ratio, "eigenvalue": float(vals[c])})
        return pd.DataFrame(out, columns=schema.fieldNames())

    return moments.groupBy(*keys).applyInPandas(solve, schema)


def component_scores(long: DataFrame, loadings: DataFrame, keys: list[str], row: str, feature: str, value: str):
    """Scores of every row: ``sum over features of (x - center) * loading``."""
    joined = long.select(*keys, row, F.col(feature).alias("feature"), F.col(value).alias("_x")).join(
        loadings.select(*keys, "feature", "component", "loading", "center", "explained_ratio"), keys + ["feature"]
    )
    return joined.groupBy(*keys, "component", row).agg(
        F.sum((F.col("_x") - F.col("center")) * F.col("loading")).alias("score"),
        F.first("explained_ratio").alias("explained_ratio"),
    )
