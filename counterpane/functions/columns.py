"""Reusable column expressions.

All helpers return JVM-side expressions, so they stay inside whole-stage
code generation. They are written for ANSI mode: divisions use
``try_divide`` and casts use ``try_cast``.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lit_date(value: dt.date | str) -> Column:
    """A date literal."""
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def finite_or_null(c: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    c = c.cast("double")
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast("double")).otherwise(c)


def try_double(c: Column) -> Column:
    """Parse text as a double; NULL when it is not a finite number."""
    return finite_or_null(c.try_cast("double"))


def clip(c: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clip while keeping NULL (``greatest(NULL, 0)`` would give 0)."""
    out = c
    if low is not None:
        out = F.when(out < F.lit(low), F.lit(low)).otherwise(out)
    if high is not None:
        out = F.when(out > F.lit(high), F.lit(high)).otherwise(out)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(out.cast("double"))


def logit(p: Column, eps: float = 1e-5) -> Column:
    """``ln(p / (1 - p))`` with p clipped to ``[eps, 1 - eps]``."""
    q = clip(p, eps, 1.0 - eps)
    return F.log(q / (F.lit(1.0) - q))


def sigmoid(z: Column, bound: float = 30.0) -> Column:
    """Logistic function of z clipped to ``[-bound, bound]``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-clip(z, -bound, bound)))


def log1p_pos(c: Column) -> Column:
    """``ln(1 + max(x, 0))`` keeping NULL."""
    return F.log1p(clip(c, 0.0, None))


def expm1_pos(c: Column) -> Column:
    """``max(exp(x) - 1, 0)`` keeping NULL."""
    return clip(F.expm1(c), 0.0, None)


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over pairs where both are non-NULL.

    NULL with fewer than two pairs or when either variance is zero, where
    the built-in ``corr`` would raise under ANSI mode or return NaN.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    den = F.sqrt(sxx * syy)
    return F.when(
        (F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0),
        F.try_divide(sxy, den),
    )


def weekday0(date_col: Column) -> Column:
    """Day of week with Monday = 0 .. Sunday = 6."""
    return F.weekday(date_col)


def damped_horizon(h: Column, damping: float = 0.97) -> Column:
    """``(1 - damping^h) / (1 - damping)``, the damped trend multiplier."""
    return (F.lit(1.0) - F.pow(F.lit(damping), h.cast("double"))) / F.lit(1.0 - damping)


def date_spine(spark, start: dt.date | str, end: dt.date | str, name: str = "date") -> DataFrame:
    """One row per day, both ends included."""
    return spark.range(1).select(
        F.explode(F.sequence(lit_date(start), lit_date(end), F.expr("interval 1 day"))).alias(name)
    )


def two_pi() -> Column:
    return F.lit(2.0 * math.pi)
