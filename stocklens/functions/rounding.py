"""Two-decimal rounding that matches JavaScript's ``toFixed(2)``.

``toFixed`` rounds the exact binary value of a double, halves away from
zero, so 1.005 (stored as 1.00499999...) gives 1.00 while Spark's ``round``
gives 1.01. The expression below finds the exact remainder of ``x * 100``
with Dekker's split product and decides the half case from its sign. It is
pure column arithmetic, so it stays inside whole-stage code generation and
also works inside higher-order array functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2**27 + 1, Dekker's splitting constant for doubles


def r2(x: Column) -> Column:
    """Round a double to cents the way ``Number(x.toFixed(2))`` does.

    The formula uses its input several times, so apply it to a column, a
    lambda variable or a small expression: nested roundings of expressions
    would multiply the expression tree. Stage nested inputs into their own
    columns, or map over an array step by step.
    """
    ax = F.abs(x)
    m = ax * F.lit(100.0)
    c = ax * F.lit(_SPLIT)
    hi = c - (c - ax)
    err = (hi * F.lit(100.0) - m) + (ax - hi) * F.lit(100.0)
    fm = F.floor(m)
    frac = m - fm
    up = (frac > F.lit(0.5)) | ((frac == F.lit(0.5)) & (err >= F.lit(0.0)))
    rounded = (fm.cast("double") + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))) / F.lit(100.0)
    return F.when(x < F.lit(0.0), -rounded).otherwise(rounded)


def floor_zero(x: Column) -> Column:
    """``Math.max(0, x)`` without producing a negative zero."""
    return F.when(x > F.lit(0.0), x).otherwise(F.lit(0.0))


def two_decimal_text(x: Column) -> Column:
    """Shortest text of a two-decimal value: 4, 4.5, 4.44, 0, -2.5."""
    text = x.cast("decimal(20,2)").cast("string")
    return F.regexp_replace(text, r"\.?0+$", "")


def r2_array(x):
    """The same rounding for NumPy arrays, for code running in Python
    workers (model forecasts)."""
    import numpy as np

    x = np.asarray(x, dtype="float64")
    ax = np.abs(x)
    m = ax * 100.0
    c = ax * _SPLIT
    hi = c - (c - ax)
    err = (hi * 100.0 - m) + (ax - hi) * 100.0
    fm = np.floor(m)
    frac = m - fm
    up = (frac > 0.5) | ((frac == 0.5) & (err >= 0.0))
    rounded = (fm + np.where(up, 1.0, 0.0)) / 100.0
    return np.where(x < 0, -rounded, rounded)
