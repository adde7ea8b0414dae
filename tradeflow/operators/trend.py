"""Local quadratic regression (LOESS) of one measure against another, per group.

Each point is fitted from its group's nearest ``floor(span * n)`` points with tricube
weights (Cleveland and Devlin, 1988, JASA 83(403)).  Groups are small and bounded by
design (one point per year of a country), so each group is fitted in one Arrow batch
with NumPy via ``applyInPandas`` while Spark shuffles the groups across tasks.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

# Ship this module's functions with the task instead of importing the package on the
# Python workers, so the fit runs wherever the session's workers run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def loess_fit(x: np.ndarray, y: np.ndarray, span: float = 0.75) -> np.ndarray:
    """Fitted values of a degree-2 LOESS at every observed ``x``; NaN where undefined.

    For point ``x0``: ``q = floor(span * n)``, ``h`` the q-th smallest ``|xi - x0|``,
    weights ``(1 - (|xi - x0| / h)^3)^3`` inside ``h`` and 0 outside, and a weighted
    least-squares fit of ``y = a + b x + c x^2``.  The fit is undefined when ``h`` is 0 or
    fewer than three distinct ``x`` carry weight (no unique quadratic).
    """
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    n = len(x)
    out = np.full(n, np.nan)
    q = int(math.floor(span * n))
    if q < 1:
        return out
    for i in range(n):
        dist = np.abs(x - x[i])
        h = np.partition(dist, q - 1)[q - 1]
        if not h > 0:
            continue
        u = dist / h
        w = np.where(u < 1.0, (1.0 - u**3) ** 3, 0.0)
        used = w > 0
        if np.unique(x[used]).size < 3:
            continue
        # Local coordinates centred on the point and scaled by h keep the system well
        # conditioned; the fitted value at the point is then the intercept.
        t = (x[used] - x[i]) / h
        sw = np.sqrt(w[used])
        design = np.column_stack([np.ones_like(t), t, t * t]) * sw[:, None]
        coef, *_ = np.linalg.lstsq(design, y[used] * sw, rcond=None)
        out[i] = coef[0]
    return out


def local_quadratic_trend(
    points: DataFrame,
    key: str,
    x: str,
    y: str,
    *,
    carry: tuple[str, ...] = ("year",),
    span: float = 0.75,
) -> DataFrame:
    """Fit :func:`loess_fit` within each ``key`` group and return every point with its fit.

    Returns ``(key, *carry, x, y, fitted)``; ``fitted`` is NULL where the fit is undefined.
    """
    in_fields = {f.name: f for f in points.schema.fields}
    schema = StructType(
        [in_fields[key], *[in_fields[c] for c in carry],
         StructField("x", DoubleType()), StructField("y", DoubleType()), StructField("fitted", DoubleType())]
    )
    names = [key, *carry]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(carry) or [x]).reset_index(drop=True)
        fitted = loess_fit(pdf[x].to_numpy(dtype=float), pdf[y].to_numpy(dtype=float), span)
        out = pdf[names].copy()
        out["x"] = pdf[x].astype(float)
        out["y"] = pdf[y].astype(float)
        out["fitted"] = pd.Series(fitted).where(~np.isnan(fitted), None)
        return out

    return points.select(*names, x, y).groupBy(key).applyInPandas(fit, schema)
