"""Geodesic distance on the WGS84 ellipsoid.

Spark has no geography type, so distances between (lon, lat) degree pairs are computed from the
inverse formula of Vincenty (1975). ``with_geodesic_metres`` unrolls a fixed number of its
iterations as native column expressions, one projection per iteration, so the maths stays inside
whole-stage code generation. ``vincenty_batch`` is the same formula on numpy arrays with the
textbook stopping rule, for callers that need the iteration count; it runs inside a pandas UDF.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Ship this module's code with the UDF below, so Python workers need not have the package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)

#: Metres in the mile the track reports use.
METRES_PER_MILE = 1609.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lambda_step(lam: Column, big_l: Column, su1: Column, cu1: Column, su2: Column,
                 cu2: Column) -> tuple[Column, dict[str, Column]]:
    f = WGS84_F
    sin_l, cos_l = F.sin(lam), F.cos(lam)
    sin_sigma = F.sqrt((cu2 * sin_l) ** 2 + (cu1 * su2 - su1 * cu2 * cos_l) ** 2)
    cos_sigma = su1 * su2 + cu1 * cu2 * cos_l
    sigma = F.atan2(sin_sigma, cos_sigma)
    sin_alpha = F.coalesce(F.try_divide(cu1 * cu2 * sin_l, sin_sigma), F.lit(0.0))
    cos2_alpha = 1 - sin_alpha * sin_alpha
    cos_2sm = F.coalesce(F.try_divide(-2 * su1 * su2, cos2_alpha) + cos_sigma, F.lit(0.0))
    c = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
    new_lam = big_l + (1 - c) * f * sin_alpha * (
        sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (-1 + 2 * cos_2sm * cos_2sm)))
    parts = {"sin_sigma": sin_sigma, "cos_sigma": cos_sigma, "sigma": sigma,
             "cos2_alpha": cos2_alpha, "cos_2sm": cos_2sm}
    return new_lam, parts


def with_geodesic_metres(df: DataFrame, lon1: str, lat1: str, lon2: str, lat2: str, out: str,
                         iterations: int = 5) -> DataFrame:
    """Adds ``out``: metres from (lon1, lat1) to (lon2, lat2); NULL if any coordinate is NULL.

    Each iteration shrinks the longitude error by about the flattening (1/298), so five reach the
    fixed point to well under a millimetre at any distance, except for nearly antipodal points,
    where the inverse formula itself does not converge.
    """
    p = "__geo_"
    f = WGS84_F
    df = df.withColumns({
        p + "L": F.radians(F.pmod(_col(lon2) - _col(lon1) + 180.0, F.lit(360.0)) - 180.0),
        p + "U1": F.atan((1 - f) * F.tan(F.radians(_col(lat1)))),
        p + "U2": F.atan((1 - f) * F.tan(F.radians(_col(lat2)))),
    })
    df = df.withColumns({
        p + "su1": F.sin(F.col(p + "U1")), p + "cu1": F.cos(F.col(p + "U1")),
        p + "su2": F.sin(F.col(p + "U2")), p + "cu2": F.cos(F.col(p + "U2")),
        p + "lam": F.col(p + "L"),
    })
    args = [F.col(p + n) for n in ("L", "su1", "cu1", "su2", "cu2")]
    for _ in range(iterations):
        new_lam, _parts = _lambda_step(F.col(p + "lam"), *args)
        df = df.withColumn(p + "lam", new_lam)
    _, parts = _lambda_step(F.col(p + "lam"), *args)
    df = df.withColumns({p + k: v for k, v in parts.items()})
    sin_sigma, cos_sigma, sigma = F.col(p + "sin_sigma"), F.col(p + "cos_sigma"), F.col(p + "sigma")
    cos2_alpha, cos_2sm = F.col(p + "cos2_alpha"), F.col(p + "cos_2sm")
    a, b = WGS84_A, WGS84_B
    u2 = cos2_alpha * (a * a - b * b) / (b * b)
    big_a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    big_b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    d_sigma = big_b * sin_sigma * (cos_2sm + big_b / 4 * (
        cos_sigma * (-1 + 2 * cos_2sm * cos_2sm)
        - big_b / 6 * cos_2sm * (-3 + 4 * sin_sigma * sin_sigma) * (-3 + 4 * cos_2sm * cos_2sm)))
    metres = F.when(sin_sigma == 0, F.lit(0.0)).otherwise(b * big_a * (sigma - d_sigma))
    df = df.withColumn(out, metres)
    return df.drop(*[c for c in df.columns if c.startswith(p)])


def _terms(lam, su1, cu1, su2, cu2):
    sin_l, cos_l = np.sin(lam), np.cos(lam)
    ss = np.sqrt((cu2 * sin_l) ** 2 + (cu1 * su2 - su1 * cu2 * cos_l) ** 2)
    cs = su1 * su2 + cu1 * cu2 * cos_l
    sg = np.arctan2(ss, cs)
    sa = np.where(ss == 0, 0.0, cu1 * cu2 * sin_l / np.where(ss == 0, 1.0, ss))
    c2a = 1 - sa * sa
    c2m = np.where(c2a == 0, 0.0, cs - 2 * su1 * su2 / np.where(c2a == 0, 1.0, c2a))
    return ss, cs, sg, sa, c2a, c2m


def vincenty_batch(lon1: np.ndarray, lat1: np.ndarray, lon2: np.ndarray, lat2: np.ndarray,
                   tol: float = 1e-12, max_iter: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Vincenty's inverse formula on arrays: (metres, iterations used).

    The auxiliary longitude is iterated until it moves less than ``tol`` radians. Identical
    points give 0 metres after 0 iterations; pairs that do not converge within ``max_iter``
    iterations (nearly antipodal points) give NaN metres; NaN coordinates give NaN in both.
    """
    a, b, f = WGS84_A, WGS84_B, WGS84_F
    n = len(lon1)
    metres = np.full(n, np.nan)
    iters = np.full(n, np.nan)
    big_l = np.radians(np.mod(lon2 - lon1 + 180.0, 360.0) - 180.0)
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    count = np.zeros(n)
    active = ~(np.isnan(lon1) | np.isnan(lat1) | np.isnan(lon2) | np.isnan(lat2))
    with np.errstate(invalid="ignore"):
        ss, cs, sg, sa, c2a, c2m = _terms(lam, su1, cu1, su2, cu2)
        same = active & (ss == 0)
        metres[same], iters[same] = 0.0, 0
        active &= ~same
        converged = np.zeros(n, dtype=bool)
        while active.any():
            c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
            new_lam = big_l + (1 - c) * f * sa * (sg + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m)))
            step = np.abs(new_lam - lam)
            lam = np.where(active, new_lam, lam)
            count = np.where(active, count + 1, count)
            converged |= active & (step < tol)
            active &= (step >= tol) & (count < max_iter)
            ss, cs, sg, sa, c2a, c2m = _terms(lam, su1, cu1, su2, cu2)
        usq = c2a * (a * a - b * b) / (b * b)
        big_a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
        big_b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
        d_sigma = big_b * ss * (c2m + big_b / 4 * (
            cs * (-1 + 2 * c2m * c2m) - big_b / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
        dist = b * big_a * (sg - d_sigma)
    metres[converged] = dist[converged]
    iters[converged] = count[converged]
    failed = (count >= max_iter) & ~converged
    iters[failed] = count[failed]
    return metres, iters


@F.pandas_udf(T.StructType([T.StructField("metres", T.DoubleType()),
                            T.StructField("iterations", T.IntegerType())]))
def vincenty_udf(lon1: pd.Series, lat1: pd.Series, lon2: pd.Series, lat2: pd.Series) -> pd.DataFrame:
    """Arrow-batched Vincenty distance and iteration count; NULL where undefined."""
    m, it = vincenty_batch(lon1.to_numpy(dtype=float, na_value=np.nan),
                           lat1.to_numpy(dtype=float, na_value=np.nan),
                           lon2.to_numpy(dtype=float, na_value=np.nan),
                           lat2.to_numpy(dtype=float, na_value=np.nan))
    return pd.DataFrame({"metres": pd.array(np.where(np.isnan(m), None, m), dtype="Float64"),
                         "iterations": pd.array(np.where(np.isnan(it), None, it), dtype="Int32")})


def plane_angle(x: Column | str, y: Column | str, px: Column | str, py: Column | str) -> Column:
    """Degrees, in [0, 360), of ``atan2(px - x, py - y) - atan2(0, py - y)``; NULL if ``py = y``.

    This is the angle at (x, y) between the vertical through it and the previous point (px, py)
    as the track reports define it; it is not a compass bearing.
    """
    x, y, px, py = _col(x), _col(y), _col(px), _col(py)
    raw = F.degrees(F.atan2(px - x, py - y) - F.atan2(F.lit(0.0), py - y))
    return F.when(py != y, F.pmod(raw, F.lit(360.0)))
