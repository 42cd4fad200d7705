"""Transverse Mercator (UTM) projection by the Krueger series, 4th order in n.

The same formulas serve Spark columns and NumPy arrays: each function takes a
small math backend (``SPARK`` or ``NUMPY``), so the static grid built in Spark
and the kriging tasks that recompute cell positions agree exactly in method.

Forward (longitude, latitude in degrees -> x east, y north in metres):

    t  = sinh(atanh(sin phi) - e atanh(e sin phi))
    xi = atan2(t, cos dlon),  eta = atanh(sin dlon / sqrt(1 + t^2))
    x  = FE + k0 A (eta + sum alpha_j cos 2j xi sinh 2j eta)
    y  = FN + k0 A (xi  + sum alpha_j sin 2j xi cosh 2j eta)

Inverse uses the beta series back to the conformal sphere and the delta series
from conformal to geodetic latitude.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TransverseMercator:
    a: float = 6378137.0
    inv_f: float = 298.257222101
    k0: float = 0.9996
    lon0: float = 15.0
    false_easting: float = 500000.0
    false_northing: float = 0.0

    @property
    def n(self) -> float:
        f = 1.0 / self.inv_f
        return f / (2.0 - f)

    @property
    def rect_radius(self) -> float:
        n = self.n
        return self.a / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)

    @property
    def ecc(self) -> float:
        n = self.n
        return 2 * math.sqrt(n) / (1 + n)

    @property
    def alpha(self) -> tuple:
        n = self.n
        return (
            n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180,
            13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440,
            61 * n ** 3 / 240 - 103 * n ** 4 / 140,
            49561 * n ** 4 / 161280,
        )

    @property
    def beta(self) -> tuple:
        n = self.n
        return (
            n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96 - n ** 4 / 360,
            n ** 2 / 48 + n ** 3 / 15 - 437 * n ** 4 / 1440,
            17 * n ** 3 / 480 - 37 * n ** 4 / 840,
            4397 * n ** 4 / 161280,
        )

    @property
    def delta(self) -> tuple:
        n = self.n
        return (
            2 * n - 2 * n ** 2 / 3 - 2 * n ** 3 + 116 * n ** 4 / 45,
            7 * n ** 2 / 3 - 8 * n ** 3 / 5 - 227 * n ** 4 / 45,
            56 * n ** 3 / 15 - 136 * n ** 4 / 35,
            4279 * n ** 4 / 630,
        )


# EPSG:3045 (ETRS89 / UTM zone 33N): GRS80 ellipsoid, central meridian 15 E.
UTM33N_GRS80 = TransverseMercator()

# ETRS89 / UTM zones north: the EPSG code less this number is the zone.
ETRS89_UTM_CODES = {range(3038, 3052): 3012, range(25828, 25839): 25800}


def crs_projection(crs: str) -> TransverseMercator:
    """The projection of an ``EPSG:<code>`` of an ETRS89 UTM zone."""
    name, _, code = (crs or "").strip().upper().partition(":")
    for codes, less in ETRS89_UTM_CODES.items():
        if name == "EPSG" and code.isdigit() and int(code) in codes:
            return TransverseMercator(lon0=6.0 * (int(code) - less) - 183)
    raise ValueError(f"unsupported raster CRS {crs!r}; supported: ETRS89 UTM zones (EPSG:3038-3051, 25828-25838)")


class _Spark:
    sin, cos, tan = staticmethod(F.sin), staticmethod(F.cos), staticmethod(F.tan)
    sinh, cosh = staticmethod(F.sinh), staticmethod(F.cosh)
    asin, atan2, sqrt = staticmethod(F.asin), staticmethod(F.atan2), staticmethod(F.sqrt)
    atanh = staticmethod(F.atanh)

    @staticmethod
    def lit(v):
        return F.lit(v)


class _Numpy:
    sin, cos, tan, sinh, cosh = np.sin, np.cos, np.tan, np.sinh, np.cosh
    asin, atan2, sqrt, atanh = np.arcsin, np.arctan2, np.sqrt, np.arctanh

    @staticmethod
    def lit(v):
        return v


SPARK = _Spark
NUMPY = _Numpy


def conformal(lon, lat, tm: TransverseMercator = UTM33N_GRS80, m=SPARK):
    """(xi, eta) on the conformal sphere, the first stage of the forward projection."""
    deg = math.pi / 180
    phi = lat * deg
    dlon = (lon - m.lit(tm.lon0)) * deg
    e = tm.ecc
    sphi = m.sin(phi)
    t = m.sinh(m.atanh(sphi) - e * m.atanh(sphi * e))
    return m.atan2(t, m.cos(dlon)), m.atanh(m.sin(dlon) / m.sqrt(t * t + 1))


def series(xi, eta, tm: TransverseMercator = UTM33N_GRS80, m=SPARK):
    """(x, y) metres from conformal (xi, eta), the second stage of the forward projection."""
    sx, sy = eta, xi
    for j, a in enumerate(tm.alpha, start=1):
        sx = sx + a * m.cos(xi * (2 * j)) * m.sinh(eta * (2 * j))
        sy = sy + a * m.sin(xi * (2 * j)) * m.cosh(eta * (2 * j))
    k = tm.k0 * tm.rect_radius
    return sx * k + tm.false_easting, sy * k + tm.false_northing


def forward(lon, lat, tm: TransverseMercator = UTM33N_GRS80, m=SPARK):
    """(x, y) metres of (lon, lat) degrees; columns in, columns out (or arrays with ``m=NUMPY``)."""
    xi, eta = conformal(lon, lat, tm, m)
    return series(xi, eta, tm, m)


def inverse(x, y, tm: TransverseMercator = UTM33N_GRS80, m=SPARK):
    """(lon, lat) degrees of (x, y) metres."""
    k = tm.k0 * tm.rect_radius
    xi = (y - m.lit(tm.false_northing)) / k
    eta = (x - m.lit(tm.false_easting)) / k
    xp, ep = xi, eta
    for j, b in enumerate(tm.beta, start=1):
        xp = xp - b * m.sin(xi * (2 * j)) * m.cosh(eta * (2 * j))
        ep = ep - b * m.cos(xi * (2 * j)) * m.sinh(eta * (2 * j))
    chi = m.asin(m.sin(xp) / m.cosh(ep))
    phi = chi
    for j, d in enumerate(tm.delta, start=1):
        phi = phi + d * m.sin(chi * (2 * j))
    lam = m.atan2(m.sinh(ep), m.cos(xp))
    deg = 180 / math.pi
    return lam * deg + tm.lon0, phi * deg


def with_projection(df, lon: str = "lon", lat: str = "lat", x: str = "x", y: str = "y",
                    tm: TransverseMercator = UTM33N_GRS80):
    """Add projected ``x``, ``y`` columns; NULL where lon or lat is NULL.

    The two stages are materialised as named columns so the expression tree
    stays small.
    """
    xi, eta = conformal(F.col(lon), F.col(lat), tm)
    df = df.withColumns({"_tm_xi": xi, "_tm_eta": eta})
    px, py = series(F.col("_tm_xi"), F.col("_tm_eta"), tm)
    return df.withColumns({x: px, y: py}).drop("_tm_xi", "_tm_eta")


def with_geographic(df, x: str = "x", y: str = "y", lon: str = "lon", lat: str = "lat",
                    tm: TransverseMercator = UTM33N_GRS80):
    """Add ``lon``, ``lat`` degrees of projected ``x``, ``y``."""
    k = tm.k0 * tm.rect_radius
    xi = (F.col(y) - tm.false_northing) / k
    eta = (F.col(x) - tm.false_easting) / k
    df = df.withColumns({"_tm_xi": xi, "_tm_eta": eta})
    xi, eta = F.col("_tm_xi"), F.col("_tm_eta")
    xp, ep = xi, eta
    for j, b in enumerate(tm.beta, start=1):
        xp = xp - b * F.sin(xi * (2 * j)) * F.cosh(eta * (2 * j))
        ep = ep - b * F.cos(xi * (2 * j)) * F.sinh(eta * (2 * j))
    df = df.withColumns({"_tm_xp": xp, "_tm_ep": ep})
    xp, ep = F.col("_tm_xp"), F.col("_tm_ep")
    df = df.withColumn("_tm_chi", F.asin(F.sin(xp) / F.cosh(ep)))
    chi = F.col("_tm_chi")
    phi = chi
    for j, d in enumerate(tm.delta, start=1):
        phi = phi + d * F.sin(chi * (2 * j))
    deg = 180 / math.pi
    return df.withColumns({lon: F.atan2(F.sinh(ep), F.cos(xp)) * deg + tm.lon0, lat: phi * deg}) \
        .drop("_tm_xi", "_tm_eta", "_tm_xp", "_tm_ep", "_tm_chi")
