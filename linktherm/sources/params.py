"""Small parameter tables: raster geometry, scaler, model weights, palette.

These tables describe fixed-size parameters (one raster, ten features, one
small network, one colour ramp), not data. They are read with a hard row
limit and turned into Python values, so that downstream expressions use
literals that Catalyst folds and whole-stage codegen compiles. A table larger
than its limit is rejected instead of being pulled to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from linktherm.settings import FEATURE_ORDER


class ParameterError(ValueError):
    """A parameter table is malformed or larger than its bound."""


def bounded_rows(df: DataFrame, limit: int, what: str) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ParameterError(f"{what}: more than {limit} rows; this is a parameter table, not data")
    return rows


@dataclass(frozen=True)
class RasterSpec:
    """Affine map of pixel corners to metres: x = a col + b row + c, y = d col + e row + f."""

    a: float
    b: float
    c: float
    d: float
    e: float
    f: float
    width: int
    height: int
    nodata: float | None
    crs: str = "EPSG:3045"

    @property
    def det(self) -> float:
        return self.a * self.e - self.b * self.d


def raster_spec(df: DataFrame) -> RasterSpec:
    rows = bounded_rows(df, 1, "raster_spec")
    if not rows:
        raise ParameterError("raster_spec: no row")
    r = rows[0]
    spec = RasterSpec(r["a"], r["b"], r["c"], r["d"], r["e"], r["f"], int(r["width"]), int(r["height"]),
                      r["nodata"], r["crs"] or "EPSG:3045")
    if spec.det == 0:
        raise ParameterError("raster_spec: the affine map is singular")
    return spec


@dataclass(frozen=True)
class Scaler:
    """Per-feature affine scaler: scaled = (raw - offset) / scale."""

    offsets: tuple
    scales: tuple


def feature_scaler(df: DataFrame, n_features: int = len(FEATURE_ORDER)) -> Scaler:
    rows = bounded_rows(df, n_features, "feature_scaler")
    by_pos = {int(r["position"]): r for r in rows}
    if sorted(by_pos) != list(range(n_features)):
        raise ParameterError(f"feature_scaler: positions must be 0..{n_features - 1}, got {sorted(by_pos)}")
    offsets = tuple(float(by_pos[k]["offset"]) for k in range(n_features))
    scales = tuple(float(by_pos[k]["scale"]) for k in range(n_features))
    if any(s == 0 for s in scales):
        raise ParameterError("feature_scaler: a scale is zero")
    return Scaler(offsets, scales)


@dataclass(frozen=True)
class LinearModel:
    bias: float
    weights: tuple


def linear_model(df: DataFrame, features: tuple = FEATURE_ORDER) -> LinearModel:
    rows = bounded_rows(df, len(features) + 1, "model_weights")
    terms = {r["term"]: float(r["weight"]) for r in rows}
    missing = [t for t in ("bias",) + tuple(features) if t not in terms]
    if missing:
        raise ParameterError(f"model_weights: missing terms {missing}")
    return LinearModel(terms["bias"], tuple(terms[f] for f in features))


@dataclass(frozen=True)
class LstmWeights:
    """One LSTM layer and a dense head; gate blocks ordered input, forget, cell, output."""

    kernel: np.ndarray      # (channels, 4 units)
    recurrent: np.ndarray   # (units, 4 units)
    bias: np.ndarray        # (4 units,)
    dense_kernel: np.ndarray  # (units, 1)
    dense_bias: np.ndarray    # (1,)

    @property
    def units(self) -> int:
        return self.recurrent.shape[0]


def lstm_weights(df: DataFrame) -> LstmWeights:
    rows = bounded_rows(df, 5, "lstm_weights")
    mats = {}
    for r in rows:
        vals = np.asarray(r["values"], dtype=np.float64)
        if vals.size != r["rows"] * r["cols"]:
            raise ParameterError(f"lstm_weights: {r['name']} has {vals.size} values for {r['rows']}x{r['cols']}")
        mats[r["name"]] = vals.reshape(r["rows"], r["cols"])
    need = ("lstm_kernel", "lstm_recurrent", "lstm_bias", "dense_kernel", "dense_bias")
    missing = [n for n in need if n not in mats]
    if missing:
        raise ParameterError(f"lstm_weights: missing {missing}")
    w = LstmWeights(mats["lstm_kernel"], mats["lstm_recurrent"], mats["lstm_bias"].reshape(-1),
                    mats["dense_kernel"], mats["dense_bias"].reshape(-1))
    u = w.units
    if w.recurrent.shape != (u, 4 * u) or w.kernel.shape[1] != 4 * u or w.bias.size != 4 * u \
            or w.dense_kernel.shape[0] != u:
        raise ParameterError("lstm_weights: inconsistent shapes")
    return w


@dataclass(frozen=True)
class Palette:
    """Colour ramp stops sorted by position, as 0-255 channel values."""

    positions: tuple
    rgb: tuple  # ((r, g, b), ...)


def palette(df: DataFrame, max_stops: int = 256) -> Palette:
    rows = bounded_rows(df, max_stops, "palette_stops")
    if not rows:
        raise ParameterError("palette_stops: no stop")
    stops = sorted((float(r["position"]), str(r["colour"]).strip()) for r in rows)
    rgb = []
    for _, colour in stops:
        h = colour.lstrip("#")
        if len(h) != 6:
            raise ParameterError(f"palette_stops: bad colour {colour!r}")
        rgb.append(tuple(int(h[k:k + 2], 16) for k in (0, 2, 4)))
    return Palette(tuple(p for p, _ in stops), tuple(rgb))
