"""Model input and inference.

The ten features go to an already fitted per-feature affine scaler and then to
a temperature model. The linear model is a column expression over literal
weights (JVM side, codegen). The recurrent model feeds the ten scaled features
as ten time steps of one channel; it runs in an Arrow-batched pandas UDF that
evaluates a whole batch of rows at once with NumPy, so rows never cross into
Python one at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linktherm.settings import FEATURE_ORDER
from linktherm.sources.params import LinearModel, LstmWeights, Scaler

MEDIAN_KEYS = ("hour_utc", "ip", "lat", "lon", "technology", "side", "elevation", "link_id", "time")


def raw_features(features=FEATURE_ORDER) -> Column:
    """The ten model inputs as array<double>, in model order; a NULL feature stays NULL."""
    return F.array(*[F.col(f).cast("double") for f in features])


def scaled_features(raw: Column, scaler: Scaler) -> Column:
    """(raw[k] - offset_k) / scale_k with literal parameters."""
    return F.array(*[(raw[k] - F.lit(o)) / F.lit(s) for k, (o, s) in enumerate(zip(scaler.offsets, scaler.scales))])


def linear_prediction(scaled: Column, model: LinearModel) -> Column:
    """bias + sum of weight_k * scaled_k; NULL if any feature is NULL."""
    out = F.lit(model.bias)
    for k, w in enumerate(model.weights):
        out = out + F.lit(w) * scaled[k]
    return out


def complete_keys(df: DataFrame, keys=MEDIAN_KEYS) -> DataFrame:
    """Rows with every key present (the grouping of the per-reading median drops the rest)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def lstm_forward(x: np.ndarray, w: LstmWeights) -> np.ndarray:
    """Run the recurrent model on ``x`` of shape (rows, steps): one channel per step, state starts at 0."""
    n, steps = x.shape
    u = w.units
    h = np.zeros((n, u))
    c = np.zeros((n, u))
    for t in range(steps):
        z = x[:, t:t + 1] @ w.kernel + h @ w.recurrent + w.bias
        i = _sigmoid(z[:, :u])
        f = _sigmoid(z[:, u:2 * u])
        g = np.tanh(z[:, 2 * u:3 * u])
        o = _sigmoid(z[:, 3 * u:])
        c = f * c + i * g
        h = o * np.tanh(c)
    return (h @ w.dense_kernel)[:, 0] + w.dense_bias[0]


def _to_matrix(s: pd.Series, width: int) -> np.ndarray:
    out = np.full((len(s), width), np.nan)
    for r, a in enumerate(s.to_numpy()):
        if a is not None:
            v = np.asarray([np.nan if e is None else e for e in a], dtype=np.float64)
            out[r, :min(width, v.size)] = v[:width]
    return out


def lstm_udf(weights: LstmWeights, steps: int = len(FEATURE_ORDER)):
    """Pandas UDF: array<double> of scaled features -> air temperature, NULL if any input is missing."""

    @F.pandas_udf(T.DoubleType())
    def predict(scaled: pd.Series) -> pd.Series:
        x = _to_matrix(scaled, steps)
        bad = np.isnan(x).any(axis=1)
        y = lstm_forward(np.where(bad[:, None], 0.0, x), weights)
        # NaN becomes NULL on the way back through Arrow.
        return pd.Series(np.where(bad, np.nan, y))

    return predict
