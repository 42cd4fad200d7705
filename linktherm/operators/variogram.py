"""Empirical variogram of trend residuals and the model fitted to it.

Station rows are first reduced to one row per (round, location) with the
count, sum and sum of squares of the residuals. The binned means over all row
pairs then follow exactly from location pairs:

* two rows at one location: n (n - 1) / 2 pairs at distance 0, with
  sum of squared differences n q - s^2;
* locations a and b: n_a n_b pairs at their distance, with
  sum of squared differences n_b q_a + n_a q_b - 2 s_a s_b.

So the pair work grows with distinct locations per round, not with rows. A task
takes one round's locations and adds up its pairs a bounded number at a time, so
pairs are never rows of a table; if there are few rounds, several tasks share one.

The sampled variant bounds the work of a large round, however many stations it
has. Its rows are counted in square cells, and pairs of cells are put in rings
by the distance between them. Each ring may hold a fixed number of pairs: a
ring with fewer is taken whole, a larger one is sampled evenly and its pairs
count for those left out. Thin bins, such as that of the largest distances,
thus keep nearly all of their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linktherm.operators.kriging import per_round, rise
from linktherm.settings import VARIOGRAM_MODELS

BINS = 6
PAIRS_AT_ONCE = 1_000_000  # pairs held by a task
CELLS_ACROSS = 32  # cells along the longer side of a sampled round's extent
RING_PAIRS = 100_000  # row pairs drawn from each distance ring of a sampled round

#: Distance, number of row pairs and their sum of squared differences, for some location pairs or drawn row pairs.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def location_moments(residuals: DataFrame) -> DataFrame:
    return residuals.groupBy("round_end", "x", "y").agg(
        F.count(F.lit(1)).alias("n"), F.sum("residual").alias("s"), F.sum(F.col("residual") ** 2).alias("q")
    )


def location_pairs(loc: pd.DataFrame, block: int = 0, blocks: int = 1) -> Iterator[Pairs]:
    """The pairs of one round's locations, and those within locations; every ``blocks``-th part of them."""
    x, y, n, s, q = (loc[c].to_numpy(np.float64) for c in ("x", "y", "n", "s", "q"))
    many = n >= 2
    if block == 0 and many.any():
        yield np.zeros(int(many.sum())), (n * (n - 1) / 2)[many], (n * q - s ** 2)[many]
    step = max(1, PAIRS_AT_ONCE // len(loc))
    for at in range(block * step, len(loc), blocks * step):
        # lines at .. at + step, each with the locations after it
        a, b = (slice(at, at + step), None), slice(at + 1, None)
        after = np.arange(at + 1, len(loc)) > np.arange(at, min(at + step, len(loc)))[:, None]
        d = np.sqrt((x[a] - x[b]) ** 2 + (y[a] - y[b]) ** 2)
        yield d[after], (n[a] * n[b])[after], (n[b] * q[a] + n[a] * q[b] - 2 * s[a] * s[b])[after]


def bin_sums(pairs: Callable[[], Iterator[Pairs]], whole: Callable[[], Iterator[Pairs]], bins: int) -> pd.DataFrame:
    """Sums of ``pairs`` per bin: equal-width bins over the distances [dmin, dmax] of ``whole``, the last one closed."""
    low, high = np.inf, -np.inf
    for d, _, _ in whole():
        if d.size:
            low, high = min(low, d.min()), max(high, d.max())
    width, sums = (high - low) / bins, np.zeros((4, bins))
    for d, count, sq in pairs():
        of = np.minimum(np.floor((d - low) / width), bins - 1).astype(np.int64) if high > low else np.zeros(d.size, np.int64)
        sums += [np.bincount(of, v, bins) for v in (d * count, sq, count, np.ones(d.size))]
    found = pd.DataFrame(dict(zip(("d", "sq", "count", "drawn"), sums)))
    found.insert(0, "bin", np.arange(bins, dtype=np.int32))
    return found[found["drawn"] > 0]


BIN_SCHEMA = "round_end timestamp, bin int, d double, sq double, count double, drawn double"


def _per_round(df: DataFrame, sums: Callable[[pd.DataFrame, int], pd.DataFrame], counted: str, split: bool = True) -> DataFrame:
    """Mean distance, half the mean squared difference and number of pairs per round and bin."""
    df, blocks = per_round(df, split)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        found = sums(pdf, blocks)
        found.insert(0, "round_end", pdf["round_end"].iloc[0])
        return found

    return df.groupBy("round_end", "block").applyInPandas(run, BIN_SCHEMA).groupBy("round_end", "bin").agg(
        (F.sum("d") / F.sum("count")).alias("lag"), (F.sum("sq") / F.sum("count") / 2).alias("semivariance"),
        F.sum(counted).cast("bigint").alias("pairs"))


def empirical_variogram(residuals: DataFrame, bins: int = BINS) -> DataFrame:
    """Per round and bin: mean distance, mean half squared residual difference, pair count."""
    def sums(loc: pd.DataFrame, blocks: int) -> pd.DataFrame:
        loc = loc.sort_values(["x", "y"], ignore_index=True)
        block = int(loc["block"].iloc[0])
        return bin_sums(lambda: location_pairs(loc, block, blocks), lambda: location_pairs(loc), bins)

    return _per_round(location_moments(residuals), sums, "count")


def sampled_variogram(residuals: DataFrame, exact_limit: int = 20000, ring_pairs: int = RING_PAIRS, seed: int = 42,
                      bins: int = BINS) -> DataFrame:
    """As :func:`empirical_variogram`, but rounds above ``exact_limit`` rows use a seeded sample of their row pairs.

    ``pairs`` then counts the pairs drawn, and the bins span the distances among them. The same seed gives the same sample.
    """
    sizes = residuals.groupBy("round_end").agg(F.count(F.lit(1)).alias("_n"))
    rows = residuals.join(sizes, "round_end")
    exact = empirical_variogram(rows.where(F.col("_n") <= exact_limit), bins)

    def sums(pdf: pd.DataFrame, _: int) -> pd.DataFrame:
        def drawn() -> Iterator[Pairs]:
            return sampled_pairs(pdf, ring_pairs, seed)
        pdf = pdf.sort_values(["ip", "time", "x", "y", "residual"], ignore_index=True)
        return bin_sums(drawn, drawn, bins)

    large = rows.where(F.col("_n") > exact_limit).select("round_end", "ip", "time", "x", "y", "residual")
    return exact.unionByName(_per_round(large, sums, "drawn", split=False))


def sampled_pairs(rows: pd.DataFrame, ring_pairs: int, seed: int) -> Iterator[Pairs]:
    """Drawn row pairs of one round; each counts for as many pairs of its ring as it stands for.

    The pairs of two cells are numbered, and every 1/share-th number is taken, with a random offset in each step; a share
    of 1 takes them all.
    """
    rng = np.random.default_rng(seed)
    x, y, value = (rows[c].to_numpy(np.float64) for c in ("x", "y", "residual"))
    side = max(np.ptp(x), np.ptp(y)) / CELLS_ACROSS or 1.0
    u, v = (np.floor((c - c.min()) / side).astype(np.int64) for c in (x, y))
    cell, of, n = np.unique(u * (CELLS_ACROSS + 1) + v, return_inverse=True, return_counts=True)
    mixed = rng.permutation(len(rows))
    order = mixed[np.argsort(of[mixed], kind="stable")]  # cell by cell, in random order within one
    x, y, value, start = x[order], y[order], value[order], np.cumsum(n) - n

    # at most (CELLS_ACROSS + 1) ** 2 cells
    u, v = np.divmod(cell, CELLS_ACROSS + 1)
    a, b = np.triu_indices(cell.size)
    ring = np.round(np.hypot(u[a] - u[b], v[a] - v[b])).astype(np.int64)
    total = n[a] * n[b]
    share = np.minimum(1.0, ring_pairs / np.maximum(np.bincount(ring, total), 1))[ring]
    steps = np.ceil(total * share).astype(np.int64)
    done = np.cumsum(steps)
    at = 0
    while at < a.size:
        end = max(at + 1, int(np.searchsorted(done, done[at] - steps[at] + PAIRS_AT_ONCE, side="right")))
        both = np.repeat(np.arange(at, end), steps[at:end])
        step = np.arange(both.size) - np.repeat(np.cumsum(steps[at:end]) - steps[at:end], steps[at:end])
        number = np.floor((step + rng.random(both.size)) / share[both]).astype(np.int64)
        i, j = np.divmod(number, n[b[both]])
        keep = (number < total[both]) & ((a[both] != b[both]) | (i < j))
        both, i, j = both[keep], start[a[both[keep]]] + i[keep], start[b[both[keep]]] + j[keep]
        weight = 1 / share[both]
        yield np.hypot(x[i] - x[j], y[i] - y[j]), weight, weight * (value[i] - value[j]) ** 2
        at = end


# -- fit -------------------------------------------------------------------------------

FIT_SCHEMA = T.StructType([
    T.StructField("round_end", T.TimestampType()),
    T.StructField("model", T.StringType()),
    T.StructField("psill", T.DoubleType()),
    T.StructField("range_m", T.DoubleType()),
    T.StructField("nugget", T.DoubleType()),
    T.StructField("bins", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
])


def fit_curve(lag: np.ndarray, gamma: np.ndarray, model: str = "spherical", grid: int = 120, steps: int = 300) -> tuple:
    """Bounded robust fit with soft-L1 loss: (psill, range, nugget, loss).

    Bounds: 0 <= psill <= 10 max(gamma), 0 < range <= max(lag), 0 <= nugget <= max(gamma). The linear model has the range
    max(lag), where it has risen by psill. The power model is nugget + psill * lag ** range, with 0.001 <= range <= 1.999.
    Neither bounds psill from above.
    For a given range the model is linear in (psill, nugget), so these are found by iteratively reweighted least
    squares over the bounded rectangle, for many ranges at once. The best ranges of a grid are then refined. Where
    several sets reach the least loss, the range nearest a quarter of the largest lag is taken (for the power model the one
    nearest 1), then the least psill.
    """
    lag, gamma = np.asarray(lag, float), np.asarray(gamma, float)
    top, reach = (float(v.max()) if v.size else 0.0 for v in (gamma, lag))
    if reach <= 0:
        return 0.0, 0.0, float(gamma.mean()) if gamma.size else 0.0, 0.0
    unit = reach if model == "power" else 1.0  # keeps powers of the lag near 1
    start = 1.0 if model == "power" else reach / 4

    def solve(ranges: np.ndarray):
        x = rise(model, lag[None, :] / unit, ranges[:, None])
        # an unbounded model's least loss lies where some point is not below the curve
        most = top / np.where(x > 0, x, np.inf).min(axis=1) if model in ("linear", "power") else np.full(ranges.size, 10 * top)
        s, c = np.zeros(ranges.size), np.full(ranges.size, gamma.mean())
        for _ in range(steps):
            w = 1.0 / np.sqrt(1.0 + (c[:, None] + s[:, None] * x - gamma) ** 2)
            sw, sx, sxx = w.sum(1), (w * x).sum(1), (w * x * x).sum(1)
            sy, sxy = (w * gamma).sum(1), (w * x * gamma).sum(1)
            det = sw * sxx - sx * sx
            free_s = np.where(det > 1e-12 * sw * sxx, (sw * sxy - sx * sy) / np.where(det > 0, det, 1), 0.0)
            free_c = (sy - free_s * sx) / sw
            inside = (free_s >= 0) & (free_s <= most) & (free_c >= 0) & (free_c <= top)
            # outside the bounds the minimum lies on an edge of the rectangle
            low, high = np.zeros_like(sw), most
            safe = np.maximum(sxx, 1e-300)
            edge_s = np.stack([low, high, np.clip(sxy / safe, 0, most), np.clip((sxy - top * sx) / safe, 0, most)])
            edge_c = np.stack([np.clip(sy / sw, 0, top), np.clip((sy - high * sx) / sw, 0, top), low, np.full_like(sw, top)])
            cost = edge_s ** 2 * sxx + edge_c ** 2 * sw + 2 * edge_s * edge_c * sx - 2 * edge_s * sxy - 2 * edge_c * sy
            best = cost.argmin(axis=0), np.arange(sw.size)
            new_s, new_c = np.where(inside, free_s, edge_s[best]), np.where(inside, free_c, edge_c[best])
            moved = max(np.abs(new_s - s).max(), np.abs(new_c - c).max())
            s, c = new_s, new_c
            if moved <= 1e-12 * max(top, 1e-300):
                break
        error = c[:, None] + s[:, None] * x - gamma
        return s, c, np.sum(2 * error ** 2 / (np.sqrt(1 + error ** 2) + 1), axis=1)

    ranges = {"linear": np.array([reach]), "power": np.unique(np.append(np.linspace(0.001, 1.999, grid), start))}.get(
        model, np.unique(np.concatenate([np.linspace(reach / grid, reach, grid), lag[lag > 0], [start]])))
    s, c, loss = solve(ranges)

    def refine(lows: np.ndarray, highs: np.ndarray) -> None:
        nonlocal ranges, s, c, loss
        fine = np.unique(np.linspace(lows, highs, 21))
        found = solve(fine)
        ranges, s, c, loss = (np.concatenate(v) for v in ((ranges, fine), (s, found[0]), (c, found[1]), (loss, found[2])))
        ranges, first = np.unique(ranges, return_index=True)
        s, c, loss = s[first], c[first], loss[first]

    def around(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ranges[np.maximum(at - 1, 0)], ranges[np.minimum(at + 1, len(ranges) - 1)]

    for _ in range(5):
        valley = np.flatnonzero((loss <= np.r_[np.inf, loss[:-1]]) & (loss <= np.r_[loss[1:], np.inf]))
        refine(*around(valley[np.argsort(loss[valley], kind="stable")[:4]]))

    def nearest_best() -> int:
        tied = np.flatnonzero(loss <= loss.min() + max(1e-9 * loss.min(), 1e-12))
        return int(tied[np.argmin(np.abs(ranges[tied] - start))])

    for _ in range(4):
        refine(*around(np.array([nearest_best()])))
    b = nearest_best()
    return float(s[b] / unit ** ranges[b]), float(ranges[b]), float(c[b]), float(loss[b])


def fit_variogram(empirical: DataFrame, model: str = "spherical") -> DataFrame:
    """One fit of ``model`` per round to its (at most a few) empirical bins."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        s, r, c, loss = fit_curve(pdf["lag"].to_numpy(), pdf["semivariance"].to_numpy(), model)
        return pd.DataFrame({"round_end": [pdf["round_end"].iloc[0]], "model": [model], "psill": [s],
                             "range_m": [r], "nugget": [c], "bins": [len(pdf)], "loss": [loss]})

    # few rows, much work: spread the rounds whatever their size
    parts = 2 * empirical.sparkSession.sparkContext.defaultParallelism
    return empirical.repartition(parts, "round_end").groupBy("round_end").applyInPandas(fit, FIT_SCHEMA)


def compare_models(empirical: DataFrame, models: tuple = VARIOGRAM_MODELS) -> DataFrame:
    """Every model's fit per round, with ``best`` on the one of least loss (within 1e-6 the first of ``models``).

    ``params`` is psill, range, nugget; for the linear model slope, nugget; for the power model scale, exponent, nugget.
    """
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        fits = [fit_curve(pdf["lag"].to_numpy(), pdf["semivariance"].to_numpy(), m) for m in models]
        params = [[s / r if r else 0.0, c] if m == "linear" else [s, r, c] for m, (s, r, c, _) in zip(models, fits)]
        loss = np.array([f[3] for f in fits])
        best = int(np.argmax(loss <= loss.min() + 1e-6))
        return pd.DataFrame({"round_end": pdf["round_end"].iloc[0], "variogram_model": models, "params": params, "loss": loss,
                             "best": np.arange(len(models)) == best})

    parts = 2 * empirical.sparkSession.sparkContext.defaultParallelism
    return empirical.repartition(parts, "round_end").groupBy("round_end").applyInPandas(
        fit, "round_end timestamp, variogram_model string, params array<double>, loss double, best boolean")
