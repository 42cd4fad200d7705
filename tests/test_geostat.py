"""Kriging, neighbour search and trend models against brute force and their defining properties."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linktherm.operators import kriging as kr
from linktherm.operators.inference import lstm_forward
from linktherm.sources.params import LstmWeights

UTC = dt.timezone.utc
VG = kr.Variogram(0.2, 4.0, 60000.0)


def _all_rows(n):
    return np.tile(np.arange(n), (1, 1))


@settings(max_examples=30, deadline=None)
@given(st.integers(min_value=2, max_value=12), st.integers(min_value=0, max_value=10_000))
def test_weights_sum_to_one_and_unique_station_is_exact(n, seed):
    rng = np.random.default_rng(seed)
    sx, sy = rng.uniform(0, 100000, n), rng.uniform(0, 100000, n)
    const = np.full(n, 3.25)
    cx, cy = rng.uniform(0, 100000, 5), rng.uniform(0, 100000, 5)
    nb = np.tile(np.arange(n), (5, 1))
    # constant residuals are reproduced exactly when the weights sum to 1
    assert np.allclose(kr.solve_kriging(sx, sy, const, cx, cy, nb, VG), 3.25)
    vals = rng.normal(size=n)
    at = kr.solve_kriging(sx, sy, vals, sx[:1], sy[:1], np.tile(np.arange(n), (1, 1)), VG)
    assert at[0] == pytest.approx(vals[0], abs=1e-8)


def test_two_station_closed_form():
    sx, sy = np.array([0.0, 30000.0]), np.array([0.0, 0.0])
    v = np.array([1.0, -2.0])
    cx, cy = np.array([10000.0]), np.array([5000.0])
    g = VG.gamma
    d1, d2 = np.hypot(10000, 5000), np.hypot(20000, 5000)
    w1 = 0.5 + (g(np.array([d2]))[0] - g(np.array([d1]))[0]) / (2 * g(np.array([30000.0]))[0])
    est = kr.solve_kriging(sx, sy, v, cx, cy, np.array([[0, 1]]), VG)
    assert est[0] == pytest.approx(w1 * 1.0 + (1 - w1) * -2.0)


def test_colocated_rows_fall_back_to_least_squares():
    sx, sy = np.array([0.0, 0.0, 5000.0]), np.array([0.0, 0.0, 0.0])
    est = kr.solve_kriging(sx, sy, np.array([1.0, 1.0, 1.0]), np.array([100.0]), np.array([0.0]),
                           np.array([[0, 1, 2]]), kr.Variogram(0.0, 1.0, 10000.0))
    assert est[0] == pytest.approx(1.0)


def test_colocated_rows_without_nugget_take_the_least_norm_solution():
    rng = np.random.default_rng(8)
    place = np.array([0, 0, 1, 2, 2, 2, 3, 4])
    sx, sy = (rng.uniform(0, 50000, 5)[place] for _ in range(2))
    v, cx, cy = rng.normal(size=8), rng.uniform(0, 50000, 4), rng.uniform(0, 50000, 4)
    vg = kr.Variogram(0.0, 2.0, 40000.0)
    a = np.ones((9, 9))
    a[:8, :8] = vg.gamma(np.hypot(np.subtract.outer(sx, sx), np.subtract.outer(sy, sy)))
    a[8, 8] = 0
    g = np.vstack([vg.gamma(np.hypot(cx - x, cy - y)) for x, y in zip(sx, sy)] + [np.ones(4)])
    want = v @ np.linalg.lstsq(a, g, rcond=None)[0][:8]
    assert np.allclose(kr.solve_kriging(sx, sy, v, cx, cy, np.tile(np.arange(8), (4, 1)), vg), want)


@settings(max_examples=30, deadline=None)
@given(st.integers(min_value=1, max_value=60), st.integers(min_value=1, max_value=40), st.integers(0, 1000))
def test_nearest_order_is_brute_force(n, k, seed):
    rng = np.random.default_rng(seed)
    dist = rng.integers(0, 5, size=(20, n)).astype(float)  # many ties
    k = min(k, n)
    got = kr.nearest_order(dist, k)
    want = np.argsort(dist, axis=1, kind="stable")[:, :k]
    assert np.array_equal(np.sort(got, axis=1), np.sort(want, axis=1))


def _lstm_reference(x, k, rcur, b, dk, db):
    units = rcur.shape[0]
    out = []
    for row in x:
        h, c = np.zeros(units), np.zeros(units)
        for u in row:
            z = u * k[0] + h @ rcur + b
            i, f, g, o = (z[j * units:(j + 1) * units] for j in range(4))
            sig = lambda a: 1 / (1 + np.exp(-a))
            c = sig(f) * c + sig(i) * np.tanh(g)
            h = sig(o) * np.tanh(c)
        out.append(h @ dk[:, 0] + db[0])
    return np.array(out)


def test_lstm_matches_step_by_step():
    rng = np.random.default_rng(4)
    w = LstmWeights(rng.normal(size=(1, 32)), rng.normal(size=(8, 32)) * 0.3, rng.normal(size=32),
                    rng.normal(size=(8, 1)), np.array([4.0]))
    x = rng.normal(size=(7, 10))
    got = lstm_forward(x, w)
    want = _lstm_reference(x, w.kernel, w.recurrent, w.bias, w.dense_kernel, w.dense_bias)
    assert np.allclose(got, want, atol=1e-12)
