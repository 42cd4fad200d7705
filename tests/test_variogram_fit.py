"""The bounded variogram fit against a brute-force search, and rounds without telemetry."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from linktherm.operators.kriging import SHAPES, rise
from linktherm.operators.variogram import fit_curve
from linktherm.settings import VARIOGRAM_MODELS, PipelineSettings


def _loss(lag, gamma, psill, reach, nugget, model):
    error = nugget + psill * rise(model, lag, reach) - gamma
    return np.sum(2 * (np.sqrt(1 + error ** 2) - 1), axis=-1)


@pytest.mark.parametrize("model", [m for m in SHAPES if m != "linear"])
def test_fit_is_no_worse_than_a_search_over_the_bounds(model):
    rng = np.random.default_rng(5)
    for _ in range(12):
        lag = np.sort(rng.uniform(1000, 90000, 6))
        gamma = np.maximum(np.sort(rng.uniform(0, 6, 6)) - (0.5 if rng.random() < 0.5 else 0), 0)
        psill, reach, nugget, found = fit_curve(lag, gamma, model)
        assert 0 <= psill <= 10 * gamma.max() and 0 < reach <= lag[-1] and 0 <= nugget <= gamma.max()
        assert found == pytest.approx(_loss(lag, gamma, psill, reach, nugget, model), rel=1e-6, abs=1e-9)
        s, r, c = (v[..., None] for v in np.meshgrid(
            np.linspace(0, 2 * gamma.max(), 40), np.linspace(lag[-1] / 40, lag[-1], 40), np.linspace(0, gamma.max(), 20)))
        assert found <= _loss(lag, gamma, s, r, c, model).min() + 1e-9


def test_linear_and_power_fits_are_no_worse_than_a_search():
    rng = np.random.default_rng(6)
    for _ in range(12):
        lag = np.sort(rng.uniform(1000, 90000, 6))
        gamma = np.maximum(np.sort(rng.uniform(0, 6, 6)) - (0.5 if rng.random() < 0.5 else 0), 0)[::rng.choice([1, -1])]
        rise_at_end, nugget = (v[..., None] for v in np.meshgrid(np.linspace(0, 12, 150), np.linspace(0, gamma.max(), 80)))
        linear, power = fit_curve(lag, gamma, "linear"), fit_curve(lag, gamma, "power")
        assert linear[3] == pytest.approx(_loss(lag, gamma, *linear[:3], "linear"), rel=1e-6, abs=1e-9)
        assert power[3] == pytest.approx(_loss(lag, gamma, *power[:3], "power"), rel=1e-6, abs=1e-9)
        assert linear[3] <= _loss(lag, gamma, rise_at_end, lag[-1], nugget, "linear").min() + 1e-9
        assert power[3] <= linear[3] + 1e-9 and 0.001 <= power[1] <= 1.999
        for exponent in np.linspace(0.001, 1.999, 25):
            assert power[3] <= _loss(lag, gamma, rise_at_end / lag[-1] ** exponent, exponent, nugget, "power").min() + 1e-9


def test_settings_take_the_models_that_are_built():
    assert {PipelineSettings(variogram_model=m).variogram_model for m in VARIOGRAM_MODELS} == {*SHAPES, "power"}
    assert SHAPES["hole-effect"](np.array([0.0, 1 / 3, 1.0])) == pytest.approx([0, 1, 1 + 2 * np.exp(-3)])
    with pytest.raises(ValueError, match="cubic"):
        PipelineSettings(variogram_model="cubic")


def test_equal_fits_take_the_range_nearest_a_quarter_of_the_largest_lag():
    lag = np.array([1000.0, 20000, 40000, 80000])
    assert fit_curve(lag, np.full(4, 2.0))[:3] == pytest.approx((0, 20000, 2))  # a flat curve fits with any range
    assert fit_curve(lag, np.array([4.0, 3, 2, 1]))[:2] == pytest.approx((0, 20000))
    assert fit_curve(np.zeros(1), np.array([1.5])) == (0, 0, 1.5, 0)
