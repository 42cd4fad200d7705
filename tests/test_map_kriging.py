"""Neighbours and kriged residuals of a small map, against brute force over all stations of each round."""

from __future__ import annotations

import numpy as np
import pytest

from linktherm.operators.kriging import Variogram
from linktherm.plans.stations import StationPlan
from linktherm.plans.surface import SurfacePlan
from linktherm.settings import FixedVariogram, PipelineSettings


@pytest.fixture(scope="module")
def surface(spark, tiny):
    return SurfacePlan(StationPlan(spark, tiny, settings=PipelineSettings(nx=30, ny=30)), tile=8)


@pytest.fixture(scope="module")
def rounds(surface):
    return dict(list(surface.residuals.toPandas().sort_values(["ip", "time"]).groupby("round_end")))


@pytest.fixture(scope="module")
def cells(surface):
    return surface.static_grid.where("inside").toPandas().set_index(["i", "j"])[["x", "y"]]


def test_neighbours_are_the_nearest_of_all(surface, rounds, cells):
    found = surface.nearest_stations().toPandas()
    assert len(found) == len(cells) * len(rounds)
    for end, part in found.groupby("round_end"):
        st, at = rounds[end], cells.loc[list(zip(part["i"], part["j"]))]
        d = np.sort(np.hypot(at["x"].to_numpy()[:, None] - st["x"].to_numpy(), at["y"].to_numpy()[:, None] - st["y"].to_numpy()))
        k = min(40, len(st))
        assert (part["neighbours"] == k).all()
        assert np.allclose(part["d1"], d[:, 0]) and np.allclose(part["dk"], d[:, k - 1])


def test_residuals_solve_the_kriging_equations(surface, rounds, cells):
    fixed = FixedVariogram()
    gamma = Variogram(fixed.nugget, fixed.sill, fixed.range_m).gamma
    found = surface.krige_residuals(fixed).toPandas()
    assert len(found) == len(cells) * len(rounds)
    for row in found.sample(150, random_state=3).itertuples():
        st, (x, y) = rounds[row.round_end], cells.loc[(row.i, row.j)]
        d = np.hypot(st["x"] - x, st["y"] - y).to_numpy()
        near = np.argsort(d, kind="stable")[:40]
        st, d = st.iloc[near], d[near]
        a = np.ones((len(near) + 1,) * 2)
        a[:-1, :-1] = gamma(np.hypot(*(np.subtract.outer(st[c].to_numpy(), st[c].to_numpy()) for c in ("x", "y"))))
        np.fill_diagonal(a, 0)
        weights = np.linalg.lstsq(a, np.append(np.where(d < 1e-10, 0, gamma(d)), 1), rcond=None)[0][:-1]
        assert row.residual == pytest.approx(weights @ st["residual"].to_numpy(), abs=1e-6)


def test_every_round_has_an_image(surface, rounds):
    images = surface.map_images().toPandas()
    assert set(images["round_end"]) == set(rounds)
    assert all(png.startswith(b"\x89PNG") for png in images["png"])
