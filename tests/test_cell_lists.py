"""Several rounds kriged by one task, against each round by itself, on made-up stations of which some are missing in a round."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from linktherm.operators import kriging as kr


def _rounds(x: np.ndarray, y: np.ndarray, rows: np.ndarray) -> pd.DataFrame:
    rng = np.random.default_rng(5)
    found = []
    for hour in range(4):
        here = np.repeat(np.flatnonzero(rng.random(x.size) < 0.7), rows[hour])
        found.append(pd.DataFrame({
            "round_end": pd.Timestamp("2026-03-04") + pd.Timedelta(hours=hour), "ip": here.astype(str), "time": np.arange(here.size),
            "x": x[here], "y": y[here], "residual": rng.normal(size=here.size), "nugget": 0.1 * hour, "psill": 1.0,
            "range_m": 40.0, "block": 0}))
    return pd.concat(found, ignore_index=True)


@pytest.mark.parametrize("spread", ["random", "regular"])  # regular places are often at equal distances from a cell
def test_rounds_together_are_as_each_alone(spread, monkeypatch):
    rng = np.random.default_rng(1)
    x, y = rng.random((2, 100)) * 90 if spread == "random" else 10.0 * np.array(np.divmod(np.arange(100), 10))
    pdf = _rounds(x, y, np.array([6, 1, 3, 9]))
    i, j = (c.ravel().astype(np.int32) for c in np.meshgrid(np.arange(12), np.arange(12), indexing="ij"))
    cells = i, j, i * 7.5, j * 7.5, np.zeros(i.size)
    tiles = {number: tuple(c[i // 6 == number] for c in cells) for number in (0, 1)}
    searched, around = [], kr.StationPlaces.around
    monkeypatch.setattr(kr.StationPlaces, "around", lambda self, *a: searched.append(1) or around(self, *a))
    for mode in ("krige", "neighbours"):
        searched.clear()
        together = pd.concat(kr._round_results(pdf, tiles, 1, 20, mode, "spherical"), ignore_index=True)
        listed = len(searched)
        for end, part in pdf.groupby("round_end"):
            stations, found = kr.StationPlaces.of(part, "residual"), together[together["round_end"] == end]
            cx, cy = found["i"].to_numpy() * 7.5, found["j"].to_numpy() * 7.5
            distance = np.hypot(cx[:, None] - stations.x, cy[:, None] - stations.y)
            near, taken = stations.nearest(distance, np.full(cx.size, 20))
            assert len(found) == 144
            if mode == "krige":
                vg = kr.Variogram(part["nugget"].iloc[0], 1.0, 40.0)
                assert np.allclose(found["value"], stations.krige(cx, cy, near, taken, vg)[0])
            else:
                last = np.where(taken > 0, np.take_along_axis(distance, near, axis=1), 0).max(axis=1)
                assert np.allclose(found["d1"], distance.min(axis=1)) and np.allclose(found["dk"], last)
        assert listed < 2 * 4 * 2
