"""Kriging from places equals kriging from all rows, and many rounds are dealt without copies."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from linktherm.operators.kriging import StationPlaces, Variogram, nearest_order, per_round, solve_kriging


@pytest.mark.parametrize("vg", [Variogram(0.2, 4.0, 60_000.0), Variogram(0.0, 4.0, 60_000.0), Variogram(0.0, 0.0, 60_000.0)])
def test_places_give_the_estimates_of_their_rows(vg):
    rng = np.random.default_rng(4)
    # made-up stations on a lattice, so that many places lie at equal distances from a point
    at = rng.integers(0, 25, 150)
    rows = pd.DataFrame({"ip": [f"r{i}" for i in rng.permutation(150)], "time": 0, "x": at // 5 * 9000.0, "y": at % 5 * 9000.0,
                         "residual": rng.normal(0, 1, 150)}).sort_values("ip", ignore_index=True)
    x, y = np.append(rng.integers(0, 9, (2, 60)) * 4500.0, rng.uniform(0, 40_000, (2, 60)), axis=1)
    distance = np.hypot(x[:, None] - rows["x"].to_numpy(), y[:, None] - rows["y"].to_numpy())
    want = solve_kriging(rows["x"].to_numpy(), rows["y"].to_numpy(), rows["residual"].to_numpy(), x, y,
                         nearest_order(distance, 40), vg)
    near = StationPlaces.of(rows, "residual").around(x, y, 40)
    places, taken = near.nearest(np.hypot(x[:, None] - near.x, y[:, None] - near.y), np.full(x.size, 40))
    assert (taken.sum(axis=1) == 40).all()
    assert np.allclose(near.krige(x, y, places, taken, vg)[0], want, atol=1e-8)


def test_many_rounds_are_dealt_without_copies(spark):
    rows = spark.range(3000).select(F.timestamp_seconds(F.col("id") % 100 * 3600).alias("round_end"), F.col("id").alias("ip"))
    dealt, blocks = per_round(rows)
    assert blocks == 1 and dealt.count() == 3000
