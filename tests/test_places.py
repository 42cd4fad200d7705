"""Map values at single places, against a fit and a kriging system from scratch for each place."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from linktherm.operators import places
from linktherm.operators.kriging import Variogram

ROUND = dt.datetime(2026, 3, 5, 13)
VARIOGRAM = (0.3, 2.0, 90_000.0)


@pytest.fixture(scope="module")
def stations() -> pd.DataFrame:
    """Made-up stations: 60 places with one to four rows, and a second round with too few of them."""
    rng = np.random.default_rng(8)
    rows = []
    for p in range(60):
        x, y, e = rng.uniform(0, 200_000), rng.uniform(0, 150_000), float(rng.integers(100, 1200))
        for k in range(int(rng.integers(1, 5))):
            rows.append((ROUND, f"ip{p}", ROUND - dt.timedelta(minutes=10 * k), x, y, e, 12 - 0.006 * e + rng.normal()))
    late = ROUND + dt.timedelta(hours=1)
    rows += [(late, f"ip{p}", late, 1000.0 * min(p, 2), 5.0, 300.0, 1.0 + p) for p in range(4)]
    return pd.DataFrame(rows, columns=["round_end", "ip", "time", "x", "y", "elevation", "air_temp"])


def _from_scratch(others: pd.DataFrame, x: float, y: float, elevation: float, k: int) -> float:
    slope, intercept = np.polyfit(others["elevation"], others["air_temp"], 1)
    others = others.assign(d=np.hypot(others["x"] - x, others["y"] - y)).sort_values(["d", "ip", "time"]).head(k)
    gamma = Variogram(*VARIOGRAM).gamma
    a = np.ones((len(others) + 1,) * 2)
    px, py = others["x"].to_numpy(), others["y"].to_numpy()
    a[:-1, :-1] = gamma(np.hypot(px[:, None] - px, py[:, None] - py))
    np.fill_diagonal(a, 0)
    d = others["d"].to_numpy()
    weights = np.linalg.lstsq(a, np.append(np.where(d < 1e-10, 0, gamma(d)), 1), rcond=None)[0][:-1]
    residual = others["air_temp"] - intercept - slope * others["elevation"]
    return float(weights @ residual + intercept + slope * elevation)


@pytest.fixture(scope="module")
def inputs(spark, stations):
    return spark.createDataFrame(stations)


@pytest.fixture(scope="module")
def variogram(spark, stations):
    return spark.createDataFrame([(r, *VARIOGRAM) for r in map(pd.Timestamp.to_pydatetime, stations["round_end"].drop_duplicates())],
                                 "round_end timestamp, nugget double, psill double, range_m double")


def test_validation_equals_refitting_without_the_place(stations, inputs, variogram):
    found = places.validate_places(inputs, variogram, k=12).toPandas()
    groups = stations.groupby(["round_end", "x", "y"])
    assert len(found) == groups.ngroups
    for row in found.itertuples():
        own = groups.get_group((row.round_end, row.x, row.y))
        others = stations[(stations["round_end"] == row.round_end) & ((stations["x"] != row.x) | (stations["y"] != row.y))]
        assert row.rows == len(own) and row.observed == pytest.approx(own["air_temp"].mean())
        if len(others) < 3:
            assert np.isnan(row.estimate) and np.isnan(row.error)
        elif row.round_end == ROUND:
            assert row.estimate == pytest.approx(_from_scratch(others, row.x, row.y, own["elevation"].iloc[0], 12), abs=1e-6)
            assert row.error == pytest.approx(row.estimate - row.observed)


def test_any_place_takes_the_value_of_the_map(spark, stations, inputs, variogram):
    own = stations.iloc[0]
    wanted = [(ROUND, 1, 50_000.0, 70_000.0, 400.0), (ROUND, 2, -30_000.0, 9.0, 900.0), (ROUND, 3, float(own["x"]), float(own["y"]), 700.0)]
    targets = spark.createDataFrame(wanted, "round_end timestamp, site_id long, x double, y double, elevation double")
    found = {r["site_id"]: r["estimate"] for r in places.estimate_places(inputs, variogram, targets, k=12).collect()}
    rows = stations[stations["round_end"] == ROUND]
    for _, site, x, y, elevation in wanted:
        assert found[site] == pytest.approx(_from_scratch(rows, x, y, elevation, 12), abs=1e-6)


def test_a_warm_radio_has_a_positive_bias(spark, stations, variogram):
    warm = stations.assign(air_temp=stations["air_temp"] + 8 * (stations["ip"] == "ip7"))
    inputs = spark.createDataFrame(warm)
    catalog = spark.createDataFrame([(ip, 1, "A") for ip in warm["ip"].unique()], "ip string, link_id long, side string")
    found = places.device_bias(inputs, places.validate_places(inputs, variogram), catalog).toPandas().set_index("ip")
    assert found["bias"].idxmax() == "ip7" and found.loc["ip7", "bias"] > 4 and found.loc["ip7", "spread"] == 0
    assert places.validate_places(inputs.where("false"), variogram).isEmpty()
