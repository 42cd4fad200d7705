"""The sampled variogram of a large round against all of its row pairs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from linktherm.operators.variogram import empirical_variogram, sampled_variogram

SCHEMA = "round_end timestamp, ip string, time timestamp, x double, y double, residual double"


@pytest.fixture(scope="module")
def rounds(spark):
    """Two made-up rounds: 50,000 rows in three towns, in the country and in one far village; and 300 rows."""
    rng = np.random.default_rng(3)
    towns = np.array([[0, 0], [90_000, 20_000], [140_000, -60_000]])[rng.integers(0, 3, 3000)] + rng.normal(0, 4000, (3000, 2))
    places = np.concatenate([towns, rng.uniform(-50_000, 200_000, (1995, 2)), rng.normal(420_000, 900, (5, 2))])
    parts = []
    for hour, at in ((1, np.repeat(np.arange(5000), 10)), (2, rng.integers(0, 5000, 300))):
        x, y = places[at].T
        level = np.sin(x / 40_000) + np.cos(y / 30_000)
        parts.append(pd.DataFrame({
            "round_end": dt.datetime(2026, 3, 2, hour), "ip": [f"r{i}" for i in range(at.size)], "time": dt.datetime(2026, 3, 2, hour),
            "x": x, "y": y, "residual": level + rng.normal(0, 0.7, at.size)}))
    return spark.createDataFrame(pd.concat(parts), SCHEMA).repartition(8)


def by_bin(df):
    return df.toPandas().sort_values(["round_end", "bin"]).set_index(["round_end", "bin"])


def test_bins_of_a_sampled_round_are_close_to_all_pairs(rounds):
    exact, sampled = by_bin(empirical_variogram(rounds)), by_bin(sampled_variogram(rounds))
    assert exact["pairs"].groupby("round_end").sum().tolist() == [50_000 * 49_999 // 2, 300 * 299 // 2]
    full = exact[exact["pairs"] >= 10_000]
    both = full.join(sampled, rsuffix="_s")
    assert len(full.loc[dt.datetime(2026, 3, 2, 1)]) == 6 and (both["lag_s"] / both["lag"] - 1).abs().max() < 0.01
    assert (both["semivariance_s"] / both["semivariance"] - 1).abs().max() < 0.05
    small = dt.datetime(2026, 3, 2, 2)
    pd.testing.assert_frame_equal(exact.loc[small], sampled.loc[small])
    assert sampled["pairs"].groupby("round_end").sum().iloc[0] < 12_000_000


def test_same_seed_gives_the_same_sample(rounds):
    few = rounds.where("ip < 'r2'")
    one, again = (by_bin(sampled_variogram(part, 1000, 2000)) for part in (few, few.repartition(3)))
    pd.testing.assert_frame_equal(one, again)


def test_rows_at_one_place_and_no_rows(spark, rounds):
    one = rounds.where("ip < 'r12'").selectExpr("round_end", "ip", "time", "5D x", "6D y", "residual")
    exact, sampled = by_bin(empirical_variogram(one)), by_bin(sampled_variogram(one, 10, 10**9))
    pd.testing.assert_frame_equal(exact, sampled)
    assert sampled_variogram(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_station_pairs_are_never_rows_of_a_join(spark):
    rows = spark.range(100).selectExpr("timestamp_seconds(id % 2 * 3600) round_end", "double(id) x", "0D y", "double(id % 7) residual")
    found = empirical_variogram(rows)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [r[1] for r in found.groupBy("round_end").agg(F.sum("pairs")).collect()] == [50 * 49 // 2] * 2
