"""Daily surfaces: adding rounds one after another equals building the days from all rounds at once."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from linktherm.plans.daily import DailySurfaces

SCHEMA = "round_end timestamp, i int, j int, lon double, lat double, air_temp double"


def _rounds(spark, hours, shift=0.0):
    rows = []
    for h in hours:
        values = np.random.default_rng(h).normal(5, 3, 6)
        rows += [(dt.datetime(2026, 3, 5) + dt.timedelta(hours=h), k // 3, k % 3, float(k), 1.0, float(v) + shift if k else None)
                 for k, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def _rows(daily):
    return sorted((r["day"], r["i"], r["j"], round(r["mean_temp"], 9), r["min_temp"], r["max_temp"], r["rounds"])
                  for r in daily.read().collect())


def test_updating_equals_recomputing(spark, scratch):
    at_once = DailySurfaces(spark, os.path.join(scratch, "daily-at-once"))
    at_once.add(_rounds(spark, range(20, 30)))
    grown = DailySurfaces(spark, os.path.join(scratch, "daily-grown"))
    for hours in (range(20, 23), range(22, 29), range(20, 30)):  # rounds that are in already don't count twice
        grown.add(_rounds(spark, hours))
    assert _rows(grown) == _rows(at_once)
    assert {(r[0].day, r[6]) for r in _rows(grown)} == {(5, 5), (6, 5)} and len(_rows(grown)) == 10
    grown.add(_rounds(spark, range(25, 30), shift=2.0), recompute=True)
    assert [r[3] for r in _rows(grown)] == [round(r[3] + 2 * (r[0].day == 6), 9) for r in _rows(at_once)]
