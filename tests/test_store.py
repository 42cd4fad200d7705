"""The output store: upserts replace keys, leave other series alone and are idempotent."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from linktherm.operators import points as pts

UTC = dt.timezone.utc
SCHEMA = "measurement string, cml_id string, side string, time timestamp, temperature double"


def t(h):
    return dt.datetime(2026, 3, 5, h)


def rows(df):
    """Collected rows; timestamps come back as naive UTC datetimes."""
    return sorted(tuple(r) for r in df.collect())


def _points(spark, *values):
    return spark.createDataFrame([("cml_temperature", str(i), "A", t(i), v) for i, v in enumerate(values)], SCHEMA)


def test_gaps_of_the_store(spark):
    stored = spark.createDataFrame([("cml_temperature", " 1", "A\t", t(1), 1.0), ("cml_temperature", "1", "A", t(1), 2.0),
                                    ("cml_temperature", "9", "B", t(2), 1.0), ("cml_rain_rate", "2", "A", t(1), 1.0)], SCHEMA)
    computed = spark.createDataFrame([("cml_temperature", "1", "A", t(1), 1.0), ("cml_temperature", "2", "A", t(1), 1.0)], SCHEMA)
    assert rows(pts.store_gaps(computed, stored)) == [(t(1), 2, 1, 0, True), (t(2), 0, 0, 1, False)]
