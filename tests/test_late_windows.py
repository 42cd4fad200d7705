"""Windows that a telemetry stream loses, with a restart in between; and stores with another device column."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from linktherm.settings import PipelineSettings
from linktherm.sources.tables import TELEMETRY, SchemaError, telemetry_source

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 5, 10, tzinfo=UTC)


def _at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def _point(stamp: float, received: float, device: str = "10.0.0.1") -> tuple:
    return _at(stamp), "1s10", device, "Teplota", 20.0, _at(received)


#: Made-up arrivals, a file each: minutes after the start at which points are stamped and received.
ARRIVALS = [
    [_point(1, 2), _point(5, 5), _point(1, 2, "early"), _point(4 + 1 / 60, 4, "early")],
    [_point(15, 100), _point(12, 100, "later")],
    [_point(1, 131), _point(2, 131), _point(3, 130)],  # the second is lost, the others came in time at least once
    [_point(21, 151, "gone"), _point(22, 160, "gone"), _point(25, 150)],
    [_point(2, 400), _point(21, 400, "gone")],
    [_point(3000, 3000, "clock")], [_point(3100, 3100, "clock")], [_point(3200, 3200, "clock")],
]


def test_the_device_column_is_a_setting(spark, tiny):
    raw = spark.createDataFrame([_point(1, 2)], TELEMETRY).withColumnRenamed("agent_host", "device")
    assert telemetry_source(raw, "device").first()["agent_host"] == "10.0.0.1"
    with pytest.raises(SchemaError, match="device column 'agent_host' is missing"):
        telemetry_source(raw, PipelineSettings().device_column)
