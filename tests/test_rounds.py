"""Round jobs: side outputs of one scheduled hour, re-runs, and the PNG map encoding."""

from __future__ import annotations

import datetime as dt
import os
import struct
import zlib

import numpy as np

from linktherm.operators import maps

UTC = dt.timezone.utc
R = dt.datetime(2026, 3, 5, 13, tzinfo=UTC)


def _decode_rgba(png: bytes) -> np.ndarray:
    w, h = struct.unpack(">II", png[16:24])
    pos, data = 8, b""
    while pos < len(png):
        n = struct.unpack(">I", png[pos:pos + 4])[0]
        kind = png[pos + 4:pos + 8]
        if kind == b"IDAT":
            data += png[pos + 8:pos + 8 + n]
        pos += 12 + n
    raw = np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(h, 1 + 4 * w)
    assert (raw[:, 0] == 0).all()
    return raw[:, 1:].reshape(h, w, 4)


def test_png_is_north_up_and_transparent_outside(spark):
    rows = [(R, 0, 0, "#FF0000"), (R, 2, 1, "#00FF00"), (R, 1, 1, None)]
    cells = spark.createDataFrame(rows, "round_end timestamp, i int, j int, colour string")
    img = maps.map_images(cells, 3, 2).first()
    rgba = _decode_rgba(img["png"])
    assert rgba.shape == (2, 3, 4)
    assert tuple(rgba[1, 0]) == (255, 0, 0, 255)      # j = 0 is the bottom row
    assert tuple(rgba[0, 2]) == (0, 255, 0, 255)      # j = 1 is the top row
    assert rgba[0, 1, 3] == 0 and rgba[1, 2, 3] == 0  # no colour: transparent


def test_map_drawn_in_kriging_task_equals_step_by_step(spark, tiny):
    from pyspark.sql import functions as F

    from linktherm.plans.stations import StationPlan
    from linktherm.plans.surface import SurfacePlan

    plan = StationPlan(spark, tiny)
    busiest = SurfacePlan(plan).linear_trend.orderBy(F.desc("rows"), "round_end").first()["round_end"]
    one = plan.predictions.where(F.col("round_end") == F.lit(busiest))
    surface = SurfacePlan(plan, predictions=one)
    fast = surface.map_images().collect()
    s = surface.surface()
    coloured = maps.colourise(s, maps.colour_scale(s), surface.palette)
    slow = maps.map_images(coloured, 500, 500).collect()
    assert len(fast) == len(slow) == 1
    assert np.array_equal(_decode_rgba(fast[0]["png"]), _decode_rgba(slow[0]["png"]))
