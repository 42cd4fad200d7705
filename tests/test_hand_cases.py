"""Small hand-built inputs for the rules each operator must follow."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linktherm.functions.geodesy import NUMPY, forward, inverse
from linktherm.functions.raster import clamped_floor, nearest_index
from linktherm.functions.times import window_end
from linktherm.operators import maps
from linktherm.operators import points as pts
from linktherm.operators import region as reg
from linktherm.operators import telemetry as tel
from linktherm.operators import trend as tr
from linktherm.sources.tables import SchemaError, check_schema, TELEMETRY

UTC = dt.timezone.utc


def ts(h, m, s=0, day=5):
    return dt.datetime(2026, 3, day, h, m, s, tzinfo=UTC)


def aware(v):
    """Collected timestamps are naive UTC; make them comparable with aware ones."""
    return v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) and v.tzinfo is None else v


def test_window_end_is_left_closed(spark):
    df = spark.createDataFrame([(ts(10, 0),), (ts(10, 9, 59),), (ts(10, 10),)], "ts timestamp")
    got = [aware(r[0]) for r in df.select(window_end("ts", 600)).collect()]
    assert got == [ts(10, 10), ts(10, 10), ts(10, 20)]


def test_pivot_is_mean_of_measurement_means(spark):
    # two measurements of one device: values 1, 1, 1 and 5 give 3, not 2
    rows = [(ts(10, m), "1s10", " 10.0.0.1\t", "Teplota", 1.0, ts(10, 30)) for m in (1, 2, 3)]
    rows.append((ts(10, 4), "summit", "10.0.0.1", "Teplota", 5.0, ts(10, 30)))
    raw = spark.createDataFrame(rows, TELEMETRY)
    wide = tel.readings(raw).collect()
    assert len(wide) == 1
    assert wide[0]["ip"] == "10.0.0.1"
    assert wide[0]["unit_temp"] == pytest.approx(3.0)
    assert wide[0]["signal"] is None


def test_latest_arrival_wins_then_larger_value(spark):
    rows = [(ts(10, 1), "1s10", "a", "Teplota", 1.0, ts(10, 5)),
            (ts(10, 1), "1s10", "a", "Teplota", 7.0, ts(11, 0)),
            (ts(10, 1), "1s10", "a", "Teplota", 6.0, ts(11, 0)),
            (ts(10, 2), "1s10", "a", "Teplota", float("nan"), ts(10, 5)),
            (dt.datetime(1970, 1, 5, tzinfo=UTC), "1s10", "a", "Teplota", 2.0, ts(10, 5)),
            (ts(10, 3), "1s10", " \t", "Teplota", 2.0, ts(10, 5))]
    raw = spark.createDataFrame(rows, TELEMETRY)
    clean = tel.ingest(raw).collect()
    assert [(r["value"], aware(r["received_at"])) for r in clean] == [(7.0, ts(11, 0))]
    reasons = sorted(r["reason"] for r in tel.quarantine(raw).collect())
    assert reasons == ["clock", "device", "value"]


def test_point_in_square(spark):
    square = [[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]]
    b = spark.createDataFrame([(1, "sq", ("Polygon", square))],
                              "feature_id bigint, name string, geometry struct<type string, "
                              "coordinates array<array<array<double>>>>")
    p = spark.createDataFrame([(1, 2.0, 2.0), (2, 0.0, 2.0), (3, 4.0, 4.0), (4, 5.0, 2.0)], "k int, lon double, lat double")
    got = {r["k"]: r["inside"] for r in reg.inside_region(p, reg.ring_edges(b), "k").collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_other_geometry_types_are_rejected(spark):
    b = spark.createDataFrame([(1, "m", ("MultiPolygon", [[[0.0, 0.0]]]))],
                              "feature_id bigint, name string, geometry struct<type string, "
                              "coordinates array<array<array<double>>>>")
    with pytest.raises(Exception, match="only Polygon"):
        reg.region_polygons(b).collect()


def test_projection_checks():
    import numpy as np
    x, y = forward(np.array([15.0, 15.0, 15.473]), np.array([0.0, 45.0, 49.8175]), m=NUMPY)
    assert np.allclose(x, [500000.0, 500000.0, 534026.610], atol=1e-3)
    assert np.allclose(y, [0.0, 4982950.400, 5518447.144], atol=1e-3)
    lon, lat = inverse(x, y, m=NUMPY)
    assert np.allclose(lon, [15.0, 15.0, 15.473], atol=1e-9)
    assert np.allclose(lat, [0.0, 45.0, 49.8175], atol=1e-9)


def test_pixel_rounding(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-0.4,), (-0.6,)], "v double")
    assert [r[0] for r in df.select(nearest_index(F.col("v"))).collect()] == [2, 4, 0, -1]
    assert [r[0] for r in df.select(clamped_floor(F.col("v"), 10)).collect()] == [2, 3, 0, 0]


def test_colour_scale_and_levels(spark):
    r = [(ts(11, 0, day=d), 0, j, v) for d, v in ((1, 10.4), (2, 1.5), (3, -0.7)) for j in range(1)]
    surf = spark.createDataFrame(r, "round_end timestamp, i int, j int, air_temp double")
    got = sorted((r["median"], r["vmin"], r["vmax"]) for r in maps.colour_scale(surf).collect())
    assert got == [(-0.7, -9, 5), (1.5, -7, 7), (10.4, 1, 15)]
    cells = spark.createDataFrame([(ts(11, 0), 0, k, v) for k, v in enumerate([-5.0, 1.0, 8.0, 10.4, 15.0, None])],
                                  "round_end timestamp, i int, j int, air_temp double")
    scale = spark.createDataFrame([(ts(11, 0), 10.0, 1, 15)], "round_end timestamp, median double, vmin int, vmax int")
    pal = spark.createDataFrame([(k, f"#{k:06X}") for k in range(15)], "level int, colour string")
    got = [r["level"] for r in maps.colourise(cells, scale, pal).orderBy("j").collect()]
    assert got == [0, 0, 7, 10, 14, None]


def test_round_labels(spark):
    f = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 10, tzinfo=UTC),), (dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC),)],
                              "time timestamp")
    got = sorted(r["image_name"] for r in pts.round_labels(f).collect())
    assert got == ["2024-01-01_1000.png", "2024-01-01_1100.png"]


def test_missing_column_fails_clearly(spark):
    df = spark.createDataFrame([(1.0,)], "value double")
    with pytest.raises(SchemaError, match="missing column 'ts'"):
        check_schema(df, "telemetry")
    bad = spark.createDataFrame([("x",)], "ts string")
    with pytest.raises(SchemaError, match="column 'ts' is string"):
        check_schema(bad, "telemetry", required=("ts",))


def test_flat_elevation_gives_mean(spark):
    r = ts(11, 0)
    rows = [(r, ts(10, 10), "a", 0.0, 0.0, 100.0, 1.0), (r, ts(10, 20), "a", 0.0, 0.0, 100.0, 3.0)]
    df = spark.createDataFrame(rows, "round_end timestamp, time timestamp, ip string, x double, y double, "
                                     "elevation double, air_temp double")
    got = tr.linear_trend(df).first()
    assert (got["slope"], got["intercept"], got["rows"]) == (0.0, 2.0, 2)


def test_points_need_their_columns(spark):
    df = spark.createDataFrame([(1,)], "link_id bigint")
    with pytest.raises(pts.MissingColumnsError):
        pts.to_points(df)


def test_point_conversion_skips_bad_rows(spark):
    rows = [(ts(10, 10), 7, " A ", 1.5), (ts(10, 10), 8, "B", float("nan")), (ts(10, 10), None, "B", 2.0)]
    df = spark.createDataFrame(rows, "time timestamp, link_id bigint, side string, air_temp double")
    got = [tuple(aware(v) for v in r) for r in pts.to_points(df).collect()]
    assert got == [("cml_temperature", "7", "A", ts(10, 10), 1.5)]


def test_schema_types_declared():
    assert TELEMETRY["ts"].dataType == T.TimestampType()


def test_projection_follows_the_raster_zone():
    from linktherm.functions.geodesy import NUMPY, crs_projection, forward
    x, y = forward(15.0, 50.0, crs_projection("EPSG:3046"), NUMPY)
    assert (round(float(x), 3), round(float(y), 3)) == (70134.498, 5555901.554)
    assert crs_projection("EPSG:3045") == crs_projection("EPSG:25833")
