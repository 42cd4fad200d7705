"""Maps drawn once per round from a telemetry stream, and rounds that run on the hour."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from linktherm.functions.times import round_end, window_end
from linktherm.operators import points as pts
from linktherm.plans.stations import StationPlan
from linktherm.settings import PipelineSettings
from linktherm.sources.tables import Tables
from linktherm.streaming.maps_stream import drawn_maps, run_stream_maps

UTC = dt.timezone.utc
SMALL = PipelineSettings(nx=30, ny=30)
START = dt.datetime(2026, 3, 5, 8, tzinfo=UTC)
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def arrivals(spark, tables, scratch):
    """Telemetry of four hours and what else arrived in the two after them."""
    raw = Tables(spark, tables).telemetry.where(F.col("received_at").between(F.lit(START), F.lit(START + 6 * HOUR))
                                              & (F.col("ts") >= F.lit(START)))
    path = os.path.join(scratch, "arrivals")
    raw.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def land(rows, folder, cuts):
    """One file for each stretch of arrival times between ``cuts``, oldest first."""
    for start, stop in zip(cuts, cuts[1:]):
        rows.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(stop))).coalesce(1).write.mode(
            "append").parquet(folder)


def listed(spark, out):
    return sorted(tuple(r) for r in drawn_maps(spark, out).collect())


def test_rounds_are_drawn_once_however_the_stream_is_cut(spark, tables, scratch, arrivals):
    root = os.path.join(scratch, "stream_maps")
    end = START + 7 * HOUR
    land(arrivals, f"{root}/whole", [START, end])
    run_stream_maps(spark, f"{root}/whole", tables, f"{root}/a", f"{root}/check_a", SMALL)
    whole = listed(spark, f"{root}/a")

    first_cut = START + dt.timedelta(hours=3, minutes=25)
    land(arrivals, f"{root}/parts", [START, first_cut])
    run_stream_maps(spark, f"{root}/parts", tables, f"{root}/b", f"{root}/check_b", SMALL)
    early = listed(spark, f"{root}/b")
    files = {f: os.stat(f"{root}/b/images/{f}").st_mtime_ns for f in os.listdir(f"{root}/b/images") if f.endswith(".png")}
    land(arrivals, f"{root}/parts", [first_cut, START + dt.timedelta(hours=5, minutes=5), end])
    run_stream_maps(spark, f"{root}/parts", tables, f"{root}/b", f"{root}/check_b", SMALL)  # goes on after the stop
    assert listed(spark, f"{root}/b") == whole and early == whole[:len(early)] and 0 < len(early) < len(whole)
    assert set(files) == {row[1] for row in early}
    assert all(os.stat(f"{root}/b/images/{f}").st_mtime_ns == at for f, at in files.items())

    of_window = window_end("ts", 600)
    in_time = arrivals.where(F.col("received_at") <= of_window + F.expr("INTERVAL 2 HOURS"))
    newest = arrivals.agg(F.max("received_at")).first()[0]
    eligible = pts.eligible_rounds(StationPlan(spark, tables, telemetry=in_time).predictions).where("eligible")
    expected = [(r["round_end"], r["valid_rows"]) for r in eligible.orderBy("round_end").collect()
                if r["round_end"] + 2 * HOUR < newest]
    assert [(row[0], row[2]) for row in whole] == expected
