"""What is shuffled on the way from raw points to a round's variogram, on made-up points of a few radios."""

import re

import pytest
from pyspark.sql import functions as F

from linktherm.operators import telemetry as tel
from linktherm.operators import trend as tr
from linktherm.session import stage


@pytest.fixture
def points(spark):
    ts = F.timestamp_seconds(F.lit(1_772_500_000) + F.col("id") * 60)
    return spark.range(4000).select(
        ts.alias("ts"), F.lit("1s10").alias("measurement"), F.concat(F.lit("10.0.0."), F.col("id") % 5).alias("agent_host"),
        F.lit("Teplota").alias("field"), (F.col("id") % 30).cast("double").alias("value"), ts.alias("received_at"))


def test_a_task_gets_a_bounded_number_of_points(points, monkeypatch):
    whole = sorted(tel.window_means(points).collect())
    monkeypatch.setattr(tel, "POINTS_PER_TASK", 200)
    assert tel.radio_valid_points(points).rdd.getNumPartitions() == 20
    assert sorted(tel.window_means(points).collect()) == whole


def test_a_radios_round_is_in_one_partition(points, monkeypatch):
    monkeypatch.setattr(tel, "POINTS_PER_TASK", 200)
    parts = tel.radio_valid_points(points).withColumn("part", F.spark_partition_id()).groupBy("ip", "round_end").agg(
        F.count_distinct("part").alias("parts"), F.count_distinct("time").alias("windows"))
    assert parts.agg(F.max("parts"), F.max("windows")).first() == (1, 6)


def test_points_are_shuffled_without_names(points, capsys):
    other = points.withColumns({"measurement": F.lit("summit"), "field": F.lit("PrijimanaUroven")})
    found = tel.radio_valid_points(points.union(other))
    found.explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert len(shuffled) == 1 and "measurement" not in shuffled[0] and "field" not in shuffled[0]
    names = found.groupBy("measurement", "field").count().orderBy("measurement").collect()
    assert [tuple(r) for r in names] == [("1s10", "Teplota", 4000), ("summit", "PrijimanaUroven", 4000)]


def test_points_are_sorted_by_their_clock_first(points):
    plan = tel.window_means(points)._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"Sort \[(\w+)#", plan)) == {"ts"}


def test_a_point_takes_five_numbers_of_the_shuffle(points, capsys):
    tel.radio_valid_points(points).explain("formatted")
    shuffled, = re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out)
    assert shuffled == "5"


def test_a_stages_shuffle_files_go_when_it_is_written(spark):
    def files():
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name.rsplit("/", 1)[-1] for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}
    before = files()
    rows = stage(spark.range(1000).repartition(3, "id").groupBy("id").count(), "shuffled")
    assert not {f for f in files() - before if f.endswith(".data")}
    assert rows.count() == 1000


def test_station_rows_are_not_shuffled_to_join_their_round(spark):
    rows = spark.range(100).select(
        F.timestamp_seconds(F.col("id") % 3 * 3600).alias("round_end"), F.timestamp_seconds("id").alias("time"),
        F.col("id").cast("string").alias("ip"), F.rand(1).alias("x"), F.rand(2).alias("y"), F.rand(3).alias("elevation"),
        F.rand(4).alias("air_temp"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = tr.trend_residuals(rows, tr.linear_trend(rows))
        assert found.count() == 100
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
