"""Helpers for corpus jobs: tables staged in the shared folder, running totals over a global order, and components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linktherm.session import ship_package, stage

BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, job: str, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` staged, and marked for broadcast if it has at most ``most`` rows; else Spark shuffles the join."""
    df = stage(df, job)
    return F.broadcast(df) if df.count() <= most else df


def running_totals(df: DataFrame, group: str, order: list[str], weight: str, out: str, job: str) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the rows before this one in its group, by ``order``.

    The rows are range-sorted over all tasks, summed within each task, and
    shifted by the totals of the tasks before, so a group of any size spreads
    over many tasks. ``order`` must not tie if the result is to be repeatable.
    """
    ship_package(df.sparkSession)
    names = df.columns
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema] + ["_part int", "_within long"])

    def add_up(batches):
        from pyspark import TaskContext
        part, last, total = TaskContext.get().partitionId(), None, 0
        for frame in batches:
            if not len(frame):
                continue
            key = frame[group].astype(object).where(frame[group].notna(), None).to_numpy()
            amount = frame[weight].to_numpy(dtype=np.int64)
            before = np.cumsum(amount) - amount
            new = np.ones(len(key), dtype=bool)
            new[1:] = key[1:] != key[:-1]
            new[0] = last is None or key[0] != last[0]
            base = np.where(new, before, 0)
            base = np.maximum.accumulate(base)
            before = before - base
            first_new = np.argmax(new) if new.any() else len(new)
            before[:first_new] += total
            total = int(before[-1] + amount[-1])
            last = (key[-1],)
            yield frame.assign(_part=np.int32(part), _within=before)

    rows = stage(df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                 .mapInPandas(add_up, schema), job)
    parts = rows.groupBy(group, "_part").agg(F.sum(weight).alias("_sum"))
    ahead = F.sum("_sum").over(Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = small_side(parts.select(F.col(group).alias("_group"), F.col("_part").alias("_of"),
                                    F.coalesce(ahead, F.lit(0)).alias("_ahead")), job)
    joined = rows.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
    return joined.select(*names, (F.col("_within") + F.col("_ahead")).alias(out))


def components(links: DataFrame, job: str) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (id, component) per linked id, component its smallest id.

    Every round gives each id the smallest label among its neighbours and then
    jumps to that label's own label, so long chains shrink quickly.
    """
    both = stage(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct(), job)
    labels = stage(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), job)
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy(F.col("a").alias("id")).agg(
            F.min("component").alias("near"))
        new = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                             F.least("component", "near").alias("mid"))
        jump = labels.select(F.col("id").alias("mid"), F.col("component").alias("far"))
        new = stage(new.join(jump, "mid", "left").select(
            "id", "old", F.least("mid", F.coalesce("far", "mid")).alias("component")), job)
        labels = new.select("id", "component")
        if new.where("old <> component").isEmpty():
            return labels


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
