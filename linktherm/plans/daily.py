"""Daily mean, lowest and highest air temperature of every map cell, kept as a table that grows round by round.

A day's partition holds mergeable amounts per cell (rounds, total, least and
greatest value) and which rounds are in them, a bit for each hour. A new round rewrites its own day
only, and a round that is in already is not counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktherm.functions.times import utc_date, utc_hour
from linktherm.session import stage
from linktherm.sources.versions import VersionedTable

SCHEMA = ("day date, i int, j int, lon double, lat double, rounds bigint, total double, min_temp double, max_temp double, "
          "included int")
CELL_BUCKETS = 8  # writers of one day


class DailySurfaces:
    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, SCHEMA, ("day",))

    def add(self, surface: DataFrame, recompute: bool = False) -> None:
        """Merge the mapped rounds of ``surface`` (round_end, i, j, lon, lat, air_temp) into their days.

        A round belongs to the UTC date on which its hour began. With ``recompute``, the days are built anew from
        ``surface``, which must then hold all their rounds; that is how a corrected round gets in.
        """
        begin = F.timestamp_micros(F.unix_micros("round_end") - 3_600_000_000)
        bit = F.call_function("shiftleft", F.lit(1), utc_hour(begin).cast("int"))
        new = surface.where(F.col("air_temp").isNotNull()).withColumns({"day": utc_date(begin), "bit": bit})
        if not recompute:
            known = self.table.read().select("day", "included").distinct()  # one row a day
            new = new.join(F.broadcast(known), "day", "left").where(F.coalesce("included", F.lit(0)).bitwiseAND(F.col("bit")) == 0)
        cell = ["day", "i", "j", "lon", "lat"]
        new = stage(new.groupBy(*cell).agg(
            F.count(F.lit(1)).alias("rounds"), F.sum("air_temp").alias("total"), F.min("air_temp").alias("min_temp"),
            F.max("air_temp").alias("max_temp"), F.bit_or("bit").alias("included")), "daily")
        if new.isEmpty():
            return
        both = new if recompute else new.unionByName(self.table.read(new.select("day").distinct()))
        merged = both.groupBy(*cell).agg(
            F.sum("rounds").alias("rounds"), F.sum("total").alias("total"), F.min("min_temp").alias("min_temp"),
            F.max("max_temp").alias("max_temp"), F.bit_or("included").alias("included"))
        self.table.replace(merged, F.pmod(F.xxhash64("i", "j"), F.lit(CELL_BUCKETS)))

    def read(self) -> DataFrame:
        """One row per day and cell inside the region: mean, lowest and highest air temperature, and mapped rounds."""
        return self.table.read().select("day", "i", "j", "lon", "lat", (F.col("total") / F.col("rounds")).alias("mean_temp"),
                                        "min_temp", "max_temp", "rounds")
