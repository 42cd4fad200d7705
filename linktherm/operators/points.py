"""Predictions as output-store points, and per-round bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktherm.functions.text import strip_space
from linktherm.functions.times import hour_label, round_end
from linktherm.operators.telemetry import finite
from linktherm.settings import MIN_STATION_ROWS, OUTPUT_MEASUREMENT

REQUIRED_FOR_POINTS = ("time", "link_id", "side", "air_temp")


class MissingColumnsError(ValueError):
    """Predictions lack a column the output store needs."""


def to_points(predictions: DataFrame, measurement: str = OUTPUT_MEASUREMENT) -> DataFrame:
    """One point per prediction with time, link, side and a finite temperature.

    cml_id is the link id as plain decimal text, side is stripped of white
    space; rows that fail conversion are skipped.
    """
    missing = [c for c in REQUIRED_FOR_POINTS if c not in predictions.columns]
    if missing:
        raise MissingColumnsError(f"cannot write points: missing columns {missing}")
    cml_id = F.expr("try_cast(link_id AS STRING)")
    side = F.trim(F.col("side").cast("string"))
    temp = F.expr("try_cast(air_temp AS DOUBLE)")
    pts = predictions.select(
        F.lit(measurement).alias("measurement"), cml_id.alias("cml_id"), side.alias("side"),
        F.col("time"), temp.alias("temperature"),
    )
    return pts.where(F.col("time").isNotNull() & F.col("cml_id").isNotNull() & F.col("side").isNotNull()
                     & finite(F.col("temperature")))


def store_gaps(computed: DataFrame, stored: DataFrame, measurement: str = OUTPUT_MEASUREMENT) -> DataFrame:
    """Per round, which computed points the store lacks, and which stored ones are no longer computed.

    Points match by (cml_id, side, time) without white space around the two texts; temperatures are not compared.
    """
    def keys(points: DataFrame, flag: str) -> DataFrame:
        own = points.where(F.col("measurement") == measurement)
        return own.select(strip_space("cml_id").alias("cml_id"), strip_space("side").alias("side"), "time").distinct().withColumn(
            flag, F.lit(True))

    both = keys(computed, "_computed").join(keys(stored, "_stored"), ["cml_id", "side", "time"], "full_outer")
    has, kept = F.col("_computed").isNotNull(), F.col("_stored").isNotNull()
    return both.groupBy(round_end("time").alias("round_end")).agg(
        F.count_if(has).alias("computed_points"), F.count_if(has & ~kept).alias("missing_points"),
        F.count_if(kept & ~has).alias("orphan_points")).withColumn("needs_run", F.col("missing_points") > 0)


def round_labels(features: DataFrame) -> DataFrame:
    """Per round: earliest reading time and the image name, that time rounded up to the hour."""
    r = features.groupBy(round_end("time").alias("round_end")).agg(F.min("time").alias("first_time"))
    return r.withColumn("image_name", F.concat(hour_label(round_end("first_time")), F.lit(".png")))


def round_audit(readings_df: DataFrame, located_catalog: DataFrame, scored: DataFrame) -> DataFrame:
    """Per round with readings: reading rows, distinct devices, matched rows and written points.

    One join of readings with the (small) located catalogue and one
    aggregation; written points come from the scored rows of the same round.
    """
    cat = located_catalog.select("ip", F.lit(True).alias("_matched"))
    r = readings_df.join(cat, "ip", "left").withColumn("round_end", round_end("time"))
    base = r.groupBy("round_end").agg(
        F.count(F.lit(1)).alias("reading_rows"),
        F.count_distinct("ip").alias("distinct_ips"),
        F.count_if(F.col("_matched").isNotNull()).alias("matched_rows"),
    )
    written = to_points(scored).groupBy(round_end("time").alias("round_end")).agg(
        F.count(F.lit(1)).alias("written_points"))
    return base.join(written, "round_end", "left").select(
        "round_end", "reading_rows", "distinct_ips", "matched_rows",
        F.coalesce("written_points", F.lit(0)).cast("bigint").alias("written_points"),
    )


def valid_station(df: DataFrame) -> DataFrame:
    """Rows usable for interpolation: lon, lat and a non-NaN air temperature."""
    return df.where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("air_temp").isNotNull()
                    & ~F.isnan("air_temp"))


def eligible_rounds(predictions: DataFrame, minimum: int = MIN_STATION_ROWS) -> DataFrame:
    """Per round: valid station rows (rows, not places) and whether a map can be made."""
    ok = (F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("air_temp").isNotNull()
          & ~F.isnan("air_temp"))
    return predictions.groupBy("round_end").agg(F.count_if(ok).alias("valid_rows")).withColumn(
        "eligible", F.col("valid_rows") >= minimum
    )


def median_per_round(predictions: DataFrame) -> DataFrame:
    """True hourly median air temperature per link end (exact; mean of the middle two)."""
    keys = ["round_end", "ip", "lat", "lon", "technology", "side", "elevation", "link_id"]
    return predictions.where(F.col("air_temp").isNotNull()).groupBy(*keys).agg(
        F.median("air_temp").alias("air_temp"), F.count(F.lit(1)).alias("readings")
    )
