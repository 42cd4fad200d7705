"""Station inputs of the interpolation and the elevation trend of each round.

Per-round statistics (row counts, mean elevation, regression) are computed
with grouped aggregations and joined back by broadcast, being one row per
round; a round is never gathered into a single window partition, so a very busy
round still aggregates map-side, and station rows are not shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktherm.operators.points import valid_station
from linktherm.settings import MIN_STATION_ROWS


def station_trend_inputs(scored: DataFrame, minimum: int = MIN_STATION_ROWS) -> DataFrame:
    """Valid station rows of eligible rounds with x, y and gap-filled clamped elevation.

    ``scored`` carries x, y and ``elevation_clamped`` per row. A NULL elevation
    takes the mean of the round's non-NULL values, or 0 if there is none.
    """
    v = valid_station(scored)
    per_round = v.groupBy("round_end").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("elevation_clamped").alias("_fill")
    ).where(F.col("_n") >= minimum)
    out = v.join(F.broadcast(per_round), "round_end", "inner")
    elev = F.coalesce(F.col("elevation_clamped").cast("double"), F.col("_fill"), F.lit(0.0))
    return out.select("round_end", "time", "ip", "x", "y", elev.alias("elevation"), "air_temp")


def round_fill_elevation(scored: DataFrame) -> DataFrame:
    """Per round: mean non-NULL clamped elevation of valid station rows (0 if none), for NULL cells."""
    return valid_station(scored).groupBy("round_end").agg(
        F.coalesce(F.avg("elevation_clamped"), F.lit(0.0)).alias("fill_elevation"))


def merge_colocated(inputs: DataFrame) -> DataFrame:
    """One row per (round_end, x, y): mean air temperature and elevation, and the row count."""
    return inputs.groupBy("round_end", "x", "y").agg(
        F.avg("elevation").alias("elevation"), F.avg("air_temp").alias("air_temp"),
        F.count(F.lit(1)).alias("rows"),
    )


def linear_trend(inputs: DataFrame) -> DataFrame:
    """Least squares of air temperature on elevation per round; flat elevation gives slope 0, the mean."""
    agg = inputs.groupBy("round_end").agg(
        F.regr_slope("air_temp", "elevation").alias("_slope"),
        F.regr_intercept("air_temp", "elevation").alias("_icpt"),
        F.var_pop("elevation").alias("_var"),
        F.avg("air_temp").alias("_mean"),
        F.count(F.lit(1)).alias("rows"),
    )
    flat = F.col("_var") == 0
    return agg.select(
        "round_end",
        F.when(flat, F.lit(0.0)).otherwise(F.col("_slope")).alias("slope"),
        F.when(flat, F.col("_mean")).otherwise(F.col("_icpt")).alias("intercept"),
        "rows",
    )


def trend_residuals(inputs: DataFrame, trend: DataFrame) -> DataFrame:
    """Each station row with its trend value and the residual left for kriging."""
    t = inputs.join(F.broadcast(trend.select("round_end", "slope", "intercept")), "round_end")
    tv = F.col("intercept") + F.col("slope") * F.col("elevation")
    return t.select("round_end", "time", "ip", "x", "y", tv.alias("trend"), (F.col("air_temp") - tv).alias("residual"))


def round_cells(spark: SparkSession, rounds: DataFrame, grid: DataFrame, nx: int, ny: int,
                chunk: int = 10000) -> DataFrame:
    """Every grid cell for every row of ``rounds``.

    Rounds are fanned out into chunks of cell ids, spread over the cluster by
    an explicit round-robin repartition, and each chunk generates its cell ids
    locally; the grid, bounded by nx * ny, joins by broadcast on the cell id.
    The per-round side is never shuffled after the fan-out.
    """
    n = nx * ny
    nchunks = (n + chunk - 1) // chunk
    parts = max(spark.sparkContext.defaultParallelism * 2, 1)
    r = rounds.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(nchunks - 1)))).repartition(parts)
    lo = F.col("_chunk") * chunk
    hi = F.least(lo + chunk, F.lit(n)) - 1
    r = r.withColumn("_cell", F.explode(F.sequence(lo, hi))).drop("_chunk")
    g = grid.withColumn("_cell", F.col("i") * ny + F.col("j"))
    return r.join(F.broadcast(g), "_cell").drop("_cell")


def trend_surface(spark: SparkSession, trend: DataFrame, fill: DataFrame, grid: DataFrame, nx: int,
                  ny: int) -> DataFrame:
    """Trend part of each round's map on every cell; NULL outside the region.

    A NULL cell elevation takes the round's mean station elevation.
    """
    rounds = trend.join(fill, "round_end").select("round_end", "slope", "intercept", "fill_elevation")
    cells = round_cells(spark, rounds, grid.select("i", "j", "lon", "lat", "inside", "elevation"), nx, ny)
    e = F.coalesce(F.col("elevation").cast("double"), F.col("fill_elevation"))
    air = F.when(F.col("inside"), F.col("intercept") + F.col("slope") * e)
    return cells.select("round_end", "i", "j", "lon", "lat", air.alias("air_temp"))
