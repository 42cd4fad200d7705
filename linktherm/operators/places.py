"""Air temperature at single places of a round's map: at any point, or at a station place without its own readings.

The estimate is that of the map: the elevation line plus the kriged residual.
Kriging weights add up to 1, so with a line of slope b it equals
K(air temperature) + b (elevation - K(elevation)), where K is the kriged value.
That holds for any line, so a place can be left out of its round's line without
new residuals: the line's sums without the place follow from those of the round.

Places are put into square cells, and each cell's places are compared only with
the stations that can be among their nearest. As for the map (see
:mod:`linktherm.operators.kriging`), a task gets one round's station rows, and if
there are few rounds several tasks share one.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktherm.operators.kriging import DISTANCES, StationPlaces, Variogram, per_round
from linktherm.settings import MIN_STATION_ROWS, NEIGHBOURS

CELL_METRES = 20_000.0
ROUND_COLUMNS = ("mean_e", "mean_t", "see", "set", "nugget", "psill", "range_m")


def round_sums(inputs: DataFrame) -> DataFrame:
    """Per round what its elevation line is made of: rows, means, and centred sums of e * e and e * t."""
    sums = inputs.groupBy("round_end").agg(
        F.count(F.lit(1)).alias("n"), F.avg("elevation").alias("mean_e"), F.avg("air_temp").alias("mean_t"),
        F.var_pop("elevation").alias("_ee"), F.covar_pop("elevation", "air_temp").alias("_et"))
    return sums.select("round_end", "n", "mean_e", "mean_t", (F.col("_ee") * F.col("n")).alias("see"),
                       (F.col("_et") * F.col("n")).alias("set"))


def _slope(see: np.ndarray, set_: np.ndarray, of: float) -> np.ndarray:
    """Least-squares slope; 0 where the elevations (whose sum over the whole round is ``of``) are all equal."""
    flat = see <= 1e-12 * max(of, 1e-12)
    return np.where(flat, 0.0, set_ / np.where(flat, 1.0, see))


def _round_estimates(places: pd.DataFrame, rows: pd.DataFrame, k_max: int, model: str, leave_out: bool,
                     minimum: int) -> np.ndarray:
    """Estimates for places of one round from its station rows; NaN where too few rows are left."""
    head = rows.iloc[0]
    vg = Variogram(float(head["nugget"]), float(head["psill"]), float(head["range_m"]), model)
    rows = rows.assign(e=rows["elevation"] - head["mean_e"], t=rows["air_temp"] - head["mean_t"])
    stations = StationPlaces.of(rows.assign(ee=rows["e"] ** 2, et=rows["e"] * rows["t"]), "t", "e", "ee", "et")
    kriged = replace(stations, totals=stations.totals[:2])
    px, py = places["x"].to_numpy(np.float64), places["y"].to_numpy(np.float64)
    pe = places["elevation"].to_numpy(np.float64) - head["mean_e"]
    left = np.full(len(places), len(rows))
    see, set_ = np.full(len(places), head["see"]), np.full(len(places), head["set"])
    if leave_out:
        at = stations.x + 1j * stations.y  # ascending
        own = np.minimum(np.searchsorted(at, px + 1j * py), at.size - 1)
        start, m = stations.start[own], np.where(at[own] == px + 1j * py, stations.rows[own], 0)
        own_t, own_e, own_ee, own_et = stations.totals[:, start + m] - stations.totals[:, start]
        left = left - m
        # centred sums of the other rows, around their own means
        rest = np.maximum(left, 1)
        see = see - own_ee - own_e ** 2 / rest
        set_ = set_ - own_et - own_e * own_t / rest
    slope = _slope(see, set_, float(head["see"]))
    found = np.full(len(places), np.nan)
    used = np.minimum(k_max, left)
    spare = int(stations.rows.max()) if leave_out else 0
    cells = pd.Series(np.arange(len(places))).groupby([np.floor(px / CELL_METRES), np.floor(py / CELL_METRES)])
    for _, cell in cells:
        cell = cell.to_numpy()[left[cell] >= minimum]
        if not cell.size:
            continue
        near = kriged.around(px[cell], py[cell], k_max + spare)
        for at in np.array_split(cell, -(-cell.size * near.x.size // DISTANCES)):
            x, y = px[at], py[at]
            distance = np.hypot(x[:, None] - near.x, y[:, None] - near.y)
            if leave_out:
                distance[(x[:, None] == near.x) & (y[:, None] == near.y)] = np.inf
            temp, height = near.krige(x, y, *near.nearest(distance, used[at]), vg)
            found[at] = head["mean_t"] + temp + slope[at] * (pe[at] - height)
    return found


def estimate_places(inputs: DataFrame, variogram: DataFrame, places: DataFrame, leave_out: bool = False,
                    k: int = NEIGHBOURS, model: str = "spherical", minimum: int = MIN_STATION_ROWS) -> DataFrame:
    """``places`` (round_end, x, y, elevation and more) with ``estimate``, the round's map value there.

    ``inputs`` are the valid station rows (round_end, ip, time, x, y, elevation, air_temp) of the rounds to map, and
    ``variogram`` has each round's nugget, psill and range_m. With ``leave_out``, rows at exactly a place's position are
    left out of its line and its neighbours, and the estimate is NULL if fewer than ``minimum`` others remain. Places in
    rounds without station rows are dropped.
    """
    rounds = round_sums(inputs).join(variogram.select("round_end", "nugget", "psill", "range_m"), "round_end")
    stations, blocks = per_round(inputs.join(rounds, "round_end"))
    # new names for columns that stem from the places, so that both sides of the cogroup can be told apart
    stations = stations.select(*[F.col(c).alias(c) for c in (
        "round_end", "block", "ip", "time", "x", "y", "elevation", "air_temp", *ROUND_COLUMNS)])
    cell = [F.floor(F.col(c) / CELL_METRES) for c in ("x", "y")]
    placed = places.withColumn("block", F.pmod(F.xxhash64(*cell), F.lit(blocks)).cast("int"))

    def run(of: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if of.empty or rows.empty:
            return of.iloc[:0].drop(columns="block").assign(estimate=np.empty(0))
        return of.drop(columns="block").assign(estimate=_round_estimates(of, rows, k, model, leave_out, minimum))

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in places.schema] + ["estimate double"])
    result = placed.groupBy("round_end", "block").cogroup(stations.groupBy("round_end", "block")).applyInPandas(run, schema)
    return result.withColumn("estimate", F.nanvl("estimate", F.lit(None).cast("double")))


def validate_places(inputs: DataFrame, variogram: DataFrame, **settings) -> DataFrame:
    """How far the map misses at each station place when the place's own readings are left out.

    One row per (round_end, x, y): rows, observed (their mean air temperature), estimate and error.
    """
    places = inputs.groupBy("round_end", "x", "y").agg(
        F.avg("elevation").alias("elevation"), F.count(F.lit(1)).alias("rows"), F.avg("air_temp").alias("observed"))
    return estimate_places(inputs, variogram, places, leave_out=True, **settings).select(
        "round_end", "x", "y", "rows", "observed", "estimate", (F.col("estimate") - F.col("observed")).alias("error"))


def device_bias(inputs: DataFrame, validation: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per radio, how much warmer its estimates are than its surroundings: rounds, mean and spread of the deviation.

    A deviation is the radio's mean air temperature of a round minus the estimate from other places; each round counts
    once. ``catalog`` adds link_id and side.
    """
    own = inputs.groupBy("round_end", "ip", "x", "y").agg(F.avg("air_temp").alias("own"))
    apart = own.join(validation.where("estimate is not null"), ["round_end", "x", "y"]).select(
        "ip", (F.col("own") - F.col("estimate")).alias("deviation"))
    per_ip = apart.groupBy("ip").agg(F.count(F.lit(1)).alias("rounds"), F.avg("deviation").alias("bias"),
                                     F.stddev_pop("deviation").alias("spread"))
    return per_ip.join(catalog.select("ip", "link_id", "side"), "ip").select("ip", "link_id", "side", "rounds", "bias", "spread")
