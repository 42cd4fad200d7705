"""The static map grid: cells, region mask, projected position and elevation.

The grid depends only on the region and the raster, so it is built once and
reused by every round. Its size is fixed by the grid parameters (nx * ny
cells), which is the proven bound that allows broadcasting it to the
per-round side of later joins.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktherm.functions.geodesy import UTM33N_GRS80, TransverseMercator, with_projection
from linktherm.operators import elevation as elev
from linktherm.operators.region import inside_region
from linktherm.sources.params import RasterSpec, bounded_rows

GRID_COLUMNS = ("i", "j", "lon", "lat", "inside", "x", "y", "elevation")

# Cells per kriging tile side: tiles of TILE x TILE cells are the unit of neighbour search.
TILE = 25


@dataclass(frozen=True)
class GridSpec:
    """Regular lon/lat grid over a bounding box, both ends included."""

    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float
    nx: int
    ny: int

    def lon_of(self, i):
        return self.min_lon + (i * (self.max_lon - self.min_lon)) / (self.nx - 1)

    def lat_of(self, j):
        return self.min_lat + (j * (self.max_lat - self.min_lat)) / (self.ny - 1)


def grid_spec(bounds: DataFrame, nx: int, ny: int) -> GridSpec:
    """Read the one-row bounding box into a grid definition."""
    if nx < 2 or ny < 2:
        raise ValueError("the grid needs at least 2 points per axis")
    rows = bounded_rows(bounds, 1, "region bounds")
    if not rows or rows[0]["min_lon"] is None:
        raise ValueError("the region has no vertices")
    r = rows[0]
    return GridSpec(r["min_lon"], r["min_lat"], r["max_lon"], r["max_lat"], nx, ny)


def grid_cells(spark: SparkSession, g: GridSpec) -> DataFrame:
    """(i, j, lon, lat) of every cell; i runs along longitude, j along latitude."""
    cells = spark.range(g.nx * g.ny).select(
        (F.col("id") / g.ny).cast("int").alias("i"), F.pmod(F.col("id"), F.lit(g.ny)).cast("int").alias("j")
    )
    return cells.select(
        "i", "j",
        (F.lit(g.min_lon) + (F.col("i") * F.lit(g.max_lon - g.min_lon)) / F.lit(g.nx - 1)).alias("lon"),
        (F.lit(g.min_lat) + (F.col("j") * F.lit(g.max_lat - g.min_lat)) / F.lit(g.ny - 1)).alias("lat"),
    )


def static_grid(spark: SparkSession, g: GridSpec, edges: DataFrame, dem: DataFrame, spec: RasterSpec,
                tm: TransverseMercator = UTM33N_GRS80) -> DataFrame:
    """Every cell with its region mask, projected position and clamped-lookup elevation."""
    cells = grid_cells(spark, g)
    cells = inside_region(cells, edges, ["i", "j"])
    cells = with_projection(cells, tm=tm)
    cells = elev.clamped_elevation(cells, dem, spec)
    return cells.select(*GRID_COLUMNS)


def with_tile(df: DataFrame, tile: int = TILE) -> DataFrame:
    """Add the kriging tile of each cell: (i div tile, j div tile) as one integer id."""
    return df.withColumn("tile", (F.floor(F.col("i") / tile) * 100000 + F.floor(F.col("j") / tile)).cast("long"))
