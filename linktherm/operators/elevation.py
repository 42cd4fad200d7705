"""Terrain elevation: the raster as pixel rows, and the two point lookups.

The raster arrives as row-major tiles. ``dem_cells`` explodes them into one
row per pixel keyed by (row, col); every lookup is then an equi-join on that
key, so a large raster is hash-partitioned like any other table and small
point sets are broadcast by adaptive execution from their measured size.

Two lookups exist on purpose:

* nearest: pixel index rounded half to even; outside the raster or on nodata
  gives NULL. This is how the model's training data sampled elevation.
* clamped: floor of the index, clamped to the raster edge; used for stations
  and grid cells in the interpolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktherm.functions.geodesy import TransverseMercator, with_geographic, with_projection
from linktherm.functions.raster import clamped_floor, fractional_pixel, inside_raster, nearest_index, pixel_centre
from linktherm.sources.params import RasterSpec

# The fixed missing-value marker of the legacy georeferenced export (float32 lowest).
LEGACY_NODATA = -3.4028234663852886e38


def dem_pixels(tiles: DataFrame) -> DataFrame:
    """(row, col, value) of every pixel, value unmodified as float."""
    t = tiles.select("row0", "col0", "width", F.posexplode("values").alias("k", "value"))
    return t.select(
        (F.col("row0") + F.floor(F.col("k") / F.col("width"))).cast("int").alias("row"),
        (F.col("col0") + F.pmod(F.col("k"), F.col("width"))).cast("int").alias("col"),
        F.col("value"),
    )


def dem_cells(tiles: DataFrame, spec: RasterSpec) -> DataFrame:
    """(row, col, elevation): one row per pixel, NULL where the value equals nodata."""
    px = dem_pixels(tiles)
    v = F.col("value")
    elev = v if spec.nodata is None else F.when(v.cast("double") != F.lit(float(spec.nodata)), v)
    return px.select("row", "col", elev.cast("float").alias("elevation"))


def with_pixel_coordinates(df: DataFrame, spec: RasterSpec, x: str = "x", y: str = "y") -> DataFrame:
    fc, fr = fractional_pixel(F.col(x), F.col(y), spec)
    return df.withColumns({"col_f": fc, "row_f": fr})


def nearest_elevation(points: DataFrame, cells: DataFrame, spec: RasterSpec, x: str = "x", y: str = "y",
                      out: str = "elevation") -> DataFrame:
    """Add ``pixel_col``, ``pixel_row`` (rounded half to even) and ``out`` (NULL off-raster or nodata)."""
    p = with_pixel_coordinates(points, spec, x, y).withColumns(
        {"pixel_col": nearest_index(F.col("col_f")), "pixel_row": nearest_index(F.col("row_f"))}
    ).drop("col_f", "row_f")
    inside = inside_raster(F.col("pixel_col"), F.col("pixel_row"), spec)
    p = p.withColumns({
        "_jr": F.when(inside, F.col("pixel_row").cast("int")),
        "_jc": F.when(inside, F.col("pixel_col").cast("int")),
    })
    c = cells.select(F.col("row").alias("_jr"), F.col("col").alias("_jc"), F.col("elevation").alias(out))
    return p.join(c, ["_jr", "_jc"], "left").drop("_jr", "_jc")


def clamped_elevation(points: DataFrame, cells: DataFrame, spec: RasterSpec, x: str = "x", y: str = "y",
                      out: str = "elevation") -> DataFrame:
    """Add ``pixel_col``, ``pixel_row`` (floor, clamped to the raster) and ``out`` (NULL on nodata)."""
    p = with_pixel_coordinates(points, spec, x, y).withColumns(
        {"pixel_col": clamped_floor(F.col("col_f"), spec.width),
         "pixel_row": clamped_floor(F.col("row_f"), spec.height)}
    ).drop("col_f", "row_f")
    c = cells.select(F.col("row").alias("pixel_row"), F.col("col").alias("pixel_col"),
                     F.col("elevation").alias(out))
    return p.join(c, ["pixel_row", "pixel_col"], "left")


def dem_georeference(tiles: DataFrame, spec: RasterSpec) -> DataFrame:
    """Legacy export: lon/lat of every pixel centre with its value; only the float32-lowest marker is missing."""
    px = dem_pixels(tiles)
    cx, cy = pixel_centre(F.col("col"), F.col("row"), spec)
    px = px.withColumns({"_x": cx, "_y": cy})
    px = with_geographic(px, "_x", "_y", "lon", "lat")
    v = F.col("value")
    elev = F.when(v.cast("double") != F.lit(LEGACY_NODATA), v).cast("float")
    return px.select("row", "col", "lon", "lat", elev.alias("elevation"))


def site_positions(sites: DataFrame, projection: TransverseMercator) -> DataFrame:
    """Sites with both coordinates, as (site_id, lon, lat, x, y) in ``projection``."""
    s = sites.where(F.col("x_coordinate").isNotNull() & F.col("y_coordinate").isNotNull()).select(
        F.col("id").alias("site_id"), F.col("x_coordinate").alias("lon"), F.col("y_coordinate").alias("lat")
    )
    return with_projection(s, tm=projection)
