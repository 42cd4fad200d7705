"""Affine raster geometry as column expressions.

Forward: x = a col + b row + c, y = d col + e row + f, with (0, 0) the outer
corner of the first pixel. Inverse, with D = a e - b d:
col = (e (x - c) - b (y - f)) / D, row = (a (y - f) - d (x - c)) / D.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linktherm.sources.params import RasterSpec


def fractional_pixel(x: Column, y: Column, spec: RasterSpec) -> tuple[Column, Column]:
    """(col, row) as doubles; no rounding, values outside the raster kept.

    A north-up raster (b = d = 0) uses the direct quotients (x - c) / a and
    (y - f) / e, which floor exactly on pixel edges.
    """
    if spec.b == 0 and spec.d == 0:
        return (x - F.lit(spec.c)) / F.lit(spec.a), (y - F.lit(spec.f)) / F.lit(spec.e)
    dx = x - F.lit(spec.c)
    dy = y - F.lit(spec.f)
    return (F.lit(spec.e) * dx - F.lit(spec.b) * dy) / spec.det, (F.lit(spec.a) * dy - F.lit(spec.d) * dx) / spec.det


def pixel_centre(col: Column, row: Column, spec: RasterSpec) -> tuple[Column, Column]:
    """(x, y) metres of the centre of pixel (col, row)."""
    cc = col + 0.5
    rr = row + 0.5
    return F.lit(spec.a) * cc + F.lit(spec.b) * rr + spec.c, F.lit(spec.d) * cc + F.lit(spec.e) * rr + spec.f


def nearest_index(v: Column) -> Column:
    """Round half to even (numpy ``rint``): 2.5 -> 2, 3.5 -> 4, -0.6 -> -1."""
    return F.bround(v, 0).cast("bigint")


def clamped_floor(v: Column, size: int) -> Column:
    """floor(v) clamped to 0 .. size - 1; NULL stays NULL."""
    return F.when(v.isNotNull(), F.least(F.greatest(F.floor(v), F.lit(0)), F.lit(size - 1))).cast("int")


def inside_raster(col: Column, row: Column, spec: RasterSpec) -> Column:
    return (col >= 0) & (col < spec.width) & (row >= 0) & (row < spec.height)
