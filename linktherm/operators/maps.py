"""Map colouring: colour scale per round, palette levels, cell colours and PNG images.

The colour scale of a round is 15 degrees wide and centred two degrees below
the median of its surface: c = trunc(median - 2), scale c - 7 .. c + 7.
A cell's level is floor((z - vmin) / (vmax - vmin) * n) clamped to 0 .. n-1.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linktherm.settings import COLOUR_LEVELS
from linktherm.sources.params import Palette


def _scale_from_median(df: DataFrame) -> DataFrame:
    c = (F.col("median") - 2).cast("int")
    return df.select("round_end", "median", (c - 7).alias("vmin"), (c + 7).alias("vmax"))


def colour_scale(surface: DataFrame) -> DataFrame:
    """Exact median of the round's non-NULL cells and the integer scale around it."""
    med = surface.where(F.col("air_temp").isNotNull()).groupBy("round_end").agg(
        F.median("air_temp").alias("median"))
    return _scale_from_median(med)


def colour_scale_approx(surface: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`colour_scale` from a streaming-quantile median (rank error about 1 / accuracy)."""
    med = surface.where(F.col("air_temp").isNotNull()).groupBy("round_end").agg(
        F.percentile_approx("air_temp", 0.5, accuracy).alias("median"))
    return _scale_from_median(med)


def palette_colours(spark: SparkSession, pal: Palette, levels: int = COLOUR_LEVELS) -> DataFrame:
    """``levels`` colours interpolated linearly between the stops, channels rounded half to even."""
    pos = F.array(*[F.lit(float(p)) for p in pal.positions])
    chans = [F.array(*[F.lit(float(c[k])) for c in pal.rgb]) for k in range(3)]
    n = len(pal.positions)
    df = spark.range(levels).select(F.col("id").cast("int").alias("level"))
    p = F.col("level") / F.lit(max(levels - 1, 1))
    df = df.withColumn("_p", p)
    # index of the last stop at or below p (0 if p is below the first stop)
    lo = F.aggregate(F.sequence(F.lit(0), F.lit(n - 1)), F.lit(0),
                     lambda acc, k: F.when(F.element_at(pos, k + 1) <= F.col("_p"), k).otherwise(acc))
    df = df.withColumn("_lo", lo).withColumn("_hi", F.least(F.col("_lo") + 1, F.lit(n - 1)))
    p0 = F.element_at(pos, F.col("_lo") + 1)
    p1 = F.element_at(pos, F.col("_hi") + 1)
    t = F.when((p1 > p0) & (F.col("_p") > p0), F.least((F.col("_p") - p0) / (p1 - p0), F.lit(1.0))).otherwise(0.0)
    vals = []
    for ch in chans:
        v0 = F.element_at(ch, F.col("_lo") + 1)
        v1 = F.element_at(ch, F.col("_hi") + 1)
        vals.append(F.bround(v0 + t * (v1 - v0), 0).cast("int"))
    colour = F.format_string("#%02X%02X%02X", *vals)
    return df.select("level", colour.alias("colour"))


def colourise(surface: DataFrame, scale: DataFrame, palette_df: DataFrame, levels: int = COLOUR_LEVELS) -> DataFrame:
    """Level and colour per cell; NULL temperature stays transparent (NULL level and colour)."""
    s = surface.join(scale.select("round_end", "vmin", "vmax"), "round_end")
    z = F.col("air_temp")
    raw = F.floor((z - F.col("vmin")) / (F.col("vmax") - F.col("vmin")) * levels)
    level = F.when(z.isNotNull(), F.least(F.greatest(raw, F.lit(0)), F.lit(levels - 1))).cast("int")
    s = s.withColumn("level", level)
    return s.join(F.broadcast(palette_df), "level", "left").select(
        "round_end", "i", "j", "air_temp", "level", "colour")


# -- PNG images ------------------------------------------------------------------

def _png_chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)


def encode_png(rgba: np.ndarray) -> bytes:
    """Encode an (height, width, 4) uint8 array as an RGBA PNG."""
    h, w, _ = rgba.shape
    raw = np.zeros((h, 1 + 4 * w), dtype=np.uint8)
    raw[:, 1:] = rgba.reshape(h, 4 * w)
    header = struct.pack(">IIBBBBB", w, h, 8, 6, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + _png_chunk(b"IHDR", header)
            + _png_chunk(b"IDAT", zlib.compress(raw.tobytes(), 6)) + _png_chunk(b"IEND", b""))


def _hex_rgb(colours: pd.Series) -> np.ndarray:
    out = np.zeros((len(colours), 3), dtype=np.uint8)
    ok = colours.notna().to_numpy()
    if ok.any():
        hexes = colours[ok].str.lstrip("#")
        out[ok, 0] = hexes.str[0:2].map(lambda s: int(s, 16)).to_numpy()
        out[ok, 1] = hexes.str[2:4].map(lambda s: int(s, 16)).to_numpy()
        out[ok, 2] = hexes.str[4:6].map(lambda s: int(s, 16)).to_numpy()
    return out


def scale_of(z: np.ndarray) -> tuple[int, int]:
    """(vmin, vmax) of :func:`colour_scale` from these values, one or more of them finite."""
    c = int(np.trunc(np.median(z[np.isfinite(z)]) - 2))
    return c - 7, c + 7


def levels_of(z: np.ndarray, levels: int = COLOUR_LEVELS) -> np.ndarray:
    """Colour level per value with the scale of :func:`colour_scale` from these values; -1 where missing."""
    ok = np.isfinite(z)
    out = np.full(z.shape, -1, dtype=np.int64)
    if not ok.any():
        return out
    vmin, vmax = scale_of(z)
    out[ok] = np.clip(np.floor((z[ok] - vmin) / (vmax - vmin) * levels), 0, levels - 1).astype(np.int64)
    return out


def draw_levels(i: np.ndarray, j: np.ndarray, level: np.ndarray, colours: list, nx: int, ny: int) -> bytes:
    """North-up RGBA PNG: cell (i, j) at column i, row ny - 1 - j; level -1 is transparent."""
    rgb = _hex_rgb(pd.Series(list(colours)))
    img = np.zeros((ny, nx, 4), dtype=np.uint8)
    has = level >= 0
    img[ny - 1 - j[has], i[has], :3] = rgb[level[has]]
    img[ny - 1 - j[has], i[has], 3] = 255
    return encode_png(img)


IMAGE_SCHEMA = T.StructType([
    T.StructField("round_end", T.TimestampType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("png", T.BinaryType()),
])


ROUND_IMAGE_SCHEMA = "round_end timestamp, width int, height int, vmin int, vmax int, opaque_pixels long, png binary"


def map_images(coloured: DataFrame, nx: int, ny: int) -> DataFrame:
    """One transparent, north-up RGBA PNG per round: column i is west to east, the top row is the
    northernmost latitude, and cells without a colour are fully transparent.

    A group holds one round's grid, bounded by nx * ny cells.
    """
    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        img = np.zeros((ny, nx, 4), dtype=np.uint8)
        i = pdf["i"].to_numpy()
        j = pdf["j"].to_numpy()
        rgb = _hex_rgb(pdf["colour"])
        has = pdf["colour"].notna().to_numpy()
        rows = ny - 1 - j
        img[rows[has], i[has], :3] = rgb[has]
        img[rows[has], i[has], 3] = 255
        return pd.DataFrame({"round_end": [pdf["round_end"].iloc[0]], "width": [nx], "height": [ny],
                             "png": [encode_png(img)]})

    return coloured.select("round_end", "i", "j", "colour").groupBy("round_end").applyInPandas(draw, IMAGE_SCHEMA)
