"""Region polygons and point-in-region tests.

A point is inside the region if it lies strictly inside the outer ring of at
least one feature (holes are ignored, as the region's polygons are built from
outer rings only); points on a ring edge or vertex are outside.

The test is a band join, not a cross join of points and edges. Each ring edge
is assigned to every latitude band its y-range touches; each point joins only
the edges of its own band. An eastward ray from the point crosses an edge when
the edge straddles the point's latitude (half-open in y) and the crossing lies
east of the point; an odd crossing count per (point, feature) means inside,
unless the point lies on one of that feature's edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Height of the latitude bands of the edge index, in degrees.
BAND_DEGREES = 0.01


def region_polygons(boundaries: DataFrame) -> DataFrame:
    """Outer-ring vertices: (feature_id, vertex, lon, lat), closing point included.

    Any geometry type other than Polygon fails the job with a clear error.
    """
    g = F.col("geometry")
    checked = boundaries.select(
        "feature_id",
        F.when(g["type"] == "Polygon", g["coordinates"][0])
        .otherwise(F.raise_error(F.concat(F.lit("region feature "), F.col("feature_id").cast("string"),
                                          F.lit(" has geometry type "), F.coalesce(g["type"], F.lit("NULL")),
                                          F.lit("; only Polygon is supported"))))
        .alias("ring"),
    )
    v = checked.select("feature_id", F.posexplode("ring").alias("vertex", "pt"))
    return v.select("feature_id", F.col("vertex").cast("int"), F.col("pt")[0].alias("lon"),
                    F.col("pt")[1].alias("lat"))


def region_bounds(polygons: DataFrame) -> DataFrame:
    """One row: min_lon, min_lat, max_lon, max_lat over every outer-ring vertex."""
    return polygons.agg(F.min("lon").alias("min_lon"), F.min("lat").alias("min_lat"),
                        F.max("lon").alias("max_lon"), F.max("lat").alias("max_lat"))


def ring_edges(boundaries: DataFrame) -> DataFrame:
    """(feature_id, x1, y1, x2, y2) for consecutive vertices of each outer ring."""
    poly = region_polygons(boundaries)
    nxt = poly.select("feature_id", (F.col("vertex") - 1).alias("vertex"), F.col("lon").alias("x2"),
                      F.col("lat").alias("y2"))
    return poly.join(nxt, ["feature_id", "vertex"]).select(
        "feature_id", F.col("lon").alias("x1"), F.col("lat").alias("y1"), "x2", "y2"
    )


def banded_edges(edges: DataFrame, band: float = BAND_DEGREES) -> DataFrame:
    """Each edge once per latitude band its closed y-range touches."""
    lo = F.floor(F.least("y1", "y2") / band).cast("bigint")
    hi = F.floor(F.greatest("y1", "y2") / band).cast("bigint")
    return edges.withColumn("band", F.explode(F.sequence(lo, hi)))


def inside_region(points: DataFrame, edges: DataFrame, key: str | list, lon: str = "lon", lat: str = "lat",
                  out: str = "inside", band: float = BAND_DEGREES) -> DataFrame:
    """Add boolean ``out`` to ``points``: strictly inside some feature's outer ring.

    ``key`` identifies a point row; points with a NULL coordinate get NULL.
    """
    keys = [key] if isinstance(key, str) else list(key)
    p = points.select(*keys, F.col(lon).alias("_px"), F.col(lat).alias("_py")).where(
        F.col("_px").isNotNull() & F.col("_py").isNotNull()
    ).withColumn("band", F.floor(F.col("_py") / band).cast("bigint"))
    e = banded_edges(edges, band)
    j = p.join(e, "band")
    px, py = F.col("_px"), F.col("_py")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    straddles = (y1 > py) != (y2 > py)
    x_cross = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
    crossing = F.when(straddles & (px < x_cross), 1).otherwise(0)
    cross_prod = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    on_edge = (cross_prod == 0) & (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2)) \
        & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2))
    per_feature = j.groupBy(*keys, "feature_id").agg(
        F.sum(crossing).alias("_n"), F.max(on_edge.cast("int")).alias("_on")
    )
    per_point = per_feature.groupBy(*keys).agg(
        F.max(((F.col("_n") % 2 == 1) & (F.col("_on") == 0)).cast("int")).alias("_in")
    )
    res = points.join(per_point, keys, "left")
    flag = F.when(F.col(lon).isNull() | F.col(lat).isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("_in") == 1, F.lit(False))
    )
    return res.withColumn(out, flag).drop("_in")
