"""Reference SQL (DuckDB dialect) of the region, grid, trend, variogram and colour queries.

As in :mod:`linktherm.plans.station_sql`, each public constant states what the
query of the same name returns, over the input tables registered as views
under their own names.
"""

from __future__ import annotations

from linktherm.plans import station_sql as st

# Outer rings of the region as ordered vertices, and the edges between consecutive vertices.
POLYGONS = """ring AS (
  SELECT feature_id, unnest(geometry.coordinates[1]) AS pt, unnest(range(len(geometry.coordinates[1]))) AS vertex
  FROM boundaries
),
polygons AS (SELECT feature_id, CAST(vertex AS INTEGER) AS vertex, pt[1] AS lon, pt[2] AS lat FROM ring),
edges AS (
  SELECT a.feature_id, a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2
  FROM polygons a JOIN polygons b ON b.feature_id = a.feature_id AND b.vertex = a.vertex + 1
),
bounds AS (
  SELECT min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat FROM polygons
)"""


def inside(src: str, keys: tuple, out: str) -> str:
    """CTE ``out`` of (keys, inside): crossing parity per feature, points on an edge are outside."""
    pk = ", ".join(f"p.{k}" for k in keys)
    bare = ", ".join(keys)
    return f"""{out}_f AS (
  SELECT {pk}, e.feature_id,
    sum(CASE WHEN (e.y1 > p.lat) <> (e.y2 > p.lat)
              AND p.lon < e.x1 + (p.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS n,
    max(CASE WHEN (e.x2 - e.x1) * (p.lat - e.y1) - (e.y2 - e.y1) * (p.lon - e.x1) = 0
              AND p.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
              AND p.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2) THEN 1 ELSE 0 END) AS on_edge
  FROM {src} p CROSS JOIN edges e
  GROUP BY {pk}, e.feature_id
),
{out} AS (
  SELECT {bare}, bool_or(n % 2 = 1 AND on_edge = 0) AS inside FROM {out}_f GROUP BY {bare}
)"""


GRID = ",\n".join([
    POLYGONS,
    """cells AS (
  SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j,
         b.min_lon + (i * (b.max_lon - b.min_lon)) / 499 AS lon,
         b.min_lat + (j * (b.max_lat - b.min_lat)) / 499 AS lat
  FROM (SELECT range AS i FROM range(500)) CROSS JOIN (SELECT range AS j FROM range(500)) CROSS JOIN bounds b
)""",
    inside("cells", ("i", "j"), "cell_inside"),
    st.project("cells", "cells_xy"),
    st.pixel("cells_xy", "cells_px"),
    st.clamped("cells_px", "cells_el"),
    """grid AS (
  SELECT c.i, c.j, c.lon, c.lat, coalesce(k.inside, false) AS inside, c.x, c.y, c.elevation
  FROM cells_el c LEFT JOIN cell_inside k ON k.i = c.i AND k.j = c.j
)""",
])

# Station rows usable for interpolation with projected position and clamped elevation.
TREND_INPUTS = ",\n".join([
    st.pixel("located_xy", "station_px"),
    st.clamped("station_px", "station_clamp", "elev_c"),
    """vrows AS (
  SELECT p.round_end, p.time, p.ip, c.x, c.y, c.elev_c, p.air_temp
  FROM predictions p JOIN station_clamp c ON c.ip = p.ip
  WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL AND p.air_temp IS NOT NULL AND NOT isnan(p.air_temp)
),
rstat AS (SELECT round_end, count(*) AS n, coalesce(avg(elev_c), 0) AS fill FROM vrows GROUP BY round_end),
trend_inputs AS (
  SELECT v.round_end, v.time, v.ip, v.x, v.y, coalesce(CAST(v.elev_c AS DOUBLE), r.fill) AS elevation, v.air_temp
  FROM vrows v JOIN rstat r ON r.round_end = v.round_end WHERE r.n >= 3
),
linear_trend AS (
  SELECT round_end,
    CASE WHEN var_pop(elevation) = 0 THEN 0.0 ELSE regr_slope(air_temp, elevation) END AS slope,
    CASE WHEN var_pop(elevation) = 0 THEN avg(air_temp) ELSE regr_intercept(air_temp, elevation) END AS intercept,
    count(*) AS rows
  FROM trend_inputs GROUP BY round_end
),
residuals AS (
  SELECT t.round_end, t.time, t.ip, t.x, t.y, l.intercept + l.slope * t.elevation AS trend,
         t.air_temp - (l.intercept + l.slope * t.elevation) AS residual
  FROM trend_inputs t JOIN linear_trend l ON l.round_end = t.round_end
)""",
])

_STATIONS = f"WITH {st._PREDICTION_CHAIN},\n{TREND_INPUTS}"

TREND_SURFACE_CTE = """surface AS (
  SELECT l.round_end, g.i, g.j, g.lon, g.lat,
         CASE WHEN g.inside THEN l.intercept + l.slope * coalesce(CAST(g.elevation AS DOUBLE), r.fill) END AS air_temp
  FROM linear_trend l JOIN rstat r ON r.round_end = l.round_end CROSS JOIN grid g
)"""

COLOUR_SCALE_CTE = """scale AS (
  SELECT round_end, median, CAST(trunc(median - 2) AS INTEGER) - 7 AS vmin, CAST(trunc(median - 2) AS INTEGER) + 7 AS vmax
  FROM (SELECT round_end, median(air_temp) AS median FROM surface WHERE air_temp IS NOT NULL GROUP BY round_end)
)"""

# 15 colours interpolated linearly between the sorted stops, channels rounded half to even.
PALETTE_CTE = """stops AS (
  SELECT CAST(row_number() OVER (ORDER BY position) - 1 AS INTEGER) AS k, position,
         CAST('0x' || substr(ltrim(trim(colour), '#'), 1, 2) AS INTEGER) AS r,
         CAST('0x' || substr(ltrim(trim(colour), '#'), 3, 2) AS INTEGER) AS g,
         CAST('0x' || substr(ltrim(trim(colour), '#'), 5, 2) AS INTEGER) AS b
  FROM palette_stops
),
levels AS (SELECT CAST(range AS INTEGER) AS level, range / 14 AS p FROM range(15)),
lo AS (
  SELECT l.level, l.p, coalesce(max(s.k) FILTER (WHERE s.position <= l.p), 0) AS lo,
         (SELECT count(*) FROM stops) AS n
  FROM levels l CROSS JOIN stops s GROUP BY l.level, l.p
),
pal_t AS (
  SELECT l.level, l.p, a.r AS r0, a.g AS g0, a.b AS b0, c.r AS r1, c.g AS g1, c.b AS b1,
    CASE WHEN c.position > a.position AND l.p > a.position
         THEN least((l.p - a.position) / (c.position - a.position), 1.0) ELSE 0.0 END AS t
  FROM lo l JOIN stops a ON a.k = l.lo JOIN stops c ON c.k = least(l.lo + 1, l.n - 1)
),
palette AS (
  SELECT level, printf('#%02X%02X%02X', CAST(round_even(r0 + t * (r1 - r0), 0) AS INTEGER),
                       CAST(round_even(g0 + t * (g1 - g0), 0) AS INTEGER),
                       CAST(round_even(b0 + t * (b1 - b0), 0) AS INTEGER)) AS colour
  FROM pal_t
)"""

REGION_POLYGONS = f"WITH {POLYGONS}\nSELECT feature_id, vertex, lon, lat FROM polygons"

REGION_BOUNDS = f"WITH {POLYGONS}\nSELECT min_lon, min_lat, max_lon, max_lat FROM bounds"

POINTS_IN_REGION = f"""WITH {POLYGONS},
pts AS (SELECT id AS site_id, x_coordinate AS lon, y_coordinate AS lat FROM sites
        WHERE x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL),
{inside('pts', ('site_id',), 'pin')}
SELECT p.site_id, p.lon, p.lat, coalesce(k.inside, false) AS inside
FROM pts p LEFT JOIN pin k ON k.site_id = p.site_id"""

STATIC_GRID = f"WITH {st.DEM},\n{GRID}\nSELECT i, j, lon, lat, inside, x, y, elevation FROM grid"


def _inverse_constants() -> dict:
    f = 1 / 298.257222101
    n = f / (2 - f)
    return {
        "kA": 0.9996 * 6378137.0 / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64),
        "b": (n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96 - n ** 4 / 360,
              n ** 2 / 48 + n ** 3 / 15 - 437 * n ** 4 / 1440,
              17 * n ** 3 / 480 - 37 * n ** 4 / 840,
              4397 * n ** 4 / 161280),
        "d": (2 * n - 2 * n ** 2 / 3 - 2 * n ** 3 + 116 * n ** 4 / 45,
              7 * n ** 2 / 3 - 8 * n ** 3 / 5 - 227 * n ** 4 / 45,
              56 * n ** 3 / 15 - 136 * n ** 4 / 35,
              4279 * n ** 4 / 630),
    }


_I = _inverse_constants()
_XP = " - ".join(["_xi"] + [f"{b!r} * sin({2 * j} * _xi) * cosh({2 * j} * _eta)" for j, b in enumerate(_I["b"], 1)])
_EP = " - ".join(["_eta"] + [f"{b!r} * cos({2 * j} * _xi) * sinh({2 * j} * _eta)" for j, b in enumerate(_I["b"], 1)])
_PHI = " + ".join(["_chi"] + [f"{d!r} * sin({2 * j} * _chi)" for j, d in enumerate(_I["d"], 1)])

DEM_GEOREFERENCE = f"""WITH px AS (
  SELECT CAST(row0 + k // width AS INTEGER) AS row, CAST(col0 + k % width AS INTEGER) AS col, v
  FROM (SELECT row0, col0, width, unnest("values") AS v, unnest(range(len("values"))) AS k FROM dem_tiles)
),
centre AS (
  SELECT p.row, p.col, p.v,
         r.a * (p.col + 0.5) + r.b * (p.row + 0.5) + r.c AS x, r.d * (p.col + 0.5) + r.e * (p.row + 0.5) + r.f AS y
  FROM px p CROSS JOIN raster_spec r
),
conf AS (SELECT row, col, v, y / {_I['kA']!r} AS _xi, (x - 500000.0) / {_I['kA']!r} AS _eta FROM centre),
sph AS (SELECT row, col, v, {_XP} AS _xp, {_EP} AS _ep FROM conf),
chi AS (SELECT row, col, v, _xp, _ep, asin(sin(_xp) / cosh(_ep)) AS _chi FROM sph)
SELECT row, col, degrees(atan2(sinh(_ep), cos(_xp))) + 15.0 AS lon, degrees({_PHI}) AS lat,
       CAST(CASE WHEN CAST(v AS DOUBLE) = -3.4028234663852886e38 THEN NULL ELSE v END AS FLOAT) AS elevation
FROM chi"""

STATION_TREND_INPUTS = f"{_STATIONS}\nSELECT round_end, time, ip, x, y, elevation, air_temp FROM trend_inputs"

MERGE_COLOCATED_STATIONS = f"""{_STATIONS}
SELECT round_end, x, y, avg(elevation) AS elevation, avg(air_temp) AS air_temp, count(*) AS rows
FROM trend_inputs GROUP BY round_end, x, y"""

LINEAR_TREND = f"{_STATIONS}\nSELECT round_end, slope, intercept, rows FROM linear_trend"

TREND_RESIDUALS = f"{_STATIONS}\nSELECT round_end, time, ip, x, y, trend, residual FROM residuals"

TREND_SURFACE = f"""{_STATIONS},
{GRID},
{TREND_SURFACE_CTE}
SELECT round_end, i, j, lon, lat, air_temp FROM surface"""

EMPIRICAL_VARIOGRAM = f"""{_STATIONS},
pairs AS (
  SELECT a.round_end, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS d, (a.residual - b.residual) ^ 2 / 2 AS sv
  FROM residuals a JOIN residuals b ON a.round_end = b.round_end
   AND (a.ip < b.ip OR (a.ip = b.ip AND a.time < b.time))
),
rng AS (SELECT round_end, min(d) AS dmin, max(d) AS dmax FROM pairs GROUP BY round_end)
SELECT p.round_end,
  CAST(CASE WHEN r.dmax = r.dmin THEN 0 ELSE least(floor((p.d - r.dmin) / ((r.dmax - r.dmin) / 6)), 5) END AS INTEGER) AS bin,
  avg(p.d) AS lag, avg(p.sv) AS semivariance, count(*) AS pairs
FROM pairs p JOIN rng r ON r.round_end = p.round_end
GROUP BY 1, 2"""

COLOUR_SCALE = f"""{_STATIONS},
{GRID},
{TREND_SURFACE_CTE},
{COLOUR_SCALE_CTE}
SELECT round_end, median, vmin, vmax FROM scale"""

PALETTE_COLOURS = f"WITH {PALETTE_CTE}\nSELECT level, colour FROM palette"

COLOURISE_SURFACE = f"""{_STATIONS},
{GRID},
{TREND_SURFACE_CTE},
{COLOUR_SCALE_CTE},
{PALETTE_CTE},
lv AS (
  SELECT s.round_end, s.i, s.j, s.air_temp,
    CAST(CASE WHEN s.air_temp IS NOT NULL THEN
      least(greatest(floor((s.air_temp - c.vmin) / (c.vmax - c.vmin) * 15), 0), 14) END AS INTEGER) AS level
  FROM surface s JOIN scale c ON c.round_end = s.round_end
)
SELECT lv.round_end, lv.i, lv.j, lv.air_temp, lv.level, p.colour FROM lv LEFT JOIN palette p ON p.level = lv.level"""

QUERIES = {
    "region_polygons": REGION_POLYGONS,
    "region_bounds": REGION_BOUNDS,
    "points_in_region": POINTS_IN_REGION,
    "static_grid": STATIC_GRID,
    "dem_georeference": DEM_GEOREFERENCE,
    "station_trend_inputs": STATION_TREND_INPUTS,
    "merge_colocated_stations": MERGE_COLOCATED_STATIONS,
    "linear_trend": LINEAR_TREND,
    "trend_residuals": TREND_RESIDUALS,
    "trend_surface": TREND_SURFACE,
    "empirical_variogram": EMPIRICAL_VARIOGRAM,
    "colour_scale": COLOUR_SCALE,
    "palette_colours": PALETTE_COLOURS,
    "colourise_surface": COLOURISE_SURFACE,
}
