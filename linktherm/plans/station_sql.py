"""Reference SQL (DuckDB dialect) of the station-side queries.

Each public constant states, over the input tables registered as views under
their own names, what the query of the same name returns. They are written
independently of the Spark plans (plain joins, window functions and
aggregates) so that tests can compare the two. Shared steps are spelled out
once as common table expressions and composed into each statement.
"""

from __future__ import annotations

import math

# Plausible clock span of the telemetry, and the padding stripped from device keys.
_SPAN = "ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'"
_STRIP = "' ' || chr(9)"
_RADIO = "measurement IN ('1s10', 'summit', 'summit_bt') AND field IN ('Teplota', 'PrijimanaUroven')"


def _window_end(ts: str) -> str:
    return f"to_timestamp((epoch_us({ts}) // 600000000 + 1) * 600)"


def _hour_up(ts: str) -> str:
    return f"to_timestamp(((epoch_us({ts}) + 3599999999) // 3600000000) * 3600)"


# -- transverse Mercator, EPSG:3045 (UTM 33 N on GRS80), Krueger series to n^4 ------------

def _tm_constants() -> dict:
    f = 1 / 298.257222101
    n = f / (2 - f)
    return {
        "e": 2 * math.sqrt(n) / (1 + n),
        "kA": 0.9996 * 6378137.0 / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64),
        "a1": n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180,
        "a2": 13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440,
        "a3": 61 * n ** 3 / 240 - 103 * n ** 4 / 140,
        "a4": 49561 * n ** 4 / 161280,
    }


_K = _tm_constants()


def project(src: str, out: str) -> str:
    """CTEs adding x, y (metres) to the rows of ``src`` (which has lon, lat)."""
    k = _K
    sums_x = " + ".join(f"{k[f'a{j}']!r} * cos({2 * j} * _xi) * sinh({2 * j} * _eta)" for j in range(1, 5))
    sums_y = " + ".join(f"{k[f'a{j}']!r} * sin({2 * j} * _xi) * cosh({2 * j} * _eta)" for j in range(1, 5))
    return f"""{out}_t AS (
  SELECT *, sinh(atanh(sin(radians(lat))) - {k['e']!r} * atanh({k['e']!r} * sin(radians(lat)))) AS _t,
         radians(lon - 15.0) AS _dl
  FROM {src}
),
{out}_c AS (
  SELECT * EXCLUDE (_t, _dl), atan2(_t, cos(_dl)) AS _xi, atanh(sin(_dl) / sqrt(1 + _t * _t)) AS _eta
  FROM {out}_t
),
{out} AS (
  SELECT * EXCLUDE (_xi, _eta),
         500000.0 + {k['kA']!r} * (_eta + {sums_x}) AS x,
         {k['kA']!r} * (_xi + {sums_y}) AS y
  FROM {out}_c
)"""


# -- raster ---------------------------------------------------------------------------------

DEM = """dem AS (
  SELECT CAST(row0 + k // width AS INTEGER) AS row, CAST(col0 + k % width AS INTEGER) AS col,
         CAST(CASE WHEN CAST(v AS DOUBLE) = (SELECT nodata FROM raster_spec) THEN NULL ELSE v END AS FLOAT) AS elevation
  FROM (SELECT row0, col0, width, unnest("values") AS v, unnest(range(len("values"))) AS k FROM dem_tiles)
)"""


def pixel(src: str, out: str) -> str:
    """CTE adding fractional pixel coordinates colf, rowf to ``src`` (which has x, y)."""
    return f"""{out} AS (
  SELECT s.*,
    CASE WHEN r.b = 0 AND r.d = 0 THEN (s.x - r.c) / r.a
         ELSE (r.e * (s.x - r.c) - r.b * (s.y - r.f)) / (r.a * r.e - r.b * r.d) END AS colf,
    CASE WHEN r.b = 0 AND r.d = 0 THEN (s.y - r.f) / r.e
         ELSE (r.a * (s.y - r.f) - r.d * (s.x - r.c)) / (r.a * r.e - r.b * r.d) END AS rowf,
    r.width AS _w, r.height AS _h
  FROM {src} s CROSS JOIN raster_spec r
)"""


def nearest(src: str, out: str) -> str:
    """CTE adding pixel_col, pixel_row (half to even) and elevation (NULL off the raster)."""
    return f"""{out}_i AS (
  SELECT * EXCLUDE (colf, rowf), CAST(round_even(colf, 0) AS BIGINT) AS pixel_col,
         CAST(round_even(rowf, 0) AS BIGINT) AS pixel_row
  FROM {src}
),
{out} AS (
  SELECT p.* EXCLUDE (_w, _h), d.elevation
  FROM {out}_i p LEFT JOIN dem d
    ON p.pixel_col >= 0 AND p.pixel_col < p._w AND p.pixel_row >= 0 AND p.pixel_row < p._h
   AND d.row = p.pixel_row AND d.col = p.pixel_col
)"""


def clamped(src: str, out: str, name: str = "elevation") -> str:
    """CTE adding pixel_col, pixel_row (floor, clamped) and ``name`` from the raster."""
    return f"""{out}_i AS (
  SELECT * EXCLUDE (colf, rowf),
         CAST(least(greatest(floor(colf), 0), _w - 1) AS INTEGER) AS pixel_col,
         CAST(least(greatest(floor(rowf), 0), _h - 1) AS INTEGER) AS pixel_row
  FROM {src}
),
{out} AS (
  SELECT p.* EXCLUDE (_w, _h), d.elevation AS {name}
  FROM {out}_i p LEFT JOIN dem d ON d.row = p.pixel_row AND d.col = p.pixel_col
)"""


# -- telemetry --------------------------------------------------------------------------------

CLEAN = f"""valid AS (
  SELECT ts, measurement, trim(agent_host, {_STRIP}) AS ip, field, value, received_at
  FROM telemetry
  WHERE {_SPAN} AND trim(agent_host, {_STRIP}) <> ''
    AND value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
),
clean AS (
  SELECT ts, measurement, ip, field, value, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ts, measurement, ip, field
                                 ORDER BY received_at DESC, value DESC) AS _rn
    FROM valid)
  WHERE _rn = 1
)"""

MEANS = f"""radio AS (
  SELECT *, {_window_end('ts')} AS time FROM clean WHERE {_RADIO}
),
means AS (
  SELECT measurement, ip, field, time, avg(value) AS value, count(*) AS points
  FROM radio GROUP BY measurement, ip, field, time
)"""

WIDE = """wide AS (
  SELECT time, ip, unit_temp, signal FROM (
    SELECT time, ip,
           avg(value) FILTER (WHERE field = 'Teplota') AS unit_temp,
           avg(value) FILTER (WHERE field = 'PrijimanaUroven') AS signal
    FROM means GROUP BY time, ip)
  WHERE unit_temp IS NOT NULL OR signal IS NOT NULL
)"""

# NOAA general solar position formulas at 49.8175 N, 15.4730 E, zenith 90.833 degrees.
SUN = """sun_days AS (
  SELECT d, 2 * pi() * (dayofyear(d) - 1) / 365.0 AS g
  FROM (SELECT DISTINCT CAST(timezone('Europe/Prague', time) AS DATE) AS d FROM wide)
),
sun_terms AS (
  SELECT d,
    229.18 * (0.000075 + 0.001868 * cos(g) - 0.032077 * sin(g) - 0.014615 * cos(2 * g)
              - 0.040849 * sin(2 * g)) AS eot,
    0.006918 - 0.399912 * cos(g) + 0.070257 * sin(g) - 0.006758 * cos(2 * g) + 0.000907 * sin(2 * g)
      - 0.002697 * cos(3 * g) + 0.00148 * sin(3 * g) AS decl
  FROM sun_days
),
sun_angle AS (
  SELECT d, eot,
    cos(radians(90.833)) / (cos(radians(49.8175)) * cos(decl)) - tan(radians(49.8175)) * tan(decl) AS cos_h
  FROM sun_terms
),
sun_cal AS (
  SELECT d AS local_date, cos_h,
    CASE WHEN abs(cos_h) <= 1 THEN round(epoch(CAST(d AS TIMESTAMP))
      + 60 * (720 - 4 * (15.4730 + degrees(acos(cos_h))) - eot)) END AS rise_s,
    CASE WHEN abs(cos_h) <= 1 THEN round(epoch(CAST(d AS TIMESTAMP))
      + 60 * (720 - 4 * (15.4730 - degrees(acos(cos_h))) - eot)) END AS set_s
  FROM sun_angle
)"""

READINGS = """readings AS (
  SELECT w.time, w.ip, w.unit_temp, w.signal, CAST(epoch(w.time) AS BIGINT) AS epoch_s,
    CAST(CASE WHEN s.cos_h > 1 THEN 0 WHEN s.cos_h < -1 THEN 1
              WHEN epoch(w.time) >= s.rise_s AND epoch(w.time) <= s.set_s THEN 1 ELSE 0 END AS INTEGER) AS sun
  FROM wide w JOIN sun_cal s ON s.local_date = CAST(timezone('Europe/Prague', w.time) AS DATE)
)"""

_READINGS_CHAIN = ",\n".join([CLEAN, MEANS, WIDE, SUN, READINGS])

# -- metadata -------------------------------------------------------------------------------

ENDS = f"""ends AS (
  SELECT * FROM (
    SELECT id AS link_id, 'A' AS side, trim(ip_address_a, {_STRIP}) AS ip, site_a AS site_id,
           azimuth_a AS azimuth, technology FROM links
    UNION ALL
    SELECT id AS link_id, 'B' AS side, trim(ip_address_b, {_STRIP}) AS ip, site_b AS site_id,
           azimuth_b AS azimuth, technology FROM links)
  WHERE ip IS NOT NULL AND ip <> ''
)"""

CATALOG = """catalog AS (
  SELECT ip, link_id, side, technology, site_id, azimuth, lon, lat FROM (
    SELECT e.*, s.x_coordinate AS lon, s.y_coordinate AS lat,
           row_number() OVER (PARTITION BY e.ip ORDER BY e.link_id DESC, e.side DESC) AS _rn
    FROM ends e JOIN sites s ON s.id = e.site_id)
  WHERE _rn = 1
)"""

LOCATED = ",\n".join([
    "located0 AS (SELECT * FROM catalog WHERE lon IS NOT NULL AND lat IS NOT NULL)",
    project("located0", "located_xy"),
    pixel("located_xy", "located_px"),
    nearest("located_px", "located"),
])

FEATURES = """features AS (
  SELECT r.time, r.ip, r.unit_temp, r.signal, r.epoch_s, r.sun, l.link_id, l.side, l.technology, l.azimuth,
         l.lon, l.lat, l.elevation,
         CAST(hour(r.time AT TIME ZONE 'UTC') AS SMALLINT) AS hour_utc,
         CAST(dayofyear(r.time AT TIME ZONE 'UTC') AS SMALLINT) AS day_of_year
  FROM readings r JOIN located l ON l.ip = r.ip
)"""

# The scaler by position and the linear model by term name, as one row each.
_FEATURES_ORDER = ("unit_temp", "sun", "hour_utc", "day_of_year", "signal", "azimuth", "lat", "lon",
                   "technology", "elevation")

MODEL = "model AS (\n  SELECT\n" + ",\n".join(
    [f"    max(\"offset\") FILTER (WHERE position = {k}) AS o{k}, max(scale) FILTER (WHERE position = {k}) AS s{k}"
     for k in range(10)]) + "\n  FROM feature_scaler\n),\nweights AS (\n  SELECT max(weight) FILTER (WHERE term = 'bias') AS wb,\n" + ",\n".join(
    [f"    max(weight) FILTER (WHERE term = '{f}') AS w{k}" for k, f in enumerate(_FEATURES_ORDER)]) + \
    "\n  FROM model_weights\n)"

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in
                         ("hour_utc", "ip", "lat", "lon", "technology", "side", "elevation", "link_id", "time"))

SCORED = "scored AS (\n  SELECT f.*, " + \
    f"{_hour_up('f.time')} AS round_end,\n    wb + " + " + ".join(
        f"w{k} * (CAST(f.{c} AS DOUBLE) - o{k}) / s{k}" for k, c in enumerate(_FEATURES_ORDER)) + \
    f" AS air_temp\n  FROM features f CROSS JOIN model CROSS JOIN weights\n  WHERE {_COMPLETE}\n)"

PREDICTIONS = """predictions AS (
  SELECT round_end, time, hour_utc, ip, lat, lon, technology, side, elevation, link_id, air_temp FROM scored
)"""

_PREDICTION_CHAIN = ",\n".join([_READINGS_CHAIN, ENDS, CATALOG, DEM, LOCATED, FEATURES, MODEL, SCORED,
                                PREDICTIONS])

# -- queries ----------------------------------------------------------------------------------

TELEMETRY_INGEST = f"WITH {CLEAN}\nSELECT ts, measurement, ip, field, value, received_at FROM clean"

TELEMETRY_QUARANTINE = f"""SELECT ts, measurement, agent_host, field, value, received_at,
  CASE WHEN ts IS NULL OR NOT ({_SPAN}) THEN 'clock'
       WHEN agent_host IS NULL OR trim(agent_host, {_STRIP}) = '' THEN 'device'
       ELSE 'value' END AS reason
FROM telemetry
WHERE ts IS NULL OR NOT ({_SPAN}) OR agent_host IS NULL OR trim(agent_host, {_STRIP}) = ''
   OR value IS NULL OR isnan(value) OR isinf(value)"""

TIME_RANGE_POINTS = """SELECT ts, measurement, agent_host, field, value, received_at FROM telemetry
WHERE ts >= TIMESTAMPTZ '2026-03-05 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-06 00:00:00+00'"""

RADIO_POINTS = f"SELECT ts, measurement, agent_host, field, value, received_at FROM telemetry WHERE {_RADIO}"

WINDOW_MEANS = f"WITH {CLEAN},\n{MEANS}\nSELECT measurement, ip, field, time, value, points FROM means"

PIVOT_FIELDS = f"WITH {CLEAN},\n{MEANS},\n{WIDE}\nSELECT time, ip, unit_temp, signal FROM wide"

READINGS_10MIN = f"WITH {_READINGS_CHAIN}\nSELECT time, ip, unit_temp, signal, epoch_s, sun FROM readings"

DISTINCT_DEVICES = f"""WITH {CLEAN}
SELECT ip, count(*) AS points, min(ts) AS first_ts, max(ts) AS last_ts
FROM clean WHERE {_RADIO} GROUP BY ip"""

DAYLIGHT_CALENDAR = f"""WITH {_READINGS_CHAIN}
SELECT local_date, to_timestamp(rise_s) AS sunrise, to_timestamp(set_s) AS sunset,
       (set_s - rise_s) / 60.0 AS daylight_minutes
FROM sun_cal"""

LATE_POINT_REPORT = f"""WITH {CLEAN},
w AS (SELECT received_at, {_window_end('ts')} AS w FROM clean WHERE {_RADIO})
SELECT {_hour_up('w')} AS round_end, count(*) AS points,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(w) > 7200000000) AS late_points,
       max(CAST(trunc((epoch_us(received_at) - epoch_us(w)) / 1000000.0) AS BIGINT)) AS max_delay_s
FROM w GROUP BY 1"""

LINK_ENDPOINTS = f"WITH {ENDS}\nSELECT link_id, side, ip, site_id, azimuth, technology FROM ends"

ENDPOINT_CATALOG = f"WITH {ENDS},\n{CATALOG}\nSELECT * FROM catalog"

AMBIGUOUS_ENDPOINTS = f"""WITH {ENDS}
SELECT ip, count(*) AS ends, max_by(link_id, (link_id, side)) AS kept_link_id,
       max_by(side, (link_id, side)) AS kept_side
FROM ends GROUP BY ip HAVING count(*) >= 2"""

ENDPOINTS_FOR_DEVICES = f"""WITH {CLEAN},
{ENDS},
{CATALOG}
SELECT * FROM catalog WHERE ip IN (SELECT ip FROM clean WHERE {_RADIO})"""

UNLOCATED_ENDPOINTS = f"""WITH {ENDS}
SELECT e.link_id, e.side, e.ip, e.site_id,
  CASE WHEN e.site_id IS NULL THEN 'no_site' WHEN s.id IS NULL THEN 'unknown_site' ELSE 'no_coordinates' END AS reason
FROM ends e LEFT JOIN sites s ON s.id = e.site_id
WHERE e.site_id IS NULL OR s.id IS NULL OR s.x_coordinate IS NULL OR s.y_coordinate IS NULL"""

UNMATCHED_DEVICES = f"""WITH {_READINGS_CHAIN},
{ENDS},
{CATALOG}
SELECT ip, count(*) AS readings, min(time) AS first_time, max(time) AS last_time
FROM readings WHERE ip NOT IN (SELECT ip FROM catalog) GROUP BY ip"""

DEM_CELLS = f"WITH {DEM}\nSELECT row, col, elevation FROM dem"

_SITES_XY = ",\n".join([
    "site0 AS (SELECT id AS site_id, x_coordinate AS lon, y_coordinate AS lat FROM sites "
    "WHERE x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL)",
    project("site0", "site_xy"),
    pixel("site_xy", "site_px"),
])

UTM_PROJECTION = f"WITH {_SITES_XY}\nSELECT site_id, x, y FROM site_xy"

PIXEL_COORDINATES = f"WITH {_SITES_XY}\nSELECT site_id, colf AS col, rowf AS row FROM site_px"

NEAREST_PIXEL_ELEVATION = f"""WITH {DEM},
{_SITES_XY},
{nearest('site_px', 'site_near')}
SELECT site_id, pixel_col, pixel_row, elevation FROM site_near"""

CLAMPED_PIXEL_ELEVATION = f"""WITH {DEM},
{_SITES_XY},
{clamped('site_px', 'site_clamp')}
SELECT site_id, pixel_col, pixel_row, elevation FROM site_clamp"""

STATION_FEATURES = f"""WITH {_READINGS_CHAIN},
{ENDS},
{CATALOG},
{DEM},
{LOCATED},
{FEATURES}
SELECT time, ip, unit_temp, signal, epoch_s, sun, link_id, side, technology, azimuth, lon, lat, elevation,
       hour_utc, day_of_year
FROM features"""

FEATURE_VECTORS = f"""WITH {_READINGS_CHAIN},
{ENDS},
{CATALOG},
{DEM},
{LOCATED},
{FEATURES},
{MODEL},
raw AS (
  SELECT time, ip, [""" + ", ".join(f"CAST({c} AS DOUBLE)" for c in _FEATURES_ORDER) + f"""] AS raw
  FROM features WHERE {_COMPLETE}
)
SELECT time, ip, raw, [""" + ", ".join(f"(raw[{k + 1}] - o{k}) / s{k}" for k in range(10)) + \
    "] AS scaled\nFROM raw CROSS JOIN model"

STATION_PREDICTIONS = f"WITH {_PREDICTION_CHAIN}\nSELECT * FROM predictions"

MEDIAN_PREDICTION_PER_ROUND = f"""WITH {_PREDICTION_CHAIN}
SELECT round_end, ip, lat, lon, technology, side, elevation, link_id, median(air_temp) AS air_temp,
       count(*) AS readings
FROM predictions WHERE air_temp IS NOT NULL
GROUP BY round_end, ip, lat, lon, technology, side, elevation, link_id"""

_NEW_POINTS = """new_points AS (
  SELECT 'cml_temperature' AS measurement, CAST(link_id AS VARCHAR) AS cml_id, trim(side) AS side, time,
         air_temp AS temperature
  FROM predictions
  WHERE time IS NOT NULL AND link_id IS NOT NULL AND side IS NOT NULL AND air_temp IS NOT NULL
    AND NOT isnan(air_temp) AND NOT isinf(air_temp)
)"""

OUTPUT_POINTS = f"WITH {_PREDICTION_CHAIN},\n{_NEW_POINTS}\nSELECT * FROM new_points"

PREDICTION_POINTS_UPSERT = f"""WITH {_PREDICTION_CHAIN},
{_NEW_POINTS}
SELECT measurement, cml_id, side, time, temperature FROM stored_points o
WHERE NOT EXISTS (SELECT 1 FROM new_points n WHERE n.measurement = o.measurement AND n.cml_id = o.cml_id
                  AND n.side = o.side AND n.time = o.time)
UNION ALL
SELECT * FROM new_points"""

STORE_GAPS = f"""WITH {_PREDICTION_CHAIN},
{_NEW_POINTS},
computed AS (SELECT DISTINCT trim(cml_id) AS cml_id, trim(side) AS side, time FROM new_points),
stored AS (
  SELECT DISTINCT regexp_replace(cml_id, '^\\s+|\\s+$', '', 'g') AS cml_id, regexp_replace(side, '^\\s+|\\s+$', '', 'g') AS side, time
  FROM stored_points WHERE measurement = 'cml_temperature')
SELECT {_hour_up("time")} AS round_end, count(c.cml_id) AS computed_points,
       count(*) FILTER (WHERE s.cml_id IS NULL) AS missing_points, count(*) FILTER (WHERE c.cml_id IS NULL) AS orphan_points,
       count(*) FILTER (WHERE s.cml_id IS NULL) > 0 AS needs_run
FROM computed c FULL JOIN stored s USING (cml_id, side, time) GROUP BY 1"""

ROUND_LABELS = f"""WITH {_READINGS_CHAIN},
{ENDS},
{CATALOG},
{DEM},
{LOCATED},
{FEATURES},
r AS (SELECT {_hour_up('time')} AS round_end, min(time) AS first_time FROM features GROUP BY 1)
SELECT round_end, first_time,
       strftime({_hour_up('first_time')} AT TIME ZONE 'UTC', '%Y-%m-%d_%H%M') || '.png' AS image_name
FROM r"""

ROUND_AUDIT = f"""WITH {_PREDICTION_CHAIN},
base AS (
  SELECT {_hour_up('time')} AS round_end, count(*) AS reading_rows, count(DISTINCT ip) AS distinct_ips
  FROM readings GROUP BY 1
),
matched AS (SELECT {_hour_up('time')} AS round_end, count(*) AS matched_rows FROM features GROUP BY 1),
written AS (
  SELECT round_end, count(*) AS written_points FROM predictions
  WHERE air_temp IS NOT NULL AND NOT isnan(air_temp) AND NOT isinf(air_temp) GROUP BY 1
)
SELECT b.round_end, b.reading_rows, b.distinct_ips, coalesce(m.matched_rows, 0) AS matched_rows,
       coalesce(w.written_points, 0) AS written_points
FROM base b LEFT JOIN matched m USING (round_end) LEFT JOIN written w USING (round_end)"""

ELIGIBLE_ROUNDS = f"""WITH {_PREDICTION_CHAIN}
SELECT round_end, valid_rows, valid_rows >= 3 AS eligible FROM (
  SELECT round_end, count(*) FILTER (WHERE lon IS NOT NULL AND lat IS NOT NULL AND air_temp IS NOT NULL
                                      AND NOT isnan(air_temp)) AS valid_rows
  FROM predictions GROUP BY round_end)"""

# One scheduled round (2026-03-05 13:00 UTC) and a backfill of every round return prediction rows.
HOURLY_ROUND = f"""WITH {_PREDICTION_CHAIN}
SELECT * FROM predictions WHERE round_end = TIMESTAMPTZ '2026-03-05 13:00:00+00'"""

BACKFILL_ROUNDS = STATION_PREDICTIONS

QUERIES = {
    "telemetry_ingest": TELEMETRY_INGEST,
    "telemetry_quarantine": TELEMETRY_QUARANTINE,
    "time_range_points": TIME_RANGE_POINTS,
    "radio_points": RADIO_POINTS,
    "window_means": WINDOW_MEANS,
    "pivot_fields": PIVOT_FIELDS,
    "readings_10min": READINGS_10MIN,
    "distinct_devices": DISTINCT_DEVICES,
    "daylight_calendar": DAYLIGHT_CALENDAR,
    "late_point_report": LATE_POINT_REPORT,
    "link_endpoints": LINK_ENDPOINTS,
    "endpoint_catalog": ENDPOINT_CATALOG,
    "ambiguous_endpoints": AMBIGUOUS_ENDPOINTS,
    "endpoints_for_devices": ENDPOINTS_FOR_DEVICES,
    "unlocated_endpoints": UNLOCATED_ENDPOINTS,
    "unmatched_devices": UNMATCHED_DEVICES,
    "dem_cells": DEM_CELLS,
    "utm_projection": UTM_PROJECTION,
    "pixel_coordinates": PIXEL_COORDINATES,
    "nearest_pixel_elevation": NEAREST_PIXEL_ELEVATION,
    "clamped_pixel_elevation": CLAMPED_PIXEL_ELEVATION,
    "station_features": STATION_FEATURES,
    "feature_vectors": FEATURE_VECTORS,
    "station_predictions": STATION_PREDICTIONS,
    "median_prediction_per_round": MEDIAN_PREDICTION_PER_ROUND,
    "output_points": OUTPUT_POINTS,
    "prediction_points_upsert": PREDICTION_POINTS_UPSERT,
    "round_labels": ROUND_LABELS,
    "store_gaps": STORE_GAPS,
    "round_audit": ROUND_AUDIT,
    "eligible_rounds": ELIGIBLE_ROUNDS,
    "hourly_round": HOURLY_ROUND,
    "backfill_rounds": BACKFILL_ROUNDS,
}
