"""Named jobs: each takes (spark, folder) and returns the job's result DataFrame.

``folder`` holds the input tables as ``<name>.parquet``. Jobs with side
outputs write them under a folder in the session's shared work
root (see :mod:`linktherm.session`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktherm.operators import elevation as elev
from linktherm.operators import endpoints as ep
from linktherm.operators import inference as inf
from linktherm.operators import telemetry as tel
from linktherm.operators import maps, places
from linktherm.operators import points as pts
from linktherm.operators import region as reg
from linktherm.operators import trend as tr
from linktherm.operators import trend_models as tm
from linktherm.operators import variogram as vgm
from linktherm.plans.daily import DailySurfaces
from linktherm.plans.rounds import RoundJob, round_maps
from linktherm.plans.stations import StationPlan
from linktherm.plans.surface import SurfacePlan
from linktherm.session import job_folder, run_folder, stage
from linktherm.settings import UTC, FixedVariogram
from linktherm.sources import params
from linktherm.sources.image_files import write_images
from linktherm.sources.store import PointStore
from linktherm.sources.tables import Tables


def _plan(spark: SparkSession, folder: str) -> StationPlan:
    return StationPlan(spark, folder)


# -- telemetry -----------------------------------------------------------------

def telemetry_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and de-duplicate telemetry; writes the clean and quarantine tables, returns the clean one."""
    p = _plan(spark, folder)
    clean_path, _ = tel.write_ingest(p.telemetry, run_folder(spark, "telemetry_ingest"), p.settings.span)
    return spark.read.parquet(clean_path).select("ts", "measurement", "ip", "field", "value", "received_at")


def telemetry_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw telemetry rows rejected at ingest, with the first failing check."""
    p = _plan(spark, folder)
    return tel.quarantine(p.telemetry, p.settings.span)


def time_range_points(spark: SparkSession, folder: str,
                      start: dt.datetime = dt.datetime(2026, 3, 5, tzinfo=UTC),
                      stop: dt.datetime = dt.datetime(2026, 3, 6, tzinfo=UTC)) -> DataFrame:
    """Raw telemetry of one time slice [start, stop), unchanged."""
    return tel.time_range(Tables(spark, folder).telemetry, start, stop)


def radio_points(spark: SparkSession, folder: str) -> DataFrame:
    """Raw telemetry rows of the radio measurements and fields only."""
    p = _plan(spark, folder)
    s = p.settings
    return tel.radio_only(p.telemetry, s.measurements, (s.field_temperature, s.field_signal))


def window_means(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute means of every radio series."""
    p = _plan(spark, folder)
    s = p.settings
    return tel.window_means(p.telemetry, s.span, s.measurements, (s.field_temperature, s.field_signal),
                            s.window_seconds)


def pivot_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Wide ten-minute rows per device: unit temperature and signal."""
    p = _plan(spark, folder)
    s = p.settings
    pts = tel.radio_valid_points(p.telemetry, s.span, s.measurements, (s.field_temperature, s.field_signal),
                                 s.window_seconds)
    return tel.pivot_fields(tel.window_means_of(pts), s.field_temperature, s.field_signal)


def readings_10min(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute readings with epoch seconds and the daylight flag."""
    return _plan(spark, folder).readings


def distinct_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Radio devices that reported, with counts and first/last times."""
    return _plan(spark, folder).devices


def daylight_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Sunrise and sunset per local date of the readings."""
    return tel.daylight_calendar(_plan(spark, folder).readings)


def late_point_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per round: points arriving later than the streaming allowance."""
    return tel.late_point_report(_plan(spark, folder).clean)


# -- metadata --------------------------------------------------------------------

def link_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Both ends of every link as rows."""
    return ep.link_endpoints(Tables(spark, folder).links)


def endpoint_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One located link end per radio address."""
    return _plan(spark, folder).catalog


def ambiguous_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses found on more than one link end."""
    return ep.ambiguous_endpoints(Tables(spark, folder).links)


def endpoints_for_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows of devices that reported radio data."""
    p = _plan(spark, folder)
    return ep.endpoints_for_devices(p.catalog, p.devices)


def unlocated_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Link ends without a usable site, with the reason."""
    t = Tables(spark, folder)
    return ep.unlocated_endpoints(t.links, t.sites)


def unmatched_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting devices that match no located link end."""
    p = _plan(spark, folder)
    return ep.unmatched_devices(p.readings, p.catalog)


# -- raster and projection ----------------------------------------------------------

def dem_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The elevation raster as one row per pixel."""
    return _plan(spark, folder).dem_cells


def dem_georeference(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy export: lon/lat of every pixel centre with its value."""
    p = _plan(spark, folder)
    return elev.dem_georeference(p.tables.dem_tiles, p.raster)


def utm_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Site coordinates projected to the raster's metric system."""
    p = _plan(spark, folder)
    return elev.site_positions(p.tables.sites, p.projection).select("site_id", "x", "y")


def pixel_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Fractional raster column and row of every located site."""
    p = _plan(spark, folder)
    s = elev.with_pixel_coordinates(elev.site_positions(p.tables.sites, p.projection), p.raster)
    return s.select("site_id", F.col("col_f").alias("col"), F.col("row_f").alias("row"))


def nearest_pixel_elevation(spark: SparkSession, folder: str) -> DataFrame:
    """Site elevation at the nearest pixel index (NULL off-raster or on nodata)."""
    p = _plan(spark, folder)
    s = elev.nearest_elevation(elev.site_positions(p.tables.sites, p.projection), p.dem_cells, p.raster)
    return s.select("site_id", "pixel_col", "pixel_row", "elevation")


def clamped_pixel_elevation(spark: SparkSession, folder: str) -> DataFrame:
    """Site elevation at the floor pixel index clamped to the raster edge."""
    p = _plan(spark, folder)
    s = elev.clamped_elevation(elev.site_positions(p.tables.sites, p.projection), p.dem_cells, p.raster)
    return s.select("site_id", "pixel_col", "pixel_row", "elevation")


# -- stations and model ---------------------------------------------------------------

def station_features(spark: SparkSession, folder: str) -> DataFrame:
    """Model-ready rows of located radios."""
    return _plan(spark, folder).station_features


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and scaled model inputs per reading."""
    return _plan(spark, folder).feature_rows.select("time", "ip", "raw", "scaled")


def station_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Air temperature per located reading from the linear model."""
    return _plan(spark, folder).predictions


def lstm_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Air temperature per reading from the recurrent model."""
    p = _plan(spark, folder)
    w = params.lstm_weights(p.tables.lstm_weights)
    return p.feature_rows.select("time", "ip", inf.lstm_udf(w)(F.col("scaled")).alias("air_temp"))


def median_prediction_per_round(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly median air temperature per link end."""
    return pts.median_per_round(_plan(spark, folder).predictions)


def output_points(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions as output-store points."""
    return pts.to_points(_plan(spark, folder).predictions)


def prediction_points_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the estimates into a copy of the output store and return the whole store."""
    p = _plan(spark, folder)
    store = PointStore(spark, run_folder(spark, "point_store"))
    store.seed(p.tables.stored_points)
    store.upsert(pts.to_points(p.predictions))
    return store.read()


def round_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Image file name of each round."""
    return pts.round_labels(_plan(spark, folder).station_features)


def round_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per-round counts of readings, devices, matched rows and written points."""
    p = _plan(spark, folder)
    return pts.round_audit(p.readings, p.located_catalog, p.scored_rows)


def eligible_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Rounds with enough valid station rows for a map."""
    return pts.eligible_rounds(_plan(spark, folder).predictions)


# -- region, grid and surface ------------------------------------------------------------

def _surface(spark: SparkSession, folder: str) -> SurfacePlan:
    return SurfacePlan(_plan(spark, folder))


def region_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Outer-ring vertices of the region's polygons."""
    return reg.region_polygons(Tables(spark, folder).boundaries)


def region_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box of the region."""
    return reg.region_bounds(reg.region_polygons(Tables(spark, folder).boundaries))


def points_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each located site lies inside the region."""
    t = Tables(spark, folder)
    s = t.sites.where(F.col("x_coordinate").isNotNull() & F.col("y_coordinate").isNotNull()).select(
        F.col("id").alias("site_id"), F.col("x_coordinate").alias("lon"), F.col("y_coordinate").alias("lat"))
    return reg.inside_region(s, reg.ring_edges(t.boundaries), "site_id").select("site_id", "lon", "lat", "inside")


def static_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The map grid with mask, projection and elevation."""
    return _surface(spark, folder).static_grid_lazy


def station_trend_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Valid station rows of eligible rounds, projected, with gap-filled elevation."""
    return _surface(spark, folder).trend_inputs


def merge_colocated_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Station rows averaged per location within a round."""
    return tr.merge_colocated(_surface(spark, folder).trend_inputs)


def linear_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per-round least-squares line of air temperature on elevation."""
    return _surface(spark, folder).linear_trend


def trend_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Station rows with trend value and residual."""
    return _surface(spark, folder).residuals


def trend_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Elevation trend of each eligible round on every grid cell."""
    return _surface(spark, folder).trend_surface


def empirical_variogram(spark: SparkSession, folder: str) -> DataFrame:
    """Binned semivariance of residuals per round."""
    return _surface(spark, folder).empirical_variogram


def sampled_variogram(spark: SparkSession, folder: str) -> DataFrame:
    """Empirical variogram, sampling rows in very large rounds."""
    return vgm.sampled_variogram(_surface(spark, folder).residuals)


def fit_variogram(spark: SparkSession, folder: str) -> DataFrame:
    """Spherical variogram fitted per round."""
    return _surface(spark, folder).fitted_variogram


def variogram_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Spherical variogram parameters of each eligible round: the least robust loss within the bounds."""
    return _surface(spark, folder).fitted_variogram.select(
        "round_end", "psill", F.col("range_m").alias("range"), "nugget", "loss")


def variogram_model_choice(spark: SparkSession, folder: str) -> DataFrame:
    """How well each of the six variogram models fits each round's station pairs, and which fits best."""
    return vgm.compare_models(_surface(spark, folder).empirical_variogram)


def forest_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest trend (100 trees, seed 42) per eligible round at each station row."""
    return tm.forest_trend(_surface(spark, folder).trend_inputs)


def boosted_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted trend (100 depth-3 stages, rate 0.1) per eligible round at each station row."""
    return tm.boosted_trend(_surface(spark, folder).trend_inputs)


def svr_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Epsilon-SVR trend (radial kernel, C = 1, epsilon = 0.1) per eligible round at each station row."""
    return tm.svr_trend(_surface(spark, folder).trend_inputs)


def nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbour count and nearest/farthest neighbour distance per inside cell and round."""
    return _surface(spark, folder).nearest_stations()


def krige_fixed_variogram(spark: SparkSession, folder: str) -> DataFrame:
    """Kriged residual per inside cell and round with a fixed spherical variogram."""
    return _surface(spark, folder).krige_residuals(FixedVariogram())


def surface_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Regression-kriged surface per round (fitted variogram) on inside cells."""
    return _surface(spark, folder).surface()


def surfaces_by_variogram_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each round's surface on inside cells with an exponential and with a gaussian variogram."""
    return _surface(spark, folder).surfaces_by_model(("exponential", "gaussian"))


def colour_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Colour scale per round from the exact median of the trend surface."""
    return maps.colour_scale(_surface(spark, folder).trend_surface)


def colour_scale_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Colour scale per round from an approximate median."""
    return maps.colour_scale_approx(_surface(spark, folder).trend_surface)


def palette_colours(spark: SparkSession, folder: str) -> DataFrame:
    """The discrete map colours."""
    return maps.palette_colours(spark, params.palette(Tables(spark, folder).palette_stops))


def colourise_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Colour level and colour of every cell of each round."""
    s = _surface(spark, folder)
    surf = s.trend_surface
    return maps.colourise(surf, maps.colour_scale(surf), s.palette, s.settings.levels)


# -- rounds --------------------------------------------------------------------------------

HOURLY_ROUND_END = dt.datetime(2026, 3, 5, 13, tzinfo=UTC)


def map_images(spark: SparkSession, folder: str) -> DataFrame:
    """One transparent north-up PNG per round with enough stations, named by the round label."""
    return round_maps(_surface(spark, folder))


def hourly_round(spark: SparkSession, folder: str, round_end: dt.datetime = HOURLY_ROUND_END,
                 out: str | None = None) -> DataFrame:
    """One scheduled round: the last hour of telemetry to stored points, an audit row and a map.

    Returns the round's predictions. Store, audit rows and maps go to ``out``, by default one folder for these tables in
    the shared work root, so later rounds and backfills continue the same store.
    """
    job = RoundJob(spark, folder, out or job_folder(spark, "rounds", folder))
    return job.run(round_end - dt.timedelta(hours=1), round_end)


def backfill_rounds(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every round of the whole history in one job: store, audit rows and maps; returns all predictions.

    ``out`` is as in :func:`hourly_round`. A call after a stop goes on with the maps that are missing.
    """
    return RoundJob(spark, folder, out or job_folder(spark, "rounds", folder)).run()


def scheduled_rounds(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every hourly round on what had arrived by its end, all into one store; returns the whole store.

    This is what a job that runs on the hour leaves behind: later arrivals are lost. Rounds share no readings, so they are
    computed together. ``out`` is as in :func:`hourly_round`, with a default folder of its own; a call after a stop goes on
    with the maps that are missing.
    """
    job = RoundJob(spark, folder, out or job_folder(spark, "scheduled_rounds", folder), as_scheduled=True)
    job.run()
    return job.store().read()


def map_files(spark: SparkSession, folder: str, images: str | None = None) -> DataFrame:
    """Write every round's map as a PNG file into ``images`` and list the files with their colour scales.

    The default is one folder for these tables in the shared work root; a later run replaces its files.
    """
    made = stage(round_maps(_surface(spark, folder), "vmin", "vmax", "opaque_pixels"), "map_files")
    write_images(made.select(F.col("image_name").alias("name"), F.col("png").alias("content")),
                 images or job_folder(spark, "images", folder))
    return made.select("round_end", "image_name", "width", "height", "vmin", "vmax", "opaque_pixels")


def daily_surfaces(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean, lowest and highest air temperature of every map cell over the whole history."""
    daily = DailySurfaces(spark, run_folder(spark, "daily_surfaces"))
    daily.add(_surface(spark, folder).surface())
    return daily.read()


def map_validation(spark: SparkSession, folder: str) -> DataFrame:
    """How far each round's map misses at every station place when that place's own readings are left out."""
    return _surface(spark, folder).validation()


def device_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Radios whose estimates stay warmer or colder than their surroundings."""
    s = _surface(spark, folder)
    return places.device_bias(s.trend_inputs, stage(s.validation(), "validation"), s.st.catalog)


def site_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly air temperature at every site in the region, with or without radios."""
    return _surface(spark, folder).site_temperatures()


def store_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per round, the estimates that the output store lacks, to plan a backfill."""
    p = _plan(spark, folder)
    return pts.store_gaps(pts.to_points(p.predictions), p.tables.stored_points)


def reading_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """For every radio, how many readings became estimates and why the others did not."""
    return _plan(spark, folder).reading_outcomes()
