"""From raw telemetry and metadata to per-reading air-temperature estimates.

``StationPlan`` builds the lazy DataFrames of one input folder once and
shares them between outputs, so a job that needs readings, features and
predictions plans each of them a single time.

Per-station work (projection, both elevation lookups) is done on the
endpoint catalogue, one row per radio, before the many-to-one join with the
ten-minute readings, not once per reading.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktherm.functions.geodesy import crs_projection, with_projection
from linktherm.functions.times import round_end, utc_day_of_year, utc_hour
from linktherm.operators import elevation as elev
from linktherm.operators import endpoints as ep
from linktherm.operators import inference as inf
from linktherm.operators import telemetry as tel
from linktherm.session import ship_package
from linktherm.settings import PipelineSettings
from linktherm.sources import params
from linktherm.sources.tables import Tables

PREDICTION_COLUMNS = ("round_end", "time", "hour_utc", "ip", "lat", "lon", "technology", "side", "elevation",
                      "link_id", "air_temp")
FEATURE_COLUMNS = ("time", "ip", "unit_temp", "signal", "epoch_s", "sun", "link_id", "side", "technology",
                   "azimuth", "lon", "lat", "elevation", "hour_utc", "day_of_year")


class StationPlan:
    """Lazy plan of the station side of the pipeline for one set of input tables."""

    def __init__(self, spark: SparkSession, folder: str | None = None, settings: PipelineSettings | None = None,
                 tables: Tables | None = None, telemetry: DataFrame | None = None,
                 readings: DataFrame | None = None, metadata_from: "StationPlan | None" = None):
        """``readings`` replaces the readings derived from telemetry (as in a stream of closed
        windows); ``metadata_from`` shares another plan's raster, model and located catalogue."""
        ship_package(spark)
        self.spark = spark
        self.settings = settings or PipelineSettings()
        self.tables = tables or Tables(spark, folder, self.settings.device_column)
        self._telemetry = telemetry
        if readings is not None:
            self.__dict__["readings"] = readings
        if metadata_from is not None:
            for name in ("raster", "projection", "dem_cells", "scaler", "linear_model", "catalog",
                         "located_catalog"):
                self.__dict__[name] = getattr(metadata_from, name)

    # -- inputs ---------------------------------------------------------------
    @property
    def telemetry(self) -> DataFrame:
        return self._telemetry if self._telemetry is not None else self.tables.telemetry

    @cached_property
    def raster(self) -> params.RasterSpec:
        return params.raster_spec(self.tables.raster_spec)

    @cached_property
    def projection(self):
        return crs_projection(self.raster.crs)

    @cached_property
    def dem_cells(self) -> DataFrame:
        return elev.dem_cells(self.tables.dem_tiles, self.raster)

    @cached_property
    def scaler(self) -> params.Scaler:
        return params.feature_scaler(self.tables.feature_scaler)

    @cached_property
    def linear_model(self) -> params.LinearModel:
        return params.linear_model(self.tables.model_weights)

    # -- telemetry --------------------------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        return tel.ingest(self.telemetry, self.settings.span)

    @cached_property
    def readings(self) -> DataFrame:
        s = self.settings
        return tel.readings(self.telemetry, s.span, s.measurements, s.field_temperature, s.field_signal,
                            s.window_seconds)

    @cached_property
    def devices(self) -> DataFrame:
        s = self.settings
        return tel.distinct_devices(self.clean, s.measurements, (s.field_temperature, s.field_signal))

    # -- metadata ---------------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return ep.endpoint_catalog(self.tables.links, self.tables.sites)

    @cached_property
    def located_catalog(self) -> DataFrame:
        """Catalogue rows with coordinates, projected, with both elevation lookups per radio.

        One row per radio: it is materialised with a reliable checkpoint, which
        cuts its lineage and keeps later filters on the readings side from being
        rewritten through the projection and raster lookups.
        """
        c = self.catalog.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        c = with_projection(c, tm=self.projection)
        c = elev.nearest_elevation(c, self.dem_cells, self.raster).drop("pixel_col", "pixel_row")
        c = elev.clamped_elevation(c, self.dem_cells, self.raster, out="elevation_clamped")
        return c.drop("pixel_col", "pixel_row").checkpoint(eager=True)

    # -- stations -----------------------------------------------------------------
    @cached_property
    def station_rows(self) -> DataFrame:
        """Readings of located radios with metadata, both elevations, projection and calendar fields."""
        rows = self.readings.join(self.located_catalog, "ip", "inner")
        return rows.withColumns({"hour_utc": utc_hour("time"), "day_of_year": utc_day_of_year("time")})

    @cached_property
    def station_features(self) -> DataFrame:
        return self.station_rows.select(*FEATURE_COLUMNS)

    @cached_property
    def feature_rows(self) -> DataFrame:
        """Rows with complete keys, with raw and scaled model inputs."""
        # every reading has a time; a check of what follows from it would be worked out for each raw point
        rows = inf.complete_keys(self.station_rows, [k for k in inf.MEDIAN_KEYS if k not in ("time", "hour_utc", "day_of_year")])
        raw = inf.raw_features()
        rows = rows.withColumn("raw", raw)
        return rows.withColumn("scaled", inf.scaled_features(F.col("raw"), self.scaler))

    @cached_property
    def scored_rows(self) -> DataFrame:
        """Feature rows with the linear model's air temperature and the round they belong to."""
        rows = self.feature_rows.withColumn("air_temp", inf.linear_prediction(F.col("scaled"), self.linear_model))
        return rows.withColumn("round_end", round_end("time"))

    def reading_outcomes(self) -> DataFrame:
        """Per radio, how many readings became estimates and what the others lacked first: ip, outcome, readings, times."""
        placed = self.station_rows.withColumn("raw", inf.raw_features())
        air_temp = inf.linear_prediction(inf.scaled_features(F.col("raw"), self.scaler), self.linear_model)
        lacks = F.lit(None).cast("string")
        for column in ("azimuth", "signal", "unit_temp", "technology", "elevation"):
            lacks = F.when(F.col(column).isNull(), F.lit(f"no_{column}")).otherwise(lacks)
        found = placed.select("ip", "time", F.coalesce(lacks, F.when(~tel.finite(air_temp), F.lit("not_finite")),
                                                       F.lit("estimated")).alias("outcome"))
        lost = self.readings.join(self.located_catalog, "ip", "left_anti").join(
            self.catalog.select("ip", F.lit("no_coordinates").alias("known")), "ip", "left").select(
            "ip", "time", F.coalesce("known", F.lit("unknown_device")).alias("outcome"))
        return found.union(lost).groupBy("ip", "outcome").agg(
            F.count(F.lit(1)).alias("readings"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))

    @cached_property
    def predictions(self) -> DataFrame:
        return self.scored_rows.select(*PREDICTION_COLUMNS)
