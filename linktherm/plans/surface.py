"""From station predictions to the per-round temperature surface and map.

The static grid (cells, mask, projection, elevation) is built once per job,
cut from its lineage with a reliable checkpoint; its inside cells are
broadcast to the kriging tasks.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktherm.operators import elevation as elev
from linktherm.operators import grid as gridops
from linktherm.operators import kriging as kr
from linktherm.operators import maps, places
from linktherm.operators import points as pts
from linktherm.operators import region as reg
from linktherm.operators import trend as tr
from linktherm.operators import variogram as vgm
from linktherm.plans.stations import PREDICTION_COLUMNS, StationPlan
from linktherm.session import stage
from linktherm.settings import FixedVariogram
from linktherm.sources import params

#: Largest map grid whose cells are broadcast (40 bytes each).
MOST_CELLS = 4_000_000


class SurfacePlan:
    """Lazy plan of the map side for the predictions of a :class:`StationPlan`.

    ``predictions`` may replace the plan's own (for example predictions read
    back from a stored table); station positions and elevations then come
    from the plan's located catalogue, one row per radio.
    """

    def __init__(self, stations: StationPlan, tile: int = gridops.TILE, predictions: DataFrame | None = None,
                 static_from: "SurfacePlan | None" = None):
        """``static_from`` shares another plan's region, grid and palette (built once, reused)."""
        self.st = stations
        self.spark = stations.spark
        self.settings = stations.settings
        self.tile = tile
        self._predictions = predictions
        if static_from is not None:
            for name in ("polygons", "bounds", "edges", "grid_spec", "static_grid", "grid_cells",
                         "palette"):
                self.__dict__[name] = getattr(static_from, name)

    @cached_property
    def scored(self) -> DataFrame:
        """Prediction rows with projected position and clamped elevation of their station.

        Trend, variogram, search and kriging all start from this small table, so it is written once.
        """
        cat = self.st.located_catalog.select("ip", "x", "y", "elevation_clamped")
        rows = self.st.scored_rows.select(*PREDICTION_COLUMNS, "x", "y", "elevation_clamped") \
            if self._predictions is None else self._predictions.join(cat, "ip")
        return stage(rows, "station_rows")

    # -- region and grid ---------------------------------------------------------
    @cached_property
    def polygons(self) -> DataFrame:
        return reg.region_polygons(self.st.tables.boundaries)

    @cached_property
    def bounds(self) -> DataFrame:
        return reg.region_bounds(self.polygons)

    @cached_property
    def edges(self) -> DataFrame:
        return reg.ring_edges(self.st.tables.boundaries)

    @cached_property
    def grid_spec(self) -> gridops.GridSpec:
        return gridops.grid_spec(self.bounds, self.settings.nx, self.settings.ny)

    @cached_property
    def static_grid_lazy(self) -> DataFrame:
        return gridops.static_grid(self.spark, self.grid_spec, self.edges, self.st.dem_cells, self.st.raster,
                                   self.st.projection)

    @cached_property
    def static_grid(self) -> DataFrame:
        """The grid, materialised once (reliable checkpoint) for reuse by every round."""
        return self.static_grid_lazy.checkpoint(eager=True)

    @cached_property
    def grid_cells(self):
        """Broadcast {tile: (i, j, x, y, elevation)} of the inside cells; a missing elevation is NaN."""
        if self.settings.nx * self.settings.ny > MOST_CELLS:
            raise ValueError(f"the map grid has more than {MOST_CELLS} cells")
        g = gridops.with_tile(self.static_grid.where(F.col("inside")), self.tile)
        columns = ("i", "j", "x", "y", "elevation")
        cells = g.select("tile", *columns).toPandas().astype({"x": float, "y": float, "elevation": float})
        return self.spark.sparkContext.broadcast(
            {int(tile): tuple(part[c].to_numpy() for c in columns) for tile, part in cells.groupby("tile")})

    # -- station inputs and trend -----------------------------------------------------
    @cached_property
    def eligible(self) -> DataFrame:
        return pts.eligible_rounds(self.scored)

    @cached_property
    def trend_inputs(self) -> DataFrame:
        return tr.station_trend_inputs(self.scored)

    @cached_property
    def fill(self) -> DataFrame:
        return tr.round_fill_elevation(self.scored)

    @cached_property
    def linear_trend(self) -> DataFrame:
        return tr.linear_trend(self.trend_inputs)

    @cached_property
    def residuals(self) -> DataFrame:
        return stage(tr.trend_residuals(self.trend_inputs, self.linear_trend), "residuals")

    @cached_property
    def trend_surface(self) -> DataFrame:
        return tr.trend_surface(self.spark, self.linear_trend, self.fill, self.static_grid, self.settings.nx,
                                self.settings.ny)

    # -- variogram ---------------------------------------------------------------------
    @cached_property
    def empirical_variogram(self) -> DataFrame:
        return vgm.empirical_variogram(self.residuals)

    @cached_property
    def fitted_variogram(self) -> DataFrame:
        """The settings' variogram model fitted per round to its empirical variogram."""
        return stage(vgm.fit_variogram(self.empirical_variogram, self.settings.variogram_model), "variogram")

    # -- kriging -----------------------------------------------------------------------
    def _stations(self, rounds: DataFrame) -> DataFrame:
        """Station rows of the rounds in ``rounds`` (round_end, ...) with its columns."""
        return self.residuals.select("round_end", "ip", "time", "x", "y", "residual").join(rounds, "round_end")

    def nearest_stations(self) -> DataFrame:
        stations = self.residuals.select("round_end", "ip", "time", "x", "y")
        return kr.krige_cells(stations, self.grid_cells, self.settings.neighbours, mode="neighbours")

    def krige_residuals(self, variogram: DataFrame | FixedVariogram, model: str | None = None) -> DataFrame:
        """Kriged residual per (round, inside cell) with a fixed or per-round fitted variogram of ``model``."""
        if isinstance(variogram, FixedVariogram):
            model = "spherical"
            stations = self.residuals.select("round_end", "ip", "time", "x", "y", "residual").withColumns({
                "nugget": F.lit(variogram.nugget), "psill": F.lit(variogram.sill),
                "range_m": F.lit(variogram.range_m)})
        else:
            model = model or self.settings.variogram_model
            stations = self._stations(variogram.select("round_end", "nugget", "psill", "range_m"))
        return kr.krige_cells(stations, self.grid_cells, self.settings.neighbours, model=model)

    def map_images(self) -> DataFrame:
        """One image per eligible round with its size, colour scale (vmin, vmax) and number of opaque pixels.

        Blocks of a round's tiles are kriged in tasks of their own; their cells meet as packed arrays in the task that
        draws the round.
        """
        pal = params.bounded_rows(self.palette.orderBy("level"), self.settings.levels, "palette levels")
        colours = [r["colour"] for r in pal]
        rounds = self.fitted_variogram.select("round_end", "nugget", "psill", "range_m")
        rounds = rounds.join(self.linear_trend.select("round_end", "slope", "intercept"), "round_end").join(
            self.fill, "round_end")
        return kr.round_images(self._stations(rounds), self.grid_cells, colours, self.settings.nx,
                               self.settings.ny, self.settings.neighbours, self.settings.variogram_model)

    def surface(self, variogram: DataFrame | FixedVariogram | None = None, model: str | None = None) -> DataFrame:
        """Regression-kriged surface on inside cells: trend(cell elevation) + kriged residual."""
        res = self.krige_residuals(self.fitted_variogram if variogram is None else variogram, model)
        g = self.static_grid.select("i", "j", "lon", "lat", "elevation")
        rounds = self.linear_trend.join(self.fill, "round_end").select("round_end", "slope", "intercept",
                                                                        "fill_elevation")
        # the grid and the rounds are small beside their product, which is never shuffled
        s = res.join(F.broadcast(g), ["i", "j"]).join(F.broadcast(rounds), "round_end")
        e = F.coalesce(F.col("elevation").cast("double"), F.col("fill_elevation"))
        trend = F.col("intercept") + F.col("slope") * e
        return s.select("round_end", "i", "j", "lon", "lat", trend.alias("trend"), "residual",
                        (trend + F.col("residual")).alias("air_temp"))

    def surfaces_by_model(self, models: tuple[str, ...]) -> DataFrame:
        """The surface with each of ``models`` as variogram, beside the parameters fitted to the round."""
        empirical = stage(self.empirical_variogram, "empirical_variogram")
        found = []
        for model in models:
            fitted = stage(vgm.fit_variogram(empirical, model), "variogram")
            found.append(self.surface(fitted, model).join(fitted, "round_end").select(
                "round_end", F.col("model").alias("variogram_model"), "i", "j", "psill", F.col("range_m").alias("range"), "nugget",
                "air_temp"))
        return reduce(DataFrame.unionByName, found)

    # -- single places -------------------------------------------------------------------
    def validation(self) -> DataFrame:
        """How far each round's map misses at its station places when their own readings are left out."""
        return places.validate_places(self.trend_inputs, self.fitted_variogram, k=self.settings.neighbours,
                                      model=self.settings.variogram_model)

    def site_temperatures(self) -> DataFrame:
        """The map's air temperature at every site inside the region, per round, with the site's own station rows."""
        st = self.st
        sites = reg.inside_region(elev.site_positions(st.tables.sites, st.projection), self.edges, "site_id").where("inside")
        sites = stage(elev.clamped_elevation(sites, st.dem_cells, st.raster).select(
            "site_id", "lon", "lat", "x", "y", F.col("elevation").cast("double").alias("site_elevation")), "sites")
        rounds = self.linear_trend.join(self.fill, "round_end").select("round_end", "fill_elevation")
        targets = rounds.crossJoin(sites).select(  # the result has a row for each of these pairs
            "round_end", "site_id", "lon", "lat", "x", "y", F.coalesce("site_elevation", "fill_elevation").alias("elevation"))
        own = self.trend_inputs.join(st.located_catalog.select("ip", "lon", "lat"), "ip").groupBy(
            "round_end", "lon", "lat").agg(F.count(F.lit(1)).alias("own_rows"))
        found = places.estimate_places(self.trend_inputs, self.fitted_variogram, targets, k=self.settings.neighbours,
                                       model=self.settings.variogram_model)
        return found.join(own, ["round_end", "lon", "lat"], "left").select(
            "round_end", "site_id", "lon", "lat", F.coalesce("own_rows", F.lit(0)).cast("bigint").alias("own_rows"),
            F.col("estimate").alias("air_temp"))

    # -- colours -------------------------------------------------------------------------
    @cached_property
    def palette(self) -> DataFrame:
        return maps.palette_colours(self.spark, params.palette(self.st.tables.palette_stops), self.settings.levels)
