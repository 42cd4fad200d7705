"""Default settings of the temperature pipeline.

Every job takes these as keyword arguments; the values here are the ones the
pipeline ships with.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

UTC = dt.timezone.utc

# Radio sources and the two fields the model reads.
RADIO_MEASUREMENTS = ("1s10", "summit", "summit_bt")
FIELD_TEMPERATURE = "Teplota"
FIELD_SIGNAL = "PrijimanaUroven"
RADIO_FIELDS = (FIELD_TEMPERATURE, FIELD_SIGNAL)

# Ten-minute tumbling windows, hourly rounds.
WINDOW_SECONDS = 600
ROUND_SECONDS = 3600

# The one location whose sunrise and sunset decide the daylight flag.
DAYLIGHT_LAT = 49.8175
DAYLIGHT_LON = 15.4730
DAYLIGHT_TZ = "Europe/Prague"
SUN_ZENITH_DEG = 90.833

# Output store: measurement name of the temperature series.
OUTPUT_MEASUREMENT = "cml_temperature"

# Map grid, kriging neighbourhood and colour levels.
GRID_X_POINTS = 500
GRID_Y_POINTS = 500
NEIGHBOURS = 40
MIN_STATION_ROWS = 3
COLOUR_LEVELS = 15

VARIOGRAM_MODELS = ("spherical", "exponential", "gaussian", "hole-effect", "linear", "power")

# Streaming: how late a point may arrive after its window closed.
LATE_ALLOWANCE_SECONDS = 2 * 3600

# Model input order: these ten features, in this order, feed the scaler and model.
FEATURE_ORDER = (
    "unit_temp", "sun", "hour_utc", "day_of_year", "signal",
    "azimuth", "lat", "lon", "technology", "elevation",
)


@dataclass(frozen=True)
class TimeSpan:
    """Half-open UTC interval [start, stop)."""

    start: dt.datetime
    stop: dt.datetime


# Clock values outside this span are treated as broken radio clocks at ingest.
PLAUSIBLE_SPAN = TimeSpan(dt.datetime(2026, 3, 2, tzinfo=UTC), dt.datetime(2026, 3, 16, tzinfo=UTC))


@dataclass(frozen=True)
class FixedVariogram:
    """Spherical variogram with explicit parameters (metres, degrees squared)."""

    nugget: float = 0.2
    sill: float = 4.0
    range_m: float = 60000.0


@dataclass(frozen=True)
class PipelineSettings:
    measurements: tuple = RADIO_MEASUREMENTS
    device_column: str = "agent_host"
    field_temperature: str = FIELD_TEMPERATURE
    field_signal: str = FIELD_SIGNAL
    window_seconds: int = WINDOW_SECONDS
    span: TimeSpan = field(default=PLAUSIBLE_SPAN)
    nx: int = GRID_X_POINTS
    ny: int = GRID_Y_POINTS
    neighbours: int = NEIGHBOURS
    levels: int = COLOUR_LEVELS
    variogram_model: str = "spherical"  # one of VARIOGRAM_MODELS

    def __post_init__(self) -> None:
        if self.variogram_model not in VARIOGRAM_MODELS:
            raise ValueError(f"variogram_model is {self.variogram_model!r}, not one of {', '.join(VARIOGRAM_MODELS)}")
