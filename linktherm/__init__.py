"""linktherm: air temperature from microwave-link telemetry, as Spark jobs.

Radios at both ends of a microwave link report their unit temperature and
received signal level. linktherm turns those raw points into ten-minute
readings, attaches link and site metadata and terrain elevation, scores a
temperature model, stores the estimates as time series points, and
interpolates each hourly round into a regression-kriged map of the region.

Every step is a DataFrame transform; hourly rounds are a key column
(``round_end``), so one scheduled hour and a year-long backfill are the same
plan.
"""

__all__ = ["settings"]
