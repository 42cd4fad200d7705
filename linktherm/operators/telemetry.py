"""Telemetry: validation, de-duplication, ten-minute means and the wide readings.

Raw points are long rows (ts, measurement, agent_host, field, value,
received_at). A point is valid when its clock is plausible, its device key is
non-empty after stripping padding, and its value is a finite number. Points
re-sent with the same (ts, measurement, ip, field) collapse to the latest
arrival (then the larger value).

The readings pipeline (de-duplicate -> window mean -> mean over measurements)
runs on a single hash partitioning by (ip, round_end): every later grouping key
contains those two columns, so Spark plans exactly one shuffle of the raw
points and no exchange between the three aggregations. A busy device spreads
over its many hours, so the partitioning is not skewed by device volume. A
radio's readings of one round stay side by side, so later sums per round and
place shrink before they are shuffled. The number of partitions grows with the
points, so a task sorts about as many of them whatever the table's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktherm.functions.solar import with_daylight, with_sun_times
from linktherm.functions.text import strip_pad
from linktherm.functions.times import epoch_seconds, local_date, round_end, window_end
from linktherm.settings import (
    DAYLIGHT_LAT, DAYLIGHT_LON, DAYLIGHT_TZ, FIELD_SIGNAL, FIELD_TEMPERATURE, LATE_ALLOWANCE_SECONDS,
    PLAUSIBLE_SPAN, RADIO_FIELDS, RADIO_MEASUREMENTS, WINDOW_SECONDS, TimeSpan,
)

RAW_COLUMNS = ("ts", "measurement", "agent_host", "field", "value", "received_at")
POINTS_PER_TASK = 250_000  # raw points to a partition of the shuffle, where the session's number of partitions is too low


def finite(c: Column) -> Column:
    """Not NULL, not NaN, not +/- infinity."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def rejection_reason(span: TimeSpan = PLAUSIBLE_SPAN) -> Column:
    """First failing check of a raw row: 'clock', 'device', 'value', or NULL if valid."""
    ts = F.col("ts")
    ip = strip_pad("agent_host")
    return (
        F.when(ts.isNull() | (ts < F.lit(span.start)) | (ts >= F.lit(span.stop)), F.lit("clock"))
        .when(ip.isNull() | (F.length(ip) == 0), F.lit("device"))
        .when(~finite(F.col("value")), F.lit("value"))
    )


def quarantine(raw: DataFrame, span: TimeSpan = PLAUSIBLE_SPAN) -> DataFrame:
    """Invalid raw rows with the reason, repeats kept as they occur."""
    return raw.select(*RAW_COLUMNS, rejection_reason(span).alias("reason")).where(F.col("reason").isNotNull())


def valid_points(raw: DataFrame, span: TimeSpan = PLAUSIBLE_SPAN) -> DataFrame:
    """Valid raw rows with the clean device key ``ip`` (not yet de-duplicated).

    The clock bounds are plain comparisons on ``ts`` so they reach the Parquet scan.
    """
    ip = strip_pad("agent_host")
    return (
        raw.where((F.col("ts") >= F.lit(span.start)) & (F.col("ts") < F.lit(span.stop)))
        .withColumn("ip", ip)
        .where((F.length("ip") > 0) & finite(F.col("value")))
        .select("ts", "measurement", "ip", "field", "value", "received_at")
    )


def latest_per_point(points: DataFrame) -> DataFrame:
    """One row per (ts, measurement, ip, field): the latest arrival, then the larger value."""
    keys = ["ts", "measurement", "ip", "field"]
    best = F.max(F.struct("received_at", "value")).alias("_best")
    return points.groupBy(*keys).agg(best).select(
        *keys, F.col("_best.value").alias("value"), F.col("_best.received_at").alias("received_at")
    )


def ingest(raw: DataFrame, span: TimeSpan = PLAUSIBLE_SPAN) -> DataFrame:
    """Validated, de-duplicated telemetry: one row per (ts, measurement, ip, field)."""
    return latest_per_point(valid_points(raw, span)).select(
        "ts", "measurement", "ip", "field", "value", "received_at"
    )


def write_ingest(raw: DataFrame, out: str, span: TimeSpan = PLAUSIBLE_SPAN, day_buckets: int = 64) -> tuple[str, str]:
    """Write the quarantine table and the clean table (partitioned by UTC day) under ``out``.

    Returns (clean path, quarantine path). Both writes overwrite only their
    own fresh folders, so a retried job produces the same tables.
    """
    from linktherm.functions.times import utc_date

    clean_path, quarantine_path = f"{out}/clean", f"{out}/quarantine"
    quarantine(raw, span).write.mode("overwrite").parquet(quarantine_path)
    clean = ingest(raw, span).withColumn("day", utc_date("ts"))
    # each day is spread over ``day_buckets`` writers, so no single task holds a whole day (or a busy device's day)
    bucket = F.pmod(F.xxhash64("ip", "ts", "field"), F.lit(day_buckets))
    clean.repartition("day", bucket).write.mode("overwrite").partitionBy("day").parquet(clean_path)
    return clean_path, quarantine_path


def time_range(df: DataFrame, start, stop, column: str = "ts") -> DataFrame:
    """Rows with start <= column < stop; explicit bounds, pushed to the scan."""
    c = F.col(column)
    return df.where((c >= F.lit(start)) & (c < F.lit(stop)))


def radio_only(df: DataFrame, measurements=RADIO_MEASUREMENTS, fields=RADIO_FIELDS) -> DataFrame:
    """Rows of the configured radio measurements and fields, compared exactly."""
    return df.where(F.col("measurement").isin(list(measurements)) & F.col("field").isin(list(fields)))


def radio_valid_points(raw: DataFrame, span: TimeSpan = PLAUSIBLE_SPAN, measurements=RADIO_MEASUREMENTS,
                       fields=RADIO_FIELDS, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Valid radio points by window end ``time``, hash-partitioned by (ip, round_end); ``delay`` is how late they arrived.

    In the shuffle a point's arrival is microseconds from its clock, and one number tells its clock, measurement and field
    within the round: small numbers take less room than timestamps and names.
    """
    pts = valid_points(radio_only(raw, measurements, fields), span)
    clock, end = F.unix_micros("ts"), round_end(window_end("ts", window_seconds))
    series = [(m, f) for m in measurements for f in fields]
    number = F.coalesce(*[F.when((F.col("measurement") == m) & (F.col("field") == f), i) for i, (m, f) in enumerate(series)])
    bits = (len(series) - 1).bit_length()
    pts = pts.select((F.shiftleft(F.unix_micros(end) - clock, bits) + number).alias("_point"), end.alias("round_end"),
                     (F.unix_micros("received_at") - clock).alias("delay"), "value", "ip")
    parts = -(-raw.count() // POINTS_PER_TASK)
    few = parts <= int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pts = pts.repartition("ip", "round_end") if few else pts.repartition(parts, "ip", "round_end")
    number = F.col("_point").bitwiseAND(F.lit((1 << bits) - 1)).cast("int")
    ts = F.timestamp_micros(F.unix_micros("round_end") - F.shiftright("_point", bits))
    names = [F.get(F.array(*[F.lit(s[k]) for s in series]), number).alias(c) for k, c in enumerate(("measurement", "field"))]
    return pts.select(*names, "ip", "round_end", "delay", "value", ts.alias("ts")).withColumn(
        "time", window_end("ts", window_seconds))


def window_means_of(points: DataFrame) -> DataFrame:
    """Mean and count per (measurement, ip, field, time) of :func:`radio_valid_points`, each point's latest arrival only.

    Arrivals are sorted by point, the clock first: it alone tells nearly all points apart, so names are seldom compared.
    """
    series = ["ip", "round_end", "time", "measurement", "field"]
    latest = points.groupBy("ts", *series).agg(F.max(F.struct("delay", "value"))["value"].alias("value"))
    return latest.groupBy(*series).agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("points"))


def window_means(raw: DataFrame, span: TimeSpan = PLAUSIBLE_SPAN, measurements=RADIO_MEASUREMENTS,
                 fields=RADIO_FIELDS, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Ten-minute means of each radio series, stamped with the window end."""
    pts = radio_valid_points(raw, span, measurements, fields, window_seconds)
    return window_means_of(pts).select("measurement", "ip", "field", "time", "value", "points")


def pivot_fields(means: DataFrame, temperature: str = FIELD_TEMPERATURE, signal: str = FIELD_SIGNAL) -> DataFrame:
    """Wide rows per (time, ip): plain mean over measurements of each field's window means.

    A field without a mean is NULL (also when absent from the whole input);
    rows where both are NULL are dropped.
    """
    f = F.col("field")
    keys = [c for c in ("ip", "round_end", "time") if c in means.columns]  # a window lies in one round
    wide = means.groupBy(*keys).agg(
        F.avg(F.when(f == temperature, F.col("value"))).alias("unit_temp"),
        F.avg(F.when(f == signal, F.col("value"))).alias("signal"),
    )
    return wide.where(F.col("unit_temp").isNotNull() | F.col("signal").isNotNull()).select(
        "time", "ip", "unit_temp", "signal"
    )


def readings(raw: DataFrame, span: TimeSpan = PLAUSIBLE_SPAN, measurements=RADIO_MEASUREMENTS,
             temperature: str = FIELD_TEMPERATURE, signal: str = FIELD_SIGNAL,
             window_seconds: int = WINDOW_SECONDS, lat: float = DAYLIGHT_LAT, lon: float = DAYLIGHT_LON,
             tz: str = DAYLIGHT_TZ) -> DataFrame:
    """Ten-minute readings per device: unit_temp, signal, epoch seconds and the daylight flag."""
    pts = radio_valid_points(raw, span, measurements, (temperature, signal), window_seconds)
    wide = pivot_fields(window_means_of(pts), temperature, signal)
    wide = wide.withColumn("epoch_s", epoch_seconds("time"))
    return with_daylight(wide, "time", lat, lon, tz).select("time", "ip", "unit_temp", "signal", "epoch_s", "sun")


def distinct_devices(clean: DataFrame, measurements=RADIO_MEASUREMENTS, fields=RADIO_FIELDS) -> DataFrame:
    """Devices that reported radio data, with point counts and first and last report times."""
    return radio_only(clean, measurements, fields).groupBy("ip").agg(
        F.count(F.lit(1)).alias("points"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def daylight_calendar(readings_df: DataFrame, lat: float = DAYLIGHT_LAT, lon: float = DAYLIGHT_LON,
                      tz: str = DAYLIGHT_TZ) -> DataFrame:
    """Sunrise and sunset (UTC) for each local date that some reading falls on."""
    dates = readings_df.select(local_date("time", tz).alias("local_date")).distinct()
    out = with_sun_times(dates, "local_date", lat, lon).select(
        "local_date", F.col("_sunrise").alias("sunrise"), F.col("_sunset").alias("sunset"))
    minutes = (F.unix_micros("sunset") - F.unix_micros("sunrise")) / 60e6
    return out.withColumn("daylight_minutes", minutes)


def late_point_report(clean: DataFrame, allowance_seconds: int = LATE_ALLOWANCE_SECONDS,
                      measurements=RADIO_MEASUREMENTS, fields=RADIO_FIELDS,
                      window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per round: radio points, how many arrived later than the streaming allowance, and the worst delay."""
    pts = radio_only(clean, measurements, fields).withColumn("_w", window_end("ts", window_seconds))
    delay_us = F.unix_micros("received_at") - F.unix_micros("_w")
    pts = pts.select(round_end("_w").alias("round_end"), delay_us.alias("_delay_us"))
    return pts.groupBy("round_end").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.col("_delay_us") > allowance_seconds * 1_000_000).alias("late_points"),
        F.max(F.expr("_delay_us div 1000000")).alias("max_delay_s"),
    )
