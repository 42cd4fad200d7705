"""Sunrise and sunset from NOAA's general solar position formulas.

With the day angle g = 2 pi (day_of_year - 1) / 365 of a date, the equation
of time (minutes) and the solar declination (radians) are short Fourier
series; the hour angle H of the sun's centre at zenith 90.833 degrees gives
sunrise and sunset as 720 - 4 (lon +/- H) - eot minutes after 00:00 UTC.
A date without sunrise (polar night or day) yields NULL instants; the
daylight flag is then 0 or 1 for the whole date.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from linktherm.functions.times import local_date
from linktherm.settings import DAYLIGHT_LAT, DAYLIGHT_LON, DAYLIGHT_TZ, SUN_ZENITH_DEG


def day_angle(d: Column) -> Column:
    return F.lit(2 * math.pi / 365.0) * (F.dayofyear(d) - 1)


def equation_of_time(g: Column) -> Column:
    """Minutes."""
    return F.lit(229.18) * (
        0.000075 + 0.001868 * F.cos(g) - 0.032077 * F.sin(g)
        - 0.014615 * F.cos(2 * g) - 0.040849 * F.sin(2 * g)
    )


def declination(g: Column) -> Column:
    """Radians."""
    return (
        0.006918 - 0.399912 * F.cos(g) + 0.070257 * F.sin(g)
        - 0.006758 * F.cos(2 * g) + 0.000907 * F.sin(2 * g)
        - 0.002697 * F.cos(3 * g) + 0.00148 * F.sin(3 * g)
    )


def cos_hour_angle(decl: Column, lat: float, zenith: float = SUN_ZENITH_DEG) -> Column:
    la = math.radians(lat)
    return F.lit(math.cos(math.radians(zenith))) / (F.lit(math.cos(la)) * F.cos(decl)) \
        - F.lit(math.tan(la)) * F.tan(decl)


def with_sun_times(df, date_col: str, lat: float = DAYLIGHT_LAT, lon: float = DAYLIGHT_LON,
                   zenith: float = SUN_ZENITH_DEG, prefix: str = "_sun"):
    """Add ``{prefix}rise``, ``{prefix}set`` (UTC instants, NULL without a sunrise) and ``{prefix}cos_h``.

    ``cos_h`` > 1 means polar night, < -1 polar day. Each term is a named
    column, so the nested series are evaluated once per row.
    """
    g, eot, decl, cos_h, h = (f"{prefix}{n}" for n in ("_g", "_eot", "_decl", "cos_h", "_h"))
    df = df.withColumn(g, day_angle(F.col(date_col)))
    df = df.withColumns({eot: equation_of_time(F.col(g)), decl: declination(F.col(g))})
    df = df.withColumn(cos_h, cos_hour_angle(F.col(decl), lat, zenith))
    c = F.col(cos_h)
    df = df.withColumn(h, F.degrees(F.acos(F.when(F.abs(c) <= 1, c))))
    # instants to the whole second: the formulas are good to about a minute
    start = F.unix_date(F.col(date_col)).cast("bigint") * 86400
    to_ts = lambda m: F.timestamp_seconds(F.round(start + m * 60).cast("bigint"))
    rise = F.lit(720.0) - 4 * (F.lit(lon) + F.col(h)) - F.col(eot)
    sset = F.lit(720.0) - 4 * (F.lit(lon) - F.col(h)) - F.col(eot)
    df = df.withColumns({f"{prefix}rise": to_ts(rise), f"{prefix}set": to_ts(sset)})
    return df.drop(g, eot, decl, h)


def with_daylight(df, time_col: str = "time", lat: float = DAYLIGHT_LAT, lon: float = DAYLIGHT_LON,
                  tz: str = DAYLIGHT_TZ, out: str = "sun"):
    """Add ``out`` = 1 if sunrise <= time <= sunset on the local date of ``time`` at one location."""
    d = "_sun_date"
    df = with_sun_times(df.withColumn(d, local_date(time_col, tz)), d, lat, lon)
    t = F.col(time_col)
    flag = (
        F.when(F.col("_suncos_h") > 1, F.lit(0))
        .when(F.col("_suncos_h") < -1, F.lit(1))
        .when((t >= F.col("_sunrise")) & (t <= F.col("_sunset")), F.lit(1))
        .otherwise(F.lit(0))
    )
    return df.withColumn(out, flag.cast("int")).drop(d, "_sunrise", "_sunset", "_suncos_h")
