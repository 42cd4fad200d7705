"""Link and site metadata: link ends, the located-endpoint catalogue and its audits.

A link row has two ends, A and B. Both are produced from one scan of
``links`` with ``inline(array(struct A, struct B))``, never a union of two
scans. Joins with telemetry-derived tables carry no broadcast hints: the
metadata is small but grows with the network, so the join strategy is left to
adaptive execution, which broadcasts from measured runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktherm.functions.text import strip_pad


def link_endpoints(links: DataFrame) -> DataFrame:
    """Both ends of every link: (link_id, side, ip, site_id, azimuth, technology).

    ``ip`` is stripped of padding; ends with a NULL or empty address are left out.
    """
    ends = F.array(
        F.struct(F.lit("A").alias("side"), F.col("ip_address_a").alias("raw_ip"),
                 F.col("site_a").alias("site_id"), F.col("azimuth_a").alias("azimuth")),
        F.struct(F.lit("B").alias("side"), F.col("ip_address_b").alias("raw_ip"),
                 F.col("site_b").alias("site_id"), F.col("azimuth_b").alias("azimuth")),
    )
    out = links.select(F.col("id").alias("link_id"), "technology", F.inline(ends))
    out = out.withColumn("ip", strip_pad("raw_ip")).where(F.length("ip") > 0)
    return out.select("link_id", "side", "ip", "site_id", "azimuth", "technology")


def located_ends(links: DataFrame, sites: DataFrame) -> DataFrame:
    """Link ends inner-joined to their site, with lon/lat (NULL coordinates kept)."""
    s = sites.select(F.col("id").alias("site_id"), F.col("x_coordinate").alias("lon"),
                     F.col("y_coordinate").alias("lat"))
    return link_endpoints(links).join(s, "site_id", "inner")


def endpoint_catalog(links: DataFrame, sites: DataFrame) -> DataFrame:
    """One located end per radio address; of several, the greatest (link_id, side) wins."""
    ends = located_ends(links, sites)
    best = F.max(F.struct("link_id", "side", "technology", "site_id", "azimuth", "lon", "lat")).alias("e")
    return ends.groupBy("ip").agg(best).select(
        "ip", "e.link_id", "e.side", "e.technology", "e.site_id", "e.azimuth", "e.lon", "e.lat"
    )


def ambiguous_endpoints(links: DataFrame) -> DataFrame:
    """Addresses on two or more link ends, with the end the catalogue prefers."""
    return (
        link_endpoints(links)
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("ends"), F.max(F.struct("link_id", "side")).alias("k"))
        .where(F.col("ends") >= 2)
        .select("ip", "ends", F.col("k.link_id").alias("kept_link_id"), F.col("k.side").alias("kept_side"))
    )


def unlocated_endpoints(links: DataFrame, sites: DataFrame) -> DataFrame:
    """Link ends the location lookup drops, with the first reason that applies."""
    s = sites.select(F.col("id").alias("site_id"), F.lit(True).alias("_known"),
                     (F.col("x_coordinate").isNull() | F.col("y_coordinate").isNull()).alias("_no_xy"))
    ends = link_endpoints(links).join(s, "site_id", "left")
    reason = (
        F.when(F.col("site_id").isNull(), F.lit("no_site"))
        .when(F.col("_known").isNull(), F.lit("unknown_site"))
        .when(F.col("_no_xy"), F.lit("no_coordinates"))
    )
    return ends.select("link_id", "side", "ip", "site_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def endpoints_for_devices(catalog: DataFrame, devices: DataFrame) -> DataFrame:
    """Catalogue rows of devices that reported (semi-join)."""
    return catalog.join(devices.select("ip"), "ip", "left_semi")


def unmatched_devices(readings_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reporting devices with no located end: reading count, first and last time."""
    return (
        readings_df.join(catalog.select("ip"), "ip", "left_anti")
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("readings"), F.min("time").alias("first_time"),
             F.max("time").alias("last_time"))
    )
