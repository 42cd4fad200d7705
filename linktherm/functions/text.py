"""String clean-up for device keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding found around device addresses: spaces and tabs.
PAD_CHARS = " \t"


def strip_pad(c: Column | str) -> Column:
    """Strip leading and trailing spaces and tabs (Spark's ``trim`` alone leaves tabs)."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(PAD_CHARS))


def strip_space(c: Column | str) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")
