"""Every query with reference SQL returns the same rows as DuckDB over the same tables.

All of them run on the smallest scale; those that do not build the 250,000
cell grid for every round also run on the odd tables (nulls, repeated rows,
repeated keys, padded keys).
"""

from __future__ import annotations

import pytest

from linktherm import jobs
from linktherm.sql import reference_sql
from tests.compare import assert_same, duck

SQL = reference_sql()
GRID_PER_ROUND = {"trend_surface", "colour_scale", "colourise_surface", "backfill_rounds", "hourly_round"}


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_tiny(spark, tiny, scratch, name):
    assert_same(getattr(jobs, name)(spark, tiny), duck(tiny), SQL[name], scratch)


@pytest.mark.parametrize("name", sorted(set(SQL) - GRID_PER_ROUND))
def test_matches_reference_odd(spark, odd, scratch, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), SQL[name], scratch)
