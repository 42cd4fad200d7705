"""Compare a Spark DataFrame with the rows of a DuckDB statement.

The Spark result is written to Parquet and both sides are compared inside
DuckDB as multisets: timestamps as epoch microseconds, floating values
rounded, NaN as NULL. Rows left over on either side after EXCEPT ALL are
paired by sort order and accepted if every value is within a relative
tolerance (rounding can split values that differ in the last bits).
"""

from __future__ import annotations

import math
import os
import uuid

import duckdb

TABLES = ("telemetry", "links", "sites", "stored_points", "boundaries", "dem_tiles", "raster_spec",
          "palette_stops", "feature_scaler", "model_weights", "lstm_weights")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(name: str, dtype: str, decimals: int) -> str:
    c = f'"{name}"'
    t = dtype.upper()
    if t.startswith("TIMESTAMP"):
        return f"epoch_us({c}) AS {c}"
    if t in ("DOUBLE", "FLOAT", "REAL"):
        return f"CASE WHEN isnan({c}) THEN NULL ELSE round(CAST({c} AS DOUBLE), {decimals}) END AS {c}"
    if t.endswith("[]") and t[:-2] in ("DOUBLE", "FLOAT"):
        return (f"list_transform({c}, lambda v: CASE WHEN isnan(v) THEN NULL ELSE round(CAST(v AS DOUBLE), {decimals}) END)"
                f" AS {c}")
    if t in ("SMALLINT", "INTEGER", "BIGINT", "TINYINT", "HUGEINT"):
        return f"CAST({c} AS BIGINT) AS {c}"
    return c


def _close(a, b, tol: float) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return False


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str, scratch: str, decimals: int = 6,
                tol: float = 1e-6, leftover_limit: int = 2000) -> None:
    """Assert that ``df`` and ``sql`` return the same rows (same column names, in order)."""
    path = os.path.join(scratch, f"got-{uuid.uuid4().hex}")
    df.write.parquet(path)
    con.execute(f"CREATE OR REPLACE TEMP TABLE got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP TABLE exp AS {sql}")
    got_cols = con.execute("DESCRIBE got").fetchall()
    exp_cols = con.execute("DESCRIBE exp").fetchall()
    assert [c[0] for c in got_cols] == [c[0] for c in exp_cols], \
        f"columns differ: {[c[0] for c in got_cols]} vs {[c[0] for c in exp_cols]}"
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_exp = con.execute("SELECT count(*) FROM exp").fetchone()[0]
    assert n_got == n_exp, f"row count {n_got} vs {n_exp}"
    g_sel = ", ".join(_norm(c[0], c[1], decimals) for c in got_cols)
    e_sel = ", ".join(_norm(c[0], c[1], decimals) for c in exp_cols)
    order = ", ".join(f'"{c[0]}"' for c in exp_cols)
    only_g = con.execute(
        f"SELECT * FROM (SELECT {g_sel} FROM got EXCEPT ALL SELECT {e_sel} FROM exp) ORDER BY {order} "
        f"LIMIT {leftover_limit + 1}").fetchall()
    only_e = con.execute(
        f"SELECT * FROM (SELECT {e_sel} FROM exp EXCEPT ALL SELECT {g_sel} FROM got) ORDER BY {order} "
        f"LIMIT {leftover_limit + 1}").fetchall()
    assert len(only_g) == len(only_e), f"{len(only_g)} vs {len(only_e)} unmatched rows"
    assert len(only_g) <= leftover_limit, f"more than {leftover_limit} rows differ; first {only_g[0]} vs {only_e[0]}"
    bad = [(a, b) for a, b in zip(only_g, only_e) if not _close(list(a), list(b), tol)]
    assert not bad, f"{len(bad)} rows differ beyond tolerance; first: {bad[0]}"


def isclose(a: float, b: float, tol: float = 1e-9) -> bool:
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
