"""Reference SQL of the queries that have one.

Each ``<query>.sql`` file lives beside the module that computes the query and
states, in DuckDB's dialect over the input tables registered as views under
their own names, what that query returns. Tests run both and compare.
"""

from __future__ import annotations

import os

_ROOT = os.path.dirname(os.path.abspath(__file__))


def sql_files() -> dict[str, str]:
    """{query name: path} of every reference SQL file in the package."""
    out = {}
    for base, _, files in os.walk(_ROOT):
        for name in files:
            if name.endswith(".sql"):
                out[name[:-4]] = os.path.join(base, name)
    return dict(sorted(out.items()))


def reference_sql() -> dict[str, str]:
    """{query name: SQL text}: statement constants of the plans, then ``.sql`` files."""
    from linktherm.plans import station_sql, surface_sql

    res = {**station_sql.QUERIES, **surface_sql.QUERIES}
    for name, path in sql_files().items():
        with open(path, encoding="utf-8") as fh:
            res[name] = fh.read()
    return res
