"""Reference SQL for the queries whose result SQL can state exactly.

Each ``<query>.sql`` file beside this module is DuckDB SQL over the stored
tables registered as views under their names; the tests compare each query
with it.  Decimal division and averages are done in integer units of
0.0001, because DuckDB divides decimals as doubles.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for item in resources.files("barforge.plans.sql").iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return dict(sorted(out.items()))
