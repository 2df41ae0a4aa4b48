"""Named jobs over the loan, score and tuning tables.

Every job is a function ``job(spark, folder, **params) -> DataFrame`` that
reads the tables it needs from ``folder`` and returns its result lazily
where it can. Jobs that fit something run the fit when called and keep only
small fitted values (edges, levels, powers) on the driver.

Where SQL can state what a job returns, the same result is written as
DuckDB SQL in ``plans/sql/<job>.sql``; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of job ``name``, over views named after the tables."""
    return resources.files("lendscope.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("lendscope.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
