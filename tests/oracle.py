"""Compare a Spark result with DuckDB running the job's SQL over the same files."""

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import types as T

from lendscope.plans import reference_sql

TABLES = ["loan_applications", "loan_scoring", "score_runs", "export_scores", "tuning_trials", "tuning_rounds", "grid_values"]

_DUCK_TYPES = {T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.DoubleType: "DOUBLE", T.StringType: "VARCHAR",
               T.DateType: "DATE", T.TimestampType: "TIMESTAMP", T.BooleanType: "BOOLEAN"}


def duck_query(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    return names, types, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _same(a, b) -> bool:
    """Equal, but for the last kept digit of numbers: sums depend on their order."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_same, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1.5e-6)
    return a == b


def assert_matches_sql(df, folder: str, name: str, sql: str | None = None):
    sql = sql or reference_sql(name)
    names, types, rows = duck_query(folder, sql)
    assert df.columns == names, (df.columns, names)
    for field, duck_type in zip(df.schema.fields, types):
        expected = _DUCK_TYPES.get(type(field.dataType))
        if expected is not None:
            assert duck_type == expected, (field.name, field.dataType, duck_type)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)
    assert len(got) == len(want), (name, len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    assert not bad, (name, len(bad), bad[:5])
