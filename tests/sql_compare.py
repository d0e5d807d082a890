"""Compare a DataFrame with what DuckDB returns for the reference SQL over the same tables."""

import math
import os

import duckdb


def duck_for(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> list:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_matches_sql(df, con, sql: str):
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    expected = rows_of(res.fetchall())
    got = rows_of(df.collect())
    assert df.columns == cols
    assert len(got) == len(expected)
    assert got == expected
