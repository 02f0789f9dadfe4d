"""Run a query in Spark and its reference SQL in DuckDB, and compare the rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["team_docs", "standing_docs", "scorer_docs", "match_docs", "landing_manifest", "competition_list"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(canon(x) for x in r) for r in records), key=repr)


def compare(spark_df, con, sql: str, ordered: bool = False) -> None:
    spark_rows = [tuple(r) for r in spark_df.collect()]
    cur = con.execute(sql)
    duck_cols = [d[0] for d in cur.description]
    duck_rows = cur.fetchall()
    assert spark_df.columns == duck_cols
    if ordered:
        assert [tuple(canon(x) for x in r) for r in spark_rows] == [tuple(canon(x) for x in r) for r in duck_rows]
    else:
        a, b = rows(spark_rows), rows(duck_rows)
        assert len(a) == len(b)
        assert a == b
