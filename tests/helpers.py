"""Comparison helpers: run DuckDB SQL over the landing tables and normalise rows."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("conn_log", "play_log", "artist_alias", "artist_names", "flow_samples", "session_plays", "net_tree")


def duck_rows(sql, base_dir):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_matches_sql(df, sql, base_dir):
    cols, expected = duck_rows(sql, base_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert normalize(df.collect()) == normalize(expected)
