"""Helpers that run reference SQL in DuckDB and compare results as bags of rows."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["device_docs", "device_export", "metric_docs", "failure_labels", "load_stats"]


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def as_bag(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_bag(spark_df, duck_df: pd.DataFrame):
    columns = list(spark_df.columns)
    assert [c.lower() for c in columns] == [c.lower() for c in duck_df.columns], (columns, list(duck_df.columns))
    duck_df.columns = columns
    got = as_bag(spark_df.toPandas(), columns)
    want = as_bag(duck_df, columns)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference SQL"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= 1e-6 * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
