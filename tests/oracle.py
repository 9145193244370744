"""Compare a Spark result with DuckDB running reference SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pandas as pd

from deskflow.sources.schema import SCHEMAS


def duckdb_rows(sql: str, folder: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    order = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in order) for row in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and pd.isna(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of_pandas(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, sql: str, folder: str, tolerance: float = 0.0):
    columns = spark_df.columns
    got = sorted(rows_of_spark(spark_df), key=sort_key)
    want = sorted(duckdb_rows(sql, folder, columns), key=sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        if tolerance:
            ok = all(
                (abs(a - b) <= tolerance) if isinstance(a, float) and isinstance(b, float) else a == b
                for a, b in zip(g, w)
            )
        else:
            ok = g == w
        assert ok, f"first differing row: spark {g} vs duckdb {w}"
