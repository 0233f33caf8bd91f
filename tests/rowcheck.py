"""Run DuckDB SQL over a data folder and compare its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("responses", "crawls", "exports", "rule_keys", "label_groups")


def duck_rows(sql: str, data_dir: str) -> pd.DataFrame:
    """The result of ``sql`` with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con.execute(sql).df()


def _json_value(value):
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, dict):
        return {k: _json_value(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_json_value(v) for v in value]
    return value


def _cell(value, is_json: bool):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if is_json:
        return json.dumps(_json_value(json.loads(value)), sort_keys=True, ensure_ascii=False)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, float):
        return round(value, 6)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_cell(v, False) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _cell(v, False)) for k, v in value.items()))
    if hasattr(value, "item"):
        return value.item()
    return value


def normalised(df: pd.DataFrame, columns: list[str], json_columns: tuple[str, ...] = ()) -> Counter:
    """The rows of ``df`` as a multiset of tuples, JSON columns compared as parsed JSON."""
    rows = Counter()
    for record in df[columns].itertuples(index=False, name=None):
        rows[tuple(_cell(v, c in json_columns) for c, v in zip(columns, record))] += 1
    return rows


def spark_pandas(df) -> pd.DataFrame:
    """Collect a Spark DataFrame to pandas without Arrow's type coercions."""
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)


def diff(spark_df, sql: str, data_dir: str, json_columns: tuple[str, ...] = ()) -> tuple[Counter, Counter]:
    """Rows only in the Spark result and rows only in the SQL result."""
    got = spark_pandas(spark_df)
    want = duck_rows(sql, data_dir)
    columns = list(spark_df.columns)
    assert list(want.columns) == columns, (list(want.columns), columns)
    a = normalised(got, columns, json_columns)
    b = normalised(want, columns, json_columns)
    return a - b, b - a
