"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = (
    "invoice_lines",
    "web_log_lines",
    "survey_responses",
    "person_records",
    "event_dates",
    "purchase_lines",
    "product_catalog",
)


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, float_digits)
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bool, int, str, dt.date)):
        return v
    return v


def bag(rows, float_digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, float_digits) for v in r) for r in rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str, float_digits: int = 6) -> int:
    """The DataFrame has the statement's columns and the same rows as a bag."""
    names, expected = duckdb_rows(sql, data_dir)
    assert df.columns == names, (df.columns, names)
    actual = [tuple(r) for r in df.collect()]
    a, e = bag(actual, float_digits), bag(expected, float_digits)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(f"rows differ: {len(actual)} vs {len(expected)}; missing {missing}; extra {extra}")
    return len(actual)
