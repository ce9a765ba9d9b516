"""Small helpers for building snapshot rows and comparing results."""

import math
import os
from datetime import datetime

import duckdb
import numpy as np
import pandas as pd

RAW_SCHEMA = (
    "uid bigint, lat double, lng double, name string, number string, bikes string, bike_racks string, "
    "free_racks string, place_type string, bike_numbers string, dt timestamp"
)


def raw_rows(spark, rows):
    """Raw snapshot rows from ``(uid, dt_text, bike_numbers)`` triples; other
    columns get plain values."""
    data = [
        (uid, 52.0, 21.0, f"Station {uid}", str(uid), None if bn is None else str(len(bn.split(","))), "10", "5", "0",
         bn, datetime.fromisoformat(dt))
        for uid, dt, bn in rows
    ]
    return spark.createDataFrame(data, RAW_SCHEMA)


def plan(df):
    """The physical plan, outermost step first."""
    return df._jdf.queryExecution().executedPlan().toString()


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return None
        if math.isinf(v) or v == int(v):
            return v if math.isinf(v) else int(v)
        return round(v, 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v)
    return v


def multiset(pdf):
    rows = [tuple(norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def same_rows(got, expected):
    assert list(got.columns) == list(expected.columns)
    a, b = multiset(got), multiset(expected)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x == y


def duck(tables_dir: str):
    """A DuckDB connection with the project's tables as views."""
    con = duckdb.connect()
    for t in ("station_snapshots", "crawl_pages", "day_archives", "snapshot_csv_lines"):
        p = f"{tables_dir}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{p}'")
    return con
