"""Distinct bikes by period come close to exact counts, from daily summaries."""

import tempfile

import pytest
from pyspark.sql import functions as F

from dockflow import jobs
from dockflow.operators import history
from dockflow.operators.positions import listed_bikes
from dockflow.sources.snapshots import load_snapshots, typed_snapshots

from helpers import raw_rows


def _exact(seen):
    seen = seen.assign(day=seen["dt"].dt.normalize())
    found = {}
    for period, freq in (("week", "W"), ("month", "M")):
        start = seen["dt"].dt.to_period(freq).dt.start_time.dt.date
        for keys, rows in ((["uid"], seen), ([], seen.assign(uid=None))):
            for key, group in rows.groupby([*keys, start]):
                uid, first = (key if keys else (None, *key))
                found[uid, period, first] = group.bike.nunique(), group.day.nunique()
    return found


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_estimates_and_days(spark, data_dir, size):
    tables = f"{data_dir}/{size}"
    exact = _exact(listed_bikes(load_snapshots(spark, f"{tables}/station_snapshots.parquet")).distinct().toPandas())
    rows = {(r.uid, r.period, r.start): r for r in jobs.distinct_bikes_by_period(spark, tables).collect()}
    assert set(rows) == set(exact)
    for key, (bikes, days) in exact.items():
        assert rows[key].days == days and abs(rows[key].bikes_approx - bikes) <= 0.05 * bikes


def test_a_day_read_again_replaces_only_itself(spark):
    path = tempfile.mkdtemp(prefix="daily-bikes-")
    first = typed_snapshots(raw_rows(spark, [(1, "2024-04-01 10:00:00", "5,6"), (1, "2024-04-02 10:00:00", "7")]))
    history.store_daily_bikes(first, path)
    late = typed_snapshots(raw_rows(spark, [(1, "2024-04-02 10:00:00", "7"), (1, "2024-04-02 09:00:00", "5,8,?")]))
    history.store_daily_bikes(late, path)
    row = history.distinct_bikes_by_period(spark, path).filter((F.col("uid") == 1) & (F.col("period") == "month")).first()
    assert (round(row.bikes_approx), row.days) == (4, 2)
