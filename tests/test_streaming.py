"""Streams with late and repeated crawls and restarts end where batch jobs end."""

import tempfile
from datetime import datetime, timedelta

from dockflow.operators import rentals
from dockflow.plans import refresh
from dockflow.sources.snapshots import typed_snapshots
from dockflow.streaming import alerts

from helpers import RAW_SCHEMA, multiset, raw_rows


def _rows():
    """Made-up crawls over a month end; bikes move between three places."""
    t0 = datetime(2024, 3, 31, 22, 1)
    out = []
    for k in range(30):
        t = (t0 + timedelta(minutes=10 * k)).isoformat(sep=" ")
        for uid in (1, 2, 3):
            bikes = [str(b) for b in range(1, 9) if (b * 7 + k * uid) % 5 == 0]
            out.append((uid, t, ",".join(bikes) if bikes else None))
    return out


def _write_arrivals(spark, folder, chunks):
    for i, rows in enumerate(chunks):
        raw_rows(spark, rows).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def test_refresh_is_idempotent_and_matches_batch(spark):
    rows = _rows()
    store = tempfile.mkdtemp(prefix="refresh-")
    first, second = raw_rows(spark, rows[:50]), raw_rows(spark, rows[50:])
    for i, part in enumerate((first, second, second)):
        refresh.refresh_hourly_rentals(spark, store, refresh.append_batch(part, store, min(i, 1)))
    got = refresh.read_hourly_rentals(spark, store).toPandas()
    want = rentals.hourly_rentals(typed_snapshots(raw_rows(spark, rows))).toPandas()
    assert multiset(got[want.columns]) == multiset(want)


def test_merge_keeps_last_row_per_key(spark):
    from pyspark.sql import functions as F

    rows = [(1, "2024-03-01 00:01:00", "1,2"), (1, "2024-03-01 00:01:00", "1"), (2, "2024-04-01 00:01:00", None)]
    df = raw_rows(spark, rows).withColumn("_order", F.monotonically_increasing_id())
    target = tempfile.mkdtemp(prefix="merge-")
    refresh.merge_snapshots(spark, target, df.limit(1), "_order")
    refresh.merge_snapshots(spark, target, df, "_order")
    refresh.merge_snapshots(spark, target, df, "_order")
    got = {(r.uid, r.bike_numbers) for r in refresh.read_merged(spark, target).collect()}
    assert got == {(1, "1"), (2, None)}


def test_alerts_are_raised_ended_and_corrected(spark):
    """Made-up crawls of two stations, in four arrivals."""
    def at(minute):
        return str(datetime(2024, 4, 1, 23) + timedelta(minutes=minute))

    def rows(uid, bikes):
        return [(uid, at(m), b) for m, b in bikes]

    arrivals = [
        rows(1, [(0, "5"), (10, None), (30, ""), (40, None)]) + rows(2, [(0, None)]),  # 1 is empty for 30 minutes, 2 for 40
        rows(1, [(70, "5"), (80, None)]),  # 1 has bikes again, after midnight
        rows(1, [(20, "7")]) + rows(2, [(0, "8")]),  # late: 1 had a bike in between, and 2 was never empty
        rows(1, [(10, None), (20, "7")]),  # repeated
    ]
    out = tempfile.mkdtemp(prefix="alerts-")
    log = []
    for i, rows_now in enumerate(arrivals):
        batch = raw_rows(spark, rows_now)
        for _ in range(2):  # run again, as after a failure
            alerts.update_alerts(batch, i, out)
        found = alerts.alert_log(spark, out).filter(f"batch = {i}").collect()
        log.append(sorted((r.uid, str(r.empty_since), r.bikes_back and str(r.bikes_back), r.status) for r in found))
    assert log == [
        [(1, at(10), None, "open"), (2, at(0), None, "open")],
        [(1, at(10), at(70), "over")],
        [(1, at(10), None, "withdrawn"), (1, at(30), at(70), "over"), (2, at(0), None, "withdrawn")],
        [],
    ]
    standing = alerts.standing_alerts(alerts.alert_log(spark, out)).collect()
    assert [(r.uid, str(r.empty_since), str(r.bikes_back)) for r in standing] == [(1, at(30), at(70))]
