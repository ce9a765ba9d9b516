"""Availability worked case and the approximate jobs against exact answers."""

import math
from datetime import datetime

from pyspark.sql import functions as F

from dockflow import jobs
from dockflow.operators import quality
from dockflow.sources.snapshots import load_snapshots

from helpers import plan, raw_rows

RAW = (
    "uid bigint, lat double, lng double, name string, number string, bikes string, bike_racks string, "
    "free_racks string, place_type string, bike_numbers string, dt timestamp"
)


def test_availability_cases(spark):
    # Made-up readings for the test, one station per case.
    cases = {1: [("2", None), ("3", "15")], 2: [("3", "10"), ("4", "12")], 3: [("5+", "10"), ("1", "10")],
             4: [("?", None), (None, None)]}
    rows = []
    for uid, pair in cases.items():
        for minute, (bikes, racks) in zip((1, 11), pair):
            rows.append((uid, 1.0, 1.0, "s", "1", bikes, racks, None, "0", None, datetime(2024, 3, 1, 8, minute)))
    rows.append(rows[0])  # an exact repeat counts once
    out = {r.uid: (r.bikes, r.bike_racks) for r in quality.hourly_availability(spark.createDataFrame(rows, RAW)).collect()}
    assert out == {1: (2.0, 15.0), 2: (4.0, 10.0), 3: (1.0, 10.0), 4: (None, None)}


def test_availability_moves_rows_without_their_text(spark):
    steps = plan(quality.hourly_availability(raw_rows(spark, [(1, "2024-03-01 08:01:00", "1,2")])))
    assert "bike_numbers" not in steps[:steps.rindex("Exchange")]


def test_rows_that_differ_in_where_a_value_is_missing_all_count(spark):
    # Made up for the test: the first two rows have the same texts in other columns.
    when = datetime(2024, 3, 1, 8, 1)
    rows = [(1, 1.0, 1.0, *names, bikes, "10", None, "0", None, when) for names, bikes in ((("s", None), "2"), ((None, "s"), "2"), (("s", "1"), "5"))]
    assert quality.hourly_availability(spark.createDataFrame(rows, RAW)).first().bikes == 3.0


def test_copies_are_looked_for_after_the_shuffle_only(spark):
    raw = raw_rows(spark, [(1, "2024-03-01 08:01:00", "1,2")] * 3 + [(1, "2024-03-01 08:11:00", None)])
    found = quality.dedupe_snapshots(raw)
    assert sorted(r.copies for r in found.collect()) == [1, 3]
    assert "Aggregate" not in plan(quality.dedupe_snapshots(raw)).partition("Exchange")[2]


def test_approx_distinct_bikes_within_five_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    approx = {(r.uid, r.D): (r.bikes_approx, r.rows) for r in jobs.approx_distinct_bikes(spark, tables).collect()}
    snap = load_snapshots(spark, f"{tables}/station_snapshots.parquet")
    tok = snap.select("uid", F.to_date("dt").alias("D"), F.explode("bike_numbers").alias("t"))
    valid = tok.filter(F.col("t").rlike("^[0-9]+$") & (F.col("t").try_cast("bigint") > 0))
    exact = {(r.uid, r.D): r.n for r in valid.groupBy("uid", "D").agg(F.count_distinct(F.col("t").cast("bigint")).alias("n")).collect()}
    rows = {(r.uid, r.D): r.n for r in snap.groupBy("uid", F.to_date("dt").alias("D")).agg(F.count("*").alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k][0] - n) <= 0.05 * n
        assert approx[k][1] == rows[k]


def test_rental_quantiles_rank_tolerance(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    hourly = jobs.hourly_rentals(spark, tables).toPandas()
    got = {r.uid: r for r in jobs.rental_quantiles(spark, tables).collect()}
    for uid, g in hourly.groupby("uid"):
        values = sorted(g.rent_count)
        n = len(values)
        tol = max(1, 0.01 * n)
        assert got[uid].hours == n
        for q, v in ((0.5, got[uid].p50), (0.9, got[uid].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol
