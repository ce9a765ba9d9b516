"""Rental inference: worked cases and the sparse form against the dense grid."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dockflow import jobs
from dockflow.operators import positions, rentals
from dockflow.sources.snapshots import typed_snapshots

from helpers import plan, raw_rows

# Made up for the test: four places over four crawls around a month end; uid 4 lists only junk.
CASE = [
    (1, "2019-08-31 22:50:00", "101,102"), (2, "2019-08-31 22:50:00", "103"),
    (3, "2019-08-31 22:50:00", None), (4, "2019-08-31 22:50:00", "?"),
    (1, "2019-08-31 23:00:00", "101"), (2, "2019-08-31 23:00:00", "102,103"),
    (3, "2019-08-31 23:00:00", None), (4, "2019-08-31 23:00:00", "?"),
    (1, "2019-08-31 23:10:00", None), (2, "2019-08-31 23:10:00", "102,103"),
    (3, "2019-08-31 23:10:00", None), (4, "2019-08-31 23:10:00", "?"),
    (1, "2019-09-01 00:00:00", "101"), (2, "2019-09-01 00:00:00", "102"),
    (3, "2019-09-01 00:00:00", None), (4, "2019-09-01 00:00:00", "?"),
]


def _hourly(spark, rows, scope):
    snap = typed_snapshots(raw_rows(spark, rows))
    out = rentals.hourly_rentals(snap, scope).toPandas()
    return {(str(r.dt), r.uid): r.rent_count for r in out.itertuples()}


def test_month_scope_worked_case(spark):
    got = _hourly(spark, CASE, "month")
    assert got == {
        ("2019-08-31 22:00:00", 1): 1, ("2019-08-31 22:00:00", 2): 0, ("2019-08-31 22:00:00", 3): 0,
        ("2019-08-31 23:00:00", 1): 1, ("2019-08-31 23:00:00", 2): 0, ("2019-08-31 23:00:00", 3): 0,
        ("2019-09-01 00:00:00", 1): 0, ("2019-09-01 00:00:00", 2): 0, ("2019-09-01 00:00:00", 3): 0,
    }


def test_table_scope_counts_departures_across_month_end(spark):
    got = _hourly(spark, CASE, "table")
    assert got[("2019-08-31 23:00:00", 2)] == 1
    assert got[("2019-08-31 23:00:00", 1)] == 1


def _random_rows(seed, n_uid=4, n_bikes=6, n_ticks=12):
    rng = random.Random(seed)
    rows = []
    start = ["2024-03-31 22:00:00", "2024-03-31 22:10:00", "2024-03-31 22:20:00", "2024-03-31 23:40:00",
             "2024-03-31 23:50:00", "2024-04-01 00:00:00", "2024-04-01 00:10:00", "2024-04-01 00:20:00",
             "2024-04-01 00:30:00", "2024-04-01 02:00:00", "2024-04-01 02:10:00", "2024-04-01 02:20:00"]
    for t in start[:n_ticks]:
        if rng.random() < 0.1:
            continue  # a missing crawl
        for uid in range(1, n_uid + 1):
            bikes = [str(b) for b in range(1, n_bikes + 1) if rng.random() < 0.25]
            if rng.random() < 0.15:
                bikes.append(rng.choice(["?", "", "0", "x1"]))  # junk tokens
            rows.append((uid, t, ",".join(bikes) if bikes else None))
            if rng.random() < 0.1:
                rows.append((uid, t, ",".join(bikes) if bikes else None))  # a repeated row
    return rows


def test_sparse_rentals_equal_dense_grid(spark):
    for seed in range(6):
        snap = typed_snapshots(raw_rows(spark, _random_rows(seed)))
        sparse = positions.rental_events(snap).toPandas()
        dense = positions.next_station(snap).filter(
            (F.col("uid") != -1) & F.col("next_uid").isNotNull() & (F.col("next_uid") != F.col("uid"))
        ).toPandas()
        key = ["dt", "bike", "uid", "next_uid"]
        assert sorted(map(tuple, sparse[key].astype(str).values)) == sorted(map(tuple, dense[key].astype(str).values))


@pytest.mark.parametrize("scope", positions.SCOPES)
def test_departures_equal_events_over_many_crawls(spark, scope):
    # Made up for the test: bikes that mostly stand still, over a month end and several blocks of crawls.
    rng, rows, at = random.Random(11), [], {b: {1 + b % 3} for b in range(1, 8)}
    for i in range(260):
        for bike in at:
            if rng.random() < 0.08:
                at[bike] = set(rng.sample(range(1, 5), rng.choice((0, 1, 1, 2))))
        when = datetime(2024, 3, 31) + timedelta(minutes=10 * i)
        rows += [(uid, str(when), ",".join(str(b) for b in at if uid in at[b]) or None) for uid in range(1, 5)]
    snap = typed_snapshots(raw_rows(spark, rows))
    found, events = (sorted((r.dt, r.bike, r.uid) for r in df.collect()) for df in (positions.departures(snap, scope), positions.rental_events(snap, scope)))
    assert found == events and len(found) > 100


def test_sightings_are_gathered_before_the_shuffle(spark):
    steps = plan(rentals.hourly_rentals(typed_snapshots(raw_rows(spark, CASE))))
    assert "partial_bit_or" in steps.partition("Exchange hashpartitioning(bike")[2]


def test_hourly_rentals_read_bike_lists_once_after_the_clock(spark, tmp_path):
    raw_rows(spark, CASE).write.parquet(str(tmp_path / "rows"))
    found = rentals.hourly_rentals(typed_snapshots(spark.read.parquet(str(tmp_path / "rows"))))
    found.collect()
    steps = plan(found).partition("== Initial Plan ==")[0]
    assert steps.count("FileScan parquet") == 1


def test_dense_positions_gather_sightings_before_they_are_sorted(spark):
    snap = typed_snapshots(raw_rows(spark, CASE))
    for job in (positions.next_station, positions.padded_positions):
        assert "partial_bit_or" in plan(job(snap)).partition("Exchange hashpartitioning(bike")[2]


def test_dense_positions_over_many_crawls(spark):
    # Made up for the test: bikes that mostly stand still, at times at two places, over several blocks of crawls.
    rng, rows, at = random.Random(5), [], {b: {1 + b % 3} for b in range(1, 6)}
    for i in range(200):
        for bike in at:
            if rng.random() < 0.08:
                at[bike] = set(rng.sample(range(1, 5), rng.choice((0, 1, 1, 2))))
        when = datetime(2024, 3, 31) + timedelta(minutes=10 * i)
        rows += [(uid, str(when), ",".join(str(b) for b in at if uid in at[b]) or None) for uid in range(1, 5)]
    snap = typed_snapshots(raw_rows(spark, rows))
    found = sorted((str(r.dt), r.bike, r.uid, r.next_uid) for r in positions.next_station(snap).collect())
    assert found == _python_next_station(rows)
    assert positions.bike_time_grid(snap).count() == positions.bike_time_grid(snap).distinct().count() == 200 * 5


def test_dense_positions_sort_the_bikes_once(spark):
    snap = typed_snapshots(raw_rows(spark, CASE))
    for job in (positions.next_station, positions.padded_positions):
        assert plan(job(snap)).count("Exchange hashpartitioning(bike") == 1


def test_a_token_is_checked_once(spark):
    snap = typed_snapshots(raw_rows(spark, CASE))
    assert plan(positions.listed_bikes(snap)).count("RLIKE") == 1


def test_dense_positions_look_up_the_clock_once(spark):
    """For the block of a listing, the crawls of a block, and the time of each crawl."""
    snap = typed_snapshots(raw_rows(spark, CASE))
    for job in (positions.next_station, positions.bike_station_pairs):
        assert plan(job(snap)).count("BroadcastHashJoin") == 3


def test_sum_of_hourly_equals_events_and_daily(spark):
    snap = typed_snapshots(raw_rows(spark, _random_rows(7)))
    hourly = rentals.hourly_rentals(snap)
    events = positions.rental_events(snap).count()
    assert hourly.agg(F.sum("rent_count")).first()[0] == events
    daily = rentals.daily_rentals(hourly).agg(F.sum("rent_count")).first()[0]
    assert daily == events


def test_result_ignores_partitioning(spark):
    snap = typed_snapshots(raw_rows(spark, _random_rows(3)))
    a = rentals.hourly_rentals(snap).toPandas().sort_values(["uid", "dt"]).reset_index(drop=True)
    b = rentals.hourly_rentals(snap.repartition(7)).toPandas().sort_values(["uid", "dt"]).reset_index(drop=True)
    assert a.equals(b)


def test_no_cartesian_product_in_hourly_rentals(spark, data_dir):
    from dockflow.sources.snapshots import load_snapshots

    snap = load_snapshots(spark, f"{data_dir}/sf0.01/station_snapshots.parquet")
    plan = rentals.hourly_rentals(snap)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

def _python_next_station(rows):
    """Dense positions and their successors, written out in plain Python."""
    def valid(t):
        return t.isdigit() and int(t) > 0

    listed, clock = {}, set()
    for uid, dt, bn in rows:
        toks = bn.split(",") if bn else []
        if not toks or any(valid(t) for t in toks):
            clock.add(dt)
        for t in toks:
            if valid(t):
                listed.setdefault((dt, int(t)), set()).add(uid)
    out = []
    for month in sorted({dt[:7] for dt in clock}):
        ticks = sorted(dt for dt in clock if dt[:7] == month)
        bikes = sorted({b for (dt, b) in listed if dt[:7] == month})
        for b in bikes:
            seq = [(dt, u) for dt in ticks for u in sorted(listed.get((dt, b), {-1}))]
            for i, (dt, u) in enumerate(seq):
                out.append((dt, b, u, seq[i + 1][1] if i + 1 < len(seq) else None))
    return sorted(out)


TICKS = ["2024-03-31 23:30:00", "2024-03-31 23:40:00", "2024-03-31 23:50:00",
         "2024-04-01 00:00:00", "2024-04-01 00:10:00", "2024-04-01 01:20:00"]
TOKENS = ["1", "2", "3", "4", "?", "0", ""]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.integers(1, 3),
            st.sampled_from(TICKS),
            st.one_of(st.none(), st.lists(st.sampled_from(TOKENS), min_size=1, max_size=4).map(",".join)),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_property_sparse_equals_dense_and_sums_agree(spark, rows):
    snap = typed_snapshots(raw_rows(spark, rows))
    got_next = sorted(
        (str(r.dt), r.bike, r.uid, r.next_uid) for r in positions.next_station(snap).collect()
    )
    assert got_next == _python_next_station(rows)
    sparse = positions.rental_events(snap).toPandas()
    dense = positions.next_station(snap).filter(
        (F.col("uid") != -1) & F.col("next_uid").isNotNull() & (F.col("next_uid") != F.col("uid"))
    ).toPandas()
    key = ["dt", "bike", "uid", "next_uid"]
    assert sorted(map(tuple, sparse[key].astype(str).values)) == sorted(map(tuple, dense[key].astype(str).values))
    hourly = rentals.hourly_rentals(snap)
    total = hourly.agg(F.sum("rent_count")).first()[0] or 0
    assert total == len(sparse)
    assert (rentals.daily_rentals(hourly).agg(F.sum("rent_count")).first()[0] or 0) == total


def test_trajectories_are_in_order(spark, data_dir):
    rows = [(r.bike, r.dt, r.uid) for r in jobs.ordered_trajectories(spark, f"{data_dir}/sf0.001").collect()]
    assert rows == sorted(rows)
    assert len(rows) == jobs.bike_station_pairs(spark, f"{data_dir}/sf0.001").count()
