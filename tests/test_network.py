"""Clusters, centrality and shared forecasts against plain computations."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow import jobs
from dockflow.operators import boosting, clusters, network
from dockflow.operators import features as feat


def _hourly(spark, rows):
    return spark.createDataFrame([(datetime(2024, 4, 1) + timedelta(hours=h), u, n) for u, h, n in rows], "dt timestamp, uid long, rent_count long")


def _settled(rows, profiles):
    """No profile lies nearer to another cluster's mean, and distances hold."""
    groups = {c: np.mean([profiles[r.uid] for r in rows if r.cluster == c], axis=0) for c in {r.cluster for r in rows}}
    for r in rows:
        own = np.linalg.norm(profiles[r.uid] - groups[r.cluster])
        assert abs(own - r.distance) < 1e-9
        assert own <= min(np.linalg.norm(profiles[r.uid] - m) for m in groups.values()) + 1e-6
    return groups


@pytest.mark.parametrize("k", [1, 3, 4, 50])
def test_clusters_are_settled(spark, k):
    rng = np.random.default_rng(4)
    peaks = [8, 17, 60]  # made up: commuters in the morning, in the evening, and one day a week
    rows = [(u, h, int(rng.poisson(9 if abs(h % 168 - peaks[u % 3]) < 4 else 1))) for u in range(30) for h in range(168)]
    rows += [(u, h, n * 2) for u, (_, h, n) in ((100 + i, r) for i in range(2) for r in rows[:168])]  # equal profiles
    rows += [(200, 5, 0)]
    hourly = _hourly(spark, rows)
    profiles = {r.uid: np.array(r.profile) for r in clusters.usage_profiles(hourly).collect()}
    found = clusters.usage_clusters(hourly, k).collect()
    assert {r.uid for r in found} == set(profiles) and 200 not in profiles
    groups = _settled(found, profiles)
    assert len(groups) == min(k, len({p.tobytes() for p in profiles.values()}))
    cluster = {r.uid: r.cluster for r in found}
    assert cluster[0] == cluster[100] == cluster[101]
    if k == 3:
        assert all(len({cluster[u] for u in range(i, 30, 3)}) == 1 for i in range(3))


def test_no_rentals_no_clusters(spark):
    assert clusters.usage_clusters(_hourly(spark, [(1, 0, 0)])).count() == 0


def test_clusters_over_the_tables(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    profiles = {r.uid: np.array(r.profile) for r in clusters.usage_profiles(jobs.hourly_rentals(spark, tables)).collect()}
    _settled(jobs.station_usage_clusters(spark, tables).collect(), profiles)


def _ranks(edges, d=0.85):
    places = sorted({x for a, b, _ in edges for x in (a, b)})
    n = len(places)
    step = np.zeros((n, n))
    for a, b, t in edges:
        step[places.index(b), places.index(a)] += t
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(places, np.linalg.solve(np.eye(n) - d * step, np.full(n, (1 - d) / n)), strict=True))


@pytest.mark.parametrize("edges", [
    [(1, 2, 5), (2, 1, 3), (2, 2, 4), (3, 1, 1)],
    [(1, 2, 1), (2, 3, 2)],  # place 3 has no trips out
    [(1, 2, 5), (2, 1, 5), (3, 4, 1), (4, 5, 1), (5, 3, 9), (5, 5, 1)],  # two networks
])
def test_centrality_solves_its_equation(spark, edges):
    for factor in (1, 7):
        flows = spark.createDataFrame([(a, b, t * factor) for a, b, t in edges], "from_uid long, to_uid long, trips long")
        rows = network.station_centrality(flows).collect()
        assert {r.uid: r.centrality for r in rows} == pytest.approx(_ranks(edges), rel=1e-8)
        assert {r.uid: (r.trips_from, r.trips_to) for r in rows} == {u: tuple(factor * sum(e[2] for e in edges if e[i] == u) for i in (0, 1)) for u in _ranks(edges)}


def test_no_trips_no_centrality(spark):
    assert network.station_centrality(spark.createDataFrame([], "from_uid long, to_uid long, trips long")).count() == 0


def _errors(train, test, rows):
    """Squared errors of the forecast and of the station's mean by hour."""
    by_hour = train.groupby(["uid", "hour"]).rent_count.mean()
    whole = train.groupby("uid").rent_count.mean()
    known = rows[rows.uid.isin(whole.index)]
    simple = [by_hour.get((u, d.hour), whole[u]) for u, d in zip(known.uid, known["dt"], strict=True)]
    return ((known.rent_count - known.prediction) ** 2).mean(), ((known.rent_count - simple) ** 2).mean()


def test_forecast_beats_the_mean_by_hour(spark):
    rng = np.random.default_rng(6)
    # Made up: rentals depend on the hour, and on whether these two weeks are busy ones.
    rows = [(u, h, int(rng.poisson((1 + u) * (3 if h % 24 in (8, 17) else 1) * (1 + 2 * (h // 24 // 14 % 2))))) for u in range(6) for h in range(24 * 77)]
    rows += [(77, h, 2) for h in range(24 * 70 + 1, 24 * 72)]
    features = feat.station_features(_hourly(spark, rows))
    start = F.lit("2024-06-10").cast("timestamp")
    train, test = features.filter(F.col("dt") < start), features.filter(F.col("dt") > start)
    got = boosting.boosted_demand(train, test).toPandas()
    assert len(got) == test.count() and got.prediction.notna().all() and (got.uid == 77).any()
    ours, simple = _errors(train.toPandas(), test.toPandas(), got)
    assert ours < 0.9 * simple

    # Nothing after 24 hours before a row may change its forecast.
    later = _hourly(spark, [(u, h, n + 50 * (h > 24 * 73)) for u, h, n in rows])
    changed = feat.station_features(later).filter(F.col("dt") > start)
    other = boosting.boosted_demand(train, changed).toPandas().set_index(["uid", "dt"]).prediction
    same = got[got["dt"] <= datetime(2024, 6, 14)].set_index(["uid", "dt"]).prediction
    assert (other[same.index] - same).abs().max() < 1e-12
    assert boosting.boosted_demand(train.limit(0), test).filter("prediction IS NOT NULL").count() == 0


def test_forecast_over_the_tables(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    run = jobs.recommender(spark, tables)
    train, test = (run.rows(x).toPandas() for x in ("train", "test"))
    got = jobs.boosted_demand(spark, tables).toPandas()
    ours, simple = _errors(train, test, got)
    assert len(got) == len(test) and ours <= 1.05 * simple
