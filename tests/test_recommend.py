"""Recommendation thresholds and quality metrics."""

import math

from pyspark.sql import functions as F

from dockflow import jobs
from dockflow.operators import recommend


def test_recommendation_cases(spark):
    rows = [(1, 100.0, 60.0), (2, 100.0, 70.0), (3, 50.0, 25.0), (4, 50.0, 24.5), (5, 0.0, -30.0), (6, 0.0, 0.0)]
    daily = spark.createDataFrame(
        [(u, "2024-04-10", 0, g, l, g - l) for u, g, l in rows],
        "uid bigint, D string, rent_count bigint, global_prediction double, local_prediction double, unmet_demand double",
    )
    flagged = {r.uid: r for r in recommend.flagged_station_days(daily).collect()}
    assert [flagged[u].RECOMMENDATION for u in range(1, 7)] == [1, 0, 0, 1, 1, 0]
    assert flagged[4].pct == 26 / 50 and math.isinf(flagged[5].pct) and flagged[6].pct is None
    kept = sorted(r.uid for r in recommend.supply_recommendations(daily).collect())
    assert kept == [1, 4, 5]
    summary = recommend.recommendation_summary(recommend.flagged_station_days(daily)).collect()
    assert all(r.days == 1 for r in summary)


def test_metrics_ignore_constant_bias(spark):
    df = spark.createDataFrame(
        [(1, "d", y, y + 1.0, y * 1.0) for y in (1, 2, 3)],
        "uid bigint, D string, rent_count bigint, global_prediction double, local_prediction double",
    )
    ev = {r.model: r.value for r in recommend.explained_variance(df).collect()}
    mae = {r.model: r.value for r in recommend.mean_absolute_error(df).collect()}
    assert ev == {"global": 1.0, "local": 1.0}
    assert mae == {"global": 1.0, "local": 0.0}


def test_quality_report_has_eight_rows(spark):
    df = spark.createDataFrame(
        [(1, "2024-01-01", y, y + 1.0, 2.0) for y in (1, 2, 3)],
        "uid bigint, D string, rent_count bigint, global_prediction double, local_prediction double",
    )
    rep = recommend.quality_report(df, df).collect()
    assert len(rep) == 8
    daily = {(r.split, r.model): r.value for r in rep if r.grain == "daily"}
    assert daily[("train", "global")] == 1.0  # one day: var(y) = 0 and residual variance 0


def test_station_quality_and_hour_profile_by_hand(spark):
    from datetime import datetime

    # uid 1: errors 1, 1, -2 over two days; uid 2: constant and always right.
    rows = [(1, datetime(2024, 4, 8, 7), 3, 2.0, 3.0), (1, datetime(2024, 4, 8, 8), 5, 4.0, 5.0), (1, datetime(2024, 4, 15, 7), 1, 3.0, 1.0), (2, datetime(2024, 4, 9, 7), 2, 2.0, 2.5)]
    test = spark.createDataFrame(rows, "uid long, dt timestamp, rent_count long, global_prediction double, local_prediction double").withColumn("D", F.to_date("dt"))
    got = {(r.uid, r.grain, r.model): r for r in recommend.station_model_quality(test.limit(0), test).collect()}
    one = got[1, "hourly", "global"]
    assert (one.rows, round(one.mean_absolute_error, 9)) == (3, round(4 / 3, 9))
    assert abs(one.explained_variance - (1 - 2 / (8 / 3))) < 1e-9
    assert (got[1, "daily", "global"].rows, got[1, "daily", "global"].mean_absolute_error) == (2, 2.0)
    assert got[2, "hourly", "global"].explained_variance == 1.0 and got[1, "daily", "local"].explained_variance == 1.0
    profile = {(r.uid, r.dayofweek, r.hour): (r.hours, r.unmet_demand) for r in recommend.unmet_demand_by_hour(test).collect()}
    assert profile == {(1, 0, 7): (2, 0.5), (1, 0, 8): (1, -1.0), (2, 1, 7): (1, -0.5)}
    report = {(r.grain, r.model): r.value for r in recommend.quality_report(test.limit(0), test, "mean_absolute_error").collect()}
    assert report["hourly", "global"] == 1.0 and report["hourly", "local"] == 0.125


def _checked(flagged, stock):
    """The check in plain Python."""
    crawls = {(r.uid, r.D): r for r in stock}
    out = {}
    for threshold in recommend.CHECKED_THRESHOLDS:
        for picked in (True, False):
            days = [crawls[r.uid, r.D] for r in flagged if (r.uid, r.D) in crawls
                    and (round(r.unmet_demand, 6) > threshold and r.pct is not None and r.pct > 0.3) == picked]
            share = sum(d.empty_crawls for d in days) / sum(d.crawls for d in days) if days else None
            out[threshold, picked] = (len(days), share)
    return out


def test_recommendations_are_checked_against_stock(spark):
    inf = float("inf")
    days = [(1, 30.0, 0.5), (2, 25.0, 0.5), (3, 25.0000000001, 0.5), (4, 12.0, inf), (5, 40.0, 0.3), (6, 3.0, None), (7, 99.0, 0.9)]
    flagged = spark.createDataFrame([(u, "2024-04-10", m, p) for u, m, p in days], "uid long, D string, unmet_demand double, pct double")
    stock = spark.createDataFrame([(u, "2024-04-10", 144, 10 * u) for u in range(1, 7)], "uid long, D string, crawls long, empty_crawls long")
    got = {(r.threshold, r.picked): (r.station_days, r.empty_share) for r in recommend.recommendation_check(flagged, stock).collect()}
    assert got == _checked(flagged.collect(), stock.collect())
    assert got[25, True] == (1, 10 / 144) and got[10, True] == (4, 100 / 576)
    none = recommend.recommendation_check(flagged.limit(0), stock).collect()
    assert len(none) == 12 and {(r.station_days, r.empty_share) for r in none} == {(0, None)}


def test_check_over_the_tables(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = {(r.threshold, r.picked): (r.station_days, r.empty_share) for r in jobs.recommendation_check(spark, tables).collect()}
    assert got == _checked(jobs.flagged_station_days(spark, tables).collect(), jobs.empty_station_crawls(spark, tables).collect())
