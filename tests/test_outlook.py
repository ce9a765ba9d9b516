"""Plans built on the station models keep to the models' own predictions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dockflow import jobs
from dockflow.operators import features as feat
from dockflow.operators import models
from dockflow.plans import outlook


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_own_models_come_first(spark, tables):
    own = {(r.uid, r.dt): (r.global_prediction, r.local_prediction) for r in jobs.hourly_predictions(spark, tables).collect()}
    rows = jobs.predictions_with_fallback(spark, tables).collect()
    assert {(r.uid, r.dt): (r.global_prediction, r.local_prediction) for r in rows if r.own_model} == own


def _features(spark, uids, hours, rent=lambda u, h: (h * u) % 5):
    rows = [(datetime(2024, 4, 1 + h // 24, h % 24), u, rent(u, h)) for u in uids for h in hours]
    return spark.createDataFrame(rows, "dt timestamp, uid long, rent_count long")


def test_stations_without_rows_to_learn_from_use_the_network(spark):
    train = feat.station_features(_features(spark, [1, 2], range(96)))
    test = feat.station_features(_features(spark, [1, 3], range(96, 120)))
    tree, linear = models.fit_seasonal_tree(train), models.fit_local_linear(train)
    rows = outlook.predictions_with_fallback(test, tree, linear, outlook.fit_fallback(train)).collect()
    assert len(rows) == 48 and {r.uid for r in rows if not r.own_model} == {3}
    assert all(r.global_prediction == r.fallback_global is not None for r in rows if r.uid == 3)
    none = train.limit(0)
    alone = outlook.predictions_with_fallback(test, tree.limit(0), linear.limit(0), outlook.fit_fallback(none)).collect()
    assert len(alone) == 48 and all(r.global_prediction is None and r.fallback_local is None for r in alone)


def _models(features):
    return models.fit_seasonal_tree(features), models.fit_local_linear(features)


def test_supply_plan_covers_the_stations_of_the_last_day(spark):
    # Station 1 rents 4 bikes every hour; station 2 was last seen a day earlier.
    hourly = _features(spark, [1], range(120), lambda u, h: 4).unionByName(_features(spark, [2], range(96)))
    fitted = _models(feat.station_features(hourly))
    row, = outlook.next_day_supply(hourly, *fitted).collect()
    assert (row.uid, row.D, row.global_prediction, row.local_prediction, row.bikes_to_add) == (1, date(2024, 4, 6), 96.0, 96.0, 0)
    assert outlook.next_day_supply(hourly, *fitted, -1, -1).first().bikes_to_add == 0


def _week(features, monday):
    train, test = outlook.week_rows(features, monday)
    return outlook.week_quality(test, *_models(train), monday).collect()


def test_later_rows_do_not_change_a_week(spark):
    hourly = _features(spark, [1, 2], range(0, 28 * 24, 5))
    whole = feat.station_features(hourly)
    weeks = outlook.backtest_weeks(whole)
    assert [w.day for w in weeks] == [8, 15, 22]
    short = feat.station_features(hourly.filter(F.col("dt") < "2024-04-15"))
    one, other = (sorted(map(str, _week(x, weeks[0]))) for x in (whole, short))
    assert one == other and len(one) == 4


def test_the_hour_at_a_bound_is_not_tested(spark):
    whole = feat.station_features(_features(spark, [1], range(21 * 24)))
    assert max(r.rows for r in _week(whole, outlook.backtest_weeks(whole)[0])) == 7 * 24 - 1


def test_a_week_with_only_its_first_hour_is_left_out(spark):
    whole = feat.station_features(_features(spark, [1], range(7 * 24 + 1)))
    assert outlook.backtest_weeks(whole) == []


def test_next_day_and_backtest_over_the_tables(spark, tables):
    plan = jobs.next_day_supply(spark, tables).collect()
    assert plan and len({r.D for r in plan}) == 1 and all(r.bikes_to_add >= 0 for r in plan)
    weeks = jobs.rolling_backtest(spark, tables).collect()
    assert len(weeks) == 4 * len({r.week_start for r in weeks})
