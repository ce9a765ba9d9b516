"""Time-range features with missing hours, calendar fields, splits."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from dockflow.operators import features as feat


def _hourly(spark, hours_counts, start="2024-01-01 00:00:00"):
    t0 = datetime.fromisoformat(start)
    rows = [(t0 + timedelta(hours=h), 7, c) for h, c in hours_counts]
    return spark.createDataFrame(rows, "dt timestamp, uid bigint, rent_count bigint")


def test_offset_windows_skip_missing_hours(spark):
    h = _hourly(spark, [(0, 1), (1, 2), (24, 4), (25, 8), (48, 16), (50, 32)])
    got = feat.station_features(h).orderBy("dt").toPandas()
    assert got["rent_count_25_24"].tolist() == [0, 0, 1, 2, 4, 0]
    assert got["rent_count_48_24"].tolist() == [0, 0, 1, 3, 6, 12]
    trailing = feat.trailing_sum(h, 24).orderBy("dt").toPandas()["trailing_sum"].tolist()
    assert trailing == [1, 3, 6, 12, 24, 48]


def test_calendar_of_new_year_2021(spark):
    h = _hourly(spark, [(0, 1)], start="2021-01-01 05:00:00")
    row = feat.calendar_features(h).first()
    assert (row.dayofweek, row.weeknum, row.hour, row.month) == (4, 53, 5, 1)


def test_features_ignore_last_24_hours(spark):
    base = [(h, (h * 7) % 5) for h in range(0, 200)]
    changed = [(h, c + (100 if h >= 150 else 0)) for h, c in base]
    a = feat.station_features(_hourly(spark, base)).filter(F.col("dt") <= datetime(2024, 1, 7, 6)).toPandas()
    b = feat.station_features(_hourly(spark, changed)).filter(F.col("dt") <= datetime(2024, 1, 7, 6)).toPandas()
    cols = list(feat.LOCAL_FEATURES)
    # Hours up to 150 + 23 see no changed hour in their lagged windows.
    lim = datetime(2024, 1, 1) + timedelta(hours=173)
    assert a[a.dt <= lim][cols].equals(b[b.dt <= lim][cols])


def test_split_bounds_are_strict(spark):
    h = _hourly(spark, [(0, 1), (24, 1), (48, 1), (72, 1)])
    f = feat.station_features(h)
    out = feat.time_split(f, "2024-01-02 00:00:00", "2024-01-02 00:00:00", "2024-01-04 00:00:00").toPandas()
    assert dict(zip(out.dt.dt.strftime("%Y-%m-%d %H:%M:%S"), out.split)) == {"2024-01-01 00:00:00": "train", "2024-01-03 00:00:00": "test"}


def test_warmup_drops_first_week(spark):
    h = _hourly(spark, [(0, 1), (167, 1), (168, 1), (200, 1)])
    out = feat.warmup_filter(feat.station_features(h)).toPandas()
    assert len(out) == 2
