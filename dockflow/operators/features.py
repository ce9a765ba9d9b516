"""Hourly features per station: calendar fields and lagged rental sums.

Windows are by time, never by row count: hours without a row simply add
nothing. Each sum is a range frame over the hour's epoch seconds inside one
window partitioned by station, so all of them share one shuffle and one
sort. A station's partition holds at most one row per hour of history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import calendar_columns, epoch_seconds

# The three lagged windows of the recent-history model, as (max_h, min_h).
DEFAULT_WINDOWS = ((48, 24), (25, 24), (168, 144))
FEATURE_COLUMNS = [
    "uid", "dt", "rent_count", "D", "month", "dayofweek", "hour", "weeknum",
    "rent_count_48_24", "rent_count_25_24", "rent_count_168_144",
]
SEASONAL_FEATURES = ["weeknum", "dayofweek", "hour"]
LOCAL_FEATURES = ["rent_count_48_24", "rent_count_25_24", "rent_count_168_144"]


def _station_time_window(key: str = "uid") -> Window:
    return Window.partitionBy(key).orderBy(epoch_seconds("dt"))


def trailing_sum_column(column: str = "rent_count", hours: int = 24) -> Column:
    """Sum of ``column`` over the time range ``(t - hours, t]`` of the station."""
    w = _station_time_window().rangeBetween(-hours * 3600 + 1, 0)
    return F.sum(column).over(w)


def offset_rolling_sum_column(max_h: int, min_h: int, column: str = "rent_count") -> Column:
    """Sum of ``column`` over ``(t - max_h, t - min_h]`` hours; 0 with no rows."""
    if max_h <= min_h:
        raise ValueError("max_h must exceed min_h")
    w = _station_time_window().rangeBetween(-max_h * 3600 + 1, -min_h * 3600)
    return F.coalesce(F.sum(column).over(w), F.lit(0).cast("bigint"))


def trailing_sum(hourly: DataFrame, hours: int = 24, column: str = "rent_count") -> DataFrame:
    return hourly.select("uid", "dt", column, trailing_sum_column(column, hours).alias("trailing_sum"))


def offset_rolling_sum(hourly: DataFrame, max_h: int = 48, min_h: int = 24, column: str = "rent_count") -> DataFrame:
    name = f"{column}_{max_h}_{min_h}"
    return hourly.select("uid", "dt", column, offset_rolling_sum_column(max_h, min_h, column).alias(name))


def calendar_features(hourly: DataFrame) -> DataFrame:
    """Hourly rows with ``D``, ``month``, ``dayofweek`` (Monday 0), ``hour`` and ISO ``weeknum``."""
    return hourly.select("uid", "dt", "rent_count", *[c.alias(n) for n, c in calendar_columns("dt").items()])


def station_features(
    hourly: DataFrame,
    windows: Sequence[tuple[int, int]] = DEFAULT_WINDOWS,
    column: str = "rent_count",
) -> DataFrame:
    """The model input: calendar fields plus one lagged sum per window.

    ``hourly`` must be unique per ``(uid, dt)``. No feature looks at the most
    recent ``min(min_h)`` hours.
    """
    lagged = {f"{column}_{a}_{b}": offset_rolling_sum_column(a, b, column) for a, b in windows}
    cal = calendar_columns("dt")
    return hourly.select(
        "uid", "dt", column, *[c.alias(n) for n, c in cal.items()], *[c.alias(n) for n, c in lagged.items()]
    )


def time_split(features: DataFrame, train_before: str, test_after: str, test_before: str) -> DataFrame:
    """Tag rows ``train`` (``dt < train_before``) or ``test`` (strictly between the test bounds).

    Bounds are strict, so a row exactly at a bound is in neither split and is
    dropped, as are rows outside both periods. Features must be computed on
    all hours before splitting, so that test rows see their full history.
    """
    a, b, c = (F.to_timestamp(F.lit(x)) for x in (train_before, test_after, test_before))
    split = F.when(F.col("dt") < a, F.lit("train")).when((F.col("dt") > b) & (F.col("dt") < c), F.lit("test"))
    return features.withColumn("split", split).filter(F.col("split").isNotNull())


def split_rows(features: DataFrame, split: str, train_before: str, test_after: str, test_before: str) -> DataFrame:
    """Rows of one split, selected with plain ``dt`` comparisons so the bounds
    reach the Parquet scan of a stored feature table as pushed filters."""
    dt = F.col("dt")
    if split == "train":
        return features.filter(dt < F.to_timestamp(F.lit(train_before)))
    if split == "test":
        return features.filter((dt > F.to_timestamp(F.lit(test_after))) & (dt < F.to_timestamp(F.lit(test_before))))
    raise ValueError(f"split must be 'train' or 'test', not {split!r}")


def drop_incomplete(features: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Rows whose feature columns are all non-null."""
    return features.na.drop("any", subset=list(columns))


def warmup_filter(features: DataFrame, hours: int = 168) -> DataFrame:
    """Drop each station's first ``hours`` of rows, whose lagged sums lack history."""
    first = F.min("dt").over(Window.partitionBy("uid"))
    keep = epoch_seconds("dt") - epoch_seconds(first) >= hours * 3600
    return features.withColumn("_keep", keep).filter("_keep").drop("_keep")
