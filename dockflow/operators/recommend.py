"""Daily unmet demand, recommendations and model quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import signed_ratio

PREDICTION_COLUMNS = ("rent_count", "global_prediction", "local_prediction")
DEFAULT_COUNT_THRESHOLD = 25.0
DEFAULT_PCT_THRESHOLD = 0.3
#: Numbers of missing bikes at which recommendations are checked.
CHECKED_THRESHOLDS = (0, 5, 10, 15, 20, 25)


def daily_predictions(hourly: DataFrame, columns: Sequence[str] = PREDICTION_COLUMNS) -> DataFrame:
    """Sum the chosen columns per station-day; add signed ``unmet_demand``.

    An all-null sum is 0. ``unmet_demand`` (seasonal minus recent-history
    prediction) is added only when both prediction columns are summed.
    """
    sums = [F.coalesce(F.sum(c), F.lit(0).cast(hourly.schema[c].dataType)).alias(c) for c in columns]
    daily = hourly.groupBy("uid", "D").agg(*sums)
    if "global_prediction" in columns and "local_prediction" in columns:
        daily = daily.withColumn("unmet_demand", F.col("global_prediction") - F.col("local_prediction"))
    return daily


def _pct() -> F.Column:
    return signed_ratio(F.ceil("unmet_demand").cast("double"), F.ceil("global_prediction").cast("double"))


def _qualifies(count_threshold: float, pct_threshold: float) -> F.Column:
    return (F.col("unmet_demand") > count_threshold) & F.coalesce(F.col("pct") > pct_threshold, F.lit(False))


def supply_recommendations(
    daily: DataFrame,
    count_threshold: float = DEFAULT_COUNT_THRESHOLD,
    pct_threshold: float = DEFAULT_PCT_THRESHOLD,
) -> DataFrame:
    """Station-days whose unmet demand exceeds both thresholds, with ``pct``.

    ``pct = ceil(unmet) / ceil(global)``; ``x/0`` is signed infinity and
    ``0/0`` null, which never qualifies. The count test uses the unrounded
    unmet demand. Both tests are strict.
    """
    return daily.withColumn("pct", _pct()).filter(_qualifies(count_threshold, pct_threshold))


def flagged_station_days(
    daily: DataFrame,
    count_threshold: float = DEFAULT_COUNT_THRESHOLD,
    pct_threshold: float = DEFAULT_PCT_THRESHOLD,
) -> DataFrame:
    """Every station-day with ``pct`` and ``RECOMMENDATION`` 1 or 0."""
    with_pct = daily.withColumn("pct", _pct())
    return with_pct.withColumn(
        "RECOMMENDATION", F.when(_qualifies(count_threshold, pct_threshold), 1).otherwise(0).cast("int")
    )


def recommendation_summary(flagged: DataFrame) -> DataFrame:
    """Per station: days scored, days flagged and unmet demand on flagged days."""
    on = F.col("RECOMMENDATION") == 1
    return flagged.groupBy("uid").agg(
        F.count("*").alias("days"),
        F.sum(on.cast("bigint")).alias("flagged_days"),
        F.coalesce(F.sum(F.when(on, F.col("unmet_demand"))), F.lit(0.0)).alias("flagged_unmet"),
    )


def recommendation_check(
    flagged: DataFrame,
    stock: DataFrame,
    count_thresholds: Sequence[int] = CHECKED_THRESHOLDS,
    pct_threshold: float = DEFAULT_PCT_THRESHOLD,
) -> DataFrame:
    """Whether station-days picked for more bikes ran empty more often than the
    others, at several thresholds of missing bikes.

    ``stock`` has ``crawls`` and ``empty_crawls`` per station and day; days
    that it lacks are left out. Every threshold gives two rows, also where
    nothing is picked. All are counted in one aggregation.
    """
    days = flagged.join(stock.select("uid", "D", "crawls", "empty_crawls"), ["uid", "D"])
    missing = F.round("unmet_demand", 6)
    groups = []
    for threshold in count_thresholds:
        picked = F.coalesce((missing > threshold) & (F.col("pct") > pct_threshold), F.lit(False))
        for value, inside in ((True, picked), (False, ~picked)):
            share = F.try_divide(F.sum(F.when(inside, F.col("empty_crawls"))), F.sum(F.when(inside, F.col("crawls"))))
            groups.append(F.struct(
                F.lit(threshold).alias("threshold"), F.lit(value).alias("picked"), F.count_if(inside).alias("station_days"), share.alias("empty_share")
            ))
    return days.agg(F.array(*groups).alias("groups")).select(F.inline("groups"))


def station_day_series(hourly: DataFrame, uid: int, day: str) -> DataFrame:
    """One station's hourly actual and predicted rentals for one day, by hour."""
    return (
        hourly.filter((F.col("uid") == uid) & (F.col("D") == F.to_date(F.lit(day))))
        .select("dt", "rent_count", "global_prediction", "local_prediction")
        .orderBy("dt")
    )


# Quality metrics -------------------------------------------------------------

MODELS = {"global": "global_prediction", "local": "local_prediction"}


def _long(df: DataFrame, target: str = "rent_count") -> DataFrame:
    """One row per scored row and model: ``model, y, p``."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).cast("double").alias("p")) for m, c in MODELS.items()])
    )
    return df.select(F.col(target).cast("double").alias("y"), stacked.alias("s")).select("s.model", "y", "s.p")


def explained_variance_value(y: str = "y", p: str = "p") -> F.Column:
    """``1 - var(y - p) / var(y)`` (population), 1 or 0 when ``var(y)`` is 0."""
    vy = F.var_pop(y)
    vr = F.var_pop(F.col(y) - F.col(p))
    return F.when(vy == 0, F.when(vr == 0, 1.0).otherwise(0.0)).otherwise(1 - vr / vy)


def explained_variance(scored: DataFrame) -> DataFrame:
    """Pooled explained variance per model (``model, value``)."""
    return _long(scored).groupBy("model").agg(explained_variance_value().alias("value"))


def mean_absolute_error(scored: DataFrame) -> DataFrame:
    """Pooled mean absolute error per model (``model, value``)."""
    return _long(scored).groupBy("model").agg(F.avg(F.abs(F.col("y") - F.col("p"))).alias("value"))


def mean_absolute_error_value(y: str = "y", p: str = "p") -> F.Column:
    return F.avg(F.abs(F.col(y) - F.col(p)))


#: Metrics that a quality report can show, by name.
METRICS = {"explained_variance": explained_variance_value, "mean_absolute_error": mean_absolute_error_value}


def by_grain(scored_train: DataFrame, scored_test: DataFrame) -> DataFrame:
    """Actual and predicted rentals per hour and per day: ``uid, grain, split,
    model, y, p``."""
    scored = scored_train.withColumn("split", F.lit("train")).unionByName(scored_test.withColumn("split", F.lit("test")))
    hourly = scored.select("uid", "D", "split", "rent_count", *MODELS.values())
    daily = hourly.groupBy("uid", "D", "split").agg(*(F.sum(c).alias(c) for c in ("rent_count", *MODELS.values())))
    both = hourly.withColumn("grain", F.lit("hourly")).unionByName(daily.withColumn("grain", F.lit("daily")))
    models = F.explode(F.array(*(F.struct(F.lit(m).alias("model"), F.col(c).cast("double").alias("p")) for m, c in MODELS.items())))
    rows = both.select("uid", "grain", "split", F.col("rent_count").cast("double").alias("y"), models.alias("s"))
    return rows.select("uid", "grain", "split", "s.model", "y", "s.p")


def quality_report(scored_train: DataFrame, scored_test: DataFrame, metric: str = "explained_variance") -> DataFrame:
    """A metric per grain (hourly, daily), split and model: eight rows."""
    rows = by_grain(scored_train, scored_test)
    return rows.groupBy("grain", "split", "model").agg(METRICS[metric]().alias("value"))


def station_model_quality(scored_train: DataFrame, scored_test: DataFrame) -> DataFrame:
    """Both metrics per station, grain, split and model, with the number of
    hours or days they rest on: at which stations the models can be trusted."""
    spread, missed = F.var_pop("y"), F.var_pop(F.col("y") - F.col("p"))
    explained = F.when(spread == 0, F.when(missed < 1e-9, 1.0).otherwise(0.0)).otherwise(1 - missed / spread)
    return by_grain(scored_train, scored_test).groupBy("uid", "grain", "split", "model").agg(
        F.count("*").alias("rows"), explained.alias("explained_variance"), mean_absolute_error_value().alias("mean_absolute_error")
    )


def unmet_demand_by_hour(hourly: DataFrame) -> DataFrame:
    """Mean signed unmet demand per station, weekday (0 Monday) and hour, over
    all scored hours: when in the week the extra bikes are needed."""
    unmet = F.col("global_prediction") - F.col("local_prediction")
    return hourly.groupBy("uid", F.weekday("dt").alias("dayofweek"), F.hour("dt").alias("hour")).agg(
        F.count("*").alias("hours"), F.avg(unmet).alias("unmet_demand")
    )
