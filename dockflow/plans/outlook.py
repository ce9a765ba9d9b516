"""Plans and checks built on the two station models: predictions for stations
without a model, tomorrow's supply, and a backtest week by week."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import signed_ratio
from dockflow.operators import features as feat
from dockflow.operators import models, recommend

#: The station id under which the network-wide fallback models are fitted.
NETWORK = -1


def fit_fallback(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One tree and one linear model for all stations together. Both are fitted
    from sums per calendar value, so the network is no larger a group than a
    station."""
    everywhere = train.withColumn("uid", F.lit(NETWORK).cast("long"))
    return models.fit_seasonal_tree(everywhere), models.fit_local_linear(everywhere)


def predictions_with_fallback(test: DataFrame, tree: DataFrame, linear: DataFrame, fallback: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Both predictions for every test row: from the station's own models where
    it has them, else from the network's, which are always shown as well."""
    names = {"global_prediction": "fallback_global", "local_prediction": "fallback_local"}
    rows = test.select("uid", "dt", "rent_count", *feat.FEATURE_COLUMNS)
    # Without any training row there is no fallback either, and the row stays.
    network = [m.drop("uid").withColumn("_network", F.lit(True)) for m in fallback]
    general = rows.withColumn("_network", F.lit(True)).join(F.broadcast(network[0].select("_network", "tree_feature", "tree_threshold", "tree_value")), "_network", "left")
    general = general.join(F.broadcast(network[1].drop("train_rows")), "_network", "left")
    general = general.select(*rows.columns, models.tree_prediction().alias("fallback_global"), models.linear_prediction().alias("fallback_local"))
    own = models.score_with_models(rows, tree, linear).select("uid", "dt", *names)
    both = general.join(own.withColumn("own_model", F.lit(True)), ["uid", "dt"], "left")
    has_own = F.coalesce("own_model", F.lit(False))
    chosen = [F.when(has_own, F.col(p)).otherwise(F.col(f)).alias(p) for p, f in names.items()]
    return both.select("uid", "dt", "rent_count", has_own.alias("own_model"), *chosen, *names.values())


def next_day_supply(
    hourly: DataFrame,
    tree: DataFrame,
    linear: DataFrame,
    count_threshold: float = recommend.DEFAULT_COUNT_THRESHOLD,
    pct_threshold: float = recommend.DEFAULT_PCT_THRESHOLD,
) -> DataFrame:
    """Bikes to add tomorrow at every station seen on the last day.

    ``tree`` and ``linear`` are the stored models learnt from all history. The
    coming day's features only look back a day or more, so they are known; its
    rows are added to the history without rentals.
    """
    last = hourly.agg(F.max(F.to_date("dt"))).first()[0]
    if last is None:
        last = datetime(1970, 1, 1).date()
    day = F.date_add(F.lit(last), 1)
    hours = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.timestamp_add("HOUR", h, day.cast("timestamp")))
    seen = hourly.filter(F.to_date("dt") == F.lit(last)).select("uid").distinct()
    coming = seen.select(F.explode(hours).alias("dt"), "uid", F.lit(0).cast("long").alias("rent_count"))
    rows = feat.station_features(hourly.select("dt", "uid", "rent_count").unionByName(coming))
    scored = models.score_with_models(rows.filter(F.col("D") == day), tree, linear)
    sums = [F.round(F.sum(c), 6).alias(c) for c in ("global_prediction", "local_prediction")]
    unmet = F.round(F.sum(F.col("global_prediction") - F.col("local_prediction")), 6)
    daily = scored.groupBy("uid", "D").agg(*sums, unmet.alias("unmet_demand"))
    need = F.ceil("unmet_demand")
    daily = daily.withColumn("pct", signed_ratio(need.cast("double"), F.ceil("global_prediction").cast("double")))
    wanted = (F.col("unmet_demand") > count_threshold) & F.coalesce(F.col("pct") > pct_threshold, F.lit(False))
    return daily.withColumn("bikes_to_add", F.when(wanted, need).otherwise(0).cast("long"))


def backtest_weeks(features: DataFrame) -> list[datetime]:
    """Every Monday that has feature rows before it and rows after 00:00 in
    its week. The result has one entry per week of the table."""
    monday = F.to_date(F.date_trunc("week", "dt"))
    weeks = features.groupBy(monday.alias("monday")).agg(F.min("dt").alias("first"), F.max(F.col("dt") > F.date_trunc("week", "dt")).alias("tested"))
    rows = weeks.select("monday", "tested", (F.min("first").over(Window.orderBy("monday")) < F.col("monday").cast("timestamp")).alias("known"))
    found = rows.filter("tested AND known").select(F.date_format("monday", "yyyy-MM-dd")).orderBy("monday").collect()
    return [datetime.fromisoformat(r[0]) for r in found]


def week_rows(features: DataFrame, monday: datetime) -> tuple[DataFrame, DataFrame]:
    """Rows to learn from, before ``monday`` 00:00, and rows of the week after
    it. As in every time split, the row at the bound itself is in neither."""
    start, end = (F.to_timestamp(F.lit(f"{day:%Y-%m-%d}")) for day in (monday, monday + timedelta(days=7)))
    return features.filter(F.col("dt") < start), features.filter((F.col("dt") > start) & (F.col("dt") < end))


def week_quality(test: DataFrame, tree: DataFrame, linear: DataFrame, monday: datetime) -> DataFrame:
    """Both stored models' quality on the rows of one week."""
    scored = models.score_with_models(test, tree, linear)
    found = recommend.by_grain(scored.limit(0), scored).groupBy("grain", "model")
    measures = [F.count("*").alias("rows"), *(metric().alias(name) for name, metric in recommend.METRICS.items())]
    return found.agg(*measures).select(F.to_date(F.lit(f"{monday:%Y-%m-%d}")).alias("week_start"), "*")
