"""Hourly rentals per station and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import lists_no_bikes, lists_valid_bike
from dockflow.operators.positions import departures, hourly_departures, materialized_clock


def hourly_rentals(snap: DataFrame, scope: str = "month", clock: DataFrame | None = None) -> DataFrame:
    """Inferred rentals per station and hour: ``dt`` (hour start), ``uid``, ``rent_count``.

    Every station-hour in which the station was seen on the clock (listing a
    valid bike or listing none) gets a row, so quiet hours count zero. A place
    listing only junk tokens gets no row; hours without a crawl get none; the
    pseudo-place ``-1`` never rents and gets no rows.

    The aggregation is partial on the map side, so the shared free-parking
    zone (many rows per crawl) never concentrates in one task.
    """
    return hourly_departures(snap, scope, clock).select("dt", "uid", F.col("count").alias("rent_count"))


def daily_rentals(hourly: DataFrame) -> DataFrame:
    """Daily totals per station: ``uid, D, rent_count, hours``."""
    return hourly.groupBy("uid", F.to_date("dt").alias("D")).agg(
        F.sum("rent_count").alias("rent_count"), F.count("*").alias("hours")
    )


def hourly_rent_profile(hourly: DataFrame) -> DataFrame:
    """Mean hourly rentals per station, weekday (Monday 0) and hour of day."""
    return hourly.groupBy("uid", F.weekday("dt").alias("dayofweek"), F.hour("dt").alias("hour")).agg(
        F.count("*").alias("hours"), F.avg("rent_count").alias("mean_rent_count")
    )


def rental_quantiles(hourly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hourly rentals per station.

    ``percentile_approx`` keeps a bounded sketch per station, so a station
    with a very long history costs no more memory than a short one; its rank
    error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("rent_count", [0.5, 0.9], accuracy)
    return hourly.groupBy("uid").agg(F.count("*").alias("hours"), q.alias("q")).select(
        "uid", "hours", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def daily_top_stations(hourly: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stations with the most rentals each day (ties by station id).

    A top-k report: ranking is per day, so a task holds one day's stations.
    """
    daily = daily_rentals(hourly)
    w = Window.partitionBy("D").orderBy(F.desc("rent_count"), "uid")
    return daily.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "D", "rank", "uid", "rent_count"
    )


def lost_rentals(snap: DataFrame) -> DataFrame:
    """Rentals that each place missed while it stood empty, by weekday (Monday
    0) and hour: its rentals per hour with bikes, times its hours without.

    A crawl's state lasts until the next crawl of the month. A place that
    lists only junk tokens is neither stocked nor empty. Times are summed as
    whole microseconds, so the result doesn't depend on the order of rows.
    """
    clock = materialized_clock(snap)
    crawls = snap.groupBy("uid", "dt").agg(
        F.bool_or(lists_valid_bike("bike_numbers")).alias("stocked"), F.bool_or(lists_no_bikes("bike_numbers")).alias("none")
    )
    lasts = F.coalesce(F.unix_micros(F.col("next_dt").cast("timestamp")) - F.unix_micros(F.col("dt").cast("timestamp")), F.lit(0))
    when = ["uid", F.weekday("dt").alias("dayofweek"), F.hour("dt").alias("hour")]
    zero, one = (F.lit(n).cast("bigint") for n in (0, 1))
    states = crawls.filter("stocked OR none").join(clock, "dt").select(
        *when, F.when(F.col("stocked"), lasts).otherwise(zero).alias("with"), F.when(F.col("stocked"), zero).otherwise(lasts).alias("without"), zero.alias("rented")
    )
    rented = departures(snap, clock=clock).select(*when, zero.alias("with"), zero.alias("without"), one.alias("rented"))
    sums = states.unionByName(rented).groupBy("uid", "dayofweek", "hour").agg(
        (F.sum("with") / 3.6e9).alias("stocked_hours"), (F.sum("without") / 3.6e9).alias("empty_hours"), F.sum("rented").alias("rentals")
    )
    lost = F.when(F.col("stocked_hours") > 0, F.col("rentals") / F.col("stocked_hours") * F.col("empty_hours"))
    return sums.withColumn("lost_rentals", lost)
