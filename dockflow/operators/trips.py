"""Stays, trips and dwell times over one crawl clock for the whole table.

All three are built from the sparse positions of
:func:`dockflow.operators.positions.listed_positions` (``scope="table"``):
only listed bikes are shuffled, once, by bike; unlisted crawls are inferred
from the clock's neighbours instead of being materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import epoch_seconds
from dockflow.operators.positions import NOT_DOCKED, listed_positions


def bike_stays(snap: DataFrame) -> DataFrame:
    """Maximal runs of consecutive positions of a bike at one place.

    A listed position starts a new stay unless the bike's previous position
    (the previous listing at the same crawl, or its listing at the clock's
    previous crawl) is the same place. One row per stay: ``bike, uid,
    from_dt, to_dt, crawls``.
    """
    pos = listed_positions(snap, "table")
    prev_uid = (
        F.when(F.col("lag_dt") == F.col("dt"), F.col("lag_uid"))
        .when(F.col("lag_dt") == F.col("prev_dt"), F.col("lag_uid"))
        .otherwise(F.lit(NOT_DOCKED))
    )
    starts = pos.withColumn("_start", F.when(prev_uid == F.col("uid"), 0).otherwise(1))
    w = Window.partitionBy("bike").orderBy("dt", "uid").rowsBetween(Window.unboundedPreceding, 0)
    runs = starts.withColumn("_run", F.sum("_start").over(w))
    return runs.groupBy("bike", "_run").agg(
        F.first("uid").alias("uid"),
        F.min("dt").alias("from_dt"),
        F.max("dt").alias("to_dt"),
        F.count("*").alias("crawls"),
    ).select("bike", "uid", "from_dt", "to_dt", "crawls")


def bike_dwell_times(stays: DataFrame) -> DataFrame:
    """Per place: number of stays and mean and maximum stay length in minutes."""
    minutes = (epoch_seconds("to_dt") - epoch_seconds("from_dt")) / 60.0
    return stays.groupBy("uid").agg(
        F.count("*").alias("stays"), F.avg(minutes).alias("mean_minutes"), F.max(minutes).alias("max_minutes")
    )


def station_flows(snap: DataFrame) -> DataFrame:
    """Origin-destination counts of bike moves with the lower-median duration.

    A trip leaves place A at a position whose next position is not A, and
    ends at the bike's next listed position (the same place after an absence
    counts as A to A); a trip with no later listing is not counted.

    The median is exact and skew-safe: trips are first counted per
    ``(from, to, minutes)``, so a busy pair shuffles one row per distinct
    duration, not one row per trip.
    """
    pos = listed_positions(snap, "table")
    trips = pos.filter(
        F.col("next_uid").isNotNull() & (F.col("next_uid") != F.col("uid")) & F.col("lead_dt").isNotNull()
    ).select(
        F.col("uid").alias("from_uid"),
        F.col("lead_uid").alias("to_uid"),
        ((epoch_seconds("lead_dt") - epoch_seconds("dt")) / 60.0).alias("minutes"),
    )
    hist = trips.groupBy("from_uid", "to_uid", "minutes").agg(F.count("*").alias("n"))
    w = Window.partitionBy("from_uid", "to_uid")
    ranked = hist.withColumns(
        {
            "_cum": F.sum("n").over(w.orderBy("minutes").rowsBetween(Window.unboundedPreceding, 0)),
            "trips": F.sum("n").over(w),
        }
    )
    return (
        ranked.filter(F.col("_cum") >= F.ceil(F.col("trips") / 2))
        .groupBy("from_uid", "to_uid")
        .agg(F.first("trips").alias("trips"), F.min("minutes").alias("median_minutes"))
    )
