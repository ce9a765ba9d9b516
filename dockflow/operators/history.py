"""What changed over time: versions of stations, and distinct bikes by period
from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import plain_double
from dockflow.operators.positions import listed_bikes
from dockflow.operators.supply import STATION
from dockflow.plans.store import read_stored, write_table

#: Size of the daily sketches (2**14 registers): estimates are off by 0.8 % on average.
SKETCH_BITS = 14


def station_versions(raw: DataFrame) -> DataFrame:
    """``uid, valid_from, valid_to, name, bike_racks``: a row each time that a
    station's name or rack count differs from the crawl before. Case and outer
    white space of the name don't matter; rows without a plain rack count
    don't either. The current version has no end."""
    racks = plain_double("bike_racks")
    known = raw.filter((F.col("place_type") == STATION) & racks.isNotNull())
    crawls = known.groupBy("uid", "dt").agg(F.min(F.struct("name", racks.alias("racks"))).alias("v")).select("uid", "dt", "v.*")
    now = F.struct(F.lower(F.regexp_replace("name", r"^\s+|\s+$", "")).alias("name"), F.col("racks"))
    in_order = Window.partitionBy("uid").orderBy("dt")
    starts = crawls.withColumn("now", now).withColumn("before", F.lag("now").over(in_order)).filter(~F.col("now").eqNullSafe(F.col("before")))
    return starts.select("uid", F.col("dt").alias("valid_from"), F.lead("dt").over(in_order).alias("valid_to"), "name", F.col("racks").alias("bike_racks"))


def rentals_by_version(versions: DataFrame, rentals: DataFrame) -> DataFrame:
    """Add each version's number of ``rentals (dt, uid)``.

    Rentals are counted per crawl first. Counts and version starts are then
    sorted together, and each count goes to the last start before it.
    """
    counts = rentals.groupBy("uid", "dt").agg(F.count("*").alias("n")).join(versions.select("uid").distinct(), "uid", "left_semi")
    starts = versions.select("uid", F.col("valid_from").alias("dt"), F.lit(0).cast("long").alias("n"), F.col("valid_from"))
    rows = counts.withColumn("valid_from", F.lit(None).cast(versions.schema["valid_from"].dataType)).unionByName(starts)
    so_far = Window.partitionBy("uid").orderBy("dt", F.col("valid_from").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    owned = rows.withColumn("valid_from", F.last("valid_from", ignorenulls=True).over(so_far)).filter("valid_from IS NOT NULL")
    return versions.join(owned.groupBy("uid", "valid_from").agg(F.sum("n").alias("rentals")), ["uid", "valid_from"]).select(*versions.columns, "rentals")


def store_daily_bikes(snap: DataFrame, path: str) -> None:
    """Store a sketch of the distinct bikes per place and day. Only days with
    rows in ``snap`` are replaced, so a new day, or an old one read again in
    whole after late crawls, leaves all others alone."""
    daily = listed_bikes(snap).groupBy(F.date_format("dt", "yyyy-MM-dd").alias("day"), "uid").agg(F.hll_sketch_agg("bike", F.lit(SKETCH_BITS)).alias("bikes"))
    write_table(daily, path, ["day"], replace="partitions")


def distinct_bikes_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Distinct bikes per place, and for all places together (null ``uid``),
    by week and month. Only the stored daily sketches are read."""
    daily = read_stored(spark, path, schema="uid bigint, bikes binary, day string").withColumn("day", F.to_date("day"))
    periods = F.array(*(F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "day")).alias("start")) for p in ("week", "month")))
    rows = daily.select("uid", "day", "bikes", F.explode(periods).alias("p")).select("uid", "day", "bikes", "p.*")
    measures = [F.hll_sketch_estimate(F.hll_union_agg("bikes")).cast("double").alias("bikes_approx"), F.count_distinct("day").alias("days")]
    own = rows.groupBy("uid", "period", "start").agg(*measures)
    network = rows.groupBy("period", "start").agg(*measures).withColumn("uid", F.lit(None).cast("bigint"))
    return own.unionByName(network).select("uid", "period", "start", "bikes_approx", "days")
