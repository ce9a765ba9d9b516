"""Data-quality reports, rosters and availability over the snapshot export.

Jobs that must see values exactly as stored (text counts, joined bike lists)
take the raw export of :func:`dockflow.sources.snapshots.read_raw_snapshots`;
the others take typed snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import (
    PLAIN_DECIMAL,
    bike_id,
    epoch_seconds,
    hour_start,
    month_key,
    plain_double,
    row_digest,
    split_bikes,
)
from dockflow.operators.positions import linked_times, listed_bikes
from dockflow.sources.snapshots import SNAPSHOT_COLUMNS

COUNT_COLUMNS = ("bikes", "bike_racks", "free_racks")


def dedupe_snapshots(raw: DataFrame) -> DataFrame:
    """Distinct raw rows (nulls equal, text exact) with their number of ``copies``.

    Copies are rare, so rows are sent to their place and crawl as they are read,
    instead of being gathered in memory first to look for copies in one file.
    """
    return raw.repartition("uid", "dt").groupBy(*SNAPSHOT_COLUMNS).agg(F.count("*").alias("copies"))


def snapshot_value_errors(raw: DataFrame) -> DataFrame:
    """Count values of the count columns that are not plain decimal numbers,
    per month, column and value text."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in COUNT_COLUMNS]))
    return (
        raw.select(month_key("dt").alias("month"), cells.alias("c"))
        .select("month", "c.column", "c.value")
        .filter(F.col("value").isNotNull() & ~F.col("value").rlike(PLAIN_DECIMAL))
        .groupBy("month", "column", "value")
        .agg(F.count("*").alias("rows"))
    )


def junk_bike_tokens(snap: DataFrame) -> DataFrame:
    """Bike-list tokens that are not valid ids, per place and token text."""
    return (
        snap.select("uid", "dt", F.explode("bike_numbers").alias("token"))
        .filter(bike_id("token").isNull())
        .groupBy("uid", "token")
        .agg(F.count("*").alias("rows"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    )


def bike_count_mismatch(raw: DataFrame) -> DataFrame:
    """Distinct rows whose numeric ``bikes`` differs from the listed bike count."""
    rows = raw.select(
        "uid", "dt", "name",
        F.size(split_bikes("bike_numbers")).cast("bigint").alias("listed"),
        plain_double("bikes").alias("reported"),
    )
    return rows.filter(F.col("reported").isNotNull() & (F.col("listed") != F.col("reported"))).distinct()


def duplicate_sightings(snap: DataFrame) -> DataFrame:
    """Bikes listed at two or more places in one crawl, with the sorted places."""
    triples = listed_bikes(snap).select("dt", "bike", "uid").distinct()
    return (
        triples.groupBy("dt", "bike")
        .agg(F.sort_array(F.collect_list("uid")).alias("places"))
        .filter(F.size("places") >= 2)
    )


def station_roster(raw: DataFrame) -> DataFrame:
    """One current record per place, with its crawl count and name variants.

    Rows are first reduced to one per place and crawl (the free-parking zone
    lists many rows per crawl), with partial aggregation before the shuffle;
    the per-place record is then taken from those crawl rows, and the name
    variants are counted on distinct (place, name) pairs.
    """
    racks = plain_double("bike_racks")
    per_crawl = raw.groupBy("uid", "dt").agg(
        F.min("name").alias("name"),
        F.min("number").alias("number"),
        F.min("place_type").alias("place_type"),
        F.max(racks).alias("racks"),
    )
    latest = F.max(F.struct("dt", "name", "number", "place_type"))
    last_racks = F.max(F.when(F.col("racks").isNotNull(), F.struct(F.col("dt"), F.col("racks"))))
    record = per_crawl.groupBy("uid").agg(
        F.min("dt").alias("first_dt"),
        F.count("*").alias("crawls"),
        latest.alias("l"),
        last_racks["racks"].alias("bike_racks"),
    )
    norm_name = F.lower(F.regexp_replace("name", r"^\s+|\s+$", ""))
    names = raw.select("uid", norm_name.alias("n")).filter(F.col("n").isNotNull()).distinct().groupBy("uid").agg(
        F.count("*").alias("names")
    )
    return record.join(names, "uid", "left").select(
        "uid",
        "first_dt",
        F.col("l.dt").alias("last_dt"),
        "crawls",
        F.col("l.name").alias("name"),
        F.col("l.number").alias("number"),
        F.col("l.place_type").alias("place_type"),
        F.coalesce("names", F.lit(0).cast("bigint")).alias("names"),
        "bike_racks",
    )


def bike_roster(snap: DataFrame) -> DataFrame:
    """Every valid bike: first and last sighting, crawls seen and places used."""
    triples = listed_bikes(snap).select("bike", "dt", "uid").distinct()
    return triples.groupBy("bike").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count_distinct("dt").alias("crawls"),
        F.count_distinct("uid").alias("places"),
    )


def crawl_gaps(snap: DataFrame, min_gap_s: int = 900, interval_s: int = 600) -> DataFrame:
    """Gaps between consecutive crawl times longer than ``min_gap_s`` seconds,
    with the number of missing crawls of the ``interval_s`` schedule."""
    times = linked_times(snap.select("dt").distinct(), "table")
    gap = epoch_seconds("next_dt") - epoch_seconds("dt")
    missing = F.floor((F.col("gap_s") + interval_s // 2) / interval_s) - 1
    return (
        times.filter(F.col("next_dt").isNotNull())
        .select("dt", "next_dt", gap.cast("bigint").alias("gap_s"))
        .filter(F.col("gap_s") > min_gap_s)
        .withColumn("missing", missing.cast("bigint"))
    )


def time_buckets(snap: DataFrame) -> DataFrame:
    """Each distinct crawl time with its hour, day, month and row count."""
    return snap.groupBy("dt").agg(F.count("*").alias("rows")).select(
        "dt", hour_start("dt").alias("hour_start"), F.to_date("dt").alias("D"), month_key("dt").alias("month"), "rows"
    )


def empty_station_crawls(snap: DataFrame, place_type: str = "0") -> DataFrame:
    """Per station and day: crawls, crawls listing no bikes, and their share."""
    per_crawl = (
        snap.filter(F.col("place_type") == place_type)
        .groupBy("uid", "dt")
        .agg(F.bool_and(F.size("bike_numbers") == 0).alias("empty"))
    )
    return (
        per_crawl.groupBy("uid", F.to_date("dt").alias("D"))
        .agg(F.count("*").alias("crawls"), F.sum(F.col("empty").cast("bigint")).alias("empty_crawls"))
        .withColumn("empty_share", F.col("empty_crawls") / F.col("crawls"))
    )


def approx_distinct_bikes(snap: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per station and day, an estimate of the distinct valid bikes listed and
    the exact row count.

    The estimate is a DataSketches HLL sketch (``2**lg_k`` buckets, about
    0.8% relative error at ``lg_k=14``); small counts stay in its exact
    coupon-list mode. Sketches are mergeable, so per-day sketches can be
    unioned into longer periods without rescanning.
    """
    valid = F.filter(F.transform("bike_numbers", lambda t: bike_id(t)), lambda b: b.isNotNull())
    exploded = snap.select("uid", F.to_date("dt").alias("D"), F.posexplode_outer(valid).alias("pos", "bike"))
    first_of_row = F.col("pos").isNull() | (F.col("pos") == 0)
    return (
        exploded.groupBy("uid", "D")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("bike", lg_k)).cast("double").alias("bikes_approx"),
            F.sum(first_of_row.cast("bigint")).alias("rows"),
            F.count("bike").alias("_listed"),
        )
        .filter(F.col("_listed") > 0)
        .drop("_listed")
    )


def hourly_availability(raw: DataFrame) -> DataFrame:
    """Per station and hour: the rack count at the hour's earliest crawl that
    reports one, and the mean reported bikes rounded half to even.

    Exact repeated rows count once; they are told by a 128-bit digest of the
    whole row, so names and bike lists are never shuffled. The digest also
    spreads a place with very many rows over all tasks. The rest is reduced
    where it lies before station-hours are brought together.
    """
    first, second = row_digest(SNAPSHOT_COLUMNS)
    rows = raw.select(
        "uid", "dt", plain_double("bikes").alias("bikes"), plain_double("bike_racks").alias("bike_racks"),
        first.alias("_a"), second.alias("_b"),
    ).repartition("_a", "_b").distinct()
    racks = F.min(F.when(F.col("bike_racks").isNotNull(), F.struct("dt", "bike_racks")))["bike_racks"]
    return rows.groupBy("uid", hour_start("dt").alias("_h")).agg(racks.alias("bike_racks"), F.bround(F.avg("bikes"), 0).alias("bikes")).select(
        "uid", F.col("_h").alias("dt"), "bike_racks", "bikes"
    )


def station_hour_panel(hourly: DataFrame, availability: DataFrame) -> DataFrame:
    """Hourly rentals and availability side by side (full outer join on station-hour)."""
    return hourly.join(availability, ["uid", "dt"], "full_outer").select(
        "uid", "dt", "rent_count", "bikes", "bike_racks"
    )


def latest_status(raw: DataFrame) -> DataFrame:
    """One row per place: the row with the greatest ``dt``; among rows at that
    time the smallest ``(name, bike_numbers)``, nulls first. Text as stored."""
    key = F.struct(
        (-F.unix_micros(F.col("dt"))).alias("k"),
        F.col("name"),
        F.col("bike_numbers"),
        F.col("dt"),
        F.col("bikes"),
        F.col("bike_racks"),
        F.col("free_racks"),
    )
    best = F.min(key)
    return raw.groupBy("uid").agg(best.alias("s")).select(
        "uid", "s.dt", "s.name", "s.bikes", "s.bike_racks", "s.free_racks", "s.bike_numbers"
    )



def station_occupancy(availability: DataFrame) -> DataFrame:
    """Per station and day, from hourly availability: hours observed, mean
    fill ratio (bikes / racks, over hours reporting both with racks > 0),
    hours with no bike and hours with every rack taken.

    Empty and full hours are the stock-out and overflow signals that decide
    where bikes must be brought or taken away.
    """
    has_both = F.col("bikes").isNotNull() & (F.col("bike_racks") > 0)
    return availability.groupBy("uid", F.to_date("dt").alias("D")).agg(
        F.count("*").alias("hours"),
        F.avg(F.when(has_both, F.col("bikes") / F.col("bike_racks"))).alias("mean_fill"),
        F.sum(F.when(F.col("bikes") == 0, 1).otherwise(0)).cast("bigint").alias("empty_hours"),
        F.sum(F.when(has_both & (F.col("bikes") >= F.col("bike_racks")), 1).otherwise(0)).cast("bigint").alias("full_hours"),
    )
