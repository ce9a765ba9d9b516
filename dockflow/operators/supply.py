"""What riders found at stations: stock at each rental, how long a stock
lasts, and where else bikes are when a station is empty.

These reports take the raw export, because they must tell reported text from
missing text.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import hour_start, plain_double
from dockflow.session import cut_lineage

STATION = "0"
#: Older terminals report this for five bikes or more.
MANY_BIKES = "5+"
EARTH_METRES = 6_371_000.0


def stock_at_rental(raw: DataFrame, rentals: DataFrame) -> DataFrame:
    """Every rental (``dt, bike, uid``) with the latest known bikes and free
    racks of its place, and when they were reported.

    An as-of join in one sort: reports and rentals are sorted together by
    place and hour, and each rental takes the last value before it. What was
    known when an hour begins is put in front of it, so a place with very many
    rentals is sorted hour by hour.
    """
    number = plain_double("bikes")
    bikes = F.when(number.isNotNull() | (F.col("bikes") == MANY_BIKES), F.struct(F.coalesce(number, F.lit(math.inf)).alias("n"), F.col("bikes").alias("value")))
    reports = raw.groupBy("uid", "dt").agg(F.min(bikes)["value"].alias("bikes"), F.min(plain_double("free_racks")).alias("free"))
    values = {c: F.when(F.col(c).isNotNull(), F.struct("dt", F.col(c).alias("value"))) for c in ("bikes", "free")}
    reports = reports.select("uid", hour_start("dt").alias("hour"), F.lit(1).alias("kind"), "dt", F.lit(None).cast("long").alias("bike"), *(v.alias(f"{c}_at") for c, v in values.items()))
    asked = rentals.select("uid", hour_start("dt").alias("hour"), F.lit(2).alias("kind"), "dt", "bike", *(F.lit(None).cast(reports.schema[f"{c}_at"].dataType).alias(f"{c}_at") for c in values))
    rows = reports.unionByName(asked)

    hours = rows.groupBy("uid", "hour").agg(*(F.max(f"{c}_at").alias(f"{c}_at") for c in values))
    before = Window.partitionBy("uid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    known = hours.select("uid", "hour", F.lit(0).alias("kind"), F.col("hour").alias("dt"), F.lit(None).cast("long").alias("bike"), *(F.last(f"{c}_at", ignorenulls=True).over(before).alias(f"{c}_at") for c in values))
    so_far = Window.partitionBy("uid", "hour").orderBy("dt", "kind").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.unionByName(known).withColumns({c: F.last(f"{c}_at", ignorenulls=True).over(so_far) for c in values}).filter("kind = 2")
    return found.select("dt", "bike", "uid", F.col("bikes.value").alias("bikes"), F.col("bikes.dt").alias("bikes_dt"), F.col("free.value").alias("free_racks"), F.col("free.dt").alias("free_racks_dt"))


def station_stock(raw: DataFrame) -> DataFrame:
    """``uid, dt, empty`` for every station and crawl: whether all its rows
    there list no bikes."""
    none = F.coalesce(F.col("bike_numbers") == "", F.lit(True))
    return raw.filter(F.col("place_type") == STATION).groupBy("uid", "dt").agg(F.min(none).alias("empty"))


def state_changes(stock: DataFrame, *within: str) -> DataFrame:
    """The crawls of :func:`station_stock` at which a station ran empty or had
    bikes again, and its first one (of each value of ``within``)."""
    before = F.lag("empty").over(Window.partitionBy("uid", *within).orderBy("dt"))
    return stock.withColumn("_before", before).filter(~F.col("empty").eqNullSafe(F.col("_before"))).drop("_before")


def empty_spells(stock: DataFrame, latest: datetime, minutes: float = 30) -> DataFrame:
    """``uid, empty_since, bikes_back`` of every spell without bikes that
    lasted so long. One that has not ended lasts until ``latest``.

    ``stock`` may leave out crawls at which nothing changed.
    """
    back = F.lead("dt").over(Window.partitionBy("uid").orderBy("dt"))
    spells = state_changes(stock).withColumn("bikes_back", back).filter("empty")
    until, since = (F.unix_micros(c.cast("timestamp")) for c in (F.coalesce("bikes_back", F.lit(latest)), F.col("dt")))
    return spells.filter(until - since >= minutes * 60e6).select("uid", F.col("dt").alias("empty_since"), "bikes_back")


def time_to_empty(raw: DataFrame) -> DataFrame:
    """How long a station's stock lasts from each hour of day: Kaplan-Meier
    estimates per ``uid, hour``.

    Every hour's first crawl with bikes starts a spell, which runs to the next
    empty crawl. Spells that are still going on at the station's last crawl
    are cut off there, and count as lasting at least so long.
    """
    back = Window.partitionBy("uid").orderBy(F.desc("dt"))
    later = back.rowsBetween(Window.unboundedPreceding, -1)
    crawls = station_stock(raw).withColumns({
        "ends": F.last(F.when(F.col("empty"), F.col("dt")), ignorenulls=True).over(later),
        "last_dt": F.first("dt").over(back.rowsBetween(Window.unboundedPreceding, 0)),
        "before": F.lead("dt").over(back),
    })
    first = F.col("before").isNull() | (hour_start("before") != hour_start("dt"))
    micros = [F.unix_micros(c.cast("timestamp")) for c in (F.coalesce("ends", "last_dt"), F.col("dt"))]
    spells = crawls.filter(first & ~F.col("empty")).select("uid", F.hour("dt").alias("hour"), ((micros[0] - micros[1]) / 60e6).alias("minutes"), F.col("ends").isNotNull().alias("emptied"))

    lengths = spells.groupBy("uid", "hour", "minutes").agg(F.count("*").alias("all"), F.count_if("emptied").alias("out"))
    by_length = Window.partitionBy("uid", "hour").orderBy("minutes").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = F.sum("all").over(Window.partitionBy("uid", "hour")) - F.sum("all").over(by_length) + F.col("all")
    curve = lengths.withColumn("stay", 1 - F.col("out") / at_risk).withColumn("survival", F.product("stay").over(by_length))
    drop = F.col("out") > 0
    return curve.groupBy("uid", "hour").agg(
        F.sum("all").alias("spells"),
        F.sum("out").alias("emptied"),
        F.min(F.when(drop & (F.col("survival") <= 0.5 + 1e-9), F.col("minutes"))).alias("median_minutes"),
        F.coalesce(F.min(F.when(drop & (F.col("minutes") <= 720), F.col("survival"))), F.lit(1.0)).alias("lasts_12h"),
    )


def station_positions(raw: DataFrame) -> DataFrame:
    """``uid, lat, lng`` of every station by its latest row that has both."""
    known = raw.filter((F.col("place_type") == STATION) & F.col("lat").isNotNull() & F.col("lng").isNotNull())
    latest = F.min(F.struct((-F.unix_micros(F.col("dt").cast("timestamp"))).alias("age"), "lat", "lng"))
    return known.groupBy("uid").agg(latest.alias("at")).select("uid", "at.lat", "at.lng")


def _metres(a: str, b: str) -> Column:
    """Great-circle distance of two positions, by the haversine formula."""
    lat_a, lng_a, lat_b, lng_b = (F.radians(f"{side}.{c}") for side in (a, b) for c in ("lat", "lng"))
    half = [F.pow(F.sin((x - y) / 2), F.lit(2)) for x, y in ((lat_a, lat_b), (lng_a, lng_b))]
    return 2 * EARTH_METRES * F.asin(F.least(F.lit(1.0), F.sqrt(half[0] + F.cos(lat_a) * F.cos(lat_b) * half[1])))


def close_pairs(places: DataFrame, metres: float) -> DataFrame:
    """``uid, near_uid, metres`` for all ordered pairs within a distance.

    Positions are points on a sphere, dealt into cubes whose edge is the
    distance, so a place only meets those of its own and the 26 cubes around.
    Unlike cells of latitude and longitude, cubes are alike everywhere.
    """
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    edge = metres + 1.0
    cells = places.select("uid", "lat", "lng", *(F.floor(axis * EARTH_METRES / edge).alias(c) for axis, c in zip(axes, "xyz", strict=True)))
    around = cells
    for c in "xyz":
        around = around.withColumn(c, F.explode(F.array(*(F.col(c) + i for i in (-1, 0, 1)))))
    a, b = around.alias("a"), cells.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in "xyz"]
    pairs = a.join(b, same[0] & same[1] & same[2] & (F.col("a.uid") != F.col("b.uid")) & (_metres("a", "b") <= metres))
    return pairs.select(F.col("a.uid").alias("uid"), F.col("b.uid").alias("near_uid"), _metres("a", "b").alias("metres"))


def nearby_stations(raw: DataFrame, metres: float = 1000.0) -> DataFrame:
    """For every station those within walking distance, with the crawls at
    which it was empty while the other was listed, and at how many of them
    the other had bikes."""
    pairs = cut_lineage(close_pairs(station_positions(raw), metres))
    stock = cut_lineage(station_stock(raw))
    other = stock.select(F.col("uid").alias("near_uid"), "dt", F.col("empty").alias("near_empty"))
    empty = stock.filter("empty").select("uid", "dt").join(pairs.select("uid", "near_uid"), "uid").join(other, ["near_uid", "dt"])
    counts = empty.groupBy("uid", "near_uid").agg(F.count("*").alias("empty_crawls"), F.count_if(~F.col("near_empty")).alias("had_bikes"))
    return pairs.join(counts, ["uid", "near_uid"], "left").select("uid", "near_uid", "metres", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("empty_crawls", "had_bikes")))
