"""Where every bike is at every crawl: the basis of rental inference.

A *position* is a bike at a place at a crawl. Bikes are only ever seen while
docked, so a bike that is not listed at a crawl is at the pseudo-place ``-1``
("not docked"). Absence is the signal: a rental is a bike whose next position
is another place, or nowhere.

Crawls are taken from the *clock*: the distinct crawl times whose rows list a
valid bike or list no bikes. A crawl whose rows list only junk tokens is not
on the clock. The clock either restarts every calendar month (``scope
"month"``, matching monthly exports processed one month at a time) or runs over the
whole table (``scope "table"``).

Two forms are offered:

* the **dense** grid (every clock crawl times every bike of the month), which
  is the literal definition and is what :func:`bike_station_pairs` returns;
* the **sparse** form used by the rental jobs, which never builds the grid: a
  listed position's next position is found with one ``lead`` per bike, and a
  gap between the bike's next listing and the clock's next crawl means the
  bike was at ``-1`` in between. Only listed bikes are shuffled, so the cost
  grows with sightings, not with crawls x bikes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import bike_id, counts_for_clock, hour_start, is_bike_token, lists_no_bikes, month_key
from dockflow.session import cut_lineage, sized_broadcast

NOT_DOCKED = -1
SCOPES = ("month", "table")


def _check_scope(scope: str) -> None:
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, not {scope!r}")


def linked_times(times: DataFrame, scope: str = "month") -> DataFrame:
    """Distinct times ``dt`` with ``month``, ``prev_dt`` and ``next_dt``.

    With ``scope="month"`` the neighbours stay inside the calendar month (null
    at its ends); with ``scope="table"`` they run across month ends. The
    window is partitioned by month, so no single task ever holds all times;
    the month-end links come from a per-month summary (one row per month).
    """
    _check_scope(scope)
    w = Window.partitionBy("month").orderBy("dt")
    linked = times.withColumn("month", month_key("dt")).withColumns(
        {"prev_dt": F.lag("dt").over(w), "next_dt": F.lead("dt").over(w)}
    )
    if scope == "table":
        months = linked.groupBy("month").agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
        # One row per calendar month: tiny, so an unpartitioned window is fine.
        wm = Window.orderBy("month")
        links = months.select(
            "month",
            F.lead("first_dt").over(wm).alias("next_month_first"),
            F.lag("last_dt").over(wm).alias("prev_month_last"),
        )
        linked = linked.join(F.broadcast(links), "month").select(
            "dt",
            "month",
            F.coalesce("prev_dt", "prev_month_last").alias("prev_dt"),
            F.coalesce("next_dt", "next_month_first").alias("next_dt"),
        )
    return linked.select("dt", "month", "prev_dt", "next_dt")


def crawl_clock(snap: DataFrame, scope: str = "month") -> DataFrame:
    """The clock: ``dt``, ``month`` (``yyyyMM``), ``prev_dt`` and ``next_dt``."""
    crawls = snap.filter(counts_for_clock("bike_numbers")).select("dt").distinct()
    return linked_times(crawls, scope)


def materialized_clock(snap: DataFrame, scope: str = "month") -> DataFrame:
    """The clock written to the checkpoint folder and hinted for broadcast.

    Its size is bounded by the crawl schedule (144 crawls a day, whatever the
    number of stations), and it is counted before being broadcast.
    """
    return sized_broadcast(cut_lineage(crawl_clock(snap, scope)))


def bike_sightings(snap: DataFrame) -> DataFrame:
    """One row per bike-list token (``uid, dt, pos, token, bike``).

    ``bike`` is the token as an id, null for junk. A row with an empty list
    gives one row with null ``pos``, ``token`` and ``bike``.
    """
    return snap.select("uid", "dt", F.posexplode_outer("bike_numbers").alias("pos", "token")).withColumn(
        "bike", bike_id("token")
    )


def listed_bikes(snap: DataFrame) -> DataFrame:
    """Valid bikes as listed: ``uid, dt, bike`` (not yet de-duplicated)."""
    return _valid_bikes(snap.select("uid", "dt", F.explode("bike_numbers").alias("token")))


def _valid_bikes(tokens: DataFrame, empty: bool = False) -> DataFrame:
    """``tokens`` that are bike ids, as ``bike``; with ``empty``, null tokens too.
    Each is checked once: a filter on the id itself would work it out again."""
    others = [c for c in tokens.columns if c != "token"]
    valid = is_bike_token("token")
    return tokens.filter(F.col("token").isNull() | valid if empty else valid).select(*others, F.col("token").try_cast("bigint").alias("bike"))


def _keys(scope: str) -> list[str]:
    # The bike comes first: rows are told apart sooner when they are sorted.
    return ["bike", "_m"] if scope == "month" else ["bike"]


def listed_positions(snap: DataFrame, scope: str = "month", clock: DataFrame | None = None) -> DataFrame:
    """Sparse positions with their neighbours, one row per distinct ``(dt, bike, uid)``.

    Columns: ``dt, bike, uid``, ``lag_dt, lag_uid, lead_dt, lead_uid`` (the
    bike's previous and next listed position in order ``(dt, uid)``),
    ``month, prev_dt, next_dt`` (the clock's neighbours of ``dt``) and
    ``next_uid``: the place of the bike's next position, ``-1`` when it is not
    listed at the next crawl, null at the end of the clock.

    One shuffle by bike (and month), carrying only ``dt, uid, bike``:
    repeated listings are dropped with a ``lag`` over the same window that
    then computes ``lead``, and the clock is joined afterwards, map-side.
    """
    _check_scope(scope)
    if clock is None:
        clock = materialized_clock(snap, scope)
    keys = _keys(scope)
    w = Window.partitionBy(*keys).orderBy("dt", "uid")
    sightings = listed_bikes(snap)
    if scope == "month":
        sightings = sightings.withColumn("_m", F.year("dt") * 100 + F.month("dt"))
    first = sightings.withColumns({"_pdt": F.lag("dt").over(w), "_puid": F.lag("uid").over(w)}).filter(
        F.col("_pdt").isNull() | (F.col("_pdt") != F.col("dt")) | (F.col("_puid") != F.col("uid"))
    )
    pos = first.drop("_pdt", "_puid").withColumns(
        {
            "lag_dt": F.lag("dt").over(w),
            "lag_uid": F.lag("uid").over(w),
            "lead_dt": F.lead("dt").over(w),
            "lead_uid": F.lead("uid").over(w),
        }
    )
    pos = pos.drop("_m").join(clock, "dt")
    next_uid = (
        F.when(F.col("lead_dt") == F.col("dt"), F.col("lead_uid"))
        .when(F.col("next_dt").isNull(), F.lit(None).cast("bigint"))
        .when(F.col("lead_dt") == F.col("next_dt"), F.col("lead_uid"))
        .otherwise(F.lit(NOT_DOCKED).cast("bigint"))
    )
    return pos.withColumn("next_uid", next_uid)


def is_rental() -> F.Column:
    """A listed position whose next position is another place or nowhere."""
    return (
        (F.col("uid") != NOT_DOCKED)
        & F.col("next_uid").isNotNull()
        & (F.col("next_uid") != F.col("uid"))
    )


def rental_events(snap: DataFrame, scope: str = "month") -> DataFrame:
    """Every inferred rental: ``dt, bike, uid, next_uid``, dated at the last sighting."""
    return listed_positions(snap, scope).filter(is_rental()).select("dt", "bike", "uid", "next_uid")


def empty_place_crawls(snap: DataFrame) -> DataFrame:
    """Distinct ``(dt, uid)`` of rows that list no bikes (they are clock crawls)."""
    return snap.filter(lists_no_bikes("bike_numbers")).select("dt", "uid").distinct()


# Departures -------------------------------------------------------------------

#: Crawls to a block. A long holds one bit for each, and one for the first
#: crawl of the next block, so that a block tells all about its departures.
BLOCK = 63


def _blocks(clock: DataFrame, scope: str) -> DataFrame:
    """The clock in blocks: ``dt, block, mask`` (the crawl's bit), ``own`` (false
    for the copy in the block before) and ``ends`` (no crawl follows)."""
    number = F.row_number().over(Window.partitionBy("month").orderBy("dt")) - 1
    numbered = clock.withColumn("number", number.cast("long"))
    if scope == "table":
        # One row per calendar month: tiny, so an unpartitioned window is fine.
        before = F.sum("count").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
        months = clock.groupBy("month").count().select("month", F.coalesce(before, F.lit(0)).alias("before"))
        numbered = numbered.join(F.broadcast(months), "month").withColumn("number", F.col("number") + F.col("before"))
        block = F.floor(F.col("number") / BLOCK)
    else:
        block = F.col("month").cast("long") * 1_000_000 + F.floor(F.col("number") / BLOCK)
    bit = (F.col("number") % BLOCK).cast("int")
    own = F.struct(block.alias("block"), bit.alias("bit"), F.lit(True).alias("own"))
    copy = F.struct((block - 1).alias("block"), F.lit(BLOCK).alias("bit"), F.lit(False).alias("own"))
    both = F.when((bit == 0) & F.col("prev_dt").isNotNull(), F.array(own, copy)).otherwise(F.array(own))
    rows = numbered.select("dt", F.col("next_dt").isNull().alias("ends"), F.inline(both))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    return sized_broadcast(cut_lineage(rows.select("dt", "block", mask.alias("mask"), "own", "ends")))


def departures(snap: DataFrame, scope: str = "month", clock: DataFrame | None = None) -> DataFrame:
    """Every inferred rental as ``dt, bike, uid``, dated at the last sighting;
    the same rows as :func:`rental_events`, without the next place.

    Bikes stand still for most crawls. The crawls at which a place lists a bike
    are therefore gathered as bits, 63 crawls to a row, where the rows are read;
    only these few rows are shuffled and sorted. A bike stays if the place is
    its last one at a crawl and its first one at the next.
    """
    _check_scope(scope)
    blocks = _blocks(materialized_clock(snap, scope) if clock is None else clock, scope)
    left = _left(_gathered(snap, blocks)).select("bike", "block", "uid", "higher", "left")
    ticks = blocks.filter("own").select("dt", "block", "mask", "ends")
    at = F.col("left").bitwiseAND(F.col("mask")) != 0
    # After the last crawl nothing is known, but for another place at that crawl.
    known = ~F.col("ends") | (F.col("higher").bitwiseAND(F.col("mask")) != 0)
    found = left.filter((F.col("left") != 0) & (F.col("uid") != NOT_DOCKED)).join(ticks, "block").filter(at & known)
    return found.select("dt", "bike", "uid")


def _gathered(snap: DataFrame, blocks: DataFrame, empty: bool = False) -> DataFrame:
    """The crawls at which a place lists a bike, as bits: ``bike, block, uid, seen``.
    With ``empty``, those at which it lists no bikes as well, under a null ``bike``."""
    rows = snap.select("uid", "dt", "bike_numbers").join(blocks.select("dt", "block", "mask"), "dt")
    token = (F.explode_outer if empty else F.explode)("bike_numbers").alias("token")
    return _valid_bikes(rows.select("block", "mask", "uid", token), empty).groupBy("block", "uid", "bike").agg(F.bit_or("mask").alias("seen"))


def _left(seen: DataFrame) -> DataFrame:
    """Gathered sightings with the bits of ``higher`` (places with a higher id that
    list the bike at the same crawl) and ``left`` (the bike's next position is elsewhere)."""
    by_bike = Window.partitionBy("bike", "block")
    others = {
        side: F.coalesce(F.bit_or("seen").over(by_bike.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long"))
        for side, order in (("lower", F.asc("uid")), ("higher", F.desc("uid")))
    }
    first = F.col("seen").bitwiseAND(F.bitwise_not("lower"))
    stays = F.shiftrightunsigned(first, 1).bitwiseAND(F.bitwise_not("higher"))
    return seen.withColumns(others).withColumn("left", F.col("seen").bitwiseAND(F.bitwise_not(stays)))


def hourly_departures(snap: DataFrame, scope: str = "month", clock: DataFrame | None = None) -> DataFrame:
    """The :func:`departures` of each place counted by hour: ``uid, dt`` (hour
    start) and ``count``, with zeros for hours in which the place listed valid
    bikes or none and no bike left.

    Departures are counted as bits, so that bike lists are read once after the
    clock and no departure becomes a row of its own. A bike gives a row for each
    hour it left in, and one for its block, whose hours are told apart only
    after the bikes of a place have met.
    """
    _check_scope(scope)
    blocks = _blocks(materialized_clock(snap, scope) if clock is None else clock, scope)
    zero = F.lit(0).cast("long")
    last = F.when(F.col("ends"), F.col("mask")).otherwise(zero)
    own = blocks.filter("own").select("block", "mask", last.alias("last"), hour_start("dt").alias("hour"))
    # The hours of each block, and a row without an hour for the whole block.
    hours = sized_broadcast(cut_lineage(own.rollup("block", "hour").agg(F.bit_or("mask").alias("mask"), F.bit_or("last").alias("last"))))
    # After the last crawl nothing is known, but for another place at that crawl.
    known = F.bitwise_not("last").bitwiseOR(F.col("higher"))
    gone = F.when(F.col("bike").isNull() | F.col("hour").isNull(), zero).otherwise(F.col("left").bitwiseAND(F.col("mask")).bitwiseAND(known))
    rows = _left(_gathered(snap, blocks, empty=True)).filter(F.col("uid") != NOT_DOCKED).join(hours, "block")
    rows = rows.select("uid", "block", "hour", "seen", gone.alias("gone")).filter(F.col("hour").isNull() | (F.col("gone") != 0))
    found = rows.groupBy("uid", "block", "hour").agg(F.bit_or("seen").alias("seen"), F.sum(F.bit_count("gone").cast("long")).alias("count"))
    each = hours.filter(F.col("hour").isNotNull()).select("block", F.col("hour").alias("dt"), "mask")
    there = (F.col("hour") == F.col("dt")) | (F.col("hour").isNull() & (F.col("seen").bitwiseAND(F.col("mask")) != 0))
    return found.join(F.broadcast(each), "block").filter(there).groupBy("uid", "dt").agg(F.sum("count").alias("count"))


# Dense forms -----------------------------------------------------------------
#
# The dense grid is generated after the shuffle by bike. Gathered sightings are
# taken apart into runs of crawls at one place; every run fills the gap to the
# bike's next one with -1 rows, by tick number, against a broadcast table of
# the ticks. Neither single sightings nor the grid are shuffled or sorted.


def _ticks(blocks: DataFrame) -> DataFrame:
    """The crawls with their ``block`` and ``mask``, a number ``tick`` that is consecutive
    within the month, and the month's ``first_tick`` and ``last_tick`` (size-checked broadcast)."""
    month = F.expr("block div 1000000")
    numbered = blocks.filter("own").select(
        "dt", "block", "mask", (month * 1_000_000 * BLOCK).alias("first_tick"),
        (F.col("block") * BLOCK + F.bit_count(F.col("mask") - 1)).alias("tick"),
    )
    last = F.max("tick").over(Window.partitionBy("first_tick"))
    return sized_broadcast(cut_lineage(numbered.withColumn("last_tick", last)))


def _runs(snap: DataFrame, blocks: DataFrame, ticks: DataFrame) -> DataFrame:
    """Crawls in a row at which a bike is at one place only, as ``bike, uid, tick``
    (the first), ``until`` (the last) and the month's ``first_tick`` and ``last_tick``.

    A listing at a crawl that lists the bike elsewhere too starts or ends a run
    or both, so runs by ``(tick, uid)`` give the positions in order. Runs also
    end with their block.
    """
    # A few rows here become many, so the partitions aren't to be merged by their size.
    parts = int(snap.sparkSession.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "256"))
    seen = _left(_gathered(snap, blocks).repartition(parts, "bike"))
    inside = F.lit((1 << (BLOCK - 1)) - 1)
    stays = F.col("seen").bitwiseAND(F.bitwise_not("left")).bitwiseAND(inside)
    starts = F.col("seen").bitwiseAND(F.bitwise_not(F.shiftleft(stays, 1)))
    runs = seen.select("bike", "block", "uid", stays.alias("stays"), starts.alias("starts")).join(ticks.drop("dt"), "block")
    # Adding a run's first bit clears the run's bits by carrying.
    more = F.bit_count(F.col("stays").bitwiseAND(F.bitwise_not(F.col("stays") + F.col("mask"))))
    return runs.filter(F.col("starts").bitwiseAND(F.col("mask")) != 0).select(
        "bike", "uid", "tick", (F.col("tick") + more).alias("until"), "first_tick", "last_tick"
    )


def dense_positions(snap: DataFrame) -> DataFrame:
    """Every clock crawl of a month times every bike seen in it: ``dt, bike,
    uid`` (-1 when unlisted), ``next_uid`` (the place at the bike's next
    position in the month, null at the month's last crawl) and ``first``
    (true for one row per crawl and bike)."""
    blocks = _blocks(materialized_clock(snap, "month"), "month")
    ticks = _ticks(blocks)
    w = Window.partitionBy("bike", "first_tick").orderBy("tick", "uid")
    runs = _runs(snap, blocks, ticks).withColumns(
        {"before": F.lag("until").over(w), "lead_tick": F.lead("tick").over(w), "lead_uid": F.lead("uid").over(w)}
    )
    # A run covers its own ticks, those up to the bike's next run (or the
    # month's end) and, if it is the month's first, those before it.
    lo = F.when(F.col("before").isNull(), F.col("first_tick")).otherwise(F.col("tick"))
    hi = F.greatest("until", F.coalesce("lead_tick", F.col("last_tick") + 1) - 1)
    rows = runs.select(
        "bike", "uid", "lead_uid", "tick", "until", "lead_tick", "last_tick",
        (F.col("before").isNull() | (F.col("before") != F.col("tick"))).alias("first"),
        F.explode(F.sequence(lo, hi)).alias("at"),
    )
    at, away = F.col("at"), F.lit(NOT_DOCKED).cast("bigint")
    listed = at.between(F.col("tick"), F.col("until"))
    next_uid = (
        F.when((at >= F.col("tick") - 1) & (at < F.col("until")), F.col("uid"))
        .when((at == F.col("until")) & (at == F.col("lead_tick")), F.col("lead_uid"))
        .when(at == F.col("last_tick"), F.lit(None).cast("bigint"))
        .when(at + 1 == F.col("lead_tick"), F.col("lead_uid"))
        .otherwise(away)
    )
    dense = rows.select("at", "bike", F.when(listed, F.col("uid")).otherwise(away).alias("uid"), next_uid.alias("next_uid"), ((at != F.col("tick")) | F.col("first")).alias("first"))
    return dense.join(ticks.select(F.col("tick").alias("at"), "dt"), "at").select("dt", "bike", "uid", "next_uid", "first")


def bike_time_grid(snap: DataFrame) -> DataFrame:
    """Every clock crawl of a month paired with every valid bike seen in that month."""
    return dense_positions(snap).filter("first").select("dt", "bike")


def bike_station_pairs(snap: DataFrame) -> DataFrame:
    """Each bike's place at every clock crawl of the month, ``-1`` when unlisted."""
    return dense_positions(snap).select("dt", "bike", "uid")


def padded_positions(snap: DataFrame) -> DataFrame:
    """Bike positions plus a null-bike row per place and crawl listing no bikes."""
    pads = empty_place_crawls(snap).select("dt", F.lit(None).cast("bigint").alias("bike"), "uid")
    return bike_station_pairs(snap).unionByName(pads)


def next_station(snap: DataFrame) -> DataFrame:
    """Every dense position with the place of the bike's next position in the month."""
    return dense_positions(snap).select("dt", "bike", "uid", "next_uid")


def ordered_trajectories(pairs: DataFrame) -> DataFrame:
    """Positions sorted by bike (nulls last), then time: each bike's trajectory
    in order. A range-partitioned global sort, for export or inspection; the
    jobs above sort per bike inside their windows instead."""
    return pairs.orderBy(F.asc_nulls_last("bike"), "dt", "uid")
