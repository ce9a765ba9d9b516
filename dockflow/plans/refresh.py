"""Incremental maintenance of stored tables as snapshot rows keep arriving.

Arriving rows are appended to a raw snapshot store partitioned by month and
batch (``ym``, ``batch``). Writing a batch replaces exactly that batch's
partitions, so replaying a batch after a failure is harmless. Derived tables
are then refreshed only where the batch can change them:

* hourly rentals depend on a whole month (the crawl clock restarts every
  month): the batch refresh recomputes and replaces each month that received
  rows, while the streaming refresh recomputes only the hours of the new
  crawls and of the crawls before them;
* hourly availability depends only on its own hour, so only the hours that
  received rows are recomputed and merged into their month partitions;
* the merged snapshot table is keyed by ``(uid, dt, name)``; the last row
  per key in arrival order wins.

Derived tables are versioned by month (:class:`dockflow.plans.store.VersionedTable`):
the months of a refresh change together, and a refresh that stops halfway
leaves the old ones, so replaying it finds all it needs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.columns import counts_for_clock, hour_start, month_key
from dockflow.operators.positions import materialized_clock
from dockflow.operators.quality import hourly_availability
from dockflow.operators.rentals import hourly_rentals
from dockflow.plans.store import VersionedTable, read_stored, write_table
from dockflow.session import cut_lineage, sized_broadcast
from dockflow.sources.snapshots import SNAPSHOT_COLUMNS, typed_snapshots

RAW_SCHEMA = (
    "uid bigint, lat double, lng double, name string, number string, bikes string, bike_racks string, "
    "free_racks string, place_type string, bike_numbers string, dt timestamp"
)
STORE_SCHEMA = RAW_SCHEMA + ", ym string, batch string"
HOURLY_SCHEMA = "dt timestamp, uid bigint, rent_count bigint"
AVAILABILITY_SCHEMA = "uid bigint, dt timestamp, bike_racks double, bikes double"
MERGE_KEY = ("uid", "dt", "name")


def _within(df: DataFrame, times: DataFrame, column: str, pad_hours: int = 0) -> DataFrame:
    """Keep ``df`` rows whose ``dt`` lies in the span of ``times[column]``
    (plus ``pad_hours``), as literal bounds that reach the Parquet scan and
    skip row groups; ``times`` is small and already materialised."""
    lo, hi = times.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return df.limit(0)
    return df.filter((F.col("dt") >= F.lit(lo)) & (F.col("dt") < F.lit(hi) + F.expr(f"INTERVAL {pad_hours} HOURS")))


def _months(df: DataFrame) -> list[str]:
    """Distinct months of a batch (a handful of values)."""
    found = df.filter(F.col("dt").isNotNull()).select(F.year("dt"), F.month("dt")).distinct().collect()
    return sorted(f"{year:04d}{month:02d}" for year, month in found)


def append_batch(rows: DataFrame, store: str, batch_id: int) -> list[str]:
    """Write raw snapshot ``rows`` as batch ``batch_id``; return the months touched."""
    months = _months(rows)
    if months:
        tagged = rows.select(*SNAPSHOT_COLUMNS).withColumns(
            {"dt": F.col("dt").cast("timestamp"), "ym": month_key("dt"), "batch": F.lit(str(batch_id))}
        )
        write_table(tagged, f"{store}/snapshots", ["ym", "batch"], replace="partitions")
    return months


def stored_snapshots(spark: SparkSession, store: str, months: Iterable[str] | None = None) -> DataFrame:
    """Raw rows of the store, pruned to ``months`` by partition."""
    df = read_stored(spark, f"{store}/snapshots", schema=STORE_SCHEMA)
    if months is not None:
        df = df.filter(F.col("ym").isin(list(months)))
    return df


def refresh_hourly_rentals(spark: SparkSession, store: str, months: Iterable[str]) -> None:
    """Recompute the hourly rentals of whole ``months`` and replace their partitions."""
    months = list(months)
    if not months:
        return
    snap = typed_snapshots(stored_snapshots(spark, store, months).select(*SNAPSHOT_COLUMNS))
    hourly_table(spark, store).replace(hourly_rentals(snap).withColumn("ym", month_key("dt")), months)


def hourly_table(spark: SparkSession, store: str) -> VersionedTable:
    return VersionedTable(spark, f"{store}/hourly_rentals", HOURLY_SCHEMA, "ym")


def read_hourly_rentals(spark: SparkSession, store: str) -> DataFrame:
    return hourly_table(spark, store).read()


def refresh_hourly_availability(spark: SparkSession, store: str, rows: DataFrame, months: Iterable[str]) -> None:
    """Recompute availability for the hours that received ``rows`` and merge
    them into their month partitions."""
    months = list(months)
    if not months:
        return
    hours = sized_broadcast(cut_lineage(rows.select(hour_start("dt").alias("_h")).distinct()))
    raw = _within(stored_snapshots(spark, store, months), hours, "_h", 1).select(*SNAPSHOT_COLUMNS)
    touched = raw.join(hours, hour_start("dt") == F.col("_h"), "left_semi")
    fresh = hourly_availability(touched).withColumn("ym", month_key("dt"))
    table = availability_table(spark, store)
    kept = table.read(months).join(hours, F.col("dt") == F.col("_h"), "left_anti")
    table.replace(fresh.unionByName(kept.withColumn("ym", month_key("dt"))), months)


def availability_table(spark: SparkSession, store: str) -> VersionedTable:
    return VersionedTable(spark, f"{store}/hourly_availability", AVAILABILITY_SCHEMA, "ym")


def read_hourly_availability(spark: SparkSession, store: str) -> DataFrame:
    return availability_table(spark, store).read()


def merge_snapshots(spark: SparkSession, target: str, rows: DataFrame, order: str) -> None:
    """Upsert raw snapshot ``rows`` into ``target`` keyed by ``(uid, dt, name)``.

    ``order`` ranks rows in arrival order; per key the latest row wins, and
    rows of this merge win over stored ones. Only the months the rows fall in
    are rewritten. Rerunning the same merge leaves the target unchanged.
    """
    months = _months(rows)
    if not months:
        return
    order_type = rows.schema[order].dataType
    incoming = rows.select(*SNAPSHOT_COLUMNS, F.struct(F.lit(1).alias("new"), F.col(order).alias("o")).alias("_rank"))
    incoming = incoming.withColumn("dt", F.col("dt").cast("timestamp"))
    table = merged_table(spark, target)
    old_rank = F.struct(F.lit(0).alias("new"), F.lit(None).cast(order_type).alias("o"))
    incoming = incoming.unionByName(table.read(months).select(*SNAPSHOT_COLUMNS, old_rank.alias("_rank")))
    value = F.struct(*[c for c in SNAPSHOT_COLUMNS if c not in MERGE_KEY])
    latest = incoming.groupBy(*MERGE_KEY).agg(F.max_by(value, "_rank").alias("v"))
    merged = latest.select(*MERGE_KEY, "v.*").select(*SNAPSHOT_COLUMNS).withColumn("ym", month_key("dt"))
    table.replace(merged, months)


def merged_table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(spark, f"{target}/snapshots", RAW_SCHEMA, "ym")


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    return merged_table(spark, target).read().select(*SNAPSHOT_COLUMNS)


def with_file_order(raw: DataFrame, name: str = "_order") -> DataFrame:
    """Add the row's position in file order: ``struct(file_path, row_index)``.

    ``raw`` must come straight from a file scan (it reads the hidden
    ``_metadata`` column).
    """
    return raw.withColumn(name, F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def split_in_file_order(raw: DataFrame, order: str = "_order") -> tuple[DataFrame, DataFrame]:
    """The first and the second half of a file scan, by position, with the
    position as a column. Only the row count of each file is collected."""
    counts = raw.groupBy(F.col("_metadata.file_path").alias("file")).count().orderBy("file").collect()
    left = sum(r["count"] for r in counts) // 2
    middle = ("", 0)
    for r in counts:
        middle = (r["file"], left)
        if left < r["count"]:
            break
        left -= r["count"]
    # Plain comparisons: by the path alone, Spark leaves out the files of the other half.
    file, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    first = (file <= middle[0]) & ((file < middle[0]) | (row < middle[1]))
    second = (file >= middle[0]) & ((file > middle[0]) | (row >= middle[1]))
    return with_file_order(raw.filter(first), order), with_file_order(raw.filter(second), order)


def refresh_hourly_rentals_hours(spark: SparkSession, store: str, rows: DataFrame, months: Iterable[str]) -> None:
    """Recompute only the hours a batch can change and merge them into their
    month partitions.

    A new crawl at ``t`` changes the positions at ``t`` and the successor of
    the crawl before it, so the hours of ``t`` and of its predecessor are
    recomputed. They are computed from the stored rows of those hours' crawls
    and of each crawl's successor, against the month's full crawl clock.
    """
    months = list(months)
    if not months:
        return
    month_rows = typed_snapshots(stored_snapshots(spark, store, months).select(*SNAPSHOT_COLUMNS))
    clock = materialized_clock(month_rows, "month")
    touched = typed_snapshots(rows.select(*SNAPSHOT_COLUMNS)).filter(counts_for_clock("bike_numbers"))
    new_ticks = touched.select(F.col("dt").cast("timestamp").alias("dt")).distinct().join(clock, "dt")
    hours = cut_lineage(
        new_ticks.select(hour_start("dt").alias("_h"))
        .unionByName(new_ticks.filter(F.col("prev_dt").isNotNull()).select(hour_start("prev_dt").alias("_h")))
        .distinct()
    )
    hours = sized_broadcast(hours)
    in_hours = clock.join(hours, hour_start("dt") == F.col("_h"), "left_semi")
    needed = sized_broadcast(
        cut_lineage(
            in_hours.select("dt")
            .unionByName(in_hours.filter(F.col("next_dt").isNotNull()).select(F.col("next_dt").alias("dt")))
            .distinct()
        )
    )
    subset = _within(month_rows, needed, "dt", 1).join(needed, "dt", "left_semi")
    found = hourly_rentals(subset, clock=clock).join(hours, F.col("dt") == F.col("_h"), "left_semi")
    fresh = found.withColumn("ym", month_key("dt"))
    table = hourly_table(spark, store)
    kept = table.read(months).join(hours, F.col("dt") == F.col("_h"), "left_anti")
    table.replace(fresh.unionByName(kept.withColumn("ym", month_key("dt"))), months)
