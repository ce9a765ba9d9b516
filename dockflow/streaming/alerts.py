"""Alerts for stations that stand empty, from snapshot rows as they arrive.

Below the output folder are kept:

* ``crawls``: whether each station was empty at each crawl, by day. A batch
  replaces the days that it has rows of, however late these are;
* ``changes``: the crawls at which this changed, by day. These few rows tell
  every spell without bikes, also one that spans days;
* ``alerts``: a log of what each batch raised (``open``), ended (``over``) or
  found to be wrong (``withdrawn``). Whoever sends bikes reads the newest part.

A batch compares the spells with what the log said before it, and replaces its
own part of the log. So when it is run again after a failure, it loses no alert
and repeats none, wherever it had stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.supply import empty_spells, state_changes, station_stock
from dockflow.plans.store import VersionedTable, read_stored, write_table
from dockflow.session import path_exists

STOCK_SCHEMA = "uid bigint, dt timestamp, empty boolean"
LOG_SCHEMA = "uid bigint, empty_since timestamp, bikes_back timestamp, status string, batch bigint"
KEY = ["uid", "empty_since"]


def alert_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything that was raised, ended or withdrawn, with its batch."""
    path = f"{out_dir}/alerts"
    return read_stored(spark, path, schema=LOG_SCHEMA) if path_exists(spark, path) else spark.createDataFrame([], LOG_SCHEMA)


def standing_alerts(log: DataFrame) -> DataFrame:
    """``uid, empty_since, bikes_back`` of all alerts not withdrawn."""
    last = log.groupBy(*KEY).agg(F.max_by(F.struct("bikes_back", "status"), "batch").alias("last"))
    return last.filter("last.status <> 'withdrawn'").select(*KEY, "last.bikes_back")


def update_alerts(batch: DataFrame, batch_id: int, out_dir: str, minutes: float = 30) -> None:
    """Add a batch of raw snapshot rows and log what it changes."""
    spark, day = batch.sparkSession, F.date_format("dt", "yyyy-MM-dd")
    crawls, changes = (VersionedTable(spark, f"{out_dir}/{name}", STOCK_SCHEMA, "day") for name in ("crawls", "changes"))
    arrived = station_stock(batch.withColumn("dt", F.col("dt").cast("timestamp")))
    days = sorted(r[0] for r in arrived.select(day).distinct().collect())
    if not days:
        return
    merged = arrived.unionByName(crawls.read(days)).groupBy("uid", "dt").agg(F.min("empty").alias("empty"))
    crawls.replace(merged.withColumn("day", day), days)
    changes.replace(state_changes(crawls.read(days).withColumn("day", day), "day"), days)

    latest = crawls.read([max(crawls.parts())]).agg(F.max("dt")).first()[0]
    now = empty_spells(changes.read(), latest, minutes).withColumn("now", F.lit(True))
    before = standing_alerts(alert_log(spark, out_dir).filter(F.col("batch") < batch_id))
    both = now.join(before.select(*KEY, F.col("bikes_back").alias("said"), F.lit(True).alias("before")), KEY, "full_outer")
    news = both.filter("now IS NULL OR before IS NULL OR NOT bikes_back <=> said")
    status = F.when(F.col("now").isNull(), "withdrawn").when(F.col("bikes_back").isNull(), "open").otherwise("over")
    write_table(news.select(*KEY, "bikes_back", status.alias("status"), F.lit(batch_id).alias("batch")), f"{out_dir}/alerts", ["batch"], replace="partitions")
