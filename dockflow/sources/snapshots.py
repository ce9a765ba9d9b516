"""The monthly snapshot export: one row per listed place per crawl.

The export stores every place column as text, as the terminals report it.
:func:`typed_snapshots` is the one place where that text becomes typed
values; every other job starts from its output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.columns import plain_double, split_bikes

PLACE_COLUMNS = [
    "uid", "lat", "lng", "name", "number", "bikes",
    "bike_racks", "free_racks", "place_type", "bike_numbers",
]
SNAPSHOT_COLUMNS = PLACE_COLUMNS + ["dt"]

TYPED_SCHEMA = (
    "uid bigint, lat double, lng double, name string, number string, bikes double, "
    "bike_racks double, free_racks double, place_type string, bike_numbers array<string>, "
    "dt timestamp"
)


def read_raw_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The export as stored (counts and bike lists as text), `dt` as timestamp."""
    df = spark.read.parquet(path)
    return df.withColumn("dt", F.col("dt").cast("timestamp"))


def typed_snapshots(raw: DataFrame, month: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Type the raw export: counts to double (non-numbers null), lists to arrays.

    With ``month`` (``yyyyMM``) only the rows of that calendar month are kept;
    the bound is a plain range on ``dt``, so it reaches the Parquet scan as a
    pushed filter. One output row per input row; repeats stay. ``keep`` names
    further columns to carry along.
    """
    if month is not None:
        start = F.to_timestamp(F.lit(month + "01"), "yyyyMMdd")
        raw = raw.filter((F.col("dt") >= start) & (F.col("dt") < F.add_months(start, 1).cast("timestamp")))
    return raw.select(
        F.col("uid").try_cast("bigint").alias("uid"),
        F.col("lat").try_cast("double").alias("lat"),
        F.col("lng").try_cast("double").alias("lng"),
        "name",
        "number",
        plain_double("bikes").alias("bikes"),
        plain_double("bike_racks").alias("bike_racks"),
        plain_double("free_racks").alias("free_racks"),
        "place_type",
        split_bikes("bike_numbers").alias("bike_numbers"),
        F.col("dt").cast("timestamp").alias("dt"),
        *keep,
    )


def load_snapshots(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    """Typed snapshots of the export at ``path``, optionally one month only."""
    return typed_snapshots(read_raw_snapshots(spark, path), month)
