"""Groups of stations with alike weeks, by k-means on their rental profiles.

A profile is the share of a station's rentals in each of the 168 hours of the
week, so large and small stations compare. Profiles stay distributed; only the
centres, a few hundred numbers, travel between rounds, and each round sums up
profiles per cluster before they are shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.session import cut_lineage

WEEK_HOURS = 7 * 24
#: A profile counts as settled if no other centre is nearer by more than this.
TOLERANCE = 1e-7


def usage_profiles(hourly: DataFrame) -> DataFrame:
    """``uid, profile``: for every station with rentals the shares of its
    rentals by hour of the week, from Monday 00:00."""
    slot = (F.weekday("dt") * 24 + F.hour("dt")).alias("slot")
    slots = hourly.groupBy("uid", slot).agg(F.sum("rent_count").alias("rentals")).filter("rentals > 0")
    week = slots.groupBy("uid").agg(F.sum("rentals").alias("total"), F.map_from_entries(F.collect_list(F.struct("slot", "rentals"))).alias("by_slot"))
    hours = F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))
    return week.select("uid", F.transform(hours, lambda h: F.coalesce(F.element_at("by_slot", h), F.lit(0)) / F.col("total")).alias("profile"))


def distances(profile: str, centres: np.ndarray) -> Column:
    """Distances of a profile to all centres."""

    @F.pandas_udf("array<double>")
    def of(profiles: pd.Series) -> pd.Series:
        points = np.stack(profiles.tolist()) if len(profiles) else np.zeros((0, centres.shape[1]))
        return pd.Series([np.linalg.norm(centres - p, axis=1) for p in points])

    return of(profile)


def _nearest(d: str) -> Column:
    """The first of the nearest centres, so that equal profiles go together."""
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def _farthest(profiles: DataFrame, centres: np.ndarray) -> tuple[float, list[float]]:
    """The profile that lies farthest from its nearest centre."""
    gap = profiles.select("uid", "profile", F.array_min(distances("profile", centres)).alias("gap"))
    row = gap.orderBy(F.desc("gap"), "uid").select("gap", "profile").first()
    return row["gap"], row["profile"]


def first_centres(profiles: DataFrame, k: int) -> np.ndarray:
    """Up to ``k`` different profiles, each the farthest from those before."""
    start = profiles.orderBy("uid").select("profile").first()
    centres = np.array([start["profile"]] if start else np.zeros((0, WEEK_HOURS)))
    while start and len(centres) < k:
        gap, profile = _farthest(profiles, centres)
        if gap == 0:
            break
        centres = np.vstack([centres, profile])
    return centres


def usage_clusters(hourly: DataFrame, k: int = 4) -> DataFrame:
    """``uid, cluster, distance`` for every station with rentals.

    Profiles go to the nearest centre and centres to the mean of their
    profiles, until no profile is nearer to another cluster's centre. A
    cluster that loses all profiles starts again at the farthest one. There
    are fewer than ``k`` clusters only if there are fewer different profiles.
    """
    profiles = cut_lineage(usage_profiles(hourly))
    centres = first_centres(profiles, k)
    if not len(centres):
        return profiles.select("uid", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    while True:
        placed = profiles.withColumn("d", distances("profile", centres)).select("uid", "profile", _nearest("d").alias("cluster"))
        sums = placed.select("cluster", F.posexplode("profile").alias("slot", "share")).groupBy("cluster", "slot").agg(F.avg("share").alias("mean"))
        means = {(r.cluster, r.slot): r["mean"] for r in sums.collect()}  # k x 168 of them
        empty = [c for c in range(len(centres)) if (c, 0) not in means]
        if empty:
            centres[empty[0]] = _farthest(profiles, np.delete(centres, empty, axis=0))[1]
            continue
        centres = np.array([[means[c, s] for s in range(WEEK_HOURS)] for c in range(len(centres))])
        own = placed.withColumn("d", distances("profile", centres)).withColumn("distance", F.get("d", F.col("cluster")))
        if own.agg(F.max(F.col("distance") - F.array_min("d"))).first()[0] <= TOLERANCE:
            return own.select("uid", "cluster", "distance")
