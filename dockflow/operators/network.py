"""The graph of rides: how much the network depends on each place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.session import cut_lineage

DAMPING = 0.85
#: Rounds of passing on weight between two cuts of the lineage.
ROUNDS = 8
#: Largest relative change over so many rounds that counts as settled.
SETTLED = 1e-9


def station_centrality(flows: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Weighted PageRank of every place in ``flows (from_uid, to_uid, trips)``:
    ``uid, centrality, trips_from, trips_to``.

    A rider who stops somewhere, by chance or because no trip leaves the place,
    goes on from any place. Both add the same to all places, so the ranks are
    proportional to ``y = 1 + damping * (shares of y from other places)``, and
    places without outgoing trips need no sum of their own in every round.
    Weights are added up per place before they are shuffled.
    """
    edges = cut_lineage(flows.groupBy("from_uid", "to_uid").agg(F.sum("trips").alias("trips")).filter("trips > 0"))
    sides = [edges.select(F.col(f"{x}_uid").alias("uid"), *(F.when(F.lit(x == y), F.col("trips")).otherwise(0).alias(f"trips_{y}") for y in ("from", "to"))) for x in ("from", "to")]
    places = cut_lineage(sides[0].unionByName(sides[1]).groupBy("uid").agg(F.sum("trips_from").alias("trips_from"), F.sum("trips_to").alias("trips_to")))
    leaving = places.select(F.col("uid").alias("from_uid"), F.col("trips_from"))
    shares = cut_lineage(edges.join(leaving, "from_uid").select("from_uid", "to_uid", (damping * F.col("trips") / F.col("trips_from")).alias("share")))

    base = places.select("uid", F.lit(1.0).alias("weight"))
    weights = base.withColumn("weight", F.lit(1 / (1 - damping)))  # their mean in the end, if all places have trips
    while True:
        after = weights
        for _ in range(ROUNDS):
            passed = shares.join(after.withColumnRenamed("uid", "from_uid"), "from_uid").select(F.col("to_uid").alias("uid"), (F.col("share") * F.col("weight")).alias("weight"))
            after = base.unionByName(passed).groupBy("uid").agg(F.sum("weight").alias("weight"))
        after = cut_lineage(after)
        change = after.join(weights.withColumnRenamed("weight", "_before"), "uid").agg(F.max(F.abs(F.col("weight") - F.col("_before")) / F.col("weight")), F.sum("weight")).first()
        weights = after
        if change[0] is None or change[0] <= SETTLED:
            total = change[1] or 1.0
            return places.join(weights, "uid").select("uid", (F.col("weight") / total).alias("centrality"), "trips_from", "trips_to")
