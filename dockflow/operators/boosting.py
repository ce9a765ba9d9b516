"""Boosted trees that forecast hourly rentals for all stations together.

The forecast starts from the station's mean for the hour of day, over the
rows to learn from. Each tree then corrects what is still missing, in shares of
the station's mean, so that busy and quiet stations learn from each other. Trees grow
level by level: Spark sums up errors per leaf, feature and bin in one pass,
and the best splits are chosen from these sums, whose number depends on the
tree and not on the data. A tree is a column expression, so scoring needs no
Python and no join but that with the means.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.operators.features import LOCAL_FEATURES
from dockflow.session import cut_lineage

#: Inputs of the trees: calendar fields, the forecast's start and the lagged
#: sums, the last two in shares of the station's mean. The sums look back a day
#: or more.
SHARES = ("start", *LOCAL_FEATURES)
INPUTS = ("hour", "dayofweek", *(f"{c}_share" for c in SHARES))
BINS, DEPTH, TREES = 32, 3, 12
RATE = 0.2
#: Rows that every leaf must have, and what is added to them when errors are
#: averaged, so that small leaves correct little.
LEAST_ROWS, SHRINK = 100, 100.0
#: Stations with fewer rentals an hour are scaled as if they had so many.
LEAST_MEAN = 0.1


@dataclass
class BoostedTrees:
    """``edges``: upper bounds of each input's bins. A tree lists the splits
    ``(input, bin)`` of its inner nodes, breadth first (None: all rows go
    left), and the values of its ``2**DEPTH`` leaves."""

    edges: dict[str, list[float]]
    trees: list[tuple[list[tuple[str, int] | None], list[float]]] = field(default_factory=list)

    def leaf(self, splits: list[tuple[str, int] | None]) -> Column:
        """The node that a row reaches below the given splits, from 0."""
        level, at = 0, F.lit(0)
        while (1 << level) - 1 < len(splits):
            right = F.lit(0)
            for i, split in enumerate(splits[(1 << level) - 1:(2 << level) - 1]):
                if split:
                    right = F.when(at == i, (F.col(split[0]) > self.edges[split[0]][split[1]]).cast("int")).otherwise(right)
            at, level = at * 2 + F.coalesce(right, F.lit(0)), level + 1
        return at

    def correction(self, tree: tuple[list[tuple[str, int] | None], list[float]]) -> Column:
        return F.get(F.lit(tree[1]), self.leaf(tree[0]))


def start_means(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mean rentals per station and hour of day, and per hour of day (null:
    over all hours)."""
    sums = train.groupBy("uid", "hour").agg(F.sum("rent_count").alias("total"), F.count("rent_count").alias("rows"))
    sums = cut_lineage(sums)
    mean = F.sum("total") / F.sum("rows")
    whole = sums.groupBy("uid").agg(mean.alias("over_all"))
    own = sums.join(whole, "uid").select("uid", "hour", (F.col("total") / F.col("rows")).alias("at_hour"), "over_all")
    return cut_lineage(own), cut_lineage(sums.rollup("hour").agg(mean.alias("network")))


def with_start(rows: DataFrame, means: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Add the forecast's ``start``: the station's mean at that hour; else that
    over all its hours; for an unknown station the network's. ``scale`` is the
    mean over all hours, and inputs that count rentals are divided by it."""
    own, network = means
    out = rows.join(own.select("uid", "hour", "at_hour"), ["uid", "hour"], "left")
    out = out.join(own.select("uid", "over_all").distinct(), "uid", "left")
    hours = network.filter("hour IS NOT NULL")
    everywhere = network.filter("hour IS NULL").agg(F.max("network")).first()[0]
    out = out.join(F.broadcast(hours), "hour", "left")  # 24 rows at most
    start = F.coalesce("at_hour", "over_all", "network", F.lit(everywhere).cast("double"))
    scale = F.greatest(F.coalesce("over_all", F.lit(everywhere).cast("double")), F.lit(LEAST_MEAN))
    out = out.withColumns({"start": start, "scale": scale}).drop("at_hour", "over_all", "network")
    return out.withColumns({f"{c}_share": F.col(c) / F.col("scale") for c in SHARES})


def _bin(value: Column, edges: list[float]) -> Column:
    """The number of edges below a value."""
    return F.size(F.filter(F.lit(edges), lambda edge: value > edge)) if edges else F.lit(0)


def _best_splits(sums: DataFrame, edges: dict[str, list[float]], nodes: int) -> list[tuple[str, int] | None]:
    """For each node the split that lowers the squared error most."""
    total = np.zeros((nodes, len(INPUTS), BINS + 1, 3))
    for r in sums.collect():  # at most nodes x inputs x bins
        total[r.node, r.input, r.bin] = r.error, r.weight, r.rows
    found: list[tuple[str, int] | None] = []
    for node in total:
        best, split = 1e-9, None
        for i, name in enumerate(INPUTS):
            left = np.cumsum(node[i], axis=0)
            whole = left[-1]
            for b in range(len(edges[name])):
                sides = left[b], whole - left[b]
                if min(s[2] for s in sides) >= LEAST_ROWS:
                    gain = sum(e * e / (w * (1 + SHRINK / n)) for e, w, n in sides) - whole[0] ** 2 / (whole[1] * (1 + SHRINK / whole[2]))
                    if gain > best:
                        best, split = gain, (name, b)
        found.append(split)
    return found


def fit(train: DataFrame, trees: int = TREES, depth: int = DEPTH) -> BoostedTrees:
    """Learn from rows with ``start``, the inputs and ``rent_count``."""
    quantiles = train.select(*(F.percentile_approx(n, [i / BINS for i in range(1, BINS)], 10_000).alias(n) for n in INPUTS)).first()
    model = BoostedTrees({n: sorted({float(x) for x in quantiles[n] or []}) for n in INPUTS})
    bins = [F.struct(F.lit(i).alias("input"), _bin(F.col(n), model.edges[n]).alias("bin")) for i, n in enumerate(INPUTS)]
    rows = cut_lineage(train.select(*INPUTS, "scale", F.array(*bins).alias("bins"), (F.col("rent_count") - F.col("start")).alias("error")).filter("error IS NOT NULL"))
    left, weight = F.col("error"), F.col("scale") * F.col("scale")
    for _ in range(trees):
        splits: list[tuple[str, int] | None] = []
        for level in range(depth):
            at = rows.select(model.leaf(splits).alias("node"), (left * F.col("scale")).alias("error"), weight.alias("weight"), F.explode("bins").alias("b"))
            sums = at.groupBy("node", "b.input", "b.bin").agg(F.sum("error").alias("error"), F.sum("weight").alias("weight"), F.count("*").alias("rows"))
            splits += _best_splits(sums, model.edges, 1 << level)
        values = [0.0] * (1 << depth)
        leaves = rows.groupBy(model.leaf(splits).alias("node")).agg((F.sum(left * F.col("scale")) / (F.sum(weight) * (1 + SHRINK / F.count("*")))).alias("value"))
        for r in leaves.collect():
            values[r.node] = RATE * r["value"]
        model.trees.append((splits, values))
        left = left - F.col("scale") * model.correction(model.trees[-1])
    return model


def boosted_demand(train: DataFrame, test: DataFrame) -> DataFrame:
    """``uid, dt, rent_count, prediction`` for every test row, learnt from all
    train rows. Without any, predictions are null."""
    means = start_means(train)
    model = fit(with_start(train, means))
    forecast = F.col("start") + F.col("scale") * sum((model.correction(t) for t in model.trees), F.lit(0.0))
    # Null, as the start is, if there was nothing to learn from.
    return with_start(test, means).select("uid", "dt", "rent_count", F.when(forecast > 0, forecast).when(forecast <= 0, 0.0).alias("prediction"))
