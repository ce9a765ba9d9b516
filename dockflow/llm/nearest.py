"""Exact top-k search by inner product with two cover trees.

Vectors are dealt to the nearest of some centres, queries to fewer and larger
cells than candidates. The product of any two vectors in a pair of cells is
bounded by the cells' centres and covering radii. A pair of cells that can't
reach the k-th score which another cell assures its queries is skipped before
any vector is moved. The others meet in blocks of bounded size. A task indexes its block of each side in
a cover tree and walks both trees together, skipping pairs of nodes by the same
bounds and the worst k-th score of the node's queries so far. Blocks are then
merged by score.

Components are scaled to integers, so scores are exact and ties are real;
they go to the smaller id.

Defined results: vectors that are null or hold null or non-finite components
take no part. Vectors only meet others of the same length. A row is never its
own neighbour. With fewer than k candidates all are returned; an empty table
gives an empty result. Repeated rows with different ids are ranked each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm.stored import written
from dockflow.session import ship_package

NEIGHBOURS = 10
SCALE = 1024
QUERY_EVERY = 100
#: Rows per block, on average. Cells with more are dealt into several blocks.
CANDIDATE_BLOCK, QUERY_BLOCK = 4096, 4096
#: Centres that vectors are dealt to, at most.
CENTRES = 1024
#: Nodes of either tree with more points are split. Few queries share a worst score.
LEAF, QUERY_LEAF = 256, 16
#: Children of a tree node, at most.
FANOUT = 16
_NONE = np.iinfo(np.int64).min


@dataclass
class Node:
    """Points ``rows`` within ``radius`` of the point ``centre``."""

    centre: int
    radius: float
    rows: np.ndarray
    children: list[Node]


def cover_tree(points: np.ndarray, leaf: int = LEAF) -> Node:
    """A tree over all points. A node's children are centred on points that
    earlier ones don't cover at half the node's radius, until all are covered or
    there are enough for leaves half full; each point goes to its nearest centre."""

    def build(centre: int, rows: np.ndarray) -> Node:
        far = np.linalg.norm(points[rows] - points[centre], axis=1)
        node = Node(centre, float(far.max(initial=0)), rows, [])
        if len(rows) <= leaf or node.radius == 0:
            return node
        centres, nearest, owner = [centre], far, np.zeros(len(rows), int)
        most = min(FANOUT, 2 * -(-len(rows) // leaf))
        while len(centres) < most and nearest.max() > node.radius / 2:
            centres.append(int(rows[(nearest > node.radius / 2).argmax()]))
            far = np.linalg.norm(points[rows] - points[centres[-1]], axis=1)
            closer = far < nearest
            owner[closer], nearest = len(centres) - 1, np.minimum(far, nearest)
        node.children = [build(c, rows[owner == i]) for i, c in enumerate(centres) if (owner == i).any()]
        return node

    return build(0, np.arange(len(points)))


class DualSearch:
    """Top-k of one block of queries among one block of candidates."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int = NEIGHBOURS):
        self.query_ids, self.ids, self.k = query_ids, ids, k
        largest = np.abs(queries).max(initial=0).astype(float) * np.abs(points).max(initial=0) * max(1, queries.shape[1])
        exact = np.float64 if largest < 2**53 else np.int64  # doubles hold whole numbers up to there
        self.queries, self.points = queries.astype(exact), points.astype(exact)
        self.norms = [np.linalg.norm(x.astype(float), axis=1) for x in (queries, points)]
        self.scores = np.full((len(queries), k), _NONE)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.compared = 0
        if len(queries) and len(points):
            top, other = cover_tree(queries.astype(float), QUERY_LEAF), cover_tree(points.astype(float))
            self.visit(top, [other])

    def within_reach(self, q: Node, nodes: list[Node]) -> list[Node]:
        """The nodes, likeliest first, that may hold a product as large as the
        worst k-th score below ``q``."""
        centres, radii = [n.centre for n in nodes], np.array([n.radius for n in nodes])
        bounds = (self.points[centres] @ self.queries[q.centre]).astype(float)
        bounds += q.radius * self.norms[1][centres] + radii * self.norms[0][q.centre] + q.radius * radii
        bounds += 1e-9 * np.abs(bounds) + 1e-6
        worst = self.scores[q.rows, -1].min()
        return [nodes[i] for i in np.argsort(-bounds, kind="stable") if bounds[i] >= worst]

    def visit(self, q: Node, nodes: list[Node]) -> None:
        """Search ``nodes`` for the queries below ``q``. Wide nodes are opened on
        the way down; a leaf of queries takes the likeliest nodes first, and
        twice as many each time, as its worst score settles early."""
        if q.children:
            nodes = self.within_reach(q, nodes)
            nodes = [c for n in nodes for c in (n.children if n.radius > q.radius and n.children else [n])]
            for child in q.children:
                self.visit(child, nodes)
            return
        step = 1
        while nodes := self.within_reach(q, nodes):
            near, nodes = nodes[:step], nodes[step:]
            leaves = [n.rows for n in near if not n.children]
            nodes += [c for n in near for c in n.children]
            if leaves:
                self.compare(q.rows, np.concatenate(leaves))
            step *= 2

    def compare(self, some: np.ndarray, rows: np.ndarray) -> None:
        """Score all pairs of two groups and keep each query's best."""
        self.compared += len(some) * len(rows)
        scores = (self.queries[some] @ self.points[rows].T).astype(np.int64)
        scores[self.ids[rows] == self.query_ids[some][:, None]] = _NONE
        least = np.maximum(self.scores[some, -1], _NONE + 1)
        if len(rows) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        query, other = np.nonzero(scores >= least[:, None])
        if not len(query):
            return
        # The best so far and the new ones in one order; each query has k or more.
        owner = np.concatenate([np.repeat(np.arange(len(some)), self.k), query])
        ids = np.concatenate([self.found[some].ravel(), self.ids[rows][other]])
        found = np.concatenate([self.scores[some].ravel(), scores[query, other]])
        order = np.lexsort((ids, -np.maximum(found, _NONE + 1), owner))
        starts = np.searchsorted(owner[order], np.arange(len(some)))
        best = order[starts[:, None] + np.arange(self.k)]
        self.scores[some], self.found[some] = found[best], ids[best]


def scaled(vector: str, scale: int = SCALE) -> Column:
    """The vector's components times ``scale``, rounded down; null for
    vectors that take no part."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(odd, F.lit(True)), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


class Cells:
    """Centres for vectors of each length; a length without any has the origin."""

    def __init__(self, centres: list[list[int]], cells: int, query_cells: int):
        self.shares = cells, query_cells
        self.by_width: dict[int, np.ndarray] = {}
        for width in {len(c) for c in centres}:
            self.by_width[width] = np.unique(np.array([c for c in centres if len(c) == width], float).reshape(-1, width), axis=0)

    def centres(self, width: int, side: int) -> np.ndarray:
        """Centres for candidates (side 0) or queries (side 1)."""
        return self.by_width.get(width, np.zeros((1, width)))[:self.shares[side]]

    def nearest(self, vectors: pd.Series, side: int) -> pd.DataFrame:
        """Each vector's cell and its distance from the centre."""
        widths = vectors.map(len).to_numpy()
        cell, far = np.zeros(len(vectors), np.int32), np.zeros(len(vectors))
        for width in np.unique(widths):
            own, centres = widths == width, self.centres(width, side)
            points = np.array(vectors[own].tolist(), float).reshape(-1, width)
            cell[own] = best = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
            far[own] = np.linalg.norm(points - centres[best], axis=1)
        return pd.DataFrame({"cell": cell, "far": far})

    def meeting(self, candidates: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
        """``width, cell, parts, query_cell, query_parts`` of all pairs of cells
        that may hold one of the ``k`` best, given each cell's ``width, cell,
        count, radius``."""
        found = []
        for width, asked in queries.groupby("width"):
            others = candidates[candidates["width"] == width]
            p, q = (self.centres(width, side)[x["cell"]] for side, x in enumerate((others, asked)))
            reach, other_reach = asked["radius"].to_numpy()[:, None], others["radius"].to_numpy()
            middle = q @ p.T
            slack = reach * np.linalg.norm(p, axis=1) + other_reach * np.linalg.norm(q, axis=1)[:, None] + reach * other_reach
            slack += 1e-9 * (np.abs(middle) + slack) + 1e-6
            full = others["count"].to_numpy() > k  # a query isn't its own neighbour
            assured = np.where(full, middle - slack, -np.inf).max(axis=1)
            at, other = np.nonzero(middle + slack >= assured[:, None])
            parts = (1 + (x["count"].to_numpy() - 1) // size for x, size in ((others, CANDIDATE_BLOCK), (asked, QUERY_BLOCK)))
            own_parts, query_parts = parts
            found.append(pd.DataFrame({
                "width": width, "cell": others["cell"].to_numpy()[other], "parts": own_parts[other],
                "query_cell": asked["cell"].to_numpy()[at], "query_parts": query_parts[at],
            }))
        return pd.concat(found)


def top_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best candidates of every
    query. ``vectors`` has ``vec_id`` and ``embedding``; all its rows are
    candidates."""
    rows = vectors.select("vec_id", scaled("embedding").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")).filter("v IS NOT NULL AND vec_id IS NOT NULL")
    count = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    if not count["queries"]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    cells, query_cells = (min(CENTRES, 1 + n // size) for n, size in ((count["rows"], CANDIDATE_BLOCK), (count["queries"], QUERY_BLOCK)))
    layout = Cells([r.v for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("v").limit(cells).collect()], cells, query_cells)

    def dealt(df: DataFrame, side: int) -> DataFrame:
        @F.pandas_udf("cell int, far double")
        def nearest(v: pd.Series) -> pd.DataFrame:
            return layout.nearest(v, side)

        return written(df.select("vec_id", "v", F.size("v").alias("width"), nearest("v").alias("_at")).select("vec_id", "v", "width", "_at.*"))

    points, asked = dealt(rows, 0), dealt(rows.filter("asks"), 1)
    # At most one row per centre and vector length each.
    sizes = [x.groupBy("width", "cell").agg(F.count("*").alias("count"), F.max("far").alias("radius")).toPandas() for x in (points, asked)]
    pairs = vectors.sparkSession.createDataFrame(layout.meeting(*sizes, k), "width int, cell int, parts int, query_cell int, query_parts int")

    def blocks(df: DataFrame, own: str, parts: str, other: str, other_parts: str, queries: bool) -> DataFrame:
        """Copies of each vector for all blocks of the cells that its own meets."""
        df = df.withColumnRenamed("cell", own).join(F.broadcast(pairs), ["width", own])
        every = F.explode(F.sequence(F.lit(0), F.col(other_parts) - 1)).alias(f"{other}_part")
        place = F.pmod(F.xxhash64("vec_id"), F.col(parts)).cast("int").alias(f"{own}_part")
        return df.select("vec_id", "v", F.lit(queries).alias("asks"), "width", own, other, place, every)

    def search(group: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for part in (group[group["asks"]], group[~group["asks"]]):
            sides += [part["vec_id"].to_numpy(np.int64), np.array(part["v"].tolist(), np.int64).reshape(len(part), group["width"].iat[0])]
        if not len(sides[0]) or not len(sides[2]):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        found = DualSearch(*sides, k)
        good = found.scores > _NONE
        return pd.DataFrame({"query_id": np.repeat(sides[0], good.sum(axis=1)), "vec_id": found.found[good], "score": found.scores[good]})

    meet = blocks(points, "cell", "parts", "query_cell", "query_parts", False).unionByName(blocks(asked, "query_cell", "query_parts", "cell", "parts", True))
    best = meet.groupBy("width", "cell", "cell_part", "query_cell", "query_cell_part").applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest vectors of every hundredth one among all."""
    ship_package(spark)
    return top_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % QUERY_EVERY == 0)
