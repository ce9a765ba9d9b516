import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from dockflow.llm import nearest


def test_results_match_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 150)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 8)).round(1)
    vectors[300:420] = vectors[0]  # ties
    rows = [(i, [float(x) for x in v], "e") for i, v in enumerate(vectors)]
    rows += [(900, None, "e"), (910, [1.0, None] * 4, "e"), (920, [math.nan] * 8, "e"), (930, [math.inf] * 8, "e"), (940, [1.0, 2.0], "e"), (950, [3.0, 4.0], "e")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = nearest.top_neighbours(table, F.col("vec_id") % 10 == 0).collect()
    used = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v, _ in rows if i < 900 or i > 930}
    expected = set()
    for q in (i for i in used if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(used[q], v)), i) for i, v in used.items() if i != q and len(v) == len(used[q]))
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:10])}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_tree_covers_its_points_and_prunes():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16)) * 400
    points = (centres[rng.integers(30, size=4000)] + rng.normal(size=(4000, 16))).round().astype(np.int64)

    def check(node):
        assert np.linalg.norm(points[node.rows] - points[node.centre], axis=1).max() <= node.radius + 1e-6
        if node.children:
            assert sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
        for child in node.children:
            check(child)

    check(nearest.cover_tree(points.astype(float)))
    search = nearest.DualSearch(np.arange(200), points[:200], np.arange(4000), points)
    assert search.compared < 200 * 4000 / 4


def test_cells_out_of_reach_never_meet():
    rng = np.random.default_rng(6)
    groups = np.eye(4) * 1000
    points = np.concatenate([g + rng.normal(size=(50, 4)) for g in groups]).round()
    layout = nearest.Cells([g.tolist() for g in groups], 4, 4)
    at = layout.nearest(pd.Series(list(points)), 0)
    sizes = at.groupby("cell")["far"].agg(["count", "max"]).reset_index().set_axis(["cell", "count", "radius"], axis=1).assign(width=4)
    pairs = layout.meeting(sizes, sizes, 10)
    assert sorted(zip(pairs["cell"], pairs["query_cell"])) == [(i, i) for i in range(4)]
    # With fewer than k others in its own cell, a query must look everywhere.
    assert len(layout.meeting(sizes.assign(count=10), sizes, 10)) == 16


def test_large_components_stay_exact():
    points = np.array([[2**29 + 1, 3], [2**29, 5], [7, 2**29]])
    search = nearest.DualSearch(np.array([0]), points[:1], np.arange(3), points, k=2)
    assert search.scores.tolist() == [[(2**29 + 1) * 2**29 + 15, 7 * (2**29 + 1) + 3 * 2**29]]


def test_empty_table(spark):
    assert nearest.top_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
