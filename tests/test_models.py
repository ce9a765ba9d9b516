"""Per-station models against brute force and least squares."""

import random

import numpy as np
import pandas as pd

from dockflow.operators import models


def _brute_median(ys):
    s = sorted(ys)
    n = len(s)
    return (s[(n - 1) // 2] + s[n // 2]) / 2.0


def _brute_tree(X, y, depth, max_depth):
    """Exhaustive search, written independently of MedianTree."""
    med = _brute_median(y)
    sad = sum(abs(v - med) for v in y)
    if depth == max_depth or len(set(y)) == 1:
        return [(med, sad)]
    best = None
    for f in range(len(X[0])):
        vals = sorted(set(r[f] for r in X))
        for a, b in zip(vals, vals[1:]):
            thr = (a + b) / 2
            left = [v for r, v in zip(X, y) if r[f] <= thr]
            right = [v for r, v in zip(X, y) if r[f] > thr]
            ml, mr = _brute_median(left), _brute_median(right)
            cost = sum(abs(v - ml) for v in left) + sum(abs(v - mr) for v in right)
            if best is None or cost < best[0]:
                best = (cost, f, thr)
    if best is None:
        return [(med, sad)]
    _, f, thr = best
    li = [i for i, r in enumerate(X) if r[f] <= thr]
    ri = [i for i, r in enumerate(X) if r[f] > thr]
    return _brute_tree([X[i] for i in li], [y[i] for i in li], depth + 1, max_depth) + _brute_tree(
        [X[i] for i in ri], [y[i] for i in ri], depth + 1, max_depth
    )


def test_depth_one_split_is_absolute_error_split():
    X = np.array([[0, 0, h] for h in range(7)])
    y = np.array([0, 0, 0, 10, 10, 10, 25])
    tree = models.MedianTree(1).fit(X, y)
    assert tree.feature[0] == 2 and tree.threshold[0] == 2.5
    assert sorted(set(tree.value)) == [0.0, 10.0]


def test_tree_matches_brute_force():
    rng = random.Random(1)
    for _ in range(25):
        n = rng.randint(1, 40)
        X = [[rng.randint(1, 3), rng.randint(0, 6), rng.randint(0, 23)] for _ in range(n)]
        y = [rng.choice([0, 0, 1, 2, 3, 5, 8]) for _ in range(n)]
        leaves = _brute_tree(X, y, 0, 4)
        tree = models.MedianTree(4).fit(np.array(X), np.array(y))
        assert tree.leaves == len(leaves)
        assert tree.abs_error == sum(s for _, s in leaves)


def test_weights_equal_repeated_rows():
    rng = np.random.default_rng(0)
    X = rng.integers(0, 5, size=(60, 3))
    y = rng.integers(0, 6, size=60)
    df = pd.DataFrame(X, columns=list("abc")).assign(y=y)
    hist = df.groupby(list("abcy")).size().reset_index(name="w")
    t1 = models.MedianTree(4).fit(X, y)
    t2 = models.MedianTree(4).fit(hist[list("abc")].to_numpy(), hist["y"].to_numpy(), hist["w"].to_numpy())
    assert np.array_equal(t1.predict(X), t2.predict(X))
    assert t1.abs_error == t2.abs_error


def _train_frame(spark, rng, uid, n):
    rows = []
    for i in range(n):
        a, b, c = rng.integers(0, 30, size=3)
        rows.append((uid, int(i % 53) + 1, int(i % 7), int(i % 24), int(a), int(b), int(c)))
    return rows


def test_spark_tree_and_prediction_expression(spark):
    rng = np.random.default_rng(5)
    rows = []
    for uid in (1, 2, 3):
        for r in _train_frame(spark, rng, uid, 120):
            rows.append(r + (int(rng.integers(0, 9)),))
    df = spark.createDataFrame(
        rows,
        "uid bigint, weeknum int, dayofweek int, hour int, rent_count_48_24 bigint, rent_count_25_24 bigint, "
        "rent_count_168_144 bigint, rent_count bigint",
    )
    trees = models.fit_seasonal_tree(df)
    scored = df.join(trees, "uid").withColumn("p", models.tree_prediction()).toPandas()
    pdf = df.toPandas()
    for uid, g in pdf.groupby("uid"):
        local = models.MedianTree(4).fit(g[["weeknum", "dayofweek", "hour"]].to_numpy(), g["rent_count"].to_numpy())
        s = scored[scored.uid == uid].sort_values(["weeknum", "dayofweek", "hour", "rent_count"])
        g = g.sort_values(["weeknum", "dayofweek", "hour", "rent_count"])
        assert np.allclose(s["p"].to_numpy(), local.predict(g[["weeknum", "dayofweek", "hour"]].to_numpy()))
    t = trees.orderBy("uid").toPandas()
    assert (t.train_rows == 120).all() and (t.leaves <= 16).all()


def test_linear_matches_lstsq(spark):
    rng = np.random.default_rng(2)
    X = rng.integers(0, 20, size=(50, 3))
    y = 1 + 2 * X[:, 0] - X[:, 1] + 0.5 * X[:, 2]
    rows = [(9, int(a), int(b), int(c), int(round(v * 2))) for (a, b, c), v in zip(X, y)]
    df = spark.createDataFrame(
        rows, "uid bigint, rent_count_48_24 bigint, rent_count_25_24 bigint, rent_count_168_144 bigint, rent_count bigint"
    )
    got = models.fit_local_linear(df).first()
    A = np.column_stack([np.ones(50), X])
    coef = np.linalg.lstsq(A, np.array([r[-1] for r in rows], dtype=float), rcond=None)[0]
    assert np.allclose([got.intercept, got.coef_48_24, got.coef_25_24, got.coef_168_144], coef)
    assert got.train_rows == 50


def test_linear_minimum_norm_and_constant_inputs(spark):
    rows = [(1, a, a, 3, 2 * a) for a in range(10)] + [(2, 4, 4, 4, y) for y in (1, 2, 6)]
    df = spark.createDataFrame(
        rows, "uid bigint, rent_count_48_24 bigint, rent_count_25_24 bigint, rent_count_168_144 bigint, rent_count bigint"
    )
    got = {r.uid: r for r in models.fit_local_linear(df).collect()}
    assert np.allclose([got[1].coef_48_24, got[1].coef_25_24, got[1].coef_168_144], [1, 1, 0])
    assert np.allclose([got[2].coef_48_24, got[2].coef_25_24, got[2].coef_168_144, got[2].intercept], [0, 0, 0, 3])


def test_grouped_fit_and_predict_any_estimator(spark):
    rows = [(u, float(x), float(3 * x + u), i) for u in (1, 2) for i, x in enumerate(range(10))]
    df = spark.createDataFrame(rows, "uid bigint, x double, rent_count double, dt bigint")
    fitted = models.grouped_fit(df, ["x"], models.LeastSquares)
    only_one = fitted.filter("uid = 1")
    pred = models.grouped_predict(df, only_one, ["x"], carry=("dt", "rent_count")).toPandas()
    assert set(pred.uid) == {1}
    assert np.allclose(pred.prediction, pred.rent_count)


def test_station_without_training_rows_is_listed(spark):
    rows = [(1, "train"), (1, "test"), (2, "test"), (2, "test")]
    df = spark.createDataFrame(rows, "uid bigint, split string")
    out = models.stations_without_model(df).collect()
    assert [(r.uid, r.test_rows) for r in out] == [(2, 2)]


def test_add_predictions_keeps_stations_with_every_model(spark):
    rows = [(u, float(x), float(2 * x), i) for u in (1, 2) for i, x in enumerate(range(6))]
    df = spark.createDataFrame(rows, "uid bigint, x double, rent_count double, dt bigint")
    full = models.grouped_fit(df, ["x"], models.LeastSquares)
    tree = models.grouped_fit(df, ["x"], lambda: models.MedianTree(2))
    out = models.add_predictions(df, {"a": (full, ["x"]), "b": (tree.filter("uid = 2"), ["x"])}).toPandas()
    assert set(out.uid) == {2} and {"a", "b"} <= set(out.columns)
    assert np.allclose(out.a, out.rent_count)


def test_registered_models_on_real_training_rows(spark, data_dir):
    from dockflow import jobs

    tables = f"{data_dir}/sf0.01"
    rows = jobs.time_split(spark, tables).filter("split = 'train'").toPandas()
    trees = {r.uid: r for r in jobs.fit_seasonal_tree(spark, tables).collect()}
    lin = {r.uid: r for r in jobs.fit_local_linear(spark, tables).collect()}
    assert set(trees) == set(lin) == set(rows.uid)
    for uid, g in rows.groupby("uid"):
        X = g[["weeknum", "dayofweek", "hour"]].values.tolist()
        leaves = _brute_tree(X, g.rent_count.tolist(), 0, 4)
        assert trees[uid].leaves == len(leaves)
        assert trees[uid].train_abs_error == sum(s for _, s in leaves)
        assert trees[uid].train_rows == len(g)
        A = np.column_stack([np.ones(len(g)), g[["rent_count_48_24", "rent_count_25_24", "rent_count_168_144"]]])
        if np.linalg.matrix_rank(A) == 4:
            coef = np.linalg.lstsq(A, g.rent_count.to_numpy(dtype=float), rcond=None)[0]
            got = [lin[uid].intercept, lin[uid].coef_48_24, lin[uid].coef_25_24, lin[uid].coef_168_144]
            assert np.allclose(got, coef, atol=1e-7)
