"""Per-station demand models, fitted for every station in one job.

* The **seasonal tree** predicts hourly rentals from ISO week, weekday and
  hour with a depth-limited regression tree whose leaves are medians and
  whose splits minimise the summed absolute deviation. MLlib trees only know
  variance impurity, so the fit runs in pandas per station. Its input is
  first reduced in Spark to a weighted histogram of distinct
  ``(week, weekday, hour, rent_count)`` values, so a station's group is bounded
  by the calendar, not by the length of its history.
* The **local linear** model is ordinary least squares on the three lagged
  sums. Spark computes exact integer sums per station (a map-side partial
  aggregation); only the 3x3 pseudo-inverse per station runs in numpy.

Both models are stored as one row per station. Scoring is a join on ``uid``
followed by a plain column expression (the tree is stored as a complete
binary tree of fixed size and walked with ``aggregate``), so prediction never
leaves the JVM.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.operators.features import LOCAL_FEATURES, SEASONAL_FEATURES
from dockflow.session import sized_broadcast

TREE_DEPTH = 4


# Median tree on weighted rows -------------------------------------------------


def _median_sad(hist: np.ndarray, ys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Median (mean of the two middle values when even) and summed absolute
    deviation for each row of a weight histogram over sorted values ``ys``."""
    n = hist.sum(axis=1)
    cum = hist.cumsum(axis=1)
    lo = (n + 1) // 2
    hi = n // 2 + 1
    i_lo = (cum >= lo[:, None]).argmax(axis=1)
    i_hi = (cum >= hi[:, None]).argmax(axis=1)
    med = (ys[i_lo] + ys[i_hi]) / 2.0
    sad = (hist * np.abs(ys[None, :] - med[:, None])).sum(axis=1)
    return med, sad


class MedianTree:
    """Regression tree with median leaves and absolute-error splits.

    Splits are thresholds midway between consecutive distinct values, rows
    with ``x <= threshold`` going left. A node is split unless it is at the
    maximum depth, pure, or has no threshold at all; ties between splits go
    to the earlier feature, then the lower threshold. Costs are sums of
    integer weights times half-integers, so ties are exact.

    The fitted tree is a complete binary tree of ``2**depth - 1`` internal
    nodes (``feature``, ``threshold``; a node that stopped early sends every
    row left with threshold +inf) and ``2**depth`` leaf values.
    """

    def __init__(self, max_depth: int = TREE_DEPTH):
        self.max_depth = max_depth

    def fit(self, X, y, sample_weight=None) -> "MedianTree":
        X = np.asarray(X, dtype=float)
        y = np.asarray(y, dtype=float)
        w = np.ones(len(y), dtype=np.int64) if sample_weight is None else np.asarray(sample_weight, dtype=np.int64)
        d = self.max_depth
        self.feature = np.zeros(2**d - 1, dtype=np.int32)
        self.threshold = np.full(2**d - 1, np.inf)
        self.value = np.zeros(2**d)
        self.leaves = 0
        self.abs_error = 0.0
        self.ys, yi = np.unique(y, return_inverse=True)
        self._grow(0, 0, X, yi, w)
        return self

    def _hist(self, yi, w, rows=None) -> np.ndarray:
        h = np.zeros(len(self.ys))
        np.add.at(h, yi, w)
        return h

    def _best_split(self, X, yi, w):
        best = None
        for f in range(X.shape[1]):
            vals, inv = np.unique(X[:, f], return_inverse=True)
            if len(vals) < 2:
                continue
            H = np.zeros((len(vals), len(self.ys)))
            np.add.at(H, (inv, yi), w)
            left = H.cumsum(axis=0)[:-1]
            right = H.sum(axis=0)[None, :] - left
            cost = _median_sad(left, self.ys)[1] + _median_sad(right, self.ys)[1]
            j = int(np.argmin(cost))
            if best is None or cost[j] < best[0]:
                best = (cost[j], f, (vals[j] + vals[j + 1]) / 2.0)
        return best

    def _grow(self, node: int, depth: int, X, yi, w) -> None:
        hist = self._hist(yi, w)[None, :]
        med, sad = _median_sad(hist, self.ys)
        split = None
        if depth < self.max_depth and len(np.unique(yi)) > 1:
            split = self._best_split(X, yi, w)
        if split is None:
            self.leaves += 1
            self.abs_error += float(sad[0])
            span = 2 ** (self.max_depth - depth)
            first = (node + 1) * span - 1 - (2**self.max_depth - 1)
            self.value[first : first + span] = med[0]
            return
        _, f, thr = split
        self.feature[node] = f
        self.threshold[node] = thr
        go_left = X[:, f] <= thr
        self._grow(2 * node + 1, depth + 1, X[go_left], yi[go_left], w[go_left])
        self._grow(2 * node + 2, depth + 1, X[~go_left], yi[~go_left], w[~go_left])

    def predict(self, X) -> np.ndarray:
        X = np.asarray(X, dtype=float)
        node = np.zeros(len(X), dtype=np.int64)
        for _ in range(self.max_depth):
            f = self.feature[node]
            left = X[np.arange(len(X)), f] <= self.threshold[node]
            node = np.where(left, 2 * node + 1, 2 * node + 2)
        return self.value[node - (2**self.max_depth - 1)]


class LeastSquares:
    """Ordinary least squares with intercept; minimum-norm when not unique."""

    rcond = 1e-10

    def fit(self, X, y, sample_weight=None) -> "LeastSquares":
        X = np.asarray(X, dtype=float)
        y = np.asarray(y, dtype=float)
        xm, ym = X.mean(axis=0), y.mean()
        Xc = X - xm
        self.coef = np.linalg.pinv(Xc.T @ Xc, rcond=self.rcond) @ (Xc.T @ (y - ym))
        self.intercept = float(ym - self.coef @ xm)
        return self

    def predict(self, X) -> np.ndarray:
        return np.asarray(X, dtype=float) @ self.coef + self.intercept


# Seasonal tree as a Spark job -------------------------------------------------

TREE_SCHEMA = (
    "uid bigint, leaves bigint, train_rows bigint, train_abs_error double, "
    "tree_feature array<int>, tree_threshold array<double>, tree_value array<double>"
)


def _tree_fitter(features: Sequence[str], target: str, depth: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = MedianTree(depth).fit(pdf[list(features)].to_numpy(), pdf[target].to_numpy(), pdf["w"].to_numpy())
        return pd.DataFrame(
            {
                "uid": [int(pdf["uid"].iloc[0])],
                "leaves": [tree.leaves],
                "train_rows": [int(pdf["w"].sum())],
                "train_abs_error": [tree.abs_error],
                "tree_feature": [tree.feature.tolist()],
                "tree_threshold": [tree.threshold.tolist()],
                "tree_value": [tree.value.tolist()],
            }
        )

    return fit


def fit_seasonal_tree(
    train: DataFrame,
    features: Sequence[str] = SEASONAL_FEATURES,
    target: str = "rent_count",
    depth: int = TREE_DEPTH,
) -> DataFrame:
    """One median tree per station: ``uid, leaves, train_rows, train_abs_error`` and the tree."""
    hist = train.groupBy("uid", *features, target).agg(F.count("*").alias("w"))
    return hist.groupBy("uid").applyInPandas(_tree_fitter(features, target, depth), TREE_SCHEMA)


def tree_prediction(features: Sequence[str] = SEASONAL_FEATURES, depth: int = TREE_DEPTH) -> Column:
    """Walk the stored complete tree (columns ``tree_*``) for each row."""
    xs = F.array(*[F.col(c).cast("double") for c in features])

    def step(node, _):
        f = F.get(F.col("tree_feature"), node)
        return F.when(F.get(xs, f) <= F.get(F.col("tree_threshold"), node), node * 2 + 1).otherwise(node * 2 + 2)

    leaf = F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(0), step)
    return F.get(F.col("tree_value"), leaf - (2**depth - 1))


# Local linear model as a Spark job --------------------------------------------


def _coef_names(features: Sequence[str], target: str) -> list[str]:
    return ["coef" + f[len(target):] if f.startswith(target) else "coef_" + f for f in features]


def fit_local_linear(train: DataFrame, features: Sequence[str] = LOCAL_FEATURES, target: str = "rent_count") -> DataFrame:
    """One least-squares model per station: ``uid, intercept, coef_*, train_rows``.

    Sums of products are exact integers when the inputs are integers, so a
    station with collinear inputs gets an exactly singular scatter matrix and
    the minimum-norm solution on centred inputs.
    """
    k = len(features)
    x = [F.col(c) for c in features]
    y = F.col(target)
    aggs = [F.count("*").alias("n"), F.sum(y).alias("sy")]
    aggs += [F.sum(x[i]).alias(f"s{i}") for i in range(k)]
    aggs += [F.sum(x[i] * x[j]).alias(f"s{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(x[i] * y).alias(f"s{i}y") for i in range(k)]
    sums = train.groupBy("uid").agg(*aggs)
    names = _coef_names(features, target)
    schema = "uid bigint, intercept double, " + ", ".join(f"{n} double" for n in names) + ", train_rows bigint"

    def solve(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            m = len(pdf)
            n = pdf["n"].astype(object).to_numpy()
            s = [pdf[f"s{i}"].astype(object).to_numpy() for i in range(k)]
            sy = pdf["sy"].astype(object).to_numpy()
            M = np.zeros((m, k, k))
            v = np.zeros((m, k))
            for i in range(k):
                v[:, i] = (n * pdf[f"s{i}y"].astype(object).to_numpy() - s[i] * sy).astype(float)
                for j in range(i, k):
                    cij = (n * pdf[f"s{i}_{j}"].astype(object).to_numpy() - s[i] * s[j]).astype(float)
                    M[:, i, j] = M[:, j, i] = cij
            coef = np.einsum("mij,mj->mi", np.linalg.pinv(M, rcond=LeastSquares.rcond), v)
            mean_x = np.stack([(s[i] / n).astype(float) for i in range(k)], axis=1)
            intercept = (sy / n).astype(float) - (coef * mean_x).sum(axis=1)
            out = {"uid": pdf["uid"], "intercept": intercept}
            out.update({names[i]: coef[:, i] for i in range(k)})
            out["train_rows"] = pdf["n"]
            yield pd.DataFrame(out)

    return sums.mapInPandas(solve, schema)


def linear_prediction(features: Sequence[str] = LOCAL_FEATURES, target: str = "rent_count") -> Column:
    expr = F.col("intercept")
    for f, c in zip(features, _coef_names(features, target)):
        expr = expr + F.col(c) * F.col(f)
    return expr


# Scoring ----------------------------------------------------------------------


def score_with_models(rows: DataFrame, tree_models: DataFrame, linear_models: DataFrame) -> DataFrame:
    """Both predictions for every row whose station has both models.

    Rows of stations lacking either model are dropped. Model tables hold one
    row per station; they are broadcast when their counted size allows,
    otherwise joined with a shuffle on ``uid``.
    """
    tree = sized_broadcast(tree_models.select("uid", "tree_feature", "tree_threshold", "tree_value"))
    lin = sized_broadcast(linear_models.drop("train_rows"))
    scored = rows.join(tree, "uid").join(lin, "uid")
    return scored.withColumns(
        {"global_prediction": tree_prediction(), "local_prediction": linear_prediction()}
    ).drop("tree_feature", "tree_threshold", "tree_value", "intercept", *_coef_names(LOCAL_FEATURES, "rent_count"))


def hourly_predictions(test: DataFrame, tree_models: DataFrame, linear_models: DataFrame) -> DataFrame:
    """``uid, dt, D, rent_count, global_prediction, local_prediction`` for scored test rows."""
    return score_with_models(test, tree_models, linear_models).select(
        "uid", "dt", "D", "rent_count", "global_prediction", "local_prediction"
    )


def stations_without_model(split_rows: DataFrame) -> DataFrame:
    """Stations with test rows but no training rows, and their test row count."""
    per = split_rows.groupBy("uid").agg(
        F.sum((F.col("split") == "test").cast("bigint")).alias("test_rows"),
        F.sum((F.col("split") == "train").cast("bigint")).alias("train_rows"),
    )
    return per.filter((F.col("test_rows") > 0) & (F.col("train_rows") == 0)).select("uid", "test_rows")


# Any estimator, one per station -----------------------------------------------


def grouped_fit(
    df: DataFrame,
    features: Sequence[str],
    make_estimator: Callable[[], object],
    target: str = "rent_count",
    key: str = "uid",
) -> DataFrame:
    """Fit ``make_estimator()`` once per station; one row per station with the
    pickled model (``key, train_rows, model``).

    The estimator needs ``fit(X, y)`` and ``predict(X)``. A station's rows
    meet in one task, so its history must fit in a task's memory (one row per
    hour for the hourly tables).
    """
    cols = [key, *features, target]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        est = make_estimator()
        est.fit(pdf[list(features)].to_numpy(), pdf[target].to_numpy())
        return pd.DataFrame({key: [pdf[key].iloc[0]], "train_rows": [len(pdf)], "model": [pickle.dumps(est)]})

    return df.select(*cols).groupBy(key).applyInPandas(fit, f"{key} bigint, train_rows bigint, model binary")


def grouped_predict(
    df: DataFrame,
    models: DataFrame,
    features: Sequence[str],
    out: str = "prediction",
    key: str = "uid",
    carry: Sequence[str] = ("dt",),
) -> DataFrame:
    """Score each row with its own station's pickled model; rows of stations
    without a model are dropped. Rows and models are co-grouped by station."""
    keep = [key, *carry]

    def score(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or model.empty:
            return pd.DataFrame({c: [] for c in [*keep, out]})
        est = pickle.loads(model["model"].iloc[0])
        res = rows[keep].copy()
        res[out] = np.asarray(est.predict(rows[list(features)].to_numpy()), dtype=float)
        return res

    schema = df.select(*keep).schema.simpleString()[len("struct<"):-1].replace(":", " ") + f", {out} double"
    return (
        df.select(*keep, *[c for c in features if c not in keep])
        .groupBy(key)
        .cogroup(models.select(key, "model").groupBy(key))
        .applyInPandas(score, schema)
    )


def add_predictions(
    df: DataFrame,
    configured: dict[str, tuple[DataFrame, Sequence[str]]],
    key: str = "uid",
    carry: Sequence[str] = ("dt",),
) -> DataFrame:
    """One prediction column per configured model (name -> (pickled model
    table, feature columns)). A row is kept only if its station has every
    model, as each prediction is an inner join on the row keys."""
    out = None
    for name, (fitted, features) in configured.items():
        pred = grouped_predict(df, fitted, features, out=name, key=key, carry=carry)
        out = pred if out is None else out.join(pred, [key, *carry])
    return df.join(out, [key, *carry]) if out is not None else df
