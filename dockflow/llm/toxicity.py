"""Toxicity by a small bidirectional recurrent network with attention.

Every word enters as the sum of a hashed word embedding and hashed embeddings
of its leading and trailing characters. A forward and a backward gated
recurrent layer read a window of words, attention pools their states, and a
logistic unit gives the window's probability. Windows overlap and cover the
whole text; a document scores as its worst window. The network is trained in
numpy on a bounded sample of labelled documents.

Only documents carry labels, so each training round first finds every
document's worst windows under the current network and learns from those.
Words and character groups spread evenly over both classes share a zero
embedding; the others start from how much oftener they occur in toxic texts.

Defined results: a null or empty text is scored as one window of padding.
Repeated rows get equal scores; an empty table gives an empty result. Other
columns of the input are kept and never read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.labelled import is_held_out, training_sample
from dockflow.llm.words import blocks, mix, read_words
from dockflow.session import ship_package

WINDOW, STRIDE = 32, 24
#: Hash slots of word and character groups.
SLOTS = 1 << 20
WIDTH = 8
#: Leading bytes taken as character inputs; the trailing four are added.
PREFIXES = (4, 5, 6, 7)
#: How unevenly a group must be spread over the classes to become an input
#: (the likelihood-ratio statistic of its document counts).
LEAST_EVIDENCE = 18.0
#: Documents of each class to learn from, at most.
TRAIN_ROWS_PER_CLASS = 3000
PREDICT_FROM = 0.5
#: Windows run through the network together.
BATCH = 4096


def word_slots(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of every word, ``(inputs, words)``, and where each text's
    words begin: one slot for the whole word, one for each prefix and whether
    the word goes on after it, and one for the ending."""
    words = read_words(texts, lower=True, letters=True, cut=True)
    found = [words.codes()]
    for k in PREFIXES:
        lead = words.first & np.uint64((1 << 8 * k) - 1)
        found.append(mix(lead * np.uint64(32) + (2 * k + (words.length > k)).astype(np.uint64)))
    tail = words.last >> (np.clip(words.length - 4, 0, 4) * 8).astype(np.uint64)
    found.append(mix(tail * np.uint64(32) + np.uint64(31)))
    return np.stack([(codes >> np.uint64(24)).astype(np.int32) & (SLOTS - 1) for codes in found]), words.begin


def window_words(begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of all overlapping windows, ``(windows, WINDOW)``, and
    each window's text. Positions past a text's end give padding (-1)."""
    size = np.diff(begin)
    count = 1 + np.maximum(0, -(-(size - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(size)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = begin[text] + nth * STRIDE
    words = at[:, None] + np.arange(WINDOW)
    return np.where(words < begin[text + 1][:, None], words, -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GatedNetwork:
    """Parameters, forward pass and gradients. Arrays are time-major.

    ``row_of`` gives each hash slot's embedding row. Row 0 is a fixed zero
    vector, shared by padding and all groups that tell nothing.
    """

    def __init__(self, row_of: np.ndarray, seed: int = 7):
        self.row_of = row_of
        rng = np.random.default_rng(seed)

        def init(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.p = {"words": 0.1 * rng.standard_normal((int(row_of.max()) + 1, WIDTH)).astype(np.float32)}
        self.p["words"][0] = 0
        for side in "fb":  # gates in the order update, reset, candidate
            self.p |= {f"in_{side}": init(WIDTH, 3 * WIDTH), f"rec_{side}": init(WIDTH, 3 * WIDTH), f"bias_{side}": np.zeros(3 * WIDTH, np.float32)}
        self.p |= {"attend": init(2 * WIDTH), "out": init(2 * WIDTH), "shift": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        """States after each step of one recurrent layer."""
        w, u, b = (self.p[f"{k}_{side}"] for k in ("in", "rec", "bias"))
        h, out = np.zeros(x.shape[1:], np.float32), np.empty_like(x)
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            a, r = x[t] @ w + b, h @ u
            gates = _sigmoid(a[:, :2 * WIDTH] + r[:, :2 * WIDTH])
            z, reset = gates[:, :WIDTH], gates[:, WIDTH:]
            new = np.tanh(a[:, 2 * WIDTH:] + reset * r[:, 2 * WIDTH:])
            if keep is not None:
                keep.append((t, h, z, reset, new, r[:, 2 * WIDTH:]))
            h = new + z * (h - new)
            out[t] = h
        return out

    def forward(self, x: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Probabilities of windows given their inputs ``(WINDOW, n, WIDTH)``."""
        steps = {s: [] if keep is not None else None for s in "fb"}
        h = np.concatenate([self._read(x, s, steps[s]) for s in "fb"], axis=2)
        weight = h @ self.p["attend"]
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnk->nk", weight, h)
        if keep is not None:
            keep |= {"steps": steps, "h": h, "weight": weight, "pooled": pooled}
        return _sigmoid(pooled @ self.p["out"] + self.p["shift"])

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[dict, np.ndarray, float]:
        """Gradients of the mean log loss for the parameters and the inputs."""
        k: dict = {}
        p = self.forward(x, k)
        loss = -np.mean(np.log(np.where(y == 1, p, 1 - p) + 1e-7))
        d = ((p - y) / len(y)).astype(np.float32)
        g = {"out": k["pooled"].T @ d, "shift": d.sum(keepdims=True)}
        pooled = d[:, None] * self.p["out"]
        along = np.einsum("nk,tnk->tn", pooled, k["h"])
        score = k["weight"] * (along - (k["weight"] * along).sum(axis=0))
        g["attend"] = np.einsum("tn,tnk->k", score, k["h"])
        dh_all = k["weight"][..., None] * pooled + score[..., None] * self.p["attend"]
        dx = np.zeros_like(x)
        for side, part in (("f", slice(0, WIDTH)), ("b", slice(WIDTH, None))):
            w, u = self.p[f"in_{side}"], self.p[f"rec_{side}"]
            gw, gu, gb = np.zeros_like(w), np.zeros_like(u), np.zeros(3 * WIDTH, np.float32)
            dh = np.zeros(x.shape[1:], np.float32)
            for t, before, z, reset, new, r in reversed(k["steps"][side]):
                dh = dh + dh_all[t, :, part]
                dnew = dh * (1 - z) * (1 - new * new)
                da = np.concatenate([dh * (before - new) * z * (1 - z), dnew * r * reset * (1 - reset), dnew], axis=1)
                dr = np.concatenate([da[:, :2 * WIDTH], dnew * reset], axis=1)
                gw += x[t].T @ da
                gb += da.sum(axis=0)
                gu += before.T @ dr
                dx[t] += da @ w.T
                dh = dh * z + dr @ u.T
            g |= {f"in_{side}": gw, f"rec_{side}": gu, f"bias_{side}": gb}
        return g, dx, float(loss)


class _Adam:
    def __init__(self, params: dict, rate: float):
        self.m, self.v = ({k: np.zeros_like(x) for k, x in params.items()} for _ in range(2))
        self.params, self.rate, self.t = params, rate, 0

    def step(self, grads: dict) -> None:
        self.t += 1
        for k, g in grads.items():
            self.m[k] += 0.1 * (g - self.m[k])
            self.v[k] += 0.01 * (g * g - self.v[k])
            self.params[k] -= self.rate * (self.m[k] / (1 - 0.9**self.t)) / (np.sqrt(self.v[k] / (1 - 0.99**self.t)) + 1e-7)


def first_copies(texts: list[str | None]) -> np.ndarray:
    """Positions of texts whose smallest hashed word pair no earlier text has:
    near copies nearly always share it, and would pass for evidence."""
    keys = np.arange(len(texts)).astype(np.uint64)
    for start, part in blocks(texts):
        words = read_words(part, lower=True, letters=True, cut=True)
        pairs = mix(words.codes()[:-1] * np.uint64(3) + words.codes()[1:])
        for i in np.flatnonzero(np.diff(words.begin) > 1):
            keys[start + i] = pairs[words.begin[i]:words.begin[i + 1] - 1].min()
    return np.sort(np.unique(keys, return_index=True)[1])


def informative_slots(slots: np.ndarray, text: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of all slots (0 for those that tell nothing) and, for
    each row, how much likelier its slot is in a toxic document (log ratio)."""
    seen = np.zeros((2, SLOTS))
    for one in slots:
        pairs = np.unique(text.astype(np.int64) * SLOTS + one)
        for label in (0, 1):
            seen[label] += np.bincount(pairs[y[pairs // SLOTS] == label] % SLOTS, minlength=SLOTS)
    total = np.bincount(y, minlength=2)[:, None].astype(float)
    seen = np.minimum(seen, total)
    expected = seen.sum(axis=0) * total / total.sum()
    parts = [seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)),
             (total - seen) * np.log(np.maximum(total - seen, 1e-9) / np.maximum(total - expected, 1e-9))]
    rows = np.flatnonzero(2 * sum(x.sum(axis=0) for x in parts) >= LEAST_EVIDENCE)
    row_of = np.zeros(SLOTS, np.int32)
    row_of[rows] = 1 + np.arange(len(rows))
    share = (seen[:, rows] + 0.5) / (total + 1)
    return row_of, np.concatenate(([0.0], np.log(share[1] / share[0])))


def train(sample: pd.DataFrame, rounds: int = 3, steps: int = 120, batch: int = 128, rate: float = 0.01, seed: int = 7) -> GatedNetwork:
    """A network learnt from ``text, y`` rows."""
    sample = sample.iloc[first_copies(sample["text"].tolist())]
    y = sample["y"].to_numpy(np.int64)
    if len(set(y)) < 2:  # nothing to tell apart: every text gets the label seen
        net = GatedNetwork(np.zeros(SLOTS, np.int32), seed)
        net.p["out"][:] = 0
        net.p["shift"][:] = 0 if not len(y) else 5 * (2 * y[0] - 1)
        return net
    slots, windows, text, word_text, words_before = [], [], [], [], 0
    for start, part in blocks(sample["text"].tolist()):
        found, begin = word_slots(part)
        w, t = window_words(begin)
        slots.append(found)
        windows.append(np.where(w < 0, -1, w + words_before))
        text.append(t + start)
        word_text.append(start + np.repeat(np.arange(len(part)), np.diff(begin)))
        words_before += found.shape[1]
    slots, windows, text = np.concatenate(slots, axis=1), np.concatenate(windows), np.concatenate(text)
    row_of, lean = informative_slots(slots, np.concatenate(word_text), y)
    net = GatedNetwork(row_of, seed)
    net.p["words"][:, 0] = np.clip(lean, -2, 4) / 2
    rows = np.append(row_of[slots], np.zeros((len(slots), 1), np.int32), axis=1)
    rng, adam = np.random.default_rng(seed), _Adam(net.p, rate)
    score = net.p["words"][rows, 0].sum(axis=0)[windows].max(axis=1)
    for turn in range(rounds):
        if turn:
            score = score_windows(net, rows, windows)
        order = np.lexsort((-score, text))
        rank = np.arange(len(order)) - np.searchsorted(text[order], text[order])
        toxic = order[(rank == 0) & (y[text[order]] == 1)]
        clean = order[(rank < 2) & (y[text[order]] == 0)]
        for _ in range(steps):
            chosen = np.concatenate([rng.choice(toxic, batch // 2), rng.choice(clean, batch // 2)])
            at = rows[:, windows[chosen].T]
            grads, dx, _ = net.gradients(net.p["words"][at].sum(axis=0), y[text[chosen]])
            grads["words"] = np.zeros_like(net.p["words"])
            for one in at:
                np.add.at(grads["words"], one, dx)
            grads["words"][0] = 0
            adam.step(grads)
    return net


def score_windows(net: GatedNetwork, rows: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Probabilities of windows, given the embedding rows of all words (the
    last one padding). Windows without any known group share one input, so
    the network reads it once."""
    known = np.flatnonzero(rows.any(axis=0))
    x = np.zeros((rows.shape[1], WIDTH), np.float32)
    x[known] = net.p["words"][rows[:, known]].sum(axis=0)
    filled = np.zeros(rows.shape[1], bool)
    filled[known] = True
    read = np.flatnonzero(filled[windows].any(axis=1))
    out = np.full(len(windows), net.forward(np.zeros((WINDOW, 1, WIDTH), np.float32))[0])
    for i in range(0, len(read), BATCH):
        out[read[i:i + BATCH]] = net.forward(x[windows[read[i:i + BATCH]].T])
    return out


def score_texts(texts: list[str | None], net: GatedNetwork) -> np.ndarray:
    """Each text's highest window probability."""
    out = np.empty(len(texts))
    for start, part in blocks(texts):
        slots, begin = word_slots(part)
        rows = np.append(net.row_of[slots], np.zeros((len(slots), 1), np.int32), axis=1)
        windows, text = window_words(begin)
        firsts = np.searchsorted(text, np.arange(len(part)))
        out[start:start + len(part)] = np.maximum.reduceat(score_windows(net, rows, windows), firsts)
    return out


def score_toxicity(docs: DataFrame, net: GatedNetwork, text: str = "text", into: str = "score") -> DataFrame:
    """Add each document's toxicity; no row is moved between machines."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(texts.tolist(), net))

    return docs.withColumn(into, score(F.col(text)))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> GatedNetwork:
    """The network for a corpus and its labels (``doc_id, toxic``)."""
    return train(training_sample(docs, labels, "toxic", TRAIN_ROWS_PER_CLASS))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a network learnt from the labelled ones."""
    ship_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    net = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs.select("doc_id", "text"), net).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"),
    )
