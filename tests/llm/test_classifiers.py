import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dockflow.llm import quality_classifier, toxicity
from dockflow.llm.labelled import is_held_out, training_sample


@pytest.fixture(scope="module")
def tables(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return docs, labels, folder


def held_out(rows, labels, label):
    known = rows.filter("held_out").join(labels, "doc_id").select("score", "predicted", F.col(label).alias("y")).toPandas()
    good, bad = (known[known["y"] == y] for y in (1, 0))
    assert min(len(good), len(bad)) > 90
    return (good["predicted"] == 1).mean(), (bad["predicted"] == 0).mean()


def test_quality_on_held_out_documents(spark, tables):
    docs, labels, folder = tables
    rows = quality_classifier.document_quality(spark, folder)
    hit, clear = held_out(rows, labels, "quality")
    assert hit > 0.98 and clear > 0.95
    assert rows.filter("score IS NULL OR score < 0 OR score > 1").count() == 0


def test_toxicity_on_held_out_documents(spark, tables):
    docs, labels, folder = tables
    hit, clear = held_out(toxicity.document_toxicity(spark, folder), labels, "toxic")
    assert hit > 0.88 and clear > 0.97


def test_odd_texts_get_scores(documents, odd_texts):
    sample = pd.DataFrame({"text": ["good plain words here"] * 30 + ["bad!! words!! here!!"] * 30 + [None], "y": [1] * 30 + [0] * 30 + [0]})
    weights, net = quality_classifier.train(sample, steps=50), toxicity.train(sample, rounds=1, steps=3)
    docs = documents([(i, t, "s") for i, t in enumerate(odd_texts)])
    for scored in (quality_classifier.score_quality(docs, weights, into="new"), toxicity.score_toxicity(docs, net, into="new")):
        assert scored.columns == [*docs.columns, "new"]
        values = [r.new for r in scored.orderBy("doc_id").collect()]
        assert len(values) == len(odd_texts) and all(0 <= v <= 1 for v in values)
        assert values[0] == values[1] == values[2] and values[4] == values[5]


def test_learning_rows_are_bounded_and_never_held_out(tables):
    docs, labels, _ = tables
    sample = training_sample(docs, labels, "toxic", 50)
    assert sample["y"].value_counts().to_dict() == {0: 50, 1: 50}
    held = set(docs.filter(is_held_out(F.col("doc_id"))).select("text").toPandas()["text"])
    free = set(docs.filter(~is_held_out(F.col("doc_id"))).select("text").toPandas()["text"])
    assert not set(sample["text"]) & (held - free)


def test_empty_sample_and_table(documents):
    nothing = pd.DataFrame({"text": [], "y": []})
    docs = documents([])
    assert quality_classifier.score_quality(docs, quality_classifier.train(nothing, steps=2)).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.train(nothing)).count() == 0


def test_gradients_match_differences():
    net = toxicity.GatedNetwork(np.zeros(4, np.int32))
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    rng = np.random.default_rng(0)
    x, y = rng.standard_normal((6, 5, toxicity.WIDTH)), np.array([0, 1, 1, 0, 1])
    grads = net.gradients(x, y)[0]
    for name in ("in_f", "rec_f", "in_b", "rec_b", "bias_b", "attend", "out", "shift"):
        value, at = net.p[name], tuple(min(1, n - 1) for n in net.p[name].shape)
        value[at] += 1e-4
        above = net.gradients(x, y)[2]
        value[at] -= 2e-4
        below = net.gradients(x, y)[2]
        value[at] += 1e-4
        assert (above - below) / 2e-4 == pytest.approx(grads[name][at], rel=1e-3, abs=1e-6)


def plain_features(text):
    """Bucket counts of a text, from single words and pairs of words."""
    words, counts = text.split(), {}
    for one in words:
        b = int(quality_classifier.ngram_buckets([one.encode()])[0][0])
        counts[b] = counts.get(b, 0) + 1
    for pair in zip(words, words[1:]):
        b = int(quality_classifier.ngram_buckets([" ".join(pair).encode()])[0][2])
        counts[b] = counts.get(b, 0) + 1
    return {b: 10 * n / (2 * len(words) - 1) for b, n in counts.items()} | {quality_classifier.BUCKETS: 1.0}


def test_regression_matches_plain_updates():
    texts = ["a fine day by the sea", "buy buy now now now", "the sea is calm", "now buy the sea"]
    labels, z, n = [1, 0, 1, 0], {}, {}
    model = quality_classifier.FtrlLogistic()

    def weight(b):
        if abs(z.get(b, 0)) <= model.l1:
            return 0.0
        return -(z[b] - np.sign(z[b]) * model.l1) / ((model.beta + n[b] ** 0.5) / model.alpha + model.l2)

    def probability(text):
        return 1 / (1 + np.exp(-sum(weight(b) * x for b, x in plain_features(text).items())))

    for k in range(30):
        for y in (0, 1):
            text = [t for t, label in zip(texts, labels, strict=True) if label == y][k % 2]
            error = probability(text) - y
            for b, x in plain_features(text).items():
                w, g, old = weight(b), error * x, n.get(b, 0.0)
                n[b] = old + g * g
                z[b] = z.get(b, 0.0) + g - (n[b] ** 0.5 - old ** 0.5) / model.alpha * w
    weights = quality_classifier.train(pd.DataFrame({"text": texts, "y": labels}), steps=30)
    asked = [*texts, "calm day", "now"]
    assert quality_classifier.score_texts(asked, weights) == pytest.approx([probability(t) for t in asked], abs=1e-5)


def test_a_document_scores_as_its_worst_window():
    # Made-up texts: toxic ones hold the word "vile" somewhere.
    rng = np.random.default_rng(3)

    def text(toxic, size=70):
        words = [f"w{i}" for i in rng.integers(0, 400, size)]
        if toxic:
            words[int(rng.integers(size))] = "vile"
        return " ".join(words)

    y = np.arange(120) % 2
    net = toxicity.train(pd.DataFrame({"text": [text(t) for t in y], "y": y}), rounds=2, steps=40)
    for size in (5, 32, 33, 56, 57, 400):
        words = text(True, size).split()
        starts = range(0, max(size - toxicity.WINDOW, 0) + toxicity.STRIDE, toxicity.STRIDE)
        windows = [" ".join(words[i:i + toxicity.WINDOW]) for i in starts if i == 0 or i + toxicity.WINDOW - toxicity.STRIDE < size]
        whole = toxicity.score_texts([" ".join(words)], net)[0]
        assert whole == pytest.approx(toxicity.score_texts(windows, net).max(), abs=1e-6) and whole > 0.5
