"""Near-duplicate groups against comparing all pairs of shingle sets."""

import random
import re

import numpy as np

from dockflow.llm import minhash


def _set(text, size=2):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def _groups(rows):
    sets, group = [_set(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for g, (i, _) in zip(group, rows, strict=True):
        first[g] = min((x for x in (first.get(g), i) if x is not None), default=None)
    return sorted(((i, len(s), first[g]) for (i, _), s, g in zip(rows, sets, group, strict=True)), key=str)


def test_same_groups_as_all_pairs(spark, documents, odd_texts):
    rng = random.Random(5)
    texts = [*odd_texts, "Word", "WORD two", "word two", "x" * 40 + "a b", "x" * 40 + "c b"]
    for size in (12, 60, 300):
        base = [f"w{rng.randrange(400)}" for _ in range(size)]
        for _ in range(25):  # copies of copies: chains whose ends are far apart
            base = list(base)
            for _ in range(rng.randrange(1 + size // 12)):
                base[rng.randrange(size)] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(base))
    ids = rng.sample(range(10**6), len(texts))
    rows = list(zip(ids, texts, strict=True))
    rows += [rows[20], (rows[21][0], "another text of that id"), (None, texts[30])]
    got = minhash.near_duplicate_groups(documents([(i, t, "s") for i, t in rows])).collect()
    assert sorted(map(tuple, got), key=str) == _groups(rows)
    assert minhash.near_duplicate_groups(documents([])).count() == 0


def test_estimates_come_close(spark):
    rng = np.random.default_rng(1)
    for share in (0.2, 0.5, 0.8, 0.95):
        common, rest = rng.integers(0, 2**63, int(2000 * share)), rng.integers(0, 2**63, (2, int(1000 * (1 - share))))
        sets = [np.concatenate([common, r]).astype(np.uint64) for r in rest]
        bits = minhash.packed_bits(minhash.minima(sets)).view(np.int64).tolist()
        row = spark.createDataFrame([tuple(bits)], "a array<long>, b array<long>")
        assert abs(row.select(minhash.estimate(row.a, row.b)).first()[0] - share) < 0.16


def test_parities_never_exceed_the_difference():
    rng = np.random.default_rng(2)
    for size in (1, 50, 5000):
        a = rng.integers(0, 2**63, size).astype(np.uint64)
        b = np.concatenate([a[size // 10:], rng.integers(0, 2**63, size // 5).astype(np.uint64)])
        bits = sum(int(x).bit_count() for x in (minhash.parities(a) ^ minhash.parities(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))


def test_a_node_meets_one_leader_in_a_band(spark):
    nodes, bands = 60, 3
    rows = [(band, str(n).encode(), str(n).encode(), [7] * 5) for band in range(bands) for n in range(nodes)]
    met = minhash.led(spark.createDataFrame(rows, "band long, node binary, group binary, bits array<long>"), 0, 80).collect()
    assert len(met) == bands * (nodes - 1)
    assert len({bytes(r.b) for r in met}) <= bands
