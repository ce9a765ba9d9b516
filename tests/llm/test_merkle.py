"""Manifest proofs against a tree built the plain way."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dockflow.llm import merkle


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    """The root, and for each node the siblings on its way there."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(own):
            run = at // 3 * 3
            paths[leaf].append((nodes[run:at], nodes[at + 1:run + 3]))
            own[leaf] = at // 3
        nodes = [_h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def _expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))) for s in sources}
    trees = {s: _tree([_leaf(r) for r in own[s]]) for s in sources}
    root, over = _tree([trees[s][0] for s in sources])
    found = []
    for s, top in zip(sources, over, strict=True):
        for row, path in zip(own[s], trees[s][1], strict=True):
            found.append((row[0], _leaf(row), trees[s][0], root, _h(*(x for side in path + top for part in side for x in part))))
    return sorted(found, key=str)


@pytest.mark.parametrize("sizes", [(1,), (2, 1), (28, 1, 3, 27, 4, 9), (800, 5)])
def test_matches_plain_tree(spark, sizes):
    rng = random.Random(3)
    ids = rng.sample(range(10**6), sum(sizes))
    names = [None, "ö", "z", "", "a", "B"]
    rows = [(ids.pop(), names[k], rng.choice([None, "en"]), rng.choice([None, 5]), rng.choice([None, "", "x\ny", "Ä"])) for k, n in enumerate(sizes) for _ in range(n)]
    rows += [(None, names[0], "en", 1, "no id"), rows[0]]
    docs = spark.createDataFrame([(*r, 7, "t") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, lo int, tree string")
    leaves = docs.select("source", "doc_id", merkle.leaf([F.col(c) for c in merkle.FIELDS]).alias("digest"))
    got = merkle.manifest(leaves).withColumns({"proof": merkle.proof_digest(F.col("path")), "folded": merkle.folded(F.col("digest"), F.col("path"))}).collect()
    assert all(r.folded == r.root for r in got)
    assert sorted(((r.doc_id, r.digest, r.subroot, r.root, r.proof) for r in got), key=str) == _expected(rows)


def test_changed_rows_fail(spark, tmp_path):
    rows = [(i, f"s{i % 2}", "en", 1, "one\ntwo" if i % 3 else None) for i in range(40)]
    path = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{path}/documents.parquet")
    got = {r.doc_id: r.verified for r in merkle.document_proofs(spark, path).collect()}
    from zlib import crc32
    assert got == {i: not (i % 3 and crc32(str(i).encode()) % 2 == 0) for i in range(40)}
    spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{path}/none/documents.parquet")
    assert merkle.document_proofs(spark, f"{path}/none").count() == 0
