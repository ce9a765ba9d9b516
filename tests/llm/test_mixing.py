import struct
from collections import Counter, defaultdict

import pytest
import xxhash

from dockflow.llm import mixing


def shares(sizes, repeats=3):
    """Targets by resharing the excess over the caps again and again."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while len(capped) < len(names):
        level = (total - sum(repeats * sizes[s] for s in capped)) / sum(weight[s] for s in names if s not in capped)
        over = {s for s in names if s not in capped and level * weight[s] > repeats * sizes[s]}
        if not over:
            break
        capped |= over
    return {s: repeats * sizes[s] if s in capped else level * weight[s] for s in names}


@pytest.fixture(scope="module")
def mixed(documents):
    sources = ["a"] * 700 + ["b"] * 300 + ["c"] * 40 + ["d"] * 5 + [None] * 80 + ["ä"] * 50 + ["e"] * 3
    rows = [(i, None if s == "e" else "w " * (1 + i * 37 % 90), s) for i, s in enumerate(sources)]
    docs = documents([*rows, rows[0], rows[0]])  # repeated rows
    return docs, mixing.mix(docs).collect()


def test_sources_come_near_their_targets(mixed):
    docs, rows = mixed
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").split())
    targets, taken = shares(sizes), defaultdict(int)
    assert len(rows) == docs.count()
    for r in rows:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    for s, target in targets.items():
        assert abs(taken[s] - target) <= 2 * 90
    assert sum(taken.values()) <= sum(sizes.values())


def test_reruns_agree_and_documents_repeat(mixed):
    docs, rows = mixed
    copies = {r.doc_id: r.copies for r in rows}
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    assert Counter(r.doc_id for r in out.collect()) == Counter({i: n * (3 if i == 0 else 1) for i, n in copies.items() if n})


def test_empty_table_and_texts(documents):
    assert mixing.mix(documents([])).count() == 0
    assert [r.copies for r in mixing.mix(documents([(1, None, "a"), (2, "", None)])).collect()] == [1, 1]


def test_copies_match_a_plain_queue(mixed):
    """Every document's finish times, sorted in one list and cut at the budget."""
    _, rows = mixed

    def order(i):
        h = xxhash.xxh64_intdigest(struct.pack("<i", mixing.SEED), xxhash.xxh64_intdigest(struct.pack("<q", i), 42))
        return h - (1 << 64) * (h >> 63)

    queue, words = [], defaultdict(int)
    for r in sorted(rows, key=lambda r: (order(r.doc_id), r.doc_id)):
        words[r.source] += r.size
        for turn in range(3):
            finish = (turn * r.source_size + words[r.source]) / r.target if r.size else 0
            if r.size and finish - r.size / r.target < 1:
                queue.append((finish, order(r.doc_id), r.doc_id, r.size))
    budget, taken = sum(r.size for r in rows), Counter()
    for _, _, i, size in sorted(queue):
        if size > budget:
            break
        budget -= size
        taken[i] += 1
    assert taken == Counter({i: n for i, n in _total((r.doc_id, r.copies) for r in rows if r.size).items() if n})


def _total(pairs):
    out = Counter()
    for i, n in pairs:
        out[i] += n
    return out


def test_documents_that_share_an_id_are_taken_by_themselves(documents):
    rows = [(i, "w " * (1 + i % 50), "ab"[i % 2]) for i in range(400)]
    rows += [(i, "other " * 60, "c") for i in range(0, 400, 9)]  # the same ids again
    docs = documents(rows)
    out, copies = mixing.mixed_documents(docs).collect(), mixing.mix(docs).collect()
    assert Counter((r.doc_id, r.source) for r in out) == Counter({(r.doc_id, r.source): r.copies for r in copies if r.copies})
    assert sum(len(r.text.split()) for r in out) <= sum(len(t.split()) for _, t, _ in rows)
