import random
import re

import numpy as np
import xxhash

from dockflow.llm import simhash
from dockflow.llm.components import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64)) if hashes else 0


def plain_groups(prints):
    """Smallest reachable id by comparing all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] < group[b]:
                    group[b], changed = group[a], True
    return group


def test_groups_match_comparing_all_pairs(documents, odd_texts):
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(400)]
    near = [" ".join(base[:i * 9] + [f"new{i}"] + base[i * 9 + 1:]) for i in range(25)]
    texts = [*odd_texts, *near, *near[:5], *(" ".join(rng.sample(base, 30)) for _ in range(30))]
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    rows = simhash.near_duplicate_groups(documents([(i, t, "s") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(prints)


def test_every_link_of_up_to_three_bits_is_found(spark):
    rng = np.random.default_rng(1)
    start = int(rng.integers(2**62))
    values = {start}
    for _ in range(300):
        flips = rng.choice(64, rng.integers(1, 6), replace=False)
        values.add(start ^ sum(1 << int(b) for b in flips))
    values = sorted(values)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    found = simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    expected = sorted(tuple(sorted((signed[a], signed[b]))) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 3)
    assert sorted(map(tuple, found)) == expected


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (139, 138)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys(range(101, 140), 100)}


def test_empty_table(documents):
    assert simhash.near_duplicate_groups(documents([])).count() == 0


def test_one_row_of_each_group_stays(documents, odd_texts):
    rows = [(i, t, "s") for i, t in enumerate(odd_texts)]
    # An id that two texts share, equal rows, and rows without an id.
    rows += [(3, "quite another text here", "s"), rows[4], rows[4], (None, "no id at all", "s"), (None, "no id at all", "s"), (None, odd_texts[6], "s")]
    kept = simhash.without_near_copies(documents(rows))
    assert kept.columns == documents(rows).columns
    groups = {plain_fingerprint(t) for _, t, _ in rows}
    got = kept.collect()
    assert {plain_fingerprint(r.text) for r in got} == groups and len(got) == len(groups)
    assert sum(r.doc_id is None for r in got) == 1 and {r.text for r in got if r.doc_id == 3} == {"word", "quite another text here"}
