"""The filter audit against applying the filters one after another."""

import re
from itertools import permutations

from dockflow.llm import filter_audit


def _fails(rows):
    """Filters that each row fails, told the plain way."""
    out = []
    for doc_id, text, _ in rows:
        t = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        smaller = any((u or "") == t and i is not None and (doc_id is None or i < doc_id) for i, u, _ in rows)
        out.append({
            "A": len(w) < 100, "B": 100 * len(set(w)) < 80 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)), "E": smaller,
        })
    return out


def _expected(rows, labels):
    fails, found = _fails(rows), {}
    for part in {r[2] or "" for r in rows}:
        own = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        total, steps = dict.fromkeys("ABCDE", 0), {}
        for order in permutations("ABCDE"):
            left = set(own)
            for step, f in enumerate(order, 1):
                out = {i for i in left if fails[i][f]}
                left -= out
                total[f] += len(out)
                labelled = [sum(any(q[k] == 1 for q in labels if q[0] == rows[i][0]) for i in out) for k in (1, 2)]
                redundant = sum(fails[i][f] for i in own) - len(out)
                alone = sum(fails[i][f] and sum(fails[i].values()) == 1 for i in own)
                steps["".join(order), step] = len(left), len(out), redundant, alone, *labelled
        found |= {(part, order, step): (*v, total[order[step - 1]]) for (order, step), v in steps.items()}
    return found


def test_matches_filters_applied_in_turn(spark, odd_texts):
    plain = " ".join(f"word{i}" for i in range(120))
    texts = [*odd_texts, plain, plain, plain + " #", "A B C D " * 30, plain.upper(), plain.upper() + " $", "same " * 150]
    rows = [(i, t, None if i % 5 == 0 else "en" if i % 2 else "de") for i, t in enumerate(texts)]
    rows += [rows[3], (None, plain, "en"), (None, "no id", "en"), (50, "no id", "de")]
    labels = [(i, i // 2 % 2, int(i % 3 == 0)) for i in range(0, 20, 2)] + [(12, 1, 1), (12, 0, None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, part string, fails int")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit(docs, known).collect()}
    assert got == _expected(rows, labels)
    assert filter_audit.audit(docs.limit(0), known).count() == 0


def test_shares_are_those_of_all_orders():
    removed = [0, 5, 3, 7, 2, 7, 5, 8]  # made up: what coalitions of three filters remove
    by_order = [0, 0, 0]
    for order in permutations(range(3)):
        seen = 0
        for f in order:
            by_order[f] += removed[seen | 1 << f] - removed[seen]
            seen |= 1 << f
    factors = filter_audit.shapley_operator(3)
    assert [sum(f * v for f, v in zip(row, removed, strict=True)) for row in factors] == by_order
    assert sum(by_order) == 6 * removed[-1]
