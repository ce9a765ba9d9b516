import os
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from dockflow.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


def test_pieces_match_encoding_whole_texts(spark, documents, odd_texts, vocabulary):
    texts = [*odd_texts, "It's DON'T we'll_go 12,5%", "ΑΣ ΑΣ. İstanbul", "tab\x1cmark a\x85b c\xa0d", "<|endoftext|> x <|EndOfText|>", "é é", "a\0b \0 c"]
    whole, expected = Tokenizer.from_file(vocabulary), {}
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 4096)):
            own = ids[at:at + 4096]
            expected[i, piece] = (at, len(own), zlib.crc32(own.tobytes()), own.tobytes())
    docs = documents([(i, t, "s") for i, t in enumerate(texts)])
    rows = packing.token_pieces(docs, vocabulary, keep_ids=True).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32, bytes(r.ids)) for r in rows} == expected


def check_packing(rows: pd.DataFrame, size: int) -> int:
    """Every sequence is gapless and holds at most ``size`` tokens."""
    rows = rows.sort_values(["sequence_id", "offset"])
    by = rows.groupby("sequence_id")["length"]
    assert (by.cumsum() - rows["length"] == rows["offset"]).all()
    assert by.sum().max() <= size
    return by.ngroups


@pytest.mark.parametrize("kind", ["mixed", "hot", "long", "few"])
def test_few_sequences_are_used(spark, kind):
    rng = np.random.default_rng(5)
    lengths = {
        "mixed": np.minimum(4096, rng.lognormal(6, 1.2, 5000).astype(int) + 1),
        "hot": np.where(rng.random(4000) < 0.4, 700, rng.integers(1, 4097, 4000)),
        "long": rng.integers(2049, 4097, 800),
        "few": np.array([4096, 1, 1, 4095]),
    }[kind]
    pieces = spark.createDataFrame(pd.DataFrame({"doc_id": np.arange(len(lengths)) // 2, "piece": 0, "length": lengths}), "doc_id long, piece int, length long")
    rows = packing.pack(pieces).toPandas()
    assert len(rows) == len(lengths) and sorted(rows["length"]) == sorted(lengths)
    alone = packing.Plan(np.bincount(lengths, minlength=4097))
    alone.best_fit()
    assert check_packing(rows, 4096) <= alone.sequences * 1.005 + 1


def test_every_rank_lies_in_one_run_of_its_stretch():
    plan = packing.plan_sequences(np.bincount(np.minimum(4096, np.random.default_rng(8).lognormal(6, 1.2, 50_000).astype(int) + 1), minlength=4097))
    runs, wide = packing.runs_by_stretch(plan)
    assert len(runs) <= 2 * len(plan.runs)
    wide = dict(zip(wide["length"], wide["wide"]))
    listed = {key: own for key, own in runs.groupby(["length", "stretch"])}
    for length, first, count, sequence, offset in plan.runs[::50]:
        for rank in {first, first + count // 2, first + count - 1}:
            own = listed[length, rank // wide[length]]
            own = own[(own["first"] <= rank) & (rank < own["first"] + own["count"])]
            assert own[["first", "count", "sequence", "offset"]].to_numpy().tolist() == [[first, count, sequence, offset]]


def test_repeats_fit_the_histogram():
    parts = packing.patterns(12)
    assert (parts.sum(axis=1) == 12).all() and len({tuple(p) for p in parts}) == len(parts) == 19
    made = np.bincount(parts[[3, 8]].ravel(), np.repeat([40.0, 25.0], 3), 13)
    repeats = packing.fit_repeats(parts, made, rounds=3000)
    again = np.bincount(parts.ravel(), np.repeat(repeats, 3), 13)
    assert np.abs(again[1:] - made[1:]).max() < 1


def test_empty_table(documents, vocabulary):
    assert packing.packed_documents(documents([]), vocabulary).count() == 0
