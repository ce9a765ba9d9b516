import re
import struct
from collections import Counter
from math import log

import pytest
import xxhash

from dockflow.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    trios = list(zip(words, words[1:], words[2:]))
    often, covered = Counter(trios), set()
    for i, trio in enumerate(trios):
        if often[trio] > 1:
            covered |= {i, i + 1, i + 2}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_statistics_match_plain_counts(documents, odd_texts):
    texts = [*odd_texts, "a b a b a b x ## <p>", "one two three four one two three", "q\nq\n\nq r"]
    docs = documents([(i, t, "s") for i, t in enumerate(texts)])
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for row in quality_rules.text_statistics(docs).select("doc_id", *names).collect():
        assert tuple(row[n] for n in names) == counted(texts[row.doc_id]), texts[row.doc_id][:50]


def test_text_unlike_the_trusted_part_is_dropped(spark, documents):
    def text(stem, i):
        return " ".join(f"{stem}{(i * 7 + k * 13) % 97}" for k in range(60 + i % 5))

    docs = documents([(i, text("good" if i % 4 else "junk", i), "s") for i in range(200)])
    trusted = docs.filter("doc_id % 4 > 0 AND doc_id < 100").select("doc_id")
    rows = quality_rules.apply_rules(docs.select("doc_id", "text"), quality_rules.bucket_weights(docs, trusted)).collect()
    assert len(rows) == 200
    assert all(r.kept == (r.doc_id % 4 > 0) and not r.base_failed for r in rows)


def test_empty_table(documents):
    docs = documents([])
    weights = quality_rules.bucket_weights(docs, docs.select("doc_id"))
    assert quality_rules.apply_rules(docs, weights).count() == 0


def test_every_good_document_is_trusted(spark, tmp_path):
    """If all are labelled good, the trusted part is the corpus and no n-gram
    is commoner in either."""
    docs = spark.range(21_000).selectExpr("id AS doc_id", "concat('w', id % 40, ' v', id % 7) AS text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    assert quality_rules.document_rules(spark, str(tmp_path)).filter("ratio != 0").count() == 0


def ngrams(text, buckets):
    """Buckets of all unigrams and bigrams, hashed word by word."""
    codes = [xxhash.xxh64_intdigest(w.encode(), 42) for w in WORD.findall(text or "")]
    packed = [struct.pack("<Q", c) for c in codes]
    pairs = [xxhash.xxh64_intdigest(b, xxhash.xxh64_intdigest(a, 42)) for a, b in zip(packed, packed[1:])]
    return [c % buckets for c in codes + pairs]


def test_ratio_matches_a_plain_count(documents, odd_texts):
    texts = [*odd_texts, *(" ".join(f"w{(i * k) % 11}" for k in range(40 + 7 * i)) for i in range(8))]
    docs, trusted, buckets = documents([(i, t, "s") for i, t in enumerate(texts)]), {3, 12, 14, 17}, 64
    raw = Counter(b for t in texts for b in ngrams(t, buckets))
    good = Counter(b for i in trusted for b in ngrams(texts[i], buckets))
    share = sum(good.values()) / sum(raw.values())
    weight = {b: log((good[b] + quality_rules.SMOOTHING) / (n * share + quality_rules.SMOOTHING)) for b, n in raw.items()}
    ids = docs.filter(docs.doc_id.isin(*trusted)).select("doc_id")
    rows = quality_rules.apply_rules(docs, quality_rules.bucket_weights(docs, ids, buckets=buckets))
    assert rows.columns[:len(docs.columns)] == docs.columns
    for r in rows.collect():
        own = [weight[b] for b in ngrams(texts[r.doc_id], buckets)]
        ratio = sum(own) / len(own) if own else 0.0
        assert r.ratio == pytest.approx(ratio, abs=1e-4)
        assert r.kept == (not r.base_failed and r.ratio >= quality_rules.LEAST_RATIO)
        assert r.words == "w"  # a caller's column
