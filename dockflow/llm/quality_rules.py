"""Quality rules: text statistics and a likelihood ratio of word n-grams.

A document first has to pass simple rules on its length and repetition. The
verdict then comes from two multinomials over hashed word unigrams and
bigrams: one counted over a trusted part of the corpus, one over all of it.
The mean log-likelihood ratio per n-gram says whether a text reads like the
trusted part; every document below a fixed limit is dropped, so the same text
always gets the same verdict.

All of it is column expressions. The counts cover every document; only the
table of bucket weights, whose size is fixed, passes through the driver.

Defined results: a null or empty text has no words and fails the base rules;
its ratio is 0. Repeated rows get equal results. An empty table gives an
empty result. Other columns are kept, unless they have the name of a result or
begin with an underscore.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

#: Hash buckets of n-grams, a power of two.
BUCKETS = 1 << 16
#: Least mean log-likelihood ratio of a kept document.
LEAST_RATIO = -0.1
#: Added to a bucket's count in the trusted part and to the count expected
#: there, so that buckets with little evidence weigh next to nothing.
SMOOTHING = 20.0


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def with_ngrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_words`` and the 64-bit hashes of its ``_unigrams`` and ``_bigrams``."""
    df = docs.withColumn("_words", F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0)))
    df = df.withColumn("_unigrams", F.transform("_words", lambda w: F.xxhash64(w)))
    return df.withColumn("_bigrams", _joined("_unigrams", "_unigrams", 1))


def _joined(left: str, right: str, offset: int) -> Column:
    """Hashes of each element of ``left`` with the one of ``right`` that many
    places on."""
    count = F.greatest(F.size(right) - offset, F.lit(0))
    return F.zip_with(F.slice(left, F.lit(1), count), F.slice(right, F.lit(offset + 1), count), lambda a, b: F.xxhash64(a, b))


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words lying in a window of three words that the
    text has more than once.

    Window hashes are sorted with their positions; equal neighbours repeat.
    Sorted again, each repeated window covers three words or as many as there
    are before the next one. Every step is a column of its own, so that none
    is computed twice.
    """
    df = df.withColumn("_hashes", _joined("_bigrams", "_unigrams", 2))
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    df = df.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    beside = F.arrays_zip(F.col("_sorted").alias("own"), F.concat(F.array(F.lit(None)), "_sorted").alias("left"), F.slice("_sorted", F.lit(2), F.size("_hashes")).alias("right"))
    df = df.withColumn("_beside", beside)

    def again(m: Column) -> Column:
        return m["own"].isNotNull() & (m["own"]["h"].eqNullSafe(m["left"]["h"]) | m["own"]["h"].eqNullSafe(m["right"]["h"]))

    df = df.withColumn("_at", F.sort_array(F.transform(F.filter("_beside", again), lambda m: m["own"]["i"])))
    steps = F.arrays_zip(F.col("_at").alias("at"), F.slice("_at", F.lit(2), F.size("_hashes")).alias("next"))
    covered = F.aggregate(steps, F.lit(0), lambda n, s: n + F.coalesce(F.least(s["next"] - s["at"], F.lit(3)), F.lit(3)))
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_hashes", "_sorted", "_beside", "_at")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the base rules use, the words and their n-grams."""
    whole = F.coalesce(F.col(text), F.lit(""))
    df = with_ngrams(docs, text).withColumn("_lines", F.filter(F.split(whole, "\n", -1), lambda x: F.length(_without(x, SPACE)) > 0))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(_without(whole, SPACE)),
        "n_symbols": F.length(whole) - F.length(_without(whole, SYMBOLS)),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
    }
    return _with_repeated_words(df.withColumns({k: c.cast("long") for k, c in counts.items()}).drop("_lines"))


def base_failed() -> Column:
    """Whether a document is too short or mostly repeats itself."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def bucket_weights(docs: DataFrame, trusted_ids: DataFrame, text: str = "text", buckets: int = BUCKETS) -> list[float]:
    """Log-likelihood ratio of each bucket, trusted part against all documents.

    ``trusted_ids`` has one ``doc_id`` column and may be as long as ``docs``,
    so both are shuffled; the hash join spares sorting the texts. The trusted
    counts are smoothed towards those of the corpus.
    """
    trusted = trusted_ids.select(F.col("doc_id").alias("_trusted")).distinct().hint("shuffle_hash")
    marked = docs.join(trusted, F.col("doc_id") == F.col("_trusted"), "left")
    grams = with_ngrams(marked, text).select("_trusted", F.explode(F.concat("_unigrams", "_bigrams")).alias("hash"))
    counts = grams.groupBy(F.col("hash").bitwiseAND(buckets - 1).cast("int").alias("bucket")).agg(F.count("*").alias("raw"), F.count("_trusted").alias("good"))
    rows = counts.collect()  # at most ``buckets`` rows
    all_raw, all_good = sum(r.raw for r in rows), sum(r.good for r in rows)
    weights = [0.0] * buckets
    for r in rows:
        weights[r.bucket] = log((r.good + SMOOTHING) / (r.raw * all_good / all_raw + SMOOTHING))
    return weights


def likelihood_ratio(weights: list[float]) -> Column:
    """Mean weight of a text's n-grams (see :func:`with_ngrams`); 0 for a text
    without words."""
    table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")
    grams = F.concat("_unigrams", "_bigrams")
    total = F.aggregate(grams, F.lit(0.0), lambda s, h: s + F.get(table, h.bitwiseAND(len(weights) - 1).cast("int")))
    return F.when(F.size("_unigrams") > 0, total / (F.size("_unigrams") + F.size("_bigrams"))).otherwise(0.0)


def apply_rules(docs: DataFrame, weights: list[float], text: str = "text") -> DataFrame:
    """Add the counts, ``ratio``, ``base_failed`` and ``kept`` to ``docs``."""
    df = text_statistics(docs, text).withColumn("ratio", likelihood_ratio(weights)).drop("_words", "_unigrams", "_bigrams")
    return df.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= LEAST_RATIO))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the rules to all documents; all those labelled good are trusted."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return apply_rules(docs, bucket_weights(docs, labels.filter("quality = 1").select("doc_id"))).drop("text")
