"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in over half of the
hashes of a text's word shingles. Documents link when their fingerprints
differ in at most three bits, and groups are the connected components.

Links are found with an inverted index over bytes at fixed positions. Three
differing bits touch at most three of the eight bytes, so linked fingerprints
share at least five positional bytes. A posting list per single byte would
hold 1/256 of the corpus, so the index is kept for sets of four positions. There
are 14 such sets whose position numbers (0 to 7) have an exclusive or of 0. Any
three positions lie in one of them, and the positions it leaves out are another
one, so linked fingerprints meet in at least one list. For each pair that meets,
the shared bytes are counted; pairs that reach the guaranteed five are verified
bit by bit. A list holds fingerprints with the same four bytes, and equal
fingerprints enter the index once.

Defined results: null and empty texts, and texts without words, have
fingerprint zero and are linked like any other. Rows that repeat have equal
fingerprints. An empty table gives an empty result. Other columns of the
input are ignored.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.components import components
from dockflow.llm.stored import written
from dockflow.session import ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Byte positions that a posting list fixes, one set for each kind of list.
POSITIONS = [p for p in combinations(range(8), 4) if not reduce(xor, p)]
#: The bits of each byte value, as eight counters of one byte.
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.uint8).view("<u8").ravel()


def shingle_hashes(text: str, size: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of every shingle of ``size`` words, A-Z lower-cased; a shorter
    text is one shingle."""
    words = text.encode("utf-8", "replace").lower().split()
    joined = b" ".join(words)
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(joined, SEED)] if words else []
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-size]))
    return [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), (ends[size - 1:] - 1).tolist())]


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as a signed 64-bit integer."""
    hashes = np.array(shingle_hashes(text, size) if text else [], np.uint64)
    if not len(hashes):
        return 0
    counters = _BITS[hashes.view(np.uint8).reshape(-1, 8)]
    # A counter holds up to 255, so that many hashes are added at a time.
    sums = np.add.reduceat(counters, np.arange(0, len(hashes), 255), axis=0)
    ones = sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", into: str = "fingerprint", size: int = SHINGLE_WORDS) -> DataFrame:
    """Add each row's fingerprint as a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, size) for t in texts], dtype="int64")

    return docs.withColumn(into, of(F.col(text)))


def _mask(positions: tuple[int, ...]) -> Column:
    return F.lit(int.from_bytes(bytes(255 * (i in positions) for i in range(8)), "little", signed=True))


def links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a, b`` of distinct ``fingerprint`` rows that differ in at most
    ``max_distance`` bits (3 or fewer)."""
    lists = F.array(*(F.col("fingerprint").bitwiseAND(_mask(kept)) for kept in POSITIONS))
    index = distinct.select("fingerprint", F.posexplode(lists).alias("kind", "list"))
    x, y = index.alias("x"), index.alias("y")
    differing = F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))
    shared = sum(((differing.bitwiseAND(_mask((i,))) == 0).cast("int") for i in range(8)), F.lit(0))
    near = (shared >= 8 - max_distance) & (F.bit_count(differing) <= max_distance)
    # Pairs that meet in several lists are told by the first.
    first = F.coalesce(*(F.when(differing.bitwiseAND(_mask(kept)) == 0, n) for n, kept in enumerate(POSITIONS)))
    meet = (F.col("x.list") == F.col("y.list")) & (F.col("x.kind") == F.col("y.kind")) & (F.col("x.fingerprint") < F.col("y.fingerprint"))
    return x.join(y, meet & near & (first == F.col("x.kind"))).select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))


def led_groups(prints: DataFrame, lead: Column, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``fingerprint, component, first`` for every distinct fingerprint of a
    stored table; ``first`` is the smallest ``lead`` among its rows."""
    distinct = written(prints.groupBy("fingerprint").agg(F.min(lead).alias("first")))
    groups = components(links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    return distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(docs: DataFrame, text: str = "text", size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``;
    ``component_id`` is the smallest doc_id that can be reached over links."""
    prints = written(with_fingerprint(docs.select("doc_id", F.col(text).alias("text")), size=size).select("doc_id", "fingerprint"))
    groups = led_groups(prints, F.col("doc_id"), max_distance)
    first = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(groups.join(first, "component").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each group of near copies: the one with the smallest doc_id,
    among several that with the smallest hash of all its columns, null ids
    last. Rows are told by 128 bits of hash; whole ones are moved once, as
    the join and the search for equal rows deal them out by the same columns."""
    keys = {"_key": F.xxhash64(*docs.columns), "_key2": F.xxhash64(F.lit(SEED), *docs.columns)}
    hashed = docs.select("doc_id", "text", *(k.alias(n) for n, k in keys.items()))
    prints = written(with_fingerprint(hashed, size=size).drop("text"))
    lead = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *keys)
    kept = led_groups(prints, lead, max_distance).groupBy("component").agg(F.min("first").alias("first"))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), *(k.alias(n) for n, k in keys.items()))
    return rows.join(kept.select(*(f"first.{k}" for k in keys)), [*keys]).dropDuplicates([*keys]).select("_row.*")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents; fingerprints as hexadecimal digits."""
    ship_package(spark)
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
