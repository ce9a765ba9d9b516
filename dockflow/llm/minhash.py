"""Near-duplicate documents by MinHash signatures of a few bits per minimum.

A document is the set of its word shingles. Under each of 160 hash functions
its smallest shingle is found; two documents have the same minimum with a
probability equal to their similarity. Five minima in a row make a band, and
documents that share one of the 32 bands are candidates. At a similarity of
0.8 all bands miss a pair once in 300,000 times.

Only the two low bits of every minimum are kept in a packed signature. The
share of equal bit pairs, corrected for those that are equal by chance,
estimates the similarity; candidates far below the limit are dropped. What is
left is confirmed on the documents' full shingle sets.

Groups are connected components, so not every pair has to be confirmed.
Documents with equal sets are one node. In a few rounds, every band draws a
leader, another each time, and every node is confirmed with the likeliest
leader of its bands that it isn't connected to yet. Only nodes that are still apart are then
compared with all others of their bands. For these, a set also has 2,048 bits,
each the parity of its hashes there: two sets differ in at least as many
shingles as in bits, so a pair with too many different bits can't be linked.
A group of many copies thus costs a few confirmations per copy.

Defined results: a text with fewer words than a shingle is one shingle of all
its words; one without words has an empty set and is linked with nothing.
Repeated rows are linked by their texts. A row without an id belongs to its
group but never leads it, unless no row has an id. An empty table gives an
empty result. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.components import components
from dockflow.llm.stored import written
from dockflow.llm.words import blocks, mix, read_words
from dockflow.session import ship_package, sized_broadcast

SHINGLE_WORDS = 2
#: Least similarity of linked documents, in percent.
SIMILAR = 80
BANDS, BAND_ROWS = 32, 5
MINIMA = BANDS * BAND_ROWS
#: Two bits of each minimum are kept, 32 minima to a long.
BITS = 2
PARITY_BITS = 2048
_SEEDS = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64))
#: How far an estimate may lie below the limit, in standard deviations.
DEVIATIONS = 5
LEADER_ROUNDS = 2


def shingle_sets(texts: list[bytes], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles, A-Z lower-cased."""
    words = read_words(texts, lower=True)
    codes, found = words.codes(), []
    whole = max(0, len(codes) - size + 1)
    rolled = np.zeros(whole, np.uint64)
    for i in range(size):
        rolled = mix(rolled + codes[i:i + whole] + np.uint64(1))
    for a, b in zip(words.begin[:-1].tolist(), words.begin[1:].tolist(), strict=True):
        if b - a >= size:
            found.append(np.unique(rolled[a:b - size + 1]))
        else:  # the number of words tells it from a full shingle
            found.append(mix(np.array([int.from_bytes(xxhash.xxh64_digest(codes[a:b].tobytes(), b - a + 1))], np.uint64)) if b > a else codes[:0])
    return found


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest hash of each non-empty set under every hash function."""
    if not sets:
        return np.zeros((0, MINIMA), np.uint64)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    hashes, out = np.concatenate(sets), np.empty((len(sets), MINIMA), np.uint64)
    for k in range(MINIMA):
        out[:, k] = np.minimum.reduceat((hashes ^ _SEEDS[k]) * (_SEEDS[MINIMA + k] | np.uint64(1)), starts)
    return mix(out)


def band_keys(least: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(least), 1))
    for i in range(BAND_ROWS):
        keys = mix(keys + least[:, i::BAND_ROWS])
    return keys


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of all minima, as longs."""
    low = (least & np.uint64((1 << BITS) - 1)).reshape(len(least), -1, 64 // BITS)
    return np.bitwise_or.reduce(low << np.arange(0, 64, BITS, dtype=np.uint64), axis=2)


def parities(hashes: np.ndarray) -> np.ndarray:
    """Whether an odd number of the hashes falls on each of the bits."""
    odd = np.bincount((hashes % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def with_signatures(docs: DataFrame, text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, node, bits, bands`` for every row. ``node`` names
    the shingle set; it is null, as are bits and bands, for an empty one."""
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, node binary, bits array<long>, bands array<long>"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, part in blocks(batch["text"].tolist()):
                sets = shingle_sets(part, size)
                some = [i for i, s in enumerate(sets) if len(s)]
                out = pd.DataFrame({"doc_id": batch["doc_id"].iloc[start:start + len(part)].array, "n_shingles": [len(s) for s in sets]})
                least = minima([sets[i] for i in some])
                columns = {"node": [xxhash.xxh3_128_digest(sets[i].tobytes()) for i in some], "bits": packed_bits(least).view(np.int64), "bands": band_keys(least).view(np.int64)}
                for name, values in columns.items():
                    column = np.full(len(part), None, object)
                    for i, value in zip(some, values, strict=True):
                        column[i] = value
                    out[name] = column
                yield out

    return docs.select("doc_id", F.col(text).alias("text")).mapInPandas(read, schema)


def full_sets(docs: DataFrame, nodes: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``node, hashes, odd``: the whole shingle sets of ``nodes (node, doc)``
    and their parities, read from the document ``doc`` of each."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in blocks(batch["text"].tolist()):
                sets = [s for s in shingle_sets(part, size) if len(s)]
                yield pd.DataFrame({"node": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "hashes": [s.view(np.int64) for s in sets], "odd": [parities(s) for s in sets]})

    ids = sized_broadcast(nodes.select(F.col("doc").alias("_doc")).distinct())
    texts = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_doc")), "left_semi").select("text")
    # Rows that repeat an id may bring sets that nobody asked for, or one twice.
    return texts.mapInPandas(read, "node binary, hashes array<long>, odd array<long>").dropDuplicates(["node"])


def estimate(a: Column, b: Column) -> Column:
    """Similarity by packed bits: the share of equal ones, less those that
    would be equal by chance."""
    apart = F.lit(0)
    for i in range(MINIMA * BITS // 64):
        x = a[i].bitwiseXOR(b[i])
        apart += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return 1 - apart / (MINIMA * (1 - 0.5**BITS))


def least_estimate(similar: int) -> float:
    """Estimates of pairs at the limit practically never lie below this."""
    chance = 0.5**BITS
    equal = similar / 100 * (1 - chance) + chance
    return similar / 100 - DEVIATIONS * (equal * (1 - equal) / MINIMA) ** 0.5 / (1 - chance)


def confirmed(pairs: DataFrame, sets: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """``a, b, linked`` for pairs of nodes, by their full shingle sets."""
    a, b = (sets.select(F.col("node").alias(x), F.col("hashes").alias(f"_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("_a", "_b"))
    linked = 100 * shared >= similar * (F.size("_a") + F.size("_b") - shared)
    return written(pairs.select("a", "b").join(a, "a").join(b, "b").select("a", "b", linked.alias("linked")))


def near_duplicate_groups(docs: DataFrame, similar: int = SIMILAR, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``;
    ``component_id`` is the smallest doc_id that can be reached over links."""
    read = written(with_signatures(docs, size=size))
    nodes = read.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc"), F.first("bits").alias("bits"), F.first("bands").alias("bands"))
    nodes = written(nodes)

    index = nodes.select("node", F.explode("bands").alias("band"))
    shared = index.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high").select("band")
    meeting = written(index.join(shared, "band"))  # most bands have one node and are gone
    some = written(meeting.select("node").distinct().join(nodes.drop("bands"), "node"))
    sets = written(full_sets(docs.select("doc_id", "text"), some, size))

    tried = sets.select(F.col("node").alias("a"), F.col("node").alias("b"), F.lit(True).alias("linked")).limit(0)
    groups = tried.select(F.col("a").alias("node"), F.col("b").alias("component"))
    for turn in range(LEADER_ROUNDS):
        rows = grouped(meeting, some.select("node", "bits"), groups)
        tried = tried.unionByName(confirmed(with_leaders(rows, tried, turn, similar), sets, similar))
        groups = components(tried.filter("linked"))
    details = sets.select("node", "odd", F.size("hashes").alias("size")).join(nodes.drop("doc"), "node")
    rows = grouped(meeting, details, groups)
    tried = tried.unionByName(confirmed(still_apart(rows, tried, similar), sets, similar))

    group = nodes.select("node", "doc").join(components(tried.filter("linked")), "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = group.groupBy("component").agg(F.min("doc").alias("component_id"))
    found = read.select("doc_id", "n_shingles", "node").join(group.join(first, "component").select("node", "component_id"), "node", "left")
    alone = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", alone.alias("component_id"))


def grouped(meeting: DataFrame, bits: DataFrame, groups: DataFrame) -> DataFrame:
    """``band, node, group`` and the columns of ``bits`` in all bands where
    several groups meet."""
    known = bits.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    rows = meeting.join(known.select("node", "group"), "node")
    mixed = rows.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("band")
    return written(rows.join(mixed, "band", "left_semi").select("band", "node").join(known, "node"))


def led(rows: DataFrame, turn: int, similar: int) -> DataFrame:
    """``a, b, estimate``: nodes and leaders of their bands that may be similar and
    are in another group. ``turn`` decides who leads.

    A band has one leader, so that a node meets no more of them than it has bands,
    however many nodes share these. Bands draw apart, so that the nodes of a large
    group meet many.
    """
    order = F.xxhash64("node", "band", F.lit(turn))
    leaders = rows.groupBy(F.col("band").alias("_band")).agg(F.min_by(F.struct("node", "group", "bits"), order).alias("leader"))
    likeness = estimate(F.col("bits"), F.col("leader.bits"))
    met = rows.join(leaders, (F.col("band") == F.col("_band")) & (F.col("group") != F.col("leader.group")) & (likeness >= least_estimate(similar)))
    return met.select(F.col("node").alias("a"), F.col("leader.node").alias("b"), likeness.alias("estimate"))


def with_leaders(rows: DataFrame, tried: DataFrame, turn: int, similar: int) -> DataFrame:
    """``a, b``: for each node the likeliest leader it meets and wasn't compared with."""
    likely = led(rows, turn, similar).join(tried, ["a", "b"], "left_anti")
    return likely.groupBy("a").agg(F.max_by("b", F.struct("estimate", "b")).alias("b"))


def still_apart(rows: DataFrame, tried: DataFrame, similar: int) -> DataFrame:
    """``a, b``: all nodes that share a band, may be similar and are in
    different groups."""
    a, b = rows.alias("a"), rows.alias("b")
    apart = (F.col("a.band") == F.col("b.band")) & (F.col("a.node") > F.col("b.node")) & (F.col("a.group") != F.col("b.group"))
    likely = estimate(F.col("a.bits"), F.col("b.bits")) >= least_estimate(similar)
    different = sum((F.bit_count(F.col("a.odd")[i].bitwiseXOR(F.col("b.odd")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    possible = (100 + similar) * different <= (100 - similar) * (F.col("a.size") + F.col("b.size"))
    # Pairs that share several bands are told by the smallest.
    once = F.array_min(F.array_intersect("a.bands", "b.bands")) == F.col("a.band")
    pairs = a.join(b, apart & likely & possible & once).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    known = tried.select("a", "b").unionByName(tried.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return pairs.join(known, ["a", "b"], "left_anti")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, each kept once."""
    ship_package(spark)
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
