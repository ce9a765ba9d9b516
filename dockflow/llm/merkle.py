"""A Merkle manifest of a data set: one digest that vouches for every row.

Rows are leaves of a tree per source, in order of their ids; every three
neighbours become the digest of their digests until one is left. The sources'
digests are joined in the same way. A row's proof is the list of siblings that
leads from its leaf to the root.

Every node carries the interval of leaf ranks that it covers. The parent of a
node is the one a level up whose interval contains its own, and its siblings
are the nodes of the parent's interval outside it. Levels are kept in buckets
of three: all nodes of a bucket below one node of the next bucket lie in one
row, at most 39 of them. So a leaf meets its ancestors in one join per bucket,
on the interval's start; joins of higher buckets run once for all leaves
below. No task ever holds more of a source than a range of its ids.

Defined results: a null value counts as ``-``. A null source comes first, and
null ids come first in their source. Rows that repeat an id are ordered by
their digests, and equal rows get proofs of their own. A source with one row
has that leaf as its digest. An empty table gives an empty result. Columns
other than those in ``FIELDS`` are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.running import running_total
from dockflow.llm.stored import written

#: What a row's leaf is made of, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children of a node, levels in a bucket, and nodes that a bucket joins to one.
RUN, LEVELS = 3, 3
SPAN = RUN**LEVELS


def digest(data: Column) -> Column:
    return F.sha2(data.cast("binary"), 256)


def leaf(fields: Sequence[Column]) -> Column:
    """The digest of a row: each value with its length in bytes before it."""
    text = [c.cast("string") for c in fields]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)))


def ranked(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``lo``, a leaf's rank in its ``tree`` (from 0), sorting no more than
    a range of a tree in one place."""
    rows = leaves.repartitionByRange("tree", *order).withColumns({"_part": F.spark_partition_id(), "_one": F.lit(1)})
    rows = running_total(written(rows), "_one", order, "_part", ["tree"], "_nth")
    return written(rows.withColumn("lo", F.col("_nth") - 1).drop("_part", "_one", "_nth"))


def _parents(nodes: str) -> Column:
    """The nodes one level up, each over a run of neighbours."""

    def parent(i: Column) -> Column:
        run = F.slice(nodes, i * RUN + 1, F.lit(RUN))
        return F.struct(run[0]["lo"].alias("lo"), F.element_at(run, -1)["hi"].alias("hi"), digest(F.array_join(run["digest"], "")).alias("digest"))

    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int")), parent)


def buckets(leaves: DataFrame) -> list[DataFrame]:
    """All nodes above ``tree, lo, digest`` rows, from the lowest bucket up.

    A row of a bucket has the nodes below one node of the next: ``levels``,
    lowest first, each an array of ``lo, hi, digest``; ``top`` is the single
    node of the last level, and ``count`` the tree's nodes at the first.
    """
    counts = written(leaves.groupBy("tree").agg(F.count("*").alias("count")))
    most = counts.agg(F.max("count")).first()[0] or 0
    nodes, found = leaves.select("tree", "lo", F.col("lo").alias("hi"), "digest"), []
    while True:
        covered = SPAN ** (len(found) + 1)
        homes = nodes.groupBy("tree", F.floor(F.col("lo") / covered).alias("home")).agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("_0"))
        homes = homes.join(counts, "tree")
        for i in range(LEVELS):  # a level has a next one while the tree has several nodes there
            homes = homes.withColumn(f"_{i + 1}", F.when(F.col("count") > RUN**i, _parents(f"_{i}")))
        levels = F.filter(F.array(*(f"_{i}" for i in range(LEVELS + 1))), lambda x: x.isNotNull())
        homes = homes.select("tree", "home", "count", levels.alias("levels"))
        found.append(written(homes.withColumn("top", F.element_at("levels", -1)[0])))
        if most <= SPAN:
            return found
        most = -(-most // SPAN)
        counts = counts.filter(F.col("count") > SPAN).select("tree", F.ceil(F.col("count") / SPAN).alias("count"))
        nodes = found[-1].filter(F.col("count") > SPAN).select("tree", "top.*")


def roots(found: list[DataFrame]) -> DataFrame:
    """``tree, digest`` of every tree's root."""
    tops = [homes.filter(F.col("count") <= SPAN).select("tree", F.col("top.digest").alias("digest")) for homes in found]
    out = tops[0]
    for more in tops[1:]:
        out = out.unionByName(more)
    return out


def siblings(levels: Column, at: Column) -> Column:
    """For each level, the digests before and after the node that covers rank
    ``at``, within its parent's interval."""

    def step(nodes: Column, i: Column) -> Column:
        parent = F.filter(F.get(levels, i + 1), lambda p: (p["lo"] <= at) & (at <= p["hi"]))[0]
        inside = F.filter(nodes, lambda n: (n["lo"] >= parent["lo"]) & (n["hi"] <= parent["hi"]))
        before, after = F.filter(inside, lambda n: n["hi"] < at), F.filter(inside, lambda n: n["lo"] > at)
        return F.struct(F.array_join(before["digest"], "").alias("before"), F.array_join(after["digest"], "").alias("after"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def with_paths(leaves: DataFrame, found: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add ``path``, the steps from each leaf to the root, and the columns of
    ``above``, which has a row per ``tree`` with the ``path`` beyond it."""
    upper = None
    for i, homes in reversed(list(enumerate(found))):
        ends = homes.filter(F.col("count") <= SPAN).join(above, "tree")
        if upper is not None:
            inner = homes.filter(F.col("count") > SPAN).withColumn("_up", F.floor(F.col("home") / SPAN))
            beyond = upper.select("tree", F.col("home").alias("_up"), F.col("levels").alias("_levels"), *above.drop("tree").columns)
            inner = inner.join(beyond, ["tree", "_up"])
            path = F.concat(siblings(F.col("_levels"), F.col("top.lo")), F.col("path"))
            ends = ends.unionByName(inner.withColumn("path", path).select(*ends.columns))
        upper = ends
    rows = leaves.withColumn("home", F.floor(F.col("lo") / SPAN)).join(upper.drop("count", "top"), ["tree", "home"])
    return rows.withColumn("path", F.concat(siblings(F.col("levels"), F.col("lo")), F.col("path"))).drop("levels", "home")


def manifest(leaves: DataFrame) -> DataFrame:
    """Proofs for ``source, doc_id, digest`` rows; other columns are kept.

    Adds ``subroot``, the digest of the row's source, ``root``, that of all,
    and ``path``: per level the digests before and after the row's own branch.
    """
    # Sorts as sources do, with null before all.
    tree = F.coalesce(F.concat(F.lit("1"), "source"), F.lit("0"))
    rows = ranked(leaves.withColumn("tree", tree), ["doc_id", "digest"])
    found = buckets(rows)
    subroots = ranked(roots(found).select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), ["of"])
    over = buckets(subroots)
    none = F.expr("cast(array() as array<struct<before:string,after:string>>)").alias("path")
    above = with_paths(subroots, over, roots(over).select("tree", F.col("digest").alias("root"), none))
    above = written(above.select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", "path"))
    return with_paths(rows, found, above).drop("tree", "lo")


def folded(start: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, start, lambda x, step: digest(F.concat(step["before"], x, step["after"])))


def proof_digest(path: Column) -> Column:
    """One digest for all siblings of a path, lowest level first."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prove every document, and check the proofs on copies of the documents
    of which every other one has lost its line ends."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(*FIELDS)
    fields = [F.col(c) for c in FIELDS]
    lost = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    changed = leaf([*fields[:-1], F.replace("text", F.lit("\n"), F.lit(""))])
    leaves = docs.select("source", "doc_id", leaf(fields).alias("digest"), F.when(lost & F.contains("text", F.lit("\n")), changed).alias("changed"))
    rows = manifest(written(leaves))
    rows = rows.withColumn("folded_root", folded(F.coalesce("changed", "digest"), F.col("path")))
    return rows.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
