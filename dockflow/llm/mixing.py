"""Mix the sources of a corpus to target weights by weighted fair queueing.

Each source's documents are shuffled by a hash of their id. A document's
virtual finish time is the number of its source's words up to and including
it, divided by the source's target: at any virtual time every source has
given the same share of its target. All documents are range-sorted by that
time and taken until the word budget is spent. A source whose target exceeds
its size starts over, up to ``MOST_REPEATS`` passes.

Defined results: a null or empty text has size 0 and takes part without
using budget. A null source is a source of its own, the last one. Repeated
rows count each. An empty table gives an empty result. Columns other than
``doc_id``, ``source`` and ``text`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm.running import PARTS, hash_part, running_total
from dockflow.llm.stored import written
from dockflow.session import ship_package

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
SEED = 11


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``source_no`` and ``target`` to one row per source (``source,
    source_size``).

    The total is shared by weight, but no target exceeds ``repeats`` times its
    source. So every target is the smaller of that cap and weight times one
    common level; sources are capped in order of cap per weight, until the
    level left for the others is below the next one's.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("_ratio", "source_no")
    before, everything = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")).cast("double")
    rows = rows.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * float(repeats))
    rows = rows.withColumn("_ratio", F.col("_cap") / F.col("_weight"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    rows = rows.withColumn("_level", left / weight_left)
    # The level of the first source that is not capped holds for all after it.
    level = F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "source_no", "_level"))).over(everything)["_level"]
    target = F.least(F.col("_cap"), F.coalesce(F.col("_weight") * level, F.col("_cap")))
    return rows.select("source", "source_size", "source_no", target.alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """``doc_id, source, size, source_size, target, text_hash, copies`` for
    every row: how often the mix takes each document."""
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"), F.xxhash64("doc_id", F.lit(SEED)).alias("_hash")))
    targets = written(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats))
    rows = sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumn("_part", hash_part(F.col("_hash")))
    rows = written(running_total(rows, "size", ["_hash", "doc_id", "size"], "_part", ["source_no"], "_words"))

    copy = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("_copy")
    ends = rows.filter("size > 0").select("doc_id", "size", "source_size", "target", "_hash", "_words", copy)
    ends = ends.withColumn("_finish", _finish(F.col("_copy"))).filter(_begins_in_time(F.col("_finish")))
    ends = ends.withColumn("_part", F.least(F.floor(F.col("_finish") * PARTS), F.lit(2 * PARTS)))
    order = ["_finish", "_hash", "doc_id", "size"]
    total = rows.agg(F.sum("size").alias("budget"))
    taken = running_total(ends, "size", order, "_part", into="_spent").filter(F.col("_spent") <= total.scalar())
    last = taken.agg(F.max(F.struct("_finish", "_hash"))).first()[0]
    end = F.struct(F.lit(last[0] if last else 0.0), F.lit(last[1] if last else 0).cast("long"))
    finishes = [_finish(F.lit(i)) for i in range(repeats)]
    due = [(_begins_in_time(f) & (F.struct(f, F.col("_hash")) <= end)).cast("int") for f in finishes]
    copies = F.when(F.col("size") > 0, sum(due[1:], due[0])).otherwise(1)
    return rows.select("doc_id", "source", "size", "source_size", "target", "text_hash", copies.alias("copies"))


def _finish(copy: Column) -> Column:
    return (copy * F.col("source_size") + F.col("_words")) / F.col("target")


def _begins_in_time(finish: Column) -> Column:
    """Documents that begin within their source's target cover it; no later
    one is ever due."""
    return finish - F.col("size") / F.col("target") < 1


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it. Rows that agree
    in id, source and text are taken equally often, the least that is due."""
    key = {"_id": F.col("doc_id"), "_source": F.col("source")}
    copies = mix(docs).groupBy(*(c.alias(k) for k, c in key.items()), F.col("text_hash").alias("_text")).agg(F.min("copies").alias("_copies"))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "source", F.xxhash64("text").alias("_hash"))
    same = F.col("_hash") == F.col("_text")
    for k, c in key.items():
        same &= c.eqNullSafe(F.col(k))
    taken = rows.join(copies.filter("_copies > 0"), same)
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    ship_package(spark)
    rows = mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
