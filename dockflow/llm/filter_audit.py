"""How text filters act on each other: what each removes in every order.

Each document is told by the set of filters it fails, so a corpus is summed up
by the documents per such set. From that, the number of documents that each of
the 32 coalitions of five filters removes is tabulated. The difference of two
coalitions is what a filter removes when it comes after others, which gives
the counts of every step of all 120 orders.

A filter's fair share is its Shapley value. It is found as the exact solution
of a least-squares problem: shares whose sums come closest to what coalitions
remove, weighted by the Shapley kernel, under the constraint that all shares
together are what all filters remove. The normal equations have five unknowns
and a multiplier and are solved in fractions.

All of it is column expressions; only tables with a row per document id or per
set of failed filters are shuffled.

Defined results: a null text is empty, and fails as such. Documents whose text
is the same as that of a smaller id are copies; rows that repeat id and text
are copies of none other than those. A row without an id is a copy of any row
with an id. A null language counts as an empty one. A document with several
labels has each of them. An empty table gives an empty result. Columns other
than ``doc_id``, ``text`` and ``lang`` are ignored.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.stored import written

#: Filters by name: what makes a document fail. Each reads the columns of
#: :func:`text_features`.
RULES = {
    "A": "n_words < 100",
    "B": "100 * distinct_words < 80 * n_words",
    "C": "100 * capitals > 10 * chars",
    "D": "has_symbol",
    "E": "is_copy",
}
SPACES = r"[\x20\x09-\x0D]+"


def text_features(text: Column) -> dict[str, Column]:
    """Features of a text in one pass over its words, all but ``is_copy``."""
    words = F.array_remove(F.split(text, SPACES), "")
    # A transform over one array binds it to a name, so that it is split once.
    sizes = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    return {
        "_sizes": sizes,
        "capitals": F.regexp_count(text, F.lit("[A-Z]")),
        "chars": F.length(text),
        "has_symbol": text.rlike(r"[#$%&*|]"),
    }


def failed_sets(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``doc_id, part, fails`` for every row; bit ``i`` of ``fails`` is set if
    the document fails the ``i``-th rule. Texts are read once."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    rows = rows.select("doc_id", "part", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), *(c.alias(n) for n, c in text_features(F.col("text")).items()))
    sizes = {"n_words": F.col("_sizes.all"), "distinct_words": F.col("_sizes.distinct")}
    rows = written(rows.withColumns(sizes).drop("_sizes"))
    # One id per text is joined back by text and id, so a text that a third of
    # the corpus shares is spread by its ids.
    first = rows.groupBy(F.col("digest").alias("_digest")).agg(F.min("doc_id").alias("_first"))
    same = (F.col("digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("_first"))
    rows = rows.join(first, same, "left").withColumn("is_copy", F.col("_digest").isNull())
    fails = sum((F.expr(rule).cast("int") * (1 << i) for i, rule in enumerate(rules.values())), F.lit(0))
    return rows.select("doc_id", "part", fails.alias("fails"))


def shapley_operator(n: int) -> list[list[int]]:
    """For each of ``n`` filters the factors of what the ``2**n`` coalitions
    remove, whose sum is its Shapley value times ``n!``.

    Solves the normal equations of the least-squares problem, bordered by the
    constraint, once for all right-hand sides, by elimination in fractions.
    """
    sets = range(1, 2**n - 1)
    kernel = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in sets}
    rows = []
    for i in range(n):
        left = [sum((w for s, w in kernel.items() if s >> i & s >> j & 1), Fraction(0)) for j in range(n)]
        right = [kernel[s] if s in kernel and s >> i & 1 else Fraction(0) for s in range(2**n)]
        rows.append([*left, Fraction(1), *right])
    rows.append([*[Fraction(1)] * n, Fraction(0), *(Fraction(s == 2**n - 1) for s in range(2**n))])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    factors = [[x * factorial(n) for x in row[n + 1:]] for row in rows[:n]]
    assert all(x.denominator == 1 for row in factors for x in row)
    return [[int(x) for x in row] for row in factors]


def interactions(sets: DataFrame, names: str) -> DataFrame:
    """Counts of every step of every filter order, per ``part``.

    ``sets`` has ``part, fails, docs, good, toxic``: documents per set of
    failed filters, of which good and toxic ones. ``names`` has a letter per
    filter.
    """
    n = len(names)
    coalition = F.explode(F.sequence(F.lit(0), F.lit(2**n - 1))).alias("coalition")
    hit = F.col("coalition").bitwiseAND(F.col("fails")) != 0
    removed = [F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in ("docs", "good", "toxic")]
    table = sets.select("*", coalition).groupBy("part", "coalition").agg(*removed, F.sum("docs").alias("total"))
    rows = F.array_sort(F.collect_list(F.struct("coalition", "docs", "good", "toxic")))  # 2**n of them
    table = table.groupBy("part").agg(rows.alias("v"), F.first("total").alias("total"))

    factors = shapley_operator(n)
    shares = [sum((F.col("v")[s]["docs"] * f for s, f in enumerate(row) if f), F.lit(0)) for row in factors]
    orders = F.explode(F.lit(["".join(p) for p in permutations(names)])).alias("filter_order")
    steps = table.select("part", "v", "total", F.array(*shares).alias("shares"), orders)
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))

    def coalition_of(letters: Column) -> Column:
        return sum((F.when(letters.contains(x), 1 << i).otherwise(0) for i, x in enumerate(names)), F.lit(0))

    own = F.substring("filter_order", F.col("step"), F.lit(1))
    earlier = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    steps = steps.withColumns({"_own": coalition_of(own), "_before": coalition_of(earlier), "_place": F.instr(F.lit(names), own) - 1})
    before, after = F.get("v", F.col("_before")), F.get("v", F.col("_before") + F.col("_own"))
    alone, others = F.get("v", F.col("_own")), F.get("v", F.lit(2**n - 1) - F.col("_own"))
    removed = after["docs"] - before["docs"]
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - after["docs"]).alias("kept"),
        removed.alias("removed"),
        (alone["docs"] - removed).alias("redundant"),
        (F.get("v", F.lit(2**n - 1))["docs"] - others["docs"]).alias("unique_fails"),
        (after["good"] - before["good"]).alias("good_lost"),
        (after["toxic"] - before["toxic"]).alias("toxic_lost"),
        F.get("shares", F.col("_place")).alias("shapley"),
    )


def audit(docs: DataFrame, labels: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Counts of every step of every order of ``rules``, per language."""
    known = labels.groupBy(F.col("doc_id").alias("_id")).agg(F.max(F.col("quality") == 1).alias("_good"), F.max(F.col("toxic") == 1).alias("_toxic"))
    rows = failed_sets(docs, rules).join(known, F.col("doc_id") == F.col("_id"), "left")
    sets = rows.groupBy("part", "fails").agg(F.count("*").alias("docs"), F.count_if("_good").alias("good"), F.count_if("_toxic").alias("toxic"))
    return interactions(sets, "".join(rules))


def document_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the filters over the whole corpus."""
    return audit(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
