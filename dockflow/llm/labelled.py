"""Bounded training samples and the split between learning and held-out rows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, never used for learning."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> pd.DataFrame:
    """Texts and labels of at most ``per_class`` learning rows of each class.

    Rows are chosen by a hash of their id, so reruns agree. Only the chosen
    ids (at most ``2 * per_class``) are broadcast; the documents are scanned
    once and never shuffled. Columns: ``text, y``, ordered by that hash.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("y"))
    known = known.filter(~is_held_out(F.col("_id")) & F.col("y").isin(0, 1)).withColumn("_order", F.xxhash64("_id"))
    one, zero = (known.filter(F.col("y") == y).orderBy("_order", "_id").limit(per_class) for y in (1, 0))
    chosen = F.broadcast(one.unionByName(zero))
    rows = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id"))
    found = rows.select("_order", "_id", "text", "y").toPandas()
    return found.sort_values(["_order", "_id"], ignore_index=True)[["text", "y"]]
