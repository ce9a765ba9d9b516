"""Prepare a text corpus for training: drop toxic documents and near copies,
mask secrets, mix the sources to target weights, pack token sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)``,
where ``docs`` is what the step before kept, and returns a DataFrame; all but
the last return the columns of ``documents``. :func:`run` applies them and
stores every result in the shared checkpoint folder.

An empty table passes through every step as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import mixing, packing, secrets, simhash, toxicity
from dockflow.llm.stored import written
from dockflow.session import ship_package


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity network does not reject. It learns
    from the labelled documents still present."""
    ship_package(spark)
    net = toxicity.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return toxicity.score_toxicity(rows, net).filter(F.col("score") < toxicity.PREDICT_FROM).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest
    id. Different documents that share an id are told apart."""
    ship_package(spark)
    return simhash.without_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside texts; no document is dropped."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their targets."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into token pieces and give each a place in a sequence."""
    ship_package(spark)
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the corpus in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
