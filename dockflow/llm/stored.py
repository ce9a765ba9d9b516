"""Intermediate tables in the shared checkpoint folder.

A written table cuts the lineage behind it, survives lost executors and is
computed once. Tables stay in the folder named by ``spark.checkpoint.dir``
(below ``dockflow/parts``) as long as results may still read them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dockflow.session import checkpoint_root


def new_folder(spark: SparkSession) -> str:
    """A path below the checkpoint folder that nothing has used."""
    return f"{checkpoint_root(spark)}/dockflow/parts/{uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder and read back."""
    spark = df.sparkSession
    path = new_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
