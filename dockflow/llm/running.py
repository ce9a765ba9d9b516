"""Running totals over sorted tables without sorting in one place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the rows of one group are dealt into by :func:`hash_part`.
PARTS = 1024


def hash_part(order_hash: Column) -> Column:
    """The part of a row by its 64-bit order hash; parts follow that order."""
    return F.shiftright(order_hash, 54).cast("int")


def running_total(df: DataFrame, value: str, order: Sequence[str], part: str, by: Sequence[str] = (), into: str = "total") -> DataFrame:
    """Add the sum of ``value`` over this and all earlier rows of its group.

    Rows are ordered by ``part``, then by ``order``. Sums are first taken per
    part, so no task ever sorts more than one part, however large a group is.
    The columns in ``by`` must not be null.
    """
    sums = df.groupBy(*by, part).agg(F.sum(value).alias("_part_sum"))
    earlier = Window.partitionBy(*by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*by, part, F.coalesce(F.sum("_part_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*by, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = df.join(before, [*by, part])
    return joined.withColumn(into, F.col("_before") + F.sum(value).over(inside)).drop("_before")
