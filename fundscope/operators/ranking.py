"""Ranks within groups that are too large for one task to sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.operators.materialize import materialize


def with_rank(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``rank`` (1 plus the rows of the group that come before; ties share it) and ``total`` rows of the group.

    ``order`` sorts ascending; it and ``groups`` hold no nulls.  ``rows`` are read twice, so they should come from storage.
    Rows are counted by distinct value, and the counts cut into slices of the whole order.  A rank adds up the slices before
    its own and the values before it within that slice.
    """
    keys = [*groups, *order]
    values = materialize(rows.groupBy(*keys).agg(F.count("*").alias("_n")).repartitionByRange(*keys)
                         .withColumn("_slice", F.spark_partition_id()))
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = values.groupBy(*groups, "_slice").agg(F.sum("_n").alias("_rows")).select(
        *groups, "_slice", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(group).cast("int").alias("total"))
    within = Window.partitionBy(*groups, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(slices, [*groups, "_slice"])
    return rows.join(ranks.select(*keys, (F.col("_before") + F.col("_within") + 1).cast("int").alias("rank"), "total"), keys)
