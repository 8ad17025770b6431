"""Top-k and concentration operators over grouped rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def concentration(items: DataFrame, keys: list[str], weight: str = "weight", by_abs: bool = False) -> DataFrame:
    """Per group: sums of the 3 and 5 largest weights, total and item count.

    With ``by_abs`` items are chosen by absolute weight and summed signed.
    Items are ranked inside each group with a window (Spark applies a
    window-group limit), then one aggregate produces the row.
    """
    order = F.abs(F.col(weight)).desc() if by_abs else F.col(weight).desc()
    w = Window.partitionBy(*keys).orderBy(order, F.col("_tie"))
    x = items.withColumn("_tie", F.monotonically_increasing_id()) if "_tie" not in items.columns else items
    x = x.withColumn("_rk", F.row_number().over(w))
    return x.groupBy(*keys).agg(
        F.sum(F.when(F.col("_rk") <= 3, F.col(weight)).otherwise(0.0)).alias("top3"),
        F.sum(F.when(F.col("_rk") <= 5, F.col(weight)).otherwise(0.0)).alias("top5"),
        F.sum(weight).alias("total"), F.count("*").alias("count"))


def ranked_lists(df: DataFrame, keys: list[str], lists: list[tuple[str, Column, Column | None]],
                 tie: str = "code", k: int = 10) -> DataFrame:
    """Union of top-k lists per group.

    ``lists`` holds (list name, sort column, optional filter).  Ties break on
    ``tie`` ascending.  Adds ``list`` and ``rank`` (1..k).
    """
    parts = []
    for name, order, cond in lists:
        x = df if cond is None else df.where(cond)
        w = Window.partitionBy(*keys).orderBy(order, F.col(tie).asc())
        parts.append(x.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                     .withColumn("list", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("rank", F.col("rank").cast("int"))
