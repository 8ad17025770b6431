"""The funds that are active in a month, and how this set changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators.materialize import materialize
from fundscope.operators.ranking import with_rank
from fundscope.plans.nav_cleaning import FUND_MONTHLY_RETURNS_SQL, fund_monthly_returns_frame
from fundscope.sources.tables import Tables


def fund_universe_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Funds kept, dropped and added between any two months; a fund is active in a month for which it has a return.

    Members of a month are bits in bitmaps of 32,768 funds each, so comparing two months reads a few kilobytes instead of joining their funds.
    """
    members = materialize(fund_monthly_returns_frame(Tables(spark, root)).where(F.col("ret").isNotNull()).select("fund", "month"))
    numbers = with_rank(materialize(members.select("fund").distinct().withColumn("all", F.lit(0))), ["all"], ["fund"]).select("fund", F.col("rank").cast("long").alias("number"))
    bits = materialize(members.join(numbers, "fund").groupBy("month", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")))
    sizes = bits.groupBy("month").agg(F.sum(F.bitmap_count("bits")).alias("size"))  # one row per month
    months = sizes.agg(F.collect_list("month")).scalar()
    pairs = F.transform(F.array_except("months", F.array("month")), lambda m: F.struct(F.least(m, "month").alias("from_month"), F.greatest(m, "month").alias("to_month")))
    both = bits.withColumn("months", months).select("bucket", "bits", F.inline(pairs)).groupBy("from_month", "to_month", "bucket").agg(
        F.when(F.count("*") == 2, F.bitmap_count(F.bitmap_and_agg("bits"))).otherwise(0).alias("kept"))
    both = both.groupBy("from_month", "to_month").agg(F.sum("kept").alias("kept"))
    before, after = (sizes.select(F.col("month").alias(name), F.col("size").alias(f"{name}_size")) for name in ("from_month", "to_month"))
    return both.join(before, "from_month").join(after, "to_month").select(
        "from_month", "to_month", "kept", (F.col("from_month_size") - F.col("kept")).alias("dropped"), (F.col("to_month_size") - F.col("kept")).alias("added"))


# Reference SQL (DuckDB, tables registered as views under their names).
UNIVERSE_OVERLAP_SQL = f"""
WITH m AS (SELECT month, list(fund) AS funds FROM ({FUND_MONTHLY_RETURNS_SQL}) WHERE ret IS NOT NULL GROUP BY month),
p AS (SELECT a.month AS from_month, b.month AS to_month, len(a.funds) AS before, len(b.funds) AS after, len(list_intersect(a.funds, b.funds)) AS kept
      FROM m a JOIN m b ON a.month < b.month)
SELECT from_month, to_month, kept, before - kept AS dropped, after - kept AS added FROM p
"""
