"""Peer ranks of every month, kept as a table, and how funds move between the thirds of their peers from year to year."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.operators.materialize import materialize
from fundscope.operators.ranking import with_rank
from fundscope.plans.benchmark import benchmark_monthly
from fundscope.plans.nav_cleaning import fund_monthly_returns_frame
from fundscope.plans.peers import best_first, fourteen_metrics
from fundscope.session import checkpoint_dir
from fundscope.sources.slices import read_slices, refresh, rows_digest
from fundscope.sources.tables import Tables

MONTHS = 36
HORIZONS = {"1y": 12, "cy": None, "3y": MONTHS}
RANKS = "fund string, horizon string, metric string, value double, rank int, total int"


def reached(month: str) -> Column:
    """The months whose ranks read the returns of ``month``."""
    return F.explode(F.transform(F.sequence(F.lit(1), F.lit(MONTHS)), lambda k: F.add_months(F.col(month), k)))


def ranks_at(returns: DataFrame, months: DataFrame) -> DataFrame:
    """calc_month and RANKS for all ``months`` (calc_month), from monthly returns (fund, month, r, b), in one plan."""
    x = returns.withColumn("calc_month", reached("month")).join(months, "calc_month")
    fund = Window.partitionBy("calc_month", "fund")
    x = x.withColumn("n", F.count("r").over(fund)).withColumn("moved", F.count(F.when(F.col("r") != 0, 1)).over(fund)).where("n >= 2 AND moved >= 2")
    for beyond in (F.col("r") > 5, F.col("r") < -5):  # outliers become the mean of all funds, first those above
        mean = x.groupBy("calc_month").agg(F.avg("r").alias("mean"))  # one row per month
        x = x.join(mean, "calc_month").withColumn("r", F.when(beyond, F.col("mean")).otherwise(F.col("r"))).drop("mean")
    inside = [F.when((F.year("month") == F.year(F.date_sub("calc_month", 1))) if n is None else F.col("month") >= F.add_months("calc_month", -n), name)
              for name, n in HORIZONS.items()]
    x = x.select("calc_month", "fund", F.col("month").alias("date"), "r", "b", F.explode(F.array_compact(F.array(*inside))).alias("horizon"))
    values = fourteen_metrics(x, ["calc_month", "fund", "horizon"], 12).where(F.col("value").isNotNull())
    values = materialize(values.withColumn("place", best_first(F.col("metric"), F.col("value"))))
    return with_rank(values, ["calc_month", "horizon", "metric"], ["place"]).drop("place")


def update_rank_history(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Bring the ranks of all months under ``table`` up to date; returns the months computed (calc_month, digest).

    A month is computed if the returns that it reads have changed since: a new or corrected NAV reaches the 36 months after it.
    """
    t = Tables(spark, root)
    returns = fund_monthly_returns_frame(t).where(F.col("ret").isNotNull()).select("fund", "month", F.col("ret").alias("r"))
    returns = materialize(returns.join(benchmark_monthly(t), "month", "left"))
    by_month = returns.groupBy("month").agg(rows_digest("fund", "r", "b").alias("digest"))
    last = F.add_months(returns.agg(F.max("month")).scalar(), 1)
    digests = (by_month.withColumn("calc_month", reached("month")).where(F.col("calc_month") <= last)
               .groupBy("calc_month").agg(F.sha2(F.to_json(F.sort_array(F.collect_list(F.struct("month", "digest")))), 256).alias("digest")))
    return refresh(table, "calc_month", digests, lambda months: ranks_at(returns, months))


def rank_persistence(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """How funds of each third of a one-year peer ranking are spread over the thirds one year later, month by month.

    ``table`` keeps the ranks between runs; without one they go to a new folder below the checkpoint folder.
    """
    table = table or f"{checkpoint_dir(spark).rstrip('/')}/rank_history/{uuid.uuid4().hex}"
    update_rank_history(spark, root, table)
    share = F.col("rank") / F.col("total")
    thirds = materialize(read_slices(spark, table, "calc_month", RANKS).where("horizon = '1y'").select(
        "calc_month", "metric", "fund", F.when(share < 1 / 3, "top").when(share < 2 / 3, "middle").otherwise("bottom").alias("third")))
    later = thirds.select(F.add_months("calc_month", -12).alias("calc_month"), "metric", "fund", F.col("third").alias("to_third"))
    both = thirds.join(later.select("calc_month").distinct(), "calc_month", "left_semi")
    moves = both.join(later, ["calc_month", "metric", "fund"], "left").groupBy(
        "calc_month", "metric", F.col("third").alias("from_third"), F.coalesce("to_third", F.lit("gone")).alias("to_third")).agg(F.count("*").alias("funds"))
    return moves.withColumn("share", F.col("funds") / F.sum("funds").over(Window.partitionBy("calc_month", "metric", "from_third")))
