"""Benchmark index series derived from exchange quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.columns import div
from fundscope.sources.tables import DEFAULT_BENCHMARK, Tables


def benchmark_daily(t: Tables, code: str = DEFAULT_BENCHMARK) -> DataFrame:
    """(date, close, b, log_b): the index's daily return close / prev_close - 1 (null if either is null).

    One row per trading day of one index: a bounded dimension that Spark
    broadcasts when joined to entity tables.
    """
    q = t.quotes("exch").where(F.col("code") == code)
    ratio = div(F.col("close"), F.col("prev_close"))
    return q.select("date", "close", (ratio - 1).alias("b"),
                    F.when(ratio > 0, F.log(ratio)).alias("log_b"))


def benchmark_monthly(t: Tables, code: str = DEFAULT_BENCHMARK) -> DataFrame:
    """(month, b): last close of each calendar month over the previous month's, minus 1."""
    q = t.quotes("exch").where((F.col("code") == code) & F.col("close").isNotNull())
    m = (q.groupBy(F.trunc("date", "month").alias("month"))
         .agg(F.max_by("close", "date").alias("close")))
    w = Window.orderBy("month")  # one row per month of one index: bounded
    prev = F.lag("close").over(w)
    prev_month = F.lag("month").over(w)
    return m.select("month", F.when(prev_month == F.add_months("month", -1), div(F.col("close"), prev) - 1).alias("b"))
