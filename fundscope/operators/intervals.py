"""Return and drawdown over any interval, from summaries that can be merged.

A stretch of a return series is summed up by four numbers: its growth, the highest and lowest level it reached, and its deepest fall
from a peak.  Two neighbouring stretches merge into one, since a fall across both runs from the peak of the first to the trough of the
second.  With one summary per month, an interval takes its whole months and the single days at both ends, however long the series is and
however many intervals are asked for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

FIELDS = ["growth", "peak", "trough", "kept"]


def day_summary(ret: Column) -> Column:
    """The summary of one day; ``kept`` is the least share of a peak that was kept later on."""
    level = (1 + ret).cast("double")
    return F.struct(level.alias("growth"), level.alias("peak"), level.alias("trough"), F.lit(1.0).alias("kept"))


def _merge(a: Column, b: Column) -> Column:
    return F.struct((a["growth"] * b["growth"]).alias("growth"), F.greatest(a["peak"], a["growth"] * b["peak"]).alias("peak"),
                    F.least(a["trough"], a["growth"] * b["trough"]).alias("trough"),
                    F.least(a["kept"], b["kept"], a["growth"] * b["trough"] / a["peak"]).alias("kept"))


def merged(date: str, summary: str, window: WindowSpec | None = None) -> Column:
    """Aggregate: the summaries of a group, or of a window, merged in the order of ``date``; null without rows.

    A group holds the days of a month, or the months and single days of an interval, so the list is short.
    """
    rows = F.collect_list(F.struct(date, summary))
    items = F.transform(F.array_sort(rows.over(window) if window else rows), lambda x: x[summary])
    return F.when(F.size(items) > 0, F.aggregate(F.slice(items, F.lit(2), F.greatest(F.size(items) - 1, F.lit(0))), items[0], _merge))


def month_summaries(days: DataFrame, keys: list[str]) -> DataFrame:
    """keys, month (its first day) and summary, from days (keys, date, ret) without null returns."""
    return (days.select(*keys, "date", F.trunc("date", "month").alias("month"), day_summary(F.col("ret")).alias("summary"))
            .groupBy(*keys, "month").agg(merged("date", "summary").alias("summary")))


def interval_statistics(days: DataFrame, months: DataFrame, intervals: DataFrame, keys: list[str]) -> DataFrame:
    """``intervals`` (keys, start, end, both included) with ret and mdd, null where the series has no day in between.

    ``months`` are the ``month_summaries`` of ``days``.  The peak of a drawdown is at the earliest the level after the interval's first day.
    """
    asked = intervals.select(*keys, "start", "end").distinct()

    first, last = F.trunc("start", "month"), F.trunc("end", "month")
    # days meet only the intervals that begin or end in their month
    edges = asked.withColumn("month", F.explode(F.array_distinct(F.array(first, last))))
    edges = days.withColumn("month", F.trunc("date", "month")).join(edges, [*keys, "month"]).where(F.col("date").between(F.col("start"), F.col("end")))
    whole = months.join(asked, keys).where((F.col("month") > first) & (F.col("month") < last))
    parts = [edges.select(*keys, "start", "end", "date", day_summary(F.col("ret")).alias("summary")),
             whole.select(*keys, "start", "end", F.col("month").alias("date"), "summary")]
    found = reduce(DataFrame.unionByName, parts).groupBy(*keys, "start", "end").agg(merged("date", "summary").alias("s"))
    return intervals.join(found, [*keys, "start", "end"], "left").withColumn("ret", F.col("s.growth") - 1).withColumn("mdd", 1 - F.col("s.kept")).drop("s")
