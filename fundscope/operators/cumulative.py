"""Lookups into cumulative unit streams (first-in-first-out accounting without loops).

A stream is a sequence of segments per key, each covering ``length`` units
at a per-unit value (a price, a date number), ordered by (date, time, seq).
``value_at(n)`` is the sum of values over the first ``n`` units.

Both steps are two-level so that no task ever holds a whole key:

* positions: day totals are laid end to end with a window over the key's
  days (bounded by the calendar), and segments within a day with a window
  partitioned by (key, day);
* lookups: a query first finds the day holding unit ``n`` with an as-of
  over day rows (again bounded by the calendar), then joins that day's
  segments on (key, day) and keeps the one segment containing unit ``n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stream_segments(rows: DataFrame, keys: list[str], length: str, values: list[str],
                    day: str = "date", within: list[str] | None = None) -> DataFrame:
    """Lay rows end to end per key: adds ``start`` and ``cum_<v>`` (sum of value·length before the row).

    Rows are ordered by ``day`` and then ``within`` (default time, seq).
    """
    within = within or ["time", "seq"]
    seg = rows.where(F.col(length) > 0)
    kd = keys + [day]
    days = seg.groupBy(*kd).agg(F.sum(length).alias("_dl"),
                                *[F.sum(F.col(v) * F.col(length)).alias("_dv_" + v) for v in values])
    wday = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*kd, F.coalesce(F.sum("_dl").over(wday), F.lit(0)).cast("long").alias("_ds"),
                       *[F.coalesce(F.sum("_dv_" + v).over(wday), F.lit(0.0)).alias("_dc_" + v) for v in values])
    win = Window.partitionBy(*kd).orderBy(*within).rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.select("*", F.coalesce(F.sum(length).over(win), F.lit(0)).cast("long").alias("_ws"),
                     *[F.coalesce(F.sum(F.col(v) * F.col(length)).over(win), F.lit(0.0)).alias("_wc_" + v)
                       for v in values])
    seg = seg.join(days, kd)
    seg = seg.withColumn("start", F.col("_ds") + F.col("_ws"))
    for v in values:
        seg = seg.withColumn("cum_" + v, F.col("_dc_" + v) + F.col("_wc_" + v))
    return seg.drop("_ds", "_ws", *[f"_dc_{v}" for v in values], *[f"_wc_{v}" for v in values])


def value_at(segments: DataFrame, queries: DataFrame, keys: list[str], n: str, values: list[str],
             query_key: list[str], prefix: str = "at_", day: str = "date", length: str = "len") -> DataFrame:
    """Add ``{prefix}{v}`` = sum of v over the first ``queries[n]`` units of each key's stream.

    ``segments`` comes from :func:`stream_segments`; ``query_key`` identifies a
    query row (it includes ``keys``).  Query rows keep all their columns; a
    query with n <= 0 or no segments gets 0.
    """
    qcols = queries.columns
    extra = [c for c in query_key if c not in keys]
    # Step 1: the segment day holding unit n (last day whose first unit is before n).
    days = segments.groupBy(*keys, day).agg(F.min("start").alias("_pos"))
    q = queries
    qk = F.struct(*[F.col(c) for c in extra]).alias("_qk")
    d_ = days.select(*keys, "_pos", F.lit(1).alias("_side"), F.col(day).alias("_day"),
                     F.lit(None).cast(q.select(qk).schema["_qk"].dataType).alias("_qk"))
    q_ = q.select(*keys, F.col(n).cast("long").alias("_pos"), F.lit(0).alias("_side"),
                  F.lit(None).cast(days.schema[day].dataType).alias("_day"), qk)
    w = Window.partitionBy(*keys).orderBy("_pos", "_side").rowsBetween(Window.unboundedPreceding, 0)
    hit = (d_.unionByName(q_).withColumn("_hit", F.last("_day", ignorenulls=True).over(w))
           .where(F.col("_side") == 0).select(*keys, "_qk.*", F.col("_pos").alias("_n"), "_hit"))
    q = q.join(hit, query_key)
    # Step 2: inside that day, the one segment with start < n <= start + length.
    seg = segments.select(*keys, F.col(day).alias("_hit"), F.col("start").alias("_s"), F.col(length).alias("_l"),
                          *[F.col("cum_" + v).alias("_c_" + v) for v in values],
                          *[F.col(v).alias("_v_" + v) for v in values])
    cond = [q[k] == seg[k] for k in keys] + [q["_hit"] == seg["_hit"], seg["_s"] < q["_n"],
                                             q["_n"] <= seg["_s"] + seg["_l"]]
    j = q.join(seg, cond, "left")
    out = j.select(*[q[c] for c in qcols], "_n", *[F.col("_c_" + v) for v in values],
                   *[F.col("_v_" + v) for v in values], "_s")
    for v in values:
        val = F.col("_c_" + v) + F.col("_v_" + v) * (F.col("_n") - F.col("_s"))
        out = out.withColumn(prefix + v, F.when((F.col("_n") > 0) & F.col("_s").isNotNull(), val).otherwise(F.lit(0.0)))
    return out.drop("_n", "_s", *[f"_c_{v}" for v in values], *[f"_v_{v}" for v in values])
