"""As-of lookups expressed as a union plus a running window (no inequality join).

Left rows and right rows are unioned, ordered by time within the lookup key,
and each left row takes the last right row at or before it.  Work is one
shuffle on the key and one sort; nothing is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, by: list[str], left_on: str, right_on: str,
              values: list[str], fallback_next: bool = False, prefix: str = "") -> DataFrame:
    """Attach to each left row the ``values`` of the latest right row with right_on <= left_on.

    With ``fallback_next`` a left row earlier than every right row of its key
    takes the key's earliest right row instead.  Right rows must be unique per
    (by, right_on).  Adds ``{prefix}asof_date`` with the right row's date.
    """
    lcols = left.columns
    rstruct = F.struct(F.col(right_on).alias(f"{prefix}asof_date"), *[F.col(v).alias(prefix + v) for v in values])
    l_ = left.select(*[F.col(b) for b in by], F.col(left_on).alias("_t"), F.lit(1).alias("_side"),
                     F.struct(*[F.col(c) for c in lcols]).alias("_l"), F.lit(None).alias("_r"))
    r_ = right.select(*[F.col(b) for b in by], F.col(right_on).alias("_t"), F.lit(0).alias("_side"),
                      F.lit(None).alias("_l"), rstruct.alias("_r"))
    l_ = l_.withColumn("_r", F.col("_r").cast(r_.schema["_r"].dataType))
    r_ = r_.withColumn("_l", F.col("_l").cast(l_.schema["_l"].dataType))
    u = l_.unionByName(r_)
    w = Window.partitionBy(*by).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    m = F.last("_r", ignorenulls=True).over(w)
    if fallback_next:
        first = F.min_by("_r", F.when(F.col("_r").isNotNull(), F.col("_t"))).over(Window.partitionBy(*by))
        m = F.coalesce(m, first)
    out = u.withColumn("_m", m).where(F.col("_side") == 1)
    return out.select("_l.*", "_m.*")
