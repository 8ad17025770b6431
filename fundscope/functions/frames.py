"""General DataFrame building blocks used across jobs: renaming, predicates, reshaping,
alignment, fills, interpolation and per-entity window transforms.

All are plain DataFrame expressions; windows are partitioned by the entity
key, so every transform covers all entities in one plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.functions.columns import div, is_finite


def rename_by_token(df: DataFrame, token: str, new: str) -> DataFrame:
    """Rename the one column whose name contains ``token``; zero or several matches raise."""
    hits = [c for c in df.columns if token in c]
    if len(hits) != 1:
        raise ValueError(f"token {token!r} matches {hits}")
    return df.withColumnRenamed(hits[0], new)


def apply_predicates(df: DataFrame, *conditions: str | Column) -> DataFrame:
    """Keep rows passing every condition (SQL text or Column)."""
    return reduce(lambda d, c: d.where(F.expr(c) if isinstance(c, str) else c), conditions, df)


def one_hot(df: DataFrame, column: str, values: list[str], prefix: str = "") -> DataFrame:
    """One 0/1 column per declared value."""
    return df.select("*", *[(F.col(column) == v).cast("int").alias(f"{prefix}{v}") for v in values])


def pivot_wide(df: DataFrame, keys: list[str], column: str, value: str, values: list[str],
               last: list[str] | None = None) -> DataFrame:
    """Long to wide, summing ``value`` per declared label, zero-filled; ``last`` labels go to the end."""
    last = last or []
    order = [v for v in values if v not in last] + [v for v in values if v in last]
    return df.groupBy(*keys).pivot(column, order).agg(F.sum(value)).fillna(0.0, order)


def unpivot_long(df: DataFrame, ids: list[str], columns: list[str], name: str = "variable",
                 value: str = "value") -> DataFrame:
    return df.unpivot(ids, columns, name, value)


def null_non_finite(df: DataFrame, columns: list[str]) -> DataFrame:
    """NaN and infinities become null."""
    return df.select(*[F.when(is_finite(c), F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def active_universe(entities: DataFrame, status: DataFrame, key: str, status_col: str = "status",
                    active: str = "active") -> DataFrame:
    """Distinct entities whose status row marks them active."""
    return entities.join(status.where(F.col(status_col) == active).select(key), key, "left_semi").distinct()


def align(dfs: list[DataFrame], keys: list[str]) -> list[DataFrame]:
    """Restrict every frame to the keys present in all of them."""
    common = reduce(lambda a, b: a.intersect(b), [d.select(*keys) for d in dfs])
    return [d.join(common, keys, "left_semi") for d in dfs]


def full_outer_all(dfs: list[DataFrame], keys: list[str]) -> DataFrame:
    """N-way full outer join on shared keys."""
    return reduce(lambda a, b: a.join(b, keys, "full"), dfs)


def fill_both_ways(df: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """Forward fill, then backward fill, within each key (running frames in both directions)."""
    fw = Window.partitionBy(*keys).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, 0)
    bw = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = df
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(fw),
                                           F.last(c, ignorenulls=True).over(bw)))
    return out


def interpolate_linear(df: DataFrame, keys: list[str], order: str, column: str) -> DataFrame:
    """Fill inner gaps linearly in row position between the previous and next non-null values."""
    w = Window.partitionBy(*keys).orderBy(order)
    x = df.withColumn("_pos", F.row_number().over(w))
    pt = F.when(F.col(column).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(column).alias("v")))
    fw = w.rowsBetween(Window.unboundedPreceding, 0)
    bw = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("_prev", F.last(pt, ignorenulls=True).over(fw)).withColumn("_next", F.last(pt, ignorenulls=True).over(bw))
    p, n = F.col("_prev"), F.col("_next")
    interp = p.v + (n.v - p.v) * div((F.col("_pos") - p.p).cast("double"), (n.p - p.p).cast("double"))
    return x.withColumn(column, F.coalesce(F.col(column), interp)).drop("_pos", "_prev", "_next")


def increments(df: DataFrame, keys: list[str], order: str, column: str, out: str) -> DataFrame:
    """A cumulative series turned into increments; the first value is kept."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(out, F.col(column) - F.coalesce(F.lag(column).over(w), F.lit(0.0)))


def rebase(df: DataFrame, keys: list[str], order: str, column: str, out: str) -> DataFrame:
    """A series over its first value."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, div(F.col(column), F.first(column).over(w)))


def rolling_full(df: DataFrame, keys: list[str], order: str, column: str, n: int, out: str,
                 agg=F.avg) -> DataFrame:
    """Aggregate over trailing ``n``-row windows, only where the window is full."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-(n - 1), 0)
    return df.withColumn(out, F.when(F.count(column).over(w) == n, agg(column).over(w)))


def resample_last(df: DataFrame, keys: list[str], date: str, column: str, unit: str = "month") -> DataFrame:
    """Last observation per calendar period (unit: week, month, quarter, year)."""
    period = F.date_trunc(unit, date).cast("date").alias("period")
    return df.groupBy(*keys, period).agg(F.max_by(column, date).alias(column), F.max(date).alias(date))


def rank_in_group(df: DataFrame, keys: list[str], order: Column, method: str = "min") -> DataFrame:
    """Rank with the group size: ties share the lowest rank ('min') or ordinal ('first')."""
    w = Window.partitionBy(*keys).orderBy(order)
    rank = F.rank() if method == "min" else F.row_number()
    return df.withColumn("rank", rank.over(w)).withColumn("size", F.count("*").over(Window.partitionBy(*keys)))


def compound(returns: str | Column, log: bool = False) -> Column:
    """Aggregate compounding: prod(1 + r) - 1 for simple returns, exp(sum r) - 1 for log returns."""
    r = F.col(returns) if isinstance(returns, str) else returns
    return F.expm1(F.sum(r)) if log else F.product(1 + r) - 1
