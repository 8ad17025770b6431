"""Account unit NAV: turn daily assets, flows and profits into NAV, shares and return.

Rules, with yesterday's kept NAV ``U`` and shares ``S`` and today's assets ``A``,
net flow ``F`` and profit ``P``:

* a row starts a run (NAV 1, shares A, return null) when the account has no
  kept row on the previous CN trading day (or U = 0 and F = 0);
* S = 0 and F = 0: NAV U, return 0;
* |F/A| > 0.5 (large flow): return P/(U·S) if F + P < 0, else P/A;
* otherwise NAV A/(S + F/U) and return NAV/U - 1;
* shares are always A/NAV.  One repair (non-finite value, |return| > 0.22 or
  shares > 5e10 -> NAV U, shares A/U, return 0), then rows that are still
  non-finite or have |shares| > 5e10, |NAV| > 500 or |return| > 0.3 are dropped,
  which restarts the next day.  Run-start rows are neither repaired nor dropped.

Because shares are A/NAV on every kept row, U·S equals the previous row's
assets, so the daily return needs only the previous row: A / (A_prev + F) - 1,
P / A_prev or P / A.  The NAV is then a running product of 1 + return inside a
run of consecutive trading days, which is a window computation partitioned by
account.  Only the share and NAV caps depend on the path; accounts that hit
one are recomputed by the exact sequential rule (one pandas group per account,
bounded by the number of days in its history).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscope.functions.columns import div, is_finite
from fundscope.sources.derived import stored
from fundscope.sources.tables import Tables

NAV_SCHEMA = T.StructType([
    T.StructField("account", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("nav", T.DoubleType()), T.StructField("shares", T.DoubleType()),
    T.StructField("ret", T.DoubleType()),
])

RET_REPAIR = 0.22
RET_DROP = 0.3
SHARES_CAP = 5e10
NAV_CAP = 500.0
LARGE_FLOW = 0.5


def _finite(x) -> bool:
    return x is not None and not (isinstance(x, float) and (math.isnan(x) or math.isinf(x)))


def _fdiv(a: float, b: float) -> float:
    """IEEE division: x/0 is ±inf or NaN instead of an exception."""
    if b == 0:
        if a == 0 or a != a:
            return float("nan")
        return math.copysign(float("inf"), a) * (math.copysign(1.0, b))
    return a / b


def unit_nav_sequence(pdf: pd.DataFrame) -> pd.DataFrame:
    """Exact sequential unit NAV for one account's rows.

    Input columns: account, date, assets, net_flow, profit, prev_trading_day and
    optional seed columns seed_nav / seed_shares (rows that only carry saved state).
    """
    pdf = pdf.sort_values("date", kind="mergesort")
    out = []
    u = s = last = None
    has_seed = "seed_nav" in pdf.columns
    for row in pdf.itertuples(index=False):
        if has_seed and _finite(row.seed_nav):
            u, s, last = float(row.seed_nav), float(row.seed_shares), row.date
            continue
        a, f, p = float(row.assets), float(row.net_flow), float(row.profit)
        prev_td = row.prev_trading_day
        if last is None or prev_td is None or pd.isna(prev_td) or last != prev_td or (u == 0 and f == 0):
            nav, shares, ret = 1.0, a, None
            out.append((row.account, row.date, nav, shares, ret))
            u, s, last = nav, shares, row.date
            continue
        if s == 0 and f == 0:
            nav, ret = u, 0.0
        else:
            flow_ratio = _fdiv(f, a)
            if _finite(flow_ratio) and abs(flow_ratio) > LARGE_FLOW:
                ret = _fdiv(p, u * s) if f + p < 0 else _fdiv(p, a)
                nav = u * (1 + ret)
            else:
                nav = _fdiv(a, s + _fdiv(f, u))
                ret = _fdiv(nav, u) - 1
        shares = _fdiv(a, nav)
        bad = not (_finite(nav) and _finite(shares) and _finite(ret))
        if bad or abs(ret) > RET_REPAIR or shares > SHARES_CAP:
            nav, shares, ret = u, _fdiv(a, u), 0.0
        keep = (_finite(nav) and _finite(shares) and _finite(ret)
                and abs(shares) <= SHARES_CAP and abs(nav) <= NAV_CAP and abs(ret) <= RET_DROP)
        if not keep:
            continue
        out.append((row.account, row.date, nav, shares, ret))
        u, s, last = nav, shares, row.date
    return pd.DataFrame(out, columns=["account", "date", "nav", "shares", "ret"])


def unit_nav_frame(t: Tables, assets: DataFrame | None = None, seeds: DataFrame | None = None) -> DataFrame:
    """Unit NAV rows (account, date, nav, shares, ret) for all accounts.

    ``assets`` defaults to the cleaned account_assets table.  ``seeds`` holds
    saved state (account, date, nav, shares); each seed acts as the kept row on
    its date and is not part of the output.
    """
    if assets is None and seeds is None:
        return stored(t.spark, t.root, "unit_nav", ["account_assets", "trading_days"],
                      lambda: unit_nav_frame(t, t.account_assets()))
    if assets is None:
        assets = t.account_assets()
    cal = t.calendar().select("date", "prev_trading_day")
    rows = assets.select("account", "date", "assets", "net_flow", "profit").withColumn("seed_nav", F.lit(None).cast("double")) \
        .withColumn("seed_shares", F.lit(None).cast("double"))
    if seeds is not None:
        seed_rows = seeds.select(
            "account", "date", (F.col("nav") * F.col("shares")).alias("assets"),
            F.lit(0.0).alias("net_flow"), F.lit(0.0).alias("profit"),
            F.col("nav").alias("seed_nav"), F.col("shares").alias("seed_shares"))
        rows = rows.unionByName(seed_rows)
    rows = rows.join(cal, "date", "left")

    w = Window.partitionBy("account").orderBy("date")
    a, f, p = F.col("assets"), F.col("net_flow"), F.col("profit")
    ap = F.lag("assets").over(w)
    prev_date = F.lag("date").over(w)
    x = rows.withColumn("ap", ap).withColumn("prev_date", prev_date)
    is_seed = F.col("seed_nav").isNotNull()
    start = (is_seed | F.col("prev_date").isNull() | F.col("prev_trading_day").isNull()
             | (F.col("prev_date") != F.col("prev_trading_day")))
    flow_ratio = div(f, a)
    raw = (F.when((F.col("ap") == 0) & (f == 0), F.lit(0.0))
           .when(is_finite(flow_ratio) & (F.abs(flow_ratio) > LARGE_FLOW),
                 F.when(f + p < 0, div(p, F.col("ap"))).otherwise(div(p, a)))
           .otherwise(div(a, F.col("ap") + f) - 1))
    ret = F.when(start, F.lit(None).cast("double")).when(
        is_finite(raw) & (F.abs(raw) <= RET_REPAIR), raw).otherwise(F.lit(0.0))
    x = x.withColumn("start", start).withColumn("ret", ret)
    x = x.withColumn("run", F.sum(F.col("start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    wr = Window.partitionBy("account", "run").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    base = F.first(F.coalesce(F.col("seed_nav"), F.lit(1.0))).over(wr)
    x = x.withColumn("nav", base * F.product(1 + F.coalesce(F.col("ret"), F.lit(0.0))).over(wr))
    x = x.withColumn("shares", div(a, F.col("nav")))
    capped = (~F.col("start") & (
        ~is_finite("nav") | ~is_finite("shares") | (F.abs(F.col("shares")) > SHARES_CAP)
        | (F.abs(F.col("nav")) > NAV_CAP)))
    x = x.withColumn("path_bound", F.max(capped.cast("int")).over(Window.partitionBy("account")) == 1)

    fast = x.where(~F.col("path_bound") & ~is_seed).select("account", "date", "nav", "shares", "ret")
    slow_in = x.where(F.col("path_bound")).select(
        "account", "date", "assets", "net_flow", "profit", "prev_trading_day", "seed_nav", "seed_shares")
    slow = slow_in.groupBy("account").applyInPandas(unit_nav_sequence, NAV_SCHEMA)
    return fast.unionByName(slow)


def account_unit_nav(spark: SparkSession, root: str) -> DataFrame:
    """Unit NAV, shares and daily return of every account from its assets, flows and profits."""
    return unit_nav_frame(Tables(spark, root))


def account_unit_nav_resume(spark: SparkSession, root: str, as_of: str = "2022-06-30",
                            accounts: list[int] | None = None, saved: DataFrame | None = None) -> DataFrame:
    """Continue unit NAV after ``as_of`` from each account's saved NAV and shares.

    ``saved`` is the stored unit NAV table (account, date, nav, shares); by
    default the shared unit NAV table is used (its rows up to ``as_of`` depend
    only on assets up to that date).  Only account_assets rows after ``as_of``
    are read for the continuation, so the result equals a full recomputation's
    rows after that date.
    """
    t = Tables(spark, root)
    d = F.to_date(F.lit(as_of))
    assets = t.account_assets()
    if accounts is not None:
        assets = assets.where(F.col("account").isin(list(accounts)))
    if saved is None:
        saved = unit_nav_frame(t)
    w = Window.partitionBy("account").orderBy(F.col("date").desc())
    seeds = (saved.where(F.col("date") <= d)
             .withColumn("rn", F.row_number().over(w)).where("rn = 1")
             .select("account", "date", "nav", "shares"))
    if accounts is not None:
        seeds = seeds.where(F.col("account").isin(list(accounts)))
    return unit_nav_frame(t, assets.where(F.col("date") > d), seeds)


def unit_nav_without_flows(spark: SparkSession, root: str) -> DataFrame:
    """Flow-blind NAV: assets over the account's first-day assets, and its daily return."""
    a = Tables(spark, root).account_assets()
    w = Window.partitionBy("account").orderBy("date")
    first = F.first("assets").over(w.rowsBetween(Window.unboundedPreceding, 0))
    nav = div(F.col("assets"), first)
    out = a.select("account", "date", F.when(first != 0, nav).alias("nav"))
    return out.withColumn("ret", div(F.col("nav"), F.lag("nav").over(w)) - 1)


def account_asset_scale(spark: SparkSession, root: str) -> DataFrame:
    """Daily total assets, net assets (four components) and leverage on days with positive net assets."""
    a = Tables(spark, root).account_assets()
    net = F.col("ordinary_net") + F.col("credit_net") + F.col("option_net") + F.col("product_value")
    return (a.select("account", "date", F.col("assets").alias("total_assets"), net.alias("net_assets"))
            .where(F.col("net_assets") > 0)
            .withColumn("leverage", F.col("total_assets") / F.col("net_assets")))


# Reference SQL (DuckDB, tables registered as views under their names).
ASSET_SCALE_SQL = """
WITH a AS (SELECT DISTINCT * FROM account_assets)
SELECT account, date, assets AS total_assets,
       ordinary_net + credit_net + option_net + product_value AS net_assets,
       assets / (ordinary_net + credit_net + option_net + product_value) AS leverage
FROM a WHERE ordinary_net + credit_net + option_net + product_value > 0
"""

FLOW_BLIND_NAV_SQL = """
WITH a AS (SELECT DISTINCT account, date, assets FROM account_assets),
n AS (SELECT account, date,
             CASE WHEN first(assets ORDER BY date) OVER (PARTITION BY account) <> 0
                  THEN assets / first(assets ORDER BY date) OVER (PARTITION BY account) END AS nav
      FROM a)
SELECT account, date, nav,
       CASE WHEN lag(nav) OVER (PARTITION BY account ORDER BY date) <> 0
            THEN nav / lag(nav) OVER (PARTITION BY account ORDER BY date) - 1 END AS ret
FROM n
"""
