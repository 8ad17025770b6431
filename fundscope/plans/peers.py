"""Peer ranking: fourteen return and risk metrics per entity and horizon, ranked across the peer group.

Metrics are one aggregate per (entity, horizon) after the horizons are
exploded onto the monthly (funds) or daily (accounts) return rows; ranks
are taken over one row per entity, so the shuffle carries entities, not
returns, and no task sorts a whole peer group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.functions.columns import div
from fundscope.operators.materialize import materialize
from fundscope.operators.ranking import with_rank
from fundscope.plans.benchmark import benchmark_daily, benchmark_monthly
from fundscope.plans.nav_cleaning import fund_monthly_returns_frame
from fundscope.plans.unit_nav import unit_nav_frame
from fundscope.sources.tables import Tables

RF = 0.03
METRICS = ["cumulative", "annual_return", "annual_excess", "volatility", "downside", "beta", "sharpe",
           "tracking_error", "information", "sortino", "treynor", "jensen", "m2", "max_drawdown"]
ASCENDING = {"volatility", "max_drawdown", "downside", "tracking_error"}
FLOOR_NULL = 0.001  # volatility, downside, tracking error and beta below this are null


def fourteen_metrics(rows: DataFrame, keys: list[str], m: int, rf: float = RF, daily: bool = False, least: int = 2) -> DataFrame:
    """Long (keys..., metric, value) from rows (keys..., date, r, b) of log returns.

    All values are null with fewer than ``least`` returns, and those that need two returns are with one.
    """
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    x = rows.withColumn("c", F.sum("r").over(w))
    x = x.withColumn("dd", F.exp(F.col("c") - F.max("c").over(w)))
    pair = F.col("r").isNotNull() & F.col("b").isNotNull()
    ex = F.when(pair, F.col("r") - F.col("b"))
    a = x.groupBy(*keys).agg(
        F.count("r").alias("n"), F.sum("r").alias("sr"), F.avg("r").alias("mu"), F.stddev_samp("r").alias("sd"),
        F.avg(ex).alias("mx"), F.stddev_samp(ex).alias("sdx"),
        F.stddev_samp(F.when(pair, F.least(ex, F.lit(0.0)))).alias("sdd"),
        F.regr_slope(F.when(pair, F.col("r")), F.when(pair, F.col("b"))).alias("slope"),
        F.avg(F.when(pair, F.col("b"))).alias("mub"), F.stddev_samp(F.when(pair, F.col("b"))).alias("sdb"),
        F.min("dd").alias("min_dd"), F.datediff(F.max("date"), F.min("date")).alias("days"))
    q = math.sqrt(m)

    def floor_null(c: Column) -> Column:
        return F.when(c >= FLOOR_NULL, c)

    vol = floor_null(F.col("sd") * q)
    downside = floor_null(F.col("sdd") * q)
    te = floor_null(F.col("sdx") * q)
    beta = floor_null(F.col("slope"))
    ann_mu = F.col("mu") * m
    if daily:
        annual = F.exp(F.col("sr") * 365.0 / (F.col("days") + 1)) - 1
        sharpe_num = F.exp(ann_mu) - 1 - rf
    else:
        annual = F.exp(ann_mu) - 1
        sharpe_num = ann_mu - rf
    vals = {
        "cumulative": F.exp(F.col("sr")) - 1,
        "annual_return": annual,
        "annual_excess": F.exp(F.col("mx") * m) - 1,
        "volatility": vol, "downside": downside, "beta": beta,
        "sharpe": div(sharpe_num, vol),
        "tracking_error": te,
        "information": div(F.col("mx") * m, te),
        "sortino": div(ann_mu - rf, downside),
        "treynor": div(ann_mu - rf, beta),
        "jensen": ann_mu - (F.lit(rf) + beta * (F.col("mub") * m - rf)),
        "m2": F.lit(rf) + (ann_mu - rf) * div(F.col("sdb"), F.col("sd")),
        "max_drawdown": 1 - F.col("min_dd"),
    }
    return a.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(k).alias("metric"), F.when(F.col("n") >= least, v.cast("double")).alias("value")) for k, v in vals.items()]))
        .alias("x")).select(*keys, "x.metric", "x.value")


def best_first(metric: Column, value: Column) -> Column:
    """Sort key that ranks better values first: ascending metrics as is, others negated."""
    return F.when(metric.isin(list(ASCENDING)), value).otherwise(-value)


# ---------------------------------------------------------------- funds (monthly)

def peer_returns(t: Tables, as_of: str = "2024-01-01") -> DataFrame:
    a = F.to_date(F.lit(as_of))
    r = fund_monthly_returns_frame(t).where(
        (F.col("month_end") >= F.add_months(a, -36)) & (F.col("month_end") < a) & F.col("ret").isNotNull())
    r = r.select("fund", "month", F.col("ret").alias("r"))
    wa = Window.partitionBy("fund")
    r = r.withColumn("_n", F.count("r").over(wa)).withColumn("_nz", F.count(F.when(F.col("r") != 0, 1)).over(wa))
    kept = r.where((F.col("_n") >= 2) & (F.col("_nz") >= 2)).select("fund", "month", "r")
    # Pool means over all kept returns: scalar subqueries, evaluated once.
    mean1 = kept.agg(F.avg("r")).scalar()
    kept = kept.withColumn("r", F.when(F.col("r") > 5, mean1).otherwise(F.col("r")))
    mean2 = kept.agg(F.avg("r")).scalar()
    kept = kept.withColumn("r", F.when(F.col("r") < -5, mean2).otherwise(F.col("r")))
    return kept.join(benchmark_monthly(t), "month", "left")


def peer_return_preparation(spark: SparkSession, root: str, as_of: str = "2024-01-01") -> DataFrame:
    """36 months of fund and benchmark monthly returns for peer ranking, with eligibility and outlier replacement."""
    return peer_returns(Tables(spark, root), as_of).select("fund", "month", "r", "b")


def _fund_horizons(r: DataFrame, as_of: str) -> DataFrame:
    a = F.to_date(F.lit(as_of))
    cy = F.year(F.date_sub(a, 1))
    inside = {"1y": F.col("month") >= F.add_months(a, -12), "cy": F.year("month") == cy, "3y": F.lit(True)}
    # a fund has rows for every horizon, also for one without returns
    hz = F.array(*[F.struct(F.lit(k).alias("horizon"), F.when(c, F.col("r")).alias("r")) for k, c in inside.items()])
    return r.select("fund", F.col("month").alias("date"), "b", F.inline(hz))


def peer_metrics_frame(t: Tables, as_of: str = "2024-01-01") -> DataFrame:
    r = _fund_horizons(peer_returns(t, as_of), as_of)
    return fourteen_metrics(r, ["fund", "horizon"], 12)


def peer_metrics(spark: SparkSession, root: str, as_of: str = "2024-01-01") -> DataFrame:
    """Fourteen monthly metrics per fund over 1y, year to date (cy) and 3y."""
    return peer_metrics_frame(Tables(spark, root), as_of)


def fund_peer_rank_frame(t: Tables, as_of: str = "2024-01-01") -> DataFrame:
    v = peer_metrics_frame(t, as_of).where(F.col("value").isNotNull())
    v = materialize(v.withColumn("place", best_first(F.col("metric"), F.col("value"))))
    return with_rank(v, ["horizon", "metric"], ["place"]).select(
        "fund", "horizon", "metric", F.to_date(F.lit(as_of)).alias("calc_month"), "value", "rank", "total")


def fund_peer_rank(spark: SparkSession, root: str, as_of: str = "2024-01-01") -> DataFrame:
    """Rank funds among peers per horizon and metric; ties share the lowest rank."""
    return fund_peer_rank_frame(Tables(spark, root), as_of)


def rank_tertiles(spark: SparkSession, root: str, as_of: str = "2024-01-01") -> DataFrame:
    """Top, middle or bottom third of the peer group on each ranked metric (rank / total < 1/3, < 2/3)."""
    r = fund_peer_rank_frame(Tables(spark, root), as_of)
    share = F.col("rank") / F.col("total")
    tert = F.when(share < 1 / 3, "top").when(share < 2 / 3, "middle").otherwise("bottom")
    return r.select("fund", "horizon", "metric", "rank", "total", tert.alias("tertile"))


def return_league_tables(spark: SparkSession, root: str) -> DataFrame:
    """Monthly and calendar-year return league tables across all funds."""
    t = Tables(spark, root)
    mo = fund_monthly_returns_frame(t).where(F.col("ret").isNotNull()).select(
        "fund", F.lit("month").alias("period_type"), F.date_format("month", "yyyy-MM").alias("period"), "ret")
    n = t.fund_nav().where(F.col("adjusted_nav").isNotNull())
    y = n.groupBy("fund", F.year("date").alias("year")).agg(F.max_by("adjusted_nav", "date").alias("v"))
    w = Window.partitionBy("fund").orderBy("year")
    y = y.withColumn("ret", F.when(F.lag("year").over(w) == F.col("year") - 1, div(F.col("v"), F.lag("v").over(w)) - 1))
    yr = y.where(F.col("ret").isNotNull()).select(
        "fund", F.lit("year").alias("period_type"), F.format_string("%04d", "year").alias("period"), "ret")
    allp = materialize(mo.unionByName(yr).withColumn("place", -F.col("ret")))
    return with_rank(allp, ["period_type", "period"], ["place"]).select("fund", "period_type", "period", "ret", "rank", "total")


# ---------------------------------------------------------------- accounts (daily)

def account_return_labels(spark: SparkSession, root: str, as_of: str = "2023-12-29") -> DataFrame:
    """The fourteen metrics from daily account log returns over 1y, cy and 2y, with ordinal ranks."""
    t = Tables(spark, root)
    e = F.to_date(F.lit(as_of))
    nav = unit_nav_frame(t).where(F.col("ret").isNotNull()).select("account", "date", F.log1p("ret").alias("r"))
    bench = benchmark_daily(t).select("date", F.col("log_b").alias("b"))
    x = nav.join(bench, "date", "left").where(F.col("date") <= e)
    hz = F.array(F.when(F.col("date") >= F.add_months(e, -12), F.lit("1y")),
                 F.when(F.col("date") >= F.trunc(e, "year"), F.lit("cy")),
                 F.when(F.col("date") >= F.add_months(e, -24), F.lit("2y")))
    x = x.withColumn("horizon", F.explode(F.array_compact(hz)))
    v = fourteen_metrics(x, ["account", "horizon"], 252, daily=True, least=1)
    v = materialize(v.withColumn("place", best_first(F.col("metric"), F.col("value"))))
    total = t.account_assets().select("account").distinct().agg(F.count("*")).scalar().cast("int")
    # Equal values rank by account; accounts without a value share the last rank.
    ranked = with_rank(v.where(F.col("value").isNotNull()), ["horizon", "metric"], ["place", "account"])
    value = F.least(F.round("value", 4), F.lit(100.0)).alias("value")
    return ranked.select("account", "horizon", "metric", value, "rank", total.alias("total")).unionByName(
        v.where(F.col("value").isNull()).select("account", "horizon", "metric", "value", total.alias("rank"), total.alias("total")))


# Reference SQL (DuckDB, tables registered as views under their names).
def _league_sql() -> str:
    from fundscope.plans.nav_cleaning import FUND_MONTHLY_RETURNS_SQL, RESOLVED_NAV_SQL
    return f"""
WITH mo AS ({FUND_MONTHLY_RETURNS_SQL}),
n AS ({RESOLVED_NAV_SQL}),
y AS (SELECT fund, year(date) AS yr, arg_max(adjusted_nav, date) AS v FROM n WHERE adjusted_nav IS NOT NULL GROUP BY ALL),
yr AS (SELECT fund, 'year' AS period_type, printf('%04d', yr) AS period,
              CASE WHEN lag(yr) OVER w = yr - 1 AND lag(v) OVER w <> 0 THEN v / lag(v) OVER w - 1 END AS ret
       FROM y WINDOW w AS (PARTITION BY fund ORDER BY yr)),
allp AS (SELECT fund, 'month' AS period_type, strftime(month, '%Y-%m') AS period, ret FROM mo WHERE ret IS NOT NULL
         UNION ALL SELECT * FROM yr WHERE ret IS NOT NULL)
SELECT fund, period_type, period, ret,
       rank() OVER (PARTITION BY period_type, period ORDER BY ret DESC) AS rank,
       count(*) OVER (PARTITION BY period_type, period) AS total
FROM allp
"""


RETURN_LEAGUE_TABLES_SQL = _league_sql()
