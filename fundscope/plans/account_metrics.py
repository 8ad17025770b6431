"""Return and risk metrics of every account against the benchmark index.

All metrics are one ``groupBy(account)`` over the account's daily unit-NAV
returns joined on date to the benchmark's daily returns.  The benchmark is
one row per trading day (bounded by the calendar), so the join is a
broadcast hash join; nothing is collected to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.functions.columns import div, month_diff, period_label
from fundscope.plans.benchmark import benchmark_daily
from fundscope.plans.unit_nav import unit_nav_frame
from fundscope.sources.tables import Tables

M_DAILY = 252
RF = 0.03

# Named market scenarios (name, first day, last day), inclusive.
SCENARIOS = [
    ("selloff_2020q1", "2020-01-14", "2020-03-23"),
    ("rebound_2020", "2020-03-24", "2020-07-13"),
    ("range_2021", "2021-02-18", "2021-12-31"),
    ("decline_2022", "2022-01-04", "2022-04-26"),
    ("drift_2023", "2023-05-08", "2023-12-29"),
]


def _nav(t: Tables) -> DataFrame:
    return unit_nav_frame(t)


def account_series(t: Tables) -> DataFrame:
    """(account, date, r, b): non-null account returns with the benchmark return on the date."""
    nav = _nav(t).where(F.col("ret").isNotNull()).select("account", "date", F.col("ret").alias("r"))
    bench = benchmark_daily(t).select("date", "b")
    return nav.join(bench, "date", "left")


def _paired(c: Column) -> Column:
    return F.when(F.col("r").isNotNull() & F.col("b").isNotNull(), c)


def annualised_returns(spark: SparkSession, root: str, m: int = M_DAILY) -> DataFrame:
    """Annualised total return by elapsed days and annualised excess return, per account."""
    s = account_series(Tables(spark, root))
    w = Window.partitionBy("account").orderBy("date")
    s = s.withColumn("g", F.when(F.row_number().over(w) == 1, F.lit(1.0)).otherwise(1 + F.col("r")))
    agg = s.groupBy("account").agg(
        F.product("g").alias("growth"), F.count("*").alias("n"),
        F.datediff(F.max("date"), F.min("date")).alias("days"),
        F.avg(_paired(F.col("r") - F.col("b"))).alias("mx"))
    annual = F.when((F.col("n") > 2) & (F.col("days") > 0),
                    F.pow(F.col("growth"), F.lit(365.0) / F.col("days")) - 1)
    return agg.select("account", annual.alias("annual_return"),
                      (F.exp(F.col("mx") * m) - 1).alias("annual_excess"))


def volatility_downside(spark: SparkSession, root: str, m: int = M_DAILY, rf: float = RF) -> DataFrame:
    """Annualised volatility and downside volatility (target rf/m, zeros included)."""
    s = account_series(Tables(spark, root))
    return s.groupBy("account").agg(
        (F.stddev_samp("r") * math.sqrt(m)).alias("volatility"),
        (F.stddev_samp(F.least(F.col("r") - rf / m, F.lit(0.0))) * math.sqrt(m)).alias("downside"))


def _regression_stats(m: int, rf: float) -> list[Column]:
    y = _paired(F.col("r") - rf / m)
    x = _paired(F.col("b") - rf / m)
    return [
        F.count(_paired(F.lit(1))).alias("pairs"),
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.var_pop(x).alias("var_x"),
        F.avg(_paired(F.col("r"))).alias("mr_pair"), F.avg(_paired(F.col("b"))).alias("mb_pair"),
    ]


def alpha_beta(spark: SparkSession, root: str, m: int = M_DAILY, rf: float = RF) -> DataFrame:
    """Regression alpha and beta against the benchmark, with Treynor ratio and Jensen's alpha."""
    s = account_series(Tables(spark, root))
    a = s.groupBy("account").agg(*_regression_stats(m, rf))
    ok = (F.col("pairs") >= 2) & (F.col("var_x") > 0)
    beta = F.when(ok, F.col("slope"))
    ann_r = F.col("mr_pair") * m
    return a.select(
        "account",
        F.when(ok, F.exp(F.col("intercept") * m) - 1).alias("alpha"),
        beta.alias("beta"),
        F.when(ok, div(ann_r - rf, beta)).alias("treynor"),
        F.when(ok, ann_r - (rf + beta * (F.col("mb_pair") * m - rf))).alias("jensen"))


def risk_adjusted_ratios(spark: SparkSession, root: str, m: int = M_DAILY, rf: float = RF) -> DataFrame:
    """Sharpe, Sortino, tracking error, information ratio, M-squared and win rate per account."""
    t = Tables(spark, root)
    s = account_series(t)
    a = s.groupBy("account").agg(
        F.avg("r").alias("mr"), F.stddev_samp("r").alias("sr"),
        F.stddev_samp(F.least(F.col("r") - rf / m, F.lit(0.0))).alias("sd"),
        F.stddev_samp(_paired(F.col("r") - F.col("b"))).alias("ste"),
        F.avg(_paired(F.col("r") - F.col("b"))).alias("mx"),
        F.count(_paired(F.lit(1))).alias("pairs"),
        F.count(_paired(F.when(F.col("r") > F.col("b"), 1))).alias("wins"),
        F.min("date").alias("first"), F.max("date").alias("last"))
    # Benchmark deviation over each account's own span: explode the span into
    # days (proportional to the account's history) and equi-join the index.
    bench = benchmark_daily(t).where(F.col("b").isNotNull()).select("date", "b")
    span = a.select("account", F.explode(F.sequence("first", "last")).alias("date"))
    sb = span.join(bench, "date").groupBy("account").agg(F.stddev_samp("b").alias("sb"))
    a = a.join(sb, "account", "left")
    vol = F.col("sr") * math.sqrt(m)
    downside = F.col("sd") * math.sqrt(m)
    te = F.col("ste") * math.sqrt(m)
    return a.select(
        "account",
        div(F.exp(F.col("mr") * m) - 1 - rf, vol).alias("sharpe"),
        div(F.col("mr") * m - rf, downside).alias("sortino"),
        te.alias("tracking_error"),
        div(F.col("mx") * m, te).alias("information_ratio"),
        (F.lit(rf) + (F.col("mr") * m - rf) * div(F.col("sb"), F.col("sr"))).alias("m2"),
        div(F.col("wins"), F.col("pairs")).alias("win_rate"))


def benchmark_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each account's daily returns with the benchmark's."""
    s = account_series(Tables(spark, root))
    a = s.groupBy("account").agg(
        F.count(_paired(F.lit(1))).alias("pairs"),
        F.corr(_paired(F.col("r")), _paired(F.col("b"))).alias("c"),
        F.var_pop(_paired(F.col("r"))).alias("vr"), F.var_pop(_paired(F.col("b"))).alias("vb"))
    ok = (F.col("pairs") >= 2) & (F.col("vr") > 0) & (F.col("vb") > 0)
    return a.select("account", "pairs", F.when(ok, F.col("c")).alias("correlation"))


def _drawdown(t: Tables) -> DataFrame:
    s = _nav(t).where(F.col("ret").isNotNull()).select("account", "date", "ret")
    w = Window.partitionBy("account").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("c", F.sum(F.log1p("ret")).over(w))
    return s.withColumn("drawdown", F.exp(F.col("c") - F.max("c").over(w)) - 1)


def drawdown_curve(spark: SparkSession, root: str) -> DataFrame:
    """Daily drawdown of each account from its running peak of cumulative log return."""
    return _drawdown(Tables(spark, root)).select("account", "date", "drawdown")


def max_drawdown_episode(spark: SparkSession, root: str, rf: float = RF) -> DataFrame:
    """Maximum drawdown with peak, trough and recovery dates, months elapsed and Calmar ratio."""
    d = _drawdown(Tables(spark, root))
    wa = Window.partitionBy("account")
    d = d.withColumn("mn", F.min("drawdown").over(wa))
    d = d.withColumn("trough", F.min(F.when(F.col("drawdown") == F.col("mn"), F.col("date"))).over(wa))
    e = d.groupBy("account").agg(
        F.first("mn").alias("mn"), F.first("trough").alias("trough"),
        F.max(F.when((F.col("drawdown") == 0) & (F.col("date") <= F.col("trough")), F.col("date"))).alias("peak"),
        F.min(F.when((F.col("drawdown") == 0) & (F.col("date") > F.col("trough")), F.col("date"))).alias("recovery"))
    ann = annualised_returns(spark, root).select("account", "annual_return")
    e = e.join(ann, "account", "left")
    mdd = F.when(F.col("mn") < 0, -F.col("mn")).otherwise(F.lit(0.0))
    return e.select(
        "account", mdd.alias("mdd"), "peak", "trough", "recovery",
        F.greatest(month_diff("trough", "peak"), F.lit(0)).cast("int").alias("peak_to_trough_months"),
        F.when(F.col("recovery").isNotNull(), F.greatest(month_diff("recovery", "trough"), F.lit(0)))
        .cast("int").alias("trough_to_recovery_months"),
        F.when(mdd != 0, (F.col("annual_return") - rf) / mdd).alias("calmar"))


def value_at_risk(spark: SparkSession, root: str, cutoff: float = 0.05) -> DataFrame:
    """Historical VaR and CVaR: the k-th smallest return, k = floor(cutoff·(n-1)) + 1; null unless n > 24."""
    s = _nav(Tables(spark, root)).where(F.col("ret").isNotNull()).select("account", "date", "ret")
    wa = Window.partitionBy("account")
    s = s.withColumn("n", F.count("*").over(wa)).withColumn(
        "k", F.row_number().over(wa.orderBy("ret", "date")))
    s = s.withColumn("q", F.max(F.when(F.col("k") == F.floor(F.lit(cutoff) * (F.col("n") - 1)) + 1,
                                       F.col("ret"))).over(wa))
    a = s.groupBy("account").agg(F.first("n").alias("n"), F.first("q").alias("q"),
                                 F.avg(F.when(F.col("ret") <= F.col("q"), F.col("ret"))).alias("tail"))
    ok = F.col("n") > 24
    return a.select("account", "n", F.when(ok, -F.col("q")).alias("var"), F.when(ok, -F.col("tail")).alias("cvar"))


def _timeline(t: Tables, end: str | None = None, months_before: int = 0) -> DataFrame:
    """(account, date, r, b) over every day of each account's span where it or the benchmark has a return.

    With ``months_before`` the days reach back that far from the last one, also where the account is younger.

    Account returns: all unit-NAV rows (null returns kept as null); benchmark
    returns joined on date.  The span is exploded into days, which is
    proportional to the account's history.
    """
    nav = _nav(t).select("account", "date", F.col("ret").alias("r"))
    bounds = nav.groupBy("account").agg(F.min("date").alias("s0"), F.max("date").alias("last"))
    if end is not None:
        bounds = bounds.withColumn("e", F.least(F.col("last"), F.to_date(F.lit(end))))
    else:
        bounds = bounds.withColumn("e", F.col("last"))
    first = F.least("s0", F.add_months("e", -months_before)) if months_before else F.col("s0")
    # sequence() counts backwards when start > stop; an account opened after the end date has no days.
    span = F.when(F.col("s0") <= F.col("e"), F.sequence(first, "e")).otherwise(F.array().cast("array<date>"))
    days = bounds.select("account", "s0", "e", F.explode(span).alias("date"))
    bench = benchmark_daily(t).select("date", "b")
    x = days.join(nav, ["account", "date"], "left").join(bench, "date", "left")
    return x


HORIZON_MONTHS = [("one_month", 1), ("three_months", 3), ("six_months", 6), ("one_year", 12), ("two_years", 24)]


def horizon_returns(spark: SparkSession, root: str, end: str = "2023-12-29") -> DataFrame:
    """Account and benchmark return over year to date, 1/3/6 months, 1/2 years and since inception."""
    t = Tables(spark, root)
    x = _timeline(t, end, months_before=max(k for _, k in HORIZON_MONTHS)).where(F.col("r").isNotNull() | F.col("b").isNotNull())
    starts = [F.struct(F.lit("year_start").alias("h"), F.trunc("e", "year").alias("start"))]
    starts += [F.struct(F.lit(n).alias("h"), F.add_months("e", -k).alias("start")) for n, k in HORIZON_MONTHS]
    starts += [F.struct(F.lit("since_founded").alias("h"), F.col("s0").alias("start"))]
    x = x.withColumn("hz", F.explode(F.array(*starts))).select("*", "hz.h", "hz.start").drop("hz")
    x = x.where((F.col("date") >= F.col("start")) & (F.col("date") <= F.col("e")))
    ga = 1 + F.coalesce(F.col("r"), F.lit(0.0))
    gb = 1 + F.coalesce(F.col("b"), F.lit(0.0))
    a = x.groupBy("account", "h").agg(
        F.product(ga).alias("pa"), F.product(gb).alias("pb"),
        F.min_by(ga, "date").alias("fa"), F.min_by(gb, "date").alias("fb"))
    res = a.select("account", "h", (div(F.col("pa"), F.col("fa")) - 1).alias("ret"),
                   (div(F.col("pb"), F.col("fb")) - 1).alias("bench_ret"))
    bounds = _nav(t).groupBy("account").agg(F.min("date").alias("s0"), F.max("date").alias("last"))
    bounds = bounds.withColumn("e", F.least("last", F.to_date(F.lit(end))))
    names = ["year_start"] + [n for n, _ in HORIZON_MONTHS] + ["since_founded"]
    hz = bounds.withColumn("h", F.explode(F.array(*[F.lit(n) for n in names])))
    start = (F.when(F.col("h") == "year_start", F.trunc("e", "year"))
             .when(F.col("h") == "since_founded", F.col("s0")))
    for n, k in HORIZON_MONTHS:
        start = start.when(F.col("h") == n, F.add_months("e", -k))
    start = start.otherwise(F.col("s0"))
    hz = hz.select("account", "h", F.greatest(start, F.col("s0")).alias("start_date"), F.col("e").alias("end_date"))
    return (hz.join(res, ["account", "h"], "left")
            .select("account", F.col("h").alias("horizon"), "start_date", "end_date", "ret", "bench_ret"))


def scenario_returns(spark: SparkSession, root: str) -> DataFrame:
    """Return of each account and of the benchmark inside each named market scenario."""
    t = Tables(spark, root)
    sc = spark.createDataFrame(SCENARIOS, "scenario string, s string, e string").select(
        "scenario", F.to_date("s").alias("start"), F.to_date("e").alias("end"))
    nav = _nav(t).select("account", "date", F.coalesce(F.col("ret"), F.lit(0.0)).alias("r"))
    # Five literal scenarios: a tiny broadcast side with a range condition.
    x = nav.join(F.broadcast(sc), (nav.date >= sc.start) & (nav.date <= sc.end))
    g = 1 + F.col("r")
    a = x.groupBy("account", "scenario").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.product(g).alias("p"), F.min_by(g, "date").alias("f"))
    bench = benchmark_daily(t).where(F.col("close").isNotNull()).select("date", "close")
    bx = bench.join(F.broadcast(sc), (bench.date >= sc.start) & (bench.date <= sc.end))
    bs = bx.groupBy("scenario").agg(
        (div(F.max_by("close", "date"), F.min_by("close", "date")) - 1).alias("bench_ret"))
    return (a.join(bs, "scenario", "left")
            .select("account", "scenario", "first_date", "last_date", (div(F.col("p"), F.col("f")) - 1).alias("ret"),
                    "bench_ret"))


def account_performance_curves(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative return and drawdown curves of each account and the benchmark on common dates."""
    t = Tables(spark, root)
    nav = _nav(t).select("account", "date", "ret")
    bench = benchmark_daily(t).where(F.col("b").isNotNull()).select("date", "b")
    x = nav.join(bench, "date")
    w = Window.partitionBy("account").orderBy("date")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    first = F.row_number().over(w) == 1
    x = x.withColumn("ga", F.when(first, 1.0).otherwise(1 + F.coalesce(F.col("ret"), F.lit(0.0)))) \
         .withColumn("gb", F.when(first, 1.0).otherwise(1 + F.col("b")))
    x = x.withColumn("la", F.product("ga").over(run)).withColumn("lb", F.product("gb").over(run))
    return x.select(
        "account", "date", (F.col("la") - 1).alias("cum"),
        (F.col("la") / F.max("la").over(run) - 1).alias("drawdown"),
        (F.col("lb") - 1).alias("bench_cum"),
        (F.col("lb") / F.max("lb").over(run) - 1).alias("bench_drawdown"))


def _period_stats(df: DataFrame, keys: list[str], r: str) -> DataFrame:
    """Compound return, sample deviation and max drawdown of ``r`` per ``keys`` (nulls skipped)."""
    d = df.where(F.col(r).isNotNull())
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("lvl", F.product(1 + F.col(r)).over(w))
    d = d.withColumn("dd", F.col("lvl") / F.max("lvl").over(w) - 1)
    return d.groupBy(*keys).agg(
        (F.product(1 + F.col(r)) - 1).alias("ret"), F.stddev_samp(r).alias("vol"),
        (-F.min("dd")).alias("mdd"))


def account_period_stats(spark: SparkSession, root: str, freq: str = "month") -> DataFrame:
    """Return, daily volatility and max drawdown per account and calendar period, beside the benchmark's."""
    t = Tables(spark, root)
    nav = _nav(t).select("account", "date", "ret").withColumn("period", period_label("date", freq))
    acc = _period_stats(nav, ["account", "period"], "ret")
    bench = benchmark_daily(t).select("date", "b").withColumn("period", period_label("date", freq))
    bs = _period_stats(bench, ["period"], "b").select(
        "period", F.col("ret").alias("bench_ret"), F.col("vol").alias("bench_vol"), F.col("mdd").alias("bench_mdd"))
    return acc.join(bs, "period", "left").select(
        "account", "period", "ret", "vol", F.greatest(F.col("mdd"), F.lit(0.0)).alias("mdd"),
        "bench_ret", "bench_vol",
        F.when(F.col("bench_mdd").isNotNull(), F.greatest(F.col("bench_mdd"), F.lit(0.0))).alias("bench_mdd"))


def _trunc(c: Column) -> Column:
    """Truncate toward zero."""
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("double")


def period_return_histogram(spark: SparkSession, root: str, bins: int = 8) -> DataFrame:
    """Histogram of an account's monthly returns and the benchmark's on shared bins (percent)."""
    st = account_period_stats(spark, root, "month")
    vals = st.select("account", F.explode(F.array(
        F.struct(F.lit("a").alias("s"), (F.col("ret") * 100).alias("v")),
        F.struct(F.lit("b").alias("s"), (F.col("bench_ret") * 100).alias("v")))).alias("x")).select(
        "account", "x.s", "x.v").where(F.col("v").isNotNull())
    p = vals.groupBy("account").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    p = p.withColumn("width", _trunc((_trunc(F.abs("lo") + F.abs("hi")) + 1) / bins) + 1) \
         .withColumn("edge", _trunc(F.col("lo")) - 1)
    v = vals.join(p, "account")
    k = F.floor((F.col("v") - F.col("edge")) / F.col("width")).cast("int")
    top = F.col("edge") + bins * F.col("width")
    v = v.withColumn("bin", F.when(k.between(0, bins - 1), k).when(F.col("v") == top, bins - 1))
    counts = v.where(F.col("bin").isNotNull()).groupBy("account", "bin").agg(
        F.count(F.when(F.col("s") == "a", 1)).alias("account_count"),
        F.count(F.when(F.col("s") == "b", 1)).alias("bench_count"))
    grid = p.select("account", "edge", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    g = grid.join(counts, ["account", "bin"], "left").fillna(0, ["account_count", "bench_count"])
    last = F.max(F.when((F.col("account_count") + F.col("bench_count")) > 0, F.col("bin"))).over(
        Window.partitionBy("account"))
    g = g.withColumn("last", last).where(F.col("bin") <= F.col("last"))
    return g.select("account", F.col("bin").cast("int").alias("bin"),
                    (F.col("edge") + F.col("bin") * F.col("width")).alias("lower"),
                    (F.col("edge") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
                    F.col("account_count").cast("long").alias("account_count"),
                    F.col("bench_count").cast("long").alias("bench_count"))


def up_down_period_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of months with positive and with non-positive returns, for account and benchmark."""
    st = account_period_stats(spark, root, "month")
    x = st.select("account", F.explode(F.array(
        F.struct(F.lit("account").alias("series"), F.col("ret").alias("v")),
        F.struct(F.lit("benchmark").alias("series"), F.col("bench_ret").alias("v")))).alias("x")).select(
        "account", "x.series", "x.v")
    a = x.groupBy("account", "series").agg(
        F.count(F.when(F.col("v") > 0, 1)).alias("up"), F.count(F.when(F.col("v") <= 0, 1)).alias("down"))
    tot = F.col("up") + F.col("down")
    return a.select("account", "series", "up", "down", div(F.col("up"), tot).alias("up_share"),
                    div(F.col("down"), tot).alias("down_share"))
