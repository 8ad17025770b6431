"""Account reports: the twenty-indicator risk report, commentary rows and the account dimension."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.functions.columns import div, month_diff, period_label
from fundscope.operators.intervals import interval_statistics, month_summaries
from fundscope.plans.account_metrics import account_period_stats
from fundscope.plans.benchmark import benchmark_daily
from fundscope.plans.peers import account_return_labels
from fundscope.plans.positions import account_industry_brinson, preferences_frame
from fundscope.plans.unit_nav import unit_nav_frame
from fundscope.sources.derived import stored
from fundscope.sources.sinks import upsert
from fundscope.sources.tables import DEFAULT_BENCHMARK, Tables

RF = 0.03
PERIODS_PER_YEAR = {"day": 252, "week": 52, "month": 12}
INDICATORS = ["cumulative_return", "annual_return", "volatility", "downside_volatility", "max_drawdown",
              "peak_to_trough_months", "trough_to_recovery_months", "calmar", "sharpe", "sortino", "alpha", "beta",
              "treynor", "jensen", "information_ratio", "tracking_error", "m2", "win_rate", "var", "cvar"]


def _periodic(t: Tables, freq: str) -> DataFrame:
    """(account, period_end, r, b): account and benchmark simple returns compounded to the frequency."""
    nav = unit_nav_frame(t).where(F.col("ret").isNotNull()).select("account", "date", "ret")
    bench = benchmark_daily(t).where(F.col("b").isNotNull()).select("date", "b")
    if freq == "day":
        return nav.join(bench, "date", "left").select("account", F.col("date").alias("period_end"),
                                                      F.col("ret").alias("r"), "b")
    a = nav.withColumn("p", period_label("date", freq)).groupBy("account", "p").agg(
        (F.product(1 + F.col("ret")) - 1).alias("r"), F.max("date").alias("period_end"))
    bb = bench.withColumn("p", period_label("date", freq)).groupBy("p").agg((F.product(1 + F.col("b")) - 1).alias("b"))
    return a.join(bb, "p", "left").select("account", "period_end", "r", "b")


def _report(x: DataFrame, m: int, rf: float, is_bench: bool) -> DataFrame:
    """One row of indicators per account from (account, period_end, r, b)."""
    w = Window.partitionBy("account").orderBy("period_end")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("c", F.sum(F.log1p("r")).over(run))
    x = x.withColumn("dd", F.exp(F.col("c") - F.max("c").over(run)) - 1)
    x = x.withColumn("g", F.when(F.row_number().over(w) == 1, F.lit(1.0)).otherwise(1 + F.col("r")))
    wa = Window.partitionBy("account")
    x = x.withColumn("n", F.count("*").over(wa)).withColumn("k", F.row_number().over(wa.orderBy("r", "period_end")))
    x = x.withColumn("q", F.max(F.when(F.col("k") == F.floor(0.05 * (F.col("n") - 1)) + 1, F.col("r"))).over(wa))
    x = x.withColumn("mn", F.min("dd").over(wa))
    x = x.withColumn("trough", F.min(F.when(F.col("dd") == F.col("mn"), F.col("period_end"))).over(wa))
    pair = F.col("b").isNotNull()
    y, xb = F.when(pair, F.col("r") - rf / m), F.when(pair, F.col("b") - rf / m)
    a = x.groupBy("account").agg(
        F.product("g").alias("growth"), F.first("n").alias("n"),
        F.datediff(F.max("period_end"), F.min("period_end")).alias("days"),
        F.avg("r").alias("mu"), F.stddev_samp("r").alias("sd"),
        F.stddev_samp(F.least(F.col("r") - rf / m, F.lit(0.0))).alias("sdd"),
        F.first("mn").alias("mn"), F.first("trough").alias("trough"),
        F.max(F.when((F.col("dd") == 0) & (F.col("period_end") <= F.col("trough")), F.col("period_end"))).alias("peak"),
        F.min(F.when((F.col("dd") == 0) & (F.col("period_end") > F.col("trough")), F.col("period_end"))).alias("recovery"),
        F.regr_slope(y, xb).alias("slope"), F.regr_intercept(y, xb).alias("icpt"), F.var_pop(xb).alias("vx"),
        F.avg(F.when(pair, F.col("r") - F.col("b"))).alias("mx"), F.stddev_samp(F.when(pair, F.col("r") - F.col("b"))).alias("sx"),
        F.avg(F.when(pair, F.col("b"))).alias("mb"), F.stddev_samp(F.when(pair, F.col("b"))).alias("sb"),
        F.count(F.when(pair, 1)).alias("pairs"), F.count(F.when(pair & (F.col("r") > F.col("b")), 1)).alias("wins"),
        F.first("q").alias("q"), F.avg(F.when(F.col("r") <= F.col("q"), F.col("r"))).alias("tail"))
    q = math.sqrt(m)
    cum = F.col("growth") - 1
    annual = F.when((F.col("n") > 2) & (F.col("days") > 0), F.pow(F.col("growth"), 365.0 / F.col("days")) - 1)
    vol, down = F.col("sd") * q, F.col("sdd") * q
    mdd = F.when(F.col("mn") < 0, -F.col("mn")).otherwise(0.0)
    ok = (F.col("pairs") >= 2) & (F.col("vx") > 0)
    beta = F.lit(1.0) if is_bench else F.when(ok, F.col("slope"))
    te = F.lit(0.0) if is_bench else F.col("sx") * q
    vals: dict[str, Column] = {
        "cumulative_return": cum, "annual_return": annual, "volatility": vol, "downside_volatility": down,
        "max_drawdown": mdd,
        "peak_to_trough_months": F.greatest(month_diff("trough", "peak"), F.lit(0)).cast("double"),
        "trough_to_recovery_months": F.when(F.col("recovery").isNotNull(),
                                            F.greatest(month_diff("recovery", "trough"), F.lit(0))).cast("double"),
        "calmar": F.when(mdd != 0, (annual - rf) / mdd),
        "sharpe": div(F.exp(F.col("mu") * m) - 1 - rf, vol),
        "sortino": div(F.col("mu") * m - rf, down),
        "alpha": F.lit(0.0) if is_bench else F.when(ok, F.exp(F.col("icpt") * m) - 1),
        "beta": beta,
        "treynor": annual - rf if is_bench else F.when(ok, div(F.col("mu") * m - rf, beta)),
        "jensen": F.lit(0.0) if is_bench else F.when(ok, F.col("mu") * m - (rf + beta * (F.col("mb") * m - rf))),
        "information_ratio": F.lit(None).cast("double") if is_bench else div(F.col("mx") * m, te),
        "tracking_error": te,
        "m2": annual if is_bench else F.lit(rf) + (F.col("mu") * m - rf) * div(F.col("sb"), F.col("sd")),
        "win_rate": F.lit(0.0) if is_bench else div(F.col("wins"), F.col("pairs")),
        "var": F.when(F.col("n") > 24, -F.col("q")), "cvar": F.when(F.col("n") > 24, -F.col("tail")),
    }
    return a.select("account", *[v.cast("double").alias(k) for k, v in vals.items()])


def account_risk_report(spark: SparkSession, root: str, freq: str = "day", rf: float = RF) -> DataFrame:
    """Twenty return and risk indicators for each account and for its benchmark over the account's span.

    One row per (account, series, indicator); ``freq`` (day, week, month)
    compounds returns to that frequency first.  The benchmark row uses its own
    returns over the account's periods, with the conventional fixed values for
    alpha (0), beta (1), tracking error (0) and win rate (0).
    """
    t = Tables(spark, root)
    m = PERIODS_PER_YEAR[freq]
    x = _periodic(t, freq)
    acc = _report(x, m, rf, False).withColumn("series", F.lit("account"))
    bx = x.where(F.col("b").isNotNull()).select("account", "period_end", F.col("b").alias("r"), "b")
    ben = _report(bx, m, rf, True).withColumn("series", F.lit("benchmark"))
    both = acc.unionByName(ben)
    return both.select("account", "series", F.explode(F.array(*[
        F.struct(F.lit(k).alias("indicator"), F.col(k).alias("value")) for k in INDICATORS])).alias("x")).select(
        "account", "series", "x.indicator", "x.value")


def account_monthly_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Whether each account's monthly returns and volatilities differ from the benchmark's by more than both scatter."""
    months = account_period_stats(spark, root, freq="month")
    both = months.select("account", F.inline(F.array(
        F.struct(F.lit("return").alias("measure"), F.col("ret").alias("own"), F.col("bench_ret").alias("bench")),
        F.struct(F.lit("volatility").alias("measure"), F.col("vol").alias("own"), F.col("bench_vol").alias("bench")))))
    a = both.where("own IS NOT NULL AND bench IS NOT NULL").groupBy("account", "measure").agg(
        F.count("*").alias("months"), F.avg("own").alias("mean"), F.avg("bench").alias("bench_mean"),
        F.stddev_samp("own").alias("deviation"), F.stddev_samp("bench").alias("bench_deviation"))
    gap, scatter = F.col("mean") - F.col("bench_mean"), F.col("deviation") + F.col("bench_deviation")
    verdict = (F.when((gap > 0) & (gap >= scatter), "higher").when((gap < 0) & (-gap >= scatter), "lower")
               .otherwise("similar"))
    return a.withColumn("verdict", verdict)


AGE_TEXT = {"under_1y": "for less than a year", "over_1y": "for more than a year", "over_2y": "for more than two years"}


def account_commentary(spark: SparkSession, root: str, as_of: str = "2023-12-29", k: int = 3) -> DataFrame:
    """One commentary row per account from its overview, monthly comparison, preferences and the industries behind its excess return."""
    months = account_monthly_comparison(spark, root).groupBy("account").agg(
        *[F.max(F.when(F.col("measure") == name, F.col("verdict"))).alias(f"monthly_{name}") for name in ("return", "volatility")])
    # an account has as many rows here as there are industries
    effects = F.sort_array(F.collect_list(F.struct((-F.col("excess")).alias("less"), "industry")))
    industries = account_industry_brinson(spark, root).where("excess <> 0").groupBy("account").agg(effects.alias("effects"))
    adding, costing = (F.array_join(F.transform(F.slice(F.filter(order, which), 1, k), lambda x: x["industry"]), ", ") for order, which in (
        (F.col("effects"), lambda x: x["less"] < 0), (F.reverse("effects"), lambda x: x["less"] > 0)))
    industries = industries.select("account", adding.alias("adding_industries"), costing.alias("costing_industries"))
    x = account_overview(spark, root, as_of).join(months, "account", "left").join(preferences_frame(Tables(spark, root), as_of), "account", "left")
    x = x.join(industries, "account", "left").fillna("", ["preferred", "top_industries", "adding_industries", "costing_industries"])

    def percent(c: str) -> Column:
        return F.format_string("%.2f%%", F.col(c) * 100)

    def listed(c: str) -> Column:
        return F.when(F.col(c) == "", "none").otherwise(F.col(c))

    age = F.create_map(*[F.lit(word) for pair in AGE_TEXT.items() for word in pair])[F.col("age")]
    # a sentence with a missing figure is null and left out
    text = F.concat_ws(
        " ", F.when(F.col("status") == "stale", "There has been no return for 60 days."),
        F.concat(F.lit("The account has been open "), age, F.lit("."), F.lit(" Since "), F.date_format("start", "yyyy-MM-dd"), F.lit(" it returned "), percent("ret"),
                 F.lit(", the benchmark "), percent("bench_ret"), F.lit("; the deepest falls were "), percent("mdd"), F.lit(" and "), percent("bench_mdd"), F.lit(".")),
        F.concat(F.lit("Among all accounts its return lies in the "), F.col("return_third"), F.lit(" third and its drawdown in the "), F.col("drawdown_third"), F.lit(" third.")),
        F.concat(F.lit("Month by month its returns are "), F.col("monthly_return"), F.lit(" and its volatility is "), F.col("monthly_volatility"), F.lit(" compared with the benchmark.")),
        F.concat(F.lit("It prefers: "), listed("preferred"), F.lit("; its largest industries: "), listed("top_industries"), F.lit(".")),
        F.concat(F.lit("Industries that added most to its excess return: "), listed("adding_industries"), F.lit("; that cost most: "), listed("costing_industries"), F.lit(".")))
    return x.select("account", "status", "age", "start", "ret", "bench_ret", "mdd", "bench_mdd", "return_third", "drawdown_third", "monthly_return", "monthly_volatility",
                    "preferred", "top_industries", "adding_industries", "costing_industries", text.alias("commentary"))


AGES = [("under_1y", 12), ("over_1y", 24)]


def account_overview(spark: SparkSession, root: str, as_of: str = "2023-12-29") -> DataFrame:
    """Age, return and drawdown of each account beside the benchmark's, and in which third of all accounts both lie.

    An account without a return in the last 60 days is stale and has no figures.
    """
    t, end = Tables(spark, root), F.to_date(F.lit(as_of))
    days = unit_nav_frame(t).where(F.col("ret").isNotNull()).select("account", "date", "ret")
    months = stored(spark, root, "account_months", ["account_assets", "trading_days"], lambda: month_summaries(days, ["account"]))
    x = days.where(F.col("date") <= end).groupBy("account").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    stale = F.col("last") <= F.date_sub(end, 60)
    age = F.when(stale, F.lit(None).cast("string"))
    for name, n in AGES:
        age = age.when(F.col("first") >= F.add_months(end, -n), name)
    x = x.select("account", F.when(stale, "stale").otherwise("current").alias("status"), age.otherwise("over_2y").alias("age"), "first", end.alias("end"))
    begin = F.when(F.col("age") == "under_1y", F.col("first")).when(F.col("age") == "over_1y", F.add_months(end, -12)).when(F.col("age") == "over_2y", F.add_months(end, -24))
    x = x.select("account", "status", "age", begin.alias("start"), "end")
    x = interval_statistics(days, months, x, ["account"])
    bench = benchmark_daily(t).where(F.col("b").isNotNull()).select(F.lit(DEFAULT_BENCHMARK).alias("index"), "date", F.col("b").alias("ret"))
    starts = x.where(F.col("start").isNotNull()).select(F.lit(DEFAULT_BENCHMARK).alias("index"), "start", "end").distinct()
    bench = interval_statistics(bench, month_summaries(bench, ["index"]), starts, ["index"]).select(
        "start", F.col("ret").alias("bench_ret"), F.col("mdd").alias("bench_mdd"))
    share = F.col("rank") / F.col("total")
    third = F.when(share < 1 / 3, "top").when(share < 2 / 3, "middle").otherwise("bottom")
    labels = account_return_labels(spark, root, as_of).where(F.col("metric").isin("annual_return", "max_drawdown") & F.col("horizon").isin("1y", "2y"))
    labels = labels.groupBy("account", F.when(F.col("horizon") == "1y", "over_1y").otherwise("over_2y").alias("age")).agg(
        F.max(F.when(F.col("metric") == "annual_return", third)).alias("return_third"), F.max(F.when(F.col("metric") == "max_drawdown", third)).alias("drawdown_third"))
    return x.join(bench, "start", "left").join(labels, ["account", "age"], "left").select(
        "account", "status", "age", "start", "ret", "bench_ret", "mdd", "bench_mdd", "return_third", "drawdown_third")


def account_dimension_frame(t: Tables, recode: dict[str, str] | None = None) -> DataFrame:
    """(account, first_date, last_date, status, kind): one row per account from its assets history.

    ``recode`` maps status values to new ones (for example closed -> dormant).
    """
    a = t.account_assets()
    end = a.agg(F.max("date")).scalar()
    d = a.groupBy("account").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.max((F.col("credit_net") != 0).cast("int")).alias("credit"),
        F.max((F.col("option_net") != 0).cast("int")).alias("option"))
    status = F.when(F.datediff(end, F.col("last_date")) > 60, "closed").otherwise("active")
    kind = F.when(F.col("credit") == 1, "credit").when(F.col("option") == 1, "option").otherwise("ordinary")
    d = d.select("account", "first_date", "last_date", status.alias("status"), kind.alias("kind"))
    if recode:
        m = F.create_map(*[F.lit(x) for kv in recode.items() for x in kv])
        d = d.withColumn("status", F.coalesce(m[F.col("status")], F.col("status")))
    return d


def account_dimension_sync(spark: SparkSession, root: str, target: str | None = None,
                           recode: dict[str, str] | None = None) -> DataFrame:
    """Copy the account dimension into the analytics store, recoding one status value, as an upsert.

    With ``target`` the dimension is merged into that versioned table (rows
    of known accounts replaced, new accounts added) and the merged table is
    returned; otherwise the recoded dimension itself.
    """
    t = Tables(spark, root)
    d = account_dimension_frame(t, recode if recode is not None else {"closed": "dormant"})
    if target is None:
        return d
    v = upsert(spark, d, target, ["account"])
    return spark.read.parquet(f"{target}/v={v}")
