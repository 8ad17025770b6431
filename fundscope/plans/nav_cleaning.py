"""Fund NAV cleaning: publishing frequency, calendar completion, imputation, gaps and outliers.

Each fund's NAV series is irregular (daily, weekly or monthly publishers,
pauses, revisions).  All steps are windows partitioned by fund; calendars
are generated per fund with ``sequence`` and completed with anti joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.functions.columns import div, month_diff
from fundscope.operators.asof import asof_join
from fundscope.operators.intervals import day_summary, merged
from fundscope.operators.regression import ols_by_group, rolling_least_squares
from fundscope.plans.benchmark import benchmark_monthly
from fundscope.sources.tables import DEFAULT_BENCHMARK, Tables

MIN_ROWS = 30
RF = 0.03


def _nav(t: Tables) -> DataFrame:
    return t.fund_nav()


def fund_monthly_returns_frame(t: Tables) -> DataFrame:
    n = _nav(t).where(F.col("adjusted_nav").isNotNull())
    m = n.groupBy("fund", F.trunc("date", "month").alias("month")).agg(
        F.max("date").alias("month_end"), F.max_by("adjusted_nav", "date").alias("value"))
    w = Window.partitionBy("fund").orderBy("month")
    prev_m, prev_v = F.lag("month").over(w), F.lag("value").over(w)
    ret = F.when((prev_m == F.add_months("month", -1)) & (prev_v != 0), F.col("value") / prev_v - 1)
    return m.select("fund", "month", "month_end", "value", ret.alias("ret"))


def fund_monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Month-end dividend-adjusted NAV and monthly return of every fund."""
    return fund_monthly_returns_frame(Tables(spark, root))


def frequency_labels(t: Tables) -> DataFrame:
    n = _nav(t).select("fund", "date")
    w = Window.partitionBy("fund").orderBy("date")
    l5, l10 = F.lag("date", 5).over(w), F.lag("date", 10).over(w)
    x = n.withColumn("l5", l5).withColumn("l10", l10)
    before = F.floor(F.datediff("l5", "l10") / 5.0)
    after = F.floor(F.datediff("date", "l5") / 5.0)
    lab = (F.when(F.col("l10").isNull(), F.lit(None).cast("string"))
           .when((before <= 3.5) | (after <= 3.5), "d").when((before <= 7) | (after <= 7), "w")
           .when((before <= 31) | (after <= 31), "m").otherwise("y"))
    return x.select("fund", "date", lab.alias("label"))


def publishing_frequency_label(spark: SparkSession, root: str) -> DataFrame:
    """Label each NAV observation d/w/m/y from the spacing of the fund's recent publication dates."""
    return frequency_labels(Tables(spark, root))


def main_frequency_frame(t: Tables) -> DataFrame:
    lab = frequency_labels(t)
    a = lab.groupBy("fund").agg(F.count("*").alias("rows"), *[
        F.count(F.when(F.col("label") == k, 1)).alias(k) for k in ("y", "m", "w", "d")])
    rows = F.col("rows")
    freq = (F.when((F.col("y") + F.col("m")) / rows >= 0.5, "m").when(F.col("w") / rows >= 0.8, "w")
            .when(F.col("d") / rows >= 0.9, "d").when(F.col("y") + F.col("m") > F.col("w"), "m").otherwise("w"))
    return a.where(rows >= MIN_ROWS).select("fund", freq.alias("frequency"), "rows", "y", "m", "w", "d")


def main_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Each fund's main publishing frequency from its observation labels (funds with 30+ rows)."""
    return main_frequency_frame(Tables(spark, root))


def missing_period_rows_frame(t: Tables) -> DataFrame:
    obs = _nav(t).select("fund", "date")
    span = obs.groupBy("fund").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    span = span.join(main_frequency_frame(t).select("fund", "frequency"), "fund")
    f = F.col("frequency")
    start = (F.when(f == "m", F.trunc("first", "month")).when(f == "w", F.date_trunc("week", "first").cast("date"))
             .otherwise(F.col("first")))
    seq = (F.when(f == "m", F.sequence(start, F.col("last"), F.expr("INTERVAL 1 MONTH")))
           .when(f == "w", F.sequence(start, F.col("last"), F.expr("INTERVAL 7 DAYS")))
           .otherwise(F.sequence(start, F.col("last"))))
    periods = span.select("fund", "frequency", "last", F.explode(seq).alias("p"))
    periods = periods.where(F.col("p") <= F.col("last"))
    trading = t.trading_days().select(F.col("date").alias("p"))
    daily = periods.where(f == "d").join(trading, "p", "left_semi")
    periods = periods.where(f != "d").unionByName(daily)
    obs_p = obs.join(span.select("fund", "frequency"), "fund").select(
        "fund", (F.when(f == "m", F.trunc("date", "month")).when(f == "w", F.date_trunc("week", "date").cast("date"))
                 .otherwise(F.col("date"))).alias("p")).distinct()
    miss = periods.join(obs_p, ["fund", "p"], "left_anti")
    end = (F.when(f == "m", F.last_day("p")).when(f == "w", F.date_add("p", 6)).otherwise(F.col("p")))
    return miss.select("fund", end.alias("date"), "frequency")


def missing_period_rows(spark: SparkSession, root: str) -> DataFrame:
    """One empty row per period of a fund's main frequency that has no NAV observation."""
    return missing_period_rows_frame(Tables(spark, root))


def _grid_returns(t: Tables) -> DataFrame:
    """Fund grid (observed + inserted dates) with NAV return and benchmark return between grid dates."""
    nav = _nav(t).select("fund", "date", "adjusted_nav", F.lit(False).alias("inserted"))
    ins = missing_period_rows_frame(t).select("fund", "date", F.lit(None).cast("double").alias("adjusted_nav"),
                                              F.lit(True).alias("inserted"))
    g = nav.unionByName(ins)
    closes = t.quotes("exch").where((F.col("code") == DEFAULT_BENCHMARK) & F.col("close").isNotNull()).select(
        F.col("date").alias("qd"), "close")
    # Map distinct grid dates (bounded by the calendar) to the latest close on or before them.
    dates = g.select("date").distinct().withColumn("_k", F.lit(0))
    lv = asof_join(dates, closes.withColumn("_k", F.lit(0)), ["_k"], "date", "qd", ["close"]).select(
        "date", F.col("close").alias("level"))
    g = g.join(lv, "date", "left")
    w = Window.partitionBy("fund").orderBy("date")
    g = (g.withColumn("ret", div(F.col("adjusted_nav"), F.lag("adjusted_nav").over(w)) - 1)
         .withColumn("bench", div(F.col("level"), F.lag("level").over(w)) - 1)
         .withColumn("first", F.row_number().over(w) == 1))
    return g


def beta_imputation_frame(t: Tables) -> DataFrame:
    g = _grid_returns(t).where(~F.col("first"))
    both = F.col("ret").isNotNull() & F.col("bench").isNotNull()
    x, y = F.when(both, F.col("bench")), F.when(both, F.col("ret"))
    wa = Window.partitionBy("fund")
    g = (g.withColumn("_n", F.count(y).over(wa)).withColumn("_vx", F.var_pop(x).over(wa))
         .withColumn("_b", F.regr_slope(y, x).over(wa)).withColumn("_a", F.regr_intercept(y, x).over(wa)))
    ok = (F.col("_n") >= 2) & (F.col("_vx") > 0)
    fit = F.when(ok, F.col("_a") + F.col("_b") * F.col("bench"))
    filled = F.coalesce(F.col("ret"), fit)
    return g.select("fund", "date", "ret", "bench", filled.alias("filled"),
                    (F.col("ret").isNull() & filled.isNotNull()).alias("imputed"), "inserted", "adjusted_nav")


def beta_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing fund returns with alpha + beta x benchmark return fitted per fund."""
    return beta_imputation_frame(Tables(spark, root)).select("fund", "date", "ret", "bench", "filled", "imputed")


def fund_nav_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned NAV series: labels, main frequency, completed calendar and imputed returns."""
    t = Tables(spark, root)
    g = _grid_returns(t).select("fund", "date", "inserted", "adjusted_nav", "ret", "first")
    imp = beta_imputation_frame(t).select("fund", "date", "filled")
    freq = main_frequency_frame(t).select("fund", "frequency")
    lab = frequency_labels(t)
    x = (g.join(imp, ["fund", "date"], "left").join(freq, "fund", "left").join(lab, ["fund", "date"], "left"))
    ret = F.when(F.col("first"), F.lit(None).cast("double")).when(
        F.col("frequency").isNull(), F.col("ret")).otherwise(F.col("filled"))
    return x.select("fund", "date", F.when(~F.col("inserted"), F.col("label")).alias("label"), "frequency",
                    "inserted", "adjusted_nav", ret.alias("ret"))


def series_split_at_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Split each fund's NAV history into segments where publication stops for too long."""
    t = Tables(spark, root)
    n = _nav(t).select("fund", "date").join(main_frequency_frame(t).select("fund", "frequency"), "fund")
    cal = t.calendar().select("date", "is_trading")
    # Trading-day index: number of CN trading days up to each calendar day (bounded by the calendar).
    idx = cal.withColumn("tidx", F.sum(F.col("is_trading").cast("int")).over(
        Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))).select("date", "tidx")
    n = n.join(idx, "date", "left")
    w = Window.partitionBy("fund").orderBy("date")
    prev, prev_idx = F.lag("date").over(w), F.lag("tidx").over(w)
    f = F.col("frequency")
    gap = (F.when(f == "d", (F.col("tidx") - prev_idx) > 126).when(f == "w", F.datediff("date", prev) > 182)
           .otherwise(month_diff(F.col("date"), prev) > 6))
    n = n.withColumn("new", F.coalesce(gap, F.lit(False)).cast("int"))
    return n.select("fund", "date", (1 + F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                    .cast("int").alias("segment"))


def three_sigma_clip(spark: SparkSession, root: str, method: str = "clip") -> DataFrame:
    """Clip (or blank) fund returns beyond mean +/- 3 standard deviations of the fund's returns."""
    n = _nav(Tables(spark, root)).where(F.col("adjusted_nav").isNotNull()).select("fund", "date", "adjusted_nav")
    w = Window.partitionBy("fund").orderBy("date")
    n = n.withColumn("ret", div(F.col("adjusted_nav"), F.lag("adjusted_nav").over(w)) - 1).where(
        F.col("ret").isNotNull())
    wa = Window.partitionBy("fund")
    n = n.withColumn("mu", F.avg("ret").over(wa)).withColumn("sd", F.stddev_samp("ret").over(wa))
    lo, hi = F.col("mu") - 3 * F.col("sd"), F.col("mu") + 3 * F.col("sd")
    flagged = F.coalesce((F.col("ret") < lo) | (F.col("ret") > hi), F.lit(False))
    bound = F.when(F.col("ret") < lo, lo).otherwise(hi)
    clean = F.when(~flagged, F.col("ret")).otherwise(bound if method == "clip" else F.lit(None).cast("double"))
    return n.select("fund", "date", "ret", clean.alias("clean"), flagged.alias("flagged"))


def _ols2(df: DataFrame, y: str, x: str, z: str, w: Window, out: str) -> DataFrame:
    """Least squares y = a + b·x + c·z over a window; adds {out}_alpha/_beta/_gamma/_r2 (null when singular).

    The window sums are computed once as columns and the 2x2 solve reads
    those columns, so the expressions stay small.
    """
    Y, X, Z = F.col(y), F.col(x), F.col(z)
    sums = {"n": F.count(Y), "sx": F.sum(X), "sz": F.sum(Z), "sy": F.sum(Y), "sxx": F.sum(X * X),
            "szz": F.sum(Z * Z), "sxz": F.sum(X * Z), "sxy": F.sum(X * Y), "szy": F.sum(Z * Y), "syy": F.sum(Y * Y)}
    d = df.select("*", *[e.over(w).alias(f"_{out}_{k}") for k, e in sums.items()])

    def c(k: str) -> Column:
        return F.col(f"_{out}_{k}")

    n = c("n")
    d = d.select("*", (c("sxx") - c("sx") * c("sx") / n).alias(f"_{out}_cxx"),
                 (c("szz") - c("sz") * c("sz") / n).alias(f"_{out}_czz"),
                 (c("sxz") - c("sx") * c("sz") / n).alias(f"_{out}_cxz"),
                 (c("sxy") - c("sx") * c("sy") / n).alias(f"_{out}_cxy"),
                 (c("szy") - c("sz") * c("sy") / n).alias(f"_{out}_czy"),
                 (c("syy") - c("sy") * c("sy") / n).alias(f"_{out}_cyy"))
    det = c("cxx") * c("czz") - c("cxz") * c("cxz")
    ok = (det > 1e-12 * c("cxx") * c("czz")) & (c("cxx") > 0) & (c("czz") > 0)
    d = d.select("*", F.when(ok, (c("cxy") * c("czz") - c("czy") * c("cxz")) / det).alias(f"{out}_beta"),
                 F.when(ok, (c("czy") * c("cxx") - c("cxy") * c("cxz")) / det).alias(f"{out}_gamma"))
    b, g = F.col(f"{out}_beta"), F.col(f"{out}_gamma")
    d = d.select("*", ((c("sy") - b * c("sx") - g * c("sz")) / n).alias(f"{out}_alpha"),
                 F.when(c("cyy") > 0, 1 - (c("cyy") - b * c("cxy") - g * c("czy")) / c("cyy")).alias(f"{out}_r2"))
    return d.drop(*[x for x in d.columns if x.startswith(f"_{out}_")])


def rolling_timing_models(spark: SparkSession, root: str, rf: float = RF, window: int = 12) -> DataFrame:
    """Rolling 12-month Treynor-Mazuy and Henriksson-Merton timing regressions per fund."""
    t = Tables(spark, root)
    r = fund_monthly_returns_frame(t).select("fund", "month", "ret")
    b = benchmark_monthly(t)
    x = r.join(b, "month", "left")
    y_ = F.col("ret") - rf / 12
    x_ = F.col("b") - rf / 12
    x = x.withColumn("y", y_).withColumn("x", x_).where(F.col("y").isNotNull() & F.col("x").isNotNull())
    w = Window.partitionBy("fund").orderBy("month").rowsBetween(-(window - 1), 0)
    full = (F.count("y").over(w) == window) & (F.min("month").over(w) == F.add_months("month", -(window - 1)))
    x = x.withColumn("full", full).withColumn("xp", F.greatest(F.col("x"), F.lit(0.0))) \
        .withColumn("xx", F.col("x") * F.col("x"))
    x = x.withColumn("mixed", (F.min("x").over(w) < 0) & (F.max("x").over(w) > 0))
    x = _ols2(x, "y", "x", "xx", w, "tm")
    x = _ols2(x, "y", "x", "xp", w, "hm")
    cols = [F.col(n) for n in ["tm_alpha", "tm_beta", "tm_gamma", "tm_r2"]]
    cols += [F.when(F.col("mixed"), F.col(n)).alias(n) for n in ["hm_alpha", "hm_beta", "hm_gamma", "hm_r2"]]
    out = x.select("fund", "month", "full", *cols)
    return out.where("full").drop("full")


def fund_rolling_performance(spark: SparkSession, root: str, lengths: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """Return and deepest fall of every fund over the past month, quarter and year, month by month, from its cleaned series.

    Days are summed up once per month; windows of any length merge months.  A window that reaches back beyond the fund's first month is left out, and one
    with a missing return has no figures.
    """
    days = fund_nav_cleaning(spark, root).select("fund", "date", "ret").withColumn("summary", day_summary(F.coalesce("ret", F.lit(0.0))))
    months = days.groupBy("fund", F.trunc("date", "month").alias("month")).agg(
        merged("date", "summary").alias("summary"), F.count("*").alias("days"), F.count(F.when(F.col("ret").isNull(), 1)).alias("missing"))
    months = months.withColumn("number", F.year("month") * 12 + F.month("month"))
    fund = Window.partitionBy("fund")
    columns = []
    for k in lengths:
        w = fund.orderBy("number").rangeBetween(1 - k, 0)
        columns.append(F.struct(F.lit(k).alias("months"), merged("month", "summary", w).alias("s"), F.sum("days").over(w).alias("observations"),
                                (F.sum("missing").over(w) == 0).alias("whole"), (F.min("number").over(fund) <= F.col("number") - k).alias("full")))
    x = months.select("fund", "month", F.array(*columns).alias("windows")).select("fund", "month", F.inline("windows")).where("full")
    return x.select("fund", "month", "months", F.when(F.col("whole"), F.col("s.growth") - 1).alias("ret"),
                    F.when(F.col("whole"), 1 - F.col("s.kept")).alias("max_drawdown"), "observations")


STYLE_FACTORS = {"size": "size", "value": "book_to_price"}


def fund_style_regression(spark: SparkSession, root: str, rf: float = RF, window: int = 12) -> DataFrame:
    """Rolling regressions of every fund's monthly excess return on market, size and value: one row per fund, last month and term."""
    t = Tables(spark, root)
    factors = t.raw("factor_returns").where(F.col("factor").isin(list(STYLE_FACTORS.values())))
    # one row per month: bounded by the calendar
    factors = factors.groupBy(F.trunc("date", "month").alias("month")).agg(*[
        (F.product(F.when(F.col("factor") == factor, 1 + F.coalesce("ret", F.lit(0.0)))) - 1).alias(term) for term, factor in STYLE_FACTORS.items()])
    x = fund_monthly_returns_frame(t).select("fund", "month", "ret").join(benchmark_monthly(t), "month").join(factors, "month")
    terms = ["market", *STYLE_FACTORS]
    x = x.select("fund", "month", (F.col("ret") - rf / 12).alias("excess"), (F.col("b") - rf / 12).alias("market"), *STYLE_FACTORS).dropna()
    w = Window.partitionBy("fund").orderBy("month").rowsBetween(-(window - 1), 0)
    full = (F.count("*").over(w) == window) & (F.min("month").over(w) == F.add_months("month", -(window - 1)))
    fits = rolling_least_squares(x.withColumn("full", full), "excess", terms, w, window).where(F.col("full") & F.col("const_coef").isNotNull())
    rows = [F.struct(F.lit(term).alias("term"), F.col(f"{name}_coef").alias("coefficient"), F.col(f"{name}_t").alias("t_value"), F.col(f"{name}_p").alias("p_value"))
            for term, name in [("alpha", "const"), *zip(terms, terms, strict=True)]]
    return fits.select("fund", "month", F.inline(F.array(*rows)), "r2")


# Reference SQL (DuckDB, tables registered as views under their names).
RESOLVED_NAV_SQL = """
SELECT fund, date, max(unit_nav) AS unit_nav, max(cum_nav) AS cum_nav, max(adjusted_nav) AS adjusted_nav,
       max(net_assets) AS net_assets
FROM fund_nav GROUP BY fund, date
"""

FUND_MONTHLY_RETURNS_SQL = f"""
WITH n AS ({RESOLVED_NAV_SQL}),
m AS (SELECT fund, date_trunc('month', date)::DATE AS month, max(date) AS month_end,
             arg_max(adjusted_nav, date) AS value
      FROM n WHERE adjusted_nav IS NOT NULL GROUP BY fund, date_trunc('month', date))
SELECT fund, month, month_end, value,
  CASE WHEN lag(month) OVER w = (month - INTERVAL 1 MONTH)::DATE AND lag(value) OVER w <> 0
       THEN value / lag(value) OVER w - 1 END AS ret
FROM m WINDOW w AS (PARTITION BY fund ORDER BY month)
"""

FREQUENCY_LABEL_SQL = f"""
WITH n AS ({RESOLVED_NAV_SQL}),
g AS (SELECT fund, date, lag(date, 5) OVER w AS l5, lag(date, 10) OVER w AS l10
      FROM n WINDOW w AS (PARTITION BY fund ORDER BY date)),
b AS (SELECT fund, date, l10, floor(date_diff('day', l10, l5) / 5.0) AS before,
             floor(date_diff('day', l5, date) / 5.0) AS after FROM g)
SELECT fund, date,
  CASE WHEN l10 IS NULL THEN NULL
       WHEN before <= 3.5 OR after <= 3.5 THEN 'd' WHEN before <= 7 OR after <= 7 THEN 'w'
       WHEN before <= 31 OR after <= 31 THEN 'm' ELSE 'y' END AS label
FROM b
"""

MAIN_FREQUENCY_SQL = f"""
WITH l AS ({FREQUENCY_LABEL_SQL}),
c AS (SELECT fund, count(*) AS rows, count(*) FILTER (WHERE label = 'y') AS y, count(*) FILTER (WHERE label = 'm') AS m,
             count(*) FILTER (WHERE label = 'w') AS w, count(*) FILTER (WHERE label = 'd') AS d
      FROM l GROUP BY fund)
SELECT fund,
  CASE WHEN (y + m) / rows >= 0.5 THEN 'm' WHEN w / rows >= 0.8 THEN 'w' WHEN d / rows >= 0.9 THEN 'd'
       WHEN y + m > w THEN 'm' ELSE 'w' END AS frequency, rows, y, m, w, d
FROM c WHERE rows >= 30
"""

THREE_SIGMA_CLIP_SQL = f"""
WITH n AS ({RESOLVED_NAV_SQL}),
r AS (SELECT fund, date, adjusted_nav / lag(adjusted_nav) OVER (PARTITION BY fund ORDER BY date) - 1 AS ret
      FROM n WHERE adjusted_nav IS NOT NULL),
s AS (SELECT *, avg(ret) OVER (PARTITION BY fund) AS mu, stddev_samp(ret) OVER (PARTITION BY fund) AS sd
      FROM r WHERE ret IS NOT NULL)
SELECT fund, date, ret,
  CASE WHEN coalesce(ret < mu - 3 * sd OR ret > mu + 3 * sd, false) = false THEN ret
       WHEN ret < mu - 3 * sd THEN mu - 3 * sd ELSE mu + 3 * sd END AS clean,
  coalesce(ret < mu - 3 * sd OR ret > mu + 3 * sd, false) AS flagged
FROM s
"""


def fund_timing_significance(spark: SparkSession, root: str, rf: float = RF) -> DataFrame:
    """Whole-history Treynor-Mazuy and Henriksson-Merton regressions per fund with t-values and p-values.

    Monthly excess returns of each fund on the benchmark's (y = a + b·x + g·x² and
    y = a + b·x + g·max(x, 0)); one row per fund and model with coefficients,
    t-values, two-sided p-values and R².
    """
    t = Tables(spark, root)
    r = fund_monthly_returns_frame(t).select("fund", "month", "ret").join(benchmark_monthly(t), "month")
    x = r.select("fund", (F.col("ret") - rf / 12).alias("y"), (F.col("b") - rf / 12).alias("x")).where(
        F.col("y").isNotNull() & F.col("x").isNotNull())
    tm = x.withColumn("model", F.lit("treynor_mazuy")).withColumn("z", F.col("x") * F.col("x"))
    hm = x.withColumn("model", F.lit("henriksson_merton")).withColumn("z", F.greatest(F.col("x"), F.lit(0.0)))
    return ols_by_group(tm.unionByName(hm), ["fund", "model"], "y", ["x", "z"]).select(
        "fund", "model", "n", F.col("const_coef").alias("alpha"), F.col("x_coef").alias("beta"),
        F.col("z_coef").alias("gamma"), F.col("const_t").alias("alpha_t"), F.col("x_t").alias("beta_t"),
        F.col("z_t").alias("gamma_t"), F.col("const_p").alias("alpha_p"), F.col("x_p").alias("beta_p"),
        F.col("z_p").alias("gamma_p"), "r2")
