"""Account holdings analytics: daily allocation ratios, concentration, top holdings, labels and preferences.

A position's ratio is its market value over the account's day total (all
positions plus cash); days whose total is not positive are skipped.  The
ratio frame is built once per job with one aggregate and one join on
(account, date); every report is then a grouped aggregate or a ranked
window over it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.functions.columns import div
from fundscope.operators.topk import concentration, ranked_lists
from fundscope.plans.dimensions import attach_rating, code_return, industry_dimension_frame, label_on_date
from fundscope.plans.holdings import bench_positions
from fundscope.sources.tables import Tables, trimmed

RATE_TYPES = ["treasury", "policy_bank", "local_government"]
HIGH_GRADES = ["AAA", "AA+", "AA"]
BOND_LABELS = [f"{k}_{g}_{t}" for k in ("rate", "credit") for g in ("high", "low") for t in ("short", "long")]


def day_totals(t: Tables) -> DataFrame:
    """(account, date, cash, total) for days with positions or an account_assets row and a positive total."""
    pos = t.positions().groupBy("account", "date").agg(F.sum(F.coalesce("market_value", F.lit(0.0))).alias("mv"))
    cash = t.account_assets().select("account", "date", F.coalesce("cash", F.lit(0.0)).alias("cash"))
    d = pos.join(cash, ["account", "date"], "full").fillna(0.0, ["mv", "cash"])
    return d.withColumn("total", F.col("mv") + F.col("cash")).where(F.col("total") > 0).select(
        "account", "date", "cash", "total")


def ratio_frame(t: Tables) -> DataFrame:
    """Positions on kept days with ``ratio`` = market value / day total."""
    p = t.positions().withColumn("market_value", F.coalesce("market_value", F.lit(0.0)))
    return p.join(day_totals(t), ["account", "date"]).withColumn("ratio", F.col("market_value") / F.col("total"))


def account_class_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Daily allocation of each account across asset classes, with cash as a class."""
    t = Tables(spark, root)
    r = ratio_frame(t)
    a = r.groupBy("account", "date", "asset_class").agg(F.sum("market_value").alias("market_value"),
                                                         F.sum("ratio").alias("ratio"))
    cash = day_totals(t).select("account", "date", F.lit("cash").alias("asset_class"),
                                F.col("cash").alias("market_value"), (F.col("cash") / F.col("total")).alias("ratio"))
    return a.unionByName(cash)


def _stock_board(t: Tables) -> DataFrame:
    return t.securities().where(F.col("category") == "stock").groupBy("code").agg(F.min("board").alias("board"))


def account_industry_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Daily stock allocation of each account under three industry standards and by listing board."""
    t = Tables(spark, root)
    s = ratio_frame(t).where(F.col("asset_class") == "stock").select("account", "date", "code", "ratio")
    ind = label_on_date(s, industry_dimension_frame(t)).select("account", "date", "standard", "label", "ratio")
    board = s.join(_stock_board(t), "code", "left").select(
        "account", "date", F.lit("board").alias("standard"), F.coalesce("board", F.lit("other")).alias("label"), "ratio")
    return ind.unionByName(board).groupBy("account", "date", "standard", "label").agg(F.sum("ratio").alias("ratio"))


def account_industry_brinson(spark: SparkSession, root: str) -> DataFrame:
    """Which industries earned or lost each account's excess return over the index, linked over the account's whole history.

    Four books are compounded: the account's and the index's own, and each one's weights with the other's returns.  A day's industries
    stay together in one row, so that each book's growth up to that day is found without joining back.
    """
    t = Tables(spark, root)
    dim, days = industry_dimension_frame(t), day_totals(t).select("account", "date")
    stocks = ratio_frame(t).where(F.col("asset_class") == "stock").select("account", "date", "code", "ratio")
    returns = code_return(t).select("code", "date", F.coalesce("ret", F.lit(0.0)).alias("ret"))
    own = (label_on_date(stocks.join(returns, ["code", "date"], "left").fillna(0.0, ["ret"]), dim, ["sw"])
           .groupBy("account", "date", F.col("label").alias("industry"))
           .agg(F.sum("ratio").alias("wp"), F.sum(F.col("ratio") * F.col("ret")).alias("cp")))
    index = (label_on_date(bench_positions(t, days.select("date").distinct()).where(F.col("asset_class") == "stock"), dim, ["sw"])
             .groupBy("date", F.col("label").alias("industry"))
             .agg(F.sum("weight").alias("wb"), F.sum(F.col("weight") * F.col("ret")).alias("cb")))
    both = (days.join(stocks.select("account").distinct(), "account", "left_semi").join(index, "date")
            .join(own, ["account", "date", "industry"], "full").fillna(0.0, ["wp", "cp", "wb", "cb"]))
    wp, wb = F.col("wp"), F.col("wb")
    rp, rb = F.coalesce(div(F.col("cp"), wp), F.lit(0.0)), F.coalesce(div(F.col("cb"), wb), F.lit(0.0))
    books = {"own": wp * rp, "index": wb * rb, "own_weights": wp * rb, "own_returns": wb * rp}
    daily = both.select("account", "date", "industry", *[x.alias(name) for name, x in books.items()]).groupBy("account", "date").agg(
        F.collect_list(F.struct("industry", *books)).alias("parts"), *[F.sum(name).alias(name) for name in books])
    before = Window.partitionBy("account").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    grown = daily.select("account", "parts", *[F.coalesce(F.product(1 + F.col(name)).over(before), F.lit(1.0)).alias(name) for name in books])
    linked = grown.withColumn("part", F.explode("parts")).groupBy("account", F.col("part.industry").alias("industry")).agg(*[
        F.sum(F.col(f"part.{name}") * F.col(name)).alias(name) for name in books])
    excess, allocation, selection = (F.col(x) - F.col("index") for x in ("own", "own_weights", "own_returns"))
    return linked.select("account", "industry", excess.alias("excess"), allocation.alias("allocation"), selection.alias("selection"),
                         (excess - allocation - selection).alias("interaction"))


def _bond_attrs(t: Tables) -> DataFrame:
    return t.securities().where(F.col("category") == "bond").groupBy("code").agg(
        F.min("bond_type").alias("bond_type"), F.max(F.col("is_convertible").cast("int")).alias("conv"))


def account_bond_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Daily bond allocation of each account by credit rating and by bond type."""
    t = Tables(spark, root)
    b = ratio_frame(t).where(F.col("asset_class") == "bond").select("account", "date", "code", "ratio")
    b = attach_rating(b, t).join(_bond_attrs(t), "code", "left")
    x = b.select("account", "date", "ratio", F.explode(F.array(
        F.struct(F.lit("rating").alias("dimension"), F.col("rating").alias("label")),
        F.struct(F.lit("bond_type").alias("dimension"), F.coalesce("bond_type", F.lit("other")).alias("label"))))
        .alias("x"))
    return x.groupBy("account", "date", "x.dimension", "x.label").agg(F.sum("ratio").alias("ratio"))


def account_option_mix(spark: SparkSession, root: str) -> DataFrame:
    """Daily option mix by underlying and by call or put, read from option names."""
    o = Tables(spark, root).positions().where(F.col("asset_class") == "option").withColumn(
        "mv", F.coalesce("market_value", F.lit(0.0)))
    name = F.col("name")
    und = F.when(name.contains("50ETF"), "50ETF").when(name.contains("300ETF"), "300ETF")
    kind = F.when(name.contains("购"), "call").when(name.contains("沽"), "put")
    x = o.select("account", "date", "mv", F.explode(F.array(
        F.struct(F.lit("underlying").alias("dimension"), und.alias("label")),
        F.struct(F.lit("kind").alias("dimension"), kind.alias("label")))).alias("x")).select(
        "account", "date", "mv", "x.dimension", "x.label").where(F.col("label").isNotNull())
    a = x.groupBy("account", "date", "dimension", "label").agg(F.sum("mv").alias("mv"))
    den = F.sum("mv").over(Window.partitionBy("account", "date", "dimension"))
    return a.withColumn("den", den).where(F.col("den") != 0).select(
        "account", "date", "dimension", "label", (F.col("mv") / F.col("den")).alias("ratio"))


def account_stock_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Daily top-3 and top-5 stock ratio, total stock ratio and number of stocks per account."""
    s = ratio_frame(Tables(spark, root)).where(F.col("asset_class") == "stock")
    s = s.select("account", "date", "code", F.col("ratio").alias("weight"), F.col("code").alias("_tie"))
    return concentration(s, ["account", "date"]).select("account", "date", "top3", "top5", "total", "count")


HORIZONS = [("three_months", 3), ("six_months", 6), ("one_year", 12), ("four_years", 48)]


def account_top_holdings_horizons(spark: SparkSession, root: str, end: str = "2023-12-29") -> DataFrame:
    """Ten largest stocks and five largest bonds by mean ratio over held days, for four look-back horizons."""
    e = F.to_date(F.lit(end))
    r = ratio_frame(Tables(spark, root)).where(F.col("asset_class").isin("stock", "bond") & (F.col("date") <= e))
    hz = F.array(*[F.when(F.col("date") > F.add_months(e, -m), F.lit(n)) for n, m in HORIZONS])
    r = r.withColumn("horizon", F.explode(F.array_compact(hz)))
    a = r.groupBy("account", "horizon", "asset_class", "code").agg(
        F.avg("ratio").alias("mean_ratio"), F.count("*").alias("days_held"))
    w = Window.partitionBy("account", "horizon", "asset_class").orderBy(F.col("mean_ratio").desc(), "code")
    a = a.withColumn("rank", F.row_number().over(w).cast("int"))
    a = a.where(F.col("rank") <= F.when(F.col("asset_class") == "stock", 10).otherwise(5))
    return a.select("account", "horizon", "asset_class", "rank", "code", "mean_ratio", "days_held")


def account_top_holdings_range(spark: SparkSession, root: str, start: str = "2023-01-01",
                               end: str = "2023-12-31") -> DataFrame:
    """Ten largest stocks and five largest bonds in a date range, averaged over the days the class was held."""
    r = ratio_frame(Tables(spark, root)).where(
        F.col("asset_class").isin("stock", "bond") & F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    days = r.groupBy("account", "asset_class").agg(F.countDistinct("date").alias("class_days"))
    a = r.groupBy("account", "asset_class", "code").agg(
        F.sum("ratio").alias("s"), F.max_by(trimmed("name"), F.when(F.col("name").isNotNull(), F.col("date")))
        .alias("name"))
    a = a.join(days, ["account", "asset_class"]).withColumn("mean_ratio", F.col("s") / F.col("class_days"))
    w = Window.partitionBy("account", "asset_class").orderBy(F.col("mean_ratio").desc(), "code")
    a = a.withColumn("rank", F.row_number().over(w).cast("int"))
    a = a.where(F.col("rank") <= F.when(F.col("asset_class") == "stock", 10).otherwise(5))
    return a.select("account", "asset_class", "rank", "code", "name", "mean_ratio")


def account_best_worst_stocks(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ten best and ten worst stocks by compounded daily profit over assets, with winning and losing days."""
    t = Tables(spark, root)
    p = t.positions().where((F.col("asset_class") == "stock") & F.col("cum_profit").isNotNull())
    w = Window.partitionBy("account", "code").orderBy("date")
    p = p.withColumn("profit", F.col("cum_profit") - F.coalesce(F.lag("cum_profit").over(w), F.lit(0.0)))
    a = t.account_assets().select("account", "date", "assets")
    p = p.join(a, ["account", "date"]).where(F.col("assets") > 0)
    s = p.groupBy("account", "code").agg(
        (F.product(1 + F.col("profit") / F.col("assets")) - 1).alias("score"),
        F.count(F.when(F.col("profit") >= 0, 1)).alias("wins"), F.count(F.when(F.col("profit") < 0, 1)).alias("losses"))
    lists = [("best", F.col("score").desc(), None), ("worst", F.col("score").asc(), None)]
    return ranked_lists(s, ["account"], lists, k=k).select("account", "list", "rank", "code", "score", "wins", "losses")


def duration_fill_frame(t: Tables) -> DataFrame:
    pairs = t.positions().where(F.col("asset_class") == "bond").select("code", "date").distinct()
    q = t.bond_quotes(needed="duration").select("code", "date", "duration")
    u = (pairs.select("code", "date", F.lit(None).cast("double").alias("duration"), F.lit(1).alias("_side"))
         .unionByName(q.withColumn("_side", F.lit(0))))
    pt = F.when(F.col("_side") == 0, F.struct(F.col("date").alias("d"), F.col("duration").alias("v")))
    fw = Window.partitionBy("code").orderBy("date", "_side").rowsBetween(Window.unboundedPreceding, 0)
    bw = Window.partitionBy("code").orderBy(F.col("date").desc(), "_side").rowsBetween(Window.unboundedPreceding, 0)
    u = u.withColumn("prev", F.last(pt, ignorenulls=True).over(fw)).withColumn(
        "next", F.last(pt, ignorenulls=True).over(bw))
    x = u.where(F.col("_side") == 1)
    p, n = F.col("prev"), F.col("next")
    span = F.datediff(n.d, p.d)
    interp = p.v + (n.v - p.v) * div(F.datediff(F.col("date"), p.d).cast("double"), span.cast("double"))
    dur = (F.when(p.isNotNull() & (p.d == F.col("date")), p.v)
           .when(p.isNotNull() & n.isNotNull(), F.when(span == 0, p.v).otherwise(interp))
           .when(n.isNotNull(), n.v + F.datediff(n.d, F.col("date")) / 360.0)
           .when(p.isNotNull(), p.v - F.datediff(F.col("date"), p.d) / 360.0))
    x = x.select("code", "date", dur.alias("duration"))
    return x.withColumn("label", F.when(F.col("duration") <= 3, "short").when(F.col("duration") > 3, "long"))


def bond_duration_fill(spark: SparkSession, root: str) -> DataFrame:
    """Duration of every held bond on every holding day: interpolated, shifted outside quotes, labelled."""
    return duration_fill_frame(Tables(spark, root))


def _label_days(t: Tables, end: str) -> DataFrame:
    e = F.to_date(F.lit(end))
    return day_totals(t).where((F.col("date") > F.add_months(e, -12)) & (F.col("date") <= e)).select(
        "account", "date")


def _stock_labels(t: Tables, end: str) -> DataFrame:
    days = _label_days(t, end)
    nd = days.groupBy("account").agg(F.count("*").alias("days"))
    s = ratio_frame(t).where(F.col("asset_class") == "stock").join(days, ["account", "date"], "left_semi")
    w = Window.partitionBy("account", "date").orderBy(F.col("ratio").desc(), "code")
    s = s.withColumn("_rk", F.row_number().over(w))
    a = s.groupBy("account").agg(F.sum("ratio").alias("sw"), F.sum(F.when(F.col("_rk") <= 5, F.col("ratio"))).alias("t5"),
                                 F.countDistinct("code").alias("names"))
    x = nd.join(a, "account", "left")
    return x.select("account", F.coalesce(F.col("sw") / F.col("days"), F.lit(0.0)).alias("stock_weight"),
                    F.coalesce(F.col("t5") / F.col("days"), F.lit(0.0)).alias("top5"),
                    F.coalesce("names", F.lit(0)).cast("long").alias("names"), "days")


def account_stock_labels(spark: SparkSession, root: str, end: str = "2023-12-29") -> DataFrame:
    """One-year stock labels per account: mean daily stock weight, mean top-5 concentration, names held."""
    return _stock_labels(Tables(spark, root), end).drop("days")


def _bond_labels(t: Tables, end: str) -> DataFrame:
    days = _label_days(t, end)
    nd = days.groupBy("account").agg(F.count("*").alias("days"))
    b = ratio_frame(t).where(F.col("asset_class") == "bond").join(days, ["account", "date"], "left_semi")
    b = attach_rating(b.select("account", "date", "code", "ratio"), t).join(_bond_attrs(t), "code", "left")
    b = b.join(duration_fill_frame(t).select("code", "date", F.col("label").alias("term")), ["code", "date"], "left")
    kind = F.when(F.col("bond_type").isin(RATE_TYPES), "rate").otherwise("credit")
    grade = F.when(F.col("rating").isin(HIGH_GRADES), "high").otherwise("low")
    lab = F.when(F.coalesce(F.col("conv"), F.lit(0)) == 1, F.lit("convertible")).otherwise(
        F.concat_ws("_", kind, grade, F.coalesce("term", F.lit("long"))))
    a = b.groupBy("account", lab.alias("label")).agg(F.sum("ratio").alias("s"))
    grid = nd.select("account", "days", F.explode(F.array(*[F.lit(x) for x in ["convertible"] + BOND_LABELS]))
                     .alias("label"))
    g = grid.join(a, ["account", "label"], "left")
    return g.select("account", "label", F.coalesce(F.col("s") / F.col("days"), F.lit(0.0)).alias("weight"))


def account_bond_labels(spark: SparkSession, root: str, end: str = "2023-12-29") -> DataFrame:
    """One-year bond labels per account: convertible weight and weights by kind, grade and duration bucket."""
    return _bond_labels(Tables(spark, root), end)


def account_holding_labels(spark: SparkSession, root: str, end: str = "2023-12-29") -> DataFrame:
    """One-year label row per account: stock, bond and option weights, zero-filled."""
    t = Tables(spark, root)
    s = _stock_labels(t, end)
    b = _bond_labels(t, end).groupBy("account").agg(
        F.sum("weight").alias("all_bonds"), F.sum(F.when(F.col("label") == "convertible", F.col("weight"))).alias("cw"))
    days = _label_days(t, end)
    o = ratio_frame(t).where(F.col("asset_class") == "option").join(days, ["account", "date"], "left_semi") \
        .groupBy("account").agg(F.sum("ratio").alias("os"))
    x = s.join(b, "account", "left").join(o, "account", "left")
    return x.select("account", "stock_weight", "top5", "names",
                    F.coalesce("all_bonds", F.lit(0.0)).alias("bond_weight"),
                    F.coalesce("cw", F.lit(0.0)).alias("convertible_weight"),
                    F.coalesce(F.col("os") / F.col("days"), F.lit(0.0)).alias("option_weight"))


def preferences_frame(t: Tables, end: str = "2023-12-29", threshold: float = 0.3) -> DataFrame:
    days = _label_days(t, end)
    nd = days.groupBy("account").agg(F.count("*").alias("days"))
    r = ratio_frame(t).join(days, ["account", "date"], "left_semi")
    cash = day_totals(t).join(days, ["account", "date"], "left_semi").select(
        "account", "date", F.lit("cash").alias("asset_class"), (F.col("cash") / F.col("total")).alias("ratio"))
    cls = r.select("account", "date", "asset_class", "ratio").unionByName(cash)
    m = cls.groupBy("account", "asset_class").agg(F.sum("ratio").alias("s")).join(nd, "account").withColumn(
        "mean", F.col("s") / F.col("days"))
    pref = m.where(F.col("mean") >= threshold).groupBy("account").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct((-F.col("mean")).alias("k"), F.col("asset_class")
                                                                      .alias("c")))), lambda z: z["c"]), ",")
        .alias("preferred"))
    stock_w = m.where(F.col("asset_class") == "stock").select("account", F.col("mean").alias("stock_weight"))
    st = r.where(F.col("asset_class") == "stock").select("account", "date", "code", "ratio")
    ind = label_on_date(st, industry_dimension_frame(t), ["sw"]).groupBy("account", "label").agg(
        F.sum("ratio").alias("s")).join(nd, "account").withColumn("mean", F.col("s") / F.col("days"))
    w = Window.partitionBy("account").orderBy(F.col("mean").desc(), "label")
    top = ind.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= 3).groupBy("account").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_rk", "label"))), lambda z: z["label"]), ",")
        .alias("top_industries"))
    x = nd.join(pref, "account", "left").join(stock_w, "account", "left").join(top, "account", "left")
    return x.select("account", F.coalesce("preferred", F.lit("")).alias("preferred"),
                    F.coalesce("stock_weight", F.lit(0.0)).alias("stock_weight"),
                    F.coalesce("top_industries", F.lit("")).alias("top_industries"))


def account_preferences(spark: SparkSession, root: str, end: str = "2023-12-29") -> DataFrame:
    """One-year holding preferences: classes averaging at least 30%, mean stock weight, top three industries."""
    return preferences_frame(Tables(spark, root), end)


# Reference SQL (DuckDB, tables registered as views under their names).
_DAY_TOTALS_SQL = """
p AS (SELECT DISTINCT * FROM account_positions),
a AS (SELECT DISTINCT account, date, coalesce(cash, 0) AS cash FROM account_assets),
pm AS (SELECT account, date, sum(coalesce(market_value, 0)) AS mv FROM p GROUP BY ALL),
d AS (SELECT coalesce(pm.account, a.account) AS account, coalesce(pm.date, a.date) AS date,
             coalesce(mv, 0) + coalesce(cash, 0) AS total, coalesce(cash, 0) AS cash
      FROM pm FULL JOIN a ON pm.account = a.account AND pm.date = a.date),
k AS (SELECT * FROM d WHERE total > 0)
"""

CLASS_ALLOCATION_SQL = f"""
WITH {_DAY_TOTALS_SQL}
SELECT p.account, p.date, p.asset_class, sum(coalesce(market_value, 0)) AS market_value,
       sum(coalesce(market_value, 0)) / any_value(k.total) AS ratio
FROM p JOIN k USING (account, date) GROUP BY ALL
UNION ALL
SELECT account, date, 'cash', cash, cash / total FROM k
"""

STOCK_CONCENTRATION_SQL = f"""
WITH {_DAY_TOTALS_SQL},
s AS (SELECT p.account, p.date, p.code, coalesce(market_value, 0) / k.total AS ratio
      FROM p JOIN k USING (account, date) WHERE asset_class = 'stock'),
r AS (SELECT *, row_number() OVER (PARTITION BY account, date ORDER BY ratio DESC, code) AS rn FROM s)
SELECT account, date, sum(CASE WHEN rn <= 3 THEN ratio ELSE 0 END) AS top3,
       sum(CASE WHEN rn <= 5 THEN ratio ELSE 0 END) AS top5, sum(ratio) AS total, count(*) AS count
FROM r GROUP BY ALL
"""
