"""Fund valuation-sheet analytics: asset classes, sleeves, allocation, concentration and contribution.

The valuation sheet mixes level-1 subtotal rows, level-2 subtotal rows and
security rows in one table.  Class totals read subtotal rows only and never
add both levels of one account; security-level reports read security rows.
Sleeves and allocation come from one pass over the sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.functions.columns import div, strip_one_leading_zero_upper
from fundscope.operators.asof import asof_join
from fundscope.operators.topk import concentration, ranked_lists
from fundscope.plans.benchmark import benchmark_daily
from fundscope.plans.dimensions import (attach_rating, bond_coupon_return_frame, industry_dimension_frame,
                                        label_on_date, security_returns_frame)
from fundscope.sources.tables import Tables

# Level-2 accounts under 1203 (dividends receivable) that belong to stocks.
STOCK_RECEIVABLE_L2 = ["01", "03", "06", "09", "11", "13", "14", "15", "17", "18", "23", "24"]

# Subtotal accounts per asset class: (class, level, level1, level2 values or None for a level-1 row).
CLASS_SUBTOTALS = [
    ("stock", "1", "1102", None), ("stock", "2", "1203", STOCK_RECEIVABLE_L2),
    ("bond", "1", "1103", None), ("bond", "2", "1204", ["10"]),
    ("derivative", "1", "3102", None), ("derivative", "1", "3201", None), ("derivative", "2", "1031", ["13", "31", "32"]),
    ("wealth", "1", "1109", None), ("wealth", "2", "1204", ["24"]),
    ("fund", "1", "1105", None), ("fund", "2", "1203", ["05"]),
]

# Cash components: (component, level, level1, level2 values); 'other_margin' and
# 'money_funds' are handled separately.
CASH_SUBTOTALS = [
    ("deposits", "1", "1002", None), ("deposits", "2", "1204", ["01"]),
    ("reverse_repo", "1", "1202", None), ("reverse_repo", "2", "1204", ["91"]),
    ("reserve", "1", "1021", None), ("reserve", "2", "1204", ["02"]),
    ("broker_margin", "2", "1031", ["06"]), ("broker_margin", "2", "1204", ["06"]),
    ("credit_margin", "2", "1031", ["51"]), ("credit_margin", "2", "1204", ["15"]),
    ("clearing", "1", "3003", None),
]
CASH_COMPONENTS = ["deposits", "reverse_repo", "reserve", "broker_margin", "credit_margin", "other_margin",
                   "clearing", "money_funds"]
MARGIN_CLASSIFIED_L2 = ["06", "13", "31", "32", "51"]

# Futures security rows: level-1 accounts, level-2 contract sub-accounts and level-3 code.
FUTURES_L1 = ["3102", "3201"]
FUTURES_L2 = ["01", "02", "03", "04", "05", "06", "07", "08", "31", "32"]
HK_L2 = ["81", "82", "83"]


def _rule(level: str, l1: str, l2: list[str] | None) -> Column:
    c = (F.col("level") == level) & (F.col("level1") == l1)
    return c & F.col("level2").isin(l2) if l2 else c


def _rule_class(rules: list[tuple]) -> Column:
    expr = None
    for name, level, l1, l2 in rules:
        expr = (F.when(_rule(level, l1, l2), F.lit(name)) if expr is None
                else expr.when(_rule(level, l1, l2), F.lit(name)))
    return expr


def _sheet(t: Tables) -> DataFrame:
    return t.valuation()


def _security_rows(t: Tables, level1: str) -> DataFrame:
    return _sheet(t).where((F.col("level") == "security") & (F.col("level1") == level1))


def _futures_rows(t: Tables) -> DataFrame:
    v = _sheet(t).where((F.col("level") == "security") & F.col("level1").isin(FUTURES_L1)
                        & F.col("level2").isin(FUTURES_L2) & (F.col("level3") == "01"))
    return v.withColumn("code", strip_one_leading_zero_upper("code"))


def _net_assets(t: Tables) -> DataFrame:
    return t.fund_nav().select("fund", "date", "net_assets").where(F.col("net_assets").isNotNull())


def valuation_asset_class(spark: SparkSession, root: str) -> DataFrame:
    """Classify every valuation-sheet row into an asset class by its account codes (first match wins)."""
    v = _sheet(Tables(spark, root))
    l1, l2 = F.col("level1"), F.col("level2")
    cls = (F.when((l1 == "1102") | ((l1 == "1203") & l2.isin(STOCK_RECEIVABLE_L2)), "stock")
           .when((l1 == "1103") | ((l1 == "1204") & (l2 == "10")), "bond")
           .when(l1.isin("3102", "3201") | ((l1 == "1031") & l2.isin("13", "31", "32"))
                 | ((l1 == "1204") & (l2 == "14")), "derivative")
           .when((l1 == "1109") | ((l1 == "1204") & (l2 == "24")), "wealth")
           .when((l1 == "1105") | ((l1 == "1203") & (l2 == "05")), "fund")
           .when(l1.isin("1002", "1021", "1022", "1202", "3003", "1031", "1204"), "cash")
           .otherwise("other"))
    return v.select("fund", "date", "level1", "level2", "level3", "code", "level", cls.alias("asset_class"), "weight")


def asset_class_weights_frame(t: Tables) -> DataFrame:
    v = _sheet(t).withColumn("asset_class", _rule_class(CLASS_SUBTOTALS)).where(F.col("asset_class").isNotNull())
    return v.groupBy("fund", "date", "asset_class").agg(
        F.sum(F.coalesce("weight", F.lit(0.0))).alias("weight"),
        F.sum(F.coalesce("appreciation", F.lit(0.0))).alias("appreciation"))


def asset_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weight and appreciation per fund, valuation date and asset class from subtotal accounts."""
    return asset_class_weights_frame(Tables(spark, root))


def _money_fund_codes(t: Tables) -> DataFrame:
    return t.securities().where(F.col("is_money_fund")).select("code").distinct()


def sheet_sums(t: Tables) -> DataFrame:
    """Summed weights of classes, cash components and held funds for each fund and date, in one pass over the sheet."""
    v = _sheet(t)
    w0 = F.coalesce("weight", F.lit(0.0))
    held = (F.col("level") == "security") & (F.col("level1") == "1105")
    # Only held funds are looked up.  Other rows get keys that match nothing and, unlike nulls, spread over all tasks.
    v = v.withColumn("_code", F.when(held, F.col("code")).otherwise(F.concat_ws("\n", "fund", F.col("date").cast("string"))))
    v = v.join(_money_fund_codes(t).select(F.col("code").alias("_code"), F.lit(True).alias("_money")), "_code", "left")
    other = _rule("2", "1031", None) & ~F.col("level2").isin(MARGIN_CLASSIFIED_L2)
    cls, part = _rule_class(CLASS_SUBTOTALS), _rule_class(CASH_SUBTOTALS).when(other, F.lit("other_margin"))
    has = (F.col("level1") == "1105") | ((F.col("level1") == "1203") & (F.col("level2") == "05"))
    return v.groupBy("fund", "date").agg(
        *[F.sum(F.when(cls == c, w0).otherwise(0.0)).alias(c) for c in ("stock", "bond", "derivative", "wealth")],
        *[F.sum(F.when(part == c, w0).otherwise(0.0)).alias(c) for c in CASH_COMPONENTS if c != "money_funds"],
        F.sum(F.when(cls == "fund", w0).otherwise(0.0)).alias("all_funds"),
        F.sum(F.when(held & F.col("_money"), w0).otherwise(0.0)).alias("money_funds"),
        F.max(has.cast("int")).alias("has_funds"))


def fund_sleeve_frame(t: Tables) -> DataFrame:
    return sheet_sums(t).where(F.col("has_funds") == 1).select(
        "fund", "date", (F.col("all_funds") - F.col("money_funds")).alias("fund_weight"), F.col("money_funds").alias("money_weight"))


def fund_sleeve(spark: SparkSession, root: str) -> DataFrame:
    """Weight of each fund's holdings of other funds, excluding money-market funds."""
    return fund_sleeve_frame(Tables(spark, root))


def _cash(sums: DataFrame) -> DataFrame:
    return sums.withColumn("total", sum((F.col(c) for c in CASH_COMPONENTS), F.lit(0.0)))


def cash_sleeve_frame(t: Tables) -> DataFrame:
    x = _cash(sheet_sums(t))
    names = CASH_COMPONENTS + ["total"]
    return x.select("fund", "date", F.explode(F.array(*[
        F.struct(F.lit(c).alias("component"), F.col(c).alias("weight")) for c in names])).alias("x")).select(
        "fund", "date", "x.component", "x.weight")


def cash_sleeve(spark: SparkSession, root: str) -> DataFrame:
    """Cash sleeve of each fund per valuation date from its eight components and their total."""
    return cash_sleeve_frame(Tables(spark, root))


ALLOCATION_CLASSES = ["stock", "bond", "derivative", "wealth", "fund", "cash"]


def asset_allocation_series(spark: SparkSession, root: str) -> DataFrame:
    """Allocation over valuation dates: six classes floored at zero and the remainder as other."""
    x = _cash(sheet_sums(Tables(spark, root))).withColumnRenamed("total", "cash")
    x = x.withColumn("fund_w", F.col("all_funds") - F.col("money_funds"))
    cols = {k: k for k in ALLOCATION_CLASSES} | {"fund": "fund_w"}
    for k, c in cols.items():
        x = x.withColumn("w_" + k, F.greatest(F.col(c), F.lit(0.0)))
    x = x.withColumn("w_other", F.greatest(1 - sum((F.col("w_" + k) for k in cols), F.lit(0.0)), F.lit(0.0)))
    names = ALLOCATION_CLASSES + ["other"]
    return x.select("fund", "date", F.explode(F.array(*[
        F.struct(F.lit(k).alias("asset_class"), F.col("w_" + k).alias("weight")) for k in names])).alias("x")).select(
        "fund", "date", "x.asset_class", "x.weight")


def heavy_stock_history(spark: SparkSession, root: str, threshold: float = 0.05) -> DataFrame:
    """Price and weight history of each fund's stocks whose mean weight exceeds the threshold."""
    s = _security_rows(Tables(spark, root), "1102")
    s = s.withColumn("mw", F.avg("weight").over(Window.partitionBy("fund", "code")))
    return s.where(F.col("mw") > threshold).select("fund", "code", "date", "price", "weight")


def _stock_board(t: Tables) -> DataFrame:
    return (t.securities().where(F.col("category") == "stock").groupBy("code")
            .agg(F.min("board").alias("board")))


def stock_industry_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Stock weight per fund and valuation date by industry (three standards) and by listing board."""
    t = Tables(spark, root)
    s = _security_rows(t, "1102").select("fund", "date", "code", F.coalesce("weight", F.lit(0.0)).alias("w"))
    ind = label_on_date(s, industry_dimension_frame(t)).select("fund", "date", "standard", "label", "w")
    board = (s.join(_stock_board(t), "code", "left")
             .select("fund", "date", F.lit("board").alias("standard"),
                     F.coalesce("board", F.lit("other")).alias("label"), "w"))
    return ind.unionByName(board).groupBy("fund", "date", "standard", "label").agg(F.sum("w").alias("weight"))


def sheet_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Top-3, top-5, total weight and count of stocks, industries, bonds and futures per valuation date."""
    t = Tables(spark, root)
    w0 = F.coalesce("weight", F.lit(0.0)).alias("weight")
    stocks = _security_rows(t, "1102").select("fund", "date", "code", w0)
    sw = label_on_date(stocks, industry_dimension_frame(t), ["sw"])
    ind = sw.groupBy("fund", "date", "label").agg(F.sum("weight").alias("weight")).withColumnRenamed("label", "code")
    bonds = _security_rows(t, "1103").select("fund", "date", "code", w0)
    fut = _futures_rows(t).select("fund", "date", "code", w0)
    parts = [concentration(stocks.withColumn("_tie", F.col("code")), ["fund", "date"]).withColumn("group", F.lit("stock")),
             concentration(ind.withColumn("_tie", F.col("code")), ["fund", "date"]).withColumn("group", F.lit("industry")),
             concentration(bonds.withColumn("_tie", F.col("code")), ["fund", "date"]).withColumn("group", F.lit("bond")),
             concentration(fut.withColumn("_tie", F.col("code")), ["fund", "date"], by_abs=True)
             .withColumn("group", F.lit("future"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("fund", "date", "group", "top3", "top5", "total", "count")


def _future_labels(t: Tables) -> DataFrame:
    f = _futures_rows(t)
    sec = (t.securities().where(F.col("category") == "future").groupBy("code")
           .agg(F.min("contract_type").alias("contract_type"), F.min("product").alias("product")))
    f = f.join(sec, "code", "left")
    return (f.withColumn("contract_type", F.coalesce("contract_type", F.lit("other")))
            .withColumn("product", F.coalesce("product", F.lit("other"))))


def futures_type_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Futures weight and contribution (appreciation over net assets) by contract type and by product."""
    t = Tables(spark, root)
    f = _future_labels(t)
    x = f.select("fund", "date", F.explode(F.array(
        F.struct(F.lit("contract_type").alias("dimension"), F.col("contract_type").alias("label")),
        F.struct(F.lit("product").alias("dimension"), F.col("product").alias("label")))).alias("x"),
        F.coalesce("weight", F.lit(0.0)).alias("w"), F.coalesce("appreciation", F.lit(0.0)).alias("ap"))
    a = x.groupBy("fund", "date", "x.dimension", "x.label").agg(F.sum("w").alias("weight"), F.sum("ap").alias("ap"))
    a = a.join(_net_assets(t), ["fund", "date"], "left")
    return a.select("fund", "date", "dimension", "label", "weight", div(F.col("ap"), F.col("net_assets")).alias("contribution"))


def futures_direction_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Futures weight by contract type, product and long or short direction per valuation date."""
    f = _future_labels(Tables(spark, root))
    f = f.withColumn("direction", F.when(F.col("weight") > 0, "long").otherwise("short"))
    return f.groupBy("fund", "date", "contract_type", "product", "direction").agg(
        F.sum(F.coalesce("weight", F.lit(0.0))).alias("weight"))


def futures_attribution_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily weight and return contribution of every fund's futures by contract type, underlying and direction.

    The latest valuation sheet holds until the next one; short weights are negative, so falling prices earn.
    """
    t = Tables(spark, root)
    sheets = t.valuation().select("fund", "date").distinct()
    days = sheets.groupBy("fund").agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date")).join(t.trading_days().select("date"), "date", "left_semi")
    days = asof_join(days, sheets.withColumnRenamed("date", "sheet"), ["fund"], "date", "sheet", []).select("fund", "date", F.col("asof_date").alias("sheet"))
    weight = F.coalesce("weight", F.lit(0.0))
    held = _future_labels(t).select("fund", F.col("date").alias("sheet"), "code", weight.alias("weight"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("style_type"), style.alias("style")) for name, style in [
            ("futuretype", F.col("contract_type")), ("futuretarget", F.col("product")), ("futuredirect", F.when(weight > 0, "long").otherwise("short"))]])))
    # one row per sheet, code and style before sheets are carried over days
    held = held.groupBy("fund", "sheet", "code", "style_type", "style").agg(F.sum("weight").alias("weight"))
    x = days.join(held, ["fund", "sheet"]).join(security_returns_frame(t).select("code", "date", "ret"), ["code", "date"], "left")
    return x.groupBy("fund", "date", "style_type", "style").agg(
        F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.coalesce("ret", F.lit(0.0))).alias("contribution"))


def top_futures_sheet(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each fund's largest futures by absolute mean weight and best and worst by mean gain."""
    t = Tables(spark, root)
    f = _futures_rows(t).join(_net_assets(t), ["fund", "date"], "left")
    a = f.groupBy("fund", "code").agg(
        F.avg("weight").alias("mean_weight"), F.avg(div(F.col("appreciation"), F.col("net_assets"))).alias("gain"))
    lists = [("weight", F.abs(F.col("mean_weight")).desc(), None),
             ("gain", F.col("gain").desc(), F.col("gain") > 0), ("loss", F.col("gain").asc(), F.col("gain") < 0)]
    return ranked_lists(a, ["fund"], lists, k=k).select("fund", "list", "rank", "code", "mean_weight", "gain")


def benchmark_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Rebased benchmark level and return beside each fund's valuation dates."""
    t = Tables(spark, root)
    dates = _sheet(t).select("fund", "date").distinct()
    closes = benchmark_daily(t).where(F.col("close").isNotNull()).select(F.col("date").alias("qd"), "close")
    # Map the distinct sheet dates (bounded by the calendar) to the latest close on or before them.
    dd = dates.select("date").distinct().withColumn("_k", F.lit(0))
    m = asof_join(dd, closes.withColumn("_k", F.lit(0)), ["_k"], "date", "qd", ["close"]).select("date", "close")
    x = dates.join(m, "date", "left")
    w = Window.partitionBy("fund").orderBy("date")
    lvl = div(F.col("close"), F.first("close").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    x = x.withColumn("bench_level", lvl)
    return x.select("fund", "date", "bench_level", (div(F.col("bench_level"), F.lag("bench_level").over(w)) - 1)
                    .alias("bench_ret"))


def _fund_dates(t: Tables) -> DataFrame:
    """Each fund's distinct sheet dates with the previous sheet date."""
    d = _sheet(t).select("fund", "date").distinct()
    return d.withColumn("prev_date", F.lag("date").over(Window.partitionBy("fund").orderBy("date")))


def _stock_returns(t: Tables) -> DataFrame:
    """Stock security rows with their period return: quoted for mainland, sheet prices for Hong Kong."""
    s = _security_rows(t, "1102").join(_fund_dates(t), ["fund", "date"])
    prev = s.select("fund", "code", F.col("date").alias("prev_date"), F.col("price").alias("prev_price"))
    prev = prev.groupBy("fund", "code", "prev_date").agg(F.max("prev_price").alias("prev_price"))
    s = s.join(prev, ["fund", "code", "prev_date"], "left")
    sr = security_returns_frame(t).select("code", "date", F.col("ret").alias("q_ret"), "log_ret")
    s = s.join(sr, ["code", "date"], "left")
    hk = F.col("level2").isin(HK_L2)
    ret = F.when(hk, div(F.col("price"), F.col("prev_price")) - 1).otherwise(F.coalesce("q_ret", F.lit(0.0)))
    return s.withColumn("ret", ret)


def industry_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative return contribution of each industry to each fund over its valuation dates."""
    t = Tables(spark, root)
    s = _stock_returns(t)
    s = label_on_date(s.select("fund", "date", "code", "weight", "ret"), industry_dimension_frame(t), ["sw"])
    c = s.groupBy("fund", "label", "date").agg(F.sum(F.col("weight") * F.col("ret")).alias("c"))
    first = c.groupBy("fund", "label").agg(F.min("date").alias("first"))
    grid = _fund_dates(t).join(first, "fund").where(F.col("date") >= F.col("first"))
    g = grid.join(c, ["fund", "label", "date"], "left").withColumn("c", F.coalesce("c", F.lit(0.0)))
    w = Window.partitionBy("fund", "label").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return g.select("fund", F.col("label").alias("industry"), "date", F.col("c").alias("contribution"),
                    (F.product(1 + F.col("c")).over(w) - 1).alias("cum"))


def top_stocks_sheet(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each fund's heaviest stocks by mean weight and biggest gainers and losers by final cumulative gain."""
    t = Tables(spark, root)
    s = _stock_returns(t)
    a = s.groupBy("fund", "code").agg(
        F.avg("weight").alias("mean_weight"),
        (F.product(1 + F.coalesce(F.col("weight") * F.col("ret"), F.lit(0.0))) - 1).alias("gain"),
        F.max_by("name", "date").alias("name"))
    lists = [("weight", F.col("mean_weight").desc(), None),
             ("gain", F.col("gain").desc(), F.col("gain") > 0), ("loss", F.col("gain").asc(), F.col("gain") < 0)]
    return ranked_lists(a, ["fund"], lists, k=k).select("fund", "list", "rank", "code", "name", "mean_weight", "gain")


def _bond_rows(t: Tables) -> DataFrame:
    return _security_rows(t, "1103")


def _bond_period_returns(t: Tables) -> DataFrame:
    """Bond rows with ``p``, the bond's return since the fund's previous sheet date."""
    b = _bond_rows(t).join(_fund_dates(t), ["fund", "date"])
    r = bond_coupon_return_frame(t)
    # Each held row covers the quote dates in (previous sheet date, date]; sheets
    # are daily or weekly, so the explode is a few days per row.
    iv = b.select("fund", "code", "date", F.explode(F.sequence(F.date_add("prev_date", 1), F.col("date"))).alias("qd")) \
        .where(F.col("qd").isNotNull())
    p = (iv.join(r.select("code", F.col("date").alias("qd"), "r"), ["code", "qd"])
         .groupBy("fund", "code", "date").agg((F.product(1 + F.col("r")) - 1).alias("p")))
    return b.join(p, ["fund", "code", "date"], "left").withColumn("p", F.coalesce("p", F.lit(0.0)))


def bond_cum_contribution_frame(t: Tables) -> DataFrame:
    b = _bond_period_returns(t)
    w = Window.partitionBy("fund", "code").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("cum", F.product(1 + F.coalesce("weight", F.lit(0.0)) * F.col("p")).over(w) - 1)
    return attach_rating(b, t)


def bond_cum_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative return contribution of each bond held by each fund, with the bond's rating on each date."""
    return bond_cum_contribution_frame(Tables(spark, root)).select("fund", "code", "date", "rating", "cum")


def bond_class_return(spark: SparkSession, root: str) -> DataFrame:
    """Return of each fund's bond book per valuation date: carry, effect of the yield change, and the rest.

    Carry is the previous yield over the days passed; the yield change acts through the previous duration.  Both are 0 for
    a bond that lacks a yield or duration.
    """
    t = Tables(spark, root)
    b = _bond_period_returns(t).select("fund", "code", "date", "prev_date", F.coalesce("weight", F.lit(0.0)).alias("weight"), "p")
    known = Window.partitionBy("code").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    bonds = t.securities().where(F.col("category") == "bond").select("code").distinct()
    quotes = t.bond_quotes().join(bonds, "code", "left_semi").select(
        "code", F.col("date").alias("qd"), *[F.last(c, ignorenulls=True).over(known).alias(c) for c in ("ytm", "duration")])
    days = b.select("code", F.explode(F.array("date", "prev_date")).alias("day")).where("day is not null").distinct()
    on = asof_join(days, quotes, ["code"], "day", "qd", ["ytm", "duration"])
    b = (b.join(on.select("code", F.col("day").alias("date"), F.col("ytm").alias("y1")), ["code", "date"], "left")
         .join(on.select("code", F.col("day").alias("prev_date"), F.col("ytm").alias("y0"), F.col("duration").alias("d0")), ["code", "prev_date"], "left"))
    complete = F.col("y0").isNotNull() & F.col("y1").isNotNull() & F.col("d0").isNotNull()
    carry = F.when(complete, F.col("y0") / 100 * F.datediff("date", "prev_date") / 365).otherwise(0.0)
    rate = F.when(complete, -F.col("d0") * (F.col("y1") - F.col("y0")) / 100).otherwise(0.0)
    parts = ["weight", "contribution", "carry", "rate"]
    book = b.groupBy("fund", "date").agg(*[F.sum(x).alias(name) for name, x in zip(
        parts, (F.col("weight"), F.col("weight") * F.col("p"), F.col("weight") * carry, F.col("weight") * rate), strict=True)])
    first = book.groupBy("fund").agg(F.min("date").alias("first"))
    x = (_fund_dates(t).select("fund", "date").join(first, "fund").where(F.col("date") >= F.col("first"))
         .join(book, ["fund", "date"], "left").fillna(0.0, parts))
    upto = Window.partitionBy("fund").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return x.select("fund", "date", "weight", div(F.col("contribution"), F.col("weight")).alias("ret"), "contribution", "carry", "rate",
                    (F.col("contribution") - F.col("carry") - F.col("rate")).alias("rest"),
                    (F.product(1 + F.col("contribution")).over(upto) - 1).alias("cum"))


def bond_rating_type_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Bond weight per fund and valuation date by credit rating and by bond type."""
    t = Tables(spark, root)
    b = _bond_rows(t).select("fund", "date", "code", "name", F.coalesce("weight", F.lit(0.0)).alias("w"))
    b = attach_rating(b, t)
    sec = t.securities().where(F.col("category") == "bond").select(
        "code", F.regexp_replace("name", r"^[\s　]+|[\s　]+$", "").alias("sname"), "bond_type")
    # Prefer the security row whose name equals the sheet name, else the smallest bond type.  One type for each
    # code and name, joined back, so that a bond booked under several accounts keeps all its rows.
    preference = F.struct(F.when(F.col("sname") == F.col("name"), 0).otherwise(1), F.col("bond_type").isNull(), "bond_type")
    types = (b.select("code", "name").distinct().join(sec, "code")
             .groupBy("code", F.col("name").alias("named")).agg(F.min_by("bond_type", preference).alias("bond_type")))
    j = b.join(types, (b["code"] == types["code"]) & b["name"].eqNullSafe(types["named"]), "left").drop(types["code"])
    x = j.select("fund", "date", "w", F.explode(F.array(
        F.struct(F.lit("rating").alias("dimension"), F.col("rating").alias("label")),
        F.struct(F.lit("bond_type").alias("dimension"), F.coalesce("bond_type", F.lit("other")).alias("label"))))
        .alias("x"))
    return x.groupBy("fund", "date", "x.dimension", "x.label").agg(F.sum("w").alias("weight"))


def top_bonds_sheet(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each fund's heaviest bonds by mean weight and best and worst by time-averaged cumulative contribution."""
    t = Tables(spark, root)
    b = bond_cum_contribution_frame(t)
    a = b.groupBy("fund", "code").agg(F.avg("weight").alias("mean_weight"), F.avg("cum").alias("gain"),
                                      F.max_by("name", "date").alias("name"))
    lists = [("weight", F.col("mean_weight").desc(), None),
             ("gain", F.col("gain").desc(), F.col("gain") > 0), ("loss", F.col("gain").asc(), F.col("gain") < 0)]
    return ranked_lists(a, ["fund"], lists, k=k).select("fund", "list", "rank", "code", "name", "mean_weight", "gain")


def bond_maturity_yield(spark: SparkSession, root: str) -> DataFrame:
    """Weighted remaining maturity and yield to maturity of each fund's bond book per valuation date."""
    from fundscope.functions.columns import maturity_years
    t = Tables(spark, root)
    b = _bond_rows(t).select("fund", "date", "code", "weight")
    q = t.bond_quotes().select("code", "date", maturity_years("maturity_text").alias("mat"), "ytm")
    x = b.join(q, ["code", "date"], "left")
    fw = Window.partitionBy("fund", "code").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    bw = Window.partitionBy("fund", "code").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    for c in ("mat", "ytm"):
        x = x.withColumn(c, F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(fw),
                                       F.last(c, ignorenulls=True).over(bw)))
    w0 = F.coalesce("weight", F.lit(0.0))
    a = x.groupBy("fund", "date").agg(
        F.sum(F.when(F.col("mat").isNotNull(), w0 * F.col("mat"))).alias("sm"),
        F.sum(F.when(F.col("mat").isNotNull(), w0)).alias("wm"),
        F.sum(F.when(F.col("ytm").isNotNull(), w0 * F.col("ytm"))).alias("sy"),
        F.sum(F.when(F.col("ytm").isNotNull(), w0)).alias("wy"))
    return a.select("fund", "date", div(F.col("sm"), F.col("wm")).alias("wavg_maturity"),
                    div(F.col("sy"), F.col("wy")).alias("wavg_ytm"))


def class_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative contribution of stocks, bonds, funds, derivatives and wealth products per valuation date."""
    t = Tables(spark, root)
    dates = _fund_dates(t).select("fund", "date")
    stocks = _security_rows(t, "1102").join(
        security_returns_frame(t).select("code", "date", "log_ret"), ["code", "date"], "left")
    s = stocks.groupBy("fund", "date").agg(F.sum(F.col("weight") * F.coalesce("log_ret", F.lit(0.0))).alias("s"))
    x = dates.join(s, ["fund", "date"], "left").withColumn("s", F.coalesce("s", F.lit(0.0)))
    w = Window.partitionBy("fund").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("stock", F.exp(F.sum("s").over(w)) - 1)
    bond = bond_cum_contribution_frame(t).groupBy("fund", "date").agg(F.sum("cum").alias("bond"))
    acw = asset_class_weights_frame(t).groupBy("fund", "date").agg(*[
        F.sum(F.when(F.col("asset_class") == c, F.col("appreciation"))).alias("ap_" + c)
        for c in ("fund", "derivative", "wealth")])
    x = (x.join(bond, ["fund", "date"], "left").join(acw, ["fund", "date"], "left")
         .join(_net_assets(t), ["fund", "date"], "left"))
    x = x.withColumn("bond", F.coalesce("bond", F.lit(0.0)))
    for c in ("fund", "derivative", "wealth"):
        x = x.withColumn("v_" + c, div(F.coalesce("ap_" + c, F.lit(0.0)), F.col("net_assets")))
    cols = [("stock", "stock"), ("bond", "bond"), ("fund", "v_fund"), ("derivative", "v_derivative"),
            ("wealth", "v_wealth")]
    return x.select("fund", "date", F.explode(F.array(*[
        F.struct(F.lit(k).alias("asset_class"), F.col(c).alias("value")) for k, c in cols])).alias("x")).select(
        "fund", "date", "x.asset_class", "x.value")


# Reference SQL (DuckDB, tables registered as views under their names).
SHEET_SQL = """
SELECT fund, date, level1, level2, level3,
       regexp_replace(code, '^[\\s　]+|[\\s　]+$', '', 'g') AS code,
       regexp_replace(name, '^[\\s　]+|[\\s　]+$', '', 'g') AS name, price, weight, appreciation,
       CASE WHEN code IS NOT NULL THEN 'security' WHEN level2 IS NULL THEN '1' WHEN level3 IS NULL THEN '2' END AS level
FROM (SELECT DISTINCT * FROM valuation_sheet)
"""

ASSET_CLASS_WEIGHTS_SQL = f"""
WITH v AS ({SHEET_SQL}),
c AS (
  SELECT fund, date, weight, appreciation,
    CASE WHEN level = '1' AND level1 = '1102' THEN 'stock'
         WHEN level = '2' AND level1 = '1203' AND level2 IN ('01','03','06','09','11','13','14','15','17','18','23','24') THEN 'stock'
         WHEN level = '1' AND level1 = '1103' THEN 'bond'
         WHEN level = '2' AND level1 = '1204' AND level2 = '10' THEN 'bond'
         WHEN level = '1' AND level1 IN ('3102', '3201') THEN 'derivative'
         WHEN level = '2' AND level1 = '1031' AND level2 IN ('13', '31', '32') THEN 'derivative'
         WHEN level = '1' AND level1 = '1109' THEN 'wealth'
         WHEN level = '2' AND level1 = '1204' AND level2 = '24' THEN 'wealth'
         WHEN level = '1' AND level1 = '1105' THEN 'fund'
         WHEN level = '2' AND level1 = '1203' AND level2 = '05' THEN 'fund' END AS asset_class
  FROM v)
SELECT fund, date, asset_class, sum(coalesce(weight, 0)) AS weight, sum(coalesce(appreciation, 0)) AS appreciation
FROM c WHERE asset_class IS NOT NULL GROUP BY fund, date, asset_class
"""

FUND_SLEEVE_SQL = f"""
WITH v AS ({SHEET_SQL}),
mm AS (SELECT DISTINCT code FROM securities WHERE is_money_fund)
SELECT fund, date,
  sum(CASE WHEN (level = '1' AND level1 = '1105') OR (level = '2' AND level1 = '1203' AND level2 = '05')
           THEN coalesce(weight, 0) ELSE 0 END)
  - sum(CASE WHEN level = 'security' AND level1 = '1105' AND code IN (SELECT code FROM mm) THEN coalesce(weight, 0) ELSE 0 END)
    AS fund_weight,
  sum(CASE WHEN level = 'security' AND level1 = '1105' AND code IN (SELECT code FROM mm) THEN coalesce(weight, 0) ELSE 0 END)
    AS money_weight
FROM v GROUP BY fund, date
HAVING max(CASE WHEN level1 = '1105' OR (level1 = '1203' AND level2 = '05') THEN 1 ELSE 0 END) = 1
"""

HEAVY_STOCK_HISTORY_SQL = f"""
WITH v AS ({SHEET_SQL}),
s AS (SELECT *, avg(weight) OVER (PARTITION BY fund, code) AS mw FROM v WHERE level = 'security' AND level1 = '1102')
SELECT fund, code, date, price, weight FROM s WHERE mw > 0.05
"""

VALUATION_ASSET_CLASS_SQL = f"""
WITH v AS ({SHEET_SQL})
SELECT fund, date, level1, level2, level3, code, level,
  CASE WHEN level1 = '1102' OR (level1 = '1203' AND level2 IN ('01','03','06','09','11','13','14','15','17','18','23','24')) THEN 'stock'
       WHEN level1 = '1103' OR (level1 = '1204' AND level2 = '10') THEN 'bond'
       WHEN level1 IN ('3102', '3201') OR (level1 = '1031' AND level2 IN ('13', '31', '32'))
            OR (level1 = '1204' AND level2 = '14') THEN 'derivative'
       WHEN level1 = '1109' OR (level1 = '1204' AND level2 = '24') THEN 'wealth'
       WHEN level1 = '1105' OR (level1 = '1203' AND level2 = '05') THEN 'fund'
       WHEN level1 IN ('1002', '1021', '1022', '1202', '3003', '1031', '1204') THEN 'cash'
       ELSE 'other' END AS asset_class, weight
FROM v
"""

CASH_SLEEVE_SQL = f"""
WITH v AS ({SHEET_SQL}),
c AS (
  SELECT fund, date,
    sum(CASE WHEN (level = '1' AND level1 = '1002') OR (level = '2' AND level1 = '1204' AND level2 = '01') THEN coalesce(weight, 0) ELSE 0 END) AS deposits,
    sum(CASE WHEN (level = '1' AND level1 = '1202') OR (level = '2' AND level1 = '1204' AND level2 = '91') THEN coalesce(weight, 0) ELSE 0 END) AS reverse_repo,
    sum(CASE WHEN (level = '1' AND level1 = '1021') OR (level = '2' AND level1 = '1204' AND level2 = '02') THEN coalesce(weight, 0) ELSE 0 END) AS reserve,
    sum(CASE WHEN level = '2' AND ((level1 = '1031' AND level2 = '06') OR (level1 = '1204' AND level2 = '06')) THEN coalesce(weight, 0) ELSE 0 END) AS broker_margin,
    sum(CASE WHEN level = '2' AND ((level1 = '1031' AND level2 = '51') OR (level1 = '1204' AND level2 = '15')) THEN coalesce(weight, 0) ELSE 0 END) AS credit_margin,
    sum(CASE WHEN level = '2' AND level1 = '1031' AND level2 NOT IN ('06', '13', '31', '32', '51') THEN coalesce(weight, 0) ELSE 0 END) AS other_margin,
    sum(CASE WHEN level = '1' AND level1 = '3003' THEN coalesce(weight, 0) ELSE 0 END) AS clearing
  FROM v GROUP BY fund, date),
s AS ({FUND_SLEEVE_SQL}),
w AS (SELECT c.*, coalesce(s.money_weight, 0) AS money_funds FROM c LEFT JOIN s USING (fund, date)),
t AS (SELECT *, deposits + reverse_repo + reserve + broker_margin + credit_margin + other_margin + clearing + money_funds AS total FROM w)
UNPIVOT t ON deposits, reverse_repo, reserve, broker_margin, credit_margin, other_margin, clearing, money_funds, total
INTO NAME component VALUE weight
"""

FUTURES_DIRECTION_SQL = f"""
WITH v AS ({SHEET_SQL}),
f AS (SELECT fund, date, upper(regexp_replace(code, '^0', '')) AS code, weight FROM v
      WHERE level = 'security' AND level1 IN ('3102', '3201')
        AND level2 IN ('01','02','03','04','05','06','07','08','31','32') AND level3 = '01'),
s AS (SELECT code, min(contract_type) AS contract_type, min(product) AS product
      FROM (SELECT DISTINCT * FROM securities) WHERE category = 'future' GROUP BY code)
SELECT fund, date, coalesce(contract_type, 'other') AS contract_type, coalesce(product, 'other') AS product,
       CASE WHEN weight > 0 THEN 'long' ELSE 'short' END AS direction, sum(coalesce(weight, 0)) AS weight
FROM f LEFT JOIN s USING (code) GROUP BY ALL
"""

FUTURES_ATTRIBUTION_SQL = f"""
WITH v AS ({SHEET_SQL}),
f AS (SELECT fund, date AS sheet, upper(regexp_replace(code, '^0', '')) AS code, coalesce(weight, 0) AS weight FROM v
      WHERE level = 'security' AND level1 IN ('3102', '3201')
        AND level2 IN ('01','02','03','04','05','06','07','08','31','32') AND level3 = '01'),
s AS (SELECT code, min(contract_type) AS contract_type, min(product) AS product
      FROM (SELECT DISTINCT * FROM securities) WHERE category = 'future' GROUP BY code),
d AS (SELECT DISTINCT fund, date AS sheet FROM v),
n AS (SELECT fund, sheet, coalesce(lead(sheet) OVER (PARTITION BY fund ORDER BY sheet), sheet + 1) AS until FROM d),
q AS (SELECT DISTINCT code, date, close / prev_close - 1 AS ret FROM daily_quotes WHERE feed = 'exch' AND prev_close <> 0),
x AS (SELECT n.fund, t.date, f.weight, f.weight * coalesce(q.ret, 0) AS gain, coalesce(contract_type, 'other') AS contract_type, coalesce(product, 'other') AS product
      FROM n JOIN (SELECT DISTINCT date FROM trading_days WHERE market = 'CN' AND is_trading) t ON t.date >= n.sheet AND t.date < n.until
      JOIN f ON f.fund = n.fund AND f.sheet = n.sheet LEFT JOIN s USING (code) LEFT JOIN q ON q.code = f.code AND q.date = t.date)
SELECT fund, date, style_type, style, sum(weight) AS weight, sum(gain) AS contribution
FROM (SELECT *, 'futuretype' AS style_type, contract_type AS style FROM x UNION ALL SELECT *, 'futuretarget', product FROM x
      UNION ALL SELECT *, 'futuredirect', CASE WHEN weight > 0 THEN 'long' ELSE 'short' END FROM x)
GROUP BY fund, date, style_type, style
"""
