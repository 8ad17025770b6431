"""Declared schemas and cleaned readers for the input tables.

Every table is read with its declared schema (never inferred) from
``{root}/{name}.parquet``.  The ``clean_*`` readers apply the repeat and
revision rules that every job shares, so that all jobs agree on them:

* repeated rows count once.  The tables promise that rows equal in their key
  are whole copies, so ``distinct()`` (a hash aggregate with map-side
  combine, collapsing a key repeated many times before the shuffle) gives
  the same rows as de-duplicating on the key, without the sort-based
  aggregate that ``dropDuplicates(subset)`` needs for string columns;
* revised NAV rows resolve to the greatest non-null value per column;
* codes and names of valuation sheets are trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, DT, TS, B, L = T.StringType(), T.DoubleType(), T.DateType(), T.TimestampType(), T.BooleanType(), T.LongType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "securities": _schema(
        ("code", S), ("market", S), ("name", S), ("category", S), ("board", S), ("bond_type", S),
        ("contract_type", S), ("product", S), ("is_convertible", B), ("is_money_fund", B), ("list_date", DT)),
    "security_classes": _schema(
        ("code", S), ("standard", S), ("effective_date", DT), ("label", S), ("level_code", S),
        ("cancel_date", DT), ("updated_at", TS)),
    "trading_days": _schema(("market", S), ("date", DT), ("is_trading", B)),
    "daily_quotes": _schema(
        ("code", S), ("date", DT), ("feed", S), ("close", D), ("prev_close", D), ("accrued", D), ("ytm", D),
        ("duration", D), ("maturity_text", S)),
    "factor_exposures": _schema(("code", S), ("date", DT), ("factor", S), ("exposure", D)),
    "factor_returns": _schema(("date", DT), ("factor", S), ("factor_group", S), ("ret", D)),
    "fund_nav": _schema(
        ("fund", S), ("date", DT), ("unit_nav", D), ("cum_nav", D), ("adjusted_nav", D), ("net_assets", D)),
    "fund_holdings": _schema(
        ("portfolio", S), ("holder_type", S), ("date", DT), ("code", S), ("weight", D), ("asset_class", S),
        ("market_value", D)),
    "valuation_sheet": _schema(
        ("fund", S), ("date", DT), ("level1", S), ("level2", S), ("level3", S), ("code", S), ("name", S),
        ("price", D), ("weight", D), ("appreciation", D), ("market_value", D)),
    "account_assets": _schema(
        ("account", L), ("date", DT), ("assets", D), ("net_flow", D), ("profit", D), ("cash", D),
        ("ordinary_net", D), ("credit_net", D), ("option_net", D), ("product_value", D)),
    "account_positions": _schema(
        ("account", L), ("date", DT), ("code", S), ("name", S), ("asset_class", S), ("market_value", D),
        ("cum_profit", D)),
    "trades": _schema(
        ("seq", L), ("account", L), ("code", S), ("date", DT), ("time", TS), ("flag", S), ("price", D),
        ("volume", L), ("booked_at", TS)),
    "account_master": _schema(
        ("account", L), ("extract_date", DT), ("name", S), ("kind", S), ("status", S), ("branch", S), ("risk_level", S),
        ("open_date", DT), ("close_date", DT), ("loaded_at", TS)),
}

# The benchmark index used by account and fund reports unless a job is told otherwise.
DEFAULT_BENCHMARK = "IX0300"
# Market whose trading calendar drives account and fund jobs.
DEFAULT_MARKET = "CN"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def trimmed(c: str) -> Column:
    """Trim ASCII and full-width spaces at both ends."""
    return F.regexp_replace(F.col(c), r"^[\s　]+|[\s　]+$", "")


class Tables:
    """Cleaned views of the input tables under one root folder.

    The object is cheap: it only builds lazy DataFrames.  Jobs that combine
    several derived tables share one instance so that Spark can reuse the
    same scans and exchanges inside a plan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    # --- market and reference data -------------------------------------------------
    def securities(self) -> DataFrame:
        return self.raw("securities").distinct()

    def calendar(self, market: str = DEFAULT_MARKET) -> DataFrame:
        """Every calendar day of a market with its trading flag and the previous trading day.

        ``prev_trading_day`` is the latest trading day strictly before ``date``.
        The calendar holds one row per day of the span (a few thousand rows);
        the single ordered window over it is bounded by the span, not the data.
        """
        from pyspark.sql import Window
        days = (self.raw("trading_days").where(F.col("market") == market)
                .groupBy("date").agg(F.max("is_trading").alias("is_trading")))
        w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
        return days.withColumn("prev_trading_day", F.max(F.when(F.col("is_trading"), F.col("date"))).over(w))

    def trading_days(self, market: str = DEFAULT_MARKET) -> DataFrame:
        return self.calendar(market).where(F.col("is_trading")).select("date", "prev_trading_day")

    def quotes(self, feed: str | None = None) -> DataFrame:
        q = self.raw("daily_quotes")
        if feed is not None:
            q = q.where(F.col("feed") == feed)
        return q.distinct()

    def bond_quotes(self, needed: str | None = None) -> DataFrame:
        """Bond quotes: feed ``cb``, or ``cs`` on dates where ``cb`` has no row for the code.

        Rows in which the column ``needed`` is null don't count as rows of their feed.
        """
        q = self.raw("daily_quotes").where(F.col("feed").isin("cb", "cs")).distinct()
        if needed is not None:
            q = q.where(F.col(needed).isNotNull())
        # Rank the two feeds per (code, date) and keep the preferred one: one
        # aggregate instead of an anti join against a second scan.
        pick = F.min_by(F.struct(*[c for c in q.columns if c not in ("code", "date")]),
                        F.when(F.col("feed") == "cb", 0).otherwise(1))
        return q.groupBy("code", "date").agg(pick.alias("q")).select("code", "date", "q.*")

    # --- entity tables -------------------------------------------------------------
    def fund_nav(self) -> DataFrame:
        """One row per fund and date; each column takes its greatest non-null value."""
        return (self.raw("fund_nav").groupBy("fund", "date")
                .agg(*[F.max(c).alias(c) for c in ("unit_nav", "cum_nav", "adjusted_nav", "net_assets")]))

    def net_assets(self) -> DataFrame:
        return self.fund_nav().select("fund", "date", "net_assets").where(F.col("net_assets").isNotNull())

    def account_assets(self) -> DataFrame:
        return self.raw("account_assets").distinct()

    def positions(self) -> DataFrame:
        return self.raw("account_positions").distinct()

    def holdings(self) -> DataFrame:
        return self.raw("fund_holdings").distinct()

    def valuation(self) -> DataFrame:
        """The valuation sheet with repeats once, codes and names trimmed, and a ``level`` column."""
        v = (self.raw("valuation_sheet")
             .distinct()
             .withColumn("code", trimmed("code"))
             .withColumn("name", trimmed("name")))
        level = (F.when(F.col("code").isNotNull(), F.lit("security"))
                 .when(F.col("level2").isNull(), F.lit("1"))
                 .when(F.col("level3").isNull(), F.lit("2")))
        return v.withColumn("level", level)

    def trades(self) -> DataFrame:
        return self.raw("trades")
