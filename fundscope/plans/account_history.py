"""Account master data with history: what held for an account on any day, and reports by the branch it belonged to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.plans.ledger import BUY, SELL, valid_trades
from fundscope.session import checkpoint_dir
from fundscope.sources.sinks import read_current, upsert
from fundscope.sources.tables import Tables

ATTRIBUTES = ["name", "kind", "status", "branch", "risk_level"]
#: Kinds of account that the master spells in two ways.
SAME_KIND = {"产品（机构端）": "产品"}
COLUMNS = ["account", "valid_from", "valid_to", *ATTRIBUTES]
UNASSIGNED = "unassigned"


def periods(extracts: DataFrame) -> DataFrame:
    """COLUMNS and extracts (dates and load times behind the row), from rows (account, extract_date, loaded_at, attributes).

    Of the rows for one account and extract the one loaded last counts.  Neighbouring extracts with equal attributes, null
    included, make one period; an extract without the account changes nothing.
    """
    x = extracts.groupBy("account", "extract_date").agg(F.max_by(F.struct("loaded_at", *ATTRIBUTES), F.struct("loaded_at", *ATTRIBUTES)).alias("x"))
    x = x.select("account", "extract_date", "x.loaded_at", F.struct(*(f"x.{c}" for c in ATTRIBUTES)).alias("now"))
    w = Window.partitionBy("account").orderBy("extract_date")
    begins = F.lag("now").over(w).isNull() | ~F.col("now").eqNullSafe(F.lag("now").over(w))
    x = x.withColumn("begins", begins).withColumn("period", F.count(F.when(F.col("begins"), 1)).over(w))
    x = x.groupBy("account", "period").agg(F.min("extract_date").alias("valid_from"), F.first("now").alias("now"),
                                           F.sort_array(F.collect_list(F.struct("extract_date", "loaded_at"))).alias("extracts"))
    return x.select("account", "valid_from", F.lead("valid_from").over(Window.partitionBy("account").orderBy("valid_from")).alias("valid_to"), "now.*", "extracts")


def update_account_history(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Bring the history under ``table`` up to date with the extracts and corrections loaded since, and return it.

    Only accounts with new rows are computed again: their periods are opened up into extracts, so a correction of an old extract can split or join them.
    """
    master = Tables(spark, root).raw("account_master").withColumn("kind", F.coalesce(F.create_map(*[F.lit(x) for pair in SAME_KIND.items() for x in pair])[F.col("kind")], "kind"))
    master = master.select("account", "extract_date", "loaded_at", *ATTRIBUTES)
    current = read_current(spark, table)
    if current is not None:
        known = current.select("account", F.inline("extracts"), *ATTRIBUTES)
        # rows loaded at the last known moment may have been incomplete, and reading them again changes nothing
        master = master.where(F.col("loaded_at") >= known.agg(F.max("loaded_at")).scalar())
        master = master.unionByName(known.join(master.select("account").distinct(), "account", "left_semi"))
    upsert(spark, periods(master), table, ["account", "valid_from"], delete_scope=["account"])
    return read_current(spark, table).select(COLUMNS)


def account_dimension_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """One row per account and period in which its master data stayed the same; ``valid_to`` is exclusive, null while it lasts.

    ``table`` keeps the history between runs; without one it goes to a new folder below the checkpoint folder.
    """
    return update_account_history(spark, root, table or f"{checkpoint_dir(spark).rstrip('/')}/account_history/{uuid.uuid4().hex}")


def branch_on_date(facts: DataFrame, history: DataFrame) -> DataFrame:
    """``facts`` (account, date, ...) with the branch that the account belonged to on the date, 'unassigned' outside its history."""
    # an account has few periods, so they travel as one row and no fact row is multiplied
    spans = history.groupBy("account").agg(F.collect_list(F.struct("valid_from", "valid_to", "branch")).alias("spans"))
    held = F.filter("spans", lambda s: (s["valid_from"] <= F.col("date")) & (s["valid_to"].isNull() | (F.col("date") < s["valid_to"])))
    return facts.join(spans, "account", "left").withColumn("branch", F.coalesce(F.get(held, F.lit(0))["branch"], F.lit(UNASSIGNED))).drop("spans")


def branch_monthly_report(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Active accounts, assets, net inflow, profit and turnover of each branch and month, by the branch of each day."""
    t, history = Tables(spark, root), account_dimension_history(spark, root, table)
    month, keys = F.trunc("date", "month").alias("month"), ["account", "month", "branch"]
    assets = branch_on_date(t.account_assets().select("account", "date", "assets", "net_flow", "profit"), history).groupBy("account", month, "branch").agg(
        F.sum("net_flow").alias("net_flow"), F.sum("profit").alias("profit"), F.max("date").alias("last"), F.max_by("assets", "date").alias("assets"))
    newest = F.max("last").over(Window.partitionBy("account", "month"))
    assets = assets.select(*keys, "net_flow", "profit", F.when(F.col("last") == newest, F.col("assets")).alias("end_assets"))
    trades = branch_on_date(valid_trades(t.trades()).select("account", "date", "flag", "price", "volume"), history)
    traded = F.when(F.col("flag").isin(BUY, SELL), F.abs("volume") * F.col("price"))
    trades = trades.groupBy("account", month, "branch").agg(F.sum(traded).alias("turnover"))
    sums = [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("end_assets", "net_flow", "profit", "turnover")]
    return assets.join(trades, keys, "full").groupBy("branch", "month").agg(F.count("*").alias("accounts"), *sums).select(
        "branch", "month", "accounts", "end_assets", "net_flow", "profit", "turnover")


# Reference SQL (DuckDB, tables registered as views under their names).
ACCOUNT_HISTORY_SQL = """
WITH e AS (SELECT account, extract_date, arg_max({'name': name, 'kind': CASE kind WHEN '产品（机构端）' THEN '产品' ELSE kind END,
                  'status': status, 'branch': branch, 'risk_level': risk_level}, loaded_at) AS now
           FROM account_master GROUP BY account, extract_date),
b AS (SELECT *, lag(now) OVER w IS NULL OR now IS DISTINCT FROM lag(now) OVER w AS begins
      FROM e WINDOW w AS (PARTITION BY account ORDER BY extract_date))
SELECT account, extract_date AS valid_from, lead(extract_date) OVER (PARTITION BY account ORDER BY extract_date) AS valid_to, unnest(now)
FROM b WHERE begins
"""

BRANCH_MONTHLY_SQL = f"""
WITH h AS ({ACCOUNT_HISTORY_SQL}),
a AS (SELECT x.*, coalesce(h.branch, 'unassigned') AS branch, x.date = max(x.date) OVER (PARTITION BY x.account, date_trunc('month', x.date)) AS newest
      FROM (SELECT DISTINCT * FROM account_assets) x LEFT JOIN h ON h.account = x.account AND x.date >= valid_from AND (valid_to IS NULL OR x.date < valid_to)),
v AS (SELECT DISTINCT * FROM trades
      WHERE price IS NOT NULL AND ((flag = '4001' AND volume < 0)
         OR (flag IN ('4002', '4013', '4015', '4016', '4017') AND volume > 0) OR (flag = '4018' AND volume = 0))),
r AS (SELECT branch, date, account, CASE WHEN newest THEN assets ELSE 0 END AS end_assets, net_flow, profit, 0 AS turnover FROM a
      UNION ALL
      SELECT coalesce(h.branch, 'unassigned'), date, v.account, 0, 0, 0, CASE WHEN flag IN ('4001', '4002') THEN abs(volume) * price ELSE 0 END
      FROM v LEFT JOIN h ON h.account = v.account AND v.date >= valid_from AND (valid_to IS NULL OR v.date < valid_to))
SELECT branch, date_trunc('month', date)::DATE AS month, count(DISTINCT account) AS accounts, sum(end_assets) AS end_assets,
       sum(net_flow) AS net_flow, sum(profit) AS profit, sum(turnover) AS turnover
FROM r GROUP BY ALL
"""
