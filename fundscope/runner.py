"""Run a job and write its result with the sink its output needs.

    python -m fundscope run <job> --root <input folder> --out <result folder> [--param name=value ...]
    python -m fundscope close --root <input folder> --out <result folder> --until <day> [--since <day>]
    python -m fundscope ranks --root <input folder> --out <result folder>
    python -m fundscope accounts --root <input folder> --out <result folder>

``close`` is the nightly ledger run, which goes on from the lots that the last one saved (:mod:`fundscope.plans.ledger_close`).  ``ranks`` brings the peer ranks of
all months up to date, and ``accounts`` the account master with history; both compute only what new or corrected rows reach.

Write modes:

* ``slices``: dates whose rows have changed are written, others left as they are
  (:mod:`fundscope.sources.slices`); a date without rows any more loses its old ones;
* ``upsert``: versioned merge by key, measures stored as decimal(18,6) with an
  update time;
* ``snapshot``: upsert plus deletion of keys that vanished inside the scope
  (for example one calculation month);
* ``split``: validated trades go to ``<out>/clean`` and quarantined rows with
  their reason to ``<out>/quarantine``.

Any other job's result is written whole as the next version of its table.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators.materialize import materialize
from fundscope.plans import (account_history, account_metrics, dimensions, holdings, ledger, ledger_close, nav_cleaning, peers, positions, rank_history,
                             reports, restatements, unit_nav, universe, valuation)
from fundscope.sources.slices import refresh, rows_digest
from fundscope.sources.sinks import typed_result, upsert, write_version

MODULES = (account_history, account_metrics, dimensions, holdings, ledger, ledger_close, nav_cleaning, peers, positions, rank_history, reports, restatements, unit_nav,
           universe, valuation)

# job name -> (function, mode, keys or slice columns, decimal measures, scope)
OUTPUTS: dict[str, tuple[Callable[..., DataFrame], str, list[str], list[str], list[str]]] = {
    "account_unit_nav": (unit_nav.account_unit_nav, "slices", ["date"], [], []),
    "account_class_allocation": (positions.account_class_allocation, "slices", ["date"], [], []),
    "trade_ledger_daily": (ledger.trade_ledger_daily, "slices", ["date"], [], []),
    "holdings_attribution_daily": (holdings.holdings_attribution_daily, "upsert",
                                   ["fund", "date", "style_type", "style"], ["weight", "contribution"], []),
    "style_box_attribution": (holdings.style_box_attribution, "upsert", ["fund", "date", "box"], ["weight", "contribution"], []),
    "asset_class_brinson": (holdings.asset_class_brinson, "upsert", ["fund", "date", "asset_class"], [], []),
    "daily_concentration_styles": (holdings.daily_concentration_styles, "upsert", ["fund", "date", "group"], [], []),
    "factor_attribution": (holdings.factor_attribution, "upsert", ["fund", "date", "portfolio", "part"], [], []),
    "interval_top_holdings": (holdings.interval_top_holdings, "snapshot", ["fund", "horizon", "list", "code"], [], ["fund"]),
    "rolling_timing_models": (nav_cleaning.rolling_timing_models, "upsert", ["fund", "month"], [], []),
    "fund_nav_cleaning": (nav_cleaning.fund_nav_cleaning, "snapshot", ["fund", "date"], [], ["fund"]),
    "fund_peer_rank": (peers.fund_peer_rank, "snapshot", ["fund", "horizon", "metric", "calc_month"],
                       ["value"], ["calc_month"]),
    "return_league_tables": (peers.return_league_tables, "upsert", ["fund", "period_type", "period"], [], []),
    "account_return_labels": (peers.account_return_labels, "snapshot", ["account", "horizon", "metric"], [], ["account"]),
    "account_holding_labels": (positions.account_holding_labels, "upsert", ["account"], [], []),
    "account_dimension_sync": (reports.account_dimension_sync, "upsert", ["account"], [], []),
    "drawdown_curve": (account_metrics.drawdown_curve, "slices", ["date"], [], []),
    "asset_allocation_series": (valuation.asset_allocation_series, "upsert", ["fund", "date", "asset_class"], [], []),
}


def write(spark: SparkSession, name: str, df: DataFrame, out: str) -> None:
    if name == "trade_validation":
        df.where(F.col("status") == "valid").drop("status", "reason").write.mode("overwrite").parquet(f"{out}/clean")
        df.where(F.col("status") == "quarantined").write.mode("overwrite").parquet(f"{out}/quarantine")
        return
    _, mode, keys, decimals, scope = OUTPUTS.get(name, (None, "whole", [], [], []))
    if mode == "slices":
        rows = materialize(df)
        refresh(out, *keys, rows.groupBy(*keys).agg(rows_digest(*rows.columns).alias("digest")), lambda changed: rows.join(changed, keys))
    elif mode == "whole":
        write_version(spark, df, out)
    elif mode == "upsert":
        upsert(spark, typed_result(df, decimals, keys), out, keys)
    elif mode == "snapshot":
        upsert(spark, typed_result(df, decimals, keys), out, keys, delete_scope=scope)
    else:
        raise ValueError(mode)


def find_job(name: str) -> Callable[..., DataFrame]:
    """The job function of that name: public, and taking a session and an input folder."""
    for module in MODULES:
        job = getattr(module, name, None)
        if inspect.isfunction(job) and job.__module__ == module.__name__ and list(inspect.signature(job).parameters)[:2] == ["spark", "root"]:
            return job
    raise ValueError(f"there is no job named {name}")


def job_parameters(job: Callable[..., DataFrame], given: list[str]) -> dict[str, object]:
    """``name=value`` texts with numbers where the job's own defaults are numbers."""
    known = inspect.signature(job).parameters
    return {name: type(known[name].default)(value) if isinstance(known[name].default, (int, float)) else value
            for name, value in (x.split("=", 1) for x in given)}


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="fundscope")
    sub = ap.add_subparsers(dest="cmd", required=True)
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--root", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--param", action="append", default=[])
    for name in ("close", "ranks", "accounts"):
        other = sub.add_parser(name)
        other.add_argument("--root", required=True)
        other.add_argument("--out", required=True)
        if name == "close":
            other.add_argument("--until", required=True)
            other.add_argument("--since")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"fundscope-{getattr(args, 'job', args.cmd)}").getOrCreate()
    if args.cmd == "close":
        ledger_close.close_until(spark, args.root, args.out, args.until, args.since)
    elif args.cmd == "ranks":
        rank_history.update_rank_history(spark, args.root, args.out)
    elif args.cmd == "accounts":
        account_history.update_account_history(spark, args.root, args.out)
    else:
        job = find_job(args.job)
        write(spark, args.job, job(spark, args.root, **job_parameters(job, args.param)), args.out)
