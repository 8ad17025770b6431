"""Hand-worked cases for rules that missing values and repeated codes put to the test."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from fundscope.plans import account_metrics, peers, positions, reports, valuation
from fundscope.sources import derived
from tests.conftest import d, weekdays


def _quote(code, day, feed, close=None, prev=None, duration=None):
    return (code, d(day), feed, close, prev, None, None, duration, None)


def test_downside_leaves_out_days_without_an_index_return(spark):
    pairs = [(0.01, 0.02), (0.03, 0.01), (-0.02, 0.01), (0.02, None), (0.01, 0.03)]
    rows = spark.createDataFrame([("f", d(f"2021-01-{4 + i:02d}"), r, b) for i, (r, b) in enumerate(pairs)],
                                 "fund string, date date, r double, b double")
    found = {x.metric: x.value for x in peers.fourteen_metrics(rows, ["fund"], 12).collect()}
    below = [min(r - b, 0.0) for r, b in pairs if b is not None]
    assert found["downside"] == pytest.approx(statistics.stdev(below) * math.sqrt(12))


def test_horizon_benchmark_reaches_back_before_a_young_account(spark, table_dir):
    days = ["2021-03-01", "2021-03-15", "2021-06-01", "2021-06-02"]
    root = table_dir({
        "trading_days": weekdays("2021-01-01", "2021-06-30"),
        "account_assets": [(1, d(x), a, 0.0, 0.0, 0.0, a, 0.0, 0.0, 0.0) for x, a in zip(days[2:], (100.0, 110.0))],
        "daily_quotes": [_quote("IX0300", x, "exch", c, p) for x, c, p in zip(days, (1.0, 1.1, 1.1, 1.21), (1.0, 1.0, 1.1, 1.1))]})
    found = {x.horizon: x for x in account_metrics.horizon_returns(spark, root).collect()}
    assert found["one_year"].start_date == d("2021-06-01")
    assert found["one_year"].bench_ret == pytest.approx(1.1 * 1.1 - 1)  # both rises, though the account saw one
    assert found["since_founded"].bench_ret == pytest.approx(0.1)


def test_second_feed_fills_a_null_duration_of_the_first(spark, table_dir):
    root = table_dir({
        "account_positions": [(1, d("2021-01-05"), "B1", "bond", "bond", 10.0, 0.0)],
        "daily_quotes": [_quote("B1", "2021-01-05", "cb"), _quote("B1", "2021-01-05", "cs", duration=2.5)]})
    assert [tuple(x) for x in positions.bond_duration_fill(spark, root).collect()] == [("B1", d("2021-01-05"), 2.5, "short")]


def test_bond_in_two_accounts_keeps_both_weights(spark, table_dir):
    def row(level2, weight):
        return ("f", d("2021-01-05"), "1103", level2, "x", "B1", "bond one", 100.0, weight, 0.0, 1.0)
    root = table_dir({
        "valuation_sheet": [row("01", 0.1), row("31", 0.2)],
        "securities": [("B1", "SH", "bond one", "bond", None, "treasury", None, None, False, False, None),
                       ("B1", "SZ", "other name", "bond", None, "corporate", None, None, False, False, None)],
        "security_classes": []})
    found = {(x.dimension, x.label): x.weight for x in valuation.bond_rating_type_allocation(spark, root).collect()}
    assert found["bond_type", "treasury"] == pytest.approx(0.3)
    assert sum(v for (k, _), v in found.items() if k == "rating") == pytest.approx(0.3)


def test_changed_rules_rebuild_a_stored_table(spark, table_dir, monkeypatch):
    root, built = table_dir({"trading_days": weekdays("2021-01-01", "2021-01-08")}), []

    def build():
        built.append(1)
        return spark.range(len(built))
    for _ in range(2):
        assert derived.stored(spark, root, "numbers", ["trading_days"], build).count() == 1
    monkeypatch.setattr(derived, "rules_version", lambda: "other rules")
    assert derived.stored(spark, root, "numbers", ["trading_days"], build).count() == 2


def test_monthly_comparison_needs_a_gap_as_wide_as_both_deviations(spark, monkeypatch):
    rows = [(1, 0.10, 0.09, 0.030, 0.010), (1, -0.10, -0.11, 0.032, 0.011), (1, 0.5, None, None, 0.5), (2, 0.2, 0.1, None, 0.1)]
    months = spark.createDataFrame(rows, "account long, ret double, bench_ret double, vol double, bench_vol double")
    monkeypatch.setattr(reports, "account_period_stats", lambda *_, **__: months)
    found = {(x.account, x.measure): x for x in reports.account_monthly_comparison(spark, "").orderBy(F.col("account")).collect()}
    assert found[1, "volatility"].verdict == "higher" and found[1, "volatility"].months == 2
    assert found[1, "return"].verdict == "similar"
    assert found[2, "return"].verdict == "similar" and found[2, "return"].deviation is None
    assert (2, "volatility") not in found


def test_allocation_counts_money_funds_as_cash(spark, table_dir):
    def row(level1, level2, level3, code, weight):
        return ("f", d("2021-01-05"), level1, level2, level3, code, code, None, weight, 0.0, 1.0)
    root = table_dir({
        "valuation_sheet": [row("1102", None, None, None, 0.5), row("1102", "01", "x", "S1", 0.5), row("1105", None, None, None, 0.3),
                            row("1105", "01", "x", "M1", 0.1), row("1105", "01", "x", "F1", 0.2), row("1002", None, None, None, 0.05),
                            row("3102", None, None, None, -0.1)],
        "securities": [("M1", "SH", "money", "fund", None, None, None, None, False, True, None)]})
    found = {x.asset_class: x.weight for x in valuation.asset_allocation_series(spark, root).collect()}
    assert found == pytest.approx({"stock": 0.5, "bond": 0.0, "derivative": 0.0, "wealth": 0.0, "fund": 0.2, "cash": 0.15, "other": 0.15})
