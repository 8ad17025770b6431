"""Returns of whole stock and bond books, worked by hand."""

import datetime as dt

import pytest

from fundscope.plans import positions, valuation
from tests.conftest import d, weekdays

DAYS = [d("2021-01-04"), d("2021-01-05")]


def test_account_industries_against_the_index(spark, table_dir):
    closes = {"S1": (1.1, 1.05), "S2": (1.02, 1.0)}
    root = table_dir({
        "account_positions": [(1, day, "S1", None, "stock", 60.0, None) for day in DAYS],
        "account_assets": [(1, day, 100.0, 0.0, 0.0, 40.0, 0.0, 0.0, 0.0, 0.0) for day in DAYS],
        "fund_holdings": [("IX0300", "index", DAYS[0], code, 0.5, "stock", None) for code in closes],
        "daily_quotes": [(code, day, "exch", x, 1.0, None, None, None, None) for code, both in closes.items() for day, x in zip(DAYS, both, strict=True)],
        "security_classes": [(code, "sw", d("2019-01-01"), label, None, None, dt.datetime(2019, 1, 1)) for code, label in (("S1", "bank"), ("S2", "tech"))],
        "securities": [], "trading_days": weekdays("2021-01-04", "2021-01-05")})
    got = {r.industry: (r.excess, r.allocation, r.selection, r.interaction) for r in positions.account_industry_brinson(spark, root).collect()}
    assert set(got) == {"bank", "tech"}
    assert got["bank"] == pytest.approx((0.0918 - 0.0765, 0.0918 - 0.0765, 0.07625 - 0.0765, 0.00025))
    assert got["tech"] == pytest.approx((-0.01, -0.01, -0.01, 0.01))


def test_bond_book_split_into_carry_and_yield_change(spark, table_dir):
    before, after, sold = d("2021-01-04"), d("2021-01-11"), d("2021-01-12")
    root = table_dir({
        "valuation_sheet": [("f", day, "1103", "01", "01", "B1", "bond", 100.0, 0.5, 0.0, 50.0) for day in (before, after)]
        + [("f", sold, "1002", None, None, None, "deposit", None, 1.0, 0.0, 100.0)],
        "daily_quotes": [("B1", before, "cb", 100.0, None, 1.0, 3.65, 2.0, None), ("B1", after, "cb", 101.0, None, 1.1, 3.55, 2.0, None)],
        "securities": [("B1", "IB", "bond", "bond", None, "treasury", None, None, False, False, None)]})
    first, second, third = (r.asDict() for r in valuation.bond_class_return(spark, root).orderBy("date").collect())
    assert (first["contribution"], first["carry"], first["rate"], first["cum"]) == (0, 0, 0, 0)
    assert [second[x] for x in ("weight", "ret", "contribution", "carry", "rate", "rest", "cum")] == pytest.approx(
        [0.5, 0.01, 0.005, 0.00035, 0.001, 0.00365, 0.005])
    assert third["weight"] == 0 and third["ret"] is None and third["cum"] == pytest.approx(0.005)
