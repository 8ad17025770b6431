"""Futures held by funds: a case worked by hand, and the only tables with futures against the reference SQL."""

import pytest

from fundscope.plans import valuation
from tests.conftest import d, weekdays


def test_sheets_hold_until_the_next_one(spark, table_dir):
    def sheet(day, code, weight):
        return ("F", d(day), "3102" if code else "1002", "01" if code else None, "01" if code else None, code, code, 1.0, weight, 0.0, 0.0)

    def quote(day, close):
        return ("IF2109", d(day), "exch", close, 100.0, None, None, None, None)

    root = table_dir({
        "trading_days": weekdays("2021-01-01", "2021-01-10"),
        # the same contract twice in other spellings, then only cash, then a short position
        "valuation_sheet": [sheet("2021-01-04", "0if2109", 0.5), sheet("2021-01-04", "IF2109", 0.1), sheet("2021-01-06", None, 1.0), sheet("2021-01-07", "IF2109", -0.2)],
        "securities": [("IF2109", "CFE", "IF", "future", None, None, "index_future", "IF", False, False, None)],
        "daily_quotes": [quote("2021-01-04", 101.0), quote("2021-01-06", 150.0), quote("2021-01-07", 90.0)]})
    found = {(str(r.date), r.style_type, r.style): (r.weight, r.contribution) for r in valuation.futures_attribution_daily(spark, root).collect()}
    want = {}
    for day, weight, gain, side in (("2021-01-04", 0.6, 0.006, "long"), ("2021-01-05", 0.6, 0.0, "long"), ("2021-01-07", -0.2, 0.02, "short")):
        for style in (("futuretype", "index_future"), ("futuretarget", "IF"), ("futuredirect", side)):
            want[day, *style] = pytest.approx((weight, gain))
    assert found == want
