import datetime as dt

import pytest

from fundscope.plans import account_metrics as am
from tests.conftest import d


def _assets(rows):
    return [(a, day, A, 0.0, 0.0, 0.0, A, 0.0, 0.0, 0.0) for a, day, A in rows]


def _calendar(trading: list[dt.date], start: str, end: str):
    cur, stop, out, ts = d(start), d(end), [], set(trading)
    while cur <= stop:
        out.append(("CN", cur, cur in ts))
        cur += dt.timedelta(days=1)
    return out


def test_drawdown_episode(spark, table_dir):
    days = [d("2021-01-29"), d("2021-02-26"), d("2021-03-31"), d("2021-04-30"), d("2021-05-28")]
    levels = [100.0, 110.0, 93.5, 102.85, 112.0]
    root = table_dir({"trading_days": _calendar(days, "2021-01-01", "2021-06-30"),
                      "account_assets": _assets([(7, x, v) for x, v in zip(days, levels)]),
                      "daily_quotes": [("IX0300", x, "exch", 1.0, 1.0, None, None, None, None) for x in days]})
    r = am.max_drawdown_episode(spark, root).collect()[0]
    assert r.mdd == pytest.approx(0.15)
    assert (r.peak, r.trough, r.recovery) == (days[1], days[2], days[4])
    assert (r.peak_to_trough_months, r.trough_to_recovery_months) == (1, 2)
    curve = {x.date: x.drawdown for x in am.drawdown_curve(spark, root).collect()}
    assert curve[days[2]] == pytest.approx(-0.15)
    assert curve[days[4]] == 0.0


def _rets_root(table_dir, rets):
    start = d("2021-01-04")
    days = [start + dt.timedelta(days=i) for i in range(len(rets) + 1)]
    levels = [1000.0]
    for r in rets:
        levels.append(levels[-1] * (1 + r))
    return table_dir({"trading_days": _calendar(days, "2021-01-01", "2021-03-31"),
                      "account_assets": _assets([(1, x, v) for x, v in zip(days, levels)]),
                      "daily_quotes": [("IX0300", x, "exch", 1.0, 1.0, None, None, None, None) for x in days]})


def test_value_at_risk(spark, table_dir):
    rets = [round(-0.20 + 0.01 * i, 2) for i in range(40)]
    r = am.value_at_risk(spark, _rets_root(table_dir, rets)).collect()[0]
    assert r.n == 40
    assert r["var"] == pytest.approx(0.19, abs=1e-9)
    assert r.cvar == pytest.approx(0.195, abs=1e-9)


def test_value_at_risk_needs_25_returns(spark, table_dir):
    r = am.value_at_risk(spark, _rets_root(table_dir, [0.01] * 24)).collect()[0]
    assert r["var"] is None and r.cvar is None


def test_volatility_and_annualised(spark, table_dir):
    rets = [0.01, -0.02, 0.015, 0.0, 0.005]
    root = _rets_root(table_dir, rets)
    v = am.volatility_downside(spark, root).collect()[0]
    import statistics
    assert v.volatility == pytest.approx(statistics.stdev(rets) * 252 ** 0.5, rel=1e-9)
    down = [min(r - 0.03 / 252, 0.0) for r in rets]
    assert v.downside == pytest.approx(statistics.stdev(down) * 252 ** 0.5, rel=1e-9)
    a = am.annualised_returns(spark, root).collect()[0]
    growth = 1.0
    for r in rets[1:]:
        growth *= 1 + r
    assert a.annual_return == pytest.approx(growth ** (365 / 4) - 1, rel=1e-9)


def test_metrics_on_tables_are_finite(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = am.risk_adjusted_ratios(spark, root).collect()
    assert rows
    for r in rows:
        assert r.win_rate is None or 0 <= r.win_rate <= 1
