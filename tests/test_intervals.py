"""Interval statistics from monthly summaries, the account overview and rolling regressions against plain versions."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from fundscope.operators.intervals import interval_statistics, month_summaries
from fundscope.plans import nav_cleaning, peers, positions, reports, unit_nav
from fundscope.plans.benchmark import benchmark_daily
from fundscope.sources.tables import Tables


def plain(returns):
    """Growth less one and deepest fall of a list of returns; the peak starts at the first level."""
    if not returns:
        return None, None
    level, peak, fall = 1.0, 0.0, 0.0
    for r in returns:
        level *= 1 + r
        peak = max(peak, level)
        fall = max(fall, 1 - level / peak)
    return level - 1, fall


def test_any_interval(spark):
    pick, first = random.Random(2), dt.date(2022, 1, 3)
    series = {(a, first + dt.timedelta(i)): pick.gauss(0, 0.03) for a in (1, 2) for i in range(500) if pick.random() < 0.7 and not (a == 2 and 100 < i < 180)}
    spans = {(a, first + dt.timedelta(i), first + dt.timedelta(i + n)) for a in (1, 2, 3) for i in (0, 5, 28, 110, 499) for n in (0, 1, 20, 60, 400)}
    days = spark.createDataFrame([(a, d, r) for (a, d), r in series.items()], "account long, date date, ret double")
    asked = spark.createDataFrame(list(spans), "account long, start date, end date")
    found = {(r.account, r.start, r.end): (r.ret, r.mdd) for r in interval_statistics(days, month_summaries(days, ["account"]), asked, ["account"]).collect()}
    assert set(found) == spans
    for (account, start, end), values in found.items():
        want = plain([r for (a, d), r in sorted(series.items()) if a == account and start <= d <= end])
        assert values == want or values == pytest.approx(want, abs=1e-12)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_account_overview(spark, data_dir, table):
    root, end = f"{data_dir}/{table}", dt.date(2023, 12, 29)
    t = Tables(spark, root)
    bench = sorted((r.date, r.b) for r in benchmark_daily(t).where("b IS NOT NULL").collect())
    returns = {}
    for r in unit_nav.account_unit_nav(spark, root).where("ret IS NOT NULL").orderBy("date").collect():
        if r.date <= end:
            returns.setdefault(r.account, []).append((r.date, r.ret))
    labels = {(r.account, r.horizon, r.metric): r["rank"] / r["total"] for r in peers.account_return_labels(spark, root).collect()}
    found = {r.account: r for r in reports.account_overview(spark, root).collect()}
    assert set(found) == set(returns)
    for account, days in returns.items():
        row, first, last = found[account], days[0][0], days[-1][0]
        if last <= end - dt.timedelta(60):
            assert tuple(row)[1:] == ("stale", *[None] * 8)
            continue
        age, start, horizon = (("under_1y", first, None) if first >= dt.date(2022, 12, 29) else ("over_1y", dt.date(2022, 12, 29), "1y")
                               if first >= dt.date(2021, 12, 29) else ("over_2y", dt.date(2021, 12, 29), "2y"))
        assert (row.status, row.age, row.start) == ("current", age, start)
        assert (row.ret, row.mdd) == pytest.approx(plain([r for d, r in days if d >= start]))
        assert (row.bench_ret, row.bench_mdd) == pytest.approx(plain([r for d, r in bench if start <= d <= end]))
        shares = [labels.get((account, horizon, metric)) for metric in ("annual_return", "max_drawdown")]
        assert [row.return_third, row.drawdown_third] == [s if s is None else "top" if s < 1 / 3 else "middle" if s < 2 / 3 else "bottom" for s in shares]


def test_accounts_with_one_return_have_labels(spark, data_dir, monkeypatch):
    one = spark.createDataFrame([(1, dt.date(2023, 12, 1), 0.1), (2, dt.date(2023, 12, 1), 0.2), (2, dt.date(2023, 12, 4), -0.1)], "account long, date date, ret double")
    monkeypatch.setattr(peers, "unit_nav_frame", lambda t: one)
    found = {(r.account, r.metric): r for r in peers.account_return_labels(spark, f"{data_dir}/sf0.001").where("horizon = '1y'").collect()}
    assert len(found) == 28
    assert found[1, "cumulative"].value == 0.1
    assert found[1, "cumulative"]["rank"] == 1
    assert found[1, "volatility"].value is None
    assert found[1, "volatility"]["rank"] == found[1, "volatility"].total


def test_commentary_names_the_figures_of_the_other_reports(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = {r.account: r for r in reports.account_commentary(spark, root).collect()}
    overview = {r.account: r for r in reports.account_overview(spark, root).collect()}
    excess = {}
    for r in positions.account_industry_brinson(spark, root).collect():
        excess.setdefault(r.account, []).append((r.excess, r.industry))
    assert set(found) == set(overview)
    for account, row in found.items():
        if row.status == "stale":
            assert row.commentary.startswith("There has been no return")
        else:
            assert f"it returned {overview[account].ret * 100:.2f}%, the benchmark {overview[account].bench_ret * 100:.2f}%" in row.commentary
        best = [name for gain, name in sorted(excess.get(account, []), key=lambda x: (-x[0], x[1])) if gain > 0][:3]
        assert row.adding_industries == ", ".join(best)
        assert f"added most to its excess return: {', '.join(best) or 'none'};" in row.commentary


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_fund_rolling_performance(spark, data_dir, table):
    root, series = f"{data_dir}/{table}", {}
    for r in nav_cleaning.fund_nav_cleaning(spark, root).orderBy("date").collect():
        series.setdefault(r.fund, {}).setdefault(r.date.year * 12 + r.date.month, []).append(r.ret)
    want = {}
    for fund, months in series.items():
        for last in months:
            for k in (1, 3, 12):
                if min(months) <= last - k:
                    returns = [x for m in range(last - k + 1, last + 1) for x in months.get(m, [])]
                    want[fund, last, k] = *((None, None) if None in returns else plain(returns)), len(returns)
    found = {(r.fund, r.month.year * 12 + r.month.month, r.months): (r.ret, r.max_drawdown, r.observations)
             for r in nav_cleaning.fund_rolling_performance(spark, root).collect()}
    assert found.keys() == want.keys()
    assert all(found[k] == v or found[k] == pytest.approx(v, abs=1e-9) for k, v in want.items())
    assert {k for _, _, k in want} == {1, 3, 12}
