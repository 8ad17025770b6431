import math

import pandas as pd
import pytest

from fundscope.plans import unit_nav
from fundscope.sources.tables import Tables
from tests.conftest import d, weekdays


def _assets(rows):
    # account, date, assets, net_flow, profit, cash, ordinary_net, credit_net, option_net, product_value
    return [(a, d(day), A, F, P, 0.0, A, 0.0, 0.0, 0.0) for a, day, A, F, P in rows]


def reference_unit_nav(pdf: pd.DataFrame, trading: list) -> pd.DataFrame:
    """Plain loop over one account's days, written from the rules, as a brute-force check."""
    days = sorted(x for x in trading)
    prev_day = {days[i]: days[i - 1] for i in range(1, len(days))}
    out, u, s, last = [], None, None, None
    for r in pdf.sort_values("date").itertuples():
        a, f, p = r.assets, r.net_flow, r.profit
        if last is None or prev_day.get(r.date) != last:
            u, s, last = 1.0, a, r.date
            out.append((r.account, r.date, 1.0, a, None))
            continue
        if s == 0 and f == 0:
            nav, ret = u, 0.0
        elif a != 0 and abs(f / a) > 0.5:
            ret = p / (u * s) if f + p < 0 else p / a
            nav = u * (1 + ret)
        else:
            nav = a / (s + f / u) if (s + f / u) != 0 else math.inf
            ret = nav / u - 1
        shares = a / nav if nav != 0 else math.inf
        if not all(math.isfinite(v) for v in (nav, shares, ret)) or abs(ret) > 0.22 or shares > 5e10:
            nav, shares, ret = u, a / u, 0.0
        if abs(shares) > 5e10 or abs(nav) > 500 or abs(ret) > 0.3:
            continue
        out.append((r.account, r.date, nav, shares, ret))
        u, s, last = nav, shares, r.date
    return pd.DataFrame(out, columns=["account", "date", "nav", "shares", "ret"])


def test_hand_worked_case(spark, table_dir):
    root = table_dir({
        "trading_days": weekdays("2021-01-01", "2021-01-31"),
        "account_assets": _assets([(1, "2021-01-04", 1000.0, 0.0, 0.0), (1, "2021-01-05", 1210.0, 100.0, 110.0),
                                   (1, "2021-01-06", 4000.0, 2750.0, 40.0)]),
    })
    got = unit_nav.account_unit_nav(spark, root).orderBy("date").toPandas()
    assert got["ret"].isna().tolist() == [True, False, False]
    assert got["ret"][1:].tolist() == pytest.approx([0.10, 0.01])
    assert got["nav"].tolist() == pytest.approx([1.0, 1.1, 1.111])
    assert (got["nav"] * got["shares"]).tolist() == pytest.approx([1000.0, 1210.0, 4000.0])


def test_gap_restarts_and_caps(spark, table_dir):
    # Made-up account histories: a missing trading day, a zero-asset day,
    # a day with assets off by 1000 times, and a share count over the cap.
    rows = [
        (1, "2021-01-04", 1000.0, 0.0, 0.0), (1, "2021-01-05", 1010.0, 0.0, 10.0),
        (1, "2021-01-07", 1020.0, 0.0, 10.0), (1, "2021-01-08", 0.0, 0.0, 0.0),
        (1, "2021-01-11", 1000.0, 1000.0, 0.0), (1, "2021-01-12", 1_000_000.0, 0.0, 5.0),
        (1, "2021-01-13", 1001.0, 0.0, 1.0),
        (2, "2021-01-04", 9e10, 0.0, 0.0), (2, "2021-01-05", 9.1e10, 0.0, 1e9),
        (2, "2021-01-06", 1e5, -9.1e10, 0.0), (2, "2021-01-07", 1.1e5, 0.0, 1e4),
        (3, "2021-01-04", 100.0, 0.0, 0.0), (3, "2021-01-05", 100.0, 100.0, -150.0),
        (3, "2021-01-06", 250.0, 200.0, 0.0),
    ]
    trading = weekdays("2021-01-01", "2021-01-31")
    root = table_dir({"trading_days": trading, "account_assets": _assets(rows)})
    got = unit_nav.account_unit_nav(spark, root).toPandas().sort_values(["account", "date"]).reset_index(drop=True)
    pdf = pd.DataFrame([(a, d(x), A, F, P) for a, x, A, F, P in rows],
                       columns=["account", "date", "assets", "net_flow", "profit"])
    tdays = [t[1] for t in trading if t[2]]
    want = pd.concat([reference_unit_nav(g, tdays) for _, g in pdf.groupby("account")]).reset_index(drop=True)
    assert got[["account", "date"]].values.tolist() == want[["account", "date"]].values.tolist()
    for c in ("nav", "shares", "ret"):
        assert got[c].fillna(-99).tolist() == pytest.approx(want[c].fillna(-99).tolist(), rel=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sequential_model_on_tables(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = unit_nav.account_unit_nav(spark, root).toPandas()
    t = Tables(spark, root)
    a = t.account_assets().join(t.calendar().select("date", "prev_trading_day"), "date", "left").toPandas()
    want = pd.concat([unit_nav.unit_nav_sequence(g) for _, g in a.groupby("account")])
    m = want.merge(got, on=["account", "date"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["nav_x"] - m["nav_y"]).abs().max() < 1e-9


def test_resume_equals_full_run(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    full = unit_nav.account_unit_nav(spark, root).where("date > '2022-06-30'").toPandas()
    res = unit_nav.account_unit_nav_resume(spark, root, as_of="2022-06-30").toPandas()
    key = ["account", "date"]
    full, res = full.sort_values(key).reset_index(drop=True), res.sort_values(key).reset_index(drop=True)
    assert full[key].values.tolist() == res[key].values.tolist()
    assert res["nav"].tolist() == pytest.approx(full["nav"].tolist(), rel=1e-9)
    again = unit_nav.account_unit_nav_resume(spark, root, as_of="2022-06-30").toPandas()
    assert len(again) == len(res)


def test_history_up_to_a_date_ignores_later_assets(spark, data_dir):
    from pyspark.sql import functions as F
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    early = unit_nav.unit_nav_frame(t, t.account_assets().where(F.col("date") <= "2022-06-30")).toPandas()
    full = unit_nav.account_unit_nav(spark, root).where("date <= '2022-06-30'").toPandas()
    key = ["account", "date"]
    early, full = early.sort_values(key).reset_index(drop=True), full.sort_values(key).reset_index(drop=True)
    assert early[key].values.tolist() == full[key].values.tolist()
    assert early["nav"].tolist() == pytest.approx(full["nav"].tolist(), rel=1e-12)
