import math

import numpy as np
import pandas as pd
import pytest

from fundscope.plans import peers

RF = 0.03


def floor(v):
    return v if v is not None and not math.isnan(v) and v >= 0.001 else None


def div(a, b):
    return None if b in (None, 0) or a is None else a / b


def brute_metrics(g: pd.DataFrame, m: int = 12) -> dict:
    """The fourteen monthly metrics for one fund and horizon, written out with pandas/numpy."""
    r = g["r"].to_numpy()
    pair = g.dropna(subset=["b"])
    rp, bp = pair["r"].to_numpy(), pair["b"].to_numpy()
    ex = rp - bp
    mu, sd = r.mean(), r.std(ddof=1)
    vol = floor(sd * math.sqrt(m))
    down = floor(np.minimum(ex, 0).std(ddof=1) * math.sqrt(m)) if len(ex) > 1 else None
    te = floor(ex.std(ddof=1) * math.sqrt(m)) if len(ex) > 1 else None
    beta = None
    if len(bp) > 1 and bp.var() > 0:
        beta = floor(np.cov(rp, bp, ddof=0)[0, 1] / bp.var())
    c = np.cumsum(r)
    mdd = 1 - np.min(np.exp(c - np.maximum.accumulate(c)))
    return {
        "cumulative": math.exp(r.sum()) - 1, "annual_return": math.exp(m * mu) - 1,
        "annual_excess": math.exp(m * ex.mean()) - 1 if len(ex) else None, "volatility": vol, "downside": down,
        "beta": beta, "sharpe": div(m * mu - RF, vol), "tracking_error": te,
        "information": div(m * ex.mean(), te) if len(ex) else None, "sortino": div(m * mu - RF, down),
        "treynor": div(m * mu - RF, beta),
        "jensen": None if beta is None else m * mu - (RF + beta * (m * bp.mean() - RF)),
        "m2": RF + (m * mu - RF) * bp.std(ddof=1) / sd if len(bp) > 1 else None, "max_drawdown": mdd,
    }


def test_peer_metrics_match_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    prep = peers.peer_return_preparation(spark, root).toPandas()
    got = peers.peer_metrics(spark, root).toPandas()
    prep = prep.sort_values(["fund", "month"])
    checked = 0
    for fund, g in prep.groupby("fund"):
        want = brute_metrics(g)  # the 3y horizon holds every prepared month
        rows = got[(got.fund == fund) & (got.horizon == "3y")].set_index("metric")["value"]
        for k, v in want.items():
            if v is None:
                assert pd.isna(rows[k]), (fund, k)
            else:
                assert rows[k] == pytest.approx(v, rel=1e-7, abs=1e-10), (fund, k, rows[k], v)
            checked += 1
    assert checked > 0


def test_peer_rank_rules(spark, data_dir):
    r = peers.fund_peer_rank(spark, f"{data_dir}/sf0.01").toPandas()
    for (h, metric), g in r.groupby(["horizon", "metric"]):
        asc = metric in peers.ASCENDING
        v = g["value"].to_numpy()
        for value, rank in zip(v, g["rank"]):
            better = (v < value).sum() if asc else (v > value).sum()
            assert rank == better + 1
        assert (g["total"] == len(g)).all()
    t = peers.rank_tertiles(spark, f"{data_dir}/sf0.01").toPandas()
    share = t["rank"] / t["total"]
    assert ((share < 1 / 3) == (t["tertile"] == "top")).all()
