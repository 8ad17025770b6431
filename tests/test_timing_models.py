import numpy as np
import pandas as pd
import pytest

from fundscope.plans import nav_cleaning
from fundscope.plans.benchmark import benchmark_monthly
from fundscope.sources.tables import Tables


def test_rolling_timing_models_match_numpy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = nav_cleaning.rolling_timing_models(spark, root).toPandas().set_index(["fund", "month"])
    t = Tables(spark, root)
    r = nav_cleaning.fund_monthly_returns_frame(t).select("fund", "month", "ret").toPandas()
    b = benchmark_monthly(t).toPandas()
    x = r.merge(b, on="month", how="left").dropna(subset=["ret", "b"])
    x["y"], x["x"] = x["ret"] - 0.0025, x["b"] - 0.0025
    checked = 0
    for fund, g in x.sort_values("month").groupby("fund"):
        g = g.reset_index(drop=True)
        for i in range(11, len(g)):
            win = g.iloc[i - 11:i + 1]
            if (pd.Timestamp(win["month"].iloc[-1]) - pd.DateOffset(months=11)) != pd.Timestamp(win["month"].iloc[0]):
                continue
            key = (fund, g["month"].iloc[i])
            row = got.loc[key]
            X = np.column_stack([np.ones(12), win["x"], win["x"] ** 2])
            coef = np.linalg.lstsq(X, win["y"], rcond=None)[0]
            assert [row.tm_alpha, row.tm_beta, row.tm_gamma] == pytest.approx(list(coef), rel=1e-6, abs=1e-9)
            if (win["x"] < 0).any() and (win["x"] > 0).any():
                X = np.column_stack([np.ones(12), win["x"], np.maximum(win["x"], 0)])
                coef = np.linalg.lstsq(X, win["y"], rcond=None)[0]
                assert [row.hm_alpha, row.hm_beta, row.hm_gamma] == pytest.approx(list(coef), rel=1e-6, abs=1e-9)
            else:
                assert pd.isna(row.hm_beta)
            checked += 1
    assert checked == len(got) and checked > 0
