"""Account history loaded step by step, and bets read from the ledger."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from fundscope.plans import account_history


def test_extracts_one_at_a_time_or_all_at_once(spark, data_dir):
    master = spark.read.parquet(f"{data_dir}/odd/account_master.parquet")
    base = tempfile.mkdtemp(prefix="fundscope-test-")
    master.write.parquet(f"{base}/whole/account_master.parquet")
    whole = {tuple(r) for r in account_history.account_dimension_history(spark, f"{base}/whole").collect()}
    assert len(whole) > master.select("account").distinct().count()
    for i, until in enumerate(("2019-08-01", "2021-03-10", "2021-03-11", "2024-12-31")):  # corrections arrive after later extracts
        master.where(F.col("loaded_at") < until).write.parquet(f"{base}/{i}/account_master.parquet")
        found = account_history.account_dimension_history(spark, f"{base}/{i}", f"{base}/history")
    assert {tuple(r) for r in found.collect()} == whole


def test_late_correction_splits_a_period(spark):
    base = tempfile.mkdtemp(prefix="fundscope-test-")

    def load(i, rows):
        spark.createDataFrame([(1, dt.date(2020, m, 1), "n", "产品（机构端）", "normal", branch, None, dt.date(2019, 1, 1), None, dt.datetime(2020, loaded, 2)) for m, branch, loaded in rows],
                              "account long, extract_date date, name string, kind string, status string, branch string, risk_level string, open_date date, close_date date, "
                              "loaded_at timestamp").write.parquet(f"{base}/{i}/account_master.parquet")
        found = account_history.account_dimension_history(spark, f"{base}/{i}", f"{base}/history").orderBy("valid_from").collect()
        return [(r.valid_from.month, r.valid_to and r.valid_to.month, r.kind, r.branch) for r in found]

    first = [(1, "a", 1), (2, "a", 2), (3, "a", 3)]
    assert load(0, first) == [(1, None, "产品", "a")]
    assert load(1, [*first, (2, "b", 4)]) == [(1, 2, "产品", "a"), (2, 3, "产品", "b"), (3, None, "产品", "a")]
    assert load(2, [*first, (2, "b", 4), (2, "a", 5)]) == [(1, None, "产品", "a")]
