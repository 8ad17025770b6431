"""Jobs run from the command line, twice in a row."""

import pytest

from fundscope import runner
from fundscope.sources.sinks import read_current, versions
from fundscope.sources.slices import finished_slices, read_slices
from tests.conftest import d, weekdays


def _assets(days):
    return [(1, d(day), value, 0.0, 0.0, 1.0, value, 0.0, 0.0, 0.0) for day, value in days]


def test_second_run_leaves_exactly_its_own_result(spark, table_dir, tmp_path):
    out = str(tmp_path)
    first, second = [("2021-01-04", 100.0), ("2021-01-05", 110.0), ("2021-01-06", 120.0)], [("2021-01-04", 100.0), ("2021-01-05", 115.0)]
    runs = set()
    for days in (first, second):
        root = table_dir({"trading_days": weekdays("2021-01-01", "2021-01-10"), "account_assets": _assets(days)})
        runner.main(["run", "account_unit_nav", "--root", root, "--out", f"{out}/nav"])
        runner.main(["run", "account_asset_scale", "--root", root, "--out", f"{out}/scale"])
        found = read_slices(spark, f"{out}/nav", "date", "account long, nav double").select("date").collect()
        assert sorted(str(r.date) for r in found) == [day for day, _ in days]
        assert read_current(spark, f"{out}/scale").count() == len(days)
        runs |= {(str(r.date), r.run[:9]) for r in finished_slices(spark, f"{out}/nav", "date").collect()}
    assert runs == {("2021-01-04", "000000000"), ("2021-01-05", "000000000"), ("2021-01-06", "000000000"), ("2021-01-05", "000000001"), ("2021-01-06", "000000001")}
    assert versions(spark, f"{out}/scale") == [0, 1]


def test_only_jobs_can_be_run():
    assert runner.find_job("account_overview").__name__ == "account_overview"
    for name in ("periods", "SparkSession", "no_such_job"):
        with pytest.raises(ValueError, match=name):
            runner.find_job(name)
