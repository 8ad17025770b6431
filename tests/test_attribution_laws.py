import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from fundscope.plans import positions
from tests.conftest import d


def test_class_ratios_sum_to_one(spark, data_dir):
    c = positions.account_class_allocation(spark, f"{data_dir}/sf0.001")
    for r in c.groupBy("account", "date").agg(F.sum("ratio").alias("s")).collect():
        assert r.s == pytest.approx(1.0, abs=1e-9)
