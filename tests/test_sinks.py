import tempfile

import pytest
from pyspark.sql import functions as F

from fundscope.sources.sinks import read_current, replace_slices, typed_result, upsert, versions


def test_upsert_is_idempotent_and_updates_chosen_columns(spark):
    table = tempfile.mkdtemp(prefix="fundscope-sink-") + "/t"
    a = spark.createDataFrame([(1, "x", 1.0), (2, "y", 2.0)], "k int, s string, v double")
    upsert(spark, a, table, ["k"])
    upsert(spark, a, table, ["k"])
    assert sorted(tuple(r) for r in read_current(spark, table).collect()) == [(1, "x", 1.0), (2, "y", 2.0)]
    b = spark.createDataFrame([(2, "z", 9.0), (3, "w", 3.0)], "k int, s string, v double")
    upsert(spark, b.select("k", "v"), table, ["k"], columns=["v"])
    got = {r.k: (r.s, r.v) for r in read_current(spark, table).collect()}
    assert got[1] == ("x", 1.0) and got[2] == ("y", 9.0) and got[3] == (None, 3.0)
    assert versions(spark, table) == [0, 1, 2]


def test_snapshot_sync_deletes_vanished_keys_in_scope(spark):
    table = tempfile.mkdtemp(prefix="fundscope-sink-") + "/rank"
    first = spark.createDataFrame([("f1", "m1", 1), ("f2", "m1", 2), ("f1", "m0", 5)], "fund string, month string, r int")
    upsert(spark, first, table, ["fund", "month"], delete_scope=["month"])
    second = spark.createDataFrame([("f1", "m1", 3)], "fund string, month string, r int")
    upsert(spark, second, table, ["fund", "month"], delete_scope=["month"])
    got = sorted(tuple(r) for r in read_current(spark, table).collect())
    assert got == [("f1", "m0", 5), ("f1", "m1", 3)]


def test_replace_slices_only_touches_written_dates(spark):
    path = tempfile.mkdtemp(prefix="fundscope-sink-") + "/daily"
    day1 = spark.createDataFrame([(1, "2021-01-04", 1.0), (1, "2021-01-05", 2.0)], "a int, date string, v double")
    replace_slices(day1, path, ["date"])
    again = spark.createDataFrame([(1, "2021-01-05", 7.0)], "a int, date string, v double")
    replace_slices(again, path, ["date"])
    got = sorted((str(r.date), r.v) for r in spark.read.parquet(path).collect())
    assert got == [("2021-01-04", 1.0), ("2021-01-05", 7.0)]


def test_typed_result_decimals_and_unique_key(spark):
    df = spark.createDataFrame([("f", 0.1234567), ("g", None)], "fund string, w double")
    t = typed_result(df, ["w"], ["fund"])
    assert dict(t.dtypes)["w"] == "decimal(18,6)" and "updated_at" in t.columns
    assert {r.fund: float(r.w) for r in t.collect()} == {"f": 0.123457, "g": 0.0}
    dup = spark.createDataFrame([("f", 1.0), ("f", 2.0)], "fund string, w double")
    with pytest.raises(Exception):
        typed_result(dup, ["w"], ["fund"]).write.format("noop").mode("overwrite").save()
