import pytest
from pyspark.sql import functions as F

from fundscope.functions import frames
from fundscope.functions.columns import maturity_years, period_label, strip_one_leading_zero_upper
from fundscope.sources import io
from fundscope.sources.tables import Tables
from tests.conftest import d, weekdays


def test_interpolation_and_fills(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, None), ("a", 3, 3.0), ("a", 4, None), ("b", 1, None),
                                ("b", 2, 5.0)], "k string, t int, x double")
    got = {(r.k, r.t): r.x for r in frames.interpolate_linear(df, ["k"], "t", "x").collect()}
    assert got[("a", 2)] == pytest.approx(2.0) and got[("a", 4)] is None and got[("b", 1)] is None
    filled = {(r.k, r.t): r.x for r in frames.fill_both_ways(df, ["k"], "t", ["x"]).collect()}
    assert filled[("a", 4)] == 3.0 and filled[("b", 1)] == 5.0


def test_window_transforms(spark):
    df = spark.createDataFrame([("a", 1, 10.0), ("a", 2, 15.0), ("a", 3, 18.0)], "k string, t int, x double")
    inc = [r.dx for r in frames.increments(df, ["k"], "t", "x", "dx").orderBy("t").collect()]
    assert inc == [10.0, 5.0, 3.0]
    reb = [r.rx for r in frames.rebase(df, ["k"], "t", "x", "rx").orderBy("t").collect()]
    assert reb == pytest.approx([1.0, 1.5, 1.8])
    roll = [r.m for r in frames.rolling_full(df, ["k"], "t", "x", 2, "m").orderBy("t").collect()]
    assert roll[0] is None and roll[1:] == pytest.approx([12.5, 16.5])
    ranks = frames.rank_in_group(spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 2.0)], "k string, v double"),
                                 ["k"], F.col("v").desc())
    assert sorted(r["rank"] for r in ranks.collect()) == [1, 2, 2]


def test_reshaping_and_cleaning(spark):
    df = spark.createDataFrame([("f", "stock", 0.5), ("f", "bond", 0.2), ("g", "other", 0.1)],
                               "fund string, cls string, w double")
    wide = frames.pivot_wide(df, ["fund"], "cls", "w", ["stock", "other", "bond"], last=["other"])
    assert wide.columns == ["fund", "stock", "bond", "other"]
    long = frames.unpivot_long(wide, ["fund"], ["stock", "bond", "other"])
    assert long.count() == 6
    nf = spark.createDataFrame([(float("nan"),), (float("inf"),), (1.0,)], "x double")
    assert [r.x for r in frames.null_non_finite(nf, ["x"]).collect()] == [None, None, 1.0]
    oh = frames.one_hot(df, "cls", ["stock", "bond"]).where("cls = 'stock'").first()
    assert (oh.stock, oh.bond) == (1, 0)
    with pytest.raises(ValueError):
        frames.rename_by_token(df.withColumn("w2", F.lit(1)), "w", "weight")


def test_alignment_and_outer_joins(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, a string")
    b = spark.createDataFrame([(2, "p"), (3, "q")], "k int, b string")
    aa, bb = frames.align([a, b], ["k"])
    assert [r.k for r in aa.collect()] == [2] and [r.k for r in bb.collect()] == [2]
    assert frames.full_outer_all([a, b], ["k"]).count() == 3


def test_column_functions(spark):
    df = spark.createDataFrame([("12年73天",), ("-1年3天",), ("x",), ("0IC2301",)], "s string")
    got = [r.m for r in df.select(maturity_years("s").alias("m")).collect()]
    assert got[0] == pytest.approx(12.2) and got[1] is None and got[2] is None
    assert df.select(strip_one_leading_zero_upper("s").alias("c")).collect()[3].c == "IC2301"
    # 2021-01-03 is a Sunday in ISO week 53 of 2020.
    w = spark.createDataFrame([(d("2021-01-03"),), (d("2021-01-04"),)], "date date").select(
        period_label("date", "week").alias("p")).collect()
    assert [r.p for r in w] == ["2020-W53", "2021-W01"]


def test_calendar_helpers(spark, table_dir):
    root = table_dir({"trading_days": weekdays("2021-01-01", "2021-01-31")})
    t = Tables(spark, root)
    days = io.trading_days_between(t, "2021-01-04", "2021-01-15", last_n=3).collect()
    assert sorted(r.date for r in days) == [d("2021-01-13"), d("2021-01-14"), d("2021-01-15")]
    assert io.run_query(spark, "SELECT :x + 1 AS y", x=1).first().y == 2
