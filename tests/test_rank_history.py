"""The table of ranks: equal to single rankings, and only months that a corrected NAV reaches are computed again."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundscope.plans import peers, rank_history
from fundscope.sources.slices import read_slices, refresh, rows_digest


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    """Some funds, and the same with one corrected NAV."""
    roots = []
    for corrected in (False, True):
        root = tempfile.mkdtemp(prefix="fundscope-test-")
        nav = spark.read.parquet(f"{data_dir}/sf0.001/fund_nav.parquet")
        mark = nav.agg(F.min('fund').alias('fund')).first()
        if corrected:
            hit = (F.col("fund") == mark.fund) & (F.trunc("date", "month") == dt.date(2022, 3, 1))
            nav = nav.withColumn("adjusted_nav", F.when(hit, F.col("adjusted_nav") * 1.07).otherwise(F.col("adjusted_nav")))
        nav.write.parquet(f"{root}/fund_nav.parquet")
        spark.read.parquet(f"{data_dir}/sf0.001/daily_quotes.parquet").where("code = 'IX0300'").write.parquet(f"{root}/daily_quotes.parquet")
        roots.append(root)
    return roots


def rows(df):
    return Counter((r.calc_month, r.fund, r.horizon, r.metric, round(r.value, 9), r["rank"], r["total"]) for r in df.collect())


def test_only_reached_months_are_ranked_again(spark, inputs):
    before, after = inputs
    table, fresh = (f"{tempfile.mkdtemp(prefix='fundscope-test-')}/ranks" for _ in range(2))
    first = {r.calc_month for r in rank_history.update_rank_history(spark, before, table).collect()}
    assert max(first) == dt.date(2024, 1, 1)
    history = read_slices(spark, table, "calc_month", rank_history.RANKS)
    for month in ("2021-03-01", "2024-01-01"):
        assert rows(history.where(F.col("calc_month") == month)) == rows(peers.fund_peer_rank(spark, before, month))
    assert rank_history.update_rank_history(spark, before, table).isEmpty()
    again = {r.calc_month for r in rank_history.update_rank_history(spark, after, table).collect()}
    assert again == {month for month in first if month > dt.date(2022, 3, 1)}
    rank_history.update_rank_history(spark, after, fresh)
    assert rows(read_slices(spark, table, "calc_month", rank_history.RANKS)) == rows(read_slices(spark, fresh, "calc_month", rank_history.RANKS))


def test_moves_between_thirds(spark, inputs):
    thirds = {}
    for month in ("2022-06-01", "2023-06-01"):
        thirds[month] = {(r.fund, r.metric): r.tertile for r in peers.rank_tertiles(spark, inputs[0], month).where("horizon = '1y'").collect()}
    moves = Counter((metric, third, thirds["2023-06-01"].get((fund, metric), "gone")) for (fund, metric), third in thirds["2022-06-01"].items())
    found = rank_history.rank_persistence(spark, inputs[0]).where("calc_month = '2022-06-01'").collect()
    assert {(r.metric, r.from_third, r.to_third): r.funds for r in found} == moves
    total = Counter()
    for (metric, third, _), n in moves.items():
        total[metric, third] += n
    assert all(r.share == r.funds / total[r.metric, r.from_third] for r in found)


def test_slice_without_rows_any_more(spark):
    table = f"{tempfile.mkdtemp(prefix='fundscope-test-')}/t"

    def run(*days):
        data = spark.createDataFrame([(dt.date(2024, 1, d), n) for d, n in days], "day date, n int")
        done = refresh(table, "day", data.groupBy("day").agg(rows_digest("n").alias("digest")), lambda days: data.join(days, "day"))
        return {r.day.day for r in done.collect()}, sorted((r.day.day, r.n) for r in read_slices(spark, table, "day", "n int").collect())

    assert run((1, 5), (1, 6), (2, 7)) == ({1, 2}, [(1, 5), (1, 6), (2, 7)])
    assert run((1, 6), (1, 5)) == ({2}, [(1, 5), (1, 6)])
    assert run((1, 6), (1, 5), (2, None)) == ({2}, [(1, 5), (1, 6), (2, None)])
