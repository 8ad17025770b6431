"""Streams over multi-file inputs, with repeated rows and a restart, equal the batch jobs."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from fundscope.plans import unit_nav
from fundscope.sources.tables import SCHEMAS
from fundscope.streaming import ledger_stream, unit_nav_stream


def _write_parts(df, folder, part_col, parts):
    """Write one Parquet folder per value of part_col (in order) under folder/p=<i>."""
    for i, value in enumerate(parts):
        df.where(F.col(part_col) == value).drop(part_col).write.parquet(f"{folder}/p={i:03d}")


def test_unit_nav_stream_restart_and_repeats(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    base = tempfile.mkdtemp(prefix="fundscope-stream-")
    a = spark.read.parquet(f"{root}/account_assets.parquet").withColumn("y", F.year("date"))
    years = sorted(r.y for r in a.select("y").distinct().collect())
    src = f"{base}/src"
    _write_parts(a, src, "y", years[: len(years) // 2])
    out, ck = f"{base}/out", f"{base}/ck"
    unit_nav_stream.unit_nav_stream(spark, f"{src}/p=*", root, out, ck)
    # Stop; more files arrive, one of them repeating an already processed part.
    a.where(F.col("y") == years[0]).drop("y").write.parquet(f"{src}/p=900")
    for i, y in enumerate(years[len(years) // 2:]):
        a.where(F.col("y") == y).drop("y").write.parquet(f"{src}/p={500 + i:03d}")
    unit_nav_stream.unit_nav_stream(spark, f"{src}/p=*", root, out, ck)
    got = unit_nav_stream.read_unit_nav(spark, out).toPandas()
    want = unit_nav.account_unit_nav(spark, root).toPandas()
    m = got.merge(want, on=["account", "date"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert len(got) == len(want)
    assert (m["nav_x"] - m["nav_y"]).abs().max() < 1e-9


def test_late_trade_restates_its_key_from_its_date_on(spark, data_dir):
    base = tempfile.mkdtemp(prefix="fundscope-stream-")

    def arrive(part, rows):
        trades = [(seq, account, "X", dt.date.fromisoformat(day), dt.datetime.fromisoformat(day), flag, price, volume, dt.datetime(2023, 1, 1))
                  for seq, account, day, flag, price, volume in rows]
        spark.createDataFrame(trades, SCHEMAS["trades"]).write.parquet(f"{base}/src/p={part}")
        ledger_stream.trade_ledger_stream(spark, f"{base}/src/p=*", f"{data_dir}/sf0.001", f"{base}/state", f"{base}/ck")
        return {(r.account, str(r.date), r.revision): (r.ord_vol, r.ordinary_profit) for r in spark.read.parquet(f"{base}/state/days")
                .selectExpr("*", "date_from_unix_date(day) date").collect()}

    first = [(1, 7, "2022-03-01", "4002", 10.0, 100), (2, 7, "2022-05-02", "4001", 12.0, -50), (3, 7, "2022-06-01", "4001", 13.0, -50), (4, 8, "2022-03-01", "4002", 1.0, 5)]
    before = arrive(0, first)
    assert before == {(7, "2022-03-01", 0): (100, 0), (7, "2022-05-02", 0): (50, 100), (7, "2022-06-01", 0): (0, 150), (8, "2022-03-01", 0): (5, 0)}
    # a late sale before the others, in a month without trades, and one delivered again
    after = arrive(1, [(5, 7, "2022-04-01", "4001", 11.0, -60), first[3]])
    assert after == before | {(7, "2022-04-01", 1): (40, 60), (7, "2022-05-02", 1): (-10, 80), (7, "2022-06-01", 1): (-60, 0)}
    assert arrive(2, first) == after
