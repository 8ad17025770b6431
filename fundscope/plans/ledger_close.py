"""Nightly close of the trade ledger: carries the book forward from the lots saved the night before.

Each run writes two tables below its result folder: ``ledger`` (daily rows, by date) and ``lots`` (lots open at the end of
each day, by day).  The next run reads the newest saved lots and the trades after that day only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators.materialize import materialize
from fundscope.plans.ledger import DAILY_COLUMNS, LOT_COLUMNS, Ledger, exchange_closes, ledger_daily, open_lots, sound_trades
from fundscope.plans.lot_book import BookedLedger, as_lots, booked_days, lots_after
from fundscope.sources.slices import finished_slices, read_slices, write_slices
from fundscope.sources.tables import Tables

LOT_SCHEMA = "account long, code string, lot_type string, seq long, date date, cost double, volume long"
LEDGER_SCHEMA = ", ".join(f"{name} {'long' if name in ('account', 'position') else 'string' if name == 'code' else 'double'}" for name in DAILY_COLUMNS if name != "date")


def marked_lots(t: Tables, lots: DataFrame, as_of: str) -> DataFrame:
    """Open lots with age, close and unrealised profit on ``as_of``; special lots count from the day after their grant."""
    day = F.to_date(F.lit(as_of))
    x = lots.join(exchange_closes(t).where(F.col("date") == day).select("code", "close"), "code", "left")
    counts = F.col("close").isNotNull() & ((F.col("lot_type") == "ordinary") | (F.col("date") < day))
    return x.select("account", "code", "seq", "lot_type", F.col("date").alias("lot_date"), "cost", F.col("volume").alias("open_volume"),
                    F.datediff(day, "date").alias("days_held"), "close",
                    F.when(counts, F.col("volume") * (F.col("close") - F.col("cost"))).otherwise(0.0).alias("unrealised"))


def ledger_daily_close(spark: SparkSession, root: str, as_of: str = "2023-12-29") -> DataFrame:
    """Every lot still open at the end of ``as_of`` with its cost, age and unrealised profit."""
    t = Tables(spark, root)
    return marked_lots(t, open_lots(t, Ledger(t, sound_trades(t.trades())), as_of), as_of)


def _days_from(day: dt.date | None) -> int | None:
    return None if day is None else (day - dt.date(1970, 1, 1)).days


def close_until(spark: SparkSession, root: str, out: str, until: str, since: str | None = None) -> DataFrame:
    """Write the ledger rows and open lots of all trading days not yet closed, up to ``until``; returns that day's marked lots.

    ``since`` closes the days from then on again, for trades that were booked late; their stored rows are replaced, also those of a day that has none any more.
    """
    t, end = Tables(spark, root), dt.date.fromisoformat(until)
    closed = finished_slices(spark, f"{out}/lots", "day").where(F.col("day") < F.lit(since or "9999-12-31").cast("date"))
    last = closed.agg(F.max("day")).first()[0]
    if last is None or last < end:
        trades = t.trades().where(F.col("date") <= F.lit(end))
        saved = None
        if last is not None:
            trades = trades.where(F.col("date") > F.lit(last))
            saved = read_lots(spark, out).where(F.col("day") == F.lit(last))
        booked = materialize(booked_days(sound_trades(trades), saved, _days_from(last), lots_of="every day"))
        days = t.trading_days().where(F.col("date") <= F.lit(end)).select("date").distinct()
        if last is not None:
            days = days.where(F.col("date") > F.lit(last))
        days = materialize(days)
        rows = ledger_daily(t, BookedLedger(t, booked.drop("lots"))).join(days, "date", "left_semi")
        # the lots after a day of trades stay open until the next one
        held = booked.withColumn("last", F.coalesce(F.date_sub("following", 1), F.lit(end))).where(F.size("lots") > 0)
        lots = (held.select("account", "code", "lots", F.explode(F.sequence("date", "last")).alias("day"))
                .join(days.withColumnRenamed("date", "day"), "day", "left_semi").select("account", "code", "day", as_lots()))
        stamp = F.lit(None).cast("string").alias("digest")
        write_slices(rows, days.select("date", stamp), f"{out}/ledger", "date")
        write_slices(lots, days.select(F.col("date").alias("day"), stamp), f"{out}/lots", "day")
    return marked_lots(t, read_lots(spark, out).where(F.col("day") == F.lit(end)).select(LOT_COLUMNS), until)


def read_lots(spark: SparkSession, out: str) -> DataFrame:
    """The lots open at the end of each closed day."""
    return read_slices(spark, f"{out}/lots", "day", LOT_SCHEMA)


def read_closed(spark: SparkSession, out: str) -> DataFrame:
    """The ledger rows of all closed days."""
    return read_slices(spark, f"{out}/ledger", "date", LEDGER_SCHEMA).select(DAILY_COLUMNS)


def trade_ledger_resume(spark: SparkSession, root: str, stop_date: str = "2021-06-30", saved_lots: DataFrame | None = None) -> DataFrame:
    """The ledger after ``stop_date``, from the lots saved for that day and later trades only.

    ``saved_lots`` are what a first run saved.  Without them that run is made here, over the trades up to the stop date.
    """
    t, stop = Tables(spark, root), dt.date.fromisoformat(stop_date)
    trades = sound_trades(t.trades())
    if saved_lots is None:
        saved_lots = materialize(lots_after(trades.where(F.col("date") <= F.lit(stop))))
    booked = booked_days(trades.where(F.col("date") > F.lit(stop)), saved_lots, _days_from(stop)).drop("lots")
    return ledger_daily(t, BookedLedger(t, booked)).where(F.col("date") > F.lit(stop))
