"""Trade ledger kept current from trades arriving as a stream in booking order.

Spark's keyed state holds, for each account and security, its trades in parts of some hundred and the lots that were open when each part began.
New trades are booked onto the lots of their part, and a late trade restates its key from its date on: parts before it are neither read nor
computed again, so the work of a batch depends on how late its trades are, not on the length of the history.  A seq that is already in its
part is a repeated delivery and changes nothing.  Most keys have few trades and so a single part, which is read and written once in a batch.

The stream appends one row per key and trade day, with a revision that grows when a day is restated.  Days without trades and
closes are added when the ledger is read, so open positions follow new quotes without any new trade.  State, progress and committed files
belong to the checkpoint: a restart goes on after the last committed batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fundscope.plans.ledger import KD, ledger_daily, rule_broken
from fundscope.plans.lot_book import DAY_STATE, FLOWS, LOTS, OPEN, BookedLedger, LotBook, Trade
from fundscope.session import checkpoint_dir
from fundscope.sources.tables import SCHEMAS, Tables
from fundscope.streaming.source import stream_reader

KEYS = ["account", "code"]
TRADES = "array<struct<day: int, time: long, seq: long, flag: string, price: double, volume: long>>"
DAYS = f"account long, code string, day int, revision int, {DAY_STATE}"
BOOKED = Row("account", "code", "day", "revision", *(name for name, _ in (*FLOWS, *OPEN)))
#: So many trades close a part at the end of their day.
PART = 500
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


class LotKeeper(StatefulProcessor):
    """Books the trades of one account and security onto its lots."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.parts = handle.getMapState("parts", "begin int", f"previous int, lots {LOTS}, trades {TRADES}")  # by first day
        self.latest = handle.getValueState("latest", "begin int, revision int")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        arrived = {trade.seq: trade for trade in (Trade(*row[2:]) for row in rows)}
        earliest = min(trade.day for trade in arrived.values())
        begin, revision = self.latest.get() or (None, 0)
        old, known, lots = set(), {}, []
        while begin is not None and (not old or earliest < min(old)):  # back to the part of the earliest trade
            old.add(begin)
            begin, lots, trades = self.parts.getValue((begin,))
            known |= {trade[2]: Trade(*trade) for trade in trades}
        fresh = min((trade.day for seq, trade in arrived.items() if seq not in known), default=None)
        if fresh is None:
            return
        book, part, opening = LotBook(lots), [], lots
        days = [list(day) for _, day in groupby(sorted((arrived | known).values()), key=lambda trade: trade.day)]
        for trades, following in zip(days, [*days[1:], None], strict=True):
            state = book.book(trades)
            if trades[0].day >= fresh:
                yield BOOKED(*key, trades[0].day, revision, *state)
            part += trades
            if following is None or len(part) >= PART:
                self.parts.updateValue((part[0].day,), (begin, opening, [tuple(trade) for trade in part]))
                begin, part, opening = part[0].day, [], book.lots()
                old.discard(begin)
        for unused in old:
            self.parts.removeKey((unused,))
        self.latest.update((begin, revision + 1))

    def close(self) -> None:
        pass


def read_ledger(spark: SparkSession, root: str, state: str) -> DataFrame:
    """The daily ledger from the newest revision of each booked day, with the quotes and calendar under ``root``."""
    newest = Window.partitionBy(*KD).orderBy(F.col("revision").desc())
    booked = (spark.read.schema(DAYS).parquet(f"{state}/days").repartition(*KEYS).withColumn("date", F.date_from_unix_date("day"))
              .withColumn("_newest", F.row_number().over(newest)).where("_newest = 1").drop("day", "revision", "_newest"))
    t = Tables(spark, root)
    return ledger_daily(t, BookedLedger(t, booked))


def trade_ledger_stream(spark: SparkSession, source: str, root: str, state: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Run the ledger stream over the trade files under ``source`` until caught up; return the ledger table.

    ``root`` holds the quotes and calendar; ``state`` receives the booked days.
    """
    trades = stream_reader(spark, source, SCHEMAS["trades"], files_per_batch).where(rule_broken().isNull())
    trades = trades.select(*KEYS, F.unix_date("date").alias("day"), F.unix_micros(F.col("time").cast("timestamp")).alias("time"),
                           "seq", "flag", "price", "volume")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")  # the one that holds maps by key
    try:
        query = (trades.groupBy(*KEYS).transformWithState(LotKeeper(), DAYS, "Append", "None")
                 .writeStream.format("parquet").option("path", f"{state}/days").option("checkpointLocation", checkpoint)
                 .outputMode("append").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)
    return read_ledger(spark, root, state)


def trade_ledger_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the trades table files through the ledger stream; return the resulting ledger table.

    State and checkpoint go to a fresh folder under the session's shared
    checkpoint folder.
    """
    base = f"{checkpoint_dir(spark).rstrip('/')}/ledger_stream/{uuid.uuid4().hex}"
    return trade_ledger_stream(spark, f"{root.rstrip('/')}/trades.parquet", root, f"{base}/state", f"{base}/checkpoint")
