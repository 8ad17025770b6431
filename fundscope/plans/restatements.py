"""Ledger days whose published figures changed later, because some of their trades were booked late."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.plans.ledger import K, KD, PROFITS, exchange_closes, sound_trades
from fundscope.plans.lot_book import BATCH, FLOWS, NO_FLOWS, OPEN, LotBook, Trade, as_batch, by_key
from fundscope.sources.tables import Tables

#: Differences in money up to this are rounding.
SAME = 0.005
#: What a version says of a day: position, realised profit, and the units and cost that are marked to the day's close.
FIGURES = [("position", "long"), ("realised", "double"), ("units", "long"), ("cost", "double")]
NAMES = [name for name, _ in (*FLOWS, *OPEN)]
REALISED, UNITS, MARKED, COSTS = ([NAMES.index(name) for name in NAMES if name.startswith(start)] for start in (tuple(PROFITS), "open_units", "prev_units", "prev_cost"))
VOLUME, COST = NAMES.index("ord_vol"), NAMES.index("ord_cost")


def _figures(state: tuple) -> tuple:
    volume = state[VOLUME]
    return (volume + sum(state[i] for i in UNITS), sum(state[i] for i in REALISED), volume + sum(state[i] for i in MARKED),
            (state[COST] if volume > 0 else -state[COST]) + sum(state[i] for i in COSTS))


def _versions(own: Iterator[tuple]) -> Iterator[tuple]:
    """Each day of one account and security at whose end some trade was still missing: its latest booking time, and FIGURES as published and as restated.

    The full book runs along; for the days with missing trades, the lots before the first of them are taken and the known trades booked again from there.
    """
    book, recent = LotBook([]), deque()  # days from the first with a missing trade on: day, lots before it, trades
    for (day, trades), (following, _) in pairwise([*((day, list(group)) for day, group in groupby(own, key=itemgetter(2))), (None, None)]):
        booked = [(Trade(*r[2:8]), r[8], r[9]) for r in trades]
        late = any(at > day for _, at, _ in booked)
        if late or recent:
            recent.append((day, book.lots() if late else None, booked))
        restated = book.book([trade for trade, _, _ in booked])
        while recent and (following is None or day < following):
            while recent and all(at <= day for _, at, _ in recent[0][2]):
                recent.popleft()
            if not recent:
                break
            known, published = LotBook(recent[0][1]), None
            for at, _, rows in recent:
                if usual := [trade for trade, booked_on, _ in rows if booked_on <= day]:
                    state = known.book(usual)
                    published = state if at == day else None
            missing = max(stamp for _, _, rows in recent for _, booked_on, stamp in rows if booked_on > day)
            yield day, missing, *_figures(published or NO_FLOWS + known.state()), *_figures(restated or NO_FLOWS + book.state())
            day, restated = day + 1, None


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = [("account", "long"), ("code", "string"), ("day", "int"), ("last_booked", "long"), *((f"{name}_{version}", kind) for version in ("published", "restated") for name, kind in FIGURES)]
    held = []
    for key, own in by_key(batches):
        for row in _versions(own):
            held.append((*key, *row))
            if len(held) >= BATCH:
                yield as_batch(held, fields)
                held = []
    yield as_batch(held, fields)


def ledger_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Profit and position of every ledger day before and after its late trades, where they differ.

    A day was published from the trades booked before its midnight.  Only accounts and securities with late trades are booked, and known trades only
    from the first missing one on.
    """
    t = Tables(spark, root)
    late = F.max(F.to_date("booked_at") > F.col("date")).over(Window.partitionBy(*K))
    trades = sound_trades(t.trades()).repartition(*K).withColumn("late", late).where("late").select(
        *K, F.unix_date("date").alias("day"), F.unix_micros(F.col("time").cast("timestamp")).alias("time"), "seq", "flag", "price", "volume",
        F.unix_date(F.to_date("booked_at")).alias("booked"), F.unix_micros(F.col("booked_at").cast("timestamp")).alias("booked_at"))
    figures = ", ".join(f"{name}_{version} {kind}" for version in ("published", "restated") for name, kind in FIGURES)
    x = trades.sortWithinPartitions(*K, "day", "time", "seq").mapInArrow(_run, f"account long, code string, day int, last_booked long, {figures}")
    x = x.withColumn("date", F.date_from_unix_date("day")).join(t.trading_days().select("date"), "date", "left_semi")
    x = x.join(exchange_closes(t), ["code", "date"], "left")
    for version in ("published", "restated"):
        x = x.withColumn(f"unrealised_{version}", F.coalesce(F.col(f"units_{version}") * F.col("close") - F.col(f"cost_{version}"), F.lit(0.0)))
    changed = (F.col("position_published") != F.col("position_restated")) | (F.abs(F.col("realised_published") - F.col("realised_restated")) > SAME) | (
        F.abs(F.col("unrealised_published") - F.col("unrealised_restated")) > SAME)
    return x.where(changed).select(*KD, *(f"{part}_{name}" for part in ("position", "realised", "unrealised") for name in ("published", "restated")),
                                   F.timestamp_micros("last_booked").alias("last_booked"))
