"""The open lots of an account and security, carried forward one day of trades at a time.

Booking goes through each account and security once, in order, and holds only its open lots, so any run can start from lots that an earlier
one saved: the nightly close, a restart and the ledger stream all do.  A lot is what is left of an opening trade, a tuple with the fields of
LOTS; the volume of a short lot is negative.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.plans.ledger import BUY, DIVIDEND, LOT_COLUMNS, LOT_POOLS, SELL, Ledger
from fundscope.sources.tables import Tables

ORDINARY = "ordinary"
POOLS = [pool for pool, _, _ in LOT_POOLS]
#: What a day of trades brings, then the lots open at its end in sums: units, their cost, and their units times opening day.
FLOWS = [*((name, "double") for name in ("dividend", "intraday_profit", "turnover", "buy_value", "sell_value", *(f"{pool}_profit" for pool in (*POOLS, ORDINARY)))),
         *((name, "long") for name in ("matched_volume", "residual_buy", "residual_sell", *(f"taken__{pool}" for pool in POOLS)))]
OPEN = [("ord_vol", "long"), ("ord_cost", "double"), ("ord_dn", "double"), *(
    (f"{part}__{pool}", "long" if part.endswith("units") else "double") for pool in POOLS for part in ("open_units", "open_cost", "open_dn", "prev_units", "prev_cost"))]
DAY_STATE = ", ".join(f"{name} {kind}" for name, kind in (*FLOWS, *OPEN))
NO_FLOWS = tuple(0.0 if kind == "double" else 0 for _, kind in FLOWS)
LOTS = "array<struct<pool: string, day: int, seq: long, cost: double, volume: long>>"
#: Rows and lots in one batch of results; few enough to stay in the processor's cache until they are put into columns.
BATCH = 2_000
#: So many trades are sorted at once, which takes some 30 MB however many there are in all.
SORTED = 250_000
#: So many lots are added up anew each day; sums over more are carried along.
FEW = 20
ARROW = {"double": pa.float64(), "long": pa.int64(), "int": pa.int32(), "string": pa.string()}
PRICED = {flag: (pool, priced) for pool, flag, priced in LOT_POOLS}
BONUS = next(flag for pool, flag, _ in LOT_POOLS if pool == "bonus")
#: What days without special lots have of them.
NO_PROFITS, NOTHING_TAKEN, NO_SPECIAL_LOTS = (0.0,) * len(POOLS), (0,) * len(POOLS), (0, 0.0, 0.0, 0, 0.0) * len(POOLS)


class Trade(NamedTuple):
    """A valid trade; days count from 1970, times are microseconds."""

    day: int
    time: int
    seq: int
    flag: str
    price: float
    volume: int


def _totals(lots: Iterable[tuple]) -> tuple[int, float, float]:
    units, cost, days = 0, 0.0, 0.0
    for _, day, _, price, volume in lots:
        size = abs(volume)
        units += volume
        cost += size * price
        days += size * day
    return units, cost, days


class LotBook:
    """Lots by pool, oldest first."""

    def __init__(self, lots: Iterable[tuple]):
        self.pools = {pool: deque() for pool in (*POOLS, ORDINARY)}
        for lot in lots:
            self.pools[lot[0]].append(tuple(lot))
        self.sums = {pool: _totals(own) for pool, own in self.pools.items()}
        self.changed = set()  # pools whose sums are to be added up anew if they have few lots
        self.special = any(self.pools[pool] for pool in POOLS)

    def lots(self) -> list[tuple]:
        return [lot for pool in self.pools.values() for lot in pool]

    def _open(self, lot: tuple) -> None:
        pool, day, _, cost, volume = lot
        self.pools[pool].append(lot)
        self.changed.add(pool)
        units, costs, days = self.sums[pool]
        size = abs(volume)
        self.sums[pool] = units + volume, costs + size * cost, days + size * day

    def _close(self, pool: str, today: int, price: float, volume: int) -> tuple[int, float]:
        """Match up to ``volume`` (negative: sold) against the pool's oldest lots of the other side; what is left of it, and the profit."""
        lots, profit = self.pools[pool], 0.0
        if not lots or lots[0][4] * volume >= 0:
            return volume, profit
        units, costs, days = self.sums[pool]
        while volume and lots:
            _, day, seq, cost, held = lots[0]
            if held * volume >= 0 or (day >= today and pool != ORDINARY):
                break
            size = min(abs(held), abs(volume))
            taken = size if held > 0 else -size
            profit += taken * (price - cost)
            volume += taken
            if held == taken:
                lots.popleft()
            else:
                lots[0] = (pool, day, seq, cost, held - taken)
            units, costs, days = units - taken, costs - size * cost, days - size * day
        self.sums[pool] = units, costs, days
        self.changed.add(pool)
        return volume, profit

    def book(self, trades: list[tuple]) -> tuple:
        """Book the trades (fields of Trade) of one day, in order of time and seq; the day's FLOWS and the lots OPEN at its end."""
        today, bought, sold = trades[0][0], 0, 0
        dividend = intraday = buy_value = sell_value = bonus_value = ordinary = 0.0
        grants = []
        for trade in trades:
            _, _, _, flag, price, volume = trade
            if flag == BUY:
                bought += volume
                buy_value += volume * price
            elif flag == SELL:
                sold -= volume
                sell_value -= volume * price
            elif flag == DIVIDEND:
                dividend += price
            else:
                grants.append(trade)
                if flag == BONUS:
                    bonus_value += volume * price
        both = buys = sells = min(bought, sold)
        profits, taken = NO_PROFITS, NOTHING_TAKEN
        if self.special and sold > both:
            profits, taken = [*profits], [*taken]
        for _, _, seq, flag, price, volume in trades if bought or sold else ():
            if flag == BUY:
                if buys:
                    now = min(buys, volume)
                    buys -= now
                    intraday -= now * price
                    volume -= now
            elif flag == SELL:
                if sells:
                    now = min(sells, -volume)
                    sells -= now
                    intraday += now * price
                    volume += now
                if volume and self.special:
                    for i, pool in enumerate(POOLS):
                        if self.pools[pool]:
                            left, profit = self._close(pool, today, price, volume)
                            taken[i] += left - volume
                            profits[i] += profit
                            volume = left
            else:
                continue
            if volume:
                volume, profit = self._close(ORDINARY, today, price, volume)
                ordinary += profit
                if volume:
                    self._open((ORDINARY, today, seq, price, volume))
        granted = {}
        for _, _, seq, flag, price, volume in grants:
            pool, priced = PRICED[flag]
            lot = (pool, today, seq, price if priced else 0.0, volume)
            self._open(lot)
            self.special = True
            granted.setdefault(pool, []).append(lot)
        return (dividend, intraday, buy_value + sell_value + bonus_value + dividend, buy_value, sell_value, *profits, ordinary,
                both, bought - both, sold - both, *taken, *self.state(granted))

    def state(self, granted: dict[str, list[tuple]] | None = None) -> tuple:
        """The OPEN lots; those ``granted`` on the same day are not among the earlier ones of their pool."""
        for pool in self.changed:
            if len(self.pools[pool]) <= FEW:
                self.sums[pool] = _totals(self.pools[pool])
        self.changed.clear()
        if not self.special:
            return self.sums[ORDINARY] + NO_SPECIAL_LOTS
        self.special = any(self.pools[pool] for pool in POOLS)
        state = self.sums[ORDINARY]
        for pool in POOLS:
            units, cost, _ = self.sums[pool]
            if granted and pool in granted:
                new = _totals(granted[pool])
                units, cost = units - new[0], cost - new[1] if units > new[0] else 0.0
            state += (*self.sums[pool], units, cost)
        return state


def as_batch(rows: list[tuple], fields: list[tuple[str, str | pa.DataType]]) -> pa.RecordBatch:
    """Rows as an Arrow batch with the given names and types."""
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(column, ARROW.get(kind, kind)) for column, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields])


def by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Each account and security (the first two columns) with its rows; of equal rows in a row one counts."""
    rows = (row for batch in batches for row in zip(*(column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns), strict=True))
    for key, own in groupby(rows, key=itemgetter(0, 1)):
        yield key, (row for row, _ in groupby(own))


def _booked(opened: int | None, lots_of: str) -> Callable:
    lot = pa.struct([("pool", pa.string()), ("day", pa.int32()), ("seq", pa.int64()), ("cost", pa.float64()), ("volume", pa.int64())])
    fields = [("account", "long"), ("code", "string"), ("day", "int"), *FLOWS, *OPEN, ("following", "int"), ("lots", pa.list_(lot))]
    every_day, last_only = lots_of == "every day", lots_of == "last day only"

    def days(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Each key's days; its last one always has lots."""
        for key, own in by_key(batches):
            book, row, own = LotBook([]), None, iter(own)
            first = next(own)
            if first[8] is not None:
                saved = [first]
                first = None
                for trade in own:
                    if trade[8] is None:
                        first = trade
                        break
                    saved.append(trade)
                book = LotBook((pool, bought, seq, price, volume) for _, _, bought, _, seq, _, price, volume, pool in saved)
                row, lots = (*key, opened, *NO_FLOWS, *book.state()), book.lots() if every_day else []
            for day, trades in groupby(chain([first], own) if first else (), key=itemgetter(2)):
                if row and not last_only:
                    yield (*row, day, lots)
                row, lots = (*key, day, *book.book([trade[2:8] for trade in trades])), book.lots() if every_day else []
            yield (*row, None, book.lots())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in days(batches):
            held.append(row)
            size += 1 + len(row[-1])
            if size >= BATCH:
                yield as_batch(held, fields)
                held, size = [], 0
        yield as_batch(held, fields)
    return run


def booked_days(trades: DataFrame, lots: DataFrame | None = None, opened: int | None = None, lots_of: str = "last day") -> DataFrame:
    """account, code, date, DAY_STATE, following (the next day with trades) and lots for each day with trades.

    ``trades`` break no rule; copies of one count once.  ``lots`` (LOT_COLUMNS of the ledger) are open at the end of the day ``opened`` (days since 1970),
    which then has a row too.  The lots behind a row are given for the "last day" of each account and security or for "every day"; with
    "last day only" the other days have no row.
    """
    nothing = F.lit(None).cast("string")
    rows = trades.select("account", "code", F.unix_date("date").alias("day"), F.unix_micros(F.col("time").cast("timestamp")).alias("time"), "seq", "flag", "price", "volume",
                         nothing.alias("pool"))
    if lots is not None:
        rows = rows.unionByName(lots.select("account", "code", F.unix_date("date").alias("day"), F.lit(0).cast("long").alias("time"), "seq", nothing.alias("flag"),
                                            F.col("cost").alias("price"), "volume", F.col("lot_type").alias("pool")))
    parts = max(trades.sparkSession.sparkContext.defaultParallelism, rows.count() // SORTED)
    booked = (rows.repartition(parts, "account", "code").sortWithinPartitions("account", "code", F.col("pool").isNull(), "day", "time", "seq")
              .mapInArrow(_booked(opened, lots_of), f"account long, code string, day int, {DAY_STATE}, following int, lots {LOTS}"))
    return booked.withColumns({"date": F.date_from_unix_date("day"), "following": F.date_from_unix_date("following")}).drop("day")


def as_lots(x: str = "lots") -> Column:
    """Booked lots under the names of saved ones."""
    return F.inline(F.transform(x, lambda lot: F.struct(
        lot["pool"].alias("lot_type"), lot["seq"].alias("seq"), F.date_from_unix_date(lot["day"]).alias("date"), lot["cost"].alias("cost"), lot["volume"].alias("volume"))))


def lots_after(trades: DataFrame) -> DataFrame:
    """The lots that all given trades leave open, to be saved."""
    last = booked_days(trades, lots_of="last day only").where(F.size("lots") > 0)
    return last.select("account", "code", as_lots()).select(LOT_COLUMNS)


class BookedLedger(Ledger):
    """The ledger over days that are already booked."""

    def __init__(self, t: Tables, booked: DataFrame):
        self.t, self.booked = t, booked

    def day_state(self) -> DataFrame:
        return self.booked
