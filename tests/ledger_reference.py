"""A plain day-by-day, lot-by-lot ledger used as the brute-force check of the Spark ledger."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict, deque

POOLS = [("new_issue", "4016"), ("bonus", "4015"), ("rights", "4013"), ("warrant", "4017")]
VALID = {"4001", "4002", "4013", "4015", "4016", "4017", "4018"}


def valid_rows(rows):
    """rows: dicts with trade columns. One per seq, rule-checked."""
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        f, v = r["flag"], r["volume"]
        if f not in VALID or r["price"] is None:
            continue
        if (f == "4001" and v >= 0) or (f in ("4002", "4013", "4015", "4016", "4017") and v <= 0) or (f == "4018" and v != 0):
            continue
        out.append(r)
    return out


def ledger(rows, closes: dict, trading_days: list[dt.date]):
    """Returns {(account, code, date): dict of daily columns}."""
    by_key = defaultdict(list)
    for r in valid_rows(rows):
        by_key[(r["account"], r["code"])].append(r)
    out = {}
    end = trading_days[-1]
    for (acct, code), trs in by_key.items():
        by_day = defaultdict(list)
        for r in trs:
            by_day[r["date"]].append(r)
        pools = {p: deque() for p, _ in POOLS}  # [date, seq, cost, units]
        ordq = deque()  # [sign, price, date, units]
        first = min(by_day)
        for d in [x for x in trading_days if first <= x <= end]:
            row = dict(dividend=0.0, intraday_profit=0.0, ordinary_profit=0.0, turnover=0.0,
                       **{f"{p}_profit": 0.0 for p, _ in POOLS})
            traded = d in by_day
            if traded:
                day = sorted(by_day[d], key=lambda r: (r["time"], r["seq"]))
                buys = [[abs(r["volume"]), r["price"]] for r in day if r["flag"] == "4002"]
                sells = [[abs(r["volume"]), r["price"]] for r in day if r["flag"] == "4001"]
                for r in day:
                    if r["flag"] == "4018":
                        row["dividend"] += r["price"]
                        row["turnover"] += r["price"]
                    elif r["flag"] in ("4001", "4002"):
                        row["turnover"] += abs(r["volume"]) * r["price"]
                    elif r["flag"] == "4015" and r["price"] != 0:
                        row["turnover"] += abs(r["volume"]) * r["price"]
                m = min(sum(v for v, _ in buys), sum(v for v, _ in sells))
                for side, sign in ((buys, -1), (sells, 1)):
                    left = m
                    for lot in side:
                        take = min(left, lot[0])
                        row["intraday_profit"] += sign * take * lot[1]
                        lot[0] -= take
                        left -= take
                for v, px in sells:
                    for p, _ in POOLS:
                        q = pools[p]
                        while v > 0 and q and q[0][0] < d:
                            take = min(v, q[0][3])
                            row[f"{p}_profit"] += take * (px - q[0][2])
                            q[0][3] -= take
                            v -= take
                            if q[0][3] == 0:
                                q.popleft()
                    while v > 0 and ordq and ordq[0][0] > 0:
                        take = min(v, ordq[0][3])
                        row["ordinary_profit"] += take * (px - ordq[0][1])
                        ordq[0][3] -= take
                        v -= take
                        if ordq[0][3] == 0:
                            ordq.popleft()
                    if v > 0:
                        ordq.append([-1, px, d, v])
                for v, px in buys:
                    while v > 0 and ordq and ordq[0][0] < 0:
                        take = min(v, ordq[0][3])
                        row["ordinary_profit"] += take * (ordq[0][1] - px)
                        ordq[0][3] -= take
                        v -= take
                        if ordq[0][3] == 0:
                            ordq.popleft()
                    if v > 0:
                        ordq.append([1, px, d, v])
                for r in day:
                    for p, f in POOLS:
                        if r["flag"] == f:
                            cost = 0.0 if f in ("4015", "4017") else r["price"]
                            pools[p].append([d, r["seq"], cost, r["volume"]])
            units = sum(s * u for s, _, _, u in ordq) + sum(l[3] for q in pools.values() for l in q)
            abs_units = sum(u for _, _, _, u in ordq) + sum(l[3] for q in pools.values() for l in q)
            if not traded and abs_units == 0:
                continue
            close = closes.get((code, d))
            unreal = 0.0
            if close is not None:
                unreal += sum(s * u * (close - px) for s, px, _, u in ordq)
                unreal += sum(l[3] * (close - l[2]) for q in pools.values() for l in q if l[0] < d)
            dsum = sum(u * (d - dd).days for _, _, dd, u in ordq) + sum(
                l[3] * (d - l[0]).days for q in pools.values() for l in q)
            row.update(unrealised_profit=unreal, position=units,
                       market_value=None if close is None else units * close,
                       holding_days=None if abs_units == 0 else dsum / abs_units)
            out[(acct, code, d)] = row
    return out
