"""Unit NAV kept current from account assets arriving as a stream.

State per account is (nav, shares, last kept date); each micro-batch's rows
of an account are applied in date order with the same rules as the batch
job (:mod:`fundscope.plans.unit_nav`).  Rows dated on or before the stored
last date are repeats and are skipped, so replays never count a day twice.
Progress and state live in the checkpoint folder, and the file sink commits
each batch exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fundscope.plans.unit_nav import NAV_SCHEMA, unit_nav_sequence
from fundscope.sources.tables import SCHEMAS, Tables
from fundscope.streaming.source import stream_reader

STATE_SCHEMA = T.StructType([T.StructField("nav", T.DoubleType()), T.StructField("shares", T.DoubleType()),
                             T.StructField("last_date", T.DateType())])


def _apply(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(pdfs), ignore_index=True)
    last = None
    seed = None
    if state.exists:
        nav, shares, last = state.get
    if state.exists and pd.notna(nav):
        seed = pd.DataFrame([{"account": key[0], "date": last, "assets": nav * shares, "net_flow": 0.0, "profit": 0.0,
                              "prev_trading_day": None, "seed_nav": nav, "seed_shares": shares}])
    rows = rows.drop_duplicates(subset=["date"])
    if last is not None:
        rows = rows[rows["date"] > last]
    if rows.empty:
        return
    rows = rows.assign(seed_nav=float("nan"), seed_shares=float("nan"))
    if seed is not None:
        rows = pd.concat([seed, rows], ignore_index=True)
    out = unit_nav_sequence(rows)
    newest = rows["date"].max()
    if not out.empty:
        kept = out.sort_values("date").iloc[-1]
        if kept["date"] == newest:
            state.update((float(kept["nav"]), float(kept["shares"]), kept["date"]))
            yield out
            return
    # The newest day was dropped: the next day restarts, so keep only the date.
    state.update((float("nan"), float("nan"), newest))
    yield out


def unit_nav_stream(spark: SparkSession, source: str, root: str, output: str, checkpoint: str) -> None:
    """Run the stream over the Parquet files under ``source`` until it is caught up.

    ``root`` holds the trading calendar; results are appended to ``output``.
    """
    t = Tables(spark, root)
    cal = t.calendar().select("date", "prev_trading_day")
    s = stream_reader(spark, source, SCHEMAS["account_assets"])
    s = s.select("account", "date", "assets", "net_flow", "profit").join(cal, "date", "left")
    out = s.groupBy("account").applyInPandasWithState(
        _apply, NAV_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    q = (out.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()


def read_unit_nav(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(NAV_SCHEMA).parquet(output)


def account_unit_nav_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream account_assets from its table files through the stateful unit NAV job; return the result.

    Output and checkpoint go to a fresh folder under the session's shared
    checkpoint folder.
    """
    import uuid

    from fundscope.session import checkpoint_dir
    base = f"{checkpoint_dir(spark).rstrip('/')}/unit_nav_stream/{uuid.uuid4().hex}"
    unit_nav_stream(spark, f"{root.rstrip('/')}/account_assets.parquet", root, f"{base}/out", f"{base}/checkpoint")
    return read_unit_nav(spark, f"{base}/out")
