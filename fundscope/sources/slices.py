"""Result tables kept slice by slice, where only slices with changed input are computed again.

A table has a list of finished slices, each with a digest of the input rows it was computed from.  Comparing it with the digests of today's
input tells which slices are new, changed or gone.  Every run writes its slices to a folder of its own and then adds them to the
list; readers take each slice from the newest run that finished it.  A slice that has lost all its rows is finished without any, so nothing stale
remains, and a run that breaks off leaves no trace in the list.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators.materialize import materialize
from fundscope.sources.sinks import path_exists


def rows_digest(*columns: str) -> Column:
    """Aggregate: a digest of a group's rows that doesn't depend on their order."""
    row = F.xxhash64(*(x for c in columns for x in (c, F.col(c).isNull())))
    return F.concat_ws(":", F.count("*"), F.sum(F.shiftright(row, 32)), F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF))))


def finished_slices(spark: SparkSession, table: str, key: str) -> DataFrame:
    """key, digest and run of every finished slice; no rows for a new table."""
    if not path_exists(spark, f"{table}/finished"):
        return spark.createDataFrame([], f"{key} date, digest string, run string")
    newest = F.max_by(F.struct("digest", "run"), "run").alias("newest")
    return spark.read.parquet(f"{table}/finished").groupBy(key).agg(newest).select(key, "newest.*")


def changed_slices(spark: SparkSession, table: str, key: str, digests: DataFrame) -> DataFrame:
    """key and digest of the slices to compute: new ones, those with other input, and those without input any more (digest null)."""
    done = finished_slices(spark, table, key).select(key, F.col("digest").alias("before"))
    return digests.join(done, key, "full").where(~F.col("digest").eqNullSafe(F.col("before"))).select(key, "digest")


def write_slices(rows: DataFrame, slices: DataFrame, table: str, key: str) -> None:
    """Write the rows of ``slices`` (key, digest) and mark these as finished, also those without rows."""
    spark = rows.sparkSession
    done = finished_slices(spark, table, key).agg(F.max("run")).first()[0]
    run = f"{int(done.split('-')[0]) + 1 if done else 0:09d}-{uuid.uuid4().hex}"
    rows.repartition(key).write.partitionBy(key).parquet(f"{table}/rows/run={run}")
    slices.select(key, "digest", F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(f"{table}/finished")


def read_slices(spark: SparkSession, table: str, key: str, schema: str) -> DataFrame:
    """The current rows of all finished slices."""
    rows = spark.read.schema(f"{schema}, run string, {key} date").option("basePath", f"{table}/rows").parquet(f"{table}/rows")
    return rows.join(finished_slices(spark, table, key).select(key, "run"), [key, "run"]).drop("run")


def refresh(table: str, key: str, digests: DataFrame, compute: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Compute and write the changed slices only; ``compute`` takes them (key) and gives their rows.  Returns the slices computed."""
    spark = digests.sparkSession
    slices = materialize(changed_slices(spark, table, key, digests))
    if not slices.isEmpty():
        write_slices(compute(slices.select(key)), slices, table, key)
    return slices
