"""Source helpers: named parameterised queries, JDBC reads, date-partition reads and calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.sources.tables import DEFAULT_MARKET, Tables


def run_query(spark: SparkSession, text: str, **args) -> DataFrame:
    """Run a parameterised Spark SQL query (named ``:param`` markers bound from ``args``)."""
    return spark.sql(text, args=args or None)


def read_jdbc(spark: SparkSession, url: str, query: str, **options) -> DataFrame:
    """Read the rows of a SQL query from a JDBC source; options (user, password, driver,
    partitionColumn, lowerBound, upperBound, numPartitions, fetchsize) come from the caller."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**options).load()


def read_dates(spark: SparkSession, path: str, dates: list[str], column: str = "date") -> DataFrame:
    """One scan of a date-partitioned table restricted to the given dates (partition pruning)."""
    return spark.read.parquet(path).where(F.col(column).isin([F.to_date(F.lit(d)) for d in dates]))


def trading_days_between(t: Tables, start: str, end: str, last_n: int | None = None,
                         market: str = DEFAULT_MARKET) -> DataFrame:
    """Trading days in [start, end] (inclusive); with ``last_n`` only the last n of them."""
    d = t.trading_days(market).select("date").where(
        F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    if last_n is not None:
        # The calendar range is bounded by its span, so one ordered window is cheap.
        d = d.withColumn("_rn", F.row_number().over(Window.orderBy(F.col("date").desc()))).where(
            F.col("_rn") <= last_n).drop("_rn")
    return d
