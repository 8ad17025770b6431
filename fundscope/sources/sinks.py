"""Result sinks: slice replacement, versioned upsert and snapshot sync on plain Parquet.

Plain Parquet has no MERGE, so upserts write a new version folder
(``<table>/v=<n>``) computed from the current version and the changes, and
never overwrite the folder being read.  Readers take the newest committed
version.  Slice replacement uses dynamic partition overwrite so a rerun
replaces exactly the partitions it recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs, _ = _fs(spark, path)
    return fs.exists(p)


def versions(spark: SparkSession, table: str) -> list[int]:
    """Committed version numbers of a versioned table, ascending."""
    p, fs, jvm = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table}/{name}/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    v = versions(spark, table)
    return spark.read.parquet(f"{table}/v={v[-1]}") if v else None


def write_version(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Write ``df`` whole as the next version of a versioned table; returns its number."""
    number = max(versions(spark, table), default=-1) + 1
    df.write.mode("overwrite").parquet(f"{table}/v={number}")
    return number


def replace_slices(df: DataFrame, path: str, slice_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``slice_cols``, replacing only the slices it contains."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*slice_cols).parquet(path))


def typed_result(df: DataFrame, decimals: list[str], keys: list[str]) -> DataFrame:
    """Result-table form: measures as non-null decimal(18,6) and an update time.

    Keys must be unique; a duplicate key raises when the rows are written.
    """
    out = df
    for c in decimals:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)).cast(T.DecimalType(18, 6)))
    # The key check is part of the written update-time column, so column pruning cannot drop it.
    dup = F.count("*").over(Window.partitionBy(*keys))
    stamp = F.when(dup > 1, F.raise_error(F.lit("duplicate key in result rows")).cast("timestamp")).otherwise(
        F.current_timestamp())
    return out.withColumn("updated_at", stamp)


def upsert(spark: SparkSession, changes: DataFrame, table: str, keys: list[str],
           columns: list[str] | None = None, delete_scope: list[str] | None = None) -> int:
    """Merge ``changes`` into a versioned table; returns the new version number.

    Rows with a key in ``changes`` are replaced (only ``columns`` if given;
    other columns keep their stored values); other stored rows are kept.
    With ``delete_scope`` (for example the calculation month), stored rows
    whose scope values appear in ``changes`` but whose key does not are
    deleted, so the stored slice equals the new snapshot.
    """
    v = versions(spark, table)
    current = spark.read.parquet(f"{table}/v={v[-1]}") if v else None
    new = changes
    if current is not None:
        if columns is not None:
            keep_cols = [c for c in current.columns if c not in columns and c not in keys]
            new = changes.select(*keys, *columns).join(current.select(*keys, *keep_cols), keys, "left")
            new = new.select(*current.columns) if set(current.columns) <= set(new.columns) else new
        kept = current.join(changes.select(*keys), keys, "left_anti")
        if delete_scope:
            kept = kept.join(changes.select(*delete_scope).distinct(), delete_scope, "left_anti").select(
                *current.columns)
        new = kept.unionByName(new, allowMissingColumns=True)
        order = current.columns + [c for c in new.columns if c not in current.columns]
        new = new.select(*order)
    return write_version(spark, new, table)
