"""File stream sources over table folders or single table files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_reader(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over ``source``: a folder of files, a glob, or one table file.

    A single file is watched through its parent folder with a file-name
    filter, since file streams watch folders.
    """
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    if "*" not in source and not _is_dir(spark, source):
        parent, name = source.rstrip("/").rsplit("/", 1)
        return r.option("pathGlobFilter", name).parquet(parent)
    return r.parquet(source)
