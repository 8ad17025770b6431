"""Materialise an intermediate result that several branches of a plan read.

A reliable checkpoint writes the rows once to the shared folder named by
``spark.checkpoint.dir`` and cuts the lineage, so later stages read the
stored rows instead of recomputing the whole upstream plan in every branch,
and a lost executor costs a re-read instead of a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundscope.session import checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
