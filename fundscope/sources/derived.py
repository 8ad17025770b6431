"""Derived tables written once per input version and shared by every job that reads them.

Several jobs start from the same intermediate result (the unit NAV table,
the booked days of the ledger, fund positions carried over
trading days).  Instead of recomputing it in every job, it is written to the
shared folder named by ``spark.checkpoint.dir`` under a name that carries a
fingerprint of its input files (path, size, modification time) and of the
rules, which is to say this library's own code.  A later job with the same
inputs and rules reads the stored rows; a change of either gives a new
fingerprint and a fresh build.  Builds are written to a temporary folder and
renamed into place, so a reader never sees a partial table.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from fundscope.session import checkpoint_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


@cache
def rules_version() -> str:
    """Digest of the code that derived tables are built with."""
    h = hashlib.sha1()
    for folder in ("functions", "operators", "plans", "sources"):
        for file in sorted(files("fundscope").joinpath(folder).iterdir(), key=lambda x: x.name):
            if file.name.endswith(".py"):
                h.update(file.name.encode() + file.read_bytes())
    return h.hexdigest()


def fingerprint(spark: SparkSession, root: str, tables: list[str], extra: str = "") -> str:
    """Hash of the rules and of (path, length, modification time) of every file of the given input tables."""
    h = hashlib.sha1((rules_version() + extra).encode())
    for name in sorted(tables):
        jvm, p, fs = _fs(spark, f"{root.rstrip('/')}/{name}.parquet")
        if not fs.exists(p):
            h.update(f"{name}:missing".encode())
            continue
        it = fs.listFiles(p, True)
        found = []
        while it.hasNext():
            st = it.next()
            found.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
        for f in sorted(found):
            h.update(repr(f).encode())
    return h.hexdigest()[:16]


def stored(spark: SparkSession, root: str, name: str, tables: list[str], build: Callable[[], DataFrame],
           extra: str = "") -> DataFrame:
    """Read derived table ``name`` for these inputs, building and storing it first if needed."""
    base = checkpoint_dir(spark).rstrip("/")
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    path = f"{base}/derived/{key}/{name}-{fingerprint(spark, root, tables, extra)}"
    jvm, p, fs = _fs(spark, path)
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")):
        tmp = f"{path}.tmp-{uuid.uuid4().hex}"
        build().write.parquet(tmp)
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(tmp), p) and not fs.exists(p):
            raise OSError(f"could not store derived table {path}")
    return spark.read.parquet(path)
