"""Groups of near-duplicate documents by one-permutation MinHash.

One hash function deals a document's shingles into bins and keeps each bin's least; empty bins borrow from bins that a
fixed random table names (optimal densification), so that signatures of short texts compare as well.  Bands of four bins
put similar documents into common buckets, and each bucket links its members to its smallest one only.  These stars give
candidate groups; within them, links are confirmed on the full shingle sets.

A star may lack the link between two of its points, so groups, not star edges, are what is confirmed: every pair of a group is looked
at, in blocks of bounded size, and only a spanning set of its links leaves a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fundscope.llm.components import connected_components
from fundscope.llm.packing import MULTIPLIER, Packer, part_count, sequence_keys, unpacked, word_keys
from fundscope.operators.materialize import materialize

#: At a similarity of 0.75 a pair misses all 32 bands of 4 bins once in 200,000 times.
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
#: Documents and shingles of a block of a large candidate group.
BLOCK_DOCS, BLOCK_SHINGLES = 1_000, 1_000_000


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted keys of the distinct runs of ``size`` lower-cased words; a shorter text counts as one run."""
    keys = word_keys(text, lower=True)
    return np.unique(sequence_keys(keys, min(size, len(keys)))) if len(keys) else keys


@cache
def _donors() -> np.ndarray:
    return np.random.default_rng(0).integers(0, BINS, (4096, BINS))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least shingle of each bin; empty bins take that of the first filled bin among their donors."""
    bins = (shingles % np.uint64(BINS)).astype(np.intp)
    out, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    out[bins[::-1]] = shingles[::-1]
    filled[bins] = True
    empty = np.flatnonzero(~filled)
    for donors in _donors():
        if not len(empty):
            break
        found = filled[donors[empty]]
        out[empty[found]] = out[donors[empty[found]]]
        empty = empty[~found]
    return out


def band_keys(signed: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in signed.reshape(BANDS, ROWS).T:
        keys = keys * np.uint64(MULTIPLIER) + (column ^ column >> np.uint64(29))
    return keys ^ keys >> np.uint64(32)


def _sign(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingle_set(text.as_py(), size) for text in batch.column("text"))
            rows = [(len(x), xxh3_128_digest(x.tobytes()), band_keys(signature(x)).tobytes()) if len(x) else (0, None, None) for x in sets]
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True))],
                                             names=["doc_id", "n_shingles", "set_key", "bands"])
    return run


def _send_bands(parts: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Packer("key", "doc")
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column("bands").to_pylist()), np.uint64)
            yield from out.add((keys % np.uint64(parts)).astype(np.int32), keys, np.repeat(batch.column("class").to_numpy(), BANDS))
        yield from out.rest()
    return run


def _stars(table: pa.Table) -> pa.Table:
    """Each bucket's members with its smallest member."""
    key, doc = unpacked(table, "key", np.uint64), unpacked(table, "doc", np.int64)
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    new = np.diff(key, prepend=~key[:1]) != 0
    centre = doc[np.flatnonzero(new)[np.cumsum(new) - 1]]
    edges = np.unique(np.stack([doc[~new], centre[~new]], axis=1), axis=0)
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first one in its component, where sets of that similarity are linked."""
    sizes = np.array([len(x) for x in sets])
    keys, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), found > 1
    column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), 2048):
        own = slice(*np.searchsorted(column, [low, low + 2048]))
        held = np.zeros((len(sets), 2048), np.float32)
        held[row[own], column[own] - low] = 1
        common += held @ held.T
    near = 100 * common >= percent * (sizes[:, None] + sizes - common)
    label, before = np.arange(len(sets)), None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.where(near, label, len(sets)).min(axis=1))
        label = label[label]
    return label


def _confirm(percent: int, size: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        group, ids = table.column("block").to_numpy(), table.column("doc_id").to_numpy()
        order, texts, edges = np.lexsort((ids, group)), table.column("text"), [np.zeros((0, 2), np.int64)]
        for own in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            label = linked([shingle_set(texts[int(i)].as_py(), size) for i in own], percent)
            edges.append(np.stack([ids[own], ids[own[label]]], axis=1))
        found = np.concatenate(edges)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})
    return run


def near_duplicates(docs: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """For each document the group of near-duplicates that it belongs to, and whether it is the one to keep.

    Two documents are linked if their sets of ``size``-word shingles share at least ``percent`` per cent of their union;
    a group is what links connect.  ``docs`` has doc_id and text; other columns are ignored.  Returns doc_id, n_shingles,
    component_id (the group's smallest doc_id) and kept (true for that document).  A shorter text is one shingle.  A text without words, or null, is
    linked with nothing, and so is a null doc_id, which is kept.  Each row goes by its own text, also where rows share a doc_id.  An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    parts = part_count(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(docs.mapInArrow(_sign(size), "doc_id long, n_shingles long, set_key binary, bands binary"))
    classes = (signed.where("set_key is not null and doc_id is not null").groupBy("set_key")
               .agg(F.min("doc_id").alias("class"), F.min("n_shingles").alias("n_shingles"), F.min_by("bands", "doc_id").alias("bands")))
    stars = (classes.select("class", "bands").mapInArrow(_send_bands(parts), "part int, key binary, doc binary")
             .groupBy("part").applyInArrow(_stars, "a long, b long"))
    members = connected_components(stars).withColumnsRenamed({"node": "doc_id", "component": "candidates"})
    members = members.join(classes.select(F.col("class").alias("doc_id"), "n_shingles"), "doc_id")
    blocks = members.groupBy("candidates").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"), F.col("other")
    pairs = (members.join(blocks, "candidates")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where((F.col("blocks") == 1) | (own != other))
             .select("doc_id", F.xxhash64("candidates", F.least(own, other), F.greatest(own, other)).alias("block")))
    links = (docs.join(pairs, "doc_id").withColumn("part", F.pmod("block", F.lit(2 * parts)))
             .groupBy("part").applyInArrow(_confirm(percent, size), "a long, b long"))
    groups = connected_components(links).withColumnsRenamed({"node": "class"})
    found = (signed.join(classes.select("set_key", "class").join(groups, "class", "left"), "set_key", "left")
             .select("doc_id", "n_shingles", F.coalesce("component", "class", "doc_id").alias("component_id")))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, at 75 % shared five-word shingles."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
