"""Removal of passages that a corpus already had, by fixed-block anchors.

Every document is cut into non-overlapping blocks of half a window; these blocks form the index.  Every run of as many
words, at any offset, probes it.  Whatever window is repeated, its first occurrence holds a whole block, so that the
probes find all repeats.  Hits are extended window by window to the maximal exact repeat.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.packing import NO_ID, in_id_order, sequence_keys, unpacked, words
from fundscope.llm.repeats import Anchors, by_part, later_windows


def block_anchors(block: int) -> Anchors:
    """All runs of ``block`` words as probes; those at multiples of ``block`` are the index."""
    def run(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        runs = sequence_keys(keys, block)
        at = np.arange(len(runs))
        return at, runs, at % block == 0
    return run


def _without_repeats(window: int) -> Callable:
    def run(documents: pa.Table, later: pa.Table) -> pa.Table:
        doc, start = unpacked(later, "doc", np.int64), unpacked(later, "start", np.int64)
        order = np.lexsort((start, doc))
        doc, start, ids = doc[order], start[order], documents.column("doc_id").to_numpy()
        rows = []
        for i, text, base in in_id_order(documents):
            found = words(text)
            left, right = np.searchsorted(doc, ids[i]), np.searchsorted(doc, ids[i], "right")
            own = start[left:right] - base
            own = own[(own >= 0) & (own < len(found))]
            removed = 0
            if len(own):
                edge = np.zeros(len(found) + 1, np.int32)
                edge[own] += 1
                np.subtract.at(edge, own + window, 1)
                gone = np.cumsum(edge[:-1]) > 0
                removed = int(gone.sum())
                found = [found[k] for k in np.flatnonzero(~gone)]
            rows.append((int(ids[i]), len(found) + removed, removed, b" ".join(found).decode("utf-8", "replace")))
        return pa.table([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                        names=["doc_id", "n_words", "n_removed", "text"])
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Documents without the words that lie in a window of ``window`` words seen earlier in the corpus.

    ``docs`` has doc_id and text; other columns are ignored.  Earlier means a smaller doc_id, or further ahead in the
    same document.  Windows are judged on the input, not on what is left.  Returns doc_id, n_words, n_removed and
    text, the kept words joined by one space.  A null text has no words.  A null doc_id counts as the smallest.  Rows that
    share a doc_id count as parts of one document, in the order of their texts, each with a row of its own; no window spans two of them.
    An empty table gives an empty result.
    """
    split = by_part(docs)
    later = later_windows(split, block_anchors(window // 2), window, window - window // 2 + 1)
    return (split.groupBy("part").cogroup(later.groupBy("part"))
            .applyInArrow(_without_repeats(window), "doc_id long, n_words long, n_removed long, text string")
            .withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))))


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from each document as repeats of 20 words or more, and a digest of the text that stays."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
