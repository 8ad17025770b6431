"""Long passages that a corpus holds more than once, by sparse suffix arrays.

Only suffixes that begin at a content-selected position are kept: where the key of a short word run is the least of its
neighbourhood, which is the same place in every copy of a passage.  Suffixes are sorted by what they begin with and
compared with their neighbours; equal ones are extended to the left and right, one window at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.packing import NO_ID, sequence_keys, unpacked
from fundscope.llm.repeats import Anchors, by_part, later_windows

#: Words of the runs whose keys select positions, and how many neighbouring runs compete for one selection.
RUN, NEIGHBOURS = 8, 16


def minimiser_suffixes(passage: int) -> Anchors:
    """Suffixes at minimiser positions, by a key of their first words.

    The first ``NEIGHBOURS`` runs of a passage have a least one; the suffix that begins there stays inside the passage for
    ``passage - NEIGHBOURS + 1`` words, which are what its key covers.
    """
    def run(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        runs, heads = sequence_keys(keys, RUN), sequence_keys(keys, passage - NEIGHBOURS + 1)
        if len(keys) < passage:
            return np.arange(0), heads[:0], np.zeros(0, bool)
        least = np.lib.stride_tricks.sliding_window_view(runs, NEIGHBOURS).argmin(axis=1)
        at = np.unique(least + np.arange(len(least)))
        at = at[at < len(heads)]
        return at, heads[at], np.ones(len(at), bool)
    return run


def _maximal(window: int) -> Callable:
    def run(later: pa.Table) -> pa.Table:
        doc, start, first, at = (unpacked(later, x, np.int64) for x in ("doc", "start", "first_doc", "first_start"))
        order = np.lexsort((start, doc))
        doc, start, first, at = doc[order], start[order], first[order], at[order]
        goes_on = (np.diff(doc) == 0) & (np.diff(start) == 1) & (np.diff(first) == 0) & (np.diff(at) == 1)
        begin = np.flatnonzero(np.append(True, ~goes_on)[: len(doc)])
        length = np.diff(np.append(begin, len(doc))) + window - 1
        return pa.table({"doc_id": doc[begin], "start": start[begin], "n_words": length, "first_doc_id": first[begin], "first_start": at[begin]})
    return run


def repeated_passages(docs: DataFrame, passage: int = 50) -> DataFrame:
    """Maximal exact repeats of ``passage`` words or more, each with the place where its words occur first.

    ``docs`` has doc_id and text; other columns are ignored.  Returns doc_id, start (number of the first word, from 0),
    n_words, first_doc_id and first_start.  First means the smallest doc_id, then the smallest start; the first
    occurrence itself has no row, nor has a document without repeats.  A null text has no words.  A null doc_id counts as the smallest.
    Rows that share a doc_id count as parts of one document, in the order of their texts; starts in
    later parts go on after the bytes of those before.  An empty table gives an empty result.
    """
    later = later_windows(by_part(docs), minimiser_suffixes(passage), passage, NEIGHBOURS)
    spans = later.groupBy("part").applyInArrow(_maximal(passage), "doc_id long, start long, n_words long, first_doc_id long, first_start long")
    return spans.replace(NO_ID, None, ["doc_id", "first_doc_id"])


def long_passage_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document, or the same one further ahead, holds as well."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
