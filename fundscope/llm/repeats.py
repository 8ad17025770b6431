"""Word sequences that occur more than once in a corpus, found without comparing documents with each other.

1. Each document sends keys of short anchors (which ones is the caller's choice) to the part that the key belongs to.
2. Each part reports the anchors that occur again back to their documents.
3. Documents send the key of every full window around such an anchor; there, equal windows meet and all but the first
   are reported, with the place of the first.

Only the second exchange carries full positions, and only for text that is repeated.  A passage in a third of all
documents costs one value a document and window; nothing is paired with everything else.  Keys have 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.packing import NO_ID, Packer, in_id_order, packed, part_count, sequence_keys, unpacked, word_keys

#: Gives, for a document's word keys, the anchors' first words, their keys, and which of them are in the index.
Anchors = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
HITS = "part int, tag binary, doc binary"
WINDOWS = "part int, key binary, doc binary, start binary"
LATER = "part int, doc binary, start binary, first_doc binary, first_start binary"


def by_part(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) with the part that holds them; a null id becomes ``NO_ID``."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return docs.select(doc_id.alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.pmod(doc_id, F.lit(part_count(docs.sparkSession))).cast("int").alias("part"))


def _tags(keys: np.ndarray, indexed: np.ndarray) -> np.ndarray:
    """The key's upper 31 bits, then whether the anchor is in the index.  The part adds to the bits compared."""
    return ((keys >> np.uint64(33) << np.uint64(1)) | indexed.astype(np.uint64)).astype(np.uint32)


def _send_anchors(anchors: Anchors, parts: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Packer("tag", "doc")
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_numpy(), batch.column("text"), strict=True):
                _, keys, indexed = anchors(word_keys(text.as_py()))
                yield from out.add((keys % np.uint64(parts)).astype(np.int32), _tags(keys, indexed), np.full(len(keys), doc))
        yield from out.rest()
    return run


def _repeated_anchors(parts: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        tag, doc = unpacked(table, "tag", np.uint32), unpacked(table, "doc", np.int64)
        order = np.argsort(tag)
        tag, doc = tag[order], doc[order]
        starts = np.flatnonzero(np.diff(tag >> 1, prepend=np.uint32(2**32 - 1)))
        sizes = np.diff(np.append(starts, len(tag)))
        found = (sizes > 1) & (tag[starts + sizes - 1] & 1 == 1)  # indexed anchors sort last within their key
        keep = np.repeat(found, sizes)
        return pa.Table.from_batches([packed(doc[keep] % parts, tag=tag[keep], doc=doc[keep])])
    return run


def _send_windows(anchors: Anchors, window: int, reach: int, parts: int) -> Callable:
    def run(documents: pa.Table, hits: pa.Table) -> pa.Table:
        tag, doc = unpacked(hits, "tag", np.uint32) >> 1, unpacked(hits, "doc", np.int64)
        order = np.argsort(doc, kind="stable")
        tag, doc, ids = tag[order], doc[order], documents.column("doc_id").to_numpy()
        out, sent = Packer("key", "doc", "start"), []
        for i, text, base in in_id_order(documents):
            own = tag[slice(*np.searchsorted(doc, [ids[i], ids[i] + 1]))] if ids[i] < 2**63 - 1 else tag[doc == ids[i]]
            if not len(own):
                continue
            keys = word_keys(text)
            at, anchor, indexed = anchors(keys)
            hit = np.zeros(len(keys) + 1, np.int32)
            hit[at[np.isin(_tags(anchor, indexed) >> 1, own)] + 1] = 1
            before, full = np.cumsum(hit), sequence_keys(keys, window)
            start = np.arange(len(full))
            start = start[before[start + reach] > before[start]]  # an anchor begins in the window's first words
            full = full[start]
            sent += out.add((full % np.uint64(parts)).astype(np.int32), full, np.full(len(full), ids[i]), (start + base).astype(np.int64))
        sent += out.rest()
        return pa.Table.from_batches(sent or [packed(ids[:0], key=ids[:0], doc=ids[:0], start=ids[:0])])
    return run


def _later_windows(parts: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        key, doc, start = (unpacked(table, *x) for x in (("key", np.uint64), ("doc", np.int64), ("start", np.int64)))
        order = np.lexsort((start, doc, key))
        key, doc, start = key[order], doc[order], start[order]
        new = np.diff(key, prepend=~key[:1]) != 0
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = np.flatnonzero(~new)
        return pa.Table.from_batches([packed(doc[later] % parts, doc=doc[later], start=start[later],
                                             first_doc=doc[first[later]], first_start=start[first[later]])])
    return run


def later_windows(docs: DataFrame, anchors: Anchors, window: int, reach: int) -> DataFrame:
    """Windows of ``window`` words whose words also occur earlier: in a smaller id, or before in the same document.

    ``docs`` comes from ``by_part``.  ``anchors`` must choose an anchor that begins within the first ``reach`` words
    of every window, alike wherever the window occurs or, if not alike, then indexed there and probed everywhere.
    Returns packed rows: part, and for each window its doc and start and those of its first occurrence.  A start
    counts words from the ``base`` that ``in_id_order`` gives.
    """
    parts = part_count(docs.sparkSession)
    hits = (docs.select("doc_id", "text").mapInArrow(_send_anchors(anchors, parts), HITS)
            .groupBy("part").applyInArrow(_repeated_anchors(parts), HITS))
    return (docs.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(_send_windows(anchors, window, reach, parts), WINDOWS)
            .groupBy("part").applyInArrow(_later_windows(parts), LATER))
