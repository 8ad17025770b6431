"""Pack tokenised documents into training sequences of equal length without padding.

A document longer than a sequence first fills whole ones.  What is left of every document is packed by its length: all
combinations of two or three lengths that fill a sequence are enumerated, non-negative least squares tells how often to use each so
that together they use up the lengths at hand, and the numbers are rounded to whole documents.  These sequences hold no cut document.
The few documents left over are laid end to end and cut where a sequence is full.

Each task packs its own documents in blocks, so packing needs no shuffle, and a lost executor costs only its own blocks.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.byte_level import byte_level_encoder
from fundscope.llm.known_words import portions

#: Ids that are packed together, at least one document.
BLOCK_IDS = 1 << 24
#: Steps towards the least squares.
STEPS = 60
#: Sequences in one batch of results.
BATCH = 1_000
PIECES = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64())]))
SCHEMA = "sequence_id long, ids binary, pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long>>"


@cache
def combinations(window: int) -> np.ndarray:
    """Every three lengths in ascending order that add up to ``window``; the first is 0 where two are enough."""
    first, second = np.triu_indices(window)
    third = window - first - second
    fits = (second > 0) & (third >= second)
    return np.stack([first[fits], second[fits], third[fits]], axis=1)


def repeat_counts(histogram: np.ndarray, filling: np.ndarray) -> np.ndarray:
    """How often to use each combination so that the lengths used come closest to the histogram (least squares, none negative).

    Multiplicative steps: each keeps every number positive and lowers the squared difference.
    """
    columns, counts = [np.ascontiguousarray(column) for column in filling.T], np.ones(len(filling))

    def gathered(values: np.ndarray) -> np.ndarray:
        return sum(values[column] for column in columns)

    wanted = gathered(histogram)
    for _ in range(STEPS):
        used = sum(np.bincount(column, counts, minlength=len(histogram)) for column in columns)
        used[0] = 0
        counts *= wanted / gathered(used)
    return counts


def filled_by_whole(lengths: np.ndarray, window: int) -> np.ndarray:
    """The lengths (0 for none) of the documents in each sequence that whole documents fill; ``lengths`` lie below ``window``."""
    histogram = np.bincount(lengths, minlength=window)
    histogram[0] = 0
    filling = combinations(window)
    filling = filling[((histogram[filling] > 0) | (filling == 0)).all(axis=1)]
    counts = repeat_counts(histogram, filling)
    order = np.argsort(-counts, kind="stable")
    left, used = histogram.tolist(), []
    left[0] = len(lengths)
    for (a, b, c), count in zip(filling[order].tolist(), np.ceil(counts[order]).tolist(), strict=True):
        while count > 0 and left[a] and left[b] and left[c]:
            left[a], count = left[a] - 1, count - 1
            left[b] -= 1
            left[c] -= 1
            if left[b] < 0 or left[c] < 0:  # a length that the combination holds twice has run out
                left[a] += 1
                left[b] += 1
                left[c] += 1
                break
            used.append((a, b, c))
    return np.array(used, np.int64).reshape(-1, 3)


def pack(lengths: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Sequence, document, start in the document and length of each piece, in the order of the sequences.

    Every sequence is full but for the last ones, whose sizes are falling powers of two.  ``lengths`` are at least 1.
    """
    whole, rest = np.divmod(lengths, window)
    docs = np.repeat(np.arange(len(lengths)), whole)
    begins = window * (np.arange(len(docs)) - np.repeat(np.cumsum(whole) - whole, whole))
    parts = [(np.arange(len(docs)), docs, begins, np.full(len(docs), window))]
    count = len(docs)

    slots = filled_by_whole(rest, window)
    by_length = np.argsort(rest, kind="stable")
    first = np.searchsorted(rest[by_length], np.arange(window + 1))
    at = np.flatnonzero(slots.ravel())
    at = at[np.argsort(slots.ravel()[at], kind="stable")]  # places by the length they take
    wanted = slots.ravel()[at]
    docs = by_length[first[wanted] + np.arange(len(at)) - np.searchsorted(wanted, wanted)]
    parts.append((count + at // 3, docs, lengths[docs] - wanted, wanted))
    count += len(slots)

    rest[docs] = 0
    docs = by_length[rest[by_length] > 0][::-1]  # left over, longest first
    ends = np.cumsum(rest[docs])
    total = int(rest.sum())
    tail = [1 << bit for bit in reversed(range(window.bit_length())) if total % window >> bit & 1]
    full = np.cumsum([window] * (total // window) + tail, dtype=np.int64)
    cuts = np.union1d(ends, full)
    sizes = np.diff(cuts, prepend=0)
    owner = np.searchsorted(ends, cuts)
    parts.append((count + np.searchsorted(full, cuts), docs[owner], lengths[docs[owner]] - ends[owner] + cuts - sizes, sizes))
    sequence, *others = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(sequence, kind="stable")
    return sequence[order], *(x[order] for x in others)


def _packed(held: list[tuple[int | None, bytes]], window: int, number: int) -> Iterator[pa.RecordBatch]:
    """The sequences of one block, numbered from ``number`` on."""
    lengths = np.array([len(ids) // 4 for _, ids in held], np.int64)
    sequence, doc, start, length = pack(lengths, window)
    bounds = np.append(np.flatnonzero(np.diff(sequence, prepend=-1)), len(sequence))
    doc_ids = pa.array([doc_id for doc_id, _ in held], pa.int64())
    for low in range(0, len(bounds) - 1, BATCH):
        edges = bounds[low:low + BATCH + 1]
        part = slice(edges[0], edges[-1])
        raw = [held[d][1][4 * s:4 * (s + n)] for d, s, n in zip(doc[part].tolist(), start[part].tolist(), length[part].tolist(), strict=True)]
        edges = edges - edges[0]
        pieces = pa.StructArray.from_arrays([doc_ids.take(pa.array(doc[part])), *map(pa.array, (start[part], length[part], lengths[doc[part]]))],
                                            fields=list(PIECES.value_type))
        yield pa.RecordBatch.from_arrays(
            [pa.array(number + low + np.arange(len(edges) - 1)), pa.array([b"".join(raw[a:b]) for a, b in zip(edges, edges[1:], strict=False)], pa.binary()),
             pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pieces)], names=["sequence_id", "ids", "pieces"])


def _sequences(name: str, end: int, window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, closing = byte_level_encoder(name), np.array([end], "<u4").tobytes()
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for doc_ids, texts in portions(batches):
            held += [(doc_id, ids + closing) for doc_id, ids in zip(doc_ids, encode(texts), strict=True)]
            size += sum(len(ids) // 4 for _, ids in held[-len(texts):])
            if size >= BLOCK_IDS:
                for packed in _packed(held, window, number):
                    yield packed
                    number = packed.column(0)[-1].as_py() + 1
                held, size = [], 0
        if held:
            yield from _packed(held, window, number)
    return run


def pack_sequences(docs: DataFrame, tokenizer: str, window: int = 2048, end: int = 1) -> DataFrame:
    """Training sequences of at most ``window`` ids: sequence_id, ids (little-endian unsigned 32-bit) and the pieces of documents in them, in order.

    ``docs`` has doc_id and text; other columns are ignored.  ``tokenizer`` is a byte-level file of the tokenizers library, sent to all executors.  Each document ends with the
    id ``end``, so a null or empty text is that id alone.  Rows are documents of their own also where they share a doc_id or have none.  A sequence is
    full, or as long as a smaller power of two (at the end of a block); an empty table gives none.  A piece tells its doc_id, its start and length in ids, and the ids of its whole document.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_sequences(tokenizer.rsplit("/", 1)[-1], end, window), SCHEMA))


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece with its offset in the sequence and the crc32 of its ids."""
    sizes = F.transform("pieces", lambda piece: piece["length"])
    pieces = F.transform("pieces", lambda piece, i: F.struct(
        piece["doc_id"].alias("doc_id"), piece["start"].alias("start"), piece["length"].alias("length"), piece["doc_tokens"].alias("doc_tokens"),
        F.aggregate(F.slice(sizes, 1, i), F.lit(0).cast("long"), lambda total, n: total + n).alias("offset")))
    placed = sequences.select("sequence_id", "ids", pieces.alias("pieces"))
    cut = F.transform("pieces", lambda p: F.struct(
        p["doc_id"].alias("doc_id"), p["start"].alias("start"), p["length"].alias("length"),
        F.crc32(F.substring("ids", (4 * p["offset"] + 1).cast("int"), (4 * p["length"]).cast("int"))).alias("ids_crc32"),
        p["doc_tokens"].alias("doc_tokens"), F.col("sequence_id"), p["offset"].alias("offset")))
    return placed.select(F.inline(cut))


def packing_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return sequence_pieces(pack_sequences(spark.read.parquet(f"{root}/documents.parquet"), tokenizer))
