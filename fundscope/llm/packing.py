"""Words, word-sequence keys and packed rows shared by the jobs that compare passages between documents.

A corpus has far more word positions than Spark should carry as rows of their own.  Jobs that shuffle a value per
position therefore pack the values of many documents that go to the same part into one row of binary columns.
The number of parts follows ``spark.sql.shuffle.partitions``, so a part keeps its size while the input grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

#: Odd multiplier of the polynomial keys of word sequences (arithmetic modulo 2**64).
MULTIPLIER = 0x9E3779B97F4A7C15
#: Positions that a task gathers before it sends packed rows on.
CHUNK = 1 << 20
#: Stands for a null id inside packed columns.
NO_ID = -(1 << 63)


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """The text's words: runs of anything but space, tab, line feed, vertical tab, form feed and carriage return."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()  # on bytes, lower() changes A-Z only


def word_keys(text: str | None, lower: bool = False) -> np.ndarray:
    """A 64-bit key for each word of the text."""
    found = words(text, lower)
    return np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))


def sequence_keys(keys: np.ndarray, n: int) -> np.ndarray:
    """A key for each run of ``n`` consecutive words, by its first word; empty if there are fewer words."""
    if len(keys) < n:
        return keys[:0]
    out, size = keys, 1
    for bit in bin(n)[3:]:
        out, size = out[:-size] * np.uint64(pow(MULTIPLIER, size, 1 << 64)) + out[size:], 2 * size
        if bit == "1":
            out, size = out[:-1] * np.uint64(MULTIPLIER) + keys[size:], size + 1
    return out


def part_count(spark: SparkSession) -> int:
    """Parts for packed rows: about two a shuffle partition, and odd, so that regular ids spread over all of them."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions")) + 1


def packed(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with the part's values of every column as bytes."""
    small = part.astype(np.uint16 if len(part) == 0 or part.max() < 1 << 16 else np.int32)
    order = np.argsort(small, kind="stable")
    parts, starts = np.unique(small[order], return_index=True)
    bounds = np.append(starts, len(part))
    out = [pa.array(parts.astype(np.int32))]
    for values in columns.values():
        values = np.ascontiguousarray(values[order])
        offsets = (bounds * values.itemsize).astype(np.int32)
        out.append(pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]))
    return pa.RecordBatch.from_arrays(out, names=["part", *columns])


def unpacked(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    """All values of a packed column."""
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype)


class Packer:
    """Gathers equally long columns of values and gives packed rows whenever a chunk is full."""

    def __init__(self, *names: str):
        self.names, self.held, self.size = names, [], 0

    def add(self, part: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(part):
            self.held.append((part, *columns))
            self.size += len(part)
        if self.size >= CHUNK:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.held:
            part, *columns = map(np.concatenate, zip(*self.held, strict=True))
            self.held, self.size = [], 0
            yield packed(part, **dict(zip(self.names, columns, strict=True)))


def in_id_order(documents: pa.Table) -> Iterator[tuple[int, str | None, int]]:
    """Row number, text and ``base`` of each document, by id.

    Rows that share an id follow each other in the order of their texts, as parts of one document; ``base`` counts
    the bytes of the parts before, so that ``base`` plus a word's number is unique within the id.
    """
    ids, texts = documents.column("doc_id").to_numpy(), documents.column("text")
    order = np.argsort(ids, kind="stable")
    if len(ids) > 1 and (np.diff(ids[order]) == 0).any():
        order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i].as_py() or ""))
    base, last = 0, None
    for i in order:
        text = texts[int(i)].as_py()
        base = base if ids[i] == last else 0
        yield int(i), text, base
        base, last = base + len(text or "") + 1, ids[i]
