"""Benchmark passages in a training corpus, by a distributed positional inverted index.

The index is cut by documents into segments.  A segment stores, for each term that the benchmark uses, the places where its documents hold
it.  A passage is looked up from its rarest terms: their lists, shifted by the terms' places in the passage, are the
candidate starts, and the other terms' lists must agree with them.

Benchmarks are query sets: they are taken in blocks of bounded size, each of which is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.llm.packing import CHUNK
from fundscope.operators.materialize import materialize

#: Characters of the benchmark in a block, at least one item.
BLOCK_CHARS = 4_000_000
#: Lower-cases A-Z; all that is neither a letter or digit of ASCII nor beyond ASCII separates terms.
TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
SEGMENT = "doc_id binary, text_key binary, length binary, term binary, place binary"
SPAN = "doc_id long, text_key long, item_id long, begin long, finish long, matched int"


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERMS).split()


def _segments(vocabulary: dict[bytes, int]) -> Callable:
    """Index segments: lengths of the documents, and places by term.  Documents follow each other with one place between."""
    from xxhash import xxh3_64_intdigest

    def segment(held: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        ids, text_keys, found = zip(*held, strict=True)
        gap = np.array([-1], np.int32)
        term = np.concatenate([x for own in found for x in (own, gap)])
        place = np.flatnonzero(term >= 0).astype(np.uint32)
        term = term[place]
        order = np.argsort(term, kind="stable")
        values = np.array(ids, np.int64), np.array(text_keys, np.uint64), np.array([len(x) for x in found], np.int64), term[order], place[order]
        return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in values], names=["doc_id", "text_key", "length", "term", "place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                text = text.as_py()
                own = terms(text)
                held.append((doc_id, xxh3_64_intdigest((text or "").encode("utf-8", "surrogatepass")), np.fromiter((vocabulary.get(x, -2) for x in own), np.int32, len(own))))
                size += len(own) + 1
                if size >= CHUNK:
                    yield segment(held)
                    held, size = [], 0
        if held:
            yield segment(held)
    return run


def _columns(batch: pa.RecordBatch, *names: str) -> Iterator[list[np.ndarray]]:
    kinds = {"doc_id": np.int64, "text_key": np.int64, "length": np.int64, "term": np.int32, "place": np.uint32}
    for row in zip(*(batch.column(x) for x in names), strict=True):
        yield [np.frombuffer(x.as_py(), kinds[name]) for x, name in zip(row, names, strict=True)]


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for values in _columns(batch, "doc_id", "text_key", "length"):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in values], names=["doc_id", "text_key", "n_words"])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (term,) in _columns(batch, "term"):
            found, count = np.unique(term, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(count)], names=["term", "places"])


def _search(passages: dict[int, np.ndarray], owners: dict[int, list[np.ndarray]], frequency: np.ndarray, allowed: int) -> Callable:
    """Spans where a passage occurs with at most ``allowed`` other terms in place of its own.

    If ``allowed`` terms differ, one of the ``allowed + 1`` rarest does not, so that their lists hold all candidates.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_key, length, term, place in _columns(batch, "doc_id", "text_key", "length", "term", "place"):
                first = np.cumsum(length + 1) - length - 1
                at = np.full(int(length.sum()) + len(length), -1, np.int32)
                at[place] = term
                lists = np.searchsorted(term, np.arange(len(frequency) + 1))
                for n, table in passages.items():
                    rarest = np.argsort(frequency[table], axis=1, kind="stable")
                    differ = allowed if n > 2 * allowed else 0
                    found = []
                    for k in range(differ + 1):
                        offset = rarest[:, k]
                        own = table[np.arange(len(table)), offset]
                        count = lists[own + 1] - lists[own]
                        passage = np.repeat(np.arange(len(table)), count)
                        start = place[np.arange(len(passage)) - np.repeat(np.cumsum(count) - count - lists[own], count)].astype(np.int64) - offset[passage]
                        inside = (start >= 0) & (start + n <= len(at))
                        passage, start = passage[inside], start[inside]
                        missed = np.zeros(len(start), np.int8)
                        for j in range(n):  # the next rarest term first; starts with too many other terms go at once
                            column = rarest[passage, j]
                            missed += at[start + column] != table[passage, column]
                            keep = missed <= differ
                            passage, start, missed = passage[keep], start[keep], missed[keep]
                        found.append(np.stack([passage, start, n - missed], axis=1))
                    passage, start, matched = np.unique(np.concatenate(found), axis=0).T
                    doc = np.searchsorted(first, start, "right") - 1
                    inside = start + n <= first[doc] + length[doc]
                    passage, start, matched, doc = passage[inside], start[inside], matched[inside], doc[inside]
                    items = [owners[n][p] for p in passage]
                    each = np.repeat(np.arange(len(passage)), [len(x) for x in items])
                    if len(each):
                        begin = (start - first[doc])[each]
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                            doc_id[doc][each], text_key[doc][each], np.concatenate(items), begin, begin + n, matched[each].astype(np.int32))],
                            names=["doc_id", "text_key", "item_id", "begin", "finish", "matched"])
    return run


def _passages(items: list[tuple[int, list[bytes]]], vocabulary: dict[bytes, int], window: int) -> tuple[dict[int, np.ndarray], dict[int, list[np.ndarray]]]:
    """Distinct windows of the items by length, and the items that hold each."""
    held: dict[int, dict[tuple[int, ...], set[int]]] = {}
    for item, found in items:
        coded, n = [vocabulary[x] for x in found], min(window, len(found))
        for i in range(len(coded) - n + 1):
            held.setdefault(n, {}).setdefault(tuple(coded[i:i + n]), set()).add(item)
    return ({n: np.array(list(x), np.int32) for n, x in held.items()}, {n: [np.array(sorted(y), np.int64) for y in x.values()] for n, x in held.items()})


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    held, size = [], 0
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct().toLocalIterator():
        if found := terms(row.text):
            held.append((row.item_id, found))
            size += len(row.text)
        if size >= BLOCK_CHARS:
            yield held
            held, size = [], 0
    yield held


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, allowed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Where documents hold ``window`` consecutive terms of a benchmark item; an item of fewer terms is looked for whole.

    With ``allowed``, windows in which up to that many terms differ are found too (proximity matches; ``matched`` counts the terms that
    agree), except in windows of no more than twice as many terms.  ``docs`` has doc_id and text, ``benchmark`` item_id and
    text; other columns are ignored.  Returns two tables: doc_id, text_key and n_words of each document, and spans: doc_id, text_key, item_id, begin, finish
    (numbers of the first term and of that after the last) and matched.  text_key tells rows apart that share a doc_id.  A null text has no
    terms; null ids of documents become the smallest number; items without id or terms are passed over.
    """
    from fundscope.llm.packing import NO_ID
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    lengths, spans = None, None
    for items in _blocks(benchmark):
        vocabulary = {x: i for i, x in enumerate(dict.fromkeys(x for _, found in items for x in found))}
        index = materialize(docs.mapInArrow(_segments(vocabulary), SEGMENT))
        lengths = lengths or index.mapInArrow(_lengths, "doc_id long, text_key long, n_words long")
        frequency = np.zeros(len(vocabulary), np.int64)
        for row in index.mapInArrow(_frequencies, "term int, places long").groupBy("term").agg(F.sum("places").alias("places")).toLocalIterator():
            frequency[row.term] = row.places
        found = index.mapInArrow(_search(*_passages(items, vocabulary, window), frequency, allowed), SPAN)
        spans = found if spans is None else spans.union(found)
    return lengths, spans


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """For each document: doc_id, n_words, n_hit (terms inside benchmark windows) and items (ids of the items they are from).

    See ``find_passages``.  Rows that are repeated in full give one row.
    """
    from fundscope.llm.packing import NO_ID
    lengths, spans = find_passages(docs, benchmark, window)
    keys = ["doc_id", "text_key"]
    so_far = Window.partitionBy(*keys).orderBy("begin", "finish").rowsBetween(Window.unboundedPreceding, -1)
    hits = (spans.groupBy(*keys, "begin", "finish").agg(F.lit(1)).withColumn("seen", F.coalesce(F.max("finish").over(so_far), F.lit(0)))
            .groupBy(*keys).agg(F.sum(F.greatest(F.col("finish") - F.greatest("begin", "seen"), F.lit(0))).alias("n_hit")))
    items = spans.groupBy(*keys).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    found = lengths.distinct().join(hits, keys, "left").join(items, keys, "left")
    return found.select(F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items, and which items these are."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
