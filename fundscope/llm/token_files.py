"""Token ids of a corpus in compressed binary shards that can be read from any position.

Each shard holds the ids of consecutive documents as a small grammar (Re-Pair): frequent pairs of ids are replaced by new
symbols, again and again, and the shard keeps the pair and the number of ids behind each symbol.  Summing these numbers finds any id without
expanding what lies before.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundscope.llm.known_words import KnownWords, marks_apart, portions
from fundscope.session import checkpoint_dir

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Ids of a shard, at least one document.
SHARD_IDS = 1 << 20
#: Times that pairs are counted and replaced, and pairs replaced each time.
ROUNDS, PAIRS = 4, 4_000
#: Words beyond ASCII that are encoded as one text.
TOGETHER = 256
END = 2
SCHEMA = ("partition int, shard int, doc_ids array<long>, lengths array<long>, vocabulary int, sequence binary, "
          "rules binary, rule_lengths binary")


def compress(ids: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, rules and rule lengths.  Symbol ``vocabulary + k`` stands for the two symbols of rule k.

    Pairs with the end id stay, so that no symbol crosses from one document into the next.
    """
    symbols, rules, lengths = ids.astype(np.uint32), np.zeros((0, 2), np.uint32), np.ones(vocabulary, np.uint32)
    for _ in range(ROUNDS):
        left, right = symbols[:-1], symbols[1:]
        slot = (left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)) >> np.uint32(12)
        count = np.bincount(slot, minlength=1 << 20)
        slots = np.cumsum(np.bincount(count)[::-1])[::-1]  # with at least that count
        least = max(4, np.flatnonzero(slots >= PAIRS)[-1])
        at = np.flatnonzero((count[slot] >= least) & (left != END) & (right != END))
        pairs, which, found = np.unique(left[at].astype(np.uint64) << np.uint64(32) | right[at], return_inverse=True, return_counts=True)
        best = np.argsort(-found, kind="stable")[:PAIRS]
        best = np.sort(best[found[best] >= 4])
        if not len(best):
            break
        symbol = np.zeros(len(pairs), np.uint32)
        symbol[best] = len(lengths) + np.arange(len(best))
        at, new = at[symbol[which] > 0], symbol[which][symbol[which] > 0]
        run = np.flatnonzero(np.diff(at, prepend=-2) > 1)  # overlapping pairs: every other one, from the left
        even = (np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0
        at, new = at[even], new[even]
        pair = np.stack([pairs[best] >> np.uint64(32), pairs[best] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        rules, lengths = np.concatenate([rules, pair]), np.append(lengths, lengths[pair].sum(axis=1, dtype=np.uint32))
        symbols = symbols.copy()
        symbols[at] = new
        symbols = np.delete(symbols, at + 1)
    return symbols, rules, lengths[vocabulary:]


def expand(symbols: np.ndarray, rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while (ruled := symbols >= vocabulary).any():
        out = np.repeat(symbols, 1 + ruled)
        at = np.flatnonzero(ruled)
        at += np.arange(len(at))
        pair = rules[symbols[ruled] - vocabulary]
        out[at], out[at + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def read_range(shard: dict, begin: int, end: int) -> np.ndarray:
    """Ids ``begin`` to ``end`` of a shard (a row of its file as a dict); only symbols that reach into the range are expanded."""
    symbols, rules, vocabulary = _stored(shard["sequence"]), np.frombuffer(shard["rules"], "<u4").reshape(-1, 2), shard["vocabulary"]
    lengths = np.append(np.ones(vocabulary, np.int64), np.frombuffer(shard["rule_lengths"], "<u4"))[symbols]
    ends = np.cumsum(lengths)
    first, last = np.searchsorted(ends, begin, "right"), np.searchsorted(ends, end)
    skipped = begin - (ends[first] - lengths[first] if first < len(ends) else begin)
    return expand(symbols[first:last + 1], rules, vocabulary)[skipped:skipped + max(0, end - begin)]


def _packed_symbols(symbols: np.ndarray) -> bytes:
    """Two bytes a symbol where that is enough, else four; the first byte tells which."""
    size = 2 if symbols.max(initial=0) < 1 << 16 else 4
    return bytes([size]) + symbols.astype(f"<u{size}").tobytes()


def _stored(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, f"<u{raw[0]}", offset=1).astype(np.uint32)


@cache
def _tokenizer(name: str) -> tuple[Tokenizer, KnownWords]:
    """The tokenizer and the ids of words seen so far."""
    from tokenizers import Tokenizer
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    vocabulary, word_end = tokenizer.get_vocab(), getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    widths = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)  # characters behind each id
    for token, number in vocabulary.items():
        widths[number] = len(token.removesuffix(word_end))

    def encode(words: list[bytes]) -> list[bytes]:
        """ASCII words need no look at how they are normalised, and a word that can't be told apart costs only those beside it."""
        words.sort(key=bytes.isascii)
        plain = sum(map(bytes.isascii, words))
        bounds = [*range(0, len(words) - plain, TOGETHER), *range(len(words) - plain, len(words), 16 * TOGETHER), len(words)]
        return [ids for begin, end in zip(bounds, bounds[1:], strict=False) for ids in encode_words(tokenizer, widths, words[begin:end])]
    return tokenizer, KnownWords(encode, marks_apart(tokenizer))


def encode_words(tokenizer, widths: np.ndarray, words: list[bytes]) -> list[bytes]:
    """Ids of each word.

    The words are encoded as one text and told apart by the characters behind their ids: as many as the word has bytes once it is
    normalised.  Should an end not fall between two ids, they are encoded one by one.
    """
    text = b" ".join(words).decode("utf-8", "replace")
    normal = words if text.isascii() or not tokenizer.normalizer else tokenizer.normalizer.normalize_str(text).encode().split(b" ")
    raw = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
    reached, ends = np.cumsum(widths[raw]), np.cumsum(list(map(len, normal)))
    if len(normal) == len(words) and len(raw) and reached[-1] == ends[-1]:
        cuts = np.searchsorted(reached, ends)
        if (reached[cuts] == ends).all():
            cuts, raw = (4 * cuts + 4).tolist(), raw.tobytes()
            return [raw[begin:end] for begin, end in zip([0, *cuts], cuts, strict=False)]
    return [np.array(x.ids, "<u4").tobytes()
            for x in tokenizer.encode_batch_fast([word.decode("utf-8", "replace") for word in words], add_special_tokens=False)]


def _encode(name: str, text: str, by_word: bool) -> bytes:
    return _encode_all(name, [text], by_word)[0]


def _encode_all(name: str, texts: list[str], by_word: bool) -> list[bytes]:
    tokenizer, words = _tokenizer(name)
    if not by_word:
        return [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    return words.ids([text.encode("utf-8", "surrogatepass").split() for text in texts])


def _shards(name: str, by_word: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = max(_tokenizer(name)[0].get_vocab_size(), END + 1)
        partition, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def shard() -> pa.RecordBatch:
            doc_ids, ids = zip(*held, strict=True)
            symbols, rules, lengths = compress(np.frombuffer(b"".join(ids), "<u4"), vocabulary)
            row = {"partition": partition, "shard": number, "doc_ids": list(doc_ids), "lengths": [len(x) // 4 for x in ids], "vocabulary": vocabulary,
                   "sequence": _packed_symbols(symbols), "rules": rules.astype("<u4").tobytes(), "rule_lengths": lengths.astype("<u4").tobytes()}
            kinds = pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.binary(), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row.values(), kinds, strict=True)], names=list(row))

        end = np.array([END], "<u4").tobytes()
        for doc_ids, texts in portions(batches):
            for doc_id, encoded in zip(doc_ids, _encode_all(name, texts, by_word), strict=True):
                held.append((doc_id, encoded + end))
                size += len(held[-1][1]) // 4
                if size >= SHARD_IDS:
                    yield shard()
                    number, held, size = number + 1, [], 0
        if held:
            yield shard()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, by_word: bool = True) -> None:
    """Encode whole documents in ascending doc_id order and write their shards to the new folder ``path``.

    ``docs`` has doc_id and text; other columns are ignored.  ``tokenizer`` is a file of the tokenizers library, sent to all executors.  Each document ends with id 2.
    ``by_word`` encodes each distinct word once; it is for tokenizers that drop white space, whose ids don't depend on neighbouring words.  Null texts are empty.  A null doc_id
    comes first; rows that share a doc_id follow each other by text.  An empty table leaves a folder without shards.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_shards(tokenizer.rsplit("/", 1)[-1], by_word), SCHEMA).write.parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            ids = expand(_stored(shard["sequence"]), np.frombuffer(shard["rules"], "<u4").reshape(-1, 2), shard["vocabulary"]).astype("<u4")
            ends = np.cumsum(shard["lengths"])
            starts = ends - shard["lengths"]
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
            n = len(ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard["partition"]] * n, pa.int32()), pa.array([shard["shard"]] * n, pa.int32()), pa.array(shard["doc_ids"], pa.int64()),
                 pa.array(starts), pa.array(shard["lengths"], pa.int64()), pa.array(crc, pa.int64())],
                names=["partition", "shard", "doc_id", "start", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of each document, from the files' ids."""
    files = spark.read.parquet(path)
    sizes = files.select("partition", "shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda x, y: x + y).alias("ids"))
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy("partition").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    partitions = sizes.groupBy("partition").agg(F.sum("ids").alias("ids")).select("partition", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    offsets = (sizes.withColumn("ahead", F.coalesce(F.sum("ids").over(ahead), F.lit(0))).join(partitions, "partition")
               .select("partition", "shard", (F.col("base") + F.col("ahead")).alias("offset")))
    found = files.mapInArrow(_documents, "partition int, shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(offsets, ["partition", "shard"]).select("doc_id", (F.col("offset") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def encode_corpus(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the token files of ``docs`` to a new folder under the checkpoint folder and return their index."""
    path = f"{checkpoint_dir(docs.sparkSession).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    write_token_files(docs, path, tokenizer)
    return token_index(docs.sparkSession, path)


def token_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's ids in the token files."""
    return encode_corpus(spark.read.parquet(f"{root}/documents.parquet"), default_tokenizer())


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
