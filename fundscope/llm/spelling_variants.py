"""Group the spellings of a word: which rare words are a frequent word with one character too many, missing or replaced.

Words with one error between them agree in the first or the second half of each.  The search therefore matches one half exactly
and goes on through the other half, allowing one error.  It runs on a pair of FM-indexes over the vocabulary, each word closed by
a delimiter: one of the words, matched from their ends, and one of the reversed words, matched from their beginnings.  A step
narrows a range of suffix ranks, so it costs the same however many words share the matched part.

Words are sent to the parts of the index by their exact half.  A half that very many words share is split over several parts, each of which is asked for all of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.operators.materialize import materialize

#: A-Z in lower case, other letters up to ÿ as they are, and a space for every other byte of Latin-1 text.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
#: Distinct words that a task counts before it sends them on.
COUNTED = 1_000_000
#: Words of one part of the index.
PART_WORDS = 200_000


def letter_runs(text: str | None) -> list[bytes]:
    """Maximal runs of A-Z, a-z and À to ÿ as Latin-1, with A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def _counts(least: int):
    def sent(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([word.decode("latin-1") for word in counts], pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update([word for word in letter_runs(text.as_py()) if len(word) >= least])
                if len(counts) >= COUNTED:
                    yield sent(counts)
                    counts.clear()
        yield sent(counts)
    return run


def vocabulary(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """word and n (its occurrences in all texts) of the words with at least that length and number of occurrences."""
    return (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_counts(min_length), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class SuffixRanks:
    """FM-index of words that each end with a delimiter (0).

    A range ``low`` to ``high`` of suffix ranks stands for the places where the part matched so far begins.
    """

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        self.size, self.count = len(text), len(words)
        ends = np.flatnonzero(text == 0)
        rank = text.astype(np.int64) + self.count
        rank[ends] = np.arange(self.count)  # delimiters differ, so that no two suffixes are equal
        width, scale = 1, max(self.size, self.count + 256)
        while True:  # order by twice as many characters each time
            key = rank * scale + np.roll(rank, -width)
            order = np.argsort(key, kind="stable")
            key = key[order]
            rank[order] = np.cumsum(np.append(0, key[1:] != key[:-1]))
            if rank[order[-1]] == self.size - 1:
                break
            width *= 2
        self.before = text[order - 1]  # the character before each suffix
        places = np.argsort(self.before, kind="stable")
        self.places = self.before[places].astype(np.int64) * self.size + places
        self.words = np.searchsorted(ends, order[places[:self.count]])  # suffixes that are whole words
        self.alphabet = np.unique(text)[1:]

    def extend(self, which: np.ndarray, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ranges of the matched parts with ``symbol`` put before them; empty ones are left out."""
        base = symbol.astype(np.int64) * self.size
        low, high = np.searchsorted(self.places, base + low), np.searchsorted(self.places, base + high)
        found = high > low
        return which[found], low[found], high[found], symbol[found]

    def branch(self, which: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ranges with any one character put before them."""
        width = high - low
        narrow = np.flatnonzero(width <= len(self.alphabet))  # look at the characters there; elsewhere try all
        row = np.repeat(narrow, width[narrow])
        place = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(width[narrow]) - width[narrow], width[narrow])
        row, symbol = np.divmod(np.unique(row * 256 + self.before[place]), 256)
        wide = np.flatnonzero(width > len(self.alphabet))
        row = np.concatenate([row[symbol > 0], np.repeat(wide, len(self.alphabet))])
        symbol = np.concatenate([symbol[symbol > 0], np.tile(self.alphabet, len(wide))])
        return self.extend(which[row], low[row], high[row], symbol)

    def whole_words(self, which: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word, if any, that begins with the matched part; its end was matched first."""
        first, last = np.searchsorted(self.places, low), np.searchsorted(self.places, high)
        return which[last > first], self.words[first[last > first]]


def one_error_away(queries: list[bytes], exact: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Pairs (query, word) that differ by one character within the query's first part; its last ``exact`` characters match."""
    index = SuffixRanks(words)
    text, lengths = np.frombuffer(b"".join(queries), np.uint8), np.array(list(map(len, queries)))
    ends = np.cumsum(lengths)
    same = np.arange(len(queries)), np.zeros(len(queries), np.int64), np.full(len(queries), index.count)
    wrong = tuple(x[:0] for x in same)  # one error already
    found = []

    def split(ranges: tuple, chosen: np.ndarray) -> tuple[tuple, tuple]:
        return tuple(x[chosen] for x in ranges), tuple(x[~chosen] for x in ranges)

    for matched in range(lengths.max(initial=0) + 1):
        finished, same = split(same, lengths[same[0]] == matched)
        closed, wrong = split(wrong, lengths[wrong[0]] == matched)
        found += [index.whole_words(*closed), index.whole_words(*index.branch(*finished)[:3])]
        if not len(same[0]) and not len(wrong[0]):
            break
        free, _ = split(same, exact[same[0]] <= matched)
        *more, symbol = index.branch(*free)
        replaced, _ = split(tuple(more), symbol != text[ends[more[0]] - 1 - matched])
        wrong = tuple(map(np.concatenate, zip(wrong, more, strict=True)))  # one too many: the query's own character comes next
        wrong = index.extend(*wrong, text[ends[wrong[0]] - 1 - matched])[:3]
        wrong = tuple(map(np.concatenate, zip(wrong, replaced, free, strict=True)))  # free: the query's character is missing
        same = index.extend(*same, text[ends[same[0]] - 1 - matched])[:3]
    return np.unique(np.stack(list(map(np.concatenate, zip(*found, strict=True))), axis=1), axis=0)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    for backwards in (False, True) if rows else ():
        side = rows.filter(pc.equal(rows.column("backwards"), backwards))
        counts = dict(zip(side.column("word").to_pylist(), side.column("n").to_pylist(), strict=True))
        words = sorted(set(side.filter(side.column("held")).column("word").to_pylist()))
        queries = sorted(set(side.filter(side.column("asked")).column("word").to_pylist()))
        if words and queries:
            turned = [[word.encode("latin-1")[::-1 if backwards else 1] for word in x] for x in (queries, words)]
            exact = np.array([len(word) // 2 if backwards else len(word) - len(word) // 2 for word in queries])
            asked, near = one_error_away(turned[0], exact, turned[1]).T
            near = pa.array(words, pa.string()).take(pa.array(near))
            yield pa.RecordBatch.from_arrays([pa.array(queries, pa.string()).take(pa.array(asked)), near, pa.array([counts[x] for x in near.to_pylist()], pa.int64())],
                                             names=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """word, near, near_n: every two words that differ by one inserted, deleted or replaced character, both ways round.

    ``words`` has distinct words of at least two letters (those of ``letter_runs``) and their n.
    """
    def half(backwards: bool, shorter: Column) -> Column:
        """Of the half that a query matches exactly: for a word to be found, both lengths that queries may have there."""
        size = F.length("word")
        exact = F.floor(size / 2) if backwards else size - F.floor(size / 2)
        length = F.floor((size - 1) / 2 if backwards else size / 2) + shorter
        part = F.substring("word", F.lit(1), length) if backwards else F.substring("word", size - length + 1, length)
        return F.struct(F.lit(backwards).alias("backwards"), part.alias("half"), (length == exact).alias("asked"))

    halves = F.array(*(half(backwards, F.lit(longer)) for backwards in (False, True) for longer in (0, 1)))
    rows = words.select("word", "n", F.inline(halves))
    # at most 4 / PART_WORDS of the vocabulary's size
    common = rows.groupBy("backwards", "half").count().where(F.col("count") > PART_WORDS).select(
        "backwards", "half", F.ceil(F.col("count") / PART_WORDS).cast("int").alias("parts"))
    rows = rows.join(F.broadcast(common), ["backwards", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    rows = (rows.withColumn("own", own).withColumn("share", F.explode(F.when(F.col("asked"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("own"))))
            .select("word", "n", "backwards", "half", "share", "asked", (F.col("share") == F.col("own")).alias("held")))
    parts = max(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * words.count() // PART_WORDS)
    return (rows.repartition(parts, "half", "share").drop("half", "share")
            .mapInArrow(_search, "word string, near string, near_n long").distinct())


def spelling_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word.

    The form is the most frequent near word (the first in code-point order among equals) if it occurs at least ``ratio`` times as often,
    else null; the root is reached by following forms to the last.  An empty vocabulary gives no rows.
    """
    words = materialize(words)
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    fits = -F.col("best.less") >= ratio * F.col("n")
    words = materialize(words.join(near, "word", "left").select(
        "word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(fits, -F.col("best.less")).alias("form_n")))
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps followed; a step multiplies n, so there are few
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return words.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_groups(docs: DataFrame) -> DataFrame:
    """Forms and roots of all words of at least 6 letters that occur 5 times or more in the texts of ``docs``.

    Only the column text is read.  Null and empty texts have no words; repeated rows count each time.
    """
    return spelling_forms(vocabulary(docs))
