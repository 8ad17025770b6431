"""Ids of words, with those of each distinct word remembered by the task.

Many new words are known ones with other punctuation behind them.  Tokenizers that always begin a new token there give the ids of the letters and then
those of the punctuation, so only letters and punctuation not seen before are encoded.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, chain

import pyarrow as pa

#: Words whose ids a task remembers before it forgets those that have not come again since as many others were new.
REMEMBERED = 1_000_000
#: Characters encoded at a time.
ENCODED_CHARS = 1 << 20
#: Letters that every version of Unicode knows end here.
LONG_KNOWN = "ɐ"


def marks_apart(tokenizer) -> bytes:
    """The punctuation that ``tokenizer`` always tells from a letter before it; none that its added tokens hold."""
    if not (cutter := tokenizer.pre_tokenizer):
        return b""
    added = "".join(token.content for token in tokenizer.get_added_tokens_decoder().values())

    def tokens(text: str) -> list[str]:
        return [token for token, _ in cutter.pre_tokenize_str(text)]
    return "".join(mark for mark in string.punctuation if mark not in added and tokens(f"a{mark}") == [*tokens("a"), *tokens(mark)]).encode()


def letters_before(word: bytes, marks: bytes) -> int:
    """Length of ``word`` without the ``marks`` at its end; 0 if there are none or no letter comes before them."""
    end = len(word.rstrip(marks))
    if not 0 < end < len(word):
        return 0
    if word[end - 1] < 128:
        return end if word[end - 1:end].isalpha() else 0
    letter = word[end - 2:end].decode("utf-8", "replace").lower()  # in lower case some end in an accent, which goes with the marks
    return end if letter.isalpha() and letter < LONG_KNOWN else 0


class KnownWords:
    """Ids (little-endian unsigned 32-bit) of texts that are given as words.

    ``encode`` returns the ids of each of some words.  ``marks`` at the end of a word are looked up on their own, with ``lead`` before them.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]], marks: bytes, lead: bytes = b""):
        self.encode, self.marks, self.lead = encode, marks, lead
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _learn(self, new: set[bytes]) -> None:
        known, older = self.known, self.older
        if older:
            known.update([(word, older[word]) for word in new if word in older])
            new = new.difference(known)
        whole, parts = set(), []
        for word in new:
            if end := letters_before(word, self.marks):
                parts.append((word, word[:end], self.lead + word[end:]))
            else:
                whole.add(word)
        whole.update(chain.from_iterable(part[1:] for part in parts))
        if fresh := list(whole.difference(known)):
            known.update(zip(fresh, self.encode(fresh), strict=True))
        known.update([(word, known[stem] + known[tail]) for word, stem, tail in parts])

    def ids(self, texts: list[list[bytes]]) -> list[bytes]:
        """The ids of each text's words one after another."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        words = list(chain.from_iterable(texts))
        found = list(map(self.known.get, words))
        if missing := [i for i, ids in enumerate(found) if ids is None]:
            self._learn({words[i] for i in missing})
            for i in missing:
                found[i] = self.known[words[i]]
        ends = [0, *accumulate(map(len, texts))]
        return [b"".join(found[begin:end]) for begin, end in zip(ends, ends[1:], strict=False)]


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """Ids and texts of as many documents as are encoded at a time; null texts are empty."""
    doc_ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
            doc_ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= ENCODED_CHARS:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
    if texts:
        yield doc_ids, texts
