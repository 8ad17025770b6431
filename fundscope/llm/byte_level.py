"""Token ids of whole texts from a byte-level vocabulary, with the ids of each distinct word remembered.

Byte-level tokenizers first cut a text into words and then encode each word on its own.  White space after anything else
always starts a new word, so a text may be cut there, and a task encodes each piece once however often it comes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np
from pyspark import SparkFiles

from fundscope.llm.known_words import KnownWords, marks_apart

#: White space and what follows it up to the next white space.
PIECE = re.compile(rb"[ \t-\r]*[^ \t-\r]+")
#: White space other than a single space or line feed between words.
IRREGULAR = b"  ", b" \n", b"\n ", b"\n\n", b"\t", b"\v", b"\f", b"\r"
#: Other white space at the start, or before the kind that pieces are cut at: the tokenizer looks at both together.
MIXED_SPACE = re.compile(r"^[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]|[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000][ \t-\r]")
#: All white space that is not ASCII.
OTHER_SPACE = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def mixes_space(text: str) -> bool:
    """Whether MIXED_SPACE is found; most texts have no such space, which is quicker to tell."""
    return not text.isascii() and any(space in text for space in OTHER_SPACE) and bool(MIXED_SPACE.search(text))


def pieces_of(text: str) -> list[bytes]:
    """The text cut before white space, without white space at its end.

    As most pieces follow one space, that is left out: a piece that begins with a space is what comes after this space, a line feed stands for itself, and
    any other piece has a space before it.
    """
    raw = text.encode().rstrip()
    if raw[:1].isspace() or any(gap in raw for gap in IRREGULAR):
        return [piece[1:] if piece[0] == 32 and not piece[1:2].isspace() else piece if piece[0] == 10 and not piece[1:2].isspace() else b" " + piece
                for piece in PIECE.findall(raw)]
    pieces = raw.replace(b"\n", b" \n").split(b" ") if raw else []
    pieces[:1] = [b" " + piece for piece in pieces[:1]]
    return pieces


@cache
def byte_level_encoder(name: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids (little-endian unsigned 32-bit), without special tokens added.

    ``name`` is a file of the tokenizers library that was sent to all executors.
    """
    from tokenizers import Tokenizer
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    vocabulary = tokenizer.get_vocab()
    widths = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
    for token, number in vocabulary.items():
        widths[number] = len(token)  # one character stands for one byte
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def whole(text: str) -> bytes:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def learn(pieces: list[bytes]) -> list[bytes]:
        """Encode new pieces as one text and tell them apart by the bytes behind their ids."""
        real = [piece[1:] if piece[0] == 32 else piece if piece[0] == 10 else b" " + piece for piece in pieces]
        inner = [piece if piece[0] in b" \t\n\v\f\r" else b"\n" + piece for piece in real]  # a line feed keeps it apart from the piece before
        ids = np.frombuffer(whole(b"".join(inner).decode()), "<u4")
        ends = 4 * np.searchsorted(np.cumsum(widths[ids]), np.cumsum(list(map(len, inner)))) + 4
        begins = np.append(0, ends[:-1]) + 4 * (np.array(list(map(len, inner))) - list(map(len, real)))
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]

    words = KnownWords(learn, marks_apart(tokenizer), lead=b" ")

    def encode(texts: list[str]) -> list[bytes]:
        cut = [None if any(token in text for token in special) or mixes_space(text) else pieces_of(text) for text in texts]
        return [whole(text) if pieces is None else ids + (whole(text[len(text.rstrip(" \t\n\v\f\r")):]) if text[-1:].isspace() else b"")
                for text, pieces, ids in zip(texts, cut, words.ids([pieces or [] for pieces in cut]), strict=True)]

    return encode
