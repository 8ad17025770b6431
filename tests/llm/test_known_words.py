"""Remembered words give the ids of the tokenizer, and each part of a word is encoded once; the texts are made up."""

import os

import numpy as np
import pytest

from fundscope.llm import byte_level, known_words, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["word word. word, word... Word.", "dogs' it's.' 's. a1. a_b_ (word).", "É. zuö.$$$ İ. İ é. ᲊ.. 中文. ɐ. K.", "x<|endoftext|>. |>. a|> a.\n.b ..c.", ""]


def test_only_new_letters_and_new_marks_are_encoded():
    asked = []

    def encode(words):
        asked.extend(words)
        return words
    words = known_words.KnownWords(encode, b".,$")
    assert words.ids([[b"word", b"word.", b"word,"], [], [b"other.", b"1.", b"word$$"]]) == [b"wordword.word,", b"", b"other.1.word$$"]
    assert sorted(asked) == [b"$$", b",", b".", b"1.", b"other", b"word"]
    assert words.ids([[b"other,", b"word."]]) == [b"other,word."] and len(asked) == 6


def test_forgotten_words_keep_their_ids(monkeypatch):
    monkeypatch.setattr(known_words, "REMEMBERED", 3)
    words = known_words.KnownWords(lambda new: new, b".")
    for _ in range(3):
        for text in (b"a b. c", b"d. a.", b"b e f. g", b"a"):
            assert words.ids([text.split()]) == [text.replace(b" ", b"")]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_the_tokenizer(name, monkeypatch):
    from tokenizers import Tokenizer
    path = os.path.join(FOLDER, name)
    tokenizer = Tokenizer.from_file(path)
    monkeypatch.setattr(token_files.SparkFiles, "get", lambda file: file)
    found = token_files._encode_all(path, TEXTS, True) if name.startswith("word") else byte_level.byte_level_encoder(path)(TEXTS)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [tokenizer.encode(text, add_special_tokens=False).ids for text in TEXTS]
