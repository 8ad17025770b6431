"""Packed sequences, spelling groups and conversation tries against plain versions, on small tables made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from fundscope.llm import conversation_trie, sequence_packing, spelling_variants

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with every kind of white space, special tokens, other scripts, and very long and empty ones."""
    pick = random.Random(3)
    some = ["word", "Étude", "it's", "1.5", "end.", "a,b", "“x”", "中文", "\U0001f600", " ", "\n", "\n\n", "\t", "\xa0", "　", "\x85", "<|endoftext|>", "'re"]
    return (["".join(pick.choice(["", " "]) + x for x in pick.choices(some, k=pick.randint(0, 60))) for _ in range(150)]
            + [None, "", " ", "\xa0", "long text, " * 9_000, "word " * 2_047, "word " * 2_048, "same", "same"])


def test_pieces_hold_every_id_once_and_sequences_are_full(spark, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, ids string, pieces int").repartition(3)
    rows = sequence_packing.sequence_pieces(sequence_packing.pack_sequences(docs, TOKENIZER)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for piece in sorted(pieces[i], key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + piece.length]))
            at += piece.length
        assert at == len(ids)
    for row in sequences.values():
        row.sort(key=lambda p: p.offset)
        size = sum(p.length for p in row)
        assert [p.offset for p in row] == np.cumsum([0, *(p.length for p in row)])[:-1].tolist()
        assert size <= 2048 and size & (size - 1) == 0
    assert sequence_packing.pack_sequences(docs.limit(0), TOKENIZER).collect() == []


def test_lengths_that_fit_are_not_cut():
    lengths = np.array([2000, 1024, 48, 1024, 700, 648, 700, 4096 + 48, 2000])
    _, doc, _, length = sequence_packing.pack(lengths, 2048)
    assert np.bincount(doc).tolist() == [1, 1, 1, 1, 1, 1, 1, 3, 1]
    assert np.bincount(doc, length).tolist() == lengths.tolist()


def test_repeats_of_combinations_use_up_the_lengths():
    histogram = np.zeros(13)
    histogram[[3, 4, 5, 8, 9]] = 30, 30, 30, 20, 10
    filling = np.array([[3, 4, 5], [0, 4, 8], [0, 3, 9]])
    counts = sequence_packing.repeat_counts(histogram, filling)
    best = np.linalg.lstsq(np.array([[length in row for row in filling] for length in range(1, 13)], float), histogram[1:], rcond=None)[0]
    assert np.abs(counts - best).max() < 0.1


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("part_words", [200_000, 8])
def test_near_words_and_forms(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling_variants, "PART_WORDS", part_words)  # small parts: common halves are split
    pick = random.Random(5)
    words = {"".join(pick.choices("abé", k=pick.randint(6, 9))) for _ in range(300)} | {"aaaaaa", "aaaaaaa", "a" * 900, "a" * 901, "ÿÿÿÿÿÿ"}
    n = {word: int(5 ** pick.uniform(1, 6)) for word in words}
    found = {row.word: row for row in spelling_variants.spelling_forms(spark.createDataFrame(list(n.items()), "word string, n long")).collect()}
    form = {}
    for word in words:
        others = [other for other in words if near(word, other)]
        best = min(others, key=lambda other: (-n[other], other), default=None)
        form[word] = best if best and n[best] >= 5 * n[word] else None
        assert (found[word].n, found[word].n_near, found[word].form, found[word].form_n) == (n[word], len(others), form[word], n.get(form[word]))
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        assert found[word].root == root
    assert len(found) == len(words)


def test_vocabulary_of_whole_texts(spark, texts):
    docs = spark.createDataFrame([(text, "x") for text in [*texts, "Wörter×WÖRTER wörter" * 5]], "text string, word string")
    want = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), word) for (text, _) in docs.collect() for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    assert {r.word: r.n for r in spelling_variants.vocabulary(docs, 3, 2).collect()} == {w: n for w, n in want.items() if len(w) >= 3 and n >= 2}
    assert spelling_variants.spelling_groups(docs.limit(0)).collect() == []


def test_trie_of_conversations(spark):
    pick = random.Random(11)
    # made-up turns; many conversations are the beginning of another, or equal to it
    chats = {i: tuple((pick.choice("ua"), pick.choice(["hi", "é", ""])) for _ in range(pick.randint(0, 5))) for i in range(0, 900, 3)}
    chats |= {i: (("u", "hi"),) * 3 for i in range(1, 900, 3)} | {5000: (("u", "long " * 9_000),) * 400, 5001: (("u", "long " * 9_000),) * 399}
    table = spark.createDataFrame([(i, list(turns), "x") for i, turns in chats.items()], "conv_id long, turns array<struct<role: string, text: string>>, node string")
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in sorted(chats.items()):
        ends[turns].append(i)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(i)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, ids in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(ids) - 1) * len(path[-1][1].encode()) if path else 0
    want = Counter((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), children[path], leaves[path], saved[path],
                    hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()) for path, ids in members.items())
    assert Counter(map(tuple, conversation_trie.conversation_trie(table.repartition(5)).collect())) == want
    assert conversation_trie.conversation_trie(table.limit(0)).collect() == []


def test_turns_in_order(spark):
    rows = spark.createDataFrame([(1, 2, "a", "c"), (1, None, None, None), (1, 1, "u", "b"), (1, 1, "u", "a"), (None, 0, "u", "x"), (1, 1, "u", "a")],
                                 "conv_id long, turn int, role string, text string")
    found = [(r.conv_id, [tuple(t) for t in r.turns]) for r in conversation_trie.conversation_turns(rows).collect()]
    assert found == [(1, [("", ""), ("u", "a"), ("u", "a"), ("u", "b"), ("a", "c")])]
