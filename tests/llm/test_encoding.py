"""Token ids and texts against the tokenizers library, whole documents and odd ones. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from contextlens.llm import encoding
from contextlens.llm.transducer import Transducer
from tests.llm.test_operators import documents

PIECES = [
    *("'s", "'t", "'re", "'ve", "'ll", "'d", "'", " ", "  ", "\n", "\t", "\r\n", " ", "　", "\x1c", "\x85"),
    *("a", "ab", "Zé", "ß", "漢字", "՘", "é", "1", "23", "½", "!", "...", "👍🏽", "the", " the"),
    *("<|endoftext|>", "<|", "endoftext", "|>"),
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_transducer_has_exactly_its_words():
    random.seed(3)
    words = {bytes(random.choices(b"abc \xc3\xa9", k=random.randint(1, 6))): random.choices(range(99), k=random.randint(0, 3)) for _ in range(900)}
    asked = [*words, b"zz", b"a" * 7, b"ab\xff"]
    ends = np.cumsum([len(w) for w in asked])
    for entries in (words, {}):
        built = Transducer.of(entries)
        found = built.find(np.frombuffer(b"".join(asked), np.uint8), ends - [len(w) for w in asked], ends)
        got = {w: built.ids[built.first[n] : built.first[n + 1]].tolist() for w, n in zip(asked, found, strict=True) if n >= 0}
        assert got == entries
    assert len(Transducer.of({b"walking": [1], b"talking": [2], b"walked": [3], b"talked": [4]}).base) < 14  # a trie has 21 states


def test_round_trip_equals_the_library(spark, path):
    random.seed(5)
    texts = ["".join(random.choices(PIECES, k=random.randint(0, 14))) for _ in range(3000)]
    texts += [None, "", " " * 1_000_000, "\n" * 1_000_000, "x" * 300_000, "a b " * 100_000, "same text", "same text"]
    library, vocabulary = Tokenizer.from_file(path), encoding.Vocabulary.read(path)
    docs = documents(spark, texts)
    for size in (0, 50):
        found = encoding.decode(encoding.encode(docs, vocabulary, size), vocabulary).collect()
        assert len(found) == len(texts)
        for row in found:
            ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
            assert row.ids == ids and row.text == library.decode(ids, skip_special_tokens=False)


def test_broken_bytes_decode_like_the_library(path):
    library, vocabulary = Tokenizer.from_file(path), encoding.Vocabulary.read(path)
    random.seed(7)
    for _ in range(300):
        ids = random.choices(range(50257), k=5)
        assert vocabulary.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark, path):
    vocabulary = encoding.Vocabulary.read(path)
    assert encoding.decode(encoding.encode(documents(spark, ["x"]).limit(0), vocabulary), vocabulary).count() == 0
