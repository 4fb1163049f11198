"""The alignment of two tokenizers against a direct count over whole texts. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from contextlens.llm import alignment
from contextlens.llm.encoding import character_kinds
from tests.llm.test_encoding import PIECES
from tests.llm.test_operators import documents

LEFT, RIGHT = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def groups(text, both, library):
    """The groups of a text as (left ids, right ids), each tokenizer encoding it whole; none if it isn't spelled."""
    left, right = library.encode(f" {text}", add_special_tokens=False).ids, both.right.encode(text)
    spelled = b"".join(both.left_bytes[i] for i in left), b"".join(both.right_bytes[i] for i in right)
    if spelled != (f" {text}".encode(),) * 2:
        return []
    ends = [list(accumulate(len(sizes[i]) for i in ids)) for ids, sizes in ((left, both.left_bytes), (right, both.right_bytes))]
    found, a, b = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        to_a, to_b = ends[0].index(end, a) + 1, ends[1].index(end, b) + 1
        found.append((left[a:to_a], right[b:to_b]))
        a, b = to_a, to_b
    return found


@pytest.mark.parametrize("size", [alignment.DOCUMENTS, 40])
def test_alignment_matches_a_direct_count(spark, monkeypatch, size):
    monkeypatch.setattr(alignment, "DOCUMENTS", size)
    random.seed(11)
    words = "the quick brown foxes jumped over two lazy dogs, didn't they?".split()
    texts = [" ".join(random.choices(words, k=random.randint(1, 40))) for _ in range(300)]
    texts += ["".join(random.choices([*PIECES, "▁", "<s>", "</s>", "<unk>", "<0x0A>"], k=random.randint(1, 14))) for _ in range(1500)]
    texts += [None, "", " ", "   ", "\n", " lead", "trail ", "trail \n ", "so " * 9000, " " * 50_000, "\n" * 50_000, texts[0], texts[0]]
    both, library = alignment.Tokenizers(LEFT, RIGHT, character_kinds()), Tokenizer.from_file(LEFT)
    library.encode_special_tokens = True
    found = [groups(text, both, library) if text else [] for text in texts]
    links = [[(a[-1], b[-1]) for a, b in own] for own in found]
    counts, best = Counter(link for own in links for link in own), {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    want = set()
    for k, (own, linked) in enumerate(zip(found, links, strict=True)):
        spelled = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
        n_a, n_b = (sum(len(group[side]) for group in own) for side in (0, 1))
        n_best = sum(counts[link] == best[link[1]] for link in linked)
        digest = sha256(spelled.encode()).hexdigest() if own else ""
        want.add((k, n_a, n_b, len(own), len(linked), n_best, sum(counts[link] for link in linked), digest))
    rows = alignment.align(documents(spark, texts).repartition(3), LEFT, RIGHT).collect()
    assert len(rows) == len(texts) and set(map(tuple, rows)) == want


def test_bitmaps_keep_their_members():
    for size, step in ((1, 1), (900, 2), (900, 300), (1 << 16, 5000)):
        members = np.arange(0, size, step)
        assert alignment.from_bitmap(alignment.to_bitmap(members, size), size).tolist() == members.tolist()


def test_pair_counts(spark):
    docs = documents(spark, ["stone stone stone", "stone", "a stone"])
    rows = {r.documents: r.links for r in alignment.pair_counts(alignment.index(docs, LEFT, RIGHT)).collect()}
    assert rows[3] == 5 and rows[1] == 1


def test_empty_table(spark):
    assert alignment.align(documents(spark, ["x"]).limit(0), LEFT, RIGHT).count() == 0
