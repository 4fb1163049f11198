"""Context windows, neighbour positions and symbol counts on the hand-made post set."""

from __future__ import annotations

from collections import Counter

import pytest

from contextlens.operators.context import context_windows, neighbours_at, count_symbols
from contextlens.operators.symbols import symbol_counts, symbol_presence_counts
from tests.conftest import HEARTS, LAUGH, SMILE

S, H, L = SMILE, HEARTS, LAUGH

#: Post id, word before, target, word after.
WINDOWS_1 = [
    (2, "", S, S),
    (2, S, S, ""),
    (3, "coffee", S, ""),
    (4, L, S, "monday"),
    (5, "much", S, H),
    (6, "train", S, "!"),
    (8, "one", S, "two"),
    (8, "two", S, "three"),
]

#: The same with two words on each side.
WINDOWS_2 = [
    (2, "", "", S, S, ""),
    (2, "", S, S, "", ""),
    (3, "", "coffee", S, "", ""),
    (4, "", L, S, "monday", "again"),
    (5, H, "much", S, H, "love"),
    (6, "late", "train", S, "!", ""),
    (8, "", "one", S, "two", S),
    (8, S, "two", S, "three", ""),
]


def test_all_symbol_occurrences(fixture_posts, fixture_symbols):
    got = {r["symbol"]: r["count"] for r in symbol_counts(fixture_posts, fixture_symbols).collect()}
    assert got == {S: 8, H: 3, L: 2}


def test_symbol_presence(fixture_posts, fixture_symbols):
    got = {r["symbol"]: r["posts"] for r in symbol_presence_counts(fixture_posts, fixture_symbols).collect()}
    assert got == {S: 6, H: 2, L: 2}


def test_windows_1(fixture_posts):
    rows = context_windows(fixture_posts, S, 1).collect()
    assert Counter((r["id"], r["tok_m1"], r["tok_0"], r["tok_p1"]) for r in rows) == Counter(WINDOWS_1)


def test_windows_2(fixture_posts):
    rows = context_windows(fixture_posts, S, 2).collect()
    got = Counter((r["id"], r["tok_m2"], r["tok_m1"], r["tok_0"], r["tok_p1"], r["tok_p2"]) for r in rows)
    assert got == Counter(WINDOWS_2)


@pytest.mark.parametrize("window", [1, 2])
def test_neighbours_before_after(fixture_posts, fixture_symbols, window):
    windows = context_windows(fixture_posts, S, window)
    before = {r["symbol"]: r["count"] for r in count_symbols(neighbours_at(windows, fixture_symbols, -1, window)).collect()}
    after = {r["symbol"]: r["count"] for r in count_symbols(neighbours_at(windows, fixture_symbols, 1, window)).collect()}
    assert before == {S: 1, L: 1}
    assert after == {S: 1, H: 1}


def test_bad_position(fixture_posts, fixture_symbols):
    windows = context_windows(fixture_posts, S, 1)
    with pytest.raises(ValueError):
        neighbours_at(windows, fixture_symbols, 2, 1)
    with pytest.raises(ValueError):
        neighbours_at(windows, fixture_symbols, 0, 1)


def test_symbol_counts_with_ascii_symbols(spark):
    from contextlens.sources.lexicon import lexicon_from_pairs, symbol_set
    from contextlens.sources.posts import POST_SCHEMA
    from tests.conftest import post_row

    # ASCII entries, regex metacharacters among them, next to emoji and a two-character entry
    # a letter-class emoji (U+2139), a combining mark (U+0301) and a space character (U+3000) as entries
    pairs = [("#", "hash"), ("]", "bracket"), ("\\", "backslash"), ("^", "caret"), ("©", "c"), (SMILE, "s"), ("a\n", "two")]
    pairs += [("\u2139", "info"), ("\u0301", "acute"), ("\u3000", "wide space")]
    texts = ["#tag ] \\ ^x ©", f"a\nb {SMILE}{SMILE}#", "", None, "plain words only", "]]]^^"]
    texts += ["\u2139\ufe0f info e\u0301t\u00e9 \u3000\u65e5\u672c", "\u0410\u0411 \u2139\u2139"]
    posts = spark.createDataFrame([post_row(id=i, text=t) for i, t in enumerate(texts)], POST_SCHEMA)
    symbols = symbol_set(lexicon_from_pairs(spark, pairs))
    known = {p for p, _ in pairs}
    want = Counter(c for t in texts if t for c in t if c in known)
    got = {r["symbol"]: r["count"] for r in symbol_counts(posts, symbols).collect()}
    assert got == dict(want)
    presence = {r["symbol"]: r["posts"] for r in symbol_presence_counts(posts, symbols).collect()}
    assert presence == dict(Counter(c for t in texts if t for c in set(t) if c in known))
