"""Tokenizer and code-point splitting as JVM-side column expressions.

A token is either a word or one single code point that is not a word character:

* word: an optional ``'``, ``#`` or ``@``, then one letter or digit (Unicode
  categories L and N) or ``_``, then any run of letters, digits, ``_``, ``'`` and ``-``;
* otherwise exactly one code point that is neither an ASCII letter, ASCII digit,
  ``_`` nor white space.

Matching is leftmost and non-overlapping, the word alternative first. Because the
symbol alternative has no quantifier, a multi-code-point emoji (variation
selector, zero-width joiner, skin tone, flag pair, keycap) falls apart into one
token per code point. The letter and digit classes are spelled out as
``\\p{L}`` / ``\\p{N}`` on purpose: ``\\w`` in Java is ASCII-only, and
``(?U)\\w`` would count combining marks, U+FE0F and U+200D as word characters and
glue emoji sequences together.
"""

from __future__ import annotations

from collections.abc import Iterable
from unicodedata import category

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space code points: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000 (Python's str.isspace set).
WHITESPACE_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Word token, else one non-word, non-space code point.
TOKEN_PATTERN = (
    r"['#@]?[\p{L}\p{N}_][\p{L}\p{N}_'-]*"
    r"|[^a-zA-Z0-9_" + WHITESPACE_CLASS + r"]"
)


def tokenize(text: Column | str) -> Column:
    """Ordered array of the tokens of ``text``; null for null text, empty for ''."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def code_points(text: Column | str) -> Column:
    """Array of the code points of ``text`` (a surrogate pair stays one element)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.split(col, "")


def _any_of(endings: Iterable[str]) -> str:
    """A pattern for the longest of the endings that a text goes on with; an empty one makes the rest optional."""
    rests: dict[str, set[str]] = {}
    for ending in endings:
        if ending:
            rests.setdefault(ending[0], set()).add(ending[1:])
    code = {first: f"\\x{{{ord(first):X}}}" for first in rests}
    longer = [code[first] + _any_of(rest) for first, rest in sorted(rests.items()) if rest != {""}]
    single = "".join(code[first] for first, rest in sorted(rests.items()) if rest == {""})
    return "(?:" + "|".join([*longer, *([f"[{single}]"] if single else [])]) + ")" + "?" * ("" in endings)


def whole_symbol_pattern(symbols: Iterable[str]) -> str:
    """``TOKEN_PATTERN`` that first takes the longest of the given symbols where one begins.

    Symbols that begin alike share the beginning of their pattern. Words are tried before them, unless a symbol
    begins with the same character.
    """
    symbols = {s for s in symbols if s}
    if not symbols:
        return TOKEN_PATTERN
    word_like = sorted({s[0] for s in symbols if s[0] in "_'#@" or category(s[0])[0] in "LNC"})
    others = "&&[^" + "".join(f"\\x{{{ord(c):X}}}" for c in word_like) + "]" if word_like else ""
    before = "".join(c for c in "'#@" if c not in word_like)
    plain = (f"[{before}]?" if before else "") + r"[\p{L}\p{N}_" + others + r"][\p{L}\p{N}_'-]*|"
    ascii_starts = "".join(f"\\x{{{ord(c):X}}}" for c in sorted({s[0] for s in symbols}) if c.isascii())
    return plain + rf"(?=[{ascii_starts}\x{{80}}-\x{{10FFFF}}])" + _any_of(symbols) + "|" + TOKEN_PATTERN
