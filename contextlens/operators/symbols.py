"""Symbol occurrence counts over whole texts, and top-k selection.

Occurrences are counted code point by code point: every code point of a live
text that equals a lexicon symbol is one occurrence, so a symbol glued to a word
still counts, while multi-code-point lexicon entries never match (their
single-code-point parts do, when listed). The explode of code points is
followed directly by a broadcast semi-join with the symbol set and a partial
aggregation, so only (symbol, partial count) pairs are shuffled: the shuffle
is bounded by the lexicon size per task, whatever the skew of the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contextlens.functions.tokens import code_points
from contextlens.sources.lexicon import broadcast_if, lexicon_is_small


def candidate_points(text: Column | str, symbols: DataFrame) -> Column:
    """Code points of ``text`` that may be lexicon symbols, in text order.

    ASCII code points that are not lexicon symbols (most characters of most
    texts) are removed by one regex pass before the split, so the explode and
    the semi-join see only the rest (a fifth of the code points on the test
    archives). The lexicon's ASCII symbols, at most 128, are gathered on the
    Spark driver as the pattern's exceptions. Removing letters and marks of
    other scripts as well was measured slower: Unicode property classes cost
    more per character than the explode they save.
    """
    one_ascii = symbols.select("symbol").where((F.length("symbol") == 1) & (F.ascii("symbol") < 128)).distinct()
    kept = "".join(f"\\x{{{ord(r['symbol']):X}}}" for r in one_ascii.collect())
    pattern = r"[\x00-\x7F&&[^" + kept + "]]+" if kept else r"[\x00-\x7F]+"
    col = F.col(text) if isinstance(text, str) else text
    return code_points(F.regexp_replace(col, F.lit(pattern), F.lit("")))


def symbol_occurrences(posts: DataFrame, symbols: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """One row per code point of a text that is a lexicon symbol: ``keep..., symbol``."""
    keep_cols = [F.col(k) if isinstance(k, str) else k for k in keep]
    points = posts.select(*keep_cols, F.explode(candidate_points("text", symbols)).alias("symbol"))
    return points.join(symbols, "symbol", "left_semi")


def symbol_presence(posts: DataFrame, symbols: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """One row per (post row, distinct lexicon symbol in its text)."""
    keep_cols = [F.col(k) if isinstance(k, str) else k for k in keep]
    points = posts.select(*keep_cols, F.explode(F.array_distinct(candidate_points("text", symbols))).alias("symbol"))
    return points.join(symbols, "symbol", "left_semi")


def symbol_counts(posts: DataFrame, symbols: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """``by..., symbol, count``: occurrences per symbol (and group)."""
    occ = symbol_occurrences(posts, symbols, keep=by)
    group = [c for c in occ.columns if c != "symbol"]
    return occ.groupBy(*group, "symbol").agg(F.count(F.lit(1)).alias("count"))


def symbol_presence_counts(posts: DataFrame, symbols: DataFrame) -> DataFrame:
    """``symbol, posts``: live rows whose text holds the symbol at least once."""
    return symbol_presence(posts, symbols).groupBy("symbol").agg(F.count(F.lit(1)).alias("posts"))


def top_k(counts: DataFrame, k: int, key: str = "symbol", value: str = "count", rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties by ``key`` in code point order, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
    its own k best and only those reach the final merge, so no full sort. The
    rank is numbered over the k survivors only.
    """
    if k < 1:
        return counts.select(F.lit(None).cast("int").alias(rank_col), key, value).limit(0)
    best = counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    order = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return best.select(F.row_number().over(order).cast("int").alias(rank_col), key, value)


def top_k_per_group(
    counts: DataFrame, group: str, k: int, key: str = "symbol", value: str = "count", rank_col: str = "rank"
) -> DataFrame:
    """Top ``k`` per ``group``; the rank filter is planned as a window group limit."""
    order = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(key).asc())
    ranked = counts.select(group, F.row_number().over(order).cast("int").alias(rank_col), key, value)
    return ranked.where(F.col(rank_col) <= k)


def with_names(counts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Attach the lexicon name ``en`` (as ``name``) to each symbol row.

    The lexicon is reduced to one name per symbol first, so the join never
    multiplies rows.
    """
    names = lexicon.groupBy("symbol").agg(F.max_by("en", "ord").alias("name"))
    return counts.join(broadcast_if(names, lexicon_is_small(lexicon)), "symbol", "left")
