"""Target hits, context windows and neighbour counts.

A *hit* is a token equal to the target (exact, case-sensitive). Its *window*
holds the ``w`` tokens on each side inside the same text, ``""`` beyond either
end; a window never crosses into another post. The *before* / *after*
neighbour of a hit is the token right before / after it when that token is a
lexicon symbol.

Plan shape: the literal substring test ``text CONTAINS target`` is a necessary
condition for a token hit, so it is applied first and reaches the Parquet scan
as a pushed filter; only matching texts are tokenized. ``posexplode_outer``
keeps the regex evaluated once per text (the plain variant makes Catalyst
duplicate it into inferred filters), and the equality filter sits directly on
the generator so only hits, each with a handful of cells, leave the stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contextlens.functions.tokens import tokenize


def cell_name(offset: int) -> str:
    """Column name of the window cell at ``offset`` (tok_m2, tok_m1, tok_0, tok_p1, ...)."""
    if offset < 0:
        return f"tok_m{-offset}"
    if offset > 0:
        return f"tok_p{offset}"
    return "tok_0"


def _cell(offset: int) -> Column:
    return F.coalesce(F.get(F.col("_tokens"), F.col("pos") + F.lit(offset)), F.lit("")).alias(cell_name(offset))


def target_hits(
    posts: DataFrame,
    target: str,
    offsets: Sequence[int] = (-1, 1),
    keep: Sequence[str | Column] = ("id",),
) -> DataFrame:
    """One row per token equal to ``target``: ``keep`` columns, ``pos`` and the cells at ``offsets``.

    ``posts`` must already be live posts. Columns in ``keep`` may be names or
    aliased expressions over the post row.
    """
    keep_cols = [F.col(k) if isinstance(k, str) else k for k in keep]
    candidates = posts.where(F.col("text").contains(F.lit(target)))
    tokens = candidates.select(*keep_cols, tokenize("text").alias("_tokens"))
    exploded = tokens.select("*", F.posexplode_outer("_tokens").alias("pos", "_tok"))
    hits = exploded.where(F.col("_tok") == F.lit(target))
    keep_names = [c for c in tokens.columns if c != "_tokens"]
    return hits.select(*keep_names, F.col("pos").cast("int").alias("pos"), *[_cell(k) for k in offsets])


def context_windows(posts: DataFrame, target: str, window: int = 1, keep: Sequence[str | Column] = ("id",)) -> DataFrame:
    """Window table: ``keep`` columns, ``pos``, then ``2*window+1`` cells named by offset."""
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    return target_hits(posts, target, offsets=range(-window, window + 1), keep=keep)


def check_position(position: int, window: int) -> None:
    """A neighbour position must lie inside the window and not be the target itself."""
    if position == 0 or abs(position) > window:
        raise ValueError(f"position {position} is outside 1..{window} on either side of the target")


def neighbours_at(windows: DataFrame, symbols: DataFrame, position: int, window: int) -> DataFrame:
    """Cells at ``position`` that are lexicon symbols, one row per hit, column ``symbol``."""
    check_position(position, window)
    cells = windows.select(F.col(cell_name(position)).alias("symbol"))
    return cells.join(symbols, "symbol", "left_semi")


def count_symbols(df: DataFrame, col: str = "symbol") -> DataFrame:
    """``symbol, count`` over a column of symbols (partial then final hash aggregate)."""
    return df.groupBy(F.col(col).alias("symbol")).agg(F.count(F.lit(1)).alias("count"))


def neighbour_sides(hits: DataFrame, symbols: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Hits unpivoted into ``keep..., side, symbol`` rows for the lexicon neighbours.

    ``side`` is 'before' or 'after'; words, ``""`` and unknown symbols are
    dropped by a semi-join with the symbol set. ``hits`` needs ``tok_m1`` and
    ``tok_p1``.
    """
    sides = hits.select(
        *keep,
        F.inline(
            F.array(
                F.struct(F.lit("before").alias("side"), F.col("tok_m1").alias("symbol")),
                F.struct(F.lit("after").alias("side"), F.col("tok_p1").alias("symbol")),
            )
        ),
    )
    return sides.join(symbols, "symbol", "left_semi")


def neighbour_counts(hits: DataFrame, symbols: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep..., symbol, count_before, count_after`` in one aggregation over the hits."""
    sides = neighbour_sides(hits, symbols, keep)
    return sides.groupBy(*keep, "symbol").agg(
        F.count_if(F.col("side") == "before").alias("count_before"),
        F.count_if(F.col("side") == "after").alias("count_after"),
    )


def flag_neighbours(hits: DataFrame, symbols: DataFrame) -> DataFrame:
    """Hits with boolean ``before_known`` / ``after_known`` (neighbour is a lexicon symbol)."""
    flagged = symbols.select(F.col("symbol").alias("_s"), F.lit(True).alias("_k"))
    before = flagged.select(F.col("_s").alias("_bs"), F.col("_k").alias("before_known"))
    after = flagged.select(F.col("_s").alias("_as"), F.col("_k").alias("after_known"))
    out = hits.join(before, hits["tok_m1"] == before["_bs"], "left").join(after, F.col("tok_p1") == after["_as"], "left")
    return out.drop("_bs", "_as").na.fill(False, ["before_known", "after_known"])


def hit_counts(hits: DataFrame, symbols: DataFrame) -> DataFrame:
    """One row: ``match_count, before_count, after_count`` (a hit between two symbols counts in both)."""
    flagged = flag_neighbours(hits, symbols)
    return flagged.agg(
        F.count(F.lit(1)).alias("match_count"),
        F.count_if("before_known").alias("before_count"),
        F.count_if("after_known").alias("after_count"),
    )


# Most distinct first code points a target list may have for the prefilter class.
MAX_TARGET_STARTS = 10_000


def first_point_class(targets: DataFrame) -> str | None:
    """Regex class of the targets' first code points, or None when there are too many.

    The targets are a small, size-checked table (search requests); their
    distinct first code points are gathered as one short string.
    """
    starts = targets.select(F.substring("target", 1, 1).alias("c")).distinct()
    rows = starts.limit(MAX_TARGET_STARTS + 1).collect()
    if not rows or len(rows) > MAX_TARGET_STARTS:
        return None
    return "[" + "".join(f"\\x{{{ord(r['c']):X}}}" for r in rows if r["c"]) + "]"


def target_pairs(posts: DataFrame, targets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``target, keep..., text`` for every (post row, target) where the text contains the target.

    ``targets`` has one column ``target`` with distinct non-empty values. Only
    the code points of a text that start some target are extracted (one regex
    pass with a small class), equi-joined with the targets' first code point,
    and the substring test runs on those candidates only: no post is paired
    with every target, and a (post row, target) pair occurs at most once
    because a target has exactly one first code point.
    """
    first = targets.select("target", F.substring("target", 1, 1).alias("_first"))
    pattern = first_point_class(targets)
    points = F.regexp_extract_all("text", F.lit(pattern), 0) if pattern else F.split("text", "")
    candidates = posts.select(*keep, "text", F.explode(F.array_distinct(points)).alias("_first"))
    pairs = candidates.join(first, "_first", "inner").drop("_first")
    return pairs.where(F.col("text").contains(F.col("target"))).select("target", *keep, "text")


def multi_target_hits(pairs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Hits of each pair's own target: ``target, keep..., pos, tok_m1, tok_p1``."""
    tokens = pairs.select("target", *keep, tokenize("text").alias("_tokens"))
    exploded = tokens.select("*", F.posexplode_outer("_tokens").alias("pos", "_tok"))
    hits = exploded.where(F.col("_tok") == F.col("target"))
    return hits.select("target", *keep, F.col("pos").cast("int").alias("pos"), _cell(-1), _cell(1))


# Most targets searched at once through a per-row list; beyond it targets are joined.
MAX_LISTED_TARGETS = 1_000


def listed_targets(targets: DataFrame) -> list[str] | None:
    """The distinct targets as a Python list when there are at most MAX_LISTED_TARGETS, else None."""
    rows = targets.select("target").distinct().limit(MAX_LISTED_TARGETS + 1).collect()
    if len(rows) > MAX_LISTED_TARGETS:
        return None
    return sorted(r["target"] for r in rows if r["target"])


def multi_target_rows(posts: DataFrame, targets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per hit and one per (post row, contained target): ``target, keep..., kind, pos, tok_m1, tok_p1``.

    ``kind`` is 'tweet' for a (post row, target) where the text contains the
    target (cells null), 'match' for a token equal to a target. Each text is
    tested against the short target list with literal substring tests and
    tokenized once, however many targets it holds. With more targets than
    MAX_LISTED_TARGETS, the texts are paired with targets through an equi-join
    instead (:func:`target_pairs`).
    """
    listed = listed_targets(targets)
    if listed is None:
        pairs = target_pairs(posts, targets, keep)
        tweets = pairs.select("target", *keep, F.lit("tweet").alias("kind"), *[F.lit(None).cast(t).alias(c) for c, t in (("pos", "int"), ("tok_m1", "string"), ("tok_p1", "string"))])
        hits = multi_target_hits(pairs, keep).select("target", *keep, F.lit("match").alias("kind"), "pos", "tok_m1", "tok_p1")
        return tweets.unionByName(hits)
    candidates = F.array(*[F.lit(t) for t in listed]) if listed else F.array().cast("array<string>")
    contained = F.filter(candidates, lambda t: F.col("text").contains(t))
    rows = posts.select(*keep, contained.alias("_ts"), "text").where(F.size("_ts") > 0)
    tokens = rows.select(*keep, "_ts", tokenize("text").alias("_tokens"))
    # negative positions stand for the contained targets, the others for tokens
    positions = tokens.select("*", F.explode(F.sequence(-F.size("_ts"), F.size("_tokens") - 1)).alias("pos"))
    is_token = F.col("pos") >= 0
    token = F.get(F.col("_tokens"), F.col("pos"))
    kept = positions.where(~is_token | F.array_contains(F.col("_ts"), token))
    return kept.select(
        F.when(is_token, token).otherwise(F.get(F.col("_ts"), -F.col("pos") - 1)).alias("target"),
        *keep,
        F.when(is_token, "match").otherwise("tweet").alias("kind"),
        F.when(is_token, F.col("pos")).cast("int").alias("pos"),
        F.when(is_token, _cell(-1)).alias("tok_m1"),
        F.when(is_token, _cell(1)).alias("tok_p1"),
    )
