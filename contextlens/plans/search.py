"""The context search: summary counts, top neighbours, top symbols and languages.

Given live posts, a lexicon and a target, one search answers:

* ``total_count``  live posts;
* ``tweet_count``  live posts whose text contains the target as a substring;
* ``match_count``  tokens equal to the target (a substring inside a longer
  token is not a hit, so the two counts differ);
* ``before_count`` / ``after_count``  hits with a lexicon symbol right before / after;
* the top-k lexicon symbols before and after the hits, merged into one
  neighbour table *after* each side is cut to its own top k;
* the top-k lexicon symbols over all live texts (code point occurrences);
* live posts containing the target per language (null language its own group).

The window size changes none of these numbers; it only shapes the window table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contextlens.functions.tokens import tokenize
from contextlens.operators.context import count_symbols, neighbour_counts, neighbour_sides, target_hits
from contextlens.operators.symbols import candidate_points, symbol_counts, top_k
from contextlens.session import work_folder
from contextlens.sources.posts import posts_containing

DEFAULT_TOP = 15


def post_counts(posts: DataFrame, target: str) -> DataFrame:
    """One row: ``total_count`` (live rows) and ``tweet_count`` (rows containing ``target``)."""
    return posts.agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.coalesce(F.col("text").contains(F.lit(target)), F.lit(False))).alias("tweet_count"),
    )


EVENTS = "array<struct<kind: string, item: string>>"


def _event(kind: str, item: Column | None = None) -> Column:
    return F.struct(F.lit(kind).alias("kind"), (F.lit(None) if item is None else item).cast("string").alias("item"))


def search_counts(posts: DataFrame, symbols: DataFrame, target: str, with_all: bool = True) -> DataFrame:
    """Everything that a search counts, as ``kind, item, count``, from one scan that tokenizes each text once.

    Kinds: 'post' (live rows), 'tweet' (those that contain the target) and 'lang' (the same by language),
    'match' (tokens equal to the target), 'before' and 'after' (lexicon symbols next to them), and 'all' (every lexicon
    symbol of every text, left out without ``with_all``). Only counts are shuffled.
    """
    found = F.coalesce(F.col("text").contains(target), F.lit(False))
    points = candidate_points("text", symbols) if with_all else F.lit(None).cast("array<string>")
    rows = posts.select("lang", found.alias("_found"), F.when(found, tokenize("text")).alias("_t"), points.alias("_c"))
    places = F.filter(F.sequence(F.lit(0), F.size("_t") - 1), lambda i: F.get("_t", i) == target)
    hits = F.transform(places, lambda i: F.array(_event("match"), _event("before", F.get("_t", i - 1)), _event("after", F.get("_t", i + 1))))
    none = F.array().cast(EVENTS)
    events = F.concat(
        F.array(_event("post")),
        F.when(F.col("_found"), F.concat(F.array(_event("tweet"), _event("lang", F.col("lang"))), F.flatten(hits))).otherwise(none),
        F.coalesce(F.transform("_c", lambda c: _event("all", c)), none),
    )
    counts = rows.select(F.inline_outer(events)).groupBy("kind", "item").agg(F.count(F.lit(1)).alias("count"))
    known = symbols.select(F.col("symbol").alias("item"), F.lit(True).alias("_known"))
    needs_symbol = F.col("kind").isin("before", "after", "all")
    return counts.join(known, "item", "left").where(~needs_symbol | F.col("_known")).select("kind", "item", "count")


def _summary(counts: DataFrame) -> DataFrame:
    kinds = {"total_count": "post", "tweet_count": "tweet", "match_count": "match", "before_count": "before", "after_count": "after"}
    return counts.agg(*[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("count"))), F.lit(0)).alias(name) for name, kind in kinds.items()])


def search_summary(posts: DataFrame, symbols: DataFrame, target: str) -> DataFrame:
    """One row of the five summary counts."""
    return _summary(search_counts(posts, symbols, target, with_all=False))


def side_counts(posts: DataFrame, symbols: DataFrame, target: str, side: str) -> DataFrame:
    """``symbol, count`` of lexicon symbols right before (``side='before'``) or after the hits."""
    hits = target_hits(posts, target, offsets=(-1, 1), keep=())
    sides = neighbour_sides(hits, symbols).where(F.col("side") == side)
    return count_symbols(sides)


def neighbour_table(before_top: DataFrame, after_top: DataFrame) -> DataFrame:
    """Full outer merge of two top-k lists by symbol; the missing side is null.

    Both inputs hold at most k rows, so this join is between two tiny tables.
    """
    b = before_top.select("symbol", F.col("count").alias("count_before"))
    a = after_top.select("symbol", F.col("count").alias("count_after"))
    return b.join(a, "symbol", "full_outer").select("symbol", "count_before", "count_after").orderBy("symbol")


def top_neighbour_table(posts: DataFrame, symbols: DataFrame, target: str, k: int = DEFAULT_TOP) -> DataFrame:
    """The neighbour table for ``target``: the top ``k`` before and after, each side cut on its own.

    Both sides are counted at once; the ranks are taken over at most one row for each lexicon symbol.
    """
    counts = neighbour_counts(target_hits(posts, target, offsets=(-1, 1), keep=()), symbols)
    cut = {}
    for side in ("count_before", "count_after"):
        rank = F.row_number().over(Window.orderBy(F.desc(side), "symbol"))
        cut[side] = F.when((F.col(side) > 0) & (rank <= k), F.col(side))
    return counts.select("symbol", *[cell.alias(side) for side, cell in cut.items()]).where("count_before > 0 or count_after > 0").orderBy("symbol")


def language_counts(posts: DataFrame, target: str, by: str = "lang") -> DataFrame:
    """Live posts containing ``target`` per ``by`` value (null its own group)."""
    return posts_containing(posts, target).groupBy(F.col(by).alias(by)).agg(F.count(F.lit(1)).alias("count"))


@dataclass
class SearchResult:
    """Results of one context search, each a DataFrame that can be queried further."""

    summary: DataFrame
    before_top: DataFrame
    after_top: DataFrame
    all_top: DataFrame
    languages: DataFrame

    def neighbours(self) -> DataFrame:
        """The merged neighbour table."""
        return neighbour_table(self.before_top, self.after_top)

    def as_table(self) -> DataFrame:
        """All parts as ``section, item, rank, value`` rows."""
        summary = self.summary.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(name).alias("item"), F.col(name).alias("value"))
                        for name in ("total_count", "tweet_count", "match_count", "before_count", "after_count")
                    ]
                )
            )
        ).select(F.lit("summary").alias("section"), "item", F.lit(None).cast("int").alias("rank"), "value")

        def ranked(df: DataFrame, section: str) -> DataFrame:
            return df.select(F.lit(section).alias("section"), F.col("symbol").alias("item"), "rank", F.col("count").alias("value"))

        langs = self.languages.select(
            F.lit("lang").alias("section"), F.col("lang").alias("item"), F.lit(None).cast("int").alias("rank"), F.col("count").alias("value")
        )
        return (
            summary.unionByName(ranked(self.before_top, "before"))
            .unionByName(ranked(self.after_top, "after"))
            .unionByName(ranked(self.all_top, "all"))
            .unionByName(langs)
        )


def search_result(counts: DataFrame, top: int = DEFAULT_TOP) -> SearchResult:
    """The parts of a search from its ``search_counts``, which are read several times and should be a stored table."""
    of = lambda kind: counts.where(F.col("kind") == kind)
    best = {kind: top_k(of(kind).select(F.col("item").alias("symbol"), "count"), top) for kind in ("before", "after", "all")}
    return SearchResult(_summary(counts), best["before"], best["after"], best["all"], of("lang").select(F.col("item").alias("lang"), "count"))


def context_search(posts: DataFrame, symbols: DataFrame, target: str, window: int = 1, top: int = DEFAULT_TOP) -> SearchResult:
    """Run the whole search for one target over live posts, in one scan; only its counts are stored."""
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    folder = work_folder(posts.sparkSession, "search-counts")
    search_counts(posts, symbols, target).write.parquet(folder)
    return search_result(posts.sparkSession.read.schema("kind string, item string, count long").parquet(folder), top)


_SECTION = "section string, item string, rank int, value bigint"


def _side_sections(hits: DataFrame, symbols: DataFrame, k: int) -> DataFrame:
    """Summary hit counts and the top-k before / after lists from one aggregate over the hits.

    The hits are unpivoted into (side, symbol) rows ('match' rows carry no
    symbol), reduced by one grouped count, and both the per-side totals and the
    ranks come from windows over that small result, so the posts are scanned
    and tokenized exactly once. Seed rows of count 0 make every total exist
    even when there is no hit; they rank after every real symbol.
    """
    spark = hits.sparkSession
    unpivoted = hits.select(
        F.inline(
            F.array(
                F.struct(F.lit("match").alias("side"), F.lit(None).cast("string").alias("symbol")),
                F.struct(F.lit("before").alias("side"), F.col("tok_m1").alias("symbol")),
                F.struct(F.lit("after").alias("side"), F.col("tok_p1").alias("symbol")),
            )
        )
    )
    flagged = unpivoted.join(
        symbols.select(F.col("symbol").alias("_known"), F.lit(True).alias("_is_symbol")),
        F.col("symbol") == F.col("_known"),
        "left",
    )
    kept = flagged.where((F.col("side") == "match") | F.col("_is_symbol").isNotNull())
    per_side = kept.groupBy("side", "symbol").agg(F.count(F.lit(1)).alias("count"))
    seeds = spark.createDataFrame([(s, None, 0) for s in ("match", "before", "after")], "side string, symbol string, count bigint")
    per_side = per_side.unionByName(seeds)
    order = Window.partitionBy("side").orderBy(F.col("count").desc(), F.col("symbol").asc_nulls_last())
    ranked = per_side.select(
        "side",
        "symbol",
        "count",
        F.row_number().over(order).alias("_rank"),
        F.sum("count").over(Window.partitionBy("side")).alias("_total"),
    )
    listed = (F.col("side") != "match") & F.col("symbol").isNotNull() & (F.col("_rank") <= k)
    rows = ranked.select(
        F.inline(
            F.array(
                F.when(
                    listed,
                    F.struct(
                        F.col("side").alias("section"),
                        F.col("symbol").alias("item"),
                        F.col("_rank").cast("int").alias("rank"),
                        F.col("count").alias("value"),
                    ),
                ),
                F.when(
                    F.col("_rank") == 1,
                    F.struct(
                        F.lit("summary").alias("section"),
                        F.concat(F.col("side"), F.lit("_count")).alias("item"),
                        F.lit(None).cast("int").alias("rank"),
                        F.col("_total").cast("bigint").alias("value"),
                    ),
                ),
            )
        )
    )
    return rows.where(F.col("section").isNotNull())


def _section_row(section, item, value, rank=None):
    """One output row of the search table as a struct."""
    rank_col = F.lit(None).cast("int") if rank is None else rank.cast("int")
    return F.struct(
        section.alias("section"), item.cast("string").alias("item"), rank_col.alias("rank"), value.cast("bigint").alias("value")
    )


def _post_sections(posts: DataFrame, target: str) -> DataFrame:
    """``total_count``, ``tweet_count`` and the per-language rows from one aggregate by language."""
    spark = posts.sparkSession
    hit = F.coalesce(F.col("text").contains(F.lit(target)), F.lit(False))
    by_lang = posts.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"), F.count_if(hit).alias("matching"))
    by_lang = by_lang.unionByName(spark.createDataFrame([(None, 0, 0)], "lang string, posts bigint, matching bigint"))
    whole = Window.partitionBy(F.lit(1))
    totals = by_lang.select(
        "lang",
        "matching",
        F.sum("posts").over(whole).alias("_total"),
        F.sum("matching").over(whole).alias("_tweets"),
        F.row_number().over(whole.orderBy(F.col("posts").asc(), F.col("lang").asc_nulls_first())).alias("_first"),
    )
    first = F.col("_first") == 1
    rows = totals.select(
        F.inline(
            F.array(
                F.when(F.col("matching") > 0, _section_row(F.lit("lang"), F.col("lang"), F.col("matching"))),
                F.when(first, _section_row(F.lit("summary"), F.lit("total_count"), F.col("_total"))),
                F.when(first, _section_row(F.lit("summary"), F.lit("tweet_count"), F.col("_tweets"))),
            )
        )
    )
    return rows.where(F.col("section").isNotNull())


def context_search_table(posts: DataFrame, symbols: DataFrame, target: str, window: int = 1, top: int = DEFAULT_TOP) -> DataFrame:
    """The whole search as ``section, item, rank, value`` rows, reading the posts in three scans.

    Sections: 'summary' (five counts), 'before' / 'after' (top ``top``
    neighbour symbols), 'all' (top ``top`` symbols over all live texts),
    'lang' (posts containing the target per language). Each scan feeds one
    aggregate, and each aggregate one chain of operators: nothing is computed twice.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    hits = target_hits(posts, target, offsets=(-1, 1), keep=())
    all_top = top_k(symbol_counts(posts, symbols), top).select(
        F.lit("all").alias("section"), F.col("symbol").alias("item"), "rank", F.col("count").alias("value")
    )
    return _side_sections(hits, symbols, top).unionByName(_post_sections(posts, target)).unionByName(all_top)
