"""Symbols in relation to each other: adjacent pairs, runs, co-occurrence, clusters and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contextlens.functions.tokens import tokenize
from contextlens.operators.graph import connected_components, page_rank
from contextlens.operators.symbols import symbol_presence
from contextlens.plans.tables import load_live_posts, load_symbols


def _symbol_tokens(posts: DataFrame, symbols: DataFrame) -> DataFrame:
    """``_row, pos, token, next`` for every token that is a lexicon symbol (``next`` is the following token)."""
    rows = posts.select(F.monotonically_increasing_id().alias("_row"), tokenize("text").alias("_t"))
    exploded = rows.select("_row", F.posexplode_outer("_t").alias("pos", "token"), "_t")  # the inner one tokenizes again in filters
    with_next = exploded.select("_row", "pos", "token", F.get(F.col("_t"), F.col("pos") + 1).alias("next"))
    return with_next.join(symbols.select(F.col("symbol").alias("token")), "token", "left_semi")


def adjacent_pairs(posts: DataFrame, symbols: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep..., first, second`` for every place where two consecutive tokens of a text are lexicon symbols."""
    tokens = posts.select(*keep, tokenize("text").alias("_t")).select(*keep, "_t", F.posexplode_outer("_t").alias("_pos", "first"))
    first = tokens.join(symbols.select(F.col("symbol").alias("first")), "first", "left_semi")
    pairs = first.select(*keep, "first", F.get("_t", F.col("_pos") + 1).alias("second"))
    return pairs.join(symbols.select(F.col("symbol").alias("second")), "second", "left_semi").select(*keep, "first", "second")


def symbol_adjacency_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs of lexicon symbols standing as consecutive tokens, with counts."""
    pairs = adjacent_pairs(load_live_posts(spark, data_dir), load_symbols(spark, data_dir))
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("count"))


def symbol_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of two or more consecutive lexicon-symbol tokens, by their joined text.

    Only symbol tokens are shuffled, keyed by their row; a run is an island of
    consecutive positions (position minus its rank within the row).
    """
    toks = _symbol_tokens(load_live_posts(spark, data_dir), load_symbols(spark, data_dir))
    island = F.col("pos") - F.row_number().over(Window.partitionBy("_row").orderBy("pos"))
    runs = toks.withColumn("_island", island).groupBy("_row", "_island").agg(
        F.sort_array(F.collect_list(F.struct("pos", "token"))).alias("_items")
    )
    runs = runs.where(F.size("_items") >= 2).select(
        F.array_join(F.transform("_items", lambda x: x["token"]), "").alias("sequence"),
        F.size("_items").cast("int").alias("length"),
    )
    return runs.groupBy("sequence", "length").agg(F.count(F.lit(1)).alias("count"))


def _pairs_per_row(posts: DataFrame, symbols: DataFrame) -> DataFrame:
    """``symbol_a, symbol_b`` once per live row whose text holds both (a before b in code point order)."""
    presence = symbol_presence(posts.select(F.monotonically_increasing_id().alias("_row"), "text"), symbols, keep=["_row"])
    sets = presence.groupBy("_row").agg(F.array_sort(F.collect_list("symbol")).alias("_s")).where(F.size("_s") >= 2)
    pairs = sets.select(
        F.inline(
            F.flatten(
                F.transform(
                    "_s",
                    lambda a, i: F.transform(
                        F.slice("_s", i + 2, F.size("_s")), lambda b: F.struct(a.alias("symbol_a"), b.alias("symbol_b"))
                    ),
                )
            )
        )
    )
    return pairs


def symbol_post_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of different lexicon symbols with the number of live rows containing both."""
    pairs = _pairs_per_row(load_live_posts(spark, data_dir), load_symbols(spark, data_dir))
    return pairs.groupBy("symbol_a", "symbol_b").agg(F.count(F.lit(1)).alias("posts"))


def symbol_components(spark: SparkSession, data_dir: str, min_posts: int = 5) -> DataFrame:
    """Clusters of symbols linked by co-occurrence in at least ``min_posts`` live rows."""
    edges = symbol_post_cooccurrence(spark, data_dir).where(F.col("posts") >= min_posts).select(
        F.col("symbol_a").alias("a"), F.col("symbol_b").alias("b")
    )
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("symbol"), "component", "size")


def symbol_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of symbols in the weighted graph of which symbol follows which."""
    pairs = symbol_adjacency_pairs(spark, data_dir)
    edges = pairs.select(F.col("first").alias("src"), F.col("second").alias("dst"), F.col("count").cast("double").alias("weight"))
    return page_rank(edges).select(F.col("node").alias("symbol"), "rank")
