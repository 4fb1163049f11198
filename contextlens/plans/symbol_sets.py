"""Combinations of symbols, of any size, that posts often use together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextlens.operators.symbols import symbol_presence
from contextlens.plans.tables import load_live_posts, load_symbols

#: A set is frequent if at least one live post in so many holds it.
ONE_IN = 200


def frequent_sets(posts: DataFrame, symbols: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """``symbols, size, posts, lift`` for every frequent set of two or more symbols.

    ``lift`` is how many times more posts hold the set than if its symbols were spread independently.
    Sets are grown along trees of common beginnings, one for each symbol's posts, so equal posts are counted
    together and no combination is tried that isn't frequent. Repeated rows each count.
    """
    total = posts.count()
    schema = "symbols string, size int, posts long, lift double"
    if not total:
        return posts.sparkSession.createDataFrame([], schema)
    presence = symbol_presence(posts.select(F.monotonically_increasing_id().alias("_row"), "text"), symbols, keep=["_row"])
    sets = presence.groupBy("_row").agg(F.collect_set("symbol").alias("items"))
    found_in, least = sets.count(), -(-total // one_in)
    if found_in < least:
        return posts.sparkSession.createDataFrame([], schema)
    # Half a post less than the least number, so that rounding can't shift the bound.
    frequent = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / found_in).fit(sets).freqItemsets
    sets_found = frequent.select(F.array_sort("items").alias("items"), F.col("freq").alias("posts"))
    single = sets_found.where(F.size("items") == 1)
    shares = single.agg(F.map_from_entries(F.collect_list(F.struct(F.col("items")[0], F.col("posts") / total)))).first()[0] or {}
    known = F.create_map(*[F.lit(x) for pair in sorted(shares.items()) for x in pair]) if shares else F.create_map()
    expected = F.aggregate("items", F.lit(1.0), lambda product, item: product * known[item])
    return sets_found.where(F.size("items") >= 2).select(
        F.array_join("items", "").alias("symbols"), F.size("items").alias("size"), "posts", (F.col("posts") / total / expected).alias("lift")
    )


def frequent_symbol_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every combination of lexicon symbols that at least one live post in 200 holds."""
    return frequent_sets(load_live_posts(spark, data_dir), load_symbols(spark, data_dir))
