"""Context search for symbols as readers see them: flags, skin tones, families and keycaps in one piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contextlens.functions.tokens import whole_symbol_pattern
from contextlens.operators.symbols import with_names
from contextlens.plans.tables import load_lexicon, load_live_posts
from contextlens.sources.lexicon import lexicon_is_small, symbol_set


def whole_tokens(text: Column | str, lexicon: DataFrame) -> Column:
    """The tokens of a text, with the longest lexicon symbol taken whole where one begins.

    The symbols become part of a pattern on the Spark driver, so the lexicon has to be small.
    """
    if not lexicon_is_small(lexicon):
        raise ValueError("the lexicon is too large for a token pattern")
    symbols = [r["symbol"] for r in lexicon.select("symbol").where(F.length("symbol") > 0).distinct().collect()]
    return F.regexp_extract_all(text, F.lit(whole_symbol_pattern(symbols)), 0)


def symbol_contexts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``symbol, hits, posts, before_count, after_count, top_before, top_after`` for every symbol that a text holds.

    Each text gives a row for every token and one for every different token (at negative positions), so hits and
    posts come from one pass. Only symbols and their neighbouring symbols are counted and shuffled.
    """
    symbols = symbol_set(lexicon)
    tokens = posts.select(whole_tokens("text", lexicon).alias("_t")).select("_t", F.array_distinct("_t").alias("_d"))
    positions = F.when(F.size("_t") > 0, F.sequence(-F.size("_d"), F.size("_t") - 1))
    at = F.col("_pos")
    placed = tokens.select("_t", "_d", F.explode_outer(positions).alias("_pos")).select(
        F.when(at < 0, F.get("_d", -at - 1)).otherwise(F.get("_t", at)).alias("symbol"),
        F.when(at >= 0, F.get("_t", at - 1)).alias("before"),
        F.when(at >= 0, F.get("_t", at + 1)).alias("after"),
        (at >= 0).alias("hit"),
    )
    found = placed.join(symbols, "symbol", "left_semi").select(
        "symbol",
        F.inline(
            F.array(
                F.struct(F.when(F.col("hit"), "hit").otherwise("post").alias("kind"), F.lit(None).cast("string").alias("other")),
                F.struct(F.lit("before").alias("kind"), F.col("before").alias("other")),
                F.struct(F.lit("after").alias("kind"), F.col("after").alias("other")),
            )
        ),
    )
    beside = symbols.select(F.col("symbol").alias("other"), F.lit(True).alias("_known"))
    counted = found.join(beside, "other", "left").where(F.col("kind").isin("hit", "post") | F.col("_known"))
    counts = counted.groupBy("symbol", "kind", "other").agg(F.count(F.lit(1)).alias("n"))

    def total(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).cast("long")

    def most(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct((-F.col("n")).alias("n"), "other")))["other"]

    return counts.groupBy("symbol").agg(
        total("hit").alias("hits"),
        total("post").alias("posts"),
        total("before").alias("before_count"),
        total("after").alias("after_count"),
        most("before").alias("top_before"),
        most("after").alias("top_after"),
    )


def whole_symbol_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses and neighbours of every lexicon symbol, each found whole, with its name."""
    lexicon = load_lexicon(spark, data_dir)
    found = with_names(symbol_contexts(load_live_posts(spark, data_dir), lexicon), lexicon)
    return found.select("symbol", "name", "hits", "posts", "before_count", "after_count", "top_before", "top_after")
