"""Estimates in bounded memory: heavy hitters, distinct authors, quantiles and sampled shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextlens.functions.tokens import tokenize
from contextlens.operators.symbols import symbol_counts, symbol_presence
from contextlens.plans.reports import DEFAULT_TARGET
from contextlens.plans.tables import load_live_posts, load_symbols
from contextlens.operators.totals import with_totals

QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_symbol_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Lexicon symbols making up at least ``share`` of all symbol occurrences, with their counts.

    Occurrences are only counted for lexicon symbols, so the aggregation state
    is bounded by the lexicon size on every task (a partial count per symbol),
    and the counts are exact, well inside the allowed error.
    """
    counts = symbol_counts(load_live_posts(spark, data_dir), load_symbols(spark, data_dir))
    total = counts.agg(F.sum("count").alias("_n"))
    return with_totals(counts, total).where(F.col("count") >= F.lit(share) * F.col("_n")).select(
        "symbol", F.col("count").alias("est_count")
    )


# Below this estimate a symbol's authors are counted exactly.
EXACT_BELOW = 1000


def approx_distinct_users_per_symbol(
    spark: SparkSession, data_dir: str, rsd: float = 0.01, exact_below: int = EXACT_BELOW
) -> DataFrame:
    """Distinct authors per lexicon symbol: HyperLogLog++ sketches, exact where the count is small.

    One sketch per symbol (relative standard deviation ``rsd``) is merged
    across tasks in bounded memory. For small counts the sketch can be off by
    one when two authors share a register, which is a large relative error, so
    symbols whose estimate is below ``exact_below`` are recounted exactly from
    their distinct (symbol, author) pairs: at most ``exact_below`` authors for
    each of them, and the estimated symbols are bounded by the lexicon size.
    """
    posts = load_live_posts(spark, data_dir).select(F.col("user.id").alias("user_id"), "text")
    presence = symbol_presence(posts, load_symbols(spark, data_dir), keep=["user_id"])
    estimated = presence.groupBy("symbol").agg(F.approx_count_distinct("user_id", rsd).alias("users"))
    small = estimated.where(F.col("users") < exact_below).select("symbol")
    pairs = presence.join(small, "symbol", "left_semi").select("symbol", "user_id").distinct()
    exact = pairs.groupBy("symbol").agg(F.count("user_id").alias("users"))
    return estimated.where(F.col("users") >= exact_below).unionByName(exact)


def approx_tokens_per_post_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of tokens per live row (rank error about 1/``accuracy``)."""
    posts = load_live_posts(spark, data_dir)
    n = F.coalesce(F.size(tokenize("text")), F.lit(0))
    sizes = posts.select(F.greatest(n, F.lit(0)).alias("n"))
    qs = sizes.agg(F.percentile_approx("n", QUANTILES, accuracy).alias("v"))
    return qs.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("tokens")))
    ).select(F.col("q").cast("double").alias("q"), F.col("tokens").cast("bigint").alias("tokens"))


def sampled_target_share(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """Share of live rows containing ``target``, estimated from a Bernoulli sample of ``fraction``."""
    sample = load_live_posts(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    hit = F.coalesce(F.col("text").contains(F.lit(target)), F.lit(False))
    counts = sample.agg(F.count(F.lit(1)).alias("sampled"), F.count_if(hit).alias("matching"))
    return counts.withColumn("share", F.when(F.col("sampled") > 0, F.col("matching") / F.col("sampled")).cast("double"))
