"""Descriptive reports over live posts: tokens, hashtags, mentions, authors, time and place.

Every report is a single scan of the post table followed by grouped
aggregates; where a report needs both per-occurrence and per-post figures
for the same key, both come out of one generator over the row, so a text is
tokenized once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contextlens.functions.text import normalize_text, parse_created_at, utc_day
from contextlens.functions.tokens import tokenize
from contextlens.operators.context import neighbour_counts, target_hits
from contextlens.operators.symbols import symbol_counts as count_symbols_by, top_k, top_k_per_group
from contextlens.plans.reports import DEFAULT_TARGET, DEFAULT_TOP
from contextlens.plans.tables import load, load_live_posts, load_symbols
from contextlens.sources.posts import posts_containing
from contextlens.operators.totals import with_totals

WORD_START = r"^['#@]?[\p{L}\p{N}_]"


def _occurrences_and_posts(posts: DataFrame, tokens, keep=()) -> DataFrame:
    """Rows ``keep..., token, occ, pres``: one per token occurrence (occ=1) and one per distinct token of a row (pres=1)."""
    rows = posts.select(*keep, tokens.alias("_t"))
    occ = F.transform("_t", lambda t: F.struct(t.alias("token"), F.lit(1).alias("occ"), F.lit(0).alias("pres")))
    pres = F.transform(F.array_distinct("_t"), lambda t: F.struct(t.alias("token"), F.lit(0).alias("occ"), F.lit(1).alias("pres")))
    return rows.select(*keep, F.inline_outer(F.concat(occ, pres))).where(F.col("token").isNotNull())


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct token: occurrences and live rows containing it."""
    rows = _occurrences_and_posts(load_live_posts(spark, data_dir), tokenize("text"))
    return rows.groupBy("token").agg(F.sum("occ").cast("bigint").alias("count"), F.sum("pres").cast("bigint").alias("posts"))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag tokens ('#' then a letter, digit or _): occurrences and live rows containing them."""
    tags = F.filter(tokenize("text"), lambda t: t.rlike(r"^#[\p{L}\p{N}_]"))
    rows = _occurrences_and_posts(load_live_posts(spark, data_dir).where(F.col("text").contains("#")), tags)
    return rows.groupBy(F.col("token").alias("hashtag")).agg(
        F.sum("occ").cast("bigint").alias("count"), F.sum("pres").cast("bigint").alias("posts")
    )


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention tokens ('@' then a letter, digit or _): occurrences and distinct authors mentioning them."""
    posts = load_live_posts(spark, data_dir).where(F.col("text").contains("@"))
    mentions = F.filter(tokenize("text"), lambda t: t.rlike(r"^@[\p{L}\p{N}_]"))
    rows = posts.select(F.col("user.id").alias("user_id"), F.explode(mentions).alias("mention"))
    return rows.groupBy("mention").agg(F.count(F.lit(1)).alias("count"), F.count_distinct("user_id").alias("authors"))


def non_lexicon_symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-code-point non-word tokens that are not lexicon symbols, with occurrences."""
    posts = load_live_posts(spark, data_dir)
    singles = F.filter(tokenize("text"), lambda t: ~t.rlike(WORD_START))
    rows = posts.select(F.explode(singles).alias("token"))
    unknown = rows.join(load_symbols(spark, data_dir).select(F.col("symbol").alias("token")), "token", "left_anti")
    return unknown.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def tokens_per_post_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: live rows, total tokens, least / greatest / mean tokens per row."""
    posts = load_live_posts(spark, data_dir)
    n = F.coalesce(F.size(tokenize("text")), F.lit(0)).cast("bigint")
    sized = posts.select("lang", F.greatest(n, F.lit(0)).alias("n"))
    return sized.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("n").cast("bigint").alias("tokens"),
        F.min("n").alias("min_tokens"),
        F.max("n").alias("max_tokens"),
        (F.sum("n") / F.count(F.lit(1))).cast("double").alias("avg_tokens"),
    )


def target_lang_share(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Per language: live rows, rows containing ``target`` and their share."""
    posts = load_live_posts(spark, data_dir)
    hit = F.coalesce(F.col("text").contains(F.lit(target)), F.lit(False))
    counts = posts.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"), F.count_if(hit).alias("matching"))
    return counts.withColumn("share", (F.col("matching") / F.col("posts")).cast("double"))


def user_target_usage(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Per author with a live row containing ``target``: such rows and target tokens written."""
    posts = posts_containing(load_live_posts(spark, data_dir), target)
    hits = F.size(F.filter(tokenize("text"), lambda t: t == F.lit(target)))
    return posts.groupBy(F.col("user.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum(hits).cast("bigint").alias("hits")
    )


def top_authors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most live rows, their latest screen name and share of all live rows."""
    posts = load_live_posts(spark, data_dir)
    per_author = posts.where(F.col("user.id").isNotNull()).groupBy(F.col("user.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.max_by(F.col("user.screen_name"), F.col("timestamp_ms").cast("bigint")).alias("screen_name"),
    )
    total = posts.agg(F.count(F.lit(1)).alias("_all"))
    best = per_author.orderBy(F.col("posts").desc(), F.col("user_id").asc()).limit(k)
    order = Window.orderBy(F.col("posts").desc(), F.col("user_id").asc())
    return with_totals(best, total).select(
        F.row_number().over(order).cast("int").alias("rank"),
        "user_id",
        "screen_name",
        "posts",
        (F.col("posts") / F.col("_all")).cast("double").alias("share"),
    )


def capture_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture day: live rows, rows more than 10 minutes late, rows of unknown delay, greatest delay."""
    posts = load_live_posts(spark, data_dir)
    capture_ms = F.col("timestamp_ms").cast("bigint")
    created_s = F.unix_timestamp(parse_created_at("created_at"))
    delay = F.floor((capture_ms - created_s * 1000) / 1000).cast("bigint")
    rows = posts.select(utc_day(capture_ms / 1000).alias("day"), delay.alias("delay"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("delay") > 600).alias("late"),
        F.count_if(F.col("delay").isNull()).alias("unknown"),
        F.max("delay").alias("max_delay"),
    )


def hourly_target_posts(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Live rows containing ``target`` per creation hour (UTC); unparsed times form the null hour."""
    posts = posts_containing(load_live_posts(spark, data_dir), target)
    hour = F.timestamp_seconds(F.floor(F.unix_timestamp(parse_created_at("created_at")) / 3600) * 3600)
    return posts.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("posts"))


def daily_symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon symbol occurrences per creation day (late posts count on their creation day)."""
    posts = load_live_posts(spark, data_dir)
    day = utc_day(F.unix_timestamp(parse_created_at("created_at"))).alias("day")
    return count_symbols_by(posts, load_symbols(spark, data_dir), by=[day])


def symbol_counts_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon symbol occurrences per post language."""
    return count_symbols_by(load_live_posts(spark, data_dir), load_symbols(spark, data_dir), by=["lang"])


def top_symbols_per_language(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most used lexicon symbols within each language."""
    counts = symbol_counts_by_language(spark, data_dir)
    return top_k_per_group(counts, "lang", k)


def neighbours_by_language(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Before / after neighbour counts of ``target`` per post language."""
    hits = target_hits(load_live_posts(spark, data_dir), target, keep=("lang",))
    return neighbour_counts(hits, load_symbols(spark, data_dir), keep=["lang"])


def neighbour_word_top(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET, k: int = DEFAULT_TOP) -> DataFrame:
    """Per side, the ``k`` most frequent tokens of any kind right before / after ``target``."""
    hits = target_hits(load_live_posts(spark, data_dir), target, keep=())
    sides = hits.select(
        F.inline(
            F.array(
                F.struct(F.lit("before").alias("side"), F.col("tok_m1").alias("token")),
                F.struct(F.lit("after").alias("side"), F.col("tok_p1").alias("token")),
            )
        )
    ).where(F.col("token") != "")
    counts = sides.groupBy("side", "token").agg(F.count(F.lit(1)).alias("count"))
    return top_k_per_group(counts, "side", k, key="token")


def window_sequence_top(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` most frequent (token before, token after) windows around ``target``."""
    hits = target_hits(load_live_posts(spark, data_dir), target, keep=())
    counts = hits.groupBy("tok_m1", "tok_p1").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("tok_m1").asc(), F.col("tok_p1").asc()]
    best = counts.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "tok_m1", "tok_p1", "count")


def geo_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geotagged live rows per one-degree latitude/longitude cell."""
    posts = load_live_posts(spark, data_dir)
    lat, lon = F.get(F.col("geo.coordinates"), 0), F.get(F.col("geo.coordinates"), 1)
    tagged = posts.where(lat.isNotNull() & lon.isNotNull())
    return tagged.groupBy(F.floor(lat).cast("int").alias("lat_cell"), F.floor(lon).cast("int").alias("lon_cell")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def repeated_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised texts shared by at least two live rows, with rows, distinct ids and distinct authors.

    The distinct counts are planned as a first aggregation on (text, id) and
    (text, author) keys, which spreads a hot text over many tasks, followed by
    partial counts per text: a text repeated by one busy account never lands
    whole in one task.
    """
    posts = load_live_posts(spark, data_dir).where(F.col("text").isNotNull())
    normed = posts.select(normalize_text("text").alias("norm_text"), "id", F.col("user.id").alias("user_id"))
    groups = normed.groupBy("norm_text").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("id").alias("ids"), F.count_distinct("user_id").alias("users")
    )
    return groups.where(F.col("posts") >= 2)


def engagement_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lexicon symbol: current posts using it, and the sums of their reshares and likes."""
    from contextlens.operators.dedup import latest_by_id
    from contextlens.operators.symbols import symbol_presence

    live = load_live_posts(spark, data_dir).withColumn("user_id", F.col("user.id"))
    current = latest_by_id(live)
    presence = symbol_presence(current, load_symbols(spark, data_dir), keep=["retweet_count", "favorite_count"])
    return presence.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum("retweet_count"), F.lit(0)).cast("bigint").alias("retweets"),
        F.coalesce(F.sum("favorite_count"), F.lit(0)).cast("bigint").alias("favorites"),
    )


def neighbour_lift(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Lexicon symbols next to ``target`` more (or less) often than their overall frequency predicts."""
    posts = load_live_posts(spark, data_dir)
    symbols = load_symbols(spark, data_dir)
    hits = target_hits(posts, target, keep=())
    near = neighbour_counts(hits, symbols).select("symbol", (F.col("count_before") + F.col("count_after")).alias("neighbours"))
    overall = count_symbols_by(posts, symbols)
    joined = with_totals(near.join(overall, "symbol", "left"), near.agg(F.sum("neighbours").alias("_m")))
    joined = with_totals(joined, overall.agg(F.sum("count").alias("_n")))
    lift = (F.col("neighbours") / F.col("_m")) / (F.col("count") / F.col("_n"))
    return joined.select("symbol", "neighbours", F.when(F.col("count") > 0, lift).cast("double").alias("lift"))
