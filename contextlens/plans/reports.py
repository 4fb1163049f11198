"""Reports over an archive folder: each function takes ``(spark, data_dir)`` plus parameters.

These are the entry points a data team schedules: each reads the tables it
needs from the folder, applies the operators and returns a DataFrame with a
flat, stable schema that can be written or queried further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextlens.functions.tokens import tokenize
from contextlens.operators.context import (
    context_windows,
    count_symbols,
    hit_counts,
    multi_target_rows,
    neighbour_counts,
    neighbour_sides,
    neighbours_at,
    target_hits,
)
from contextlens.operators.symbols import (
    symbol_counts as count_symbol_occurrences,
    symbol_presence,
    symbol_presence_counts as count_symbol_presence,
    top_k,
    with_names,
)
from contextlens.plans import search
from contextlens.plans.tables import load, load_lexicon, load_live_posts, load_symbols
from contextlens.sources.lexicon import broadcast_if, lexicon_from_pairs, lexicon_is_small, resolve_names, symbol_set
from contextlens.sources.posts import as_posts, flat_posts, posts_containing
from contextlens.operators.totals import with_totals

# The archive's most used symbol (U+1F394), searched when no target is given.
DEFAULT_TARGET = "\U0001f394"
DEFAULT_TOP = 15

# Symbols used as the lexicon for general text tables that have none of their own.
PUNCTUATION_SYMBOLS = [".", ",", "!", "%", "*", "&", "$", "|", "#"]


def live_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post row that is not a deletion notice, in the flat layout."""
    return flat_posts(load_live_posts(spark, data_dir))


def total_and_tweet_counts(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Live posts, and live posts whose text contains ``target`` literally."""
    return search.post_counts(load_live_posts(spark, data_dir), target)


def posts_containing_target(spark: SparkSession, data_dir: str, target: str = "%") -> DataFrame:
    """Live posts whose text contains ``target`` as a literal substring."""
    posts = posts_containing(load_live_posts(spark, data_dir), target)
    return posts.select("id", "text", "lang", F.col("user.id").alias("user_id"))


def tokens_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every live text: ``id, pos, token``."""
    posts = load_live_posts(spark, data_dir)
    return posts.select("id", F.posexplode(tokenize("text")).alias("pos", "token")).select(
        "id", F.col("pos").cast("int").alias("pos"), "token"
    )


def context_windows_w1(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """One row per hit with the token before and after it."""
    return context_windows(load_live_posts(spark, data_dir), target, 1)


def context_windows_w2(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """One row per hit with two tokens on each side."""
    return context_windows(load_live_posts(spark, data_dir), target, 2)


def match_count(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Token occurrences of ``target`` over all live posts."""
    hits = target_hits(load_live_posts(spark, data_dir), target, offsets=(), keep=())
    return hits.agg(F.count(F.lit(1)).alias("match_count"))


def _side(spark: SparkSession, data_dir: str, target: str, position: int, window: int) -> DataFrame:
    posts = load_live_posts(spark, data_dir)
    windows = context_windows(posts, target, window, keep=())
    return count_symbols(neighbours_at(windows, load_symbols(spark, data_dir), position, window))


def neighbours_before(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Lexicon symbols right before the target, with how many hits they precede."""
    return _side(spark, data_dir, target, -1, 1)


def neighbours_after(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Lexicon symbols right after the target, with how many hits they follow."""
    return _side(spark, data_dir, target, 1, 1)


def neighbours_at_p2(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET, position: int = 2, window: int = 2) -> DataFrame:
    """Lexicon symbols exactly ``position`` tokens from the target (window ``window``)."""
    return _side(spark, data_dir, target, position, window)


def before_after_counts(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Hits, and hits with a lexicon symbol right before / after."""
    hits = target_hits(load_live_posts(spark, data_dir), target, keep=())
    return hit_counts(hits, load_symbols(spark, data_dir))


def before_top(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` lexicon symbols most often right before the target."""
    return top_k(search.side_counts(load_live_posts(spark, data_dir), load_symbols(spark, data_dir), target, "before"), k)


def after_top(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` lexicon symbols most often right after the target."""
    return top_k(search.side_counts(load_live_posts(spark, data_dir), load_symbols(spark, data_dir), target, "after"), k)


def neighbour_table(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET, k: int = DEFAULT_TOP) -> DataFrame:
    """Top ``k`` before and after, each cut first, merged by symbol."""
    return search.top_neighbour_table(load_live_posts(spark, data_dir), load_symbols(spark, data_dir), target, k)


def symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code point occurrences of each lexicon symbol over all live texts."""
    return count_symbol_occurrences(load_live_posts(spark, data_dir), load_symbols(spark, data_dir))


def all_symbol_top(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` lexicon symbols with the most occurrences."""
    return top_k(symbol_counts(spark, data_dir), k)


def symbol_presence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live posts whose text holds each lexicon symbol at least once."""
    return count_symbol_presence(load_live_posts(spark, data_dir), load_symbols(spark, data_dir))


def language_counts(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Live posts containing ``target`` per language code."""
    return search.language_counts(load_live_posts(spark, data_dir), target)


def location_counts(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Live posts containing ``target`` per location kind and author location text."""
    posts = posts_containing(load_live_posts(spark, data_dir), target)
    return posts.groupBy(F.col("geo.type").alias("geo_type"), F.col("user.location").alias("location")).agg(
        F.count(F.lit(1)).alias("count")
    )


def resolve_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each search request's typed name turned into a lexicon symbol (or null)."""
    requests = load(spark, data_dir, "search_requests")
    resolved = resolve_names(requests, load_lexicon(spark, data_dir))
    return resolved.select("request_id", "emoji_match", "symbol", F.col("symbol").isNotNull().alias("found"))


def symbol_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrence counts of each lexicon symbol with its name."""
    counts = symbol_counts(spark, data_dir)
    return with_names(counts, load_lexicon(spark, data_dir)).select("symbol", "name", "count")


def search_summary(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Five summary counts of one target search."""
    return search.search_summary(load_live_posts(spark, data_dir), load_symbols(spark, data_dir), target)


def context_search(
    spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET, window: int = 1, k: int = DEFAULT_TOP
) -> DataFrame:
    """The whole search as ``section, item, rank, value`` rows."""
    return search.context_search_table(load_live_posts(spark, data_dir), load_symbols(spark, data_dir), target, window, k)


def presence_search(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET, k: int = DEFAULT_TOP) -> DataFrame:
    """Symbols ranked by how many posts containing ``target`` also contain them."""
    posts = posts_containing(load_live_posts(spark, data_dir), target)
    presence = symbol_presence(posts, load_symbols(spark, data_dir))
    counts = presence.groupBy("symbol").agg(F.count(F.lit(1)).alias("posts"))
    return top_k(counts, k, value="posts")


def requests_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search requests with their resolved ``symbol``, and whether they can be answered."""
    requests = load(spark, data_dir, "search_requests")
    resolved = resolve_names(requests, load_lexicon(spark, data_dir))
    status = (
        F.when(F.col("symbol").isNull(), "unknown_name")
        .when(F.col("window") < 1, "bad_window")
        .otherwise("ok")
    )
    return resolved.withColumn("status", status)


def _target_frame(requests: DataFrame) -> DataFrame:
    """Distinct symbols of valid requests, broadcast after a size check."""
    targets = requests.where(F.col("status") == "ok").select(F.col("symbol").alias("target")).distinct()
    return broadcast_if(targets, lexicon_is_small(requests))


def multi_target_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search request with its resolved symbol, status and summary counts.

    All requested targets are searched in one pass over the posts: texts are
    paired with the targets they contain, each pair is tokenized once, and a
    single explode emits one 'tweet' row per pair plus one 'match', 'before'
    and 'after' row per hit; one aggregate by (target, side) then yields every
    count.
    """
    posts = load_live_posts(spark, data_dir)
    symbols = load_symbols(spark, data_dir)
    requests = requests_with_status(spark, data_dir)
    targets = _target_frame(requests)
    rows = multi_target_rows(posts, targets)
    is_hit = F.col("kind") == "match"
    sides = rows.select(
        "target",
        F.inline(
            F.array(
                F.struct(F.col("kind").alias("side"), F.lit(None).cast("string").alias("symbol")),
                F.when(is_hit, F.struct(F.lit("before").alias("side"), F.col("tok_m1").alias("symbol"))),
                F.when(is_hit, F.struct(F.lit("after").alias("side"), F.col("tok_p1").alias("symbol"))),
            )
        ),
    ).where(F.col("side").isNotNull())
    flags = symbols.select(F.col("symbol").alias("_known"), F.lit(True).alias("_is_symbol"))
    flagged = sides.join(flags, F.col("symbol") == F.col("_known"), "left")
    counted = flagged.where(F.col("side").isin("tweet", "match") | F.col("_is_symbol").isNotNull())
    per_target = counted.groupBy("target").agg(
        *[F.count_if(F.col("side") == side).alias(f"{side}_count") for side in ("tweet", "match", "before", "after")]
    )
    total = posts.agg(F.count(F.lit(1)).alias("total_count"))
    ok = F.col("status") == "ok"
    out = with_totals(requests.join(per_target, requests["symbol"] == per_target["target"], "left"), total)
    return out.select(
        "request_id",
        "symbol",
        "status",
        *[
            F.when(ok, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
            for c in ("total_count", "tweet_count", "match_count", "before_count", "after_count")
        ],
    )


def multi_target_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every valid request, its merged top-k neighbour table (k = top, default 15)."""
    from pyspark.sql import Window

    posts = load_live_posts(spark, data_dir)
    symbols = load_symbols(spark, data_dir)
    requests = requests_with_status(spark, data_dir).where(F.col("status") == "ok")
    requests = requests.select("request_id", F.col("symbol").alias("target"), F.coalesce("top", F.lit(DEFAULT_TOP)).alias("k"))
    targets = _target_frame(requests.select(F.col("target").alias("symbol"), F.lit("ok").alias("status")))
    hits = multi_target_rows(posts, targets).where(F.col("kind") == "match")
    side_counts = neighbour_sides(hits, symbols, keep=["target"]).groupBy("target", "side", "symbol").agg(
        F.count(F.lit(1)).alias("count")
    )
    order = Window.partitionBy("target", "side").orderBy(F.col("count").desc(), F.col("symbol").asc())
    ranked = side_counts.withColumn("_rank", F.row_number().over(order))
    per_request = requests.join(ranked, "target").where(F.col("_rank") <= F.col("k"))
    return per_request.groupBy("request_id", "symbol").agg(
        F.max(F.when(F.col("side") == "before", F.col("count"))).alias("count_before"),
        F.max(F.when(F.col("side") == "after", F.col("count"))).alias("count_after"),
    )


def document_context_search(spark: SparkSession, data_dir: str, target: str = "the") -> DataFrame:
    """Neighbour counts of ``target`` over the ``documents`` table with the punctuation lexicon."""
    docs = as_posts(load(spark, data_dir, "documents"), "doc_id", "text", "lang")
    symbols = symbol_set(lexicon_from_pairs(spark, [(s, s) for s in PUNCTUATION_SYMBOLS]))
    hits = target_hits(docs, target, keep=())
    return neighbour_counts(hits, symbols)


def conversation_context_search(spark: SparkSession, data_dir: str, target: str = "the") -> DataFrame:
    """Neighbour counts of ``target`` over conversation turns, per speaker role."""
    turns = as_posts(load(spark, data_dir, "conversations"), "conv_id", "text", "role")
    symbols = symbol_set(lexicon_from_pairs(spark, [(s, s) for s in PUNCTUATION_SYMBOLS]))
    hits = target_hits(turns, target, keep=(F.col("lang").alias("role"),))
    return neighbour_counts(hits, symbols, keep=["role"])


# ---------------------------------------------------------------- raw archive lines


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw archive lines parsed with the fixed post schema, one row per non-blank line."""
    from contextlens.sources.archive import parse_post_lines, scan_table

    lines = load(spark, data_dir, "archive_lines")
    return scan_table(parse_post_lines(lines, keep=("file_name", "line_no")))


def archive_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw archive lines parsed with a schema inferred from the lines themselves."""
    from contextlens.sources.archive import parse_with_inferred_schema

    return parse_with_inferred_schema(load(spark, data_dir, "archive_lines"), keep=("file_name", "line_no"))


def archive_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the archive's records with its value types, how many lines have it, and in which files."""
    from contextlens.sources.records import field_profile

    return field_profile(load(spark, data_dir, "archive_lines"))


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive line routed to posts, deletions or quarantine; the routed tables are written too."""
    from contextlens.session import work_folder
    from contextlens.sources.archive import route_lines

    lines = load(spark, data_dir, "archive_lines")
    return route_lines(lines, work_folder(spark, "archive-validation"))


def posts_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live posts written as JSON-lines files and read back with the fixed schema."""
    from contextlens.session import work_folder
    from contextlens.sources.posts import read_posts_json
    from contextlens.sources.sinks import write_posts_json

    folder = work_folder(spark, "posts-json")
    write_posts_json(load_live_posts(spark, data_dir), folder)
    return flat_posts(read_posts_json(spark, folder))


def result_csv_export(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET, k: int = DEFAULT_TOP) -> DataFrame:
    """Write the three result tables as headed CSV and read the neighbour table back."""
    from contextlens.session import work_folder
    from contextlens.sources.sinks import read_neighbour_csv, write_results

    posts = load_live_posts(spark, data_dir)
    symbols = load_symbols(spark, data_dir)
    neighbours = search.top_neighbour_table(posts, symbols, target, k)
    languages = search.language_counts(posts, target)
    all_top = top_k(count_symbol_occurrences(posts, symbols), k)
    folder = work_folder(spark, "result-csv")
    paths = write_results(neighbours, languages, all_top, folder)
    return read_neighbour_csv(spark, paths["neighbours"])


# ---------------------------------------------------------------- deliveries and deletions


def post_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per post id among live rows (deletion notices ignored)."""
    from contextlens.operators.dedup import latest_by_id

    live = load_live_posts(spark, data_dir).withColumn("user_id", F.col("user.id"))
    return latest_by_id(live).select(
        "id", "text", "lang", "retweet_count", "favorite_count", "created_at", "user_id", "timestamp_ms"
    )


def apply_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts with every post a notice names removed, written as the new stored table."""
    from contextlens.operators.dedup import apply_deletions as current_posts
    from contextlens.session import work_folder

    folder = work_folder(spark, "stored-posts")
    current_posts(load(spark, data_dir, "posts")).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def deleted_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: deletion notices, and how many name a post present in the archive."""
    from contextlens.operators.dedup import deleted_ids

    posts = load(spark, data_dir, "posts")
    present = deleted_ids(posts.where(F.col("delete").isNull()), "id").select(F.col("id").alias("_pid"), F.lit(True).alias("_present"))
    notices = posts.where(F.col("delete").isNotNull()).select(
        F.col("delete.status.user_id").alias("user_id"), F.col("delete.status.id").alias("_nid")
    )
    flagged = notices.join(present, notices["_nid"] == present["_pid"], "left")
    return flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("notices"), F.count_if(F.coalesce("_present", F.lit(False))).alias("matched")
    )


def archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts (deletions applied) with the archive files merged in; merging twice changes nothing."""
    from contextlens.plans.upsert import merge_files, read_store, start_store
    from contextlens.session import work_folder

    store = work_folder(spark, "post-store")
    start_store(spark, store, load(spark, data_dir, "posts"))
    lines = load(spark, data_dir, "archive_lines")
    merge_files(spark, store, lines)
    merge_files(spark, store, lines)
    return read_store(spark, store)
