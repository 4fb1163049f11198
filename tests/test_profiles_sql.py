"""Profile, symbol-relation, deletion and estimate reports agree with DuckDB."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from contextlens.plans import estimates, profiles, profiles_sql, reports, symbol_graph
from tests.conftest import data_dir
from tests.oracle import compare, duck

CASES = {
    "token_counts": (profiles.token_counts, profiles_sql.TOKEN_COUNTS_SQL),
    "hashtag_counts": (profiles.hashtag_counts, profiles_sql.HASHTAG_COUNTS_SQL),
    "mention_counts": (profiles.mention_counts, profiles_sql.MENTION_COUNTS_SQL),
    "non_lexicon_symbol_counts": (profiles.non_lexicon_symbol_counts, profiles_sql.NON_LEXICON_SYMBOL_COUNTS_SQL),
    "tokens_per_post_stats": (profiles.tokens_per_post_stats, profiles_sql.TOKENS_PER_POST_STATS_SQL),
    "target_lang_share": (profiles.target_lang_share, profiles_sql.TARGET_LANG_SHARE_SQL),
    "user_target_usage": (profiles.user_target_usage, profiles_sql.USER_TARGET_USAGE_SQL),
    "top_authors": (profiles.top_authors, profiles_sql.TOP_AUTHORS_SQL),
    "capture_delay_stats": (profiles.capture_delay_stats, profiles_sql.CAPTURE_DELAY_STATS_SQL),
    "hourly_target_posts": (profiles.hourly_target_posts, profiles_sql.HOURLY_TARGET_POSTS_SQL),
    "daily_symbol_counts": (profiles.daily_symbol_counts, profiles_sql.DAILY_SYMBOL_COUNTS_SQL),
    "symbol_counts_by_language": (profiles.symbol_counts_by_language, profiles_sql.SYMBOL_COUNTS_BY_LANGUAGE_SQL),
    "top_symbols_per_language": (profiles.top_symbols_per_language, profiles_sql.TOP_SYMBOLS_PER_LANGUAGE_SQL),
    "neighbours_by_language": (profiles.neighbours_by_language, profiles_sql.NEIGHBOURS_BY_LANGUAGE_SQL),
    "neighbour_word_top": (profiles.neighbour_word_top, profiles_sql.NEIGHBOUR_WORD_TOP_SQL),
    "window_sequence_top": (profiles.window_sequence_top, profiles_sql.WINDOW_SEQUENCE_TOP_SQL),
    "geo_cell_counts": (profiles.geo_cell_counts, profiles_sql.GEO_CELL_COUNTS_SQL),
    "repeated_text_groups": (profiles.repeated_text_groups, profiles_sql.REPEATED_TEXT_GROUPS_SQL),
    "engagement_by_symbol": (profiles.engagement_by_symbol, profiles_sql.ENGAGEMENT_BY_SYMBOL_SQL),
    "neighbour_lift": (profiles.neighbour_lift, profiles_sql.NEIGHBOUR_LIFT_SQL),
    "deleted_post_counts": (reports.deleted_post_counts, profiles_sql.DELETED_POST_COUNTS_SQL),
    "archive_upsert": (reports.archive_upsert, profiles_sql.ARCHIVE_UPSERT_SQL),
    "symbol_adjacency_pairs": (symbol_graph.symbol_adjacency_pairs, profiles_sql.SYMBOL_ADJACENCY_PAIRS_SQL),
    "symbol_post_cooccurrence": (symbol_graph.symbol_post_cooccurrence, profiles_sql.SYMBOL_POST_COOCCURRENCE_SQL),
    "symbol_sequences": (symbol_graph.symbol_sequences, profiles_sql.SYMBOL_SEQUENCES_SQL),
    "approx_symbol_heavy_hitters": (estimates.approx_symbol_heavy_hitters, profiles_sql.APPROX_SYMBOL_HEAVY_HITTERS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, folder, name):
    fn, sql = CASES[name]
    got, want = compare(fn(spark, folder), duck(folder), sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"{name}: missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"


@pytest.mark.parametrize("name", ["post_dedup", "apply_deletions"])
def test_current_posts_keys(spark, folder, name):
    fn = getattr(reports, name)
    sql = profiles_sql.POST_DEDUP_KEYS_SQL if name == "post_dedup" else profiles_sql.APPLY_DELETIONS_KEYS_SQL
    df = fn(spark, folder).select("id", "timestamp_ms", "retweet_count", "favorite_count")
    got, want = compare(df, duck(folder), sql)
    assert got == want


@pytest.mark.parametrize("name", ["capture_delay_stats", "daily_symbol_counts", "hourly_target_posts"])
def test_days_do_not_depend_on_the_session_time_zone(spark, name):
    fn, sql = CASES[name]
    want = compare(fn(spark, data_dir("sf0.001")), duck(data_dir("sf0.001")), sql)[1]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        stamp = lambda c: F.unix_timestamp(c) if c == "hour" else F.col(c)
        table = fn(spark, data_dir("sf0.001"))
        got = Counter(tuple(r) for r in table.select(*[stamp(c).alias(c) for c in table.columns]).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    epoch = lambda v: int(v.replace(tzinfo=timezone.utc).timestamp()) if isinstance(v, datetime) else v
    assert got == Counter({tuple(map(epoch, row)): n for row, n in want.items()})
