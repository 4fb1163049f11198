"""Every report with reference SQL agrees with DuckDB on the sf0.01 archive."""

from __future__ import annotations

import pytest

from contextlens.plans import reports, reports_sql
from tests.conftest import data_dir
from tests.oracle import compare, duck

CASES = {
    "live_posts": (reports.live_posts, reports_sql.LIVE_POSTS_SQL),
    "total_and_tweet_counts": (reports.total_and_tweet_counts, reports_sql.TOTAL_AND_TWEET_COUNTS_SQL),
    "posts_containing_target": (reports.posts_containing_target, reports_sql.POSTS_CONTAINING_PERCENT_SQL),
    "tokens_flat": (reports.tokens_flat, reports_sql.TOKENS_FLAT_SQL),
    "context_windows_w1": (reports.context_windows_w1, reports_sql.CONTEXT_WINDOWS_W1_SQL),
    "context_windows_w2": (reports.context_windows_w2, reports_sql.CONTEXT_WINDOWS_W2_SQL),
    "match_count": (reports.match_count, reports_sql.MATCH_COUNT_SQL),
    "neighbours_before": (reports.neighbours_before, reports_sql.NEIGHBOURS_BEFORE_SQL),
    "neighbours_after": (reports.neighbours_after, reports_sql.NEIGHBOURS_AFTER_SQL),
    "neighbours_at_p2": (reports.neighbours_at_p2, reports_sql.NEIGHBOURS_AT_P2_SQL),
    "before_after_counts": (reports.before_after_counts, reports_sql.BEFORE_AFTER_COUNTS_SQL),
    "before_top": (reports.before_top, reports_sql.BEFORE_TOP_SQL),
    "after_top": (reports.after_top, reports_sql.AFTER_TOP_SQL),
    "neighbour_table": (reports.neighbour_table, reports_sql.NEIGHBOUR_TABLE_SQL),
    "symbol_counts": (reports.symbol_counts, reports_sql.SYMBOL_COUNTS_SQL),
    "all_symbol_top": (reports.all_symbol_top, reports_sql.ALL_SYMBOL_TOP_SQL),
    "symbol_presence_counts": (reports.symbol_presence_counts, reports_sql.SYMBOL_PRESENCE_COUNTS_SQL),
    "language_counts": (reports.language_counts, reports_sql.LANGUAGE_COUNTS_SQL),
    "location_counts": (reports.location_counts, reports_sql.LOCATION_COUNTS_SQL),
    "resolve_symbol": (reports.resolve_symbol, reports_sql.RESOLVE_SYMBOL_SQL),
    "symbol_names": (reports.symbol_names, reports_sql.SYMBOL_NAMES_SQL),
    "search_summary": (reports.search_summary, reports_sql.SEARCH_SUMMARY_SQL),
    "context_search": (reports.context_search, reports_sql.CONTEXT_SEARCH_SQL),
    "presence_search": (reports.presence_search, reports_sql.PRESENCE_SEARCH_SQL),
    "document_context_search": (reports.document_context_search, reports_sql.DOCUMENT_CONTEXT_SEARCH_SQL),
    "conversation_context_search": (reports.conversation_context_search, reports_sql.CONVERSATION_CONTEXT_SEARCH_SQL),
    "multi_target_search": (reports.multi_target_search, reports_sql.MULTI_TARGET_SEARCH_SQL),
    "multi_target_neighbours": (reports.multi_target_neighbours, reports_sql.MULTI_TARGET_NEIGHBOURS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param) if request.param != "odd" else data_dir("odd")


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, folder, name):
    fn, sql = CASES[name]
    got, want = compare(fn(spark, folder), duck(folder), sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"{name}: missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


ARCHIVE_CASES = {
    "archive_scan": (reports.archive_scan, reports_sql.ARCHIVE_SCAN_SQL),
}


@pytest.mark.parametrize("name", sorted(ARCHIVE_CASES))
def test_archive_report_matches_sql(spark, folder, name):
    fn, sql = ARCHIVE_CASES[name]
    got, want = compare(fn(spark, folder), duck(folder), sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"{name}: missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"


def test_archive_validation_matches_sql(spark, folder):
    from contextlens.sources.archive import line_status
    from tests.oracle import rows_of

    lines = spark.read.parquet(f"{folder}/archive_lines.parquet")
    got = rows_of(tuple(r) for r in line_status(lines).select("file_name", "line_no", "status", "post_id").collect())
    want = rows_of(duck(folder).sql(reports_sql.ARCHIVE_VALIDATION_SQL).fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
