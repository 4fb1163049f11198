"""The whole search on the hand-made post set and its edge rows."""

from __future__ import annotations

import pytest

from contextlens.plans import profiles, reports, symbol_graph
from contextlens.plans.search import context_search, search_summary
from contextlens.sources.posts import POST_SCHEMA, live_posts
from tests.conftest import HEARTS, LAUGH, SMILE, data_dir, post_row


def test_summary(fixture_posts, fixture_symbols):
    row = search_summary(fixture_posts, fixture_symbols, SMILE).collect()[0].asDict()
    assert row == {"total_count": 8, "tweet_count": 6, "match_count": 8, "before_count": 2, "after_count": 2}


def test_context_search_sections(fixture_posts, fixture_symbols):
    result = context_search(fixture_posts, fixture_symbols, SMILE, window=1, top=15)
    table = {(r["section"], r["item"]): (r["rank"], r["value"]) for r in result.as_table().collect()}
    assert table[("summary", "match_count")] == (None, 8)
    assert table[("summary", "total_count")] == (None, 8)
    assert table[("before", LAUGH)] == (1, 1)
    assert table[("before", SMILE)] == (2, 1)
    assert table[("after", SMILE)] == (1, 1)
    assert table[("after", HEARTS)] == (2, 1)
    assert table[("all", SMILE)] == (1, 8)
    assert table[("lang", "en")] == (None, 6)
    merged = {r["symbol"]: (r["count_before"], r["count_after"]) for r in result.neighbours().collect()}
    assert merged == {LAUGH: (1, None), SMILE: (1, 1), HEARTS: (None, 1)}


def test_edge_rows(spark, fixture_symbols):
    rows = [
        post_row(delete={"status": {"id": 5, "id_str": "5", "user_id": 1, "user_id_str": "1"}}),
        post_row(id=3),
        post_row(id=4, text=f"x {SMILE}"),
        post_row(id=5, text="100% sure_thing", lang="en"),
    ]
    posts = live_posts(spark.createDataFrame(rows, POST_SCHEMA))
    row = search_summary(posts, fixture_symbols, SMILE).collect()[0]
    assert (row["total_count"], row["tweet_count"], row["match_count"]) == (3, 1, 1)
    # % and _ are literal characters, not wildcards
    assert search_summary(posts, fixture_symbols, "%").collect()[0]["tweet_count"] == 1
    assert search_summary(posts, fixture_symbols, "_").collect()[0]["tweet_count"] == 1
    assert search_summary(posts, fixture_symbols, "e_t").collect()[0]["tweet_count"] == 1
    assert search_summary(posts, fixture_symbols, "s%e").collect()[0]["tweet_count"] == 0


def test_target_inside_word(spark, fixture_symbols):
    posts = spark.createDataFrame([post_row(id=1, text="other the")], POST_SCHEMA)
    row = search_summary(posts, fixture_symbols, "the").collect()[0]
    assert (row["tweet_count"], row["match_count"]) == (1, 1)
    row = search_summary(posts, fixture_symbols, "th").collect()[0]
    assert (row["tweet_count"], row["match_count"]) == (1, 0)


def test_multi_code_point_target(spark, fixture_symbols):
    heart = "❤️"
    posts = spark.createDataFrame([post_row(id=1, text=f"I {heart} it")], POST_SCHEMA)
    row = search_summary(posts, fixture_symbols, heart).collect()[0]
    assert (row["tweet_count"], row["match_count"]) == (1, 0)


def test_context_search_table_matches_parts(fixture_posts, fixture_symbols):
    from contextlens.plans.search import context_search_table

    parts = context_search(fixture_posts, fixture_symbols, SMILE, window=1, top=2).as_table().collect()
    whole = context_search_table(fixture_posts, fixture_symbols, SMILE, window=1, top=2).collect()
    assert sorted(map(tuple, parts), key=repr) == sorted(map(tuple, whole), key=repr)


def test_context_search_table_without_hits(spark, fixture_symbols):
    from contextlens.plans.search import context_search_table

    posts = spark.createDataFrame([post_row(id=1, text="nothing here", lang="en")], POST_SCHEMA)
    table = {(r["section"], r["item"]): r["value"] for r in context_search_table(posts, fixture_symbols, SMILE).collect()}
    assert table == {
        ("summary", "total_count"): 1,
        ("summary", "tweet_count"): 0,
        ("summary", "match_count"): 0,
        ("summary", "before_count"): 0,
        ("summary", "after_count"): 0,
    }


@pytest.mark.parametrize(
    "report", [reports.search_summary, reports.neighbour_table, symbol_graph.symbol_adjacency_pairs, symbol_graph.symbol_sequences, profiles.token_counts]
)
def test_texts_are_tokenized_once(spark, report):
    plan = report(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
