"""Indexed searches equal a search through the current texts, however the files arrive. All posts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from contextlens.plans import insights_sql
from contextlens.plans.search_index import indexed_places, indexed_search, near_symbols, read_index, search_index
from contextlens.plans.upsert import merge_files, start_store
from tests.conftest import HEARTS, LAUGH, SMILE, data_dir
from tests.oracle import compare, duck
from tests.test_pair_counts import SYMBOLS, deliveries, lines, posts


def searched(rows, requests):
    gone = {i for _, i, text, _, _ in rows if text is None}
    current = {}
    for _, i, text, time, likes in rows:
        if i not in gone:
            current[i] = max(current.get(i, (-1, -1, "")), (time, -1 if likes is None else likes, text))
    texts = [[c for word in text.split() for c in ([word] if word[0].isalpha() else word)] for _, _, text in current.values()]
    found = set()
    for request, target, window, top in requests:
        for position in [*range(-window, 0), *range(1, window + 1)]:
            near = Counter(t[i + position] for t in texts for i, own in enumerate(t) if own == target and 0 <= i + position < len(t))
            best = sorted((-n, s) for s, n in near.items() if s in SYMBOLS)[: 15 if top is None else max(top, 0)]
            found |= {(request, position, rank, s, -n) for rank, (n, s) in enumerate(best, 1)}
    return found


def test_index_follows_the_archive(spark, fixture_symbols, scratch_dir):
    stored, arriving = deliveries(7)
    root = os.path.join(scratch_dir, "store")
    asked = [(1, SMILE, 1, 2), (2, SMILE, 4, None), (3, HEARTS, 2, 1), (4, LAUGH, 9, 0), (5, "x", 1, 3)]
    requests = spark.createDataFrame(asked, "request_id long, symbol string, window int, top int")
    keep = indexed_places(spark, root, fixture_symbols)
    start_store(spark, root, posts(spark, stored), keep)
    answer = lambda: sorted(tuple(r) for r in search_index(read_index(spark, root), requests).collect())
    assert answer() == sorted(searched(stored, asked))
    for _ in range(2):  # a file that is merged again changes nothing
        merge_files(spark, root, lines(spark, arriving, ["f0", "f1", "f2", "f3", "f4"]), keep)
        assert answer() == sorted(searched(stored + arriving, asked))


def test_search_does_not_shuffle_copies_of_the_index(spark):
    places = [(i * 2, (SMILE, HEARTS, LAUGH)[i % 3]) for i in range(300)]
    index = spark.createDataFrame([(1, places)], "id long, places array<struct<place:int,symbol:string>>")
    requests = spark.createDataFrame([(1, SMILE, 2, 5), (2, SMILE, 3, 5), (3, LAUGH, 0, 5)], "request_id long, symbol string, window int, top int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the requests' size were not known
    try:
        near = near_symbols(index, requests)
        plan = near._jdf.queryExecution().executedPlan().toString()
        found = Counter(tuple(r) for r in near.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert found == {(SMILE, -2, LAUGH): 99, (SMILE, 2, HEARTS): 100}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_indexed_search_matches_sql(spark, folder):
    got, want = compare(indexed_search(spark, data_dir(folder)), duck(data_dir(folder)), insights_sql.INDEXED_SEARCH_SQL)
    assert got == want
