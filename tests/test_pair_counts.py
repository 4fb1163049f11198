"""Refreshed pair counts equal a recount in Python, however the files arrive. All posts are made up for the tests."""

from __future__ import annotations

import json
import os
import random
from collections import Counter

import pytest

from contextlens.plans import post_table, profiles_sql
from contextlens.plans.pair_counts import pair_counts, pair_counts_refresh, refresh_pair_counts, start_pair_counts
from contextlens.sources.posts import POST_SCHEMA
from tests.conftest import HEARTS, LAUGH, SMILE, data_dir, post_row
from tests.oracle import compare, duck

SYMBOLS = [SMILE, HEARTS, LAUGH]


def deliveries(seed):
    """Stored rows and archive lines as (file, id, text or None for a notice, time, likes)."""
    pick = random.Random(seed)
    text = lambda: " ".join(pick.choices([*SYMBOLS, SMILE * 3, HEARTS + LAUGH, "word", "a-b"], k=pick.randint(0, 6)))
    rows = [(f"f{pick.randint(0, 4)}", pick.randint(1, 40), text() if pick.random() < 0.85 else None, pick.randint(1, 9), pick.choice([None, 1, 2])) for _ in range(260)]
    return rows[:80], rows[80:]


def recount(rows):
    gone = {i for _, i, text, _, _ in rows if text is None}
    current = {}
    for _, i, text, time, likes in rows:
        if i not in gone:
            current[i] = max(current.get(i, (-1, -1, "")), (time, -1 if likes is None else likes, text))
    counts = Counter()
    for _, _, text in current.values():
        tokens = [c for word in text.split() for c in ([word] if word[0].isalpha() else word)]
        counts.update((a, b) for a, b in zip(tokens, tokens[1:], strict=False) if a in SYMBOLS and b in SYMBOLS)
    return counts


def posts(spark, rows):
    notice = lambda i: {"status": {"id": i, "id_str": str(i), "user_id": 1, "user_id_str": "1"}}
    made = [post_row(delete=notice(i), timestamp_ms="1") if t is None else post_row(id=i, text=t, timestamp_ms=str(ms), retweet_count=n) for _, i, t, ms, n in rows]
    return spark.createDataFrame(made, POST_SCHEMA)


def lines(spark, rows, files):
    made = []
    for k, (file, i, text, time, likes) in enumerate(rows):
        record = {"delete": {"status": {"id": i}}} if text is None else {"id": i, "text": text, "timestamp_ms": str(time), "retweet_count": likes}
        if file in files:
            made.append((file, k, json.dumps(record)))
    return spark.createDataFrame(made, "file_name string, line_no bigint, line string")


def found(table):
    return Counter({(r["first"], r["second"]): r["count"] for r in table.collect()})


@pytest.mark.parametrize("groups", [["f0 f1 f2 f3 f4"], ["f4 f1", "f0", "f2 f3"]])
def test_refresh_equals_recount(spark, fixture_symbols, scratch_dir, monkeypatch, groups):
    stored, arriving = deliveries(len(groups))
    root = os.path.join(scratch_dir, "store")
    start_pair_counts(spark, root, posts(spark, stored), fixture_symbols)
    assert found(pair_counts(spark, root)) == recount(stored)
    seen = list(stored)
    for group in groups:
        new = lines(spark, arriving, group.split())

        def stop(*_):
            raise RuntimeError("stopped before the commit")

        with monkeypatch.context() as patch:
            patch.setattr(post_table, "commit_buckets", stop)
            with pytest.raises(RuntimeError):
                refresh_pair_counts(spark, root, new, fixture_symbols)
        assert found(pair_counts(spark, root)) == recount(seen)
        seen += [row for row in arriving if row[0] in group.split()]
        for _ in range(2):  # a file that is merged again changes nothing
            assert found(refresh_pair_counts(spark, root, new, fixture_symbols)) == recount(seen)


def test_empty_archive(spark, fixture_symbols, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    start_pair_counts(spark, root, posts(spark, []), fixture_symbols)
    assert refresh_pair_counts(spark, root, lines(spark, [], []), fixture_symbols).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_matches_sql(spark, folder):
    got, want = compare(pair_counts_refresh(spark, data_dir(folder)), duck(data_dir(folder)), profiles_sql.PAIR_COUNTS_REFRESH_SQL)
    assert got == want
