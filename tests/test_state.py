"""Lexicon files, CSV results, deliveries and deletions, stored tables and running counts."""

from __future__ import annotations

import json
import os

import pytest
from contextlens.operators.symbols import symbol_counts
from contextlens.plans import post_table
from contextlens.plans.search import neighbour_table
from contextlens.plans.upsert import merge_files, read_store, start_store
from contextlens.sources.lexicon import lexicon_from_pairs, read_lexicon_json, resolve_names, resolve_symbol, symbol_set
from contextlens.sources.posts import POST_SCHEMA
from contextlens.sources.sinks import read_neighbour_csv, write_csv, NEIGHBOUR_HEADER
from contextlens.streaming import counts, posts as post_streams
from tests.conftest import HEARTS, LAUGH, SMILE, post_row

HEART = "❤"
NOTICE = {"status": {"id": 2, "id_str": "2", "user_id": 7, "user_id_str": "7"}}


def test_read_lexicon_json(spark, scratch_dir):
    # raw and escaped keys, an extra field, a name shared by two symbols, a variation-selector form
    text = (
        '{"' + SMILE + '": {"en": ":smile:", "status": "x"}, '
        '"\\ud83d\\ude0d": {"en": ":eyes:"}, '
        '"' + HEART + '\\ufe0f": {"en": ":heart:"}, "' + HEART + '": {"en": ":heart:"}}'
    )
    path = os.path.join(scratch_dir, "lexicon.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    rows = [tuple(r) for r in read_lexicon_json(spark, path).orderBy("ord").collect()]
    assert rows == [(0, SMILE, ":smile:"), (1, HEARTS, ":eyes:"), (2, HEART + "️", ":heart:"), (3, HEART, ":heart:")]


def test_resolve_names(spark):
    lexicon = lexicon_from_pairs(spark, [(SMILE, ":smile:"), (HEART + "️", ":heart:"), (HEART, ":heart:")])
    requests = spark.createDataFrame([(1, "smile"), (2, "heart"), (3, ":smile:"), (4, None), (5, "Smile")], "request_id int, emoji_match string")
    got = {r["request_id"]: r["symbol"] for r in resolve_names(requests, lexicon).collect()}
    assert got == {1: SMILE, 2: HEART, 3: None, 4: None, 5: None}
    with pytest.raises(ValueError):
        resolve_symbol(lexicon, "nothing")


def test_neighbour_csv_roundtrip(spark, scratch_dir):
    before = spark.createDataFrame([(",", 3), ('"', 2), (HEART + "️", 1)], "symbol string, count bigint")
    after = spark.createDataFrame([(",", 1), (SMILE, 4)], "symbol string, count bigint")
    table = neighbour_table(before, after)
    path = os.path.join(scratch_dir, "data")
    write_csv(table, path, NEIGHBOUR_HEADER)
    back = read_neighbour_csv(spark, path).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(map(tuple, table.collect()), key=repr)


def _posts(spark, rows):
    return spark.createDataFrame(rows, POST_SCHEMA)


def test_upsert_is_idempotent(spark, scratch_dir):
    stored = _posts(spark, [post_row(id=1, text="old", retweet_count=1, timestamp_ms="10"), post_row(id=2, text="two", timestamp_ms="10")])
    root = os.path.join(scratch_dir, "store")
    start_store(spark, root, stored)
    lines = spark.createDataFrame(
        [
            ("a.json", 1, json.dumps({"id": 1, "text": "old", "retweet_count": 8, "timestamp_ms": "20"})),
            ("a.json", 2, json.dumps({"delete": {"status": {"id": 2, "user_id": 1}, "timestamp_ms": "21"}})),
            ("a.json", 3, json.dumps({"id": 4, "text": "new", "timestamp_ms": "22", "user": {"id": 5}})),
            ("a.json", 4, "{broken"),
        ],
        "file_name string, line_no bigint, line string",
    )
    first = merge_files(spark, root, lines)
    snapshot = sorted(map(tuple, read_store(spark, root).collect()), key=repr)
    assert {(r[0], r[3]) for r in snapshot} == {(1, 8), (4, None)}
    assert [r[6] for r in snapshot if r[0] == 4] == [5]
    assert merge_files(spark, root, lines) == first
    assert sorted(map(tuple, read_store(spark, root).collect()), key=repr) == snapshot
    assert spark.read.parquet(os.path.join(root, "quarantine")).count() == 1


@pytest.mark.parametrize("keep", ["latest", "first"])
def test_interrupted_merge_is_repeated(spark, scratch_dir, monkeypatch, keep):
    rows = lambda *posts: post_table.incoming_rows(_posts(spark, list(posts)), with_notices=True)
    stored = rows(post_row(id=1, text="a", timestamp_ms="5"), post_row(id=2, text="b", timestamp_ms="5"))
    new = rows(post_row(id=2, text="b", retweet_count=3, timestamp_ms="9"), post_row(id=3, text="c", timestamp_ms="1"))
    read = lambda root: sorted(map(tuple, post_table.current_table(spark, root).collect()), key=repr)
    whole, stopped = (os.path.join(scratch_dir, n) for n in ("whole", "stopped"))
    for root in (whole, stopped):
        post_table.write_table(spark, root, stored, keep)
    before = read(stopped)

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(post_table, "commit_buckets", stop)
        with pytest.raises(RuntimeError):
            post_table.merge_into_buckets(spark, stopped, new, keep)
    assert read(stopped) == before
    for root in (whole, stopped):
        post_table.merge_into_buckets(spark, root, new, keep)
    assert read(stopped) == read(whole) != before


def test_incremental_counts_equal_full_recount(spark, scratch_dir):
    lexicon = lexicon_from_pairs(spark, [(SMILE, "s"), (HEARTS, "h"), (LAUGH, "l")])
    symbols = symbol_set(lexicon)
    stored = _posts(spark, [post_row(id=1, text=SMILE * 2), post_row(delete=NOTICE)])
    archive = os.path.join(scratch_dir, "archive")
    root, checkpoint = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "cp")
    counts.start_counts(spark, root, stored, symbols)
    batches = [[json.dumps({"id": 2, "text": f"x{HEARTS}{SMILE}"})], [json.dumps({"id": 3, "text": LAUGH}), "oops", ""]]
    for i, batch in enumerate(batches):
        spark.createDataFrame([(line,) for line in batch], "value string").coalesce(1).write.text(os.path.join(archive, f"part{i}"))
        result = counts.add_new_files(spark, archive, root, checkpoint, symbols)
    again = counts.add_new_files(spark, archive, root, checkpoint, symbols)
    expected = {SMILE: 3, HEARTS: 1, LAUGH: 1}
    assert {r["symbol"]: r["count"] for r in result.collect()} == expected
    assert {r["symbol"]: r["count"] for r in again.collect()} == expected


def test_stream_counts_survive_restart(spark, scratch_dir):
    lexicon = lexicon_from_pairs(spark, [(SMILE, "s"), (HEARTS, "h")])
    symbols = symbol_set(lexicon)
    source, root, checkpoint = (os.path.join(scratch_dir, n) for n in ("src", "store", "cp"))
    chunks = [
        [post_row(id=1, text=f"a {SMILE} {HEARTS}", timestamp_ms="1")],
        [post_row(id=2, text=f"{HEARTS}{SMILE}{SMILE}", timestamp_ms="2"), post_row(delete=NOTICE, timestamp_ms="3")],
    ]
    result = None
    for chunk in chunks:
        _posts(spark, chunk).write.mode("append").parquet(source)
        stream = spark.readStream.schema(POST_SCHEMA).parquet(source)
        result = counts.run_running_counts(spark, counts.symbol_count_state(stream, symbols), root, checkpoint)
    batch = symbol_counts(_posts(spark, chunks[0] + chunks[1]).where("delete is null"), symbols)
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, batch.collect()))


def test_stream_current_posts(spark, scratch_dir):
    source, root, checkpoint = (os.path.join(scratch_dir, n) for n in ("src", "store", "cp"))
    chunks = [
        [post_row(delete=NOTICE, timestamp_ms="1"), post_row(id=1, text="a", retweet_count=1, timestamp_ms="2")],
        [post_row(id=2, text="b", timestamp_ms="3"), post_row(id=1, text="a", retweet_count=4, timestamp_ms="4")],
    ]
    for chunk in chunks:
        _posts(spark, chunk).write.mode("append").parquet(source)
        stream = spark.readStream.schema(POST_SCHEMA).parquet(source)
        current = post_streams.maintain_current_posts(spark, stream, root, checkpoint)
    assert {(r["id"], r["retweet_count"]) for r in current.collect()} == {(1, 4)}


def _notice(post_id, ts):
    return post_row(delete={"status": {"id": post_id, "id_str": str(post_id), "user_id": 7, "user_id_str": "7"}}, timestamp_ms=ts)


def _stream_chunks(spark, chunks, run, scratch_dir):
    source, root, checkpoint = (os.path.join(scratch_dir, n) for n in ("src", "store", "cp"))
    result = None
    for chunk in chunks:
        _posts(spark, chunk).write.mode("append").parquet(source)
        result = run(spark.readStream.schema(POST_SCHEMA).parquet(source), root, checkpoint)
    return result, root


def test_stream_notice_empties_a_bucket(spark, scratch_dir):
    far = 1 << 50  # an id in a bucket of its own
    chunks = [
        [post_row(id=1, text="a", timestamp_ms="1"), post_row(id=far, text="z", timestamp_ms="1")],
        [_notice(1, "2")],
        [post_row(id=1, text="a again", timestamp_ms="3")],
    ]
    run = lambda s, r, c: post_streams.maintain_current_posts(spark, s, r, c)
    current, _ = _stream_chunks(spark, chunks, run, scratch_dir)
    assert {(r["id"], r["text"]) for r in current.collect()} == {(far, "z")}


def test_stream_only_touched_buckets_are_rewritten(spark, scratch_dir):
    far = 1 << 50
    chunks = [
        [post_row(id=1, text="a", timestamp_ms="1"), post_row(id=far, text="z", timestamp_ms="1")],
        [post_row(id=2, text="b", timestamp_ms="2")],
    ]
    run = lambda s, r, c: post_streams.maintain_current_posts(spark, s, r, c)
    source, root, checkpoint = (os.path.join(scratch_dir, n) for n in ("src", "store", "cp"))
    _posts(spark, chunks[0]).write.mode("append").parquet(source)
    run(spark.readStream.schema(POST_SCHEMA).parquet(source), root, checkpoint)
    before = post_table.bucket_folders(spark, root)
    _posts(spark, chunks[1]).write.mode("append").parquet(source)
    current = run(spark.readStream.schema(POST_SCHEMA).parquet(source), root, checkpoint)
    after = post_table.bucket_folders(spark, root)
    assert {b for b in after if after[b] != before.get(b)} == {0}
    assert {r["id"] for r in current.collect()} == {1, 2, far}


def test_notices_of_old_posts_share_folders(spark, scratch_dir):
    # Made-up notices, each of another stretch of time, and one post that came before its notice.
    chunks = [
        [post_row(id=5, text="a", timestamp_ms="1"), post_row(id=(3 << 44) + 1, text="b", timestamp_ms="1")],
        [_notice((i << 44) + 1, "2") for i in range(1, 200)],
        [post_row(id=(7 << 44) + 1, text="late", timestamp_ms="3"), post_row(id=6, text="c", timestamp_ms="3")],
    ]
    run = lambda s, r, c: post_streams.maintain_current_posts(spark, s, r, c)
    current, root = _stream_chunks(spark, chunks, run, scratch_dir)
    assert {(r["id"], r["text"]) for r in current.collect()} == {(5, "a"), (6, "c")}
    assert len(post_table.bucket_folders(spark, root)) == 200
    written = [f for _, _, files in os.walk(os.path.join(root, "rows")) for f in files if f.endswith(".parquet")]
    assert len(written) < 50


def test_stream_first_deliveries_match_brute_force(spark, scratch_dir):
    rows = [
        post_row(id=1, text="first", retweet_count=0, timestamp_ms="5"),
        post_row(id=2, text="two", timestamp_ms="6"),
        post_row(id=None, text="no id", timestamp_ms="6"),
        _notice(2, "7"),
        post_row(id=1, text="later", retweet_count=9, timestamp_ms="8"),
        post_row(id=3, text="three", timestamp_ms="9"),
        post_row(id=2, text="two again", timestamp_ms="10"),
    ]
    chunks = [rows[:3], rows[3:5], rows[5:]]
    run = lambda s, r, c: post_streams.first_deliveries(spark, s, r, c)
    current, _ = _stream_chunks(spark, chunks, run, scratch_dir)
    firsts = {}
    for r in sorted((r for r in rows if r[POST_SCHEMA.names.index("delete")] is None), key=lambda r: int(r[POST_SCHEMA.names.index("timestamp_ms")])):
        post_id = r[POST_SCHEMA.names.index("id")]
        if post_id is not None:
            firsts.setdefault(post_id, r[POST_SCHEMA.names.index("text")])
    assert {(r["id"], r["text"]) for r in current.collect()} == set(firsts.items())
