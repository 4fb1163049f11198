"""Raw archive lines: parsing rules, routing, the batch job and the JSON-lines round trip."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from contextlens.plans.job import run_archive_job
from contextlens.sources.archive import line_status, parse_post_lines, parse_with_inferred_schema, read_archive_posts, scan_table
from contextlens.sources.lexicon import lexicon_from_pairs
from contextlens.sources.posts import POST_SCHEMA, live_posts, read_posts_json
from contextlens.sources.records import field_profile
from contextlens.sources.sinks import read_csv, write_posts_json
from tests.conftest import HEARTS, SMILE, post_row

# Made-up archive lines for the test, including deliberately broken ones.
LINES = [
    ("f1", 1, '{"id":1,"text":"before \\ud83d\\ude0a after","lang":"en","timestamp_ms":"10"}'),
    ("f1", 2, '{"delete":{"status":{"id":5,"id_str":"5","user_id":1,"user_id_str":"1"},"timestamp_ms":"11"}}'),
    ("f1", 3, "not json"),
    ("f1", 4, ""),
    ("f1", 5, " \t "),
    ("f1", 6, '{"id":"x","text":"b"}'),
    ("f1", 7, '{"id":3}'),
    ("f1", 8, '{"id":4,"text":123,"lang":["en"],"retweet_count":"7"}'),
    ("f1", 9, '{"id":99999999999999999999,"text":"big"}'),
    ("f1", 10, '{"id":6,"geo":{"type":"Point","coordinates":[1.5,-2.25]},"text":"' + SMILE + '","extra":{"a":1}}'),
    ("f1", 11, '{"id":7,"text":"trunc'),
    ("f1", 12, '{"id":8,"geo":{"coordinates":[1.0,"2"]}}'),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_scan_rules(lines):
    rows = {r["line_no"]: r for r in scan_table(parse_post_lines(lines, keep=("file_name", "line_no"))).collect()}
    assert sorted(rows) == [1, 2, 3, 6, 7, 8, 9, 10, 11, 12]  # blank and white-space lines give no record
    assert rows[1]["text"] == f"before {SMILE} after" and rows[1]["id"] == 1
    assert rows[2]["delete_id"] == 5 and rows[2]["delete_user_id"] == 1 and rows[2]["id"] is None
    assert all(v is None for k, v in rows[3].asDict().items() if k not in ("file_name", "line_no"))
    assert rows[6]["id"] is None and rows[6]["text"] == "b"
    assert rows[7]["id"] == 3 and rows[7]["text"] is None
    assert rows[8]["text"] == "123" and rows[8]["lang"] == '["en"]' and rows[8]["retweet_count"] is None
    assert rows[9]["id"] is None
    assert (rows[10]["geo_type"], rows[10]["latitude"], rows[10]["longitude"]) == ("Point", 1.5, -2.25)
    assert rows[11]["id"] is None and rows[11]["text"] is None
    assert rows[12]["latitude"] == 1.0 and rows[12]["longitude"] is None


def test_line_status(lines):
    got = {r["line_no"]: (r["status"], r["post_id"]) for r in line_status(lines).collect()}
    assert got == {
        1: ("post", 1),
        2: ("deletion", 5),
        3: ("malformed", None),
        4: ("blank", None),
        5: ("blank", None),
        6: ("bad_type", None),
        7: ("post", 3),
        8: ("bad_type", None),
        9: ("bad_type", None),
        10: ("post", 6),
        11: ("malformed", None),
        12: ("bad_type", None),
    }


def test_inferred_schema(lines):
    df = parse_with_inferred_schema(lines, keep=("line_no",))
    assert {"id", "text", "geo", "delete"} <= set(df.columns)
    assert df.count() == 10


# Made-up lines that parsers often read differently, with the status, id and text that each must give.
UNUSUAL = {
    '{"id":8} tail': ("malformed", None, None),
    '{"id":8}{"id":9}': ("malformed", None, None),
    "{'id':8}": ("malformed", None, None),
    '{"id":NaN}': ("malformed", None, None),
    "[1]": ("malformed", None, None),
    ' {"id":1,"id":2,"text":"a","text":"b"} ': ("post", 2, "b"),
    '{"id":1,"text":1.50}': ("bad_type", None, "1.50"),
    '{"id":1,"text":1E3}': ("bad_type", None, "1E3"),
    '{"id":1,"text":{"b":1,"a":[true,null,"é"]}}': ("bad_type", None, '{"b":1,"a":[true,null,"é"]}'),
    '{"id":1.0}': ("bad_type", None, None),
    '{"id":-9223372036854775808,"text":""}': ("post", -(1 << 63), ""),
    '{"id":1,"geo":{"coordinates":[null,null]}}': ("bad_type", None, None),
    '{"id":1,"geo":{"coordinates":[]},"user":null}': ("post", 1, None),
    '{"id":1,"text":"half \\ud83d pair"}': ("post", 1, "half \ufffd pair"),
    '{"delete":{"status":{"id":"5"}},"text":"x"}': ("deletion", None, None),
    '{"delete":null,"id":3}': ("post", 3, None),
    '{"id":1,"deep":' + "[" * 100_000 + "]" * 100_000 + "}": ("malformed", None, None),
}


def test_unusual_lines(spark):
    lines = spark.createDataFrame([("f", k, line) for k, line in enumerate(UNUSUAL)], "file_name string, line_no bigint, line string")
    status = {r["line_no"]: (r["status"], r["post_id"]) for r in line_status(lines).collect()}
    texts = {r["line_no"]: r["text"] for r in parse_post_lines(lines, keep=("line_no",)).collect()}
    assert {line: (*status[k], texts[k]) for k, line in enumerate(UNUSUAL)} == UNUSUAL


def test_inferred_schema_takes_any_name(spark):
    # Made-up records whose names look like types or need quoting.
    record = {"it's": 1, "VOIDED": 2, "VOID": None, "a b": [{"OBJECT": 1.5}], "x`y": "z"}
    lines = spark.createDataFrame([(json.dumps(record),), ("{} tail",), (" ",)], "line string")
    rows = parse_with_inferred_schema(lines).collect()
    assert sorted(map(str, (r["it's"] for r in rows))) == ["1", "None"]
    first = next(r for r in rows if r["it's"])
    assert (first["VOIDED"], first["VOID"], first["x`y"], float(first["a b"][0]["OBJECT"])) == (2, None, "z", 1.5)


def test_field_profile(spark):
    # Made-up records; the last two lines aren't one object and don't count.
    lines = [
        ("b", '{"id":1,"geo":{"coordinates":[1,2.0]},"empty":[],"":{"":null}}'),
        ("a", '{"id":1.0,"id":1e2,"geo":{"coordinates":[1.5]},"ID":true}'),
        ("a", '{"id":2}'),
        ("c", '{"id":3} x'),
        ("c", ""),
    ]
    table = spark.createDataFrame([(file, k, line) for k, (file, line) in enumerate(lines)], "file_name string, line_no bigint, line string")
    assert {tuple(r) for r in field_profile(table).collect()} == {
        ("id", "integer", 2, "a", "b"),
        ("id", "decimal", 1, "a", "a"),
        ("ID", "boolean", 1, "a", "a"),
        ("geo", "object", 2, "a", "b"),
        ("geo.coordinates", "array", 2, "a", "b"),
        ("geo.coordinates[]", "integer", 1, "b", "b"),
        ("geo.coordinates[]", "decimal", 2, "a", "b"),
        ("empty", "array", 1, "b", "b"),
        ("", "object", 1, "b", "b"),
        (".", "null", 1, "b", "b"),
    }


def test_archive_job(spark, lines, scratch_dir):
    archive = os.path.join(scratch_dir, "archive")
    lines.select("line").coalesce(1).write.text(archive)
    lexicon = lexicon_from_pairs(spark, [(SMILE, ":smiling_face:"), (HEARTS, ":heart_eyes:")])
    out = os.path.join(scratch_dir, "out")
    summary = run_archive_job(spark, archive, lexicon, "smiling_face", out).collect()[0]
    assert summary["total_count"] == 9 and summary["tweet_count"] == 2 and summary["match_count"] == 2
    header = open([os.path.join(out, "data", f) for f in os.listdir(os.path.join(out, "data")) if f.endswith(".csv")][0], encoding="utf-8").readline()
    assert header.strip() == "Emoji,CountBefore,CountAfter"
    langs = read_csv(spark, os.path.join(out, "langdata"), "Lang string, Count bigint").collect()
    assert {(r["Lang"], r["Count"]) for r in langs} == {("en", 1), (None, 1)}


def test_unknown_name_fails_before_output(spark, lines, scratch_dir):
    lexicon = lexicon_from_pairs(spark, [(SMILE, ":smiling_face:")])
    out = os.path.join(scratch_dir, "never")
    with pytest.raises(ValueError):
        run_archive_job(spark, os.path.join(scratch_dir, "missing"), lexicon, "no_such_name", out)
    assert not os.path.exists(out)


def test_posts_json_roundtrip(spark, scratch_dir):
    texts = [" lead\tand\nnew line ", "no-break space", f"pair {SMILE}", "", None]
    rows = [post_row(id=i, text=t, lang="en", timestamp_ms=str(i)) for i, t in enumerate(texts)] + [post_row(id=9, text="x")]
    posts = spark.createDataFrame(rows + rows[:1], POST_SCHEMA)
    folder = os.path.join(scratch_dir, "json")
    write_posts_json(live_posts(posts), folder)
    back = read_posts_json(spark, folder)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, posts.collect()), key=repr)
    assert back.where(F.col("text").isNull()).count() == 1
