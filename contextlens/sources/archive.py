"""Raw archive lines: parsing JSON records with exact type rules, and routing lines.

Every line is read once (:mod:`contextlens.sources.records`): an integer field is
set only for a JSON integer in range, a string field keeps a non-string JSON value
as its JSON text, and a line that is not one JSON object yields an all-null record.
Parsing runs per line, so it scales with the number of input splits.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextlens.sources.posts import POST_SCHEMA
from contextlens.sources.records import json_text, read_object, whole_text, with_records, with_values


def parse_post_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse non-blank lines into records with the fixed post schema (plus ``keep`` columns).

    Blank lines give no record; unparsable lines give an all-null record. A
    deletion notice carries only ``delete`` and its time; its other fields are null.
    """
    parsed = with_records(lines.select(*keep, F.col(line_col).alias("line"))).where("status != 'blank'")
    return parsed.select(*keep, *[F.col("record")[f.name].alias(f.name) for f in POST_SCHEMA.fields])


def scan_table(records: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Flat layout of parsed records: geo and deletion fields as their own columns."""
    return records.select(
        *keep,
        "id",
        "text",
        "lang",
        "retweet_count",
        "favorite_count",
        "created_at",
        F.col("geo.type").alias("geo_type"),
        F.get(F.col("geo.coordinates"), 0).alias("latitude"),
        F.get(F.col("geo.coordinates"), 1).alias("longitude"),
        F.col("delete.status.id").alias("delete_id"),
        F.col("delete.status.user_id").alias("delete_user_id"),
    )


def line_status(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Route every line: ``keep..., status, reason, post_id, line``.

    ``status`` is the first rule that applies: 'blank' (empty or white space),
    'malformed' (not one JSON object), 'deletion' (a non-null ``delete``
    object), 'bad_type' (a present, non-null field of the wrong JSON type),
    else 'post'. ``reason`` names the offending field for 'bad_type'.
    ``post_id`` is the post id ('post') or the named id ('deletion') when it is
    a JSON integer.
    """
    return with_records(lines.select(*keep, F.col(line_col).alias("line"))).select(*keep, "status", "reason", "post_id", "line")


def route_lines(lines: DataFrame, out_dir: str, line_col: str = "line", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Write valid posts, deletion notices and quarantined lines to three tables under ``out_dir``.

    ``posts/`` and ``deletions/`` hold parsed records; ``quarantine/`` holds
    file, line number, line and reason of 'malformed' and 'bad_type' lines. Lines are parsed
    once, into ``out_dir/status``. Returns the status of every line.
    """
    spark = lines.sparkSession
    with_records(lines.select(*keep, F.col(line_col).alias("line"))).write.mode("overwrite").parquet(f"{out_dir}/status")
    stored = spark.read.parquet(f"{out_dir}/status")
    for status, name in (("post", "posts"), ("deletion", "deletions")):
        stored.where(F.col("status") == status).select(*keep, "record.*").write.mode("overwrite").parquet(f"{out_dir}/{name}")
    stored.where(F.col("status").isin("malformed", "bad_type")).select(*keep, "line", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")
    return stored.select(*keep, "status", "post_id")


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` (recursively), with ``file_name``."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def read_archive_posts(spark: SparkSession, path: str) -> DataFrame:
    """Records of every archive file under ``path`` with the fixed post schema (``file_name`` kept)."""
    return parse_post_lines(read_archive_files(spark, path), keep=("file_name",))


#: Type words of a variant schema: what is neither a quoted name nor a name before a colon.
_TYPE_WORD = re.compile(r"`(?:[^`]|``)*`|\b(?:OBJECT|VOID|VARIANT)\b(?!:)")
_STRUCT_WORDS = {"OBJECT": "STRUCT", "VOID": "STRING", "VARIANT": "STRING"}


def parse_with_inferred_schema(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse lines with a schema inferred from the data itself.

    The schema is merged over all parsed lines by the ``schema_of_variant_agg``
    aggregate (a partial/final aggregate whose state is one schema, not the
    data). A field seen only as null, or with different types, is kept as text. Each line is
    then cast to that schema; unparsable lines give null fields, blank lines no row.
    """

    def one_object(line: str | None) -> dict:
        found = read_object(line)
        return {"_json": None if found is None else whole_text(json_text(found)), "_blank": not (line or "").strip()}

    objects = with_values(lines.select(*keep, F.col(line_col).alias("_line")), "_line", one_object, "_json string, _blank boolean")
    parsed = objects.where("not _blank").select(*keep, F.try_parse_json("_json").alias("_v"))
    schema = parsed.agg(F.schema_of_variant_agg("_v").alias("s")).first()["s"]
    if schema is None or not schema.startswith("OBJECT"):
        return parsed.select(*keep)
    ddl = _TYPE_WORD.sub(lambda word: _STRUCT_WORDS.get(word[0], word[0]), schema)
    return parsed.select(*keep, F.try_variant_get("_v", "$", ddl).alias("_r")).select(*keep, "_r.*")
