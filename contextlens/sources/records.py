"""Archive lines as JSON objects, read exactly as they are written.

Spark's own JSON functions forget how a number was spelled, in which order names
came, or what follows an object. So lines are read by Python's parser, in Arrow
batches. Of a name that an object has twice the last value counts. Numbers keep
their digits: they are strings of the types ``Integer`` and ``Decimal``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from contextlens.sources.posts import POST_SCHEMA


class Integer(str):
    """A JSON number without fraction or exponent."""


class Decimal(str):
    """Any other JSON number."""


Json = dict | list | str | bool | None


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


_DECODER = json.JSONDecoder(parse_int=Integer, parse_float=Decimal, parse_constant=_no_number)


def read_object(line: str | None) -> dict | None:
    """The line's JSON object; None if the line is anything else, or nested too deeply to read."""
    try:
        value = _DECODER.decode(line or "")
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def json_text(value: Json) -> str:
    """A value as JSON text: numbers as they were written, names in their order, no white space between."""
    if isinstance(value, (Integer, Decimal)):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json_text(name)}:{json_text(v)}" for name, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def whole_text(text: str) -> str:
    """The text with half surrogate pairs, which escapes can spell, replaced by U+FFFD."""
    try:
        text.encode()
    except UnicodeEncodeError:
        return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return text


def as_text(value: Json) -> str | None:
    """A string field: the string itself, or another value's JSON text."""
    if value is None:
        return None
    return whole_text(str(value) if isinstance(value, str) else json_text(value))


def as_long(value: Json) -> int | None:
    """An integer field: null unless the value is a JSON integer of 64 bits."""
    if isinstance(value, Integer) and len(value) < 21:
        number = int(value)
        return number if -(1 << 63) <= number < 1 << 63 else None
    return None


def _number(value: Json) -> float | None:
    return float(value) if isinstance(value, (Integer, Decimal)) else None


def _inside(value: Json) -> dict:
    return value if isinstance(value, dict) else {}


def post_record(found: dict) -> dict:
    """The fields of the post schema. A deletion notice has only ``delete`` and its time."""
    if isinstance(found.get("delete"), dict):
        notice = found["delete"]
        status = _inside(notice.get("status"))
        named = {k: as_long(status.get(k)) for k in ("id", "user_id")} | {k: as_text(status.get(k)) for k in ("id_str", "user_id_str")}
        time = notice.get("timestamp_ms")
        return {"delete": {"status": named}, "timestamp_ms": as_text(found.get("timestamp_ms") if time is None else time)}
    record = {k: as_long(found.get(k)) for k in ("id", "retweet_count", "favorite_count")}
    record |= {k: as_text(found.get(k)) for k in ("text", "lang", "created_at", "timestamp_ms")}
    if isinstance(found.get("geo"), dict):
        at = found["geo"].get("coordinates")
        record["geo"] = {"coordinates": [_number(v) for v in (at + [None, None])[:2]] if isinstance(at, list) else None, "type": as_text(found["geo"].get("type"))}
    if isinstance(found.get("user"), dict):
        record["user"] = {"id": as_long(found["user"].get("id"))} | {k: as_text(found["user"].get(k)) for k in ("screen_name", "location")}
    return record


INTEGERS = ("id", "retweet_count", "favorite_count")
STRINGS = ("id_str", "text", "lang", "created_at", "timestamp_ms")
OBJECTS = ("geo", "user")


def wrong_field(found: dict) -> str | None:
    """The first field whose value has another JSON type than posts need; null and missing fields are fine."""

    def fits(name: str, value: Json) -> bool:
        if name in INTEGERS:
            return as_long(value) is not None
        return isinstance(value, dict) if name in OBJECTS else isinstance(value, str) and not isinstance(value, (Integer, Decimal))

    for name in (*INTEGERS, *STRINGS, *OBJECTS):
        if found.get(name) is not None and not fits(name, found[name]):
            return name
    at = _inside(found.get("geo")).get("coordinates")
    if at is not None and not (isinstance(at, list) and all(isinstance(v, (Integer, Decimal)) for v in at)):
        return "geo.coordinates"
    return None


def routed(line: str | None) -> dict:
    """What a line is (``status``, ``reason``, ``post_id``) and its ``record``."""
    if not (line or "").strip():
        return {"status": "blank", "reason": "blank"}
    found = read_object(line)
    if found is None:
        return {"status": "malformed", "reason": "malformed", "record": {}}
    record = post_record(found)
    if "delete" in record:
        return {"status": "deletion", "post_id": record["delete"]["status"]["id"], "record": record}
    if wrong := wrong_field(found):
        return {"status": "bad_type", "reason": f"wrong type: {wrong}", "record": record}
    return {"status": "post", "post_id": record["id"], "record": record}


def with_values(lines: DataFrame, line_col: str, read: Callable[[str | None], dict], schema: str) -> DataFrame:
    """Each row with the columns of ``schema``, which ``read`` gives for its line."""
    result = lines.limit(0).select("*", F.from_json(F.lit("{}"), schema).alias("_v")).select("*", "_v.*").drop("_v").schema
    added = {field.name: to_arrow_type(field.dataType) for field in result.fields[len(lines.columns) :]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [read(line) for line in batch.column(line_col).to_pylist()]
            columns = [pa.array([v.get(name) for v in values], kind) for name, kind in added.items()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=result.names)

    return lines.mapInArrow(run, result)


def with_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Each line with ``status, reason, post_id`` and its ``record`` in the post schema (null for blank lines)."""
    record = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in POST_SCHEMA.fields)
    return with_values(lines, line_col, routed, f"status string, reason string, post_id long, record struct<{record}>")


def kinds(found: dict) -> set[tuple[str, str]]:
    """The path and type of every value inside an object. Elements of an array share the path that ends with ``[]``."""
    seen, open_ = set(), list(found.items())
    while open_:
        path, value = open_.pop()
        if isinstance(value, dict):
            kind, inner = "object", [(f"{path}.{name}", v) for name, v in value.items()]
        elif isinstance(value, list):
            kind, inner = "array", [(f"{path}[]", v) for v in value]
        else:
            names = ((Integer, "integer"), (Decimal, "decimal"), (str, "string"), (bool, "boolean"))
            kind, inner = next((name for type_, name in names if isinstance(value, type_)), "null"), []
        open_ += inner
        seen.add((whole_text(path), kind))
    return seen


def field_profile(lines: DataFrame) -> DataFrame:
    """``path, type, lines, first_file, last_file`` for every field and value type that the lines' objects hold.

    Each task sums up its own lines first, so what is shuffled doesn't grow with them.
    """
    schema = "path string, type string, lines long, first_file string, last_file string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str], list] = {}
            for file, line in zip(batch.column("file_name").to_pylist(), batch.column("line").to_pylist(), strict=True):
                for key in kinds(read_object(line) or {}):
                    own = found.setdefault(key, [0, file, file])
                    found[key] = [own[0] + 1, min(own[1], file), max(own[2], file)]
            rows = [dict(zip(("path", "type", "lines", "first_file", "last_file"), (*key, *own), strict=True)) for key, own in found.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([(n, pa.int64() if n == "lines" else pa.string()) for n in ("path", "type", "lines", "first_file", "last_file")]))

    parts = lines.select("file_name", "line").mapInArrow(run, schema)
    return parts.groupBy("path", "type").agg(
        F.sum("lines").alias("lines"), F.min("first_file").alias("first_file"), F.max("last_file").alias("last_file")
    )
