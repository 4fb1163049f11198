"""The symbol lexicon: symbols with an English ``:name:``.

The lexicon is a small dimension table (about 1,700 symbols; it does not grow
with the archive). Operators join against its distinct symbols; the join side
is broadcast only after its size has been checked (see :func:`symbol_set`).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Largest symbol table that is shipped to every task as a broadcast; beyond it
# the semi-joins fall back to shuffled joins.
BROADCAST_SYMBOL_LIMIT = 1_000_000


def read_lexicon_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet lexicon (``symbol, en, ...``) keeping table order as ``ord``.

    ``ord`` comes from the file path and the row index inside the file, so
    "last in table order" is well defined however the scan is split.
    """
    df = spark.read.parquet(path)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    ).select(
        "*",
        F.dense_rank().over(Window.orderBy("_file")).alias("_file_rank"),
    ).select(
        *[c for c in df.columns],
        ((F.col("_file_rank") - 1) * F.lit(1 << 40) + F.col("_row")).alias("ord"),
    )


def lexicon_is_small(lexicon: DataFrame) -> bool:
    """Whether the lexicon is small enough to broadcast (one cheap count of a dimension table)."""
    return lexicon.count() <= BROADCAST_SYMBOL_LIMIT


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """Mark ``df`` for broadcast when its size was checked to be small."""
    return F.broadcast(df) if small else df


def symbol_set(lexicon: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Distinct non-null symbols of a lexicon as one column ``symbol``.

    Broadcast when the lexicon has at most :data:`BROADCAST_SYMBOL_LIMIT`
    rows (the count is a tiny job over a dimension table); otherwise left for
    the planner to shuffle.
    """
    symbols = lexicon.select(F.col(symbol_col).alias("symbol")).where(F.col("symbol").isNotNull()).distinct()
    return broadcast_if(symbols, lexicon_is_small(lexicon))


def lexicon_from_pairs(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    """Lexicon from in-memory ``(symbol, name)`` pairs, in the given order."""
    rows = [(i, s, n) for i, (s, n) in enumerate(pairs)]
    return spark.createDataFrame(rows, "ord int, symbol string, name string").select(
        "ord", "symbol", F.col("name"), F.col("name").alias("en")
    )


def read_lexicon_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON object file ``{symbol: {"en": name, ...}, ...}`` as ``ord, symbol, name``.

    The whole file is one JSON value, so it is read as one text record and
    parsed with ``from_json`` into a map; ``ord`` is the key position in the
    file, extra fields of the value objects are ignored, escapes are decoded.
    """
    text = spark.read.text(path, wholetext=True)
    keys = F.json_object_keys(F.col("value"))
    parsed = F.from_json(F.col("value"), "map<string, struct<en: string>>")
    return text.select(keys.alias("keys"), parsed.alias("m")).select(
        F.posexplode("keys").alias("ord", "symbol"), "m"
    ).select(
        F.col("ord").cast("int").alias("ord"),
        "symbol",
        F.element_at("m", F.col("symbol"))["en"].alias("name"),
    )


def resolve_names(requests: DataFrame, lexicon: DataFrame, name_col: str = "emoji_match") -> DataFrame:
    """Add ``symbol``: the lexicon symbol whose ``en`` equals ``':' + name + ':'``.

    No trimming, case folding or colon removal. When several symbols carry the
    name, the one last in table order (``ord``) wins. Null when nothing matches.
    The name table is reduced to one row per name by a partial aggregation
    before the join, so the join never multiplies request rows.
    """
    names = lexicon.groupBy(F.col("en").alias("_name")).agg(
        F.max_by("symbol", "ord").alias("symbol")
    )
    key = F.concat(F.lit(":"), F.col(name_col), F.lit(":"))
    names = broadcast_if(names, lexicon_is_small(lexicon))
    return requests.join(names, key == F.col("_name"), "left").drop("_name")


def resolve_symbol(lexicon: DataFrame, name: str) -> str:
    """The symbol for one typed name; ``ValueError`` naming it when unknown."""
    if name is None:
        raise ValueError("no symbol name given")
    rows = (
        lexicon.where(F.col("en") == F.lit(f":{name}:"))
        .agg(F.max_by("symbol", "ord").alias("symbol"))
        .collect()
    )
    symbol = rows[0]["symbol"] if rows else None
    if symbol is None:
        raise ValueError(f"unknown symbol name: {name!r}")
    return symbol


def dump_pairs_json(pairs: list[tuple[str, str]]) -> str:
    """JSON object text for in-memory ``(symbol, name)`` pairs (tests and small lexicons)."""
    return json.dumps({s: {"en": n} for s, n in pairs}, ensure_ascii=False)
