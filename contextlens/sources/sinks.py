"""Result sinks: headed CSV folders and JSON-lines post files.

Result tables are small (top-k lists, one row per language), so each is
written as one headed CSV file per folder. CSV quoting follows RFC 4180
(``"`` doubled inside quoted fields), so symbols holding a comma or a quote
survive; null is written as an empty field and read back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextlens.sources.posts import POST_SCHEMA

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "nullValue": ""}

NEIGHBOUR_HEADER = ["Emoji", "CountBefore", "CountAfter"]
LANGUAGE_HEADER = ["Lang", "Count"]
ALL_SYMBOL_HEADER = ["Emoji", "Count"]


def write_csv(df: DataFrame, path: str, header: list[str]) -> None:
    """Write ``df`` with the given header names as one CSV file in folder ``path``."""
    renamed = df.toDF(*header)
    renamed.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headed CSV folder with an explicit schema (no inference pass)."""
    return spark.read.options(**CSV_OPTIONS).option("enforceSchema", "true").schema(schema).csv(path)


def write_results(neighbours: DataFrame, languages: DataFrame, all_top: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the neighbour, language and all-symbol tables under ``out_dir``; returns their folders."""
    paths = {
        "neighbours": f"{out_dir}/data",
        "languages": f"{out_dir}/langdata",
        "all_symbols": f"{out_dir}/alldata",
    }
    write_csv(neighbours.select("symbol", "count_before", "count_after"), paths["neighbours"], NEIGHBOUR_HEADER)
    write_csv(languages.select("lang", "count"), paths["languages"], LANGUAGE_HEADER)
    write_csv(all_top.select("symbol", "count"), paths["all_symbols"], ALL_SYMBOL_HEADER)
    return paths


def read_neighbour_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a neighbour CSV folder back as ``emoji, count_before, count_after``."""
    df = read_csv(spark, path, "Emoji string, CountBefore bigint, CountAfter bigint")
    return df.select(
        F.col("Emoji").alias("emoji"), F.col("CountBefore").alias("count_before"), F.col("CountAfter").alias("count_after")
    )


def write_posts_json(posts: DataFrame, path: str) -> None:
    """Write post rows as UTF-8 JSON-lines files with the fixed post fields."""
    fields = [f.name for f in POST_SCHEMA.fields]
    posts.select(*fields).write.mode("overwrite").option("encoding", "UTF-8").json(path)
