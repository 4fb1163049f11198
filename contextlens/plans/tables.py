"""Loading the tables of an archive folder.

An archive folder holds one Parquet table per name: ``posts`` (decoded
records, deletion notices included), ``archive_lines`` (raw JSON lines of newer
files), ``lexicon`` (known symbols) and ``search_requests`` (user searches).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from contextlens.sources.lexicon import read_lexicon_table, symbol_set
from contextlens.sources.posts import live_posts


def table_path(data_dir: str, name: str) -> str:
    """Path of one table of an archive folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the session's parallelism over more tasks.

    A large archive is read as many splits and is returned unchanged. A
    small table stored as one unsplittable file (one row group, a gzip file)
    would otherwise run every per-row step (parsing, tokenizing) in a single
    task; a round-robin repartition then costs one small shuffle and lets all
    cores work. Filters and column pruning still reach the scan below it.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of an archive folder (spread over the session's cores when it is a single split)."""
    return spread_input(spark.read.parquet(table_path(data_dir, name)))


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All post rows, deletion notices included."""
    return load(spark, data_dir, "posts")


def load_live_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post rows that are not deletion notices."""
    return live_posts(load_posts(spark, data_dir))


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lexicon with its table order in ``ord``."""
    return read_lexicon_table(spark, table_path(data_dir, "lexicon"))


def load_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lexicon symbols, marked for broadcast after a size check."""
    return symbol_set(spark.read.parquet(table_path(data_dir, "lexicon")).select("symbol"))
