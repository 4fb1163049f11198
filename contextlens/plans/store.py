"""Versioned tables in a folder: a simple, restart-safe way to keep state between runs.

A store folder holds numbered versions ``v=<n>/<part>/`` (Parquet). A
version is written completely under its own number and becomes current only
when its commit row is appended to ``log/``; readers take the highest
committed number. Writing version n again (after a failure, or when a
streaming micro-batch is replayed) overwrites it with the same content, so
every update is idempotent. Old versions are kept; nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def current_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version number, or None for an empty store."""
    try:
        log = spark.read.parquet(f"{root}/log")
    except Exception:  # no log written yet
        return None
    row = log.agg(F.max("version").alias("v")).collect()[0]
    return row["v"]


def read_part(spark: SparkSession, root: str, part: str, version: int) -> DataFrame:
    """One part of one version."""
    return spark.read.parquet(f"{root}/v={version}/{part}")


def write_version(spark: SparkSession, root: str, version: int, parts: dict[str, DataFrame]) -> None:
    """Write all parts of ``version`` and then commit it in the log."""
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{root}/v={version}/{name}")
    spark.createDataFrame([(version,)], "version bigint").withColumn("committed_at", F.current_timestamp()).write.mode(
        "append"
    ).parquet(f"{root}/log")
