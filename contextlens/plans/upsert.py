"""Merging newly arrived archive files into a stored post table.

The store folder holds the bucketed post table (:mod:`contextlens.plans.post_table`:
one current row per id, plus a tombstone per id a notice ever named, so a
post arriving after its notice stays deleted), ``files/`` (archive files
already merged) and ``quarantine/`` (unparsable lines, per file). A merge
reads only lines of files not merged before, parses them, lets stored and new
deliveries of an id compete (greatest capture time, then counts), removes
deleted ids, and rewrites only the id-range buckets the new records fall in.
The merged file names are recorded last, and merging the same files again
changes nothing, so a merge that was stopped is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextlens.plans.post_table import STORED_COLUMNS, Derived, current_table, incoming_rows, merge_into_buckets, write_table
from contextlens.sources.archive import line_status, parse_post_lines

__all__ = ["STORED_COLUMNS", "merge_files", "read_store", "start_store"]


def _files_path(root: str) -> str:
    return f"{root}/files"


def start_store(spark: SparkSession, root: str, posts: DataFrame, derived: Derived | None = None) -> None:
    """Create (or replace) the stored table from a post table, deletions applied, with no file merged yet."""
    write_table(spark, root, incoming_rows(posts, with_notices=True), derived=derived)
    spark.createDataFrame([], "file_name string").write.mode("overwrite").parquet(_files_path(root))


def merged_files(spark: SparkSession, root: str) -> DataFrame:
    """Names of the archive files merged so far."""
    return spark.read.schema("file_name string").parquet(_files_path(root))


def merge_files(spark: SparkSession, root: str, lines: DataFrame, derived: Derived | None = None) -> int:
    """Merge archive lines (``file_name, line_no, line``) of files not merged yet, and what is ``derived`` from the posts.

    Returns the number of files merged into the store so far.
    """
    done = merged_files(spark, root)
    new_lines = lines.join(done.distinct(), "file_name", "left_anti")
    new_files = new_lines.select("file_name").distinct()
    if new_files.isEmpty():
        return done.distinct().count()
    status = line_status(new_lines)
    bad = status.where(F.col("status") == "malformed").select("file_name", "line_no", "line", "reason")
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(f"{root}/quarantine")
    records = parse_post_lines(new_lines, keep=("file_name",))
    merge_into_buckets(spark, root, incoming_rows(records, with_notices=True), derived=derived)
    new_files.write.mode("append").parquet(_files_path(root))
    return merged_files(spark, root).distinct().count()


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The current stored post table."""
    return current_table(spark, root)
