"""Running symbol and neighbour counts over post streams and archive files.

The counts are grouped aggregates whose key set is bounded by the lexicon, so
the state kept in the checkpoint stays small however long the stream runs, and
the complete result can be rewritten after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextlens.operators.context import neighbour_counts, target_hits
from contextlens.operators.symbols import symbol_occurrences
from contextlens.plans.store import current_version, read_part, write_version
from contextlens.sources.archive import parse_post_lines
from contextlens.sources.posts import live_posts
from contextlens.streaming.runner import complete_output_to_store, run_available


def symbol_count_state(posts_stream: DataFrame, symbols: DataFrame) -> DataFrame:
    """Streaming aggregate ``symbol, count`` over the live posts of a post stream."""
    occ = symbol_occurrences(live_posts(posts_stream), symbols)
    return occ.groupBy("symbol").agg(F.count(F.lit(1)).alias("count"))


def neighbour_count_state(posts_stream: DataFrame, symbols: DataFrame, target: str) -> DataFrame:
    """Streaming aggregate ``symbol, count_before, count_after`` for ``target``."""
    hits = target_hits(live_posts(posts_stream), target, keep=())
    return neighbour_counts(hits, symbols)


def run_running_counts(spark: SparkSession, state: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregate over what is available, storing the complete table after each batch."""
    run_available(state, checkpoint, complete_output_to_store(spark, root, "counts"), output_mode="complete")
    version = current_version(spark, root)
    if version is None:
        return state.sparkSession.createDataFrame([], state.schema)
    return read_part(spark, root, "counts", version)


def archive_line_stream(spark: SparkSession, archive_dir: str, files_per_batch: int = 50) -> DataFrame:
    """Lines of the archive files under ``archive_dir`` as a stream (each file read once)."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .text(archive_dir)
        .select(F.col("value").alias("line"))
    )


def start_counts(spark: SparkSession, root: str, posts: DataFrame, symbols: DataFrame) -> None:
    """Seed a count store (version 1) with the symbol counts of a stored post table."""
    occ = symbol_occurrences(live_posts(posts), symbols)
    write_version(spark, root, 1, {"counts": occ.groupBy("symbol").agg(F.count(F.lit(1)).alias("count"))})


def add_new_files(spark: SparkSession, archive_dir: str, root: str, checkpoint: str, symbols: DataFrame) -> DataFrame:
    """Add the symbol counts of archive files not processed yet; returns the current counts.

    Micro-batch ``b`` reads version ``b + 1`` and writes version ``b + 2``
    (version 1 is the seed), so a replayed batch rewrites the same version.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = parse_post_lines(batch)
        occ = symbol_occurrences(live_posts(records), symbols)
        fresh = occ.groupBy("symbol").agg(F.count(F.lit(1)).alias("count"))
        base = read_part(spark, root, "counts", batch_id + 1)
        total = base.unionByName(fresh).groupBy("symbol").agg(F.sum("count").cast("bigint").alias("count"))
        write_version(spark, root, batch_id + 2, {"counts": total})

    run_available(archive_line_stream(spark, archive_dir), checkpoint, handle)
    return read_part(spark, root, "counts", current_version(spark, root))


def archive_neighbour_state(spark: SparkSession, archive_dir: str, symbols: DataFrame, target: str, files_per_batch: int = 50) -> DataFrame:
    """Streaming aggregate of neighbour counts for ``target`` over archive files."""
    records = parse_post_lines(archive_line_stream(spark, archive_dir, files_per_batch))
    return neighbour_count_state(records, symbols, target)
