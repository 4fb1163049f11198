"""Maintaining post tables while posts and deletion notices arrive as a stream.

Each micro-batch is merged into a bucketed post table
(:mod:`contextlens.plans.post_table`): only the buckets its ids fall in are
read and replaced, so a batch costs what its rows touch. A batch that was
stopped half-way has changed nothing, and replaying a finished one gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contextlens.plans.post_table import current_table, ensure_table, incoming_rows, merge_into_buckets
from contextlens.streaming.runner import run_available


def _merge_stream(spark: SparkSession, posts_stream: DataFrame, root: str, checkpoint: str, keep: str, with_notices: bool) -> DataFrame:
    ensure_table(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming = incoming_rows(batch, with_notices).persist()
        try:
            merge_into_buckets(spark, root, incoming, keep)
        finally:
            incoming.unpersist()

    run_available(posts_stream, checkpoint, handle)
    return current_table(spark, root)


def maintain_current_posts(spark: SparkSession, posts_stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Upsert arriving posts by id and delete ids named by arriving notices; returns the current table."""
    return _merge_stream(spark, posts_stream, root, checkpoint, "latest", with_notices=True)


def first_deliveries(spark: SparkSession, posts_stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Keep each post id once, with the values of its first delivery; returns the table so far."""
    return _merge_stream(spark, posts_stream, root, checkpoint, "first", with_notices=False)
