"""Running a streaming query into a versioned store.

Every micro-batch is handed to ``foreachBatch`` together with its batch id and
written as store version ``batch_id + offset``. Spark's checkpoint records
which source files each batch read; when a query restarts after a failure, a
batch that was not committed is replayed with the same files and the same id,
so it rewrites the same version: no file is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from contextlens.plans.store import write_version


def run_available(
    stream: DataFrame,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    name: str | None = None,
) -> None:
    """Process everything available now, in micro-batches, then stop.

    Raises an error if rows came after the watermark had passed them, since the results lack these rows.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.foreachBatch(handle_batch).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    dropped = sum(state.numRowsDroppedByWatermark for progress in query.recentProgress for state in progress.stateOperators)
    if dropped:
        raise RuntimeError(f"{dropped} rows came later than the watermark allows")


def complete_output_to_store(spark: SparkSession, root: str, part: str) -> Callable[[DataFrame, int], None]:
    """A batch handler that stores the complete aggregate of each batch as version ``batch_id + 1``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_version(spark, root, batch_id + 1, {part: batch})

    return handle
