"""Event-time streams over posts: hourly target counts and author activity sessions.

A row is *late* when it was captured more than ten minutes after its
creation time, or its creation time is missing or unparsable; late rows are
left out of the event-time results (and counted aside). On-time rows are
aggregated with a ten-minute watermark on the creation time, so a window is
emitted once, in append mode, when no on-time row can change it any more.

When a bounded replay of the stream ends, the windows still open live in the
query's checkpointed state; :func:`open_state` reads them back with Spark's
state-store reader, so the final result is the emitted windows plus the open ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextlens.functions.text import capture_time, parse_created_at
from contextlens.sources.posts import live_posts
from contextlens.streaming.runner import run_available

LATENESS = "10 minutes"
LATE_SECONDS = 600


def with_event_time(posts: DataFrame) -> DataFrame:
    """Live posts with ``created`` (event time), ``captured`` and the ``late`` flag."""
    created = parse_created_at("created_at")
    captured = capture_time("timestamp_ms")
    late = created.isNull() | ((F.col("timestamp_ms").cast("bigint") - F.unix_millis(created)) > LATE_SECONDS * 1000)
    return live_posts(posts).select("*", created.alias("created"), captured.alias("captured"), late.alias("late"))


def _append_batches(root: str, part: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/{part}/batch={batch_id}")

    return handle


def _read_batches(spark: SparkSession, root: str, part: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{root}/{part}").drop("batch")
    except Exception:  # nothing emitted yet
        return spark.createDataFrame([], schema)


def open_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Key and value rows of the aggregation state kept in ``checkpoint``."""
    return spark.read.format("statestore").load(checkpoint)


def run_hourly_target_counts(spark: SparkSession, posts_stream: DataFrame, target: str, root: str) -> DataFrame:
    """Hourly counts by creation time of on-time live posts containing ``target``; late rows counted aside.

    Writes emitted windows under ``root/windows`` and per-batch late counts
    under ``root/late``; returns ``window_start, window_end, posts`` for every
    window with posts so far (emitted and still open).
    """
    rows = with_event_time(posts_stream.where(F.col("text").contains(F.lit(target))))
    on_time = rows.where(~F.col("late"))
    counts = on_time.withWatermark("created", LATENESS).groupBy(F.window("created", "1 hour")).agg(
        F.count(F.lit(1)).alias("posts")
    )
    windows = counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "posts")
    run_available(windows, f"{root}/windows-cp", _append_batches(root, "windows"), output_mode="append")
    late = rows.where(F.col("late")).select("timestamp_ms", "created_at")
    run_available(late, f"{root}/late-cp", _append_batches(root, "late"), output_mode="append")
    schema = "window_start timestamp, window_end timestamp, posts bigint"
    emitted = _read_batches(spark, root, "windows", schema)
    # the state keeps the aggregation buffer, whose count field is named "count"
    still_open = open_state(spark, f"{root}/windows-cp").select(
        F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"), F.col("value.count").alias("posts")
    )
    return emitted.unionByName(still_open)


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """The late rows set aside by :func:`run_hourly_target_counts`."""
    return _read_batches(spark, root, "late", "timestamp_ms string, created_at string")


def run_user_sessions(spark: SparkSession, posts_stream: DataFrame, root: str, gap: str = "30 minutes") -> DataFrame:
    """Activity sessions per author: runs of on-time posts separated by more than ``gap`` of silence.

    Returns ``user_id, session_start, session_end, posts`` (end = last creation
    time + gap) for sessions emitted so far and those still open.
    """
    rows = with_event_time(posts_stream).where(~F.col("late") & F.col("user.id").isNotNull())
    sessions = (
        rows.withWatermark("created", LATENESS)
        .groupBy(F.col("user.id").alias("user_id"), F.session_window("created", gap))
        .agg(F.count(F.lit(1)).alias("posts"))
        .select(
            "user_id",
            F.col("session_window.start").alias("session_start"),
            F.col("session_window.end").alias("session_end"),
            "posts",
        )
    )
    run_available(sessions, f"{root}/sessions-cp", _append_batches(root, "sessions"), output_mode="append")
    schema = "user_id bigint, session_start timestamp, session_end timestamp, posts bigint"
    emitted = _read_batches(spark, root, "sessions", schema)
    # open sessions: the grouping value, the merged session window and the count buffer
    still_open = open_state(spark, f"{root}/sessions-cp").select(
        F.col("value._groupingexpression").cast("bigint").alias("user_id"),
        F.col("value.session_window.start").alias("session_start"),
        F.col("value.session_window.end").alias("session_end"),
        F.col("value.count").alias("posts"),
    )
    return emitted.unionByName(still_open)
