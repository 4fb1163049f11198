"""A stored post table kept in id-range buckets, updated in place by id.

Rows are split into buckets ``bucket = id >> bucket_bits``. Post ids grow with
creation time, so a bucket holds the posts of one stretch of time: new posts
land in the newest buckets, and a re-delivery or a deletion notice touches only
the bucket of its id. A merge reads only the folders of the buckets its ids fall in,
and combines and rewrites the rows of these buckets with one grouped aggregate, so its
work grows with the merged rows and what they touch, not with the stored table.

Every merge writes its buckets to a folder of its own, ``<root>/rows/run=<name>``,
and then adds one file to ``<root>/log`` that says which buckets are now found
there. A folder holds the rows of many buckets (``span = bucket >> span_bits``), since
deletion notices name posts of any age: a folder for each of their buckets would mean
thousands of files with a row or two. Until the log's file is in place readers see the table as it was, and a merge
that stops earlier has changed nothing: it can be repeated, and repeating a finished
merge gives the same table too. Earlier versions of a bucket stay on disk.
One merge may run at a time.

Results that are kept for the table, such as counts, can be brought up to date by
the same merge: a function gets the rows that the merge replaces and the new
ones, writes its result under the name of the run, and the one new file in the log
makes posts and result current together.

A deletion notice is stored as a tombstone row of its id, so a notice that
arrives before its post still removes the post when it comes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

STORED_COLUMNS = ["id", "text", "lang", "retweet_count", "favorite_count", "created_at", "user_id", "timestamp_ms"]

# 2**44 ids: about 70 minutes of creation time per bucket for time-ordered (snowflake) post ids.
BUCKET_BITS = 44
# 2**8 buckets, or 12 days of posts, per folder.
SPAN_BITS = 8

_TYPES = {
    "id": LongType(),
    "retweet_count": LongType(),
    "favorite_count": LongType(),
    "user_id": LongType(),
}
ROW_SCHEMA = StructType(
    [StructField(c, _TYPES.get(c, StringType())) for c in STORED_COLUMNS]
    + [StructField("deleted", BooleanType()), StructField("bucket", LongType())]
)
# ``fresh`` entries start the table anew: what was logged before them no longer counts.
LOG_SCHEMA = "version long, bucket long, run string, fresh boolean"

#: Gets the replaced rows, the new rows and the name of the run, before the merge becomes current.
Derived = Callable[[DataFrame, DataFrame, str], None]


def ensure_table(spark: SparkSession, root: str) -> None:
    """Create the log of an empty table on first use."""
    try:
        _log(spark, root)
    except AnalysisException:  # the folder does not exist yet
        spark.createDataFrame([], LOG_SCHEMA).write.parquet(f"{root}/log")


def _log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log")


def current_buckets(spark: SparkSession, root: str) -> DataFrame:
    """``bucket, run``: which merge wrote the current rows of each bucket."""
    log = _log(spark, root)
    start = log.where("fresh").agg(F.max("version")).first()[0] or 0
    return log.where(F.col("version") >= start).groupBy("bucket").agg(F.max_by("run", "version").alias("run"))


def _folder(root: str) -> Column:
    return F.concat(F.lit(f"{root}/rows/run="), "run", F.lit("/span="), F.shiftright("bucket", SPAN_BITS).cast("string"))


def bucket_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """Where the current rows of each bucket lie: one entry per stretch of time that the table covers."""
    return {r["bucket"]: r["folder"] for r in current_buckets(spark, root).select("bucket", _folder(root).alias("folder")).collect()}


def current_run(spark: SparkSession, root: str) -> str | None:
    """The name of the last merge that became current."""
    return _log(spark, root).agg(F.max_by("run", "version")).first()[0]


def _rows(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    return spark.read.schema(StructType([*ROW_SCHEMA, StructField("run", StringType())])).option("basePath", f"{root}/rows").parquet(*folders)


def _read(spark: SparkSession, root: str, buckets: DataFrame) -> DataFrame:
    """The stored rows of some current ``buckets`` (``bucket, run``), at most one per stretch of time."""
    folders = [r["folder"] for r in buckets.select(_folder(root).alias("folder")).distinct().collect()]
    if not folders:
        return spark.createDataFrame([], ROW_SCHEMA)
    return _rows(spark, root, folders).join(F.broadcast(buckets), ["bucket", "run"], "left_semi").select(*ROW_SCHEMA.names)


def stored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row, tombstones included, with its ``bucket``."""
    return _read(spark, root, current_buckets(spark, root))


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored posts (tombstones left out), one row per id."""
    return stored_rows(spark, root).where(~F.col("deleted")).select(*STORED_COLUMNS)


def incoming_rows(records: DataFrame, with_notices: bool, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Post records (post schema) as table rows: deliveries, and tombstones for notices when asked."""
    arrivals = records.where(F.col("id").isNotNull() & F.col("delete").isNull()).select(
        *[F.col("user.id").alias(c) if c == "user_id" else F.col(c) for c in STORED_COLUMNS], F.lit(False).alias("deleted")
    )
    rows = arrivals
    if with_notices:
        notices = records.where(F.col("delete").isNotNull()).select(
            F.col("delete.status.id").alias("id"),
            *[F.lit(None).cast(ROW_SCHEMA[c].dataType).alias(c) for c in STORED_COLUMNS if c != "id"],
            F.lit(True).alias("deleted"),
        )
        rows = rows.unionByName(notices.where(F.col("id").isNotNull()))
    return rows.withColumn("bucket", F.shiftright("id", bucket_bits))


def merged_rows(rows: DataFrame, keep: str = "latest") -> DataFrame:
    """One table row per (bucket, id) of ``rows``.

    ``keep='latest'``: a tombstone wins, else the delivery with the greatest
    capture time, then retweet and favourite counts (nulls lowest), then the
    other values. ``keep='first'``: the delivery with the least capture time,
    then the other values.
    """
    ts = F.col("timestamp_ms").cast("bigint").alias("_ts")
    rest = [c for c in STORED_COLUMNS if c not in ("id", "retweet_count", "favorite_count", "timestamp_ms")]
    if keep == "latest":
        best = F.max(F.struct("deleted", ts, "retweet_count", "favorite_count", *rest, "timestamp_ms"))
    elif keep == "first":
        best = F.min(F.struct(ts, "timestamp_ms", "retweet_count", "favorite_count", *rest, "deleted"))
    else:
        raise ValueError(f"keep must be 'latest' or 'first', got {keep!r}")
    # Range partitioning on (bucket, id) gives each task a contiguous stretch of buckets (a hot
    # bucket is split by id), so a folder is written by few tasks, not all of them; the aggregate
    # by (bucket, id) reuses this partitioning.
    merged = rows.repartitionByRange("bucket", "id").groupBy("bucket", "id").agg(best.alias("_r"))
    return merged.select(*[F.col(f"_r.{c}").alias(c) if c != "id" else F.col("id") for c in STORED_COLUMNS], "_r.deleted", "bucket")


def write_buckets(rows: DataFrame, root: str) -> str:
    """Write merged rows beside the stored ones and return the name of their run; readers don't see them yet."""
    run = f"m{uuid.uuid4().hex}"
    spans = rows.withColumn("span", F.shiftright("bucket", SPAN_BITS)).sortWithinPartitions("span", "bucket", "id")
    spans.write.partitionBy("span").parquet(f"{root}/rows/run={run}")
    return run


def commit_buckets(spark: SparkSession, root: str, buckets: list[int], run: str, fresh: bool = False) -> None:
    """Make a run's ``buckets`` the current ones, by one new file in the log."""
    version = (_log(spark, root).agg(F.max("version")).first()[0] or 0) + 1
    entries = spark.createDataFrame([(version, b, run, fresh) for b in buckets], LOG_SCHEMA)
    entries.coalesce(1).write.mode("append").parquet(f"{root}/log")


def _buckets(rows: DataFrame) -> list[int]:
    return [r["bucket"] for r in rows.select("bucket").distinct().collect()]


def _written(spark: SparkSession, root: str, run: str) -> DataFrame:
    return _rows(spark, root, [f"{root}/rows/run={run}"]).select(*ROW_SCHEMA.names)


def write_table(spark: SparkSession, root: str, rows: DataFrame, keep: str = "latest", derived: Derived | None = None) -> None:
    """Replace the whole table by the merged ``rows`` (table rows with ``bucket``)."""
    ensure_table(spark, root)
    buckets, run = _buckets(rows), write_buckets(merged_rows(rows, keep), root)
    if derived:
        derived(stored_rows(spark, root), _written(spark, root, run), run)
    commit_buckets(spark, root, buckets, run, fresh=True)


def merge_into_buckets(
    spark: SparkSession, root: str, incoming: DataFrame, keep: str = "latest", derived: Derived | None = None
) -> None:
    """Merge table rows into the buckets they fall in and replace only those buckets.

    The touched bucket numbers are gathered on the Spark driver: at most one
    per stretch of time the merged rows cover.
    """
    touched = _buckets(incoming)
    if not touched:
        return
    replaced = current_buckets(spark, root).join(F.broadcast(spark.createDataFrame([(b,) for b in touched], "bucket long")), "bucket", "left_semi")
    stored = _read(spark, root, replaced)
    run = write_buckets(merged_rows(stored.unionByName(incoming), keep), root)
    if derived:
        derived(stored, _written(spark, root, run), run)
    commit_buckets(spark, root, touched, run)
