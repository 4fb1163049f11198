"""Published counts of neighbouring symbols that follow the archive without a recount.

The counts belong to a stored post table (:mod:`contextlens.plans.upsert`). When
archive files arrive, a merge finds which posts changed: a text that was replaced
or deleted counts minus one, a text that is new counts plus one, and only these
texts are tokenized. The changes are added to the stored counts, and posts and
counts become current together. So an interrupted merge leaves both as they
were, a file that is merged twice changes nothing, and a deletion notice that
comes before its post keeps the post out of the counts for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextlens.plans.post_table import Derived, current_run
from contextlens.plans.symbol_graph import adjacent_pairs
from contextlens.plans.tables import load, load_symbols
from contextlens.plans.upsert import merge_files, start_store
from contextlens.session import work_folder

COUNTS_SCHEMA = "first string, second string, count long"


def changed_texts(old: DataFrame, new: DataFrame) -> DataFrame:
    """``id, text, change`` for every post whose current text differs: -1 for what it was, 1 for what it is."""
    signed = [rows.where(~F.col("deleted")).select("id", "text", F.lit(sign).alias("sign")) for rows, sign in ((old, -1), (new, 1))]
    return signed[0].unionByName(signed[1]).groupBy("id", "text").agg(F.sum("sign").alias("change")).where("change != 0")


def pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """The stored counts: ``first, second, count``."""
    run = current_run(spark, root)
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{root}/pairs/run={run}") if run else spark.createDataFrame([], COUNTS_SCHEMA)


def counted_pairs(spark: SparkSession, root: str, symbols: DataFrame) -> Derived:
    """What a merge has to do to keep the counts of the table at ``root`` right."""

    def update(old: DataFrame, new: DataFrame, run: str) -> None:
        changes = adjacent_pairs(changed_texts(old, new), symbols, keep=["change"])
        changes = changes.groupBy("first", "second").agg(F.sum("change").alias("count"))
        total = pair_counts(spark, root).unionByName(changes).groupBy("first", "second").agg(F.sum("count").alias("count"))
        total.where("count != 0").write.parquet(f"{root}/pairs/run={run}")

    return update


def start_pair_counts(spark: SparkSession, root: str, posts: DataFrame, symbols: DataFrame) -> None:
    """Create (or replace) the post table and its counts."""
    start_store(spark, root, posts, counted_pairs(spark, root, symbols))


def refresh_pair_counts(spark: SparkSession, root: str, lines: DataFrame, symbols: DataFrame) -> DataFrame:
    """Merge the archive lines of files that weren't merged yet, and return the counts."""
    merge_files(spark, root, lines, counted_pairs(spark, root, symbols))
    return pair_counts(spark, root)


def pair_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of consecutive symbols over the stored posts, after the archive files have arrived."""
    root, symbols = work_folder(spark, "pair-counts"), load_symbols(spark, data_dir)
    start_pair_counts(spark, root, load(spark, data_dir, "posts"), symbols)
    return refresh_pair_counts(spark, root, load(spark, data_dir, "archive_lines"), symbols)
