"""Searches answered from a stored index of where symbols stand.

The index belongs to a stored post table (:mod:`contextlens.plans.upsert`) and is
kept by the same buckets: for every post the places of its symbols. A merge of
archive files indexes the buckets it rewrites, and posts and index become current
together. So replaced and deleted texts leave the index, a file that is merged
twice changes nothing, and a search reads no text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contextlens.functions.tokens import tokenize
from contextlens.plans.post_table import Derived, current_buckets
from contextlens.plans.reports import DEFAULT_TOP, requests_with_status
from contextlens.plans.tables import load, load_symbols
from contextlens.plans.upsert import merge_files, start_store
from contextlens.session import work_folder
from contextlens.sources.lexicon import broadcast_if, lexicon_is_small

INDEX_SCHEMA = "bucket long, id long, places array<struct<place:int,symbol:string>>, run string"


def symbol_places(posts: DataFrame, symbols: DataFrame) -> DataFrame:
    """``bucket, id, places``: which symbols stand at which tokens of each post, in text order; posts without any are left out."""
    tokens = posts.select("bucket", "id", F.posexplode_outer(tokenize("text")).alias("place", "symbol"))
    known = tokens.join(symbols, "symbol", "left_semi")
    return known.groupBy("bucket", "id").agg(F.sort_array(F.collect_list(F.struct("place", "symbol"))).alias("places"))


def indexed_places(spark: SparkSession, root: str, symbols: DataFrame) -> Derived:
    """What a merge has to do to keep the index of the table at ``root`` right."""

    def update(old: DataFrame, new: DataFrame, run: str) -> None:
        symbol_places(new.where(~F.col("deleted")), symbols).write.parquet(f"{root}/places/run={run}")

    return update


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """The current index: ``id, places``."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{root}/places")
    return index.join(current_buckets(spark, root), ["bucket", "run"], "left_semi").select("id", "places")


def near_symbols(index: DataFrame, requests: DataFrame) -> DataFrame:
    """``target, position, found``: the symbols around every use of a requested ``symbol``, within its widest ``window``.

    The requested symbols go to the index, since an index entry that is copied for each of its symbols grows with the
    square of their number. They are at most as many as the lexicon has.
    """
    targets = requests.groupBy(F.col("symbol").alias("target")).agg(F.max("window").alias("reach"))
    targets = broadcast_if(targets, lexicon_is_small(targets))
    hits = index.select("places", F.posexplode("places").alias("_entry", "_hit")).join(targets, F.col("_hit.symbol") == F.col("target"))
    # Places are in text order, so a symbol within reach is at most as many entries away.
    most = F.greatest(F.lit(0), F.least("reach", F.size("places"))).cast("int")
    first = F.greatest(F.lit(1), F.col("_entry") + 1 - most)
    near = hits.select("target", "reach", F.col("_hit.place").alias("_at"), F.explode(F.slice("places", first, 2 * most + 1)).alias("_near"))
    offset = F.col("_near.place") - F.col("_at")
    return near.where((offset != 0) & (F.abs(offset) <= F.col("reach"))).select("target", offset.alias("position"), F.col("_near.symbol").alias("found"))


def search_index(index: DataFrame, requests: DataFrame) -> DataFrame:
    """``request_id, position, rank, symbol, count``: the ``top`` symbols at each position around each request's ``symbol``.

    Positions run from ``-window`` to ``window``. Equal targets are searched once, within their widest window. Equal
    counts go to the first symbol in code point order. A null ``top`` stands for the default number of rows.
    """
    counts = near_symbols(index, requests).groupBy("target", "position", "found").agg(F.count(F.lit(1)).alias("count"))
    best = Window.partitionBy("target", "position").orderBy(F.desc("count"), "found")  # at most as many rows as the lexicon has symbols
    ranked = counts.withColumn("rank", F.row_number().over(best))
    asked = requests.select("request_id", F.col("symbol").alias("target"), "window", F.coalesce("top", F.lit(DEFAULT_TOP)).alias("k"))
    answers = asked.join(ranked, "target").where((F.abs("position") <= F.col("window")) & (F.col("rank") <= F.col("k")))
    return answers.select("request_id", "position", "rank", F.col("found").alias("symbol"), "count")


def indexed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid search request answered from the index, after the archive files have arrived."""
    root, symbols = work_folder(spark, "search-index"), load_symbols(spark, data_dir)
    keep = indexed_places(spark, root, symbols)
    start_store(spark, root, load(spark, data_dir, "posts"), keep)
    merge_files(spark, root, load(spark, data_dir, "archive_lines"), keep)
    return search_index(read_index(spark, root), requests_with_status(spark, data_dir).where("status = 'ok'"))
