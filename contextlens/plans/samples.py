"""Random samples of posts that come out the same however the rows are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contextlens.operators.dedup import apply_deletions
from contextlens.plans.reports import DEFAULT_TARGET
from contextlens.plans.tables import load_posts
from contextlens.sources.posts import posts_containing


def sample_per_group(rows: DataFrame, group: str, key: str, n: int, seed: int) -> DataFrame:
    """``n`` rows of each ``group`` value (null its own), all if there are fewer; ``key`` tells rows apart.

    Rows are ordered by a hash of seed and key, which is as good as random but depends on nothing else. Each task
    keeps its first ``n`` of a group, so a large group is never in one place.
    """
    order = Window.partitionBy(group).orderBy(F.xxhash64(F.lit(seed), key), key)
    return rows.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= n).drop("_place")


def annotation_sample(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET, n: int = 50, seed: int = 1) -> DataFrame:
    """Up to ``n`` current posts of each language that contain ``target``, drawn at random for people to read."""
    current = apply_deletions(load_posts(spark, data_dir))
    return sample_per_group(posts_containing(current, target), "lang", "id", n, seed).select("id", "lang", "text")
