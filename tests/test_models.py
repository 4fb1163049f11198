"""Models trained on the archive's own labels, checked by accuracy on held-out posts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contextlens.plans.models import current_posts, emoji_prediction, language_classifier, missing_lang_fill
from contextlens.plans.tables import load_live_posts
from tests.conftest import data_dir

SF = "sf0.01"


@pytest.fixture(scope="module")
def posts(spark):
    return current_posts(load_live_posts(spark, data_dir(SF))).select("id", "lang").cache()


def test_language_classifier_held_out_accuracy(spark, posts):
    got = language_classifier(spark, data_dir(SF)).cache()
    held_out = posts.where(F.pmod("id", F.lit(10)) == 0)
    assert got.count() == held_out.count()
    assert got.select("id").distinct().count() == got.count()
    assert got.where(F.col("lang_pred").isNull()).count() == 0
    judged = got.join(held_out, "id").where(F.col("lang").isNotNull() & (F.col("lang") != "und"))
    right = judged.where(F.col("lang") == F.col("lang_pred")).count()
    assert judged.count() > 0
    assert right / judged.count() >= 0.85


def test_missing_lang_fill_keeps_known_codes(spark, posts):
    got = missing_lang_fill(spark, data_dir(SF)).cache()
    assert got.count() == posts.count()
    assert got.select("id").distinct().count() == got.count()
    assert got.where(F.col("lang_filled").isNull() | (F.col("lang_filled") == "und")).count() == 0
    unknown = F.col("lang").isNull() | (F.col("lang") == "und")
    assert got.where(unknown != F.col("predicted")).count() == 0
    assert got.where(~unknown & (F.col("lang") != F.col("lang_filled"))).count() == 0


def test_emoji_prediction_beats_majority_symbol(spark):
    got = emoji_prediction(spark, data_dir(SF)).cache()
    assert got.where(F.col("symbol_pred").isNull()).count() == 0
    assert got.select("id").distinct().count() == got.count()
    held = got.where("held_out")
    trained = got.where(~F.col("held_out"))
    assert held.count() > 0
    majority = trained.groupBy("symbol").count().orderBy(F.desc("count"), "symbol").first()["symbol"]
    accuracy = held.where(F.col("symbol") == F.col("symbol_pred")).count() / held.count()
    baseline = held.where(F.col("symbol") == majority).count() / held.count()
    assert accuracy > baseline


@pytest.mark.parametrize("query", [language_classifier, missing_lang_fill, emoji_prediction])
def test_current_posts_are_found_once(spark, query):
    assert not any("posts.parquet" in file for file in query(spark, data_dir("sf0.001")).inputFiles())
