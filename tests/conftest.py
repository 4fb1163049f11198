"""Shared fixtures: one local Spark session and the small hand-made post set."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from contextlens.sources.lexicon import lexicon_from_pairs, symbol_set
from contextlens.sources.posts import POST_SCHEMA


def data_dir(sf: str) -> str:
    """Folder of the Parquet tables at one scale (root from TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="contextlens-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("contextlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A fresh folder for files written by one test."""
    return tempfile.mkdtemp(prefix="contextlens-run-")


SMILE = "\U0001f60a"  # 😊
HEARTS = "\U0001f60d"  # 😍
LAUGH = "\U0001f606"  # 😆
PISTOL = "\U0001f52b"  # 🔫

FIXTURE_TEXTS = [
    "rain all morning, no symbols",
    f"{SMILE}{SMILE}",
    f"coffee {SMILE}",
    f"{LAUGH} {SMILE} monday again",
    f"so {HEARTS} much {SMILE}{HEARTS} love",
    f"late train{SMILE}!",
    f"{HEARTS}{LAUGH} only others",
    f"one {SMILE} two {SMILE} three",
]


def post_row(**fields):
    """A post row with every schema field present (absent ones null)."""
    return tuple(fields.get(f.name) for f in POST_SCHEMA.fields)


@pytest.fixture(scope="session")
def fixture_posts(spark):
    rows = [post_row(id=i + 1, text=t, lang="en") for i, t in enumerate(FIXTURE_TEXTS)]
    return spark.createDataFrame(rows, POST_SCHEMA)


@pytest.fixture(scope="session")
def fixture_lexicon(spark):
    return lexicon_from_pairs(
        spark,
        [(SMILE, ":smiling_face:"), (HEARTS, ":heart_eyes:"), (LAUGH, ":laughing:"), (PISTOL, ":water_pistol:")],
    )


@pytest.fixture(scope="session")
def fixture_symbols(fixture_lexicon):
    return symbol_set(fixture_lexicon)
