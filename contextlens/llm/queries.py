"""The operators applied to the tables of one data folder, with their production parameters."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contextlens.llm import fingerprints as prints
from contextlens.llm import alignment, encoding, jaccard, language, manifest, mixing, neighbours, packing, pages, quality, repeats, toxicity
from contextlens.llm.blocks import saved


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_vocabulary() -> encoding.Vocabulary:
    """The vocabulary of the byte-level tokenizer in the folder named by ``TOKENIZER_DIR``."""
    return encoding.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    return language.document_languages(_table(spark, data_dir, "documents"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources at target weights takes from every document."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic."""
    return toxicity.document_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality."""
    return quality.document_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), token_vocabulary())


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fingerprint of every document, compared with an edited text and with the next document."""
    return prints.document_fingerprints(_table(spark, data_dir, "documents"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract(_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = saved(neighbours.usable(_table(spark, data_dir, "embeddings")), "vectors")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that earlier documents have."""
    cut = repeats.without_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return jaccard.near_duplicates(_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    vocabulary = token_vocabulary()
    decoded = encoding.decode(encoding.encode(_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a Merkle tree of the table, checked with a third of the texts put into lower case."""
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return manifest.verify(_table(spark, data_dir, "documents"), tampered, lowered)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece tokenizer line up in every document."""
    left, right = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align(_table(spark, data_dir, "documents"), left, right)
