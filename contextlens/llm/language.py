"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts hashed n-grams of every labelled text in Spark and turns them
into one matrix of log-probabilities, languages by buckets. The matrix has a
fixed width, so it is small enough to send to every task, where texts are
scored slice by slice with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contextlens.llm.blocks import held_out, text_slices

#: Lengths of the character n-grams.
ORDERS = (1, 2, 3)
#: Languages counted side by side in a task before their counts are handed on.
LANGUAGES_IN_MEMORY = 100
_FACTORS = np.array([2654435761, 2246822519, 3266489917], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` in order, ``log_likelihood`` (buckets x languages) and ``log_prior``."""

    languages: list[str]
    log_likelihood: np.ndarray
    log_prior: np.ndarray


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of all texts, with a blank around each, and where each text starts."""
    padded = [f" {t.lower()} " if t else "  " for t in texts.to_pylist()]
    points = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), np.uint32)
    return points, np.concatenate([[0], np.cumsum([len(t) for t in padded])])


def _buckets(points: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """The bucket of the n-gram that starts at each place, one row per n-gram length. Blanks follow the end of a text."""
    shift = np.uint32(32 - (width - 1).bit_length())
    letters = np.where((points < 128) & ~((points >= 97) & (points <= 122)), np.uint32(32), points)
    following = [np.roll(letters, -k) for k in range(max(ORDERS))]
    for k, own in enumerate(following):
        for back in range(1, k + 1):
            own[ends - back] = 32
    found = np.empty((len(ORDERS), len(letters)), np.uint32)
    for row, order in enumerate(ORDERS):
        value = np.full(len(letters), order, np.uint32)
        for k in range(order):
            value = (value ^ following[k]) * _FACTORS[k]
            value ^= value >> np.uint32(15)
        found[row] = (value * np.uint32(2654435769)) >> shift
    return found


def train(labelled: DataFrame, width: int = 1 << 15, smoothing: float = 0.5) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows with a null in either are left out.

    The counts cover every row. The model holds one row of ``width`` numbers per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, values in sums.items():
                at = np.flatnonzero(values)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "bucket": at.astype(np.int32), "n": values[at]})
            sums.clear()

        for part in text_slices(batches):
            points, places = _characters(part.column("text"))
            buckets = _buckets(points, places[1:], width)
            langs = part.column("lang").to_pylist()
            for lang in set(langs):
                own = np.repeat(np.array([x == lang for x in langs]), np.diff(places))
                counted = np.bincount(buckets[:, own].ravel(), minlength=width)
                sums[lang] = sums[lang] + counted if lang in sums else counted
            if len(sums) > LANGUAGES_IN_MEMORY:
                yield from rows()
        yield from rows()

    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = known.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    priors = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(priors)
    table = np.full((width, len(languages)), smoothing)
    found = counts.toPandas()
    if len(found):
        table[found["bucket"], np.searchsorted(languages, found["lang"])] += found["n"]
    total = sum(priors.values())
    prior = np.log([priors[x] / total for x in languages]) if languages else np.zeros(0)
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32), prior)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each row of ``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter is ``und`` with score 0, and so is every text when the
    model has learned no language. Columns of these two names are replaced; all others stay.
    """
    kept = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    width = len(model.log_likelihood)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for part in text_slices(batches):
            points, places = _characters(part.column("text"))
            sums = np.zeros((part.num_rows, len(learned.languages)))
            for row in _buckets(points, places[1:], width):
                sums += np.add.reduceat(learned.log_likelihood[row], places[:-1], axis=0, dtype=np.float64)
            sums += learned.log_prior
            best = sums.argmax(axis=1)
            chance = 1.0 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            letters = [any(map(str.isalpha, t or "")) for t in part.column("text").to_pylist()]
            langs = [learned.languages[b] if known else "und" for b, known in zip(best, letters, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(langs, pa.string()), pa.array(np.where(letters, chance, 0.0))], names=schema.names
            )

    if not model.languages:
        return kept.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    return kept.mapInArrow(score, schema)


def document_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document.

    Learns from the documents that crc32 of ``doc_id`` doesn't hold out (a fifth is held out).
    """
    model = train(docs.where(~held_out(F.col("doc_id"), 5, 0)))
    return predict(docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "text"), model).drop("text")
