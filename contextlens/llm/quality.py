"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either is how the line and the two
lines beside it look (letter case, symbols, repeated words and the like), and
lines beside each other tend to agree. Forward-backward gives each line's
chance of being good; weighted by length, these make the document's quality.

The field is fitted on a bounded sample of labelled documents; every line of a
labelled document takes the document's label. All documents are scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contextlens.llm.blocks import held_out, span_hashes, text_slices, utf8, words

#: What is counted in a line, as a share of its bytes or words.
LINE_FEATURES = (
    "one", "upper", "digit", "symbol", "comma_stop", "non_ascii", "repeated_word", "word_without_letter",
    "word_length", "short_word", "length", "same_as_line_before", "word_ends_in_symbol",
)
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".,'"]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[33:127] = True
_SYMBOL &= ~(_LETTER | _DIGIT | _STOP)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the line features (own, line before, line after), how much equal neighbours count, and
    slope and offset that turn a document's mean log-odds and mean chance into its score."""

    weights: np.ndarray
    agreement: float
    mean: np.ndarray
    spread: np.ndarray
    document: np.ndarray


def line_table(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every non-empty line, its length in bytes, and each text's first line (plus the end)."""
    data, places = utf8(texts)
    breaks = np.union1d(np.flatnonzero(data == 10) + 1, places)
    starts, ends = breaks[:-1], breaks[1:]
    begins, stops, first_word = words(data, np.union1d(breaks, [0, len(data)]))
    filled = np.diff(first_word) > 0 if len(starts) else np.zeros(0, bool)
    starts, ends, first = starts[filled], ends[filled], first_word[:-1][filled] if len(starts) else first_word[:0]
    if not len(starts):
        return np.zeros((0, len(LINE_FEATURES))), np.zeros(0), np.zeros(len(places), np.int64)
    count = np.diff(np.append(first, len(begins)))
    size = (ends - starts).astype(float)

    def share(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks[data])])
        return (sums[ends] - sums[starts]) / size

    def word_share(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values.astype(float), first) / count

    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    in_word = letters[stops] - letters[begins]
    hashes = span_hashes(data, begins, stops, fold_case=True)
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    again[first] = False
    lines = span_hashes(data, begins[first], stops[first + count - 1])
    same = np.concatenate([[False], lines[1:] == lines[:-1]])
    table = np.column_stack([
        np.ones(len(starts)), share(_UPPER), share(_DIGIT), share(_SYMBOL), share(_STOP),
        share(np.arange(256) > 127), word_share(again), word_share(in_word == 0), np.log1p(word_share(in_word)),
        word_share((in_word > 0) & (in_word < 4)), np.log1p(size), same, word_share(_SYMBOL[data[stops - 1]]),
    ])
    return table, size, np.searchsorted(starts, places)


def _with_neighbours(table: np.ndarray, first: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Scaled features of the line, the line before and the line after; zeros beyond a text's ends."""
    own = (table - mean) / spread
    own[:, 0] = 1.0
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    filled = first[:-1] < first[1:]
    before[first[:-1][filled]] = 0.0
    after[first[1:][filled] - 1] = 0.0
    return np.hstack([own, before, after])


def line_chances(odds: np.ndarray, first: np.ndarray, agreement: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    ``odds`` are the lines' own log-odds of good. Returns the log-odds of good given the whole
    text, and for each line the chance that it and the line before it agree (0 for first lines).
    With two states a message is one number: the log-odds that it carries.
    """

    def passed(x: np.ndarray) -> np.ndarray:
        return np.logaddexp(x + agreement, 0.0) - np.logaddexp(x, agreement)

    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    from_left, from_right = np.zeros(len(odds)), np.zeros(len(odds))
    active = np.searchsorted(-length, -np.arange(1, (length[0] if len(length) else 0) + 1), "right")
    for step in range(1, len(active)):
        at = begin[: active[step]] + step
        from_left[at] = passed(from_left[at - 1] + odds[at - 1])
        at = begin[: active[step]] + length[: active[step]] - 1 - step
        from_right[at] = passed(from_right[at + 1] + odds[at + 1])
    agree = np.zeros(len(odds))
    if len(odds) > 1:
        a, b = (from_left + odds)[:-1], (from_right + odds)[1:]
        same, other = np.logaddexp(a + b, 0.0) + agreement, np.logaddexp(a, b)
        agree[1:] = 1.0 / (1.0 + np.exp(np.clip(other - same, -500, 500)))
        agree[first[:-1][first[:-1] < len(odds)]] = 0.0
    return from_left + odds + from_right, agree


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -500, 500)))


def _document_values(odds: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One, the length-weighted mean chance of good lines, and the length-weighted mean of bounded log-odds."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    total = np.maximum(np.bincount(owner, size, len(first) - 1), 1.0)
    chance = np.bincount(owner, size * _sigmoid(odds), len(first) - 1) / total
    mean = np.bincount(owner, size * np.clip(odds, -8, 8), len(first) - 1) / total
    return np.column_stack([np.ones(len(total)), chance - 0.5, mean / 8.0])


def _ascend(gradient, start: np.ndarray, steps: int, rate: float = 0.1) -> np.ndarray:
    """Adam on a concave function, given its gradient."""
    x, m, v = start.astype(float), np.zeros(len(start)), np.zeros(len(start))
    for t in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x = x + rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return x


def train(labelled: DataFrame, most: int = 6000, steps: int = 150) -> QualityModel | None:
    """Fit on ``text`` and ``quality`` (1 good, 0 bad) of a sample of documents, of which no more than ``most`` are read.

    Rows with a null in either column are left out. None if nothing is left.
    """
    rows = labelled.select("text", "quality").where("text is not null and quality is not null").limit(most).toPandas()
    if not len(rows):
        return None
    parts = [line_table(pa.array([t])) for t in rows["text"]]
    table = np.vstack([p[0] for p in parts])
    size = np.concatenate([p[1] for p in parts])
    first = np.concatenate([[0], np.cumsum([len(p[1]) for p in parts])])
    good = rows["quality"].to_numpy(float)
    truth = np.repeat(good, np.diff(first))
    mean, spread = table.mean(axis=0), table.std(axis=0) + 1e-3
    features = _with_neighbours(table, first, mean, spread)
    pairs = np.ones(len(truth))
    pairs[first[:-1][first[:-1] < len(truth)]] = 0.0
    count = max(1, len(truth))

    def gradient(x: np.ndarray) -> np.ndarray:
        odds, agree = line_chances(features @ x[:-1], first, x[-1])
        return np.append(features.T @ (truth - _sigmoid(odds)), (pairs - agree).sum()) / count - 1e-3 * x

    x = _ascend(gradient, np.zeros(features.shape[1] + 1), steps)
    odds, _ = line_chances(features @ x[:-1], first, x[-1])
    values = _document_values(odds, size, first)
    document = _ascend(lambda w: values.T @ (good - _sigmoid(values @ w)) / len(good) - 1e-4 * w, np.array([0.0, 1.0, 1.0]), 600)
    return QualityModel(x[:-1], float(x[-1]), mean, spread, document)


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Each row of ``docs`` with ``score``, from 0 (bad) to 1 (good).

    A null, empty or blank text has no lines and scores 0. Without a model every other text scores
    0.5. A column named ``score`` is replaced; all others stay.
    """
    kept = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = kept.withColumn("score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for part in text_slices(batches):
            table, size, first = line_table(part.column("text"))
            if learned is None:
                result = np.full(part.num_rows, 0.5)
            else:
                odds = _with_neighbours(table, first, learned.mean, learned.spread) @ learned.weights
                odds, _ = line_chances(odds, first, learned.agreement)
                result = _sigmoid(_document_values(odds, size, first) @ learned.document)
            result = np.where(np.diff(first) > 0, result, 0.0)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(result)], names=schema.names)

    return kept.mapInArrow(run, schema)


def learned_quality(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> QualityModel | None:
    """The model of up to ``sample`` labelled ids, chosen by hash, that crc32 of ``doc_id`` doesn't hold out (a third is)."""
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"), 3, 1)).groupBy("doc_id").agg(
        F.max("quality").alias("quality")
    )
    chosen = known.orderBy(F.xxhash64(F.lit(1), "doc_id"), "doc_id").limit(sample)
    return train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), 2 * sample)


def document_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; ``predicted`` is 1 from ``threshold`` on."""
    rows = docs.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "text")
    scored = score(rows, learned_quality(docs, labels)).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose score is at least ``threshold``, with their own columns only."""
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "text")
    return score(rows, learned_quality(docs, labels)).where(F.col("score") >= threshold).select("_row.*")
