"""Toxicity from a learned lexicon, found despite misspelling and weighed by context.

The lexicon comes from labelled documents: words and word beginnings that stand
in toxic documents far more often than chance allows. They form a trie.
Levenshtein automata run along the trie, so a word of a text matches a term
that it misspells by an edit (two in long terms). The joint states are built as
texts need them, which makes a lookup one step per letter. Words known from
clean documents are no misspellings. The quotation marks of a line tell whether a hit
stands between them; quoted and plain hits count apart in the final
logistic score.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contextlens.llm.blocks import held_out, saved, text_slices

TOKEN = re.compile(r"\w+")
#: Words with signs in place of letters.
MASKED = re.compile(r"\w+(?:[*@$#!%+]+\w+)+")
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
_MARKS = re.compile(f"[{OPENING}{CLOSING}\n]")
#: Words whose match is remembered in a task before the memory is emptied.
REMEMBERED = 400_000
#: Lengths of word beginnings that can be lexicon entries.
STEM_LENGTHS = range(4, 7)


def edits_allowed(term: str) -> int:
    """Edits by which a word may differ from a term: none in short terms, two from eight letters on."""
    return 0 if len(term) < 5 else 1 if len(term) < 8 else 2


@dataclass
class Lexicon:
    """Finds the term that a word spells or misspells. ``stems`` match every word that begins with them."""

    terms: list[str]
    stems: list[str] = field(default_factory=list)
    known: set[str] = field(default_factory=set)

    def __post_init__(self) -> None:
        self._next: list[dict[str, int]] = [{}]
        self._term: dict[int, str] = {}
        self._stem: dict[int, str] = {}
        self._reach: list[int] = [0]
        for ends, entries in ((self._term, self.terms), (self._stem, self.stems)):
            for entry in entries:
                allowed, node = edits_allowed(entry) if ends is self._term else 0, 0
                self._reach[0] = max(self._reach[0], allowed)
                for letter in entry:
                    node = self._next[node].setdefault(letter, len(self._next))
                    if node == len(self._next):
                        self._next.append({})
                        self._reach.append(0)
                    self._reach[node] = max(self._reach[node], allowed)
                ends[node] = entry
        self._letters = {letter for node in self._next for letter in node}
        self._states: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._steps: list[dict[str, int]] = []
        self._found: list[tuple[str, int] | None] = []
        self._begins: list[str | None] = []
        self._start = self._state({(0, 0)})
        self._memory: dict[str, tuple[str, int] | None] = {}

    def _state(self, pairs: set[tuple[int, int]]) -> int:
        """The number of a joint state: trie nodes with the edits used, after letters missing from the word."""
        todo = list(pairs)
        while todo:
            node, used = todo.pop()
            for child in self._next[node].values():
                if used < self._reach[child] and (child, used + 1) not in pairs:
                    pairs.add((child, used + 1))
                    todo.append((child, used + 1))
        least: dict[int, int] = {}
        for node, used in pairs:
            least[node] = min(used, least.get(node, used))
        key = frozenset(least.items())
        if key not in self._states:
            self._states[key] = len(self._sets)
            self._sets.append(key)
            self._steps.append({})
            ends = [(u, self._term[n]) for n, u in key if n in self._term and u <= edits_allowed(self._term[n])]
            self._found.append(min(ends)[::-1] if ends else None)
            self._begins.append(min((self._stem[n] for n, u in key if n in self._stem and not u), default=None))
        return self._states[key]

    def _step(self, state: int, letter: str) -> int:
        pairs = set()
        for node, used in self._sets[state]:
            if used < self._reach[node]:
                pairs.add((node, used + 1))
            for own, child in self._next[node].items():
                if own == letter:
                    pairs.add((child, used))
                elif used < self._reach[child]:
                    pairs.add((child, used + 1))
        return self._state(pairs)

    def match(self, word: str) -> tuple[str, int] | None:
        """The term (or stem) and the number of edits, or None. ``word`` is in lower case."""
        if word in self._memory:
            return self._memory[word]
        state, result = self._start, None
        for letter in word:
            key = letter if letter in self._letters else ""
            following = self._steps[state].get(key)
            if following is None:
                following = self._steps[state][key] = self._step(state, key)
            state = following
            if self._begins[state]:
                result = (self._begins[state], 0)
                break
            if not self._sets[state]:
                break
        else:
            result = self._found[state]
        if result and result[1] and word in self.known:
            result = None
        if len(self._memory) >= REMEMBERED:
            self._memory.clear()
        self._memory[word] = result
        return result


def _evidence(hits: Column, total: Column, rate: Column) -> Column:
    """Twice the log-likelihood ratio of ``hits`` out of ``total`` against ``rate``; 0 where hits are not above it."""
    share = hits / total
    other = F.when(hits < total, (total - hits) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    return F.when(share > rate, 2 * (hits * F.log(share / rate) + other)).otherwise(0.0)


def learn_lexicon(labelled: DataFrame, purity: float = 0.8) -> Lexicon:
    """The lexicon of ``text, toxic`` rows; counts cover all of them.

    An entry's appearances must be toxic by at least ``purity``, and less likely by chance than one
    in the number of words. Words are counted by document first, then once for each pair of
    neighbouring words, so that copies of one toxic text don't make all its words toxic.
    """
    plain = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}_]+", " ")
    words = labelled.select("toxic", F.explode(F.array_distinct(F.split(plain, " "))).alias("word")).where("word != ''")
    counts = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).persist()
    try:
        totals = counts.agg(F.count("*"), F.sum("bad"), F.sum("n"), F.sum(F.sign("bad"))).first()
        if not totals[0] or not totals[1]:
            return Lexicon([])
        limit, rate = 2 * math.log(totals[0]) + 4, F.lit(totals[1] / totals[2])
        pure = (F.col("bad") >= purity * F.col("n")) & (_evidence(F.col("bad"), F.col("n"), rate) >= limit)
        candidates = {r["word"] for r in counts.where(pure).select("word").collect()}
        terms = _seen_apart(labelled, candidates, purity, limit, totals[1] / totals[2])

        # Beginnings: of the different words that share one, nearly all stand in toxic documents only.
        toxic_only = (F.col("bad") == F.col("n")).cast("int")
        begins = F.explode(F.array(*[F.when(F.length("word") > k, F.substring("word", 1, k)) for k in STEM_LENGTHS]))
        by_stem = counts.select(begins.alias("stem"), toxic_only.alias("bad")).where("stem is not null")
        by_stem = by_stem.groupBy("stem").agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
        share = counts.agg(F.avg(toxic_only)).first()[0]
        good = (F.col("bad") >= 0.98 * F.col("n")) & (_evidence(F.col("bad"), F.col("n"), F.lit(share)) >= limit)
        found = sorted(r["stem"] for r in by_stem.where(good).select("stem").collect())
        stems: list[str] = []
        for stem in found:
            if not any(stem.startswith(s) for s in stems[-1:]) and not any(t.startswith(stem) for t in terms):
                stems.append(stem)
        terms = [t for t in terms if not any(t.startswith(s) for s in stems)]

        draft = Lexicon(terms)

        def misread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                near = [w for w in batch.column("word").to_pylist() if (m := draft.match(w)) and m[1]]
                yield pa.RecordBatch.from_pydict({"word": pa.array(near, pa.string())})

        clean = counts.where(F.col("bad") < purity * F.col("n")).select("word")
        known = {r["word"] for r in clean.mapInArrow(misread, "word string").collect()}
        return Lexicon(terms, stems, known)
    finally:
        counts.unpersist()


def _seen_apart(labelled: DataFrame, candidates: set[str], purity: float, limit: float, rate: float) -> list[str]:
    """The candidates that pass the same test when each pair of neighbouring words counts once."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows: list[tuple[str, str, int]] = []
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
                words = ["", *TOKEN.findall(text.lower()), ""]
                if candidates.isdisjoint(words):
                    continue
                rows += [(w, f"{words[i]} {words[i + 2]}", toxic) for i, w in enumerate(words[1:-1]) if w in candidates]
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            kinds = (pa.string(), pa.string(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["word", "beside", "toxic"])

    if not candidates:
        return []
    found = labelled.select("text", "toxic").mapInArrow(places, "word string, beside string, toxic int")
    once = found.groupBy("word", "beside").agg(F.max("toxic").alias("toxic"))
    counts = once.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    kept = (F.col("bad") >= purity * F.col("n")) & (_evidence(F.col("bad"), F.col("n"), F.lit(rate)) >= limit)
    return sorted(r["word"] for r in counts.where(kept).select("word").collect())


def quotations(text: str) -> list[tuple[int, int]]:
    """Where quotations begin and end: from an opening mark to the next closing one in the same line."""
    found, opened = [], None
    for mark in _MARKS.finditer(text):
        if mark[0] == "\n":
            opened = None
        elif opened is not None and mark[0] in CLOSING:
            found.append((opened, mark.start()))
            opened = None
        elif opened is None and mark[0] in OPENING:
            opened = mark.start()
    return found


def hit_counts(text: str | None, lexicon: Lexicon) -> tuple[int, int, int]:
    """Plain hits, misspelled hits and quoted hits in a text. A masked word is one misspelled word, if its parts are no hits."""
    lowered = (text or "").lower()
    hits = {w: m for w in set(TOKEN.findall(lowered)) if (m := lexicon.match(w))}
    places = [(found.start(), hits[found[0]][1]) for found in TOKEN.finditer(lowered) if found[0] in hits] if hits else []
    places += [(m.start(), 1) for m in MASKED.finditer(lowered) if hits.keys().isdisjoint(TOKEN.findall(m[0])) and lexicon.match(m[0])]
    quoted = quotations(lowered) if places else []
    plain = misspelled = inside = 0
    for start, edits in places:
        at = bisect(quoted, (start, 0)) - 1
        if at >= 0 and start < quoted[at][1]:
            inside += 1
        elif edits:
            misspelled += 1
        else:
            plain += 1
    return plain, misspelled, inside


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon and the weights of: one, plain, misspelled and quoted hits (as logarithms)."""

    terms: list[str]
    stems: list[str]
    known: set[str]
    weights: np.ndarray


def _values(counts: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(counts)), np.minimum(counts, 1), np.log1p(counts)])


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``text`` and ``toxic`` (0 or 1) of a stored sample, which is read several times; rows with a null are left out."""
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text is not null and toxic is not null")
    lexicon = learn_lexicon(labelled)
    rows = with_hits(labelled, lexicon).select("toxic", "_hits").toPandas()
    weights = np.array([-4.0, 3.0, 1.0, 0.0, 1.0, 1.0, 0.0])
    if len(rows):
        values, truth = _values(np.vstack(rows["_hits"])), rows["toxic"].to_numpy(float)
        start = weights.copy()
        for _ in range(30):  # Newton steps towards the best fit near the starting weights
            chance = 1 / (1 + np.exp(-values @ weights))
            slope = values.T @ (truth - chance) - 0.5 * (weights - start)
            bend = (values * (chance * (1 - chance))[:, None]).T @ values + 0.5 * np.eye(len(weights))
            weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return ToxicityModel(lexicon.terms, lexicon.stems, lexicon.known, weights)


def with_hits(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Each row with ``_hits``: its plain, misspelled and quoted hits."""
    shared = docs.sparkSession.sparkContext.broadcast((lexicon.terms, lexicon.stems, lexicon.known))
    schema = docs.withColumn("_hits", F.array(F.lit(0.0))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Lexicon(*shared.value)
        for part in text_slices(batches):
            counts = [[float(x) for x in hit_counts(t, own)] for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(counts, pa.list_(pa.float64()))], names=schema.names)

    return docs.mapInArrow(run, schema)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each row of ``docs`` with ``score`` from 0 to 1, higher for more likely toxic texts.

    Null and empty texts have no hits and get the lowest score. A column named ``score`` is
    replaced; all others stay.
    """
    hits = with_hits(docs.drop("score"), Lexicon(model.terms, model.stems, model.known))
    total = F.lit(float(model.weights[0]))
    for k in range(3):
        count = F.col("_hits")[k]
        total = total + F.least(count, F.lit(1.0)) * float(model.weights[1 + k]) + F.log1p(count) * float(model.weights[4 + k])
    return hits.withColumn("score", 1 / (1 + F.exp(-total))).drop("_hits")


def document_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample: int = 40_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document; ``predicted`` is 1 from ``threshold`` on.

    Learns from up to ``sample`` labelled ids, chosen by hash, that crc32 of ``doc_id`` doesn't hold out (a third is).
    Their texts are picked out of the documents in one scan and stored. Documents with the same id are all learned
    from and scored.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"), 3, 1)).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    chosen = known.orderBy(F.xxhash64(F.lit(3), "doc_id"), "doc_id").limit(sample)
    model = train(saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample"))
    rows = docs.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "text")
    return score(rows, model).drop("text").withColumn("predicted", (F.col("score") >= threshold).cast("int"))
