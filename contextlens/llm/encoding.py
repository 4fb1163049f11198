"""Byte-level BPE: texts to token ids and back, exactly as the ``tokenizers`` library does it.

Most words of a corpus are few and come again and again. They are counted over
all documents, and the most frequent ones are compiled with their ids into a
transducer (:mod:`contextlens.llm.transducer`). Spark ships that file to every
machine, where all tasks map the same pages. Numpy splits whole slices of texts
into words and looks them up side by side. Words that the transducer doesn't
have are merged one by one, by the same vocabulary.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contextlens.llm.blocks import saved, shipped, span_hashes, text_slices, utf8
from contextlens.llm.transducer import Transducer

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Letters that make a contraction with an apostrophe before them; some need a second one.
SHORT, LONG = "stmd", (("r", "e"), ("v", "e"), ("l", "l"))
#: Words with more bytes than this aren't compiled.
LONGEST = 64
#: Words that a task counts, or remembers after merging, before it starts anew.
REMEMBERED = 300_000


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point, as the tokenizers library's own patterns tell letters, numbers and white space."""
    from tokenizers import Regex, pre_tokenizers

    points = [*range(0xD800), *range(0xE000, 0x40000)]  # Unicode has none of them beyond
    every, kinds = "".join(map(chr, points)), np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        own = np.ones(len(points), bool)
        for _, (start, end) in pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(every):
            own[start:end] = False
        kinds[np.array(points)[own]] = kind
    return kinds


def word_starts(points: np.ndarray, texts: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """True where a word begins. ``points`` are the code points of all texts, ``texts`` the places where texts begin.

    A word is a run of letters, of numbers or of other signs, with one blank before it if there is one; a
    contraction after an apostrophe; or the white space that is left.
    """
    total = len(points)
    kind, begins = kinds[points], np.zeros(total, bool)
    begins[texts[texts < total]] = True
    run = begins.copy()
    run[1:] |= kind[1:] != kind[:-1]
    starts = run.copy()
    after = np.flatnonzero(run[1:] & ~begins[1:] & (kind[:-1] == SPACE)) + 1  # runs with white space before them
    starts[after - 1] = True
    starts[after] = points[after - 1] != ord(" ")
    quote = np.flatnonzero(starts & (points == ord("'")))
    quote = quote[run[quote]]
    padded, fresh = np.append(points, [0, 0]), np.append(begins, [True, True])
    one, two = padded[quote + 1], padded[quote + 2]
    inside, further = ~fresh[quote + 1], ~fresh[quote + 1] & ~fresh[quote + 2]
    single = quote[inside & np.isin(one, [ord(c) for c in SHORT])]
    double = quote[further & np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in LONG])]
    for at, length in ((single, 2), (double, 3)):
        starts[at + 1] = False
        starts[(at + length)[at + length < total]] = True
    return starts


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: the bytes of every token, and the added tokens that texts may spell out."""

    tokens: dict[bytes, int]
    added: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a ``tokenizers`` JSON file on the driver. Files that ask for more than byte-level BPE raise an error."""
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        plain = not parts["normalizer"] and parts["model"]["type"] == "BPE" and parts["pre_tokenizer"]["type"] == "ByteLevel"
        if not plain or parts["pre_tokenizer"]["add_prefix_space"] or any(t[k] for t in parts["added_tokens"] for k in ("lstrip", "rstrip", "single_word", "normalized")):
            raise ValueError(f"{path} isn't a plain byte-level BPE vocabulary")
        # Printable bytes stand for themselves, the others for the characters from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        signs = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
        tokens = {bytes(map(signs.__getitem__, token)): number for token, number in parts["model"]["vocab"].items()}
        return cls(tokens, {t["content"]: t["id"] for t in parts["added_tokens"]})

    @cached_property
    def merger(self):
        """Merges a whole string by rank, however long it is."""
        from tiktoken import Encoding

        return Encoding("merges", pat_str=r"[\s\S]+", mergeable_ranks=self.tokens, special_tokens={})

    @cached_property
    def token_bytes(self) -> list[bytes]:
        """The bytes of each id."""
        found = {number: token for token, number in self.tokens.items()} | {number: text.encode() for text, number in self.added.items()}
        return [found.get(k, b"") for k in range(max(found) + 1)]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


class Encoder:
    """Encodes slices of texts with a vocabulary and the transducer of its frequent words."""

    def __init__(self, vocabulary: Vocabulary, words: Transducer, kinds: np.ndarray) -> None:
        self.vocabulary, self.words, self.kinds = vocabulary, words, kinds
        self._added = re.compile("(" + "|".join(map(re.escape, vocabulary.added)) + ")") if vocabulary.added else None
        self._memory: dict[bytes, list[int]] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's begin (plus the end). Null is an empty text."""
        whole = utf8(texts)[0].tobytes()
        if not any(token.encode() in whole for token in self.vocabulary.added):
            return self._encode(texts)
        parts = [self._added.split(text or "") for text in texts.to_pylist()]  # every second part is an added token
        flat = [part for own in parts for part in own]
        odd = np.concatenate([np.arange(len(own)) % 2 == 1 for own in parts])
        ids, first = self._encode(pa.array(["" if o else part for o, part in zip(odd, flat, strict=True)], pa.string()))
        ids = np.insert(ids, first[:-1][odd], [self.vocabulary.added[flat[k]] for k in np.flatnonzero(odd)])
        first = np.cumsum([0, *(np.diff(first) + odd)])
        return ids, first[np.cumsum([0, *map(len, parts)])]

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, starts, ends, texts_at = words(texts, self.kinds)
        number = self.words.find(data, starts, ends)
        unseen = np.flatnonzero(number < 0)
        whole = data.tobytes()
        merged = [self._merge(whole[a:b]) for a, b in zip(starts[unseen].tolist(), ends[unseen].tolist(), strict=True)]
        table = np.concatenate([self.words.ids, np.fromiter((i for ids in merged for i in ids), np.int32)])
        first, length = self.words.first[number], np.diff(self.words.first, append=0)[number]
        length[unseen] = [len(ids) for ids in merged]
        first[unseen] = len(self.words.ids) + np.cumsum(length[unseen]) - length[unseen]
        places = np.append(0, np.cumsum(length, dtype=np.int64))
        return table[np.arange(places[-1]) + np.repeat(first - places[:-1], length)], places[texts_at]

    def _merge(self, word: bytes) -> list[int]:
        ids = self._memory.get(word)
        if ids is None:
            ids = self.vocabulary.merger.encode_ordinary(word.decode())
            if len(self._memory) >= REMEMBERED:
                self._memory.clear()
            if len(word) <= LONGEST:
                self._memory[word] = ids
        return ids


def words(texts: pa.Array, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, the start and end of every word, and the number of each text's first word (plus the end)."""
    data, places = utf8(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)  # where each code point begins
    starts = at[word_starts(points, np.searchsorted(at, places[:-1]), kinds)]
    return data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, places)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word binary, n long``: how often each word of up to ``LONGEST`` bytes stands in all texts."""
    shared = docs.sparkSession.sparkContext.broadcast(character_kinds())

    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in text_slices(batches):
            data, starts, ends, _ = words(part.column("text"), shared.value)
            short = ends - starts <= LONGEST
            starts, ends = starts[short], ends[short]
            _, one, n = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
            whole = data.tobytes()
            for a, b, times in zip(starts[one].tolist(), ends[one].tolist(), n.tolist(), strict=True):
                counts[whole[a:b]] += times
            if len(counts) > REMEMBERED:
                yield batch(counts)
                counts.clear()
        yield batch(counts)

    found = docs.select("text").mapInArrow(run, "word binary, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(docs: DataFrame, size: int) -> list[bytes]:
    """Up to ``size`` words that stand in the texts most often, at least twice.

    Words of about the same count are taken or left out together, so no sort of all words is needed.
    """
    counts = saved(word_counts(docs).where("n > 1").withColumn("level", F.floor(16 * F.log2("n")).cast("int")), "word-counts")
    least, total = None, 0
    for level, n in sorted(map(tuple, counts.groupBy("level").count().collect()), reverse=True):  # under 1,024 levels
        total += n
        if total > size:
            break
        least = level
    return [] if least is None else [bytes(r.word) for r in counts.where(F.col("level") >= least).select("word").collect()]


def encode(docs: DataFrame, vocabulary: Vocabulary, lexicon_size: int = 100_000) -> DataFrame:
    """``doc_id, ids array<int>`` for every document; a null or empty text has no ids.

    The strings of added tokens in a text become those tokens. ``lexicon_size`` bounds the words that are
    compiled; it changes the speed only. Repeated rows each give a row; other columns are ignored.
    """
    spark = docs.sparkSession
    frequent = frequent_words(docs, lexicon_size)
    compiled = Transducer.of({word: vocabulary.merger.encode_ordinary(word.decode()) for word in frequent})
    name = shipped(spark, compiled.to_bytes(), "word-transducer")
    shared = spark.sparkContext.broadcast((vocabulary.tokens, vocabulary.added, character_kinds()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, added, kinds = shared.value
        encoder = Encoder(Vocabulary(tokens, added), Transducer.mapped(SparkFiles.get(name)), kinds)
        for part in text_slices(batches):
            ids, places = encoder.encode(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each row of ``encoded`` with ``text``, what its ``ids`` stand for; added tokens are spelled out. Null ids give ''."""
    kept = encoded.drop("text")
    schema = kept.withColumn("text", F.lit("")).schema
    shared = kept.sparkSession.sparkContext.broadcast((vocabulary.tokens, vocabulary.added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Vocabulary(*shared.value)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = [own.decode(ids or []) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=schema.names)

    return kept.mapInArrow(run, schema)
