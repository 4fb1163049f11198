"""How the tokens of two tokenizers line up, in every document and over a whole corpus.

Both tokenizers split the same bytes. Places where tokens of both end cut a text
into groups, and the two tokens that end together are linked. An inverted index
keeps for each linked pair of ids the documents that have the pair, as compressed
bitmaps: one for each binary digit of how often a document has it. Bitmaps of
different parts of the corpus are merged by OR and counted by their bits, which
gives the pair's documents and links. Then each pair's count goes back along its
bitmaps to the documents, which sum up the counts of their own links.

The corpus is indexed in containers of up to 65,536 documents, so no bitmap and no
group of rows grows with the corpus.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contextlens.llm.blocks import saved, text_slices
from contextlens.llm.encoding import Encoder, Vocabulary, character_kinds
from contextlens.llm.transducer import Transducer

#: Documents and bytes of text in a container.
DOCUMENTS, BYTES = 1 << 16, 8 << 20
#: From one blank that follows a word to the next. No token of either tokenizer crosses from one chunk to another.
CHUNK = re.compile(r" \s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?| \s*\Z")
#: Chunks whose ids a task remembers before it starts anew.
REMEMBERED = 400_000
#: Between two ids of a side, between the sides, and between groups.
SIGNS = ",|;"


class Tokenizers:
    """Both tokenizers, with the bytes of their tokens: ``left`` a byte-level BPE file, ``right`` a sentencepiece model."""

    def __init__(self, left: str, right: str, kinds: np.ndarray) -> None:
        from sentencepiece import SentencePieceProcessor

        vocabulary = Vocabulary.read(left)
        self.left_bytes = vocabulary.token_bytes
        self.left = Encoder(Vocabulary(vocabulary.tokens, {}), Transducer.of({}), kinds)
        self.right = SentencePieceProcessor(model_file=right)
        pieces = [self.right.id_to_piece(k) for k in range(self.right.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError(f"{right} has pieces that go on after a blank")
        self.right_bytes = [bytes([int(p[1:-1], 16)]) if self.right.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        #: The ids of each chunk as 32-bit numbers.
        self._left_ids: dict[str, bytes] = {}
        self._right_ids: dict[str, bytes] = {}
        self._unspelled: set[str] = set()

    def _learn(self, chunks: list[str]) -> None:
        ids, places = self.left.encode(pa.array(chunks, pa.string()))
        packed = ids.astype(np.int32).tobytes()
        self._left_ids.update(zip(chunks, (packed[4 * a : 4 * b] for a, b in pairwise(places.tolist())), strict=True))
        found = self.right.encode([chunk[1:] for chunk in chunks], num_threads=1)  # it puts a blank before each
        self._right_ids.update(zip(chunks, (array("i", ids).tobytes() for ids in found), strict=True))
        # No character grows when a token stands for another one, so differences can't cancel out.
        if b"".join(map(self.right_bytes.__getitem__, chain.from_iterable(found))) != "".join(chunks).encode():
            self._unspelled.update(c for c, ids in zip(chunks, found, strict=True) if b"".join(map(self.right_bytes.__getitem__, ids)) != c.encode())

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Both tokenizers' ids (32-bit) of each text with a blank before it; none where the tokens don't spell the text."""
        chunks = [CHUNK.findall(f" {text}") if text else [] for text in texts]
        if len(self._left_ids) > REMEMBERED:
            for memory in (self._left_ids, self._right_ids, self._unspelled):
                memory.clear()
        fresh = set(chain.from_iterable(chunks)).difference(self._left_ids)
        if fresh:
            self._learn(list(fresh))
        if self._unspelled:
            chunks = [own if self._unspelled.isdisjoint(own) else [] for own in chunks]
        return [(b"".join(map(self._left_ids.__getitem__, own)), b"".join(map(self._right_ids.__getitem__, own))) for own in chunks]


def aligned(left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the left and right tokens that end together. Sizes are in bytes and add up to the same."""
    left_ends, right_ends = np.cumsum(left_sizes[left]), np.cumsum(right_sizes[right])
    ends = np.zeros((2, int(left_ends[-1]) + 1 if len(left) else 1), bool)
    ends[0, left_ends] = ends[1, right_ends] = True
    return np.flatnonzero(ends[1, left_ends]), np.flatnonzero(ends[0, right_ends])


def groups_in_order(left: np.ndarray, right: np.ndarray, last_left: np.ndarray, last_right: np.ndarray) -> np.ndarray:
    """All ids, group by group and the left ones first, each times three plus the number of the sign that follows it."""
    out = np.empty(len(left) + len(right), np.int64)
    for ids, last, other, sign, own_first in ((left, last_left, last_right, 1, True), (right, last_right, last_left, 2, False)):
        group = np.searchsorted(last, np.arange(len(ids)))
        before = np.append(0, other + 1)[group] if own_first else (other + 1)[group]
        signs = np.zeros(len(ids), np.int64)
        signs[last] = sign
        out[np.arange(len(ids)) + before] = ids.astype(np.int64) * 3 + signs
    return out


def to_bitmap(members: np.ndarray, size: int) -> bytes:
    """Some of the numbers below ``size`` as a bitmap, or as a list of 16-bit numbers where that is shorter."""
    if 2 * len(members) < -(-size // 8):
        return members.astype("<u2").tobytes()
    bits = np.zeros(size, bool)
    bits[members] = True
    return np.packbits(bits).tobytes()


def from_bitmap(bitmap: bytes, size: int) -> np.ndarray:
    """The members that ``to_bitmap`` was given, in order."""
    if len(bitmap) < -(-size // 8):
        return np.frombuffer(bitmap, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8), count=size)).astype(np.uint16)


def postings(pairs: np.ndarray, documents: np.ndarray, size: int) -> Iterator[tuple[int, int, int, list[bytes]]]:
    """For each pair its links, its documents and its bitmaps: the n-th has the documents with 2**n in the number of links."""
    keys, times = np.unique(pairs << 16 | documents, return_counts=True)
    members, own = (keys & 0xFFFF), keys >> 16
    first = np.flatnonzero(np.append(True, own[1:] != own[:-1])[: len(own)])
    for a, b in zip(first.tolist(), [*first[1:].tolist(), len(own)], strict=True):
        links, most = int(times[a:b].sum()), int(times[a:b].max())
        planes = [members[a:b]] if most == 1 else [members[a:b][times[a:b] >> k & 1 == 1] for k in range(most.bit_length())]
        yield int(own[a]), links, b - a, [to_bitmap(plane, size) for plane in planes]


#: Rows of documents have a ``place``, rows of pairs have ``planes``; ``size`` is the number of documents in the container.
INDEX = (
    "container long, size int, place int, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
    "a int, b int, links long, documents long, planes array<binary>"
)
_KINDS = {
    **{"container": pa.int64(), "size": pa.int32(), "place": pa.int32(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64()},
    **{"groups_sha256": pa.string(), "a": pa.int32(), "b": pa.int32(), "links": pa.int64(), "documents": pa.int64(), "planes": pa.list_(pa.binary())},
}


def _rows(**columns: object) -> pa.RecordBatch:
    length = max(len(c) for c in columns.values() if isinstance(c, (list, np.ndarray)))
    values = [columns.get(name) for name in _KINDS]
    arrays = [pa.array(v, k) if isinstance(v, (list, np.ndarray)) else pa.array([v] * length, k) for v, k in zip(values, _KINDS.values(), strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=list(_KINDS))


def index(docs: DataFrame, left: str, right: str) -> DataFrame:
    """The inverted index of all documents, in containers, with a row for every document and for every pair."""

    shared = docs.sparkSession.sparkContext.broadcast(character_kinds())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Tokenizers(left, right, shared.value)
        left_sizes, right_sizes = (np.array([len(t) for t in own]) for own in (both.left_bytes, both.right_bytes))
        texts = [f"{k}{sign}" for k in range(max(len(left_sizes), len(right_sizes))) for sign in SIGNS]
        container, size, room = TaskContext.get().partitionId() << 32, 0, BYTES
        rows: list[tuple] = []
        pairs: list[np.ndarray] = []
        places: list[np.ndarray] = []

        def close() -> Iterator[pa.RecordBatch]:
            if rows:
                doc_id, n_a, n_b, n_groups, digests = map(list, zip(*rows, strict=True))
                yield _rows(container=container, size=size, place=np.arange(size), doc_id=doc_id, n_a=n_a, n_b=n_b, n_groups=n_groups, groups_sha256=digests)
                found = list(postings(np.concatenate(pairs), np.concatenate(places), size))
                for k in range(0, len(found), 10_000):
                    pair, links, documents, planes = map(list, zip(*found[k : k + 10_000], strict=True))
                    pair = np.array(pair)
                    yield _rows(container=container, size=size, a=pair >> 24, b=pair & 0xFFFFFF, links=links, documents=documents, planes=planes)

        for part in text_slices(batches):
            if rows and (size + len(part) > DOCUMENTS or room < 0):
                yield from close()
                container, size, room = container + 1, 0, BYTES
                rows, pairs, places = [], [], []
            encoded = both.encode(part.column("text").to_pylist())
            one, two = (np.frombuffer(b"".join(own), np.int32).astype(np.int64) for own in zip(*encoded, strict=True))
            last_one, last_two = aligned(one, two, left_sizes, right_sizes)
            signed = groups_in_order(one, two, last_one, last_two)
            ends_one = np.cumsum([len(a) // 4 for a, _ in encoded])
            n_groups = np.diff(np.searchsorted(last_one, ends_one), prepend=0)
            pairs.append(one[last_one] << 24 | two[last_two])
            places.append(np.repeat(np.arange(size, size + len(part)), n_groups))
            start = 0
            for doc_id, (a, b), n in zip(part.column("doc_id").to_pylist(), encoded, n_groups.tolist(), strict=True):
                end = start + (len(a) + len(b)) // 4
                spelled = "".join(map(texts.__getitem__, signed[start:end].tolist()))[:-1]
                rows.append((doc_id, len(a) // 4, len(b) // 4, n, sha256(spelled.encode()).hexdigest() if spelled else ""))
                start = end
            size, room = size + len(part), room - part.column("text").nbytes
        yield from close()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, INDEX)


def pair_counts(indexed: DataFrame) -> DataFrame:
    """``a, b, links, documents`` over the whole corpus, and ``best``, the most links of any pair with that ``b``."""
    found = indexed.where("place is null").groupBy("a", "b").agg(F.sum("links").alias("links"), F.sum("documents").alias("documents"))
    return found.withColumn("best", F.max("links").over(Window.partitionBy("b")))  # as many rows as the left vocabulary at most


def align(docs: DataFrame, left: str, right: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every document.

    ``n_a`` and ``n_b`` are the tokens of each tokenizer, ``n_links`` the pairs of tokens that end together.
    A link's count is how often the corpus links its two ids: ``count_sum`` adds these up, and ``n_best`` has the
    links with which the right id is linked most often. ``groups_sha256`` is the digest of all groups.

    Null and empty texts, and texts that a tokenizer doesn't spell byte by byte, have no tokens: zeros and ''.
    Repeated rows count as often as they stand; other columns are ignored. An empty table gives no rows.
    """
    indexed = saved(index(docs, left, right), "pair-index")
    scores = pair_counts(indexed).select("a", "b", F.col("links").alias("score"), (F.col("links") == F.col("best")).cast("long").alias("is_best"))
    returned = indexed.where("place is null").select("container", "a", "b", "planes").join(scores, ["a", "b"])
    returned = returned.select(F.col("container").alias("back_to"), "planes", "score", "is_best")
    documents = indexed.where("place is not null").select("container", "size", "place", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")

    def collect(own: pa.Table, found: pa.Table) -> pa.Table:
        own = own.sort_by("place")
        size = len(own)
        n_best, count_sum = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for planes, score, is_best in zip(*(found.column(c).to_pylist() for c in ("planes", "score", "is_best")), strict=True):
            for digit, plane in enumerate(planes):
                members = from_bitmap(plane, size)
                count_sum[members] += score << digit
                if is_best:
                    n_best[members] += 1 << digit
        columns = {name: own.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups")}
        return pa.table({**columns, "n_links": own.column("n_groups"), "n_best": n_best, "count_sum": count_sum, "groups_sha256": own.column("groups_sha256")})

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return documents.groupBy("container").cogroup(returned.groupBy("back_to")).applyInArrow(collect, schema)
