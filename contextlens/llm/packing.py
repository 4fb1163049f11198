"""Best-fit packing of documents into sequences of a fixed number of tokens.

Documents become token ids; longer ones are cut. Pieces of equal length can
stand for each other, so a packing is planned on the number of pieces of each
length, a table no longer than the capacity. Martello and Toth's dominance rule
first fixes the sequences that no other choice can beat, then best-fit
decreasing packs what is left. Spark numbers the pieces of each length and
gives each its place in the plan.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contextlens.llm.blocks import saved, text_slices
from contextlens.llm.encoding import Encoder, Vocabulary, character_kinds
from contextlens.llm.transducer import Transducer

#: How byte-level BPE splits a text: contractions, letters, digits, others, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same splits, found faster, for texts in which no apostrophe and no two white spaces in a row occur.
PLAIN_SPLIT = r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
_NOT_PLAIN = re.compile(r"'|\s\s")
#: Characters that all versions of Unicode class alike. Others, and very long white space, need the exact encoder.
_NOT_USUAL = re.compile(r"[^\x00-\u0233\u2010-\u2027\u20ac]|\s{1000}")
#: Parts into which the pieces of one length are dealt for numbering.
PARTS = 64

#: Sequences alike: how many, and their pieces as (length, times).
Bins = tuple[int, tuple[tuple[int, int], ...]]


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for each piece of each document's ids, which end with ``end_id``.

    Documents of more than ``capacity`` ids are cut from the end into full pieces; the first piece
    has the rest. A null or empty text has only the end id. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary.tokens, vocabulary.added, character_kinds()))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tiktoken import Encoding

        tokens, added, kinds = shared.value
        exact = Encoder(Vocabulary(tokens, added), Transducer.of({}), kinds)
        general, plain = (Encoding(n, pat_str=p, mergeable_ranks=tokens, special_tokens={}) for n, p in (("general", SPLIT), ("plain", PLAIN_SPLIT)))
        for part in text_slices(batches):
            rows: list[tuple[int, int, int, int, int]] = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                text = text or ""
                if _NOT_USUAL.search(text) or any(token in text for token in added):
                    ids = exact.encode(pa.array([text]))[0].tolist()
                else:
                    ids = (general if _NOT_PLAIN.search(text) else plain).encode_ordinary(text)
                ids.append(end_id)
                packed, start = np.array(ids, "<u4"), 0
                for piece in range(-(-len(ids) // capacity)):
                    end = len(ids) - capacity * (-(-len(ids) // capacity) - 1 - piece)
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(packed[start:end].tobytes())))
                    start = end
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                arrays = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def fixed_by_dominance(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Take out of ``counts`` the sequences that dominate every other choice for their longest piece.

    That holds for a piece with nothing that fits beside it, for a pair that fills a sequence, and for the
    longest partner where no two pieces fit beside the first.
    """
    bins: list[Bins] = []
    lengths = sorted(counts)
    changed = True
    while changed:
        changed = False
        for length in sorted(lengths, reverse=True):
            while counts[length]:
                counts[length] -= 1  # the piece itself is no partner of its own
                there = [x for x in lengths[: bisect_right(lengths, capacity - length)] if counts[x]]
                smallest = there[0] * 2 if there and counts[there[0]] > 1 else sum(there[:2]) if len(there) > 1 else capacity
                counts[length] += 1
                if not there:
                    bins.append((counts[length], ((length, 1),)))
                    counts[length] = 0
                elif there[-1] == capacity - length or smallest > capacity - length:
                    partner = there[-1]
                    times = counts[length] // 2 if partner == length else min(counts[length], counts[partner])
                    bins.append((times, ((length, 2),) if partner == length else ((length, 1), (partner, 1))))
                    counts[length] -= times
                    counts[partner] -= times
                else:
                    break
                changed = True
        lengths = [x for x in lengths if counts[x]]
    return bins


def best_fit(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Best-fit decreasing: each piece goes where it leaves the least room; equal sequences are filled together."""
    open_: dict[int, list[Bins]] = {}
    rooms: list[int] = []

    def put(room: int, bins: Bins) -> None:
        if bins[0]:
            if room not in open_:
                insort(rooms, room)
                open_[room] = []
            open_[room].append(bins)

    for length in sorted((x for x in counts if counts[x]), reverse=True):
        left = counts[length]
        for room in rooms[bisect_right(rooms, length - 1) :]:
            times, waiting = room // length, open_.pop(room)
            rooms.remove(room)
            for number, pieces in waiting:
                full = min(number, left // times)
                put(room - times * length, (full, (*pieces, (length, times))))
                left -= full * times
                some = 1 if 0 < left < times and full < number else 0
                if some:
                    put(room - left * length, (1, (*pieces, (length, left))))
                    left = 0
                put(room, (number - full - some, pieces))
            if not left:
                break
        times = capacity // length
        put(capacity - times * length, (left // times, ((length, times),)))
        if left % times:
            put(capacity - left % times * length, (1, ((length, left % times),)))
    return [bins for waiting in open_.values() for bins in waiting]


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows ``length, first number, first sequence, times, offset``.

    From its first number on, every ``times`` pieces of a length go to the next sequence, one after another from ``offset``.
    """
    left = dict(counts)
    rows, used, sequence = [], dict.fromkeys(counts, 0), 0
    for number, pieces in fixed_by_dominance(left, capacity) + best_fit(left, capacity):
        offset = 0
        for length, times in pieces:
            rows.append((length, used[length], sequence, times, offset))
            used[length] += number * times
            offset += length * times
        sequence += number
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Each row of ``pieces`` with ``sequence_id`` and ``offset``, its place in a sequence of up to ``capacity`` tokens.

    ``pieces`` has a ``length`` from 1 to ``capacity``. It is read several times, so it should be a stored table.
    An empty table stays empty. Columns ``sequence_id`` and ``offset`` are replaced.
    """
    kept = pieces.drop("sequence_id", "offset")
    key = F.pmod(F.xxhash64(*[c for c, kind in kept.dtypes if kind in ("bigint", "int")]), F.lit(PARTS)).cast("int")
    dealt = kept.withColumn("_part", key)
    sizes = dealt.groupBy("length", "_part").agg(F.count("*").alias("_n")).toPandas()  # at most capacity x PARTS rows
    sizes = sizes.sort_values(["length", "_part"], ignore_index=True)
    rows = plan({int(k): int(v) for k, v in sizes.groupby("length")["_n"].sum().items()}, capacity)
    before = sizes.groupby("length")["_n"].cumsum() - sizes["_n"]
    starts = np.zeros((capacity + 1, PARTS), np.int64)
    starts[sizes["length"].astype(int), sizes["_part"].astype(int)] = before
    shared = pieces.sparkSession.sparkContext.broadcast((rows, starts))
    order = Window.partitionBy("length", "_part").orderBy(*kept.columns)
    numbered = dealt.withColumn("_number", F.row_number().over(order))
    schema = kept.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planned, offsets = shared.value
        keys = (planned[:, 0] << 44) + planned[:, 1]
        for batch in batches:
            length, part, number = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "_part", "_number"))
            number = number - 1 + offsets[length, part]
            own = planned[np.searchsorted(keys, (length << 44) + number, "right") - 1]
            turn = number - own[:, 1]
            arrays = [*batch.columns[:-2], pa.array(own[:, 2] + turn // own[:, 3]), pa.array(own[:, 4] + turn % own[:, 3] * length)]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return numbered.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for every piece of every document."""
    return pack(saved(token_pieces(docs, vocabulary, capacity), "token-pieces"), capacity)
