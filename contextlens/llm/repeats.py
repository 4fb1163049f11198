"""Removal of passages that an earlier document already has, by sorting sampled suffixes.

Every string of ``length`` bytes that also starts in a document with a smaller
id is removed. Sorting all suffixes of a large collection would move many times
its size. As in induced sorting, few suffixes are sorted and settle the others:

1. A text is cut into pieces: runs of neighbouring suffixes whose first
   ``length`` bytes share their smallest gram. Only one suffix per piece is
   sorted, in shards that Spark spreads over the cluster. Equal pieces settle all
   suffixes inside them at once; so does a gram that no other piece has.
2. Where unequal pieces share their smallest gram, the same is done again with the
   suffixes inside them and a longer gram, in the end with every suffix on its own.

Pieces meet in a shard by their smallest gram. Grams that stand in very many
different pieces are known beforehand; their pieces are dealt out by content.

Texts travel in compressed blocks. They are stored once, bucketed by block, so that
what the shards find is joined to them without moving the texts again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contextlens.llm.blocks import WORD, mixed, saved, span_hashes, utf8
from contextlens.session import work_folder

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
#: Bytes of text for which a shard sorts the sampled suffixes, about one for every 15 bytes.
SHARD_BYTES = 8 << 20
#: Suffixes looked at at once, so that temporary arrays stay small.
SLICE = 1 << 19
#: Lengths of the grams, one after another, for strings of 50 bytes; the last is the string itself.
GRAMS = (24, 38, 50)
#: Blocks in which frequent grams are looked for, and the different pieces there that make a gram frequent.
SAMPLE_BLOCKS, FREQUENT = 128, 32

#: What is known of a block: ranges of suffixes to remove and of suffixes still open.
_STATE = "block long, gone_first binary, gone_last binary, open_first binary, open_last binary"
_SENT = "shard int, block long, keys binary, tags binary, docs binary, marks binary"
_ANSWER = "block long, seen binary, open binary"


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """``block, n_bytes, rows``: documents in id order within a block, as compressed Arrow data."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: list[pa.RecordBatch] = []
        size = 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).sort_by("_rank")
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(table.combine_chunks())
            return pa.RecordBatch.from_pydict({"block": [number], "n_bytes": [size], "rows": [sink.getvalue().to_pybytes()]})

        for batch in batches:
            _, places = utf8(batch.column("text"))
            first = 0
            while first < batch.num_rows:
                last = int(np.searchsorted(places, places[first] + block_bytes - size, "right")) - 1
                last = max(last, first if waiting else first + 1)
                if last > first:
                    waiting.append(batch.slice(first, last - first))
                    size += int(places[last] - places[first])
                if last < batch.num_rows:
                    yield block()
                    waiting, size, number = [], 0, number + 1
                first = last
        if waiting:
            yield block()

    # Documents without an id come after all others.
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    return docs.withColumn("_rank", rank).mapInArrow(pack, "block long, n_bytes long, rows binary")


def _opened(rows: pa.Scalar) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """The documents of a block, their bytes, where each starts (plus the end), and their ids."""
    table = pa.ipc.open_stream(rows.as_buffer()).read_all().combine_chunks()
    text = table.column("text").cast(pa.large_string()).combine_chunks()
    data, places = utf8(text.chunk(0) if isinstance(text, pa.ChunkedArray) else text)
    return table, data, places, table.column("_rank").to_numpy()


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _ranges(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of marks."""
    edges = np.diff(np.concatenate([[0], marked.view(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def _marked(size: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Marks for the places in any of the ranges."""
    return np.cumsum(np.bincount(first, minlength=size + 1) - np.bincount(last + 1, minlength=size + 1))[:size] > 0


def _whole(places: np.ndarray, length: int) -> np.ndarray:
    """Marks the suffixes with at least ``length`` bytes left in their text."""
    enough = np.diff(places) >= length
    return _marked(places[-1], places[:-1][enough], places[1:][enough] - length)


def _pieces(data: np.ndarray, inside: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """First and last suffix of each piece, the hash of its smallest gram and that of all its bytes.

    Only suffixes marked ``inside`` count. With grams of ``length`` bytes every suffix is a piece.
    """
    found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2]
    for low in range(0, len(data) - length + 1, SLICE):
        part = data[low : low + SLICE + length - 1]
        own = inside[low : low + len(part) - length + 1]
        if not own.any():
            continue
        if gram == length:
            first = last = np.flatnonzero(own)
            keys = span_hashes(part, first, first + length)
            found.append((first + low, first + low, keys, keys))
            continue
        n = len(part) - gram + 1
        least = _least(span_hashes(part, slice(0, n), slice(gram, n + gram)), length - gram + 1)
        begins, ends = own.copy(), own.copy()
        change = least[1:] != least[:-1]
        begins[1:] &= change | ~own[:-1]
        ends[:-1] &= change | ~own[1:]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        found.append((first + low, last + low, mixed(least[first]), span_hashes(part, first, last + length)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _sent(
    block: int, shards: int, spread: np.ndarray, keys: np.ndarray, tags: np.ndarray, docs: np.ndarray, marks: np.ndarray
) -> pa.RecordBatch:
    """One row for each shard that gets any of the suffixes. ``marks`` are ascending numbers, sent as steps."""
    shard = (spread % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    begins = np.flatnonzero(np.diff(shard[order], prepend=-1))
    steps = np.diff(marks[order], prepend=0)
    steps[begins] = marks[order][begins]
    columns = [
        [x.tobytes() for x in np.split(values, begins[1:])] if len(begins) else []
        for values in (keys[order], tags[order], docs[order], steps.astype(np.uint32))
    ]
    arrays = [pa.array(shard[order][begins], pa.int32()), pa.array([block] * len(begins), pa.int64()), *(pa.array(c, pa.binary()) for c in columns)]
    return pa.RecordBatch.from_arrays(arrays, names=["shard", "block", "keys", "tags", "docs", "marks"])


def _sort_shard(rows: pa.Table) -> pa.Table:
    """For each block the marks of suffixes that a smaller id has too, and of the others whose tag several kinds share."""
    keys, tags, docs, steps = (
        np.frombuffer(b"".join(rows.column(c).to_pylist()), kind)
        for c, kind in (("keys", np.uint64), ("tags", np.uint32), ("docs", np.int64), ("marks", np.uint32))
    )
    ends = np.cumsum([len(x.as_buffer()) // 8 for x in rows.column("keys")])
    sums = np.cumsum(steps, dtype=np.int64)
    marks = (sums - np.repeat(np.concatenate([[0], sums[ends[:-1] - 1]]), np.diff(ends, prepend=0))).astype(np.uint32)
    order = np.argsort(keys, kind="stable")
    begins = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
    kind = np.empty(len(keys), np.int64)
    kind[order] = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(keys))))
    smallest = np.minimum.reduceat(docs[order], begins)
    seen = docs > smallest[kind]
    _, which, count = np.unique(tags[order][begins], return_inverse=True, return_counts=True)
    open_ = ~seen & (tags > 0) & (count[which] > 1)[kind]
    blocks = rows.column("block").to_pylist()
    parts = [(b, m[s].tobytes(), m[o].tobytes()) for b, m, s, o in zip(blocks, *(np.split(x, ends[:-1]) for x in (marks, seen, open_)), strict=True)]
    parts = [p for p in parts if p[1] or p[2]]
    arrays = [pa.array([p[i] for p in parts], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.binary()))]
    return pa.Table.from_arrays(arrays, names=["block", "seen", "open"])


def _numbers(value: pa.Scalar) -> np.ndarray:
    """The numbers of a byte string or of a list of them; none for null."""
    value = value.as_py() or b""
    return np.frombuffer(value if isinstance(value, bytes) else b"".join(value), np.uint32).astype(np.int64)


class _Open:
    """A block whose open suffixes are to be compared: its pieces, ``at`` (the first of each different one) and ``which`` one each is."""

    def __init__(self, row: dict[str, pa.Scalar], length: int, gram: int) -> None:
        _, self.data, self.places, ids = _opened(row["rows"])
        if "open_first" in row:
            self.inside = _marked(len(self.data), _numbers(row["open_first"]), _numbers(row["open_last"]))
        else:
            self.inside = _whole(self.places, length)
        self.first, self.last, self.tags, self.keys = _pieces(self.data, self.inside, length, gram)
        self.docs = ids[np.searchsorted(self.places, self.first, "right") - 1]
        _, at, which = np.unique(self.keys, return_index=True, return_inverse=True)
        turn = np.argsort(at)
        self.at = at[turn]
        place = np.empty(len(at), np.int64)
        place[turn] = np.arange(len(at))
        self.which = place[which]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _frequent_grams(blocks: DataFrame, length: int, gram: int) -> np.ndarray:
    """Hashes of grams that are the smallest of many different pieces in the given blocks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = _Open(row, length, gram)
            found, times = np.unique(own.tags[own.at], return_counts=True)
            yield pa.RecordBatch.from_pydict({"tag": found[times > 1].view(np.int64), "n": times[times > 1]})

    counted = blocks.mapInArrow(count, "tag long, n long").groupBy("tag").agg(F.sum("n").alias("n"))
    # No more than the pieces of the sampled blocks divided by FREQUENT.
    return counted.where(F.col("n") >= FREQUENT).toPandas()["tag"].to_numpy(np.int64).view(np.uint64)


def _compared(blocks: DataFrame, sampled: DataFrame, shards: int, length: int, gram: int) -> DataFrame:
    """The state of each block after its open suffixes are compared by pieces of the given gram length."""
    final = gram == length
    frequent = np.zeros(0, np.uint64) if final else _frequent_grams(sampled, length, gram)
    known = blocks.sparkSession.sparkContext.broadcast(frequent)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = _Open(row, length, gram)
            keys, tags = own.keys[own.at], own.tags[own.at]
            spread = np.where(np.isin(tags, known.value), keys, tags)
            short = np.zeros(len(tags), np.uint32) if final else (tags >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
            yield _sent(row["block"].as_py(), shards, spread, keys, short, own.docs[own.at], np.arange(len(keys)))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own = _Open(row, length, gram)
            seen, shared = np.zeros(len(own.at), bool), np.isin(own.tags[own.at], known.value)
            seen[_numbers(row["seen"])] = True
            shared[_numbers(row["open"])] = True
            gone = seen[own.which] | (own.docs > own.docs[own.at][own.which])
            left = ~gone & shared[own.which]
            before = (_numbers(row[c]) for c in ("gone_first", "gone_last")) if "gone_first" in row else (own.first[:0],) * 2
            first, last = (np.concatenate([x, y[gone]]) for x, y in zip(before, (own.first, own.last), strict=True))
            ranges = [*_ranges(_marked(len(own.data), first, last)), *_ranges(_marked(len(own.data), own.first[left], own.last[left]))]
            arrays = [pa.array([x.astype(np.uint32).tobytes()], pa.binary()) for x in ranges]
            yield pa.RecordBatch.from_arrays([pa.array([row["block"].as_py()], pa.int64()), *arrays], names=["block", "gone_first", "gone_last", "open_first", "open_last"])

    answers = blocks.mapInArrow(send, _SENT).groupBy("shard").applyInArrow(_sort_shard, _ANSWER)
    answers = answers.groupBy("block").agg(F.collect_list("seen").alias("seen"), F.collect_list("open").alias("open"))
    return saved(blocks.join(answers, "block", "left").mapInArrow(settle, _STATE), "suffixes")


def _whole_characters(gone: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Marks every byte of the characters of which any byte is marked."""
    if not len(data):
        return gone
    first = np.flatnonzero((data & 0xC0) != 0x80)
    return np.repeat(np.logical_or.reduceat(gone, first), np.diff(np.append(first, len(data))))


def without_repeats(
    docs: DataFrame, length: int = 50, grams: tuple[int, ...] = GRAMS, whole_characters: bool = False, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Each row of ``docs`` with ``kept`` (bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).

    Texts count as UTF-8 bytes, null texts as empty. A byte goes if any string of ``length`` bytes over
    it also starts in a document with a smaller ``doc_id``; a string never runs from one document into
    the next. Rows with the same id never remove each other's text. A null id counts as larger than
    all others. With ``whole_characters`` a character goes as a whole if any of its bytes does, so that
    ``kept`` is valid text. ``grams`` ascend to ``length``; they change the work, not the result.
    Columns of the four names are replaced; all others stay, ``text`` unchanged. An empty table stays empty.
    """
    spark = docs.sparkSession
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    names = docs.columns
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name, path = f"text_blocks_{uuid.uuid4().hex}", work_folder(spark, "text-blocks")
    writer = _blocks(docs, block_bytes).write.option("path", path).option("compression", "none")
    writer.bucketBy(partitions, "block").saveAsTable(name)
    stored = spark.table(name)
    total, count = stored.agg(F.sum("n_bytes"), F.count("*")).first()
    blocks = stored.select("block", "rows")
    sampled = F.pmod(F.xxhash64("block"), F.lit(max(1, count // SAMPLE_BLOCKS))) == 0
    state = None
    for gram in grams:
        open_ = blocks if state is None else blocks.join(state, "block")
        state = _compared(open_, open_.where(sampled), max(4 * partitions, (total or 0) // SHARD_BYTES), length, gram)

    zero = F.lit(0).cast("long")
    kept_schema = docs.withColumns({"kept": F.lit(b""), "n_bytes": zero, "n_removed": zero, "n_spans": zero}).schema
    new_names = kept_schema.names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            table, data, places, _ = _opened(row["rows"])
            gone = _marked(len(data), _numbers(row["gone_first"]), _numbers(row["gone_last"]) + length - 1)
            gone = _whole_characters(gone, data) if whole_characters else gone
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = places[:-1][places[:-1] < len(data)]
            begins[inner] = gone[inner]
            removed, spans, left = (np.diff(np.concatenate([[0], np.cumsum(x)])[places], prepend=0) for x in (gone, begins, ~gone))
            ends = pa.py_buffer(np.cumsum(left))
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places) - 1, [None, ends, pa.py_buffer(data[~gone])])
            columns = [table.column(c).combine_chunks() for c in names]
            columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
            counts = (pa.array(x) for x in (np.diff(places), removed[1:], spans[1:]))
            whole = pa.RecordBatch.from_arrays([*columns, kept.cast(pa.binary()), *counts], names=new_names)
            for low in range(0, whole.num_rows, 1000):
                yield whole.slice(low, 1000)

    return blocks.join(state.select("block", "gone_first", "gone_last"), "block").mapInArrow(cut, kept_schema)


def texts_without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """The documents with ``text`` and ``n_chars`` of what is left of them; those of which nothing but blanks is left go."""
    cut = without_repeats(docs, length, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    cut = cut.withColumn("text", text).where((F.col("n_removed") == 0) | F.col("text").rlike(WORD))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)
