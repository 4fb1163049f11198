"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least a threshold. Such sets share one of their first shingles
when all sets are put in one common order, here the rarest first. The join works
on ever fewer things:

1. Documents with equal sets count once.
2. Sets with the same size and the same first shingles form a group, and only one
   of a group meets other groups.
3. Of the groups that share a first shingle, each is compared with the smallest
   one. A family of near copies is linked by this without comparing all pairs.
4. Where a first shingle still joins sets that are not connected yet, the groups are
   expanded. Each member is compared with the one that has the fewest first shingles to
   itself, which is near the centre of a family of near copies.
5. What is still unconnected is compared pair by pair, but for pairs that differ in too
   many shingles for certain: at least as many as their parity sketches differ in bits.

Every comparison is exact, and step 5 leaves no pair out that could connect two
components. Sets and shingles are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contextlens.llm.blocks import WORD, mixed, saved, shingle_sets, text_slices
from contextlens.operators.graph import connected_components

#: Cells of the table of shingle counts, 4 bytes each; it only decides the order, so hashes may share a cell.
CELLS = 1 << 20
_CELL_SHIFT = np.uint64(44)
_COUNT_ROWS = 64
#: Bits of the filter that keeps unneeded texts out of the comparison's shuffle.
_FILTER_BITS = 1 << 24
#: Numbers of 64 bits in a parity sketch.
_SKETCH = 8


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """In how many texts the shingles of each cell stand, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(CELLS, np.int64)
        for part in text_slices(batches):
            found = np.concatenate(shingle_sets(part.column("text")))
            sums += np.bincount((found >> _CELL_SHIFT).astype(np.int64), minlength=CELLS)
        rows = [row.astype(np.float32).tobytes() for row in sums.reshape(_COUNT_ROWS, -1)]
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(_COUNT_ROWS), pa.int32()), "counts": rows, "deal": pa.array([int(sums.sum()) % 32] * _COUNT_ROWS, pa.int32())})

    def add(parts: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x.as_py(), np.float32) for x in parts["counts"]], axis=0, dtype=np.float32)
        return pa.table({"row": parts["row"][:1], "counts": [total.tobytes()], "deal": parts["deal"][:1]})

    kind = "row int, counts binary, deal int"
    counted = docs.select("text").mapInArrow(count, kind).groupBy("row", "deal").applyInArrow(add, kind)
    table = np.zeros((_COUNT_ROWS, CELLS // _COUNT_ROWS))
    for row in counted.groupBy("row").applyInArrow(add, kind).collect():
        table[row["row"]] = np.frombuffer(row["counts"], np.float32)
    return table.ravel()


def _parity(shingles: np.ndarray) -> np.ndarray:
    """For each cell of hashes a bit that tells whether the set has an odd number of them.

    A bit that differs between two sets stands for at least one shingle that only one of them has.
    """
    cells = (shingles % np.uint64(64 * _SKETCH)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=64 * _SKETCH) & 1).view(np.int64)


def _prefixes(docs: DataFrame, ranks: Broadcast, threshold: int) -> DataFrame:
    """For each document its set (``set_id``, ``n``), a hash of its text, the set's first shingles in the common order and its parity sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = ranks.value
        for part in text_slices(batches):
            sets = shingle_sets(part.column("text"))
            first, ids = [], np.zeros(len(sets), np.int64)
            for i, own in enumerate(sets):
                n = len(own)
                keys = order[(own >> _CELL_SHIFT).astype(np.int64)] | (own >> np.uint64(8))
                length = n - -(-threshold * n // 100) + 1 if n else 0
                keys = np.partition(keys, length - 1)[:length] if 0 < length < n else keys
                first.append(np.sort(keys).view(np.int64))
                ids[i] = mixed(np.array([own.sum() + np.uint64(n)], np.uint64)).view(np.int64)[0]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in first])]).astype(np.int32)
            prefixes = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(first)))
            sizes = pa.array([len(x) for x in sets], pa.int32())
            parity = pa.array([_parity(x) for x in sets], pa.list_(pa.int64()))
            columns = [part.column("doc_id"), part.column("text_id"), pa.array(ids), sizes, prefixes, parity]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_id", "set_id", "n", "prefix", "parity"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")
    return texts.mapInArrow(run, "doc_id long, text_id long, set_id long, n int, prefix array<long>, parity array<long>")


def _hashes(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``text_id, hashes`` (the whole shingle set) of the texts in ``pairs``, and of a few others."""
    needed = pairs.select(F.col("text_a").alias("text_id")).union(pairs.select("text_b")).distinct()
    bit = F.pmod("text_id", F.lit(_FILTER_BITS))
    maps = needed.groupBy(F.bitmap_bucket_number(bit).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    wanted = np.zeros((_FILTER_BITS // 32768 + 1, 4096), np.uint8)
    for row in maps.collect():
        wanted[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value.ravel()
        for part in text_slices(batches):
            # Bitmap positions count from 0 in the first row, numbered 1.
            at = part.column("text_id").to_numpy() % _FILTER_BITS - 1
            at = np.where(at < 0, 0, at // 32768 + 1) * 32768 + np.where(at < 0, 0, at % 32768)
            part = part.filter(pa.array((bits[at >> 3] >> (at & 7) & 1).astype(bool)))
            if part.num_rows:
                hashes = pa.array([x.tobytes() for x in shingle_sets(part.column("text"))], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("text_id"), hashes], names=["text_id", "hashes"])

    texts = docs.select(F.xxhash64("text").alias("text_id"), "text").mapInArrow(sets_of, "text_id long, hashes binary")
    return texts.groupBy("text_id").agg(F.first("hashes").alias("hashes"))


def _linked(pairs: DataFrame, docs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Of the pairs ``a, b`` of sets those that are similar enough, compared in full."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("text_id").alias(f"text_{side}")), side)
    pairs = saved(pairs, "pairs")
    hashes = _hashes(docs, pairs)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch.column("_x"), batch.column("_y"), strict=True):
                left, right = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([left, right])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                alike.append(100 * common >= threshold * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    # Both joins read the same shuffled hashes.
    left = hashes.select(F.col("text_id").alias("text_a"), F.col("hashes").alias("_x"))
    right = hashes.select(F.col("text_id").alias("text_b"), F.col("hashes").alias("_y"))
    return saved(pairs.join(left, "text_a").join(right, "text_b").select("a", "b", "_x", "_y").mapInArrow(compare, "a long, b long"), "links")


def _near_size(a: Column, b: Column, threshold: int) -> Column:
    return (100 * a >= threshold * b) & (100 * b >= threshold * a)


def near_duplicates(docs: DataFrame, threshold: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, text_id, group_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own included.
    Documents link when 100 times the common shingles are at least ``threshold`` times all shingles
    of both. Texts that are null, empty or blank have no shingles and link with nothing. Repeated rows are documents
    with equal texts. A null id is no smallest id unless the component has no other. Other columns are ignored.
    ``text_id`` is the xxhash64 of the text; ``group_id`` is the same for all linked texts and null without shingles.
    """
    spark = docs.sparkSession
    counts = shingle_counts(docs)
    steps = np.minimum(255, np.round(12 * np.log2(1 + counts))).astype(np.uint64) << np.uint64(56)
    rows = saved(_prefixes(docs, spark.sparkContext.broadcast(steps), threshold), "shingle-sets")

    filled = rows.where("n > 0")
    sets = filled.groupBy("set_id").agg(F.min("text_id").alias("text_id"), F.first("n").alias("n"), F.first(F.xxhash64("prefix")).alias("head"), F.first("parity").alias("parity"))
    alike = Window.partitionBy("head", "n")
    sets = saved(sets.select("*", F.min("set_id").over(alike).alias("group_id"), (F.count("*").over(alike) > 1).alias("several")), "distinct-sets")

    leaders = sets.where("set_id = group_id").select("set_id", "several")
    prefixes = filled.select("set_id", "n", "prefix").join(leaders, "set_id").groupBy("set_id", "several").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    # Members that are unlike their leader can be alike: one shingle of each group of several joins them in any case.
    within = F.col("several") & (F.col("token") == F.col("prefix")[0])
    tokens = prefixes.select(F.col("set_id").alias("group_id"), "n", "several", "prefix", F.explode("prefix").alias("token"))
    tokens = tokens.select("group_id", "n", "token", within.alias("within"))
    bucket = Window.partitionBy("token").orderBy("n", "group_id")
    tokens = tokens.select("*", F.first("group_id").over(bucket).alias("_first"), F.first("n").over(bucket).alias("_least"), F.lead("n").over(bucket).alias("_more"))
    shared = saved(tokens.where("_first != group_id or _more is not null or within"), "shared-shingles")

    near = shared.where((F.col("_first") != F.col("group_id")) & _near_size(F.col("_least"), F.col("n"), threshold))
    members = sets.where("set_id != group_id").select(F.col("group_id").alias("a"), F.col("set_id").alias("b"))
    pairs = near.select(F.col("_first").alias("a"), F.col("group_id").alias("b")).distinct().unionByName(members)
    links = _linked(pairs, docs, sets, threshold)
    part = connected_components(links)

    # What still shares a first shingle without being connected.
    def labelled(components: DataFrame) -> DataFrame:
        known = components.select(F.col("node").alias("set_id"), "component")
        return sets.join(known, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))

    def unconnected(rows: DataFrame) -> DataFrame:
        # Of the shingles that join the same sets one is enough.
        joined = F.struct(F.count("*"), F.bit_xor(F.xxhash64("set_id"))).alias("_joined")
        several = rows.groupBy("token").agg(F.min("component").alias("_low"), F.max("component").alias("_high"), joined)
        once = several.where("_low != _high").groupBy("_joined").agg(F.min("token").alias("token"))
        return saved(rows.join(once.select("token"), "token"), "open-shingles")

    # First shingles that no other set has among its own.
    alone = F.floor((100 - threshold) * F.col("n") / 100) + 1 - F.count("*").over(Window.partitionBy("group_id"))
    by_group = labelled(part).select("group_id", "set_id", "component")
    open_ = unconnected(shared.select("token", "group_id", "n", alone.alias("alone")).join(by_group, "group_id"))
    parities = sets.select("set_id", "parity")

    def possible(x: str, y: str) -> Column:
        parts = [F.bit_count(F.col(f"{x}.parity")[i].bitwiseXOR(F.col(f"{y}.parity")[i])) for i in range(_SKETCH)]
        enough = (100 - threshold) * (F.col(f"{x}.n") + F.col(f"{y}.n")) >= (100 + threshold) * sum(parts[1:], parts[0])
        return enough & _near_size(F.col(f"{x}.n"), F.col(f"{y}.n"), threshold)

    # Each set stands in two classes of sizes, so that any two of near size have one in common.
    size = F.floor(F.log("n") / F.log(F.lit(100 / threshold)))
    classed = open_.join(parities, "set_id").withColumn("size", F.explode(F.array(size, size + 1)))
    centre = F.min(F.struct("alone", "set_id", "n", "component", "parity")).alias("c")
    centres = classed.groupBy("token", "size").agg(centre)
    near = classed.alias("x").join(centres, ["token", "size"]).where((F.col("x.component") != F.col("c.component")) & possible("x", "c"))
    near = saved(near.select(F.col("c.set_id").alias("a"), F.col("x.set_id").alias("b")).distinct(), "centre-pairs")
    links = links.unionByName(_linked(near, docs, sets, threshold))
    part = connected_components(links)

    left = unconnected(open_.drop("component").join(labelled(part).select("set_id", "component"), "set_id")).join(parities, "set_id")
    apart = (F.col("x.token") == F.col("y.token")) & (F.col("x.component") < F.col("y.component"))
    rest = left.alias("x").join(left.alias("y"), apart & possible("x", "y"))
    rest = rest.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()
    tried = pairs.unionByName(near).select(F.least("a", "b").alias("_a"), F.greatest("a", "b").alias("_b"))
    rest = rest.join(tried, (F.least("a", "b") == F.col("_a")) & (F.greatest("a", "b") == F.col("_b")), "left_anti")
    more = _linked(rest, docs, sets, threshold)
    whole = part if more.isEmpty() else connected_components(links.unionByName(more))

    smallest = Window.partitionBy("component")
    ids = filled.groupBy("set_id").agg(F.min("doc_id").alias("doc"))
    ids = labelled(whole).select("set_id", "component").join(ids, "set_id")
    ids = ids.select("set_id", F.min("doc").over(smallest).alias("component_id"), F.col("component").alias("group_id"))
    joined = rows.select("doc_id", "text_id", "n", F.when(F.col("n") > 0, F.col("set_id")).alias("set_id")).join(ids, "set_id", "left")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", F.col("n").cast("long").alias("n_shingles"), own.alias("component_id"), "text_id", "group_id")


def one_of_each_group(docs: DataFrame, threshold: int = 80) -> DataFrame:
    """The documents without near copies: of each group of linked texts the one with the smallest id stays.

    Documents without words link with nothing and stay.
    """
    groups = near_duplicates(docs, threshold).where("group_id is not null")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")
    best = groups.groupBy("group_id").agg(F.min(rank).alias("_best")).select("_best.doc_id", F.col("_best.text_id").alias("_text_id"))
    keyed = docs.withColumn("_text_id", F.xxhash64("text"))
    worded = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    same = (keyed["_text_id"] == best["_text_id"]) & keyed["doc_id"].eqNullSafe(best["doc_id"])
    kept = keyed.where(worded).join(best, same, "left_semi").dropDuplicates(["doc_id", "_text_id"])
    return kept.drop("_text_id").unionByName(docs.where(~worded))
