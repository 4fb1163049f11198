"""Texts as byte arrays: slicing Arrow batches, finding words and hashing them with numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. Hashes are 64-bit and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words as a regular expression, the same rule as ``words``.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of text handled at once, so that temporary arrays stay small.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.default_rng(20)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_PLACE_VALUES = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about ``SLICE_BYTES`` of text; a longer text stands alone."""
    for batch in batches:
        sizes = batch.column(column).fill_null("").cast(pa.large_string())
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
        first = 0
        while first < len(sizes):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes one after another, and the place where each text starts (plus the end). Null is an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, places, data = texts.buffers()
    ends = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _ODD, np.uint64)
    down = np.full(size, np.uint64(pow(int(_ODD), -1, 1 << 64)), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A hash of each span of bytes; equal bytes give equal hashes wherever they stand."""
    up, down = _powers(1 << max(SLICE_BYTES.bit_length(), int(len(data) + 1).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def words(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each text (plus the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    filled = places[:-1][places[1:] > places[:-1]]
    starts[filled] = inside[1:-1][filled]
    last = places[1:][places[1:] > places[:-1]] - 1
    ends[last] = inside[1:-1][last]
    at = np.flatnonzero(starts)
    return at, np.flatnonzero(ends) + 1, np.searchsorted(at, places)


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles, A-Z in lower case.

    A text of fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    data, places = utf8(texts)
    starts, ends, first = words(data, places)
    single = span_hashes(data, starts, ends, fold_case=True)
    total = len(single)
    joined = np.zeros(max(total - size + 1, 0), np.uint64)
    for k in range(size):
        joined += single[k : k + len(joined)] * _PLACE_VALUES[k]
    joined = mixed(joined)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= size:
            sets.append(np.unique(joined[a : b - size + 1]))
        elif b > a:
            sets.append(mixed(np.array([np.sum(single[a:b] * _PLACE_VALUES[: b - a]) + np.uint64(b - a)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def held_out(key: Column, parts: int, part: int) -> Column:
    """True where crc32 of the key as text leaves ``part`` when divided by ``parts``; a null key is not held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows written as a table in the shared work folder and read back, so that later steps start from files."""
    from contextlens.session import work_folder

    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shipped(spark: SparkSession, content: bytes, name: str) -> str:
    """Write one file in the shared work folder and give every executor a copy, also those that join later.

    Returns the name by which tasks find it with ``SparkFiles.get``.
    """
    from contextlens.session import work_folder

    path = work_folder(spark, name)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    out.write(content)
    out.close()
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]
