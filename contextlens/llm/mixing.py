"""Mixing sources to target weights by Sainte-Lague apportionment.

All sources together share the tokens of the collection by weight, and no
source may be repeated more than ``max_repeats`` times. Each source is dealt
into shards of a bounded number of tokens. The shards compete for equal blocks
of tokens: the next block always goes to the shard with the highest quotient
``target / (2 * blocks + 1)``. A shard then takes its blocks from its documents
in seeded order, full passes first.

The highest quotients are found by searching for the divisor that gives out
the right number of blocks; every step is one aggregate over the shards, and
only sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contextlens.llm.blocks import WORD, saved

#: Divisors tried in one pass over the shards.
TRIES = 500


def source_weights(sizes: DataFrame) -> DataFrame:
    """``source, source_size, weight``: weights 1, 2, 3 repeating over the sources by code point, null last."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return totals.withColumn("weight", ((F.row_number().over(order) - 1) % 3 + 1).cast("double"))


def capped_targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """Adds ``target``: shares of all tokens by weight, at most ``max_repeats`` times a source's size.

    What a capped source can't take is shared again among the others until no target is above its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    per_weight = 0.0
    while True:
        open_ = cap > F.col("weight") * F.lit(per_weight)
        total, fixed, weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(~open_, cap)), F.sum(F.when(open_, F.col("weight")))
        ).first()
        if not weight or (total - (fixed or 0.0)) / weight <= per_weight:
            break
        per_weight = (total - (fixed or 0.0)) / weight
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(per_weight)))


def _seats(shards: DataFrame, divisors: np.ndarray) -> np.ndarray:
    """How many blocks all shards get together with each of the divisors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(divisors))
        for batch in batches:
            for target in batch.column(0).to_numpy(zero_copy_only=False):
                sums += np.floor(target / divisors + 0.5)
        yield pa.RecordBatch.from_pydict({"try": np.arange(len(divisors), dtype=np.int32), "n": sums})

    counted = shards.select("shard_target").mapInArrow(count, "try int, n double").groupBy("try").agg(F.sum("n").alias("n"))
    return counted.toPandas().set_index("try")["n"].reindex(range(len(divisors)), fill_value=0.0).to_numpy()


def apportioned(shards: DataFrame, block: int) -> DataFrame:
    """Adds ``blocks``: the Sainte-Lague seats of each shard for its ``shard_target``.

    A shard has ``round(shard_target / divisor)`` blocks for one common divisor. Where shards tie for
    the last blocks, the first by source and shard number get them.
    """
    total = shards.agg(F.sum("shard_target")).first()[0] or 0.0
    seats = round(total / block)
    if not seats:
        return shards.withColumn("blocks", F.lit(0).cast("long"))

    def given(divisor: float) -> Column:
        return F.floor(F.col("shard_target") / F.lit(float(divisor)) + 0.5)

    low, high = 0.0, float("inf")  # low gives out too many blocks, high too few
    tried = np.concatenate([block * np.geomspace(0.2, 5.0, TRIES), [block], [4.0 * total]])
    while True:
        tried = np.unique(tried)
        counts = _seats(shards, tried)
        if (counts == seats).any():
            return shards.withColumn("blocks", given(tried[counts == seats][0]))
        low, high = max(low, tried[counts > seats].max(initial=0.0)), tried[counts < seats].min(initial=high)
        if high - low <= 1e-14 * high:
            break
        tried = np.linspace(low, high, TRIES + 2)[1:-1]
    shards = shards.withColumn("blocks", given(high)).withColumn("_tied", given(low) > given(high))
    left = seats - int(shards.agg(F.sum("blocks")).first()[0])
    winners = shards.where("_tied").orderBy(F.col("source").asc_nulls_last(), "shard").limit(left)
    winners = winners.select(F.col("source").alias("_s"), F.col("shard").alias("_n"), F.lit(1).alias("_one"))
    joined = shards.join(winners, F.col("source").eqNullSafe(F.col("_s")) & (F.col("shard") == F.col("_n")), "left")
    return joined.withColumn("blocks", F.col("blocks") + F.coalesce("_one", F.lit(0))).drop("_s", "_n", "_one", "_tied")


def mix_sources(
    docs: DataFrame, block: int = 16, max_repeats: int = 3, shard_tokens: int = 2_000_000, seed: int = 7
) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, taken, text_id``.

    ``size`` counts the words of ``text`` (0 for null and blank texts, which take nothing). ``taken``
    is the number of words the mix takes from the document, repeats counted, at most ``max_repeats``
    times its size. ``text_id`` is the xxhash64 of the text. A null source is a source of its own. Repeated rows count as documents of their
    own. An empty table gives an empty result. Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("text_id"))
    sizes = saved(sizes.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "text_id")), "mix-sizes")

    sources = saved(capped_targets(saved(source_weights(sizes), "mix-weights"), max_repeats), "mix-targets")
    count = F.greatest(F.lit(1), F.ceil(F.col("source_size") / F.lit(shard_tokens)))
    by_source = sources.select(F.col("source").alias("_source"), "source_size", "target", count.alias("_shards"))
    placed = sizes.join(by_source, F.col("source").eqNullSafe(F.col("_source")))
    placed = placed.withColumn("shard", F.pmod(F.col("_order"), F.col("_shards"))).drop("_source", "_shards")

    shards = placed.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_size").alias("_all"), F.first("target").alias("_target")
    )
    share = F.when(F.col("_all") > 0, F.col("_target") * F.col("shard_size") / F.col("_all")).otherwise(0.0)
    shards = saved(shards.select("source", "shard", "shard_size", share.alias("shard_target")), "mix-shards")
    quotas = apportioned(shards, block).select(
        F.col("source").alias("_source"),
        F.col("shard").alias("_shard"),
        "shard_size",
        F.least(F.col("blocks") * block, F.col("shard_size") * max_repeats).cast("long").alias("_quota"),
    )
    dealt = placed.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    seeded = Window.partitionBy("source", "shard").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(seeded), F.lit(0))
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("_quota") / F.col("shard_size"))).otherwise(0)
    rest = F.col("_quota") - passes * F.col("shard_size")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before")))
    return dealt.withColumn("_before", before).select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), "text_id"
    )


def mixed_documents(docs: DataFrame, block: int = 16, max_repeats: int = 3) -> DataFrame:
    """The documents of the mix: one row for each time that a document is taken, the columns as in ``docs``.

    A document that the mix takes in part has only its first words in one of its rows. Documents of
    which nothing is taken, those without words among them, are left out.
    """
    mix = mix_sources(docs, block, max_repeats).groupBy("doc_id", "text_id").agg(F.sum("taken").alias("_taken"), F.first("size").alias("_size"))
    mix = mix.where("_taken > 0").select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text_id"), "_taken", "_size")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_text_id"))
    rows = docs.join(mix, same).dropDuplicates(["_doc", "_text_id"])
    rest = (F.col("_taken") % F.col("_size")).cast("int")
    full = F.array_repeat(F.lit(0), F.floor(F.col("_taken") / F.col("_size")).cast("int"))
    rows = rows.withColumn("_words", F.explode(F.when(rest > 0, F.concat(full, F.array(rest))).otherwise(full)))
    # A split before each word keeps the white space as it was.
    pieces = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    text = F.when(F.col("_words") > 0, F.array_join(F.slice(pieces, F.lit(1), F.greatest(F.lit(1), F.col("_words"))), "")).otherwise(F.col("text"))
    return rows.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)
