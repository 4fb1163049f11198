"""Document fingerprints: the smallest hashes of a text's word shingles (a bottom-k sketch).

A fingerprint is a sorted array of at most ``SKETCH_SIZE`` distinct 64-bit hashes.
Fingerprints of parts merge into the fingerprint of the whole, and two of them
estimate how alike two texts are, how much of one the other holds, and how many
different shingles there are. Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_BLANKS = r"[\x20\x09-\x0D]+"


def bottom(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    """The smallest ``size`` distinct hashes of an array, in order."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def with_sketch(docs: DataFrame, text: str, name: str, size: int = SKETCH_SIZE) -> DataFrame:
    """Adds column ``name``, the sketch of column ``text``. Letter case and spacing don't matter.

    A text of fewer than five words has its whole word sequence as its only shingle. Null, empty and
    blank texts have an empty sketch.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BLANKS), "")
    count = F.size("_words")
    shingles = F.transform(
        F.sequence(F.lit(0), count - SHINGLE_WORDS),
        lambda i: F.xxhash64(*[F.get(F.col("_words"), i + k) for k in range(SHINGLE_WORDS)]),
    )
    whole = F.when(count > 0, F.array(F.xxhash64("_words"))).otherwise(F.array().cast("array<bigint>"))
    hashed = docs.withColumn("_words", words).withColumn(name, F.when(count >= SHINGLE_WORDS, shingles).otherwise(whole))
    return hashed.drop("_words").withColumn(name, bottom(F.col(name), size))


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return bottom(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts; 1 for two texts without any."""
    both = merged(a, b, size)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of different shingles; exact while the sketch is not full."""
    place = (F.get(sketch, F.lit(size - 1)).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / place)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def merged_by(sketches: DataFrame, key: str, sketch: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch for all rows of a key, such as a source. Only ``size`` hashes of a key stay in any task."""
    hashes = sketches.select(key, F.explode(sketch).alias("_hash")).groupBy(key, "_hash").agg(F.lit(1).alias("_one"))
    place = F.row_number().over(Window.partitionBy(key).orderBy("_hash"))
    smallest = hashes.withColumn("_place", place).where(F.col("_place") <= size)
    return smallest.groupBy(key).agg(F.sort_array(F.collect_list("_hash")).alias(sketch))


def with_next(docs: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>``: the values of the row that follows by descending ``order``, the first row's after the last.

    Nulls come last; rows of equal order follow the columns' values. The rows are cut into ranges of
    ``order`` of about equal size. The first row of the following range stands at the end of each
    range as a marker, so that no range needs another.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    bounds = docs.agg(F.percentile_approx(order, shares, 10_000)).first()[0] or []
    bounds = sorted(set(bounds))
    above = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda x: x >= F.col(order))) if bounds else F.lit(0)
    ranged = docs.withColumn("_range", F.when(F.col(order).isNull(), F.lit(len(bounds) + 1)).otherwise(above))

    tops = ranged.groupBy("_range").agg(F.max(order).alias("_top"))
    ranges = {r["_range"]: r["_top"] for r in tops.collect()}  # one number for each range
    if not ranges:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    names = sorted(ranges)
    before = F.create_map(*[F.lit(x) for own, last in zip(names, [names[-1], *names[:-1]], strict=True) for x in (own, last)])
    is_top = F.lit(False)
    known = [v for v in ranges.values() if v is not None]
    if known:
        is_top = F.coalesce(F.col(order).isin(known), F.lit(False))
    if None in ranges.values():
        is_top = is_top | F.col(order).isNull()
    sorting = [F.col(order).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in columns]]
    heads = ranged.where(is_top).withColumn("_n", F.row_number().over(Window.partitionBy("_range").orderBy(*sorting)))
    heads = heads.where("_n = 1").drop("_n").withColumn("_range", before[F.col("_range")])
    rows = ranged.withColumn("_marker", F.lit(0)).unionByName(heads.withColumn("_marker", F.lit(1)))
    following = Window.partitionBy("_range").orderBy("_marker", *sorting)
    rows = rows.select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in columns])
    return rows.where("_marker = 0").drop("_marker", "_range")


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited text, and how alike they are.

    The edited text has the last third of the document replaced by the beginning of the next
    document by descending ``doc_id``. Columns: ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint`` (hexadecimal hashes), ``near_edited`` and ``near_next`` (estimated
    resemblance to the edited text and to the next document), ``distinct_shingles``. Null texts count as empty;
    repeated ids are documents of their own. Other columns are ignored.
    """
    rows = with_sketch(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text", "sketch")
    rows = with_next(rows, "doc_id", ["text", "sketch"])
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next_text", F.lit(1), cut))
    rows = with_sketch(rows.withColumn("edited", edited), "edited", "edited_sketch")

    def written(sketch: str) -> Column:
        return F.array_join(F.transform(sketch, F.hex), " ")

    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        written("sketch").alias("fingerprint"),
        written("edited_sketch").alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("distinct_shingles"),
    )
