"""A Merkle manifest of a document table: one digest for all rows, and a proof for each.

Every document is a leaf. The leaves of a language, in order of their ids, form a
tree in which up to eight neighbours share a parent, and the languages' roots form
a tree of the same kind above them.

Trees are cut into aligned blocks: 512 consecutive nodes and what stands above
them, three levels up. One task builds one block, whatever the size of the tree,
and the tops of the blocks are the nodes of the next tier. On the way back down
each block gets the siblings above its top. A changed leaf never changes a tree:
it makes a new version, which copies the leaf's ancestors in the block, goes on
through the siblings above, and shares all other nodes with the old one.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contextlens.llm.blocks import saved

#: Nodes that share a parent, and levels in a block.
FAN, LEVELS = 8, 3
BLOCK = FAN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Siblings on the way up: at each level the digests left of the path and those right of it, joined.
Path = list[tuple[str, str]]


def digest(*parts: str) -> str:
    """Lowercase hex sha256 of the joined parts."""
    return sha256("".join(parts).encode()).hexdigest()


class Version:
    """One version of a block's tree: its levels from the nodes up to the top. Versions share the nodes they don't change."""

    def __init__(self, levels: list[dict[int, str]], older: Version | None = None) -> None:
        self.levels, self.older = levels, older

    @classmethod
    def build(cls, nodes: list[str], height: int) -> Version:
        """The first version, ``height`` levels above the nodes."""
        levels = [nodes]
        for _ in range(height):
            levels.append([digest(*levels[-1][k : k + FAN]) for k in range(0, len(levels[-1]), FAN)])
        return cls([dict(enumerate(level)) for level in levels])

    def node(self, level: int, at: int) -> str | None:
        """A node of this version: its own copy, or the one that it shares with an older version."""
        own = self.levels[level].get(at)
        return self.older.node(level, at) if own is None and self.older else own

    def changed(self, at: int, leaf: str) -> Version:
        """A new version with another leaf. Only the leaf and its ancestors are copied."""
        new = Version([{at: leaf}, *({} for _ in self.levels[1:])], self)
        for level in range(1, len(self.levels)):
            at //= FAN
            children = (new.node(level - 1, k) for k in range(at * FAN, at * FAN + FAN))
            new.levels[level][at] = digest(*(c for c in children if c))
        return new

    def top(self) -> str:
        """The root of this version's block."""
        return self.node(len(self.levels) - 1, 0)

    def siblings(self, at: int) -> Path:
        """What a proof of the node needs inside the block."""
        path = []
        for level in range(len(self.levels) - 1):
            first = at - at % FAN
            run = [self.node(level, k) or "" for k in range(first, first + FAN)]
            path.append(("".join(run[: at - first]), "".join(run[at - first + 1 :])))
            at //= FAN
        return path


def fold(top: str, above: Path) -> str:
    """Go on from a block's top to the root, along the siblings above it."""
    for left, right in above:
        top = digest(left, top, right)
    return top


def _field(name: str) -> Column:
    value = F.col(name).cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def leaves(docs: DataFrame, tampered: Column, text: Column) -> DataFrame:
    """``tree, doc_id, leaf, other``: the digest of every row, and where ``tampered`` that of the row with another text."""
    leaf = F.sha2(F.concat(*map(_field, FIELDS)), 256)
    kept = docs.select(*FIELDS, F.when(tampered, text).alias("_text"), tampered.alias("_tampered"))
    changed = F.sha2(F.concat(*map(_field, FIELDS[:-1]), _field("_text")), 256)
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))  # never null, and in the same order
    return kept.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf.alias("leaf"), F.when(F.col("_tampered"), changed).alias("other"))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Each row with its place ``at`` in its ``tree``, by the ``order`` columns, and the tree's ``size``. Repeated rows stay.

    The rows are sorted over all trees at once, so a large tree is spread over many tasks; only the number of
    rows of each tree in each part is summed up. The rows are read twice and should be a stored table.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = saved(dealt.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "ordered-nodes")
    runs = dealt.groupBy(F.col("tree").alias("_tree"), F.col("_part").alias("_in")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("_tree")
    runs = runs.withColumns({"_before": F.sum("_n").over(tree.orderBy("_in")) - F.col("_n"), "size": F.sum("_n").over(tree)})
    found = dealt.join(runs, (F.col("tree") == F.col("_tree")) & (F.col("_part") == F.col("_in")))
    return found.withColumn("at", F.col("_row") - F.col("_first") + F.col("_before")).select(*rows.columns, "at", "size")


def _height(size: int) -> int:
    """Levels of a block in a tree of so many nodes: as many as lead to one node, at most ``LEVELS``."""
    return next((k for k in range(LEVELS) if size <= FAN**k), LEVELS)


def _first_version(block: pa.Table) -> Version:
    return Version.build(block.column("leaf").to_pylist(), _height(block.column("size")[0].as_py()))


def _next_tier(nodes: DataFrame) -> DataFrame:
    """The tops of all blocks, as nodes ``tree, leaf, at, size``."""

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        at, size = block.column("at")[0].as_py() // BLOCK, -(-block.column("size")[0].as_py() // BLOCK)
        return pa.table({"tree": block.column("tree")[:1], "leaf": [_first_version(block).top()], "at": [at], "size": [size]})

    return nodes.select("tree", "leaf", "at", "size").groupBy("tree", _block()).applyInArrow(build, "tree string, leaf string, at long, size long")


def _block() -> Column:
    return F.floor(F.col("at") / BLOCK).alias("block")


def tiers(nodes: DataFrame, total: int) -> list[DataFrame]:
    """The nodes and, tier by tier, the tops of their blocks, up to one node for each tree. No tree has over ``total`` nodes."""
    found = [nodes]
    while total > 1 or len(found) < 2:
        found.append(saved(_next_tier(found[-1]), "tree-tops"))
        total = -(-total // BLOCK)
    return found


#: The siblings above a node, and the root of its own tree.
ABOVE = "tree string, at long, above array<struct<left: string, right: string>>, subroot string"


def _opened(nodes: pa.Table, top: pa.Table) -> tuple[pa.Table, Version, Path, str]:
    """A block's nodes in order, its tree, the siblings above it and the root of the whole tree."""
    nodes, row = nodes.sort_by("at"), top.to_pylist()[0]
    return nodes, _first_version(nodes), [(step["left"], step["right"]) for step in row["above"]], row["subroot"]


def _above_nodes(nodes: DataFrame, above_tops: DataFrame) -> DataFrame:
    """``tree, at, above, subroot`` for every node, from that of the blocks' tops."""

    def extend(block: pa.Table, top: pa.Table) -> pa.Table:
        block, version, further, subroot = _opened(block, top)
        paths = [[{"left": a, "right": b} for a, b in version.siblings(k) + further] for k in range(len(block))]
        above = pa.array(paths, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))
        return pa.table({"tree": block.column("tree"), "at": block.column("at"), "above": above, "subroot": [subroot] * len(block)})

    blocks = nodes.select("tree", "leaf", "at", "size").groupBy("tree", _block())
    return blocks.cogroup(above_tops.groupBy("tree", "at")).applyInArrow(extend, ABOVE)


def _above_blocks(levels: list[DataFrame], above_roots: DataFrame) -> DataFrame:
    """The same for the tops of the lowest blocks, from that of the trees' roots."""
    above = above_roots
    for nodes in levels[-2:0:-1]:
        above = saved(_above_nodes(nodes, above), "tree-siblings")
    return above


def verify(docs: DataFrame, tampered: Column, text: Column) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every document.

    ``leaf`` is the document's own digest, ``subroot`` that of its language's tree and ``root`` that of the whole
    table. ``proof_sha256`` is the digest of all siblings from the leaf to the root. ``folded_root`` is the root
    of the version in which a ``tampered`` document has another ``text``; it is ``verified`` if that changes nothing.

    A null language has a tree of its own, before the others. Rows of equal ``doc_id`` follow each other by digest.
    An empty table gives no rows. Columns other than the fields of a document have no influence.
    """
    stored = saved(leaves(docs, tampered, text), "leaves")
    nodes = saved(numbered(stored, "doc_id", "leaf", "other"), "numbered-leaves")
    levels = tiers(nodes, stored.count())

    languages = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("language"), "leaf")
    languages = saved(numbered(saved(languages, "languages"), "language"), "numbered-languages")
    top = docs.sparkSession.createDataFrame([("", 0, [], "")], ABOVE)
    above = _above_nodes(languages, _above_blocks(tiers(languages, languages.count()), top)).select("at", "above")
    roots = languages.join(above, "at").select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("at"), "above", F.col("leaf").alias("subroot"))

    def check(block: pa.Table, top: pa.Table) -> pa.Table:
        block, version, further, subroot = _opened(block, top)
        root = fold(version.top(), further)
        proofs = [digest(*(side for step in version.siblings(k) + further for side in step)) for k in range(len(block))]
        folded = [root if other is None else fold(version.changed(k, other).top(), further) for k, other in enumerate(block.column("other").to_pylist())]
        same = {"subroot": [subroot] * len(block), "root": [root] * len(block)}
        return pa.table({"doc_id": block.column("doc_id"), "leaf": block.column("leaf"), **same, "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})

    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return nodes.groupBy("tree", _block()).cogroup(_above_blocks(levels, roots).groupBy("tree", "at")).applyInArrow(check, schema)
