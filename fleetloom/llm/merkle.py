"""A manifest of a data set as a Merkle tree, with a proof for every row.

Each key (a language, say) has a tree of its own; their roots are the leaves of one tree above them.
Nodes are written as a log in the order in which they are completed: a node follows all that is below
it. The place of any node in the log then follows from the sizes of the subtrees before it, so a proof
reads the siblings of a leaf without a search and without stored links.

A tree is built in blocks of 4096 leaves that begin at a multiple of their size. A block is a whole
subtree, so tasks build their blocks alone; the roots of all blocks are the leaves of the next tier. A
tier is 4096 times smaller than the one below it, so a few suffice for any table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.operators.scratch import write_scratch
from fleetloom.operators.sequence import number_within_key
from fleetloom.session import read_table

#: Levels of a block; it has room for two to the power of so many leaves.
HEIGHT = 12

LEAF_COLUMNS = ["source", "lang", "n_chars", "text"]
# A block: its nodes in the order of the log, 32 bytes each, and what each leaf brings along.
_BLOCK_SQL = "tree string, block long, leaves long, log binary, ids array<long>, altered array<binary>"
_PROVEN_SQL = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def field_text(value: Column) -> Column:
    """``-`` for null, else the UTF-8 byte count, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def node(*children: bytes) -> bytes:
    """The digest of a node: SHA-256 of its children's digests as hex text."""
    return sha256(b"".join(c.hex().encode() for c in children)).digest()


def levels(leaves: int) -> int:
    """How often ``leaves`` nodes are joined in twos until one remains."""
    return (leaves - 1).bit_length()


def place(level: int, index: int, leaves: int) -> int:
    """Where the log has the ``index``-th node of a level.

    Its last leaf comes after all earlier leaves and the nodes that these complete, of which
    there are ``last - bit_count(last)``; the nodes above a leaf follow it at once.
    """
    last = min((index + 1) << level, leaves) - 1
    return 2 * last - last.bit_count() + level


def append_nodes(leaves: list[bytes], height: int) -> list[bytes]:
    """All nodes of a subtree of ``height`` levels above its leaves, in the order of their completion."""
    log: list[bytes] = []
    for i, leaf in enumerate(leaves):
        log.append(leaf)
        for level in range(height):
            if (i >> level) & 1:
                log.append(node(log[place(level, (i >> level) - 1, len(leaves))], log[-1]))
            elif i + 1 == len(leaves):
                log.append(node(log[-1]))
            else:
                break
    return log


def siblings(log: bytes, leaf: int, leaves: int, height: int) -> bytes:
    """The way from a leaf to the root of its block: for each level a byte and the sibling.

    The byte is ``l`` or ``r`` for a sibling on that side, or ``-`` for a node that is alone.
    """
    steps = []
    for level in range(height):
        index = leaf >> level
        if (index ^ 1) << level < leaves:
            at = 32 * place(level, index ^ 1, leaves)
            steps.append((b"l" if index & 1 else b"r") + log[at : at + 32])
        else:
            steps.append(b"-")
    return b"".join(steps)


def _steps(way: bytes) -> Iterator[tuple[bytes, bytes]]:
    at = 0
    while at < len(way):
        side = way[at : at + 1]
        end = at + (1 if side == b"-" else 33)
        yield side, way[at + 1 : end]
        at = end


def fold(leaf: bytes, way: bytes) -> bytes:
    """The root that a leaf and its siblings lead to."""
    for side, other in _steps(way):
        leaf = node(leaf) if side == b"-" else node(other, leaf) if side == b"l" else node(leaf, other)
    return leaf


def proof_digest(way: bytes) -> str:
    """SHA-256 of all siblings as hex text, from the leaf to the root."""
    return node(*(other for side, other in _steps(way) if side != b"-")).hex()


def _block_size(leaves: int, block: int, height: int) -> tuple[int, int]:
    """Leaves and levels of the ``block``-th block of a tree with so many leaves."""
    return min(leaves - (block << height), 1 << height), min(height, levels(leaves))


def _build(group: pa.Table, height: int) -> pa.Table:
    group = group.sort_by("seq")
    leaves, block = group["leaves"][0].as_py(), group["block"][0].as_py()
    log = append_nodes(group["digest"].to_pylist(), _block_size(leaves, block, height)[1])
    row = {"tree": group["tree"][0].as_py(), "block": block, "leaves": leaves, "log": b"".join(log), "ids": group["id"].to_pylist(), "altered": group["altered"].to_pylist()}
    fields = [("tree", pa.string()), ("block", pa.int64()), ("leaves", pa.int64()), ("log", pa.binary()), ("ids", pa.list_(pa.int64())), ("altered", pa.list_(pa.binary()))]
    return pa.Table.from_pylist([row], pa.schema(fields))


def build_tiers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Blocks of all tiers of all trees, the lowest tier first.

    ``nodes`` are the leaves: ``tree``, ``seq`` from 0 in each tree, ``leaves`` of the tree, ``digest``,
    and ``id`` and ``altered``, which the blocks of the lowest tier keep.
    """
    tiers = []
    while True:
        grouped = nodes.withColumn("block", F.shiftright("seq", height)).groupBy("tree", "block")
        tiers.append(write_scratch(grouped.applyInArrow(lambda group: _build(group, height), _BLOCK_SQL), "blocks"))
        above = tiers[-1].where(F.col("leaves") > 1 << height)
        if above.isEmpty():
            return tiers
        nothing = [F.lit(None).cast(t).alias(c) for c, t in (("id", "long"), ("altered", "binary"))]
        nodes = above.select("tree", F.col("block").alias("seq"), F.shiftright(F.col("leaves") + (1 << height) - 1, height).alias("leaves"), F.substring("log", -32, 32).alias("digest"), *nothing)


def tree_roots(tiers: list[DataFrame], height: int) -> DataFrame:
    """``tree`` and ``root`` of every tree: the last node of its only block in its top tier."""
    tops = [t.where(F.col("leaves") <= 1 << height).select("tree", F.substring("log", -32, 32).alias("root")) for t in tiers]
    return reduce(DataFrame.unionAll, tops)


def _ways(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    """For each leaf of each block, its way to the very top."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            n, levels_up = _block_size(row["leaves"], row["block"], height)
            ways = [siblings(row["log"], i, n, levels_up) + row["way"] for i in range(n)]
            first = row["block"] << height
            yield pa.RecordBatch.from_arrays([pa.array([row["tree"]] * n, pa.string()), pa.array(range(first, first + n), pa.int64()), pa.array(ways, pa.binary())], ["tree", "block", "way"])


def ways_to_leaves(tier: DataFrame, ways: DataFrame, height: int) -> DataFrame:
    """The way from each leaf of a tier's blocks to the top; the leaves are the blocks of the tier below."""
    return tier.join(ways, ["tree", "block"]).mapInArrow(lambda b: _ways(b, height), "tree string, block long, way binary")


def ways_to_lowest_blocks(tiers: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """The way from the root of each block of the lowest tier to the top.

    ``tops`` has the ``way`` that leads on from the root of each ``tree``.
    """
    ways = None
    for tier in reversed(tiers):
        whole = tier.where(F.col("leaves") <= 1 << height).join(tops, "tree").select("tree", "block", "way")
        ways = whole if ways is None else whole.unionByName(ways)
        if tier is not tiers[0]:
            ways = ways_to_leaves(tier, ways, height)
    return ways


def _prove(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            n, levels_up = _block_size(row["leaves"], row["block"], height)
            log, root = row["log"], row["root"]
            out = []
            for i in range(n):
                way = siblings(log, i, n, levels_up) + row["way"]
                leaf = log[32 * place(0, i, n) :][:32]
                folded = fold(row["altered"][i] or leaf, way)
                out.append((row["ids"][i], leaf.hex(), row["subroot"].hex(), root.hex(), proof_digest(way), folded.hex(), folded == root))
            names = [f.split()[0] for f in _PROVEN_SQL.split(", ")]
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*out)))), pa.schema([(c, pa.int64() if c == "doc_id" else pa.bool_() if c == "verified" else pa.string()) for c in names]))


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves with ``seq`` from 0 within their ``tree``, and the number of ``leaves`` of the tree."""
    counts = leaves.groupBy(F.col("tree").alias("of")).agg(F.count("*").alias("leaves"))
    numbered = number_within_key(leaves, "tree", [F.col(c) for c in order]).withColumn("seq", F.col("seq") - 1)
    return numbered.join(counts, F.col("tree") == F.col("of")).drop("of")


def prove_rows(docs: DataFrame, altered_chars: Column, id_column: str = "doc_id", tree_column: str = "lang", height: int = HEIGHT) -> DataFrame:
    """A leaf for each row of ``docs``, the roots above it, and whether the row still proves itself.

    A leaf is the SHA-256 of the row's id, ``source``, ``lang``, ``n_chars`` and ``text``. Leaves ascend by
    id within a tree; rows of one id by their digest, null ids first. Each two nodes that follow each
    other are joined, and a last one alone is hashed alone. ``altered_chars`` is the value of ``n_chars`` with which a row is
    checked: its leaf is then folded with the stored siblings, and ``verified`` says whether that gives the root.
    An empty table gives no rows. Other columns of ``docs`` are not read.
    """
    def digest(chars: Column) -> Column:
        fields = [chars if c == "n_chars" else F.col(c) for c in (id_column, *LEAF_COLUMNS)]
        return F.unhex(F.sha2(F.concat(*map(field_text, fields)), 256))

    changed = ~altered_chars.eqNullSafe(F.col("n_chars"))
    # A tree without a name differs from one whose name is empty, and comes before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_column)), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(id_column).cast("long").alias("id"), digest(F.col("n_chars")).alias("digest"), F.when(changed, digest(altered_chars)).alias("altered"))
    tiers = build_tiers(_numbered(leaves, ["id", "digest"]), height)

    # The roots are the leaves of one more tree, in the order of their names.
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("id", "long"), ("altered", "binary"))]
    roots = tree_roots(tiers, height).select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"), *nothing)
    roots = write_scratch(_numbered(roots, ["name"]), "roots")
    upper = build_tiers(roots.drop("name"), height)
    root = tree_roots(upper, height).select("root", F.lit(b"").alias("way"), "tree")
    ways = ways_to_leaves(upper[0], ways_to_lowest_blocks(upper, root.drop("root"), height), height)
    # One row for each tree, with the one root beside it.
    tops = ways.join(roots, ways["block"] == roots["seq"]).join(root.select("tree", "root"), roots["tree"] == root["tree"])
    tops = write_scratch(tops.select(F.col("name").alias("tree"), ways["way"], F.col("digest").alias("subroot"), "root"), "tops")

    blocks = tiers[0].join(ways_to_lowest_blocks(tiers, tops.select("tree", "way"), height), ["tree", "block"]).join(tops.drop("way"), "tree")
    return blocks.mapInArrow(lambda b: _prove(b, height), _PROVEN_SQL)


def document_proofs(spark: SparkSession, base_dir: str, height: int = HEIGHT) -> DataFrame:
    """The manifest of all documents; one in seven is checked with one character more than it was listed with."""
    docs = read_table(spark, base_dir, "documents")
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    return prove_rows(docs, F.when(chosen, F.col("n_chars") + 1).otherwise(F.col("n_chars")), height=height)
