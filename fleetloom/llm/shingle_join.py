"""Near-duplicate texts: an exact Jaccard join on word shingles.

The overlaps of documents are the product of the document-by-shingle incidence matrix with
its transpose. Only blocks that can hold a pair over the threshold are multiplied:

1. Two linked sets differ in few shingles, at most ``h`` for their sizes. Cut the range of
   shingle hashes into more than ``h`` parts: some parts are equal in both sets. Each set
   signs its parts, and sets that share a signature fall into one block. Only sets of two
   adjoining size classes can be linked, so a block holds no others.
2. Sets that only share a passage leave the blocks: each set has a sketch of one bit a cell,
   the parity of its shingles there. Two sketches differ in no more bits than the sets differ
   in shingles, so a pair whose sketches differ in more than ``h`` bits cannot be linked.
3. Each block is multiplied in column strips. Overlaps add up, and pairs that can no longer
   reach the overlap that their sizes ask for are dropped.

No pair over the threshold is missed and none below it is linked, up to collisions of
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.llm.bloom import ask, members_filter
from fleetloom.llm.textarrays import NOT_SPACE, mix, shingles, text_slices, words
from fleetloom.operators.graph import link_components
from fleetloom.operators.scratch import write_scratch
from fleetloom.session import read_table

#: A block has about so many documents; a larger group is multiplied block by block.
BLOCK_ROWS = 512
#: Shingles that are multiplied at a time.
STRIP_COLUMNS = 4096
#: Signatures that a task gathers before it hands them on, and rows that it hands on at once.
GATHERED = 1 << 20
BATCH_ROWS = 1 << 15

# Flat fields: Arrow writes null lists in a time that grows with the square of a batch.
_MEMBER_SQL = "member struct<doc_id: long, text_key: long, set_id: long, n_shingles: long, node: long, sketch: binary, node_below: long, sketch_below: binary>"
_MEMBER = pa.struct([(f.split(":")[0], pa.binary() if "binary" in f else pa.int64()) for f in _MEMBER_SQL[14:-1].split(", ")])


@lru_cache(maxsize=None)
def _size_classes(percent: int, up_to: int) -> np.ndarray:
    """Least sizes of classes such that linked sets are in one class or in two that adjoin."""
    least = [1]
    while least[-1] <= up_to:
        least.append(least[-1] * 100 // percent + 1)
    return np.array([*least, least[-1] * 100 // percent + 1])


def _parts(percent: int, largest: int) -> tuple[int, int]:
    """How many parts to cut, and how many of the fullest to sign, for sets up to a size."""
    differ = 2 * largest * (100 - percent) // (100 + percent)
    return (differ + 1 + (differ + 4) // 4 if differ else 1), differ + 1


@lru_cache(maxsize=4096)
def _bounds(parts: int) -> np.ndarray:
    return np.array([(k << 64) // parts for k in range(1, parts)], dtype=np.uint64)


def _sketch(found: np.ndarray, bits: int) -> bytes:
    """For each of ``bits`` cells, whether an odd number of hashes falls into it."""
    return np.packbits(np.bincount((found & np.uint64(bits - 1)).view(np.int64), minlength=bits) & 1).tobytes()


def _signatures(found: np.ndarray, percent: int) -> dict[int, tuple[np.ndarray, bytes]]:
    """Signatures of a set's parts and its sketch, for its size class with the next and with the one before.

    Of the parts that two linked sets share, the fullest is never among the emptiest
    that are left out: at least as many parts are equal as are left out, and one more.
    """
    n = len(found)
    least = _size_classes(percent, 1 << max(10, n.bit_length()))
    own = int(np.searchsorted(least, n, "right")) - 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(found ^ np.uint64(0x5851F42D4C957F2D)), out=total[1:])
    signed = {}
    for lower in (own, own - 1) if own else (own,):
        largest = int(least[lower + 2]) - 1
        parts, keep = _parts(percent, largest)
        cuts = np.concatenate(([0], np.searchsorted(found, _bounds(parts)), [n]))
        sizes, sums = np.diff(cuts).astype(np.uint64), total[cuts[1:]] - total[cuts[:-1]]
        if keep < parts:
            fullest = np.lexsort((sums, sizes))[parts - keep :]
            sizes, sums = sizes[fullest], sums[fullest]
        signed[lower] = mix(sums + sizes * np.uint64(0x9E3779B97F4A7C15) + np.uint64(lower)), _sketch(found, 1 << max(6, largest.bit_length() - 1))
    return signed


def _pair_links(ids: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Distinct links between ids that follow each other, where ``same`` says that their keys are equal."""
    chain = same & (ids[1:] != ids[:-1])
    return np.unique(np.sort(np.stack([ids[:-1][chain], ids[1:][chain]]), axis=0), axis=1) if chain.any() else np.empty((2, 0), np.int64)


def _share_signatures(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row for each signature, with the least set that has it, and rows that link the others to it.

    What many documents share stays small, and sets that met here already share a signature of their own.
    """
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    same = keys[1:] == keys[:-1]
    first = np.concatenate(([True], ~same))[: len(keys)]
    links = _pair_links(ids, same)
    own = mix(links[0].view(np.uint64) + mix(links[1].view(np.uint64))).view(np.int64)
    return np.concatenate([keys[first], own, own]), np.concatenate([ids[first], links[0], links[1]])


def _slices(names: tuple[str, str], a: np.ndarray, b: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Two columns of numbers and no document, in batches of bounded size."""
    for at in range(0, len(a), BATCH_ROWS):
        part = slice(at, at + BATCH_ROWS)
        yield pa.RecordBatch.from_arrays([pa.array(a[part]), pa.array(b[part]), pa.nulls(len(a[part]), _MEMBER)], [*names, "member"])


def _sign(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """A row for each document, and one for each signature and a set that has it.

    ``key`` deals the rows out: all of a signature meet, documents spread evenly. Signatures are
    handed on whenever ``GATHERED`` of them have come together, so memory does not grow with the partition.
    """
    signed, owners, gathered = [], [], 0
    for batch in batches:
        ids, text_key = batch.column(0), batch.column(2)
        for first, last, data, offsets in text_slices(batch.column(1)):
            hashes, at = words(data, offsets, NOT_SPACE)
            sets, counts = np.zeros(last - first, np.int64), np.zeros(last - first, np.int64)
            nodes, sketches = ([None] * (last - first), [None] * (last - first)), ([None] * (last - first), [None] * (last - first))
            for i in range(last - first):
                found = shingles(hashes[at[i] : at[i + 1]], size)
                if len(found):
                    counts[i] = len(found)
                    sets[i] = mix(np.add.reduce(mix(found), keepdims=True) + np.uint64(len(found))).view(np.int64)[0]
                    for k, (lower, (marks, sketch)) in enumerate(_signatures(found, percent).items()):
                        # A node for each pair of classes: candidates do not chain from one size to all others.
                        nodes[k][i] = int(mix(sets[i : i + 1].view(np.uint64) + np.uint64(lower + 1)).view(np.int64)[0])
                        sketches[k][i] = sketch
                        signed.append(marks.view(np.int64))
                        owners.append(np.full(len(marks), nodes[k][i]))
                        gathered += len(marks)
                if gathered >= GATHERED:
                    yield from _slices(("key", "node"), *_share_signatures(np.concatenate(signed), np.concatenate(owners)))
                    signed, owners, gathered = [], [], 0
            n = last - first
            spread = mix(np.arange(n, dtype=np.uint64) + sets.view(np.uint64)).view(np.int64)
            columns = [ids.slice(first, n), text_key.slice(first, n), pa.array(sets, mask=counts == 0), counts, nodes[0], sketches[0], nodes[1], sketches[1]]
            member = pa.StructArray.from_arrays([pa.array(c, f.type) if isinstance(c, (list, np.ndarray)) else c for c, f in zip(columns, _MEMBER)], fields=list(_MEMBER))
            yield pa.RecordBatch.from_arrays([pa.array(spread), pa.nulls(n, pa.int64()), member], ["key", "node", "member"])
    if signed:
        yield from _slices(("key", "node"), *_share_signatures(np.concatenate(signed), np.concatenate(owners)))


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as they come, and links through the sets that share a signature.

    The rows come sorted by ``key``, so one row is all that is carried from a batch to the next.
    """
    links, gathered = [], 0
    last_key, last_node = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        is_mark = batch.column("node").is_valid()
        marks, docs = batch.filter(is_mark), batch.filter(pc.invert(is_mark))
        if len(docs):
            yield pa.RecordBatch.from_arrays([pa.nulls(len(docs), pa.int64())] * 2 + [docs.column("member")], ["src", "dst", "member"])
        keys = np.concatenate([last_key, marks.column("key").to_numpy()])
        nodes = np.concatenate([last_node, marks.column("node").to_numpy()])
        links.append(_pair_links(nodes, keys[1:] == keys[:-1]))
        gathered += links[-1].shape[1]
        last_key, last_node = keys[-1:], nodes[-1:]
        if gathered >= GATHERED:
            yield from _slices(("src", "dst"), *np.unique(np.concatenate(links, axis=1), axis=1))
            links, gathered = [], 0
    if gathered:
        yield from _slices(("src", "dst"), *np.unique(np.concatenate(links, axis=1), axis=1))


def _least_overlap(n: np.ndarray, percent: int) -> np.ndarray:
    """For each pair of set sizes, the overlap with 100 * overlap >= percent * (a + b - overlap)."""
    return -((-percent * (n[:, None] + n[None, :])) // (100 + percent))


def linked_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have a Jaccard similarity of ``percent`` or more: a boolean matrix."""
    n = np.array([len(s) for s in sets], np.int64)
    rows = np.repeat(np.arange(len(sets)), n)
    _, columns, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    needed = _least_overlap(n, percent)
    alive = np.minimum.outer(n, n) >= needed
    np.fill_diagonal(alive, False)
    rank = np.full(len(times), -1)
    shared = times > 1
    rank[shared] = np.arange(shared.sum())
    columns = rank[columns]
    rows, columns = rows[columns >= 0], columns[columns >= 0]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    overlap = np.zeros(alive.shape, np.float32)
    rest = np.bincount(rows, minlength=len(sets))
    for left in range(0, int(shared.sum()), STRIP_COLUMNS):
        a, b = np.searchsorted(columns, [left, left + STRIP_COLUMNS])
        live = np.flatnonzero(alive.any(1))
        if not len(live):
            break
        strip = np.zeros((len(sets), STRIP_COLUMNS), np.float32)
        strip[rows[a:b], columns[a:b] - left] = 1
        rest = rest - np.bincount(rows[a:b], minlength=len(sets))
        overlap[np.ix_(live, live)] += strip[live] @ strip[live].T
        alive &= overlap + np.minimum.outer(rest, rest) >= needed
    return alive & (overlap >= needed)


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each connected member of a boolean matrix, a link to the first of its component."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] < 0:
            front = np.array([start])
            while len(front):
                root[front] = start
                front = np.flatnonzero(linked[front].any(0) & (root < 0))
    member = np.flatnonzero(root != np.arange(len(linked)))
    return member, root[member]


def near_sketches(sketches: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may have a Jaccard similarity of ``percent`` or more, by their sketches: a boolean matrix."""
    width = -(-max(map(len, sketches)) // 8) * 8
    bits = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in sketches), np.uint64).reshape(len(sketches), -1)
    most = sizes[:, None] + sizes[None, :] - 2 * _least_overlap(sizes, percent)
    near = np.zeros(most.shape, bool)
    for i in range(len(bits) - 1):
        near[i, i + 1 :] = np.bitwise_count(bits[i + 1 :] ^ bits[i]).sum(1, dtype=np.int64) <= most[i, i + 1 :]
    return near | near.T


def _sift(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    member, root = spanning_links(near_sketches(block["sketch"].tolist(), block["n_shingles"].to_numpy(), percent))
    nodes = block["node"].to_numpy()
    return pd.DataFrame({"src": nodes[member], "dst": nodes[root]})


def _blocks(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """``sets`` (by ``node``) with their ``component``, number of ``blocks`` in it and ``own`` block."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    return groups.join(sizes, "component").join(sets, "node").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))


def _pairs() -> Column:
    """The pairs of blocks that a set takes part in; each pair of sets meets in one of them."""
    return F.explode(F.expr("transform(sequence(0, blocks - 1), b -> struct(least(b, own) AS a, greatest(b, own) AS b))"))


def _multiply(block: pd.DataFrame, size: int, percent: int) -> pd.DataFrame:
    block = block.drop_duplicates("set_id").reset_index(drop=True)
    sets: list[np.ndarray] = []
    for _, _, data, offsets in text_slices(pa.array(block["text"], pa.large_string())):
        hashes, at = words(data, offsets, NOT_SPACE)
        sets += [shingles(hashes[a:b], size) for a, b in zip(at, at[1:])]
    member, root = spanning_links(linked_pairs(sets, percent))
    ids = block["set_id"].to_numpy()
    return pd.DataFrame({"src": ids[member], "dst": ids[root]})


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of ``percent`` or more on word shingles.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    least id reachable over links (rows of equal shingle sets are linked). Words are parted
    by ASCII white space, A-Z lower-cased. A text of fewer words than a shingle has its
    whole sequence as its only shingle; a null text or one without words has none, and
    its own id as its component. A null id is returned with the component of its group,
    and never names one that has another id. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).withColumn("text_key", F.xxhash64("text"))
    signed = texts.mapInArrow(lambda b: _sign(b, shingle_words, percent), f"key long, node long, {_MEMBER_SQL}")
    signed = write_scratch(signed.repartition("key").sortWithinPartitions("key").mapInArrow(_candidates, f"src long, dst long, {_MEMBER_SQL}"), "signed")
    members = signed.where("member IS NOT NULL").select("member.*")
    groups = link_components(signed.where("src IS NOT NULL").select("src", "dst"))

    # One text stands for each set; groups of many sets are cut into blocks, and each pair of blocks meets once.
    speakers = members.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min(F.struct("text_key", F.coalesce("doc_id", F.lit(0)).alias("id"), "n_shingles", "node", "sketch", "node_below", "sketch_below")).alias("m"))
    both = F.explode(F.array(F.struct("m.node", "m.sketch"), F.struct(F.col("m.node_below").alias("node"), F.col("m.sketch_below").alias("sketch"))))
    speakers = speakers.select("set_id", "m.text_key", "m.id", "m.n_shingles", both.alias("z")).select("*", "z.node", "z.sketch").drop("z")
    sketched = write_scratch(_blocks(groups, speakers), "sketched")
    sifted = sketched.select("component", "node", "n_shingles", "sketch", _pairs().alias("pair")).groupBy("component", "pair")
    groups = link_components(sifted.applyInPandas(lambda b: _sift(b, percent), "src long, dst long"))
    chosen = write_scratch(_blocks(groups, sketched.select("node", "set_id", "text_key", "id")), "chosen")
    # Most texts are near no other; a Bloom filter keeps them out of the shuffle.
    asked = ask(texts, "text_key", members_filter(chosen, "text_key"), "near").where("near")
    wanted = asked.select(F.coalesce("doc_id", F.lit(0)).alias("id"), "text_key", "text").join(chosen, ["text_key", "id"])
    blocks = wanted.select("component", "set_id", "text", _pairs().alias("pair"))
    links = blocks.groupBy("component", "pair").applyInPandas(lambda b: _multiply(b, shingle_words, percent), "src long, dst long")
    linked = link_components(links)

    sets = members.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    sets = write_scratch(sets.join(linked, sets["set_id"] == linked["node"], "left").select("set_id", "least", F.coalesce("component", "set_id").alias("root")), "sets")
    roots = write_scratch(sets.groupBy("root").agg(F.min("least").alias("component_id")), "components")
    labels = write_scratch(sets.join(roots, "root").select("set_id", "component_id"), "labels")
    return members.join(labels, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **how: int) -> DataFrame:
    """``docs`` with the least id of each group of near duplicates; rows without an id stay, repeated ids too."""
    groups = near_duplicates(docs, id_column, text_column, **how)
    gone = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("gone_doc_id")).distinct()
    return docs.join(gone, docs[id_column] == gone["gone_doc_id"], "left_anti")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of all documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, percent=90)
