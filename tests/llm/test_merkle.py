"""Merkle manifests, against a tree that is built level by level."""

import os
import sys
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from fleetloom.llm import merkle
from fleetloom.llm.merkle import append_nodes, document_proofs, levels, place

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, seq int"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes):
    """The root, and for each leaf the runs that it passes: a list of (nodes of the run, place in it)."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            way.append((nodes[i // 2 * 2 : i // 2 * 2 + 2], i % 2))
        nodes, at = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], ways


def expected(rows):
    langs = defaultdict(list)
    for row in rows:
        langs[row[2]].append(row)
    names = sorted(langs, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: tree([leaf(*r) for r in sorted(langs[n], key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))]) for n in names}
    root, tops = tree([trees[n][0] for n in names])
    out = []
    for name, top in zip(names, tops):
        subroot, ways = trees[name]
        for row, way in zip(sorted(langs[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))), ways):
            altered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[4] is not None
            folded = leaf(*row[:4], row[4] + 1) if altered else leaf(*row)
            for run, i in way + top:
                folded = digest(*run[:i], folded, *run[i + 1 :])
            others = [n for run, i in way + top for k, n in enumerate(run) if k != i]
            out.append((row[0], leaf(*row), subroot, root, digest(*others), folded, folded == root))
    return out


def proofs(spark, rows, folder, height=12):
    spark.createDataFrame([(*r, "t", 1) for r in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return [tuple(r) for r in document_proofs(spark, str(folder), height).collect()]


@pytest.mark.parametrize("height", [1, 2, 12])
def test_proofs(spark, tmp_path, height):
    sizes = {"en": 21, "de": 8, None: 3, "": 2, "é": 1}
    rows = [(1000 * k + 7 * i, f"text {i} é", lang, None if i % 4 else "s", None if i % 5 == 1 else i) for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    # Odd rows: no id, no text, an empty text, a row that is there twice, an id with two texts.
    rows += [(None, "x", "en", "s", 1), (5, None, "en", None, None), (6, "", "de", "", 0), rows[3], (7, "other", "en", "s", 5), (9, "long " * 100_000, "en", "s", 500_000)]
    got = proofs(spark, rows, tmp_path, height)
    assert Counter(got) == Counter(expected(rows)) and {r[6] for r in got} == {True, False}


def test_one_row_and_none(spark, tmp_path):
    assert proofs(spark, [(1, "a", "en", "s", 1)], tmp_path / "one") == expected([(1, "a", "en", "s", 1)])
    assert proofs(spark, [], tmp_path / "none") == []


def test_places_in_the_log():
    for n in range(1, 40):
        log = append_nodes([bytes([i]) * 32 for i in range(n)], levels(n))
        nodes = [bytes([i]) * 32 for i in range(n)]
        for level in range(levels(n) + 1):
            assert [log[place(level, i, n)] for i in range(len(nodes))] == nodes
            nodes = [merkle.node(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
