"""Exact copies, near copies, repeated lines and embeddings, against comparisons of all pairs."""

import hashlib
import os
import random
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(__file__))
from texts import SCHEMA, frame, invented, lower, near_groups

from fleetloom.llm import bloom, embedding_links
from fleetloom.llm.bloom import ask, members_filter, repeats_filter
from fleetloom.llm.embedding_links import link_embeddings
from fleetloom.llm.exact_copies import find_exact_copies
from fleetloom.llm.repeated_lines import drop_repeated_lines
from fleetloom.llm.shingle_join import _sketch, drop_near_duplicates, linked_pairs, near_duplicates, near_sketches


def test_bloom_filters_miss_nothing(spark):
    df = spark.range(500).selectExpr("id", "xxhash64(id % 400) AS h")
    repeated = {r.id for r in ask(df, "h", repeats_filter(df, "h"), "maybe").where("maybe").collect()}
    assert repeated >= {*range(100), *range(400, 500)} and len(repeated) < 210
    member = ask(df, "h", members_filter(df.where("id < 50"), "h"), "maybe").where("maybe")
    assert {r.id for r in member.collect()} >= {*range(50), *range(400, 450)}


def test_exact_copies(spark):
    rows = invented()
    groups = defaultdict(list)
    for i, text in rows:
        groups[lower(text)].append(i)
    largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = Counter((i, largest[lower(t)], len(groups[lower(t)]), hashlib.sha256(lower(t).encode()).hexdigest()) for i, t in rows)
    got = find_exact_copies(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups) and all(r.doc_id == r.keep_id for r in got if r.kept)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_duplicates(spark, size, percent):
    rows = invented()
    got = near_duplicates(frame(spark, rows), shingle_words=size, percent=percent).collect()
    assert Counter(map(tuple, got)) == Counter(near_groups(rows, size, percent))


def test_one_near_duplicate_stays(spark):
    rows = invented()
    kept = drop_near_duplicates(frame(spark, rows), shingle_words=5, percent=80)
    expected = Counter(i for i, _, least in near_groups(rows, 5, 80) if i is None or i == least)
    assert Counter(r.doc_id for r in kept.collect()) == expected and kept.columns == frame(spark, []).columns


def test_block_product_drops_no_pair():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 60, n).astype(np.uint64)) for n in rng.integers(1, 90, 60)]
    linked = linked_pairs(sets, 60)
    for a in range(60):
        for b in range(60):
            both = len(np.intersect1d(sets[a], sets[b]))
            assert linked[a, b] == (a != b and 100 * both >= 60 * (len(sets[a]) + len(sets[b]) - both))


def test_sketches_keep_linked_pairs_and_part_sets_with_a_shared_passage():
    rng = np.random.default_rng(1)
    one, other = rng.integers(0, 1 << 63, (2, 1000), dtype=np.uint64)
    # Linked just so (900 of 1100), with half in common, and with nothing in common.
    sets = [one, np.concatenate([one[:900], other[:100]]), np.concatenate([one[500:], other[500:]]), other]
    near = near_sketches([_sketch(s, 1024) for s in sets], np.array([1000] * 4), 80)
    assert near[0, 1] and near[1, 0] and near.sum() == 2


def test_repeated_passage_stays_once(spark):
    shared = "one two three\nfour five six"
    long_line = " ".join(f"w{i}" for i in range(60))
    rows = [(5, f"start a\n{shared}\nend a"), (3, f"start b\n{shared}\nend b"), (9, long_line), (8, f"x\n{long_line}\ny"), (1, "lone\nsame"), (2, "same\nother"), (None, f"{shared}\nz"), (4, None), (6, "")]
    got = {r.doc_id: r for r in drop_repeated_lines(frame(spark, rows)).collect()}
    assert {i: r.text for i, r in got.items()} == {
        3: f"start b\n{shared}\nend b", 5: "start a\nend a", None: "z", 8: f"x\n{long_line}\ny", 9: "", 1: "lone\nsame", 2: "same\nother", 4: None, 6: "",
    }
    assert got[5].key == "k" and got[5].h == 2


def without_repeats(rows):
    """Texts by id, less each pair of lines and each line of 50 words that occurs further up or in a lower id.

    Where one of them that repeats occurs first, its lines stay.
    """
    places = defaultdict(list)
    for i, text in sorted(rows):
        lines = text.split("\n")
        own = [k for k, line in enumerate(lines) if line]
        for a, b in [*zip(own, own[1:]), *((k, k) for k in own if len(lines[k].split(" ")) >= 50)]:
            places["\n".join(lines[a : b + 1])].append((i, a, b))
    gone, kept = set(), set()
    for first, *others in places.values():
        if others:
            kept.update((first[0], k) for k in range(first[1], first[2] + 1))
            gone.update((i, k) for i, a, b in others for k in range(a, b + 1))
    return {i: "\n".join(line for k, line in enumerate(text.split("\n")) if (i, k) not in gone - kept) for i, text in rows}


def test_no_two_lines_are_parted_everywhere(spark):
    texts = ["x\na", "x\na\nb", "a\nb", "b\nc", "a\nb\nc\nd", "x\na\nb\nc\nd"]
    got = [r.text for r in drop_repeated_lines(frame(spark, list(enumerate(texts)))).collect()]
    assert Counter(got)["a\nb"] == 1 and Counter(got)[""] == 2
    for pair in ("x\na", "a\nb", "b\nc", "c\nd"):
        assert sum(pair in text for text in got) == 1


def test_repeated_passages_go_as_a_whole(spark):
    rng = random.Random(5)
    lines = [" ".join(rng.choices("abcdefgh", k=rng.choice([3, 9, 60]))) + f" {n}" for n in range(400)]
    passages = [[*lines[k : k + 9], "", *lines[k + 9 : k + 11]] for k in range(0, 200, 20)]
    rows = []
    for i in range(60):
        # A shared line that stands beside a passage is no part of it.
        parts = [[f"only {i}"], rng.choice(passages), [rng.choice(lines[300:320])], [f"own {i}"], rng.choice(passages)[rng.randrange(5) :]]
        rows.append((i, "\n".join(line for part in parts for line in part)))
    rows += [(100, "la\nla\nla\nla"), (101, "so\nla\nla\nla")]
    got = {r.doc_id: r.text for r in drop_repeated_lines(frame(spark, rows)).collect()}
    assert got == without_repeats(rows) and got[100] == "la\nla" and got[101] == "so"
    assert all(sum("\n".join(p) in text for text in got.values()) <= 1 for p in passages)


def test_repeated_lines_do_not_depend_on_the_filter(spark, monkeypatch):
    rows = [r for r in invented() if r[0] not in (None, 10) and r[1]]
    expected = without_repeats(rows)
    # A filter of one word is full at once, and suspects every line.
    monkeypatch.setattr(bloom, "WORDS", 1)
    assert {r.doc_id: r.text for r in drop_repeated_lines(frame(spark, rows)).collect()} == expected


def test_repeated_lines_keep_all_rows(spark):
    rows = invented()
    got = drop_repeated_lines(frame(spark, rows)).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    given = defaultdict(set)
    for i, t in rows:
        given[i].update((t or "").split("\n"))
    assert all(set((r.text or "").split("\n")) <= given[r.doc_id] | {""} for r in got)


def test_embedding_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "TILE_ROWS", 40)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(scale=0.17, size=8)).tolist() for i in range(150)] + [rng.normal(size=8).tolist() for _ in range(50)]
    rows = [(i, v) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [None] + [1.0] * 7), (905, [float("inf")] * 8), (906, [1.0, 2.0]), (7, vectors[7])]
    x = np.array([v if v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v) else [0.0] * 8 for _, v in rows])
    norms = np.linalg.norm(x, axis=1, keepdims=True)
    x = np.divide(x, norms, where=norms > 0, out=np.zeros_like(x))
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    reach = np.linalg.matrix_power((linked | np.eye(len(x), dtype=bool)).astype(float), 64) > 0
    expected = Counter((rows[i][0], int(linked[i].sum()), min(rows[j][0] for j in np.flatnonzero(reach[i] | (np.arange(len(x)) == i)))) for i in range(len(x)))
    got = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in got) == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert not find_exact_copies(none).collect() and not near_duplicates(none).collect() and not drop_repeated_lines(none).collect()
    assert not link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect()
