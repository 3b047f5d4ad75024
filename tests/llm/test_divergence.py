"""Divergence of sources, against sums over all terms and all pairs of sources."""

import os
import random
import re
import sys
from collections import Counter, defaultdict

import pytest

sys.path.insert(0, os.path.dirname(__file__))
from texts import lower

from pyspark.sql import functions as F

from fleetloom.llm.divergence import _probability, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, value int"


def expected(rows, least):
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        groups[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = []
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= least]
        whole = sum((groups[g] for g in groups if g[0] == lang), Counter())

        def p(counts, term):
            return 1 + 1_000_000_000 * (counts[term] + 5) // (sum(counts[t] for t in kept) + 5 * len(kept))

        own = groups[lang, source]
        pairs = [(sum(abs(p(own, t) - p(groups[g], t)) for t in kept), g[1]) for g in groups if g[0] == lang and g[1] != source]
        terms = [(p(own, t) - p(whole, t), t) for t in kept if own[t] and p(own, t) > p(whole, t)]
        for part, found in (("pair", pairs), ("term", terms)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            out += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(found) if part == "pair" or i < 50]
    return Counter(out)


@pytest.mark.parametrize("sizes", [{}, {"most_entries": 40, "shard_rows": 50, "block_sources": 2}])
def test_divergence(spark, sizes):
    rng = random.Random(4)
    words = ["".join(rng.choices("abXÉ日", k=rng.randint(1, 4))) for _ in range(150)]
    rows = []
    for i in range(240):
        source = rng.choice(["hot"] * 6 + ["a", "b", "c", "é", None, ""])
        weights = [1 + (n % 7) * (source == "hot") for n in range(150)]
        rows.append((i, rng.choice([" ", ", ", "\n1"]).join(rng.choices(words, weights, k=rng.choice([0, 3, 20]))), rng.choice(["en", "en", "fr", None]), source))
    # A source without text, a language without common terms, a row that is there twice, and a very long text.
    rows += [(900, None, "en", "mute"), (901, "", "xx", "a"), (902, "rare", "xx", "b"), rows[0], (903, " ".join(rng.choices(words, k=400_000)), "fr", "a")]
    docs = spark.createDataFrame([(*r, "t", 1) for r in rows], SCHEMA).repartition(3)
    got = source_divergence(docs, least_documents=5, **sizes)
    assert Counter(map(tuple, got.collect())) == expected(rows, 5)
    assert got.schema.simpleString() == "struct<lang:string,source:string,part:string,item:string,value:bigint,rank:int>"


def test_empty_table(spark):
    assert not source_divergence(spark.createDataFrame([], SCHEMA)).collect()


def test_probabilities_of_large_counts_are_exact(spark):
    counts = [(0, 0, 1), (7, 100, 3), (9_000_000_000, 90_000_000_001, 12), (5_000_000_000_001, 7_000_000_000_003, 1_000_000), (3, 3, 0)]
    rows = spark.createDataFrame(counts, "n long, total long, vocabulary long").select(_probability(F.col("n"), "total")).collect()
    assert [r[0] for r in rows] == [1 + 1_000_000_000 * (n + 5) // (total + 5 * v) if v else 0 for n, total, v in counts]
