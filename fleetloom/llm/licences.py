"""Licence notices in texts, by a positional index of rare licence words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.llm.textarrays import ALPHANUMERIC, text_slices, words
from fleetloom.session import read_table

#: Phrases that name a licence; each place where their words stand one after another counts.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices by label, each with the key phrase that it must hold.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license", "distributed under the license"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "for any purpose with or without fee"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc", "licensed under a creative commons attribution license", "creative commons"),
]
#: Share of a notice's words, weighted by rarity, that must stand in their places.
LEAST_SHARE = 0.7


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of a short text, as they are found in documents."""
    data = np.frombuffer(text.encode(), np.uint8)
    return words(data, np.array([0, len(data)]), ALPHANUMERIC)[0]


_TEMPLATES = [(None, phrase, phrase) for phrase in NAMES] + NOTICES
_VOCABULARY = np.unique(np.concatenate([word_hashes(t) for _, t, _ in _TEMPLATES]))


def _is_licence_word(hashes: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(_VOCABULARY, hashes), len(_VOCABULARY) - 1)
    return _VOCABULARY[at] == hashes


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each licence word stands."""
    seen = np.zeros(len(_VOCABULARY), np.int64)
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0)):
            hashes, at = words(data, offsets, ALPHANUMERIC)
            places = np.flatnonzero(_is_licence_word(hashes))
            doc = np.searchsorted(at, places, "right")
            word = np.searchsorted(_VOCABULARY, hashes[places])
            seen += np.bincount(np.unique(np.stack([doc, word]), axis=1)[1], minlength=len(_VOCABULARY))
    yield pa.record_batch({"word": pa.array(np.arange(len(seen))), "texts": pa.array(seen)})


class NoticeIndex:
    """Postings ``word -> (template, place)`` of each template's rarest words."""

    def __init__(self, rarity: np.ndarray):
        self.templates = []
        for label, text, key in _TEMPLATES:
            hashes, key_hashes = word_hashes(text), word_hashes(key)
            weights = rarity[np.searchsorted(_VOCABULARY, hashes)]
            key_at = next(i for i in range(len(hashes)) if (hashes[i : i + len(key_hashes)] == key_hashes).all())
            # The rarest word of the key phrase: the phrase must be there, and so must this word.
            anchor = key_at + int(np.argmax(weights[key_at : key_at + len(key_hashes)]))
            self.templates.append((label, key, hashes, weights / weights.sum(), key_at, len(key_hashes), anchor))

    def find(self, hashes: np.ndarray, at: np.ndarray) -> Iterator[tuple[str | None, str, np.ndarray, np.ndarray, np.ndarray]]:
        """For each template: label, key phrase, documents, word places and shares of its matches."""
        places = np.flatnonzero(_is_licence_word(hashes))
        found = hashes[places]
        for label, key, template, weights, key_at, key_size, anchor in self.templates:
            start = places[found == template[anchor]] - anchor
            doc = np.searchsorted(at, start + anchor, "right") - 1
            spot = start[:, None] + np.arange(len(template))
            inside = (spot >= at[doc][:, None]) & (spot < at[doc + 1][:, None])
            hit = inside & (hashes[np.clip(spot, 0, max(0, len(hashes) - 1))] == template) if len(start) else inside
            share = hit @ weights
            good = hit[:, key_at : key_at + key_size].all(1) & (share >= LEAST_SHARE)
            yield label, key, doc[good], (start + key_at - at[doc])[good], share[good]


_SCHEMA = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def _scan(batches: Iterator[pa.RecordBatch], rarity: np.ndarray) -> Iterator[pa.RecordBatch]:
    index = NoticeIndex(rarity)
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(1)):
            hashes, at = words(data, offsets, ALPHANUMERIC)
            n = last - first
            places, base, labels, score = defaultdict(list), defaultdict(set), defaultdict(set), np.zeros(n)
            for label, key, docs, spots, shares in index.find(hashes, at):
                np.maximum.at(score, docs, shares)
                for doc, spot in zip(docs.tolist(), spots.tolist()):
                    if label is None:
                        places[doc].append(spot)
                        base[doc].add(NAMES[key])
                    labels[doc].add(label or NAMES[key])
            columns = [
                np.diff(at),
                [len(places[i]) for i in range(n)],
                [min(places[i], default=None) for i in range(n)],
                [max(places[i], default=None) for i in range(n)],
                [",".join(sorted(base[i])) for i in range(n)],
                [",".join(sorted(labels[i])) for i in range(n)],
                np.minimum(score, 1),
            ]
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), *map(pa.array, columns, kinds)], ["doc_id", *(c.split()[0] for c in _SCHEMA.split(", "))])


def scan_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence names and notices in all texts.

    A first pass counts in how many texts each licence word stands; a rare word weighs more.
    The second looks up the rarest word of each notice, compares the words around it at their
    relative places, and keeps matches that hold the notice's key phrase.

    Returns one row per input row: ``doc_id`` (as given; null and repeated ids too),
    ``n_words``, ``n_base`` (places where a licence is named), ``first_word`` and ``last_word``
    (their least and largest start, or null), ``base_labels`` (licences named), ``labels``
    (those of notices too) and ``score`` (best share of a name or notice, 0 if none). A null
    text counts as empty. Other columns are not read.
    """
    counts = docs.select(F.col(text_column)).mapInArrow(_count_words, "word long, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    seen = np.zeros(len(_VOCABULARY))
    for row in counts.collect():  # one row for each licence word
        seen[row["word"]] = row["texts"]
    rarity = np.log1p((1 + seen.max(initial=0)) / (1 + seen))
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(lambda b: _scan(b, rarity), f"doc_id {kind}, {_SCHEMA}")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences of all documents."""
    return scan_licences(read_table(spark, base_dir, "documents"))
