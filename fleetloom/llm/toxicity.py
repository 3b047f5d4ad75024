"""Toxicity of a text by a weighted lexicon, learned from labelled texts."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.operators.scratch import write_scratch
from fleetloom.session import read_table

#: Labelled texts that are used for learning, at most (about).
MOST_TEXTS = 10_000
#: Share of the toxic texts that a term must be in, and its least log-odds.
LEAST_SUPPORT, LEAST_WEIGHT = 0.005, 2.5
#: Word beginnings of these lengths are terms too, so that inflected forms match.
STEMS = (4, 5, 6, 7, 8)

#: Phrases in which a word of the lexicon is harmless.
EXCEPTIONS = ("trash can", "trash bag", "clown fish", "class clown", "sore loser", "scum line", "idiot proof", "stupid simple")

#: Digits and signs that stand for letters, then letters of other scripts that look like Latin ones.
_LOOKS = "013457@$" + "аеорсухіјѕкмтвн" + "αορνικτυχ"
_LATIN = "oieastas" + "aeopcyxijskmtbh" + "aopviktux"
#: Soft hyphen, zero-width characters and the byte order mark are removed.
_HIDDEN = "­​‌‍⁠﻿"
_FOLD = [*zip(_LOOKS, _LATIN), *((c, "") for c in _HIDDEN)]

_WORD = re.compile(r"[^\W_]{3,}")


def fold(text: str) -> str:
    """Lower case, with look-alikes as the Latin letters that they stand for."""
    text = text.lower()
    for look, latin in _FOLD:  # most texts have few of them, and a search is faster than a table
        text = text.replace(look, latin)
    return text


class Lexicon:
    """Weights of terms, and the logistic curve that turns a text's density into a score.

    A term is a beginning of words, or with a space at its end a whole word.
    """

    def __init__(self, weights: dict[str, float], slope: float = 1.0, offset: float = 0.0, exceptions: tuple[str, ...] = EXCEPTIONS):
        self.weights, self.slope, self.offset, self.exceptions = weights, slope, offset, exceptions

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(phrase), None))
        if len(found):
            found.make_automaton()
        return found


@lru_cache(maxsize=1)
def _matcher(weights: tuple, exceptions: tuple) -> ahocorasick.Automaton:
    return Lexicon(dict(weights), exceptions=exceptions).automaton()


def density(text: str, automaton: ahocorasick.Automaton) -> float:
    """Weight of a text's terms outside exception phrases, for its length."""
    if not len(automaton):
        return 0.0
    folded = fold(text)
    terms, spared = {}, []
    for end, (size, weight) in automaton.iter(folded + " "):
        start = end + 1 - size
        if start and folded[start - 1].isalnum():
            continue
        if weight is None:
            spared.append((start, end))
        else:
            terms[start] = max(weight, terms.get(start, 0.0))
    total = sum(w for at, w in terms.items() if not any(a <= at <= b for a, b in spared))
    return total / math.log2(8 + len(folded) / 8)


def _densities(texts: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Density and score of each text."""
    automaton = _matcher(tuple(lexicon.weights.items()), lexicon.exceptions)
    found = np.array([density(t.as_py() or "", automaton) for t in texts], float)
    return found, 1 / (1 + np.exp(-np.clip(lexicon.slope * found + lexicon.offset, -30, 30)))


def _score_rows(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, _densities(batch.column(1), lexicon))], ["doc_id", "density", "score"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each word is; the empty word is in all."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            counts[toxic != 1].update({"", *_WORD.findall(fold(text.as_py()))})
        words = list(counts[0].keys() | counts[1].keys())
        yield pa.record_batch({"word": pa.array(words, pa.string()), "hits": pa.array([counts[0][w] for w in words], pa.int64()), "misses": pa.array([counts[1][w] for w in words], pa.int64())})


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature, by Newton's method with a small penalty."""
    if not len(x):
        return 1.0, -3.0
    features, w = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (p - y) + 0.01 * w
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2)
        w = w - np.linalg.solve(curve, slope)
    return float(w[0]), float(w[1])


def learn_lexicon(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic") -> Lexicon:
    """Terms that mark toxic texts, from rows with a text and a label of 0 or 1.

    The rows are as many as the caller gives; see :func:`labelled_sample` for a bounded number.
    """
    rows = labelled.select(F.col(text_column), F.col(label_column).cast("int").alias("toxic")).dropna()
    by_word = write_scratch(rows.mapInArrow(_count_words, "word string, hits long, misses long").groupBy("word").agg(F.sum("hits").alias("hits"), F.sum("misses").alias("misses")), "words")
    total = by_word.where("word = ''").agg(F.coalesce(F.sum("hits"), F.lit(0)).alias("toxic"), F.coalesce(F.sum("misses"), F.lit(0)).alias("clean")).first()
    least = max(5, int(LEAST_SUPPORT * total["toxic"]))
    # A stem counts the texts of each of its words, so a text may count more than once, whatever its label.
    terms = F.array(F.concat("word", F.lit(" ")), *(F.when(F.length("word") >= n, F.left("word", F.lit(n))) for n in STEMS))
    counts = by_word.where("word <> ''").select(F.explode(terms).alias("term"), "hits", "misses").where("term IS NOT NULL").groupBy("term").agg(F.sum("hits").alias("hits"), F.sum("misses").alias("misses"))
    weight = F.log((F.col("hits") + 0.5) / (total["toxic"] + 1)) - F.log((F.col("misses") + 1) / (total["clean"] + 1))
    # A text has a bounded number of terms over the least support, so this is a small table.
    found = counts.where(F.col("hits") >= least).withColumn("weight", weight).where(F.col("weight") >= LEAST_WEIGHT).select("term", "weight", "hits").collect()
    # A stem that is found in hardly more texts than one longer term gives way to that term.
    longest: dict[str, int] = {}
    for row in found:
        for n in STEMS:
            if n < len(row["term"]):
                longest[row["term"][:n]] = max(row["hits"], longest.get(row["term"][:n], 0))
    weights: dict[str, float] = {}
    for row in sorted(found, key=lambda r: (len(r["term"]), r["term"])):
        term = row["term"]
        # Nor does a longer term add anything where a stem that stays weighs almost as much.
        if longest.get(term, 0) < 0.9 * row["hits"] and not any(weights.get(term[:n], 0) >= 0.8 * row["weight"] for n in STEMS if n < len(term)):
            weights[term] = row["weight"]
    lexicon = Lexicon(weights)
    points = score_toxicity(labelled, lexicon, label_column, text_column).where("doc_id IS NOT NULL").toPandas()
    lexicon.slope, lexicon.offset = _curve(points["density"].to_numpy(float), (points["doc_id"].to_numpy() == 1).astype(float))
    return lexicon


def labelled_sample(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", most_texts: int = MOST_TEXTS) -> DataFrame:
    """``text`` and ``toxic`` of at most about ``most_texts`` labelled documents, chosen by a hash of their ids."""
    marks = labels.where("toxic IS NOT NULL").groupBy(F.col(id_column).alias("label_id")).agg(F.max("toxic").alias("toxic"))
    every = max(1.0, marks.count() / most_texts)
    chosen = marks.where(F.pmod(F.xxhash64("label_id"), F.lit(1 << 20)) < (1 << 20) / every)
    # Bounded by most_texts, so the texts need no shuffle.
    return docs.join(F.broadcast(chosen), docs[id_column] == chosen["label_id"]).select("text", chosen["toxic"])


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``density`` and ``score`` from 0 to 1.

    A null text counts as empty, with density 0. Rows with null or repeated ids are scored alike.
    """
    given = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column))
    kind = given.schema["doc_id"].dataType.simpleString()
    return given.mapInArrow(lambda b: _score_rows(b, lexicon), f"doc_id {kind}, density double, score double")


def toxicity_of(text: str | Column, lexicon: Lexicon) -> Column:
    """The score of a text from 0 to 1, as a column; only the text goes to Python."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_densities(texts, lexicon)[1])

    return score(text)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents; four fifths of the labelled ones may be learned from."""
    docs, labels = (read_table(spark, base_dir, t) for t in ("documents", "labels"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    lexicon = learn_lexicon(labelled_sample(docs, labels.where(~held_out)))
    found = score_toxicity(docs, lexicon)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
