"""Language of a text, by Bloom filters that answer for all languages at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.llm.textarrays import LOWER, byte_set, mix, text_slices
from fleetloom.session import read_table

UNKNOWN = "und"
#: Labelled texts that are used for learning, at most (about).
MOST_TEXTS = 20_000
#: Least share of a language's n-grams that one of its n-grams must have.
LEAST_SHARE = 2e-5
CELLS = 1 << 20
GRAM_BYTES = 4

_LETTERS = byte_set((0x00, 0x60), (0x7B, 0x7F))


def grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every run of four bytes as a number, and whether it begins or ends within a word.

    Letters A-Z are lower-cased, and what is no letter becomes a space. A run across two texts
    begins in the first.
    """
    low = LOWER[data]
    low = np.where(_LETTERS[low], low, np.uint8(32)).astype(np.uint32)
    low = np.append(low, np.full(GRAM_BYTES - 1, 32, np.uint32))
    runs = low[: len(data)].copy()
    for k in range(1, GRAM_BYTES):
        runs |= low[k : len(data) + k] << np.uint32(8 * k)
    return runs, (low[1 : len(data) + 1] != 32) & (low[2 : len(data) + 2] != 32)


def _cells(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = mix(runs.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    return (h % np.uint64(CELLS)).astype(np.int64), ((h >> np.uint64(32)) % np.uint64(CELLS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.table(batch)
        for lang in table["lang"].unique().to_pylist():
            texts = table.filter(pa.compute.equal(table["lang"], lang))["text"].combine_chunks()
            for _, _, data, _ in text_slices(texts):
                runs, inside = grams(data)
                found, times = np.unique(runs[inside], return_counts=True)
                yield pa.record_batch({"lang": pa.array([lang] * len(found), pa.string()), "gram": pa.array(found.astype(np.int64)), "times": pa.array(times)})


class LanguageFilters:
    """One cell holds a bit for each language, in as many words as they need; a run of bytes has two cells."""

    def __init__(self, known: dict[str, np.ndarray]):
        self.languages = sorted(known)
        self.cells = np.zeros((-(-len(known) // 64), CELLS), np.uint64)
        for number, lang in enumerate(self.languages):
            for cell in _cells(known[lang]):
                self.cells[number // 64, cell] |= np.uint64(1 << number % 64)
        self.chance = np.array([self._knows(self.cells, n).mean() ** 2 for n in range(len(self.languages))])

    @staticmethod
    def _knows(masks: np.ndarray, number: int) -> np.ndarray:
        return (masks[number // 64] >> np.uint64(number % 64)) & np.uint64(1) == 1

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Of each text's runs, the share that each language knows, less what is found by chance."""
        runs, inside = grams(data)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[inside]
        first, second = _cells(runs[inside])
        masks = self.cells[:, first] & self.cells[:, second]
        total = np.maximum(np.bincount(text, minlength=len(offsets) - 1), 1)
        hits = [np.bincount(text[self._knows(masks, n)], minlength=len(offsets) - 1) for n in range(len(self.languages))]
        found = np.stack(hits, 1) / total[:, None] if hits else np.zeros((len(offsets) - 1, 0))
        return np.clip((found - self.chance) / (1 - self.chance), 0, 1)


def learn_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", most_texts: int = MOST_TEXTS) -> LanguageFilters:
    """Filters of the runs of bytes that mark each language, from at most about ``most_texts`` texts.

    A run belongs to every language where it is at least half as common as where it is most
    common. Rows without text or language are left out.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    every = max(1.0, rows.count() / most_texts)
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < (1 << 20) / every)
    counts = sample.mapInArrow(_count, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    sums = counts.groupBy("lang").agg(F.sum("times").alias("total"))
    # At most 1 / LEAST_SHARE rows for each language.
    common = counts.join(F.broadcast(sums), "lang").withColumn("share", F.col("times") / F.col("total")).where(F.col("share") >= LEAST_SHARE)
    table = common.select("lang", "gram", "share").toPandas()
    best = table.groupby("gram")["share"].transform("max")
    table = table[table["share"] >= best / 2]
    return LanguageFilters({lang: part["gram"].to_numpy(np.uint32) for lang, part in table.groupby("lang")})


def _predict(texts: pa.Array, filters: LanguageFilters) -> pa.StructArray:
    names: list[str] = []
    scores: list[float] = []
    for first, last, data, offsets in text_slices(texts):
        shares = filters.shares(data, offsets)
        best = shares.argmax(1) if filters.languages else np.zeros(last - first, int)
        letters = np.concatenate([[0], np.cumsum(_LETTERS[data] | _LETTERS[LOWER[data]])])
        plain = np.concatenate([[0], np.cumsum(_LETTERS[LOWER[data]] & (data < 0x80))])
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            # Without a letter from A to Z, look whether another character is a letter.
            written = plain[b] > plain[a] or (letters[b] > letters[a] and any(c.isalpha() for c in data[a:b].tobytes().decode()))
            known = written and bool(filters.languages)
            names.append(filters.languages[best[i]] if known else UNKNOWN)
            scores.append(float(shares[i, best[i]]) if known else 0.0)
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])


def language_of(text: str | Column, filters: LanguageFilters) -> Column:
    """``struct<lang_pred, score>`` of a text; only the text goes to Python.

    The language that knows most of a text's runs of bytes wins; the score is their share. A
    text without letters, or null, is ``und`` with score 0.
    """

    @F.arrow_udf("lang_pred string, score double")
    def found(texts: pa.Array) -> pa.Array:
        return _predict(texts, filters)

    return found(text)


def predict_languages(docs: DataFrame, filters: LanguageFilters, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id as ``doc_id``, ``text``, ``lang_pred`` and ``score``; see :func:`language_of`."""
    found = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), language_of(text_column, filters).alias("found"))
    return found.select("doc_id", "text", "found.*")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of all documents; three quarters of them may be learned from."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    filters = learn_languages(docs.where(~held_out))
    found = predict_languages(docs, filters)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
