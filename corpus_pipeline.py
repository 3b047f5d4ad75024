"""From raw documents to packed training sequences, in stages that each write their table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetloom.llm.languages import UNKNOWN, language_of, learn_languages
from fleetloom.llm.packing import pack_documents, read_tokenizer
from fleetloom.llm.repeated_lines import drop_repeated_lines
from fleetloom.llm.shingle_join import drop_near_duplicates
from fleetloom.llm.toxicity import labelled_sample, learn_lexicon, toxicity_of
from fleetloom.session import checkpoint_dir, read_table

#: Below this share of known n-grams, a text is in none of the languages.
LEAST_KNOWN = 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go."""
    found = language_of("text", learn_languages(docs))
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= LEAST_KNOWN))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon does not call toxic."""
    lexicon = learn_lexicon(labelled_sample(docs, read_table(spark, sf_dir, "labels")))
    return docs.where(toxicity_of("text", lexicon) < 0.5)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, each shared passage left only where it occurs first."""
    return drop_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token windows of 2048 and shorter."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read again."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
