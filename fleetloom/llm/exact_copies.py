"""Exact deduplication of texts, case-insensitive for the letters A to Z."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.llm.bloom import ask, repeats_filter
from fleetloom.operators.scratch import write_scratch
from fleetloom.session import read_table


def fold_case(text: Column) -> Column:
    """The text with A-Z in lower case; other letters stay. Null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    letters = text
    for upper, lower in zip(string.ascii_uppercase, string.ascii_lowercase):
        letters = F.replace(letters, F.lit(upper), F.lit(lower))
    # lower() would change letters such as É too, so it serves only texts that have none.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(letters)


def find_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Which row of each group of equal texts stays.

    The texts are read once, for their digests. A first pass over the digests builds a
    Bloom filter of those that may be repeated; in the second, only rows that the filter
    lets through are shuffled, by digest, and all others are returned straight away.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256``. The largest id of a group stays; a null id counts as least. Of rows
    that repeat id and text, one stays. A null text counts as empty, empty texts as
    equal. Other columns of ``docs`` are not read.
    """
    digests = docs.select(
        F.col(id_column).alias("doc_id"),
        F.sha2(fold_case(F.col(text_column)).cast("binary"), 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row"),
    )
    digests = write_scratch(digests, "digests").withColumn("h", F.xxhash64("text_sha256"))
    marked = ask(digests, "h", repeats_filter(digests, "h"), "maybe")
    alone = marked.where("NOT maybe").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    groups = marked.where("maybe").groupBy("text_sha256").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("last"))
    # Written, so that the join below shuffles both sides and can split a group of many copies.
    groups = write_scratch(groups, "copies")
    copies = marked.where("maybe").join(groups, "text_sha256")
    return alone.unionByName(copies.select("doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return find_exact_copies(read_table(spark, base_dir, "documents"))
