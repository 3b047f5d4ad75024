"""Bloom filters built and asked with DataFrame functions.

A filter is a table ``(word, bits)`` of 64-bit words. A 64-bit hash sets two bits of one
word. A table holds at most ``WORDS`` rows (16 MiB of words and bits), whatever the size of the
input, so it may be broadcast. With many more keys than bits the filter lets more rows
through that are not wanted; it never withholds one that is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.scratch import write_scratch

WORDS = 1 << 20


def _word(h: str) -> Column:
    return F.pmod(F.col(h), F.lit(WORDS))


def _cells(df: DataFrame, h: str) -> DataFrame:
    first, second = (F.shiftrightunsigned(h, n).bitwiseAND(F.lit(63)) for n in (40, 50))
    cell = F.explode(F.array_distinct(F.array(_word(h) * 64 + first, _word(h) * 64 + second)))
    return df.where(F.col(h).isNotNull()).select(cell.alias("cell"))


def _filter(cells: DataFrame) -> DataFrame:
    bit = F.expr("shiftleft(1L, cast(cell & 63 AS int))")
    words = cells.groupBy(F.shiftright("cell", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    return write_scratch(words, "bloom")


def repeats_filter(df: DataFrame, h: str) -> DataFrame:
    """Filter of the hashes in column ``h`` that may occur in more than one row."""
    return _filter(_cells(df, h).groupBy("cell").count().where("count > 1"))


def members_filter(df: DataFrame, h: str) -> DataFrame:
    """Filter of the hashes in column ``h``."""
    return _filter(_cells(df, h))


def ask(df: DataFrame, h: str, bloom: DataFrame, flag: str) -> DataFrame:
    """``df`` with boolean ``flag``: false where the hash ``h`` is surely not in ``bloom``."""
    mask = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({h}, 40) & 63 AS int)) | shiftleft(1L, cast(shiftrightunsigned({h}, 50) & 63 AS int))")
    words = F.broadcast(bloom.select(F.col("word").alias(f"{flag}_word"), F.col("bits").alias(f"{flag}_bits")))
    found = df.join(words, _word(h) == F.col(f"{flag}_word"), "left")
    return found.withColumn(flag, F.coalesce(F.col(f"{flag}_bits").bitwiseAND(mask) == mask, F.lit(False))).drop(f"{flag}_word", f"{flag}_bits")
