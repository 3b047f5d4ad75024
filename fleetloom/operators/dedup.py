"""Top-1 per key, stored duplicates and deduplication counts.

Top-1 is computed as an aggregate over an ordering struct instead of a ranking window:
``min``/``max`` over a struct combine map-side, so a hot key (one shared vehicle, or
the single group of rows without a plate) is reduced inside every map task before
the shuffle instead of being gathered whole into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHEET_ORDER = ["_file", "_row"]


def _latest_first_rank(date: Column) -> list[Column]:
    """Struct fields ordering rows latest date first, null dates last, under ``min``."""
    return [date.isNull().alias("_null_date"), (-F.unix_date(date)).alias("_neg_days")]


def _group(keys: list[str]) -> list[Column]:
    return [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]


def latest_per_key(df: DataFrame, key: str, date: Column, order: list[str] | None = None, within: Sequence[str] = ()) -> DataFrame:
    """One row per key value (nulls form one group): the row with the latest ``date``.

    Null dates rank last but win when alone; ties go to the earliest row by ``order``
    (sheet order by default). Returns the winning rows with the input's columns.
    With ``within``, each value of those columns (each export, say) has its own winners.
    """
    order = order or SHEET_ORDER
    payload = [c for c in df.columns if c not in order]
    best = F.min(
        F.struct(*_latest_first_rank(date), *[F.col(o) for o in order], F.struct(*[F.col(c) for c in payload]).alias("_p"))
    ).alias("_best")
    out = df.groupBy(*_group([*within, key])).agg(best)
    return out.select(*[F.col("_best._p")[c].alias(c) for c in payload], *[F.col("_best")[o].alias(o) for o in order]).select(*df.columns)


def last_row_per_key(df: DataFrame, key: str, order: list[str] | None = None, within: Sequence[str] = ()) -> DataFrame:
    """One row per non-null key (and value of ``within``): the last row by ``order`` (sheet order by default)."""
    order = order or SHEET_ORDER
    payload = [c for c in df.columns if c not in order]
    best = F.max(F.struct(*[F.col(o) for o in order], F.struct(*[F.col(c) for c in payload]).alias("_p"))).alias("_best")
    out = df.where(F.col(key).isNotNull()).groupBy(*_group([*within, key])).agg(best)
    return out.select(*[F.col("_best._p")[c].alias(c) for c in payload], *[F.col("_best")[o].alias(o) for o in order]).select(*df.columns)


def purge_stored_duplicates(stored: DataFrame, key: str = "imm_norm", date: str = "date_fin_cp", doc_id: str = "_id") -> DataFrame:
    """Stored documents to delete: all but the latest-ending one per non-blank key.

    The date compares as text, null last; ties keep the smallest id. Three aggregates
    over small projections, no window, so a key carried by many documents stays cheap.
    """
    keyed = stored.where(F.col(key).isNotNull() & (F.col(key) != "")).select(doc_id, key, date)
    dup = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.max(date).alias("_best")).where("_n > 1")
    cand = keyed.join(dup, key).where(F.col(date).eqNullSafe(F.col("_best")))
    keep = cand.groupBy(key).agg(F.min(doc_id).alias("_keep"))
    return keyed.join(keep, key).where(F.col(doc_id) != F.col("_keep")).select(doc_id, key, date)


def duplicate_keys(df: DataFrame, key: str, count_name: str = "n_docs") -> DataFrame:
    """Non-null, non-empty key values carried by more than one row."""
    return (
        df.where(F.col(key).isNotNull() & (F.col(key) != ""))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def dedup_stats(df: DataFrame, key: str, feed: str) -> DataFrame:
    """Total, kept and dropped rows of a one-row-per-key deduplication (nulls are one key)."""
    stats = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        (F.count_distinct(F.col(key)) + F.max(F.col(key).isNull().cast("int"))).alias("kept"),
    )
    return stats.select(
        F.lit(feed).alias("feed"),
        F.col("total_rows").cast("bigint"),
        F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept"),
        (F.col("total_rows") - F.coalesce(F.col("kept"), F.lit(0))).cast("bigint").alias("dropped"),
    )
