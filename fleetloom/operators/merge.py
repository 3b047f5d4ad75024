"""Merge a batch of signed documents into a stored table by ``_id``.

A batch document is an *insert* when no stored row has its id or the stored
signature is null, a *skip* when the stored signature equals its own, and an *update*
otherwise. Stored documents absent from the batch are kept as they are. One full outer
join on ``_id`` produces both the labels and the next stored table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.spec import MergeMode

INSERT, UPDATE, SKIP = "insert", "update", "skip"


def signature_scan(stored: DataFrame, batch_ids: DataFrame, sig: str, key: str = "_id") -> DataFrame:
    """Stored ``(_id, signature)`` for the ids that occur in the batch."""
    return stored.select(key, sig).join(batch_ids.select(key).distinct(), key, "left_semi")


def label_column(batch_sig: Column, stored_sig: Column, stored_present: Column) -> Column:
    """insert / skip / update from the batch and stored signatures."""
    return (
        F.when(~stored_present | stored_sig.isNull(), F.lit(INSERT))
        .when(stored_sig == batch_sig, F.lit(SKIP))
        .otherwise(F.lit(UPDATE))
    )


def classify_changes(batch: DataFrame, stored: DataFrame, sig: str, key: str = "_id") -> DataFrame:
    """The batch with a ``label`` column, compared on the stored signature as stored."""
    s = stored.select(F.col(key), F.col(sig).alias("_stored_sig"), F.lit(True).alias("_present"))
    joined = batch.join(s, key, "left")
    return joined.withColumn(
        "label", label_column(F.col(sig), F.col("_stored_sig"), F.coalesce(F.col("_present"), F.lit(False)))
    ).drop("_stored_sig", "_present")


def changed_documents(batch: DataFrame, stored: DataFrame, sig: str, key: str = "_id") -> DataFrame:
    """The write set: batch documents that are new or whose signature changed."""
    return batch.join(stored.select(key, sig).where(F.col(sig).isNotNull()), [key, sig], "left_anti")


def load_stats(labelled: DataFrame, label: str = "label") -> DataFrame:
    """One row of inserted, updated and skipped counts (zeros for an empty batch)."""
    agg = labelled.agg(
        F.count_if(F.col(label) == INSERT).alias("inserted"),
        F.count_if(F.col(label) == UPDATE).alias("updated"),
        F.count_if(F.col(label) == SKIP).alias("skipped"),
    )
    return agg.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "updated", "skipped")])


@dataclass(frozen=True)
class Merged:
    """The next stored table, with each row's batch label in ``_label`` (null if untouched)."""

    frame: DataFrame
    columns: list[str]

    @property
    def table(self) -> DataFrame:
        return self.frame.select(*self.columns)

    @property
    def labelled(self) -> DataFrame:
        return self.frame.where(F.col("_label").isNotNull())


def merge_documents(
    stored: DataFrame | None,
    batch: DataFrame,
    columns: list[str],
    sig: str,
    now: Column,
    mode: MergeMode,
    key: str = "_id",
) -> Merged:
    """Next stored table after merging ``batch`` into ``stored``.

    ``columns`` is the stored layout (without ``created_at``/``updated_at``). Changed
    rows take the batch values (``mode.patch``: a null batch value keeps the stored one)
    and ``updated_at = now``; ``created_at`` is kept unless ``mode.reset_created`` or
    the row is new. Skipped and untouched rows are carried over unchanged.
    """
    if stored is None:
        at = now.cast("timestamp")
        first = batch.select(*[F.col(c) if c in batch.columns else F.lit(None).alias(c) for c in columns], at.alias("created_at"), at.alias("updated_at"), F.lit(INSERT).alias("_label"))
        return Merged(first, [*columns, "created_at", "updated_at"])
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in batch.columns])
    stored_cols = dict(stored.dtypes)
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in stored.columns])
    j = s.join(b, F.col(f"s_{key}") == F.col(f"b_{key}"), "full_outer")
    in_batch = F.col(f"b_{key}").isNotNull()
    in_store = F.col(f"s_{key}").isNotNull()

    def s_col(c: str) -> Column:
        return F.col(f"s_{c}") if c in stored_cols else F.lit(None)

    def b_col(c: str) -> Column:
        return F.col(f"b_{c}") if c in batch.columns else F.lit(None)

    label = F.when(in_batch, label_column(b_col(sig), s_col(sig), in_store))
    changed = label.isin(INSERT, UPDATE)
    out = []
    for c in columns:
        if c == key:
            out.append(F.coalesce(F.col(f"b_{key}"), F.col(f"s_{key}")).alias(key))
            continue
        new_val = F.coalesce(b_col(c), s_col(c)) if (mode.patch and c != sig) else b_col(c)
        out.append(F.when(changed, new_val).otherwise(s_col(c)).alias(c))
    created_new = F.lit(None) if mode.reset_created else s_col("created_at")
    created = F.when(changed, F.coalesce(created_new, now) if not mode.reset_created else now).otherwise(s_col("created_at"))
    updated = F.when(changed, now).otherwise(s_col("updated_at"))
    frame = j.select(*out, created.cast("timestamp").alias("created_at"), updated.cast("timestamp").alias("updated_at"), label.alias("_label"))
    return Merged(frame, [*columns, "created_at", "updated_at"])


def now_literal(now) -> Column:
    """A timestamp literal for one load's ``now`` (an aware or UTC-naive datetime)."""
    from datetime import timezone

    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    micros = int(now.timestamp()) * 1_000_000 + now.microsecond
    return F.timestamp_micros(F.lit(micros))
