"""Many loads in a row as one fold: the store that loading export after export leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.spec import MergeMode

#: Columns of a version besides its document: its export, that export's place in the order of loads, and the time of its load.
VERSION_COLUMNS = ["_file", "_seq", "_loaded"]


def load_order(exports: DataFrame) -> DataFrame:
    """Exports (``_file``, ``modified_time`` and any other columns) with their place and time of loading.

    Oldest first, ties by file; an export without a time comes last and is loaded at the time of the one before.
    """
    order = Window.orderBy(F.col("modified_time").asc_nulls_last(), "_file")
    time = F.last("modified_time", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return exports.select("*", F.row_number().over(order).alias("_seq"), time.alias("_loaded")).drop("modified_time")


def written_versions(versions: DataFrame, sig: str) -> DataFrame:
    """The versions that a load writes: those whose signature is not that of the version before.

    A skipped version equals the stored one in signature, so the version before, written or
    not, always has the stored signature.
    """
    by_id = Window.partitionBy("_id").orderBy("_seq")
    return versions.withColumn("_before", F.lag(sig).over(by_id)).where(~F.col("_before").eqNullSafe(F.col(sig))).drop("_before")


def stored_versions(stored: DataFrame) -> DataFrame:
    """Stored documents as the versions that further loads start from.

    For feeds whose updates reset ``created_at``: only the time of the last change is carried on.
    """
    before = [F.lit(None).cast("string").alias("_file"), F.lit(0).alias("_seq"), F.col("updated_at").alias("_loaded")]
    return stored.select("*", *before).drop("created_at", "updated_at")


def replay_loads(versions: DataFrame, sig: str, mode: MergeMode) -> DataFrame:
    """The stored documents after loading each export's ``versions`` into an empty store, oldest first.

    Besides the document, a version has the columns ``VERSION_COLUMNS``. With ``mode.patch`` a null value
    keeps what an earlier written version had. Returns the documents with ``created_at``, ``updated_at``
    and the ``_file`` that last wrote each.
    """
    columns = [c for c in versions.columns if c not in ("_id", *VERSION_COLUMNS)]
    whole = [F.max_by(F.struct(*columns), "_seq").alias("_doc")]
    patched = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_seq"))).alias(c) for c in columns]
    found = written_versions(versions, sig).groupBy("_id").agg(
        *(patched if mode.patch else whole), F.min_by("_loaded", "_seq").alias("_first"), F.max(F.struct("_seq", "_loaded", "_file")).alias("_last")
    )
    return found.select(
        "_id",
        *[F.col(c) if mode.patch else F.col(f"_doc.{c}").alias(c) for c in columns],
        F.col("_last._loaded" if mode.reset_created else "_first").alias("created_at"),
        F.col("_last._loaded").alias("updated_at"),
        F.col("_last._file").alias("_file"),
    )
