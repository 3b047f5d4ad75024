"""Newest eligible export per feed, kept up to date as listing entries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.sinks.store import SnapshotStore
from fleetloom.sources.listing import eligible, file_feeds
from fleetloom.streaming.common import run_available, state_root, stream_table


def stream_export_arrivals(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per feed, the winning export after every listing row has arrived.

    A streaming aggregate keeps, per feed, the greatest (modified_time, file_id) seen so
    far in its state store, so the arrival order and split never change the winner and
    a late, older file cannot displace it. Each micro-batch commits the current winners
    as a snapshot; a restart resumes from the checkpoint.
    """
    root = state_root(spark, state_dir, "export-arrivals")
    listing = stream_table(spark, base_dir, "export_files")
    cands = file_feeds(listing).where(eligible(F.col("name"), F.col("mime_type")))
    best = cands.groupBy("feed").agg(F.max(F.struct("modified_time", "file_id", "name", "size_bytes")).alias("w"))
    store = SnapshotStore(spark, f"{root}/store")

    def commit(batch: DataFrame, epoch_id: int) -> None:
        store.commit(batch, epoch_id)

    run_available(best.writeStream.outputMode("complete"), commit, f"{root}/checkpoint")
    final = store.latest()
    return final.select(
        "feed",
        F.col("w.file_id").alias("file_id"),
        F.col("w.name").alias("name"),
        F.col("w.modified_time").alias("modified_time"),
        F.coalesce(F.col("w.size_bytes") == 0, F.lit(False)).alias("empty_winner"),
    )
