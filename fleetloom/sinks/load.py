"""Loads that write: the next snapshot of a stored table, if anything changed."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetloom.operators.merge import SKIP, Merged, load_stats
from fleetloom.operators.scratch import write_scratch
from fleetloom.sinks.store import SnapshotStore
from fleetloom.spec import LOOKUP_KEYS, SIGNATURE_COLUMN
from fleetloom.streaming.common import state_root

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """What a load did: the stored table after it, its counts, and whether it wrote a snapshot.

    ``rows`` and ``kept`` count a deduplication before the load: its rows, and those that it kept.
    """

    table: DataFrame
    inserted: int
    updated: int
    skipped: int
    written: bool
    rows: int | None = None
    kept: int | None = None


class Deduplication:
    """Counts the rows before and after a deduplication while a load writes, without another pass."""

    def __init__(self) -> None:
        self.before, self.after = Observation(), Observation()

    def rows(self, df: DataFrame) -> DataFrame:
        return df.observe(self.before, F.count(F.lit(1)).alias("n"))

    def kept(self, df: DataFrame) -> DataFrame:
        return df.observe(self.after, F.count(F.lit(1)).alias("n"))


def run_load(spark: SparkSession, feed: str, merge: Callable[[DataFrame | None], Merged], initial: DataFrame | None, store_dir: str | None = None, dedup: Deduplication | None = None) -> LoadReport:
    """Merge a feed's batch into its stored table under ``store_dir`` and commit the result.

    Only buckets with changed documents are written. The stored table is the latest snapshot, or ``initial`` before the first. Nothing is written
    when no document is new, changed or removed, nor for the batch that was loaded last: a digest of
    its signatures lies beside the snapshot. Without a ``store_dir`` the snapshots go
    to a new folder under the session's checkpoint folder.
    """
    store = SnapshotStore(spark, f"{state_root(spark, store_dir, 'loads')}/{feed}", LOOKUP_KEYS[feed])
    stored = store.latest()
    stored = initial if stored is None else stored
    merged = merge(stored)
    # Computed once; the counts and the sorted snapshot both read it.
    frame = write_scratch(merged.frame, f"load-{feed}")
    batch = frame.where("_label IS NOT NULL")
    counts = load_stats(batch, "_label").first()
    # A sum does not depend on the order of the rows.
    sums = [F.sum(F.xxhash64(F.lit(seed), "_id", SIGNATURE_COLUMN[feed]).cast("decimal(20,0)")) for seed in (1, 2)]
    digest = " ".join(map(str, batch.agg(F.count("*"), *sums).first()))
    before = store.manifest()
    if before and before["note"] == digest:
        counts = (0, 0, sum(counts))
        log.info("%s: the batch of the load before; nothing written", feed)
        return LoadReport(stored, *counts, False, *_deduplicated(feed, dedup))
    # Keys of the rows that differ: as they are now, and as they were.
    key = list(dict.fromkeys([LOOKUP_KEYS[feed][0], "_id"]))
    touched = batch.where(F.col("_label") != SKIP).select(key)
    removed = None if stored is None else stored.select(key).join(frame.select("_id"), "_id", "left_anti").select(key)
    changed = bool(counts["inserted"] or counts["updated"]) or (removed is not None and not removed.isEmpty())
    if changed:
        if before:
            touched = touched.unionByName(removed).unionByName(stored.select(key).join(touched.select("_id"), "_id", "left_semi").select(key))
        table = frame.select(*merged.columns)
        store.commit(table, touched=touched if store.fits(table) else None, note=digest)
    log.info("%s: %d inserted, %d updated, %d skipped%s", feed, *counts, "" if changed else "; nothing written")
    latest = store.latest()
    return LoadReport(frame.select(*merged.columns) if latest is None else latest, *counts, changed, *_deduplicated(feed, dedup))


def _deduplicated(feed: str, dedup: Deduplication | None) -> tuple[int, int] | tuple[()]:
    if dedup is None:
        return ()
    rows, kept = dedup.before.get["n"], dedup.after.get["n"]
    log.info("%s: %d rows, %d kept and %d dropped by deduplication", feed, rows, kept, rows - kept)
    return rows, kept
