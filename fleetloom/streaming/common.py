"""Shared plumbing for the streaming jobs: sources, state folders and snapshot upserts."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fleetloom.session import read_table
from fleetloom.sinks.store import SnapshotStore

#: Most input of a micro-batch, in bytes; one larger file is still a batch. A batch opens every partition of the
#: state and rewrites buckets of the store, however few rows it has, so small files share one.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A sheet table read as a stream of Parquet files, up to ``BATCH_BYTES`` per micro-batch."""
    path = os.path.join(base_dir, f"{name}.parquet")
    schema = read_table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if path.endswith(".parquet") and _is_file(spark, path):
        # A table stored as one file: watch its folder for that file name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def state_root(spark: SparkSession, state_dir: str | None, job: str) -> str:
    """Folder for a streaming job's checkpoint and store.

    A caller that wants restarts passes the same ``state_dir`` again; otherwise a fresh
    folder under the session's checkpoint folder is used.
    """
    if state_dir:
        return state_dir
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(f"{job}: no state folder given and spark.checkpoint.dir is not set")
    return os.path.join(base, f"{job}-{uuid.uuid4().hex}")


def run_available(stream_writer: DataStreamWriter, commit: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand everything available now to ``commit``, in micro-batches, then stop."""

    def computed_once(batch: DataFrame, epoch_id: int) -> None:
        # Each use of a batch would read its input and go through the state again.
        batch.persist()
        try:
            commit(batch, epoch_id)
        finally:
            batch.unpersist()

    q = stream_writer.foreachBatch(computed_once).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def upsert_batch(store: SnapshotStore, updates: DataFrame, key: str, epoch_id: int) -> None:
    """Replace the keys of ``updates`` in the store's latest version, reading and writing their buckets alone.

    The store must be laid out by ``key``.
    """
    current = store.latest(store.buckets_of(updates))
    merged = updates if current is None else current.join(updates.select(key), key, "left_anti").unionByName(updates)
    store.commit(merged, epoch_id, touched=updates)
