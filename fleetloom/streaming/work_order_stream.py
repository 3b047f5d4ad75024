"""Work-order documents maintained from a stream of sheet rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.plans.feeds import kept_work_order_lines, prepare_work_orders, work_order_documents
from fleetloom.sinks.store import SnapshotStore
from fleetloom.streaming.common import run_available, state_root, stream_table, upsert_batch


def stream_work_orders(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Work-order documents, each rebuilt from all its rows whenever it gains rows.

    Lines of one order may arrive in different micro-batches and out of sheet order.
    Kept lines are appended to a line table in buckets by order; each micro-batch rebuilds only
    the orders it touched, from their buckets, with the same code as the batch load, and
    upserts them into the document table. Both tables are committed per micro-batch.
    """
    root = state_root(spark, state_dir, "work-orders")
    lines = kept_work_order_lines(prepare_work_orders(stream_table(spark, base_dir, "work_order_rows")))
    line_store = SnapshotStore(spark, f"{root}/lines", ["nds_ds"])
    doc_store = SnapshotStore(spark, f"{root}/documents")

    def commit(batch: DataFrame, epoch_id: int) -> None:
        line_store.commit(batch, epoch_id, append=True)
        stored_lines = line_store.latest(line_store.buckets_of(batch))
        touched = stored_lines.join(batch.select("nds_ds").distinct(), "nds_ds", "left_semi")
        docs = work_order_documents(touched).select(
            "_id", "vehicle_id", "date_event", "lines_sig", F.size("lines").cast("int").alias("n_lines")
        ).persist()
        upsert_batch(doc_store, docs, "_id", epoch_id)
        docs.unpersist()

    run_available(lines.writeStream, commit, f"{root}/checkpoint")
    return doc_store.latest()
