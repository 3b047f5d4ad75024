"""Register documents upserted into the store micro-batch by micro-batch."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.operators.dedup import SHEET_ORDER
from fleetloom.plans.feeds import merge_feed, prepare_register, register_documents
from fleetloom.sinks.store import SnapshotStore
from fleetloom.spec import LOOKUP_KEYS
from fleetloom.streaming.common import run_available, state_root, stream_table


def stream_register_upsert(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The register store after merging each micro-batch of register rows.

    The state store keeps, per vehicle id, the last row in sheet order seen so far, so
    a row that arrives early but sits later in the sheet still wins. Each micro-batch's
    changed vehicles are signed and merged into the store by signature (new or changed
    documents overwrite, equal ones are skipped), in the buckets of these vehicles alone, and
    the store is committed as a new snapshot.
    """
    root = state_root(spark, state_dir, "register-upsert")
    prepared = prepare_register(stream_table(spark, base_dir, "register_rows"))
    keyed = prepared.withColumn("_id", F.coalesce("imm_norm", "vin_norm", "ww_norm")).where(F.col("_id").isNotNull())
    payload = [c for c in keyed.columns if c not in SHEET_ORDER]
    best = keyed.groupBy(F.col("_id").alias("_k")).agg(
        F.max(F.struct(*[F.col(c) for c in SHEET_ORDER], F.struct(*[F.col(c) for c in payload]).alias("p"))).alias("b")
    )
    latest_rows = best.select(*[F.col("b.p")[c].alias(c) for c in payload], *[F.col("b")[c].alias(c) for c in SHEET_ORDER])
    store = SnapshotStore(spark, f"{root}/store", LOOKUP_KEYS["parc"])

    def commit(batch: DataFrame, epoch_id: int) -> None:
        docs = register_documents(batch)
        now = datetime.now(timezone.utc)
        # The state has one row per vehicle, whose id alone decides its bucket.
        merged = merge_feed("parc", docs, store.latest(store.buckets_of(batch)), now)
        store.commit(merged.table, epoch_id, touched=batch)

    run_available(latest_rows.writeStream.outputMode("update"), commit, f"{root}/checkpoint")
    return store.latest().select("_id", "vehicle_id", "imm_norm", "vin_norm", "ww_norm", "doc_sig", "created_at", "updated_at")
