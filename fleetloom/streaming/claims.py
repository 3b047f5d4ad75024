"""Latest claim per vehicle, kept as claim rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.operators.dedup import SHEET_ORDER
from fleetloom.plans.feeds import claim_documents, prepare_claims
from fleetloom.sinks.store import SnapshotStore
from fleetloom.streaming.common import run_available, state_root, stream_table, upsert_batch


def stream_claims_latest(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Claim documents built from the best claim per plate seen so far.

    The state store keeps, per plate, the minimum of an ordering struct (latest sort
    date first, null dates last, then sheet order), so a late row replaces the kept one
    only when it ranks higher. Each micro-batch upserts the plates it changed into the
    winners snapshot.
    """
    root = state_root(spark, state_dir, "claims-latest")
    prepared = prepare_claims(stream_table(spark, base_dir, "claim_rows")).where(F.col("imm_norm").isNotNull())
    sort_date = F.coalesce(F.col("date_declaration"), F.col("date_sin"))
    payload = [c for c in prepared.columns if c not in SHEET_ORDER]
    best = prepared.groupBy("imm_norm").agg(
        F.min(
            F.struct(
                sort_date.isNull().alias("_null"),
                (-F.unix_date(sort_date)).alias("_neg"),
                *[F.col(c) for c in SHEET_ORDER],
                F.struct(*[F.col(c) for c in payload]).alias("p"),
            )
        ).alias("b")
    )
    winners = best.select(*[F.col("b.p")[c].alias(c) for c in payload], *[F.col("b")[c].alias(c) for c in SHEET_ORDER])
    store = SnapshotStore(spark, f"{root}/store", ["imm_norm"])

    def commit(batch: DataFrame, epoch_id: int) -> None:
        upsert_batch(store, batch, "imm_norm", epoch_id)

    run_available(winners.writeStream.outputMode("update"), commit, f"{root}/checkpoint")
    docs = claim_documents(store.latest())
    return docs.select("_id", "ref_sin", "date_sin", "date_declaration", "doc_sig")
