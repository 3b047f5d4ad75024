"""Contract, register, replacement and claim jobs: top-1 per vehicle, signatures and loads."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from fleetloom import spec
from fleetloom.functions.signatures import json_object
from fleetloom.operators.dedup import dedup_stats as dedup_counts
from fleetloom.operators.dedup import duplicate_keys
from fleetloom.operators.dedup import purge_stored_duplicates as purge_set
from fleetloom.operators.merge import load_stats, merge_documents, now_literal
from fleetloom.operators.replay import load_order, replay_loads, stored_versions
from fleetloom.operators.scratch import write_scratch
from fleetloom.plans.feeds import (
    CLAIM_STORE_COLUMNS,
    DEFAULT_LOAD_TIME,
    claim_documents,
    contract_documents,
    kept_replacements,
    latest_claims,
    latest_contracts,
    merge_feed,
    prepare_claims,
    prepare_contracts,
    prepare_register,
    prepare_replacements,
    register_documents,
    replacement_documents,
)
from fleetloom.plans.sheets import listed_times, rows_before
from fleetloom.session import read_table
from fleetloom.sinks.load import Deduplication, run_load
from fleetloom.sinks.store import SnapshotStore
from fleetloom.streaming.common import state_root

# ---------------------------------------------------------------- contracts


def latest_contract_per_plate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rental contract with the latest end date for every plate."""
    latest = latest_contracts(prepare_contracts(read_table(spark, base_dir, "contract_rows")))
    return latest.select(
        "imm_norm", "vin_norm", "ww_norm", "imm", "vin", "ww", "client", "modele_long", "date_debut_cp", "date_fin_cp", "_file", "_row"
    )


def duplicate_stored_plates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plates that more than one stored contract carries."""
    return duplicate_keys(read_table(spark, base_dir, "stored_contracts"), "imm_norm", "n_docs").select(
        "imm_norm", F.col("n_docs").cast("bigint")
    )


def purge_stored_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored contracts to delete: all but the latest-ending document per plate."""
    return purge_set(read_table(spark, base_dir, "stored_contracts"))


def contract_batch(rows: DataFrame, dedup: Deduplication | None = None) -> DataFrame:
    if dedup is None:
        return contract_documents(latest_contracts(prepare_contracts(rows)))
    return contract_documents(dedup.kept(latest_contracts(dedup.rows(prepare_contracts(rows)))))


def purged_contracts(stored: DataFrame) -> DataFrame:
    """The stored contracts without the duplicates the purge deletes."""
    return stored.join(purge_set(stored).select("_id"), "_id", "left_anti")


def contract_load(rows: DataFrame, stored: DataFrame, now: datetime, dedup: Deduplication | None = None):
    """Purge stored duplicates, then merge the latest contracts with patch semantics."""
    return merge_feed("cp", contract_batch(rows, dedup), purged_contracts(stored), now)


def load_contracts(spark: SparkSession, base_dir: str, now: datetime = DEFAULT_LOAD_TIME, store_dir: str | None = None) -> DataFrame:
    """Purge stored duplicates and load the contract export; returns the stored table."""
    rows = read_table(spark, base_dir, "contract_rows")
    dedup = Deduplication()
    return run_load(spark, "cp", lambda stored: contract_load(rows, stored, now, dedup), read_table(spark, base_dir, "stored_contracts"), store_dir, dedup).table


def dry_run_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a contract load would purge, insert, update and skip; nothing is written."""
    stored = read_table(spark, base_dir, "stored_contracts")
    purged = purge_set(stored).agg(F.count(F.lit(1)).cast("bigint").alias("purged"))
    merged = contract_load(read_table(spark, base_dir, "contract_rows"), stored, DEFAULT_LOAD_TIME)
    return purged.crossJoin(load_stats(merged.labelled, "_label"))


def resume_contract_load(spark: SparkSession, base_dir: str, now: datetime = DEFAULT_LOAD_TIME, written_share: float = 0.5) -> DataFrame:
    """Rerun a contract load from the state a stopped load left behind.

    The stopped load is modelled as the purged store plus a subset of its changed
    documents (those whose id hashes below ``written_share``), written as the full load
    would write them. Rerunning the load from that state skips the written documents,
    because their signatures already match, and reaches the uninterrupted result.
    """
    rows = read_table(spark, base_dir, "contract_rows")
    stored = read_table(spark, base_dir, "stored_contracts")
    full = contract_load(rows, stored, now)
    bucket = (F.abs(F.xxhash64("_id")) % 1000) < int(written_share * 1000)
    written = full.frame.where(F.col("_label").isin("insert", "update") & bucket).select(*full.columns)
    base = purged_contracts(stored)
    partial = base.join(written.select("_id"), "_id", "left_anti").unionByName(written)
    return merge_feed("cp", contract_batch(rows), partial, now).table


# ---------------------------------------------------------------- register


def load_vehicle_register(spark: SparkSession, base_dir: str, now: datetime = DEFAULT_LOAD_TIME, store_dir: str | None = None) -> DataFrame:
    """First load of the register: one signed document per identifiable vehicle."""
    batch = register_documents(prepare_register(read_table(spark, base_dir, "register_rows")))
    return run_load(spark, "parc", lambda stored: merge_feed("parc", batch, stored, now), None, store_dir).table


# ---------------------------------------------------------------- replacements


def load_replacements(spark: SparkSession, base_dir: str, now: datetime = DEFAULT_LOAD_TIME, store_dir: str | None = None) -> DataFrame:
    """First load of replacement rentals: one signed document per reference with a plate."""
    batch = replacement_documents(prepare_replacements(read_table(spark, base_dir, "replacement_rows")))
    return run_load(spark, "rl", lambda stored: merge_feed("rl", batch, stored, now), None, store_dir).table


def load_twice(spark: SparkSession, feed: str, batches: list[tuple[DataFrame, datetime]], store_dir: str | None) -> DataFrame:
    """Load batches one after the other into an empty store, each at its own time; returns the stored table."""
    root = state_root(spark, store_dir, f"incremental-{feed}")
    for batch, now in batches:
        report = run_load(spark, feed, partial(merge_feed, feed, batch, now=now), None, root)
    return report.table


def replacement_day_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept rentals whose stated day count differs from the span of their dates."""
    kept = kept_replacements(prepare_replacements(read_table(spark, base_dir, "replacement_rows")))
    spans = kept.withColumn("day_span", F.datediff(F.to_date("date_fin_rl"), F.to_date("date_debut_rl")))
    return spans.where("nbr_jours_rl <> day_span").select("_file", "_row", "reference_rl", "nbr_jours_rl", "day_span")


def incremental_replacements_load(
    spark: SparkSession, base_dir: str, cutoff: datetime | None = None, now1: datetime = DEFAULT_LOAD_TIME, now2: datetime | None = None, store_dir: str | None = None
) -> DataFrame:
    """Load all rentals on top of a store built from the exports modified before ``cutoff``."""
    now2 = now2 or now1 + timedelta(days=1)
    rows = read_table(spark, base_dir, "replacement_rows")
    early = rows_before(spark, base_dir, rows, cutoff)
    final = load_twice(spark, "rl", [(replacement_documents(prepare_replacements(r)), now) for r, now in ((early, now1), (rows, now2))], store_dir)
    return final.select(
        "_id", "reference_rl", "date_rl", "imm", "date_debut_rl", "date_fin_rl", "nbr_jours_rl", "motif_rl", "imm_norm", "doc_sig",
        "created_at", "updated_at",
    )


# ---------------------------------------------------------------- claims


def latest_claim_per_plate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest claim per plate, by declaration date falling back to the accident date."""
    latest = latest_claims(prepare_claims(read_table(spark, base_dir, "claim_rows")))
    return latest.select("imm_norm", "ref_sin", "date_sin", "date_declaration", "statut_sinistre", "_file", "_row")


def claim_batch(rows: DataFrame, dedup: Deduplication | None = None) -> DataFrame:
    if dedup is None:
        return claim_documents(latest_claims(prepare_claims(rows)))
    return claim_documents(dedup.kept(latest_claims(dedup.rows(prepare_claims(rows)))))


def load_claims(spark: SparkSession, base_dir: str, now: datetime = DEFAULT_LOAD_TIME, store_dir: str | None = None) -> DataFrame:
    """First load of claims: the latest claim per vehicle as one signed document."""
    dedup = Deduplication()
    batch = claim_batch(read_table(spark, base_dir, "claim_rows"), dedup)
    return run_load(spark, "sin", lambda stored: merge_feed("sin", batch, stored, now), None, store_dir, dedup).table


def incremental_claims_load(
    spark: SparkSession, base_dir: str, cutoff: datetime | None = None, now1: datetime = DEFAULT_LOAD_TIME, now2: datetime | None = None, store_dir: str | None = None
) -> DataFrame:
    """Load all claims on top of a store built from the exports modified before ``cutoff``."""
    now2 = now2 or now1 + timedelta(days=1)
    rows = read_table(spark, base_dir, "claim_rows")
    final = load_twice(spark, "sin", [(claim_batch(rows_before(spark, base_dir, rows, cutoff)), now1), (claim_batch(rows), now2)], store_dir)
    return final.select(
        "_id", "ref_sin", "date_sin", "imm", "statut_declaration", "date_declaration", "statut_sinistre", "epave", "doc_sig",
        "created_at", "updated_at",
    )


def claim_date_order_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims declared before the accident date."""
    prepared = prepare_claims(read_table(spark, base_dir, "claim_rows"))
    return prepared.where(F.col("date_declaration") < F.col("date_sin")).select(
        "_file", "_row", "ref_sin", "imm_norm", "date_sin", "date_declaration"
    )


EXPORT_KEYS = [
    "_id", "ref_sin", "date_sin", "imm", "interlocuteur_client", "tel_client", "conducteur", "tel_conducteur", "documents_de_bases",
    "lieu_accident", "statut_declaration", "date_declaration", "statut_sinistre", "epave", "imm_norm", "vehicle_id", "doc_sig",
]


def claim_documents_json(docs: DataFrame) -> DataFrame:
    """Claim documents as compact JSON text, null fields left out."""
    from fleetloom.functions.signatures import _lower_hex_escapes

    text = _lower_hex_escapes(F.to_json(F.struct(*[F.col(k) for k in EXPORT_KEYS]), {"ignoreNullFields": "true"}))
    return docs.select("_id", text.alias("doc_json"))


def export_claim_documents(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Each claim document as compact JSON text with null fields left out, written to a new ``folder``, one to a line."""
    docs = write_scratch(claim_documents_json(claim_batch(read_table(spark, base_dir, "claim_rows"))), "claims")
    docs.select("doc_json").write.text(folder or f"{state_root(spark, None, 'claims')}/json")
    return docs


# ---------------------------------------------------------------- deduplication counts


def dedup_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, kept and dropped rows of the contract and claim deduplications."""
    cp = dedup_counts(prepare_contracts(read_table(spark, base_dir, "contract_rows")), "imm_norm", "cp")
    sin = dedup_counts(prepare_claims(read_table(spark, base_dir, "claim_rows")), "imm_norm", "sin")
    return cp.unionByName(sin)


# ---------------------------------------------------------------- register replay


def replay_register_exports(spark: SparkSession, base_dir: str, store_dir: str | None = None, exports_per_commit: int = 100) -> DataFrame:
    """The register store after loading every register export as its own batch, oldest first.

    Exports are folded some at a time (see ``replay_loads``); each fold is a version of the store under
    ``store_dir``. The version's note names the tables of exports applied so far, so both take effect at once: a
    replay that was stopped goes on after its last commit, and a later one loads only the exports that are new.
    """
    rows = read_table(spark, base_dir, "register_rows").where(F.col("_file").isNotNull())
    exports = write_scratch(load_order(rows.select("_file").distinct().join(listed_times(spark, base_dir), "_file", "left")), "exports")
    store = SnapshotStore(spark, f"{state_root(spark, store_dir, 'replay')}/parc", spec.LOOKUP_KEYS["parc"])
    while True:
        manifest = store.manifest()
        ledger = manifest["note"].split() if manifest else []
        pending = exports.join(spark.read.parquet(*[f"{store.root}/{part}" for part in ledger]), "_file", "left_anti") if ledger else exports
        names = [r["_file"] for r in pending.orderBy("_seq").select("_file").take(exports_per_commit)]
        if manifest and not names:
            return store.latest()
        # Literal names reach the Parquet reader, which skips the rows of other exports.
        step = exports.where(F.col("_file").isin(names))
        documents = register_documents(prepare_register(rows.where(F.col("_file").isin(names))), within=["_file"])
        versions = write_scratch(documents.join(step, "_file"), "versions")
        # A document's bucket follows from its id here, so these buckets hold all earlier versions.
        stored = store.latest(store.buckets_of(versions)) if manifest else None
        known = versions if stored is None else versions.unionByName(stored_versions(stored))
        part = f"applied/{uuid.uuid4().hex}"
        step.select("_file").write.parquet(f"{store.root}/{part}")
        table = replay_loads(known, "doc_sig", spec.MERGE_MODES["parc"]).drop("_file")
        store.commit(table, touched=versions if manifest else None, note=" ".join([*ledger, part]))
