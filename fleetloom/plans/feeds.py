"""The seven feeds: from raw sheet rows to signed documents ready to merge.

Every builder takes the feed's sheet rows (any subset: one export, early exports, all
of them) and returns one row per document, so the same code serves first loads,
incremental loads, scheduled loads of the newest export and replays.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom import spec
from fleetloom.functions.dates import iso_text, normalize_date, utc_midnight
from fleetloom.functions.identity import canonical_plate, canonical_vin
from fleetloom.functions.numbers import coerce_numeric, python_float_text, unit_price, whole_number_text
from fleetloom.functions.signatures import json_object, json_text, sha256_json, signature
from fleetloom.functions.text import clean_text
from fleetloom.operators.conform import SHEET_ORDER, text_or_null
from fleetloom.operators.dedup import last_row_per_key, latest_per_key
from fleetloom.operators.merge import Merged, merge_documents, now_literal
from fleetloom.operators.nest import first_non_null, lines_as_text_arrays, ordered_sum, root_total, sorted_lines

# Load time used when a caller gives none, so that repeated runs are reproducible.
DEFAULT_LOAD_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _order() -> list[Column]:
    return [F.col(c) for c in SHEET_ORDER]


def _clean(df: DataFrame, name: str) -> Column:
    return clean_text(text_or_null(df, name)).alias(name)


def _date_text(df: DataFrame, name: str) -> Column:
    cell = F.col(name) if name in df.columns else F.lit(None).cast("struct<ts:timestamp,num:double,txt:string>")
    return iso_text(normalize_date(cell)).alias(name)


def _date(df: DataFrame, name: str) -> Column:
    cell = F.col(name) if name in df.columns else F.lit(None).cast("struct<ts:timestamp,num:double,txt:string>")
    return normalize_date(cell)


# ---------------------------------------------------------------- work orders (ds, fleet)

WORK_ORDER_DOC_COLUMNS = ["_id", "ds_no", "nds_ds", "vehicle_id", "imm_norm", "ww_norm", "date_event", "lines", "lines_sig"]


def prepare_work_orders(rows: DataFrame) -> DataFrame:
    """Cleaned work-order lines with ``imm_norm`` and the line date; nothing dropped."""
    texts = [f for f in spec.WORK_ORDER_LINE_FIELDS if f not in ("date_ds", "imm_norm", "ww_norm")]
    step = rows.select(*_order(), _date(rows, "date_ds").alias("_date"), *[_clean(rows, c) for c in texts])
    return step.select(
        *_order(),
        iso_text(F.col("_date")).alias("date_ds"),
        "_date",
        *texts,
        canonical_plate(F.col("imm")).alias("imm_norm"),
        F.lit(None).cast("string").alias("ww_norm"),
    )


def prepare_fleet_orders(rows: DataFrame) -> DataFrame:
    """Fleet lines in the work-order line shape, with the derived unit price."""
    qty = coerce_numeric(text_or_null(rows, "qte_ds"))
    amount = coerce_numeric(text_or_null(rows, "mt_ht_ds"))
    step = rows.select(
        *_order(),
        _date(rows, "date_ds").alias("_date"),
        _clean(rows, "description_ds"),
        _clean(rows, "designation_article_ds"),
        F.lit(None).cast("string").alias("fournisseur_ds"),
        _clean(rows, "imm"),
        _clean(rows, "km_ds"),
        _clean(rows, "nds_ds"),
        python_float_text(unit_price(amount, qty)).alias("prix_unitaire_ds_ds"),
        whole_number_text(qty).alias("qte_ds"),
        F.lit(None).cast("string").alias("entite_ds"),
        F.lit(None).cast("string").alias("technicien"),
        _clean(rows, "code_art"),
    )
    rest = [c for c in step.columns if c not in ("_file", "_row", "_date")]
    return step.select(
        *_order(),
        iso_text(F.col("_date")).alias("date_ds"),
        "_date",
        *rest,
        canonical_plate(F.col("imm")).alias("imm_norm"),
        F.lit(None).cast("string").alias("ww_norm"),
    )


def kept_work_order_lines(prepared: DataFrame) -> DataFrame:
    """Lines that can join a document: a vehicle and an order number."""
    return prepared.where(F.col("imm_norm").isNotNull() & F.col("nds_ds").isNotNull())


def work_order_line_struct() -> Column:
    return F.struct(*[F.col(f) for f in spec.WORK_ORDER_LINE_FIELDS])


def nest_work_order_lines(prepared: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per order number: sorted line structs, signature and document root fields.

    A single aggregate (one shuffle on ``nds_ds``) builds everything the document needs.
    """
    kept = kept_work_order_lines(prepared)
    lines = sorted_lines(work_order_line_struct(), [F.col(k) for k in spec.WORK_ORDER_SORT_KEYS], _order())
    first_plate = F.min(F.struct(*_order(), F.col("imm_norm")))["imm_norm"]
    docs = kept.groupBy(*within, "nds_ds").agg(
        lines.alias("_lines"),
        first_plate.alias("imm_norm"),
        F.max("_date").alias("_max_date"),
    )
    return docs.select(
        *within,
        "nds_ds",
        "_lines",
        sha256_json(json_text(F.col("_lines"))).alias("lines_sig"),
        "imm_norm",
        utc_midnight(F.col("_max_date")).alias("date_event"),
    )


def work_order_documents(prepared: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Batch documents of a work-order or fleet load, ``lines`` as arrays of texts."""
    nested = nest_work_order_lines(prepared, within)
    return nested.select(
        *within,
        F.col("nds_ds").alias("_id"),
        F.col("nds_ds").alias("ds_no"),
        "nds_ds",
        F.col("imm_norm").alias("vehicle_id"),
        "imm_norm",
        F.lit(None).cast("string").alias("ww_norm"),
        "date_event",
        lines_as_text_arrays(F.col("_lines"), spec.WORK_ORDER_LINE_FIELDS).alias("lines"),
        "lines_sig",
    )


def stored_work_orders_as_documents(stored: DataFrame) -> DataFrame:
    """Stored work orders with ``lines`` as arrays of the 14 texts in field order."""
    lines_type = dict(stored.dtypes).get("lines", "")
    lines = (
        lines_as_text_arrays(F.col("lines"), spec.WORK_ORDER_LINE_FIELDS)
        if lines_type.startswith("array<struct")
        else F.col("lines")
    )
    return stored.select(
        "_id", "ds_no", "nds_ds", "vehicle_id", "imm_norm", "ww_norm", "date_event", lines.alias("lines"), "lines_sig", "created_at", "updated_at"
    )


# ---------------------------------------------------------------- purchase orders (cb)

def prepare_purchase_orders(rows: DataFrame) -> DataFrame:
    """Cleaned purchase-order rows: text cleaned, dates as ISO text, numbers rendered."""
    numeric = set(spec.PURCHASE_NUMERIC_LINE_FIELDS) | set(spec.PURCHASE_NUMERIC_HEADER_FIELDS)
    dates = set(spec.PURCHASE_DATE_FIELDS)
    fields = [f for _, f in spec.HEADER_MAPS["cb"]]
    cols = []
    for f in fields:
        if f in dates:
            cols.append(_date_text(rows, f))
        elif f in numeric:
            cols.append(whole_number_text(coerce_numeric(text_or_null(rows, f))).alias(f))
        else:
            cols.append(_clean(rows, f))
    amount = coerce_numeric(text_or_null(rows, "amount_ht_cb")).alias("_amount")
    return rows.select(*_order(), *cols, amount).withColumn("imm_norm", canonical_plate(F.col("imm")))


def kept_purchase_rows(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("imm_norm").isNotNull() & F.col("num_bc").isNotNull())


def purchase_order_documents(prepared: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One document per order: first non-blank header values, totals, sorted signed lines."""
    kept = kept_purchase_rows(prepared)
    line = F.struct(*[F.col(f) for f in spec.PURCHASE_LINE_FIELDS])
    lines = sorted_lines(line, [F.col(k) for k in spec.PURCHASE_SORT_KEYS], _order())
    aggs = [first_non_null(F.col(f), _order()).alias(f) for f in spec.PURCHASE_HEADER_FIELDS]
    aggs += [
        first_non_null(F.col("total_ht_cb"), _order()).alias("_first_total"),
        ordered_sum(F.col("_amount"), _order()).alias("amount_ht_sum_cb"),
        lines.alias("_lines"),
    ]
    docs = kept.groupBy(*within, "num_bc").agg(*aggs)
    return docs.select(
        *within,
        F.col("num_bc").alias("_id"),
        "num_bc",
        *spec.PURCHASE_HEADER_FIELDS,
        root_total(F.col("_first_total"), F.col("amount_ht_sum_cb")).alias("total_ht_cb"),
        "amount_ht_sum_cb",
        lines_as_text_arrays(F.col("_lines"), spec.PURCHASE_LINE_FIELDS).alias("lines"),
        sha256_json(json_text(F.col("_lines"))).alias("doc_sig"),
    )


# ---------------------------------------------------------------- contracts (cp)

def prepare_contracts(rows: DataFrame) -> DataFrame:
    """Cleaned contract rows with canonical identifiers and the end date for ranking."""
    return rows.select(
        *_order(),
        *[_clean(rows, c) for c in ("imm", "vin", "ww", "client", "modele_long")],
        _date_text(rows, "date_debut_cp"),
        _date(rows, "date_fin_cp").alias("_fin"),
    ).select(
        "*",
        iso_text(F.col("_fin")).alias("date_fin_cp"),
        canonical_plate(F.col("imm")).alias("imm_norm"),
        canonical_vin(F.col("vin")).alias("vin_norm"),
        canonical_plate(F.col("ww")).alias("ww_norm"),
    )


def latest_contracts(prepared: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The contract with the latest end date per plate (plateless rows are one group)."""
    return latest_per_key(prepared, "imm_norm", F.col("_fin"), within=within).drop("_fin")


def contract_documents(latest: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Signed contract documents keyed by plate, else VIN, else temporary plate."""
    keyed = latest.withColumn("_id", F.coalesce("imm_norm", "vin_norm", "ww_norm"))
    one = last_row_per_key(keyed, "_id", within=within)
    sig = signature([(f, F.col(f)) for f in spec.CONTRACT_SIGNED_FIELDS])
    return one.select(
        *within, "_id", "imm", "vin", "ww", "client", "modele_long", "date_debut_cp", "date_fin_cp", "imm_norm", "vin_norm", "ww_norm", sig.alias("doc_sig")
    )


CONTRACT_STORE_COLUMNS = [
    "_id", "imm", "vin", "ww", "client", "modele_long", "date_debut_cp", "date_fin_cp", "imm_norm", "vin_norm", "ww_norm", "doc_sig",
]


# ---------------------------------------------------------------- vehicle register (parc)

REGISTER_TEXT = ["imm", "vin", "ww", "locataire_parc", "etat_vehicule", "modele", "client", "societe"]
REGISTER_STORE_COLUMNS = [
    "_id", "vehicle_id", "imm", "vin", "ww", "date_mec", "locataire_parc", "etat_vehicule", "modele", "client", "societe",
    "imm_norm", "vin_norm", "ww_norm", "doc_sig",
]


def prepare_register(rows: DataFrame) -> DataFrame:
    return rows.select(*_order(), *[_clean(rows, c) for c in REGISTER_TEXT], _date_text(rows, "date_mec")).select(
        "*",
        canonical_plate(F.col("imm")).alias("imm_norm"),
        canonical_vin(F.col("vin")).alias("vin_norm"),
        canonical_plate(F.col("ww")).alias("ww_norm"),
    )


def register_documents(prepared: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One signed document per identifiable vehicle; the last sheet row wins."""
    keyed = prepared.withColumn("_id", F.coalesce("imm_norm", "vin_norm", "ww_norm")).withColumn("vehicle_id", F.col("_id"))
    one = last_row_per_key(keyed, "_id", within=within)
    sig = signature([(f, F.col(f)) for f in spec.REGISTER_SIGNED_FIELDS])
    return one.select(*within, *REGISTER_STORE_COLUMNS[:-1], sig.alias("doc_sig"))


# ---------------------------------------------------------------- replacements (rl)

REPLACEMENT_STORE_COLUMNS = [
    "_id", "reference_rl", "date_rl", "imm", "date_debut_rl", "date_fin_rl", "nbr_jours_rl", "motif_rl", "imm_norm", "vehicle_id", "doc_sig",
]


def prepare_replacements(rows: DataFrame) -> DataFrame:
    return rows.select(
        *_order(),
        _clean(rows, "reference_rl"),
        _date_text(rows, "date_rl"),
        _clean(rows, "imm"),
        _date_text(rows, "date_debut_rl"),
        _date_text(rows, "date_fin_rl"),
        coerce_numeric(text_or_null(rows, "nbr_jours_rl")).alias("nbr_jours_rl"),
        _clean(rows, "motif_rl"),
    ).withColumn("imm_norm", canonical_plate(F.col("imm")))


def kept_replacements(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("reference_rl").isNotNull() & F.col("imm_norm").isNotNull())


def replacement_documents(prepared: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One signed document per rental reference; the last sheet row wins."""
    keyed = kept_replacements(prepared).withColumn("_id", F.col("reference_rl")).withColumn("vehicle_id", F.col("imm_norm"))
    one = last_row_per_key(keyed, "_id", within=within)
    types = dict(one.dtypes)
    from pyspark.sql.types import DoubleType, StringType

    sig = sha256_json(
        json_object([(f, F.col(f), DoubleType() if types[f] == "double" else StringType()) for f in spec.REPLACEMENT_SIGNED_FIELDS])
    )
    return one.select(*within, *REPLACEMENT_STORE_COLUMNS[:-1], sig.alias("doc_sig"))


# ---------------------------------------------------------------- claims (sin)

CLAIM_TEXT = [
    "ref_sin", "imm", "interlocuteur_client", "tel_client", "conducteur", "tel_conducteur", "documents_de_bases",
    "lieu_accident", "statut_declaration", "statut_sinistre", "epave",
]
CLAIM_STORE_COLUMNS = [
    "_id", "vehicle_id", "ref_sin", "date_sin", "imm", "interlocuteur_client", "tel_client", "conducteur", "tel_conducteur",
    "documents_de_bases", "lieu_accident", "statut_declaration", "date_declaration", "statut_sinistre", "epave", "imm_norm", "doc_sig",
]


def prepare_claims(rows: DataFrame) -> DataFrame:
    """Cleaned claims with both dates (as dates) and the plate."""
    return rows.select(
        *_order(),
        *[_clean(rows, c) for c in CLAIM_TEXT],
        _date(rows, "date_sin").alias("date_sin"),
        _date(rows, "date_declaration").alias("date_declaration"),
    ).withColumn("imm_norm", canonical_plate(F.col("imm")))


def latest_claims(prepared: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Latest claim per plate by declaration date, falling back to the accident date."""
    return latest_per_key(prepared, "imm_norm", F.coalesce(F.col("date_declaration"), F.col("date_sin")), within=within)


def claim_documents(latest: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One signed claim document per plate."""
    docs = latest.where(F.col("imm_norm").isNotNull()).select(
        *within,
        F.col("imm_norm").alias("_id"),
        F.col("imm_norm").alias("vehicle_id"),
        "ref_sin",
        iso_text(F.col("date_sin")).alias("date_sin"),
        *[c for c in CLAIM_TEXT if c != "ref_sin" and c not in ("statut_declaration", "statut_sinistre", "epave")],
        "statut_declaration",
        iso_text(F.col("date_declaration")).alias("date_declaration"),
        "statut_sinistre",
        "epave",
        "imm_norm",
    )
    sig = signature([(f, F.col(f)) for f in spec.CLAIM_SIGNED_FIELDS])
    return docs.select(*within, *CLAIM_STORE_COLUMNS[:-1], sig.alias("doc_sig"))


# ---------------------------------------------------------------- batches and merges per feed

def feed_batch(feed: str, rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The batch documents a feed builds from its sheet rows.

    With ``within=["_file"]`` every export is a batch of its own, and documents keep their ``_file``.
    """
    if feed == "ds":
        return work_order_documents(prepare_work_orders(rows), within)
    if feed == "fleet":
        return work_order_documents(prepare_fleet_orders(rows), within)
    if feed == "cb":
        return purchase_order_documents(prepare_purchase_orders(rows), within)
    if feed == "cp":
        return contract_documents(latest_contracts(prepare_contracts(rows), within), within)
    if feed == "parc":
        return register_documents(prepare_register(rows), within)
    if feed == "rl":
        return replacement_documents(prepare_replacements(rows), within)
    if feed == "sin":
        return claim_documents(latest_claims(prepare_claims(rows), within), within)
    raise ValueError(f"unknown feed {feed!r}")


def merge_feed(feed: str, batch: DataFrame, stored: DataFrame | None, now: datetime) -> Merged:
    """Merge a feed's batch into its stored table with the feed's merge mode."""
    columns = [c for c in batch.columns]
    return merge_documents(stored, batch, columns, spec.SIGNATURE_COLUMN[feed], now_literal(now), spec.MERGE_MODES[feed])
