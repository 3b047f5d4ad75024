"""Purchase-order jobs: header values, totals, documents and header-only changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom import spec
from fleetloom.functions.numbers import coerce_numeric
from fleetloom.operators.conform import SHEET_ORDER
from fleetloom.operators.nest import first_non_null, ordered_sum, root_total
from fleetloom.plans.feeds import DEFAULT_LOAD_TIME, kept_purchase_rows, merge_feed, prepare_purchase_orders, purchase_order_documents
from fleetloom.plans.vehicles import feed_documents
from fleetloom.session import read_table
from fleetloom.sinks.load import run_load


def _order():
    return [F.col(c) for c in SHEET_ORDER]


def _kept(spark: SparkSession, base_dir: str) -> DataFrame:
    return kept_purchase_rows(prepare_purchase_orders(read_table(spark, base_dir, "purchase_order_rows")))


def purchase_order_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order, each header field's first non-blank value in sheet order."""
    kept = _kept(spark, base_dir)
    return kept.groupBy("num_bc").agg(*[first_non_null(F.col(f), _order()).alias(f) for f in spec.PURCHASE_HEADER_FIELDS])


def purchase_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order, the sum of line amounts and the root total."""
    kept = _kept(spark, base_dir)
    agg = kept.groupBy("num_bc").agg(
        ordered_sum(F.col("_amount"), _order()).alias("amount_ht_sum_cb"),
        first_non_null(F.col("total_ht_cb"), _order()).alias("_first_total"),
    )
    return agg.select("num_bc", "amount_ht_sum_cb", root_total(F.col("_first_total"), F.col("amount_ht_sum_cb")).alias("total_ht_cb"))


def reconcile_purchase_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase order beside the repair order it names: vehicle, amounts and repair cost.

    ``state`` is ``unlinked`` without a named order, ``missing`` when no stored or loaded
    order has that number, ``other_vehicle`` when the plates differ, else ``matched``.
    """
    orders = _kept(spark, base_dir).groupBy("num_bc").agg(
        first_non_null(F.col("ds_cb"), _order()).alias("ds_no"),
        first_non_null(F.col("imm_norm"), _order()).alias("imm_norm"),
        ordered_sum(F.col("_amount"), _order()).alias("ordered"),
        coerce_numeric(first_non_null(F.col("invoice_total_cb"), _order())).alias("invoiced"),
    )
    qty, price = (spec.WORK_ORDER_LINE_FIELDS.index(f) for f in ("qte_ds", "prix_unitaire_ds_ds"))
    costs = F.transform("lines", lambda line: coerce_numeric(line[qty]) * coerce_numeric(line[price]))
    repairs = feed_documents(spark, base_dir, ["ds"])["ds"].select(
        F.col("_id").alias("ds_no"),
        F.col("imm_norm").alias("repaired"),
        F.coalesce(F.aggregate(costs, F.lit(0.0), lambda total, cost: total + F.coalesce(cost, F.lit(0.0))), F.lit(0.0)).alias("repair_cost"),
    )
    state = (
        F.when(F.col("ds_no").isNull(), "unlinked")
        .when(F.col("repair_cost").isNull(), "missing")
        .when(F.col("repaired").isNull() | (F.col("repaired") != F.col("imm_norm")), "other_vehicle")
        .otherwise("matched")
    )
    return orders.join(repairs, "ds_no", "left").select("num_bc", "ds_no", state.alias("state"), "ordered", "invoiced", "repair_cost")


LOAD_COLUMNS = [
    "_id", "num_bc", "imm_norm", "supplier_cb", "city_cb", "date_cb", "total_ht_cb", "amount_ht_sum_cb", "received_cb",
    "invoice_no_cb", "lines", "doc_sig", "created_at", "updated_at",
]


def load_purchase_orders(spark: SparkSession, base_dir: str, now: datetime = DEFAULT_LOAD_TIME, store_dir: str | None = None) -> DataFrame:
    """Load the purchase-order export, one nested document per order; returns the stored table."""
    batch = purchase_order_documents(prepare_purchase_orders(read_table(spark, base_dir, "purchase_order_rows")))
    return run_load(spark, "cb", lambda stored: merge_feed("cb", batch, stored, now), None, store_dir).table.select(*LOAD_COLUMNS)
