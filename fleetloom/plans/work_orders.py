"""Work-order and fleet work-order jobs: nesting, change detection, loads and audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom import spec
from fleetloom.functions.signatures import json_text, sha256_json
from fleetloom.functions.text import clean_text
from fleetloom.operators.merge import changed_documents as write_set
from fleetloom.operators.merge import classify_changes as label_batch
from fleetloom.operators.merge import load_stats, signature_scan as stored_signatures
from fleetloom.plans.feeds import (
    DEFAULT_LOAD_TIME,
    kept_work_order_lines,
    merge_feed,
    nest_work_order_lines as nest_lines,
    prepare_fleet_orders,
    prepare_work_orders,
    stored_work_orders_as_documents,
    work_order_documents,
)
from fleetloom.operators.nest import lines_as_text_arrays
from fleetloom.session import read_table
from fleetloom.sinks.load import run_load


def work_order_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return work_order_documents(prepare_work_orders(read_table(spark, base_dir, "work_order_rows")))


def stored_work_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_work_orders_as_documents(read_table(spark, base_dir, "stored_work_orders"))


def nest_work_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sorted, signed array of text lines per work-order number."""
    nested = nest_lines(prepare_work_orders(read_table(spark, base_dir, "work_order_rows")))
    return nested.select("nds_ds", lines_as_text_arrays(F.col("_lines"), spec.WORK_ORDER_LINE_FIELDS).alias("lines"), "lines_sig")


def latest_event_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest valid line date of every fleet work order, at 00:00 UTC."""
    from fleetloom.functions.dates import utc_midnight

    kept = kept_work_order_lines(prepare_fleet_orders(read_table(spark, base_dir, "fleet_order_rows")))
    return kept.groupBy("nds_ds").agg(utc_midnight(F.max("_date")).alias("date_event"))


def signature_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored signatures of the work orders whose id occurs in the current batch."""
    batch = work_order_batch(spark, base_dir)
    return stored_signatures(read_table(spark, base_dir, "stored_work_orders"), batch, "lines_sig")


def classify_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each batch work order labelled insert, update or skip against the stored signature."""
    batch = work_order_batch(spark, base_dir).select("_id", "lines_sig")
    return label_batch(batch, read_table(spark, base_dir, "stored_work_orders"), "lines_sig").select("_id", "lines_sig", "label")


def changed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The write set of a work-order load: new or changed documents only."""
    batch = work_order_batch(spark, base_dir)
    return write_set(batch, read_table(spark, base_dir, "stored_work_orders"), "lines_sig").select(
        "_id", "vehicle_id", "date_event", "lines_sig"
    )


def dry_run_work_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts a work-order load would report, computed without writing anything."""
    batch = work_order_batch(spark, base_dir).select("_id", "lines_sig")
    return load_stats(label_batch(batch, read_table(spark, base_dir, "stored_work_orders"), "lines_sig"))


def load_work_orders(spark: SparkSession, base_dir: str, now: datetime = DEFAULT_LOAD_TIME, store_dir: str | None = None) -> DataFrame:
    """Load the export into the stored work orders; returns the stored table."""
    batch = work_order_batch(spark, base_dir)
    return run_load(spark, "ds", lambda stored: merge_feed("ds", batch, stored, now), stored_work_orders(spark, base_dir), store_dir).table


def load_fleet_orders(spark: SparkSession, base_dir: str, now: datetime = DEFAULT_LOAD_TIME, store_dir: str | None = None) -> DataFrame:
    """Load the fleet export into its stored table; returns that table."""
    batch = work_order_documents(prepare_fleet_orders(read_table(spark, base_dir, "fleet_order_rows")))
    return run_load(spark, "fleet", lambda stored: merge_feed("fleet", batch, stored, now), None, store_dir).table


def stale_stored_work_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored work orders whose number no row of any listed export has any more.

    Rows that a load would drop still count: the order is in the export. Nothing is deleted.
    """
    rows, files = read_table(spark, base_dir, "work_order_rows"), read_table(spark, base_dir, "export_files")
    listed = rows.join(files, rows["_file"] == files["file_id"], "left_semi").select(clean_text("nds_ds").alias("_id")).distinct()
    stale = read_table(spark, base_dir, "stored_work_orders").join(listed, "_id", "left_anti")
    return stale.select("_id", "imm_norm", "date_event", "updated_at", F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"))


def flatten_stored_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored work-order documents back to one row per line, with its position."""
    stored = read_table(spark, base_dir, "stored_work_orders")
    exploded = stored.select("_id", F.posexplode("lines").alias("position", "line"))
    return exploded.select("_id", F.col("position").cast("int"), *[F.col("line")[f].alias(f) for f in spec.WORK_ORDER_LINE_FIELDS])


def stored_signature_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored work orders whose signature differs from one recomputed from their lines."""
    stored = read_table(spark, base_dir, "stored_work_orders")
    computed = F.when(F.col("lines").isNotNull(), sha256_json(json_text(F.col("lines"))))
    audited = stored.select("_id", "lines_sig", computed.alias("computed_sig"))
    return audited.where(F.col("lines_sig").isNull() | ~F.col("lines_sig").eqNullSafe(F.col("computed_sig")))


def duplicate_lines_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that occur more than once within one work order.

    Grouped on (order, line) straight from the filtered rows, so no document has to be
    built or exploded; the partial aggregate absorbs repeated lines map-side.
    """
    kept = kept_work_order_lines(prepare_work_orders(read_table(spark, base_dir, "work_order_rows")))
    line = F.struct(*[F.col(f) for f in spec.WORK_ORDER_LINE_FIELDS])
    counted = kept.groupBy("nds_ds", line.alias("line")).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return counted.select("nds_ds", sha256_json(json_text(F.col("line"))).alias("line_sig"), F.col("copies").cast("bigint"))


def order_plate_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Work orders whose rows carry several canonical plates; the document keeps the first."""
    kept = kept_work_order_lines(prepare_work_orders(read_table(spark, base_dir, "work_order_rows")))
    per_plate = kept.groupBy("nds_ds", "imm_norm").agg(F.min(F.struct("_file", "_row")).alias("_first"))
    per_order = per_plate.groupBy("nds_ds").agg(
        F.count(F.lit(1)).alias("n_plates"),
        F.array_sort(F.collect_list("imm_norm")).alias("plates"),
        F.min(F.struct("_first", "imm_norm"))["imm_norm"].alias("kept_plate"),
    )
    return per_order.where("n_plates > 1").select("nds_ds", F.col("n_plates").cast("bigint"), "plates", "kept_plate")


def rerun_work_orders_noop(spark: SparkSession, base_dir: str, now1: datetime = DEFAULT_LOAD_TIME, now2: datetime | None = None) -> DataFrame:
    """Load the same export twice; the second load must skip everything and change nothing."""
    from datetime import timedelta

    now2 = now2 or now1 + timedelta(days=1)
    batch = work_order_batch(spark, base_dir)
    first = merge_feed("ds", batch, stored_work_orders(spark, base_dir), now1).table
    second = merge_feed("ds", batch, first, now2)
    stats = load_stats(second.labelled, "_label")
    cols = second.columns
    s1 = first.select(F.col("_id"), F.struct(*[F.col(c) for c in cols if c != "_id"]).alias("v1"))
    s2 = second.table.select(F.col("_id"), F.struct(*[F.col(c) for c in cols if c != "_id"]).alias("v2"))
    changed = s1.join(s2, "_id", "full_outer").agg(F.count_if(~F.col("v1").eqNullSafe(F.col("v2"))).alias("changed_rows"))
    docs = batch.agg(F.count(F.lit(1)).alias("batch_docs"))
    return docs.crossJoin(stats).crossJoin(changed).select(
        F.col("batch_docs").cast("bigint"), "inserted", "updated", "skipped", F.col("changed_rows").cast("bigint")
    )
