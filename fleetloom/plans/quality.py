"""Data-quality reports over the sheet rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.identity import canonical_plate, canonical_vin
from fleetloom.functions.text import clean_text
from fleetloom.session import read_table
from fleetloom.streaming.common import state_root


def _reason(feed: str, rows: DataFrame) -> F.Column:
    plate = canonical_plate(clean_text(F.col("imm")))
    if feed in ("ds", "fleet"):
        return F.when(plate.isNull(), "no_vehicle").when(clean_text(F.col("nds_ds")).isNull(), "no_key")
    if feed == "cb":
        return F.when(plate.isNull(), "no_vehicle").when(clean_text(F.col("num_bc")).isNull(), "no_key")
    if feed == "rl":
        return F.when(clean_text(F.col("reference_rl")).isNull(), "no_key").when(plate.isNull(), "no_vehicle")
    if feed == "parc":
        ids = F.coalesce(plate, canonical_vin(clean_text(F.col("vin"))), canonical_plate(clean_text(F.col("ww"))))
        return F.when(ids.isNull(), "no_key")
    if feed == "sin":
        return F.when(plate.isNull(), "no_vehicle")
    raise ValueError(feed)


REJECTING_FEEDS = {
    "ds": "work_order_rows",
    "fleet": "fleet_order_rows",
    "cb": "purchase_order_rows",
    "parc": "register_rows",
    "rl": "replacement_rows",
    "sin": "claim_rows",
}


def rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sheet row a feed load drops for lacking a vehicle or a document key."""
    frames = []
    for feed, table in REJECTING_FEEDS.items():
        rows = read_table(spark, base_dir, table)
        r = rows.select(F.lit(feed).alias("feed"), "_file", "_row", _reason(feed, rows).alias("reason"))
        frames.append(r.where(F.col("reason").isNotNull()))
    return reduce(lambda a, b: a.unionByName(b), frames)


def rejected_rows_report(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Rows dropped by the feed loads, with the reason (no_vehicle or no_key).

    They are written to the quarantine table in a new ``folder``, a part for each feed.
    """
    path = folder or f"{state_root(spark, None, 'quarantine')}/rows"
    rejected_rows(spark, base_dir).write.partitionBy("feed").parquet(path)
    return spark.read.schema("_file string, _row bigint, reason string, feed string").parquet(path).select("feed", "_file", "_row", "reason")
