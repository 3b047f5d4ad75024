"""Approximate profiles: distinct vehicles, amount quantiles and hot plates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.identity import canonical_plate
from fleetloom.functions.numbers import coerce_numeric
from fleetloom.functions.text import clean_text
from fleetloom.session import read_table
from fleetloom.spec import FEED_TABLES

SHEET_TABLES = list(FEED_TABLES.values())


def approx_distinct_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct canonical plates per sheet table (HyperLogLog++, 1% rsd)."""
    frames = [
        read_table(spark, base_dir, t).agg(
            F.approx_count_distinct(canonical_plate(F.col("imm")), rsd=0.01).cast("double").alias("approx_plates")
        ).select(F.lit(t).alias("table_name"), "approx_plates")
        for t in SHEET_TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of fleet line amounts per article code."""
    rows = read_table(spark, base_dir, "fleet_order_rows")
    vals = rows.select(clean_text(F.col("code_art")).alias("code_art"), coerce_numeric(F.col("mt_ht_ds")).alias("amount"))
    vals = vals.where(F.col("code_art").isNotNull() & F.col("amount").isNotNull())
    return vals.groupBy("code_art").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("amount", 0.5, 10000).alias("p50"),
        F.percentile_approx("amount", 0.9, 10000).alias("p90"),
    )


def approx_hot_plates(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Plates holding at least ``min_share`` of all work-order rows.

    Counts are exact: a grouped count combines map-side, so even a plate holding a
    large share of the rows costs one partial count per task.
    """
    rows = read_table(spark, base_dir, "work_order_rows").select(canonical_plate(F.col("imm")).alias("imm_norm"))
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    per_plate = rows.where(F.col("imm_norm").isNotNull()).groupBy("imm_norm").agg(F.count(F.lit(1)).alias("_n"))
    shares = per_plate.crossJoin(total).select("imm_norm", (F.col("_n") / F.col("_total")).alias("approx_share"))
    return shares.where(F.col("approx_share") >= min_share)
