"""Jobs over the export listing and the workbook header rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetloom.session import read_table
from fleetloom.sources import headers, listing


def pick_latest_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each feed, the newest listed file that is an eligible export for it."""
    return listing.latest_export(read_table(spark, base_dir, "export_files"))


def ineligible_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed files that match a feed's name but cannot be loaded by it, with the reason."""
    return listing.ineligible_exports(read_table(spark, base_dir, "export_files"))


def map_sheet_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which header position supplies each field, per workbook and feed, and loadability."""
    return headers.map_sheet_headers(spark, read_table(spark, base_dir, "sheet_headers"), read_table(spark, base_dir, "export_files"))


def header_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header labels of feed workbooks that map to no field of their feeds."""
    return headers.header_drift(spark, read_table(spark, base_dir, "sheet_headers"), read_table(spark, base_dir, "export_files"))
