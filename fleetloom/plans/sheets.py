"""Selecting sheet rows by the export they came from."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.session import read_table


def listed_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(_file, modified_time)`` of every listed export."""
    return read_table(spark, base_dir, "export_files").select(F.col("file_id").alias("_file"), "modified_time")


def rows_before(spark: SparkSession, base_dir: str, rows: DataFrame, cutoff: datetime | None = None) -> DataFrame:
    """Rows whose export was modified before ``cutoff``.

    Without a cutoff, the median modification time of the files the rows come from is
    used, so that roughly half of the exports form the earlier state. The listing is
    one row per file and is joined by key, never collected with the rows.
    """
    times = listed_times(spark, base_dir)
    if cutoff is None:
        files = rows.select("_file").distinct().join(times, "_file")
        cut = files.agg(F.percentile_approx("modified_time", 0.5).alias("_cut"))
        return rows.join(times, "_file").crossJoin(cut).where(F.col("modified_time") < F.col("_cut")).drop("modified_time", "_cut")
    from fleetloom.operators.merge import now_literal

    return rows.join(times, "_file").where(F.col("modified_time") < now_literal(cutoff)).drop("modified_time")
