"""Matching workbook header rows to each feed's header map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.text import normalize_label
from fleetloom.sources.listing import file_feeds
from fleetloom.spec import HEADER_MAPS, REQUIRED_FIELDS


def header_map_table(spark: SparkSession) -> DataFrame:
    """The header maps as a table: feed, field, map order, required flag, folded label.

    About a hundred rows, fixed by the feed definitions, so it is broadcast freely.
    """
    rows = [
        (feed, field, i, field in REQUIRED_FIELDS[feed], label)
        for feed, pairs in HEADER_MAPS.items()
        for i, (label, field) in enumerate(pairs)
    ]
    df = spark.createDataFrame(rows, "feed string, field string, map_order int, required boolean, map_label string")
    return df.withColumn("map_norm", normalize_label(F.col("map_label")))


def folded_headers(headers: DataFrame) -> DataFrame:
    """Header cells, one per (file, position), with their folded label."""
    return headers.dropDuplicates(["file_id", "position"]).select(
        "file_id", "position", "label", normalize_label(F.col("label")).alias("norm_label")
    )


def match_headers(spark: SparkSession, files: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file, feed and field of that feed: the header position that supplies it, and its label.

    ``files`` has ``file_id`` and ``feed``, ``headers`` also ``position`` and ``label``. When several
    positions fold to the field's label the greatest wins; without one, position and label are null.
    """
    maps = F.broadcast(header_map_table(spark))
    hits = headers.withColumn("map_norm", normalize_label(F.col("label"))).join(maps.select("feed", "field", "map_norm"), ["feed", "map_norm"])
    best = hits.groupBy("file_id", "feed", "field").agg(F.max(F.struct("position", "label")).alias("b"))
    slots = files.select("file_id", "feed").join(maps, "feed")
    return slots.join(best, ["file_id", "feed", "field"], "left").select(
        "file_id", "feed", "field", "required", F.col("b.position").cast("int").alias("position"), F.col("b.label").alias("label")
    )


def map_sheet_headers(spark: SparkSession, headers: DataFrame, listing: DataFrame) -> DataFrame:
    """Per workbook, feed and field: the header position that supplies the field.

    A workbook is loadable for a feed when at least one field matched and no required
    field is missing.
    """
    files = file_feeds(listing).select("file_id", "feed")
    resolved = match_headers(spark, files, headers.dropDuplicates(["file_id", "position"]).join(files, "file_id"))
    per_file = resolved.groupBy("file_id", "feed").agg(
        F.count("position").alias("matched_fields"),
        F.count_if(F.col("required") & F.col("position").isNull()).alias("missing_required"),
    )
    load_ok = (F.col("matched_fields") > 0) & (F.col("missing_required") == 0)
    return resolved.join(per_file, ["file_id", "feed"]).select("file_id", "feed", "field", "position", "label", "matched_fields", load_ok.alias("load_ok"))


def header_drift(spark: SparkSession, headers: DataFrame, listing: DataFrame) -> DataFrame:
    """Header labels of feed workbooks that match no field of any of the file's feeds."""
    maps = F.broadcast(header_map_table(spark).select("feed", F.col("map_norm").alias("norm_label")).distinct())
    files = file_feeds(listing).select("file_id", "feed")
    hdr = folded_headers(headers).join(files.select("file_id").distinct(), "file_id", "left_semi")
    matched = hdr.join(files, "file_id").join(maps, ["feed", "norm_label"], "left_semi").select("file_id", "position").distinct()
    return hdr.join(matched, ["file_id", "position"], "left_anti").select("file_id", "position", "label", "norm_label")
