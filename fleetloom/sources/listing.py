"""Choosing exports from a folder listing.

A listing row is ``file_id, name, mime_type, modified_time, size_bytes``. A file
belongs to every feed whose name pattern it matches; it is eligible when its name ends
in ``.xlsx`` (any case) and its MIME type is the XLSX type or unknown. Each feed loads
its newest eligible file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.spec import FEED_PATTERNS, FEEDS, XLSX_MIME


def _pattern(feed: str) -> str:
    # Unicode-aware case folding, as the patterns contain accented letters.
    return "(?u)" + FEED_PATTERNS[feed]


def matched_feeds(name: Column) -> Column:
    """Array of the feeds whose file-name pattern matches ``name``."""
    return F.array_compact(F.array(*[F.when(name.rlike(_pattern(f)), F.lit(f)) for f in FEEDS]))


def file_feeds(listing: DataFrame) -> DataFrame:
    """One row per (file, feed) whose pattern matches the file name."""
    return listing.select("*", F.explode(matched_feeds(F.col("name"))).alias("feed"))


def ineligibility(listing_with_feed: DataFrame) -> Column:
    """Why a matching file cannot be loaded: extension, mime or empty; null when usable."""
    name, mime, size = F.col("name"), F.col("mime_type"), F.col("size_bytes")
    return (
        F.when(~F.lower(name).endswith(".xlsx"), F.lit("extension"))
        .when(mime.isNotNull() & (mime != XLSX_MIME), F.lit("mime"))
        .when(size == 0, F.lit("empty"))
    )


def eligible(name: Column, mime: Column) -> Column:
    return F.lower(name).endswith(".xlsx") & (mime.isNull() | (mime == XLSX_MIME))


def latest_export(listing: DataFrame) -> DataFrame:
    """Per feed, the newest eligible file (ties to the greater file id).

    ``empty_winner`` flags a winner of size 0, which the feed's load must refuse.
    """
    cands = file_feeds(listing).where(eligible(F.col("name"), F.col("mime_type")))
    best = cands.groupBy("feed").agg(F.max(F.struct("modified_time", "file_id", "name", "size_bytes")).alias("w"))
    return best.select(
        "feed",
        F.col("w.file_id").alias("file_id"),
        F.col("w.name").alias("name"),
        F.col("w.modified_time").alias("modified_time"),
        F.coalesce(F.col("w.size_bytes") == 0, F.lit(False)).alias("empty_winner"),
    )


def ineligible_exports(listing: DataFrame) -> DataFrame:
    """Files whose name matches a feed but which that feed cannot load, with the reason."""
    ff = file_feeds(listing)
    return ff.select("file_id", "feed", "name", ineligibility(ff).alias("reason")).where(F.col("reason").isNotNull())
