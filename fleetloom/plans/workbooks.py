"""Jobs over a folder of real workbooks: checks, sheet rows, and the load of the whole archive."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom import spec
from fleetloom.operators.replay import VERSION_COLUMNS, load_order, replay_loads, written_versions
from fleetloom.operators.scratch import write_scratch
from fleetloom.plans.feeds import feed_batch
from fleetloom.session import read_table
from fleetloom.sinks.store import SnapshotStore
from fleetloom.sources.headers import match_headers
from fleetloom.sources.listing import file_feeds, ineligibility
from fleetloom.sources.workbook import cell_mixed, cell_text, decode_workbooks
from fleetloom.streaming.common import state_root

log = logging.getLogger(__name__)


#: Packed workbooks that one task unpacks, in bytes; a Python worker may hold all of them at once.
TASK_BYTES = 2 << 20


def listed_workbooks(files: DataFrame) -> DataFrame:
    """One row per file and feed, with the ``problem`` that the listing shows already, if any."""
    sized = file_feeds(files.withColumn("size_bytes", F.coalesce(F.octet_length("content"), F.lit(0))))
    return sized.select("file_id", "feed", "name", "modified_time", "content", ineligibility(sized).alias("problem"))


def decoded_workbooks(files: DataFrame, feeds: list[str] = spec.FEEDS) -> DataFrame:
    """Header and data rows of every workbook of the feeds that the listing lets through, written once."""
    layout = F.create_map(*[F.lit(x) for feed in spec.FEEDS for x in (feed, spec.HEADER_ROWS[feed])])
    sheet = F.create_map(*[F.lit(x) for item in spec.SHEET_NAMES.items() for x in item])
    books = listed_workbooks(files).where(F.col("problem").isNull() & F.col("feed").isin(feeds))
    books = books.select("file_id", "feed", "content", layout[F.col("feed")].alias("header_row"), sheet[F.col("feed")].alias("sheet"))
    # Unpacking takes far more time than moving the packed files. With a number given, Spark does not join small partitions again.
    size = books.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES + 1)
    return write_scratch(decode_workbooks(books.repartition(tasks, "file_id", "feed")), "workbooks")


def _is_header() -> F.Column:
    rows = F.create_map(*[F.lit(x) for feed in spec.FEEDS for x in (feed, spec.HEADER_ROWS[feed])])
    return F.col("_row") == rows[F.col("feed")]


def sheet_rows(decoded: DataFrame) -> DataFrame:
    """The data rows: those below the header."""
    return decoded.where("problem IS NULL").where(~_is_header()).select("feed", "_file", "_row", "cells")


def scan_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every workbook's sheet rows as text cells, from the first column to the last with a header."""
    rows = sheet_rows(decoded_workbooks(read_table(spark, base_dir, "workbook_files")))
    return rows.select("feed", "_file", "_row", F.transform("cells", cell_text).alias("cells"))


def field_positions(spark: SparkSession, decoded: DataFrame) -> DataFrame:
    """Per file, feed and field, the column that supplies the field."""
    headers = decoded.where("problem IS NULL").where(_is_header())
    files = headers.select(F.col("_file").alias("file_id"), "feed")
    labels = headers.select(F.col("_file").alias("file_id"), "feed", F.posexplode(F.transform("cells", cell_text)).alias("position", "label"))
    return match_headers(spark, files, labels)


def workbook_problems(spark: SparkSession, files: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per file and feed, the first reason why the feed cannot load the file (null: it can), and the fields that it lacks."""
    fields = field_positions(spark, decoded).groupBy("file_id", "feed").agg(
        F.count("position").alias("matched"),
        F.array_sort(F.collect_list(F.when(F.col("required") & F.col("position").isNull(), F.col("field")))).alias("missing"),
    )
    broken = decoded.where("problem IS NOT NULL").select(F.col("_file").alias("file_id"), "feed", F.col("problem").alias("damage"))
    found = listed_workbooks(files).drop("content").join(broken, ["file_id", "feed"], "left").join(fields, ["file_id", "feed"], "left")
    problem = F.coalesce("problem", "damage", F.when(F.col("matched") == 0, "header").when(F.size("missing") > 0, "field"))
    return found.withColumn("problem", problem).select(
        "file_id", "feed", "name", "modified_time", "problem", F.when(F.col("problem") == "field", F.col("missing")).otherwise(F.array().cast("array<string>")).alias("missing_fields")
    )


def preflight_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which workbooks each feed can load, why it cannot load the others, and how many data rows each has."""
    files = read_table(spark, base_dir, "workbook_files")
    decoded = decoded_workbooks(files)
    counts = sheet_rows(decoded).groupBy(F.col("_file").alias("file_id"), "feed").agg(F.count("*").alias("rows"))
    found = workbook_problems(spark, files, decoded).join(counts, ["file_id", "feed"], "left")
    return found.select("file_id", "feed", "name", "problem", "missing_fields", F.coalesce("rows", F.lit(0)).cast("bigint").alias("data_rows"))


def feed_workbooks(feed: str, positions: DataFrame, loadable: DataFrame) -> DataFrame:
    """A feed's workbooks in the order of their loads; ``_at`` maps each field that they have to its column."""
    found = F.map_from_entries(F.collect_list(F.when(F.col("position").isNotNull(), F.struct("field", "position"))))
    columns = positions.where(F.col("feed") == feed).groupBy("file_id").agg(found.alias("_at"))
    books = loadable.where(F.col("feed") == feed).join(columns, "file_id")
    return load_order(books.select(F.col("file_id").alias("_file"), "modified_time", "_at"))


def feed_rows(feed: str, decoded: DataFrame, books: DataFrame) -> DataFrame:
    """A feed's sheet rows from its workbooks, in the form of its sheet table: one column for each field."""
    dates = spec.DATE_COLUMNS[spec.FEED_TABLES[feed]]
    rows = sheet_rows(decoded.where(F.col("feed") == feed)).join(books.select("_file", "_at"), "_file")
    cells = rows.select("_file", "_row", "_at", F.transform("cells", cell_text).alias("texts"), F.transform("cells", cell_mixed).alias("mixed"))
    return cells.select("_file", "_row", *[F.get("mixed" if f in dates else "texts", F.col("_at")[f]).alias(f) for _, f in spec.HEADER_MAPS[feed]])


def document_versions(feed: str, decoded: DataFrame, books: DataFrame) -> DataFrame:
    """The documents that each of the feed's workbooks holds."""
    return feed_batch(feed, feed_rows(feed, decoded, books), within=["_file"]).join(books.select(*VERSION_COLUMNS), "_file")


def load_workbook_archive(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load a folder of workbooks into empty stores, oldest first; what each stored document was last written by.

    The result equals loading workbook after workbook, each at its own time. It is computed at once: a
    document's versions are put in order, those with an unchanged signature fall away, and the others are
    folded as the feed merges them. Each feed's table goes to its store, and so does the list ``rejected`` of
    workbooks that no load can use. A workbook that changes no document leaves no trace in the stores.
    """
    root = state_root(spark, store_dir, "archive")
    files = read_table(spark, base_dir, "workbook_files")
    decoded = decoded_workbooks(files)
    positions = write_scratch(field_positions(spark, decoded), "positions")
    checked = write_scratch(workbook_problems(spark, files, decoded), "checked")
    rejected = checked.where("problem IS NOT NULL")
    SnapshotStore(spark, f"{root}/rejected").commit(rejected)
    loadable = checked.where("problem IS NULL")
    present = {r["feed"] for r in loadable.select("feed").distinct().collect()}
    reports = []
    for feed in spec.FEEDS:
        if feed not in present:
            log.warning("%s: no workbook can be loaded", feed)
        # Written first, as the store sorts its rows and would build the documents twice.
        versions = write_scratch(document_versions(feed, decoded, feed_workbooks(feed, positions, loadable)), f"{feed}-versions")
        sig = spec.SIGNATURE_COLUMN[feed]
        store = SnapshotStore(spark, f"{root}/{feed}", spec.LOOKUP_KEYS[feed])
        store.commit(replay_loads(versions, sig, spec.MERGE_MODES[feed]))
        reports.append(store.latest().select(F.lit(feed).alias("feed"), "_id", F.col(sig).alias("sig"), F.col("_file").alias("file_id"), "created_at", "updated_at"))
    return reduce(DataFrame.unionAll, reports)


def purchase_order_header_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose stored header is out of date, because a load skips an order whose lines are unchanged.

    Compares the version that was written last with the last one that any workbook holds, in the header
    fields that both workbooks have a column for.
    """
    files = read_table(spark, base_dir, "workbook_files")
    decoded = decoded_workbooks(files, ["cb"])
    loadable = workbook_problems(spark, files, decoded).where("problem IS NULL")
    books = write_scratch(feed_workbooks("cb", field_positions(spark, decoded), loadable), "books")
    present = books.select("_file", F.map_keys("_at").alias("_fields"))
    versions = write_scratch(document_versions("cb", decoded, books).join(present, "_file"), "versions")
    compared = [*spec.PURCHASE_HEADER_FIELDS, "total_ht_cb", "amount_ht_sum_cb"]
    source = {"imm_norm": "imm", "amount_ht_sum_cb": "amount_ht_cb"}
    header = F.struct("_fields", *compared)
    stored = written_versions(versions, "doc_sig").groupBy("_id").agg(F.max_by(header, "_seq").alias("stored"))
    last = versions.groupBy("_id").agg(F.max_by(header, "_seq").alias("last"), F.max_by("doc_sig", "_seq").alias("doc_sig"))

    def differs(field: str) -> F.Column:
        both = [F.array_contains(F.col(side)["_fields"], source.get(field, field)) for side in ("stored", "last")]
        return F.when(both[0] & both[1] & ~F.col("stored")[field].eqNullSafe(F.col("last")[field]), F.lit(field))

    changed = F.array_sort(F.array_compact(F.array(*map(differs, compared))))
    return stored.join(last, "_id").select("_id", "doc_sig", changed.alias("changed_fields")).where(F.size("changed_fields") > 0)
