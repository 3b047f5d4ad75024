"""Running the seven feed loads together, and the scheduled load of the newest exports."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.operators.merge import Merged
from fleetloom.plans.feeds import DEFAULT_LOAD_TIME, feed_batch, merge_feed, stored_work_orders_as_documents
from fleetloom.plans.vehicle_feeds import contract_load
from fleetloom.session import read_table
from fleetloom.sinks.load import run_load
from fleetloom.sources.listing import latest_export
from fleetloom.spec import FEED_TABLES, FEEDS
from fleetloom.streaming.common import state_root

log = logging.getLogger(__name__)


def stored_table(spark: SparkSession, base_dir: str, feed: str) -> DataFrame | None:
    """The stored table a feed merges into; feeds without one start from an empty store."""
    if feed == "ds":
        return stored_work_orders_as_documents(read_table(spark, base_dir, "stored_work_orders"))
    if feed == "cp":
        return read_table(spark, base_dir, "stored_contracts")
    return None


def feed_load(spark: SparkSession, base_dir: str, feed: str, rows: DataFrame, now: datetime) -> Merged:
    """One feed's merge of the given sheet rows into its stored table."""
    return merge_rows(feed, rows, stored_table(spark, base_dir, feed), now)


def merge_rows(feed: str, rows: DataFrame, stored: DataFrame | None, now: datetime) -> Merged:
    """One feed's merge of sheet rows into a stored table."""
    if feed == "cp":
        return contract_load(rows, stored, now)
    return merge_feed(feed, feed_batch(feed, rows), stored, now)


def all_feed_loads(spark: SparkSession, base_dir: str, now: datetime = DEFAULT_LOAD_TIME, feeds: list[str] | None = None) -> dict[str, Merged]:
    """The merges of the given feeds (all by default) over their whole sheet tables, sharing one ``now``."""
    return {f: feed_load(spark, base_dir, f, read_table(spark, base_dir, FEED_TABLES[f]), now) for f in feeds or FEEDS}


def load_all_feeds(spark: SparkSession, base_dir: str, now: datetime = DEFAULT_LOAD_TIME, store_dir: str | None = None) -> DataFrame:
    """Load all seven feeds into their stored tables; inserted, updated and skipped counts of each.

    A feed that fails does not keep the others from loading; the error that follows names
    each failed feed and its reason.
    """
    root, reports, failures = state_root(spark, store_dir, "loads"), [], []

    def load(feed: str) -> tuple[str, int, int, int]:
        rows = read_table(spark, base_dir, FEED_TABLES[feed])
        report = run_load(spark, feed, partial(merge_rows, feed, rows, now=now), stored_table(spark, base_dir, feed), root)
        return feed, report.inserted, report.updated, report.skipped

    # Side by side: the last tasks of one feed, such as those of its largest orders, leave cores free for the others.
    with ThreadPoolExecutor(len(FEEDS)) as pool:
        loads = {feed: pool.submit(inheritable_thread_target(spark)(partial(load, feed))) for feed in FEEDS}
    for feed, done in loads.items():
        try:
            reports.append(done.result())
        except (PySparkException, Py4JJavaError) as error:
            failures.append(f"{feed}: {str(error).splitlines()[0]}")
    if failures:
        raise RuntimeError("feeds that failed to load: " + "; ".join(failures))
    return spark.createDataFrame(reports, "feed string, inserted bigint, updated bigint, skipped bigint")


def load_latest_exports(spark: SparkSession, base_dir: str, now: datetime = DEFAULT_LOAD_TIME, store_dir: str | None = None) -> DataFrame:
    """Load each feed from its newest eligible export only, into its stored table; the counts of each load.

    The winners (at most one per feed) are resolved on the listing first and brought to
    the driver, so each sheet scan carries a literal ``_file`` filter that reaches the
    Parquet reader and skips row groups of other exports. A feed whose export is empty fails and
    writes nothing; one without an eligible export is named in the log.
    """
    root = state_root(spark, store_dir, "loads")
    winners = {w["feed"]: w for w in latest_export(read_table(spark, base_dir, "export_files")).collect()}
    reports = []
    for feed in FEEDS:
        if feed not in winners:
            log.error("%s: no eligible export is listed", feed)
            continue
        file_id = winners[feed]["file_id"]
        rows = read_table(spark, base_dir, FEED_TABLES[feed]).where(F.col("_file") == F.lit(file_id))
        n = rows.count()
        if winners[feed]["empty_winner"] or not n:
            log.error("%s: the newest export %s is empty", feed, file_id)
            reports.append((feed, file_id, n, 0, 0, 0, True))
            continue
        report = run_load(spark, feed, partial(merge_rows, feed, rows, now=now), stored_table(spark, base_dir, feed), root)
        reports.append((feed, file_id, n, report.inserted, report.updated, report.skipped, False))
    return spark.createDataFrame(reports, "feed string, file_id string, batch_rows bigint, inserted bigint, updated bigint, skipped bigint, failed boolean")
