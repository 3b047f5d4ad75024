"""Loads that write snapshots, and stores that may be replayed."""

import os
import threading
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fleetloom.plans import loads
from fleetloom.plans.feeds import DEFAULT_LOAD_TIME, kept_replacements, kept_work_order_lines, merge_feed, prepare_replacements, prepare_work_orders
from fleetloom.plans.loads import load_all_feeds, load_latest_exports
from fleetloom.plans.quality import rejected_rows_report
from fleetloom.plans.sheets import rows_before
from fleetloom.plans.vehicle_feeds import claim_batch, dedup_stats, export_claim_documents, incremental_claims_load, load_claims, load_contracts
from fleetloom.sinks.load import LoadReport, run_load
from fleetloom.sinks.store import SnapshotStore
from fleetloom.sources.listing import latest_export
from fleetloom.spec import FEED_TABLES, FEEDS

NOW = datetime(2025, 1, 2, tzinfo=timezone.utc)


def test_second_load_writes_nothing(spark, sf0001, tmp_path):
    first = {r.feed: r for r in load_all_feeds(spark, sf0001, NOW, str(tmp_path)).collect()}
    assert list(first) == FEEDS and all(r.inserted for r in first.values())
    second = {r.feed: r for r in load_all_feeds(spark, sf0001, NOW + timedelta(days=1), str(tmp_path)).collect()}
    for feed in FEEDS:
        assert (second[feed].inserted, second[feed].updated) == (0, 0), feed
        assert second[feed].skipped == first[feed].inserted + first[feed].updated + first[feed].skipped
        assert SnapshotStore(spark, f"{tmp_path}/{feed}").versions() == [0], feed


def test_feeds_load_side_by_side(spark, sf0001, tmp_path, monkeypatch):
    together = threading.Barrier(len(FEEDS), timeout=60)

    def load(spark, feed, *args):
        together.wait()
        return LoadReport(None, FEEDS.index(feed), 0, 0, True)

    monkeypatch.setattr(loads, "run_load", load)
    found = load_all_feeds(spark, sf0001, NOW, str(tmp_path)).collect()
    assert [(r.feed, r.inserted) for r in found] == [(f, n) for n, f in enumerate(FEEDS)]


def test_contract_load_returns_the_snapshot(spark, sf0001, tmp_path):
    table = load_contracts(spark, sf0001, NOW, str(tmp_path))
    assert sorted(table.collect()) == sorted(SnapshotStore(spark, f"{tmp_path}/cp").latest().collect())
    stored = spark.read.parquet(os.path.join(sf0001, "stored_contracts.parquet"))
    assert table.columns == stored.columns


def test_loads_count_their_deduplication(spark, sf0001, tmp_path, caplog):
    caplog.set_level("INFO", "fleetloom.sinks.load")
    load_contracts(spark, sf0001, NOW, str(tmp_path))
    load_claims(spark, sf0001, NOW, str(tmp_path))
    for row in dedup_stats(spark, sf0001).collect():
        assert f"{row.feed}: {row.total_rows} rows, {row.kept} kept and {row.dropped} dropped by deduplication" in caplog.messages


def test_latest_exports_are_loaded_alone(spark, sf0001, tmp_path):
    winners = {w.feed: w for w in latest_export(spark.read.parquet(f"{sf0001}/export_files.parquet")).collect()}
    got = load_latest_exports(spark, sf0001, NOW, str(tmp_path)).collect()
    assert {r.feed: r.file_id for r in got} == {f: w.file_id for f, w in winners.items()}
    for r in got:
        assert r.failed == (winners[r.feed].empty_winner or not r.batch_rows) and (not r.failed or not r.inserted + r.updated + r.skipped)
        assert SnapshotStore(spark, f"{tmp_path}/{r.feed}").versions() == ([0] if r.inserted + r.updated else [])


def test_incremental_load_writes_both_snapshots(spark, sf0001, tmp_path):
    cutoff = datetime(2020, 1, 1, tzinfo=timezone.utc)
    final = incremental_claims_load(spark, sf0001, cutoff, store_dir=str(tmp_path))
    store = SnapshotStore(spark, f"{tmp_path}/sin")
    assert store.versions() == [0, 1] and store.latest().count() == final.count()
    rows = spark.read.parquet(f"{sf0001}/claim_rows.parquet")
    first = merge_feed("sin", claim_batch(rows_before(spark, sf0001, rows, cutoff)), None, DEFAULT_LOAD_TIME).table
    expected = merge_feed("sin", claim_batch(rows), first, DEFAULT_LOAD_TIME + timedelta(days=1)).table.select(*final.columns)
    assert sorted(map(repr, final.collect())) == sorted(map(repr, expected.collect()))


def test_claims_and_rejected_rows_are_written(spark, sf0001, tmp_path):
    docs = export_claim_documents(spark, sf0001, f"{tmp_path}/json")
    assert sorted(r.value for r in spark.read.text(f"{tmp_path}/json").collect()) == sorted(r.doc_json for r in docs.collect())
    rejected = rejected_rows_report(spark, sf0001, f"{tmp_path}/rejected")
    assert spark.read.parquet(f"{tmp_path}/rejected").count() == rejected.count() > 0
    for feed, prepare, kept in (("ds", prepare_work_orders, kept_work_order_lines), ("rl", prepare_replacements, kept_replacements)):
        rows = spark.read.parquet(f"{sf0001}/{FEED_TABLES[feed]}.parquet")
        assert kept(prepare(rows)).count() + rejected.where(F.col("feed") == feed).count() == rows.count()


def test_failed_feed_is_named(spark, sf0001, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in os.listdir(sf0001):
        if name != "claim_rows.parquet":
            os.symlink(os.path.join(sf0001, name), tables / name)
    with pytest.raises(RuntimeError, match="failed to load: sin: "):
        load_all_feeds(spark, str(tables), NOW, str(tmp_path / "store"))
    assert SnapshotStore(spark, f"{tmp_path}/store/ds").versions() == [0]


def test_replayed_version_stays(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), ["_id"])
    store.commit(spark.createDataFrame([("a",)], "_id string"), 0)
    again = store.latest().unionByName(spark.createDataFrame([("b",)], "_id string"))
    assert store.commit(again, 0) == 0 and [r[0] for r in store.latest().collect()] == ["a"]
    assert store.commit(again, 1) == 1 and store.latest().count() == 2


def test_commit_writes_only_touched_buckets(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), ["plate"], buckets=8)
    rows = spark.range(400).selectExpr("concat('d', id) AS _id", "if(id % 7 = 0, null, concat('p', id % 50)) AS plate", "id AS n")
    store.commit(rows)
    old = store.manifest()["folders"]
    # One document moves from one plate to another.
    moved = rows.withColumn("plate", F.when(F.col("n") == 3, F.lit("p4")).otherwise(F.col("plate")))
    store.commit(moved, touched=spark.createDataFrame([("d3", "p3"), ("d3", "p4")], "_id string, plate string"))
    new = store.manifest()["folders"]
    assert len(old) == 8 and 1 <= sum(new[b] != old[b] for b in old) <= 2
    assert sorted(store.latest().collect(), key=str) == sorted(moved.collect(), key=str)
    found = store.lookup(["p4", "p9", "none"])
    assert len({f.split("store_bucket=")[1].split("/")[0] for f in found.inputFiles()}) <= 3 and len(found.inputFiles()) < len(store.latest().inputFiles())
    assert sorted(r.n for r in found.collect()) == sorted(r.n for r in moved.where("plate IN ('p4', 'p9')").collect())
    # A commit that stops before its manifest leaves the version before in force.
    moved.where("n < 5").write.parquet(f"{tmp_path}/data/stopped")
    assert SnapshotStore(spark, str(tmp_path), ["plate"]).latest().count() == 400 and store.versions() == [0, 1]


def test_one_changed_claim_writes_one_bucket(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/claim_rows.parquet")
    batch = claim_batch(rows).cache()
    one = batch.where("ref_sin IS NOT NULL").agg(F.min("_id")).first()[0]
    for n, docs in enumerate((batch, batch.withColumn("doc_sig", F.when(F.col("_id") == one, "new").otherwise(F.col("doc_sig"))))):
        report = run_load(spark, "sin", lambda stored: merge_feed("sin", docs, stored, NOW), None, str(tmp_path))
        assert (report.inserted, report.updated) == ((batch.count(), 0) if n == 0 else (0, 1))
    store = SnapshotStore(spark, f"{tmp_path}/sin")
    old, new = (store.manifest(v)["folders"] for v in (0, 1))
    assert sum(new[b] != old[b] for b in old) == 1 and store.latest().count() == batch.count()
