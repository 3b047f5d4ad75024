"""Streams, replays and vehicle views against plain versions of the same result."""

from datetime import timezone

import pytest
from pyspark.sql import functions as F
from fleetloom.plans import vehicle_feeds
from fleetloom.plans.feeds import DEFAULT_LOAD_TIME, feed_batch, merge_feed
from fleetloom.plans.loads import load_all_feeds
from fleetloom.plans.sheets import listed_times
from fleetloom.sinks.store import SnapshotStore
from fleetloom.streaming import common
from fleetloom.streaming.claims import stream_claims_latest
from fleetloom.streaming.register import stream_register_upsert
from fleetloom.streaming.work_order_stream import stream_work_orders


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_streams_equal_batches_also_after_a_restart(spark, sf0001, tmp_path):
    read = lambda name: spark.read.parquet(f"{sf0001}/{name}.parquet")
    orders = feed_batch("ds", read("work_order_rows"))
    orders = orders.select("_id", "vehicle_id", "date_event", "lines_sig", F.size("lines").alias("n_lines"))
    claims = feed_batch("sin", read("claim_rows")).select("_id", "ref_sin", "date_sin", "date_declaration", "doc_sig")
    for n in range(2):
        assert rows_of(stream_work_orders(spark, sf0001, f"{tmp_path}/orders").select(*orders.columns)) == rows_of(orders), n
        assert rows_of(stream_claims_latest(spark, sf0001, f"{tmp_path}/claims")) == rows_of(claims), n


@pytest.mark.parametrize("batch_bytes, batches", [(common.BATCH_BYTES, 1), (1, 4)])
def test_streams_over_many_files_lose_nothing(spark, sf0001, tmp_path, monkeypatch, batch_bytes, batches):
    monkeypatch.setattr(common, "BATCH_BYTES", batch_bytes)
    for name in ("work_order_rows", "claim_rows", "register_rows"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(4).write.parquet(f"{tmp_path}/{name}.parquet")
    for stream, store in ((stream_work_orders, "documents"), (stream_claims_latest, "store"), (stream_register_upsert, "store")):
        found, whole = (stream(spark, folder, f"{tmp_path}/{stream.__name__}-{n}").drop("created_at", "updated_at") for n, folder in enumerate((str(tmp_path), sf0001)))
        assert rows_of(found) == rows_of(whole)
        # Small files share a micro-batch; each writes one version.
        assert len(SnapshotStore(spark, f"{tmp_path}/{stream.__name__}-0/{store}").versions()) == batches


def test_resumed_contract_load_equals_a_whole_one(spark, sf0001):
    assert rows_of(vehicle_feeds.resume_contract_load(spark, sf0001)) == rows_of(vehicle_feeds.load_contracts(spark, sf0001))


def test_register_replay_equals_loads_one_by_one(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/register_rows.parquet")
    files = rows.select("_file").distinct().join(listed_times(spark, sf0001), "_file").orderBy("modified_time", "_file").collect()
    stored = None
    for file in files:
        merged = merge_feed("parc", feed_batch("parc", rows.where(F.col("_file") == file["_file"])), stored, file["modified_time"].astimezone(timezone.utc))
        stored = merged.table
    got = vehicle_feeds.replay_register_exports(spark, sf0001)
    # A replay without stops: an id's fields are those of its last export, its times those of the last change.
    assert rows_of(got.select(*stored.columns)) == rows_of(stored)


def test_stopped_replay_goes_on_after_its_last_commit(spark, sf0001, tmp_path, monkeypatch):
    root, whole = str(tmp_path), rows_of(vehicle_feeds.replay_register_exports(spark, sf0001))
    files = spark.read.parquet(f"{sf0001}/register_rows.parquet").select("_file").distinct().count()
    assert files > 1
    write = SnapshotStore._write_manifest

    def stop_at_second(store, version, manifest):
        if version == 1:
            raise OSError("stopped")
        write(store, version, manifest)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(SnapshotStore, "_write_manifest", stop_at_second)
        vehicle_feeds.replay_register_exports(spark, sf0001, root, exports_per_commit=1)
    store = SnapshotStore(spark, f"{root}/parc")
    assert store.versions() == [0]
    for _ in range(2):
        assert rows_of(vehicle_feeds.replay_register_exports(spark, sf0001, root, exports_per_commit=1)) == whole
        applied = spark.read.parquet(*[f"{root}/parc/{part}" for part in store.manifest()["note"].split()])
        assert applied.count() == applied.distinct().count() == files == len(store.versions())


def test_rows_of_other_columns_do_not_replace_a_store(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.commit(spark.sql("SELECT string(id) _id, 1 n FROM range(50)"))
    store.commit(spark.sql("SELECT 2 n, '7' _id"), touched=spark.sql("SELECT '7' _id"), append=True)
    assert store.latest().count() == 51
    other = spark.sql("SELECT '7' _id, 'x' n")
    with pytest.raises(ValueError):
        store.commit(other, touched=other)
    assert store.latest().count() == 51
