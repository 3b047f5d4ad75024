"""Feed documents end to end on small built tables and on the smallest data set."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from fleetloom import spec
from fleetloom.plans import feeds, loads, work_orders
from fleetloom.plans.vehicle_feeds import contract_load as loads_contract_load

CELL = "struct<ts:timestamp,num:double,txt:string>"
FLEET_SCHEMA = (
    f"_file string, _row long, date_ds {CELL}, nds_ds string, code_art string, designation_article_ds string, qte_ds string, "
    "mt_ht_ds string, imm string, km_ds string, description_ds string"
)


def _cell(txt=None, num=None):
    return (None, num, txt)


def test_whole_fleet_load(spark):
    # Four made-up fleet lines: two of order DS-1, one without a plate, one without a key.
    rows = spark.createDataFrame(
        [
            ("f", 3, _cell("03/04/2024"), "DS-1", "B2", "Filtre_x000A_à huile", "2", "100", "12345-A-6", "15000", "Vidange"),
            ("f", 4, _cell(num=45386.0), "DS-1", "A1", "Huile", "0", "50", "12345 a 6", "15000", None),
            ("f", 5, _cell("05/04/2024"), "DS-2", "C3", "Pneu", "1", "80", "--", "20000", None),
            ("f", 6, _cell("05/04/2024"), None, "C3", "Pneu", "1", "80", "777-B-1", "20000", None),
        ],
        FLEET_SCHEMA,
    )
    docs = feeds.work_order_documents(feeds.prepare_fleet_orders(rows)).collect()
    assert len(docs) == 1
    d = docs[0]
    assert d["_id"] == "DS-1" and d["vehicle_id"] == "12345a6"
    assert d["date_event"].replace(tzinfo=timezone.utc) == datetime(2024, 4, 4, tzinfo=timezone.utc)
    assert d["lines"][0] == ["2024-04-04", None, "Huile", None, "12345 a 6", "15000", "DS-1", None, "0", None, None, "A1", "12345a6", None]
    assert d["lines"][1][2] == "Filtre à huile" and d["lines"][1][7] == "50.0" and d["lines"][1][8] == "2"
    assert d["lines_sig"] == "ea807dd460cae0ec2d1490ef2e844f2228074af5ab1bb167c22ead39ed6cb180"


def test_signature_ignores_row_order_and_partitioning(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/work_order_rows.parquet")
    a = {r["_id"]: r["lines_sig"] for r in feeds.work_order_documents(feeds.prepare_work_orders(rows)).collect()}
    shuffled = rows.repartition(7, F.rand(seed=3))
    b = {r["_id"]: r["lines_sig"] for r in feeds.work_order_documents(feeds.prepare_work_orders(shuffled)).collect()}
    assert a == b


def test_load_counts_add_up(spark, sf0001):
    out = {r["feed"]: r for r in loads.load_all_feeds(spark, sf0001).collect()}
    assert set(out) == set(spec.FEEDS)
    for feed in spec.FEEDS:
        rows = spark.read.parquet(f"{sf0001}/{spec.FEED_TABLES[feed]}.parquet")
        n = (loads_contract_load(rows, spark.read.parquet(f"{sf0001}/stored_contracts.parquet"), feeds.DEFAULT_LOAD_TIME).labelled.count()
             if feed == "cp" else feeds.feed_batch(feed, rows).count())
        r = out[feed]
        assert r["inserted"] + r["updated"] + r["skipped"] == n


def test_rerun_is_noop(spark, sf0001):
    r = work_orders.rerun_work_orders_noop(spark, sf0001).collect()[0]
    assert r["inserted"] == 0 and r["updated"] == 0 and r["skipped"] == r["batch_docs"] and r["changed_rows"] == 0


def test_ids_unique_and_lines_roundtrip(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/work_order_rows.parquet")
    prepared = feeds.prepare_work_orders(rows)
    docs = feeds.work_order_documents(prepared)
    assert docs.count() == docs.select("_id").distinct().count()
    exploded = docs.select(F.explode("lines").alias("l")).count()
    assert exploded == feeds.kept_work_order_lines(prepared).count()
