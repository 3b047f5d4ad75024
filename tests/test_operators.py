"""Table operators on small hand-built tables, including odd rows."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from fleetloom.operators.dedup import latest_per_key, purge_stored_duplicates
from fleetloom.operators.merge import load_stats, merge_documents, now_literal
from fleetloom.operators.nest import first_non_null, ordered_sum, root_total, sorted_lines
from fleetloom.spec import MergeMode


def test_sorted_lines_text_order_and_ties(spark):
    df = spark.createDataFrame(
        [("o", "f", 1, "A", "2"), ("o", "f", 2, "A", "10"), ("o", "f", 3, "A", None), ("o", "f", 4, "A", "10")], "k string, _file string, _row long, code string, qty string"
    )
    line = F.struct("code", "qty", "_row")
    out = df.groupBy("k").agg(sorted_lines(line, [F.col("code"), F.col("qty")], [F.col("_file"), F.col("_row")]).alias("l")).collect()[0]["l"]
    assert [(x["qty"], x["_row"]) for x in out] == [(None, 3), ("10", 2), ("10", 4), ("2", 1)]


def test_first_non_null_and_totals(spark):
    df = spark.createDataFrame(
        [("o", "f", 1, None, 10.0, None), ("o", "f", 2, "X", 5.5, None), ("o", "f", 3, "Y", None, None), ("p", "f", 4, None, 5.0, None), ("p", "f", 5, None, -5.0, None)],
        "k string, _file string, _row long, v string, amount double, total string",
    )
    order = [F.col("_file"), F.col("_row")]
    out = {
        r["k"]: r
        for r in df.groupBy("k")
        .agg(first_non_null(F.col("v"), order).alias("v"), ordered_sum(F.col("amount"), order).alias("s"), first_non_null(F.col("total"), order).alias("t"))
        .select("k", "v", "s", root_total(F.col("t"), F.col("s")).alias("total"))
        .collect()
    }
    assert out["o"]["v"] == "X" and out["o"]["s"] == 15.5 and out["o"]["total"] == "15.5"
    assert out["p"]["v"] is None and out["p"]["total"] is None


def test_latest_per_key_nulls_and_ties(spark):
    df = spark.createDataFrame(
        [
            ("a", "2024-01-01", "f", 1),
            ("a", "2025-01-01", "f", 2),
            ("a", None, "f", 3),
            (None, "2024-05-01", "f", 4),
            (None, "2024-06-01", "f", 5),
            ("b", None, "f", 6),
            ("c", "2024-01-01", "f", 8),
            ("c", "2024-01-01", "f", 7),
        ],
        "k string, d string, _file string, _row long",
    )
    out = {r["k"]: r["_row"] for r in latest_per_key(df, "k", F.to_date("d")).collect()}
    assert out == {"a": 2, None: 5, "b": 6, "c": 7}


def test_purge_stored_duplicates(spark):
    df = spark.createDataFrame(
        [("a", "p", "2024-01-01"), ("b", "p", "2025-01-01"), ("c", None, None), ("d", "", None), ("e", "q", None), ("f", "q", None)],
        "_id string, imm_norm string, date_fin_cp string",
    )
    assert sorted(r["_id"] for r in purge_stored_duplicates(df).collect()) == ["a", "f"]


def test_merge_labels_and_patch(spark):
    now = datetime(2025, 1, 1, tzinfo=timezone.utc)
    old = datetime(2020, 1, 1)
    stored = spark.createDataFrame(
        [("a", "X", "s1", old, old), ("b", "X", "s2", old, old), ("c", "X", None, old, old), ("z", "X", "s9", old, old)],
        "_id string, client string, doc_sig string, created_at timestamp, updated_at timestamp",
    )
    batch = spark.createDataFrame([("a", "X", "s1"), ("b", None, "s3"), ("c", "Y", "s4"), ("d", "W", "s5")], "_id string, client string, doc_sig string")
    keep = merge_documents(stored, batch, ["_id", "client", "doc_sig"], "doc_sig", now_literal(now), MergeMode(reset_created=False, patch=False))
    labels = {r["_id"]: r["_label"] for r in keep.frame.collect()}
    assert labels == {"a": "skip", "b": "update", "c": "insert", "d": "insert", "z": None}
    rows = {r["_id"]: r for r in keep.table.collect()}
    assert rows["b"]["client"] is None and rows["c"]["created_at"] == old and rows["z"]["doc_sig"] == "s9"
    patched = merge_documents(stored, batch, ["_id", "client", "doc_sig"], "doc_sig", now_literal(now), MergeMode(reset_created=True, patch=True))
    rows = {r["_id"]: r for r in patched.table.collect()}
    assert rows["b"]["client"] == "X" and rows["b"]["doc_sig"] == "s3" and rows["b"]["created_at"] != old
    stats = load_stats(keep.labelled, "_label").collect()[0]
    assert (stats["inserted"], stats["updated"], stats["skipped"]) == (2, 1, 1)


def test_number_within_key_matches_window(spark):
    from pyspark.sql import Window

    from fleetloom.operators.sequence import number_within_key

    # A hot key holding most rows, a few small keys, and a null key.
    rows = [("hot", i % 37, f"id{i}") for i in range(3000)] + [(f"k{i % 5}", i, f"j{i}") for i in range(40)] + [(None, 1, "n1"), (None, 0, "n2")]
    df = spark.createDataFrame(rows, "k string, d int, _id string").repartition(6)
    order = [F.col("d").asc_nulls_last(), F.col("_id")]
    got = {r["_id"]: r["seq"] for r in number_within_key(df, "k", order).collect()}
    w = Window.partitionBy("k").orderBy(*order)
    want = {r["_id"]: r["seq"] for r in df.select("_id", F.row_number().over(w).alias("seq")).collect()}
    assert got == want
