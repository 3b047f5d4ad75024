"""Stored work orders that no export has any more."""

from fleetloom.plans.work_orders import stale_stored_work_orders


def test_stale_orders(spark, tmp_path):
    tables = {
        "work_order_rows": ([("f1", " A1 "), ("f1", None), ("gone", "B2"), ("f1", "c3")], "_file string, nds_ds string"),
        "export_files": ([("f1",), ("f2",)], "file_id string"),
        "stored_work_orders": ([(i, "1-A-1", None, None, lines) for i, lines in (("A1", ["x"]), ("B2", ["x", "y"]), ("C3", None))], "_id string, imm_norm string, date_event timestamp, updated_at timestamp, lines array<string>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = stale_stored_work_orders(spark, str(tmp_path)).collect()
    assert {(r["_id"], r.n_lines) for r in found} == {("B2", 2), ("C3", 0)}
