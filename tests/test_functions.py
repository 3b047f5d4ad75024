"""Column functions against hand-derived cases."""

from pyspark.sql import functions as F

from fleetloom.functions.dates import normalize_date
from fleetloom.functions.identity import canonical_plate, canonical_vin
from fleetloom.functions.numbers import coerce_numeric, python_float_text, unit_price, whole_number_text
from fleetloom.functions.signatures import json_text, sha256_json
from fleetloom.functions.text import clean_text, decode_escapes, normalize_label


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_decode_escapes(spark):
    got = _one(spark, ["a_x000D__x000A_b", "caf_x00E9_", "_x005F_x000A_", "_x12_", None, " \t ", "_xD83D__xDE00_", "_xD83D_z"], decode_escapes)
    assert got == ["a b", "café", "_x000A_", "_x12_", None, "", "\U0001F600", "z"]


def test_clean_text(spark):
    got = _one(spark, ["\ta ", "   ", None, " x  y\r\n", "\x1fz"], clean_text)
    assert got == ["a", None, None, "x y", "z"]


def test_clean_text_is_idempotent(spark):
    vals = ["  a  b ", " \tc_x000A_d ", "e"]
    once = _one(spark, vals, clean_text)
    twice = _one(spark, once, clean_text)
    assert once == twice


def test_plates_and_vins(spark):
    assert _one(spark, ["12345-A-6", "12345 أ 6", "--", "12345|a|6"], canonical_plate) == ["12345a6", "123456", None, "12345a6"]
    assert _one(spark, ["vf1-abc 123", "  "], canonical_vin) == ["VF1ABC123", None]


def test_normalize_date_serials(spark):
    df = spark.createDataFrame([(v,) for v in [45292.9, 36526.0, 49674.0, 0.0, 36525.0, 49675.0]], "n double")
    cell = F.struct(F.lit(None).cast("timestamp").alias("ts"), F.col("n").alias("num"), F.lit(None).cast("string").alias("txt"))
    got = [str(r[0]) if r[0] else None for r in df.select(normalize_date(cell)).collect()]
    assert got == ["2024-01-01", "2000-01-01", "2035-12-31", None, None, None]


def test_normalize_date_text(spark):
    texts = ["03/04/2024", "04/13/2024", "2024-03-04", "31/02/2024", "31/12/1999", " 21/12/2025 00:00", "18-10-24", "29 Feb 2024", "20241018", "N/A"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    cell = F.struct(F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("double").alias("num"), F.col("t").alias("txt"))
    got = [str(r[0]) if r[0] else None for r in df.select(normalize_date(cell)).collect()]
    assert got == ["2024-04-03", "2024-04-13", "2024-03-04", None, None, "2025-12-21", "2024-10-18", "2024-02-29", "2024-10-18", None]


def test_coerce_numeric(spark):
    got = _one(spark, ["12.5", "1e3", "1,5", "12d", "NaN", " 7 ", "1 200", ".5", "0x1p3", "inf"], coerce_numeric)
    assert got == [12.5, 1000.0, None, None, None, 7.0, None, 0.5, None, None]


def test_float_text_matches_python(spark):
    vals = [50.0, 100 / 3, 0.1 + 0.2, 1e-5, 1e16, 1.5e16, 12345678.9, 0.001, 0.0001, 2.5e-7, 123.0]
    got = _one(spark, vals, python_float_text, "double")
    assert got == [repr(v) for v in vals]


def test_number_texts_name_their_input_once(spark):
    for text in (python_float_text, whole_number_text):
        assert str(text(F.col("costly"))).count("costly") == 1


def test_whole_number_text(spark):
    assert _one(spark, [2.0, 0.0, 1.5, -3.0], whole_number_text, "double") == ["2", "0", "1.5", "-3"]


def test_unit_price(spark):
    df = spark.createDataFrame([(100.0, 2.0), (50.0, 0.0), (None, 2.0)], "a double, q double")
    got = [r[0] for r in df.select(python_float_text(unit_price(F.col("a"), F.col("q")))).collect()]
    assert got == ["50.0", None, None]


def test_normalize_label(spark):
    got = _one(spark, ["N°DS", "N° BC", "Qté", "Sous-nature article", None, "  Founisseur\t"], normalize_label)
    assert got == ["nds", "n bc", "qte", "sousnature article", "", "founisseur"]


def test_json_text_matches_python(spark):
    import hashlib
    import json

    # Made-up values exercising quotes, backslashes, control characters and accents.
    vals = ['a"b', "c\\d", "e\x01f\x1fg", "é ", None, "tab\there"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = df.select(sha256_json(json_text(F.struct(F.col("v").alias("k"), F.lit("x").alias("z"))))).collect()
    want = [hashlib.sha256(json.dumps({"k": v, "z": "x"}, ensure_ascii=False, separators=(",", ":")).encode()).hexdigest() for v in vals]
    assert [r[0] for r in got] == want
