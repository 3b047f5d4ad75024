"""Workbooks: cells of made-up files, checks before a load, and the archive against loads one by one."""

import io
import os
import zipfile
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetloom import spec
from fleetloom.plans import workbooks
from fleetloom.plans.feeds import feed_batch, merge_feed
from fleetloom.sinks.store import SnapshotStore
from fleetloom.spec import XLSX_MIME

FILES = "file_id string, name string, mime_type string, modified_time timestamp, content binary"
MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
STYLES = f"""<styleSheet {MAIN}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/><numFmt numFmtId="165" formatCode="[Red]0.00&quot; dhs&quot;"/>
<numFmt numFmtId="166" formatCode="_-* #,##0.00\\ _d_h_-"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/></cellXfs></styleSheet>"""


def text(ref, value):
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'


def workbook(rows, sheets=("Export",), shared="", drop=()):
    """A workbook whose last sheet has the given rows; the others are empty."""
    parts = {
        "xl/workbook.xml": f"<workbook {MAIN}><sheets>" + "".join(f'<sheet name="{n}" sheetId="{i}" r:id="r{i}"/>' for i, n in enumerate(sheets)) + "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        + "".join(f'<Relationship Id="r{i}" Target="{"/xl/" if i else ""}worksheets/s{i}.xml"/>' for i in range(len(sheets))) + "</Relationships>",
        "xl/styles.xml": STYLES,
        "xl/sharedStrings.xml": f"<sst {MAIN}>{shared}</sst>",
    }
    for i in range(len(sheets)):
        parts[f"xl/worksheets/s{i}.xml"] = f"<worksheet {MAIN}><sheetData>{rows if i == len(sheets) - 1 else ''}</sheetData></worksheet>"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, part in parts.items():
            if name not in drop:
                zf.writestr(name, part)
    return out.getvalue()


def header(row, labels):
    return f'<row r="{row}">' + "".join(text(f"{chr(65 + i)}{row}", label) for i, label in enumerate(labels)) + "</row>"


def tables(spark, folder, files):
    """A folder with a table of workbooks: ``(name, mime type, content)`` each, a day apart."""
    rows = [(f"f{i}", name, mime, datetime(2025, 1, 1 + i, tzinfo=timezone.utc), content) for i, (name, mime, content) in enumerate(files)]
    spark.createDataFrame(rows, FILES).write.parquet(f"{folder}/workbook_files.parquet")
    return str(folder)


def test_cells(spark, tmp_path):
    shared = "<si><t xml:space='preserve'> a_x000D_ </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>no</t></rPh></si>"
    rows = f"""<row r="1">{text("A1", "banner")}</row>{header(2, ["a", "b", "c", "", "e", "N/A"])}
<row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3" t="s"><v>1</v></c><c r="C3" s="1"><v>45292</v></c><c r="E3" s="2"><v>45292.5000058</v></c></row>
<row r="4"><c r="A4" s="3"><v>12.50</v></c><c r="B4" s="4"><v>3</v></c><c r="C4"><v>1E-7</v></c><c r="D4" t="b"><v>1</v></c><c r="E4" t="b"><v>0</v></c></row>
<row r="5"><c r="A5" t="e"><v>#REF!</v></c>{text("B5", "NULL")}<c r="F5"><v>9</v></c></row><row r="7"><c t="str"><f>T(1)</f><v>saved</v></c><c/><c t="str"><v></v></c></row>
<row><c><v>1.0</v></c></row>"""
    base = tables(spark, tmp_path, [("x DS.xlsx", None, workbook(rows, shared=shared)), ("SIN.xlsx", None, workbook(header(8, ["a"]) + "<row><c><v>7</v></c></row>", ["One", "Mission Sinistre"]))])
    got = {(r.feed, r["_file"], r["_row"]): r.cells for r in workbooks.scan_workbooks(spark, base).collect()}
    assert got == {
        ("ds", "f0", 3): [" a_x000D_ ", "rich", "2024-01-01 00:00:00", None, "2024-01-01 12:00:01"],
        ("ds", "f0", 4): ["12.5", "3", "1e-07", "True", "False"],
        ("ds", "f0", 7): ["saved", None, None, None, None],
        ("ds", "f0", 8): ["1", None, None, None, None],
        ("sin", "f1", 9): ["7"],
    }


def test_every_problem_is_named(spark, tmp_path):
    good = workbook(header(2, ["N°DS", " DATE  ds", "immatriculation"]) + f'<row r="3">{text("A3", "1")}</row>')
    damaged = bytearray(good)
    damaged[len(good) // 3] ^= 255
    files = [
        ("DS ok.XLSX", XLSX_MIME, good), ("DS.xls", None, good), ("DS b.xlsx", "text/csv", good), ("DS c.xlsx", None, b""), ("DS d.xlsx", None, None),
        ("DS e.xlsx", None, b"<html></html>"), ("DS f.xlsx", None, good[:-60]), ("DS g.xlsx", None, bytes(damaged)), ("DS h.xlsx", None, workbook("<row>")),
        ("DS i.xlsx", None, workbook("", drop=["xl/workbook.xml"])), ("SIN.xlsx", None, good), ("DS j.xlsx", None, workbook(header(2, ["what"]) + f'<row r="5">{text("A5", "1")}</row>')),
        ("DS k.xlsx", None, workbook("")), ("BC DS.xlsx", None, good), ("other.xlsx", None, good),
    ]
    got = {(r.name, r.feed): (r.problem, r.missing_fields, r.data_rows) for r in workbooks.preflight_workbooks(spark, tables(spark, tmp_path, files)).collect()}
    assert got == {
        ("DS ok.XLSX", "ds"): (None, [], 1), ("DS.xls", "ds"): ("extension", [], 0), ("DS b.xlsx", "ds"): ("mime", [], 0), ("DS c.xlsx", "ds"): ("empty", [], 0),
        ("DS d.xlsx", "ds"): ("empty", [], 0), ("DS e.xlsx", "ds"): ("unreadable", [], 0), ("DS f.xlsx", "ds"): ("unreadable", [], 0), ("DS g.xlsx", "ds"): ("unreadable", [], 0),
        ("DS h.xlsx", "ds"): ("unreadable", [], 0), ("DS i.xlsx", "ds"): ("unreadable", [], 0), ("SIN.xlsx", "sin"): ("sheet", [], 0), ("DS j.xlsx", "ds"): ("header", [], 1),
        ("DS k.xlsx", "ds"): ("header", [], 0), ("BC DS.xlsx", "ds"): (None, [], 1), ("BC DS.xlsx", "cb"): ("field", ["num_bc"], 1),
    }


@pytest.mark.parametrize("feed", ["ds", "cp", "parc", "sin"])
def test_archive_equals_loads_one_by_one(spark, sf0001, feed):
    """The fold over all versions, against merges of one workbook after the other."""
    files = spark.read.parquet(os.path.join(sf0001, "workbook_files.parquet"))
    decoded = workbooks.decoded_workbooks(files, [feed])
    positions = workbooks.field_positions(spark, decoded)
    books = workbooks.feed_workbooks(feed, positions, workbooks.workbook_problems(spark, files, decoded).where("problem IS NULL")).cache()
    rows = workbooks.feed_rows(feed, decoded, books).cache()
    stored, writers = None, {}
    for book in books.orderBy("_seq").collect():
        merged = merge_feed(feed, feed_batch(feed, rows.where(F.col("_file") == book["_file"])), stored, book["_loaded"].astimezone(timezone.utc))
        found = merged.frame.collect()
        writers.update({r["_id"]: book["_file"] for r in found if r["_label"] in ("insert", "update")})
        stored = spark.createDataFrame(found, merged.frame.schema).select(*merged.columns)
    expected = Counter(repr(sorted({**r.asDict(), "_file": writers[r["_id"]]}.items())) for r in stored.collect())
    versions = workbooks.document_versions(feed, decoded, books)
    folded = workbooks.replay_loads(versions, spec.SIGNATURE_COLUMN[feed], spec.MERGE_MODES[feed])
    assert Counter(repr(sorted(r.asDict().items())) for r in folded.collect()) == expected and writers


def test_archive_writes_its_stores(spark, sf0001, tmp_path):
    report = workbooks.load_workbook_archive(spark, sf0001, str(tmp_path))
    counts = {r["feed"]: r["count"] for r in report.groupBy("feed").count().collect()}
    assert counts == {feed: SnapshotStore(spark, f"{tmp_path}/{feed}").latest().count() for feed in counts} and len(counts) == 7
    assert {r.problem for r in SnapshotStore(spark, f"{tmp_path}/rejected").latest().collect()} >= {"unreadable", "empty"}


def test_skipped_headers_are_found(spark, tmp_path):
    labels = ["N° BC", "Immatriculation", "Ville", "Code article", "Devise"]

    def book(*orders, labels=labels):
        lines = "".join(f'<row r="{3 + i}">' + "".join(text(f"{chr(65 + k)}{3 + i}", v) for k, v in enumerate(o[: len(labels)])) + "</row>" for i, o in enumerate(orders))
        return workbook(header(2, labels) + lines)

    # Made-up orders: 1 moves to another town, 2 does so and then gets another line, 3 moves away and back, 4 loses a column.
    books = [
        book(("1", "11-a-1", "Fes", "x", "MAD"), ("2", "11-a-1", "Fes", "x", "MAD"), ("3", "11-a-1", "Fes", "x", "MAD"), ("4", "11-a-1", "Fes", "x", "MAD")),
        book(("1", "11-a-1", "Sale", "x", "EUR"), ("2", "11-a-1", "Sale", "x", "MAD"), ("3", "11-a-1", "Sale", "x", "MAD")),
        book(("2", "11-a-1", "Sale", "y", "MAD"), ("3", "11-a-1", "Fes", "x", "MAD"), ("4", "11-a-1", "Fes", "x", "EUR"), labels=labels[:4]),
    ]
    changes = workbooks.purchase_order_header_changes(spark, tables(spark, tmp_path, [(f"BC {i}.xlsx", None, b) for i, b in enumerate(books)]))
    assert {r["_id"]: r.changed_fields for r in changes.collect()} == {"1": ["city_cb", "devise_cb"]}


def test_small_workbooks_are_unpacked_by_many_tasks(spark, sf0001):
    files = spark.read.parquet(f"{sf0001}/workbook_files.parquet")
    assert len(workbooks.decoded_workbooks(files).inputFiles()) > 1
