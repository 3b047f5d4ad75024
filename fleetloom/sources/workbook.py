"""Decode sheets of .xlsx workbooks into rows of typed cells, on the executors.

A workbook is a zip of XML parts and cannot be split, so the unit of parallelism is the
file. Python only reads what the file says: for each cell its kind and its text. What dates,
numbers and labels mean is left to DataFrame steps. A file that cannot be read becomes a row
that says so and does not fail the job.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.parsers import expat

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.numbers import whole_number_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Texts that spreadsheets write for a missing value.
MISSING = {"", "#N/A", "#N/A N/A", "#NA", "<NA>", "N/A", "n/a", "NA", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
# Built-in number formats that show a date or a time.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Parts of a number format that are no pattern letters: quoted and escaped text, colours and locales, padding.
_NOT_PATTERN = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]|[_*].')

#: Rows of a sheet that are handed on at once.
CHUNK_ROWS = 10_000
#: ``kind`` is ``t`` (text), ``n`` (number), ``d`` (number shown as a date) or ``b`` (boolean); a null value is an empty cell.
SCAN_SCHEMA = "feed string, _file string, _row long, cells array<struct<kind:string,value:string>>, problem string"


def _text(el: ElementTree.Element) -> str:
    """Plain or rich text, without the reading aids of East Asian text."""
    runs = [el, *el.findall(_NS + "r")]
    return "".join(t.text or "" for run in runs for t in run.findall(_NS + "t"))


def _date_styles(zf: zipfile.ZipFile) -> set[str]:
    """Numbers of the cell styles that show numbers as dates."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ElementTree.fromstring(zf.read("xl/styles.xml"))
    own = {f.get("numFmtId"): _NOT_PATTERN.sub("", f.get("formatCode", "")).lower() for f in styles.iter(_NS + "numFmt")}
    dates = {n for n, code in own.items() if set("dmyhs") & set(code)} | {str(n) for n in _DATE_FORMATS if str(n) not in own}
    cells = styles.find(_NS + "cellXfs")
    return {str(i) for i, xf in enumerate(cells if cells is not None else ()) if xf.get("numFmtId") in dates}


def _sheet_part(zf: zipfile.ZipFile, sheet: str | None) -> str | None:
    """The part that holds the sheet of that name, or the first sheet."""
    sheets = ElementTree.fromstring(zf.read("xl/workbook.xml")).iter(_NS + "sheet")
    link = next((s.get(_REL_NS + "id") for s in sheets if sheet is None or s.get("name") == sheet), None)
    links = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels")).iter(_PKG_REL + "Relationship")
    target = next((r.get("Target") for r in links if r.get("Id") == link), None)
    return target if target is None or target.startswith("/") else "/xl/" + target


def _cell(cell: ElementTree.Element, strings: list[str], dates: set[str]) -> tuple[str, str] | None:
    kind, value = cell.get("t", "n"), cell.findtext(_NS + "v")
    if kind == "inlineStr":
        inline = cell.find(_NS + "is")
        value = None if inline is None else _text(inline)
    elif kind == "s" and value is not None:
        value = strings[int(value)]
    if value is None or kind == "e" or (kind not in ("n", "b") and value in MISSING):
        return None
    if kind == "b":
        return "b", "True" if value == "1" else "False"
    return ("d" if cell.get("s", "0") in dates else "n", value) if kind == "n" else ("t", value)


def _column(ref: str | None, following: int) -> int:
    number = 0
    for ch in (ref or "").rstrip("0123456789"):
        number = number * 26 + ord(ch) - 64
    return number - 1 if ref else following


def read_sheet(content: bytes, header_row: int, sheet: str | None = None) -> Iterator[tuple[int, list[tuple[str, str] | None]]]:
    """``(row number, cells)`` of the header row and of each row below it that has a value under the header.

    Row numbers are the spreadsheet's, from 1. Nothing comes for a workbook without that sheet. Parts
    are checked before the first row, so a damaged file raises an error and gives no rows.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        part = _sheet_part(zf, sheet)
        if part is None:
            return
        strings = []
        if "xl/sharedStrings.xml" in zf.namelist():
            strings = [_text(si) for si in ElementTree.fromstring(zf.read("xl/sharedStrings.xml")).iter(_NS + "si")]
        dates = _date_styles(zf)
        with zf.open(part[1:]) as fh:
            expat.ParserCreate().ParseFile(fh)
        header, number = [], 0
        with zf.open(part[1:]) as fh:
            for _, el in ElementTree.iterparse(fh):
                if el.tag != _NS + "row":
                    continue
                number = int(el.get("r", number + 1))
                cells: list[tuple[str, str] | None] = []
                for c in el.findall(_NS + "c") if number >= header_row else ():
                    at = _column(c.get("r"), len(cells))
                    cells += [None] * (at + 1 - len(cells))
                    cells[at] = _cell(c, strings, dates)
                el.clear()
                if number == header_row:
                    header = cells[: max((i + 1 for i, c in enumerate(cells) if c), default=0)]
                    yield number, header
                elif any(cells[: len(header)]):
                    yield number, [*cells[: len(header)], *[None] * (len(header) - len(cells))]
        if not header:
            yield header_row, []


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["feed", "_file", "_row", "cells", "problem"]
    for pdf in batches:
        for feed, file_id, content, header_row, sheet in zip(*(pdf[c] for c in ("feed", "file_id", "content", "header_row", "sheet"))):
            rows, found = [], False
            try:
                for number, cells in read_sheet(bytes(content), header_row, sheet):
                    found = True
                    rows.append((feed, file_id, number, [c and {"kind": c[0], "value": c[1]} for c in cells], None))
                    if len(rows) == CHUNK_ROWS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                problem = None if found else "sheet"
            # Whatever is wrong with a file of unknown origin, it is that file's problem alone.
            except (zipfile.BadZipFile, zipfile.LargeZipFile, ElementTree.ParseError, expat.ExpatError, NotImplementedError, RuntimeError, EOFError, OSError, ValueError, LookupError, zlib.error):
                problem = "unreadable"
            if problem:
                rows = [(feed, file_id, None, None, problem)]
            if rows:
                yield pd.DataFrame(rows, columns=columns).astype({"_row": "Int64"})


def decode_workbooks(books: DataFrame) -> DataFrame:
    """Rows of typed cells of workbooks given as ``feed``, ``file_id``, ``content``, ``header_row`` (from 1) and ``sheet`` (null: the first).

    The first row of a workbook is its header row; one that cannot be read has a single row with its ``problem``.
    """
    return books.select("feed", "file_id", "content", "header_row", "sheet").mapInPandas(_decode, SCAN_SCHEMA)


def cell_time(cell: Column) -> Column:
    """The time that a number shown as a date stands for, to the nearest second."""
    return F.when(cell["kind"] == "d", F.timestamp_seconds(F.round((cell["value"].cast("double") - 25569) * 86400).cast("long")))


def cell_text(cell: Column) -> Column:
    """A cell as text: dates as ``yyyy-MM-dd HH:mm:ss``, whole numbers without a fraction."""
    number = F.when(cell["kind"] == "n", cell["value"].cast("double"))
    return F.coalesce(F.date_format(cell_time(cell), "yyyy-MM-dd HH:mm:ss"), whole_number_text(number), cell["value"])


def cell_mixed(cell: Column) -> Column:
    """A cell as the date columns of sheet rows have it: a time, a number or a text."""
    number = F.when(cell["kind"] == "n", cell["value"].cast("double"))
    text = F.when(cell["kind"].isin("t", "b"), cell["value"])
    return F.when(cell.isNotNull(), F.struct(cell_time(cell).alias("ts"), number.alias("num"), text.alias("txt")))
