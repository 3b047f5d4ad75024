"""Mixed date cells to calendar dates.

A spreadsheet date cell arrives as ``STRUCT<ts TIMESTAMP, num DOUBLE, txt STRING>``
with at most one member set: a date cell, a numeric serial, or text. Dates outside
the plausibility window are treated as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetloom.functions.text import strip_unicode_space

# Plausibility window for business dates, inclusive years.
FIRST_YEAR = 2000
LAST_YEAR = 2035
# Day zero of spreadsheet serial numbers.
SERIAL_EPOCH = "1899-12-30"
# Serial of 9999-12-31, the last representable calendar date.
LAST_SERIAL = 2958465
_TIME = r"\s+\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?$"
_ISO = r"^\d{4}-\d{1,2}-\d{1,2}$"
_DAY_FIRST_4 = r"^\d{1,2}([/.\-])\d{1,2}\1\d{4}$"
_DAY_FIRST_2 = r"^\d{1,2}([/.\-])\d{1,2}\1\d{2}$"
_DAY_MONTH_NAME = r"^\d{1,2} [A-Za-z]{3} \d{4}$"
_COMPACT = r"^\d{8}$"
_MONTH_FIRST = r"^\d{1,2}/\d{1,2}/\d{4}$"


def parse_text_date(col: Column | str) -> Column:
    """Parse date text by a fixed list of formats, first success wins.

    ISO ``yyyy-MM-dd``; day-first ``d/M/y`` with ``/``, ``-`` or ``.``, a two- or
    four-digit year (two digits mean 20yy) and an optional time; ``d MMM yyyy`` with an
    English month abbreviation; ``yyyyMMdd``; finally month-first ``M/d/yyyy``.
    Each format is gated by an exact shape check and parsed strictly, so impossible
    dates such as 31/02/2024 fall through to the next format. Digit text is never a
    serial.
    """
    t = strip_unicode_space(F.col(col) if isinstance(col, str) else col)
    no_time = F.regexp_replace(t, _TIME, "")
    slashed = F.translate(no_time, ".-", "//")
    return F.coalesce(
        F.when(t.rlike(_ISO), F.try_to_date(t, "yyyy-M-d")),
        F.when(no_time.rlike(_DAY_FIRST_4), F.try_to_date(slashed, "d/M/yyyy")),
        F.when(no_time.rlike(_DAY_FIRST_2), F.try_to_date(slashed, "d/M/yy")),
        F.when(t.rlike(_DAY_MONTH_NAME), F.try_to_date(F.initcap(F.lower(t)), "d MMM yyyy")),
        F.when(t.rlike(_COMPACT), F.try_to_date(t, "yyyyMMdd")),
        F.when(t.rlike(_MONTH_FIRST), F.try_to_date(t, "M/d/yyyy")),
    )


def parse_serial(col: Column | str) -> Column:
    """Spreadsheet serial to a date: truncated toward zero, above 0, from 1899-12-30."""
    n = F.col(col) if isinstance(col, str) else col
    days = F.when(~F.isnan(n) & (n >= 1) & (n < LAST_SERIAL + 1), n.cast("int"))
    return F.date_add(F.lit(SERIAL_EPOCH).cast("date"), days)


def parse_cell_date(col: Column | str) -> Column:
    """The calendar date a mixed cell holds, before the plausibility window."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.to_date(c["ts"]), parse_serial(c["num"]), parse_text_date(c["txt"]))


def within_window(date: Column) -> Column:
    """The date when its year lies in the plausibility window, else null.

    The date is bound once through a one-element array so that its (costly) parse is
    not repeated for the test and the result.
    """
    return F.try_element_at(F.filter(F.array(date), lambda d: F.year(d).between(FIRST_YEAR, LAST_YEAR)), F.lit(1))


def normalize_date(col: Column | str) -> Column:
    """Mixed cell to a plausible ``DATE`` or null."""
    return within_window(parse_cell_date(col))


def iso_text(date: Column) -> Column:
    """``yyyy-MM-dd`` text of a date (null stays null)."""
    return F.date_format(date, "yyyy-MM-dd")


def utc_midnight(date: Column) -> Column:
    """The instant 00:00:00 UTC of a date, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * 86400)
