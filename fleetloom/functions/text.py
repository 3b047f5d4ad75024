"""Text cleaning: spreadsheet escapes, edge white space and header-label folding."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_HEX = "[0-9A-Fa-f]"
# One token per match, scanning left to right: a surrogate pair written as two escapes,
# a single escape, or a run of text that starts no escape.
_TOKEN = (
    "(?s)"
    f"_x[dD][89aAbB]{_HEX}{{2}}__x[dD][c-fC-F]{_HEX}{{2}}_"
    f"|_x{_HEX}{{4}}_"
    f"|(?:(?!_x{_HEX}{{4}}_).)+"
)
_PAIR = f"^_x[dD][89aAbB]{_HEX}{{2}}__x[dD][c-fC-F]{_HEX}{{2}}_$"
_SINGLE = f"^_x{_HEX}{{4}}_$"


def _decode_token(tok: Column) -> Column:
    code = F.conv(F.substring(tok, 3, 4), 16, 10).cast("int")
    single = (
        F.when(code < 32, F.lit(" "))
        .when(code.between(0xD800, 0xDFFF), F.lit(" "))
        .otherwise(F.decode(F.unhex(F.substring(tok, 3, 4)), "UTF-16BE"))
    )
    pair = F.decode(F.unhex(F.concat(F.substring(tok, 3, 4), F.substring(tok, 10, 4))), "UTF-16BE")
    return F.when(tok.rlike(_PAIR), pair).when(tok.rlike(_SINGLE), single).otherwise(tok)


def decode_escapes(col: Column | str) -> Column:
    """Decode ``_xHHHH_`` escapes and collapse runs of space, tab, CR and LF.

    Escapes are decoded in one left-to-right pass without rescanning, a code below
    U+0020 or a lone surrogate becomes a space, and a pair of surrogate escapes becomes
    one character. Null stays null; a value that becomes empty is ``""``.
    Each step names its input once or twice only: nested helpers multiply what they repeat.
    """
    c = F.col(col) if isinstance(col, str) else col
    decoded = F.array_join(F.transform(F.regexp_extract_all(c, F.lit(_TOKEN), F.lit(0)), _decode_token), "")
    text = F.when(c.contains("_x"), decoded).otherwise(c)
    return F.trim(F.regexp_replace(text, "[ \t\r\n]+", " "))


# Characters str.strip() removes: Unicode White_Space plus U+001C..U+001F.
_SPACE_CHARS = [chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]]


def strip_unicode_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (as Python's ``str.strip``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit("".join(_SPACE_CHARS)))


def empty_to_null(col: Column) -> Column:
    """Null for ``""``; the input is evaluated once (no duplicated expression tree)."""
    return F.try_element_at(F.array_remove(F.array(col), F.lit("")), F.lit(1))


def clean_text(col: Column | str) -> Column:
    """Decoded, edge-stripped text; null, blank and empty values become null."""
    return empty_to_null(strip_unicode_space(decode_escapes(col)))


# Ship this module's helpers to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def _fold_labels(labels: pd.Series) -> pd.Series:
    # Accents become marks of their own under NFKD, and go with all else that is no letter, digit or space.
    plain = labels.fillna("").str.replace(r"\s+", " ", regex=True).str.lower().str.normalize("NFKD")
    return plain.str.replace("[^0-9a-z ]+", "", regex=True).str.replace(" +", " ", regex=True).str.strip()


def normalize_label(col: Column | str) -> Column:
    """Comparable form of a header label: folded case, accents and white space.

    NFKD decomposition has no Spark built-in, so this runs as an Arrow-batched pandas
    UDF; it is only ever applied to header rows, one row per workbook column.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _fold_labels(c)
