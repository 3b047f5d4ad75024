"""Content signatures: SHA-256 of compact JSON text, keys in a fixed order.

The JSON text is what Python's ``json.dumps(obj, ensure_ascii=False,
separators=(",", ":"))`` writes: no spaces, nulls written out, non-ASCII characters as
themselves, and control characters escaped with lower-case hex. Spark's JSON writer
does all of this except that it writes the hex in upper case, which
:func:`_lower_hex_escapes` corrects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from fleetloom.functions.numbers import python_float_text

_JSON_OPTS = {"ignoreNullFields": "false"}
# An escape \u00XX that is not itself an escaped backslash: even number of backslashes before it.
_ESCAPE_PREFIX = r"(?<!\\)((?:\\\\)*)\\u00([01])"


def _lower_hex_escapes(text: Column) -> Column:
    fixed = text
    for upper in "ABCDEF":
        fixed = F.regexp_replace(fixed, _ESCAPE_PREFIX + upper, "$1\\\\u00$2" + upper.lower())
    return F.when(text.contains("\\u00"), fixed).otherwise(text)


def json_text(value: Column) -> Column:
    """Compact JSON text of a struct or array of structs of strings, nulls kept."""
    return _lower_hex_escapes(F.to_json(value, _JSON_OPTS))


def _value_json(col: Column, dtype: DataType | None) -> Column:
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.coalesce(python_float_text(col), F.lit("null"))
    wrapped = F.to_json(F.array(col.cast("string")), _JSON_OPTS)
    return F.substr(wrapped, F.lit(2), F.length(wrapped) - 2)


def json_object(fields: list[tuple[str, Column, DataType | None]]) -> Column:
    """Compact JSON object text from ``(key, value, type)`` triples, in that order.

    Doubles are written as Python writes floats (``12.0``); everything else as a string.
    """
    parts: list[Column] = [F.lit("{")]
    for i, (key, col, dtype) in enumerate(fields):
        parts.append(F.lit(("," if i else "") + '"' + key + '":'))
        parts.append(_value_json(col, dtype))
    parts.append(F.lit("}"))
    return _lower_hex_escapes(F.concat(*parts))


def sha256_json(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a text."""
    return F.sha2(text, 256)


def signature(fields: list[tuple[str, Column]]) -> Column:
    """Signature of a flat record of text fields, keys in the given order."""
    return sha256_json(json_text(F.struct(*[c.cast("string").alias(k) for k, c in fields])))
