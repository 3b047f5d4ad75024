"""Vehicle identifiers: canonical plates, chassis numbers and the identity priority."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_plate(col: Column | str) -> Column:
    """ASCII letters and digits only, lower-cased; empty becomes null.

    Accented and Arabic letters are deleted rather than transliterated.
    """
    return F.nullif(F.lower(F.regexp_replace(_col(col), "[^0-9A-Za-z]", "")), F.lit(""))


def canonical_vin(col: Column | str) -> Column:
    """ASCII letters and digits only, upper-cased; empty becomes null. No check digit."""
    return F.nullif(F.upper(F.regexp_replace(_col(col), "[^0-9A-Za-z]", "")), F.lit(""))


def vehicle_key(*cols: Column | str) -> Column:
    """The first non-null identifier in priority order."""
    return F.coalesce(*[_col(c) for c in cols])


def vehicle_key_source(pairs: list[tuple[str, Column | str]]) -> Column:
    """Name of the identifier that :func:`vehicle_key` picked, or null."""
    expr = None
    for name, c in pairs:
        expr = F.when(_col(c).isNotNull(), F.lit(name)) if expr is None else expr.when(_col(c).isNotNull(), F.lit(name))
    return expr
