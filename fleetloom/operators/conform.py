"""Columns that every feed reads from its sheet rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHEET_ORDER = ["_file", "_row"]


def text_or_null(df: DataFrame, name: str) -> Column:
    """The column when the table has it, else a typed null (missing optional field)."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")
