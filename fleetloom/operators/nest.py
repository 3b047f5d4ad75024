"""Nest line rows into documents: sorted line arrays, first values, totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.numbers import python_float_text


def sorted_lines(line: Column, sort_keys: list[Column], order: list[Column]) -> Column:
    """Aggregate expression: the group's lines sorted by text keys, ties in sheet order.

    Keys compare as binary text with null as ``''``; duplicates are kept. The sort runs
    on the collected array inside the aggregate, so the document needs one shuffle.
    """
    keyed = F.struct(
        F.struct(*[F.coalesce(k, F.lit("")).alias(f"k{i}") for i, k in enumerate(sort_keys)]).alias("k"),
        F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)]).alias("o"),
        line.alias("line"),
    )
    return F.transform(F.sort_array(F.collect_list(keyed)), lambda x: x["line"])


def first_non_null(value: Column, order: list[Column]) -> Column:
    """Aggregate expression: the value of the earliest row (by ``order``) where it is not null.

    ``min`` over a struct that is null exactly when the value is null; it combines
    map-side, so a large group never has to be gathered in one place.
    """
    ordered = F.when(value.isNotNull(), F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], value.alias("v")))
    return F.min(ordered)["v"]


def ordered_sum(values: Column, order: list[Column]) -> Column:
    """Aggregate expression: sum of doubles added in sheet order, nulls skipped, 0.0 when none.

    Floating-point addition is not associative, so the addends are folded in row order
    rather than by ``sum``, whose order depends on partitioning.
    """
    keyed = F.collect_list(F.when(values.isNotNull(), F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], values.alias("v"))))
    return F.aggregate(F.sort_array(keyed), F.lit(0.0).cast("double"), lambda acc, x: acc + x["v"])


def root_total(first_total_text: Column, amount_sum: Column) -> Column:
    """Declared total when present, else the sum as text, else null when the sum is 0."""
    return F.coalesce(first_total_text, F.when(amount_sum != 0, python_float_text(amount_sum)))


def lines_as_text_arrays(lines: Column, fields: list[str]) -> Column:
    """Array of line structs to an array of the fields' texts in order."""
    return F.transform(lines, lambda x: F.array(*[x[f].cast("string") for f in fields]))
