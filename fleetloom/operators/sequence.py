"""Row numbers within a key that stay balanced when one key holds a large share of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.operators.scratch import write_scratch


def number_within_key(df: DataFrame, key: str, order: list[Column], name: str = "seq") -> DataFrame:
    """Add ``name`` = 1, 2, ... per ``key`` in ``order`` (which must be a total order).

    A ranking window would send every row of a key to one task. Instead the rows are
    range-partitioned on (key, order), so a hot key is split across several tasks;
    each task numbers its rows locally, and a small table of per-(task, key) counts
    gives every piece its starting offset. The pieces are written first: a task that
    runs again must not cut them elsewhere.
    """
    sort_cols = [F.col(key), *order]
    ranged = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    tagged = write_scratch(ranged.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")), "pieces")
    pieces = tagged.groupBy("_pid", key).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        F.col("_pid").alias("_opid"), F.col(key).alias("_okey"), "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # Null keys form one group, so the pieces are matched null-safely.
    joined = tagged.join(offsets, (F.col("_pid") == F.col("_opid")) & F.col(key).eqNullSafe(F.col("_okey")))
    return joined.select(
        *[F.col(c) for c in df.columns], (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).alias(name)
    )
