"""Intermediate tables, written to the folder that all executors share.

A written table cuts the plan and is read back by any executor, so losing one costs no
recomputation, and non-deterministic columns (row numbers) keep their values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fleetloom.session import checkpoint_dir


def write_scratch(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and return it as read back."""
    path = f"{checkpoint_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
