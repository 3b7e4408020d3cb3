"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tessera.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work folder and read it back.

    Later steps read the files instead of computing ``df`` again, and Spark knows their size when it plans joins.
    """
    path = f"{work_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
