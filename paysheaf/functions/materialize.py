"""Cutting lineage where a plan is read by several later steps.

A DataFrame that feeds several branches of a plan (the guarded change feed, the
per-product sums behind repricing) would otherwise be recomputed, with all its
shuffles, once per branch.  ``materialize`` writes it once and reads it back:
with ``checkpoint()`` into the checkpoint folder the session names, or, when
only a shared work folder is known, as a parquet table under it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysheaf.session import shared_work_dir


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back, with its lineage cut."""
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            context.setCheckpointDir(configured)
    if context.getCheckpointDir() is not None:
        return df.checkpoint(eager=True)
    path = f"{shared_work_dir(spark)}/paysheaf/_materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Largest side broadcast after a row count: one row per product and a price is a
# few tens of bytes, so a million rows stay well inside executor memory.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    Beyond the bound the join stays a shuffle join (with adaptive skew
    splitting), so what is broadcast never grows with the data unchecked.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
