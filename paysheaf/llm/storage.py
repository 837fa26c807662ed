"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from paysheaf.session import shared_work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared folder and read back.

    The copy survives the loss of executors and is smaller than a checkpoint.
    """
    path = f"{shared_work_dir(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
