"""Streaming jobs over the input folder: the change feed and the live sales rollups.

Each job reads the folder's files as streams, runs until the available input is
consumed and returns the result table.  Tables and streaming checkpoints live in the
job's store under the shared checkpoint folder.  A job called again with the same
``run`` goes on where that run ended or stopped: it takes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysheaf.plans.common import job_store
from paysheaf.plans.product_jobs import OUTCOME_COLUMNS
from paysheaf.streaming import changes, sales


def product_change_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The outcome of every change; the store keeps the catalogue and the repriced lines."""
    store = job_store(spark, folder, "change-stream", run)
    feed = changes.read_change_stream(spark, folder)
    query = changes.start_change_stream(store, feed, f"{store.root}/_checkpoints/changes")
    query.awaitTermination()
    return changes.change_stream_outcomes(store).select(*OUTCOME_COLUMNS)


def _rollup(spark: SparkSession, folder: str, keys: list[str], job: str, run: str | None) -> DataFrame:
    store = job_store(spark, folder, job, run)
    receipts = sales.read_stream(spark, folder, "receipts")
    lines = sales.read_stream(spark, folder, "receipt_lines")
    query = sales.start_sales_stream(
        store, receipts, lines, keys, "rollup", f"{store.root}/_checkpoints/{job}"
    )
    query.awaitTermination()
    return sales.current_rollup(store, "rollup", keys)


def streaming_average_ticket(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    return sales.average_ticket_view(_rollup(spark, folder, ["year"], "stream-ticket", run))


def streaming_employee_sales(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    return sales.employee_sales_view(
        _rollup(spark, folder, ["employee_id", "year"], "stream-seller-sales", run)
    )
