"""Shared parameters and helpers of the jobs.

Every job takes ``(spark, folder)``: ``folder`` holds the input tables as
``<name>.parquet``.  Jobs that write results open a fresh versioned store under
the session's shared checkpoint folder, seeded with the input tables, so the
inputs are never modified.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from paysheaf.session import shared_work_dir
from paysheaf.sources.tables import Tables, TableStore

# Default period of a payroll run and the date whose previous year is the baseline.
PAY_YEAR = 2024
PAY_MONTH = 6
AS_OF = "2024-06-30"
TENURE_YEAR = 2024
# The upsert example merges the May run into a table that already holds May.
UPSERT_MONTH = 5
UPSERT_AS_OF = "2024-05-31"
# The first month that the catch-up run looks at.
MISSED_SINCE = "2023-07"
# Single-year sales reports default to the year before the change feed.
SALES_YEAR = 2023
# The catalogue snapshot moment.
CATALOGUE_CUTOFF = "2024-07-01 00:00:00"


def tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def job_store(spark: SparkSession, folder: str, job: str, run: str | None = None) -> TableStore:
    """The versioned store of one run of ``job``, seeded from ``folder``.

    A run that is called by name finds its tables and checkpoints again; without a
    name, the store is new and empty.
    """
    root = f"{shared_work_dir(spark)}/paysheaf/{job}-{run or uuid.uuid4().hex[:12]}"
    return TableStore(spark, root, seed_folder=folder)

