"""Closing months on one kept store: the month's catalogue changes, then its payroll.

A closing is recorded before it starts, with the numbers of its change batch and of
its payroll run.  All tables they write are versioned by these numbers, so a closing
that stopped goes on at the step it had reached, and no change is applied and no
error logged twice.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysheaf.operators.catalogue import distinct_changes
from paysheaf.plans.common import PAY_YEAR, TENURE_YEAR, job_store
from paysheaf.plans.payroll_jobs import run_monthly_payroll, settlements_of, stored_runs
from paysheaf.plans.product_jobs import GUARDED, LINE_PRICES, run_product_changes
from paysheaf.sources.tables import TableStore

CLOSINGS = "month_closings"
CLOSING_SCHEMA = "number int, year int, month int, tenure_year int, batch int, run_id int"


def closings(store: TableStore) -> list[dict]:
    """What was closed or begun to be closed on this store, in order."""
    if not store.committed(CLOSINGS):
        return []
    return sorted((row.asDict() for row in store.read_appends(CLOSINGS).collect()), key=lambda c: c["number"])


def close_month(
    store: TableStore, year: int, month: int, tenure_year: int = TENURE_YEAR, frame_run: int | None = None
) -> dict:
    """Apply the changes made up to the end of a month that no batch has taken yet, then settle the month.

    A closed month stays closed: closing it again changes nothing.  ``frame_run`` names
    a payroll run whose amounts hold for this month too, unless it brings new line prices.
    """
    known = next((c for c in closings(store) if (c["year"], c["month"]) == (year, month)), None)
    if known is None:
        known = {
            "number": len(closings(store)) + 1, "year": year, "month": month, "tenure_year": tenure_year,
            "batch": max(store.committed(GUARDED), default=0) + 1,
            "run_id": max((run["run_id"] for run in stored_runs(store)), default=0) + 1,
        }
        store.write(CLOSINGS, store.spark.createDataFrame([known], CLOSING_SCHEMA), version=known["number"])
    batch, run_id = known["batch"], known["run_id"]
    last_day = date(year, month, monthrange(year, month)[1])
    if not store.has_version("change_outcomes", batch):
        end = F.lit((last_day + timedelta(days=1)).isoformat()).cast("timestamp_ntz")
        made = distinct_changes(store.read("product_changes").where(F.col("changed_at") < end))
        taken = [version for version in store.committed(GUARDED) if version != batch]
        if taken:
            made = made.join(store.read_versions(GUARDED, taken).select("change_id"), "change_id", "left_anti")
        run_product_changes(store, made, batch=batch)
    if not store.has_version("settlements_applied", run_id):
        same = frame_run if not store.has_version(LINE_PRICES, batch) else None
        run_monthly_payroll(store, year, month, last_day.isoformat(), known["tenure_year"], run_id=run_id, frame_run=same)
    return known


def close_year(store: TableStore, year: int = PAY_YEAR, tenure_year: int = TENURE_YEAR, months: range = range(1, 13)) -> None:
    """Close months in turn, each on what the one before left; call again to go on after a stop.

    Months without new line prices are paid the amounts of the month before, if that
    was closed in the same call.
    """
    settled = {run["run_id"]: run["frame_run"] for run in stored_runs(store)}
    frame_run = None
    for month in months:
        run_id = close_month(store, year, month, tenure_year, frame_run)["run_id"]
        if run_id not in settled:
            frame_run = next(run["frame_run"] for run in stored_runs(store) if run["run_id"] == run_id)


def monthly_close_year(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """All settlements after the twelve closings of a year; called with the same ``run``, it goes on after a stop."""
    store = job_store(spark, folder, "monthly-close", run)
    close_year(store)
    return settlements_of(store)
