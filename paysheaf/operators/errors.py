"""Unstorable settlements and the numbered payroll error log.

A failed lookup or an unstorable row is logged and the run goes on.  Every
employee yields at most three error rows (tenure lookup, education lookup,
unstorable row); they come from one pass over the payroll frame by exploding an
array of optional error structs, and are numbered after the largest existing
``error_id`` without a single-task window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysheaf.functions.scans import number_rows
from paysheaf.operators.lookups import OK
from paysheaf.sources.schemas import ERROR_COLUMNS

INVALID_ROW = "INVALID_ROW"
STORED_LIMIT = Decimal(10) ** 10  # the stored money columns hold ten integer digits
AMOUNTS = ["base_salary", "tenure_allowance", "education_allowance", "total_earnings"]


def unstorable(limit: Decimal = STORED_LIMIT) -> Column:
    """True when a settlement amount has ``abs >= limit``; NULL amounts are storable."""
    checks = [F.coalesce(F.abs(F.col(c)) >= F.lit(limit), F.lit(False)) for c in AMOUNTS]
    flag = checks[0]
    for check in checks[1:]:
        flag = flag | check
    return flag


def quarantine_settlements(frame: DataFrame, limit: Decimal = STORED_LIMIT) -> DataFrame:
    """Employees whose computed settlement cannot be stored."""
    return frame.where(unstorable(limit)).select(
        "employee_id", F.lit(INVALID_ROW).alias("reason"), *AMOUNTS
    )


def storable_settlements(frame: DataFrame, limit: Decimal = STORED_LIMIT) -> DataFrame:
    return frame.where(~unstorable(limit))


def error_candidates(frame: DataFrame, limit: Decimal = STORED_LIMIT) -> DataFrame:
    """Unnumbered error rows of one payroll run: employee_id, step, routine, reason, detail."""
    years = F.coalesce(F.col("service_years").cast("string"), F.lit("NULL"))
    code = F.coalesce(F.col("education_code").cast("string"), F.lit("NULL"))
    tenure = F.when(
        F.col("gate") & (F.col("tenure_status") != OK),
        F.struct(
            F.lit(1).alias("step"),
            F.lit("tenure_pct").alias("routine"),
            F.col("tenure_status").alias("reason"),
            F.concat(F.lit("tenure band lookup for "), years, F.lit(" service years")).alias(
                "detail"
            ),
        ),
    )
    education = F.when(
        F.col("education_status") != OK,
        F.struct(
            F.lit(2).alias("step"),
            F.lit("education_pct").alias("routine"),
            F.col("education_status").alias("reason"),
            F.concat(F.lit("education rate lookup for code "), code).alias("detail"),
        ),
    )
    row = F.when(
        unstorable(limit),
        F.struct(
            F.lit(3).alias("step"),
            F.lit("payroll").alias("routine"),
            F.lit(INVALID_ROW).alias("reason"),
            F.lit("settlement amount does not fit the stored money columns").alias("detail"),
        ),
    )
    exploded = frame.select(
        "employee_id", F.explode(F.array(tenure, education, row)).alias("_error")
    ).where(F.col("_error").isNotNull())
    return exploded.select("employee_id", "_error.*")


def next_error_offset(existing: DataFrame) -> DataFrame:
    """One row: the largest existing error id, 0 for an empty log."""
    return existing.agg(F.coalesce(F.max("error_id"), F.lit(0)).cast("bigint").alias("_offset"))


def number_errors(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Error rows numbered ``m + 1, m + 2, ...`` by employee id, then step."""
    with_offset = candidates.crossJoin(F.broadcast(next_error_offset(existing)))
    numbered = number_rows(
        with_offset, ["employee_id", "step"], F.col("_offset"), out="error_id"
    )
    return numbered.select(*ERROR_COLUMNS)
