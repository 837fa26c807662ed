"""Upsert of a period's settlements into the settlements table.

Matched keys get the new values, new keys are inserted and every other row is
kept unchanged; nothing is deleted.  Expressed as an anti join plus a union, so
merging the same updates twice gives the same table.  Both sides are shuffled
once on the key; the updates are one period, so the anti join only has to look
at keys of that period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysheaf.sources.schemas import SETTLEMENT_COLUMNS, SETTLEMENT_KEY, SETTLEMENT_VALUES


def upsert_settlements(
    target: DataFrame, updates: DataFrame, period: tuple[int, int] | None = None
) -> DataFrame:
    """``target`` with the rows of ``updates`` replacing or adding by key.

    With ``period`` (year, month) — all updates belong to it, as in a monthly
    run — only that period's rows of the target take part in the anti join;
    the other periods pass through without a shuffle, and on a table
    partitioned by period the split prunes partitions.
    """
    new_rows = updates.select(*SETTLEMENT_COLUMNS)
    current = target.select(*SETTLEMENT_COLUMNS)
    if period is None:
        kept = current.join(new_rows.select(*SETTLEMENT_KEY), SETTLEMENT_KEY, "left_anti")
        return kept.select(*SETTLEMENT_COLUMNS).unionByName(new_rows)
    year, month = period
    in_period = (F.col("year") == year) & (F.col("month") == month)
    others = current.where(~in_period)
    kept = current.where(in_period).join(
        new_rows.select(*SETTLEMENT_KEY), SETTLEMENT_KEY, "left_anti"
    )
    return (
        others.unionByName(kept.select(*SETTLEMENT_COLUMNS))
        .unionByName(new_rows.where(in_period))
    )


def merge_period(target: DataFrame, updates: DataFrame, year: int, month: int) -> DataFrame:
    """Only the rows of period (year, month) after the upsert of ``updates``.

    The other periods are unchanged by an upsert of one period, so a
    partitioned table only needs this period replaced.
    """
    in_period = (F.col("year") == year) & (F.col("month") == month)
    new_rows = updates.select(*SETTLEMENT_COLUMNS).where(in_period)
    kept = (
        target.select(*SETTLEMENT_COLUMNS)
        .where(in_period)
        .join(new_rows.select(*SETTLEMENT_KEY), SETTLEMENT_KEY, "left_anti")
    )
    return kept.select(*SETTLEMENT_COLUMNS).unionByName(new_rows)


def missed_rows(frame: DataFrame, employees: DataFrame, settled: DataFrame, year: int, months: Sequence[int]) -> DataFrame:
    """Rows of ``frame``, the payroll of ``year``, for each of ``months`` in which an employee was left out.

    Someone was left out of a month if hired by its last day and without a row for it in
    ``settled``; without a hire date, never.
    """
    hired = employees.where(F.col("hire_date").isNotNull()).select("employee_id", "hire_date")
    monthly = frame.join(hired, "employee_id").withColumn("month", F.explode(F.array(*[F.lit(m) for m in months])))
    due = monthly.where(F.col("hire_date") <= F.last_day(F.make_date("year", "month", F.lit(1))))
    known = settled.where((F.col("year") == year) & F.col("month").isin(list(months))).select(*SETTLEMENT_KEY)
    return due.join(known, SETTLEMENT_KEY, "left_anti").select(*frame.columns)


def upsert_counts(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows inserted, updated, matched unchanged and kept by one upsert, per period."""
    new_rows = updates.select(*SETTLEMENT_COLUMNS).withColumn("_new", F.lit(True))
    old_rows = target.select(*SETTLEMENT_COLUMNS)
    for col in SETTLEMENT_VALUES:
        old_rows = old_rows.withColumnRenamed(col, f"_old_{col}")
    old_rows = old_rows.withColumn("_old", F.lit(True))
    joined = new_rows.join(old_rows, SETTLEMENT_KEY, "full")
    same = F.lit(True)
    for col in SETTLEMENT_VALUES:
        same = same & F.col(col).eqNullSafe(F.col(f"_old_{col}"))
    new = F.col("_new").isNotNull()
    old = F.col("_old").isNotNull()
    periods = updates.select("year", "month").distinct()
    counted = joined.groupBy("year", "month").agg(
        F.count(F.when(new & ~old, 1)).alias("inserted"),
        F.count(F.when(new & old & ~same, 1)).alias("updated"),
        F.count(F.when(new & old & same, 1)).alias("unchanged"),
    )
    kept_total = joined.agg(F.count(F.when(~new & old, 1)).alias("kept"))
    result = periods.join(counted, ["year", "month"], "left").crossJoin(kept_total)
    return result.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ["inserted", "updated", "unchanged", "kept"]
        ],
    )
