"""Reviews of a payroll run: what bands cost, what changed, which errors remain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysheaf.operators.errors import storable_settlements
from paysheaf.sources.schemas import MONEY_TOTAL

BAND = ["min_years", "max_years", "pct"]


def tenure_cost_by_band(frame: DataFrame, bands: DataFrame) -> DataFrame:
    """Per distinct band: the employees paid a tenure allowance under it, their salaries and allowances.

    ``frame`` is a ``payroll_frame``; employees whose settlement cannot be stored
    are not paid.  An allowance is only paid when exactly one band matches, so the
    sums are taken per service year first and then fall to one band each.
    """
    paid = storable_settlements(frame).where(F.col("tenure_allowance") != 0)
    # One row per distinct service-year value: bounded by the calendar span of hire dates.
    per_value = paid.groupBy("service_years").agg(
        F.count(F.lit(1)).alias("n"), F.sum("base_salary").alias("salary"), F.sum("tenure_allowance").alias("allowance")
    )
    joined = bands.select(BAND).distinct().join(
        F.broadcast(per_value), F.col("service_years").between(F.col("min_years"), F.col("max_years")), "left"
    )
    return joined.groupBy(BAND).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("employees"),
        F.coalesce(F.sum("salary"), F.lit(0)).cast(MONEY_TOTAL).alias("base_salary"),
        F.coalesce(F.sum("allowance"), F.lit(0)).cast(MONEY_TOTAL).alias("tenure_allowance"),
    )


def compare_periods(settlements: DataFrame, before: tuple[int, int], after: tuple[int, int]) -> DataFrame:
    """Every employee settled in one of two (year, month) periods, with what changed between them.

    ``status`` is new, missing, same or changed; NULL amounts count as equal.
    Changes are NULL where an amount is NULL or its row is absent.
    """
    amounts = ["base_salary", "tenure_allowance", "education_allowance", "total_earnings"]

    def is_in(period: tuple[int, int]):
        return (F.col("year") == period[0]) & (F.col("month") == period[1])

    both = settlements.where(is_in(before) | is_in(after)).groupBy("employee_id").agg(
        F.max(F.when(is_in(before), F.struct(amounts))).alias("old"),
        F.max(F.when(is_in(after), F.struct(amounts))).alias("new"),
    )

    def change(column: str):
        return (F.col(f"new.{column}") - F.col(f"old.{column}")).cast("decimal(19,2)")

    return both.select(
        "employee_id",
        F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "missing")
        .when(F.col("old").eqNullSafe(F.col("new")), "same").otherwise("changed").alias("status"),
        F.col("old.total_earnings").alias("earnings_before"),
        F.col("new.total_earnings").alias("earnings_after"),
        change("base_salary").alias("salary_change"),
        change("tenure_allowance").alias("tenure_change"),
        change("education_allowance").alias("education_change"),
    )


def tenure_allowance_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Employees whose tenure allowance differs between two payroll frames, with their sales."""
    old, new = (
        frame.select("employee_id", F.col("sales").alias(f"sales_{name}"), F.col("tenure_allowance").alias(f"allowance_{name}"))
        for name, frame in (("before", before), ("after", after))
    )
    changed = old.join(new, "employee_id").where(~F.col("allowance_before").eqNullSafe(F.col("allowance_after")))
    return changed.select("employee_id", "sales_before", "sales_after", "allowance_before", "allowance_after")


def back_pay(paid: DataFrame, due: DataFrame) -> DataFrame:
    """What is owed to each employee with a month in which ``paid`` and ``due`` settlements have other totals.

    ``paid`` and ``due`` are summed over those months alone.  A missing settlement or
    total counts as 0; ``back_pay`` is negative after an overpayment.
    """
    amount, nothing = F.coalesce("total_earnings", F.lit(0)), F.lit(0)
    both = paid.select("year", "month", "employee_id", amount.alias("paid"), nothing.alias("due")).unionByName(
        due.select("year", "month", "employee_id", nothing.alias("paid"), amount.alias("due"))
    )
    by_month = both.groupBy("year", "month", "employee_id").agg(F.sum("paid").alias("paid"), F.sum("due").alias("due"))
    total = "decimal(28,2)"
    return by_month.where("paid <> due").groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("months"), F.sum("paid").cast(total).alias("paid"), F.sum("due").cast(total).alias("due"),
        F.sum(F.col("due") - F.col("paid")).cast(total).alias("back_pay"),
    )


def follow_up_errors(log: DataFrame, current: DataFrame, employees: DataFrame) -> DataFrame:
    """Per employee and routine of the error log, whether the current run still raises an error.

    ``current`` holds the run's ``error_candidates``, at most one per employee and
    routine.  ``status`` is unassigned (no employee id), gone (not employed), open
    or cleared.
    """
    logged = log.groupBy("employee_id", "routine").agg(
        F.count(F.lit(1)).alias("logged"),
        F.max("error_id").alias("last_error_id"),
        F.max_by("reason", "error_id").alias("last_reason"),
    )
    raised = current.select("employee_id", "routine", F.col("reason").alias("current_reason"))
    staff = employees.select("employee_id", F.lit(True).alias("employed"))
    joined = logged.join(raised, ["employee_id", "routine"], "left").join(staff, "employee_id", "left")
    return joined.select(
        "employee_id", "routine", "logged", "last_error_id", "last_reason", "current_reason",
        F.when(F.col("employee_id").isNull(), "unassigned").when(F.col("employed").isNull(), "gone")
        .when(F.col("current_reason").isNotNull(), "open").otherwise("cleared").alias("status"),
    )
