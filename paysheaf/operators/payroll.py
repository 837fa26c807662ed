"""Monthly payroll: sales gate, allowances, totals and settlement rows.

One plan settles every employee.  Three independent years apply: employee sales
use the payroll year minus one, the average ticket uses the year before
``as_of``, and service years count against ``tenure_year``.  The average ticket
is a one-row aggregate broadcast to the staff; rate lookups are broadcast joins;
everything else is a projection, so the whole plan runs as codegen'd column
expressions with no Python in it.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysheaf.functions.columns import (
    PUBLIC_INSURER,
    SALES_SHARE,
    TENURE_YEAR,
    fitting_money,
    full_name,
    percent_of,
    whole_pesos,
)
from paysheaf.functions.materialize import materialize
from paysheaf.operators.lookups import education_matches, service_years, tenure_matches
from paysheaf.operators.lookups import NO_DATA_FOUND, OK, TOO_MANY_ROWS
from paysheaf.operators.sales import (
    average_from_groups,
    average_ticket,
    seller_groups,
    seller_sales,
)
from paysheaf.sources.schemas import MONEY, RATE, SETTLEMENT_COLUMNS

SKIPPED = "SKIPPED"

TRACE_COLUMNS = [
    "employee_id",
    "service_years",
    "sales",
    "average",
    "gate",
    "tenure_pct",
    "tenure_status",
    "education_pct",
    "education_status",
    "tenure_allowance",
    "education_allowance",
    "total_earnings",
]


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def _status(matches):
    return (
        F.when(matches == 1, F.lit(OK))
        .when(matches == 0, F.lit(NO_DATA_FOUND))
        .otherwise(F.lit(TOO_MANY_ROWS))
    )


def payroll_frame(
    employees: DataFrame,
    receipts: DataFrame,
    lines: DataFrame,
    bands: DataFrame,
    rates: DataFrame,
    year: int,
    month: int,
    as_of: dt.date | str,
    tenure_year: int = TENURE_YEAR,
    health_code: int = PUBLIC_INSURER,
    share: Decimal = SALES_SHARE,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Every employee with all intermediate values and the settlement columns.

    ``groups`` may carry the :func:`seller_groups` of the year before, if that is also
    the year of the average; by default they come from ``lines``.
    """
    baseline = as_date(as_of).year - 1
    if baseline == year - 1:
        # One pass over the lines gives both the average and the sellers' sales;
        # the groups (one row per seller) are written once so both read them.
        groups = materialize(seller_groups(receipts, lines, baseline) if groups is None else groups)
        ticket = average_from_groups(groups, baseline)
        sales = groups.where(F.col("employee_id").isNotNull()).select("employee_id", "sales_exact")
    else:
        ticket = average_ticket(receipts, lines, baseline)
        sales = seller_sales(receipts, lines, year - 1)
    average = F.broadcast(ticket.select("average"))

    staff = service_years(employees, tenure_year).join(sales, "employee_id", "left")
    staff = staff.withColumn(
        "sales", whole_pesos(F.coalesce(F.col("sales_exact"), F.lit(0).cast(MONEY)))
    ).crossJoin(average)
    staff = staff.withColumn(
        "gate", F.coalesce(F.col("sales") * F.lit(share) > F.col("average"), F.lit(False))
    )

    tenure = tenure_matches(staff, bands).withColumnRenamed("matches", "_tenure_matches")
    tenure = tenure.withColumnRenamed("_pct", "_tenure_rate")
    # One row per distinct service-year value: bounded by the calendar span of hire dates.
    staff = staff.join(F.broadcast(tenure), "service_years", "left")
    education = F.broadcast(
        education_matches(rates)
        .withColumnRenamed("matches", "_edu_matches")
        .withColumnRenamed("_pct", "_edu_rate")
    )
    staff = staff.join(education, "education_code", "left")

    zero = F.lit(Decimal(0)).cast(RATE)
    tenure_n = F.coalesce(F.col("_tenure_matches"), F.lit(0))
    edu_n = F.coalesce(F.col("_edu_matches"), F.lit(0))
    tenure_pct = F.when(F.col("gate") & (tenure_n == 1), F.coalesce("_tenure_rate", zero))
    education_pct = F.when(edu_n == 1, F.coalesce("_edu_rate", zero))
    staff = staff.select(
        "*",
        F.coalesce(tenure_pct, zero).cast(RATE).alias("tenure_pct"),
        F.when(F.col("gate"), _status(tenure_n)).otherwise(F.lit(SKIPPED)).alias("tenure_status"),
        F.coalesce(education_pct, zero).cast(RATE).alias("education_pct"),
        _status(edu_n).alias("education_status"),
    )
    staff = staff.withColumn(
        "tenure_allowance", percent_of(F.col("base_salary"), F.col("tenure_pct"))
    ).withColumn(
        "education_allowance",
        F.when(
            F.col("health_code") == health_code,
            percent_of(F.col("base_salary"), F.col("education_pct")),
        ).otherwise(F.lit(0).cast(MONEY)),
    )
    return staff.select(
        F.lit(month).cast("int").alias("month"),
        F.lit(year).cast("int").alias("year"),
        "employee_id",
        full_name(F.col("first_name"), F.col("paternal_name"), F.col("maternal_name")).alias(
            "employee_name"
        ),
        "base_salary",
        "education_code",
        "health_code",
        "service_years",
        "sales",
        "average",
        "gate",
        "tenure_pct",
        "tenure_status",
        "education_pct",
        "education_status",
        "tenure_allowance",
        "education_allowance",
        fitting_money(
            F.col("base_salary") + F.col("tenure_allowance") + F.col("education_allowance")
        ).alias("total_earnings"),
    )


def payroll_trace(frame: DataFrame) -> DataFrame:
    """The audit columns of :func:`payroll_frame`."""
    return frame.select(*TRACE_COLUMNS)


def compute_payroll(frame: DataFrame) -> DataFrame:
    """The eight settlement columns of :func:`payroll_frame`."""
    return frame.select(*SETTLEMENT_COLUMNS)


def sales_gate(frame: DataFrame) -> DataFrame:
    return frame.select("employee_id", "sales", "average", "gate")


def tenure_allowance(frame: DataFrame) -> DataFrame:
    return frame.select("employee_id", "tenure_allowance")


def education_allowance(
    employees: DataFrame, rates: DataFrame, health_code: int = PUBLIC_INSURER
) -> DataFrame:
    """Education allowance of every employee; needs no sales, so no receipts are read."""
    per_code = F.broadcast(education_matches(rates))
    joined = employees.join(per_code, "education_code", "left")
    zero = F.lit(Decimal(0)).cast(RATE)
    pct = F.when(F.coalesce(F.col("matches"), F.lit(0)) == 1, F.coalesce("_pct", zero))
    pct = F.coalesce(pct, zero)
    return joined.select(
        "employee_id",
        F.when(F.col("health_code") == health_code, percent_of(F.col("base_salary"), pct))
        .otherwise(F.lit(0).cast(MONEY))
        .alias("education_allowance"),
    )


def total_earnings(frame: DataFrame) -> DataFrame:
    return frame.select(
        "employee_id", "base_salary", "tenure_allowance", "education_allowance", "total_earnings"
    )


def settlement_names(employees: DataFrame, year: int, month: int) -> DataFrame:
    """Period and display name as stored in a settlement row."""
    return employees.select(
        F.lit(month).cast("int").alias("month"),
        F.lit(year).cast("int").alias("year"),
        "employee_id",
        full_name(F.col("first_name"), F.col("paternal_name"), F.col("maternal_name")).alias(
            "employee_name"
        ),
    )


def seller_report(
    settlements: DataFrame, employees: DataFrame, employee_type: int = 5
) -> DataFrame:
    """Settlements of current sellers, every period, sorted by year, month, employee."""
    sellers = (
        employees.where(F.col("employee_type") == employee_type).select("employee_id").distinct()
    )
    joined = settlements.join(sellers, "employee_id", "left_semi")
    return joined.select(*SETTLEMENT_COLUMNS).orderBy(
        F.col("year").asc_nulls_last(),
        F.col("month").asc_nulls_last(),
        F.col("employee_id").asc_nulls_last(),
    )


def gate_margin(frame: DataFrame, share: Decimal = SALES_SHARE) -> DataFrame:
    """How far each employee's sales share is above (or below) the average ticket.

    ``margin = sales * share - average``; the gate passes exactly when the margin
    is positive.  NULL when the average is NULL.
    """
    shared = F.col("sales") * F.lit(share)
    return frame.select(
        "employee_id",
        "sales",
        "average",
        shared.cast("decimal(20,2)").alias("sales_share"),
        (shared - F.col("average")).cast("decimal(20,2)").alias("margin"),
        "gate",
    )


def settlement_drift(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Stored settlement rows of the computed period that a recomputation would change.

    One row per stored row whose key the computation also produces and whose
    values differ (NULL equals NULL): the stored and computed total and the
    names of the columns that differ.
    """
    from paysheaf.sources.schemas import SETTLEMENT_KEY, SETTLEMENT_VALUES

    renamed = computed.select(
        *SETTLEMENT_KEY, *[F.col(c).alias(f"new_{c}") for c in SETTLEMENT_VALUES]
    )
    joined = stored.select(*SETTLEMENT_COLUMNS).join(renamed, SETTLEMENT_KEY)
    differs = [
        F.when(~F.col(c).eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in SETTLEMENT_VALUES
    ]
    flagged = joined.withColumn("changed_columns", F.concat_ws(",", *differs))
    return flagged.where(F.col("changed_columns") != "").select(
        "year",
        "month",
        "employee_id",
        F.col("total_earnings").alias("stored_total"),
        F.col("new_total_earnings").alias("computed_total"),
        "changed_columns",
    )
