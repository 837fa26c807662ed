"""Service years and the exactly-one-row rate lookups.

A lookup must match exactly one rate row: no match or several matches give rate
0 and an error status, even when the duplicates agree, and a single match with a
NULL rate gives 0 without error.  A plain join would duplicate employees, so the
rate tables are first folded to one row per lookup value with a match count.

The rate tables are small and fixed.  For the tenure bands (a range condition)
only the *distinct* service years of the staff are probed against them, so the
nested-loop join touches a few dozen rows; the per-value result (one row per
distinct service-year value, bounded by the calendar span of hire dates) is
then broadcast back to the staff by equality, so the staff is never shuffled.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysheaf.functions.columns import TENURE_YEAR
from paysheaf.sources.schemas import RATE

OK = "OK"
NO_DATA_FOUND = "NO_DATA_FOUND"
TOO_MANY_ROWS = "TOO_MANY_ROWS"


def service_years(employees: DataFrame, tenure_year: int = TENURE_YEAR) -> DataFrame:
    """``tenure_year`` minus the hire year: calendar years, not elapsed time."""
    return employees.withColumn(
        "service_years", (F.lit(tenure_year) - F.year("hire_date")).cast("int")
    )


def _status(matches: Column) -> Column:
    return (
        F.when(matches == 1, F.lit(OK))
        .when(matches == 0, F.lit(NO_DATA_FOUND))
        .otherwise(F.lit(TOO_MANY_ROWS))
    )


def _rate(matches: Column, pct: Column) -> Column:
    zero = F.lit(Decimal(0)).cast(RATE)
    return F.when(matches == 1, F.coalesce(pct, zero)).otherwise(zero).cast(RATE)


def tenure_matches(values: DataFrame, bands: DataFrame, column: str = "service_years") -> DataFrame:
    """For each distinct non-null value of ``column``: band matches and the rate.

    A band matches when ``min_years <= value <= max_years``; NULL bounds and
    bands with max below min match nothing, and identical bands count twice.
    """
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    valid = bands.where(
        F.col("min_years").isNotNull()
        & F.col("max_years").isNotNull()
        & (F.col("min_years") <= F.col("max_years"))
    ).select("min_years", "max_years", "pct", F.lit(1).alias("_band"))
    probed = distinct.join(
        F.broadcast(valid),
        (F.col(column) >= F.col("min_years")) & (F.col(column) <= F.col("max_years")),
        "left",
    )
    return probed.groupBy(column).agg(
        F.count("_band").alias("matches"), F.max("pct").alias("_pct")
    )


def tenure_pct_lookup(
    employees: DataFrame, bands: DataFrame, tenure_year: int = TENURE_YEAR
) -> DataFrame:
    """Every employee with ``service_years``, ``tenure_pct`` and lookup ``status``."""
    staff = service_years(employees, tenure_year)
    # One row per distinct service-year value: bounded by the calendar span of hire dates.
    per_value = F.broadcast(tenure_matches(staff, bands))
    joined = staff.join(per_value, "service_years", "left")
    matches = F.coalesce(F.col("matches"), F.lit(0))
    return joined.select(
        "*",
        _rate(matches, F.col("_pct")).alias("tenure_pct"),
        _status(matches).alias("tenure_status"),
    ).drop("matches", "_pct")


def education_matches(rates: DataFrame) -> DataFrame:
    """Per non-null education code: number of rate rows and the rate."""
    return (
        rates.where(F.col("education_code").isNotNull())
        .groupBy("education_code")
        .agg(F.count(F.lit(1)).alias("matches"), F.max("pct").alias("_pct"))
    )


def education_pct_lookup(employees: DataFrame, rates: DataFrame) -> DataFrame:
    """Every employee with ``education_pct`` and lookup ``education_status``.

    The lookup is made for every employee, whatever the health code.
    """
    per_code = F.broadcast(education_matches(rates))
    joined = employees.join(per_code, "education_code", "left")
    matches = F.coalesce(F.col("matches"), F.lit(0))
    return joined.select(
        "*",
        _rate(matches, F.col("_pct")).alias("education_pct"),
        _status(matches).alias("education_status"),
    ).drop("matches", "_pct")


def tenure_band_conflicts(
    employees: DataFrame, bands: DataFrame, tenure_year: int = TENURE_YEAR
) -> DataFrame:
    """Service-year values held by staff that match no band or several."""
    staff = service_years(employees, tenure_year)
    groups = staff.groupBy("service_years").agg(F.count(F.lit(1)).alias("employees"))
    per_value = tenure_matches(staff, bands)
    joined = groups.join(per_value, "service_years", "left")
    matching = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    return joined.select(
        "service_years",
        matching.alias("matching_bands"),
        F.col("employees").cast("bigint").alias("employees"),
    ).where(F.col("matching_bands") != 1)


def education_rate_conflicts(employees: DataFrame, rates: DataFrame) -> DataFrame:
    """Education codes held by staff that match no rate row or several."""
    groups = employees.groupBy("education_code").agg(F.count(F.lit(1)).alias("employees"))
    joined = groups.join(F.broadcast(education_matches(rates)), "education_code", "left")
    matching = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    return joined.select(
        "education_code",
        matching.alias("matching_rows"),
        F.col("employees").cast("bigint").alias("employees"),
    ).where(F.col("matching_rows") != 1)
