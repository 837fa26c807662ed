"""Column expressions shared by the operators.

All money arithmetic stays in decimals: Python floats would turn a decimal
column into a double and break the strict thresholds (``38400 * 0.17 > 6528`` is
false in decimal but true in double).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysheaf.sources.schemas import MONEY, PESOS

# Rule constants of the payroll and the repricing trigger.
SALES_SHARE = Decimal("0.17")  # share of own sales that must beat the average ticket
PRICE_FACTOR = Decimal("1.1")  # a new unit price above 110% of the average reprices lines
PUBLIC_INSURER = 1  # health code of the public insurer, which gets the education allowance
SELLER_TYPE = 5  # employee_type of sellers
TENURE_YEAR = 2024  # year the service years are counted against
HUNDRED = Decimal(100)

# Error codes raised by the weekday guard of the catalogue.
INSERT_BLOCKED = -20501  # insert on Monday to Friday
DELETE_BLOCKED = -20500  # delete on Monday to Friday
DUPLICATE_KEY = -1  # weekend insert of a product that already exists


def ts_literal(value: str) -> Column:
    """A TIMESTAMP_NTZ literal, folded at planning time."""
    return F.lit(value).cast("timestamp_ntz")


def year_start(year: int) -> Column:
    return ts_literal(f"{year:04d}-01-01 00:00:00")


def in_calendar_year(ts: Column, year: int) -> Column:
    """``ts`` falls in calendar ``year``.

    Written as a half-open range so that parquet min/max statistics can skip
    row groups; ``year(ts) = y`` would push down nothing but ``IS NOT NULL``.
    """
    return (ts >= year_start(year)) & (ts < year_start(year + 1))


def round_pesos(value: Column) -> Column:
    """Round to a whole peso, half away from zero, exactly in decimal."""
    return F.round(value, 0)


def whole_pesos(value: Column) -> Column:
    return round_pesos(value).cast(PESOS)


def money(value: Column) -> Column:
    return value.cast(MONEY)


def fitting_money(value: Column) -> Column:
    """``value`` as money, NULL where it has too many digits, so that one row cannot end a run."""
    return value.try_cast(MONEY)


def percent_of(amount: Column, pct: Column) -> Column:
    """``round(amount * pct / 100)`` as money; NULL when ``amount`` is NULL or the result does not fit."""
    return fitting_money(round_pesos(amount * pct / F.lit(HUNDRED)))


def ticket_average(total_sales: Column, receipts: Column) -> Column:
    """Average receipt value: 0 without receipts, NULL without priced lines.

    Halves round away from zero.  The division is one of whole cents, so no
    decimals are cut off before rounding.
    """
    total = total_sales.cast("decimal(28,2)")
    count = receipts.cast("decimal(20,0)")
    halves = (F.abs(total) * 200).cast("decimal(34,0)") + count * 100
    whole = (halves - halves % (count * 200)) / (count * 200)
    return (
        F.when(receipts == 0, F.lit(Decimal(0)).cast(PESOS))
        .when(total.isNull(), F.lit(None).cast(PESOS))
        .otherwise(F.when(total < 0, -whole).otherwise(whole).cast(PESOS))
    )


def exceeds(value: Column, base: Column, factor: Decimal) -> Column:
    """``value > base * factor``, strict and exact; false when either is NULL."""
    return F.coalesce(value > base * F.lit(factor), F.lit(False))


def full_name(first: Column, paternal: Column, maternal: Column) -> Column:
    """First, paternal and maternal name joined by single spaces.

    A NULL part counts as the empty string, so both spaces always stay; the parts
    are kept exactly as stored.
    """
    return F.concat(
        F.coalesce(first, F.lit("")),
        F.lit(" "),
        F.coalesce(paternal, F.lit("")),
        F.lit(" "),
        F.coalesce(maternal, F.lit("")),
    )


def is_weekday(ts: Column) -> Column:
    """Monday to Friday (Spark's ``weekday`` counts Monday as 0)."""
    return F.weekday(ts) < 5
