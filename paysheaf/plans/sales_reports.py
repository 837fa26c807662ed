"""Sales report jobs: yearly totals, receipt counts, average tickets and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysheaf.operators import sales
from paysheaf.operators.payroll import as_date
from paysheaf.plans.common import AS_OF, PAY_YEAR, SALES_YEAR, tables


def annual_sales_total(spark: SparkSession, folder: str, year: int = SALES_YEAR) -> DataFrame:
    """Total sales of one calendar year."""
    t = tables(spark, folder)
    return sales.annual_sales_total(t.receipts, t.receipt_lines, year)


def annual_receipt_count(spark: SparkSession, folder: str, year: int = SALES_YEAR) -> DataFrame:
    """Distinct receipts dated in one calendar year."""
    t = tables(spark, folder)
    return sales.annual_receipt_count(t.receipts, year)


def average_ticket(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Average receipt of the calendar year before ``as_of``."""
    t = tables(spark, folder)
    return sales.average_ticket(t.receipts, t.receipt_lines, as_date(as_of).year - 1)


def average_ticket_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return sales.average_ticket_by_year(t.receipts, t.receipt_lines)


def employee_annual_sales(
    spark: SparkSession, folder: str, payroll_year: int = PAY_YEAR
) -> DataFrame:
    t = tables(spark, folder)
    return sales.employee_annual_sales(t.employees, t.receipts, t.receipt_lines, payroll_year)


def employee_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return sales.employee_sales_by_year(t.receipts, t.receipt_lines)


def product_annual_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return sales.product_annual_sales(t.receipts, t.receipt_lines)


def sales_data_quality_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return sales.sales_data_quality_by_year(t.employees, t.products, t.receipts, t.receipt_lines)


def approx_receipt_count_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return sales.approx_receipt_count_by_year(t.receipts)


def approx_employee_sales_quantiles(
    spark: SparkSession, folder: str, payroll_year: int = PAY_YEAR
) -> DataFrame:
    t = tables(spark, folder)
    per_employee = sales.employee_annual_sales(
        t.employees, t.receipts, t.receipt_lines, payroll_year
    )
    return sales.approx_sales_quantiles(per_employee)
