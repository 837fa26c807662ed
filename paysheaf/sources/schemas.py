"""Declared schemas of the input and output tables.

Money is DECIMAL(18,2) pesos, rates are DECIMAL(7,4) percentages (4 means 4%),
timestamps are local wall-clock TIMESTAMP_NTZ.  Tables are always read with these
schemas instead of inferring them.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PESOS = T.DecimalType(18, 0)
RATE = T.DecimalType(7, 4)
MONEY_TOTAL = T.DecimalType(28, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


EMPLOYEES = _struct(
    ("employee_id", T.StringType()),
    ("first_name", T.StringType()),
    ("paternal_name", T.StringType()),
    ("maternal_name", T.StringType()),
    ("hire_date", T.DateType()),
    ("base_salary", MONEY),
    ("education_code", T.IntegerType()),
    ("health_code", T.IntegerType()),
    ("employee_type", T.IntegerType()),
)

RECEIPTS = _struct(
    ("receipt_id", T.LongType()),
    ("receipt_ts", T.TimestampNTZType()),
    ("employee_id", T.StringType()),
)

RECEIPT_LINES = _struct(
    ("receipt_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.LongType()),
    ("line_total", MONEY),
)

PRODUCTS = _struct(
    ("product_id", T.LongType()),
    ("description", T.StringType()),
    ("unit_price", MONEY),
)

PRODUCT_CHANGES = _struct(
    ("change_id", T.LongType()),
    ("changed_at", T.TimestampNTZType()),
    ("op", T.StringType()),
    ("product_id", T.LongType()),
    ("description", T.StringType()),
    ("unit_price", MONEY),
)

TENURE_BANDS = _struct(
    ("min_years", T.IntegerType()),
    ("max_years", T.IntegerType()),
    ("pct", RATE),
)

EDUCATION_RATES = _struct(
    ("education_code", T.IntegerType()),
    ("pct", RATE),
)

SETTLEMENTS = _struct(
    ("month", T.IntegerType()),
    ("year", T.IntegerType()),
    ("employee_id", T.StringType()),
    ("employee_name", T.StringType()),
    ("base_salary", MONEY),
    ("tenure_allowance", MONEY),
    ("education_allowance", MONEY),
    ("total_earnings", MONEY),
)

ERROR_LOG = _struct(
    ("error_id", T.LongType()),
    ("routine", T.StringType()),
    ("reason", T.StringType()),
    ("detail", T.StringType()),
    ("employee_id", T.StringType()),
)

CHANGE_OUTCOMES = _struct(
    ("change_id", T.LongType()),
    ("op", T.StringType()),
    ("product_id", T.LongType()),
    ("outcome", T.StringType()),
    ("error_code", T.IntegerType()),
    ("breach", T.BooleanType()),
    ("lines_repriced", T.LongType()),
)

# Receipt lines kept by product: their current total, the one they came with, and the partition.
PRICED_LINES = T.StructType(
    [*RECEIPT_LINES.fields, T.StructField("received_total", MONEY), T.StructField("bucket", T.IntegerType())]
)

# What each payroll run was asked to do; ``since`` is the first month of a catch-up run.
PAYROLL_RUNS = _struct(
    ("run_id", T.IntegerType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("as_of", T.StringType()),
    ("tenure_year", T.IntegerType()),
    ("frame_run", T.IntegerType()),
    ("since", T.StringType()),
)

# Kept sales totals, per receipt and per seller and year.
RECEIPT_TOTALS = _struct(
    ("receipt_id", T.LongType()),
    ("employee_id", T.StringType()),
    ("total", MONEY_TOTAL),
    ("priced_lines", T.LongType()),
    ("year", T.IntegerType()),
)
SELLER_TOTALS = _struct(
    ("employee_id", T.StringType()),
    ("receipts", T.LongType()),
    ("total", MONEY_TOTAL),
    ("sales", PESOS),
    ("year", T.IntegerType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "employees": EMPLOYEES,
    "receipts": RECEIPTS,
    "receipt_lines": RECEIPT_LINES,
    "products": PRODUCTS,
    "product_changes": PRODUCT_CHANGES,
    "tenure_bands": TENURE_BANDS,
    "education_rates": EDUCATION_RATES,
    "settlements": SETTLEMENTS,
    "error_log": ERROR_LOG,
    "change_outcomes": CHANGE_OUTCOMES,
    "received_changes": PRODUCT_CHANGES,
    "priced_lines": PRICED_LINES,
    "payroll_runs": PAYROLL_RUNS,
    "receipt_totals": RECEIPT_TOTALS,
    "seller_totals": SELLER_TOTALS,
}

SETTLEMENT_COLUMNS = [f.name for f in SETTLEMENTS.fields]
SETTLEMENT_KEY = ["year", "month", "employee_id"]
SETTLEMENT_VALUES = [
    "employee_name",
    "base_salary",
    "tenure_allowance",
    "education_allowance",
    "total_earnings",
]
ERROR_COLUMNS = [f.name for f in ERROR_LOG.fields]
