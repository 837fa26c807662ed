"""Kept sums of a year's sales, the lines that new prices write, and the price audit, on a few made-up rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paysheaf.functions.scans import number_rows
from paysheaf.operators.sales import seller_groups
from paysheaf.operators.till_prices import till_price_audit
from paysheaf.sources import priced_lines, year_sales
from paysheaf.sources.schemas import SCHEMAS
from paysheaf.sources.tables import TableStore

PRICES = "product_id bigint, unit_price decimal(18,2)"


@pytest.fixture
def store(spark, tmp_path):
    sellers = ["a", "a", "b", None, "c"]
    receipts = [(n, datetime(2023 if n < 9 else 2022, 5, 1), sellers[n % 5]) for n in (*range(12), 3)]
    lines = [(n % 13, p, n % 4 - 1, None if n % 5 == 0 else Decimal(n)) for n in range(60) for p in (1, 2, None)]
    for name, rows in (("receipts", receipts), ("receipt_lines", lines)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return TableStore(spark, f"{tmp_path}/store", seed_folder=str(tmp_path))


def test_new_prices_write_only_lines_of_their_products(spark, store):
    prices = spark.createDataFrame([(2, Decimal(7))], PRICES)
    priced_lines.write_prices(store, prices.limit(0), prices, 1)
    written = store.read_partitioned(priced_lines.TABLE)
    assert {row.product_id for row in written.collect()} == {2} and written.count() == 60
    assert priced_lines.current_lines(store).count() == 180


def test_sellers_sales_at_new_prices_equal_those_of_the_repriced_lines(spark, store):
    prices = spark.createDataFrame([(2, Decimal("7.50"))], PRICES)
    priced_lines.write_prices(store, prices.limit(0), prices, 1)
    want = seller_groups(store.read("receipts"), priced_lines.current_lines(store), 2023)
    got = year_sales.seller_groups_at(store, 2023, prices)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_few_rows_are_numbered_in_few_tasks(spark):
    numbered = number_rows(spark.range(50, numPartitions=5), ["id"], F.lit(0), "n")
    assert numbered.select(F.spark_partition_id()).distinct().count() == 1
    assert all(row.n == row.id + 1 for row in numbered.collect())


def test_sales_meet_the_price_of_their_moment_without_an_ordered_scan(spark):
    change, end = datetime(2024, 3, 5, 12), datetime(2024, 5, 1)
    history = spark.createDataFrame(
        [(1, 0, Decimal(10), None, change), (1, 7, Decimal(20), change, change), (1, 8, Decimal(30), change, end)],
        "product_id bigint, version_change_id bigint, unit_price decimal(18,2), valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    sold = [datetime(2023, 1, 1), datetime(2024, 3, 5, 11), change, datetime(2024, 4, 30), end, None]
    receipts = spark.createDataFrame([(n, at, "a") for n, at in enumerate(sold)], SCHEMAS["receipts"])
    lines = spark.createDataFrame([(n, 1, 1, Decimal(30)) for n in range(len(sold))], SCHEMAS["receipt_lines"])
    audit = till_price_audit(history, receipts, lines)
    got = {(r.version_change_id, r.year, r.lines, r.at_price) for r in audit.collect()}
    assert got == {(0, 2023, 1, 0), (0, 2024, 1, 0), (8, 2024, 2, 2)}
    assert "Window" not in audit._jdf.queryExecution().toString()
