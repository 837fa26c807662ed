"""Approximate reports within their error bounds; live rollups equal the batch reports."""

from __future__ import annotations

import math
import os
import pathlib
import tempfile
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq

from helpers import same_rows
from paysheaf.plans import sales_reports
from paysheaf.plans.common import job_store
from paysheaf.streaming import sales as sales_stream


def test_approx_receipt_counts_within_five_percent(spark, sf001):
    exact = {
        r.year: r.receipts
        for r in sales_reports.average_ticket_by_year(spark, sf001).collect()
    }
    approx = {r.year: r.receipts_estimate for r in sales_reports.approx_receipt_count_by_year(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for year, count in exact.items():
        assert abs(approx[year] - count) <= 0.05 * count, (year, approx[year], count)


def test_approx_deciles_within_rank_error(spark, sf001):
    values = sorted(
        r.sales for r in sales_reports.employee_annual_sales(spark, sf001).collect()
    )
    n = len(values)
    slack = math.ceil(0.01 * n)
    for row in sales_reports.approx_employee_sales_quantiles(spark, sf001).collect():
        rank = math.ceil(row.q * n)
        low, high = max(1, rank - slack), min(n, rank + slack)
        assert row.sales_quantile in values[low - 1 : high], (row.q, row.sales_quantile)


def _write_parts(source: str, target: str, name: str, parts: int, which: list[int]) -> None:
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    for i in which:
        pq.write_table(table.slice(i * size, size), os.path.join(target, f"{name}_{i}.parquet"))


def test_live_rollups_survive_restart_and_equal_batch(spark, sf001):
    staged = tempfile.mkdtemp(prefix="run-rollup-", dir="/tmp")
    # Lines arrive well before their receipts: all line files first, receipts later.
    _write_parts(sf001, staged, "receipt_lines", 3, [0, 1, 2])
    _write_parts(sf001, staged, "receipts", 3, [0])
    store = job_store(spark, staged, "rollup-test")
    keys = ["employee_id", "year"]

    def run():
        query = sales_stream.start_sales_stream(
            store,
            sales_stream.read_stream(spark, staged, "receipts", 1),
            sales_stream.read_stream(spark, staged, "receipt_lines", 1),
            keys,
            "rollup",
            f"{store.root}/_checkpoints/rollup",
        )
        query.awaitTermination()

    run()
    _write_parts(sf001, staged, "receipts", 3, [1, 2])
    run()
    got = sales_stream.employee_sales_view(sales_stream.current_rollup(store, "rollup", keys))
    expected = sales_reports.employee_sales_by_year(spark, sf001)
    ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert ok, why


def test_live_rollups_keep_no_join_state_and_match_late_lines(spark):
    # Receipt 1 has lines in three batches, one before it; receipt 2 has none; line 9 has no receipt.
    store = job_store(spark, tempfile.mkdtemp(prefix="run-rollup-", dir="/tmp"), "rollup-batches")
    receipt, line = "receipt_id bigint, receipt_ts timestamp_ntz, employee_id string", "receipt_id bigint, line_total decimal(18,2)"
    at = datetime(2023, 5, 1)
    batches = [
        ([(2, at, "a")], [(1, Decimal("1.50")), (9, Decimal("8.00"))]),
        ([(1, at, "a"), (3, None, "a")], [(1, Decimal("2.00")), (1, Decimal("2.00"))]),
        ([], [(1, None), (1, Decimal("4.00")), (3, Decimal("9.00"))]),
    ]
    for number, (receipts, lines) in enumerate(batches):
        events = sales_stream.sales_events(
            spark.createDataFrame(receipts, receipt), spark.createDataFrame(lines, line), ["year"]
        )
        assert "Join" not in events._jdf.queryExecution().optimizedPlan().toString()
        for _ in range(2):  # The second time, the batch is replayed.
            sales_stream.merge_sales_batch(store, "rollup", ["year"], events, number)
    rows = sales_stream.current_rollup(store, "rollup", ["year"]).collect()
    assert [tuple(r) for r in rows] == [(2023, 2, Decimal("9.50"), 4)]


def test_live_seller_sales_match_receipts_that_come_late_or_twice(spark):
    store = job_store(spark, tempfile.mkdtemp(prefix="run-rollup-", dir="/tmp"), "seller-batches")
    receipt, line = "receipt_id bigint, receipt_ts timestamp_ntz, employee_id string", "receipt_id bigint, line_total decimal(18,2)"
    at, keys = datetime(2023, 5, 1), ["employee_id", "year"]
    batches = [
        ([], [(1, Decimal("3.00")), (2, Decimal("5.00"))]),
        ([(1, at, "a"), (1, at, "a"), (2, at, None)], []),
        ([(1, at, "b"), (None, at, "b")], [(1, Decimal("4.00")), (None, Decimal("7.00"))]),
    ]
    for number, (receipts, lines) in enumerate(batches):
        events = sales_stream.sales_events(spark.createDataFrame(receipts, receipt), spark.createDataFrame(lines, line), keys)
        sales_stream.merge_sales_batch(store, "rollup", keys, events, number)
    assert "rollup_arrivals" in {path.name for path in pathlib.Path(store.root.removeprefix("file:")).iterdir()}
    rows = sales_stream.employee_sales_view(sales_stream.current_rollup(store, "rollup", keys)).collect()
    assert sorted(map(tuple, rows)) == [("a", 2023, 2, Decimal(14)), ("b", 2023, 2, Decimal(7))]
