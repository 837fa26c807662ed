"""Kept sales totals, and catch-up payroll runs, against totals and rows worked out anew."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from helpers import data_root, same_rows
from paysheaf.operators import sales
from paysheaf.plans import payroll_jobs, product_jobs
from paysheaf.plans.common import job_store
from paysheaf.sources import sales_totals
from paysheaf.sources.priced_lines import current_lines
from paysheaf.sources.tables import TableStore


def rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def kept(store) -> list[tuple]:
    return rows(store.read_partitioned(sales_totals.SELLERS).select("employee_id", "year", "receipts", "sales"))


def receipt_sums(receipts, lines) -> dict:
    ids = {r.receipt_id for r in receipts.select("receipt_id").collect()}
    sums = {r.receipt_id: r.total_sales or 0 for r in sales.receipt_totals(lines).collect() if r.receipt_id in ids}
    return {i: sums.get(i, 0) for i in ids}


def stop_once(monkeypatch, tables) -> None:
    """Each of the ``tables`` stops the job once, at its first write."""
    write, stops = TableStore.write, Counter()

    def stopping(self, name, *args, **kwargs):
        stops[name] += 1
        if name in tables and stops[name] == 1:
            raise RuntimeError("stopped")
        return write(self, name, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write", stopping)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_refreshed_totals_equal_those_built_anew(spark, name, monkeypatch):
    folder = os.path.join(data_root(), name)
    stops = ["receipt_total_changes", "seller_total_changes", "receipt_totals_applied", "seller_totals_staged"]
    stop_once(monkeypatch, stops)
    for _ in stops:
        with pytest.raises(RuntimeError, match="stopped"):
            product_jobs.sales_totals_refresh(spark, folder, run=f"test-{name}")
    found = rows(product_jobs.sales_totals_refresh(spark, folder, run=f"test-{name}"))
    store = job_store(spark, folder, "sales-totals", f"test-{name}")
    receipts, lines = store.read("receipts"), store.read("receipt_lines")

    before, after = receipt_sums(receipts, lines), receipt_sums(receipts, current_lines(store))
    changed = Counter(
        (r.employee_id, r.receipt_ts.year) for r in receipts.collect()
        if r.employee_id is not None and r.receipt_ts is not None and before[r.receipt_id] != after[r.receipt_id]
    )
    old, new = (
        {(r.employee_id, r.year): r.sales for r in sales.employee_sales_by_year(receipts, table).collect()}
        for table in (lines, current_lines(store))
    )
    assert changed
    ok, why = same_rows(found, [(*key, n, old[key], new[key]) for key, n in changed.items()])
    assert ok, why
    ok, why = same_rows(kept(store), rows(sales.employee_sales_by_year(receipts, current_lines(store))))
    assert ok, why
    totals = {r.receipt_id: r.total for r in store.read_partitioned(sales_totals.RECEIPTS).collect()}
    assert totals == after
    assert sales_totals.refresh_totals(store) == []


def test_refresh_reads_the_kept_receipts_once(spark, sf0001, monkeypatch):
    store = job_store(spark, sf0001, "read-once")
    sales_totals.build_totals(store)
    product_jobs.run_product_changes(store)
    read, reads = TableStore.read_partitioned, Counter()

    def counting(self, name):
        reads[name] += 1
        return read(self, name)

    monkeypatch.setattr(TableStore, "read_partitioned", counting)
    assert sales_totals.refresh_totals(store) == [1]
    assert reads[sales_totals.RECEIPTS] == 1


def test_payroll_on_kept_totals_reads_no_lines(spark, sf0001, monkeypatch):
    plain, keeping = job_store(spark, sf0001, "plain"), job_store(spark, sf0001, "keeping")
    sales_totals.build_totals(keeping)
    for store in (plain, keeping):
        product_jobs.run_product_changes(store)
    payroll_jobs.run_monthly_payroll(plain, 2024, 6, "2024-06-30")
    sales_totals.refresh_totals(keeping)
    read = TableStore.read

    def without_lines(self, name):
        assert name != "receipt_lines"
        return read(self, name)

    monkeypatch.setattr(TableStore, "read", without_lines)
    payroll_jobs.run_monthly_payroll(keeping, 2024, 6, "2024-06-30")
    ok, why = same_rows(rows(payroll_jobs.settlements_of(keeping)), rows(payroll_jobs.settlements_of(plain)))
    assert ok, why


def test_catch_up_run_settles_nobody_twice(spark, sf0001, monkeypatch):
    earlier = rows(job_store(spark, sf0001, "seed").read("settlements"))
    expected = rows(payroll_jobs.missed_settlements(spark, sf0001))
    stops = ["missed_payroll", "error_log", "settlements_staged", "settlements_applied"]
    stop_once(monkeypatch, stops)
    for _ in stops:
        with pytest.raises(RuntimeError, match="stopped"):
            payroll_jobs.missed_settlements(spark, sf0001, run="test")
    assert expected
    ok, why = same_rows(rows(payroll_jobs.missed_settlements(spark, sf0001, run="test")), expected)
    assert ok, why
    assert payroll_jobs.missed_settlements(spark, sf0001, run="test").count() == 0
    store = job_store(spark, sf0001, "missed", "test")
    ok, why = same_rows(rows(payroll_jobs.settlements_of(store)), earlier + expected)
    assert ok, why
    ids = [r.error_id for r in store.read_log("error_log").select("error_id").collect()]
    assert len(ids) == len(set(ids))
