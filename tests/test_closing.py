"""Monthly closings and the comparison of both feed orders, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from helpers import data_root, duck, same_rows
from paysheaf.operators import errors
from paysheaf.operators.feed_orders import compare_feed_orders
from paysheaf.plans import closing_jobs, payroll_jobs
from paysheaf.plans.common import job_store, tables
from paysheaf.plans.oracle_sql import COMPUTE_PAYROLL_SQL
from paysheaf.sources.priced_lines import current_lines
from paysheaf.sources.tables import TableStore

MONTHS = range(1, 5)


def expected_closings(spark, folder: str) -> tuple[list[tuple], list[tuple], int]:
    """Settlements, lines and number of new errors after ``MONTHS``, month by month."""
    products, lines = bf.load(folder, "products"), bf.load(folder, "receipt_lines")
    receipts, feed = bf.load(folder, "receipts"), bf.distinct_by_id(bf.load(folder, "product_changes"))
    t = tables(spark, folder)
    schema = pq.read_schema(os.path.join(folder, "receipt_lines.parquet"))
    settled = {(s["year"], s["month"], s["employee_id"]): tuple(s.values()) for s in bf.load(folder, "settlements")}
    taken: set[int] = set()
    n_errors = 0
    for month in MONTHS:
        new = [c for c in feed if c["changed_at"] < dt.datetime(2024, month + 1, 1) and c["change_id"] not in taken]
        taken |= {c["change_id"] for c in new}
        guarded = bf.guard(products, new)
        _, lines = bf.replay(guarded, receipts, lines)
        exists = {p["product_id"] for p in products}
        for c in guarded:
            if c["outcome"] == "applied" and c["op"] != "UPDATE":
                (exists.add if c["op"] == "INSERT" else exists.discard)(c["product_id"])
        products = [{"product_id": p} for p in exists]
        con = duck(folder)
        con.execute("DROP VIEW receipt_lines")
        con.register("receipt_lines", pa.Table.from_pylist(lines, schema=schema))
        frame = payroll_jobs._frame(t, month=month, lines=spark.createDataFrame(pa.Table.from_pylist(lines, schema=schema)))
        bad = {r.employee_id for r in errors.quarantine_settlements(frame).collect()}
        n_errors += errors.error_candidates(frame).count()
        for _, year, employee, *rest in con.sql(COMPUTE_PAYROLL_SQL).fetchall():
            if employee not in bad:
                settled[year, month, employee] = (month, year, employee, *rest)
    return list(settled.values()), [tuple(line.values()) for line in lines], n_errors


def test_closings_with_stops_equal_the_months_worked_out_one_by_one(spark, sf0001, monkeypatch):
    store = job_store(spark, sf0001, "closing-test")
    write, stops = TableStore.write, Counter()

    def stopping(self, name, *args, **kwargs):
        # Each of these tables stops the job once, at its second write.
        if name in ("month_closings", "products", "change_outcomes", "payroll_runs", "error_log", "settlements_applied"):
            stops[name] += 1
            if stops[name] == 2:
                raise RuntimeError("stopped")
        return write(self, name, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write", stopping)
    for _ in range(6):
        with pytest.raises(RuntimeError, match="stopped"):
            closing_jobs.close_year(store, months=MONTHS)
    closing_jobs.close_year(store, months=MONTHS)
    settlements, lines, n_errors = expected_closings(spark, sf0001)
    for found, want in ((payroll_jobs.settlements_of(store), settlements), (current_lines(store), lines)):
        ok, why = same_rows([tuple(r) for r in found.collect()], want)
        assert ok, why
    log = store.read_appends("error_log")
    assert log.count() == n_errors == log.select("error_id").distinct().count()
    before = store.committed("error_log")
    closing_jobs.close_year(store, months=MONTHS)
    assert store.committed("error_log") == before


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_feed_orders_differ_where_two_plain_passes_differ(spark, name):
    folder = os.path.join(data_root(), name)
    products, changes = bf.load(folder, "products"), bf.load(folder, "product_changes")
    results = []
    for arrival in (False, True):
        guarded = bf.guard(products, changes, arrival=arrival)
        _, lines = bf.replay(guarded, bf.load(folder, "receipts"), bf.load(folder, "receipt_lines"))
        rows = {p["product_id"]: (p["description"], p["unit_price"]) for p in products}
        for c in guarded:
            if c["outcome"] == "applied":
                if c["op"] == "INSERT":
                    rows[c["product_id"]] = (c["description"], c["unit_price"])
                elif c["op"] == "DELETE":
                    del rows[c["product_id"]]
                else:
                    rows[c["product_id"]] = (rows[c["product_id"]][0], c["unit_price"])
        sales: dict = {}
        for line in lines:
            if line["line_total"] is not None:
                sales[line["product_id"]] = sales.get(line["product_id"], 0) + line["line_total"]
        results.append({p: (p in rows, *rows.get(p, (None, None)), sales.get(p)) for p in rows.keys() | sales.keys()})
    absent = (False, None, None, None)
    both = {p: (results[0].get(p, absent), results[1].get(p, absent)) for p in results[0].keys() | results[1].keys()}
    want = [(p, *[value for pair in zip(a, b) for value in pair]) for p, (a, b) in both.items() if a != b]
    t = tables(spark, folder)
    got = compare_feed_orders(t.products, t.product_changes, t.receipts, t.receipt_lines)
    assert want
    ok, why = same_rows([tuple(r) for r in got.collect()], want)
    assert ok, why


def test_feed_in_order_leaves_nothing_to_reconcile(spark, sf0001):
    t = tables(spark, sf0001)
    rows = sorted(t.product_changes.collect(), key=lambda c: (c.changed_at, c.change_id))
    numbers = {change: n for n, change in enumerate(dict.fromkeys(c.change_id for c in rows))}
    ordered = spark.createDataFrame([(numbers[c.change_id], *c[1:]) for c in rows], t.product_changes.schema)
    assert compare_feed_orders(t.products, ordered, t.receipts, t.receipt_lines).count() == 0
