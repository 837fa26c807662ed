"""Price typos, their repair and the back pay, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import bruteforce as bf
from helpers import data_root, same_rows
from paysheaf.operators.catalogue import guard_product_changes
from paysheaf.operators.payroll_reviews import back_pay
from paysheaf.operators.price_errors import price_errors
from paysheaf.plans import closing_jobs, repair_jobs
from paysheaf.plans.common import job_store
from paysheaf.plans.payroll_jobs import settlements_of
from paysheaf.plans.product_jobs import run_product_changes
from paysheaf.sources.priced_lines import current_lines
from paysheaf.sources.tables import TableStore

GUARDED = (
    "change_id long, changed_at timestamp_ntz, op string, product_id long, outcome string, unit_price decimal(18,2)"
)


def plain_errors(products: list[dict], guarded: list[dict], factor: int = 5) -> dict:
    """Price before each typo, by change id, taking the changes one by one."""
    good = {p["product_id"]: p["unit_price"] for p in products if p["unit_price"] is not None and p["unit_price"] > 0}
    found = {}
    for c in guarded:
        product, price = c["product_id"], c["unit_price"]
        if c["outcome"] != "applied" or c["op"] == "DELETE" or price is None or price <= 0:
            continue
        if c["op"] == "UPDATE" and product in good and price >= factor * good[product]:
            found[c["change_id"]] = good[product]
        else:
            good[product] = price
    return found


changes = st.lists(
    st.tuples(
        st.integers(0, 1),  # product
        st.integers(0, 6),  # hours after the change before
        st.sampled_from(["INSERT", "UPDATE", "UPDATE", "UPDATE", "UPDATE", "DELETE"]),
        st.sampled_from(["applied", "applied", "applied", "rejected"]),
        st.sampled_from([None, "-3", "0", "0.01", "0.04", "0.05", "0.2", "1", "4.99", "5", "5.01", "25", "26", "130", "9999999999999999.99"]),
    ),
    max_size=40,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=changes, first=st.sampled_from([None, "0", "0.05", "7"]))
def test_typos_equal_those_of_one_pass_over_the_feed(spark, feed, first):
    at, guarded = dt.datetime(2024, 1, 1), []
    for number, (product, hours, op, outcome, price) in enumerate(feed):
        # Several changes of a product share an hour, others lie in hours of their own.
        at += dt.timedelta(hours=max(0, hours - 4), seconds=1)
        guarded.append((number, at, op, product, outcome, None if price is None else Decimal(price)))
    products = [{"product_id": 0, "unit_price": None if first is None else Decimal(first)}]
    names = [field.split()[0] for field in GUARDED.split(", ")]
    want = plain_errors(products, [dict(zip(names, row)) for row in guarded])
    catalogue = spark.createDataFrame([tuple(p.values()) for p in products], "product_id long, unit_price decimal(18,2)")
    got = price_errors(catalogue, spark.createDataFrame(guarded, GUARDED)).select("change_id", "good_price").collect()
    assert {row.change_id: row.good_price for row in got} == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_repair_leaves_what_the_feed_without_typos_would(spark, name, monkeypatch):
    folder = os.path.join(data_root(), name)
    products, receipts = bf.load(folder, "products"), bf.load(folder, "receipts")
    whole = bf.guard(products, bf.load(folder, "product_changes"))
    errors = plain_errors(products, whole)
    results, lines = [], []
    for guarded in (whole, [c for c in whole if c["change_id"] not in errors]):
        _, lines = bf.replay(guarded, receipts, bf.load(folder, "receipt_lines"))
        prices = {p["product_id"]: p["unit_price"] for p in products}
        for c in guarded:
            if c["outcome"] == "applied":
                if c["op"] == "DELETE":
                    del prices[c["product_id"]]
                else:
                    prices[c["product_id"]] = c["unit_price"]
        sales: dict = {}
        for line in lines:
            if line["line_total"] is not None:
                sales[line["product_id"]] = sales.get(line["product_id"], 0) + line["line_total"]
        results.append((prices, sales))
    (prices, sales), (prices_after, sales_after) = results
    counts = Counter(c["product_id"] for c in whole if c["change_id"] in errors)
    want = []
    for p in prices.keys() | prices_after.keys() | sales.keys() | sales_after.keys() | counts.keys():
        row = (prices.get(p), prices_after.get(p), sales.get(p), sales_after.get(p))
        if counts[p] or row[0] != row[1] or row[2] != row[3]:
            want.append((p, counts[p], *row))
    assert counts

    store = job_store(spark, folder, "repair-test")
    run_product_changes(store)
    write, stopped = TableStore.write, set()

    def stopping(self, table, *args, **kwargs):
        # Each of these tables stops the repair once.
        if table in ("guarded_changes", "products", "priced_lines_applied", "change_outcomes") and table not in stopped:
            stopped.add(table)
            raise RuntimeError("stopped")
        return write(self, table, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write", stopping)
    for _ in range(4):
        with pytest.raises(RuntimeError, match="stopped"):
            repair_jobs.withdraw_price_errors(store)
    repair = repair_jobs.withdraw_price_errors(store)
    assert repair == repair_jobs.withdraw_price_errors(store) == 2
    for found, expected in (
        (repair_jobs.repaired_products(store, repair), want),
        (current_lines(store), [tuple(line.values()) for line in lines]),
        (store.read("products").select("product_id", "unit_price"), list(prices_after.items())),
        (store.read("withdrawn_changes").select("change_id", "good_price"), list(errors.items())),
    ):
        ok, why = same_rows([tuple(r) for r in found.collect()], expected)
        assert ok, why


def test_back_pay_counts_only_months_that_differ(spark):
    def settled(*rows):
        amounts = [(2024, month, who, None if total is None else Decimal(total)) for month, who, total in rows]
        return spark.createDataFrame(amounts, "year int, month int, employee_id string, total_earnings decimal(18,2)")

    paid = settled((1, "a", "100"), (2, "a", "100"), (3, "a", "90"), (1, "b", None), (1, "c", "50"), (2, "c", "60"), (1, "d", "7"))
    due = settled((1, "a", "100.00"), (2, "a", "120"), (3, "a", "80"), (1, "b", "0"), (1, "c", "60"), (2, "c", "50"))
    got = {tuple(row) for row in back_pay(paid, due).collect()}
    assert got == {("a", 2, 190, 200, 10), ("c", 2, 110, 110, 0), ("d", 1, 7, 0, -7)}


def test_settling_on_changes_equals_closing_month_after_month(spark, sf0001):
    months = range(1, 4)
    closed, settled = (job_store(spark, sf0001, name) for name in ("closed-test", "settled-test"))
    closing_jobs.close_year(closed, months=months)
    settled.write("guarded_changes", guard_product_changes(settled.read("products"), settled.read("product_changes")), version=1)
    repair_jobs.settle_on_changes(settled, months=months)
    ok, why = same_rows(*([tuple(r) for r in settlements_of(store).collect()] for store in (closed, settled)))
    assert ok, why
