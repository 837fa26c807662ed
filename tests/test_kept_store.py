"""Jobs on a store that is kept between runs."""

from __future__ import annotations

import pytest

from paysheaf.plans import payroll_jobs
from paysheaf.plans.product_jobs import run_product_changes
from paysheaf.sources.tables import TableStore


def test_next_month_is_paid_after_a_stopped_run(spark, sf0001, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "store"), seed_folder=sf0001)

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "replace_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            payroll_jobs.run_monthly_payroll(store, 2024, 6, "2024-06-30")
    logged = store.read_appends("error_log").count()
    payroll_jobs.run_monthly_payroll(store, 2024, 7, "2024-07-31")
    paid = {r.month: r["count"] for r in payroll_jobs.settlements_of(store).where("year = 2024").groupBy("month").count().collect()}
    assert paid[7] > 0 and paid[6] >= paid[7]
    assert store.read_appends("error_log").count() == 2 * logged


def test_second_feed_is_applied_on_top_of_the_first(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), seed_folder=sf0001)
    feed = store.read("product_changes")
    middle = feed.approxQuantile("change_id", [0.5], 0.0)[0]
    early, late = feed.where(f"change_id <= {middle}"), feed.where(f"change_id > {middle}")
    first = {r.change_id for r in run_product_changes(store, early).collect()}
    second = {r.change_id for r in run_product_changes(store, late).collect()}
    assert first == {r.change_id for r in early.collect()}
    assert second == {r.change_id for r in late.collect()}
    assert store.committed("products") == [1, 2]
