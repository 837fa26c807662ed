"""Repairing what price typos in the change feed did: to catalogue and receipt lines, and to the staff's pay."""

from __future__ import annotations

import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysheaf.functions.materialize import materialize
from paysheaf.operators import catalogue, errors, payroll, payroll_reviews, repricing, sales
from paysheaf.operators.feed_orders import product_sums
from paysheaf.operators.price_errors import compare_repair, price_errors
from paysheaf.operators.settlements import upsert_settlements
from paysheaf.plans.common import PAY_YEAR, TENURE_YEAR, job_store
from paysheaf.plans.payroll_jobs import FRAME_TABLE, PERIOD, settlements_of
from paysheaf.plans.product_jobs import GUARDED, WITHDRAWN, apply_batch, run_product_changes
from paysheaf.sources import priced_lines, year_sales
from paysheaf.sources.tables import TableStore

# What each seller sold of the products that a year's changes reprice.
REPRICED_SALES = "repriced_sales"


def withdraw_price_errors(store: TableStore) -> int:
    """Replace the latest batch of changes by one without its price typos; returns that batch's number.

    Catalogue and receipt lines become what they would be without the typos, which are
    kept in a table of their own.  Call again to go on after a stop; a batch that is
    itself such a repair is left as it is.
    """
    done, repairs = store.committed("change_outcomes"), store.committed(WITHDRAWN)
    if not done:
        raise ValueError("no batch of changes was applied yet")
    if done[-1] in repairs:
        return done[-1]
    faulty, repair = done[-1], done[-1] + 1
    if store.has_version(GUARDED, repair) and repair not in repairs:
        raise RuntimeError(f"batch {repair} stopped half-way; finish it first")
    guarded = store.read_version(GUARDED, faulty)
    store.write(WITHDRAWN, price_errors(store.read_before("products", faulty), guarded), version=repair)
    # Updates never decide whether a product exists, so all other changes keep their labels.
    left = guarded.join(store.read_version(WITHDRAWN, repair).select("change_id"), "change_id", "left_anti")
    store.write(GUARDED, left.select(guarded.columns), version=repair)
    apply_batch(store, repair, faulty)
    return repair


def repaired_products(store: TableStore, repair: int) -> DataFrame:
    """What a repair changed, per product, against the batch that it replaced."""
    versions = (repair - 1, repair)
    return compare_repair(
        store.read_version(WITHDRAWN, repair),
        tuple(store.read_version("products", version) for version in versions),
        product_sums(store.read("receipt_lines")),
        tuple(priced_lines.prices_at(store, version) for version in versions),
    )


def settle_on_changes(
    store: TableStore, year: int = PAY_YEAR, tenure_year: int = TENURE_YEAR, months: range = range(1, 13)
) -> None:
    """Settle months of a year, each on the lines as the changes made until its end had repriced them.

    Gives the settlements of closing month after month, but takes the store's guarded
    changes in one pass, works out amounts only for months that bring new line prices,
    and writes all months together.  Called again, it goes on after a stop.
    """
    receipts, lines, guarded = store.read("receipts"), store.read("receipt_lines"), store.read_version(GUARDED, 1)
    if not store.has_version("repricing_replay", 1):
        stats, totals = year_sales.baseline_sales(store, guarded, priced_lines.prices_at(store, 0))
        replay = repricing.repricing_replay(guarded, receipts, lines, stats=stats, totals=totals)
        store.write("repricing_replay", replay, version=1)
    breaches = repricing.price_breaches_ordered(store.read_version("repricing_replay", 1))
    if not store.has_version(REPRICED_SALES, 1):
        repriced_products = materialize(breaches.select("product_id").distinct())
        store.write(REPRICED_SALES, sales.seller_product_sums(receipts, lines, repriced_products, year - 1), version=1)
    sold = store.read_version(REPRICED_SALES, 1)
    starts = [date(year + month // 12, month % 12 + 1, 1).isoformat() for month in months]
    made = F.col("changed_at")
    # One row per month at most.
    passed = F.size(F.filter(F.array(*map(F.lit, starts)), lambda start: start.cast("timestamp_ntz") <= made))
    repriced = {row.passed for row in breaches.select(passed.alias("passed")).distinct().collect()}
    settled = []
    for place, (month, end) in enumerate(zip(months, starts)):
        if place == 0 or place in repriced:
            frame_of = month
            if not store.has_version(FRAME_TABLE, month):
                before = breaches.where(made < F.lit(end).cast("timestamp_ntz"))
                prices = repricing.last_breach_prices(before).withColumnRenamed("_new_price", "unit_price")
                frame = payroll.payroll_frame(
                    store.read("employees"), receipts, lines, store.read("tenure_bands"), store.read("education_rates"),
                    year, month, f"{year}-12-31", tenure_year,
                    groups=sales.groups_at_prices(year_sales.seller_groups(store, year - 1), sold, prices),
                )
                store.write(FRAME_TABLE, frame, version=month)
        settled.append(store.read_version(FRAME_TABLE, frame_of).withColumn("month", F.lit(month).cast("int")))
    new = payroll.compute_payroll(errors.storable_settlements(reduce(DataFrame.unionByName, settled)))
    store.ensure_partitioned("settlements", PERIOD)
    earlier = store.read_partitioned("settlements").where((F.col("year") == year) & F.col("month").isin(list(months)))
    store.replace_partitions("settlements", upsert_settlements(earlier, new), PERIOD, version=1)


# Jobs taking (spark, folder) -------------------------------------------------


def price_error_repair(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Products whose price or sales the feed's price typos had spoilt, with both before and after the repair.

    Called with the same ``run``, it goes on after a stop.
    """
    store = job_store(spark, folder, "price-repair", run)
    if not store.has_version("change_outcomes", 1):
        run_product_changes(store, batch=1)
    return repaired_products(store, withdraw_price_errors(store))


def payroll_back_pay(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """What each employee is owed, or was overpaid, because of price typos in a year's change feed.

    The year is settled twice, each on a store of its own, so that the settlements as
    first paid are kept beside the corrected ones.  Called with the same ``run``, it goes
    on after a stop.
    """
    run = run or uuid.uuid4().hex[:12]
    paid, due = (job_store(spark, folder, f"back-pay-{kind}", run) for kind in ("paid", "due"))
    products, changes = paid.read("products"), paid.read("product_changes")
    paid.write(GUARDED, catalogue.guard_product_changes(products, changes), version=1)
    guarded = paid.read_version(GUARDED, 1)
    due.write(WITHDRAWN, price_errors(products, guarded), version=1)
    typos = due.read_version(WITHDRAWN, 1).select("change_id")
    due.write(GUARDED, guarded.join(typos, "change_id", "left_anti").select(guarded.columns), version=1)
    for store in (paid, due):
        settle_on_changes(store)
    return payroll_reviews.back_pay(
        *(settlements_of(store).where(F.col("year") == PAY_YEAR) for store in (paid, due))
    )
