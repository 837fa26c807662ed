"""Catalogue change-feed jobs: guard, catalogue versions, repricing and its effects.

:func:`run_product_changes` is the production batch job.  It writes the guarded
feed and the replay as tables first (each is read by several later steps), then
the new catalogue and the repriced receipt lines as new table versions, and
returns one outcome row per distinct change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysheaf.operators import catalogue, feed_orders, repricing, sales, till_prices
from paysheaf.plans.common import AS_OF, CATALOGUE_CUTOFF, SALES_YEAR, job_store, tables
from paysheaf.plans.payroll_jobs import _frame
from paysheaf.operators import payroll
from paysheaf.sources import priced_lines, sales_totals, year_sales
from paysheaf.sources.tables import TableStore

GUARDED = "guarded_changes"
# Changes taken back by a repair; its version is that of the batch that replaces them.
WITHDRAWN = "withdrawn_changes"
LINE_PRICES = priced_lines.PRICE_TABLE

SELLER_CHANGE_SCHEMA = (
    "employee_id string, year int, changed_receipts bigint, sales_before decimal(18,0), sales_after decimal(18,0)"
)
OUTCOME_COLUMNS = [
    "change_id",
    "op",
    "product_id",
    "outcome",
    "error_code",
    "breach",
    "lines_repriced",
]


def change_outcomes(guarded: DataFrame, replay: DataFrame, counts: DataFrame) -> DataFrame:
    """Outcome per distinct change, with the breach flag and the lines it rewrote."""
    breached = replay.where(F.col("breach")).select("change_id", F.lit(True).alias("_breach"))
    joined = guarded.join(breached, "change_id", "left").join(
        counts.select("change_id", "lines_repriced"), "change_id", "left"
    )
    return joined.select(
        "change_id",
        "op",
        "product_id",
        "outcome",
        "error_code",
        F.coalesce(F.col("_breach"), F.lit(False)).alias("breach"),
        F.coalesce(F.col("lines_repriced"), F.lit(0)).cast("bigint").alias("lines_repriced"),
    )


def run_product_changes(
    store: TableStore, changes: DataFrame | None = None, batch: int | None = None
) -> DataFrame:
    """Guard, apply and reprice one feed on top of those before; returns its outcomes.

    Every feed is a batch of its own.  To finish a batch that stopped half-way,
    call again with its number and the same feed; a new one is refused until then.
    """
    done = store.committed("change_outcomes")
    begun = {*store.committed(GUARDED), *store.committed(WITHDRAWN)}
    stopped = sorted(begun - set(done) - {batch})
    if stopped:
        raise RuntimeError(f"batch {stopped[0]} stopped half-way; finish it first, with batch={stopped[0]} and its feed")
    if batch is None:
        batch = max(done, default=0) + 1
    feed = store.read("product_changes") if changes is None else changes
    store.write(GUARDED, catalogue.guard_product_changes(store.read_before("products", batch), feed), version=batch)
    return apply_batch(store, batch, batch)


def apply_batch(store: TableStore, batch: int, since: int) -> DataFrame:
    """Apply the guarded changes of ``batch`` to what was there before batch ``since``; returns their outcomes.

    With an earlier ``since``, everything from that batch on is replaced.
    """
    guarded, receipts, lines = store.read_version(GUARDED, batch), store.read("receipts"), store.read("receipt_lines")
    if not store.has_version("repricing_replay", batch):
        stats, totals = year_sales.baseline_sales(store, guarded, priced_lines.prices_at(store, since - 1))
        store.write(
            "repricing_replay", repricing.repricing_replay(guarded, receipts, lines, stats=stats, totals=totals), version=batch
        )
    replay = store.read_version("repricing_replay", batch)
    breaches = repricing.price_breaches_ordered(replay)

    store.write("products", catalogue.apply_product_changes(store.read_before("products", since), guarded), version=batch)
    if since < batch or not breaches.isEmpty():
        base = priced_lines.prices_at(store, since - 1)
        store.write(LINE_PRICES, repricing.prices_after(base, breaches), version=batch)
        written = priced_lines.prices_at(store, batch - 1)
        priced_lines.write_prices(store, written, store.read_version(LINE_PRICES, batch), batch)
    counts = repricing.repriced_row_counts(lines, breaches)
    store.write("change_outcomes", change_outcomes(guarded, replay, counts), version=batch)
    return store.read_version("change_outcomes", batch)


def _guarded(t) -> DataFrame:
    return catalogue.guard_product_changes(t.products, t.product_changes)


def _replay(t) -> DataFrame:
    # The replay materializes the applied updates, so the guard runs once.
    return repricing.repricing_replay(_guarded(t), t.receipts, t.receipt_lines)


# Jobs taking (spark, folder) -------------------------------------------------


def guard_product_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _guarded(tables(spark, folder)).select(*catalogue.GUARD_COLUMNS)


def apply_product_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the catalogue after the feed as a new table version and returns it."""
    t = tables(spark, folder)
    store = job_store(spark, folder, "catalogue")
    store.write("products", catalogue.apply_product_changes(t.products, _guarded(t)))
    return store.read("products")


def catalogue_at_time(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return catalogue.catalogue_at_time(t.products, t.product_changes, CATALOGUE_CUTOFF)


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return catalogue.product_price_history(t.products, _guarded(t))


def late_product_changes(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.late_product_changes(tables(spark, folder).product_changes)


def change_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.change_outcome_counts(_guarded(tables(spark, folder)))


def price_breaches_fixed(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return repricing.price_breaches_fixed(_guarded(t), t.receipts, t.receipt_lines)


def repricing_replay(spark: SparkSession, folder: str) -> DataFrame:
    return _replay(tables(spark, folder)).select(*repricing.REPLAY_COLUMNS)


def price_breaches_ordered(spark: SparkSession, folder: str) -> DataFrame:
    return repricing.price_breaches_ordered(_replay(tables(spark, folder)))


def reprice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the repriced receipt lines as a new table version and returns them."""
    t = tables(spark, folder)
    store = job_store(spark, folder, "reprice")
    breaches = repricing.price_breaches_ordered(_replay(t))
    store.write("receipt_lines", repricing.reprice_lines(t.receipt_lines, breaches))
    return store.read("receipt_lines")


def repriced_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    breaches = repricing.price_breaches_ordered(_replay(t))
    return repricing.repriced_row_counts(t.receipt_lines, breaches)


def average_ticket_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    breaches = repricing.price_breaches_ordered(_replay(t))
    repriced = repricing.reprice_lines(t.receipt_lines, breaches)
    return sales.average_ticket(t.receipts, repriced, SALES_YEAR)


def repricing_impact_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    breaches = repricing.price_breaches_ordered(_replay(t))
    return repricing.repricing_impact_by_year(t.receipts, t.receipt_lines, breaches)


def product_change_batch(spark: SparkSession, folder: str) -> DataFrame:
    store = job_store(spark, folder, "change-batch")
    return run_product_changes(store).select(*OUTCOME_COLUMNS)


def payroll_after_product_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Payroll computed on the lines as the feed repriced them before ``as_of``."""
    t = tables(spark, folder)
    before = t.product_changes.where(F.col("changed_at") < F.lit(AS_OF).cast("timestamp_ntz"))
    guarded = catalogue.guard_product_changes(t.products, before)
    replay = repricing.repricing_replay(guarded, t.receipts, t.receipt_lines)
    repriced = repricing.reprice_lines(t.receipt_lines, repricing.price_breaches_ordered(replay))
    return payroll.compute_payroll(_frame(t, lines=repriced))


def repricing_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Applied price updates that could breach the moving threshold, to watch the feed's price typos."""
    t = tables(spark, folder)
    return repricing.repricing_candidates(_guarded(t), t.receipts, t.receipt_lines)


def feed_order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Products that end up differently if the feed applies by change id instead of by time of change."""
    t = tables(spark, folder)
    return feed_orders.compare_feed_orders(t.products, t.product_changes, t.receipts, t.receipt_lines)


def till_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the tills charged the catalogue price in force, per price version and year."""
    t = tables(spark, folder)
    history = catalogue.product_price_history(t.products, _guarded(t))
    return till_prices.till_price_audit(history, t.receipts, t.receipt_lines)


def sales_totals_refresh(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Sellers and years whose kept sales totals the change feed's repricing moved.

    Called with the same ``run``, it goes on after a stop.
    """
    store = job_store(spark, folder, "sales-totals", run)
    sales_totals.build_totals(store)
    if not store.has_version("change_outcomes", 1):
        run_product_changes(store, batch=1)
    sales_totals.refresh_totals(store)
    if not store.has_version(sales_totals.SELLER_CHANGES, 1):
        return spark.createDataFrame([], SELLER_CHANGE_SCHEMA)
    return store.read_version(sales_totals.SELLER_CHANGES, 1).where("changed_receipts > 0").drop("added")


def breach_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """How close every catalogue price is to repricing its lines, against the 2023 average."""
    t = tables(spark, folder)
    return repricing.breach_exposure(t.products, t.receipts, t.receipt_lines, SALES_YEAR)
