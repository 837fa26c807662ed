"""The catalogue change feed as a Structured Streaming job.

Changes apply in ascending ``change_id``, whatever file or micro-batch brings them.
Each micro-batch is guarded and repriced by the operators of the batch job, against
the catalogue and the sales that all smaller ids left.

A batch usually brings larger ids than those before it and goes on from the last
state.  When it brings a smaller one, the job goes back to the last state before that
id and applies the stored feed again from there.  For this, every batch stores the
changes it brought, the state after it, and a *step*: which ids were new, and from
which id on it applied the feed.  Ids received before are ignored.

After every micro-batch the catalogue is written as a new version, and the receipt
lines of products with a new price are rewritten in place
(:mod:`paysheaf.sources.priced_lines`).  Per-product sums stand in for the lines when
prices are tested, so no batch reads them all.

Exactly once: ``foreachBatch`` may repeat a batch after a failure.  Every table a
batch writes is versioned by its batch id and each step reads the versions *below*
it, so a repeated batch computes the same from the same input and skips what it had
already written.  The step is written last.  The streaming checkpoint keeps the
source progress.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysheaf.operators import catalogue, repricing
from paysheaf.operators.catalogue import ARRIVAL_ORDER
from paysheaf.sources import priced_lines
from paysheaf.sources.tables import TableStore, stream_table

FEED = "received_changes"
OUTCOMES = "change_outcomes"
STEPS = "stream_steps"
LINE_PRICES = "stream_line_prices"
STATS = "stream_product_sales"
RECEIPT_YEARS = "stream_receipt_years"
LINE_COUNTS = "stream_line_counts"

_FIRST = -(1 << 63)


@dataclass(frozen=True)
class Step:
    """What a micro-batch did, and where the state after it is stored."""

    version: int = 0
    low: int | None = None  # the smallest new change id
    above: int = _FIRST  # the feed was applied again from the first id above this one
    high: int = _FIRST  # the largest id applied
    catalogue: int = 0  # versions that hold the state; 0 is the state before the stream
    sums: int = 0
    prices: int = 0


STEP_SCHEMA = "version int, low bigint, above bigint, high bigint, catalogue int, sums int, prices int"


def read_change_stream(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """The change feed files of ``folder`` as an unbounded stream."""
    return stream_table(spark, folder, "product_changes", files_per_batch)


def steps_of(store: TableStore) -> list[Step]:
    """The steps so far, one small row per micro-batch."""
    if not store.committed(STEPS):
        return []
    return sorted((Step(**row.asDict()) for row in store.read_appends(STEPS).collect()), key=lambda step: step.version)


def state_before(steps: list[Step], change_id: int) -> Step:
    """The last step whose state holds every change received below ``change_id``, and none from there on.

    A state misses the smaller ids that came after it, so these rule it out too.
    """
    for step in reversed(steps):
        if step.high < change_id:
            return step
        change_id = change_id if step.low is None else min(change_id, step.low)
    return Step()


def process_change_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of changes; repeating a batch changes nothing."""
    from paysheaf.plans.product_jobs import change_outcomes

    version = batch_id + 1
    if store.has_version(STEPS, version):
        return
    steps = steps_of(store)
    last = steps[-1] if steps else Step()
    received = store.read_appends(FEED, below=version).select("change_id")
    store.write(FEED, catalogue.distinct_changes(batch).join(received, "change_id", "left_anti"), version=version)
    low, high = store.read_version(FEED, version).agg(F.min("change_id"), F.max("change_id")).first()
    if low is None:
        _finish(store, Step(version, None, last.high, last.high, last.catalogue, last.sums, last.prices))
        return

    start = state_before(steps, low)
    changes = store.read_appends(FEED, below=version + 1).where(F.col("change_id") > start.high)
    products = store.read_version("products", start.catalogue) if start.catalogue else store.read_before("products", 1)
    stats, totals = _sales_before(store, start)
    store.write("stream_guarded", catalogue.guard_product_changes(products, changes, order=ARRIVAL_ORDER), version=version)
    guarded = store.read_version("stream_guarded", version)
    store.write(
        "stream_replay",
        repricing.repricing_replay(
            guarded, store.read("receipts"), store.read("receipt_lines"), order=ARRIVAL_ORDER, stats=stats, totals=totals
        ),
        version=version,
    )
    replay = store.read_version("stream_replay", version)
    breaches = repricing.price_breaches_ordered(replay)

    store.write("products", catalogue.apply_product_changes(products, guarded, order=ARRIVAL_ORDER), version=version)
    sums, prices = start.sums, start.prices
    if not breaches.isEmpty():
        sums = prices = version
        store.write(LINE_PRICES, repricing.prices_after(line_prices(store, start), breaches, ARRIVAL_ORDER), version=version)
        store.write(STATS, repricing.restate_stats(stats, breaches, order=ARRIVAL_ORDER), version=version)
    step = Step(version, low, start.high, max(last.high, high), version, sums, prices)
    if prices != last.prices:
        priced_lines.write_prices(store, line_prices(store, last), line_prices(store, step), version)
    counts = repricing.counts_by_breach(breaches, store.read_version(LINE_COUNTS, 0))
    store.write(OUTCOMES, change_outcomes(guarded, replay, counts), version=version)
    _finish(store, step)


def _finish(store: TableStore, step: Step) -> None:
    store.write(STEPS, store.spark.createDataFrame([asdict(step)], STEP_SCHEMA), version=step.version)


def line_prices(store: TableStore, step: Step) -> DataFrame:
    """The price of every repriced product after a step."""
    if step.prices:
        return store.read_version(LINE_PRICES, step.prices)
    return store.spark.createDataFrame([], priced_lines.PRICES)


def _sales_before(store: TableStore, start: Step) -> tuple[DataFrame, DataFrame]:
    """Per-product sums and year totals in the state of a step.

    They are taken from the lines once, when the stream starts; afterwards each
    batch with breaches writes the restated sums.
    """
    receipts, lines = store.read("receipts"), store.read("receipt_lines")
    if not store.has_version(RECEIPT_YEARS, 0):
        store.write(RECEIPT_YEARS, repricing.receipt_years(receipts), version=0)
    if not store.has_version(LINE_COUNTS, 0):
        store.write(LINE_COUNTS, repricing.line_counts(lines), version=0)
    if not store.has_version(STATS, 0):
        store.write(STATS, repricing.product_year_stats(receipts, lines), version=0)
    stats = store.read_version(STATS, start.sums)
    return stats, repricing.year_totals_from_stats(stats, store.read_version(RECEIPT_YEARS, 0))


def start_change_stream(
    store: TableStore, changes: DataFrame, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the input is consumed."""
    writer = (
        changes.writeStream.foreachBatch(lambda df, bid: process_change_batch(store, df, bid))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def change_stream_outcomes(store: TableStore) -> DataFrame:
    """The outcome of every change received so far.

    Where a later step applied the feed again, its outcomes take the place of
    earlier ones.
    """
    until, whole, found = 1 << 63, [], []
    for step in reversed(steps_of(store)):
        if step.low is not None and step.high <= until:
            whole.append(step.version)
        elif step.low is not None and step.above < until:
            found.append(store.read_version(OUTCOMES, step.version).where(F.col("change_id") <= until))
        until = min(until, step.above)
    outcomes = store.read_versions(OUTCOMES, whole)
    for part in found:
        outcomes = outcomes.unionByName(part)
    return outcomes
