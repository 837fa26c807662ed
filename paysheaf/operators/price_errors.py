"""Price typos in the change feed: updates that raise a price to a multiple of the last good one.

Whether an update is a mistake depends on the mistakes before it, since a wrong price
is no measure for the next one.  That makes it a walk along each product's changes.
To keep a product with much of the feed out of a single task, the walk is cut by hour:

1. Each hour of a product is summed up as *steps*: which price it ends with, by the
   good price it starts from.  A good price either holds out or gives way to one above
   a fraction of it, so the prices left at the end lie a factor apart and the steps stay few.
2. The steps of a product's hours, one row each, are followed in order, which gives the
   good price that every hour starts from.
3. Each hour is walked once more from there, and its mistakes are marked.

All three stream sorted rows, and hold one hour's steps at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysheaf.functions.materialize import materialize
from paysheaf.operators.catalogue import APPLIED, FEED_ORDER, INSERT, UPDATE, order_bucket

# An update to at least so many times the price before it is taken for a typo.
ERROR_FACTOR = Decimal(5)
STEPS = "array<struct<least: bigint, price: bigint>>"


def _in_cents(price: str):
    """A price above 0 in cents; 0 stands for no price."""
    return F.coalesce(F.greatest(F.col(price), F.lit(0)) * 100, F.lit(0)).cast("bigint")


# The functions below are sent to the tasks whole, so they use nothing of this package.


def _sum_up(factor: Decimal):
    """Rows (product_id, hour, free, cents) in order to one row (product_id, hour, steps) per hour."""
    over, under = Decimal(factor).as_integer_ratio()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(done: list[tuple]) -> pa.RecordBatch:
            products, hours, steps = zip(*done)
            kind = pa.list_(pa.struct([("least", pa.int64()), ("price", pa.int64())]))
            named = [[{"least": least, "price": price} for least, price in hour] for hour in steps]
            return pa.RecordBatch.from_arrays(
                [pa.array(products, pa.int64()), pa.array(hours, pa.int64()), pa.array(named, kind)],
                ["product_id", "hour", "steps"],
            )

        key, steps = None, []
        for batch in batches:
            done = []
            for product, hour, free, cents in zip(*(column.to_pylist() for column in batch.columns)):
                if (product, hour) != key:
                    if key is not None:
                        done.append((*key, steps))
                    key, steps = (product, hour), []
                # The smallest good price that gives way to this one.
                least = 0 if free else cents * under // over + 1
                steps = [(low, cents if price >= least else price) for low, price in steps]
                if not steps or least < steps[-1][0]:
                    steps.append((least, cents))
                steps = [s for s, after in zip(steps, [*steps[1:], (None, None)]) if s[1] != after[1]]
            if done:
                yield rows(done)
        if key is not None:
            yield rows([(*key, steps)])

    return run


def _follow():
    """Rows (product_id, hour, steps, first) in order to (product_id, hour, start)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, good = None, 0
        for batch in batches:
            starts = []
            ids, _, steps, firsts = (column.to_pylist() for column in batch.columns)
            for current, hour_steps, first in zip(ids, steps, firsts):
                if current != product:
                    product, good = current, first
                starts.append(good)
                # Without a good price, any price is taken.
                good = next((s["price"] for s in hour_steps if good == 0 or good >= s["least"]), good)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(starts, pa.int64())], ["product_id", "hour", "start"]
            )

    return run


def _mark(factor: Decimal):
    """Rows (product_id, hour, free, cents, start, change_id) in order to (change_id, good) of the mistakes."""
    over, under = Decimal(factor).as_integer_ratio()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, good = None, 0
        for batch in batches:
            found, before = [], []
            for product, hour, free, cents, start, change in zip(*(c.to_pylist() for c in batch.columns)):
                if (product, hour) != key:
                    key, good = (product, hour), start
                if not free and good and cents * under >= good * over:
                    found.append(change)
                    before.append(good)
                else:
                    good = cents
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int64()), pa.array(before, pa.int64())], ["change_id", "good"]
            )

    return run


def price_errors(
    products: DataFrame, guarded: DataFrame, factor: Decimal = ERROR_FACTOR, order: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """The applied updates of ``guarded`` that are typos, with ``good_price``, the price they should be near.

    An update is a typo if it sets at least ``factor`` times the last price above 0 that
    an applied insert or a right update set, else that of ``products``.  A product
    without such a price takes any.  Inserts are never typos.
    """
    if factor <= 1:
        raise ValueError("a typo must be above the price before it")
    order = list(order)
    priced = guarded.where((F.col("outcome") == APPLIED) & F.col("op").isin(INSERT, UPDATE) & (F.col("unit_price") > 0))
    by_time = order[0] == "changed_at"
    hour = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ'1970-01-01', changed_at)") if by_time else order_bucket(order)
    events = materialize(
        priced.select(
            "product_id", hour.cast("bigint").alias("hour"), (F.col("op") == INSERT).alias("free"),
            _in_cents("unit_price").alias("cents"), *order,
        )
    )
    key = ["product_id", "hour"]
    steps = (
        events.repartition(*key).sortWithinPartitions(*key, *order).select(*key, "free", "cents")
        .mapInArrow(_sum_up(factor), f"product_id bigint, hour bigint, steps {STEPS}")
    )
    first = products.select("product_id", _in_cents("unit_price").alias("first"))
    starts = (
        steps.join(first, "product_id", "left").select(*key, "steps", F.coalesce("first", F.lit(0)).alias("first"))
        .repartition("product_id").sortWithinPartitions(*key)
        .mapInArrow(_follow(), "product_id bigint, hour bigint, start bigint")
    )
    marked = (
        events.join(starts, key).repartition(*key).sortWithinPartitions(*key, *order)
        .select(*key, "free", "cents", "start", "change_id")
        .mapInArrow(_mark(factor), "change_id bigint, good bigint")
    )
    good_price = (F.col("good").cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("good_price")
    return guarded.join(marked.select("change_id", good_price), "change_id")


def compare_repair(
    withdrawn: DataFrame, catalogues: tuple[DataFrame, DataFrame], sums: DataFrame, prices: tuple[DataFrame, DataFrame]
) -> DataFrame:
    """One row per product that had a typo, or whose price or sales the repair changed.

    ``catalogues`` and ``prices`` (of repriced products) are those before and after it;
    ``sums`` has each product's quantity and total as received.
    """
    sales = sums
    result = withdrawn.groupBy("product_id").agg(F.count(F.lit(1)).alias("errors"))
    for when, catalogue, repriced in zip(("before", "after"), catalogues, prices):
        listed = catalogue.select("product_id", F.col("unit_price").alias(f"price_{when}"))
        result = result.join(listed, "product_id", "full")
        sales = sales.join(repriced.select("product_id", F.col("unit_price").alias("_price")), "product_id", "left")
        total = F.when(F.col("_price").isNotNull(), F.col("quantity") * F.col("_price")).otherwise(F.col("received"))
        sales = sales.withColumn(f"sales_{when}", total.cast("decimal(28,2)")).drop("_price")
    names = ["price_before", "price_after", "sales_before", "sales_after"]
    return (
        result.join(sales, "product_id", "full")
        .select("product_id", F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"), *names)
        .where("errors > 0 OR NOT price_before <=> price_after OR NOT sales_before <=> sales_after")
    )
