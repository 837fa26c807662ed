"""What late changes do: one change feed applied in two orders, and where the results differ.

The batch job applies changes by the time they were made, the stream by their number.
A change that arrived late has another place in either order, which can leave another
price or another repricing behind.  Both results are compared through one row of sums
per product, so the repriced lines are never written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysheaf.functions.materialize import materialize
from paysheaf.operators import catalogue, repricing

TOTAL = "decimal(28,2)"


def product_sums(lines: DataFrame) -> DataFrame:
    """(product_id, quantity, received) over all lines of a product; received is NULL without a priced line."""
    return lines.groupBy("product_id").agg(F.sum("quantity").alias("quantity"), F.sum("line_total").alias("received"))


def feed_result(
    products: DataFrame, changes: DataFrame, receipts: DataFrame, lines: DataFrame,
    sums: DataFrame, stats: DataFrame, order: Sequence[str],
) -> DataFrame:
    """(product_id, exists, description, price, sales) after the feed is applied in ``order``."""
    guarded = materialize(catalogue.guard_product_changes(products, changes, order=order))
    totals = repricing.year_totals_from_stats(stats, repricing.receipt_years(receipts))
    replay = repricing.repricing_replay(guarded, receipts, lines, order=order, stats=stats, totals=totals)
    prices = repricing.last_breach_prices(repricing.price_breaches_ordered(replay), order)
    sales = sums.join(prices, "product_id", "left").select(
        "product_id", F.coalesce(F.col("quantity") * F.col("_new_price"), "received").cast(TOTAL).alias("sales")
    )
    left = catalogue.apply_product_changes(products, guarded, order=order)
    left = left.select("product_id", F.lit(True).alias("exists"), "description", F.col("unit_price").alias("price"))
    joined = left.join(sales, "product_id", "full")
    return joined.withColumn("exists", F.coalesce("exists", F.lit(False)))


def compare_feed_orders(products: DataFrame, changes: DataFrame, receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per product whose catalogue row or sales depend on the order of the feed.

    ``batch_`` columns are those in order of (changed_at, change_id), ``stream_`` columns
    those in order of change_id.
    """
    # Both orders test prices against the same sums, so the lines are read once for each kind.
    sums = materialize(product_sums(lines))
    stats = materialize(repricing.product_year_stats(receipts, lines))
    names = ["exists", "description", "price", "sales"]

    def result(prefix: str, order: Sequence[str]) -> DataFrame:
        found = feed_result(products, changes, receipts, lines, sums, stats, order)
        return found.select("product_id", *[F.col(name).alias(f"{prefix}_{name}") for name in names])

    joined = result("batch", catalogue.FEED_ORDER).join(result("stream", catalogue.ARRIVAL_ORDER), "product_id", "full")
    pairs = {f"{prefix}_exists": F.coalesce(f"{prefix}_exists", F.lit(False)) for prefix in ("batch", "stream")}
    differs: Column = F.lit(False)
    for name in names:
        differs = differs | ~F.col(f"batch_{name}").eqNullSafe(F.col(f"stream_{name}"))
    columns = [f"{prefix}_{name}" for name in names for prefix in ("batch", "stream")]
    return joined.withColumns(pairs).where(differs).select("product_id", *columns)
