"""Receipt lines of repriced products, kept beside the received lines.

The table holds only lines of products that were given a price, so new prices write
what they change and no other line.  The current lines are these, and the received
ones of all other products.  Products are dealt out to a fixed number of buckets, each
a partition of the table, and only buckets with a new price are rewritten.  A line keeps
the total it was received with beside its current one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysheaf.functions.columns import money
from paysheaf.functions.joins import split_join
from paysheaf.functions.materialize import materialize
from paysheaf.sources.schemas import RECEIPT_LINES
from paysheaf.sources.tables import TableStore

TABLE = "priced_lines"
BUCKETS = 64
# The prices of all repriced products, a version for every batch of changes that brought new ones.
PRICE_TABLE = "line_prices"
PRICES = "product_id bigint, unit_price decimal(18,2)"


def product_bucket() -> Column:
    return F.pmod(F.hash("product_id"), F.lit(BUCKETS)).cast("int")


def current_lines(store: TableStore) -> DataFrame:
    """The receipt lines at the prices written last."""
    columns, received = RECEIPT_LINES.fieldNames(), store.read("receipt_lines")
    if not store.is_partitioned(TABLE):
        return received.select(*columns)
    priced = store.read_partitioned(TABLE)
    kept = priced.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    others = split_join(received, materialize(kept), "product_id", "left_anti")
    return others.select(*columns).unionByName(priced.select(*columns))


def prices_at(store: TableStore, version: int) -> DataFrame:
    """The prices of all products repriced up to ``version``."""
    earlier = [v for v in store.committed(PRICE_TABLE) if v <= version]
    return store.read_version(PRICE_TABLE, earlier[-1]) if earlier else store.spark.createDataFrame([], PRICES)


def changed_prices(before: DataFrame, after: DataFrame) -> DataFrame:
    """(product_id, _old, unit_price) of the products whose price differs between the two."""
    old = before.select("product_id", F.col("unit_price").alias("_old"))
    return old.join(after.select("product_id", "unit_price"), "product_id", "full").where("NOT _old <=> unit_price")


def touched_buckets(changed: DataFrame) -> list[int]:
    return [row.bucket for row in changed.select(product_bucket().alias("bucket")).distinct().collect()]


def total_at(price: Column) -> Column:
    """A line's total at the price its product was given, else the one it was received with."""
    return F.when(price.isNotNull(), money(F.col("quantity") * price)).otherwise(F.col("received_total"))


def write_prices(store: TableStore, before: DataFrame, after: DataFrame, version: int) -> None:
    """Revalue the lines of every product whose price differs between ``before`` and ``after``.

    Both are tables (product_id, unit_price) of repriced products; a product that is
    only in ``before`` gets the totals its lines were received with.  Buckets without
    such a product are left alone.  A second call with the same version changes nothing.
    """
    touched = touched_buckets(changed_prices(before, after))
    if not touched:
        return
    received = store.read("receipt_lines").withColumns(
        {"received_total": F.col("line_total"), "bucket": product_bucket()}
    )
    store.ensure_partitioned(TABLE, ["bucket"], received.limit(0))
    prices = before.select("product_id").union(after.select("product_id")).distinct()
    prices = prices.join(after.select("product_id", "unit_price"), "product_id", "left")
    prices = materialize(prices.where(product_bucket().isin(touched)))
    priced = split_join(received, prices, "product_id", "inner")
    priced = priced.withColumn("line_total", total_at(F.col("unit_price"))).drop("unit_price")
    # A bucket with many lines, that of the carrier bag, is written by several tasks.
    store.replace_partitions(TABLE, priced.hint("rebalance", "bucket"), ["bucket"], version)
