"""Sums of a year's received lines, kept so that later steps need not read all lines again.

New prices only ever replace the totals of whole products.  What a year sold, by
product or by seller, therefore follows from these sums and from the lines of the
repriced products.  Each year's sums are written once per store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysheaf.functions.materialize import materialize
from paysheaf.operators import repricing, sales
from paysheaf.sources.tables import TableStore

PRODUCTS, RECEIPTS, SELLERS = "year_product_sums", "year_receipts", "year_seller_sums"


def baseline_sales(store: TableStore, guarded: DataFrame, prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-product sums and year totals, at ``prices``, of the years that the updates in ``guarded`` are tested against."""
    years = [row.base_year for row in repricing.applied_updates(guarded).select("base_year").distinct().collect()]
    if not years:
        return repricing.baseline_sales(repricing.applied_updates(guarded), store.read("receipts"), store.read("receipt_lines"))
    for year in years:
        if not store.has_version(PRODUCTS, year):
            dated = sales.receipts_in_year(store.read("receipts"), year)
            store.write(RECEIPTS, repricing.receipt_years(dated), version=year)
            lines = sales.lines_near(store.read("receipt_lines"), dated)
            store.write(PRODUCTS, repricing.product_year_stats(dated, lines), version=year)
    kept = (reduce(DataFrame.unionByName, (store.read_version(name, year) for year in years)) for name in (PRODUCTS, RECEIPTS))
    received, counts = kept
    stats = materialize(repricing.stats_at_prices(received, prices.withColumnRenamed("unit_price", "_new_price")))
    return stats, repricing.year_totals_from_stats(stats, counts)


def seller_groups(store: TableStore, year: int) -> DataFrame:
    """The sellers' receipts and sales of a year, as received."""
    if not store.has_version(SELLERS, year):
        store.write(SELLERS, sales.seller_groups(store.read("receipts"), store.read("receipt_lines"), year), version=year)
    return store.read_version(SELLERS, year)


def seller_groups_at(store: TableStore, year: int, prices: DataFrame) -> DataFrame:
    """The same at ``prices``; only lines of the products in there are read again."""
    groups = seller_groups(store, year)
    if prices.isEmpty():
        return groups
    sums = sales.seller_product_sums(store.read("receipts"), store.read("receipt_lines"), prices, year)
    return sales.groups_at_prices(groups, sums, prices)
