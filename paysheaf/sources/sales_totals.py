"""Sales totals kept per receipt, and per seller and year, so that payroll runs need not read every line.

Both tables are partitioned by year.  They are first summed up from the lines as
received.  After a repricing, only the lines of products with a new price are read:
what they add to a receipt is added to its total and to that of its seller.

A refresh joins the kept totals with these changes once and writes the result; the
sellers' changes and the new partitions are both read from there, so that no receipt is
shuffled twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysheaf.functions.columns import whole_pesos
from paysheaf.functions.joins import split_join
from paysheaf.functions.materialize import materialize
from paysheaf.operators.sales import receipt_totals
from paysheaf.sources import priced_lines
from paysheaf.sources.tables import TableStore

RECEIPTS, SELLERS = "receipt_totals", "seller_totals"
RECEIPT_CHANGES, SELLER_CHANGES = "receipt_total_changes", "seller_total_changes"
YEAR = ["year"]


def _zero_if_null(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0))


def _exact(total: Column) -> Column:
    return total.cast("decimal(28,2)")


def keeps_totals(store: TableStore) -> bool:
    return store.is_partitioned(SELLERS)


def build_totals(store: TableStore) -> None:
    """Sum up the lines as received, once per store."""
    if not store.is_partitioned(RECEIPTS):
        receipts = store.read("receipts").select("receipt_id", "employee_id", F.year("receipt_ts").alias("year"))
        totals = receipts.join(receipt_totals(store.read("receipt_lines")), "receipt_id", "left").select(
            "receipt_id", "employee_id", _exact(_zero_if_null("total_sales")).alias("total"),
            _zero_if_null("priced_lines").alias("priced_lines"), "year",
        )
        # Each task writes its own file per year: there are few years, and no receipt is moved for it.
        store.ensure_partitioned(RECEIPTS, YEAR, totals)
    if not store.is_partitioned(SELLERS):
        known = store.read_partitioned(RECEIPTS).where("employee_id IS NOT NULL AND year IS NOT NULL")
        sellers = known.groupBy("employee_id", "year").agg(
            F.count(F.lit(1)).alias("receipts"), _exact(F.sum("total")).alias("total")
        )
        store.ensure_partitioned(SELLERS, YEAR, sellers.withColumn("sales", whole_pesos(F.col("total"))))


def _restated_receipts(store: TableStore, before: DataFrame, after: DataFrame) -> DataFrame:
    """All receipts with their totals at the new prices; ``added`` is NULL where these change nothing."""
    changed = materialize(priced_lines.changed_prices(before, after))
    lines = store.read("receipt_lines").withColumnRenamed("line_total", "received_total")

    def total(price: str) -> Column:
        return priced_lines.total_at(F.col(price))

    lines = split_join(lines, changed, "product_id", "inner").select(
        "receipt_id", total("_old").alias("_before"), total("unit_price").alias("_after")
    )
    added = lines.groupBy("receipt_id").agg(
        _exact(F.sum(_zero_if_null("_after") - _zero_if_null("_before"))).alias("added"),
        (F.count("_after") - F.count("_before")).alias("newly_priced"),
    )
    added = added.where("added != 0 OR newly_priced != 0")
    return store.read_partitioned(RECEIPTS).join(added, "receipt_id", "left").select(
        "receipt_id", "employee_id", _exact(F.col("total") + _zero_if_null("added")).alias("total"),
        (F.col("priced_lines") + _zero_if_null("newly_priced")).alias("priced_lines"), "added", "year",
    )


def _in_years_of(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The partitions of ``table`` that ``changes`` touch, receipts without a date included."""
    years = [row.year for row in changes.select("year").distinct().collect()]
    return table.where(F.col("year").isin([y for y in years if y is not None]) | (F.lit(None in years) & F.col("year").isNull()))


def _apply_changes(store: TableStore, version: int) -> None:
    """Carry the receipt changes of ``version`` into both tables; what is done already is left alone."""
    restated = store.read_version(RECEIPT_CHANGES, version)
    changes = restated.where("added IS NOT NULL")
    if not store.has_version(SELLER_CHANGES, version):
        per_seller = changes.groupBy("employee_id", "year").agg(
            _exact(F.sum("added")).alias("added"), F.count(F.when(F.col("added") != 0, 1)).alias("changed_receipts")
        )
        new = store.read_partitioned(SELLERS).join(per_seller, ["employee_id", "year"]).select(
            "employee_id", "year", "changed_receipts", F.col("sales").alias("sales_before"),
            whole_pesos(F.col("total") + F.col("added")).alias("sales_after"), "added",
        )
        store.write(SELLER_CHANGES, new, version=version)
    receipts = _in_years_of(restated, changes).drop("added")
    store.swap_partitions(RECEIPTS, receipts, YEAR, version)
    changed = store.read_version(SELLER_CHANGES, version)
    sellers = _in_years_of(store.read_partitioned(SELLERS), changed)
    sellers = sellers.join(changed.select("employee_id", "year", "added", "sales_after"), ["employee_id", "year"], "left")
    sellers = sellers.select(
        "employee_id", "receipts", _exact(F.col("total") + _zero_if_null("added")).alias("total"),
        F.coalesce("sales_after", "sales").alias("sales"), "year",
    )
    store.replace_partitions(SELLERS, sellers, YEAR, version)


def refresh_totals(store: TableStore) -> list[int]:
    """Bring the totals up to the prices written last; returns the versions of the prices it took up.

    Without new prices nothing is read or written.  A refresh that stopped half-way is
    finished first.
    """
    build_totals(store)
    done = set(store.committed(f"{SELLERS}_applied"))
    taken = [version for version in store.committed(RECEIPT_CHANGES) if version not in done]
    for version in taken:
        _apply_changes(store, version)
    prices = store.committed(priced_lines.PRICE_TABLE)
    last = max(done.union(taken), default=0)
    if prices and prices[-1] > last:
        before = priced_lines.prices_at(store, last)
        restated = _restated_receipts(store, before, store.read_version(priced_lines.PRICE_TABLE, prices[-1]))
        store.write(RECEIPT_CHANGES, restated, version=prices[-1])
        _apply_changes(store, prices[-1])
        taken.append(prices[-1])
    return taken


def sales_lines(store: TableStore) -> DataFrame:
    """What payroll sums up per receipt: one kept total each where the store keeps them, else the lines."""
    if not keeps_totals(store):
        return priced_lines.current_lines(store)
    refresh_totals(store)
    total = F.when(F.col("priced_lines") > 0, F.col("total"))
    return store.read_partitioned(RECEIPTS).select("receipt_id", total.alias("line_total"))
