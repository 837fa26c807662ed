"""Live sales rollups maintained from streams of receipts and receipt lines.

Lines may arrive before or after their receipt, without bound.  Each micro-batch
first commits what it brings to a table of arrivals, with the lines summed per
receipt.  Then new receipts are joined with all lines that have arrived, and new
lines with the earlier receipts, so each pair counts once, when the second of the
two arrives.  The matches and the receipts themselves are folded into per-key totals
that are appended to the result table under the batch id, so a batch writes only the
keys it touched, a replayed batch is a no-op and a restart neither loses nor
double counts rows.  Reading the result folds the appended totals by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysheaf.functions.columns import money, ticket_average, whole_pesos
from paysheaf.sources.schemas import MONEY
from paysheaf.sources.tables import TableStore, stream_table

STATE_TOTAL = "decimal(28,2)"


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """``receipts`` or ``receipt_lines`` as an unbounded stream."""
    return stream_table(spark, folder, name, files_per_batch)


def sales_events(receipts: DataFrame, lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Dated receipts, keyed by ``keys``, and lines, whose keys are those of their receipt."""
    dated = receipts.where(F.col("receipt_ts").isNotNull()).select(
        "receipt_id", F.year("receipt_ts").cast("int").alias("year"), "employee_id"
    )
    if "employee_id" in keys:
        dated = dated.where(F.col("employee_id").isNotNull())
    receipt_events = dated.select(
        "receipt_id",
        *keys,
        F.lit(1).cast("bigint").alias("receipts"),
        F.lit(None).cast(MONEY).alias("sales"),
        F.lit(0).cast("bigint").alias("priced"),
    )
    line_events = lines.where(F.col("receipt_id").isNotNull()).select(
        "receipt_id",
        *(F.lit(None).cast(dated.schema[key].dataType).alias(key) for key in keys),
        F.lit(0).cast("bigint").alias("receipts"),
        F.col("line_total").cast(MONEY).alias("sales"),
        F.when(F.col("line_total").isNotNull(), 1).otherwise(0).cast("bigint").alias("priced"),
    )
    return receipt_events.unionByName(line_events)


def _fold(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("receipts").cast("bigint").alias("receipts"),
        F.sum("sales").cast(STATE_TOTAL).alias("sales"),
        F.sum("priced").cast("bigint").alias("priced"),
    )


def _matched(receipts: DataFrame, lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The sales of ``lines`` under the keys of their receipts; a repeated receipt counts them again."""
    return receipts.select("receipt_id", *keys, F.col("receipts").alias("times")).join(
        lines.select("receipt_id", "sales", "priced"), "receipt_id"
    ).select(
        *keys,
        F.lit(0).cast("bigint").alias("receipts"),
        (F.col("sales") * F.col("times")).cast(STATE_TOTAL).alias("sales"),
        (F.col("priced") * F.col("times")).alias("priced"),
    )


def merge_sales_batch(
    store: TableStore, table: str, keys: Sequence[str], batch: DataFrame, batch_id: int
) -> None:
    """Append the batch's per-key totals; a replayed batch id writes nothing."""
    version, arrivals = batch_id + 1, f"{table}_arrivals"
    if store.has_version(table, version):
        return
    store.write(arrivals, _fold(batch, ["receipt_id", *keys]), version=version)
    new = store.read_version(arrivals, version)
    new_receipts, new_lines = new.where("receipts > 0"), new.where("receipts = 0")
    totals = new_receipts.select(*keys, "receipts", "sales", "priced").unionByName(_matched(new_receipts, new_lines, keys))
    if any(v < version for v in store.committed(arrivals)):
        # Receipt numbers grow with time, so most files of earlier batches are out of range.
        low, high = new.agg(F.min("receipt_id"), F.max("receipt_id")).first()
        old = store.read_appends(arrivals, below=version).where(F.col("receipt_id").between(low, high))
        totals = totals.unionByName(_matched(new_receipts, old.where("receipts = 0"), keys))
        totals = totals.unionByName(_matched(old.where("receipts > 0"), new_lines, keys))
    store.write(table, _fold(totals, keys), version=version)


def start_sales_stream(
    store: TableStore,
    receipts: DataFrame,
    lines: DataFrame,
    keys: Sequence[str],
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    events = sales_events(receipts, lines, keys)
    writer = events.writeStream.foreachBatch(
        lambda df, bid: merge_sales_batch(store, table, keys, df, bid)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_rollup(store: TableStore, table: str, keys: Sequence[str]) -> DataFrame | None:
    """The rollup so far: the committed per-batch totals folded by key."""
    if not store.committed(table):
        return None
    return _fold(store.read_appends(table), keys)


def average_ticket_view(state: DataFrame) -> DataFrame:
    """The per-year rollup as year, total_sales, receipts, average."""
    total = F.when(F.col("priced") > 0, F.col("sales"))
    return state.select(
        F.col("year").cast("int").alias("year"),
        money(total).alias("total_sales"),
        F.col("receipts").cast("bigint").alias("receipts"),
        ticket_average(total, F.col("receipts")).alias("average"),
    )


def employee_sales_view(state: DataFrame) -> DataFrame:
    """The per-seller rollup as employee_id, year, receipts, rounded sales."""
    return state.select(
        "employee_id",
        F.col("year").cast("int").alias("year"),
        F.col("receipts").cast("bigint").alias("receipts"),
        whole_pesos(F.coalesce(F.col("sales"), F.lit(0).cast(MONEY))).alias("sales"),
    )
