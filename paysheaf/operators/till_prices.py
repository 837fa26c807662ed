"""What the tills charged against the catalogue price in force at the time of sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysheaf.functions.columns import money


def _month(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts)


def lines_with_versions(history: DataFrame, receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines sold while a version of ``history`` was in force, with that version.

    Versions are listed for every month in which they held, so each line only meets
    those of its product and month, and a product that sells a lot is spread over tasks.
    """
    dated = receipts.where(F.col("receipt_ts").isNotNull()).select("receipt_id", F.col("receipt_ts").alias("at"))
    first, last = dated.agg(F.min("at"), F.max("at")).first()
    # Of versions that start at the same time only the last one is ever in force.
    versions = history.groupBy("product_id", "valid_from").agg(
        F.max(F.struct("version_change_id", "unit_price", "valid_to")).alias("_last")
    ).select("product_id", "valid_from", "_last.*")
    start = F.greatest(F.col("valid_from"), F.lit(first).cast("timestamp_ntz"))
    end = F.least(F.col("valid_to"), F.lit(last).cast("timestamp_ntz"))
    versions = versions.where(start <= end).withColumn("month", F.explode(F.sequence(_month(start), _month(end))))
    sold = lines.join(dated, "receipt_id").select(
        F.col("product_id").alias("_sold"), _month(F.col("at")).alias("_month"), "at", "quantity", "line_total"
    )
    in_force = (
        F.col("_sold").eqNullSafe(F.col("product_id"))
        & (F.col("_month") == F.col("month"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("at")))
        & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    )
    return sold.join(versions, in_force).select(
        "product_id", "at", "quantity", "line_total", "version_change_id", "unit_price"
    )


def till_price_audit(history: DataFrame, receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per price version and year of sale: lines at, below and above the catalogue price, and both sums.

    Totals are compared without their sign, so a return counts like a sale; the sums
    take returns as negative.  Lines without a total or a catalogue price only count
    in ``lines``.
    """
    sold = lines_with_versions(history, receipts, lines).withColumn(
        "listed", F.when(F.col("line_total").isNotNull(), F.col("quantity") * F.col("unit_price"))
    )
    charged, listed = F.abs("line_total"), F.abs("listed")

    def count(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    return sold.groupBy("product_id", "version_change_id", F.year("at").alias("year"), "unit_price").agg(
        F.count(F.lit(1)).alias("lines"),
        count(charged == listed).alias("at_price"),
        count(charged < listed).alias("below_price"),
        count(charged > listed).alias("above_price"),
        F.sum(F.when(F.col("listed").isNotNull(), F.col("line_total"))).cast("decimal(28,2)").alias("charged"),
        F.sum("listed").cast("decimal(28,2)").alias("list_value"),
    ).select(
        "product_id", "version_change_id", "year", money(F.col("unit_price")).alias("unit_price"),
        "lines", "at_price", "below_price", "above_price", "charged", "list_value",
    )
