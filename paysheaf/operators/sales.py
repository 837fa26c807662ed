"""Sales metrics over receipts and their lines.

``receipt_lines`` is the largest table.  Every metric first folds the lines to
one row per receipt (a partial aggregation inside each scan task, then one
shuffle by ``receipt_id``) and only then joins the receipts, which are unique
by ``receipt_id``; the join then reuses the aggregate's partitioning.  Grouping
by seller or year happens after the join on a few columns, so the store account
that rings up a large share of receipts is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysheaf.functions.columns import in_calendar_year, money, ticket_average, whole_pesos
from paysheaf.functions.joins import split_join
from paysheaf.sources.schemas import MONEY

GROUP_TOTAL = "decimal(28,2)"


def receipt_totals(lines: DataFrame) -> DataFrame:
    """One row per receipt id found in the lines.

    ``total_sales`` sums the non-null line totals (NULL when none is priced),
    ``priced_lines`` counts them and ``lines`` counts every line row.
    """
    return lines.groupBy("receipt_id").agg(
        F.sum("line_total").alias("total_sales"),
        F.count("line_total").alias("priced_lines"),
        F.count(F.lit(1)).alias("lines"),
    )


def receipts_in_year(receipts: DataFrame, year: int) -> DataFrame:
    return receipts.where(in_calendar_year(F.col("receipt_ts"), year))


def lines_near(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """The lines between the smallest and the largest id of ``receipts``; no other can join them.

    Ids roughly follow time, so for the receipts of one year the scan skips most
    row groups of the other years.
    """
    smallest, largest = (receipts.agg(end("receipt_id")).scalar() for end in (F.min, F.max))
    return lines.where((F.col("receipt_id") >= smallest) & (F.col("receipt_id") <= largest))


def dated_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts with a timestamp, with their calendar year."""
    return receipts.where(F.col("receipt_ts").isNotNull()).withColumn(
        "year", F.year("receipt_ts")
    )


def annual_receipt_count(receipts: DataFrame, year: int) -> DataFrame:
    """Receipts dated in ``year``, with or without lines; 0 when there are none."""
    counted = receipts_in_year(receipts, year).agg(F.count("receipt_id").alias("receipts"))
    return counted.select(F.lit(year).cast("int").alias("year"), "receipts")


def annual_sales_total(receipts: DataFrame, lines: DataFrame, year: int) -> DataFrame:
    """Sum of line totals of the year's receipts; NULL when none is priced."""
    dated = receipts_in_year(receipts, year).select("receipt_id")
    summed = dated.join(receipt_totals(lines_near(lines, dated)), "receipt_id").agg(
        money(F.sum("total_sales")).alias("total_sales")
    )
    return summed.select(F.lit(year).cast("int").alias("year"), "total_sales")


def average_ticket(receipts: DataFrame, lines: DataFrame, year: int) -> DataFrame:
    """One row: the year's sales, receipt count and rounded average receipt.

    Receipts without lines count in the denominator.  Without receipts the
    average is 0; with receipts but no priced line it is NULL.
    """
    dated = receipts_in_year(receipts, year).select("receipt_id")
    joined = dated.join(receipt_totals(lines_near(lines, dated)), "receipt_id", "left")
    summed = joined.agg(
        F.sum("total_sales").alias("total_sales"),
        F.count(F.lit(1)).alias("receipts"),
    )
    return summed.select(
        F.lit(year).cast("int").alias("year"),
        money(F.col("total_sales")).alias("total_sales"),
        F.col("receipts").cast("bigint").alias("receipts"),
        ticket_average(F.col("total_sales"), F.col("receipts")).alias("average"),
    )


def average_ticket_by_year(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """:func:`average_ticket` for every year that has a dated receipt."""
    dated = dated_receipts(receipts).select("receipt_id", "year")
    joined = dated.join(receipt_totals(lines), "receipt_id", "left")
    summed = joined.groupBy("year").agg(
        F.sum("total_sales").alias("total_sales"),
        F.count(F.lit(1)).alias("receipts"),
    )
    return summed.select(
        F.col("year").cast("int").alias("year"),
        money(F.col("total_sales")).alias("total_sales"),
        F.col("receipts").cast("bigint").alias("receipts"),
        ticket_average(F.col("total_sales"), F.col("receipts")).alias("average"),
    )


def seller_groups(receipts: DataFrame, lines: DataFrame, year: int) -> DataFrame:
    """Per seller id of ``year``'s receipts, the NULL id included: receipts and sales.

    Summing the groups gives the year's average ticket, and the non-null groups
    are the sellers' sales, so one pass over the lines serves both.  ``priced_lines``
    tells sales of nothing from sales of 0.
    """
    dated = receipts_in_year(receipts, year).select("receipt_id", "employee_id")
    joined = dated.join(receipt_totals(lines_near(lines, dated)), "receipt_id", "left")
    return joined.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("total_sales").cast(GROUP_TOTAL).alias("sales_exact"),
        F.coalesce(F.sum("priced_lines"), F.lit(0)).alias("priced_lines"),
    )


def seller_product_sums(receipts: DataFrame, lines: DataFrame, products: DataFrame, year: int) -> DataFrame:
    """What each seller, the NULL id included, sold of ``products`` in ``year``: quantity, total and line counts."""
    dated = receipts_in_year(receipts, year).select("receipt_id", "employee_id")
    sold = split_join(lines_near(lines, dated), products.select("product_id"), "product_id", "inner")
    return sold.join(dated, "receipt_id").groupBy("employee_id", "product_id").agg(
        F.sum("quantity").alias("quantity"),
        F.count("quantity").alias("counted_lines"),
        F.sum("line_total").cast(GROUP_TOTAL).alias("received"),
        F.count("line_total").alias("priced_lines"),
    )


def groups_at_prices(groups: DataFrame, sums: DataFrame, prices: DataFrame) -> DataFrame:
    """:func:`seller_groups` as if every line of the products in ``prices`` had been sold at that price.

    ``sums`` are the :func:`seller_product_sums` of at least these products.
    """
    zero = F.lit(0).cast(GROUP_TOTAL)
    moved = sums.join(prices.select("product_id", "unit_price"), "product_id").select(
        "employee_id",
        F.lit(0).cast("bigint").alias("receipts"),
        (F.coalesce(F.col("quantity") * F.col("unit_price"), zero) - F.coalesce("received", zero))
        .cast(GROUP_TOTAL).alias("sales_exact"),
        (F.col("counted_lines") - F.col("priced_lines")).alias("priced_lines"),
    )
    summed = groups.unionByName(moved).groupBy("employee_id").agg(
        F.sum("receipts").alias("receipts"), F.sum("sales_exact").alias("_total"), F.sum("priced_lines").alias("priced_lines")
    )
    total = F.when(F.col("priced_lines") > 0, F.col("_total")).cast(GROUP_TOTAL)
    return summed.select("employee_id", "receipts", total.alias("sales_exact"), "priced_lines")


def average_from_groups(groups: DataFrame, year: int) -> DataFrame:
    """:func:`average_ticket` from :func:`seller_groups` of the same year."""
    summed = groups.agg(
        F.sum("sales_exact").alias("total_sales"),
        F.coalesce(F.sum("receipts"), F.lit(0)).alias("receipts"),
    )
    return summed.select(
        F.lit(year).cast("int").alias("year"),
        money(F.col("total_sales")).alias("total_sales"),
        F.col("receipts").cast("bigint").alias("receipts"),
        ticket_average(F.col("total_sales"), F.col("receipts")).alias("average"),
    )


def seller_sales(receipts: DataFrame, lines: DataFrame, year: int) -> DataFrame:
    """Unrounded sales per non-null seller id in ``year`` (only ids with receipts)."""
    dated = (
        receipts_in_year(receipts, year)
        .where(F.col("employee_id").isNotNull())
        .select("receipt_id", "employee_id")
    )
    joined = dated.join(receipt_totals(lines_near(lines, dated)), "receipt_id")
    return joined.groupBy("employee_id").agg(F.sum("total_sales").alias("sales_exact"))


def employee_annual_sales(
    employees: DataFrame, receipts: DataFrame, lines: DataFrame, payroll_year: int
) -> DataFrame:
    """Rounded sales of every employee in the year before ``payroll_year``.

    Ids are compared exactly as stored; employees without sales get 0, and
    sales of ids missing from ``employees`` are not reported.
    """
    year = payroll_year - 1
    sales = seller_sales(receipts, lines, year)
    joined = employees.select("employee_id").join(sales, "employee_id", "left")
    return joined.select(
        "employee_id",
        F.lit(year).cast("int").alias("year"),
        whole_pesos(F.coalesce(F.col("sales_exact"), F.lit(0).cast(MONEY))).alias("sales"),
    )


def employee_sales_by_year(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Receipts and rounded sales per seller id and year, former employees included."""
    dated = (
        dated_receipts(receipts)
        .where(F.col("employee_id").isNotNull())
        .select("receipt_id", "employee_id", "year")
    )
    joined = dated.join(receipt_totals(lines), "receipt_id", "left")
    grouped = joined.groupBy("employee_id", "year").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("total_sales").alias("sales_exact"),
    )
    return grouped.select(
        "employee_id",
        F.col("year").cast("int").alias("year"),
        F.col("receipts").cast("bigint").alias("receipts"),
        whole_pesos(F.coalesce(F.col("sales_exact"), F.lit(0).cast(MONEY))).alias("sales"),
    )


def product_annual_sales(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, quantity and sales per product and year of the receipt."""
    dated = dated_receipts(receipts).select("receipt_id", "year")
    joined = lines.join(dated, "receipt_id")
    grouped = joined.groupBy("product_id", "year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("line_total").alias("sales"),
    )
    return grouped.select(
        "product_id",
        F.col("year").cast("int").alias("year"),
        F.col("lines").cast("bigint").alias("lines"),
        F.col("quantity").cast("bigint").alias("quantity"),
        money(F.col("sales")).alias("sales"),
    )


def sales_data_quality_by_year(
    employees: DataFrame, products: DataFrame, receipts: DataFrame, lines: DataFrame
) -> DataFrame:
    """Per-year counts of the faults that move the average ticket or seller sales.

    The NULL year collects receipts without a timestamp and lines whose receipt
    id is in no receipt.  The catalogue ids are broadcast when a count proves
    them small; otherwise the join is split so that hot products are joined by
    broadcast and never shuffled to one task.
    """
    known_products = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    per_receipt = (
        split_join(lines, known_products, "product_id", "left")
        .groupBy("receipt_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("line_total").isNull(), 1)).alias("lines_null_total"),
            F.count(F.when(F.col("_known").isNull(), 1)).alias("lines_unknown_product"),
        )
    )
    tagged_receipts = receipts.select(
        "receipt_id",
        "employee_id",
        F.when(F.col("receipt_ts").isNotNull(), F.year("receipt_ts")).alias("year"),
        F.lit(True).alias("_in_receipts"),
    )
    joined = tagged_receipts.join(per_receipt, "receipt_id", "full")
    seller_year = joined.groupBy("year", "employee_id").agg(
        F.count(F.when(F.col("_in_receipts"), 1)).alias("receipts"),
        F.count(F.when(F.col("_in_receipts") & F.col("lines").isNull(), 1)).alias(
            "receipts_without_lines"
        ),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("lines_null_total"), F.lit(0)).alias("lines_null_total"),
        F.coalesce(F.sum("lines_unknown_product"), F.lit(0)).alias("lines_unknown_product"),
    )
    known_sellers = employees.select("employee_id").distinct().withColumn("_seller", F.lit(True))
    flagged = seller_year.join(known_sellers, "employee_id", "left")
    per_year = flagged.groupBy("year").agg(
        F.sum("receipts").alias("receipts"),
        F.sum("receipts_without_lines").alias("receipts_without_lines"),
        F.sum(F.when(F.col("employee_id").isNull(), F.col("receipts")).otherwise(0)).alias(
            "receipts_null_employee"
        ),
        F.sum(
            F.when(
                F.col("employee_id").isNotNull() & F.col("_seller").isNull(), F.col("receipts")
            ).otherwise(0)
        ).alias("receipts_unknown_employee"),
        F.sum("lines").alias("lines"),
        F.sum("lines_null_total").alias("lines_null_total"),
        F.sum("lines_unknown_product").alias("lines_unknown_product"),
    )
    return per_year.select(
        F.col("year").cast("int").alias("year"),
        *[
            F.col(c).cast("bigint").alias(c)
            for c in [
                "receipts",
                "receipts_without_lines",
                "receipts_null_employee",
                "receipts_unknown_employee",
                "lines",
                "lines_null_total",
                "lines_unknown_product",
            ]
        ],
    )


def approx_receipt_count_by_year(receipts: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct receipts per year (exact set of years)."""
    dated = dated_receipts(receipts)
    return dated.groupBy("year").agg(
        F.approx_count_distinct("receipt_id", rsd=relative_error)
        .cast("double")
        .alias("receipts_estimate")
    ).select(F.col("year").cast("int").alias("year"), "receipts_estimate")


DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def approx_sales_quantiles(
    employee_sales: DataFrame, quantiles: list[float] = DECILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of the ``sales`` column (rank error about n/accuracy)."""
    summary = employee_sales.agg(
        F.percentile_approx("sales", quantiles, accuracy).alias("_values")
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    return summary.select(F.arrays_zip(qs.alias("q"), F.col("_values").alias("v")).alias("_z")).select(
        F.explode("_z").alias("_p")
    ).select(
        F.col("_p.q").cast("double").alias("q"),
        F.col("_p.v").cast("decimal(18,0)").alias("sales_quantile"),
    )
