"""Sales-based repricing of receipt lines by applied price updates.

Rule: an applied price update whose new unit price exceeds 110% of the average
receipt of the year before the change rewrites *every* receipt line of that
product (all years, orphan lines included) to ``quantity * price``.

With a fixed average (:func:`price_breaches_fixed`) this is one broadcast of a
one-row aggregate.  With the moving average (:func:`repricing_replay`) each
breach changes the sums behind the average that later updates are tested
against, so the test is a serial recurrence.  It is evaluated as:

1. Distributed aggregates: per (product, year) the quantity ``Q``, priced total
   ``T``, line count ``L`` and priced line count ``P``; per year the sales ``S``,
   priced lines ``C`` and receipts ``N``.
2. An exact pre-filter.  A product contributes to ``S`` either its original
   ``T`` or ``Q * x`` for one of its own update prices ``x``, so
   ``S_low = S + sum(min(0, Q * x_min_or_max - T))`` bounds every reachable sum
   from below and ``1.1 * round(S_low / N)`` bounds every threshold.  Updates at
   or below that bound can never breach and never change the state.
3. The ordered walk over the remaining candidates only (narrow rows, exact
   integer arithmetic in cents), cut into chunks walked in parallel and iterated
   to the exact fixed point (see :func:`repricing_replay`); it emits the state
   after each breach.
4. The average in force for every applied update is then the state after the
   last breach before it: a bucketed distributed scan, no single-task window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysheaf.functions.columns import PRICE_FACTOR, exceeds, in_calendar_year, money, ticket_average
from paysheaf.functions.joins import split_join
from paysheaf.functions.materialize import broadcast_if_small, materialize
from paysheaf.functions.scans import carry_previous, number_rows
from paysheaf.operators.catalogue import APPLIED, FEED_ORDER, UPDATE, order_bucket
from paysheaf.operators.sales import dated_receipts, lines_near
from paysheaf.sources.schemas import PESOS

REPLAY_COLUMNS = ["change_id", "product_id", "changed_at", "unit_price", "average", "breach"]
AVERAGES = T.MapType(T.IntegerType(), PESOS)


def applied_updates(guarded: DataFrame) -> DataFrame:
    """Applied price updates with the baseline year of their test."""
    return guarded.where((F.col("op") == UPDATE) & (F.col("outcome") == APPLIED)).select(
        "change_id",
        "product_id",
        "changed_at",
        "unit_price",
        (F.year("changed_at") - 1).cast("int").alias("base_year"),
    )


def product_year_stats(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (product, dated year): ``Q``, ``T`` (priced total), ``L`` lines, ``P`` priced lines."""
    # The receipts of a task are held in a hash table, so that its lines, far more, need no sorting.
    dated = dated_receipts(receipts).select("receipt_id", "year").hint("shuffle_hash")
    return (
        lines.join(dated, "receipt_id")
        .groupBy("product_id", "year")
        .agg(
            F.sum("quantity").cast("bigint").alias("Q"),
            F.coalesce(F.sum("line_total"), F.lit(Decimal(0))).alias("T"),
            F.count(F.lit(1)).cast("bigint").alias("L"),
            F.count("line_total").cast("bigint").alias("P"),
        )
    )


def receipt_years(receipts: DataFrame) -> DataFrame:
    """Receipts per dated year: the fixed denominators ``N`` of the averages."""
    return dated_receipts(receipts).groupBy("year").agg(F.count(F.lit(1)).cast("bigint").alias("N"))


def year_totals_from_stats(stats: DataFrame, years: DataFrame) -> DataFrame:
    """Per year: sales ``S``, priced line count ``C`` and receipts ``N``, from per-product sums and receipt counts.

    Sales of a year are the sum of its products' priced totals (NULL without a
    priced line), so a stream can keep the small per-product table up to date
    instead of rescanning every receipt line.
    """
    sums = stats.groupBy("year").agg(F.sum("T").alias("_t"), F.sum("P").alias("_p"))
    joined = years.join(sums, "year", "left")
    return joined.select(
        "year",
        F.when(F.coalesce(F.col("_p"), F.lit(0)) > 0, F.col("_t")).alias("S"),
        F.coalesce(F.col("_p"), F.lit(0)).cast("bigint").alias("C"),
        "N",
    )


def baseline_sales(updates: DataFrame, receipts: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-product sums and year totals of the years that ``updates`` are tested against.

    A feed has few such years, so only their receipts are read, and of the lines only
    those near them.
    """
    years = [row.base_year for row in updates.select("base_year").distinct().collect()]
    dated = receipts.where(reduce(or_, (in_calendar_year(F.col("receipt_ts"), y) for y in years), F.lit(False)))
    stats = materialize(product_year_stats(dated, lines_near(lines, dated)))
    return stats, year_totals_from_stats(stats, receipt_years(dated))


def restate_stats(stats: DataFrame, breaches: DataFrame, order: Sequence[str] = FEED_ORDER) -> DataFrame:
    """Per-product sums after the breaches rewrote their products' lines."""
    return stats_at_prices(stats, last_breach_prices(breaches, order))


def stats_at_prices(stats: DataFrame, prices: DataFrame) -> DataFrame:
    """Per-product sums with all lines of the products in ``prices`` (product_id, _new_price) at that price."""
    joined = stats.join(broadcast_if_small(materialize(prices)), "product_id", "left")
    hit = F.col("_new_price").isNotNull()
    return joined.select(
        "product_id",
        "year",
        "Q",
        F.when(hit, F.col("Q") * F.col("_new_price")).otherwise(F.col("T")).cast(stats.schema["T"].dataType).alias("T"),
        "L",
        F.when(hit, F.col("L")).otherwise(F.col("P")).alias("P"),
    )


def baseline_averages(updates: DataFrame, totals: DataFrame) -> DataFrame:
    """Per baseline year of the updates: ``S``, ``C``, ``N`` and the average.

    A baseline year without receipts gets ``N = 0`` and average 0.
    """
    years = updates.select(F.col("base_year").alias("year")).distinct()
    joined = years.join(totals, "year", "left")
    return joined.select(
        "year",
        "S",
        F.coalesce("C", F.lit(0)).cast("bigint").alias("C"),
        F.coalesce("N", F.lit(0)).cast("bigint").alias("N"),
        ticket_average(F.col("S"), F.coalesce("N", F.lit(0))).alias("average"),
    )


def price_breaches_fixed(
    guarded: DataFrame, receipts: DataFrame, lines: DataFrame, factor: Decimal = PRICE_FACTOR
) -> DataFrame:
    """Applied updates above ``factor`` times the average taken before any repricing."""
    updates = materialize(applied_updates(guarded))
    averages = baseline_averages(updates, baseline_sales(updates, receipts, lines)[1]).select(
        F.col("year").alias("base_year"), "average"
    )
    tested = updates.join(F.broadcast(averages), "base_year", "left")
    return tested.where(exceeds(F.col("unit_price"), F.col("average"), factor)).select(
        "change_id", "product_id", "unit_price", "average"
    )


def _threshold_floor(
    updates: DataFrame, stats: DataFrame, base: DataFrame, factor: Decimal
) -> DataFrame:
    """Per baseline year, a threshold no reachable state can go below."""
    prices = (
        updates.where(F.col("unit_price").isNotNull())
        .groupBy("product_id")
        .agg(F.min("unit_price").alias("_lo"), F.max("unit_price").alias("_hi"))
    )
    years = base.select("year")
    drops = (
        stats.join(F.broadcast(years), "year")
        .join(prices, "product_id")
        .select(
            "year",
            F.least(
                F.lit(Decimal(0)),
                F.least(F.col("Q") * F.col("_lo"), F.col("Q") * F.col("_hi")) - F.col("T"),
            ).alias("_drop"),
        )
        .groupBy("year")
        .agg(F.sum("_drop").alias("_drop"))
    )
    floor = base.join(drops, "year", "left").select(
        F.col("year").alias("base_year"),
        (
            F.coalesce(F.col("S"), F.lit(Decimal(0))) + F.coalesce(F.col("_drop"), F.lit(Decimal(0)))
        ).alias("_s_low"),
        "N",
    )
    low_average = ticket_average(F.col("_s_low"), F.col("N"))
    return floor.select(
        "base_year",
        F.when(F.col("N") == 0, F.lit(Decimal(0)))
        .otherwise(low_average * F.lit(factor))
        .alias("_floor"),
    )


def repricing_candidates(
    guarded: DataFrame, receipts: DataFrame, lines: DataFrame, factor: Decimal = PRICE_FACTOR
) -> DataFrame:
    """Applied price updates above a threshold that the moving one cannot go below.

    Before an update, a product's sales in a year are its original total or its
    quantity at one of its earlier update prices.  The least of these, summed over
    all products, bounds the average from below.  Each new least total is a drop,
    and the sum of earlier drops is carried to every update.
    """
    updates = materialize(applied_updates(guarded))
    years = materialize(updates.select("base_year").distinct())
    dated = receipts.join(F.broadcast(years), F.year("receipt_ts") == F.col("base_year"), "left_semi")
    stats = materialize(product_year_stats(dated, lines))
    totals = stats.groupBy("year").agg(F.sum("T").alias("_total"))

    by_year = stats.groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("year", F.struct("Q", "T")))).alias("_sums")
    )
    # One row per update and baseline year, of which a feed has few.
    placed = split_join(updates, by_year, "product_id", "left").crossJoin(
        F.broadcast(years.withColumnRenamed("base_year", "year"))
    )
    sums = F.try_element_at("_sums", F.col("year"))
    placed = placed.select(
        *updates.columns, "year", sums["T"].alias("_t"),
        (-(sums["Q"] * F.col("unit_price"))).cast("decimal(38,2)").alias("_off"),
    )
    bucket, order = order_bucket(FEED_ORDER), list(FEED_ORDER)
    placed = carry_previous(placed, "_off", order, bucket, keys=["year", "product_id"], how="max", out="_best")
    least = F.least("_t", -F.col("_best"))
    drop = F.greatest(least + F.col("_off"), F.lit(Decimal(0)))
    placed = placed.withColumn("_drop", F.when(F.col("_off").isNotNull(), drop).cast("decimal(28,2)"))
    placed = carry_previous(placed, "_drop", order, bucket, keys=["year"], how="sum", out="_dropped")

    base = totals.join(receipt_years(receipts), "year", "right").select("year", "_total", "N")
    tested = placed.where(F.col("year") == F.col("base_year")).join(F.broadcast(base), "year", "left")
    lowest = F.coalesce("_total", F.lit(Decimal(0))) - F.col("_dropped")
    bound = ticket_average(lowest, F.coalesce("N", F.lit(0))) * F.lit(factor)
    return tested.withColumn("lower_bound", bound.cast("decimal(20,1)")).where("unit_price > lower_bound").select(
        "change_id", "product_id", "changed_at", "unit_price", "lower_bound"
    )


def _walk(factor: Decimal):
    """The ordered walk over candidate updates, one chunk after another in a task.

    Each chunk starts from the state given on its rows: per baseline year the
    sums ``S``, ``C``, ``N`` at the chunk start, and per product the price of its
    last breach in earlier chunks (``start_price``), if any.  Everything the
    walk calls is defined inside it, so the function is shipped to the Python
    workers whole and they need nothing but the standard library and pandas.
    """
    factor_num, factor_den = Decimal(factor).as_integer_ratio()

    def _cents(value) -> int:
        return int((Decimal(value) * 100).to_integral_value())

    def _round_half_away(numerator: int, denominator: int) -> int:
        quotient, remainder = divmod(abs(numerator), denominator)
        if 2 * remainder >= denominator:
            quotient += 1
        return -quotient if numerator < 0 else quotient

    def average(year: dict) -> int | None:
        if year["N"] == 0:
            return 0
        if year["C"] == 0:
            return None
        return _round_half_away(year["S"], 100 * year["N"])

    def product_state(row) -> dict[int, dict]:
        start = None if row.start_price is None else _cents(row.start_price)
        state = {}
        for s in row.stats if row.stats is not None else []:
            q, lines = int(s["Q"]), int(s["L"])
            state[int(s["year"])] = {
                "Q": q,
                "T": q * start if start is not None else _cents(s["T"]),
                "L": lines,
                "P": lines if start is not None else int(s["P"]),
            }
        return state

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = None
        years: dict[int, dict] = {}
        products: dict[int, dict[int, dict]] = {}
        for pdf in batches:
            out_ids, out_avg, out_breach, out_state = [], [], [], []
            for row in pdf.itertuples(index=False):
                if row.chunk_id != chunk:
                    chunk = row.chunk_id
                    years = {
                        int(y["year"]): {
                            "S": _cents(y["S"]) if y["S"] is not None else 0,
                            "C": int(y["C"]),
                            "N": int(y["N"]),
                        }
                        for y in row.start_years
                    }
                    products = {}
                pid = int(row.product_id)
                if pid not in products:
                    products[pid] = product_state(row)
                avg = average(years[int(row.base_year)])
                price = _cents(row.unit_price)
                # price > avg * factor, in cents and exact: price * den > avg * 100 * num
                breach = avg is not None and price * factor_den > avg * 100 * factor_num
                state = None
                if breach:
                    for year, s in products[pid].items():
                        if year not in years:
                            continue
                        repriced = s["Q"] * price
                        years[year]["S"] += repriced - s["T"]
                        years[year]["C"] += s["L"] - s["P"]
                        s["T"], s["P"] = repriced, s["L"]
                    state = {
                        y: (None if average(v) is None else Decimal(average(v)))
                        for y, v in years.items()
                    }
                out_ids.append(int(row.change_id))
                out_avg.append(None if avg is None else Decimal(avg))
                out_breach.append(bool(breach))
                out_state.append(state)
            yield pd.DataFrame(
                {
                    "change_id": out_ids,
                    "walk_average": out_avg,
                    "walk_breach": out_breach,
                    "after": out_state,
                }
            )

    return run


WALK_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("walk_average", PESOS),
        T.StructField("walk_breach", T.BooleanType()),
        T.StructField("after", AVERAGES),
    ]
)

# Candidates per chunk of the parallel walk.
CHUNK_ROWS = 100_000


def _chunk_starts(
    candidates: DataFrame, flags: DataFrame, year_stats: DataFrame, base: DataFrame, chunks: int
) -> tuple[DataFrame, DataFrame]:
    """Start states of every chunk if exactly the flagged candidates breach.

    Returns the per-chunk year sums (one row per chunk) and, per (product,
    chunk) pair of the candidates, the price of the product's last flagged
    breach in an earlier chunk.
    """
    spark = candidates.sparkSession
    if chunks == 1:
        # Nothing comes before the only chunk.
        years = F.struct("year", F.coalesce(F.col("S"), F.lit(Decimal(0))).alias("S"), "C", "N")
        starts = base.agg(F.collect_list(years).alias("start_years")).withColumn("chunk_id", F.lit(0).cast("bigint"))
        return starts, spark.createDataFrame([], "product_id bigint, chunk_id bigint, start_price decimal(18,2)")
    breaches = candidates.join(flags.where(F.col("flag")), "change_id").select(
        "change_id", "product_id", "position", "chunk_id", "unit_price"
    )
    chained = carry_previous(
        breaches, "unit_price", ["position"], F.col("chunk_id"), keys=["product_id"],
        out="prev_price",
    )
    deltas = (
        chained.join(year_stats, "product_id")
        .select(
            "chunk_id",
            "year",
            (
                F.col("Q") * F.col("unit_price")
                - F.when(F.col("prev_price").isNotNull(), F.col("Q") * F.col("prev_price"))
                .otherwise(F.col("T"))
            ).alias("dS"),
            F.when(F.col("prev_price").isNull(), F.col("L") - F.col("P")).otherwise(0).alias("dC"),
        )
        .groupBy("chunk_id", "year")
        .agg(F.sum("dS").alias("dS"), F.sum("dC").alias("dC"))
    )
    grid = spark.range(chunks).select(F.col("id").alias("chunk_id")).crossJoin(
        F.broadcast(base.select("year", "S", "C", "N"))
    )
    earlier = (
        Window.partitionBy("year").orderBy("chunk_id").rangeBetween(Window.unboundedPreceding, -1)
    )
    summed = grid.join(deltas, ["chunk_id", "year"], "left").select(
        "chunk_id",
        "year",
        (
            F.coalesce(F.col("S"), F.lit(Decimal(0)))
            + F.coalesce(F.sum("dS").over(earlier), F.lit(Decimal(0)))
        ).alias("S"),
        (F.col("C") + F.coalesce(F.sum("dC").over(earlier), F.lit(0))).cast("bigint").alias("C"),
        "N",
    )
    starts = summed.groupBy("chunk_id").agg(
        F.collect_list(F.struct("year", "S", "C", "N")).alias("start_years")
    )

    pairs = candidates.select("product_id", "chunk_id").distinct().withColumn("_pair", F.lit(True))
    last = breaches.groupBy("product_id", "chunk_id").agg(
        F.max_by("unit_price", "position").alias("_last")
    )
    before = (
        Window.partitionBy("product_id")
        .orderBy("chunk_id")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prices = (
        pairs.join(last, ["product_id", "chunk_id"], "full")
        .withColumn("start_price", F.last("_last", ignorenulls=True).over(before))
        .where(F.col("_pair"))
        .select("product_id", "chunk_id", "start_price")
    )
    return starts, prices


def repricing_replay(
    guarded: DataFrame,
    receipts: DataFrame,
    lines: DataFrame,
    factor: Decimal = PRICE_FACTOR,
    order: Sequence[str] = FEED_ORDER,
    chunk_rows: int = CHUNK_ROWS,
    stats: DataFrame | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Every applied update, tested in order against the moving average.

    ``stats`` and ``totals`` may carry the current per-product sums and year
    totals (a stream keeps them as state); by default they come from ``lines``.

    Columns: change_id, product_id, changed_at, unit_price, average (in force
    when tested), breach, plus ``walk_breach`` (the ordered walk's own verdict,
    NULL for updates the bound ruled out) for checking.

    The candidates are cut into ordered chunks of ``chunk_rows`` walked in
    parallel, each from the start state that the breaches flagged so far imply
    (first guess: the fixed-average breaches).  Walking again from the states
    implied by the new flags is repeated until the flags stop changing.  Chunk
    0 always starts from the true state, and once chunks before ``k`` are right
    chunk ``k`` is too, so the fixed point is the exact serial result and is
    reached within ``chunks + 1`` rounds; usually the first guess is nearly
    right and two rounds suffice.
    """
    spark = guarded.sparkSession
    order = list(order)
    # Each of these feeds several branches below; compute each once.
    updates = materialize(applied_updates(guarded))
    if stats is None or totals is None:
        stats, totals = baseline_sales(updates, receipts, lines)
    else:
        stats = materialize(stats)
    base = materialize(baseline_averages(updates, totals))

    floor = _threshold_floor(updates, stats, base, factor)
    raw = updates.join(F.broadcast(floor), "base_year").where(
        F.col("unit_price").isNotNull() & (F.col("unit_price") > F.col("_floor"))
    ).drop("_floor")
    positioned = number_rows(raw, order, F.lit(0), out="position")
    candidates = materialize(
        positioned.withColumn(
            "chunk_id", F.floor((F.col("position") - 1) / F.lit(chunk_rows)).cast("bigint")
        )
    )
    last_chunk = candidates.agg(F.max("chunk_id")).first()[0]
    chunks = 0 if last_chunk is None else int(last_chunk) + 1

    base_years = base.select("year")
    year_stats = materialize(
        stats.join(F.broadcast(base_years), "year")
        .join(candidates.select("product_id").distinct(), "product_id", "left_semi")
    )
    per_product = year_stats.groupBy("product_id").agg(
        F.collect_list(F.struct("year", "Q", "T", "L", "P")).alias("stats")
    )
    guess = candidates.join(F.broadcast(base.select(F.col("year").alias("base_year"), "average")), "base_year")
    flags = guess.select(
        "change_id", exceeds(F.col("unit_price"), F.col("average"), factor).alias("flag")
    )

    walked = spark.createDataFrame([], WALK_SCHEMA)
    for _ in range(chunks + 1):
        if chunks == 0:
            break
        starts, prices = _chunk_starts(candidates, flags, year_stats, base, chunks)
        walk_input = (
            candidates.join(per_product, "product_id", "left")
            .join(prices, ["product_id", "chunk_id"], "left")
            .join(F.broadcast(starts), "chunk_id")
            .select("chunk_id", *order,
                    *[c for c in ["change_id", "product_id", "changed_at"] if c not in order],
                    "unit_price", "base_year", "stats", "start_price", "start_years")
        )
        walked = materialize(
            walk_input.repartitionByRange(chunks, "chunk_id")
            .sortWithinPartitions("chunk_id", *order)
            .mapInPandas(_walk(factor), WALK_SCHEMA)
        )
        new_flags = walked.select("change_id", F.col("walk_breach").alias("flag"))
        if chunks == 1:
            break
        changed = (
            new_flags.join(flags.withColumnRenamed("flag", "_old"), "change_id", "full")
            .where(~F.col("flag").eqNullSafe(F.col("_old")))
            .count()
        )
        flags = new_flags
        if changed == 0:
            break

    initial = base.agg(F.map_from_entries(F.collect_list(F.struct("year", "average"))).alias("_initial"))
    with_state = updates.join(walked, "change_id", "left").withColumn(
        "_after", F.when(F.col("walk_breach"), F.col("after"))
    )
    scanned = carry_previous(
        with_state.drop("after"), "_after", order, order_bucket(order), out="_before"
    )
    scanned = scanned.crossJoin(F.broadcast(initial))
    average = F.when(
        F.col("_before").isNotNull(), F.try_element_at(F.col("_before"), F.col("base_year"))
    ).otherwise(F.try_element_at(F.col("_initial"), F.col("base_year")))
    tested = scanned.withColumn("average", average.cast(PESOS))
    return tested.select(
        "change_id",
        "product_id",
        "changed_at",
        "unit_price",
        "average",
        exceeds(F.col("unit_price"), F.col("average"), factor).alias("breach"),
        "walk_breach",
    )


def price_breaches_ordered(replay: DataFrame) -> DataFrame:
    return replay.where(F.col("breach")).select(
        "change_id", "product_id", "changed_at", "unit_price", "average"
    )


def last_breach_prices(breaches: DataFrame, order: Sequence[str] = FEED_ORDER) -> DataFrame:
    """One row per breached product: the price of its last breach."""
    return breaches.groupBy("product_id").agg(
        F.max_by("unit_price", F.struct(*order)).alias("_new_price")
    )


def prices_after(prices: DataFrame, breaches: DataFrame, order: Sequence[str] = FEED_ORDER) -> DataFrame:
    """(product_id, unit_price) of all repriced products, given those before ``breaches``."""
    new = last_breach_prices(breaches, order).withColumnRenamed("_new_price", "unit_price")
    return prices.join(new.select("product_id"), "product_id", "left_anti").unionByName(new)


def reprice_lines(
    lines: DataFrame, breaches: DataFrame, order: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Every line, with breached products revalued at their last breaching price.

    The breached-product table has one row per product: it is broadcast after
    a row count proves it small; beyond the bound the join is split so that
    hot products are joined by broadcast and only the rest are shuffled.
    """
    prices = materialize(last_breach_prices(breaches, order))
    joined = split_join(lines, prices, "product_id", "left")
    return joined.select(
        "receipt_id",
        "product_id",
        "quantity",
        F.when(
            F.col("_new_price").isNotNull(), money(F.col("quantity") * F.col("_new_price"))
        )
        .otherwise(F.col("line_total"))
        .alias("line_total"),
    )


def repriced_row_counts(lines: DataFrame, breaches: DataFrame) -> DataFrame:
    """Lines rewritten by each breach: all lines of its product, 0 if none."""
    breached = materialize(breaches.select("product_id").distinct())
    return counts_by_breach(breaches, line_counts(split_join(lines, breached, "product_id", "left_semi")))


def line_counts(lines: DataFrame) -> DataFrame:
    """(product_id, n_lines), orphan lines included."""
    return lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines"))


def counts_by_breach(breaches: DataFrame, counts: DataFrame) -> DataFrame:
    """Lines rewritten by each breach, from the line counts of all products."""
    joined = breaches.select("change_id", "product_id").join(counts, "product_id", "left")
    return joined.select(
        "change_id",
        "product_id",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("lines_repriced"),
    )


def repricing_impact_by_year(
    receipts: DataFrame, lines: DataFrame, breaches: DataFrame
) -> DataFrame:
    """Per dated year: sales before and after repricing and the lines rewritten."""
    prices = materialize(last_breach_prices(breaches))
    compared = split_join(lines, prices, "product_id", "left").select(
        "receipt_id",
        F.col("line_total").alias("_before"),
        F.when(
            F.col("_new_price").isNotNull(), money(F.col("quantity") * F.col("_new_price"))
        )
        .otherwise(F.col("line_total"))
        .alias("_after"),
        F.col("_new_price").isNotNull().alias("_hit"),
    )
    per_receipt = compared.groupBy("receipt_id").agg(
        F.sum("_before").alias("_before"),
        F.sum("_after").alias("_after"),
        F.count(F.when(F.col("_hit"), 1)).alias("_hits"),
    )
    dated = dated_receipts(receipts).select("receipt_id", "year")
    joined = dated.join(per_receipt, "receipt_id", "left")
    per_year = joined.groupBy("year").agg(
        F.sum("_before").alias("sales_before"),
        F.sum("_after").alias("sales_after"),
        F.coalesce(F.sum("_hits"), F.lit(0)).alias("lines_repriced"),
    )
    return per_year.select(
        F.col("year").cast("int").alias("year"),
        money(F.col("sales_before")).alias("sales_before"),
        money(F.col("sales_after")).alias("sales_after"),
        F.col("lines_repriced").cast("bigint").alias("lines_repriced"),
    )


def breach_exposure(
    products: DataFrame,
    receipts: DataFrame,
    lines: DataFrame,
    year: int,
    factor: Decimal = PRICE_FACTOR,
) -> DataFrame:
    """Per catalogue product: the price above which an update would reprice now.

    ``threshold = average * factor`` with the average receipt of ``year`` on the
    current lines; ``headroom`` is how far the current price is below it
    (negative when it is already above); ``lines`` is what a breach would
    rewrite (every line of the product, of any year and receipt).
    """
    from paysheaf.operators.sales import average_ticket

    average = F.broadcast(average_ticket(receipts, lines, year).select("average"))
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    joined = products.join(counts, "product_id", "left").crossJoin(average)
    threshold = (F.col("average") * F.lit(factor)).cast("decimal(20,1)")
    return joined.select(
        "product_id",
        "unit_price",
        "average",
        threshold.alias("threshold"),
        (threshold - F.col("unit_price")).cast("decimal(21,2)").alias("headroom"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("lines"),
    )
