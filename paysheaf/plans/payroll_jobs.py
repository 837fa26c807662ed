"""Payroll jobs: lookups, settlement computation, the monthly run and its reports.

:func:`run_monthly_payroll` is the production job.  It computes the payroll
frame once (the average ticket is one aggregate per run) and writes it as a
table, so the error log and the settlements are both derived from the same
materialised rows.  It then appends the numbered errors and replaces the run's
period in the period-partitioned settlements table; other periods are not
rewritten.  Each write is keyed by the run number: rerunning a run that already
committed a step skips or re-applies that step, so a restart after a stop
resumes where the run stopped.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysheaf.operators import errors, lookups, payroll, payroll_reviews
from paysheaf.operators.settlements import merge_period, missed_rows, upsert_counts
from paysheaf.plans.common import (
    AS_OF,
    PAY_MONTH,
    PAY_YEAR,
    MISSED_SINCE,
    TENURE_YEAR,
    UPSERT_AS_OF,
    UPSERT_MONTH,
    job_store,
    tables,
)
from paysheaf.sources import priced_lines, year_sales
from paysheaf.sources.sales_totals import keeps_totals, sales_lines
from paysheaf.sources.schemas import MONEY_TOTAL, PAYROLL_RUNS, SETTLEMENT_COLUMNS
from paysheaf.sources.tables import TableStore

FRAME_TABLE = "payroll_frame"
RUNS_TABLE = "payroll_runs"
MISSED_TABLE = "missed_payroll"


def _frame(t, year=PAY_YEAR, month=PAY_MONTH, as_of=AS_OF, tenure_year=TENURE_YEAR, lines=None):
    return payroll.payroll_frame(
        t.employees,
        t.receipts,
        t.receipt_lines if lines is None else lines,
        t.tenure_bands,
        t.education_rates,
        year,
        month,
        as_of,
        tenure_year,
    )


PERIOD = ["year", "month"]


def stored_runs(store: TableStore) -> list[dict]:
    """What each run of this store was asked to do, in order."""
    if not store.committed(RUNS_TABLE):
        return []
    rows = store.read_appends(RUNS_TABLE).collect()
    return sorted((row.asDict() for row in rows), key=lambda run: run["run_id"])


def _stored_frame(store: TableStore, year: int, month: int, as_of: str, tenure_year: int) -> DataFrame:
    groups, lines = None, None
    if keeps_totals(store) or payroll.as_date(as_of).year != year:
        lines = sales_lines(store)
    else:
        prices = priced_lines.prices_at(store, max(store.committed(priced_lines.PRICE_TABLE), default=0))
        groups = year_sales.seller_groups_at(store, year - 1, prices)
    return payroll.payroll_frame(
        store.read("employees"),
        store.read("receipts"),
        lines,
        store.read("tenure_bands"),
        store.read("education_rates"),
        year,
        month,
        as_of,
        tenure_year,
        groups=groups,
    )


def _log_errors(store: TableStore, frame: DataFrame, run_id: int) -> None:
    if not store.has_version("error_log", run_id):
        numbered = errors.number_errors(errors.error_candidates(frame), store.read_log("error_log"))
        store.append("error_log", numbered, version=run_id)


def _settle_missed(store: TableStore, run: dict) -> None:
    """Carry out a catch-up run, or the rest of it; who was missed is stored before anything is settled."""
    run_id, (first_year, first_month) = run["run_id"], map(int, run["since"].split("-"))
    store.ensure_partitioned("settlements", PERIOD)
    settled = store.read_partitioned("settlements")
    if not store.has_version(MISSED_TABLE, run_id):
        missed = []
        for year in range(first_year, run["year"] + 1):
            months = range(first_month if year == first_year else 1, (run["month"] if year == run["year"] else 12) + 1)
            frame = _stored_frame(store, year, months[-1], f"{year}-12-31", run["tenure_year"])
            missed.append(missed_rows(frame, store.read("employees"), settled, year, months))
        store.write(MISSED_TABLE, reduce(DataFrame.unionByName, missed), version=run_id)
    frame = store.read_version(MISSED_TABLE, run_id)
    _log_errors(store, frame, run_id)
    new = payroll.compute_payroll(errors.storable_settlements(frame))
    periods = F.broadcast(new.select(*PERIOD).distinct())
    merged = settled.join(periods, PERIOD, "left_semi").select(*SETTLEMENT_COLUMNS).unionByName(new)
    store.replace_partitions("settlements", merged, PERIOD, version=run_id)


def _settle(store: TableStore, run: dict) -> None:
    """Carry out a run, or the rest of it; steps that are done are left alone."""
    if run["since"]:
        _settle_missed(store, run)
        return
    run_id, year, month = run["run_id"], run["year"], run["month"]
    if run["frame_run"] == run_id and not store.has_version(FRAME_TABLE, run_id):
        store.write(FRAME_TABLE, _stored_frame(store, year, month, run["as_of"], run["tenure_year"]), version=run_id)
    frame = store.read_version(FRAME_TABLE, run["frame_run"]).withColumn("month", F.lit(month).cast("int"))
    _log_errors(store, frame, run_id)
    store.ensure_partitioned("settlements", PERIOD)
    updates = payroll.compute_payroll(errors.storable_settlements(frame))
    period = merge_period(store.read_partitioned("settlements"), updates, year, month)
    store.replace_partitions("settlements", period, PERIOD, version=run_id)


def run_monthly_payroll(
    store: TableStore,
    year: int = PAY_YEAR,
    month: int = PAY_MONTH,
    as_of: str | None = None,
    tenure_year: int = TENURE_YEAR,
    run_id: int | None = None,
    frame_run: int | None = None,
) -> int:
    """Settle every employee for a period, log errors, upsert the settlements.

    ``as_of`` is the date whose previous year gives the sales, today by default.
    A run that stopped half-way is finished first, with its own parameters; if
    these are the ones asked for, that is all there is to do.  ``frame_run``
    names an earlier run whose amounts to use again, since the month changes
    none.  Returns the run number, which is also the version of every table it
    wrote; a number already used for other parameters is refused.
    """
    asked = {
        "year": year, "month": month, "as_of": as_of or date.today().isoformat(), "tenure_year": tenure_year, "since": None,
    }
    return _run(store, asked, run_id, frame_run)


def settle_missed(store: TableStore, since: str, year: int, month: int, tenure_year: int = TENURE_YEAR) -> int:
    """Settle whoever was employed but left without a settlement from month ``since`` (yyyy-mm) to (year, month).

    Existing settlements stay as they are.  Each month is settled with the sales of the
    year before it.  A run that stopped half-way is finished first, as in a monthly run;
    returns the run number.
    """
    last_day = date(year, month, monthrange(year, month)[1]).isoformat()
    return _run(store, {"year": year, "month": month, "as_of": last_day, "tenure_year": tenure_year, "since": since})


def _run(store: TableStore, asked: dict, run_id: int | None = None, frame_run: int | None = None) -> int:
    """Finish stopped runs, then record and carry out what is asked, unless one of them was just that."""
    runs = stored_runs(store)
    applied = set(store.committed("settlements_applied"))
    for stopped in (run for run in runs if run["run_id"] not in applied and run["run_id"] != run_id):
        _settle(store, stopped)
        if run_id is None and asked.items() <= stopped.items():
            return stopped["run_id"]
    if run_id is None:
        run_id = max((run["run_id"] for run in runs), default=0) + 1
    known = next((run for run in runs if run["run_id"] == run_id), None)
    if known is None:
        known = {"run_id": run_id, **asked, "frame_run": frame_run or run_id}
        store.write(RUNS_TABLE, store.spark.createDataFrame([known], PAYROLL_RUNS), version=run_id)
    elif not asked.items() <= known.items():
        raise ValueError(f"run {run_id} was for {known}, not for {asked}")
    _settle(store, known)
    return run_id


def settlements_of(store: TableStore) -> DataFrame:
    store.ensure_partitioned("settlements", PERIOD)
    return store.read_partitioned("settlements").select(*SETTLEMENT_COLUMNS)


def backfill_payroll_year(
    store: TableStore,
    year: int = PAY_YEAR,
    as_of: str | None = None,
    tenure_year: int = TENURE_YEAR,
    months: range = range(1, 13),
) -> None:
    """Run months in order, each on the output of the one before; resumable.

    The payroll frame does not depend on the month, the settlements or the
    error log, so it is computed and written once and every month reuses it.
    Called again with the same parameters, it adds the months that the latest
    backfill has not settled; if none are left, it settles all of them anew.
    """
    as_of = as_of or date.today().isoformat()
    same = [
        run for run in stored_runs(store)
        if (run["year"], run["as_of"], run["tenure_year"], run["month"], run["since"])
        == (year, as_of, tenure_year, months[0], None)
    ]
    applied = set(store.committed("settlements_applied"))
    first, done = None, set()
    if same:
        latest = same[-1]["run_id"]
        family = [run for run in stored_runs(store) if run["frame_run"] == latest]
        settled = {run["month"] for run in family if run["run_id"] in applied}
        if len(family) > 1 and not settled.issuperset(months):
            first, done = latest, settled
    for month in months:
        if month not in done:
            run = run_monthly_payroll(store, year, month, as_of, tenure_year, frame_run=first)
            first = first or run


# Jobs taking (spark, folder) -------------------------------------------------


def service_years(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return lookups.service_years(t.employees, TENURE_YEAR).select("employee_id", "service_years")


def tenure_pct_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    looked = lookups.tenure_pct_lookup(t.employees, t.tenure_bands, TENURE_YEAR)
    return looked.select(
        "employee_id", "service_years", "tenure_pct", F.col("tenure_status").alias("status")
    )


def education_pct_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    looked = lookups.education_pct_lookup(t.employees, t.education_rates)
    return looked.select(
        "employee_id", "education_code", "education_pct", F.col("education_status").alias("status")
    )


def tenure_band_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return lookups.tenure_band_conflicts(t.employees, t.tenure_bands, TENURE_YEAR)


def education_rate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return lookups.education_rate_conflicts(t.employees, t.education_rates)


def sales_gate(spark: SparkSession, folder: str) -> DataFrame:
    return payroll.sales_gate(_frame(tables(spark, folder)))


def tenure_allowance(spark: SparkSession, folder: str) -> DataFrame:
    return payroll.tenure_allowance(_frame(tables(spark, folder)))


def education_allowance(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return payroll.education_allowance(t.employees, t.education_rates)


def total_earnings(spark: SparkSession, folder: str) -> DataFrame:
    return payroll.total_earnings(_frame(tables(spark, folder)))


def settlement_names(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return payroll.settlement_names(t.employees, PAY_YEAR, PAY_MONTH)


def payroll_trace(spark: SparkSession, folder: str) -> DataFrame:
    return payroll.payroll_trace(_frame(tables(spark, folder)))


def compute_payroll(spark: SparkSession, folder: str) -> DataFrame:
    return payroll.compute_payroll(_frame(tables(spark, folder)))


def quarantine_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the monthly payroll and returns the employees it kept out of settlements."""
    store = job_store(spark, folder, "quarantine")
    run_id = run_monthly_payroll(store, as_of=AS_OF)
    return errors.quarantine_settlements(store.read_version(FRAME_TABLE, run_id))


def payroll_error_log(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the monthly payroll and returns the error rows it appended."""
    store = job_store(spark, folder, "error-log")
    run_monthly_payroll(store, as_of=AS_OF)
    return store.read_appends("error_log")


def monthly_payroll_run(spark: SparkSession, folder: str) -> DataFrame:
    store = job_store(spark, folder, "monthly-run")
    run_monthly_payroll(store, as_of=AS_OF)
    return settlements_of(store)


def payroll_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """The same period run twice; returns the error rows both runs appended."""
    store = job_store(spark, folder, "rerun")
    run_monthly_payroll(store, as_of=AS_OF)
    run_monthly_payroll(store, as_of=AS_OF)
    return store.read_appends("error_log")


def payroll_year_backfill(spark: SparkSession, folder: str) -> DataFrame:
    store = job_store(spark, folder, "backfill")
    backfill_payroll_year(store, as_of=AS_OF)
    return settlements_of(store)


def upsert_settlements_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the May run into the settlements table and write the merged table."""
    store = job_store(spark, folder, "upsert")
    t = tables(spark, folder)
    frame = _frame(t, month=UPSERT_MONTH, as_of=UPSERT_AS_OF)
    updates = payroll.compute_payroll(errors.storable_settlements(frame))
    store.ensure_partitioned("settlements", PERIOD)
    period = merge_period(store.read_partitioned("settlements"), updates, PAY_YEAR, UPSERT_MONTH)
    store.replace_partitions("settlements", period, PERIOD, version=1)
    return settlements_of(store)


def seller_report(spark: SparkSession, folder: str) -> DataFrame:
    store = job_store(spark, folder, "seller-report")
    run_monthly_payroll(store, as_of=AS_OF)
    return payroll.seller_report(settlements_of(store), store.read("employees"))


def payroll_cost_by_period(spark: SparkSession, folder: str) -> DataFrame:
    store = job_store(spark, folder, "cost")
    run_monthly_payroll(store, as_of=AS_OF)
    settled = settlements_of(store)
    sums = [
        F.sum(c).cast(MONEY_TOTAL).alias(c)
        for c in ["base_salary", "tenure_allowance", "education_allowance", "total_earnings"]
    ]
    return settled.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("settlements"),
        F.count(F.when(F.col("total_earnings").isNull(), 1)).alias("null_totals"),
        *sums,
    )


def settlement_upsert_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    updates = payroll.compute_payroll(errors.storable_settlements(_frame(t)))
    return upsert_counts(t.settlements, updates)


def lookup_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    candidates = errors.error_candidates(_frame(t))
    return candidates.groupBy("routine", "reason").agg(
        F.count(F.lit(1)).alias("errors"), F.countDistinct("employee_id").alias("employees")
    )


def gate_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of every employee from the sales gate for the June 2024 run."""
    return payroll.gate_margin(_frame(tables(spark, folder)))


def settlement_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored June 2024 settlements that the current tables would settle differently."""
    t = tables(spark, folder)
    computed = payroll.compute_payroll(errors.storable_settlements(_frame(t)))
    return payroll.settlement_drift(t.settlements, computed)


def seller_tenure_cost(spark: SparkSession, folder: str) -> DataFrame:
    """What each tenure band costs in the June 2024 run, to price a change of the bands."""
    t = tables(spark, folder)
    return payroll_reviews.tenure_cost_by_band(_frame(t), t.tenure_bands)


def payroll_month_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The June 2024 run against May, employee by employee, to review it before paying out."""
    store = job_store(spark, folder, "comparison")
    run_monthly_payroll(store, as_of=AS_OF)
    return payroll_reviews.compare_periods(settlements_of(store), (PAY_YEAR, PAY_MONTH - 1), (PAY_YEAR, PAY_MONTH))


def payroll_year_turn(spark: SparkSession, folder: str) -> DataFrame:
    """Whose tenure allowance starts or stops in January 2025, when the sales year turns."""
    t = tables(spark, folder)
    return payroll_reviews.tenure_allowance_changes(
        _frame(t, PAY_YEAR, 12, f"{PAY_YEAR}-12-31"), _frame(t, PAY_YEAR + 1, 1, f"{PAY_YEAR + 1}-01-31")
    )


def missed_settlements(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The settlements that a catch-up run adds for employees whom July 2023 to May 2024 left out."""
    store = job_store(spark, folder, "missed", run)
    run_id = settle_missed(store, MISSED_SINCE, PAY_YEAR, PAY_MONTH - 1)
    return payroll.compute_payroll(errors.storable_settlements(store.read_version(MISSED_TABLE, run_id)))


def payroll_error_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Which logged errors the June 2024 run still raises, and which are cleared."""
    t = tables(spark, folder)
    return payroll_reviews.follow_up_errors(t.error_log, errors.error_candidates(_frame(t)), t.employees)
