"""Payroll and catalogue rules on a small hand-built fixture with odd rows.

All rows are made up for the test.  Period 2024-06, ``as_of`` 2024-06-03 (a
Monday), tenure year 2024.  The rate tables are faulty on purpose: service year
10 matches two bands, 0 and over 27 match none, a band has a NULL rate;
education code 40 is listed twice, 50 has a NULL rate and 70 is missing.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from paysheaf.operators import catalogue, errors, payroll, repricing, sales
from paysheaf.operators.settlements import merge_period, upsert_settlements
from paysheaf.plans.payroll_jobs import run_monthly_payroll, settlements_of
from paysheaf.sources import schemas
from paysheaf.sources.tables import TableStore


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


EMPLOYEES = [
    ("E1", "Ana", "Soto", "Rojas", dt.date(2019, 12, 31), D("500020"), 20, 1, 5),
    ("E2", "Luis", "Vera", None, dt.date(2016, 3, 1), D("400000"), 10, 2, 5),
    ("E3", "Eva", "Paz", "Mora", dt.date(2014, 7, 1), D("600000"), 40, 1, 5),
    ("E4", "Juan", "Rey", "Luna", dt.date(2024, 2, 1), D("450000"), 70, 2, 5),
    ("E5", "Sol", "Diaz", "Pino", dt.date(2006, 5, 1), D("700000"), 50, 1, 5),
    ("E6", "Max", "Leon", "Cruz", dt.date(2014, 1, 1), D("350000"), 30, 1, 1),
    ("E7", "Ivo", "Gil", "Roa", dt.date(2020, 1, 1), None, 10, 2, 5),
]
RECEIPTS = (
    [
        (1, ts("2023-01-01 00:00:00"), "E1"),
        (2, ts("2023-12-31 23:59:59"), "E2"),
        (3, ts("2023-06-15 00:00:00"), "E3"),
        (4, ts("2023-06-15 00:00:00"), "E4"),
        (5, ts("2023-06-15 00:00:00"), "E5"),
    ]
    + [(i, ts("2023-06-15 00:00:00"), "E6") for i in range(6, 31)]
    + [(31, ts("2022-12-31 23:59:59"), "E1"), (32, ts("2024-01-01 00:00:00"), "E1")]
)
LINES = [
    (1, 19, 3, D("2997")),
    (1, 1, 10, D("39240")),
    (2, 2, 10, D("38400")),
    (3, 3, 11, D("38401")),
    (4, 3, 11, D("38401")),
    (5, 3, 11, D("38401")),
    (31, 19, 2, D("1800")),
    (32, 19, 1, D("999")),
]
PRODUCTS = [(1, "A", D("3924")), (2, "B", D("3840")), (3, "C", D("3491")), (19, "D", D("999"))]
BANDS = [(1, 5, D(4)), (6, 10, D(6)), (10, 15, D(7)), (16, 20, None), (21, 27, D(10))]
RATES = [(10, D(1)), (20, D("2.5")), (30, D(4)), (40, D(5)), (40, D(5)), (50, None), (60, D(8))]
MONDAY, SATURDAY = "2024-06-03", "2024-06-08"
CHANGES = [
    (1, ts(f"{MONDAY} 09:00:00"), "INSERT", 33, "PRODUCT TEST", D("1000")),
    (2, ts(f"{MONDAY} 09:01:00"), "DELETE", 1, None, None),
    (3, ts(f"{MONDAY} 09:02:00"), "UPDATE", 19, None, D("1000")),
    (4, ts(f"{MONDAY} 09:03:00"), "UPDATE", 19, None, D("10000")),
    (5, ts(f"{MONDAY} 09:04:00"), "UPDATE", 1, None, D("8000")),
    (6, ts(f"{MONDAY} 09:05:00"), "UPDATE", 19, None, D("1000")),
    (7, ts(f"{MONDAY} 09:06:00"), "DELETE", 99, None, None),
    (8, ts(f"{SATURDAY} 09:00:00"), "INSERT", 33, "PRODUCT TEST", D("1000")),
    (9, ts(f"{SATURDAY} 09:01:00"), "DELETE", 33, None, None),
    # A redelivered copy of change 4, made up for the test.
    (4, ts(f"{MONDAY} 09:03:00"), "UPDATE", 19, None, D("10000")),
]


@pytest.fixture(scope="module")
def fixture(spark):
    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)

    return {
        "employees": frame(EMPLOYEES, schemas.EMPLOYEES),
        "receipts": frame(RECEIPTS, schemas.RECEIPTS),
        "receipt_lines": frame(LINES, schemas.RECEIPT_LINES),
        "products": frame(PRODUCTS, schemas.PRODUCTS),
        "tenure_bands": frame(BANDS, schemas.TENURE_BANDS),
        "education_rates": frame(RATES, schemas.EDUCATION_RATES),
        "product_changes": frame(CHANGES, schemas.PRODUCT_CHANGES),
        "settlements": frame([], schemas.SETTLEMENTS),
        "error_log": frame([], schemas.ERROR_LOG),
    }


def payroll_of(f, as_of=MONDAY, lines=None):
    return payroll.payroll_frame(
        f["employees"],
        f["receipts"],
        f["receipt_lines"] if lines is None else lines,
        f["tenure_bands"],
        f["education_rates"],
        2024,
        6,
        as_of,
        2024,
    )


def test_average_counts_receipts_without_lines(fixture):
    row = sales.average_ticket(fixture["receipts"], fixture["receipt_lines"], 2023).first()
    assert (row.total_sales, row.receipts, row.average) == (D("195840.00"), 30, D(6528))


def test_payroll_amounts(fixture):
    got = {
        r.employee_id: r
        for r in payroll_of(fixture).collect()
    }
    expected = {
        # id: service years, sales, gate, tenure, education, total
        "E1": (5, 42237, True, D(20001), D(12501), D(532522)),
        "E2": (8, 38400, False, D(0), D(0), D(400000)),
        "E3": (10, 38401, True, D(0), D(0), D(600000)),
        "E4": (0, 38401, True, D(0), D(0), D(450000)),
        "E5": (18, 38401, True, D(0), D(0), D(700000)),
        "E6": (10, 0, False, D(0), D(14000), D(364000)),
        "E7": (4, 0, False, None, D(0), None),
    }
    for emp, (years, sales_, gate, tenure, edu, total) in expected.items():
        r = got[emp]
        assert (r.service_years, int(r.sales), r.gate) == (years, sales_, gate), emp
        assert (r.tenure_allowance, r.education_allowance, r.total_earnings) == (tenure, edu, total), emp
    assert got["E2"].employee_name == "Luis Vera "
    assert got["E6"].tenure_status == "SKIPPED"
    assert got["E3"].tenure_status == got["E3"].education_status == "TOO_MANY_ROWS"
    assert got["E4"].tenure_status == got["E4"].education_status == "NO_DATA_FOUND"
    assert got["E5"].tenure_status == got["E5"].education_status == "OK"


def test_error_rows_and_numbering(fixture):
    frame = payroll_of(fixture)
    numbered = errors.number_errors(errors.error_candidates(frame), fixture["error_log"])
    rows = [(r.error_id, r.employee_id, r.routine, r.reason) for r in numbered.orderBy("error_id").collect()]
    assert rows == [
        (1, "E3", "tenure_pct", "TOO_MANY_ROWS"),
        (2, "E3", "education_pct", "TOO_MANY_ROWS"),
        (3, "E4", "tenure_pct", "NO_DATA_FOUND"),
        (4, "E4", "education_pct", "NO_DATA_FOUND"),
    ]


def test_average_zero_and_null_cases(fixture):
    # No receipts in the baseline year: average 0, and E2 passes the gate.
    later = {r.employee_id: r for r in payroll_of(fixture, as_of="2027-01-01").collect()}
    assert later["E2"].average == 0 and later["E2"].gate
    assert later["E2"].tenure_allowance == D(24000)
    # Receipts but no lines: average NULL, nobody passes.
    empty = fixture["receipt_lines"].limit(0)
    none = payroll_of(fixture, lines=empty).collect()
    assert all(r.average is None and not r.gate for r in none)


def test_quarantine_splits_unstorable_rows(spark, fixture):
    rich = fixture["employees"].union(
        spark.createDataFrame(
            [("E8", "Ada", "Ruiz", None, dt.date(2010, 1, 1), D("999999999999.00"), 10, 1, 5)],
            schemas.EMPLOYEES,
        )
    )
    frame = payroll.payroll_frame(
        rich, fixture["receipts"], fixture["receipt_lines"], fixture["tenure_bands"],
        fixture["education_rates"], 2024, 6, MONDAY, 2024,
    )
    assert [r.employee_id for r in errors.quarantine_settlements(frame).collect()] == ["E8"]
    assert errors.storable_settlements(frame).count() == 7


def test_upsert_is_idempotent_and_keeps_other_rows(spark, fixture):
    stale = spark.createDataFrame(
        [
            (6, 2024, "E1", "old name", D(1), D(1), D(1), D(3)),
            (6, 2024, "GONE", "former employee", D(1), D(0), D(0), D(1)),
            (5, 2024, "E1", "May", D(2), D(0), D(0), D(2)),
        ],
        schemas.SETTLEMENTS,
    )
    updates = payroll.compute_payroll(payroll_of(fixture))
    once = upsert_settlements(stale, updates)
    twice = upsert_settlements(once, updates)
    assert sorted(once.collect()) == sorted(twice.collect())
    scoped = upsert_settlements(stale, updates, period=(2024, 6))
    assert sorted(scoped.collect()) == sorted(once.collect())
    period = merge_period(stale, updates, 2024, 6)
    rest = stale.where("NOT (year = 2024 AND month = 6)")
    assert sorted(period.unionByName(rest).collect()) == sorted(once.collect())
    assert once.count() == 9
    keys = {(r.year, r.month, r.employee_id): r for r in once.collect()}
    assert keys[(2024, 6, "E1")].total_earnings == D(532522)
    assert keys[(2024, 5, "E1")].employee_name == "May"
    assert (2024, 6, "GONE") in keys


def test_monthly_run_twice_keeps_settlements_and_doubles_errors(spark, fixture, tmp_path):
    seed = tmp_path / "seed"
    for name, df in fixture.items():
        df.write.parquet(str(seed / f"{name}.parquet"))
    store = TableStore(spark, str(tmp_path / "store"), seed_folder=str(seed))
    run_monthly_payroll(store, as_of=MONDAY)
    first = sorted(settlements_of(store).collect())
    run_monthly_payroll(store, as_of=MONDAY)
    assert sorted(settlements_of(store).collect()) == first
    assert len(first) == 7
    log = store.read_appends("error_log").orderBy("error_id").collect()
    assert [r.error_id for r in log] == list(range(1, 9))
    assert [(r.routine, r.employee_id) for r in log[:4]] == [(r.routine, r.employee_id) for r in log[4:]]
    # Restarting a run that already committed changes nothing.
    run_monthly_payroll(store, as_of=MONDAY, run_id=2)
    assert store.read_appends("error_log").count() == 8


def test_seller_report_excludes_non_sellers(fixture):
    settled = payroll.compute_payroll(payroll_of(fixture))
    report = payroll.seller_report(settled, fixture["employees"]).collect()
    assert [r.employee_id for r in report] == ["E1", "E2", "E3", "E4", "E5", "E7"]


def test_product_changes_follow_the_trigger_rules(fixture):
    guarded = catalogue.guard_product_changes(fixture["products"], fixture["product_changes"])
    outcomes = {r.change_id: (r.outcome, r.error_code) for r in guarded.collect()}
    assert outcomes == {
        1: ("rejected", -20501),
        2: ("rejected", -20500),
        3: ("applied", None),
        4: ("applied", None),
        5: ("applied", None),
        6: ("applied", None),
        7: ("noop", None),
        8: ("applied", None),
        9: ("applied", None),
    }
    fixed = repricing.price_breaches_fixed(guarded, fixture["receipts"], fixture["receipt_lines"])
    assert sorted(r.change_id for r in fixed.collect()) == [4, 5]
    replay = repricing.repricing_replay(guarded, fixture["receipts"], fixture["receipt_lines"])
    by_id = {r.change_id: r for r in replay.collect()}
    assert [c for c, r in sorted(by_id.items()) if r.breach] == [4]
    assert by_id[4].average == 6528 and by_id[5].average == 7428 and by_id[6].average == 7428
    breaches = repricing.price_breaches_ordered(replay)
    lines = repricing.reprice_lines(fixture["receipt_lines"], breaches)
    product19 = sorted(r.line_total for r in lines.where("product_id = 19").collect())
    assert product19 == [D(10000), D(20000), D(30000)]
    counts = repricing.repriced_row_counts(fixture["receipt_lines"], breaches).collect()
    assert [(r.change_id, r.lines_repriced) for r in counts] == [(4, 3)]
    final = catalogue.apply_product_changes(fixture["products"], guarded)
    assert {r.product_id: r.unit_price for r in final.collect()} == {
        1: D(8000), 2: D(3840), 3: D(3491), 19: D(1000)
    }


def test_price_history_and_late_changes(spark, fixture):
    guarded = catalogue.guard_product_changes(fixture["products"], fixture["product_changes"])
    history = catalogue.product_price_history(fixture["products"], guarded)
    versions19 = [
        (r.version_change_id, r.unit_price, r.valid_to)
        for r in history.where("product_id = 19").orderBy("version_change_id").collect()
    ]
    assert versions19 == [
        (0, D(999), ts(f"{MONDAY} 09:02:00")),
        (3, D(1000), ts(f"{MONDAY} 09:03:00")),
        (4, D(10000), ts(f"{MONDAY} 09:05:00")),
        (6, D(1000), None),
    ]
    versions33 = [(r.version_change_id, r.valid_to) for r in history.where("product_id = 33").collect()]
    assert versions33 == [(8, ts(f"{SATURDAY} 09:01:00"))]
    late_feed = fixture["product_changes"].union(
        spark.createDataFrame(
            [(10, ts(f"{MONDAY} 08:00:00"), "UPDATE", 2, None, D("1"))], schemas.PRODUCT_CHANGES
        )
    )
    late = catalogue.late_product_changes(late_feed).collect()
    assert [(r.change_id, r.seen_after) for r in late] == [(10, ts(f"{SATURDAY} 09:01:00"))]
    assert late[0].lateness_us == int((ts(f"{SATURDAY} 09:01:00") - ts(f"{MONDAY} 08:00:00")).total_seconds() * 1e6)


def test_backfill_resumes_after_a_stop(spark, fixture, tmp_path):
    from paysheaf.plans.payroll_jobs import backfill_payroll_year

    seed = tmp_path / "seed"
    for name, df in fixture.items():
        df.write.parquet(str(seed / f"{name}.parquet"))
    clean = TableStore(spark, str(tmp_path / "clean"), seed_folder=str(seed))
    backfill_payroll_year(clean, as_of=MONDAY)
    expected = sorted(settlements_of(clean).collect())
    assert len(expected) == 7 * 12

    stopped = TableStore(spark, str(tmp_path / "stopped"), seed_folder=str(seed))
    backfill_payroll_year(stopped, as_of=MONDAY, months=range(1, 6))
    # A stop between staging June and swapping it in: the staged copy is committed only.
    june = stopped.read_version("payroll_frame", 1).withColumn("month", F.lit(6))
    stopped.write("settlements_staged", payroll.compute_payroll(june), version=6)
    backfill_payroll_year(stopped, as_of=MONDAY)
    assert sorted(settlements_of(stopped).collect()) == expected
    assert stopped.read_appends("error_log").count() == clean.read_appends("error_log").count() == 48


def test_strict_guard_fails_on_a_blocked_change(fixture):
    strict = catalogue.guard_product_changes(
        fixture["products"], fixture["product_changes"], strict=True
    )
    with pytest.raises(Exception, match="rejected with -2050[01]"):
        strict.collect()
    weekend_only = fixture["product_changes"].where("change_id >= 8")
    rows = catalogue.guard_product_changes(fixture["products"], weekend_only, strict=True).collect()
    assert sorted(r.outcome for r in rows) == ["applied", "applied"]
