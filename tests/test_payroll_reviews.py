"""Reviews of a payroll run and repricing candidates on small tables made up for the test."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from paysheaf.operators import catalogue, errors, payroll, payroll_reviews, repricing, sales
from paysheaf.sources import schemas
from test_hand_fixture import EMPLOYEES, MONDAY, fixture, payroll_of, ts

__all__ = ["fixture"]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_each_band_has_its_cost(fixture):
    cost = {r.min_years: tuple(r)[3:] for r in
            payroll_reviews.tenure_cost_by_band(payroll_of(fixture), fixture["tenure_bands"]).collect()}
    assert cost == {1: (1, D(500020), D(20001)), 6: (0, 0, 0), 10: (0, 0, 0), 16: (0, 0, 0), 21: (0, 0, 0)}


def test_periods_are_compared_by_amounts(spark):
    settled = [
        (5, 2024, "A", "old name", D(10), D(0), D(0), D(10)), (6, 2024, "A", "new name", D(10), D(0), D(0), D(10)),
        (5, 2024, "B", "", D(10), D(1), D(0), D(11)), (6, 2024, "B", "", D(12), D(1), D(0), D(13)),
        (5, 2024, "C", "", D(10), D(0), D(0), D(10)), (6, 2024, "D", "", D(10), D(0), D(0), D(10)),
        (5, 2024, "E", "", None, None, D(0), None), (6, 2024, "E", "", None, None, D(0), None),
        (5, 2023, "F", "", D(10), D(0), D(0), D(10)),
    ]
    table = spark.createDataFrame(settled, schemas.SETTLEMENTS)
    assert rows(payroll_reviews.compare_periods(table, (2024, 5), (2024, 6)).select("employee_id", "status")) == [
        ("A", "same"), ("B", "changed"), ("C", "missing"), ("D", "new"), ("E", "same"),
    ]
    changed = payroll_reviews.compare_periods(table, (2024, 5), (2024, 6)).where("employee_id = 'B'").first()
    assert tuple(changed)[2:] == (D(11), D(13), D(2), D(0), D(0))


def test_logged_errors_are_followed_up(spark, fixture):
    log = [
        (1, "tenure_pct", "NO_DATA_FOUND", "", "E3"), (2, "tenure_pct", "TOO_MANY_ROWS", "", "E3"),
        (3, "tenure_pct", "NO_DATA_FOUND", "", "E1"), (4, "payroll", "INVALID_ROW", "", "X9"),
        (5, "payroll", "INVALID_ROW", "", None),
    ]
    logged = spark.createDataFrame(log, "error_id bigint, routine string, reason string, detail string, employee_id string")
    followed = payroll_reviews.follow_up_errors(
        logged, errors.error_candidates(payroll_of(fixture)), fixture["employees"]
    )
    assert {(r.employee_id, r.logged, r.last_error_id, r.status) for r in followed.collect()} == {
        ("E3", 2, 2, "open"), ("E1", 1, 3, "cleared"), ("X9", 1, 4, "gone"), (None, 1, 5, "unassigned"),
    }


def test_an_amount_with_too_many_digits_is_quarantined(spark, fixture):
    huge = ("E8", "Una", "Rica", None, EMPLOYEES[0][4], D("9999999999999999.99"), 30, 1, 5)
    staff = spark.createDataFrame([*EMPLOYEES, huge], schemas.EMPLOYEES)
    frame = payroll_of({**fixture, "employees": staff})
    assert [r.employee_id for r in errors.quarantine_settlements(frame).collect()] == ["E8"]
    assert frame.where("employee_id = 'E8'").first().total_earnings is None
    reasons = errors.error_candidates(frame).where("employee_id = 'E8'").select("reason")
    assert rows(reasons) == [("INVALID_ROW",)]
    assert errors.storable_settlements(frame).count() == len(EMPLOYEES)


def test_candidates_lie_above_the_lowest_threshold(spark, fixture):
    def candidates(changes):
        guarded = catalogue.guard_product_changes(fixture["products"], changes)
        found = repricing.repricing_candidates(guarded, fixture["receipts"], fixture["receipt_lines"])
        return {r.change_id: r.lower_bound for r in found.collect()}

    assert candidates(fixture["product_changes"]) == {4: D("7180.8"), 5: D("7180.8")}
    # Product 1 sold 10 at 39240 in all: at a price of 0 the total is 156600, and the average 5220.
    cheap = [
        (1, ts(f"{MONDAY} 09:00:00"), "UPDATE", 1, None, D(0)),
        (2, ts(f"{MONDAY} 09:00:00"), "UPDATE", 2, None, D(6000)),
        (3, ts(f"{MONDAY} 11:00:00"), "UPDATE", 1, None, D(5742)),
    ]
    assert candidates(spark.createDataFrame(cheap, schemas.PRODUCT_CHANGES)) == {2: D("5742.0")}


def test_only_lines_near_the_wanted_receipts_are_read(fixture):
    year = sales.receipts_in_year(fixture["receipts"], 2022)
    assert rows(sales.lines_near(fixture["receipt_lines"], year).select("receipt_id")) == [(31,)]
    assert sales.lines_near(fixture["receipt_lines"], year.where(F.lit(False))).count() == 0
