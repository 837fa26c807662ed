"""SQL oracles for the jobs, for DuckDB over the input tables as views.

Each ``<NAME>_SQL`` constant states in plain SQL what the job of that name
returns, with the job's default parameters, and the tests compare the two.
DuckDB divides decimals in double precision, so averages are rounded with exact
integer arithmetic on cents, and ``/ 100`` is written as ``* 0.01``.
"""

from __future__ import annotations

# Exact "round(total / n) half away from zero" of a DECIMAL(*,2) total over a count.
_AVERAGE = (
    "CAST(CASE WHEN {n} = 0 THEN 0 WHEN {s} IS NULL THEN NULL "
    "ELSE (CASE WHEN {s} < 0 THEN -1 ELSE 1 END) * "
    "((abs(CAST({s} * 100 AS HUGEINT)) * 2 + 100 * {n}) // (200 * {n})) END AS DECIMAL(18,0))"
)


def _average(s: str, n: str) -> str:
    return _AVERAGE.format(s=s, n=n)


def _in_year(col: str, year: int) -> str:
    return f"{col} >= TIMESTAMP '{year}-01-01 00:00:00' AND {col} < TIMESTAMP '{year + 1}-01-01 00:00:00'"


_RECEIPT_TOTALS = """receipt_totals AS (
    SELECT receipt_id, sum(line_total) AS total, count(line_total) AS priced, count(*) AS nlines
    FROM receipt_lines GROUP BY receipt_id
)"""


def _payroll_ctes(year: int = 2024, month: int = 6, baseline: int = 2023, tenure: int = 2024) -> str:
    """CTEs ending in ``payroll``: every employee with trace and settlement columns."""
    return f"""WITH {_RECEIPT_TOTALS},
baseline AS (
    SELECT count(*) AS n, sum(t.total) AS s
    FROM receipts r LEFT JOIN receipt_totals t USING (receipt_id)
    WHERE {_in_year("r.receipt_ts", baseline)}
),
average_ticket AS (SELECT {_average("s", "n")} AS average FROM baseline),
seller_sales AS (
    SELECT r.employee_id, sum(t.total) AS s
    FROM receipts r JOIN receipt_totals t USING (receipt_id)
    WHERE r.employee_id IS NOT NULL AND {_in_year("r.receipt_ts", year - 1)}
    GROUP BY r.employee_id
),
staff AS (
    SELECT e.*, CAST({tenure} - year(e.hire_date) AS INTEGER) AS service_years,
           CAST(round(coalesce(sa.s, 0)) AS DECIMAL(18,0)) AS sales, a.average
    FROM employees e LEFT JOIN seller_sales sa USING (employee_id) CROSS JOIN average_ticket a
),
gated AS (SELECT *, coalesce(sales * 0.17 > average, false) AS gate FROM staff),
band_matches AS (
    SELECT v.service_years, count(b.min_years) AS matches, max(b.pct) AS pct
    FROM (SELECT DISTINCT service_years FROM staff WHERE service_years IS NOT NULL) v
    LEFT JOIN tenure_bands b ON v.service_years BETWEEN b.min_years AND b.max_years
    GROUP BY v.service_years
),
rate_matches AS (
    SELECT education_code, count(*) AS matches, max(pct) AS pct
    FROM education_rates WHERE education_code IS NOT NULL GROUP BY education_code
),
looked AS (
    SELECT g.*, coalesce(bm.matches, 0) AS tn, bm.pct AS tp, coalesce(rm.matches, 0) AS en, rm.pct AS ep
    FROM gated g
    LEFT JOIN band_matches bm ON g.service_years = bm.service_years
    LEFT JOIN rate_matches rm ON g.education_code = rm.education_code
),
rated AS (
    SELECT *,
        CAST(CASE WHEN gate AND tn = 1 THEN coalesce(tp, 0) ELSE 0 END AS DECIMAL(7,4)) AS tenure_pct,
        CASE WHEN NOT gate THEN 'SKIPPED' WHEN tn = 1 THEN 'OK' WHEN tn = 0 THEN 'NO_DATA_FOUND'
             ELSE 'TOO_MANY_ROWS' END AS tenure_status,
        CAST(CASE WHEN en = 1 THEN coalesce(ep, 0) ELSE 0 END AS DECIMAL(7,4)) AS education_pct,
        CASE WHEN en = 1 THEN 'OK' WHEN en = 0 THEN 'NO_DATA_FOUND' ELSE 'TOO_MANY_ROWS' END
            AS education_status
    FROM looked
),
paid AS (
    SELECT *,
        CAST(round(CAST(base_salary AS DECIMAL(38,2)) * tenure_pct * 0.01) AS DECIMAL(18,2))
            AS tenure_allowance,
        CAST(CASE WHEN health_code = 1
                  THEN round(CAST(base_salary AS DECIMAL(38,2)) * education_pct * 0.01)
                  ELSE 0 END AS DECIMAL(18,2)) AS education_allowance
    FROM rated
),
payroll AS (
    SELECT *,
        CAST({month} AS INTEGER) AS month, CAST({year} AS INTEGER) AS year,
        coalesce(first_name, '') || ' ' || coalesce(paternal_name, '') || ' '
            || coalesce(maternal_name, '') AS employee_name,
        CAST(base_salary + tenure_allowance + education_allowance AS DECIMAL(18,2)) AS total_earnings,
        (coalesce(abs(base_salary) >= 10000000000, false)
         OR coalesce(abs(tenure_allowance) >= 10000000000, false)
         OR coalesce(abs(education_allowance) >= 10000000000, false)
         OR coalesce(abs(CAST(base_salary + tenure_allowance + education_allowance AS DECIMAL(18,2)))
                     >= 10000000000, false)) AS unstorable
    FROM paid
)"""


_SETTLEMENT = (
    "month, year, employee_id, employee_name, base_salary, tenure_allowance, "
    "education_allowance, total_earnings"
)

_ERROR_CANDIDATES = """candidates AS (
    SELECT employee_id, 1 AS step, 'tenure_pct' AS routine, tenure_status AS reason,
           'tenure band lookup for ' || coalesce(CAST(service_years AS VARCHAR), 'NULL')
               || ' service years' AS detail
    FROM payroll WHERE gate AND tenure_status <> 'OK'
    UNION ALL
    SELECT employee_id, 2, 'education_pct', education_status,
           'education rate lookup for code ' || coalesce(CAST(education_code AS VARCHAR), 'NULL')
    FROM payroll WHERE education_status <> 'OK'
    UNION ALL
    SELECT employee_id, 3, 'payroll', 'INVALID_ROW',
           'settlement amount does not fit the stored money columns'
    FROM payroll WHERE unstorable
),
error_offset AS (SELECT coalesce(max(error_id), 0) AS m FROM error_log),
numbered AS (
    SELECT CAST(m + row_number() OVER (ORDER BY employee_id, step) AS BIGINT) AS error_id,
           routine, reason, detail, employee_id
    FROM candidates CROSS JOIN error_offset
)"""

_MERGED = f"""new_rows AS (SELECT {_SETTLEMENT} FROM payroll WHERE NOT unstorable),
merged AS (
    SELECT {_SETTLEMENT} FROM settlements s
    WHERE NOT EXISTS (SELECT 1 FROM new_rows n
                      WHERE n.year = s.year AND n.month = s.month AND n.employee_id = s.employee_id)
    UNION ALL SELECT {_SETTLEMENT} FROM new_rows
)"""

ANNUAL_SALES_TOTAL_SQL = f"""WITH {_RECEIPT_TOTALS}
SELECT CAST(2023 AS INTEGER) AS year, CAST(sum(t.total) AS DECIMAL(18,2)) AS total_sales
FROM receipts r JOIN receipt_totals t USING (receipt_id)
WHERE {_in_year("r.receipt_ts", 2023)}"""

ANNUAL_RECEIPT_COUNT_SQL = f"""SELECT CAST(2023 AS INTEGER) AS year, CAST(count(DISTINCT receipt_id) AS BIGINT) AS receipts
FROM receipts WHERE {_in_year("receipt_ts", 2023)}"""

AVERAGE_TICKET_SQL = f"""WITH {_RECEIPT_TOTALS},
b AS (
    SELECT count(*) AS n, sum(t.total) AS s
    FROM receipts r LEFT JOIN receipt_totals t USING (receipt_id)
    WHERE {_in_year("r.receipt_ts", 2023)}
)
SELECT CAST(2023 AS INTEGER) AS year, CAST(s AS DECIMAL(18,2)) AS total_sales,
       CAST(n AS BIGINT) AS receipts, {_average("s", "n")} AS average
FROM b"""

AVERAGE_TICKET_BY_YEAR_SQL = f"""WITH {_RECEIPT_TOTALS},
b AS (
    SELECT CAST(year(r.receipt_ts) AS INTEGER) AS year, count(*) AS n, sum(t.total) AS s
    FROM receipts r LEFT JOIN receipt_totals t USING (receipt_id)
    WHERE r.receipt_ts IS NOT NULL GROUP BY 1
)
SELECT year, CAST(s AS DECIMAL(18,2)) AS total_sales, CAST(n AS BIGINT) AS receipts,
       {_average("s", "n")} AS average
FROM b"""

EMPLOYEE_ANNUAL_SALES_SQL = f"""WITH {_RECEIPT_TOTALS},
s AS (
    SELECT r.employee_id, sum(t.total) AS s
    FROM receipts r JOIN receipt_totals t USING (receipt_id)
    WHERE {_in_year("r.receipt_ts", 2023)} GROUP BY r.employee_id
)
SELECT e.employee_id, CAST(2023 AS INTEGER) AS year,
       CAST(round(coalesce(s.s, 0)) AS DECIMAL(18,0)) AS sales
FROM employees e LEFT JOIN s USING (employee_id)"""

EMPLOYEE_SALES_BY_YEAR_SQL = f"""WITH {_RECEIPT_TOTALS}
SELECT r.employee_id, CAST(year(r.receipt_ts) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS receipts,
       CAST(round(coalesce(sum(t.total), 0)) AS DECIMAL(18,0)) AS sales
FROM receipts r LEFT JOIN receipt_totals t USING (receipt_id)
WHERE r.employee_id IS NOT NULL AND r.receipt_ts IS NOT NULL
GROUP BY 1, 2"""

PRODUCT_ANNUAL_SALES_SQL = """SELECT l.product_id, CAST(year(r.receipt_ts) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(l.quantity) AS BIGINT) AS quantity,
       CAST(sum(l.line_total) AS DECIMAL(18,2)) AS sales
FROM receipt_lines l JOIN receipts r USING (receipt_id)
WHERE r.receipt_ts IS NOT NULL
GROUP BY 1, 2"""

SALES_DATA_QUALITY_BY_YEAR_SQL = """WITH per_receipt AS (
    SELECT l.receipt_id, count(*) AS lines,
           count(*) FILTER (WHERE l.line_total IS NULL) AS lines_null_total,
           count(*) FILTER (WHERE p.product_id IS NULL) AS lines_unknown_product
    FROM receipt_lines l LEFT JOIN (SELECT DISTINCT product_id FROM products) p USING (product_id)
    GROUP BY l.receipt_id
),
grouped AS (
    SELECT CASE WHEN r.receipt_id IS NOT NULL AND r.receipt_ts IS NOT NULL
                THEN CAST(year(r.receipt_ts) AS INTEGER) END AS year,
           r.receipt_id AS rid, r.employee_id, pr.lines, pr.lines_null_total, pr.lines_unknown_product,
           e.employee_id IS NOT NULL AS known_seller
    FROM receipts r
    FULL JOIN per_receipt pr ON r.receipt_id = pr.receipt_id
    LEFT JOIN (SELECT DISTINCT employee_id FROM employees) e ON r.employee_id = e.employee_id
)
SELECT year,
       CAST(count(rid) AS BIGINT) AS receipts,
       CAST(count(*) FILTER (WHERE rid IS NOT NULL AND lines IS NULL) AS BIGINT) AS receipts_without_lines,
       CAST(count(*) FILTER (WHERE rid IS NOT NULL AND employee_id IS NULL) AS BIGINT) AS receipts_null_employee,
       CAST(count(*) FILTER (WHERE rid IS NOT NULL AND employee_id IS NOT NULL AND NOT known_seller) AS BIGINT)
           AS receipts_unknown_employee,
       CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(lines_null_total), 0) AS BIGINT) AS lines_null_total,
       CAST(coalesce(sum(lines_unknown_product), 0) AS BIGINT) AS lines_unknown_product
FROM grouped GROUP BY year"""

SERVICE_YEARS_SQL = """SELECT employee_id, CAST(2024 - year(hire_date) AS INTEGER) AS service_years
FROM employees"""

TENURE_PCT_LOOKUP_SQL = """WITH staff AS (
    SELECT employee_id, CAST(2024 - year(hire_date) AS INTEGER) AS service_years FROM employees
),
m AS (
    SELECT s.employee_id, s.service_years, count(b.min_years) AS n, max(b.pct) AS pct
    FROM staff s LEFT JOIN tenure_bands b ON s.service_years BETWEEN b.min_years AND b.max_years
    GROUP BY s.employee_id, s.service_years
)
SELECT employee_id, service_years,
       CAST(CASE WHEN n = 1 THEN coalesce(pct, 0) ELSE 0 END AS DECIMAL(7,4)) AS tenure_pct,
       CASE WHEN n = 1 THEN 'OK' WHEN n = 0 THEN 'NO_DATA_FOUND' ELSE 'TOO_MANY_ROWS' END AS status
FROM m"""

EDUCATION_PCT_LOOKUP_SQL = """WITH m AS (
    SELECT e.employee_id, e.education_code, count(r.education_code) AS n, max(r.pct) AS pct
    FROM employees e LEFT JOIN education_rates r ON e.education_code = r.education_code
    GROUP BY e.employee_id, e.education_code
)
SELECT employee_id, education_code,
       CAST(CASE WHEN n = 1 THEN coalesce(pct, 0) ELSE 0 END AS DECIMAL(7,4)) AS education_pct,
       CASE WHEN n = 1 THEN 'OK' WHEN n = 0 THEN 'NO_DATA_FOUND' ELSE 'TOO_MANY_ROWS' END AS status
FROM m"""

TENURE_BAND_CONFLICTS_SQL = """WITH staff AS (
    SELECT CAST(2024 - year(hire_date) AS INTEGER) AS service_years FROM employees
),
g AS (SELECT service_years, count(*) AS employees FROM staff GROUP BY service_years),
m AS (
    SELECT g.service_years, g.employees, count(b.min_years) AS n
    FROM g LEFT JOIN tenure_bands b ON g.service_years BETWEEN b.min_years AND b.max_years
    GROUP BY g.service_years, g.employees
)
SELECT service_years, CAST(n AS BIGINT) AS matching_bands, CAST(employees AS BIGINT) AS employees
FROM m WHERE n <> 1"""

EDUCATION_RATE_CONFLICTS_SQL = """WITH g AS (
    SELECT education_code, count(*) AS employees FROM employees GROUP BY education_code
),
m AS (
    SELECT g.education_code, g.employees, count(r.education_code) AS n
    FROM g LEFT JOIN education_rates r ON g.education_code = r.education_code
    GROUP BY g.education_code, g.employees
)
SELECT education_code, CAST(n AS BIGINT) AS matching_rows, CAST(employees AS BIGINT) AS employees
FROM m WHERE n <> 1"""

SALES_GATE_SQL = _payroll_ctes() + "\nSELECT employee_id, sales, average, gate FROM payroll"

TENURE_ALLOWANCE_SQL = _payroll_ctes() + "\nSELECT employee_id, tenure_allowance FROM payroll"

EDUCATION_ALLOWANCE_SQL = _payroll_ctes() + "\nSELECT employee_id, education_allowance FROM payroll"

TOTAL_EARNINGS_SQL = _payroll_ctes() + (
    "\nSELECT employee_id, base_salary, tenure_allowance, education_allowance, total_earnings FROM payroll"
)

SETTLEMENT_NAMES_SQL = """SELECT CAST(6 AS INTEGER) AS month, CAST(2024 AS INTEGER) AS year, employee_id,
       coalesce(first_name, '') || ' ' || coalesce(paternal_name, '') || ' '
           || coalesce(maternal_name, '') AS employee_name
FROM employees"""

PAYROLL_TRACE_SQL = _payroll_ctes() + """
SELECT employee_id, service_years, sales, average, gate, tenure_pct, tenure_status, education_pct,
       education_status, tenure_allowance, education_allowance, total_earnings
FROM payroll"""

COMPUTE_PAYROLL_SQL = _payroll_ctes() + f"\nSELECT {_SETTLEMENT} FROM payroll"

QUARANTINE_SETTLEMENTS_SQL = _payroll_ctes() + """
SELECT employee_id, 'INVALID_ROW' AS reason, base_salary, tenure_allowance, education_allowance,
       total_earnings
FROM payroll WHERE unstorable"""

PAYROLL_ERROR_LOG_SQL = _payroll_ctes() + f""",
{_ERROR_CANDIDATES}
SELECT error_id, routine, reason, detail, employee_id FROM numbered"""

LOOKUP_ERROR_SUMMARY_SQL = _payroll_ctes() + f""",
{_ERROR_CANDIDATES}
SELECT routine, reason, CAST(count(*) AS BIGINT) AS errors,
       CAST(count(DISTINCT employee_id) AS BIGINT) AS employees
FROM candidates GROUP BY routine, reason"""

PAYROLL_RERUN_SQL = _payroll_ctes() + f""",
{_ERROR_CANDIDATES},
k AS (SELECT count(*) AS k FROM candidates)
SELECT error_id, routine, reason, detail, employee_id FROM numbered
UNION ALL
SELECT CAST(error_id + k AS BIGINT), routine, reason, detail, employee_id FROM numbered CROSS JOIN k"""

MONTHLY_PAYROLL_RUN_SQL = _payroll_ctes() + f""",
{_MERGED}
SELECT {_SETTLEMENT} FROM merged"""

UPSERT_SETTLEMENTS_SQL = _payroll_ctes(month=5) + f""",
{_MERGED}
SELECT {_SETTLEMENT} FROM merged"""

PAYROLL_YEAR_BACKFILL_SQL = _payroll_ctes() + f""",
months AS (SELECT CAST(m AS INTEGER) AS m FROM range(1, 13) t(m)),
new_rows AS (
    SELECT months.m AS month, year, employee_id, employee_name, base_salary, tenure_allowance,
           education_allowance, total_earnings
    FROM payroll CROSS JOIN months WHERE NOT unstorable
)
SELECT {_SETTLEMENT} FROM settlements s
WHERE NOT EXISTS (SELECT 1 FROM new_rows n
                  WHERE n.year = s.year AND n.month = s.month AND n.employee_id = s.employee_id)
UNION ALL SELECT {_SETTLEMENT} FROM new_rows"""

SELLER_REPORT_SQL = _payroll_ctes() + f""",
{_MERGED}
SELECT {_SETTLEMENT} FROM merged m
WHERE m.employee_id IN (SELECT employee_id FROM employees WHERE employee_type = 5)
ORDER BY year, month, employee_id"""

PAYROLL_COST_BY_PERIOD_SQL = _payroll_ctes() + f""",
{_MERGED}
SELECT year, month, CAST(count(*) AS BIGINT) AS settlements,
       CAST(count(*) FILTER (WHERE total_earnings IS NULL) AS BIGINT) AS null_totals,
       CAST(sum(base_salary) AS DECIMAL(28,2)) AS base_salary,
       CAST(sum(tenure_allowance) AS DECIMAL(28,2)) AS tenure_allowance,
       CAST(sum(education_allowance) AS DECIMAL(28,2)) AS education_allowance,
       CAST(sum(total_earnings) AS DECIMAL(28,2)) AS total_earnings
FROM merged GROUP BY year, month"""

SETTLEMENT_UPSERT_COUNTS_SQL = _payroll_ctes() + f""",
new_rows AS (SELECT {_SETTLEMENT} FROM payroll WHERE NOT unstorable),
matched AS (
    SELECT n.*, s.employee_id IS NOT NULL AS has_old,
           s.employee_id IS NOT NULL
           AND n.employee_name IS NOT DISTINCT FROM s.employee_name
           AND n.base_salary IS NOT DISTINCT FROM s.base_salary
           AND n.tenure_allowance IS NOT DISTINCT FROM s.tenure_allowance
           AND n.education_allowance IS NOT DISTINCT FROM s.education_allowance
           AND n.total_earnings IS NOT DISTINCT FROM s.total_earnings AS same
    FROM new_rows n LEFT JOIN settlements s
      ON n.year = s.year AND n.month = s.month AND n.employee_id = s.employee_id
)
SELECT CAST(2024 AS INTEGER) AS year, CAST(6 AS INTEGER) AS month,
       CAST((SELECT count(*) FROM matched WHERE NOT has_old) AS BIGINT) AS inserted,
       CAST((SELECT count(*) FROM matched WHERE has_old AND NOT same) AS BIGINT) AS updated,
       CAST((SELECT count(*) FROM matched WHERE same) AS BIGINT) AS unchanged,
       CAST((SELECT count(*) FROM settlements s WHERE NOT EXISTS (
            SELECT 1 FROM new_rows n
            WHERE n.year = s.year AND n.month = s.month AND n.employee_id = s.employee_id)) AS BIGINT) AS kept"""


def _guard_ctes(cutoff: str | None = None) -> str:
    """CTEs ending in ``guarded``: distinct changes labelled by the weekday guard."""
    where = f"WHERE changed_at < TIMESTAMP '{cutoff}'" if cutoff else ""
    return f"""WITH distinct_changes AS (
    SELECT DISTINCT ON (change_id) * FROM product_changes {where} ORDER BY change_id
),
marked AS (
    SELECT *, CASE WHEN op = 'INSERT' AND isodow(changed_at) >= 6 THEN true
                   WHEN op = 'DELETE' AND isodow(changed_at) >= 6 THEN false END AS mark
    FROM distinct_changes
),
scanned AS (
    SELECT *, last_value(mark IGNORE NULLS) OVER (
        PARTITION BY product_id ORDER BY changed_at, change_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM marked
),
existing AS (
    SELECT s.*, coalesce(s.before, p.product_id IS NOT NULL) AS ex, isodow(s.changed_at) <= 5 AS wd
    FROM scanned s LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON s.product_id = p.product_id
),
guarded AS (
    SELECT change_id, changed_at, op, product_id, description, unit_price,
        CASE WHEN op = 'INSERT' THEN CASE WHEN wd OR ex THEN 'rejected' ELSE 'applied' END
             WHEN op = 'DELETE' THEN CASE WHEN NOT ex THEN 'noop' WHEN wd THEN 'rejected' ELSE 'applied' END
             WHEN op = 'UPDATE' THEN CASE WHEN ex THEN 'applied' ELSE 'noop' END
             ELSE 'noop' END AS outcome,
        CAST(CASE WHEN op = 'INSERT' AND wd THEN -20501
                  WHEN op = 'INSERT' AND ex THEN -1
                  WHEN op = 'DELETE' AND ex AND wd THEN -20500 END AS INTEGER) AS error_code
    FROM existing
)"""


def _catalogue(cutoff: str | None = None) -> str:
    return _guard_ctes(cutoff) + """,
applied AS (SELECT * FROM guarded WHERE outcome = 'applied'),
moves AS (
    SELECT product_id, op FROM applied WHERE op IN ('INSERT', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
),
prices AS (
    SELECT product_id, unit_price FROM applied WHERE op IN ('INSERT', 'UPDATE')
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
),
descriptions AS (
    SELECT product_id, description FROM applied WHERE op = 'INSERT'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
),
ids AS (SELECT product_id FROM products UNION SELECT product_id FROM applied)
SELECT i.product_id,
       CASE WHEN d.product_id IS NOT NULL THEN d.description ELSE p.description END AS description,
       CASE WHEN pr.product_id IS NOT NULL THEN pr.unit_price ELSE p.unit_price END AS unit_price
FROM ids i
LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN moves m ON i.product_id = m.product_id
LEFT JOIN prices pr ON i.product_id = pr.product_id
LEFT JOIN descriptions d ON i.product_id = d.product_id
WHERE coalesce(m.op = 'INSERT', p.product_id IS NOT NULL)"""


GUARD_PRODUCT_CHANGES_SQL = _guard_ctes() + """
SELECT change_id, changed_at, op, product_id, outcome, error_code FROM guarded"""

APPLY_PRODUCT_CHANGES_SQL = _catalogue()

CATALOGUE_AT_TIME_SQL = _catalogue("2024-07-01 00:00:00")

CHANGE_OUTCOME_COUNTS_SQL = _guard_ctes() + """
SELECT op, outcome, CAST(count(*) AS BIGINT) AS changes, CAST(count(error_code) AS BIGINT) AS rejected_codes
FROM guarded GROUP BY op, outcome"""

PRODUCT_PRICE_HISTORY_SQL = _guard_ctes() + """,
events AS (
    SELECT product_id, change_id, changed_at, op, unit_price FROM guarded WHERE outcome = 'applied'
    UNION ALL
    SELECT product_id, CAST(0 AS BIGINT), CAST(NULL AS TIMESTAMP), 'INITIAL', unit_price FROM products
),
windowed AS (
    SELECT *, first_value(changed_at IGNORE NULLS) OVER (
        PARTITION BY product_id ORDER BY changed_at ASC NULLS FIRST, change_id
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
    FROM events
)
SELECT product_id, change_id AS version_change_id, unit_price, changed_at AS valid_from, valid_to
FROM windowed WHERE op IN ('INITIAL', 'INSERT', 'UPDATE')"""

LATE_PRODUCT_CHANGES_SQL = """WITH d AS (SELECT DISTINCT change_id, changed_at FROM product_changes),
s AS (
    SELECT *, max(changed_at) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS seen_after
    FROM d
)
SELECT change_id, changed_at, seen_after, CAST(epoch_us(seen_after) - epoch_us(changed_at) AS BIGINT) AS lateness_us
FROM s WHERE changed_at < seen_after"""

PRICE_BREACHES_FIXED_SQL = _guard_ctes() + f""",
{_RECEIPT_TOTALS},
updates AS (
    SELECT change_id, product_id, unit_price, CAST(year(changed_at) - 1 AS INTEGER) AS base_year
    FROM guarded WHERE op = 'UPDATE' AND outcome = 'applied'
),
per_year AS (
    SELECT CAST(year(r.receipt_ts) AS INTEGER) AS year, count(*) AS n, sum(t.total) AS s
    FROM receipts r LEFT JOIN receipt_totals t USING (receipt_id)
    WHERE r.receipt_ts IS NOT NULL GROUP BY 1
),
averages AS (
    SELECT y.base_year, {_average("p.s", "coalesce(p.n, 0)")} AS average
    FROM (SELECT DISTINCT base_year FROM updates) y LEFT JOIN per_year p ON y.base_year = p.year
)
SELECT u.change_id, u.product_id, u.unit_price, a.average
FROM updates u JOIN averages a USING (base_year)
WHERE u.unit_price > a.average * 1.1"""

STREAMING_AVERAGE_TICKET_SQL = AVERAGE_TICKET_BY_YEAR_SQL

STREAMING_EMPLOYEE_SALES_SQL = EMPLOYEE_SALES_BY_YEAR_SQL


GATE_MARGIN_SQL = _payroll_ctes() + """
SELECT employee_id, sales, average, CAST(sales * 0.17 AS DECIMAL(20,2)) AS sales_share,
       CAST(sales * 0.17 - average AS DECIMAL(20,2)) AS margin, gate
FROM payroll"""

SETTLEMENT_DRIFT_SQL = _payroll_ctes() + f""",
new_rows AS (SELECT {_SETTLEMENT} FROM payroll WHERE NOT unstorable),
compared AS (
    SELECT s.year, s.month, s.employee_id, s.total_earnings AS stored_total,
           n.total_earnings AS computed_total,
           concat_ws(',',
               CASE WHEN s.employee_name IS DISTINCT FROM n.employee_name THEN 'employee_name' END,
               CASE WHEN s.base_salary IS DISTINCT FROM n.base_salary THEN 'base_salary' END,
               CASE WHEN s.tenure_allowance IS DISTINCT FROM n.tenure_allowance THEN 'tenure_allowance' END,
               CASE WHEN s.education_allowance IS DISTINCT FROM n.education_allowance
                    THEN 'education_allowance' END,
               CASE WHEN s.total_earnings IS DISTINCT FROM n.total_earnings THEN 'total_earnings' END
           ) AS changed_columns
    FROM settlements s JOIN new_rows n
      ON s.year = n.year AND s.month = n.month AND s.employee_id = n.employee_id
)
SELECT * FROM compared WHERE changed_columns <> ''"""


BREACH_EXPOSURE_SQL = f"""WITH {_RECEIPT_TOTALS},
b AS (
    SELECT count(*) AS n, sum(t.total) AS s
    FROM receipts r LEFT JOIN receipt_totals t USING (receipt_id)
    WHERE {_in_year("r.receipt_ts", 2023)}
),
a AS (SELECT {_average("s", "n")} AS average FROM b),
c AS (SELECT product_id, count(*) AS n FROM receipt_lines GROUP BY product_id)
SELECT p.product_id, p.unit_price, a.average,
       CAST(a.average * 1.1 AS DECIMAL(20,1)) AS threshold,
       CAST(CAST(a.average * 1.1 AS DECIMAL(20,1)) - p.unit_price AS DECIMAL(21,2)) AS headroom,
       CAST(coalesce(c.n, 0) AS BIGINT) AS lines
FROM products p LEFT JOIN c ON p.product_id = c.product_id CROSS JOIN a"""


SELLER_TENURE_COST_SQL = _payroll_ctes() + """,
paid_staff AS (SELECT * FROM payroll WHERE NOT unstorable AND tenure_allowance <> 0)
SELECT b.min_years, b.max_years, b.pct, CAST(count(p.employee_id) AS BIGINT) AS employees,
       CAST(coalesce(sum(p.base_salary), 0) AS DECIMAL(28,2)) AS base_salary,
       CAST(coalesce(sum(p.tenure_allowance), 0) AS DECIMAL(28,2)) AS tenure_allowance
FROM (SELECT DISTINCT min_years, max_years, pct FROM tenure_bands) b
LEFT JOIN paid_staff p ON p.service_years BETWEEN b.min_years AND b.max_years
GROUP BY b.min_years, b.max_years, b.pct"""

PAYROLL_MONTH_COMPARISON_SQL = _payroll_ctes() + f""",
{_MERGED},
old AS (SELECT DISTINCT * FROM merged WHERE year = 2024 AND month = 5),
new AS (SELECT DISTINCT * FROM merged WHERE year = 2024 AND month = 6)
SELECT coalesce(o.employee_id, n.employee_id) AS employee_id,
       CASE WHEN o.employee_id IS NULL THEN 'new' WHEN n.employee_id IS NULL THEN 'missing'
            WHEN o.base_salary IS NOT DISTINCT FROM n.base_salary
             AND o.tenure_allowance IS NOT DISTINCT FROM n.tenure_allowance
             AND o.education_allowance IS NOT DISTINCT FROM n.education_allowance
             AND o.total_earnings IS NOT DISTINCT FROM n.total_earnings THEN 'same'
            ELSE 'changed' END AS status,
       o.total_earnings AS earnings_before, n.total_earnings AS earnings_after,
       n.base_salary - o.base_salary AS salary_change,
       n.tenure_allowance - o.tenure_allowance AS tenure_change,
       n.education_allowance - o.education_allowance AS education_change
FROM old o FULL JOIN new n ON o.employee_id = n.employee_id"""

PAYROLL_YEAR_TURN_SQL = f"""WITH december AS ({_payroll_ctes(2024, 12, 2023)} SELECT * FROM payroll),
january AS ({_payroll_ctes(2025, 1, 2024)} SELECT * FROM payroll)
SELECT d.employee_id, d.sales AS sales_before, j.sales AS sales_after,
       d.tenure_allowance AS allowance_before, j.tenure_allowance AS allowance_after
FROM december d JOIN january j USING (employee_id)
WHERE d.tenure_allowance IS DISTINCT FROM j.tenure_allowance"""

PAYROLL_ERROR_FOLLOWUP_SQL = _payroll_ctes() + f""",
{_ERROR_CANDIDATES},
logged AS (
    SELECT employee_id, routine, count(*) AS logged, max(error_id) AS last_error_id,
           arg_max(reason, error_id) AS last_reason
    FROM error_log GROUP BY employee_id, routine
)
SELECT l.*, c.reason AS current_reason,
       CASE WHEN l.employee_id IS NULL THEN 'unassigned'
            WHEN l.employee_id NOT IN (SELECT employee_id FROM employees) THEN 'gone'
            WHEN c.reason IS NOT NULL THEN 'open' ELSE 'cleared' END AS status
FROM logged l LEFT JOIN candidates c ON l.employee_id = c.employee_id AND l.routine = c.routine"""

REPRICING_CANDIDATES_SQL = _guard_ctes() + f""",
updates AS (
    SELECT change_id, product_id, changed_at, unit_price, year(changed_at) - 1 AS base_year
    FROM guarded WHERE op = 'UPDATE' AND outcome = 'applied'
),
sums AS (
    SELECT l.product_id, year(r.receipt_ts) AS year, sum(l.quantity) AS q, coalesce(sum(l.line_total), 0) AS t
    FROM receipt_lines l JOIN receipts r USING (receipt_id) WHERE r.receipt_ts IS NOT NULL GROUP BY ALL
),
tested AS (
    SELECT u.*,
        (SELECT coalesce(sum(least(s.t, (
            SELECT min(e.unit_price * s.q) FROM updates e
            WHERE e.product_id = s.product_id AND (e.changed_at, e.change_id) < (u.changed_at, u.change_id)
        ))), 0) FROM sums s WHERE s.year = u.base_year) AS low,
        (SELECT count(*) FROM receipts r WHERE year(r.receipt_ts) = u.base_year) AS n
    FROM updates u
),
bounded AS (SELECT *, CAST({_average("low", "n")} * 1.1 AS DECIMAL(20,1)) AS lower_bound FROM tested)
SELECT change_id, product_id, changed_at, unit_price, lower_bound FROM bounded WHERE unit_price > lower_bound"""


TILL_PRICE_AUDIT_SQL = f"""WITH history AS ({PRODUCT_PRICE_HISTORY_SQL}),
sold AS (
    SELECT h.product_id, h.version_change_id, CAST(year(r.receipt_ts) AS INTEGER) AS year, h.unit_price, l.line_total,
           CASE WHEN l.line_total IS NOT NULL THEN l.quantity * h.unit_price END AS listed
    FROM receipt_lines l JOIN receipts r USING (receipt_id) JOIN history h ON h.product_id = l.product_id
     AND (h.valid_from IS NULL OR h.valid_from <= r.receipt_ts) AND (h.valid_to IS NULL OR r.receipt_ts < h.valid_to)
    WHERE r.receipt_ts IS NOT NULL
)
SELECT product_id, version_change_id, year, unit_price, count(*) AS lines,
       count(*) FILTER (abs(line_total) = abs(listed)) AS at_price,
       count(*) FILTER (abs(line_total) < abs(listed)) AS below_price,
       count(*) FILTER (abs(line_total) > abs(listed)) AS above_price,
       sum(line_total) FILTER (listed IS NOT NULL) AS charged, sum(listed) AS list_value
FROM sold GROUP BY product_id, version_change_id, year, unit_price"""

MISSED_SETTLEMENTS_SQL = f"""WITH payrolls AS (
    ({_payroll_ctes(2023, 7, 2022)} SELECT * FROM payroll)
    UNION ALL ({_payroll_ctes(2024, 5, 2023)} SELECT * FROM payroll)
),
periods AS (
    SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, last_day(d) AS last_day
    FROM (SELECT unnest(generate_series(DATE '2023-07-01', DATE '2024-05-01', INTERVAL 1 MONTH)) AS d)
)
SELECT q.month, q.year, p.employee_id, employee_name, base_salary, tenure_allowance, education_allowance, total_earnings
FROM payrolls p JOIN periods q ON p.year = q.year AND p.hire_date <= q.last_day
WHERE NOT unstorable AND NOT EXISTS (
    SELECT 1 FROM settlements s WHERE s.year = q.year AND s.month = q.month AND s.employee_id = p.employee_id)"""


def all_sql() -> dict[str, str]:
    """Every SQL oracle by job name."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }
