"""Every job that has an SQL oracle returns exactly what the SQL returns.

Checked at sf0.01 and on the odd tables (NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from helpers import data_root

from paysheaf.plans import payroll_jobs, product_jobs, sales_reports, stream_jobs
from paysheaf.plans.oracle_sql import all_sql

from helpers import duck, same_rows

MODULES = [sales_reports, payroll_jobs, product_jobs, stream_jobs]
RENAMED = {"upsert_settlements": payroll_jobs.upsert_settlements_job}
ORDERED = {"seller_report"}


def job(name: str):
    if name in RENAMED:
        return RENAMED[name]
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(all_sql()))
def test_matches_sql_oracle(spark, scale, name):
    folder = os.path.join(data_root(), scale)
    sql = all_sql()[name]
    result = job(name)(spark, folder)
    expected = duck(folder).sql(sql)
    assert result.columns == list(expected.columns), (result.columns, expected.columns)
    ok, why = same_rows(
        [tuple(r) for r in result.collect()], expected.fetchall(), ordered=name in ORDERED
    )
    assert ok, why
