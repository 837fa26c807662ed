"""Guard, repricing replay and the change stream against naive Python replays."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from helpers import duck, same_rows
from paysheaf.operators import catalogue, repricing
from paysheaf.plans import product_jobs
from paysheaf.plans.common import job_store, tables
from paysheaf.plans.oracle_sql import COMPUTE_PAYROLL_SQL
from paysheaf.sources import priced_lines
from paysheaf.streaming import changes as change_stream


def _data(folder):
    return {
        name: bf.load(folder, name)
        for name in ["products", "product_changes", "receipts", "receipt_lines"]
    }


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from helpers import data_root

    return os.path.join(data_root(), request.param)


def test_guard_matches_state_machine(spark, folder):
    d = _data(folder)
    expected = [
        (c["change_id"], c["outcome"], c["error_code"])
        for c in bf.guard(d["products"], d["product_changes"])
    ]
    got = product_jobs.guard_product_changes(spark, folder).select(
        "change_id", "outcome", "error_code"
    )
    ok, why = same_rows([tuple(r) for r in got.collect()], expected)
    assert ok, why


@pytest.mark.parametrize("chunk_rows", [repricing.CHUNK_ROWS, 3])
def test_replay_matches_naive_replay(spark, folder, chunk_rows):
    d = _data(folder)
    guarded = bf.guard(d["products"], d["product_changes"])
    rows, _ = bf.replay(guarded, d["receipts"], d["receipt_lines"])
    expected = [
        (r["change_id"], r["average"], r["breach"]) for r in rows
    ]
    replay = repricing.repricing_replay(
        catalogue.guard_product_changes(tables(spark, folder).products, tables(spark, folder).product_changes),
        tables(spark, folder).receipts,
        tables(spark, folder).receipt_lines,
        chunk_rows=chunk_rows,
    )
    got = replay.select("change_id", "average", "breach").collect()
    ok, why = same_rows([tuple(r) for r in got], expected)
    assert ok, why
    # The ordered walk agrees with the distributed test wherever it ran.
    assert replay.where("walk_breach IS NOT NULL AND walk_breach <> breach").count() == 0
    # Every breach went through the walk (the exact pre-filter never drops one).
    assert replay.where("breach AND walk_breach IS NULL").count() == 0


def test_repriced_lines_and_counts_match_naive_replay(spark, folder):
    d = _data(folder)
    guarded = bf.guard(d["products"], d["product_changes"])
    rows, current = bf.replay(guarded, d["receipts"], d["receipt_lines"])
    expected_lines = [
        (l["receipt_id"], l["product_id"], l["quantity"], l["line_total"]) for l in current
    ]
    got = product_jobs.reprice_lines(spark, folder).collect()
    ok, why = same_rows([tuple(r) for r in got], expected_lines)
    assert ok, why

    counts = bf.line_counts(d["receipt_lines"])
    expected_counts = [
        (r["change_id"], r["product_id"], counts.get(r["product_id"], 0)) for r in rows if r["breach"]
    ]
    got_counts = product_jobs.repriced_row_counts(spark, folder).collect()
    ok, why = same_rows([tuple(r) for r in got_counts], expected_counts)
    assert ok, why


def test_change_batch_outcomes(spark, folder):
    d = _data(folder)
    guarded = bf.guard(d["products"], d["product_changes"])
    rows, _ = bf.replay(guarded, d["receipts"], d["receipt_lines"])
    breached = {r["change_id"] for r in rows if r["breach"]}
    counts = bf.line_counts(d["receipt_lines"])
    expected = [
        (
            c["change_id"],
            c["op"],
            c["product_id"],
            c["outcome"],
            c["error_code"],
            c["change_id"] in breached,
            counts.get(c["product_id"], 0) if c["change_id"] in breached else 0,
        )
        for c in guarded
    ]
    got = product_jobs.product_change_batch(spark, folder).collect()
    ok, why = same_rows([tuple(r) for r in got], expected)
    assert ok, why


def test_payroll_after_changes_equals_payroll_on_repriced_lines(spark, folder):
    d = _data(folder)
    before = bf.cutoff(d["product_changes"], dt.datetime(2024, 6, 30))
    guarded = bf.guard(d["products"], before)
    _, current = bf.replay(guarded, d["receipts"], d["receipt_lines"])
    con = duck(folder)
    con.execute("DROP VIEW receipt_lines")
    con.register(
        "receipt_lines",
        pa.Table.from_pylist(current, schema=pq.read_schema(os.path.join(folder, "receipt_lines.parquet"))),
    )
    expected = con.sql(COMPUTE_PAYROLL_SQL).fetchall()
    got = product_jobs.payroll_after_product_changes(spark, folder).collect()
    ok, why = same_rows([tuple(r) for r in got], expected)
    assert ok, why


def _copy_tables(source: str, target: str) -> None:
    for name in ["products", "receipts", "receipt_lines", "employees"]:
        shutil.copy(os.path.join(source, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))


def _write_feed_parts(source: str, target: str, parts: int, which: list[int]) -> None:
    """Write the chosen slices of the change feed, in feed sequence, split into ``parts``.

    A feed arrives in ``change_id`` order; the shuffled copy of the odd tables is
    put back in that order before it is cut into files.
    """
    feed = pq.read_table(os.path.join(source, "product_changes.parquet"))
    feed = feed.sort_by([("change_id", "ascending")])
    size = -(-feed.num_rows // parts)
    for i in which:
        pq.write_table(feed.slice(i * size, size), os.path.join(target, f"product_changes_{i}.parquet"))


def test_stream_survives_restart_and_matches_arrival_order(spark, folder):
    d = _data(folder)
    expected_guard = bf.guard(d["products"], d["product_changes"], arrival=True)
    rows, _ = bf.replay(expected_guard, d["receipts"], d["receipt_lines"])
    breached = {r["change_id"] for r in rows if r["breach"]}

    staged = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")
    _copy_tables(folder, staged)
    _write_feed_parts(folder, staged, 3, [0, 1])

    store = job_store(spark, staged, "stream-test")
    checkpoint = f"{store.root}/_checkpoints/changes"
    first = change_stream.start_change_stream(
        store, change_stream.read_change_stream(spark, staged, 1), checkpoint
    )
    first.awaitTermination()
    assert len(store.committed(change_stream.OUTCOMES)) == 2

    # A replayed micro-batch changes nothing.
    replayed = spark.read.parquet(os.path.join(staged, "product_changes_1.parquet"))
    change_stream.process_change_batch(store, replayed, 1)
    assert len(store.committed(change_stream.OUTCOMES)) == 2

    _write_feed_parts(folder, staged, 3, [2])
    second = change_stream.start_change_stream(
        store, change_stream.read_change_stream(spark, staged, 1), checkpoint
    )
    second.awaitTermination()
    assert len(store.committed(change_stream.OUTCOMES)) == 3

    got = change_stream.change_stream_outcomes(store).select(
        "change_id", "outcome", "error_code", "breach"
    )
    expected = [
        (c["change_id"], c["outcome"], c["error_code"], c["change_id"] in breached)
        for c in expected_guard
    ]
    ok, why = same_rows([tuple(r) for r in got.collect()], expected)
    assert ok, why

    final_lines = priced_lines.current_lines(store).collect()
    _, current = bf.replay(expected_guard, d["receipts"], d["receipt_lines"])
    ok, why = same_rows(
        [tuple(r) for r in final_lines],
        [(l["receipt_id"], l["product_id"], l["quantity"], l["line_total"]) for l in current],
    )
    assert ok, why


def test_price_breaches_fixed_single_update_equals_ordered(spark, folder):
    d = _data(folder)
    guarded = bf.guard(d["products"], d["product_changes"])
    first = next(c for c in guarded if c["op"] == "UPDATE" and c["outcome"] == "applied")
    t = tables(spark, folder)
    one = t.product_changes.where(f"change_id = {first['change_id']}")
    g = catalogue.guard_product_changes(t.products, one)
    fixed = repricing.price_breaches_fixed(g, t.receipts, t.receipt_lines).select("change_id").collect()
    ordered = repricing.price_breaches_ordered(
        repricing.repricing_replay(g, t.receipts, t.receipt_lines)
    ).select("change_id").collect()
    assert fixed == ordered
