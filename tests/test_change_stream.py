"""The change stream on files that come late, repeat changes or follow a stop."""

from __future__ import annotations

import os
import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from helpers import same_rows
from paysheaf.plans import stream_jobs
from paysheaf.plans.common import job_store
from paysheaf.sources import priced_lines
from paysheaf.sources.tables import TableStore
from paysheaf.streaming import changes as change_stream
from paysheaf.streaming.changes import Step, state_before


def expected(folder: str, changes: list[dict]) -> tuple[list[tuple], list[tuple]]:
    """Outcomes and receipt lines after one ordered pass over ``changes``."""
    guarded = bf.guard(bf.load(folder, "products"), changes, arrival=True)
    lines = bf.load(folder, "receipt_lines")
    rows, current = bf.replay(guarded, bf.load(folder, "receipts"), lines)
    breached, counts = {r["change_id"] for r in rows if r["breach"]}, bf.line_counts(lines)
    outcomes = [
        (
            c["change_id"], c["op"], c["product_id"], c["outcome"], c["error_code"], c["change_id"] in breached,
            counts.get(c["product_id"], 0) if c["change_id"] in breached else 0,
        )
        for c in guarded
    ]
    return outcomes, [(l["receipt_id"], l["product_id"], l["quantity"], l["line_total"]) for l in current]


def check(spark, store: TableStore, folder: str, changes: list[dict]) -> None:
    outcomes, lines = expected(folder, changes)
    got = change_stream.change_stream_outcomes(store).select(*stream_jobs.OUTCOME_COLUMNS)
    for found, want in ((got, outcomes), (priced_lines.current_lines(store), lines)):
        ok, why = same_rows([tuple(r) for r in found.collect()], want)
        assert ok, why


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_order_and_stop_ends_like_one_ordered_pass(spark, sf0001, monkeypatch, seed):
    rng = random.Random(seed)
    feed = bf.load(sf0001, "product_changes")
    schema = spark.read.parquet(os.path.join(sf0001, "product_changes.parquet")).schema
    feed.sort(key=lambda change: change["change_id"] + rng.choice([0, 0, 0, len(feed) // 3]))
    cuts = sorted(rng.sample(range(1, len(feed)), 3))
    parts = [feed[a:b] for a, b in zip([0, *cuts], [*cuts, len(feed)])]
    rng.shuffle(parts)
    parts.append(parts[0][:5])
    store = job_store(spark, sf0001, "late-ids")
    done: list[dict] = []
    write = TableStore.write
    for number, part in enumerate(parts):
        stop = rng.choice(["products", change_stream.STEPS, change_stream.OUTCOMES])

        def stopping(self, name, *args, stop=stop, **kwargs):
            if name == stop:
                raise RuntimeError("stopped")
            return write(self, name, *args, **kwargs)

        batch = spark.createDataFrame(part, schema)
        if number % 2:
            with monkeypatch.context() as patched:
                patched.setattr(TableStore, "write", stopping)
                with pytest.raises(RuntimeError, match="stopped"):
                    change_stream.process_change_batch(store, batch, number)
        change_stream.process_change_batch(store, batch, number)
        done += part
        check(spark, store, sf0001, done)


def test_state_to_go_back_to():
    steps = [Step(1, 1, high=10), Step(2, 11, high=20), Step(3, 5, high=20), Step(4, 21, high=30), Step(5, None, high=30)]
    assert state_before(steps, 31).version == 5
    assert state_before(steps, 25).version == 3
    # State 1 lacks change 5, which came later, and so does state 2.
    assert state_before(steps, 15).version == 0
    assert state_before(steps[:2], 15).version == 1
    assert state_before([], 7) == Step()


def test_named_run_goes_on_with_new_files_of_a_table_that_is_a_folder(spark, sf0001, tmp_path):
    for name in ["products", "receipts", "receipt_lines"]:
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), tmp_path)
    feed = pq.read_table(os.path.join(sf0001, "product_changes.parquet"))
    (tmp_path / "product_changes.parquet").mkdir()
    half = feed.num_rows // 2
    run = f"nightly-{tmp_path.name}"
    # The later half comes first.
    for number, part in enumerate((feed.slice(half), feed.slice(0, half))):
        pq.write_table(part, tmp_path / "product_changes.parquet" / f"part-{number}.parquet")
        got = stream_jobs.product_change_stream(spark, str(tmp_path), run=run)
    again = stream_jobs.product_change_stream(spark, str(tmp_path), run=run)
    outcomes, _ = expected(sf0001, feed.to_pylist())
    for found in (got, again):
        ok, why = same_rows([tuple(r) for r in found.collect()], outcomes)
        assert ok, why


def test_only_buckets_with_a_new_price_are_rewritten(spark, tmp_path):
    rows = [(r, p, p % 3 - 1, None if p == 5 else r) for p in range(40) for r in range(3)]
    pq.write_table(
        pa.table(dict(zip(["receipt_id", "product_id", "quantity"], list(zip(*rows))[:3]))).append_column(
            "line_total", pa.array([r[3] for r in rows], type=pa.decimal128(18, 2))
        ),
        tmp_path / "receipt_lines.parquet",
    )
    store = TableStore(spark, str(tmp_path / "store"), seed_folder=str(tmp_path))

    def prices(**of):
        return spark.createDataFrame([(int(p[1:]), v) for p, v in of.items()], "product_id bigint, unit_price int").selectExpr(
            "product_id", "CAST(unit_price AS DECIMAL(18,2)) unit_price"
        )

    def files():
        return {path for path in (tmp_path / "store").glob("priced_lines/live/bucket=*/*.parquet")}

    def totals():
        found = priced_lines.current_lines(store)
        return sorted((r.receipt_id, r.product_id, r.quantity, None if r.line_total is None else int(r.line_total)) for r in found.collect())

    none = prices(p1=1).limit(0)
    priced_lines.write_prices(store, none, none, 1)
    assert not files() and len(totals()) == len(rows)
    priced_lines.write_prices(store, none, prices(p5=7, p6=9), 2)
    before = files()
    assert totals() == sorted((r, p, q, q * {5: 7, 6: 9}[p] if p in (5, 6) else t) for r, p, q, t in rows)
    priced_lines.write_prices(store, prices(p5=7, p6=9), prices(p5=7), 3)
    assert totals() == sorted((r, p, q, q * 7 if p == 5 else t) for r, p, q, t in rows)
    bucket = spark.range(1).selectExpr("6L product_id").select(priced_lines.product_bucket()).first()[0]
    assert {path.parent.name for path in before ^ files()} == {f"bucket={bucket}"}
