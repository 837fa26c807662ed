"""The stages of the corpus pipeline on rows whose ids are missing or repeated.

All texts are made up for the test.
"""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import drop_benchmark_passages, drop_near_copies, drop_repeated_lines


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeilnorst", k=6)) for _ in range(40))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, prose(1)), (1, prose(1)), (None, prose(1)), (None, prose(2)), (None, prose(2)), (None, prose(3)), (3, prose(4)), (3, prose(5))]
    return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)


def found(df) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_row_of_each_group_of_copies_stays(spark, docs):
    want = [(1, prose(1)), (None, prose(2)), (None, prose(3)), (3, prose(4)), (3, prose(5))]
    assert found(drop_near_copies(spark, docs, "")) == sorted(want, key=str)


def test_repeated_lines_go_from_rows_without_an_id(spark, docs):
    kept = found(drop_repeated_lines(spark, docs.where("doc_id IS NULL"), ""))
    assert kept == sorted([(None, prose(n)) for n in (1, 2, 3)], key=str)


def test_benchmark_matches_go_row_by_row(spark, docs, tmp_path):
    items = spark.createDataFrame([(7, prose(2)), (8, prose(4))], "item_id bigint, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    want = [(1, prose(1)), (1, prose(1)), (None, prose(1)), (None, prose(3)), (3, prose(5))]
    assert found(drop_benchmark_passages(spark, docs, str(tmp_path))) == sorted(want, key=str)
