"""Bounded samples, and spans kept apart from others."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from paysheaf.llm.personal_data import apart
from paysheaf.llm.sampling import hashed_sample


def test_samples_hold_the_rows_with_the_smallest_hashes(spark):
    rows = spark.range(0, 20_000, 1, 16)
    key = F.xxhash64("id")
    want = [r.id for r in rows.orderBy(key).limit(1_000).collect()]
    assert [r.id for r in hashed_sample(rows, key, 1_000).collect()] == want
    assert hashed_sample(rows, key, 30_000).count() == 20_000
    assert hashed_sample(rows.limit(0), key, 10).count() == 0


def test_spans_apart_equal_those_found_pair_by_pair():
    rng = random.Random(3)
    for _ in range(300):
        taken, spans = (
            [(start, 0, start + rng.randint(1, 6)) for start in rng.choices(range(40), k=rng.randint(0, 8))] for _ in range(2)
        )
        assert apart(spans, taken) == [s for s in spans if not any(a < s[2] and s[0] < b for a, _, b in taken)]
