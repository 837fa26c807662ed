"""The corpus operators against plain Python on small rows, odd ones included.

All texts are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from paysheaf.llm.decontaminate import find_benchmark_passages
from paysheaf.llm.licenses import scan_licenses
from paysheaf.llm.line_dedup import remove_repeated_lines
from paysheaf.llm.mixing import mix_sources
from paysheaf.llm.ngram_join import near_copies
from paysheaf.llm.personal_data import find_personal_data, redact, spread
from paysheaf.llm.phrase_dedup import remove_recurring_passages
from paysheaf.llm.quality_model import FEATURES, score_quality, text_features
from paysheaf.llm.quality_rules import judge_quality, quality_report
from paysheaf.llm.substring_dedup import remove_repeated_strings

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, tag string, words string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeilnorstü", k=rng.randint(2, 8))) for _ in range(words)) + "."


def texts() -> list[str | None]:
    rng = random.Random(5)
    lines = [sentence(rng, 40) for _ in range(12)]
    whole = "\n".join(lines[:5])
    return [
        whole, whole, whole.replace(lines[2].split()[7], "other", 1), lines[0] + "\n" + lines[7], lines[8] + " " + lines[1],
        None, "", " \n\t ", "short text", "a" * 700, "one two " * 300, lines[9] + "\n" + lines[9], sentence(rng, 30_000),
        "\n".join(lines[5:]) + "\nAsk me@mail.example.org or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.1.",
    ]


@pytest.fixture(scope="module")
def rows():
    made = [(i, t, "en", f"s{i % 3}", len(t or ""), "x", None) for i, t in enumerate(texts())]
    return [*made, made[0], (None, texts()[0], None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ids(row) -> int:
    return -1 if row[0] is None else row[0]


def ordered(rows):
    """Distinct documents by doc_id, missing ones first."""
    return sorted({(ids(r), r[1]) for r in rows}, key=lambda r: (r[0], r[1] or ""))


def test_repeated_strings_equal_brute_force(docs, rows):
    seen, expected = set(), {}
    for doc, text in ordered(rows):
        body = (text or "").encode()
        gone = set()
        for i in range(len(body) - 99):
            if body[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(body[i : i + 100])
        kept = bytes(b for i, b in enumerate(body) if i not in gone)
        expected[doc, len(body)] = (len(gone), hashlib.sha256(kept).hexdigest())
    found = remove_repeated_strings(docs).collect()
    assert len(found) == len(rows)
    assert all(expected[ids(r), r.n_bytes] == (r.n_removed, r.kept_sha256) for r in found)


def test_recurring_passages_equal_brute_force(docs, rows):
    first, expected = {}, {}
    for doc, text in ordered(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i : i + 50]), doc) < doc:
                gone.update(range(i, i + 50))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[doc, len(words)] = (len(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = remove_recurring_passages(docs, block_bytes=20_000).collect()
    assert len(found) == len(rows)
    assert all(expected[ids(r), r.n_words] == (r.n_removed, r.kept_sha256) for r in found)


def test_near_copies_are_grouped(docs, rows):
    found = near_copies(docs).collect()
    assert len(found) == len(rows)
    group = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert group == {i: 0 if i < 3 else i for i in range(len(texts()))}


def test_later_lines_go_and_columns_stay(docs):
    found = remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_lines_removed"]
    by_id = {r.doc_id: r for r in found.where("doc_id IS NOT NULL").collect()}
    assert by_id[1].text == "" and by_id[5].text is None
    assert by_id[3].text == texts()[3].split("\n")[1] and by_id[3].n_chars == len(by_id[3].text)
    assert by_id[11].text == texts()[11].split("\n")[0]


def test_short_lines_go_when_repeated(spark):
    made = ["Read more\n\nfour words of text\nnew", "read  more\n\nmore read\nfour words of text\nRead more now"]
    df = spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string")
    found = {r.doc_id: (r.text, r.n_lines_removed) for r in remove_repeated_lines(df).collect()}
    assert found == {0: (made[0], 0), 1: ("\nmore read\nRead more now", 2)}


def test_quality_rules_count_and_reject(docs):
    by_id = {r.doc_id: r for r in quality_report(docs).collect()}
    assert by_id[0].kept and not by_id[5].kept and not by_id[10].kept
    assert by_id[10].n_repeat_words == 600 and by_id[11].n_dup_lines == 1
    menu = docs.limit(1).withColumn("text", F.lit("Home | News | Shop | Help\n" + texts()[0]))
    assert judge_quality(menu).first().clean_text == texts()[0]


def test_personal_data_is_found_and_redacted(docs):
    row = find_personal_data(docs).where("doc_id = 13").first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    assert redact(texts()[13], row.spans).endswith("Ask <email> or <phone>, card <card>, host <ip>.")


def test_loose_personal_data_is_added_and_look_alikes_are_not(spark):
    """All addresses and numbers are made up for the test."""
    rng = random.Random(11)
    made = [
        f"{sentence(rng, 12)} me{i}@mail.example.org {sentence(rng, 12)} +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} "
        + sentence(rng, 8) for i in range(80)
    ]
    loose = ["(414) 555-1791", "jane.roe [at] mail [dot] example [dot] com", "212-555-0143"]
    made.append(f"Call {loose[0]} or write to {loose[1]} today, or dial {loose[2]}. Order 5968934694866817 is of 24.12.2019.")
    df = spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string")
    row = find_personal_data(df).where("doc_id = 80").first()
    places = [part.split(":") for part in row.spans.split(",") if part]
    assert [(kind, made[80][int(start) : int(end)]) for kind, start, end in places] == [
        ("phone", loose[0]), ("email", loose[1]), ("phone", loose[2])
    ]


def test_secrets_are_found_and_checksums_are_not(spark):
    """All tokens are made up for the test."""
    rng = random.Random(5)

    def value(size: int) -> str:
        return "".join(rng.choices("0123456789abcdef", k=size))

    token, key = value(40), value(32)
    made = [sentence(rng, 30) for _ in range(200)]
    made.append(f'{sentence(rng, 9)} token = "{token}" {sentence(rng, 9)} api_key: {key}')
    made.append(f"{sentence(rng, 9)} commit {value(40)} {sentence(rng, 9)} sha256: {value(64)} {sentence(rng, 9)} {value(40)}")
    df = spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string")
    found = {row.doc_id: row.spans for row in find_personal_data(df).where("spans <> ''").collect()}
    assert redact(made[200], found.pop(200)) == made[200].replace(token, "<secret>").replace(key, "<secret>")
    assert not found


def test_training_spans_are_bounded_within_each_kind():
    spans = [(10 * i, 2, 10 * i + 5) for i in range(1000)] + [(20_000, 3, 20_009)]
    found = spread(spans, 5)
    assert [kind for _, kind, _ in found] == [2] * 5 + [3] and max(start for start, kind, _ in found if kind == 2) > 1000


def test_license_templates_match_only_whole_wordings(spark):
    made = ["Licensed under the MIT License.", "Licensed under a CC BY-SA 4.0.", "the mit licence", "MIT License MIT License"]
    df = spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string")
    found = {r.doc_id: (r.n_base, r.labels, r.score) for r in scan_licenses(df).collect()}
    assert found == {0: (1, "mit", 1.0), 1: (1, "cc-by,cc-by-sa", 1.0), 2: (0, "", 0.0), 3: (2, "mit", 0.5)}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def test_full_licences_match_only_with_all_their_terms(spark):
    """The MIT text itself, then with its conditions left out, with one added, and with a changed disclaimer."""
    grant, notice, disclaimer = MIT.split("\n\n")
    made = [
        MIT,
        grant.replace(", subject to the following conditions:", ".") + "\n\n" + disclaimer,
        "\n\n".join([grant, notice, "The Software shall be used for Good, not Evil.", disclaimer]),
        MIT.replace("WITHOUT WARRANTY", "WITH A WARRANTY"),
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Send the author a postcard.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies. No resale.",
    ]
    df = spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string")
    found = {r.doc_id: (r.labels, r.score) for r in scan_licenses(df).collect()}
    assert found == {0: ("mit", 1.0)} | {i: ("", 0.0) for i in range(1, 6)}


def test_quality_model_learns_from_labels(spark):
    rng = random.Random(3)
    made = [(i, sentence(rng, 60) if i % 2 else "BUY!! " * rng.randint(20, 90)) for i in range(600)]
    df = spark.createDataFrame(made, "doc_id bigint, text string")
    labels = df.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    held_out = score_quality(df, labels).where("held_out").collect()
    assert len(held_out) > 60 and all(r.predicted == r.doc_id % 2 for r in held_out)


def test_most_frequent_word_counts_wherever_it_starts():
    text = b"one two three four five " + b"spam and " * 20
    assert text_features(text)[FEATURES.index("top_word")] == 20 / 45


def test_benchmark_passages_are_found(spark, docs):
    item = " ".join(texts()[13].split()[20:55])
    changed = " ".join(["novel", *item.split()[1:]])
    items = spark.createDataFrame([(7, item), (8, changed), (9, None), (10, "too short")], "item_id bigint, text string")
    found = find_benchmark_passages(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.doc_id == 13} == {(13, 7), (13, 8)}
    assert not [r for r in found if r.doc_id == 12]


def test_mix_follows_weights_and_shares_shortages(spark):
    made = [(i, "w " * 10, "en" if i % 2 else "de", "big" if i % 10 else "small") for i in range(2000)]
    df = spark.createDataFrame(made, "doc_id bigint, text string, lang string, source string")
    mixed = mix_sources(df, F.lit("all"), {"language": {"en": 3.0, "de": 1.0}}, share=0.4, max_epochs=1)
    tokens = {r.lang: r.n for r in mixed.groupBy("lang").agg(F.sum("n_tokens").alias("n")).collect()}
    assert abs(tokens["en"] - 6000) <= 20 and abs(tokens["de"] - 2000) <= 20
    small = mixed.where("lang = 'de' AND source = 'small'").count()
    assert abs(small - 100) <= 1


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    for result in (
        scan_licenses(none), remove_repeated_strings(none), score_quality(none, labels), quality_report(none),
        find_benchmark_passages(none, items), mix_sources(none, F.lit("a"), {}), find_personal_data(none),
        remove_recurring_passages(none), near_copies(none), remove_repeated_lines(none),
    ):
        assert result.count() == 0
