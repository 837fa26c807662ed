"""Packing, alignment and periodic runs against plain Python on small rows, odd ones included.

All texts are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from paysheaf.llm.alignment import align_tokens, piece_bytes
from paysheaf.llm.packing import balanced, capacities, pack_documents
from paysheaf.llm.periodic_runs import all_runs, find_runs, longest_lyndon_words, run_report
from paysheaf.llm.tokens import ByteTokenizer, tokenizer_file

SCHEMA = "doc_id bigint, text string, ids string, start string, n bigint"


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("abcdeilnorstüß", k=rng.randint(1, 9))) for _ in range(count))


def texts() -> list[str | None]:
    rng = random.Random(11)
    return [
        words(rng, 300), words(rng, 5), None, "", " ", "\n\n a\tb  c ", "<|endoftext|>", "x<|endoftext|> y<s></s><unk><0x41>",
        "a▁b ▁", "naïve 日本語 🙂🙂 ​\x00\x01 é", "aaaaaaa aaa aaaa", words(rng, 40_000), "it's we'll   don't 12345 !!!???",
        " ".join(["one", "two", "three"] * 40), words(rng, 1000), "z" * 5000, "one one " + words(rng, 3) + " two" * 30,
    ]


@pytest.fixture(scope="module")
def rows():
    made = [(i, t, "x", "y", 1) for i, t in enumerate(texts())]
    return [*made, made[0], made[0], (None, texts()[1], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return ByteTokenizer.load(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return file.read()


def reference(plain: bool):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found.encode_special_tokens = plain
    return lambda text: found.encode(text, add_special_tokens=False).ids


def test_packed_pieces_give_all_documents_back(docs, rows, tokenizer):
    encode, pieces, sequences = reference(False), defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, tokenizer, together=6).collect():
        ids = np.frombuffer(bytes(r.ids), dtype="<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id, r.doc_tokens].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    want = defaultdict(list)
    for doc, text, *_ in rows:
        ids = [*encode(text or ""), 0]
        want[doc, len(ids)].append(ids)
    assert pieces.keys() == want.keys()
    for key, found in pieces.items():
        parts = [part for _, part in sorted(found)]
        # Repeated rows give all their ids as often, though they may be cut in other places.
        assert Counter(i for part in parts for i in part) == Counter(i for ids in want[key] for i in ids)
        if len(want[key]) == 1:
            assert [i for part in parts for i in part] == want[key][0]
            assert [start for start, _ in sorted(found)] == np.cumsum([0, *map(len, parts)])[:-1].tolist()
    for places in sequences.values():
        total = sum(length for _, length in places)
        assert total == 1024 or total < 1024 and total & (total - 1) == 0
        assert [offset for offset, _ in sorted(places)] == np.cumsum([0] + [length for _, length in sorted(places)])[:-1].tolist()


def test_documents_go_to_the_cheapest_sequence_with_room():
    assert list(balanced(np.array([5, 9, 5, 3]), np.array([10, 12]), 0.5)) == [(1, 0, 9, 0), (0, 0, 5, 1), (2, 0, 5, 1), (3, 0, 2, 1), (3, 2, 1, 0)]
    assert capacities(2 * 64 + 13, 64).tolist() == [64, 64, 8, 4, 1]
    sizes = np.random.default_rng(1).integers(1, 64, 500)
    cost = Counter()
    for _, _, length, sequence in balanced(sizes, capacities(int(sizes.sum()), 64), 0.01):
        cost[sequence] += length + 0.01 * length**2
    whole = [c for s, c in cost.items() if s < sizes.sum() // 64]
    assert max(whole) < 1.35 * min(whole)


def test_only_plain_byte_level_files_are_read():
    with pytest.raises(ValueError):
        ByteTokenizer.load(tokenizer_file("word_bpe_49k.json"))


def plain_alignment(rows, a_tokens, b_tokens, model):
    """By document: the groups as text and the links, found token by token."""
    import sentencepiece

    encode, pieces = reference(True), sentencepiece.SentencePieceProcessor(model_proto=model)
    found = []
    for doc, text, *_ in rows:
        spaced = b" " + (text or "").encode()
        a, b = (encode(" " + text), pieces.encode(text)) if text else ([], [])
        if not text or b"".join(a_tokens[i] for i in a) != spaced or b"".join(b_tokens[i] for i in b) != spaced:
            found.append((doc, [], [], [], []))
            continue
        spans = []
        for ids, tokens in ((a, a_tokens), (b, b_tokens)):
            ends = np.cumsum([len(tokens[i]) for i in ids]).tolist()
            spans.append(list(zip([0, *ends], ends, ids)))
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [
            "|".join(",".join(str(i) for s, e, i in side if start <= s < end) for side in spans)
            for start, end in zip([0, *cuts], cuts)
        ]
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        found.append((doc, a, b, groups, links))
    return found


@pytest.mark.parametrize("most", [4_000_000, 150])
def test_alignment_equals_one_found_token_by_token(spark, rows, tokenizer, model, most):
    rows = [r if len(r[1] or "") < 20_000 else (r[0], r[1][:9_000], *r[2:]) for r in rows]
    by_document, by_pair = align_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer, model, most)
    want = plain_alignment(rows, tokenizer.tokens, piece_bytes(model), model)
    counts = Counter(link for *_, links in want for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert {(r.a, r.b): r.n for r in by_pair.collect()} == counts
    expected = [
        (
            doc, len(a), len(b), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
            sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
        )
        for doc, a, b, groups, links in want
    ]
    assert sorted(map(tuple, by_document.collect()), key=str) == sorted(expected, key=str)


def test_no_documents(spark, tokenizer, model):
    empty = spark.createDataFrame([], SCHEMA)
    assert pack_documents(empty, tokenizer).collect() == []
    assert [df.collect() for df in align_tokens(empty, tokenizer, model)] == [[], []]
    assert run_report(empty).collect() == []


def plain_runs(values: list) -> set[tuple[int, int, int]]:
    """Every run, period by period; one that a smaller period explains is no run of the larger."""
    found = set()
    for period in range(1, len(values) // 2 + 1):
        same = [values[i] == values[i + period] for i in range(len(values) - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                run = (start, i - start + period, period)
                inside = any(s <= start and s + n >= i + period and period % p == 0 for s, n, p in found)
                if i - start >= period and not inside:
                    found.add(run)
                start = i + 1
    return found


def test_runs_equal_those_found_period_by_period():
    rng = random.Random(2)
    for _ in range(800):
        values = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(1, 40))]
        start, period = rng.randrange(len(values)), rng.randint(1, 12)
        if rng.random() < 0.5:
            values = [v if i < start + period else values[start + (i - start) % period] for i, v in enumerate(values)]
        assert all_runs(np.array(values)) == plain_runs(values)


def test_lyndon_words_equal_their_definition():
    rng = random.Random(4)
    for _ in range(400):
        ranks = [rng.randrange(3) for _ in range(rng.randint(0, 25))]
        ranks = [sorted(set(ranks)).index(r) for r in ranks]
        smaller = [next((j for j in range(i + 1, len(ranks)) if ranks[j:] < ranks[i:]), len(ranks)) - i for i in range(len(ranks))]
        assert longest_lyndon_words(ranks) == smaller


def test_run_report_on_odd_rows(docs, rows):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc, text, *_ in rows:
        tokens = [w.decode() for w in (text or "").encode().split()]
        long = len(tokens) > 2_000  # words drawn at random, which have no runs
        runs = [] if long else sorted((r for r in plain_runs(tokens) if r[1] >= 12), key=lambda r: (r[0], r[2]))
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        s, n, p = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        kept = " ".join(w for i, w in enumerate(tokens) if i not in dropped)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        expected.append((doc, len(runs), s, n, p, 1000 * n // p if runs else None, digest(lines), digest(kept)))
    assert sorted(map(tuple, run_report(docs).collect()), key=str) == sorted(expected, key=str)
    assert [(r.n_words, r.runs, r.collapsed) for r in find_runs(docs).where("doc_id = 2").collect()] == [(0, [], "")]
