"""Similar sets against a comparison of all pairs, whole and cut into blocks and pieces."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysheaf.llm import similar_sets
from paysheaf.llm.hashing import shingles
from paysheaf.llm.line_dedup import remove_repeated_lines
from paysheaf.llm.ngram_join import document_grams, near_copies
from paysheaf.llm.similar_sets import RAW, candidate_texts, earliest_matches, linked_sets, scan_sets, with_blocks
from paysheaf.llm.windows import keyed


def components(sets: dict[int, set], percent: int = 80) -> dict[int, int]:
    """The smallest key reachable from each key by links, found pair by pair."""
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def first_matches(sets: dict[int, set], percent: int = 80) -> dict[int, int]:
    """The smallest key whose set is similar to that of each key, itself included."""
    return {
        b: next(a for a in sorted(sets) if a == b or 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
        for b in sets
    }


def edited(rng: random.Random, words: list[str], changes: int) -> list[str]:
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return words


def shingle_set(words: list[str]) -> set[tuple]:
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def bodies() -> list[list[str]]:
    """Made-up texts: chains of edits, copies of one base with few and many changes, short ones."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    out = [edited(rng, base, n % 7) for n in range(60)]
    for _ in range(25):
        out.append(edited(rng, out[-1], 2))
    out += [[f"w{rng.randrange(10**6)}" for _ in range(40)] for _ in range(20)]
    return out + [["one", "two"], ["one", "two"], ["one"], [], []]


def test_texts_hashed_together_give_the_same_ngrams(bodies):
    """Among them empty texts, and one of white space only."""
    texts = [" ".join(words).encode() for words in bodies] + [b" \n\t", b"One  TWO\nthree four five six"]
    ends = np.cumsum([len(t) + 1 for t in texts[:-1]]) - 1
    number, grams, first = document_grams(b"\n".join(texts), ends)
    assert first.tolist() == list(range(len(texts)))
    for n, text in enumerate(texts):
        assert sorted(grams[number == n].tolist()) == shingles(text).tolist()


@pytest.mark.parametrize("block", [400, 10**6])
def test_blocks_lose_no_link(spark, bodies, block):
    texts = {n: " ".join(words).encode() for n, words in enumerate(bodies) if words}
    sizes = [(n, 0, (n, 0, 0), len(shingles(t))) for n, t in texts.items()]
    groups = with_blocks(
        spark.createDataFrame(sizes, "node bigint, root bigint, one struct<doc:bigint,tag:int,owner:bigint>, n_shingles bigint"), 80, block
    )
    bodies_of = spark.createDataFrame([(n, bytearray(t)) for n, t in texts.items()], "node bigint, body binary")
    members = groups.join(bodies_of, "node").select("root", "blocks", "pivot", "node", "one.*", F.lit(RAW).alias("size"), "body")
    found = {r.node: r.root for r in linked_sets(members, document_grams, 80).collect()}
    by_words = {n: shingle_set(words) for n, words in enumerate(bodies) if words}
    assert {n: found.get(n, n) for n in texts} == components(by_words)
    first: dict[int, int] = {}
    for r in earliest_matches(members, document_grams, 80).collect():
        first[r.node] = min(first.get(r.node, r.doc), r.doc)
    assert first == {n: f for n, f in first_matches(by_words).items() if f < n}


@pytest.mark.parametrize("pieces", [False, True])
def test_near_copies_equal_all_pairs(spark, bodies, pieces, monkeypatch):
    """Also where every n-gram's rows are dealt out in pieces."""
    if pieces:
        monkeypatch.setattr(similar_sets, "piece_counts", lambda counts, partitions: np.full(len(counts), 2))
    docs = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(bodies)], "doc_id bigint, text string")
    sets = {n: shingle_set(words) for n, words in enumerate(bodies)}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs).collect()}
    assert got == {n: (len(sets[n]), root) for n, root in components(sets).items()}


def test_unrelated_documents_with_an_ngram_in_common_are_no_candidates(spark):
    """As in a large corpus, where all buckets are equally full, so that no n-gram stands out as common."""
    rng = random.Random(8)
    phrases = [" ".join(f"p{n}x{i}" for i in range(5)) for n in range(121)]
    bodies = [f"{phrases[n]} {' '.join(f'w{rng.randrange(10**9)}' for _ in range(60))} {phrases[n + 1]}" for n in range(120)]
    documents = keyed(spark.createDataFrame(list(enumerate(bodies)), "doc_id bigint, text string"))
    nodes, _ = scan_sets(documents, document_grams)
    counts = np.ones(similar_sets.BUCKETS, dtype=np.int64)
    assert candidate_texts(documents, nodes, document_grams, counts, 80).count() == 0


def test_sets_just_similar_enough_share_a_rare_pair_of_neighbours():
    """Sets of every size up to 60 with as many differences as a similarity of 80% allows."""
    rng = np.random.default_rng(4)
    rank = rng.integers(0, 1 << 16, similar_sets.BUCKETS).astype(np.uint16)
    for size in [*range(5, 61)] * 4:
        grams = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        common = -(-80 * size // 100)
        own = rng.integers(common, size + 1)
        found = [
            similar_sets.rare_grams(np.zeros(len(part), dtype=np.int64), np.sort(part), rank, 80, set(), paired=True)
            for part in (grams[:own], np.append(grams[:common], grams[own:]))
        ]
        assert set(found[0][0].tolist()) & set(found[1][0].tolist())


def test_repeated_lines_equal_all_pairs(spark, bodies):
    lines = [words for words in bodies if words]
    rows = [(n // 7, lines[n : n + 7]) for n in range(0, len(lines), 7)]
    docs = spark.createDataFrame([(n, "\n".join(map(" ".join, part))) for n, part in rows], "doc_id bigint, text string")
    sets = {n: shingle_set(words) for n, words in enumerate(lines)}
    first = first_matches(sets)
    want = {n: "\n".join(" ".join(words) for i, words in enumerate(part) if first[7 * n + i] == 7 * n + i) for n, part in rows}
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == want


def test_a_line_stays_if_only_a_later_one_links_it_to_an_earlier_one(spark):
    """The middle line is similar to the last one, but not to the first; the last is similar to both."""
    words = [f"w{n}" for n in range(44)]
    first, last, middle = words[:40], words[2:42], words[4:44]
    docs = spark.createDataFrame([(n, " ".join(w)) for n, w in enumerate((first, middle, last))], "doc_id bigint, text string")
    assert {r.doc_id: r.n_lines_removed for r in remove_repeated_lines(docs, percent=85).collect()} == {0: 0, 1: 0, 2: 1}
