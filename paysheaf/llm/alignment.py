"""Aligning the tokens that two tokenizers cut from the same texts.

Where tokens of both end at the same byte, the text is cut into groups; inside a
group, tokens are linked wherever they share a byte.  How often two ids are linked
in the whole corpus tells which ids of one vocabulary stand for which of the other.

Most groups are one token on either side with the same bytes.  These need no pair
of their own: an array gives the id of the same bytes in the other vocabulary, and
their number is kept in a vector as long as the vocabulary.  Only the links of
other groups are shuffled as pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysheaf.llm.arrow import rows_of
from paysheaf.llm.storage import stored
from paysheaf.llm.tokens import ByteTokenizer
from paysheaf.llm.windows import in_batches

_LOW = 0xFFFFFFFF
# Texts of about so many bytes are aligned in one go.
_CHUNK = 1 << 21

ALIGNED = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "same binary, links_a binary, links_b binary"
)


class Vocabularies:
    """Bytes and names of the ids of two tokenizers, as tables to look up whole arrays in."""

    def __init__(self, a: list[bytes], b: list[bytes]):
        self.sizes = tuple(np.array([len(token) for token in side], dtype=np.int64) for side in (a, b))
        self.same = same_bytes(a, b)
        # Each id with the mark that follows it: within its side of a group, or at the end of that side.
        self.names = [f"{i}{mark}" for count, marks in ((len(a), ",|"), (len(b), ",;")) for mark in marks for i in range(count)]
        # After these, groups of two ids with the same bytes, by that of the first tokenizer.
        self.pairs_from = len(self.names)
        self.names += [f"{i}|{other};" for i, other in enumerate(self.same.tolist())]


def same_bytes(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """For each id of ``a`` the id of ``b`` with the same bytes, or -1.

    Where two ids have the same bytes, the last one counts: pieces come after single bytes.
    """
    ids = {token: i for i, token in enumerate(b) if token}
    return np.array([ids.get(token, -1) for token in a], dtype=np.int64)


def piece_bytes(model: bytes) -> list[bytes]:
    """The bytes of every id of a SentencePiece model, with spaces for their visible marks."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [
        b"" if pieces.is_control(i) or pieces.is_unknown(i)
        else bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
        else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.get_piece_size())
    ]


def align(words: Vocabularies, a: list[np.ndarray], b: list[np.ndarray]) -> Iterator[tuple]:
    """The columns of ``ALIGNED`` from n_a on for texts whose ids on both sides spell the same bytes.

    Links follow from the places where any token ends: the stretch between two of
    them lies in one token of either side, and each link is one such stretch.
    """
    n_a, n_b = np.array([len(ids) for ids in a]), np.array([len(ids) for ids in b])
    all_a, all_b = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
    end_a, end_b = np.cumsum(words.sizes[0][all_a]), np.cumsum(words.sizes[1][all_b])
    in_a, in_b = np.zeros(end_a[-1] + 1, dtype=bool), np.zeros(end_a[-1] + 1, dtype=bool)
    in_a[end_a], in_b[end_b] = True, True
    last_a, last_b = in_b[end_a], in_a[end_b]

    ends = np.flatnonzero(in_a | in_b)
    ends_a, ends_b = in_a[ends], in_b[ends]
    link_a, link_b = all_a[np.cumsum(ends_a) - ends_a], all_b[np.cumsum(ends_b) - ends_b]
    closed = ends_a & ends_b
    single = closed & np.append(True, closed[:-1])
    plain = single & (words.same[link_a] == link_b)

    # Group by group, first the tokens of one side, then those of the other; plain groups have one name.
    group_a, group_b, plain_group = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b, plain[closed]
    own_name = ~plain_group[group_b]
    named_b = np.append(0, np.cumsum(own_name))
    till_a, till_b = np.flatnonzero(last_a) + 1, np.append(0, np.flatnonzero(last_b) + 1)
    order = np.empty(len(all_a) + named_b[-1], dtype=np.int64)
    order[np.arange(len(all_a)) + named_b[till_b[group_a]]] = all_a + np.where(
        plain_group[group_a], words.pairs_from, last_a * len(words.sizes[0])
    )
    names_b = all_b + last_b * len(words.sizes[1]) + 2 * len(words.sizes[0])
    order[(named_b[:-1] + till_a[group_b])[own_name]] = names_b[own_name]

    small = [np.min_scalar_type(max(len(s) - 1, 0)) for s in words.sizes]
    stops = np.searchsorted(ends, end_a[np.cumsum(n_a) - 1]) + 1
    name = link = 0
    for i, (stop, last_name) in enumerate(zip(stops.tolist(), (np.cumsum(n_a) + named_b[np.cumsum(n_b)]).tolist())):
        text = "".join(map(words.names.__getitem__, order[name:last_name].tolist()))[:-1]
        part, others = slice(link, stop), ~plain[link:stop]
        yield (
            int(n_a[i]), int(n_b[i]), int(closed[part].sum()), stop - link, hashlib.sha256(text.encode()).hexdigest(),
            link_a[part][~others].astype(small[0]).tobytes(), link_a[part][others].astype(small[0]).tobytes(),
            link_b[part][others].astype(small[1]).tobytes(),
        )
        name, link = last_name, stop


def aligned(docs: DataFrame, a: ByteTokenizer, model: bytes) -> tuple[DataFrame, Callable[[], Vocabularies]]:
    """The columns of ``ALIGNED`` for every document, and a function that gives the vocabularies in a task.

    Byte-level tokens always spell their text, so only those of ``model`` are put to the test.
    """
    tokens = a.tokens, piece_bytes(model)

    def vocabularies() -> Vocabularies:
        return Vocabularies(*tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        encoder, pieces, words = a.encoder(), sentencepiece.SentencePieceProcessor(model_proto=model), vocabularies()
        names = [part.split()[0] for part in ALIGNED.split(", ")]
        types = [pa.int64()] * 5 + [pa.string()] + [pa.binary()] * 3

        def rows(chunk: list[tuple[int, str | None]]) -> pa.RecordBatch:
            out, sides = [(doc, 0, 0, 0, 0, "", b"", b"", b"") for doc, _ in chunk], ([], [], [])
            for i, (_, text) in enumerate(chunk):
                if text:
                    spaced = " " + text
                    ids = encoder.encode_to_numpy(spaced, disallowed_special=()), np.array(pieces.encode(text), dtype=np.int64)
                    if b"".join(map(tokens[1].__getitem__, ids[1].tolist())) == spaced.encode():
                        for side, found in zip(sides, (i, *ids)):
                            side.append(found)
            if sides[0]:
                for i, row in zip(sides[0], align(words, *sides[1:])):
                    out[i] = (chunk[i][0], *row)
            return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*out), types)], names=names)

        chunk, size = [], 0
        for batch in batches:
            for doc, text in rows_of(batch):
                chunk.append((doc, text))
                size += 100 + len(text or "")
                if size > _CHUNK:
                    yield rows(chunk)
                    chunk, size = [], 0
        if chunk:
            yield rows(chunk)

    return docs.select("doc_id", "text").mapInArrow(run, ALIGNED), vocabularies


def pair_counts(found: DataFrame, same: np.ndarray, types: tuple[np.dtype, np.dtype]) -> DataFrame:
    """(a, b, n) for every pair of linked ids.

    Each task adds up its pairs before they are shuffled.  Those with the same bytes
    come from its vector, at most one row for each id.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(same), dtype=np.int64)
        keys, waiting = [], 0

        def summed() -> Iterator[pa.RecordBatch]:
            pairs, n = np.unique(np.concatenate(keys), return_counts=True)
            yield from in_batches({"a": pairs >> 32, "b": pairs & _LOW, "n": n})

        for batch in batches:
            for plain, links_a, links_b in rows_of(batch):
                vector += np.bincount(np.frombuffer(plain, dtype=types[0]), minlength=len(same))
                keys.append(np.frombuffer(links_a, dtype=types[0]).astype(np.int64) << 32 | np.frombuffer(links_b, dtype=types[1]))
                waiting += len(keys[-1])
                if waiting > 8_000_000:
                    yield from summed()
                    keys, waiting = [], 0
        if waiting:
            yield from summed()
        used = np.flatnonzero(vector)
        if len(used):
            yield from in_batches({"a": used, "b": same[used], "n": vector[used]})

    pairs = found.select("same", "links_a", "links_b").mapInArrow(count, "a bigint, b bigint, n bigint")
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("n"))


def align_tokens(docs: DataFrame, a: ByteTokenizer, model: bytes, most: int = 4_000_000) -> tuple[DataFrame, DataFrame]:
    """How the tokens of both tokenizers match, by document and by pair of ids.

    ``a`` reads a space and the text, ``model``, a SentencePiece model that adds this
    space itself, the text.  Special tokens in texts are plain text.  Texts that are
    missing or empty, or that either side does not spell byte by byte, have no tokens.

    By document: doc_id, n_a, n_b, n_groups, n_links, n_best (links of which no other
    id is linked more often to the same id of ``model``; ties count), count_sum (the
    corpus-wide number of links of its pair, summed over the links) and groups_sha256,
    of the ids as ``a1,a2|b1;a3|b2,b3``.  By pair: a, b and n, its number of links.
    Repeated rows count each; other columns of ``docs`` are not read.

    The pairs are bounded by the vocabularies, not by the corpus.  Tasks get at most
    ``most`` of them at a time: if there are more, documents are scored in several
    passes over their stored ids.
    """
    found, vocabularies = aligned(docs, a, model)
    words, found = vocabularies(), stored(found)
    same, types = words.same, tuple(np.min_scalar_type(len(s) - 1) for s in words.sizes)
    pairs = stored(pair_counts(found, same, types))
    top = pairs.groupBy("b").agg(F.max("n").alias("n")).toArrow()
    best = np.zeros(len(words.sizes[1]), dtype=np.int64)
    best[top["b"].to_numpy()] = top["n"].to_numpy()

    context = docs.sparkSession.sparkContext
    passes = max(1, -(-pairs.count() // most))
    scored = found.withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")})
    for number in range(passes):
        part = pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(passes)) == number).toArrow()
        keys, counts = part["a"].to_numpy() << 32 | part["b"].to_numpy(), part["n"].to_numpy()
        order = np.argsort(keys)
        table = context.broadcast((keys[order], counts[order], best))
        scored = scored if number == 0 else stored(scored)
        scored = scored.mapInArrow(lambda batches, table=table: add_counts(batches, table.value, same, types), scored.schema)
    return scored.drop("same", "links_a", "links_b"), pairs


def add_counts(batches: Iterator[pa.RecordBatch], table: tuple, same: np.ndarray, types: tuple) -> Iterator[pa.RecordBatch]:
    """Add what some pairs, sorted by key, contribute to n_best and count_sum."""
    keys, counts, best = table
    keys, counts = np.append(keys, -1), np.append(counts, 0)

    def numbers(pairs: np.ndarray) -> np.ndarray:
        at = np.searchsorted(keys[:-1], pairs)
        return np.where(keys[at] == pairs, counts[at], 0)

    known = np.flatnonzero(same >= 0)
    plain_count = np.zeros(len(same), dtype=np.int64)
    plain_count[known] = numbers(known << 32 | same[known])
    plain_best = (plain_count > 0) & (plain_count == best[same])
    for batch in batches:
        sums = {"n_best": [], "count_sum": []}
        for plain, links_a, links_b in rows_of(batch.select(["same", "links_a", "links_b"])):
            plain, b = np.frombuffer(plain, dtype=types[0]), np.frombuffer(links_b, dtype=types[1])
            n = numbers(np.frombuffer(links_a, dtype=types[0]).astype(np.int64) << 32 | b)
            sums["n_best"].append(int(plain_best[plain].sum() + ((n > 0) & (n == best[b])).sum()))
            sums["count_sum"].append(int(plain_count[plain].sum() + n.sum()))
        for name, values in sums.items():
            at = batch.schema.get_field_index(name)
            total = pa.array(np.array(values, dtype=np.int64) + batch.column(at).to_numpy(zero_copy_only=False))
            batch = batch.set_column(at, name, total)
        yield batch
