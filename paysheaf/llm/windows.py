"""Windows of fixed length that occur more than once in a corpus.

Comparing every window of a large corpus with every other one would mean to
shuffle a row for each position.  Instead each window is filed under its
*anchor*, the run of a few units inside it with the smallest hash, which equal
windows share wherever they stand.  Neighbouring windows mostly have the same
anchor, so one row stands for a dozen or more of them:

1. Rows are sorted by anchor, then by a hash of all text their windows cover.
   Anchors that occur once are done with.  Where the whole covered text has
   occurred before, all windows of the row are repeats.
2. What is left are texts that share an anchor but differ somewhere around it.
   A window reaches half its length without the anchor to the left or to the
   right, so only texts that agree on one of these sides can share a window.
   Only their windows are hashed and compared one by one.

Rows are sorted by range on all columns, so that a passage found in a third of
all documents is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysheaf.llm.arrow import map_arrays, map_rows, utf8
from paysheaf.llm.hashing import PIECE, all_hashes, changes, range_hashes, run_hashes, running_sums
from paysheaf.llm.storage import stored

_PLACE = np.uint64((1 << 24) - 1)
_NO_ID = -(1 << 63)
# Text whose windows one task compares.
TASK_BYTES = 16_000_000


def key_columns() -> tuple[Column, Column]:
    """doc_id, the smallest number if missing, and a hash that tells texts of one id apart."""
    return F.coalesce("doc_id", F.lit(_NO_ID)), F.hash(utf8())


def keyed(docs: DataFrame) -> DataFrame:
    """Documents as (doc, tag, body), the first two as ``key_columns`` gives them."""
    doc, tag = key_columns()
    return docs.select(doc.alias("doc"), tag.alias("tag"), utf8().alias("body"))


def packed(docs: DataFrame) -> DataFrame:
    """``keyed`` documents with compressed bodies, for steps that shuffle whole texts."""
    return map_rows(
        docs, lambda doc, tag, body: [(doc, tag, len(body), pa.compress(body, "zstd", asbytes=True))],
        "doc bigint, tag int, size int, body binary",
    )


def unpacked(size: int, body: bytes) -> bytes:
    return pa.decompress(body, size, "zstd", asbytes=True) if size else b""


def real_id(doc: Column) -> Column:
    return F.when(doc != _NO_ID, doc)


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def anchored_runs(values: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...] | None:
    """(anchor hash, hash of the covered text, its sides, packed run) of each run of windows.

    The sides are 16 bits for the text left and 16 for that right of the anchor,
    0 where the text ends before.  A run packs its first window, the units from
    there to the anchor, and its number of windows, as ``unpack_runs`` reads it.
    """
    parts = []
    half = (window - anchor) // 2
    for first in range(0, len(values) - window + 1, PIECE):
        piece = values[first : first + PIECE + window - 1]
        sums = running_sums(piece)
        seeds = all_hashes(sums, anchor)
        order = (seeds & ~_PLACE) | np.arange(len(seeds), dtype=np.uint64)
        places = (smallest_ahead(order, window - anchor + 1) & _PLACE).astype(np.int64)
        starts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        ends = np.append(starts[1:], len(places)) - 1
        count, at = ends - starts + 1, places[starts]
        covered = range_hashes(sums, starts, ends + window)
        left = side(sums, at - half, half)
        right = side(sums, at + anchor, half)
        parts.append((
            seeds[at].view(np.int64), covered.view(np.int64), (left << 16 | right).astype(np.uint32).view(np.int32),
            (starts + first) << 16 | (at - starts) << 8 | count,
        ))
    return tuple(np.concatenate(column) for column in zip(*parts)) if parts else None


def side(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """16 bits for the text from each start, never 0, or 0 where the text does not reach that far."""
    inside = (starts >= 0) & (starts + length < len(sums))
    starts = np.where(inside, starts, 0)
    ends = np.minimum(starts + length, len(sums) - 1)
    return np.where(inside, (range_hashes(sums, starts, ends) >> np.uint64(48)).astype(np.int64) | 1, 0)


def unpack_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, units from there to the anchor, number of windows."""
    return runs >> 16, runs >> 8 & 255, runs & 255


def columns_of(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """A partition's columns; its size is bounded by the range partitioning."""
    parts = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches if b.num_rows]
    return [np.concatenate(column) for column in zip(*parts)]


def in_batches(columns: dict[str, np.ndarray], size: int = 100_000) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(next(iter(columns.values()))), size):
        yield pa.RecordBatch.from_pydict({name: column[at : at + size] for name, column in columns.items()})


def shared(group: np.ndarray, tag: np.ndarray) -> np.ndarray:
    """True where another row of the group has the same tag; tag 0 is shared with none."""
    _, inverse, counts = np.unique(group << 16 | tag, return_inverse=True, return_counts=True)
    return (counts[inverse] > 1) & (tag != 0)


def compare_runs(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """One sorted partition of runs: its repeats, and the windows to compare one by one.

    An anchor's rows may continue in the partitions next to this one, so the
    runs of the first and last anchor are passed on to the closer comparison.
    """
    columns = columns_of(batches)
    if not columns:
        return
    seed, covered, doc, tag, runs, sides = columns
    start, lead, count = unpack_runs(runs)
    new_seed = changes(seed)
    new_text = new_seed | changes(covered)
    group = np.cumsum(new_seed) - 1
    first = np.maximum.accumulate(np.where(new_text, np.arange(len(seed)), 0))
    repeat = (doc != doc[first]) | (tag != tag[first]) | (start != start[first])

    texts = np.flatnonzero(new_text)
    edge = (group[texts] == 0) | (group[texts] == group[-1])
    sides = sides.astype(np.int64) & 0xFFFFFFFF
    left = edge | shared(group[texts], sides[texts] >> 16)
    right = edge | shared(group[texts], sides[texts] & 0xFFFF)
    spare = window - anchor
    low = np.where(left, 0, np.maximum(0, lead[texts] - (spare - spare // 2)))
    high = np.where(right, count[texts], np.minimum(count[texts], lead[texts] - spare // 2 + 1))
    open_ = (left | right) & (high > low)
    texts, low, high = texts[open_], low[open_], high[open_]

    every = np.concatenate([np.flatnonzero(repeat), texts])
    yield from in_batches({
        "doc": doc[every], "tag": tag[every],
        "start": np.concatenate([start[repeat], start[texts] + low]).astype(np.int32),
        "count": np.concatenate([count[repeat], high - low]).astype(np.int32),
        "text_hash": covered[every], "first_doc": doc[first][every],
        "repeat": np.arange(len(every)) < repeat.sum(),
    })


def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted partition of single windows: its repeats, and the first places of its outermost texts.

    ``repeat`` is false for the latter, which may have an earlier place in
    another partition.
    """
    columns = columns_of(batches)
    if not columns:
        return
    text, doc, tag, start = columns
    new = changes(text)
    first = np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
    repeat = (doc != doc[first]) | (tag != tag[first]) | (start != start[first])
    found = repeat.copy()
    found[[0, first[-1]]] = True
    yield from in_batches({
        "doc": doc[found], "tag": tag[found], "start": start[found], "text_hash": text[found],
        "first_doc": doc[first][found], "repeat": repeat[found],
    })


def text_bytes(docs: DataFrame) -> int:
    """Length of all texts together."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def repeated_windows(
    docs: DataFrame, units: Callable[[bytes], np.ndarray], window: int, anchor: int, size: int
) -> DataFrame:
    """Runs of windows of ``window`` units whose text also starts at an earlier place.

    ``docs`` is a table as made by ``keyed``, with about ``size`` bytes of text; places are ordered by doc, tag and
    position.  Gives doc, tag, start, count (of windows), first_doc (a document
    with an earlier occurrence) and text_hash.  Every repeated window lies in a
    run.
    """

    if window - anchor >= 255:
        raise ValueError("a window may be at most 254 units longer than its anchor")
    # A task holds its partition's runs, so their number follows the text.
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // TASK_BYTES)

    def runs(doc: int, tag: int, body: bytes):
        found = anchored_runs(units(body), window, anchor)
        if found is None:
            return None
        seed, covered, sides, run = found
        return seed, covered, np.full(len(seed), doc), np.full(len(seed), tag, dtype=np.int32), run, sides

    order = ["seed", "covered", "doc", "tag", "run"]
    compared = stored(
        map_arrays(docs, runs, "seed bigint, covered bigint, doc bigint, tag int, run bigint, sides int")
        .repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(
            lambda batches: compare_runs(batches, window, anchor),
            "doc bigint, tag int, start int, count int, text_hash bigint, first_doc bigint, repeat boolean",
        )
    )

    def windows(doc: int, tag: int, size: int, body: bytes, runs: list[int]):
        hashes = run_hashes(units(unpacked(size, body)), window)
        places = np.unique(np.concatenate([np.arange(r >> 8, (r >> 8) + (r & 255)) for r in runs]))
        size = len(places)
        return hashes[places].view(np.int64), np.full(size, doc), np.full(size, tag, dtype=np.int32), places

    open_runs = (
        compared.where("NOT repeat").groupBy("doc", "tag")
        .agg(F.collect_set(F.shiftleft(F.col("start").cast("bigint"), 8) + F.col("count")).alias("runs"))
    )
    order = ["text_hash", "doc", "tag", "start"]
    single = stored(
        map_arrays(
            packed(docs).join(open_runs, ["doc", "tag"]).select("doc", "tag", "size", "body", "runs"), windows,
            "text_hash bigint, doc bigint, tag int, start int",
        )
        .repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(
            compare_windows, "doc bigint, tag int, start int, text_hash bigint, first_doc bigint, repeat boolean"
        )
    )
    # At most two texts of each partition are left to compare across partitions.
    edges, place = single.where("NOT repeat"), F.struct("doc", "tag", "start")
    firsts = edges.groupBy("text_hash").agg(F.min(place).alias("first"))
    late = edges.join(firsts, "text_hash").where(place > F.col("first")).withColumn("first_doc", F.col("first.doc"))
    names = ["doc", "tag", "start", "count", "first_doc", "text_hash"]
    repeats = single.where("repeat").unionByName(late.drop("first")).withColumn("count", F.lit(1))
    return compared.where("repeat").select(names).unionByName(repeats.select(names))
