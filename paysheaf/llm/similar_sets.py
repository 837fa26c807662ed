"""Finding and linking similar sets of n-grams, for lines as for whole documents.

Sets are ordered by rarity of their n-grams.  Two sets as similar as asked share
one of their first, rarest n-grams; their sizes and the places of the shared
n-gram rule out most other pairs.  In a large corpus, unrelated documents too share
an n-gram here and there, so documents must share two that are neighbours in both.
What is left is compared in full: the overlap is counted in each fragment of the
n-gram order separately and summed per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysheaf.llm.arrow import map_rows, rows_of
from paysheaf.llm.components import connected_components
from paysheaf.llm.hashing import changes, mix, order_within
from paysheaf.llm.storage import stored
from paysheaf.llm.windows import columns_of, in_batches, packed, unpacked

# N-grams are counted in buckets by their first bits, a table of fixed size that every task gets.
# Where passages recur, there must be enough buckets for their n-grams to stand out.
_BITS = np.uint64(22)
_REST = np.uint64(64) - _BITS
BUCKETS = 1 << int(_BITS)
# Each task's counts go out in rows of so many.
_ROW_COUNTS = 1 << 16
# By rarity, buckets are put into so many classes, each of the same number.
_CLASSES = 1 << 16
# From this similarity on, in percent, documents have enough pairs of neighbours in common to be found by a few.
_PAIRED = 75
# Rows of rare n-grams that one task compares.
_TASK_ROWS = 500_000
_SMALL_GROUP = 32
# About so many sets of a large group are compared with all others first.
_PIVOTS = 8

PLACE = "doc bigint, tag int, owner bigint"
# A set in a group of candidates: how the group is cut, the set's first place, and its text.
MEMBER = f"root bigint, blocks int, pivot boolean, node bigint, {PLACE}, size int, body binary"
# The same, sent to be compared with all sets that have the same first three values.
COMPARED = f"root bigint, low int, high int, node bigint, {PLACE}, seeks boolean, size int, body binary"
# The size given for texts that are not compressed.
RAW = -1
# Texts are hashed together, about so many bytes at a time.
_TOGETHER = 300_000


def together(batch: pa.RecordBatch, text: int, size: int | None = None) -> Iterator[tuple[list[tuple], bytes, np.ndarray]]:
    """The rows of a batch, some at a time: with their texts, joined by line breaks, and where these breaks stand.

    ``text`` is the place of the text in a row, ``size`` that of its size if it may be compressed.
    """
    rows, texts, waiting = [], [], 0

    def joined() -> tuple[list[tuple], bytes, np.ndarray]:
        return rows, b"\n".join(texts), np.cumsum([len(t) + 1 for t in texts[:-1]], dtype=np.int64) - 1

    for row in rows_of(batch):
        body = row[text] if size is None or row[size] == RAW else unpacked(row[size], row[text])
        if rows and waiting + len(body) > _TOGETHER:
            yield joined()
            rows, texts, waiting = [], [], 0
        rows.append(row)
        texts.append(body)
        waiting += len(body)
    if rows:
        yield joined()


def bucket_of(grams: np.ndarray) -> np.ndarray:
    return (grams >> _REST).astype(np.int64)


def narrow(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest one needs; ``wide`` reads them."""
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def wide(counts: bytes) -> np.ndarray:
    return np.frombuffer(counts, dtype=f"u{len(counts) // _ROW_COUNTS}").astype(np.int64)


def set_nodes(owner: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each owner's n-grams start, and a hash of each owner's set."""
    starts = np.flatnonzero(changes(owner))
    return starts, mix(np.add.reduceat(mix(grams), starts)).view(np.int64)


def by_rarity(grams: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """N-grams under new numbers, those of rare buckets first: the bucket's class replaces the first 16 bits."""
    return rank[bucket_of(grams)].astype(np.uint64) << np.uint64(48) | grams & np.uint64((1 << 48) - 1)


def common_share(percent: int, paired: bool) -> int:
    """Of its n-grams, the share in percent that a set has in common with any similar one.

    Of pairs of neighbours, it is less: each n-gram that only one of the sets has parts
    one pair that they would have in common.
    """
    return 2 * percent - 100 if paired else percent


def neighbour_pairs(grams: np.ndarray, sizes: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Each n-gram of each set with the next one by hash, the last with the first, as one number by rarity.

    A pair is as rare as the rarer of the two.
    """
    ends = np.cumsum(sizes)
    after = np.roll(grams, -1)
    after[ends - 1] = grams[ends - sizes]
    rarer = np.minimum(rank[bucket_of(grams)], rank[bucket_of(after)])
    return rarer.astype(np.uint64) << np.uint64(48) | mix(grams + mix(after)) & np.uint64((1 << 48) - 1)


def rare_grams(owner: np.ndarray, grams: np.ndarray, rank: np.ndarray, percent: int, seen: set[int], paired: bool = False):
    """(n-gram by rarity, node, set size, place) of the n-grams of which similar sets share one.

    If ``paired``, they are pairs of neighbours instead.

    Sets whose node is in ``seen`` are left out; the others are added to it.  So
    are sets so small that one n-gram more or less makes them too different:
    they are similar to equal sets only, which are the same node.
    """
    starts, nodes = set_nodes(owner, grams)
    sizes = np.diff(np.append(starts, len(owner)))
    new = 100 * sizes >= percent * (sizes + 1)
    new[new] = [n not in seen and not seen.add(n) for n in nodes[new].tolist()]
    if len(seen) > 1_000_000:
        seen.clear()
    if not new.any():
        return None
    if not new.all():
        inside = np.repeat(new, sizes)
        grams, nodes, sizes = grams[inside], nodes[new], sizes[new]
    grams = neighbour_pairs(grams, sizes, rank) if paired else by_rarity(grams, rank)
    if len(sizes) == 1:
        grams = np.sort(grams)
    else:
        grams = grams[order_within(np.repeat(np.arange(len(sizes)), sizes), grams)]
    early = sizes - -(-common_share(percent, paired) * sizes // 100) + 1
    place = np.arange(early.sum()) - np.repeat(np.cumsum(early) - early, early)
    at = np.repeat(np.cumsum(sizes) - sizes, early) + place
    return grams[at], np.repeat(nodes, early), np.repeat(sizes, early), place


def link_candidates(batches: Iterator[pa.RecordBatch], percent: int, paired: bool = False) -> Iterator[pa.RecordBatch]:
    """One partition of rare n-grams: pairs of sets that share one and may be similar.

    In a large group, sets are linked in order of size wherever neighbours are
    close enough, which joins all that may be similar in as many steps as there
    are sets.  An n-gram with a ``piece`` has further ones in other partitions, so
    its sets are all linked, and one is given with the n-gram.
    """
    columns = columns_of(batches)
    if not columns:
        return
    # Most n-grams occur once, and only the others are worth sorting in full.
    order = np.argsort(columns[0])
    new = changes(columns[0][order])
    order = order[~new | ~np.append(new[1:], True) | (columns[1][order] > 0)]
    gram, piece, size, node, place = (c[order] for c in columns)
    order = np.lexsort((place, node, size, piece, gram))
    gram, piece, size, node, place = (c[order] for c in (gram, piece, size, node, place))
    once = changes(gram) | changes(piece) | changes(node)
    gram, piece, size, node, place = (c[once] for c in (gram, piece, size, node, place))
    starts = np.flatnonzero(changes(gram) | changes(piece))
    sizes = np.diff(np.append(starts, len(gram)))
    after = np.repeat(starts + sizes, sizes) - np.arange(len(gram)) - 1
    small = np.repeat(sizes <= _SMALL_GROUP, sizes) & (piece == 0)

    i = np.flatnonzero(~small & (after > 0))
    i = i[(100 * size[i] >= percent * size[i + 1]) | (piece[i] > 0)]
    pairs = [np.stack([node[i + 1], node[i]], axis=1)]
    i = np.flatnonzero(small)
    for step in range(1, _SMALL_GROUP):
        i = i[after[i] >= step]
        j = i + step
        least = -(-common_share(percent, paired) * (size[i] + size[j]) // (100 + percent))
        reach = np.minimum(size[i] - place[i], size[j] - place[j]) + np.minimum(place[i], place[j])
        close = (100 * size[i] >= percent * size[j]) & (reach >= least)
        pairs.append(np.stack([node[j], node[i]], axis=1)[close])
    pairs = np.unique(np.concatenate(pairs), axis=0)
    outer = starts[piece[starts] > 0]
    yield from in_batches({
        "a": np.append(pairs[:, 0], node[outer]), "b": np.append(pairs[:, 1], node[outer]),
        "gram": np.append(np.zeros(len(pairs), dtype=np.int64), gram[outer]),
        "outer": np.arange(len(pairs) + len(outer)) >= len(pairs),
    })


def scan_sets(documents: DataFrame, sets) -> tuple[DataFrame, np.ndarray]:
    """A row (doc, tag, owner, node, n_shingles) for every set, and how often the n-grams of each bucket occur.

    ``sets`` takes documents joined by line breaks and the places of these breaks.  It
    gives the (number of the set, n-gram) arrays of all their sets, sorted by both, and
    the number at which each document starts; ``owner`` counts from there.
    A document without any set has one row with n_shingles 0.
    """
    names = ["doc", "tag", "owner", "node", "n_shingles"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for every set, and at the end rows of owner -1 with the counts of all buckets."""
        total = np.zeros(BUCKETS, dtype=np.uint32)
        buckets, waiting = [], 0
        for batch in batches:
            for documents, body, ends in together(batch, text=2):
                number, grams, first = sets(body, ends)
                doc, tag = (np.array(column, dtype=np.int64) for column in list(zip(*documents))[:2])
                without = np.ones(len(doc), dtype=bool)
                if len(number):
                    starts, nodes = set_nodes(number, grams)
                    at = np.searchsorted(first, number[starts], side="right") - 1
                    without[at] = False
                    sizes = np.diff(np.append(starts, len(number)))
                    yield from rows(doc[at], tag[at], number[starts] - first[at], nodes, sizes)
                    buckets.append(bucket_of(grams))
                    waiting += len(grams)
                if without.any():
                    none = np.zeros(without.sum(), dtype=np.int64)
                    yield from rows(doc[without], tag[without], none, doc[without], none)
                if waiting > 2_000_000:
                    total += np.bincount(np.concatenate(buckets), minlength=BUCKETS).astype(np.uint32)
                    buckets, waiting = [], 0
        if buckets:
            total += np.bincount(np.concatenate(buckets), minlength=BUCKETS).astype(np.uint32)
        if total.any():
            cuts = total.reshape(-1, _ROW_COUNTS)
            none = np.zeros(len(cuts), dtype=np.int64)
            yield from rows(np.arange(len(cuts)), none, none - 1, none, none, [narrow(cut) for cut in cuts])

    def rows(doc, tag, *rest) -> Iterator[pa.RecordBatch]:
        columns = dict(zip([*names, "counts"], [doc, tag.astype(np.int32), *rest]))
        for batch in in_batches(columns):
            yield batch if len(rest) > 3 else batch.append_column("counts", pa.nulls(batch.num_rows, pa.binary()))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, counts in rows_of(batch, 16):
                totals[row] = totals.get(row, 0) + wide(counts)
        if totals:
            yield from in_batches({"row": np.array([*totals]), "counts": [narrow(t) for t in totals.values()]})

    scanned = stored(
        documents.mapInArrow(scan, "doc bigint, tag int, owner bigint, node bigint, n_shingles bigint, counts binary")
    )
    cuts = scanned.where("owner < 0").select("doc", "counts").repartition("doc").mapInArrow(summed, "row bigint, counts binary")
    counts = np.zeros((BUCKETS // _ROW_COUNTS, _ROW_COUNTS), dtype=np.int64)
    for row in cuts.collect():
        counts[row.row] = wide(bytes(row.counts))
    return scanned.where("owner >= 0").select(*names), counts.reshape(-1)


def piece_counts(counts: np.ndarray, partitions: int) -> np.ndarray:
    """Into how many further pieces the rows of each bucket are cut; 0 for all but crowded buckets."""
    total = int(counts.sum())
    return counts // max(total // (2 * partitions), 4 * total // BUCKETS, 1000)


def candidate_groups(documents: DataFrame, sets, counts: np.ndarray, percent: int, paired: bool = False) -> DataFrame:
    """(node, root) of the sets that may be similar to another one.

    ``sets`` and ``counts`` are those of ``scan_sets``.  The n-grams of crowded
    buckets are dealt out in pieces.  If ``paired``, sets must share a pair of
    neighbouring n-grams, which takes more rows but hardly ever happens by chance.
    """
    rows = int(counts.sum()) * (100 - common_share(percent, paired)) // 100
    least = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(least, -(-rows // _TASK_ROWS))
    order = np.argsort(counts, kind="stable")
    rank = np.zeros(BUCKETS, dtype=np.uint16)
    rank[order] = np.repeat(np.arange(_CLASSES, dtype=np.uint16), BUCKETS // _CLASSES)
    pieces = piece_counts(counts, partitions)[order].reshape(_CLASSES, -1).max(axis=1)
    seen: set[int] = set()

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, body, ends in together(batch, text=2):
                number, grams, _ = sets(body, ends)
                found = rare_grams(number, grams, rank, percent, seen, paired) if len(number) else None
                if found is None:
                    continue
                gram, node, size, place = found
                cut = pieces[(gram >> np.uint64(48)).astype(np.int64)]
                piece = np.where(cut > 0, 1 + (node & 0xFFFFFFFF) % (cut + 1), 0)
                yield from in_batches({
                    "gram": gram.view(np.int64), "piece": piece.astype(np.int32), "size": size.astype(np.int32),
                    "node": node, "place": place.astype(np.int32),
                })

    found = stored(
        documents.mapInArrow(rare, "gram bigint, piece int, size int, node bigint, place int")
        .repartition(partitions, "gram", "piece")
        .mapInArrow(lambda batches: link_candidates(batches, percent, paired), "a bigint, b bigint, gram bigint, outer boolean")
    )
    outer = found.where("outer").select("gram", "a")
    across = outer.join(outer.groupBy("gram").agg(F.min("a").alias("b")), "gram").select("a", "b")
    return stored(connected_components(found.where("NOT outer").select("a", "b").union(across)))


def candidate_texts(documents: DataFrame, scanned: DataFrame, sets, counts: np.ndarray, percent: int, parts=None) -> DataFrame:
    """The ``MEMBER`` rows of all sets of ``scan_sets`` that may be similar to another one.

    Each set comes as the text it is made from, compressed, which is much smaller than
    its n-grams.  ``parts`` gives the parts of a document by owner; by default a
    document is one set.
    """
    # Lines are too short to share much by chance.
    groups = candidate_groups(documents, sets, counts, percent, paired=parts is None and percent >= _PAIRED)
    chosen = scanned.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct("doc", "tag", "owner")).alias("one"), F.first("n_shingles").alias("n_shingles")
    )
    wanted = (
        with_blocks(groups.join(chosen, "node"), percent).groupBy("one.doc", "one.tag")
        .agg(F.collect_list(F.struct("one.owner", "node", "root", "blocks", "pivot")).alias("wanted"))
    )

    def members(doc: int, tag: int, size: int, body: bytes, wanted: list[dict]):
        texts = parts(unpacked(size, body)) if parts else None
        for w in wanted:
            text = (size, body) if texts is None else (RAW, texts[w["owner"]])
            yield w["root"], w["blocks"], w["pivot"], w["node"], doc, tag, w["owner"], *text

    found = packed(documents).join(wanted, ["doc", "tag"]).select("doc", "tag", "size", "body", "wanted")
    return map_rows(found, members, MEMBER)


def similar_pairs(sets: list[np.ndarray], percent: int, fragment: int = 4096) -> np.ndarray:
    """A matrix that is true for the pairs of sets whose Jaccard similarity is ``percent`` or more."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    common = np.bincount(column) > 1
    column, owner = (np.cumsum(common) - 1)[column[common[column]]], owner[common[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    overlap = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for start in range(0, int(common.sum()), fragment):
        part = slice(*np.searchsorted(column, [start, start + fragment]))
        present = np.zeros((len(sets), min(fragment, int(common.sum()) - start)), dtype=np.float32)
        present[owner[part], column[part] - start] = 1
        overlap += (present @ present.T).astype(np.int64)
    return 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)


def smallest_linked(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row of its component."""
    label = np.arange(len(links))
    while True:
        low = np.where(links, label[None, :], len(links)).min(axis=1)
        low = np.minimum(label, low)
        low = low[low]
        if (low == label).all():
            return label
        label = low


def links_of(percent: int):
    """A function that gives links (a, b), by node, that join the similar ones of a few sets."""

    def links(root: int, members: list[tuple]) -> list[tuple[int, int]]:
        sets = {member[0]: member[-1] for member in members}
        if len(sets) < 2:
            return []
        names = sorted(sets)
        grams = [sets[n] for n in names]
        if len(grams) == 2:
            both = np.sort(np.concatenate(grams))
            overlap = int((both[1:] == both[:-1]).sum())
            return [(names[1], names[0])] if 100 * overlap >= percent * (len(both) - overlap) else []
        return [(names[i], names[j]) for i, j in enumerate(smallest_linked(similar_pairs(grams, percent)).tolist()) if i != j]

    return links


def earliest_of(percent: int):
    """A function that gives (root, node, doc, tag, owner) for every seeking set: the place of the first one similar to it.

    Sets without a similar one before them are left out.
    """

    def earliest(root: int, members: list[tuple]) -> list[tuple]:
        placed = sorted({member[1:4]: member for member in members}.items())
        if len(placed) < 2:
            return []
        similar = similar_pairs([member[-1] for _, member in placed], percent)
        first = similar.argmax(axis=0).tolist()
        return [
            (root, node, *placed[first[j]][0])
            for j, (_, (node, _, _, _, seeks, *_)) in enumerate(placed) if seeks and similar[first[j], j] and first[j] < j
        ]

    return earliest


def compare(rows: DataFrame, sets, judge, schema: str) -> DataFrame:
    """What ``judge`` finds among the sets that share root, low and high, given as ``COMPARED`` rows.

    It gets them with their n-grams in place of their text.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members, found = None, [], []

        def judged() -> Iterator[pa.RecordBatch]:
            columns = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, fields)], schema=fields)

        for batch in batches:
            for some, body, ends in together(batch, text=-1, size=-2):
                number, grams, first = sets(body, ends)
                cuts = np.append(np.searchsorted(number, first), len(number))
                for i, row in enumerate(some):
                    if row[:3] != key:
                        if len(members) > 1:
                            found += judge(key[0], members)
                        key, members = row[:3], []
                        if len(found) > 100_000:
                            yield from judged()
                            found = []
                    members.append((*row[3:-2], grams[cuts[i] : cuts[i + 1]]))
        if len(members) > 1:
            found += judge(key[0], members)
        if found:
            yield from judged()

    order = ["root", "low", "high"]
    return rows.repartition(*order).sortWithinPartitions(*order).mapInArrow(run, schema)


def within_blocks(members: DataFrame) -> DataFrame:
    """``COMPARED`` rows that bring each set together with its own block, and with the pivots of its group."""

    def own_block(root: int, blocks: int, pivot: bool, node: int, *rest):
        place, text = rest[:3], rest[3:]
        return [(root, i, i, node, *place, True, *text) for i in (range(blocks) if pivot else [node % blocks])]

    return map_rows(members, own_block, COMPARED)


def across_blocks(large: DataFrame, seeking: DataFrame) -> DataFrame:
    """``COMPARED`` rows that bring the ``seeking`` sets (root, node) together with all others of their groups."""
    size = large.groupBy("root").agg(F.count("*").alias("n"))
    shares = seeking.groupBy("root").count().join(size, "root").select("root", (F.col("count") / F.col("n")).alias("share"))
    again = (
        large.join(shares, "root")
        .join(seeking.select("root", "node", F.lit(True).alias("seeks")), ["root", "node"], "left")
        .select(
            "root", "blocks", F.ceil(F.col("blocks") * F.col("share")).cast("int").alias("cuts"), "node",
            "doc", "tag", "owner", F.coalesce("seeks", F.lit(False)).alias("seeks"), "size", "body",
        )
    )

    def against_all(root: int, blocks: int, cuts: int, node: int, doc: int, tag: int, owner: int, seeks: bool, *text):
        own = node % blocks
        if 2 * cuts > blocks:
            places = {(min(own, block), max(own, block)) for block in range(blocks) if block != own}
        else:
            places = {(cut, own) for cut in range(cuts)}
            if seeks:
                places |= {(node % cuts, block) for block in range(blocks)}
        return [(root, cut, block, node, doc, tag, owner, seeks, *text) for cut, block in places]

    return map_rows(again, against_all, COMPARED)


def linked_sets(members: DataFrame, sets, percent: int) -> DataFrame:
    """(node, root) of the sets linked by a similarity of ``percent`` or more.

    ``members`` are ``MEMBER`` rows.  Groups are cut into blocks of bounded size.
    First, sets are compared within their block and with the group's few pivots,
    which mostly links a large group.  Then whatever is outside the group's largest
    component is compared with all other blocks.
    """
    members, judge, link = stored(members), links_of(percent), "a bigint, b bigint"
    links = stored(compare(within_blocks(members), sets, judge, link))
    large = members.where("blocks > 1")
    if large.isEmpty():
        return connected_components(links)
    parts = connected_components(links).withColumnRenamed("root", "part")
    placed = stored(
        large.select("root", "node").join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    )
    main = placed.groupBy("root", "part").count().groupBy("root").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    apart = stored(placed.join(main, "root").where("part != main").select("root", "node"))
    if apart.isEmpty():
        return connected_components(links)
    return connected_components(links.union(compare(across_blocks(large, apart), sets, judge, link)))


def earliest_matches(members: DataFrame, sets, percent: int) -> DataFrame:
    """(node, doc, tag, owner): the places of sets that are similar to a later one, the first of all among them.

    ``members`` are ``MEMBER`` rows.  Sets are compared within their block and with the
    first set of the group, which stands in every block.  Whatever matches that one
    is settled; in a group of several blocks, the rest is compared with all others.
    """
    members, judge, match = stored(members), earliest_of(percent), f"root bigint, node bigint, {PLACE}"
    found = stored(compare(within_blocks(members), sets, judge, match))
    large = members.where("blocks > 1")
    if not large.isEmpty():
        place = F.struct("doc", "tag", "owner")
        first = large.groupBy("root").agg(F.min(place).alias("first"))
        settled = found.join(first, "root").where(place == F.col("first")).select("root", "node")
        rest = large.join(first, "root").where(place != F.col("first")).select("root", "node")
        rest = stored(rest.join(settled, ["root", "node"], "left_anti"))
        if not rest.isEmpty():
            found = found.union(compare(across_blocks(large, rest), sets, judge, match))
    return found.drop("root")


def with_blocks(groups: DataFrame, percent: int, block: int = 2_000_000, sets: int = 2_000) -> DataFrame:
    """Groups of candidates (node, root, one, n_shingles) with the number of blocks each is cut into, and its pivots.

    ``one`` is the place of a set; the first of each group is a pivot.

    A block holds about ``block`` n-grams and ``sets`` sets at most.  Groups of
    several blocks are first cut by size: similar sets are in the same size class
    or in neighbouring ones, so each set joins two groups of two classes each.
    """

    def measured(table: DataFrame) -> DataFrame:
        blocks = F.greatest(F.ceil(F.sum("n_shingles") / block), F.ceil(F.count("*") / sets)).cast("int")
        sizes = table.groupBy("root").agg(blocks.alias("blocks"), F.count("*").alias("n_sets"), F.min("one").alias("first"))
        return table.join(sizes, "root")

    # Classes are a little wider than the ratio of similar sizes, so that rounding parts no pair.
    size_class = F.floor(F.log("n_shingles") / (1.001 * max(-math.log(percent / 100), 0.01)))
    whole = measured(groups)
    cut = whole.where("blocks > 1").withColumn("class", F.explode(F.array(size_class - 1, size_class)))
    cut = measured(cut.withColumn("root", F.xxhash64("root", "class")).drop("class", "blocks", "n_sets", "first"))
    pivot = (F.pmod(F.xxhash64("node"), F.col("n_sets")) < _PIVOTS) | (F.col("one") == F.col("first"))
    return whole.where("blocks = 1").unionByName(cut).withColumn("pivot", (F.col("blocks") > 1) & pivot).drop("n_sets", "first")
