"""Find documents whose word shingles overlap, by a grouped prefix join.

Two sets with a Jaccard similarity of at least ``t`` share a shingle among the
first ``n - ceil(t * n) + 1`` of each, in any order that both follow.  Here
frequent shingles come last, the rest by hash.  Documents with the same set
are one item; items with the same prefix and size are one group, which posts
its prefix once.  Groups that meet at a shingle are expanded into their items,
and the items are verified on their whole sets.

A group of copies would bring all pairs of its members.  Only links that join
components matter, so items that meet are first compared with one pivot, then
with a few more, and last with every item that still is in another component.
Two items have nothing in common before the first shingle at which they meet,
and so few shingles left behind a late one that most pairs are ruled out.  No
pair that can link components is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.llm.components import connected_components
from carelytics.llm.storage import documents
from carelytics.llm.wordhash import STEP, hash_runs, hash_words, mix, pack, ranges, text_slices, unpack
from carelytics.session import compute_once

SHINGLE_WORDS = 5
PERCENT = 75
FREQUENT_BITS = 25
FREQUENT_SHINGLES = 1 << 22
FREQUENT_FROM = (8, 128, 2048)
SHINGLES_PER_BLOCK = 1 << 21
LEAST_SKETCH_BITS = 2048
CANDIDATE_BITS = 24
MORE_PIVOTS = 8
KEYS_SENT_AT_ONCE = 1 << 20


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Sorted distinct shingle hashes of each text, slice by slice.

    Yields (first row, row after the last, hashes, offsets of the rows in the
    hashes).  A text of fewer than ``size`` words has one shingle, all of it;
    a text without words has none.
    """
    for row, end, data, offsets in text_slices(column):
        words, first = hash_words(data, offsets, lower=True)
        hashes, _, counts = hash_runs(words, first, size)
        doc = np.repeat(np.arange(end - row), counts)
        lengths = np.diff(first)
        for n in range(1, size):
            short = np.flatnonzero(lengths == n)
            if len(short):
                total = np.full(len(short), n, np.uint64)
                for i in range(n):
                    total = total * np.uint64(STEP) + words[first[short] + i]
                hashes, doc = np.concatenate([hashes, mix(total)]), np.concatenate([doc, short])
        order = np.lexsort((hashes, doc))
        hashes, doc = hashes[order], doc[order]
        if len(hashes):
            new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])])
            hashes, doc = hashes[new], doc[new]
        yield row, end, hashes, np.searchsorted(doc, np.arange(end - row + 1))


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Bounds of each part's share of ascending hashes."""
    part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))


def _count_blocks(parts: int):
    schema = pa.schema([("part", pa.int32()), ("n", pa.int64()), ("buckets", pa.binary()), ("counts", pa.binary())])

    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        buckets, counts = np.unique(np.concatenate(held), return_counts=True)
        bounds = _part(buckets.astype(np.uint64) << np.uint64(32), parts)
        rows = [{"part": i, "n": int(b - a), "buckets": pack(buckets[a:b], True),
                 "counts": pack(counts[a:b].astype(np.uint32))}
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a]
        return pa.RecordBatch.from_pylist(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for _, _, hashes, _ in shingle_sets(batch.column("text")):
                held.append((hashes >> np.uint64(32)).astype(np.uint32))
                n += len(hashes)
                if n >= 2 * SHINGLES_PER_BLOCK:
                    yield flush(held)
                    held, n = [], 0
        if held:
            yield flush(held)
    return run


def _most_frequent(keep: int):
    schema = pa.schema([("buckets", pa.binary()), ("levels", pa.binary())])

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        buckets = np.concatenate([unpack(r["buckets"], r["n"], np.uint32, True) for r in rows])
        counts = np.concatenate([unpack(r["counts"], r["n"], np.uint32) for r in rows])
        order = np.argsort(buckets, kind="stable")
        buckets, counts = buckets[order], counts[order]
        starts = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
        total, buckets = np.add.reduceat(counts.astype(np.int64), starts), buckets[starts]
        order = np.argsort(-total, kind="stable")[:keep]
        order = order[total[order] >= FREQUENT_FROM[0]]
        levels = np.searchsorted(FREQUENT_FROM, total[order], "right").astype(np.uint8)
        return pa.table([pa.array([x.tobytes()], pa.binary()) for x in (buckets[order], levels)], schema=schema)
    return run


def frequent_shingles(docs: DataFrame, parts: int) -> np.ndarray:
    """Tables of bits that mark the shingles of many documents, one for each frequency.

    All shingles are counted; the driver receives the four million most
    frequent at most, five bytes each.  The marks only decide which shingles come last in
    a prefix, never which documents are compared.
    """
    counted = docs.select("text").mapInArrow(_count_blocks(parts), "part int, n long, buckets binary, counts binary")
    top = counted.groupBy("part").applyInArrow(
        _most_frequent(max(1, FREQUENT_SHINGLES // parts)), "buckets binary, levels binary")
    marks = np.zeros((len(FREQUENT_FROM), 1 << (FREQUENT_BITS - 3)), np.uint8)
    for row in top.toLocalIterator():
        bucket, levels = np.frombuffer(row.buckets, np.uint32) >> np.uint32(32 - FREQUENT_BITS), np.frombuffer(row.levels, np.uint8)
        for level, mark in enumerate(marks, 1):
            here = bucket[levels >= level]
            np.bitwise_or.at(mark, here >> 3, np.uint8(128) >> (here & 7).astype(np.uint8))
    return marks


def _frequency(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """How many of the marked frequencies each shingle reaches."""
    bucket = (hashes >> np.uint64(64 - FREQUENT_BITS)).astype(np.int64)
    return ((marks[:, bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8)) & 1).sum(0)


def _prefixes(hashes: np.ndarray, offsets: np.ndarray, marks: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Prefix of every set (as ascending positions by text) and its length."""
    sizes = np.diff(offsets)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(doc * (len(marks) + 1) + _frequency(hashes, marks), kind="stable")
    lengths = np.where(sizes > 0, sizes - (sizes * percent + 99) // 100 + 1, 0)
    place = np.arange(len(hashes)) - np.repeat(offsets[:-1], sizes)
    return order[place < np.repeat(lengths, sizes)], lengths


def _sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _groups(hashes: np.ndarray, offsets: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Id of the group with the same size and prefix."""
    prefix = _sum_by_text(mix(hashes[first] + np.uint64(1)), np.concatenate([[0], np.cumsum(lengths)]))
    return mix(prefix + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _item_ids(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Id of each text's whole set."""
    return mix(_sum_by_text(mix(hashes + np.uint64(2)), offsets)).view(np.int64)


def _sketches(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """For each text, the parity of its shingles on every bit.

    A sketch has at least two bits for each shingle, and a power of two in all.
    """
    sizes = np.diff(offsets)
    bits = np.maximum(LEAST_SKETCH_BITS, 2 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    ends = np.cumsum(bits)
    slot = np.repeat(ends - bits, sizes) + (hashes & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    packed = np.packbits(np.bincount(slot, minlength=bits.sum()).astype(np.uint8) & 1)
    return [packed[(end - n) // 8:end // 8].tobytes() for n, end in zip(bits, ends, strict=True)]


def _apart(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ, the longer one folded to the length of the other."""
    x, y = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum(dtype=np.int64))


def _items(marks_of: Callable[[], np.ndarray], percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = marks_of()
        for batch in batches:
            for row, end, hashes, offsets in shingle_sets(batch.column("text")):
                first, lengths = _prefixes(hashes, offsets, marks, percent)
                doc = np.repeat(np.arange(end - row), np.diff(offsets))
                rare = np.bincount(doc, _frequency(hashes, marks) == 0, end - row).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), batch.column("doc_key").slice(row, end - row),
                     pa.array(np.diff(offsets).astype(np.int64)), pa.array(rare), pa.array(_item_ids(hashes, offsets)),
                     pa.array(_groups(hashes, offsets, first, lengths)),
                     pa.array(_sketches(hashes, offsets), pa.binary())],
                    ["doc_id", "doc_key", "n_shingles", "n_rare", "item", "prefix_group", "sketch"])
    return run


def _postings(marks_of: Callable[[], np.ndarray], percent: int, parts: int):
    """Post each group's prefix once per block, dealt out by shingle."""
    schema = pa.schema([("part", pa.int32()), ("n", pa.int64()), ("shingles", pa.binary()), ("owners", pa.binary()),
                        ("places", pa.binary()), ("n_groups", pa.int64()), ("groups", pa.binary())])

    def flush(held: list[tuple]) -> pa.RecordBatch:
        groups, lengths, shingles = (np.concatenate(x) for x in zip(*held, strict=True))
        groups, once = np.unique(groups, return_index=True)
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        shingles = shingles[ranges(starts[once], lengths[once])]
        owners = np.repeat(np.arange(len(once)), lengths[once]).astype(np.uint32)
        places = ranges(np.zeros(len(once), np.int64), lengths[once]).astype(np.uint32)
        order = np.argsort(shingles, kind="stable")
        shingles, owners, places = shingles[order], owners[order], places[order]
        bounds, rows = _part(shingles, parts), []
        for i in np.flatnonzero(np.diff(bounds)):
            here = slice(bounds[i], bounds[i + 1])
            some, own = np.unique(owners[here], return_inverse=True)
            rows.append({"part": int(i), "n": len(own), "shingles": pack(shingles[here], True),
                         "owners": pack(own.astype(np.uint32)), "places": pack(places[here]), "n_groups": len(some), "groups": pack(groups[some])})
        return pa.RecordBatch.from_pylist(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, held, n = marks_of(), [], 0
        for batch in batches:
            for _, _, hashes, offsets in shingle_sets(batch.column("text")):
                first, lengths = _prefixes(hashes, offsets, marks, percent)
                group = _groups(hashes, offsets, first, lengths)
                held.append((group[lengths > 0], lengths[lengths > 0], hashes[first]))
                n += len(first)
                if n >= SHINGLES_PER_BLOCK:
                    yield flush(held)
                    held, n = [], 0
        if held:
            yield flush(held)
    return run


def _meetings(table: pa.Table) -> pa.Table:
    """Groups that share a prefix shingle with another group.

    Shingles that bring the same groups together are one meeting; each group has
    the ``place`` in its order where the first of them lies.
    """
    rows = table.to_pylist()
    shingles = np.concatenate([unpack(r["shingles"], r["n"], np.uint64, True) for r in rows])
    places = np.concatenate([unpack(r["places"], r["n"], np.uint32) for r in rows])
    groups = np.concatenate([unpack(r["groups"], r["n_groups"], np.int64)[unpack(r["owners"], r["n"], np.uint32)]
                             for r in rows])
    order = np.lexsort((groups, shingles))
    shingles, groups, places = shingles[order], groups[order], places[order]
    new = np.concatenate([[True], (shingles[1:] != shingles[:-1]) | (groups[1:] != groups[:-1])])
    shingles, groups, places = shingles[new], groups[new], places[new]
    edges = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1], [True]]))
    sizes = np.diff(edges)
    several = np.flatnonzero(sizes > 1)
    at = ranges(edges[several], sizes[several])
    meeting = np.repeat(mix(_sum_by_text(mix(groups.view(np.uint64) + np.uint64(3)), edges))[several], sizes[several])
    groups, places = groups[at], places[at]
    order = np.lexsort((places, groups, meeting))
    meeting, groups, places = meeting[order], groups[order], places[order]
    new = np.ones(len(order), bool)
    new[1:] = (meeting[1:] != meeting[:-1]) | (groups[1:] != groups[:-1])
    return pa.table([meeting[new].view(np.int64), groups[new], places[new].astype(np.int64)],
                    names=["meeting", "prefix_group", "place"])


def _close_enough(percent: int):
    """Drop pairs whose sketches already differ too much.

    A sketch has the parity of the shingles that fall on each bit, so two
    sketches differ in no more bits than the sets differ in shingles.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            total = (batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy())
            apart = np.array([_apart(a.as_buffer(), b.as_buffer()) for a, b in zip(
                batch.column("sketch_a"), batch.column("sketch_b"), strict=True)])
            near = pa.array(apart * (100 + percent) <= total * (100 - percent))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(near)
    return run


def _item_sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for _, _, hashes, offsets in shingle_sets(batch.column("text")):
        yield pa.RecordBatch.from_arrays(
            [pa.array(_item_ids(hashes, offsets)),
             pa.array([hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())],
            ["item", "shingles"])


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(
                pa.array(linked, pa.bool_()))
    return run


def _links(pairs: DataFrame, items: DataFrame, keyed: DataFrame, percent: int, earlier: list[DataFrame]) -> DataFrame:
    """Pairs of items (``a`` < ``b``) that reach the similarity.

    ``earlier`` holds the pairs whose sets were compared before; these are not
    compared again, and the new ones are added.
    """
    for compared in earlier:
        pairs = pairs.join(compared, ["a", "b"], "left_anti")
    side = lambda x: items.select(F.col("item").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
    close = compute_once(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_close_enough(percent), "a long, b long"))
    earlier.append(close)
    # one document stands for each item that a pair needs
    wanted = close.select(F.explode(F.array("a", "b")).alias("item")).distinct().join(items.select("item", "doc_key"), "item")
    # a table of bits, two megabytes at most, spares the shuffle most texts that no pair needs
    slot = F.pmod(F.col("doc_key"), F.lit(1 << CANDIDATE_BITS))
    bits = np.zeros(1 << (CANDIDATE_BITS - 6), np.int64)
    for row in wanted.groupBy(F.shiftright(slot, 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(pmod(doc_key, 64) as int))")).alias("bits")).collect():
        bits[row.word] = row.bits
    bits = keyed.sparkSession.sparkContext.broadcast(bits)

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("doc_key").to_numpy() & ((1 << CANDIDATE_BITS) - 1)
            batch = batch.filter(pa.array((bits.value[slot >> 6] >> (slot & 63)) & 1 == 1))
            if len(batch):
                yield from _item_sets(batch)

    sets = keyed.mapInArrow(needed, "item long, shingles binary").dropDuplicates(["item"])
    return (close.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .mapInArrow(_verify(percent), "a long, b long"))


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Components of documents whose shingle sets reach a Jaccard similarity.

    Shingles are runs of five words after A-Z are lower-cased; a shorter text
    is one shingle.  Two documents link when their common shingles are at
    least ``percent`` per cent of those in either.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links
    reach, one row for each row of ``docs``.  A document without words links
    with nothing.  Rows with equal texts are in one component, repeated rows
    too.  A row with a null ``doc_id`` takes part, and is named only where its
    component has no other.  Other columns are ignored.
    """
    return _placed(docs, percent).select("doc_id", "n_shingles", "component_id")


def _placed(docs: DataFrame, percent: int) -> DataFrame:
    """``similar_documents`` with each row's ``doc_key`` and ``component``, which is null without words."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("doc_key"), "text")
    marks = spark.sparkContext.broadcast(frequent_shingles(keyed, parts))
    marks_of = lambda: marks.value
    rows = compute_once(keyed.mapInArrow(
        _items(marks_of, percent),
        "doc_id long, doc_key long, n_shingles long, n_rare long, item long, prefix_group long, sketch binary"))
    some = rows.where("n_shingles > 0")
    items = compute_once(some.groupBy("item").agg(
        F.min("doc_id").alias("doc_id"), F.min("doc_key").alias("doc_key"), F.max("n_shingles").alias("n"), F.min("n_rare").alias("n_rare"),
        F.min("prefix_group").alias("prefix_group"), F.min("sketch").alias("sketch")))
    # a prefix has the smallest hashes of its set, so most postings fall in that share of the ranges
    meetings = (keyed.select("text").mapInArrow(
        _postings(marks_of, percent, parts * 100 // max(1, 100 - percent)),
        "part int, n long, shingles binary, owners binary, places binary, n_groups long, groups binary")
        .groupBy("part").applyInArrow(_meetings, "meeting long, prefix_group long, place long"))
    # members of one group share its whole prefix: the group is a meeting of its own
    within = items.groupBy("prefix_group").count().where("count > 1").select(
        F.col("prefix_group").alias("meeting"), "prefix_group", F.lit(0).cast("long").alias("place"))
    # two items have nothing in common before the first shingle at which they meet
    shared = F.col("n") - F.col("place")
    met = compute_once(meetings.union(within).groupBy("meeting", "prefix_group").agg(F.min("place").alias("place"))
                       .join(items.select("prefix_group", "item", "n", "n_rare"), "prefix_group")
                       .select("meeting", "item", "n", "n_rare", shared.alias("most"), F.col("item").alias("component")))

    def can_link(a: str, b: str) -> Column:
        """Whether two items of a meeting can have enough shingles in common."""
        return (100 + percent) * F.least(f"{a}.most", f"{b}.most") >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))

    # what many copies were made from has the fewest shingles of its own, and links with most of them
    original = F.struct((F.col("n_rare") / F.col("n")).alias("x"), "item", "n", "most", "component")
    any_other = lambda i: F.struct(F.xxhash64("item", F.lit(i)).alias("x"), "item", "n", "most", "component")

    def to_pivots(placed: DataFrame, ranks: list[Column]) -> DataFrame:
        """Pairs of items with pivots of their meetings, in other components so far."""
        names = [f"p{i}" for i in range(len(ranks))]
        pivots = placed.groupBy("meeting").agg(*[F.min(rank).alias(name) for name, rank in zip(names, ranks, strict=True)])
        return (placed.alias("other").join(pivots.select("meeting", F.explode(F.array(*names)).alias("pivot")), "meeting")
                .where((F.col("other.component") != F.col("pivot.component")) & can_link("other", "pivot"))
                .select(F.least("pivot.item", "other.item").alias("a"), F.greatest("pivot.item", "other.item").alias("b")).distinct())

    def still_open(placed: DataFrame, links: DataFrame) -> DataFrame:
        """Meetings of several components, each item with its component."""
        placed = (placed.drop("component").join(connected_components(links).withColumnRenamed("node", "item"), "item", "left")
                  .withColumn("component", F.coalesce("component", "item")))
        # an item that meets the others late can link with smaller ones only
        smallest = placed.groupBy("meeting").agg(F.min("n").alias("smallest"))
        placed = (placed.join(smallest, "meeting").where((100 + percent) * F.col("most") >= percent * (F.col("n") + F.col("smallest")))
                  .drop("smallest"))
        mixed = placed.groupBy("meeting").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
        return compute_once(placed.join(mixed, "meeting", "left_semi"))

    compared: list[DataFrame] = []
    links = compute_once(_links(to_pivots(met, [original]), items, keyed, percent, compared))
    rest = still_open(met, links)
    links = compute_once(links.union(_links(to_pivots(rest, [any_other(i) for i in range(MORE_PIVOTS)]), items, keyed, percent, compared)))
    rest = still_open(rest, links)
    a, b = rest.alias("a"), rest.alias("b")
    across = (a.join(b, (F.col("a.meeting") == F.col("b.meeting")) & (F.col("a.item") < F.col("b.item"))
                     & (F.col("a.component") != F.col("b.component")) & can_link("a", "b"))
              .select(F.col("a.item").alias("a"), F.col("b.item").alias("b")).distinct())
    links = links.union(_links(across, items, keyed, percent, compared))
    whole = connected_components(links).withColumnRenamed("node", "item")
    members = compute_once(items.select("item", "doc_id").join(whole, "item", "left")
                           .withColumn("component", F.coalesce("component", "item")))
    named = members.join(members.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component")
    in_words = F.col("n_shingles") > 0
    return (rows.select("doc_id", "doc_key", "n_shingles", "item")
            .join(named.select("item", "component", "component_id"), "item", "left")
            .select("doc_id", "doc_key", "n_shingles", F.when(in_words, F.col("component")).alias("component"), F.coalesce(
                F.when(in_words, F.col("component_id")), F.col("doc_id")).alias("component_id")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document among those at least 75 per cent alike."""
    return similar_documents(documents(spark, folder))


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each component, with all its columns.

    It is the one with the smallest ``doc_id``; rows without one come last.
    Documents without words all stay.
    """
    placed = compute_once(_placed(docs, percent).where("component is not null").select("component", "doc_id", "doc_key"))
    first = placed.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key")).alias("first"))
    # most rows stay and share their key with no other, so only the rest is looked up
    marked = compute_once(placed.groupBy("component", "doc_key").count().join(first, "component")
                          .select(F.col("doc_key").alias("_key"), (F.col("doc_key") == F.col("first.doc_key")).alias("_stays"), "count")
                          .where("not _stays or count > 1").select("_key", "_stays"))
    several = marked.where("_stays").limit(1).count()
    if marked.count() <= KEYS_SENT_AT_ONCE:
        marked = F.broadcast(marked)
    found = docs.withColumn("_key", F.xxhash64(F.col("doc_id").cast("long"), "text")).join(marked, "_key", "left")
    kept = found.where("_stays is null")
    if several:
        kept = kept.union(found.where("_stays").dropDuplicates(["_key"]))
    return kept.select(*docs.columns)
