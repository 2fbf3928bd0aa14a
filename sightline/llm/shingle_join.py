"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join treats sets by their size. A small set is linked with another one only if
both hold a common subset that lacks a few elements at most, so all such subsets are
enumerated. For a large set they would be too many: it is found through an inverted index
of elements. Two similar sets share one of their first elements in any order that is the same
for all sets, so each set is posted under so many of its rarest elements only (at 80 % a fifth
of them and one more), and scanning the lists gives the candidates. Passages that very many
documents hold are common, so they hardly ever bring documents together. The boundary between
small and large sets is where enumeration starts to cost more than posting.

How common elements are is estimated in a table of fixed size. Its errors make lists longer or
shorter, but no order of elements loses a link.

In a large corpus some of a set's rarest elements are still common, and lists of those would bring
together documents that have nothing else in common. So each set is posted under some more elements
than needed: similar sets then meet on several lists, and each set may leave some of the longest
ones, fewer than half of those on which it meets any similar set.

Equal sets are one class from the start, and one document of each class is posted. Two sets on
a short list are candidates if their sizes and their parity fields allow it. Such a field tells
for each of its slots whether an odd number of elements falls there; two sets differ in at least
as many elements as their fields do in slots, so no similar pair is turned away. A long list is
not taken apart into pairs: it connects all sets that do not leave it.

Sets that are connected form a cluster. It is split by size, as sets of very different sizes are
never similar, and all sets that are left together are compared exactly. A cluster of any size
is compared in pairs of bounded parts, by products of incidence matrices inside a task; only the
resulting components leave it, never the pairs. So no link is missed.

NULL and empty texts have no shingles and are linked with nothing. Rows without a doc_id
are left out of the result. Rows that share a doc_id are compared like other documents.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.components import components
from sightline.llm.word_hashes import mixed, shingles, word_hashes
from sightline.llm.work import broadcast_if_small, discard, free_shuffle_files, read_table, stored

#: Checking a candidate of a posting list costs as much as so many postings.
CHECK_COST = 8
#: Sets that a task compares at once, and elements that it holds in a matrix at once.
PART, COLUMNS = 1500, 8192
#: Bits of an element that choose its place in the table of common elements.
COMMON_BITS = 22
#: Pieces in which that table is added up.
PIECES = 256
#: Up to so many ids, 8 bytes each, are broadcast.
BROADCAST_IDS = 4_000_000
#: Postings that a task scans at once, on average.
SCANNED = 500_000
#: Sets on the longest posting list whose pairs are looked at one by one.
SHORT_LIST = 16


def postings(size: int, percent: int) -> int:
    """How many elements of a set of ``size`` are posted: no similar set lacks all of them."""
    return size + size * -percent // 100 + 1


def spare(size, percent: int):
    """How many lists a set of ``size`` could leave if all similar sets had its size.

    Twice as many elements are posted on top of ``postings``, so similar sets share one list more than that.
    """
    needed = postings(size, percent)
    return np.minimum(needed // 4 + 1, (size - needed) // 2)


@lru_cache
def boundary(percent: int) -> int:
    """Largest set size for which enumerating subsets is the cheaper way."""
    size = 1
    while True:
        size += 1
        lacking = size * (100 - percent) // 100
        if sum(comb(size, k) for k in range(lacking + 1)) > CHECK_COST * postings(size, percent):
            return size - 1


def place(elements: np.ndarray) -> np.ndarray:
    """Where elements stand in the table of common elements."""
    return (elements >> np.uint64(64 - COMMON_BITS)).astype(np.int64)


def common_elements(docs: DataFrame, width: int) -> np.ndarray:
    """Table that tells at its ``place`` how common an element is, on a logarithmic scale.

    Each task counts its elements by place, up to 255 of them, and the tasks' counts are added up
    in pieces. 2**COMMON_BITS bytes reach the driver.
    """

    def rows(batches):
        counts = np.zeros(1 << COMMON_BITS, np.int64)
        for batch in batches:
            sets = [shingles(word_hashes(text), width) for text in batch.column("text").to_pylist()]
            np.add.at(counts, place(np.concatenate(sets)), 1)
        if counts.any():
            pieces = np.minimum(counts, 255).astype(np.uint8).reshape(PIECES, -1)
            yield pa.record_batch([pa.array(range(PIECES), pa.int32()), pa.array([piece.tobytes() for piece in pieces])], ["piece", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_py(), np.uint8).astype(np.int64) for counts in table.column("counts"))
        levels = np.round(8 * np.log2(1 + total)).astype(np.uint8)
        return pa.table({"piece": table.column("piece")[:1], "levels": pa.array([levels.tobytes()])})

    found = (docs.select("text").mapInArrow(rows, "piece int, counts binary")
             .groupBy("piece").applyInArrow(add_up, "piece int, levels binary").toArrow())
    table = np.zeros((PIECES, (1 << COMMON_BITS) // PIECES), np.uint8)
    for piece, levels in zip(found.column("piece").to_pylist(), found.column("levels").to_pylist()):
        table[piece] = np.frombuffer(levels, np.uint8)
    return table.ravel()


def signatures(elements: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Names of the posting lists that a set is on: odd for a common subset, even for a single element."""
    size, small = len(elements), boundary(percent)
    found = []
    if size <= small:
        whole = elements.sum(dtype=np.uint64)
        for lacking in range(size * (100 - percent) // 100 + 1):
            gone = np.array([sum(int(x) for x in some) % 2**64 for some in combinations(elements, lacking)], np.uint64)
            found.append(mixed(mixed(whole - gone) + np.uint64(size - lacking)) | np.uint64(1))
    if size * 100 // percent > small:
        rarest_first = np.lexsort((elements, common[place(elements)]))
        posted = postings(size, percent) + 2 * spare(size, percent)
        found.append(mixed(elements[rarest_first[:posted]]) & ~np.uint64(1))
    return np.concatenate(found)


def parity(elements: np.ndarray) -> np.ndarray:
    """A bit for each slot: whether an odd number of elements falls there. Larger sets have more slots."""
    slots = 1 << max(6, (len(elements) - 1).bit_length())
    return np.packbits(np.bincount((mixed(elements) % np.uint64(slots)).astype(np.int64), minlength=slots) & 1)


def least_difference(a: bytes, b: bytes) -> int:
    """Number of elements by which two sets differ at least, from their parity fields."""
    a, b = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def sketch(docs: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, key (one for each distinct set), lists (names of posting lists) and parity."""

    def rows(batches):
        for batch in batches:
            sizes, keys, lists, fields = [], [], [], []
            for text in batch.column("text").to_pylist():
                elements = shingles(word_hashes(text), width)
                sizes.append(len(elements))
                sums = (elements.sum(dtype=np.uint64), mixed(elements).sum(dtype=np.uint64))
                keys.append(np.array(sums, np.uint64).tobytes())
                lists.append(signatures(elements, percent, common).view(np.int64) if len(elements) else elements.view(np.int64))
                fields.append(parity(elements).tobytes())
            ends = np.cumsum([0, *map(len, lists)])
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(lists))),
                                   pa.array(fields, pa.binary())],
                                  ["doc_id", "n_shingles", "key", "lists", "parity"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_shingles long, key binary, lists array<long>, parity binary")


def sets_of(docs: DataFrame, width: int) -> DataFrame:
    """doc_id and ``elements``, the array of its shingle hashes."""

    def rows(batches):
        for batch in batches:
            sets = [shingles(word_hashes(text), width).view(np.int64) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, sets)])
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.concatenate(sets)))], ["doc_id", "elements"])

    return docs.mapInArrow(rows, "doc_id long, elements array<long>")


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix that tells which of several sets are similar enough."""
    sizes = np.array([len(elements) for elements in sets])
    values, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often > 1
    column, row = (np.cumsum(shared) - 1)[column], np.where(shared[column], np.repeat(np.arange(len(sets)), sizes), -1)
    column, row = column[row >= 0], row[row >= 0]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        some = slice(*np.searchsorted(column, (start, start + COLUMNS)))
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[row[some], column[some] - start] = 1
        common += held @ held.T
    return (100 + percent) * common.astype(np.float64) >= percent * (sizes[:, None] + sizes[None, :])


def smallest_reached(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the smallest row that links lead to."""
    links, reached = links | np.eye(len(links), dtype=bool), np.arange(len(links))
    while True:
        after = np.where(links, reached[None, :], len(links)).min(axis=1)
        if (after == reached).all():
            return reached
        reached = after


def split_by_size(clusters: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``clusters`` dealt into smaller ones that still hold all similar pairs together.

    Similar sets lie in the same band of sizes or in neighbouring ones, so a cluster's bands are
    joined two by two. Sets left alone have nothing to be compared with.
    """
    band = F.floor(F.log(F.col("size")) / F.lit((1 + 1e-9) * log(100 / percent)))
    dealt = stored(clusters.join(sizes, "node").select("node", F.explode(F.array(band, band - 1)).alias("band"), "component")
                   .select("node", F.xxhash64("component", "band").alias("component")), "bands")
    shared = dealt.groupBy("component").agg(F.count("*").alias("n")).where("n > 1").select("component")
    found = stored(dealt.join(shared, "component", "left_semi").select("node", "component"), "clusters")
    discard(dealt)
    return found


def links_within(clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect just the sets of each cluster that similarity connects.

    Clusters of up to ``PART`` sets are compared several to a task; larger ones are dealt
    into parts, and each pair of parts is a task of its own.
    """
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n"))
    tasks = F.ceil(F.sum(F.when(F.col("n") <= PART, F.col("n")).otherwise(0)) / PART)
    buckets = int(sizes.agg(tasks).first()[0] or 1)
    parts = F.ceil(F.col("n") / PART).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    dealt = (clusters.join(sizes, "component").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .where((parts <= 2) & (F.col("other") == 0) | (parts > 2) & (F.col("other") != F.col("own")))
             .select(F.when(parts == 1, F.pmod(F.xxhash64("component"), F.lit(buckets))).otherwise(F.col("component")).alias("task"),
                     (parts > 1).alias("large"), F.when(parts > 2, F.least("own", "other")).otherwise(0).alias("low"),
                     F.when(parts > 2, F.greatest("own", "other")).otherwise(0).alias("high"), "component", "node"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("node", "ascending")])
        nodes, found = table.column("node").to_numpy(), []
        component = table.column("component").to_numpy()
        elements = table.column("elements").combine_chunks()
        ends, values = elements.offsets.to_numpy(), elements.values.to_numpy()
        edges = np.flatnonzero(np.concatenate(([True], component[1:] != component[:-1], [True])))
        for first, until in zip(edges, edges[1:]):
            sets = [values[ends[i]:ends[i + 1]] for i in range(first, until)]
            found.append(nodes[first:until][smallest_reached(similar(sets, percent))])
        low = np.concatenate(found)
        return pa.table({"a": nodes[low != nodes], "b": low[low != nodes]})

    dealt = broadcast_if_small(stored(dealt, "dealt"), BROADCAST_IDS // 4)
    return (dealt.join(sets, F.col("node") == F.col("doc_id")).select("task", "large", "low", "high", "component", "node", "elements")
            .groupBy("task", "large", "low", "high").applyInArrow(compare, "a long, b long"))


class Postings:
    """Distinct (list, doc, size) in order, with each one's place on its list and the first posting and length of the list."""

    def __init__(self, lists: np.ndarray, docs: np.ndarray, sizes: np.ndarray):
        order = np.lexsort((sizes, docs, lists))
        lists, docs, sizes = lists[order], docs[order], sizes[order]
        fresh = np.ones(len(lists), bool)
        fresh[1:] = (lists[1:] != lists[:-1]) | (docs[1:] != docs[:-1]) | (sizes[1:] != sizes[:-1])
        self.lists, self.docs, self.sizes = lists[fresh], docs[fresh], sizes[fresh]
        starts = np.flatnonzero(np.diff(self.lists, prepend=~self.lists[:1]))
        lengths = np.diff(np.append(starts, len(self.lists)))
        self.first, self.length = np.repeat(starts, lengths), np.repeat(lengths, lengths)
        self.place = np.arange(len(self.lists)) - self.first


def candidates(posted: Postings, percent: int) -> pa.Table:
    """Distinct pairs (a, b) of sets on a short list, with their sizes."""
    low, high = [], []
    for step in range(1, SHORT_LIST):
        at = np.flatnonzero((posted.length <= SHORT_LIST) & (posted.place >= step))
        sizes = np.sort(np.stack((posted.sizes[at], posted.sizes[at - step])), axis=0)
        at = at[sizes[0] * 100 >= sizes[1] * percent]
        low.append(at - step)
        high.append(at)
    low, high = (np.concatenate([np.zeros(0, np.int64), *some]) for some in (low, high))
    other = posted.docs[low] != posted.docs[high]
    found = pa.table({"a": posted.docs[low], "size_a": posted.sizes[low], "b": posted.docs[high], "size_b": posted.sizes[high]})
    return found.filter(pa.array(other)).group_by(found.column_names).aggregate([])


def scan_lists(sketches: DataFrame, percent: int) -> DataFrame:
    """The ``candidates`` of all short posting lists, and the sets ``a`` on each long ``list``.

    Such a set comes with the number of long lists that it may leave. Every batch of documents
    first scans its own lists. It sends on few documents of a long one, just enough to show that
    it is long, and spreads the others over all tasks, so a list that very many documents share
    burdens no task. Lists travel in ranges, without a row each.
    """
    ranges = 1 + (sketches.agg(F.sum(F.size("lists"))).first()[0] or 0) // SCANNED

    def send(batches):
        for batch in batches:
            of_each = batch.column("lists").value_lengths().to_numpy()
            own = Postings(batch.column("lists").flatten().to_numpy(), np.repeat(batch.column("doc_id").to_numpy(), of_each),
                           np.repeat(batch.column("n_shingles").to_numpy(), of_each))
            # A negative size marks a set whose list is known to be long.
            known = own.place > SHORT_LIST
            part = ((np.where(known, mixed(own.docs.view(np.uint64)).view(np.int64), own.lists) >> 32) + 2**31) * ranges >> 32
            order = np.argsort(part, kind="stable")
            part, sizes = part[order], np.where(known, -own.sizes, own.sizes)[order]
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            ends = pa.array(np.append(starts, len(part)), pa.int32())
            yield pa.record_batch([pa.array(part[starts], pa.int64()), *(
                pa.ListArray.from_arrays(ends, pa.array(values)) for values in (own.lists[order], own.docs[order], sizes.astype(np.int32)))],
                ["part", "lists", "docs", "sizes"])

    def scan(table: pa.Table) -> pa.Table:
        lists, docs, sizes = (np.concatenate([c.flatten().to_numpy() for c in table.column(name).chunks]).astype(np.int64)
                              for name in ("lists", "docs", "sizes"))
        known = sizes < 0
        posted = Postings(lists[~known], docs[~known], sizes[~known])
        long = posted.length > SHORT_LIST
        lists, docs, sizes = (np.concatenate(both) for both in (
            (lists[known], posted.lists[long]), (docs[known], posted.docs[long]), (-sizes[known], posted.sizes[long])))
        # A similar set may be smaller, and then shares fewer lists.
        leaves = spare(-(-sizes * percent // 100), percent)
        pairs = candidates(posted, percent)
        none = {name: pa.nulls(len(pairs), pa.int64()) for name in ("list", "leaves")}
        on_long = pa.table({"a": docs, "size_a": sizes, "b": pa.nulls(len(docs), pa.int64()), "size_b": pa.nulls(len(docs), pa.int64()),
                            "list": lists, "leaves": leaves})
        return pa.concat_tables([pa.table({**{name: pairs.column(name) for name in pairs.column_names}, **none}), on_long])

    return (sketches.select("doc_id", "n_shingles", "lists")
            .mapInArrow(send, "part long, lists array<long>, docs array<long>, sizes array<int>")
            .groupBy("part").applyInArrow(scan, "a long, size_a long, b long, size_b long, list long, leaves long"))


def kept_long_lists(met: DataFrame) -> DataFrame:
    """(a, list) for the sets on long lists, without the longest ones of each set that it may leave.

    Of the lists on which two similar sets meet, each leaves fewer than half. Lists of common subsets are never left.
    """
    on_long = met.where("list is not null").select("a", "size_a", "list", "leaves")
    lengths = on_long.groupBy("list").agg(F.count("*").alias("length"))
    subset = F.col("list").bitwiseAND(F.lit(1))
    longest_first = Window.partitionBy("a", "size_a").orderBy(subset, F.desc("length"), "list")
    return (on_long.join(lengths, "list").withColumn("rank", F.row_number().over(longest_first))
            .where((subset == 1) | (F.col("rank") > F.col("leaves"))).select("a", "list"))


def connected(met: DataFrame, kept: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Candidates (a, b) of short lists that parity fields allow, and links that connect the sets kept on each long list."""

    def allowed(batches):
        for batch in batches:
            sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            apart = np.array([least_difference(a, b) for a, b in zip(
                batch.column("field_a").to_pylist(), batch.column("field_b").to_pylist())], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(apart * (100 + percent) <= sizes * (100 - percent)))

    fields = sketches.select("doc_id", "n_shingles", "parity")
    return kept.join(kept.groupBy("list").agg(F.min("a").alias("b")), "list").select("a", "b").union(
        met.where("list is null").select("a", "size_a", "b", "size_b").distinct()
        .join(fields.toDF("a", "size_a", "field_a"), ["a", "size_a"]).join(fields.toDF("b", "size_b", "field_b"), ["b", "size_b"])
        .mapInArrow(allowed, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links reach."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    sketches = stored(sketch(docs, width, percent, common_elements(docs, width)), "sketches")
    # Stored, so that the join can split the copies of a text that very many documents hold.
    classes = stored(sketches.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first")), "classes")
    sized = stored(sketches.select("key", "doc_id", "n_shingles").join(classes, "key", "left")
                   .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "sized")
    one_of_equal = broadcast_if_small(classes.select(F.col("first").alias("doc_id")), BROADCAST_IDS)
    posted = sketches.where("n_shingles > 0").join(one_of_equal, "doc_id", "left_semi")
    met = stored(scan_lists(posted, percent), "met")
    kept = stored(kept_long_lists(met), "long-lists")
    clusters = split_by_size(components(connected(met, kept, posted, percent)), sized.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size")).distinct(), percent)
    discard(met, kept, sketches, classes)
    free_shuffle_files(docs.sparkSession)
    # The short list of ids saves shuffling the texts.
    compared = stored(clusters.select(F.col("node").alias("doc_id")).distinct(), "compared")
    sets = stored(sets_of(docs.join(broadcast_if_small(compared, BROADCAST_IDS), "doc_id", "left_semi"), width), "sets")
    free_shuffle_files(docs.sparkSession)
    links = stored(links_within(clusters, sets, percent), "similar")
    discard(sets, compared, clusters)
    free_shuffle_files(docs.sparkSession)
    found = stored(components(links), "components")
    discard(links)
    return sized.join(found, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))


def one_of_each(docs: DataFrame, **how) -> DataFrame:
    """``docs`` without the documents that a near duplicate with a smaller doc_id stands for.

    Of rows with equal doc_id and text a single one stays.
    """
    copies = stored(near_duplicates(docs, **how).where("doc_id != component_id").select(F.col("doc_id").alias("_copy")), "copies")
    left = docs.join(copies, docs["doc_id"] == F.col("_copy"), "left_anti")
    # Only texts of ids that occur several times are shuffled.
    several = stored(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("doc_id is not null and n > 1")
                     .select(F.col("doc_id").alias("_several")), "several")
    if several.isEmpty():
        return left
    listed = F.col("doc_id") == F.col("_several")
    return left.join(several, listed, "left_anti").union(
        left.join(several, listed, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every stored document."""
    return near_duplicates(read_table(spark, root, "documents"))
