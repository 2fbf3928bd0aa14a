"""Finds phrases whose words belong together, by best-first growth of prefixes.

A phrase has two to four words and occurs at least ``MIN_COUNT`` times in a language. Cutting it in
two gives the score 2,000,000 * a / (l + r), where a, l and r count the phrase and its two
parts; the lowest-scoring cut decides. A phrase that mostly occurs inside a longer one is dropped.

Counts of prefixes bound what can still grow from them: a phrase that starts with two words
of count f scores at most 2,000,000 * f / (f1 + f), where f1 counts the first word, and the same
holds for its last two words. Pairs of words are the frontier. The best-bounded ones are expanded first,
in batches, to phrases of three and four words. A language is settled once its wanted number of
phrases survive at or above the bound of all pairs not expanded yet; ties are then complete too.

Texts are cut into pieces at sentence marks and line ends, and counted a buffer at a time. The
buffers' counts travel in ranges of hashes, without a row each, and each range is added up on its own.
Words are compared by 64-bit hashes. Which pairs to expand is sent to the tasks as a bitmap of
fixed size: where two pairs share a bit, more phrases are counted than needed, never fewer.

A-Z count as a-z. A missing language counts as ``und``; NULL and empty texts hold no words.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.word_hashes import BYTES, LOWER, mixed, powers
from sightline.llm.work import discard, read_table, stored

LONGEST = 4
MIN_COUNT = 30
#: Of a phrase's occurrences so many percent lie inside a longer phrase that replaces it.
MOSTLY = 80
WORDS = ("w1", "w2", "w3", "w4")
#: Bytes of text that a task counts at once.
BUFFER = 1 << 20
#: Bytes of text for each range in which counts are added up; few megabytes of counts come from them.
RANGE_BYTES = 3 << 20
#: Bits of the bitmaps of words and pairs (2 MB each).
BITS = 24
BREAK = re.compile(rb"[.,;:!?\n-\r]")
BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
GAPS = BREAKS | np.isin(np.arange(256), [32, 9])
SCALE = 2_000_000


def buffers(batches):
    """(lang, bytes) of the texts of one language, joined by line ends; long texts are cut at breaks."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass").translate(LOWER)
            start = 0
            while start < len(data):
                after = BREAK.search(data, start + BUFFER)
                piece = data[start:after.end() if after else len(data)]
                start += len(piece)
                held.setdefault(lang, []).append(piece)
                sizes[lang] = sizes.get(lang, 0) + len(piece) + 1
                if sizes[lang] >= BUFFER:
                    yield lang, b"\n".join(held.pop(lang))
                    del sizes[lang]
    for lang, pieces in held.items():
        yield lang, b"\n".join(pieces)


def words_in(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a buffer's words, their piece numbers, first bytes and ends."""
    codes = np.frombuffer(data, np.uint8)
    gap = np.concatenate(([True], GAPS[codes], [True]))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTES[codes] * powers("up", len(codes)), dtype=np.uint64)))
    hashes = mixed((sums[ends] - sums[starts]) * powers("down", len(codes) + 1)[starts])
    return hashes, np.cumsum(BREAKS[codes], dtype=np.int64)[starts], starts, ends


def joined(*hashes: np.ndarray) -> np.ndarray:
    """One hash for each sequence of words."""
    return reduce(lambda a, b: mixed(a * np.uint64(3) + b), hashes)


def bits(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - BITS)).astype(np.int64)


def counted(lang: str, words: list[np.ndarray], chosen: np.ndarray, width: int, ranges: int) -> pa.RecordBatch:
    """Distinct sequences of words among the chosen places, with their counts: a row for each range of their hashes.

    Each of the ``width`` columns lists one word of every sequence, 0 where a sequence has fewer.
    """
    words = [column[chosen] for column in words]
    keys, first, n = np.unique(joined(*words), return_index=True, return_counts=True)
    part = ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    ends = pa.array(np.append(starts, len(part)), pa.int32())
    columns = [column[first].view(np.int64) for column in words] + [np.zeros(len(keys), np.int64)] * (width - len(words))
    return pa.record_batch([pa.array(part[starts]), pa.array([lang] * len(starts), pa.string()), *(
        pa.ListArray.from_arrays(ends, pa.array(column)) for column in (*columns, n.astype(np.int32)))], ["part", "lang", *WORDS[:width], "a"])


def total(docs: DataFrame, rows, width: int) -> DataFrame:
    """Counts of what ``rows`` finds in the texts, summed over the corpus: all words, and phrases that are frequent enough."""
    least, names = MIN_COUNT, WORDS[:width]

    def add_up(table: pa.Table) -> pa.Table:
        *words, n = (np.concatenate([c.flatten().to_numpy() for c in table.column(name).chunks]) for name in (*names, "a"))
        langs = table.column("lang").combine_chunks().dictionary_encode()
        lang = np.repeat(langs.indices.to_numpy(), table.column("a").combine_chunks().value_lengths().to_numpy())
        _, first, place = np.unique(joined(lang.astype(np.uint64), *(column.view(np.uint64) for column in words)), return_index=True, return_inverse=True)
        sums = np.bincount(place, n).astype(np.int64)
        kept = (sums >= least) | (words[1][first] == 0)
        first, sums = first[kept], sums[kept]
        return pa.table([langs.dictionary.take(pa.array(lang[first])), *(
            pa.array(column[first], mask=column[first] == 0) for column in words), pa.array(sums)], ["lang", *names, "a"])

    lists, longs = (", ".join(f"{w} {kind}" for w in names) for kind in ("array<long>", "long"))
    return (docs.mapInArrow(rows, f"part long, lang string, {lists}, a array<int>")
            .groupBy("part").applyInArrow(add_up, f"lang string, {longs}, a long"))


def ranges_for(docs: DataFrame) -> int:
    """Number of ranges in which the counts of these texts are added up."""
    return 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES


def words_and_pairs(docs: DataFrame, ranges: int) -> DataFrame:
    """Counts of all words, and of pairs of neighbours that are frequent enough."""

    def rows(batches):
        for lang, data in buffers(batches):
            hashes, piece, *_ = words_in(data)
            yield counted(lang, [hashes], np.ones(len(hashes), bool), 2, ranges)
            yield counted(lang, [hashes[:-1], hashes[1:]], piece[1:] == piece[:-1], 2, ranges)

    return total(docs, rows, 2).select("lang", "w1", "w2", *[F.lit(None).cast("long").alias(w) for w in WORDS[2:]], "a")


def bitmap(pairs: DataFrame) -> np.ndarray:
    """Which bits the pairs (lang apart) have; at most 2**BITS / 64 numbers reach the driver."""

    def rows(batches):
        for batch in batches:
            at = bits(joined(*(batch.column(w).to_numpy().view(np.uint64) for w in WORDS[:2])))
            yield pa.record_batch([pa.array(at >> 6), pa.array(np.left_shift(np.uint64(1), (at & 63).astype(np.uint64)).view(np.int64))], ["part", "bit"])

    parts = pairs.select(*WORDS[:2]).mapInArrow(rows, "part long, bit long").groupBy("part").agg(F.bit_or("bit").alias("set")).toArrow()
    found = np.zeros(1 << BITS - 6, np.int64)
    found[parts.column("part").to_numpy()] = parts.column("set").to_numpy()
    return np.unpackbits(found.view(np.uint8), bitorder="little")


def longer_phrases(docs: DataFrame, frequent: np.ndarray, expanded: np.ndarray, ranges: int) -> DataFrame:
    """Counts of phrases of three and four words of frequent pairs, at least one of them expanded."""
    frequent, expanded = np.packbits(frequent), np.packbits(expanded)

    def rows(batches):
        is_frequent, is_expanded = (np.unpackbits(marks).astype(bool) for marks in (frequent, expanded))
        for lang, data in buffers(batches):
            hashes, piece, *_ = words_in(data)
            if len(hashes) < 3:
                continue
            pair = bits(joined(hashes[:-1], hashes[1:]))
            whole = (piece[1:] == piece[:-1]) & is_frequent[pair]
            some = is_expanded[pair]
            for size in range(3, LONGEST + 1):
                whole = whole[:-1] & whole[1:] if size == 3 else whole[:-1] & whole_pairs[size - 2:]
                some = some[:-1] | some[1:] if size == 3 else some[:-1] | some_pairs[size - 2:]
                if size == 3:
                    whole_pairs, some_pairs = (piece[1:] == piece[:-1]) & is_frequent[pair], is_expanded[pair]
                yield counted(lang, [hashes[k:len(hashes) - size + 1 + k] for k in range(size)], whole & some, LONGEST, ranges)

    return total(docs, rows, LONGEST)


def bound(f: Column, rarer: Column) -> Column:
    """Highest score of phrases that begin or end with a pair of count ``f``; ``rarer`` counts its rarer word."""
    return SCALE * f / (rarer + f)


def part(first: int, last: int) -> list[Column]:
    """The words from ``first`` to ``last`` (from 0, exclusive) in the columns of a phrase of its own."""
    return [F.col(WORDS[i]) if i < last else F.lit(None).cast("long") for i in range(first, last)] + [
        F.lit(None).cast("long")] * (LONGEST - last + first)


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with the l, r and score of their lowest-scoring cut.

    Phrases with a part that was not counted are left out: they score below every pair expanded.
    """
    cuts = reduce(DataFrame.union, [
        phrases.where(F.col(WORDS[size - 1]).isNotNull() & (F.col(WORDS[size]).isNull() if size < LONGEST else F.lit(True)))
        .select("lang", *WORDS, "a", F.lit(size).alias("size"), F.lit(k).alias("k"), F.explode(F.array(
            F.struct(F.lit(0).alias("side"), F.array(*part(0, k)).alias("words")),
            F.struct(F.lit(1).alias("side"), F.array(*part(k, size)).alias("words")))).alias("part"))
        for size in range(2, LONGEST + 1) for k in range(1, size)])
    known = counts.select(F.col("lang").alias("_lang"), F.array(*WORDS).alias("_words"), F.col("a").alias("f"))
    sides = (cuts.join(known, (F.col("lang") == F.col("_lang")) & (F.col("part.words") == F.col("_words")))
             .groupBy("lang", *WORDS, "a", "size", "k")
             .agg(F.max(F.when(F.col("part.side") == 0, F.col("f"))).alias("l"), F.max(F.when(F.col("part.side") == 1, F.col("f"))).alias("r"))
             .where("l is not null and r is not null"))
    exact = (F.col("a").cast("decimal(28,0)") * SCALE - F.pmod(F.col("a").cast("decimal(28,0)") * SCALE, F.col("l") + F.col("r"))) / (F.col("l") + F.col("r"))
    return (sides.withColumn("score", F.round(exact).cast("long"))
            .groupBy("lang", *WORDS, "a", "size").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.count("*").alias("cuts"))
            .where("cuts = size - 1").select("lang", *WORDS, "a", "cut.l", "cut.r", "cut.score"))


def within_longer(phrases: DataFrame) -> DataFrame:
    """For each phrase inside a longer one the greatest count of those (``longer``)."""
    inner = reduce(DataFrame.union, [
        phrases.where(F.col(WORDS[size - 1]).isNotNull() & (F.col(WORDS[size]).isNull() if size < LONGEST else F.lit(True)))
        .select("lang", *[column.alias(w) for column, w in zip(part(first, first + n), WORDS)], "a")
        for size in range(3, LONGEST + 1) for n in range(2, size) for first in range(size - n + 1)])
    return inner.groupBy("lang", *WORDS).agg(F.max("a").alias("longer"))


def same_words(a: str, b: str, others=()) -> Column:
    return reduce(lambda x, y: x & y, [F.col(f"{a}.{w}").eqNullSafe(F.col(f"{b}.{w}")) for w in ("lang", *WORDS, *others)])


def survivors(docs: DataFrame, wanted: int) -> tuple[DataFrame, DataFrame]:
    """Phrases that hold each language's ``wanted`` best and their ties, and the counts of words.

    Each batch expands four times as many pairs as the one before, until every language is settled.
    """
    ranges = ranges_for(docs)
    counts = stored(words_and_pairs(docs, ranges), "word-pairs")
    words = stored(counts.where("w2 is null").select("lang", "w1", "a"), "words")
    left, right = (words.where(F.col("a") >= MIN_COUNT).select(F.col("lang"), F.col("w1").alias(w), F.col("a").alias(f"f{w}")) for w in WORDS[:2])
    pairs = stored(counts.where("w2 is not null").join(left, ["lang", "w1"]).join(right, ["lang", "w2"])
                   .withColumn("bound", bound(F.col("a"), F.least("fw1", "fw2"))).select("lang", *WORDS, "a", "bound"), "pairs")
    discard(counts)
    frequent = bitmap(pairs)
    batch = 4 * wanted
    while True:
        best_first = Window.partitionBy("lang").orderBy(F.col("bound").desc())
        # The bound of the best pair left out; 0 where all are expanded.
        floors = stored(pairs.select("lang", "bound").withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= batch + 1)
                        .groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("place") == batch + 1, F.col("bound"))), F.lit(0.0)).alias("floor")), "floors")
        expanded = bitmap(pairs.join(floors, "lang").where("bound >= floor"))
        longer = stored(longer_phrases(docs, frequent, expanded, ranges), "longer-phrases")
        phrases = pairs.drop("bound").union(longer)
        known = phrases.union(words.where(F.col("a") >= MIN_COUNT).select("lang", "w1", *[F.lit(None).cast("long")] * 3, "a"))
        found = scored(phrases, known).join(floors, "lang").where("score >= floor").alias("p")
        inside = within_longer(longer).alias("q")
        kept = stored(found.join(inside, same_words("p", "q"), "left")
                      .where("longer is null or 100 * cast(longer as decimal(20,0)) < " f"{MOSTLY} * cast(a as decimal(20,0))")
                      .select("p.lang", *[f"p.{w}" for w in WORDS], "a", "l", "r", "score"), "phrases")
        open_ = floors.where("floor > 0").join(kept.groupBy("lang").count(), "lang", "left").where(F.coalesce("count", F.lit(0)) < wanted)
        settled = open_.isEmpty()
        discard(longer, floors)
        if settled:
            discard(pairs)
            return kept, words
        discard(kept)
        batch *= 4


def spellings(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """lang, w and ``word`` of the words of ``phrases``."""
    needed = stored(phrases.select("lang", F.explode(F.array(*WORDS)).alias("w")).where("w is not null").distinct(), "needed-words")
    marks = bitmap(needed.select(F.col("w").alias("w1"), F.lit(0).cast("long").alias("w2")))
    packed = np.packbits(marks)

    def rows(batches):
        wanted, sent = np.unpackbits(packed).astype(bool), {}
        for lang, data in buffers(batches):
            hashes, _, starts, ends = words_in(data)
            distinct, first = np.unique(hashes, return_index=True)
            new = wanted[bits(joined(distinct, np.zeros(len(distinct), np.uint64)))] & ~np.isin(distinct, sent.get(lang, distinct[:0]))
            sent[lang] = np.append(sent.get(lang, distinct[:0]), distinct[new])
            texts = [data[starts[i]:ends[i]].decode("utf-8", "replace") for i in first[new]]
            yield pa.record_batch([pa.array([lang] * len(texts), pa.string()), pa.array(distinct[new].view(np.int64)), pa.array(texts, pa.string())],
                                  ["lang", "w", "word"])

    return docs.mapInArrow(rows, "lang string, w long, word string").join(needed, ["lang", "w"], "left_semi").groupBy("lang", "w").agg(F.min("word").alias("word"))


def collocations(docs: DataFrame, wanted: int = 2000) -> DataFrame:
    """Each language's ``wanted`` best phrases: lang, rank, phrase, a, l, r, n (words of the language), score."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    kept, words = survivors(docs, wanted)
    by_score = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc())
    # Ties for the last places go on until their words decide.
    best = stored(kept.withColumn("rank", F.rank().over(by_score)).where(F.col("rank") <= wanted).drop("rank"), "best-phrases")
    named = best
    texts = stored(spellings(docs, best), "spellings")
    for w in WORDS:
        named = named.join(texts.select("lang", F.col("w").alias(w), F.col("word").alias(f"{w}_text")), ["lang", w], "left")
    named = named.withColumn("phrase", F.concat_ws(" ", *[f"{w}_text" for w in WORDS]))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)
            .join(words.groupBy("lang").agg(F.sum("a").alias("n")), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language in the stored documents whose words belong together most."""
    return collocations(read_table(spark, root, "documents"))
