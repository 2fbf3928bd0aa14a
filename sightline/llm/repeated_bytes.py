"""Removal of byte strings that occur more than once, by prefix-free parsing.

A rolling hash runs over each text. In every string of ``length`` bytes the smallest hash
triggers; neighbouring strings with the same trigger form a phrase, which holds all their
bytes. So each string of the corpus starts in exactly one phrase, and equal strings start in
phrases with the same trigger. Repetitive text repeats its phrases, so the dictionary of
distinct phrases is much smaller than the text, and only phrases whose trigger occurs
twice enter it.

* A phrase that occurs twice repeats as a whole.
* The suffixes of the other phrases, and of all phrases with the same trigger, are sorted by
  prefix doubling. Suffixes of the dictionary with equal ranks at ``length`` bytes are
  repeated strings. Phrases reach ``length`` bytes beyond their last start, so a suffix never
  has to be told apart by the phrases that follow it.
* A line that very many texts hold between different neighbours gives as many phrases with
  one trigger. They are too many for one sort, so their strings are counted by hash instead.

The parse, which says where each phrase occurs, then carries the results back to the texts.
All bytes that a repeated string covers are removed, the first occurrence included.

NULL and empty texts have no bytes. Rows without a doc_id are left out. doc_id must tell
rows apart; a row that is there twice counts as two equal texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.word_hashes import BYTES, mixed, powers
from sightline.llm.work import discard, read_table, stored

#: Bytes under the rolling hash.
TRIGGER = 48
#: Texts are parsed in pieces of so many string starts, so that places fit into 24 bits.
PIECE = 1 << 23
#: About so many bytes of phrases are sorted at once. Triggers with more are counted by string.
SORTED_BYTES = 4 << 20


def phrases(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Trigger, content hash, first string start and number of starts of a text's phrases."""
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTES[data] * powers("up", len(data)), dtype=np.uint64)))
    down = powers("down", len(data) + 1)
    rolling = (sums[TRIGGER:] - sums[:-TRIGGER]) * down[: len(sums) - TRIGGER]
    place = np.uint64((1 << 24) - 1)
    ranked = rolling & ~place | np.arange(len(rolling), dtype=np.uint64)
    # Minimum over each run of ``span`` values: the best of one block's end and the next one's start.
    span = length - TRIGGER + 1
    table = np.concatenate((ranked, np.full(-len(ranked) % span, 2**64 - 1, np.uint64))).reshape(-1, span)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    back = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(back[: len(ranked) - span + 1], ahead[span - 1 : len(ranked)]) & place).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    starts = np.diff(np.append(first, len(at)))
    until = first + starts - 1 + length
    content = mixed((sums[until] - sums[first]) * down[first] + starts.astype(np.uint64))
    return rolling[at[first]], content, first, starts


def parsed(text: bytes, length: int):
    """``phrases`` of a text of any length."""
    data = np.frombuffer(text, np.uint8)
    parts = [(start, phrases(data[start : start + PIECE + length - 1], length)) for start in range(0, max(len(data), 1), PIECE)]
    return tuple(np.concatenate([part[i] + (start if i == 2 else part[i].dtype.type(0)) for start, part in parts]) for i in range(4))


def triggers(docs: DataFrame, length: int) -> DataFrame:
    """trigger and n, its occurrences in a batch of texts."""

    def rows(batches):
        for batch in batches:
            found = [parsed(text, length)[0] for text in batch.column("text").to_pylist()]
            keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], ["trigger", "n"])

    return docs.select("text").mapInArrow(rows, "trigger long, n long")


def parse(docs: DataFrame, length: int) -> DataFrame:
    """One row per phrase occurrence: doc_id, first, starts, trigger, phrase."""

    def rows(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                some = batch.slice(begin, 1000)
                found = [parsed(text, length) for text in some.column("text").to_pylist()]
                trigger, phrase, first, starts = (np.concatenate(part) for part in zip(*found))
                ids = np.repeat(some.column("doc_id").to_numpy(), [len(part[0]) for part in found])
                yield pa.record_batch([pa.array(ids), pa.array(first.astype(np.int32)), pa.array(starts.astype(np.int32)),
                                       pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64))],
                                      ["doc_id", "first", "starts", "trigger", "phrase"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, first int, starts int, trigger long, phrase long")


def suffix_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """Rank of each suffix by its first ``length`` bytes, 0 if no other suffix has the same ones.

    Each round sorts pairs of ranks and so doubles the number of bytes compared. A suffix
    that is alone at some length stays alone, so only the others enter the next round.
    Suffixes shorter than ``length`` have the rank 0.
    """
    count = max(len(text) - 7, 0)
    keys = np.zeros(count, np.uint64)
    for k in range(8):
        keys = keys << np.uint64(8) | text[k : k + count]
    open_, known = np.arange(count), 8
    ranks = np.zeros(len(text), np.uint64)
    while len(keys):
        order = np.argsort(keys)
        ordered = keys[order]
        fresh = np.concatenate(([True], ordered[1:] != ordered[:-1], [True]))
        shared = ~(fresh[:-1] & fresh[1:])
        open_ = open_[order[shared]]
        ranks[open_] = np.cumsum(fresh[:-1], dtype=np.uint64)[shared]
        if known == length:
            return ranks
        step = min(known, length - known)
        # In order of place, so that memory is read in order; a suffix whose later part is alone is alone.
        before = open_ = np.sort(open_)
        later = np.where(open_ + step < len(text), ranks[np.minimum(open_ + step, len(text) - 1)], 0)
        open_ = open_[later > 0]
        keys = ranks[open_] << np.uint64(32) | later[later > 0]
        ranks[before] = 0
        known += step
    return ranks


def repeated_starts(dictionary: DataFrame, length: int) -> DataFrame:
    """phrase and ``runs`` (first, starts), the runs of its string starts that repeat.

    ``dictionary`` has trigger, phrase, single and bytes. Only single phrases are reported.
    """

    def runs(table: pa.Table) -> pa.RecordBatch:
        content = table.column("bytes").to_pylist()
        text = np.frombuffer(b"".join(content), np.uint8)
        sizes = np.array([len(x) for x in content])
        ends = np.cumsum(sizes)
        ranks = suffix_ranks(text, length)
        again = ranks > 0
        beyond = np.zeros(len(text) + 1, np.int64)  # starts of strings that would cross into the next phrase
        beyond[ends - length + 1] += 1
        beyond[ends] -= 1
        again &= np.cumsum(beyond[:-1]) == 0
        again &= np.bincount(ranks[again].astype(np.int64), minlength=int(ranks.max()) + 1)[ranks.astype(np.int64)] > 1
        edge = np.diff(np.concatenate(([False], again, [False])).astype(np.int8))
        first, until = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        owner = np.searchsorted(ends, first, side="right")
        keep = table.column("single").to_numpy()[owner]
        first, until, owner = first[keep], until[keep], owner[keep]
        return pa.record_batch([pa.array(table.column("phrase").to_numpy()[owner]), pa.array((first - (ends - sizes)[owner]).astype(np.int32)),
                                pa.array((until - first).astype(np.int32))], ["phrase", "offset", "run"])

    def rows(batches):
        held, size = [], 0
        for batch in batches:
            trigger = batch.column("trigger").to_numpy()
            turns = np.flatnonzero(trigger[1:] != trigger[:-1]) + 1
            if held and batch.num_rows and trigger[0] != held[-1].column("trigger")[-1].as_py():
                turns = np.concatenate(([0], turns))
            start = 0
            for turn in turns:  # a trigger's phrases stay together
                if size + (turn - start) * 2 * length >= SORTED_BYTES:
                    yield runs(pa.Table.from_batches([*held, batch.slice(start, turn - start)]))
                    held, size, start = [], 0, turn
            held.append(batch.slice(start))
            size += (batch.num_rows - start) * 2 * length
        if any(batch.num_rows for batch in held):
            yield runs(pa.Table.from_batches(held))

    return dictionary.repartition("trigger").sortWithinPartitions("trigger").mapInArrow(rows, "phrase long, offset int, run int")


def strings(dictionary: DataFrame, length: int) -> DataFrame:
    """trigger, phrase, single, offset and string, the hash of the ``length`` bytes from there, for each string start."""

    def rows(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                some = batch.slice(begin, 1000)
                content = some.column("bytes").to_pylist()
                data = np.frombuffer(b"".join(content), np.uint8)
                sizes = np.array([len(x) for x in content])
                starts = sizes - length + 1
                owner = np.repeat(np.arange(len(sizes)), starts)
                offset = np.arange(len(owner)) - (np.cumsum(starts) - starts)[owner]
                at = (np.cumsum(sizes) - sizes)[owner] + offset
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTES[data] * powers("up", len(data)), dtype=np.uint64)))
                string = mixed((sums[at + length] - sums[at]) * powers("down", len(data) + 1)[at])
                yield pa.record_batch([*(some.column(name).take(pa.array(owner)) for name in ("trigger", "phrase", "single")),
                                       pa.array(offset.astype(np.int32)), pa.array(string.view(np.int64))],
                                      ["trigger", "phrase", "single", "offset", "string"])

    return dictionary.mapInArrow(rows, "trigger long, phrase long, single boolean, offset int, string long")


def counted_starts(dictionary: DataFrame, length: int) -> DataFrame:
    """What ``repeated_starts`` returns, for triggers with any number of phrases.

    A phrase holds no string twice, so a string that is counted twice lies in two phrases.
    """
    dictionary = stored(dictionary, "common-phrases")
    found = strings(dictionary, length)
    # Stored, so that the join can split a string that very many phrases hold.
    again = stored(found.groupBy("trigger", "string").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "strings")
    place = F.row_number().over(Window.partitionBy("trigger", "phrase").orderBy("offset"))
    runs = stored(found.where("single").join(again, ["trigger", "string"], "left_semi")
                  .select("trigger", "phrase", "offset", (F.col("offset") - place).alias("run_id"))
                  .groupBy("trigger", "phrase", "run_id").agg(F.min("offset").alias("offset"), F.count("*").cast("int").alias("run"))
                  .select("phrase", "offset", "run"), "string-runs")
    discard(dictionary, again)
    return runs


def phrase_bytes(places: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """``places`` (doc_id, first, starts, trigger, phrase, single) with the phrases' bytes."""
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("first", "starts", "trigger", "phrase", "single")).alias("places"))

    def rows(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                some = batch.slice(begin, 200)
                found = []
                for packed, listed in zip(some.column("packed").to_pylist(), some.column("places").to_pylist()):
                    text = zstandard.decompress(packed)
                    found += [(x["trigger"], x["phrase"], x["single"], text[x["first"] : x["first"] + x["starts"] + length - 1]) for x in listed]
                yield pa.record_batch([pa.array(x) for x in zip(*found)], ["trigger", "phrase", "single", "bytes"])

    return docs.join(wanted, "doc_id").select("packed", "places").mapInArrow(rows, "trigger long, phrase long, single boolean, bytes binary")


def packed_texts(docs: DataFrame) -> DataFrame:
    """doc_id and ``packed``, the compressed text, which is what gets shuffled."""

    def rows(batches):
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array([zstandard.compress(text, 3) for text in batch.column("text").to_pylist()], pa.binary())],
                                  ["doc_id", "packed"])

    return docs.mapInArrow(rows, "doc_id long, packed binary")


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, first and until of byte ranges covered by strings that occur twice or more."""
    common = stored(triggers(docs, length).groupBy("trigger").agg(F.sum("n").alias("n")).where("n > 1").select("trigger"), "triggers")
    found = stored(parse(docs, length).join(common, "trigger", "left_semi"), "parse")
    distinct = stored(found.groupBy("trigger", "phrase").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "starts")).alias("place")), "phrases")
    unclear = stored(distinct.groupBy("trigger").agg(F.min("n").alias("least"), F.count("*").alias("phrases"))
                     .where("least = 1 and phrases > 1").select("trigger", "phrases"), "unclear")

    def dictionary(some):
        places = distinct.join(some, "trigger", "left_semi").select("place.*", "trigger", "phrase", (F.col("n") == 1).alias("single"))
        return phrase_bytes(places, packed_texts(docs), length)

    too_many = F.col("phrases") * 2 * length > SORTED_BYTES
    runs = repeated_starts(dictionary(unclear.where(~too_many)), length)
    if not unclear.where(too_many).isEmpty():
        runs = runs.union(counted_starts(dictionary(unclear.where(too_many)), length))
    whole = distinct.where("n > 1").select("phrase", F.lit(0).alias("offset"), F.col("place.starts").alias("run"))
    begin = F.col("first") + F.col("offset")
    return found.join(whole.union(runs), "phrase").select(
        "doc_id", begin.alias("first"), (begin + F.col("run") + length - 1).alias("until"))


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, n_bytes, ``spans`` (first, until) of removed bytes, and ``kept``, the bytes left."""
    docs = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    ranges = repeated_strings(docs, length).groupBy("doc_id").agg(F.collect_set(F.struct("first", "until")).alias("ranges"))

    def rows(batches):
        for batch in batches:
            sizes, spans, kept = [], [], []
            for packed, listed in zip(batch.column("packed").to_pylist(), batch.column("ranges").to_pylist()):
                text = zstandard.decompress(packed)
                edges = np.zeros(len(text) + 1, np.int64)
                if listed:
                    np.add.at(edges, [x["first"] for x in listed], 1)
                    np.add.at(edges, [x["until"] for x in listed], -1)
                gone = np.cumsum(edges) > 0
                turns = np.flatnonzero(np.diff(np.concatenate(([False], gone)).astype(np.int8))).reshape(-1, 2)
                sizes.append(len(text))
                spans.append([{"first": int(a), "until": int(b)} for a, b in turns])
                kept.append(np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes() if len(turns) else text)
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                   pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("until", pa.int64())]))),
                                   pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return packed_texts(docs).join(ranges, "doc_id", "left").select("doc_id", "packed", "ranges").mapInArrow(
        rows, "doc_id long, n_bytes long, spans array<struct<first:long,until:long>>, kept binary")


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every stored document without strings of 200 bytes that repeat."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["until"] - x["first"])
    return without_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
