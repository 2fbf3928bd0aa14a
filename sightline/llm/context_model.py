"""Scores texts by a language model over byte contexts: prediction by partial matching.

The model is a trie of byte contexts with counts of the byte that follows. A byte is
predicted from the longest context that training texts have shown; if they never showed
this byte there, the model escapes to the next shorter context. The escape's probability
is estimated from the number of distinct bytes seen, and bytes that the longer context
already ruled out are excluded from the shorter one. After the empty context every byte
value is equally likely. The end of a text is predicted like a byte 0.

The trie and the word counts grow with the corpus, so no task and no broadcast holds them
whole. Texts are packed into blocks; each block lists the contexts and words that occur in
it, the lists are joined with the corpus-wide counts, and each block is scored with its
own extract. Rows that repeat a common word are as many as there are blocks, never as
many as there are documents.

Beside the model's score stands a base score, that of independent words with add-one
smoothing. NULL texts count as empty and consist of their end alone. Words are compared
by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.word_hashes import word_hashes
from sightline.llm.work import read_table, stored

#: Bytes of context; a context and the byte after it fit into one 64-bit number.
ORDER = 5
#: Bytes of text that a block holds before it is closed.
BLOCK_BYTES = 32 << 20
#: Keys that are gathered before they are merged with a block's earlier ones.
MERGED = 2_000_000
#: Contexts that are scored at once, if no more end with the same two bytes.
SCORED = 500_000
WORD, CONTEXT = 0, 1
END_OF_TEXT = np.array([0x5EED], np.uint64)


def return_memory() -> None:
    """Hands memory that earlier work of this Python worker left unused back to the system.

    Spark keeps workers for later tasks, and allocators keep what was freed.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's words and of its end."""
    return np.concatenate((word_hashes(text), END_OF_TEXT))


def contexts(text: str | None, order: int) -> np.ndarray:
    """Each byte of a text and its end, packed behind the bytes before it."""
    data = np.frombuffer(bytes(order) + (text or "").encode("utf-8", "surrogatepass") + b"\0", np.uint8).astype(np.uint64)
    packed = np.zeros(len(data) - order, np.uint64)
    for k in range(order + 1):
        packed = packed << np.uint64(8) | data[k : len(data) - order + k]
    return packed


def packed_blocks(docs: DataFrame) -> DataFrame:
    """``block`` and ``texts``, the compressed doc_id, learn and text of its documents."""

    def rows(batches):
        return_memory()
        number, size, sink = TaskContext.get().partitionId() << 24, 0, None

        def block():
            stream.close()
            packed.close()
            return pa.record_batch([pa.array([number], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "texts"])

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                # Texts are compressed as they come; a block is never held unpacked.
                if sink is None:
                    sink = pa.BufferOutputStream()
                    packed = pa.CompressedOutputStream(sink, "zstd")
                    stream = pa.ipc.new_stream(packed, batch.schema)
                part = batch.slice(start, 500)
                stream.write_batch(part)
                size += part.nbytes
                if size >= BLOCK_BYTES:
                    yield block()
                    number, size, sink = number + 1, 0, None
        if sink is not None:
            yield block()

    return docs.mapInArrow(rows, "block long, texts binary")


def unpacked(texts: bytes):
    """Batches of a packed block."""
    yield from pa.ipc.open_stream(pa.CompressedInputStream(pa.BufferReader(texts), "zstd"))


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of several (keys, counts) with their summed counts."""
    keys, counts = (np.concatenate(part) for part in zip(*parts))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def block_entries(blocks: DataFrame, order: int) -> DataFrame:
    """block, kind, key and n: a block's distinct words and contexts, n counting texts to learn from."""

    def rows(batches):
        for batch in batches:
            for number, texts in zip(batch.column("block").to_pylist(), batch.column("texts")):
                found = {WORD: [], CONTEXT: []}
                for part in unpacked(texts.as_py()):
                    rows, learn = part.column("text").to_pylist(), part.column("learn").to_pylist()
                    for kind, keys_of in ((WORD, tokens), (CONTEXT, lambda text: contexts(text, order))):
                        for wanted in (True, False):
                            some = [keys_of(text) for text, use in zip(rows, learn) if use is wanted]
                            if some:
                                keys, counts = np.unique(np.concatenate(some), return_counts=True)
                                found[kind].append((keys, counts * wanted))
                                if sum(len(keys) for keys, _ in found[kind][1:]) > MERGED:
                                    found[kind] = [merged(found[kind])]
                for kind in (WORD, CONTEXT):
                    keys, counts = merged(found.pop(kind))
                    for start in range(0, len(keys), 1 << 18):
                        some = keys[start : start + (1 << 18)].view(np.int64)
                        yield pa.record_batch([pa.array(np.full(len(some), number)), pa.array(np.full(len(some), kind, np.int8)),
                                               pa.array(some), pa.array(counts[start : start + (1 << 18)])], ["block", "kind", "key", "n"])
                del keys, counts, some
                return_memory()

    return blocks.mapInArrow(rows, "block long, kind byte, key long, n long")


class Level:
    """Counts of one context length: per node (context and byte) and per context."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray):
        self.nodes, place = np.unique(nodes, return_inverse=True)
        self.counts = np.bincount(place, counts, len(self.nodes))
        self.contexts, self.parent = np.unique(self.nodes >> np.uint64(8), return_inverse=True)
        self.total = np.bincount(self.parent, self.counts, len(self.contexts))
        self.distinct = np.bincount(self.parent, self.counts > 0, len(self.contexts))

    def count(self, nodes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.nodes, nodes), len(self.nodes) - 1)
        return np.where(self.nodes[at] == nodes, self.counts[at], 0)


def log_chances(nodes: np.ndarray, counts: np.ndarray, order: int, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each node in the context before it.

    ``nodes`` must hold all nodes that end with the same two bytes of context; ``pairs``
    holds the corpus-wide counts [last byte of context, byte] for the shorter contexts.
    """
    result, open_ = np.zeros(len(nodes)), np.ones(len(nodes), bool)
    ruled_out_total = ruled_out = np.zeros(len(nodes))
    levels = {k: Level(nodes & np.uint64((1 << 8 * (k + 1)) - 1), counts) for k in range(order, 1, -1)}
    singles = pairs.sum(axis=0)
    byte, last = (nodes & np.uint64(255)).astype(int), (nodes >> np.uint64(8) & np.uint64(255)).astype(int)
    for k in range(order, -1, -1):
        if k > 1:
            level = levels[k]
            own = nodes & np.uint64((1 << 8 * (k + 1)) - 1)
            context = np.searchsorted(level.contexts, own >> np.uint64(8))
            n, total, distinct = level.count(own), level.total[context], level.distinct[context]
            seen, shorter = level.counts > 0, level.nodes & np.uint64((1 << 8 * k) - 1)
            below = levels[k - 1].count(shorter) if k > 2 else pairs[(shorter >> np.uint64(8)).astype(int), (shorter & np.uint64(255)).astype(int)]
            next_ruled_out = np.bincount(level.parent, below * seen, len(level.contexts))[context]
        elif k == 1:
            n, total, distinct = pairs[last, byte], pairs.sum(axis=1)[last], (pairs > 0).sum(axis=1)[last]
            next_ruled_out = ((pairs > 0) * singles).sum(axis=1)[last]
        else:
            n, total, distinct = singles[byte], np.full(len(nodes), singles.sum()), np.full(len(nodes), (singles > 0).sum())
        left, fresh = total - ruled_out_total, distinct - ruled_out
        whole = np.maximum(left + fresh, 1)
        hit = open_ & (n > 0)
        result[hit] += np.log10(n[hit] / whole[hit])
        open_ &= ~hit
        escape = open_ & (left > 0)
        result[escape] += np.log10(fresh[escape] / whole[escape])
        if k:
            ruled_out_total, ruled_out = next_ruled_out, distinct
    result[open_] -= np.log10(256 - (singles > 0).sum()) if (singles > 0).sum() < 256 else 0
    return result


def trie_scores(entries: DataFrame, order: int) -> DataFrame:
    """key and value: log10 probability of every context's byte, from (key, n)."""
    pair = F.col("key").bitwiseAND(0xFFFF)
    pairs = np.zeros(1 << 16)
    for row in entries.groupBy(pair.alias("pair")).agg(F.sum("n").alias("n")).collect():  # 65,536 rows at most
        pairs[row["pair"]] = row["n"]
    pairs = pairs.reshape(256, 256)

    def scored(held):
        keys, counts = (np.concatenate(part) for part in zip(*held))
        return pa.record_batch([pa.array(keys), pa.array(log_chances(keys.view(np.uint64), counts, order, pairs))], ["key", "value"])

    def rows(batches):
        held, size = [], 0
        for batch in batches:
            keys, counts = batch.column("key").to_numpy(), batch.column("n").to_numpy()
            last = keys >> 8 & 0xFFFF
            turns = np.flatnonzero(last[1:] != last[:-1]) + 1
            if size >= SCORED and len(turns):  # nodes with the same two last bytes of context stay together
                yield scored([*held, (keys[:turns[-1]], counts[:turns[-1]])])
                held, size, keys, counts = [], 0, keys[turns[-1]:], counts[turns[-1]:]
            held.append((keys.copy(), counts.copy()))
            size += len(keys)
        if size:
            yield scored(held)
        return_memory()

    last = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    return (entries.select("key", "n").repartition(last).sortWithinPartitions(last)
            .mapInArrow(rows, "key long, value double"))


class Lookup:
    """Values by key. Most keys have a slot of their own; those that share one are searched for."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.bits = len(keys).bit_length() + 1
        slots = self.slots(self.keys)
        self.table = np.zeros(1 << self.bits)
        self.table[slots] = self.values
        slots.sort()
        self.table[slots[1:][slots[1:] == slots[:-1]]] = np.nan

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def of_all(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Values of all rows' keys in a row, and the number of keys of each row."""
        keys = np.concatenate(rows)
        found = self.table[self.slots(keys)]
        missed = np.flatnonzero(np.isnan(found))
        found[missed] = self.values[np.searchsorted(self.keys, keys[missed])]
        return found, np.array([len(row) for row in rows], np.int64)


def score_texts(docs: DataFrame, learn, order: int = ORDER) -> DataFrame:
    """Scores all documents by a model of those for which the condition ``learn`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score.
    """
    blocks = stored(packed_blocks(docs.select(
        F.col("doc_id").cast("long"), F.coalesce(learn, F.lit(False)).alias("learn"), "text")), "text-blocks")
    entries = stored(block_entries(blocks, order), "block-entries")
    counts = stored(entries.groupBy("kind", "key").agg(F.sum("n").alias("n")), "corpus-counts")
    vocabulary = counts.where(F.col("kind") == WORD)
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    values = vocabulary.select("kind", "key", F.col("n").cast("double").alias("value")).union(
        trie_scores(counts.where(F.col("kind") == CONTEXT), order).select(F.lit(CONTEXT).cast("byte"), "key", "value"))
    extracts = entries.join(values, ["kind", "key"]).select("block", "kind", "key", "value")

    def score(texts: pa.Table, extract: pa.Table) -> pa.Table:
        kinds, keys, found = (extract.column(name).to_numpy() for name in ("kind", "key", "value"))
        words, nodes = (Lookup(keys.view(np.uint64)[kinds == kind], found[kinds == kind]) for kind in (WORD, CONTEXT))
        del kinds, keys, found
        return_memory()
        parts = []
        for packed in texts.column("texts"):
            for part in unpacked(packed.as_py()):
                rows = part.column("text").to_pylist()
                known, n_tokens = words.of_all([tokens(text) for text in rows])
                chances, n_bytes = nodes.of_all([contexts(text, order) for text in rows])
                begins = np.cumsum(n_tokens) - n_tokens
                parts.append(pa.table({
                    "doc_id": part.column("doc_id"), "n_tokens": n_tokens, "n_known": np.add.reduceat((known > 0).astype(np.int64), begins),
                    "word_score": np.add.reduceat(np.log10(known + 1), begins),
                    "score": np.add.reduceat(chances, np.cumsum(n_bytes) - n_bytes)}))
        del words, nodes
        return_memory()
        return pa.concat_tables(parts)

    scored = blocks.groupBy("block").cogroup(extracts.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, word_score double, score double")
    base = F.col("word_score") - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every stored document; a seventh of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, root, "documents")
    return score_texts(docs, ~held_out).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
