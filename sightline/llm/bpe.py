"""Byte-pair encoding by longest matches with backtracking, and decoding by offsets.

A word's merges need not be replayed one by one. An Aho-Corasick automaton over all
tokens gives the longest token at each position. Two neighbours are compatible if
encoding their joined bytes yields just these two tokens; a sequence in which all
neighbours are compatible is the one that merging would give. So the encoder takes the
longest token, checks it against its left neighbour, and tries shorter tokens or steps
back when the pair is incompatible. Positions that proved to be dead ends are marked,
which keeps the work linear in the word's length.

Decoding looks up each token's bytes in one table of all tokens' bytes with offsets.

NULL texts count as empty and have no tokens. Text that reads like a special token is
encoded as that token, as the vocabulary file's own library does by default.
"""

from __future__ import annotations

import json
import os

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.work import read_table

#: The split pattern of byte-level vocabularies: letters, contractions, digits, the rest, spaces.
WORDS = regex.compile(r" ?\p{L}++|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Encoded words a task remembers before it starts afresh; bounds its memory, not its results.
REMEMBERED = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens of a vocabulary file, with the tables that encoding and decoding need."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        letters = byte_letters()
        names = file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        content = {i: bytes(letters[c] for c in name) for name, i in names.items()}
        content |= {i: text.encode() for text, i in self.special.items()}
        self.lengths = np.array([len(content.get(i, b"")) for i in range(max(content) + 1)], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(content.get(i, b"") for i in range(len(self.lengths))), np.uint8)
        # Bytes as Latin-1 text, since the automaton takes text.
        ids = {content[i].decode("latin-1"): i for i in names.values()}
        self.automaton = ahocorasick.Automaton()
        for text, i in ids.items():
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        self.size = {i: len(text) for text, i in ids.items()}
        self.shorter = {i: next((ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in ids), None)
                        for text, i in ids.items()}
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in file["model"]["merges"]]
        self.rank = {(names[a], names[b]): n for n, (a, b) in enumerate(merges)}
        self.made_of = {names[a + b]: (n, names[a], names[b]) for n, (a, b) in reversed([*enumerate(merges)])}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.separator = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def fits(self, left: int, right: int) -> bool:
        """Whether the joined bytes of two tokens are encoded as just these two."""
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= 4 * REMEMBERED:
                self.compatible.clear()
            known = self.compatible[left, right] = self._fits(left, right)
        return known

    def _fits(self, left: int, right: int) -> bool:
        """Undoes merges on both sides of the seam, the latest first.

        At each step the tokens that touch at the seam existed at the same time. If they
        could merge before either was merged further, the seam would have vanished.
        """
        until = len(self.rank)
        while True:
            if self.rank.get((left, right), until) < until:
                return False
            of_left, of_right = self.made_of.get(left), self.made_of.get(right)
            if of_left is None and of_right is None:
                return True
            # Equal merges go from left to right, so of two the right one is the later.
            if of_right is None or (of_left is not None and of_left[0] > of_right[0]):
                until, left = of_left[0], of_left[2]
            else:
                until, right = of_right[0] + 1, of_right[1]

    def encode_word(self, word: str) -> list[int]:
        text = word.encode().decode("latin-1")
        longest, size, shorter, fits, compatible = (
            self.automaton.iter_long, self.size, self.shorter, self.fits, self.compatible)
        found: list[int] = []
        at, length, dead = 0, len(text), set()
        ahead = longest(text)
        token = next(ahead)[1]
        while True:
            end = at + size[token]
            pair = (found[-1], token) if found else None
            if end not in dead and (pair is None or (compatible[pair] if pair in compatible else fits(*pair))):
                found.append(token)
                at = end
                if at == length:
                    return found
                ahead = ahead or longest(text, at)
                token = next(ahead)[1]
                continue
            ahead = None  # the matches ahead assumed the longest token here
            if shorter[token] is not None:
                token = shorter[token]
            else:
                dead.add(at)
                token = found.pop()
                at -= size[token]


def encoder(vocabulary: Vocabulary):
    """Function from a batch of texts to their token ids."""
    known: dict[str, bytes] = {}

    def pieces(text: str):
        for part in vocabulary.separator.split(text) if vocabulary.separator else [text]:
            if part in vocabulary.special:
                yield np.int32(vocabulary.special[part]).tobytes()
                continue
            for word in WORDS.findall(part):
                ids = known.get(word)
                if ids is None:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    ids = known[word] = np.array(vocabulary.encode_word(word), np.int32).tobytes()
                yield ids

    def encode(texts: pa.Array) -> pa.Array:
        rows = [b"".join(pieces(text or "")) for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, rows)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return encode


def decoder(vocabulary: Vocabulary):
    """Function from a batch of id lists to their texts."""

    def text(ids: np.ndarray) -> str:
        sizes = vocabulary.lengths[ids]
        ends = np.cumsum(sizes)
        places = np.repeat(vocabulary.offsets[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return vocabulary.bytes[places].tobytes().decode("utf-8", "replace")

    def decode(lists: pa.Array) -> pa.Array:
        values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        return pa.array([text(values[a:b]) for a, b in zip(ends, ends[1:])], pa.string())

    return decode


def coders(spark: SparkSession, vocabulary_file: str) -> tuple:
    """Column functions (encode, decode) for a vocabulary file that the driver can read.

    The file's text is broadcast; its size does not depend on the data.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def batches(make, columns):
        convert = make(Vocabulary(definition.value))
        for column in columns:
            yield convert(column)

    def encode(columns):
        yield from batches(encoder, columns)

    def decode(columns):
        yield from batches(decoder, columns)

    return arrow_column(encode, "array<int>"), arrow_column(decode, "string")


def arrow_column(function, kind: str):
    """A column function that converts Arrow arrays one batch after the other."""
    from collections.abc import Iterator

    function.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(function, kind)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def round_trip(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``docs`` with ``ids``, the tokens of ``text``, and ``decoded``, the text they give."""
    encode, decode = coders(docs.sparkSession, vocabulary_file)
    return docs.withColumn("ids", encode("text")).withColumn("decoded", decode("ids"))


def hex_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every stored document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return round_trip(docs, default_vocabulary()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        hex_digest(F.array_join("ids", ",")).alias("ids_sha256"), hex_digest(F.col("decoded")).alias("decoded_sha256"))
