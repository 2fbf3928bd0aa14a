"""Toxic spans by a linear-chain conditional random field, and a score per document.

The field gives each word one of two states, clean or toxic. A word's features are the
word itself and its beginnings, hashed into a table of fixed size; transition weights tie
neighbours together. It is trained on labelled words: in documents labelled toxic, the
words whose features occur in toxic documents almost alone; all words of clean documents
count as clean. Forward and backward passes give each word's marginal probability. The sum
of their squares, in which the small doubts about many neutral words count for little, is
put on a logistic curve and gives the document's score; words
that are toxic with a probability of at least one half form the spans.

Training uses at most ``sample`` documents of each label, those with the smallest hash of
doc_id; everything else covers all documents. NULL and empty texts have no words and get
the score of a text without toxic words. If one of the labels has no documents, the
model knows no toxic word and scores every text 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.word_hashes import BYTES, LOWER, mixed, powers
from sightline.llm.work import read_table

BITS = 20
#: Feature lengths in bytes from the start of a word; the last one stands for the whole word.
BEGINNINGS = (4, 5, 6, 1 << 30)
SPAN_TYPE = "array<struct<first:int,until:int>>"


@dataclass
class Words:
    """Words of several texts in a row: feature numbers, places, and each text's first word."""

    features: np.ndarray
    places: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray


def words(texts: list[str | None]) -> Words:
    features, places, sizes = [], [], []
    for text in texts:
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(LOWER), np.uint8)
        gap = np.concatenate(([True], ~((data >= 97) & (data <= 122) | (data >= 128) | (data == 39)), [True]))
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTES[data] * powers("up", len(data)), dtype=np.uint64)))
        down = powers("down", len(data) + 1)[starts]
        features.append(np.stack([(mixed((sums[np.minimum(starts + n, ends)] - sums[starts]) * down + np.uint64(i))
                                   >> np.uint64(64 - BITS)).astype(np.int32) for i, n in enumerate(BEGINNINGS)], axis=1))
        letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))  # characters up to each byte
        places.append(np.stack((letters[starts], letters[ends]), axis=1))
        sizes.append(len(starts))
    sizes = np.array(sizes, np.int64)
    return Words(np.concatenate(features), np.concatenate(places), np.cumsum(sizes) - sizes, sizes)


def parts(of: Words, size: int = 200_000) -> Iterator[tuple[slice, Words]]:
    """Whole texts in parts of about ``size`` words, each with its place among all words."""
    ends = of.begins + of.sizes
    for texts in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(ends // size)) + 1):
        at = slice(of.begins[texts[0]], ends[texts[-1]])
        yield at, Words(of.features[at], of.places[at], of.begins[texts] - at.start, of.sizes[texts])


@dataclass
class Field:
    """Feature weights for the toxic state, transition weights, and the document curve."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    curve: tuple[float, float]

    def passes(self, of: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Odds of toxic against clean for each word: alone, with what precedes, with what follows."""
        alone = np.exp(np.clip(self.weights[of.features].sum(axis=1) + self.bias, -30, 30))
        (cc, ct), (tc, tt) = np.exp(self.moves)
        before, after = alone.copy(), np.ones_like(alone)
        order = np.argsort(-of.sizes, kind="stable")
        begins, sizes = of.begins[order], of.sizes[order]
        longer = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), side="right")
        for step in range(1, len(longer)):
            at = begins[: longer[step]] + step
            odds = before[at - 1]
            before[at] *= (ct + odds * tt) / (cc + odds * tc)
        for step in range(len(longer) - 1, 0, -1):
            at = begins[: longer[step]] + step
            odds = alone[at] * after[at]
            after[at - 1] = (tc + odds * tt) / (cc + odds * ct)
        return alone, before, after

    def scores(self, toxic_words: np.ndarray) -> np.ndarray:
        slope, shift = self.curve
        return 1 / (1 + np.exp(-(slope * np.log(np.maximum(toxic_words, 0) + 1e-3) + shift)))


def by_text(of: Words, values: np.ndarray) -> np.ndarray:
    """Sum of the words' values by text."""
    sums = np.concatenate(([0.0], np.cumsum(values)))
    return sums[of.begins + of.sizes] - sums[of.begins]


def labelled_words(of: Words, toxic: np.ndarray, share: float = 0.9, chance: float = 1e-6) -> np.ndarray:
    """1 for the words of toxic texts with a feature that toxic texts hold almost alone.

    The feature must be in so many toxic texts that chance would put a neutral feature in
    toxic texts alone with a probability of at most ``chance``.
    """
    least = np.log(chance) / np.log((toxic == 1).mean())
    text = np.repeat(np.arange(len(toxic)), of.sizes)
    seen = np.zeros((2, 1 << BITS), np.int64)
    for feature in of.features.T:
        pairs = np.unique(text.astype(np.int64) << BITS | feature)
        np.add.at(seen, (toxic[pairs >> BITS].astype(np.int64), pairs & ((1 << BITS) - 1)), 1)
    per_text = (seen + 0.0) / np.maximum([[np.sum(toxic == 0)], [np.sum(toxic == 1)]], 1)
    telling = (seen[1] >= least) & (per_text[1] >= share * (per_text[0] + per_text[1]))
    return (telling[of.features].any(axis=1) & (toxic[text] == 1)).astype(np.float64)


def train(texts: list[str | None], toxic: np.ndarray, rounds: int = 30, rate: float = 0.5, decay: float = 1e-4) -> Field:
    """Maximum-likelihood field for labelled texts, by adaptive gradient steps."""
    field = Field(np.zeros(1 << BITS), -4.0, np.zeros((2, 2)), (1.0, 0.0))
    if not (toxic == 1).any() or not (toxic == 0).any():
        return Field(field.weights, -30.0, field.moves, (1.0, -30.0))
    order = np.argsort([len(text or "") for text in texts], kind="stable")  # a part's texts are about equally long
    toxic, of = toxic[order], words([texts[i] for i in order])
    truth = labelled_words(of, toxic)
    squares, bias_square, move_squares = np.full(1 << BITS, 1e-8), 1e-8, np.full((2, 2), 1e-8)
    for _ in range(rounds):
        slope, bias_slope, move_slope = -decay * field.weights, 0.0, -decay * field.moves
        for at, part in parts(of):
            alone, before, after = field.passes(part)
            odds = before * after
            miss = truth[at] - odds / (1 + odds)
            for feature in part.features.T:
                slope += np.bincount(feature, miss, 1 << BITS)
            bias_slope += miss.sum()
            move_slope += moves_missed(field, part, truth[at], alone, before, after)
        squares += slope**2
        bias_square += bias_slope**2
        move_squares += move_slope**2
        field.weights += rate * slope / np.sqrt(squares)
        field.bias += rate * bias_slope / np.sqrt(bias_square)
        field.moves += 0.1 * move_slope / np.sqrt(move_squares)
    toxic_words = []
    for _, part in parts(of):
        _, before, after = field.passes(part)
        odds = before * after
        toxic_words.append(by_text(part, (odds / (1 + odds)) ** 2))
    field.curve = logistic_curve(np.log(np.concatenate(toxic_words) + 1e-3), toxic)
    return field


def moves_missed(field: Field, of: Words, truth: np.ndarray, alone: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Labelled moves between neighbouring words' states, less the moves that the field expects."""
    inner = np.ones(len(truth), bool)
    inner[of.begins[of.sizes > 0]] = False
    inner, states = np.flatnonzero(inner), truth.astype(np.int64)
    moved = np.bincount(2 * states[inner - 1] + states[inner], minlength=4).reshape(2, 2)
    back, ahead = before[inner - 1], alone[inner] * after[inner]
    joint = np.exp(field.moves)[:, :, None] * np.stack((np.stack((np.ones_like(back), ahead)), np.stack((back, back * ahead))))
    return moved - (joint / joint.sum(axis=(0, 1))).sum(axis=2)


def logistic_curve(x: np.ndarray, y: np.ndarray, steps: int = 50, decay: float = 0.1) -> tuple[float, float]:
    """Slope and shift of the logistic curve through 0/1 outcomes, by Newton's method."""
    rows, found = np.stack((x, np.ones_like(x)), axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        bend = rows.T @ (rows * (p * (1 - p))[:, None]) + decay * np.eye(2)
        found = found + np.clip(np.linalg.solve(bend, rows.T @ (y - p) - decay * found), -2, 2)
    return float(found[0]), float(found[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int) -> tuple[list[str | None], np.ndarray]:
    """Texts and labels of at most ``sample`` documents per label."""
    picked = None
    for label in (0, 1):
        some = (labels.where(F.col("toxic") == label).select("doc_id", "toxic")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
        picked = some if picked is None else picked.union(some)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic").collect()
    return [row["text"] for row in rows], np.array([row["toxic"] for row in rows], np.int64)


def tag(docs: DataFrame, field: Field) -> DataFrame:
    """doc_id, score and ``spans`` (first character, character after the last) of each document."""
    model = docs.sparkSession.sparkContext.broadcast(field)

    def rows(batches):
        for batch in batches:
            of = words(batch.column("text").to_pylist())
            _, before, after = model.value.passes(of)
            marginals = before * after / (1 + before * after)
            toxic = marginals >= 0.5
            starts_text = np.zeros(len(marginals) + 1, bool)
            starts_text[of.begins] = True
            fresh = toxic & (starts_text[:-1] | ~np.concatenate(([False], toxic[:-1])))
            last = toxic & (starts_text[1:] | ~np.concatenate((toxic[1:], [False])))
            spans = pa.StructArray.from_arrays([pa.array(of.places[fresh, 0], pa.int32()), pa.array(of.places[last, 1], pa.int32())],
                                               ["first", "until"])
            ends = np.concatenate(([0], np.cumsum(fresh)))[np.concatenate((of.begins, [len(marginals)]))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.value.scores(by_text(of, marginals**2))),
                                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)], ["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, f"doc_id long, score double, spans {SPAN_TYPE}")


def toxic_documents(spark: SparkSession, root: str, sample: int = 3000) -> DataFrame:
    """Toxicity score and spans of every stored document; a fifth of the labels is held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    texts, toxic = labelled_sample(docs, read_table(spark, root, "labels").where(~held_out), sample)
    return tag(docs, train(texts, toxic)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
