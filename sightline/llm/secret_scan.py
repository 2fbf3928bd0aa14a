"""Finds secrets in texts: by known forms, and strings that look drawn at random.

Known forms are values assigned to names such as ``password`` or ``api_key``, access key
ids and long hexadecimal strings. Any other long string may be a secret too if its
characters are random in the encoding that it uses. A battery of tests judges that: a
chi-squared test of whether all symbols of the alphabet are equally frequent, a runs test
between the alphabet's halves, and the correlation of neighbouring symbols. The
string's p-value is three times the least of the three, at most 1; strings below 0.001 are out.

Short strings of ordinary writing may pass too, since the tests have little power there. So
decoys are judged as well: strings of the same lengths, cut from the words around each
candidate. For each encoding and range of lengths, all decoys and candidates of the corpus
are counted by p-value, and the limit is set so that by these counts at most ``FALSE_SHARE``
of the accepted strings are ordinary writing. The counts have a few thousand rows at
any size of the corpus.

Positions are counted in code points, ends are exclusive. NULL and empty texts have no spans.
Strings of digits alone are numbers, not secrets, and never added.
"""

from __future__ import annotations

import re
from math import erfc, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.work import read_table, stored

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
STRING = re.compile("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
NOT_IN_WORDS = re.compile("[^A-Za-z0-9]+")

_DIGITS, _UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets of encodings, narrow ones first; a string has the first one that holds all its characters.
ALPHABETS = (_DIGITS + "abcdef", _DIGITS + "ABCDEF", _UPPER.lower(), _UPPER, _UPPER + "234567", _DIGITS + _UPPER.lower(),
             _DIGITS + _UPPER, _UPPER + _UPPER.lower(), _UPPER + _UPPER.lower() + _DIGITS,
             _UPPER + _UPPER.lower() + _DIGITS + "+/", _UPPER + _UPPER.lower() + _DIGITS + "-_",
             _UPPER + _UPPER.lower() + _DIGITS + "+/-_")
SIZES = np.array([len(alphabet) for alphabet in ALPHABETS])
VALUES = np.full((len(ALPHABETS), 128), -1)
for _number, _alphabet in enumerate(ALPHABETS):
    VALUES[_number, np.frombuffer(_alphabet.encode(), np.uint8)] = np.arange(len(_alphabet))
#: Shortest lengths of the ranges whose strings are judged together.
LENGTHS = np.array([16, 20, 24, 32, 48, 80])
#: p-values are counted in quarters of a power of ten; strings below the last one are out.
STEPS, LAST_STEP = 4, 11
DECOYS = 4
FALSE_SHARE = 0.05
SPAN = "struct<start:int,kind:int,end:int>"


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known forms in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def other_strings(text: str, known: list[tuple[int, int, int]]):
    """Long strings outside the known spans: (start, end, whether a decoy, characters)."""
    for m in STRING.finditer(text):
        start, end = m.span()
        letters = m.group().rstrip("=")
        if letters.isdigit() or any(a < end and start < b for a, _, b in known):
            continue
        yield start, end, False, letters
        size = len(letters)
        around = [text[max(start - (DECOYS + 1) * size, 0):start], text[end:end + (DECOYS + 1) * size]]
        words = NOT_IN_WORDS.sub("", "".join(part for part in around if not STRING.search(part)))
        for i in range(min(len(words) // size, DECOYS)):
            yield start, end, True, words[i * size:(i + 1) * size]


def tail(z: np.ndarray) -> np.ndarray:
    """Chance of a standard normal value above each of ``z``."""
    return np.array([erfc(x / sqrt(2)) / 2 for x in z])


def battery(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Inferred encoding and combined p-value of each string of ASCII characters."""
    if not strings:
        return np.zeros(0, np.int64), np.zeros(0)
    data, n = np.frombuffer("".join(strings).encode("ascii"), np.uint8), np.array([*map(len, strings)])
    begins, owner = np.cumsum(n) - n, np.repeat(np.arange(len(n)), n)
    encoding = np.argmax([np.minimum.reduceat(values[data], begins) >= 0 for values in VALUES], axis=0)
    k, value = SIZES[encoding], VALUES[encoding[owner], data]
    squares = np.add.reduceat(np.bincount(owner * 64 + value, minlength=64 * len(n)).astype(float) ** 2, 64 * np.arange(len(n)))
    # The cube root of a chi-squared value over its degrees of freedom is nearly normal.
    free, spread = k - 1, 2 / (9 * (k - 1))
    uniform = tail((np.cbrt(np.maximum(k / n * squares - n, 0) / free) - (1 - spread)) / np.sqrt(spread))
    inner = np.ones(len(data), bool)
    inner[begins] = False
    high = value >= (k // 2)[owner]
    changes = np.bincount(owner, inner & (high != np.roll(high, 1)))
    share = (k - k // 2) / k
    expected = (n - 1) * 2 * share * (1 - share)
    runs = 2 * tail(np.abs(changes - expected) / np.sqrt(expected / 2))
    centred = value - (np.add.reduceat(value, begins) / n)[owner]
    power = np.maximum(np.bincount(owner, centred**2), 1e-9)
    together = np.bincount(owner, inner * centred * np.roll(centred, 1)) / power
    serial = 2 * tail(np.abs(together + 1 / n) * np.sqrt(n))
    return encoding, np.minimum(3 * np.minimum(np.minimum(uniform, runs), serial), 1)


def examined(docs: DataFrame) -> DataFrame:
    """doc_id, ``known`` spans, and ``others``: strings and decoys that pass the battery."""

    def rows(batches):
        for batch in batches:
            known, places, strings = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                known.append(known_spans(text or ""))
                for start, end, decoy, letters in other_strings(text or "", known[-1]):
                    places.append((row, start, end, decoy))
                    strings.append(letters)
            encoding, p = battery(strings)
            group = encoding * len(LENGTHS) + np.searchsorted(LENGTHS, [*map(len, strings)], "right") - 1
            step = np.floor(-STEPS * np.log10(np.maximum(p, 1e-99))).astype(int)
            others = [[] for _ in known]
            for i in np.flatnonzero(step <= LAST_STEP):
                row, start, end, decoy = places[i]
                others[row].append({"start": start, "end": end, "decoy": decoy, "group": int(group[i]), "step": int(step[i])})
            spans = [[dict(zip(("start", "kind", "end"), span)) for span in found] for found in known]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))),
                 pa.array(others, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("decoy", pa.bool_()),
                                                      ("group", pa.int32()), ("step", pa.int32())])))], ["doc_id", "known", "others"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, f"doc_id long, known array<{SPAN}>, others array<struct<start:int,end:int,decoy:boolean,group:int,step:int>>")


def limits(found: DataFrame) -> dict[int, int]:
    """For each group of encoding and length the last step whose strings are accepted."""
    counts: dict[int, np.ndarray] = {}
    rows = found.select(F.explode("others").alias("o")).groupBy("o.group", "o.step", "o.decoy").count()
    for group, step, decoy, n in rows.collect():  # at most 12 encodings x 6 lengths x 12 steps x 2
        counts.setdefault(group, np.zeros((2, LAST_STEP + 1)))[int(decoy), step] = n
    accepted = {}
    for group, (own, decoys) in counts.items():
        fine = np.flatnonzero((np.cumsum(own) > 0) & (np.cumsum(decoys) / DECOYS <= FALSE_SHARE * np.cumsum(own)))
        if len(fine):
            accepted[group] = int(fine[-1])
    return accepted


def secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of (start, kind, end) in order; KINDS names the kinds."""
    found = stored(examined(docs), "examined-strings")
    last = F.create_map(*[F.lit(x) for pair in {-1: -1, **limits(found)}.items() for x in pair])
    random = F.filter("others", lambda o: ~o["decoy"] & (o["step"] <= F.coalesce(last[o["group"]], F.lit(-1))))
    added = F.transform(random, lambda o: F.struct(o["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), o["end"].alias("end")))
    return found.select("doc_id", F.sort_array(F.concat("known", added)).alias("spans"))


def named(spans):
    """Text ``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every stored document: counts and digest of the known forms, and all spans."""
    known = F.filter("spans", lambda s: s["kind"] != KINDS.index("random"))

    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return secrets(read_table(spark, root, "documents")).select(
        "doc_id", *map(count, range(3)), F.sha2(named(known), 256).alias("base_sha256"), named(F.col("spans")).alias("spans"))
