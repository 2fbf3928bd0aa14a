"""Collocations against plain counting of all phrases of made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from sightline.llm import collocations
from tests.llm.documents import SCHEMA


def expected(rows, wanted, least):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            for n in range(1, 5):
                own.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = Counter()
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inner[p[i:i + n]] = max(inner[p[i:i + n]], a)
        found = []
        for p, a in candidates.items():
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * inner[p] < 80 * a:
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:wanted], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize(("wanted", "buffer"), [(5, 4 << 20), (40, 500), (2000, 4 << 20)])
def test_best_phrases_equal_those_of_plain_counting(spark, monkeypatch, wanted, buffer):
    monkeypatch.setattr(collocations, "BUFFER", buffer)
    monkeypatch.setattr(collocations, "MIN_COUNT", 4)
    rng = random.Random(wanted)
    fixed = [" ".join(f"p{rng.randrange(40)}" for _ in range(rng.randrange(2, 7))) for _ in range(25)]
    rows = [("en", None), ("en", ""), (None, "a b a b a b a b a b"), ("en", "x " * 3000)]
    for n in range(150):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice(["The", "the", "É", "of", "it's", "w%d" % rng.randrange(60)]) for _ in range(60)]
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(p + rng.choice([" ", " ", " ", "\t", ", ", ".\n", "  "]) for p in parts)))
    docs = spark.createDataFrame([(i, text, lang, "site", 0) for i, (lang, text) in enumerate(rows)], SCHEMA)
    assert sorted(tuple(r) for r in collocations.collocations(docs, wanted).collect()) == expected(rows, wanted, 4)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_counts_travel_in_ranges(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MIN_COUNT", 3)
    words = np.arange(1, 20_001, dtype=np.uint64)
    sent = collocations.counted("en", [words[:-1], words[1:]], np.ones(len(words) - 1, bool), 2, 5)
    assert sent.num_rows == 5 and sum(map(len, sent.column("a").to_pylist())) == len(words) - 1
    docs = spark.createDataFrame([(i, "a b c. a b", lang, "site", 0) for i, lang in enumerate(["en", "en", "fr"])], SCHEMA)
    found = collocations.words_and_pairs(docs.repartition(3), 7).collect()
    assert sorted((r["lang"], r["w2"] is not None, r["a"]) for r in found) == [
        ("en", False, 2), ("en", False, 4), ("en", False, 4), ("en", True, 4), ("fr", False, 1), ("fr", False, 2), ("fr", False, 2)]
