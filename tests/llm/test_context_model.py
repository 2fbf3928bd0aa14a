"""Language-model scores against a plain reading of the definition."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import isclose, log10

from pyspark.sql import functions as F

from sightline.llm import context_model
from tests.llm.documents import documents, prose

ORDER = 5


def trained(texts):
    seen = defaultdict(Counter)
    for text in texts:
        data = bytes(ORDER) + (text or "").encode() + b"\0"
        for i in range(ORDER, len(data)):
            for k in range(ORDER + 1):
                seen[k, data[i - k:i]][data[i]] += 1
    return seen


def log_chance(seen, before: bytes, byte: int) -> float:
    total, excluded = 0.0, set()
    for k in range(ORDER, -1, -1):
        counts = seen.get((k, before[len(before) - k:]), {})
        left = {b: n for b, n in counts.items() if b not in excluded}
        if left:
            whole = sum(left.values()) + len(left)
            if byte in left:
                return total + log10(left[byte] / whole)
            total += log10(len(left) / whole)
        excluded |= set(counts)
    return total - log10(256 - len(excluded))


def test_scores_follow_the_definition(spark):
    texts = [None, "", "abracadabra", "Abra cadabra", "ABRA  zq", "é 漢字", *[prose(i, 30, 40) for i in range(40)]]
    learn = [n % 3 != 2 for n in range(len(texts))]
    rows = context_model.score_texts(documents(spark, texts), F.col("doc_id") % 3 != 2).collect()
    assert len(rows) == len(texts)
    seen = trained(text for text, use in zip(texts, learn) if use)
    words = [[*(text or "").lower().split(), None] for text in texts]
    counts = Counter(word for some, use in zip(words, learn) if use for word in some)
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        data, own = bytes(ORDER) + (texts[r["doc_id"]] or "").encode() + b"\0", words[r["doc_id"]]
        assert isclose(r["score"], sum(log_chance(seen, data[:i], data[i]) for i in range(ORDER, len(data))), rel_tol=1e-9)
        assert isclose(r["base_score"], sum(log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), n)


def test_chances_of_all_bytes_add_up_to_one():
    seen = trained(["abracadabra", "cabbage"])
    for before in (bytes(5), b"\0\0abr", b"xxxxx", b"cadab"):
        assert isclose(sum(10 ** log_chance(seen, before, b) for b in range(256)), 1)


def test_without_texts_to_learn_from_every_byte_is_equally_likely(spark):
    row = context_model.score_texts(documents(spark, ["abc"]), F.lit(False)).first()
    assert isclose(row["score"], -4 * log10(256)) and row["train_tokens"] == 0
