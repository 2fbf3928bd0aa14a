"""Held-out accuracy of toxicity scores. The rude words are made up."""

from __future__ import annotations

import numpy as np

from sightline.llm import toxic_spans
from tests.llm.documents import documents, prose

RUDE = ("gnarfbold", "zwickelpox", "brumtosh", "quibblark")


def text(n: int) -> str:
    words = prose(n, 40 + n % 50, 800).split()
    if n % 3 == 0:
        for k in range(3):
            words.insert((7 * n + 11 * k) % len(words), RUDE[(n // 3 + k) % 4])
    return " ".join(words)


def test_unseen_documents_are_told_apart_and_spans_found(spark):
    field = toxic_spans.train([text(n) for n in range(600)], np.array([n % 3 == 0 for n in range(600)], np.int64))
    unseen = [*[text(n) for n in range(600, 900)], None, "", "é漢 Gnarfbold! brumtosh"]
    rows = {r["doc_id"]: r for r in toxic_spans.tag(documents(spark, unseen), field).collect()}
    assert np.mean([(rows[n]["score"] >= 0.5) == (n % 3 == 0) for n in range(300)]) > 0.97
    assert rows[300]["score"] == rows[301]["score"] < 0.5
    assert any("gnarfbold" in unseen[302][s["first"]:s["until"]].lower() for s in rows[302]["spans"])
    found = {word for n in range(0, 300, 3) for s in rows[n]["spans"] for word in unseen[n][s["first"]:s["until"]].split()}
    assert set(RUDE) <= found


def test_a_missing_label_gives_a_model_without_toxic_words(spark):
    field = toxic_spans.train([text(1), text(2)], np.zeros(2, np.int64))
    assert toxic_spans.tag(documents(spark, [text(3)]), field).first()["score"] < 1e-6
