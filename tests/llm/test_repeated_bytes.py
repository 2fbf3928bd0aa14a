"""Removed byte strings against a list of all strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sightline.llm import repeated_bytes
from tests.llm.documents import documents, prose


def expected(texts, length):
    data = [(text or "").encode() for text in texts]
    seen = Counter(x[i:i + length] for x in data for i in range(len(x) - length + 1))
    out = {}
    for n, x in enumerate(data):
        gone = bytearray(len(x))
        for i in range(len(x) - length + 1):
            if seen[x[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out[n] = (len(x), sum(gone), bytes(b for b, g in zip(x, gone) if not g))
    return out


def made_up_passages(seed: int, length: int) -> list:
    """Texts that share passages just below, at and above ``length`` bytes, in changing surroundings."""
    rng = random.Random(seed)
    passages = [prose(seed + i, 200)[:length + d] for i, d in enumerate((-1, 0, 1, 2, 50, 300))]
    texts = [None, "", "short", "ab" * 300, "é漢🙂" * 90, passages[1]]
    for n in range(60):
        parts = [prose(1000 * seed + n, rng.randrange(1, 60)), rng.choice(passages), prose(2000 * seed + n, rng.randrange(1, 60))]
        texts.append(" ".join(parts[:rng.randrange(1, 4)]))
    return texts + texts[-3:]


@pytest.mark.parametrize("length", [64, 200])
def test_removed_bytes_equal_those_of_all_strings(spark, length):
    texts = made_up_passages(length, length)
    rows = repeated_bytes.without_repeats(documents(spark, texts), length).collect()
    found = {r["doc_id"]: (r["n_bytes"], sum(s["until"] - s["first"] for s in r["spans"]), bytes(r["kept"])) for r in rows}
    assert found == expected(texts, length)


def test_texts_longer_than_a_piece(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "PIECE", 1 << 10)
    monkeypatch.setattr(repeated_bytes, "SORTED_BYTES", 1 << 12)
    texts = [prose(1, 900), prose(2, 700) + prose(1, 900)[1000:3000], prose(3, 2000)]
    trigger, phrase, first, starts = repeated_bytes.parsed(texts[0].encode(), 200)
    assert starts.sum() == len(texts[0]) - 199 and (first[1:] == first[:-1] + starts[:-1]).all()
    rows = repeated_bytes.without_repeats(documents(spark, texts)).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == {n: kept for n, (_, _, kept) in expected(texts, 200).items()}


def test_a_line_between_many_different_neighbours_is_not_sorted_at_once(spark, monkeypatch):
    limit, sort = 1 << 14, repeated_bytes.suffix_ranks

    def bounded(text, length):
        assert len(text) <= 2 * limit
        return sort(text, length)

    monkeypatch.setattr(repeated_bytes, "SORTED_BYTES", limit)
    monkeypatch.setattr(repeated_bytes, "suffix_ranks", bounded)
    line, passage = prose(1, 60)[:150], prose(2, 80)[:230]
    texts = [f"{prose(10 + n, 60)}\n{passage if n % 3 == 0 else line}\n{prose(1000 + n // 2 * 2, 9)} {prose(2000 + n, 60)}" for n in range(400)]
    rows = repeated_bytes.without_repeats(documents(spark, texts)).collect()
    found = {r["doc_id"]: (r["n_bytes"], sum(s["until"] - s["first"] for s in r["spans"]), bytes(r["kept"])) for r in rows}
    assert found == expected(texts, 200)
    assert any(gone for _, gone, _ in found.values())


def test_texts_that_share_less_than_the_length(spark):
    shared = prose(1, 30)[:100]
    texts = [f"{prose(2, 60)} {shared} {prose(3, 60)}", f"{prose(4, 60)} {shared} {prose(5, 60)}"]
    rows = repeated_bytes.without_repeats(documents(spark, texts)).collect()
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in rows} == dict(enumerate(texts))
