"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from sightline.llm import shingle_join
from tests.llm.documents import documents, prose


def shingle_set(text, width):
    words = (text or "").lower().split()
    size = min(width, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def expected(texts, width, percent):
    sets = [shingle_set(text, width) for text in texts]
    component = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    return {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}


def made_up_copies(seed: int) -> list:
    """Texts of many lengths with copies that differ in a few words, so that some pairs lie at the threshold."""
    rng = random.Random(seed)
    texts = [None, "", "Same Words", "same words", "same  words\n", "other words"]
    for size in (3, 6, 9, 12, 20, 33, 60, 110, 250, 600):
        for copy in range(3):
            words = prose(seed + size + copy, size).split()
            for _ in range(7):
                texts.append(" ".join(words))
                words[rng.randrange(size)] = f"new{rng.random()}"
                if rng.random() < 0.5:
                    words.insert(rng.randrange(size), "more")
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_components_equal_those_of_all_pairs(spark, width, percent):
    texts = made_up_copies(width)
    rows = shingle_join.near_duplicates(documents(spark, texts), width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected(texts, width, percent)


def test_clusters_larger_than_a_part_are_compared_whole(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "PART", 7)
    texts = made_up_copies(1) + [prose(5, 300) + f" end{i}" for i in range(40)]
    rows = shingle_join.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected(texts, 3, 90)


@pytest.mark.parametrize("longest", [1, 3, 1000])
def test_lists_of_any_length_lose_no_link(spark, monkeypatch, longest):
    monkeypatch.setattr(shingle_join, "SHORT_LIST", longest)
    texts = made_up_copies(2) + [prose(5, 300) + f" end{i}" for i in range(9)]
    rows = shingle_join.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected(texts, 3, 90)


def test_parity_fields_never_overstate_a_difference():
    rng = shingle_join.np.random.default_rng(3)
    for size in (1, 2, 63, 64, 65, 130, 900):
        for other in (1, size // 2 + 1, size, size * 2):
            pool = rng.integers(0, 2**63, size + other).astype("uint64")
            a, b = pool[:size], pool[size // 2:size // 2 + other]
            fields = [shingle_join.parity(some).tobytes() for some in (a, b)]
            assert shingle_join.least_difference(*fields) <= len(set(a.tolist()) ^ set(b.tolist()))
    assert shingle_join.least_difference(shingle_join.parity(a[:100]).tobytes(), shingle_join.parity(a[100:200]).tobytes()) > 40


def test_one_document_of_each_group_stays(spark):
    texts = [prose(1, 80), prose(2, 80), prose(1, 80) + " tail", "", None, prose(2, 80)]
    kept = shingle_join.one_of_each(documents(spark, texts), width=5, percent=80)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3, 4]


def test_small_sets_exactly_at_the_threshold_meet():
    rng = random.Random(6)
    nothing_common = shingle_join.np.zeros(1 << shingle_join.COMMON_BITS, "uint8")
    for percent in (80, 90):
        for _ in range(4000):
            large = rng.randrange(5, 60)
            least = -(-large * percent // 100)
            elements = shingle_join.np.array([rng.randrange(2**64) for _ in range(large)], "uint64")
            part = shingle_join.np.sort(elements)[sorted(rng.sample(range(large), least))]
            lists = [set(shingle_join.signatures(shingle_join.np.sort(some), percent, nothing_common).tolist()) for some in (elements, part)]
            assert lists[0] & lists[1], (percent, large)


def test_common_passages_do_not_connect_documents(spark):
    texts = [f"{prose(i, 200)} this passage stands in all of them" for i in range(60)] + [prose(100, 300) + f" end{i}" for i in range(30)]
    nothing_known = shingle_join.np.zeros(1 << shingle_join.COMMON_BITS, "uint8")
    sketches = shingle_join.sketch(documents(spark, texts), 3, 90, nothing_known).cache()
    met = shingle_join.scan_lists(sketches, 90).cache()
    links = {frozenset(row) for row in shingle_join.connected(met, shingle_join.kept_long_lists(met), sketches, 90).where("a != b").collect()}
    assert set().union(*links) == set(range(60, 90))
