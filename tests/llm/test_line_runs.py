"""Deleted line runs against a search through all runs."""

from __future__ import annotations

import random

from sightline.llm import line_runs, shingle_join
from tests.llm.documents import SCHEMA, documents, prose


def expected(texts, min_words):
    """Line numbers of later repeated runs, by document."""
    places = {}
    for doc, text in enumerate(texts):
        lines = [(at, line.strip(), len(line.split())) for at, line in enumerate((text or "").split("\n")) if line.split()]
        for i in range(len(lines)):
            for j in range(i, len(lines)):
                words = sum(w for *_, w in lines[i:j + 1])
                if words >= min_words and (words - lines[i][2] < min_words or words - lines[j][2] < min_words):
                    run = (doc, lines[i][0], lines[j][0])
                    places.setdefault(tuple(line for _, line, _ in lines[i:j + 1]), []).append(run)
    gone = {doc: set() for doc in range(len(texts))}
    for runs in places.values():
        origin = min(runs)
        for doc, first, last in runs:
            if doc != origin[0] or first > origin[2]:
                gone[doc] |= set(range(first, last + 1))
    return gone


def test_runs_equal_those_of_a_full_search(spark):
    rng = random.Random(4)
    passages = [[prose(rng.random(), rng.randrange(1, 6), 9) for _ in range(rng.randrange(2, 7))] for _ in range(8)]
    texts = [None, "", "\n\n"]
    for _ in range(60):
        lines = []
        for _ in range(rng.randrange(1, 5)):
            lines += rng.choice(passages) if rng.random() < 0.6 else [prose(rng.random(), 4)]
            lines += [""] * rng.randrange(2)
        texts.append("\n".join(lines))
    gone = expected(texts, 10)
    assert any(gone.values())
    for r in line_runs.without_repeated_runs(documents(spark, texts), 10).collect():
        text, lines = texts[r["doc_id"]], gone[r["doc_id"]]
        assert r["n_lines_removed"] == len(lines)
        assert r["text"] == (text if not lines else "\n".join(x for at, x in enumerate(text.split("\n")) if at not in lines))


def test_documents_of_which_nothing_is_left_go(spark):
    passage = "\n".join(prose(n, 20) for n in range(4))
    kept = line_runs.with_text_left(documents(spark, [passage, passage, passage + "\nown line", "", None])).collect()
    assert {r["doc_id"]: r["text"] for r in kept} == {0: passage, 2: "own line", 3: "", 4: None}


def test_repeated_rows_and_ids_with_several_texts(spark):
    passage = "\n".join(prose(n, 20) for n in range(4))
    texts = [(1, "first\n" + passage), (2, passage + "\nsecond"), (2, passage + "\nsecond"), (3, "third"), (3, passage + "\nfourth")]
    docs = spark.createDataFrame([(n, text, "en", "site", 0) for n, text in texts], SCHEMA)
    cut = line_runs.with_text_left(docs)
    assert sorted((r["doc_id"], r["text"]) for r in cut.collect()) == [
        (1, "first\n" + passage), (2, "second"), (2, "second"), (3, "fourth"), (3, "third")]
    left = shingle_join.one_of_each(cut, width=5, percent=80)
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == [
        (1, "first\n" + passage), (2, "second"), (3, "fourth"), (3, "third")]
