"""Cheapest audits against a search through all edits. All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from sightline.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        shown = re.sub(r"[\x20\x09-\x0D]", "", text)
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(turns):
    """(cost, audit, roles and texts) by trying every edit, cheapest and least first."""
    marks, best = faults(turns), [(2 * len(turns), "D" * len(turns), [])]

    def grow(i, cost, audit, out, inserted):
        if cost > best[0][0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
            best[0] = min(best[0], (cost, audit, out))
        if inserted < 3:
            for role in ("user", "assistant"):
                grow(i, cost + 5, audit + "I", [*out, (role, "")], inserted + 1)
        if i < len(turns):
            role, text = turns[i]
            grow(i + 1, cost + 2, audit + "D", out, 0)
            if marks[i] not in ("blank", "duplicate"):
                extra = 5 * (marks[i] == "truncated")
                grow(i + 1, cost + extra, audit + "K", [*out, (role, text)], 0)
                for other in ("user", "assistant"):
                    grow(i + 1, cost + extra + 1, audit + "R", [*out, (other, text)], 0)

    grow(0, 0, "", [], 0)
    return best[0]


def made_up(seed: int, count: int):
    rng = random.Random(seed)
    texts = ["One.", "Two!", "Three?  ", "no end", "", " \n", "Four. more", "Five."]
    roles = ["user", "assistant", "system", "tool", " "]
    return {c: [(rng.choices(roles, (6, 6, 2, 1, 1))[0], rng.choice(texts)) for _ in range(rng.randrange(1, 5))] for c in range(count)}


@pytest.mark.parametrize("section", [1, 3, 1 << 16])
def test_repairs_equal_those_of_a_full_search(spark, monkeypatch, section):
    monkeypatch.setattr(conversation_repair, "SECTION", section)
    conversations = made_up(section, 60)
    code = {"user": 1, "assistant": 2, "system": 0}
    kind = {"": 0, "truncated": 1, "blank": 2, "duplicate": 3}
    marks = [conversation_repair.np.array([4 * code.get(r, 3) + kind[f] for (r, _), f in zip(turns, faults(turns))], "int8")
             for turns in conversations.values()]
    expected = [cheapest(turns)[:2] for turns in conversations.values()]
    assert conversation_repair.cheapest_audits(marks) == expected


def test_report_of_whole_tables(spark):
    conversations = made_up(5, 50)
    rows = [(c, 2 * n, role, text) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.range(51).selectExpr("id AS conv_id")
    found = {r["conv_id"]: r for r in conversation_repair.repair_report(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    assert len(found) == 51
    for c, turns in conversations.items():
        cost, audit, left = cheapest(turns)
        lines = "\n".join(f"{role}:{text}" for role, text in left)
        assert (found[c]["cost"], found[c]["audit"]) == (cost, audit)
        assert found[c]["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert [found[c][name] for name in ("blank", "duplicate", "truncated")] == [
            faults(turns).count(name) for name in ("blank", "duplicate", "truncated")]
        initials = [role[0] for role, _ in turns]
        assert found[c]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert found[c]["gaps"] == len(turns) - 1
    assert tuple(found[50])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_missing_values_and_repeated_numbers(spark):
    rows = [(1, None, None, None), (1, None, "user", "Hi."), (1, 3, "assistant", "Yo."), (1, 3, "assistant", "Yo."), (1, 7, "user", "é 🙂"),
            (None, 1, "user", "Lost."), (2, None, None, None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    one, two = sorted(conversation_repair.audits(turns).collect())
    assert tuple(one) == (1, 3, 1, 1, 1, 2, 6, "DKKDD")
    assert tuple(two) == (2, 0, 1, 0, 0, 0, 2, "D")
    kept = conversation_repair.repaired(turns, conversation_repair.audits(turns)).collect()
    assert [tuple(r) for r in kept] == [(1, "K", "user", "Hi."), (1, "K", "assistant", "Yo.")]
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_report(nothing, nothing).collect() == []
