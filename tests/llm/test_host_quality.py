"""Quality measures against a plain count, and verdicts of hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from sightline.llm import host_quality
from tests.llm.documents import ODD_TEXTS, SCHEMA, documents, prose


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, "# a | b\n# a | b\n<x>", *[prose(n, rng.randrange(60), 2 + n % 5) for n in range(60)]]
    texts += [prose(n, 30) + "\n" + prose(n, 30)[:rng.randrange(100)] for n in range(30)]
    for r in host_quality.judge(documents(spark, texts)).collect():
        n_words, *others, repeated = measures(texts[r["document"]["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (n_words, *others, repeated)
        assert r["base_failed"] == (n_words < 20 or 100 * repeated > 30 * n_words)


def test_host_verdicts_decide_on_documents_that_break_only_host_rules(spark):
    good, marked = prose(1, 40), " ".join(f"#{word} **" for word in prose(2, 40).split())
    rows = [(n, marked if n < 38 else good, "en", "bad.example", 0) for n in range(40)]
    rows += [(n, marked if n < 102 else good, "en", "good.example", 0) for n in range(100, 140)]
    rows += [(200, marked, "en", None, 0), (201, "too short", "en", "good.example", 0)]
    kept = {r["doc_id"] for r in host_quality.only_kept(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {38, 39, *range(100, 140), 200}


def test_hosts_that_mix_good_and_bad_documents(spark):
    good = prose(1, 40)
    # Made-up texts: 12 %, 38 % and 100 % symbols.
    slightly, far, whole = good + " " + "#" * 28, good + " " + "#" * 120, "## ** " * 3 + " ".join("#" * n for n in range(1, 30))
    rows = []
    for host in range(12):
        failing = 40 if host == 0 else 10  # of 100 documents
        texts = [whole, far, slightly] + ["too short"] * (failing - 3) + [good] * (100 - failing)
        rows += [(1000 * host + n, text, "en", f"host{host}", 0) for n, text in enumerate(texts)]
    rows += [(20000, whole, "en", None, 0), (20001, far, "en", None, 0)]
    judged = host_quality.judge(spark.createDataFrame(rows, SCHEMA)).where("host_rule_failed and not base_failed")
    kept = {r["document"]["doc_id"] for r in judged.where("kept").collect()}
    assert kept == {1000 * host + 2 for host in range(1, 12)} | {20001}


def test_few_documents_do_not_condemn_a_host(spark):
    hosts = [(f"h{n}", 100, 5 + n % 3) for n in range(50)] + [("tiny", 1, 1), ("bad", 100, 95)]
    alpha, beta = host_quality.beta_prior(spark.createDataFrame(hosts, "host string, n_docs long, n_failed long"))
    assert (1 + alpha) / (1 + alpha + beta) < 0.6 < (95 + alpha) / (100 + alpha + beta)
