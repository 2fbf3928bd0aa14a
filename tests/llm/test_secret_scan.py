"""Secrets in made-up texts; all keys and passwords are invented for the test."""

from __future__ import annotations

import base64
import hashlib
import random
import re

from sightline.llm import secret_scan
from tests.llm.documents import documents, odd_documents, prose


def plain_spans(text):
    """The known forms, read straight from their definition."""
    found = []
    word = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for kind, (pattern, size, group, flags) in enumerate([(word, 6, 2, re.I | re.A), ("AKIA[A-Z0-9]+", 20, 0, 0), ("[0-9a-f]+", 24, 0, 0)]):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text, flags) if len(m.group(group)) >= size]
    return sorted(found)


def test_known_forms():
    rng = random.Random(3)
    parts = ["token", "Secret", "API_KEY", "apikey", "passwd", "ſecret", "=", ":", " ", "  ", '"', "'", "abc", "abcdef", "é🙂", "AKIA", "Z" * 16,
             "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "deadbeef" * 3, "f" * 23, "\n", ".", "x=1"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert secret_scan.known_spans(text) == plain_spans(text), text


def test_battery_keeps_its_error_rate_and_finds_writing():
    rng = random.Random(1)
    for alphabet in secret_scan.ALPHABETS:
        drawn = ["".join(rng.choices(alphabet, k=40)) for _ in range(2000)]
        p = secret_scan.battery(drawn)[1]
        assert (p < 0.001).mean() < 0.01 and (p < 0.1).mean() < 0.15
    writing = ["thequickbrownfoxjumpsoverthelazydogandthenrestsinthesun" * 2, "AAAAAAAAAAAAAAAAAAAAAAAA", "0123456789abcdef0123456789abcdef", "a" * 40]
    assert (secret_scan.battery(writing)[1] < 0.001).all()


def test_random_strings_are_added_and_writing_is_not(spark):
    rng = random.Random(2)
    texts, places = [], {}
    for n in range(120):
        words = [w.replace("w", "") for w in prose(n, 5).split()] + "This is how people commonly write about ordinary matters every day".split() * 3
        if n % 3 == 0:
            key = base64.b64encode(rng.randbytes(30)).decode()
            head = " ".join(words[:9]) + " "
            places[n] = (len(head), 3, len(head) + len(key))
            texts.append(head + key + " " + " ".join(words[9:]))
        elif n % 3 == 1:
            texts.append(" ".join(words) + " internationalisation-of-the-organisation/and/its-departments 4785380592391139")
        else:
            texts.append(f"token = '{rng.randbytes(16).hex()}' " + " ".join(words))
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secret_scan.secrets(documents(spark, texts)).collect()}
    hits = sum(found[n] == [place] for n, place in places.items())
    assert hits >= 0.95 * len(places)
    for n, text in enumerate(texts):
        if n not in places:
            assert found[n] == plain_spans(text)


def test_report_and_odd_rows(spark, tmp_path):
    docs = odd_documents(spark)
    assert len(secret_scan.secrets(docs).collect()) == docs.count()
    assert secret_scan.secrets(docs.limit(0)).collect() == []
    text = 'é password: "hunter22" and AKIA' + "AB12" * 4
    documents(spark, [text, None]).write.parquet(str(tmp_path / "documents.parquet"))
    one, two = sorted(secret_scan.secret_spans(spark, str(tmp_path)).collect())
    spans = "assign:2:21,access:27:47"
    assert tuple(one) == (0, 1, 1, 0, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert tuple(two) == (1, 0, 0, 0, hashlib.sha256().hexdigest(), "")
