"""Small document tables that the tests of this folder make up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Made-up rows with gaps, repeats and shapes that real corpora have now and then.
ODD_TEXTS = [None, "", " \n\t ", "one", "\n\n\n", "é ñ 漢字 🙂", "a b c " * 9000, "x" * 70000, "same text here again", "same text here again"]


def documents(spark, texts, source="site", lang="en"):
    """Documents 0, 1, 2 ... with the given texts."""
    return spark.createDataFrame([(i, text, lang, source, len(text or "")) for i, text in enumerate(texts)], SCHEMA)


def odd_documents(spark):
    """Odd texts, a repeated row, NULL in every column, and columns named like intermediate ones."""
    rows = [(i, text, "en" if i % 2 else None, "site" if i % 3 else None, None) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[-1], (None, "text without an id", None, None, None), (None, None, None, None, None)]
    extra = ("host", "words", "lines", "key", "component_id", "score", "topic", "volume", "weight", "ids", "hash", "first", "n", "at")
    df = spark.createDataFrame(rows, SCHEMA)
    return df.selectExpr("*", *[f"'extra' AS {name}" for name in extra])


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Invented text of random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))
