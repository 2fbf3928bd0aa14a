"""Token ids and decoded texts against the library that defines the vocabulary file."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from sightline.llm import bpe
from tests.llm.documents import ODD_TEXTS, documents, prose


def made_up_texts() -> list:
    rng = random.Random(9)
    letters = "aaabbeeinorst  \n\t'.,019éßñДж漢字🙂 ‍́"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(400)]
    return [*ODD_TEXTS, *texts, "<|endoftext|> in <|endoftext|>text", "don't we'll I'M", "a" * 999, " " * 99 + "x", prose(1, 500)]


def test_ids_and_texts_equal_the_library(spark):
    texts, file = made_up_texts(), bpe.default_vocabulary()
    library = Tokenizer.from_file(file)
    library.no_truncation()
    library.no_padding()
    for r in bpe.round_trip(documents(spark, texts), file).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
