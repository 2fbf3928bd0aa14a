"""Shares of the sampled text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sightline.llm import source_mixing
from tests.llm.documents import SCHEMA


def corpus(spark):
    """Made-up documents: one source holds most of them, in two languages and two topics."""
    rows = [(n, "word " * (10 + n % 7), "en" if n % 3 else "de", "large" if n % 10 else "small", n % 2) for n in range(8000)]
    return spark.createDataFrame(rows, SCHEMA)


def shares(df, column):
    rows = df.groupBy(column).agg(F.sum(F.length("text")).alias("n")).collect()
    return {r[column]: r["n"] / sum(x["n"] for x in rows) for r in rows}


def test_sample_follows_the_targets_of_all_three_dimensions(spark):
    wanted = {"source": {"large": 0.6, "small": 0.4}, "lang": {"en": 0.5, "de": 0.5}, "topic": {"0": 0.3, "1": 0.7}}
    targets = {name: spark.createDataFrame([*some.items()], f"{name} string, target double") for name, some in wanted.items()}
    docs = corpus(spark).withColumn("topic", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("string"))
    mixed = source_mixing.mix(docs, F.col("topic"), targets, whole_share=0)
    for name, some in wanted.items():
        assert shares(mixed, name) == pytest.approx(some, abs=0.04)
    assert sorted(r[0] for r in mixed.select("doc_id").collect()) == sorted(
        r[0] for r in source_mixing.mix(docs, F.col("topic"), targets, whole_share=0).select("doc_id").collect())


def test_tempered_shares_favour_small_sources(spark):
    docs = corpus(spark)
    before, after = shares(docs, "source"), shares(source_mixing.mix(docs, F.lit("any"), exponent=0.5), "source")
    assert before["small"] < 0.11 and after["small"] > 0.2
