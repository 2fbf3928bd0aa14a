"""Every operator on documents with gaps, repeats and clashing column names, and on none at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sightline.llm import bpe, context_model, host_quality, line_runs, repeated_bytes, shingle_join, source_mixing, toxic_spans
from sightline.llm.work import stored
from tests.llm.documents import SCHEMA, documents, odd_documents, prose

#: Operator, and whether rows without a doc_id are in its result.
OPERATORS = {
    "context model": (lambda docs: context_model.score_texts(docs, F.col("doc_id") > 2), True),
    "line runs": (line_runs.without_repeated_runs, True),
    "toxic spans": (lambda docs: toxic_spans.tag(docs, toxic_spans.train([], toxic_spans.np.zeros(0))), True),
    "host quality": (lambda docs: host_quality.judge(docs, carried=docs.columns), True),
    "shingle join": (shingle_join.near_duplicates, False),
    "byte pairs": (lambda docs: bpe.round_trip(docs, bpe.default_vocabulary()), True),
    "repeated bytes": (repeated_bytes.without_repeats, False),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_no_row_is_lost(spark, name):
    operator, with_all = OPERATORS[name]
    docs = odd_documents(spark)
    assert len(operator(docs).collect()) == docs.where(F.lit(with_all) | F.col("doc_id").isNotNull()).count()
    assert operator(docs.limit(0)).collect() == []


def test_mixing_takes_odd_rows(spark):
    docs = odd_documents(spark)
    mixed = source_mixing.mix(docs, source_mixing.form_topic(F.col("text"))).select(*docs.columns)
    assert 0 < len(mixed.collect()) <= docs.count()
    assert source_mixing.mix(docs.limit(0), F.lit("any")).collect() == []


def test_pipeline_stages_on_odd_and_on_no_rows(spark):
    whole = documents(spark, [prose(n, 60) for n in range(20)] + [prose(3, 60) + " tail"])
    for docs in (odd_documents(spark).select(*whole.columns).union(whole), spark.createDataFrame([], SCHEMA)):
        for name, stage in corpus_pipeline.STAGES:
            before, docs = docs, stored(stage(spark, docs, ""), "stage")
            if name != corpus_pipeline.STAGES[-1][0]:
                assert docs.dtypes == before.dtypes
        assert (docs.count() > 0) == (before.count() > 0)
