"""From raw documents to a tokenized training corpus.

Each stage takes (spark, docs, root) and works on all documents that the stage before
it kept. ``run`` stores every stage's result and reads it again, so a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import bpe, host_quality, line_runs, shingle_join, source_mixing
from sightline.llm.work import read_table, stored


def keep_by_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules and their hosts' verdicts keep."""
    return host_quality.only_kept(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of whole lines that an earlier document holds."""
    return line_runs.with_text_left(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return shingle_join.one_of_each(docs, width=5, percent=80)


def sample_to_target_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents sampled so that small sources, languages and topics gain weight."""
    return source_mixing.mix(docs, source_mixing.form_topic(F.col("text"))).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their token ids in place of their text."""
    encode, _ = bpe.coders(spark, bpe.default_vocabulary())
    return docs.select("doc_id", "lang", "source", encode("text").alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", keep_by_quality),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixing", sample_to_target_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
