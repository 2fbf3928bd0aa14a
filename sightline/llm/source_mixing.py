"""Sampling of documents so that sources, languages and topics reach target shares.

The text volume is summed per cell (source, language, topic). Iterative proportional
fitting then rakes the cells' weights: it scales them to the target share of each
source, then of each language, then of each topic, and repeats until all three hold.
A document stays with the probability that its cell's volume needs, drawn from a hash
of its doc_id, so every run picks the same documents. Probabilities are scaled so that
the cells most in demand, with ``whole_share`` of all text, keep every document; the
others are thinned in proportion. No document is ever repeated, so shares miss their
targets by what those few cells lack; with a ``whole_share`` of 0 they are met, but the
scarcest cell then decides how much text stays.

A missing source, language or topic counts as a value of its own, the empty text. NULL
and empty texts have no volume to weigh; they keep the probability of their cell, which
is 1 if the cell has no text at all. Rows that share a doc_id are drawn together.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.work import read_table, stored

DIMENSIONS = ("source", "lang", "topic")


def form_topic(text: Column) -> Column:
    """Topic class for corpora without topic labels, by the form of the text."""
    chars = F.length(F.coalesce(text, F.lit("")))
    lines = 1 + chars - F.length(F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit("")))
    return F.when(chars < 80 * lines, "list").when(chars < 1000, "note").when(chars < 5000, "article").otherwise("long read")


def tempered(cells: DataFrame, dimension: str, exponent: float) -> DataFrame:
    """Target shares that grow with a power below 1 of each value's volume."""
    totals = cells.groupBy(dimension).agg(F.pow(F.sum("volume"), F.lit(exponent)).alias("target"))
    return totals.where("target > 0")


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = 0.005,
         max_sweeps: int = 40) -> DataFrame:
    """``cells`` with ``weight``, whose sums follow the targets of each dimension.

    ``targets`` holds for each dimension a table of (value, target); only the ratios of
    targets matter. A value without a target gets the weight 0. Each sweep is stored, and
    one number, the largest relative miss, decides whether another one follows. Targets
    that contradict each other cannot all be met; the last sweep then stands.
    """
    cells = cells.withColumn("weight", F.col("volume").cast("double"))
    shares = {}
    for name, target in targets.items():
        total = target.agg(F.sum("target")).first()[0] or 1.0
        shares[name] = stored(target.select(name, (F.col("target") / total).alias("share")), f"share-{name}")
    whole = float(cells.agg(F.sum("volume")).first()[0] or 0)
    for _ in range(max_sweeps):
        miss = F.lit(0.0)
        for name, share in shares.items():
            sums = cells.groupBy(name).agg(F.sum("weight").alias("now"))
            factor = sums.join(share, name, "left").select(name, F.when(
                F.col("now") > 0, F.coalesce("share", F.lit(0.0)) * whole / F.col("now")).otherwise(0.0).alias("factor"))
            miss = F.greatest(miss, F.when(F.col("weight") > 0, F.abs(F.col(f"factor_{name}") - 1)).otherwise(0.0))
            cells = (cells.join(factor.withColumnRenamed("factor", f"factor_{name}"), name)
                     .withColumn("weight", F.col("weight") * F.col(f"factor_{name}")))
        cells = stored(cells.withColumn("miss", miss).drop(*[f"factor_{name}" for name in shares]), "raked-cells")
        worst = cells.agg(F.max("miss")).first()[0]
        cells = cells.drop("miss")
        if not worst or worst < tolerance:
            break
    return cells


def mix(docs: DataFrame, topic: Column, targets: Mapping[str, DataFrame] | None = None,
        exponent: float = 0.85, whole_share: float = 0.05, seed: int = 7) -> DataFrame:
    """The sampled rows of ``docs``, with ``_chance``, the probability each row had.

    Without ``targets`` the shares are tempered: each value's volume to the power of
    ``exponent``, which takes from large sources in favour of small ones.
    """
    keys = {f"_{name}": F.coalesce(column, F.lit("")) for name, column in
            (("source", F.col("source")), ("lang", F.col("lang")), ("topic", topic))}
    keyed = docs.withColumns(keys)
    cells = stored(keyed.groupBy(*[F.col(f"_{name}").alias(name) for name in DIMENSIONS])
                   .agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("volume")), "cells")
    raked = rake(cells, targets or {name: tempered(cells, name, exponent) for name in DIMENSIONS})
    demand = F.col("weight") / F.col("volume")
    full = raked.where("volume > 0").agg(F.percentile(demand, 1 - whole_share, F.col("volume"))).first()[0] or 1.0
    chance = F.when(F.col("volume") > 0, F.least(demand / full, F.lit(1.0))).otherwise(1.0)
    chances = raked.select(*[F.col(name).alias(f"_{name}") for name in DIMENSIONS], chance.alias("_chance"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**31)) / 2**31
    return (keyed.join(chances, [f"_{name}" for name in DIMENSIONS]).where(draw < F.col("_chance"))
            .drop(*[f"_{name}" for name in DIMENSIONS]))


def source_mixing(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents sampled to tempered source, language and topic shares."""
    docs = read_table(spark, root, "documents")
    return mix(docs, form_topic(F.col("text"))).select("doc_id", "source", "lang", "n_chars", "_chance", "text").withColumnRenamed("_chance", "chance")
