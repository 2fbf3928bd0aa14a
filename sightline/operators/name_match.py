"""Matches assessed names that the backbone lacks: as synonyms, then by spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions import expressions as X
from sightline.operators.audits import first_two_words


def deletions(name: str, most: int) -> Column:
    """All texts that up to ``most`` single-character deletions make of a name."""
    found = F.array(F.col(name))
    for _ in range(most):
        shorter = F.flatten(F.transform(found, lambda text: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
            lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))))
        found = F.array_distinct(F.concat(found, shorter))
    return found


def close_names(names: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """(name, target, distance) for all pairs within ``most`` edits.

    Two such names have a text in common that deletions alone make of both, so candidates meet
    on those texts, not in a comparison of all pairs. The exact edit distance then decides.
    """
    met = (names.select("name", F.explode(deletions("name", most)).alias("short"))
           .join(targets.select("target", F.explode(deletions("target", most)).alias("short")), "short")
           .select("name", "target").distinct())
    return met.withColumn("distance", F.levenshtein("name", "target")).where(F.col("distance") <= most)


def assessment_name_match(assessments: DataFrame, taxonomy: DataFrame, staged_taxonomy: DataFrame,
                          obs_status: DataFrame, max_distance: int = 2) -> DataFrame:
    """The backbone species meant by each latest assessed name that equals none.

    ``sightings`` counts the matched species' sightings that lack a status today.
    """
    targets = staged_taxonomy.select(F.col("scientific_name").alias("target")).distinct()
    names = (assessments.where("latest").select(F.col("taxon_scientific_name").alias("name")).distinct()
             .join(targets, F.col("name") == F.col("target"), "left_anti"))
    synonyms = (taxonomy.where((F.col("taxonRank") == "SPECIES") & F.col("taxonomicStatus").contains("SYNONYM"))
                .select(first_two_words("scientificName").alias("name"), F.col("species").alias("target")).distinct()
                .join(targets, "target", "left_semi"))
    meant = names.join(synonyms, "name").groupBy("name").agg(
        F.count("*").alias("n"), F.min("target").alias("matched_name"), F.lit("synonym").alias("method"), F.lit(None).cast("int").alias("distance"))
    rest = names.join(meant, "name", "left_anti")
    least = close_names(rest, targets, max_distance).groupBy("name", "distance").agg(F.count("*").alias("n"), F.min("target").alias("target"))
    spelled = least.groupBy("name").agg(F.min(F.struct("distance", "n", "target")).alias("best")).select(
        "name", "best.n", F.col("best.target").alias("matched_name"), F.lit("spelling").alias("method"), "best.distance")
    found = names.join(meant.unionByName(spelled), "name", "left")
    one = F.col("n") == 1
    matched = found.select(
        F.col("name").alias("taxon_scientific_name"), F.when(one, F.col("matched_name")).alias("matched_name"),
        F.when(one, F.col("method")).when(F.col("n") > 1, "ambiguous").otherwise("none").alias("method"),
        F.when(one, F.col("distance")).alias("distance"))
    # The few matched names reduce the sightings before they are counted.
    wanted = matched.select(F.col("matched_name").alias("_name")).where("_name is not null").distinct()
    unknown = (obs_status.where(F.col("iucn_global_status") == X.MISSING_DATA)
               .join(wanted, F.col("scientific_name") == F.col("_name"), "left_semi")
               .groupBy(F.col("scientific_name").alias("_name")).agg(F.count("*").alias("_n")))
    return (matched.join(unknown, F.col("matched_name") == F.col("_name"), "left")
            .select("taxon_scientific_name", "matched_name", "method", "distance", F.coalesce("_n", F.lit(0)).cast("bigint").alias("sightings")))
