"""Review triage: score unreviewed sightings by how likely they are to fail review.

A logistic regression (Spark ML, trained on the executors) learns from
reviewed sightings whether a sighting was judged invalid. Features are
computed with DataFrame aggregations:

* the count itself (log scale) and its ratio to the species' median count,
  since implausibly large flocks are the commonest reason to reject;
* smoothed invalid rates of the species and of the country among reviewed
  sightings (target encoding with a prior, so rare species borrow strength);
* whether the location is hidden, and the time-of-day band.

Species and country rates are small per-key tables joined back by key.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import expressions as X
from sightline.operators.sightings import exact_medians
from sightline.sources.tables import stored

PRIOR_WEIGHT = 20.0
LABEL = "failed_review"


def _outcomes(reviewed: DataFrame, key: str, name: str) -> DataFrame:
    """Reviewed and failed sightings per key, stored so that Spark knows how small they are."""
    return stored(reviewed.groupBy(F.col(key).alias(f"_{name}_key"))
                  .agg(F.sum(LABEL).alias(f"_{name}_bad"), F.count("*").alias(f"_{name}_n")), name)


def _rate(name: str, prior: float):
    """Smoothed rate of failed reviews among the other sightings with the row's key."""
    bad = F.coalesce(f"_{name}_bad", F.lit(0.0)) - F.coalesce(LABEL, F.lit(0.0))
    n = F.coalesce(f"_{name}_n", F.lit(0)) - F.col(LABEL).isNotNull().cast("int")
    return ((bad + prior * PRIOR_WEIGHT) / (n + PRIOR_WEIGHT)).alias(name)


def review_features(staged: DataFrame) -> DataFrame:
    """Feature columns for every staged sighting, with rates learnt on the labelled ones.

    A row's own label never enters its features.
    """
    reviewed = staged.filter(F.col(LABEL).isNotNull())
    prior = reviewed.agg(F.avg(LABEL)).first()[0] or 0.0
    key = "ebird_scientific_name"
    species = _outcomes(reviewed, key, "species_rate")
    country = _outcomes(reviewed, "country_code", "country_rate")
    medians = stored(exact_medians(staged).withColumnRenamed(key, "_median_key"), "medians")
    out = (staged
           .join(species, F.col(key).eqNullSafe(F.col("_species_rate_key")), "left")
           .join(country, F.col("country_code").eqNullSafe(F.col("_country_rate_key")), "left")
           .join(medians, F.col(key).eqNullSafe(F.col("_median_key")), "left"))
    count = F.greatest(F.col("individual_count"), F.lit(0)).cast("double")
    return out.select(
        *staged.columns,
        F.log1p(count).alias("log_count"),
        F.log1p(count / F.greatest(F.col("species_median"), F.lit(1))).alias("log_ratio"),
        _rate("species_rate", prior),
        _rate("country_rate", prior),
        X.null_safe_flag("is_location_private").cast("double").alias("private"),
        X.time_of_day("observation_time").alias("band"),
    )


def with_label(staged: DataFrame) -> DataFrame:
    """Add the review outcome: 1 when reviewed and judged invalid, 0 when reviewed
    and valid, NULL when not reviewed or the outcome is unknown."""
    known = (F.col("is_reviewed") == F.lit(True)) & F.col("is_validated").isNotNull()
    return staged.withColumn(LABEL, F.when(known, (~F.col("is_validated")).cast("double")))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="band", outputCol="band_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["band_idx"], outputCols=["band_vec"]),
        VectorAssembler(inputCols=["log_count", "log_ratio", "species_rate", "country_rate",
                                   "private", "band_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=50, regParam=0.001),
    ])


def fit_review_model(train_features: DataFrame):
    return _pipeline().fit(train_features)


def fail_probability(model, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.withColumn("fail_probability", vector_to_array("probability")[1])


def validity_scores(staged: DataFrame) -> DataFrame:
    """Unreviewed sightings with their estimated probability of failing review."""
    rows = with_label(staged)
    features = review_features(rows)
    model = fit_review_model(features.filter(F.col(LABEL).isNotNull()))
    unreviewed = features.filter(~X.null_safe_flag("is_reviewed"))
    return (fail_probability(model, unreviewed)
            .select("sub_id", "country_code", "ebird_scientific_name", "observation_date",
                    "individual_count", "is_validated", "fail_probability"))
