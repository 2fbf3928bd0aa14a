"""Runnable jobs over the raw tables stored under one root folder.

Every job takes a Spark session and the root folder holding the raw tables
(``<root>/<table>.parquet``), plus keyword parameters, and returns a lazy
DataFrame. Jobs that store tables write them under a fresh folder of the
cluster's shared work folder (see :func:`sightline.sources.tables.work_root`)
and return what they read back.

Reference dates default to the current date in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions import expressions as X
from sightline.operators import marts, quality
from sightline.plans.models import Models, enriched_sightings


def stage_observations(spark: SparkSession, root: str) -> DataFrame:
    return Models(spark, root).stage_observations


def stage_assessments(spark: SparkSession, root: str) -> DataFrame:
    return Models(spark, root).stage_assessments


def stage_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    return Models(spark, root).stage_taxonomy


def stage_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return Models(spark, root).stage_crosswalk


def status_by_scope(spark: SparkSession, root: str) -> DataFrame:
    return Models(spark, root).status_by_scope


def observations_with_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    return Models(spark, root).observations_with_taxonomy


def observations_with_status(spark: SparkSession, root: str) -> DataFrame:
    return Models(spark, root).observations_with_status


def weekly_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return Models(spark, root).weekly_summary(as_of)


def species_by_status(spark: SparkSession, root: str, as_of=None,
                      enriched: str | None = None) -> DataFrame:
    """Distinct species and individuals per date and global status of the summary.

    The summary's day totals do not enter this result, so the summary groups
    are aggregated without them (one scan, no join back). With ``enriched``, a
    table that ``refresh_enriched`` keeps, only the window's dates are read.
    """
    rows = enriched_sightings(spark, root, enriched)
    return marts.species_by_status(marts.summarize(marts.trailing_days(rows, as_of)))


def observation_datetime_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw date text with the date and time staging reads from it."""
    texts = Models(spark, root).raw("observations").select("obsDt").filter(
        F.col("obsDt").isNotNull()).distinct()
    parsed = X.parse_datetime("obsDt")
    return texts.select("obsDt", X.datetime_date(parsed).alias("observation_date"),
                        X.datetime_time(parsed).alias("observation_time"))


def _model_frames(m: Models) -> dict[str, DataFrame]:
    """The asserted models. The sightings with status are the sightings with
    taxonomy joined to a table with one row per name, so they have the same
    rows and the same values in every shared column: one pass counts both."""
    return {
        "stage_observations": m.stage_observations,
        "stage_assessments": m.stage_assessments,
        "stage_taxonomy": m.stage_taxonomy,
        "stage_crosswalk": m.stage_crosswalk,
        "observations_with_taxonomy": m.observations_with_status,
        "observations_with_status": m.observations_with_status,
    }


def not_null_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_null_report(_model_frames(Models(spark, root)))


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_null_violations(Models(spark, root).observations_with_status)
