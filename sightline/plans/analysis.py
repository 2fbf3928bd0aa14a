"""Analysis and audit jobs over the raw tables under one root folder.

Each job builds the models it needs with :class:`~sightline.plans.models.Models`
and applies one operator from :mod:`sightline.operators.sightings` or
:mod:`sightline.operators.audits`; see those modules for the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import audits, marts
from sightline.operators import sightings as S
from sightline.plans.models import Models, enriched_sightings


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return Models(spark, root).observations_with_status


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return Models(spark, root).stage_observations


# -- enriched sightings -------------------------------------------------------

def daily_species_richness(spark: SparkSession, root: str) -> DataFrame:
    return S.daily_species_richness(_enriched(spark, root))


def threatened_sightings(spark: SparkSession, root: str) -> DataFrame:
    return S.threatened_sightings(_enriched(spark, root))


def regional_status_disagreement(spark: SparkSession, root: str) -> DataFrame:
    return S.regional_status_disagreement(_enriched(spark, root))


def first_sightings(spark: SparkSession, root: str) -> DataFrame:
    return S.first_sightings(_enriched(spark, root))


def time_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    return S.time_of_day_profile(_enriched(spark, root))


def monthly_country_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.monthly_country_summary(_enriched(spark, root))


def top_species_per_country_day(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return S.top_species_per_country_day(_enriched(spark, root), k)


def taxon_rollup(spark: SparkSession, root: str) -> DataFrame:
    return S.taxon_rollup(_enriched(spark, root))


def region_country_cube(spark: SparkSession, root: str) -> DataFrame:
    return S.region_country_cube(_enriched(spark, root))


def species_range_extent(spark: SparkSession, root: str) -> DataFrame:
    return S.species_range_extent(_enriched(spark, root))


def yearly_species_totals(spark: SparkSession, root: str) -> DataFrame:
    return S.yearly_species_totals(_enriched(spark, root))


def region_pivot_totals(spark: SparkSession, root: str) -> DataFrame:
    return S.region_pivot_totals(_enriched(spark, root))


def missing_status_species(spark: SparkSession, root: str) -> DataFrame:
    m = Models(spark, root)
    return S.missing_status_species(m.observations_with_status, m.stage_taxonomy,
                                    m.status_by_scope)


def approx_species_richness(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_species_richness(_enriched(spark, root))


# With ``enriched``, a table that ``refresh_enriched`` keeps, these two read only their dates.

def weekly_trend(spark: SparkSession, root: str, as_of=None,
                 enriched: str | None = None) -> DataFrame:
    return S.weekly_trend(enriched_sightings(spark, root, enriched), as_of)


def rolling_eight_day_series(spark: SparkSession, root: str, first=None, last=None,
                             enriched: str | None = None) -> DataFrame:
    return S.rolling_eight_day_series(enriched_sightings(spark, root, enriched),
                                      *marts.date_range(first, last))


# -- staged sightings ----------------------------------------------------------

def approx_distinct_checklists(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_distinct_checklists(_staged(spark, root))


def approx_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_count_quantiles(_staged(spark, root))


def count_outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    return S.count_outlier_flags(_staged(spark, root))


def checklist_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.checklist_summary(_staged(spark, root))


def observer_effort(spark: SparkSession, root: str) -> DataFrame:
    return S.observer_effort(S.checklist_summary(_staged(spark, root), repeats=False))


def private_location_share(spark: SparkSession, root: str) -> DataFrame:
    return S.private_location_share(_staged(spark, root))


def unvalidated_sightings_report(spark: SparkSession, root: str) -> DataFrame:
    return S.unvalidated_sightings_report(_staged(spark, root))


def grid_cell_density(spark: SparkSession, root: str) -> DataFrame:
    return S.grid_cell_density(_staged(spark, root))


def non_species_sightings(spark: SparkSession, root: str) -> DataFrame:
    return S.non_species_sightings(_staged(spark, root))


# -- audits ----------------------------------------------------------------------

def crosswalk_gaps(spark: SparkSession, root: str) -> DataFrame:
    m = Models(spark, root)
    return audits.crosswalk_gaps(m.stage_observations, m.raw("crosswalk"))


def crosswalk_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    m = Models(spark, root)
    return audits.crosswalk_duplicate_keys(m.raw("crosswalk"), m.stage_observations)


def taxonomy_duplicate_species(spark: SparkSession, root: str) -> DataFrame:
    return audits.taxonomy_duplicate_species(Models(spark, root).stage_taxonomy)


def latest_flag_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audits.latest_flag_conflicts(Models(spark, root).raw("assessments"))


def status_history(spark: SparkSession, root: str) -> DataFrame:
    return audits.status_history(Models(spark, root).raw("assessments"))


def late_sightings(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_sightings(Models(spark, root).raw("observations"))


def country_name_consistency(spark: SparkSession, root: str) -> DataFrame:
    m = Models(spark, root)
    return audits.country_name_consistency(m.raw("observations"), m.raw("countries"))


def duplicate_day_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_day_audit(Models(spark, root).raw("observations"))


def crosswalk_target_check(spark: SparkSession, root: str) -> DataFrame:
    m = Models(spark, root)
    return audits.crosswalk_target_check(m.raw("crosswalk"), m.stage_taxonomy)


def taxonomy_placement_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audits.taxonomy_placement_conflicts(Models(spark, root).stage_taxonomy)


def assessment_category_counts(spark: SparkSession, root: str) -> DataFrame:
    return audits.assessment_category_counts(Models(spark, root).stage_assessments)


def crosswalk_build(spark: SparkSession, root: str) -> DataFrame:
    m = Models(spark, root)
    return audits.crosswalk_build(m.raw("observations"), m.raw("taxonomy"), m.stage_taxonomy)


def synonym_resolution(spark: SparkSession, root: str) -> DataFrame:
    return audits.synonym_resolution(spark, Models(spark, root).raw("taxonomy"))


def daily_summaries(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    return S.dated_summaries(_enriched(spark, root), *marts.date_range(first, last))


def validity_classifier(spark: SparkSession, root: str) -> DataFrame:
    from sightline.operators import review
    return review.validity_scores(_staged(spark, root))


def reporting_frequency(spark: SparkSession, root: str) -> DataFrame:
    return S.reporting_frequency(_enriched(spark, root))
