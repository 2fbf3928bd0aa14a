"""Staging models: clean each raw table into the shape the joins expect.

Each model is a narrow, row-local transformation (filters and projections
only), so it adds no shuffle; Catalyst pushes the NULL filters into the
Parquet scan and prunes every column the caller does not use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import expressions as X

# Raw sighting columns that must be present for a row to be staged. Latitude is
# deliberately not required.
REQUIRED_OBSERVATION_FIELDS = ("countryCode", "countryName", "obsDt", "lng", "subId")


def required_fields_present(cols=REQUIRED_OBSERVATION_FIELDS):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def require_fields(raw: DataFrame) -> DataFrame:
    """Drop raw sightings lacking a country, date text, longitude or checklist."""
    return raw.filter(required_fields_present())


def missing_field_reasons(cols=REQUIRED_OBSERVATION_FIELDS):
    """Array of the names of the required columns that are NULL, in order."""
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
                    lambda x: x.isNotNull())


def stage_observations(raw: DataFrame, carry=()) -> DataFrame:
    """Raw sightings to the 14 staged columns (plus any ``carry`` columns, last).

    Required fields are enforced, the date text is parsed as a zone-less
    wall-clock time, the polar region is filled and counts default to 1.
    Repeated rows are kept.
    """
    dt = X.parse_datetime("obsDt")
    return (require_fields(raw)
            .withColumn("_dt", dt)
            .select(
                F.col("subId").alias("sub_id"),
                F.col("countryCode").alias("country_code"),
                F.col("countryName").alias("country_name"),
                X.fill_region("regionName", "countryCode").alias("region_name"),
                F.col("comName").alias("common_name"),
                F.col("sciName").alias("ebird_scientific_name"),
                X.datetime_date("_dt").alias("observation_date"),
                X.datetime_time("_dt").alias("observation_time"),
                F.col("lat").alias("latitude"),
                F.col("lng").alias("longitude"),
                X.default_count("howMany").alias("individual_count"),
                F.col("obsValid").alias("is_validated"),
                F.col("obsReviewed").alias("is_reviewed"),
                F.col("locationPrivate").alias("is_location_private"),
                *carry,
            ))


def stage_assessments(raw: DataFrame) -> DataFrame:
    """Latest assessments only, with legacy category codes mapped to current ones."""
    return (raw.filter(F.col("latest"))
            .select(
                F.col("taxon_scientific_name").alias("scientific_name"),
                F.col("year_published").alias("year"),
                X.normalize_status("red_list_category_code").alias("red_list_category_code"),
                F.col("scopes"),
                F.col("latest").alias("latest_status"),
            ))


def accepted_species(taxonomy: DataFrame) -> DataFrame:
    return taxonomy.filter((F.col("taxonRank") == "SPECIES")
                           & (F.col("taxonomicStatus") == "ACCEPTED"))


def exclude_hybrids(taxonomy: DataFrame) -> DataFrame:
    """Drop hybrid names (``A x B``) and rows without a species name."""
    return taxonomy.filter(F.col("species").isNotNull() & ~F.col("species").contains(" x "))


def exclude_unplaced(taxonomy: DataFrame) -> DataFrame:
    """Drop taxa with no family or order, which are not placed in the tree."""
    return taxonomy.filter(F.col("family").isNotNull() & F.col("order").isNotNull())


def stage_taxonomy(raw: DataFrame) -> DataFrame:
    """Accepted, placed, non-hybrid species with order, family and genus.

    Not deduplicated: a name accepted under two keys gives two rows.
    """
    return (exclude_unplaced(exclude_hybrids(accepted_species(raw)))
            .select("order", "family", "genus", F.col("species").alias("scientific_name")))


def stage_crosswalk(raw: DataFrame) -> DataFrame:
    """The observed-to-backbone name map, unchanged and unfiltered."""
    return raw.select("english_name", "ebird_scientific_name", "scientific_name", "family", "order")
