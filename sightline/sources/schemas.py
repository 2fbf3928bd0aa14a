"""Declared schemas of every input and output table.

Inputs are always read with these schemas, never inferred. Schemas are Spark
DDL strings, accepted wherever Spark takes a schema (readers, ``from_json``).
"""

from __future__ import annotations

OBSERVATIONS = (
    "countryCode STRING, countryName STRING, regionName STRING, comName STRING, sciName STRING, "
    "obsDt STRING, lat DOUBLE, lng DOUBLE, howMany DOUBLE, obsValid BOOLEAN, obsReviewed BOOLEAN, "
    "locationPrivate BOOLEAN, subId STRING, request_date DATE"
)

# The record fields a landed observation reply carries into the raw table.
OBSERVATION_RECORD = (
    "comName STRING, sciName STRING, obsDt STRING, lat DOUBLE, lng DOUBLE, howMany DOUBLE, "
    "obsValid BOOLEAN, obsReviewed BOOLEAN, locationPrivate BOOLEAN, subId STRING"
)

OBSERVATION_RESPONSES = (
    "response_id BIGINT, countryCode STRING, request_date DATE, attempt INT, status INT, "
    "body STRING, fetched_at TIMESTAMP_NTZ"
)

ASSESSMENTS = (
    "taxon_scientific_name STRING, year_published STRING, red_list_category_code STRING, "
    "scopes STRING, latest BOOLEAN"
)

# Sightings with backbone ranks and conservation status, as the joined tables hold them.
ENRICHED_OBSERVATIONS = (
    "sub_id STRING, country_code STRING, country_name STRING, region_name STRING, `order` STRING, "
    "family STRING, genus STRING, common_name STRING, scientific_name STRING, observation_date DATE, "
    "observation_time STRING, time_of_day STRING, latitude DOUBLE, longitude DOUBLE, "
    "individual_count BIGINT, is_validated BOOLEAN, is_reviewed BOOLEAN, is_location_private BOOLEAN, "
    "iucn_global_status STRING, iucn_regional_status STRING"
)

ASSESSMENT_PAGES = ("page INT, status INT, body STRING")

# Body of one landed assessment page. year_published is read as text so that a
# JSON number keeps its digits.
ASSESSMENT_PAGE_BODY = (
    "assessments ARRAY<STRUCT<taxon_scientific_name: STRING, year_published: STRING, "
    "red_list_category_code: STRING, scopes: ARRAY<STRUCT<description: STRUCT<en: STRING>>>, "
    "latest: BOOLEAN>>"
)

TAXONOMY = (
    "taxonKey BIGINT, scientificName STRING, acceptedTaxonKey BIGINT, acceptedScientificName STRING, "
    "numberOfOccurrences BIGINT, taxonRank STRING, taxonomicStatus STRING, kingdom STRING, "
    "kingdomKey BIGINT, phylum STRING, phylumKey BIGINT, class STRING, classKey BIGINT, "
    "`order` STRING, orderKey BIGINT, family STRING, familyKey BIGINT, genus STRING, genusKey BIGINT, "
    "species STRING, speciesKey BIGINT, iucnRedListCategory STRING"
)

CROSSWALK = (
    "english_name STRING, ebird_scientific_name STRING, scientific_name STRING, `order` STRING, "
    "family STRING"
)

COUNTRIES = (
    "global_code STRING, global_name STRING, region_code STRING, region_name STRING, "
    "sub_region_code STRING, sub_region_name STRING, intermediate_region_code STRING, "
    "intermediate_region_name STRING, country_or_area STRING, m49_code STRING, iso_alpha2_code STRING, "
    "iso_alpha3_code STRING, ldc STRING, lldc STRING, sids STRING"
)

# Header of the semicolon-separated country file, in file order; it maps onto
# COUNTRIES column by column.
COUNTRIES_CSV = (
    "`Global Code` STRING, `Global Name` STRING, `Region Code` STRING, `Region Name` STRING, "
    "`Sub-region Code` STRING, `Sub-region Name` STRING, `Intermediate Region Code` STRING, "
    "`Intermediate Region Name` STRING, `Country or Area` STRING, `M49 Code` STRING, "
    "`ISO-alpha2 Code` STRING, `ISO-alpha3 Code` STRING, `Least Developed Countries (LDC)` STRING, "
    "`Land Locked Developing Countries (LLDC)` STRING, `Small Island Developing States (SIDS)` STRING"
)

INPUTS = {
    "observations": OBSERVATIONS,
    "observation_responses": OBSERVATION_RESPONSES,
    "assessments": ASSESSMENTS,
    "assessment_pages": ASSESSMENT_PAGES,
    "taxonomy": TAXONOMY,
    "crosswalk": CROSSWALK,
    "countries": COUNTRIES,
}


def picked(ddl: str, names) -> str:
    """The part of a schema that declares the named columns, in the given order."""
    types = {part.split(" ")[0].strip("`"): part for part in ddl.split(", ")}
    return ", ".join(types[name] for name in names)
