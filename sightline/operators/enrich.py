"""Intermediate models: conservation status by scope, and sightings enriched
with backbone names, ranks and statuses.

All three joins are left outer equi-joins of the sightings fact against a
small dimension (the crosswalk, the staged backbone and the status pivot).
They are left to Spark's size-based join selection: a dimension under
``spark.sql.autoBroadcastJoinThreshold`` is broadcast and the fact table is
never shuffled; a larger one falls back to a sort-merge join, where adaptive
execution splits skewed keys such as a very common species or the NULL name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import expressions as X

def status_by_scope(staged_assessments: DataFrame) -> DataFrame:
    """One row per assessed name with the greatest code in each named scope.

    "Greatest" is binary text order, not severity. A name assessed only in
    other scopes still gets a row, with three NULLs.
    """
    code = F.col("red_list_category_code")
    aggs = [F.max(F.when(F.col("scopes") == F.lit(scope), code)).alias(name)
            for scope, name in X.STATUS_SCOPES.items()]
    return (staged_assessments.filter(F.col("latest_status"))
            .groupBy("scientific_name").agg(*aggs))


def join_crosswalk(staged_obs: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Attach the crosswalk's mapped name and fallback ranks by observed name."""
    cw = crosswalk.select(F.col("ebird_scientific_name").alias("_cw_key"),
                          F.col("scientific_name").alias("_cw_name"),
                          F.col("order").alias("_cw_order"),
                          F.col("family").alias("_cw_family"))
    return staged_obs.join(cw, staged_obs["ebird_scientific_name"] == cw["_cw_key"], "left")


def join_taxonomy(obs: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Attach backbone order, family and genus by the resolved name."""
    tx = taxonomy.select(F.col("scientific_name").alias("_tx_key"),
                         F.col("order").alias("_tx_order"),
                         F.col("family").alias("_tx_family"),
                         F.col("genus").alias("_tx_genus"))
    return obs.join(tx, obs["scientific_name"] == tx["_tx_key"], "left")


def observations_with_taxonomy(staged_obs: DataFrame, staged_crosswalk: DataFrame,
                               staged_taxonomy: DataFrame, carry=()) -> DataFrame:
    """Every staged sighting with its backbone name and ranks.

    Duplicate keys on either dimension multiply sightings, as a plain join
    does; use the crosswalk and backbone audits to find them. ``carry`` names
    extra sighting columns to keep, after the model's own.
    """
    with_name = (join_crosswalk(staged_obs, staged_crosswalk)
                 .withColumn("scientific_name",
                             X.resolve_name("_cw_name", "ebird_scientific_name")))
    joined = join_taxonomy(with_name, staged_taxonomy)
    return joined.select(
        "sub_id", "country_code", "country_name", "region_name",
        X.coalesce_rank("_tx_order", "_cw_order").alias("order"),
        X.coalesce_rank("_tx_family", "_cw_family").alias("family"),
        X.derive_genus("_tx_genus", "scientific_name").alias("genus"),
        "common_name", "scientific_name", "observation_date", "observation_time",
        "latitude", "longitude", "individual_count", "is_validated", "is_reviewed",
        "is_location_private", *carry,
    )


def observations_with_status(obs_taxonomy: DataFrame, statuses: DataFrame,
                             carry=()) -> DataFrame:
    """Sightings with global and regional status and a time-of-day band."""
    st = statuses.select(F.col("scientific_name").alias("_st_key"),
                         F.col("global_status").alias("_global"),
                         F.col("europe_status").alias("_europe"),
                         F.col("mediterranean_status").alias("_med"))
    joined = obs_taxonomy.join(st, obs_taxonomy["scientific_name"] == st["_st_key"], "left")
    return with_statuses(joined, carry)


def with_statuses(joined: DataFrame, carry=()) -> DataFrame:
    """The enriched columns, from sightings with the three scopes' codes (NULL where there is none)."""
    return joined.select(
        "sub_id", "country_code", "country_name", "region_name", "order", "family", "genus",
        "common_name", "scientific_name", "observation_date", "observation_time",
        X.time_of_day("observation_time").alias("time_of_day"),
        "latitude", "longitude", "individual_count", "is_validated", "is_reviewed",
        "is_location_private",
        X.fill_missing_status("_global").alias("iucn_global_status"),
        X.fill_missing_status(X.regional_status("region_name", "_europe", "_med", "_global"))
        .alias("iucn_regional_status"),
        *carry,
    )
