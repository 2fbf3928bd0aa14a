"""Conservation status over time: what a new fetch changes, and what held at a sighting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import expressions as X
from sightline.operators import enrich, staging

SCOPES = tuple(X.STATUS_SCOPES.values())


def changed_statuses(old: DataFrame, new: DataFrame) -> DataFrame:
    """_name and the codes old_* and new_* of names for which two status pivots differ."""
    before = old.select(F.col("scientific_name").alias("_name"), *[F.col(c).alias(f"old_{c}") for c in SCOPES])
    after = new.select(F.col("scientific_name").alias("_name"), *[F.col(c).alias(f"new_{c}") for c in SCOPES])
    differs = reduce(lambda a, b: a | b, [~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in SCOPES])
    return before.join(after, "_name", "full").where(differs)


def status_change_impact(obs_taxonomy: DataFrame, old_assessments: DataFrame, new_assessments: DataFrame) -> DataFrame:
    """Sightings whose global or regional status a new assessment snapshot would change.

    Both snapshots are reduced to one row per species and compared first, so only sightings
    of species with a changed code are looked at.
    """
    old, new = (enrich.status_by_scope(staging.stage_assessments(a)) for a in (old_assessments, new_assessments))
    touched = obs_taxonomy.join(changed_statuses(old, new), F.col("scientific_name") == F.col("_name"))
    statuses = {}
    for side in ("old", "new"):
        world, europe, mediterranean = (f"{side}_{scope}" for scope in SCOPES)
        statuses[f"{side}_global"] = X.fill_missing_status(world)
        statuses[f"{side}_regional"] = X.fill_missing_status(X.regional_status("region_name", europe, mediterranean, world))
    return (touched.select("country_code", "scientific_name", "sub_id", "individual_count", "observation_date",
                           *[column.alias(f"{name}_status") for name, column in statuses.items()])
            .where("old_global_status != new_global_status OR old_regional_status != new_regional_status")
            .groupBy("country_code", "scientific_name", "old_global_status", "new_global_status", "old_regional_status", "new_regional_status")
            .agg(F.count("*").alias("sightings"), F.count_distinct("sub_id").alias("checklists"),
                 F.sum("individual_count").alias("individuals"), F.max("observation_date").alias("last_date")))


def status_at_sighting(obs_taxonomy: DataFrame, assessments: DataFrame) -> DataFrame:
    """Enriched sightings with the status that held in the year of each sighting.

    A species' dated codes become one short list per scope, so the join adds no rows; the last
    code up to the sighting's year is then picked from the list. Old and new assessments
    count alike, whether flagged as latest or not.
    """
    code = X.normalize_status("red_list_category_code")
    entry = F.struct(F.col("year_published").cast("int").alias("year"), code.alias("code"))
    history = (assessments.where(F.col("year_published").rlike(r"^[0-9]{4}\z") & F.col("red_list_category_code").isNotNull())
               .groupBy(F.col("taxon_scientific_name").alias("_name"))
               .agg(*[F.collect_set(F.when(F.col("scopes") == scope, entry)).alias(f"_{name}") for scope, name in X.STATUS_SCOPES.items()]))

    def held(name: str):
        so_far = F.filter(f"_{name}", lambda e: e["year"] <= F.year("observation_date"))
        return F.array_max(so_far)["code"]

    joined = obs_taxonomy.join(history, F.col("scientific_name") == F.col("_name"), "left")
    names = dict(zip(("_global", "_europe", "_med"), SCOPES))
    return enrich.with_statuses(joined.withColumns({short: held(name) for short, name in names.items()}))
