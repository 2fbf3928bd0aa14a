"""Audits of the raw tables and dimensions, and the name-map builders.

These find the rows that make the joins misbehave: observed names the
crosswalk cannot map or maps twice, backbone names accepted twice, repeated
or conflicting assessments, repeated raw rows and country tags that disagree
with the country list. Large inputs (the sightings) are always aggregated to
one row per name or key before they meet a dimension, so every join here is
between small tables.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import expressions as X
from sightline.operators import staging
from sightline.sources import tables


def crosswalk_gaps(staged: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Observed names with no crosswalk row, with how often they were seen."""
    per_name = (staged.filter(F.col("ebird_scientific_name").isNotNull())
                .groupBy("ebird_scientific_name")
                .agg(F.min("common_name").alias("common_name"),
                     F.count("*").alias("sightings"),
                     F.count_distinct("sub_id").alias("checklists"),
                     F.sum("individual_count").alias("individuals"),
                     F.min("observation_date").alias("first_date"),
                     F.max("observation_date").alias("last_date")))
    keys = crosswalk.select(F.col("ebird_scientific_name").alias("_key")).distinct()
    return per_name.join(keys, per_name["ebird_scientific_name"] == keys["_key"], "left_anti")


def crosswalk_duplicate_keys(crosswalk: DataFrame, staged: DataFrame) -> DataFrame:
    """Observed names mapped by two or more crosswalk rows, and the rows they add."""
    dupes = (crosswalk.filter(F.col("ebird_scientific_name").isNotNull())
             .groupBy("ebird_scientific_name")
             .agg(F.count("*").alias("mappings"),
                  F.count_distinct("scientific_name").alias("targets"))
             .filter(F.col("mappings") >= 2))
    seen = (staged.groupBy(F.col("ebird_scientific_name").alias("_key"))
            .agg(F.count("*").alias("_sightings")))
    joined = dupes.join(seen, dupes["ebird_scientific_name"] == seen["_key"], "left")
    sightings = F.coalesce(F.col("_sightings"), F.lit(0)).cast("bigint")
    return joined.select("ebird_scientific_name", "mappings", "targets",
                         sightings.alias("sightings"),
                         (sightings * (F.col("mappings") - 1)).alias("extra_rows"))


def taxonomy_duplicate_species(staged_taxonomy: DataFrame) -> DataFrame:
    return (staged_taxonomy.groupBy("scientific_name")
            .agg(F.count("*").alias("rows"),
                 F.count_distinct("family").alias("families"),
                 F.count_distinct("order").alias("orders"))
            .filter(F.col("rows") >= 2))


def sorted_distinct(c) -> Column:
    """Distinct non-NULL values of a group in binary order."""
    return F.array_sort(F.collect_set(c))


def latest_flag_conflicts(assessments: DataFrame) -> DataFrame:
    return (assessments.filter(F.col("latest"))
            .groupBy("taxon_scientific_name", "scopes")
            .agg(F.count("*").alias("latest_rows"),
                 sorted_distinct("red_list_category_code").alias("codes"),
                 sorted_distinct("year_published").alias("years"))
            .filter(F.col("latest_rows") >= 2))


def status_history(assessments: DataFrame) -> DataFrame:
    """Per species, scope and year: current codes, latest flag and the previous year."""
    per_year = (assessments.groupBy("taxon_scientific_name", "scopes", "year_published")
                .agg(sorted_distinct(X.normalize_status("red_list_category_code")).alias("codes"),
                     F.coalesce(F.max(F.col("latest") == F.lit(True)), F.lit(False))
                     .alias("any_latest")))
    earlier = Window.partitionBy("taxon_scientific_name", "scopes").orderBy(
        F.col("year_published").asc_nulls_first())
    previous = F.lag("year_published").over(earlier)
    return per_year.withColumn(
        "previous_year", F.when(F.col("year_published").isNotNull(), previous))


def late_sightings(raw: DataFrame) -> DataFrame:
    """Staged sightings whose request date is after the day they were made."""
    parsed = X.datetime_date(X.parse_datetime("obsDt"))
    rows = (staging.require_fields(raw)
            .select(F.col("countryCode").alias("country_code"), parsed.alias("_date"),
                    F.col("subId").alias("sub_id"),
                    X.default_count("howMany").alias("individual_count"), "request_date")
            .filter(F.col("_date").isNotNull() & (F.col("_date") < F.col("request_date"))))
    return (rows.withColumn("delay_days", F.datediff("request_date", "_date"))
            .groupBy("country_code", "delay_days")
            .agg(F.count("*").alias("sightings"),
                 F.count_distinct("sub_id").alias("checklists"),
                 F.sum("individual_count").alias("individuals")))


def country_name_consistency(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Raw (code, name, region) triples matching no country row, NULL-safely."""
    triples = (raw.groupBy("countryCode", "countryName", "regionName")
               .agg(F.count("*").alias("rows")))
    listed = countries.select(F.col("iso_alpha2_code").alias("_c"),
                              F.col("country_or_area").alias("_n"),
                              F.col("region_name").alias("_r")).distinct()
    cond = (triples["countryCode"].eqNullSafe(listed["_c"])
            & triples["countryName"].eqNullSafe(listed["_n"])
            & triples["regionName"].eqNullSafe(listed["_r"]))
    return triples.join(listed, cond, "left_anti")


def duplicate_day_audit(raw: DataFrame) -> DataFrame:
    """Country-days of the raw table holding exact repeated rows.

    Rows are shuffled by checklist, which keeps similar ones side by side, so they compress well.
    """
    copies = raw.repartition("countryCode", "request_date", "subId").groupBy(*raw.columns).agg(F.count("*").alias("_copies"))
    repeated = F.col("_copies") > 1
    return (copies.groupBy("countryCode", "request_date")
            .agg(F.sum("_copies").alias("rows"),
                 F.sum(F.col("_copies") - 1).alias("repeated_rows"),
                 F.count_distinct(F.when(repeated, F.col("subId"))).alias("repeated_checklists"),
                 F.max("_copies").alias("_most"))
            .filter(F.col("_most") > 1)
            .drop("_most"))


def crosswalk_target_check(crosswalk: DataFrame, staged_taxonomy: DataFrame) -> DataFrame:
    """Crosswalk rows whose target is missing or not an accepted backbone species."""
    names = staged_taxonomy.select(F.col("scientific_name").alias("_tx")).distinct()
    joined = crosswalk.join(names, crosswalk["scientific_name"] == names["_tx"], "left")
    target = F.col("scientific_name")
    reason = (F.when(target.isNull(), "null_target")
              .when((target != X.NOT_EXIST) & F.col("_tx").isNull(), "not_in_backbone"))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("english_name", "ebird_scientific_name", "scientific_name", "order",
                    "family", "reason"))


def taxonomy_placement_conflicts(staged_taxonomy: DataFrame) -> DataFrame:
    """Genera under several families and families under several orders."""
    genus = (staged_taxonomy.filter(F.col("genus").isNotNull()).groupBy("genus")
             .agg(sorted_distinct("family").alias("parents"),
                  F.count_distinct("scientific_name").alias("species"))
             .select(F.lit("genus").alias("level"), F.col("genus").alias("name"), "parents",
                     "species"))
    family = (staged_taxonomy.groupBy("family")
              .agg(sorted_distinct("order").alias("parents"),
                   F.count_distinct("scientific_name").alias("species"))
              .select(F.lit("family").alias("level"), F.col("family").alias("name"), "parents",
                      "species"))
    return genus.unionByName(family).filter(F.size("parents") >= 2)


def assessment_category_counts(staged_assessments: DataFrame) -> DataFrame:
    return (staged_assessments.groupBy("scopes", "red_list_category_code")
            .agg(F.count_distinct("scientific_name").alias("species"),
                 F.count("*").alias("assessments")))


def first_two_words(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.array_join(F.slice(F.split(c, " "), 1, 2), " ")


def crosswalk_build(raw_observations: DataFrame, taxonomy: DataFrame,
                    staged_taxonomy: DataFrame) -> DataFrame:
    """Derive the observed-to-backbone name map by exact and synonym matching.

    Observed names are reduced to one row each before matching, and both
    matching tables (accepted names, synonym binomials) are per-name
    aggregates, so the sightings are scanned once and never joined whole.
    """
    observed = (raw_observations.filter(F.col("sciName").isNotNull())
                .groupBy(F.col("sciName").alias("ebird_scientific_name"))
                .agg(F.min("comName").alias("english_name")))
    accepted = (staged_taxonomy.groupBy(F.col("scientific_name").alias("_name"))
                .agg(F.min("order").alias("_order"), F.min("family").alias("_family")))
    synonyms = (taxonomy.filter((F.col("taxonRank") == "SPECIES")
                                & F.col("taxonomicStatus").contains("SYNONYM"))
                .groupBy(first_two_words("scientificName").alias("_binomial"))
                .agg(F.count_distinct("species").alias("_targets"),
                     F.min("species").alias("_target")))
    exact = observed.join(accepted.select(F.col("_name").alias("_exact")),
                          observed["ebird_scientific_name"] == F.col("_exact"), "left")
    matched = exact.join(synonyms, exact["ebird_scientific_name"] == synonyms["_binomial"],
                         "left")
    method = (F.when(F.col("_exact").isNotNull(), "exact")
              .when(F.col("_targets") == 1, "synonym")
              .when(F.col("_targets") > 1, "ambiguous")
              .otherwise("none"))
    chosen = (F.when(F.col("_exact").isNotNull(), F.col("_exact"))
              .when(F.col("_targets") == 1, F.col("_target")))
    named = matched.select("ebird_scientific_name", "english_name", method.alias("method"),
                           chosen.alias("_chosen"))
    ranked = named.join(accepted, named["_chosen"] == accepted["_name"], "left")
    return ranked.select(
        "ebird_scientific_name", "english_name",
        F.coalesce(F.col("_chosen"), F.lit(X.NOT_EXIST)).alias("scientific_name"),
        "method", F.col("_order").alias("order"), F.col("_family").alias("family"))


def synonym_resolution(spark, taxonomy: DataFrame) -> DataFrame:
    """Follow accepted-key links from every backbone record to where they stop.

    Pointer jumping: each round replaces every record's current target with
    its target's target and adds the hop counts, so a chain of length L is
    resolved in about log2(L) rounds of one join each. A record whose chain
    reaches a record without a further link is ``resolved``; one whose link
    points outside the table is ``dangling`` (resolved fields from the last
    record reached); one that never reaches either is in or leads into a
    ``cycle`` (resolved fields NULL, hops = moves until a record repeats).
    Each round's state is written to the shared work folder, so lineage stays
    one round deep and a lost executor recomputes one round.
    """
    keys = taxonomy.select("taxonKey", "acceptedTaxonKey", "species")
    present = keys.select(F.col("taxonKey").alias("_k"))
    step = (keys.join(present, keys["acceptedTaxonKey"] == present["_k"], "left")
            .select("taxonKey",
                    F.when(F.col("acceptedTaxonKey").isNull()
                           | (F.col("acceptedTaxonKey") == F.col("taxonKey")), F.lit("resolved"))
                    .when(F.col("_k").isNull(), F.lit("dangling")).alias("_end"),
                    F.col("acceptedTaxonKey").alias("_next")))
    folder = tables.fresh_folder(spark, "synonym-resolution")
    step = _round_trip(spark, step, f"{folder}/step")
    # State: record, its current jump target and the hops to it. End records
    # point at themselves with 0 hops, so they absorb every chain reaching them.
    state = step.select(
        "taxonKey",
        F.when(F.col("_end").isNull(), F.col("_next")).otherwise(F.col("taxonKey")).alias("target"),
        F.when(F.col("_end").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("hops"))
    state = _round_trip(spark, state, f"{folder}/round-0")
    rounds = _rounds_for(step.count())
    for i in range(1, rounds + 1):
        advanced = _round_trip(spark, _jump(state), f"{folder}/round-{i}")
        changed = (advanced.alias("n").join(state.alias("o"), "taxonKey")
                   .filter(F.col("n.target") != F.col("o.target")).limit(1).count())
        state = advanced
        if changed == 0:
            break
    ends = step.select(F.col("taxonKey").alias("_t"), "_end")
    final = state.join(ends, state["target"] == ends["_t"], "left")
    cyclic = final.filter(F.col("_end").isNull()).select("taxonKey")
    cycle_hops = _cycle_hops(spark, step.join(cyclic, "taxonKey", "left_semi")
                             .select("taxonKey", "_next"), f"{folder}/cycles")
    species = keys.select(F.col("taxonKey").alias("_sk"), F.col("species").alias("_species"))
    resolved = (final.join(species, final["target"] == species["_sk"], "left")
                .join(cycle_hops, "taxonKey", "left"))
    is_end = F.col("_end").isNotNull()
    return resolved.select(
        "taxonKey",
        F.when(is_end, F.col("target")).alias("resolved_key"),
        F.when(is_end, F.col("_species")).alias("resolved_species"),
        F.when(is_end, F.col("hops")).otherwise(F.col("_cycle_hops")).cast("int").alias("hops"),
        F.coalesce(F.col("_end"), F.lit("cycle")).alias("status"))


def _rounds_for(n: int) -> int:
    """Doubling rounds after which 2**rounds covers any path among n records."""
    return max(1, math.ceil(math.log2(n + 1)) + 1)


def _jump(state: DataFrame) -> DataFrame:
    """One pointer-jumping round: target := target's target, hops added."""
    nxt = state.alias("a").join(state.alias("b"), F.col("a.target") == F.col("b.taxonKey"), "left")
    moved = F.col("a.target") != F.col("a.taxonKey")
    return nxt.select(
        F.col("a.taxonKey").alias("taxonKey"),
        F.coalesce(F.col("b.target"), F.col("a.target")).alias("target"),
        (F.col("a.hops") + F.when(moved, F.coalesce(F.col("b.hops"), F.lit(0))).otherwise(0))
        .alias("hops"))


def _cycle_hops(spark, links: DataFrame, folder: str) -> DataFrame:
    """Moves until a record repeats, for records whose links never end.

    ``links`` maps each such record to its next one (which is again such a
    record). With jump tables J_i = next applied 2**i times: the cycle members
    are the images of the longest jump; each cycle is named by its smallest
    key (a min carried along doubling jumps) and its length is its member
    count; the distance to the cycle is found by binary lifting over the
    jump tables. Hops = distance to the cycle + cycle length.
    """
    n = links.count()
    if n == 0:
        return spark.createDataFrame([], "taxonKey BIGINT, _cycle_hops BIGINT")
    rounds = _rounds_for(n)
    jumps = [_round_trip(spark, links.select(F.col("taxonKey").alias("k"),
                                             F.col("_next").alias("j")), f"{folder}/jump-0")]
    for i in range(1, rounds + 1):
        a, b = jumps[-1].alias("a"), jumps[-1].alias("b")
        doubled = a.join(b, F.col("a.j") == F.col("b.k")).select(
            F.col("a.k").alias("k"), F.col("b.j").alias("j"))
        jumps.append(_round_trip(spark, doubled, f"{folder}/jump-{i}"))
    members = jumps[-1].select(F.col("j").alias("c")).distinct()
    members = _round_trip(spark, members, f"{folder}/members")
    label = members.select(F.col("c").alias("k"), F.col("c").alias("m"))
    for i in range(rounds + 1):
        x, jt, y = label.alias("x"), jumps[i].alias("jt"), label.alias("y")
        merged = (x.join(jt, F.col("x.k") == F.col("jt.k"))
                  .join(y, F.col("jt.j") == F.col("y.k"))
                  .select(F.col("x.k").alias("k"), F.least("x.m", "y.m").alias("m")))
        label = _round_trip(spark, merged, f"{folder}/label-{i}")
    lengths = label.groupBy("m").agg(F.count("*").alias("length"))
    cycle_of = (jumps[-1].join(label.withColumnRenamed("k", "_c"), F.col("j") == F.col("_c"))
                .select(F.col("k").alias("taxonKey"), "m"))
    flagged = members.withColumn("_member", F.lit(True))
    cur = links.select("taxonKey", F.col("taxonKey").alias("cur"), F.lit(0).cast("long")
                       .alias("steps"))
    for i in reversed(range(rounds + 1)):
        jt = jumps[i]
        probe = (cur.join(jt, cur["cur"] == jt["k"])
                 .join(flagged, F.col("j") == F.col("c"), "left"))
        outside = F.col("_member").isNull()
        moved = probe.select(
            "taxonKey",
            F.when(outside, F.col("j")).otherwise(F.col("cur")).alias("cur"),
            F.when(outside, F.col("steps") + (1 << i)).otherwise(F.col("steps")).alias("steps"))
        cur = _round_trip(spark, moved, f"{folder}/lift-{i}")
    distance = (cur.join(flagged, F.col("taxonKey") == F.col("c"), "left")
                .select("taxonKey", F.when(F.col("_member"), F.lit(0))
                        .otherwise(F.col("steps") + 1).alias("distance")))
    return (distance.join(cycle_of, "taxonKey").join(lengths, "m")
            .select("taxonKey", (F.col("distance") + F.col("length")).alias("_cycle_hops")))


def _round_trip(spark, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
