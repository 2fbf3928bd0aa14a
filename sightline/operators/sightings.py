"""Analytical summaries of sightings: richness, rare species, effort, geography.

Each function takes the staged (``stage_observations``) or enriched
(``observations_with_status``) sightings and returns one grouped result.
They are plain ``groupBy`` aggregations with map-side partial aggregation:
the shuffle carries at most one partial row per group and task, so a very
common species or country does not concentrate raw rows in one task.
Where a result needs a second pass (ranks, shares, first-date counts) the
second pass runs on the already aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import expressions as X
from sightline.operators import marts
from sightline.operators.checklists import by_sets_of_groups

# Relative standard deviation used by the approximate distinct counts. The
# per-row error bound callers rely on (5 %) is five standard deviations.
APPROX_RSD = 0.01

# World regions with their own column in the region pivot, and column names.
REGION_COLUMNS = (("Africa", "africa"), ("Americas", "americas"), ("Asia", "asia"),
                  ("Europe", "europe"), ("Oceania", "oceania"),
                  (X.POLAR_REGION, "antartica"))

def dated(df: DataFrame) -> DataFrame:
    return df.filter(F.col("observation_date").isNotNull())


def daily_species_richness(obs_status: DataFrame) -> DataFrame:
    return (dated(obs_status).groupBy("country_code", "observation_date")
            .agg(F.count_distinct(F.col("scientific_name")).alias("species"),
                 F.count_if(F.col("scientific_name").isNull()).alias("unresolved_rows"),
                 F.count_distinct("sub_id").alias("checklists"),
                 F.sum("individual_count").alias("individuals")))


def threatened_sightings(obs_status: DataFrame, categories=X.THREATENED) -> DataFrame:
    threatened = (F.col("iucn_global_status").isin(*categories)
                  | F.col("iucn_regional_status").isin(*categories))
    return (dated(obs_status).filter(threatened)
            .groupBy("country_code", "observation_date", "scientific_name",
                     "iucn_global_status", "iucn_regional_status")
            .agg(F.count("*").alias("sightings"),
                 F.count_distinct("sub_id").alias("checklists"),
                 F.sum("individual_count").alias("individuals")))


def regional_status_disagreement(obs_status: DataFrame) -> DataFrame:
    europe = obs_status.filter((F.col("region_name") == X.EUROPE)
                               & (F.col("iucn_global_status") != F.col("iucn_regional_status")))
    return (europe.groupBy("scientific_name", "iucn_global_status", "iucn_regional_status")
            .agg(F.count("*").alias("sightings"),
                 F.count_distinct("country_code").alias("countries"),
                 F.sum("individual_count").alias("individuals")))


def first_sightings(obs_status: DataFrame) -> DataFrame:
    """First and last date per country and species, with checklists on the first date.

    Aggregates to one row per (country, species, date) first, then picks the
    first date's checklist count with ``min_by``; no join back is needed.
    """
    per_day = (dated(obs_status).filter(F.col("scientific_name").isNotNull())
               .groupBy("country_code", "scientific_name", "observation_date")
               .agg(F.count_distinct("sub_id").alias("_checklists")))
    return (per_day.groupBy("country_code", "scientific_name")
            .agg(F.min("observation_date").alias("first_date"),
                 F.min_by("_checklists", "observation_date").alias("first_checklists"),
                 F.max("observation_date").alias("last_date"),
                 F.count("*").alias("days_seen")))


def time_of_day_profile(obs_status: DataFrame) -> DataFrame:
    """Sightings per species and band, with the band's share of the species.

    The share's denominator is a window over the aggregated rows, at most
    four per species.
    """
    grouped = (obs_status.groupBy("scientific_name", "time_of_day")
               .agg(F.count("*").alias("sightings"),
                    F.sum("individual_count").alias("individuals")))
    species_total = F.sum("sightings").over(Window.partitionBy("scientific_name"))
    return grouped.withColumn("share", F.col("sightings") / species_total)


def monthly_country_summary(obs_status: DataFrame) -> DataFrame:
    return (dated(obs_status).withColumn("month", X.month_start("observation_date"))
            .groupBy("country_code", "month", "iucn_global_status")
            .agg(F.count_distinct(F.col("scientific_name")).alias("species"),
                 F.count_distinct("sub_id").alias("checklists"),
                 F.sum("individual_count").alias("individuals")))


def top_species_per_country_day(obs_status: DataFrame, k: int = 10) -> DataFrame:
    """The k most numerous species per country and day.

    The rank filter over ``row_number`` lets Spark keep only the top k rows
    per group before and after the shuffle (window group limit).
    """
    per_species = (dated(obs_status).filter(F.col("scientific_name").isNotNull())
                   .groupBy("country_code", "observation_date", "scientific_name")
                   .agg(F.sum("individual_count").alias("individuals")))
    order = Window.partitionBy("country_code", "observation_date").orderBy(
        F.col("individuals").desc(), F.col("scientific_name").asc())
    return (per_species.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("country_code", "observation_date", "rank", "scientific_name",
                    "individuals"))


def taxon_rollup(obs_status: DataFrame) -> DataFrame:
    """Individuals and species per date along order, family and genus, with subtotals."""
    rolled = (dated(obs_status)
              .rollup("observation_date", "order", "family", "genus")
              .agg(F.grouping_id().alias("_gid"),
                   F.sum("individual_count").alias("individuals"),
                   F.count_distinct(F.col("scientific_name")).alias("species")))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).when(F.col("_gid") == 7, 0))
    return (rolled.filter(F.col("_gid") != 15)
            .select("observation_date", "order", "family", "genus",
                    level.cast("int").alias("level"), "individuals", "species"))


def region_country_cube(obs_status: DataFrame) -> DataFrame:
    """All eight grouping sets of region, country and global status.

    A checklist counts once in each distinct group that it has in a grouping set. This is
    worked out once for all checklists that have the same regions, countries and statuses.
    """
    keys = ["region_name", "country_code", "iucn_global_status"]

    def rolled_up(n):
        return F.array_distinct(F.transform("groups", lambda group: F.struct(
            *[F.when(F.lit(not n & bit), group[key]).alias(key) for key, bit in zip(keys, (4, 2, 1))], F.lit(n).alias("grouping_id"))))

    return (by_sets_of_groups(obs_status, keys)
            .select("individuals", "checklists", F.inline(F.concat(*[rolled_up(n) for n in range(8)])))
            .groupBy(*keys, "grouping_id")
            .agg(F.sum("individuals").alias("individuals"), F.sum("checklists").alias("checklists")))


def species_range_extent(obs_status: DataFrame) -> DataFrame:
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (obs_status.filter(F.col("scientific_name").isNotNull()).groupBy("scientific_name")
            .agg(F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
                 F.min("longitude").alias("min_lng"), F.max("longitude").alias("max_lng"),
                 F.count_distinct("country_code").alias("countries"),
                 F.count_if(located).alias("located_sightings")))


def yearly_species_totals(obs_status: DataFrame) -> DataFrame:
    """Individuals, checklists and days per year, country and species.

    A checklist's sightings are brought together, so checklists are told apart where they
    lie. The days of a year are bits of six numbers, which add up without listing days.
    """
    keys = ["year", "country_code", "scientific_name"]
    day = F.dayofyear("observation_date")
    words = [f"_days{n}" for n in range(6)]
    seen = [F.when(F.floor(day / 64) == n, F.call_function("shiftleft", F.lit(1).cast("bigint"), day % 64))
            .otherwise(F.lit(0).cast("bigint")).alias(word) for n, word in enumerate(words)]
    days = [F.bit_or(word).alias(word) for word in words]
    rows = (dated(obs_status).select("country_code", "scientific_name", "observation_date", "sub_id", "individual_count")
            .repartition("sub_id")
            .select(F.year("observation_date").alias("year"), "country_code", "scientific_name", "sub_id", "individual_count", *seen))
    return (rows.groupBy(*keys, "sub_id").agg(F.sum("individual_count").alias("individuals"), *days)
            .groupBy(*keys).agg(F.sum("individuals").alias("individuals"), F.count("sub_id").alias("checklists"), *days)
            .select(*keys, "individuals", "checklists",
                    sum((F.bit_count(word) for word in words), F.lit(0)).cast("bigint").alias("days_seen")))


def region_pivot_totals(obs_status: DataFrame) -> DataFrame:
    region = F.col("region_name")
    named = [name for name, _ in REGION_COLUMNS]
    cols = [F.coalesce(F.sum(F.when(region == name, F.col("individual_count"))), F.lit(0))
            .cast("bigint").alias(alias) for name, alias in REGION_COLUMNS]
    other = F.coalesce(F.sum(F.when(region.isNull() | ~region.isin(*named),
                                    F.col("individual_count"))), F.lit(0)).cast("bigint")
    return obs_status.groupBy("scientific_name").agg(*cols, other.alias("other"))


def missing_status_species(obs_status: DataFrame, staged_taxonomy: DataFrame,
                           statuses: DataFrame) -> DataFrame:
    """Seen species without a global status, and whether anything else knows them.

    Aggregated to one row per species before the two lookups, which join
    against small distinct-name tables.
    """
    missing = ((F.col("iucn_global_status") == X.MISSING_DATA)
               & F.col("scientific_name").isNotNull())
    seen = (obs_status.filter(missing).groupBy("scientific_name")
            .agg(F.count("*").alias("sightings"),
                 F.count_distinct("country_code").alias("countries"),
                 F.sum("individual_count").alias("individuals")))
    backbone = (staged_taxonomy.select(F.col("scientific_name").alias("_tx")).distinct()
                .withColumn("in_taxonomy", F.lit(True)))
    elsewhere = (statuses.filter(F.col("europe_status").isNotNull()
                                 | F.col("mediterranean_status").isNotNull())
                 .select(F.col("scientific_name").alias("_st")).distinct()
                 .withColumn("assessed_elsewhere", F.lit(True)))
    return (seen.join(backbone, seen["scientific_name"] == backbone["_tx"], "left")
            .join(elsewhere, seen["scientific_name"] == elsewhere["_st"], "left")
            .select("scientific_name", "sightings", "countries", "individuals",
                    X.null_safe_flag("in_taxonomy").alias("in_taxonomy"),
                    X.null_safe_flag("assessed_elsewhere").alias("assessed_elsewhere")))


def approx_species_richness(obs_status: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    return (dated(obs_status).withColumn("month", X.month_start("observation_date"))
            .groupBy("country_code", "month")
            .agg(F.approx_count_distinct("scientific_name", rsd).alias("species"),
                 F.count("*").alias("sightings")))


def weekly_trend(obs_status: DataFrame, as_of, days: int = marts.WINDOW_DAYS) -> DataFrame:
    """Individuals per country and species in the summary window and the one before.

    Both windows are read in one pass over the sixteen dates: the window
    sums of the summary equal the sums of the sightings in it.
    """
    as_of = marts.as_date(as_of)
    split = as_of - dt.timedelta(days=days)
    rows = marts.trailing_days(obs_status, as_of, 2 * days)
    current_rows = F.col("observation_date") >= F.lit(split)
    grouped = (rows.groupBy("country_code", "scientific_name")
               .agg(F.coalesce(F.sum(F.when(current_rows, F.col("individual_count"))), F.lit(0))
                    .cast("bigint").alias("current"),
                    F.coalesce(F.sum(F.when(~current_rows, F.col("individual_count"))), F.lit(0))
                    .cast("bigint").alias("previous")))
    return grouped.select(
        "country_code", "scientific_name", "current", "previous",
        (F.col("current") - F.col("previous")).alias("change"),
        F.when(F.col("previous") != 0, F.col("current") / F.col("previous")).alias("ratio"))


def reference_dates(rows: DataFrame, first, last, days: int = marts.WINDOW_DAYS,
                    date_col: str = "observation_date") -> DataFrame:
    """Each row once per reference date in [first, last] whose window holds its date.

    A row dated d belongs to the windows of as_of in d+1 .. d+days.
    """
    first, last = marts.as_date(first), marts.as_date(last)
    d = F.col(date_col)
    lo = F.greatest(F.date_add(d, 1), F.lit(first))
    hi = F.least(F.date_add(d, days), F.lit(last))
    in_range = rows.filter(d.between(F.lit(first - dt.timedelta(days=days)),
                                     F.lit(last - dt.timedelta(days=1))))
    return in_range.withColumn("as_of", F.explode(F.sequence(lo, hi)))


def rolling_eight_day_series(obs_status: DataFrame, first, last,
                             days: int = marts.WINDOW_DAYS) -> DataFrame:
    """Per reference date, the window's individuals and checklists per group.

    Rows of the covered dates are first reduced to one per (date, group,
    checklist); that one aggregation feeds both the series, fanned out to the
    reference dates whose window holds each date, and the per-date totals of
    all sightings, fanned out the same way and broadcast (one row per
    reference date).
    """
    keys = ("country_code", "scientific_name", "iucn_global_status")
    first_d, last_d = marts.as_date(first), marts.as_date(last)
    covered = obs_status.filter(F.col("observation_date").between(
        F.lit(first_d - dt.timedelta(days=days)), F.lit(last_d - dt.timedelta(days=1))))
    per_checklist = (covered.groupBy("observation_date", *keys, "sub_id")
                     .agg(F.sum("individual_count").alias("_ind")))
    series = (reference_dates(per_checklist, first, last, days)
              .groupBy("as_of", *keys)
              .agg(F.sum("_ind").alias("individuals"),
                   F.count_distinct("sub_id").alias("checklists")))
    per_day = per_checklist.groupBy("observation_date").agg(F.sum("_ind").alias("_day"))
    day_totals = (reference_dates(per_day, first, last, days)
                  .groupBy("as_of").agg(F.max("_day").alias("day_total_max")))
    return (series.join(F.broadcast(day_totals), "as_of", "inner")
            .select("as_of", *keys, "individuals", "checklists", "day_total_max"))


def dated_summaries(obs_status: DataFrame, first, last,
                    days: int = marts.WINDOW_DAYS) -> DataFrame:
    """The eight-day summary of every reference date in [first, last], tagged with it.

    A summary row is keyed by its observation date, so its values do not
    depend on the reference date: the per-date rows are computed once and then
    fanned out to the reference dates whose window holds them.
    """
    first, last = marts.as_date(first), marts.as_date(last)
    lo, hi = first - dt.timedelta(days=days), last - dt.timedelta(days=1)
    rows = obs_status.filter(F.col("observation_date").between(F.lit(lo), F.lit(hi)))
    per_date = marts.summary_with_day_totals(marts.checklist_partials(rows))
    fanned = reference_dates(per_date, first, last, days)
    return fanned.select("as_of", *marts.SUMMARY_COLUMNS)


# -- staged sightings ----------------------------------------------------------

def approx_distinct_checklists(staged: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    return (dated(staged).groupBy("country_code", "observation_date")
            .agg(F.approx_count_distinct("sub_id", rsd).alias("checklists")))


def approx_count_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the count per species.

    ``percentile_approx`` keeps a bounded summary per group and task and
    merges them, so even a species holding a large share of all rows needs no
    sort of its rows in one place. Rank error is at most n / accuracy.
    """
    q = F.percentile_approx("individual_count", [0.5, 0.9], accuracy)
    return (staged.groupBy("ebird_scientific_name")
            .agg(F.count("*").alias("sightings"), q.alias("_q"))
            .select("ebird_scientific_name", "sightings",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def exact_medians(staged: DataFrame, key: str = "ebird_scientific_name",
                  value: str = "individual_count") -> DataFrame:
    """Exact lower median per key: the value at position ceil(n / 2).

    Rows are first counted per (key, value): counts are integers, so a key
    has few distinct values even when it holds a large share of the rows.
    A running sum over those value counts then finds the median value; no
    group's rows are ever sorted or gathered in one task.
    """
    hist = staged.groupBy(key, value).agg(F.count("*").alias("_n"))
    by_value = Window.partitionBy(key).orderBy(F.col(value).asc_nulls_first())
    whole = Window.partitionBy(key)
    ranked = (hist.withColumn("_cum", F.sum("_n").over(
                  by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("_total", F.sum("_n").over(whole)))
    target = F.ceil(F.col("_total") / 2)
    return (ranked.filter((F.col("_cum") >= target) & (F.col("_cum") - F.col("_n") < target))
            .select(key, F.col(value).alias("species_median")))


def count_outlier_flags(staged: DataFrame, factor: int = 10) -> DataFrame:
    """Sightings counting more than ``factor`` times their species' median, taken as 1 at least.

    Counts up to ``factor`` can never exceed it, so only the few larger ones are joined.
    """
    key = "ebird_scientific_name"
    medians = exact_medians(staged).withColumnRenamed(key, "_median_key")
    large = staged.filter(F.col("individual_count") > factor)
    joined = large.join(medians, F.col(key).eqNullSafe(F.col("_median_key")), "inner")
    return (joined.filter(F.col("individual_count")
                          > factor * F.greatest(F.col("species_median"), F.lit(1)))
            .select("sub_id", "country_code", "ebird_scientific_name", "observation_date",
                    "individual_count", "species_median", "is_validated"))


def checklist_summary(staged: DataFrame, repeats: bool = True) -> DataFrame:
    """One row per checklist.

    Identical rows are collapsed first (with their multiplicity), which
    answers whether a checklist holds repeats. All steps work within a checklist,
    so its rows are shuffled once. They arrive side by side, differ in little
    but the species, and so compress well. Without ``repeats`` the column
    ``has_repeats`` is left out, and only the columns that the others need are moved.
    """
    rows = staged.repartition("sub_id")
    if repeats:
        rows = rows.groupBy(*staged.columns).agg(F.count("*").alias("_copies"))
    else:
        rows = rows.withColumn("_copies", F.lit(1).cast("bigint"))
    found = [(F.max("_copies") > 1).alias("has_repeats")] if repeats else []
    return (rows.groupBy("sub_id")
            .agg(F.min("country_code").alias("country_code"),
                 F.min("observation_date").alias("observation_date"),
                 F.min("observation_time").alias("observation_time"),
                 F.count_distinct("ebird_scientific_name").alias("species"),
                 F.sum("_copies").alias("rows"),
                 F.sum(F.col("individual_count") * F.col("_copies")).alias("individuals"), *found))


def observer_effort(checklists: DataFrame) -> DataFrame:
    return (dated(checklists).groupBy("country_code", "observation_date")
            .agg(F.count("*").alias("checklists"),
                 F.avg("species").alias("avg_species"),
                 F.max("species").alias("max_species"),
                 F.sum("individuals").alias("individuals")))


def private_location_share(staged: DataFrame) -> DataFrame:
    private = F.when(F.col("is_location_private") == F.lit(True), F.col("sub_id"))
    return (staged.groupBy("country_code")
            .agg(F.count_distinct("sub_id").alias("checklists"),
                 F.count_distinct(private).alias("private_checklists"))
            .withColumn("share", F.col("private_checklists") / F.col("checklists")))


def unvalidated_sightings_report(staged: DataFrame) -> DataFrame:
    valid = F.col("is_validated")
    return (staged.groupBy("ebird_scientific_name")
            .agg(F.count("*").alias("sightings"),
                 F.count_if(F.col("is_reviewed") == F.lit(True)).alias("reviewed"),
                 F.count_if(valid == F.lit(False)).alias("invalid"),
                 F.count_if(valid.isNull()).alias("unknown"))
            .withColumn("invalid_share", F.col("invalid") / F.col("sightings")))


def grid_cell_density(staged: DataFrame) -> DataFrame:
    located = staged.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                            & F.col("observation_date").isNotNull())
    return (located.select(F.floor("latitude").cast("int").alias("cell_lat"),
                           F.floor("longitude").cast("int").alias("cell_lng"),
                           X.week_start("observation_date").alias("week_start"),
                           "sub_id", "ebird_scientific_name", "individual_count")
            .groupBy("cell_lat", "cell_lng", "week_start")
            .agg(F.count("*").alias("sightings"),
                 F.count_distinct("sub_id").alias("checklists"),
                 F.count_distinct("ebird_scientific_name").alias("species"),
                 F.sum("individual_count").alias("individuals")))


def non_species_form(name="ebird_scientific_name"):
    n = F.col(name)
    return (F.when(n.endswith(" sp."), "genus_only").when(n.contains("/"), "slash")
            .when(n.contains(" x "), "hybrid"))


def non_species_sightings(staged: DataFrame) -> DataFrame:
    return (staged.withColumn("form", non_species_form()).filter(F.col("form").isNotNull())
            .groupBy("country_code", "form", "ebird_scientific_name")
            .agg(F.count("*").alias("sightings"),
                 F.sum("individual_count").alias("individuals")))


def reporting_frequency(obs_status: DataFrame) -> DataFrame:
    """Share of a country's checklists in a month that report each species.

    The standard birding frequency measure: unlike counts of individuals it
    does not grow with flock size or with how many birders were out. Both the
    species' checklists and the month's checklists come from one aggregation
    to distinct (country, month, checklist, species) rows.
    """
    rows = (dated(obs_status).select("country_code",
                                     X.month_start("observation_date").alias("month"),
                                     "sub_id", "scientific_name")
            .distinct())
    per_species = (rows.filter(F.col("scientific_name").isNotNull())
                   .groupBy("country_code", "month", "scientific_name")
                   .agg(F.count("sub_id").alias("checklists")))
    per_month = (rows.groupBy("country_code", "month")
                 .agg(F.count_distinct("sub_id").alias("total_checklists")))
    joined = per_species.join(per_month, ["country_code", "month"], "inner")
    return joined.select("country_code", "month", "scientific_name", "checklists",
                         "total_checklists",
                         (F.col("checklists") / F.col("total_checklists")).alias("frequency"))
