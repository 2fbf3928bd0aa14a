"""Data-quality checks: the not-NULL assertions on the built models.

Every table is checked in one aggregation pass (one ``count_if`` per asserted
column), then unpivoted to one row per assertion, so the cost is one scan per
table however many columns are asserted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns asserted non-NULL, per model, in schema order.
ASSERTED_COLUMNS = {
    "stage_observations": ("sub_id", "country_code", "country_name", "region_name", "common_name",
                           "ebird_scientific_name", "observation_date", "observation_time",
                           "latitude", "longitude", "individual_count"),
    "stage_assessments": ("scientific_name", "year", "red_list_category_code", "scopes",
                          "latest_status"),
    "stage_taxonomy": ("order", "family", "genus", "scientific_name"),
    "stage_crosswalk": ("english_name", "ebird_scientific_name", "scientific_name"),
    "observations_with_taxonomy": ("sub_id", "country_code", "country_name", "region_name",
                                   "order", "family", "genus", "common_name", "scientific_name",
                                   "observation_date", "observation_time", "latitude",
                                   "longitude", "individual_count"),
    "observations_with_status": ("sub_id", "country_code", "country_name", "region_name", "order",
                                 "family", "genus", "common_name", "scientific_name",
                                 "observation_date", "observation_time", "time_of_day",
                                 "latitude", "longitude", "individual_count"),
}


def not_null_report(models: dict[str, DataFrame],
                    asserted: dict[str, tuple] = ASSERTED_COLUMNS) -> DataFrame:
    """Failures and pass flag of every not-NULL assertion on the given models.

    Models given as the same DataFrame object (one model's rows being exactly
    another's, as the sightings with taxonomy are of the sightings with
    status) are counted in one shared pass.
    """
    groups: dict[int, tuple[DataFrame, list[str]]] = {}
    for name in asserted:
        if name in models:
            groups.setdefault(id(models[name]), (models[name], []))[1].append(name)
    parts = []
    for df, names in groups.values():
        cols = sorted({c for n in names for c in asserted[n]})
        wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        for name in names:
            parts.append(wide.unpivot([], list(asserted[name]), "column_name", "failures")
                         .select(F.lit(name).alias("model"), "column_name",
                                 F.col("failures").cast("bigint").alias("failures")))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)


def failed_columns(cols) -> F.Column:
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
                    lambda x: x.isNotNull())


def not_null_violations(obs_status: DataFrame,
                        cols=ASSERTED_COLUMNS["observations_with_status"]) -> DataFrame:
    """Enriched sightings breaking any assertion, with the failing column names."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return obs_status.filter(any_null).withColumn("failed_columns", failed_columns(cols))


def failing_assertions(report: DataFrame) -> DataFrame:
    return report.filter(~F.col("passed"))
