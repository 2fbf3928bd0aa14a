"""How often each species is reported over the months, and whether that changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.sightings import dated


def months_since_start(day) -> F.Column:
    """Number of the date's month, counted from year 0, so gaps between months keep their width."""
    return (F.year(day) * 12 + F.month(day)).cast("double")


def population_trends(obs_status: DataFrame) -> DataFrame:
    """Per country and species the least-squares trend of its reporting frequency.

    A month's frequency is the share of the country's checklists that report the species, 0
    where none does. ``yearly_change`` and its ``std_error`` are relative to the mean frequency.

    Only sums are needed for a regression, so the months without the species are never
    made up as rows: they add nothing to the sums over frequencies, and the sums over the
    months themselves are the country's. Times are measured from the country's mean month, which
    keeps the sums small.
    """
    rows = dated(obs_status).select("country_code", "scientific_name", "sub_id",
                                    months_since_start("observation_date").alias("month"))
    # One row per checklist and species first; a very common species is reduced before the shuffle.
    reports = rows.groupBy("country_code", "month", "scientific_name").agg(F.count_distinct("sub_id").alias("reports"))
    effort = rows.groupBy("country_code", "month").agg(F.count_distinct("sub_id").alias("checklists"))
    span = (effort.groupBy("country_code")
            .agg(F.count("*").alias("months"), F.avg("month").alias("centre"),
                 (F.sum(F.col("month") * F.col("month")) - F.sum("month") * F.sum("month") / F.count("*")).alias("sxx")))
    frequency = F.col("reports") / F.col("checklists")
    time = F.col("month") - F.col("centre")
    sums = (reports.where("scientific_name is not null")
            .join(effort.withColumnsRenamed({"country_code": "_code", "month": "_month"}),
                  F.col("country_code").eqNullSafe(F.col("_code")) & (F.col("month") == F.col("_month")))
            .join(span.withColumnRenamed("country_code", "_country"), F.col("country_code").eqNullSafe(F.col("_country")))
            .groupBy("country_code", "scientific_name", "months", "sxx")
            .agg(F.sum(frequency).alias("sy"), F.sum(frequency * frequency).alias("syy"), F.sum(frequency * time).alias("sxy")))
    mean = F.col("sy") / F.col("months")
    slope = F.col("sxy") / F.col("sxx")
    residual = F.greatest(F.col("syy") - F.col("sy") * mean - slope * F.col("sxy"), F.lit(0.0))
    error = F.sqrt(residual / (F.col("months") - 2) / F.col("sxx"))
    return sums.select(
        "country_code", "scientific_name", "months", mean.alias("mean_frequency"),
        F.when(F.col("months") >= 2, F.round(12 * slope / mean, 4)).alias("yearly_change"),
        F.when(F.col("months") >= 3, F.round(12 * error / mean, 4)).alias("std_error"))
