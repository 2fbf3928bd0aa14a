"""Summary marts over the enriched sightings.

The eight-day summary aggregates the detail rows once, to one row per group
and checklist. Group totals, distinct checklists and the worldwide day totals
are all computed from those partials, so the sightings are scanned and
shuffled once; the day totals (at most one row per date of the window) are
broadcast back onto the groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMMARY_KEYS = ("country_code", "country_name", "region_name", "order", "family", "genus",
                "common_name", "scientific_name", "iucn_global_status", "iucn_regional_status",
                "observation_date", "time_of_day")

SUMMARY_COLUMNS = SUMMARY_KEYS + ("total_individuals", "individuals_per_checklist",
                                  "total_birds_observed")

WINDOW_DAYS = 8


def as_date(value=None) -> dt.date:
    """A date from a date, a datetime or ISO text; without a value, today in UTC."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_range(first=None, last=None, days: int = 14) -> tuple[dt.date, dt.date]:
    """Reference dates from ``first`` to ``last``; by default the ``days`` up to today."""
    last = as_date(last)
    return (as_date(first) if first else last - dt.timedelta(days=days)), last


def window_bounds(as_of, days: int = WINDOW_DAYS) -> tuple[dt.date, dt.date]:
    """First and last date of the summary window: as_of - days .. as_of - 1."""
    d = as_date(as_of)
    return d - dt.timedelta(days=days), d - dt.timedelta(days=1)


def trailing_days(df: DataFrame, as_of, days: int = WINDOW_DAYS,
                  date_col: str = "observation_date") -> DataFrame:
    """Rows dated in the ``days`` days before ``as_of``; NULL dates excluded."""
    lo, hi = window_bounds(as_of, days)
    return df.filter(F.col(date_col).between(F.lit(lo), F.lit(hi)))


def ratio_2dp(total, count) -> Column:
    """``total / count`` rounded to 2 decimals, exact halves away from zero.

    Computed in integers, so no binary floating-point tie can round the wrong
    way; NULL when ``count`` is 0.
    """
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    num = F.abs(total) * 200 + count
    den = count * 2
    hundredths = (num - F.pmod(num, den)) / den
    return F.when(count != 0, F.signum(total) * hundredths / 100.0)


def checklist_partials(rows: DataFrame, keys=SUMMARY_KEYS) -> DataFrame:
    """Individuals per summary group and checklist: the one shuffle of the detail rows.

    Both the group totals and the day totals are sums over these partials,
    so a single aggregation of the sightings feeds both (Spark reuses its
    exchange) and distinct checklists become a plain count of partial rows.
    """
    return rows.groupBy(*keys, "sub_id").agg(F.sum("individual_count").alias("_individuals"))


def summarize_partials(partials: DataFrame, keys=SUMMARY_KEYS) -> DataFrame:
    """Individuals and distinct checklists per group, plus the per-checklist ratio."""
    return (partials.groupBy(*keys)
            .agg(F.sum("_individuals").alias("total_individuals"),
                 F.count("sub_id").alias("_checklists"))
            .withColumn("individuals_per_checklist",
                        ratio_2dp("total_individuals", "_checklists"))
            .drop("_checklists"))


def summarize(rows: DataFrame, keys=SUMMARY_KEYS) -> DataFrame:
    return summarize_partials(checklist_partials(rows, keys), keys)


def day_totals(partials: DataFrame, date_keys=("observation_date",)) -> DataFrame:
    """Worldwide individuals per date key, from the checklist partials."""
    return (partials.groupBy(*date_keys)
            .agg(F.sum("_individuals").alias("total_birds_observed")))


def summary_with_day_totals(partials: DataFrame, keys=SUMMARY_KEYS,
                            date_keys=("observation_date",)) -> DataFrame:
    """Group rows with each date's worldwide total of individuals on every row.

    The totals table has one row per date key, bounded by the window length
    (times the number of reference dates when several are summarised at once),
    so it is broadcast. A window function partitioned by date would give the
    same numbers but funnel each date's groups through a single task.
    """
    grouped = summarize_partials(partials, keys)
    return grouped.join(F.broadcast(day_totals(partials, date_keys)), list(date_keys), "inner")


def weekly_summary(obs_status: DataFrame, as_of, days: int = WINDOW_DAYS) -> DataFrame:
    """Eight-day summary per country, species, status, date and time-of-day band."""
    partials = checklist_partials(trailing_days(obs_status, as_of, days))
    return summary_with_day_totals(partials).select(*SUMMARY_COLUMNS)


def species_by_status(summary: DataFrame) -> DataFrame:
    """Distinct species and individuals per date and global status of a summary."""
    return (summary.groupBy("observation_date", "iucn_global_status")
            .agg(F.count_distinct("scientific_name").alias("species"),
                 F.sum("total_individuals").alias("individuals")))
