"""Results stay exact when one species, one checklist and one row hold a third
of all sightings. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from sightline.plans import analysis, checking_sql, jobs
from tests.matching import assert_same_rows
from tests.tables import observation, write_tables

AS_OF = dt.date(2024, 7, 1)


@pytest.fixture(scope="module")
def skewed_root(spark):
    rng = random.Random(11)
    rows = []
    day = AS_OF - dt.timedelta(days=3)
    hot = observation("FR", "HOT", "Alpha", "Aus unus", f"{day} 06:00", 2.0, request_date=day)
    rows += [hot] * 1000
    for i in range(1000):
        d = AS_OF - dt.timedelta(days=rng.randint(1, 20))
        rows.append(observation("FR", f"S{i % 97}", "Alpha", "Aus unus",
                                f"{d} {rng.randint(0, 23):02d}:00", float(rng.choice([1, 2, 500])),
                                request_date=d))
    for i in range(1000):
        d = AS_OF - dt.timedelta(days=rng.randint(1, 20))
        sp = rng.randint(0, 40)
        rows.append(observation(rng.choice(["FR", "DZ", "AQ"]), f"C{i % 211}", f"Bird {sp}",
                                f"Genus{sp} species{sp}", f"{d} {rng.randint(0, 23):02d}:30",
                                None if i % 9 == 0 else float(rng.randint(1, 30)),
                                request_date=d + dt.timedelta(days=i % 3)))
    crosswalk = [("Alpha", "Aus unus", "Aus unus", "AOrd", "AFam")] + [
        (f"Bird {sp}", f"Genus{sp} species{sp}", f"Genus{sp} species{sp}", "XOrd", f"Fam{sp % 5}")
        for sp in range(0, 40, 2)]
    assessments = [("Aus unus", "2020", "VU", "Global", True)] + [
        (f"Genus{sp} species{sp}", "2020", "EN", "Europe", True) for sp in range(0, 40, 3)]
    return write_tables(spark, {"observations": rows, "crosswalk": crosswalk,
                                "assessments": assessments})


CASES = {
    "weekly_summary": (jobs.weekly_summary, {"as_of": AS_OF}),
    "checklist_summary": (analysis.checklist_summary, {}),
    "count_outlier_flags": (analysis.count_outlier_flags, {}),
    "duplicate_day_audit": (analysis.duplicate_day_audit, {}),
    "first_sightings": (analysis.first_sightings, {}),
    "top_species_per_country_day": (analysis.top_species_per_country_day, {}),
    "daily_species_richness": (analysis.daily_species_richness, {}),
    "time_of_day_profile": (analysis.time_of_day_profile, {}),
    "rolling_eight_day_series": (analysis.rolling_eight_day_series,
                                 {"first": AS_OF - dt.timedelta(days=5), "last": AS_OF}),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_exact_under_skew(spark, skewed_root, name):
    job, params = CASES[name]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        df = job(spark, skewed_root, **params)
        assert_same_rows(df, skewed_root, checking_sql.statement(name, **params))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
