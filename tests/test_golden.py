"""A small hand-worked case through every model, from staging to the summary.

All rows are invented. The expected values were worked out by hand from the
model rules: crosswalk fallbacks, backbone filters, the status pivot's text
order, the polar region fill, count defaults and rounding, time-of-day bands
and the eight-day window.
"""

from __future__ import annotations

import datetime as dt

import pytest

from sightline.plans import jobs
from tests.tables import observation, write_tables

AS_OF = dt.date(2024, 1, 10)


def taxon(species, rank, status, order, family, genus, key):
    return (key, f"{species} Author, 1900", key, None, 10, rank, status, "Animalia", 1, None, None,
            None, None, order, None, family, None, genus, None, species, None, None)


@pytest.fixture(scope="module")
def golden_root(spark):
    crosswalk = [("Alpha", "Aus unus", "Aus unus", "XOrd", "XFam"),
                 ("Beta", "Bus duo", "Cus duo", "BOrd", "BFam"),
                 ("Gamma", "Dus tres", "Not Exist", None, None)]
    taxonomy = [taxon("Aus unus", "SPECIES", "ACCEPTED", "AOrd", "AFam", "AGen", 1),
                taxon("Aus unus", "SUBSPECIES", "ACCEPTED", "AOrd", "AFam", "AGen", 2),
                taxon("Cus duo", "SPECIES", "SYNONYM", "COrd", "CFam", "CGen", 3),
                taxon("Aus unus x Cus duo", "SPECIES", "ACCEPTED", "AOrd", "AFam", "AGen", 4),
                taxon(None, "SPECIES", "ACCEPTED", "AOrd", "AFam", "AGen", 5),
                taxon("Dus tres", "SPECIES", "ACCEPTED", None, "DFam", "DGen", 6),
                taxon("Eus quattuor", "SPECIES", "ACCEPTED", "EOrd", "EFam", "EGen", 7)]
    assessments = [("Aus unus", "2020", "LR/lc", "Global", True),
                   ("Aus unus", "2021", "VU", "Europe", True),
                   ("Aus unus", "2019", "EN", "Mediterranean", True),
                   ("Aus unus", "1994", "VU", "Global", False),
                   ("Cus duo", "2020", "CR", "Global", True),
                   ("Cus duo", "1988", "T", "Global", True),
                   ("Cus duo", "2018", "EN", "Mediterranean", True),
                   ("Dus tres", "2020", "LC", "Pan-Africa", True),
                   ("Eus quattuor", "2020", "CR", "Global", True)]
    observations = [
        observation("FR", "L1", "Alpha", "Aus unus", "2024-01-09 05:00", 2.0),
        observation("FR", "L1", "Alpha", "Aus unus", "2024-01-09 05:00", 2.0),
        observation("FR", "L2", "Alpha", "Aus unus", "2024-01-09 11:59:59", None),
        observation("FR", "L3", "Beta", "Bus duo", "2024-01-09 12:00", 2.5),
        observation("DZ", "L4", "Beta", "Bus duo", "2024-01-09 20:59", 4.0),
        observation("AQ", "L5", "Gamma", "Dus tres", "2024-01-02", 10.0),
        observation("FR", "L6", "Delta", "Eus quattuor", "2024-01-02 21:00", 1.0),
        observation("FR", "L7", "Alpha", "Aus unus", "2024-01-01 16:59", 7.0),
        observation("FR", "L8", "Alpha", "Aus unus", "2024-01-10 17:00", 7.0),
        observation("FR", "L9", "Alpha", "Aus unus", "n/a", 7.0, lat=None),
        observation("FR", None, "Alpha", "Aus unus", "2024-01-09 06:00", 7.0),
        observation("FR", "L10", "Alpha", "Aus unus", "2024-01-09 06:00", 7.0, lng=None),
    ]
    return write_tables(spark, {"crosswalk": crosswalk, "taxonomy": taxonomy,
                                "assessments": assessments, "observations": observations})


def test_row_counts(spark, golden_root):
    counts = {name: getattr(jobs, name)(spark, golden_root).count()
              for name in ("stage_observations", "stage_assessments", "stage_taxonomy",
                           "stage_crosswalk", "status_by_scope", "observations_with_taxonomy",
                           "observations_with_status")}
    counts["weekly_summary"] = jobs.weekly_summary(spark, golden_root, AS_OF).count()
    assert counts == {"stage_observations": 10, "stage_assessments": 8, "stage_taxonomy": 2,
                      "stage_crosswalk": 3, "status_by_scope": 4,
                      "observations_with_taxonomy": 10, "observations_with_status": 10,
                      "weekly_summary": 5}


def test_status_pivot_uses_text_order(spark, golden_root):
    rows = {r["scientific_name"]: tuple(r)[1:]
            for r in jobs.status_by_scope(spark, golden_root).collect()}
    assert rows == {"Aus unus": ("LC", "VU", "EN"), "Cus duo": ("NT", None, "EN"),
                    "Dus tres": (None, None, None), "Eus quattuor": ("CR", None, None)}


def test_weekly_summary_rows(spark, golden_root):
    got = sorted(tuple(r) for r in jobs.weekly_summary(spark, golden_root, AS_OF).collect())
    d9, d2 = dt.date(2024, 1, 9), dt.date(2024, 1, 2)
    missing = "Missing data"
    expected = sorted([
        ("FR", "France", "Europe", "AOrd", "AFam", "AGen", "Alpha", "Aus unus", "LC", "VU", d9,
         "Morning", 5, 2.5, 12),
        ("FR", "France", "Europe", "BOrd", "BFam", "Cus", "Beta", "Cus duo", "NT", "EN", d9,
         "Afternoon", 3, 3.0, 12),
        ("DZ", "Algeria", "Africa", "BOrd", "BFam", "Cus", "Beta", "Cus duo", "NT", "NT", d9,
         "Evening", 4, 4.0, 12),
        ("AQ", "Antarctica", "Antartica", missing, missing, "Dus", "Gamma", "Dus tres", missing,
         missing, d2, "Night", 10, 10.0, 11),
        ("FR", "France", "Europe", missing, missing, None, "Delta", None, missing, missing, d2,
         "Night", 1, 1.0, 11),
    ], key=repr)
    assert sorted(got, key=repr) == expected


def test_quality_report_fails_thirteen_assertions(spark, golden_root):
    report = jobs.not_null_report(spark, golden_root).collect()
    assert len(report) == 52
    failing = {(r["model"], r["column_name"]): r["failures"] for r in report if not r["passed"]}
    expected = {(m, c): 1 for m in ("stage_observations", "observations_with_taxonomy",
                                    "observations_with_status")
                for c in ("observation_date", "observation_time", "latitude")}
    expected.update({(m, c): 1 for m in ("observations_with_taxonomy", "observations_with_status")
                     for c in ("scientific_name", "genus")})
    assert failing == expected


def test_violations_name_failing_columns(spark, golden_root):
    rows = jobs.not_null_violations(spark, golden_root).collect()
    by_sub = {r["sub_id"]: r["failed_columns"] for r in rows}
    assert by_sub == {"L9": ["observation_date", "observation_time", "latitude"],
                      "L6": ["genus", "scientific_name"]}


def test_duplicate_dimension_keys_multiply_sightings(spark):
    # Made-up dimensions where one observed name is mapped twice and its
    # backbone name is accepted under two keys: 1 sighting becomes 2 x 2 rows.
    crosswalk = [("Alpha", "Aus unus", "Aus unus", None, None),
                 ("Alpha", "Aus unus", "Aus unus", None, None)]
    taxonomy = [taxon("Aus unus", "SPECIES", "ACCEPTED", "AOrd", "AFam", "AGen", 1),
                taxon("Aus unus", "SPECIES", "ACCEPTED", "AOrd", "BFam", "AGen", 2)]
    observations = [observation("FR", "L1", "Alpha", "Aus unus", "2024-01-09 05:00", 2.0)]
    root = write_tables(spark, {"crosswalk": crosswalk, "taxonomy": taxonomy,
                                "observations": observations})
    rows = jobs.observations_with_status(spark, root).collect()
    assert len(rows) == 4
    assert sorted(r["family"] for r in rows) == ["AFam", "AFam", "BFam", "BFam"]
    summary = jobs.weekly_summary(spark, root, AS_OF).collect()
    assert sorted((r["family"], r["total_individuals"], r["total_birds_observed"])
                  for r in summary) == [("AFam", 4, 8), ("BFam", 4, 8)]
