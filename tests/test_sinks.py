"""Writes: appends, day replacement, snapshot publishing and dated marts.

Landed replies and sightings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sightline.plans import analysis, ingest, jobs, warehouse
from sightline.sources import schemas, tables
from tests.matching import normalized
from tests.tables import observation, write_tables

AS_OF = dt.date(2024, 7, 1)
D1, D2 = dt.date(2024, 1, 8), dt.date(2024, 1, 9)
BODY = ('[{"comName": "Alpha", "sciName": "Aus unus", "obsDt": "2024-01-09 06:00", '
        '"lat": 1.0, "lng": 2.0, "howMany": 3, "subId": "N1"}]')
COUNTRIES = [("001", "World", "150", "Europe", None, None, None, None, "France", "250", "FR",
              "FRA", None, None, None)]


def _root(spark, responses):
    obs = [observation("FR", "A1", "Alpha", "Aus unus", "2024-01-08 06:00", 1.0, request_date=D1),
           observation("FR", "A2", "Alpha", "Aus unus", "2024-01-09 06:00", 1.0, request_date=D2),
           observation("FR", "A2", "Alpha", "Aus unus", "2024-01-09 06:00", 1.0, request_date=D2)]
    return write_tables(spark, {"observations": obs, "observation_responses": responses,
                                "countries": COUNTRIES})


def _reply(i, day, attempt, status, body):
    return (i, "FR", day, attempt, status, body, dt.datetime(2024, 1, 10))


def _sightings_table(spark, root):
    table = os.path.join(tempfile.mkdtemp(prefix="sightings-"), "observations")
    tables.append_observations(tables.scan_table(spark, root, "observations"), table)
    return table


def test_daily_load_appends(spark):
    root = _root(spark, [_reply(1, D2, 1, 200, BODY)])
    target = os.path.join(tempfile.mkdtemp(prefix="load-"), "observations")
    first = ingest.observation_daily_load(spark, root, D2, target)
    assert first.count() == 1
    assert first.first()["countryName"] == "France"
    assert ingest.observation_daily_load(spark, root, D2, target).count() == 1
    assert spark.read.parquet(target).count() == 2


def test_day_replace_is_idempotent_and_leaves_other_days(spark):
    root = _root(spark, [_reply(1, D2, 1, 200, BODY)])
    table = _sightings_table(spark, root)
    responses = tables.scan_table(spark, root, "observation_responses")
    countries = tables.scan_table(spark, root, "countries")
    once = ingest.replace_day(spark, responses, countries, D2, table).collect()
    twice = ingest.replace_day(spark, responses, countries, D2, table).collect()
    assert normalized(once) == normalized(twice)
    by_day = {r["request_date"]: r["subId"] for r in once}
    assert len(once) == 2 and by_day == {D1: "A1", D2: "N1"}


def test_day_replace_with_empty_batch_empties_only_that_day(spark):
    root = _root(spark, [_reply(1, D2, 1, 404, None)])
    table = _sightings_table(spark, root)
    rows = ingest.replace_day(spark, tables.scan_table(spark, root, "observation_responses"),
                              tables.scan_table(spark, root, "countries"), D2, table).collect()
    assert [(r["request_date"], r["subId"]) for r in rows] == [(D1, "A1")]


def test_backfill_equals_daily_loads(spark):
    other = BODY.replace("N1", "N2")
    root = _root(spark, [_reply(1, D1, 1, 200, other), _reply(2, D2, 1, 500, None),
                         _reply(3, D2, 2, 200, BODY), _reply(3, D2, 2, 200, BODY)])
    target = os.path.join(tempfile.mkdtemp(prefix="backfill-"), "observations")
    rows = ingest.observation_backfill(spark, root, D1, D2, target).collect()
    assert sorted((r["request_date"], r["subId"]) for r in rows) == [(D1, "N2"), (D2, "N1")]
    folders = sorted(f for f in os.listdir(target) if f.startswith("request_date="))
    assert folders == ["request_date=2024-01-08", "request_date=2024-01-09"]


def _page_rows(spec):
    item = ('{"taxon_scientific_name": "S", "year_published": "2020", '
            '"red_list_category_code": "LC", "scopes": [{"description": {"en": "Global"}}], '
            '"latest": true}')
    return [(p, s, '{"assessments": [%s]}' % ",".join([item] * n)) for p, (s, n) in
            enumerate(spec, start=1)]


def test_snapshot_published_only_when_complete(spark):
    snapshot = os.path.join(tempfile.mkdtemp(prefix="snapshot-"), "assessments")
    old = spark.createDataFrame([("Old", "2000", "VU", "Global", True)], schemas.ASSESSMENTS)
    old.write.parquet(snapshot)
    incomplete = spark.createDataFrame(_page_rows([(200, 2), (500, 0), (200, 1)]),
                                       schemas.ASSESSMENT_PAGES)
    assert ingest.refresh_snapshot(spark, incomplete, snapshot).count() == 0
    assert [r[0] for r in spark.read.parquet(snapshot).collect()] == ["Old"]
    complete = spark.createDataFrame(_page_rows([(200, 2), (200, 1), (200, 0), (200, 4)]),
                                     schemas.ASSESSMENT_PAGES)
    assert ingest.refresh_snapshot(spark, complete, snapshot).count() == 3
    assert spark.read.parquet(snapshot).count() == 3


def test_status_changes_and_upsert(spark):
    old = spark.createDataFrame([("A", "1", "VU", "Global", True), ("B", "1", "LR/lc", "Global", True),
                                 ("C", "1", "EN", "Global", True)], schemas.ASSESSMENTS)
    new = spark.createDataFrame([("A", "2", "EN", "Global", True), ("B", "2", "LC", "Global", True),
                                 ("D", "2", "CR", "Global", True)], schemas.ASSESSMENTS)
    changes = {r["taxon_scientific_name"]: (r["change"], r["old_code"], r["new_code"])
               for r in ingest.status_changes(old, new).collect()}
    assert changes == {"A": ("changed", "VU", "EN"), "C": ("removed", "EN", None),
                       "D": ("added", None, "CR")}
    both = ingest.upsert_assessments(old, new)
    assert both.columns == old.columns
    assert normalized(ingest.upsert_assessments(both, new).collect()) == normalized(both.collect())
    merged = {r["taxon_scientific_name"]: r["code"] for r in ingest.current_statuses(both).collect()}
    assert merged == {"A": "EN", "B": "LC", "C": "EN", "D": "CR"}


def test_daily_marts_replace_only_the_dates_run(spark, medium):
    target = os.path.join(tempfile.mkdtemp(prefix="marts-"), "weekly_summary")
    first, last = dt.date(2024, 6, 20), dt.date(2024, 6, 23)
    enriched = jobs.observations_with_status(spark, medium)
    warehouse.write_daily_marts(spark, enriched, first, last, target)
    before = spark.read.parquet(target).groupBy("as_of").count().collect()
    rerun = warehouse.write_daily_marts(spark, enriched, last, last, target)
    after = spark.read.parquet(target).groupBy("as_of").count().collect()
    assert sorted(before) == sorted(after)
    expected = jobs.weekly_summary(spark, medium, last).withColumn("as_of", F.lit(last))
    assert normalized(rerun.collect()) == normalized(expected.select(*rerun.columns).collect())


def test_incremental_summary_equals_rebuild(spark, medium):
    rebuilt = normalized(jobs.weekly_summary(spark, medium, AS_OF).collect())
    assert normalized(warehouse.weekly_summary_incremental(spark, medium, AS_OF).collect()) == rebuilt
    assert normalized(warehouse.weekly_summary_from_store(spark, medium, AS_OF).collect()) == rebuilt


@pytest.mark.parametrize("job", [warehouse.weekly_summary_incremental, warehouse.weekly_summary_from_store])
def test_daily_runs_into_one_table_equal_rebuilds(spark, job):
    def sightings(*days):
        return [observation("FR", f"S{d}{n}", "Alpha", "Aus unus", f"2024-01-{d - late:02d} 06:00", float(d + n),
                            request_date=dt.date(2024, 1, d)) for d in days for n, late in enumerate((0, 0, 3))]

    target = os.path.join(tempfile.mkdtemp(prefix="daily-"), "table")
    landed = [8, 9, 10]
    root = write_tables(spark, {"observations": sightings(*landed)})
    runs = [("2024-01-11", "2024-01-10,2024-01-08,2024-01-09", landed), ("2024-01-12", "2024-01-11", [*landed, 11]),
            ("2024-01-13", "2024-01-12", [*landed, 11, 12]), ("2024-01-13", "2024-01-12", [*landed, 11, 12]),
            ("2024-01-13", "2024-01-09", [8, 10, 11, 12])]
    for as_of, days, present in runs:
        write_tables(spark, {"observations": sightings(*present)}, root)
        found = job(spark, root, as_of, target, days)
        assert normalized(found.collect()) == normalized(jobs.weekly_summary(spark, root, as_of).collect())


def test_incremental_summary_keeps_odd_rows(spark):
    """Repeated sightings and names, and missing names, regions and dates count as in a rebuild. The rows are made up."""
    seen = [observation("FR", "S1", "Alpha", "Aus unus", "2024-01-09 06:00", 2.0),
            observation("AQ", "S2", None, None, "2024-01-09", None),
            observation("DZ", "S3", "Beta", "Bus duo", "n/a", 3.0),
            observation("DZ", "S4", "Gamma", "Cus tres", "2024-01-08 21:00", 0.0, request_date=dt.date(2024, 1, 9))]
    names = [("Alpha", "Aus unus", "Aus unus", "O", "F"), ("Alpha", "Aus unus", "Not Exist", None, None),
             (None, None, None, None, None), ("Gamma", "Cus tres", None, "O", None)]
    root = write_tables(spark, {"observations": seen + seen[:2], "crosswalk": names,
                                "assessments": [("Aus unus", "2020", "VU", "Global", True), (None, None, "LC", "Global", True)]})
    backbone = spark.createDataFrame([("SPECIES", "ACCEPTED", "O", "F", genus, "Aus unus") for genus in ("Aus", None)],
                                     "taxonRank STRING, taxonomicStatus STRING, `order` STRING, family STRING, genus STRING, species STRING")
    backbone.write.mode("overwrite").parquet(tables.table_path(root, "taxonomy"))
    rebuilt = normalized(jobs.weekly_summary(spark, root, "2024-01-11").collect())
    assert len(rebuilt) == 3
    assert normalized(warehouse.weekly_summary_incremental(spark, root, "2024-01-11").collect()) == rebuilt


def test_daily_marts_drop_dates_that_have_no_rows_any_more(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="marts-"), "summaries")
    root = _root(spark, [])
    assert warehouse.daily_mart_snapshot(spark, root, D2, dt.date(2024, 1, 10), target).count() == 3
    empty = write_tables(spark, {})
    assert warehouse.daily_mart_snapshot(spark, empty, D2, D2, target).count() == 0
    assert {r["as_of"] for r in spark.read.parquet(target).collect()} == {dt.date(2024, 1, 10)}


def test_published_summary_outlives_the_session(spark, medium):
    warehouse.build_models(spark, medium, tempfile.mkdtemp(prefix="built-"), AS_OF)
    expected = normalized(jobs.weekly_summary(spark, medium, AS_OF).collect())
    assert normalized(spark.newSession().table("weekly_summary").collect()) == expected


def test_reference_date_defaults_to_today(spark):
    yesterday = dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
    root = write_tables(spark, {"observations": [observation("FR", "A", "Alpha", "Aus unus", f"{yesterday} 06:00", 2.0)]})
    assert jobs.weekly_summary(spark, root).first()["observation_date"] == yesterday
    warehouse.build_models(spark, root, tempfile.mkdtemp(prefix="built-"))
    assert spark.table("weekly_summary").first()["total_individuals"] == 2


def test_snapshot_diff_updates_the_given_snapshot(spark, medium):
    snapshot = os.path.join(tempfile.mkdtemp(prefix="snapshot-"), "assessments")
    tables.scan_table(spark, medium, "assessments").write.parquet(snapshot)
    assert ingest.assessment_snapshot_diff(spark, medium, snapshot).count() > 0
    again = ingest.assessment_snapshot_diff(spark, medium, snapshot)
    assert again.where("change != 'removed'").count() == 0


def test_codes_missing_on_both_sides_are_no_change(spark):
    old = spark.createDataFrame([("A", "1", None, "Global", True)], schemas.ASSESSMENTS)
    assert ingest.status_changes(old, old.limit(0)).count() == ingest.status_changes(old, old).count() == 0


def test_daily_summaries_match_each_reference_date(spark, medium):
    first, last = dt.date(2024, 6, 28), dt.date(2024, 7, 1)
    dated = analysis.daily_summaries(spark, medium, first, last)
    for day in (first, last):
        one = dated.filter(F.col("as_of") == F.lit(day)).drop("as_of")
        assert normalized(one.collect()) == normalized(
            jobs.weekly_summary(spark, medium, day).collect())


def test_refreshing_enriched_days_rebuilds_the_model(spark, medium):
    days = [r[0] for r in tables.scan_table(spark, medium, "observations")
            .select("request_date").distinct().collect()]
    table = os.path.join(tempfile.mkdtemp(prefix="enriched-"), "observations_with_status")
    first_half, second_half = sorted(days)[: len(days) // 2], sorted(days)[len(days) // 2:]
    warehouse.refresh_enriched(spark, medium, table, first_half)
    warehouse.refresh_enriched(spark, medium, table, second_half)
    refreshed = warehouse.refresh_enriched(spark, medium, table, second_half[-3:])
    rebuilt = jobs.observations_with_status(spark, medium)
    assert normalized(refreshed.drop("request_date").select(*rebuilt.columns).collect()) == \
        normalized(rebuilt.collect())
    assert normalized(warehouse.summary_from_enriched(spark, table, AS_OF).collect()) == \
        normalized(jobs.weekly_summary(spark, medium, AS_OF).collect())


def test_daily_load_without_records_is_empty_and_typed(spark):
    root = _root(spark, [_reply(1, D2, 1, 404, None)])
    target = os.path.join(tempfile.mkdtemp(prefix="load-"), "observations")
    rows = ingest.observation_daily_load(spark, root, target=target)
    assert rows.count() == 0
    assert rows.dtypes == spark.createDataFrame([], schemas.OBSERVATIONS).dtypes


@pytest.mark.parametrize("job", [warehouse.weekly_summary_incremental, warehouse.weekly_summary_from_store])
def test_summaries_without_sightings_are_empty(spark, job):
    assert job(spark, write_tables(spark, {}), AS_OF).collect() == []


def test_incomplete_fetch_changes_no_statuses(spark):
    stored = [("A", "2020", "VU", "Global", True)]
    root = write_tables(spark, {"assessments": stored, "assessment_pages": _page_rows([(200, 2), (500, 0)])})
    snapshot = os.path.join(tempfile.mkdtemp(prefix="snapshot-"), "assessments")
    tables.scan_table(spark, root, "assessments").write.parquet(snapshot)
    assert ingest.assessment_snapshot_diff(spark, root, snapshot).collect() == []
    assert [tuple(r) for r in spark.read.parquet(snapshot).collect()] == stored
