"""Physical plans: no Python in the hot path, no pairwise joins, pushdown and pruning."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import tempfile

import pytest

from sightline.operators import sightings as S
from sightline.plans import analysis, jobs, warehouse
from sightline.plans.models import enriched_sightings
from tests.matching import normalized


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = [jobs.observations_with_status, jobs.weekly_summary, jobs.not_null_report,
        analysis.daily_species_richness, analysis.top_species_per_country_day,
        analysis.count_outlier_flags, analysis.checklist_summary, analysis.first_sightings,
        analysis.rolling_eight_day_series, analysis.crosswalk_build, analysis.region_country_cube,
        analysis.missing_status_species, analysis.time_of_day_profile]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_pairwise_operators(spark, medium, job):
    text = plan_text(job(spark, medium))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                   "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, banned


def test_enrichment_broadcasts_dimensions_and_pushes_filters(spark, medium):
    text = plan_text(jobs.observations_with_status(spark, medium))
    assert text.count("BroadcastHashJoin LeftOuter BuildRight") == 3
    assert "PushedFilters: [IsNotNull(countryCode), IsNotNull(countryName), IsNotNull(obsDt), " \
           "IsNotNull(lng), IsNotNull(subId)]" in text


def test_scans_read_only_needed_columns(spark, medium):
    text = plan_text(analysis.daily_species_richness(spark, medium))
    scan = next(line for line in text.splitlines()
                if line.startswith("ReadSchema: struct<countryCode"))
    for unused in ("obsValid", "obsReviewed", "locationPrivate", "lat:"):
        assert unused not in scan


def test_silent_countries_pushes_request_date_filter(spark, medium):
    from sightline.plans import ingest
    text = plan_text(ingest.silent_countries(spark, medium))
    assert "LessThan(request_date," in text


def test_top_k_is_limited_per_group_before_shuffle(spark, medium):
    text = plan_text(analysis.top_species_per_country_day(spark, medium))
    assert "WindowGroupLimit" in text


def test_stored_summary_prunes_to_its_dates(spark, small):
    import tempfile

    from sightline.plans import warehouse
    built = warehouse.build_models(spark, small, tempfile.mkdtemp(prefix="built-"))
    text = plan_text(built["weekly_summary"][1])
    filters = [line for line in text.splitlines() if line.startswith("PartitionFilters:")]
    assert any("observation_date" in line and ">=" in line for line in filters)


def test_failing_quality_run_raises_after_storing_report(spark, small):
    import tempfile

    from sightline.plans import warehouse
    target = tempfile.mkdtemp(prefix="quality-")
    with pytest.raises(AssertionError):
        warehouse.model_quality_tests(spark, small, target=target, fail_on_error=True)
    report = spark.read.parquet(f"{target}/quality/not_null_report")
    assert report.count() == 52


AS_OF = dt.date(2024, 7, 1)
WINDOWED = {
    "summary": lambda spark, root, table: warehouse.summary_from_enriched(spark, table, AS_OF),
    "species by status": lambda spark, root, table: jobs.species_by_status(spark, root, AS_OF, table),
    "trend": lambda spark, root, table: analysis.weekly_trend(spark, root, AS_OF, table),
    "series": lambda spark, root, table: analysis.rolling_eight_day_series(spark, root, AS_OF, AS_OF, table),
    "dated summaries": lambda spark, root, table: S.dated_summaries(enriched_sightings(spark, root, table), AS_OF, AS_OF),
}


@pytest.fixture(scope="module")
def refreshed(spark, small):
    """A table of enriched sightings as daily runs keep it."""
    table = os.path.join(tempfile.mkdtemp(prefix="refreshed-"), "enriched")
    days = [r[0] for r in spark.read.parquet(os.path.join(small, "observations.parquet"))
            .select("request_date").distinct().collect()]
    warehouse.refresh_enriched(spark, small, table, days)
    return table


@pytest.mark.parametrize("name", WINDOWED)
def test_jobs_on_the_stored_table_read_only_their_dates(spark, small, refreshed, name):
    found = WINDOWED[name](spark, small, refreshed)
    filters = [line for line in plan_text(found).splitlines() if line.startswith("PartitionFilters:")]
    assert filters and all("observation_date" in line and ">=" in line for line in filters)
    assert "taxonomy.parquet" not in plan_text(found)
    assert normalized(found.collect()) == normalized(WINDOWED[name](spark, small, None).collect()
                                                     if name != "summary" else jobs.weekly_summary(spark, small, AS_OF).collect())


def test_checklists_shuffle_their_rows_once(spark, medium):
    assert plan_text(analysis.checklist_summary(spark, medium)).count("hashpartitioning(") == 1


def test_effort_adds_one_shuffle_of_day_totals(spark, medium):
    assert plan_text(analysis.observer_effort(spark, medium)).count("hashpartitioning(") == 2


def test_incremental_summary_shuffles_sightings_once(spark, medium, monkeypatch):
    """Folding a batch and writing it by date share one shuffle; the other one builds the statuses."""
    written = []
    monkeypatch.setattr(warehouse, "PIECE_ROWS", 10_000)
    monkeypatch.setattr(warehouse.tables, "replace_days", lambda df, *args, **options: written.append((df, options)))
    warehouse.add_summary_batches(spark, medium, "unused")
    [(partials, options)] = written
    assert options["placed"]
    assert plan_text(partials).count("hashpartitioning(") == 2


def test_incremental_summary_enriches_sightings_where_they_are_folded(spark, medium, monkeypatch):
    """The backbone is too large to broadcast here, its accepted species are not: no join sorts or moves sightings."""
    written = []
    monkeypatch.setattr(warehouse, "PIECE_ROWS", 30_000)
    monkeypatch.setattr(warehouse.tables, "replace_days", lambda df, *args, **options: written.append(df))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "256k")
    try:
        warehouse.add_summary_batches(spark, medium, "unused")
        text = plan_text(written[0])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in text
    [moved] = [part for part in text.split("\n\n") if "REPARTITION_BY_NUM" in part]
    parts = 1 + spark.read.parquet(os.path.join(medium, "observations.parquet")).count() // 10_000
    assert "_piece#" in moved and f", {parts})" in moved
    assert "family" not in moved and "latitude" not in moved


def test_effort_moves_only_the_columns_it_needs(spark, medium):
    assert "locationPrivate" not in plan_text(analysis.observer_effort(spark, medium))
