"""The daily run against a plain rebuild, also after it stopped half way. All rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from sightline.plans import daily, jobs, warehouse
from sightline.sources import landed, tables
from tests.matching import normalized
from tests.tables import observation, write_tables
from tests.test_sinks import BODY, COUNTRIES, D1, D2, _page_rows, _reply


@pytest.fixture
def root(spark):
    old = [observation("FR", "A1", "Alpha", "Aus unus", "2024-01-08 06:00", 1.0, request_date=D1),
           observation("FR", "A2", "Alpha", "Aus unus", "2024-01-09 06:00", 2.0, request_date=D2)]
    return write_tables(spark, {"observations": old + old[1:], "countries": COUNTRIES, "observation_responses": [_reply(1, D2, 1, 200, BODY)],
                                "assessments": [("Aus unus", "2020", "VU", "Global", True)], "assessment_pages": _page_rows([(200, 1), (500, 0)]),
                                "crosswalk": [("Alpha", "Aus unus", "Aus unus", "O", "F")]})


def plain_rebuild(spark, root, day):
    """The summary over all sightings and the day's loaded rows, from a folder that holds both."""
    raw = {name: tables.scan_table(spark, root, name).collect() for name in ("taxonomy", "crosswalk", "countries", "assessments")}
    rows = tables.scan_table(spark, root, "observations").collect()
    replies = tables.scan_table(spark, root, "observation_responses").where(f"request_date = DATE'{day}'")
    rows += landed.load_observation_rows(replies, tables.scan_table(spark, root, "countries")).collect()
    return normalized(jobs.weekly_summary(spark, write_tables(spark, raw | {"observations": rows}), day + dt.timedelta(days=1)).collect())


def test_run_equals_a_plain_rebuild_and_reports_all_assertions(spark, root):
    store = tempfile.mkdtemp(prefix="store-")
    found = daily.daily_run_from_scratch(spark, root, D2, f"{store}/new")
    expected = plain_rebuild(spark, root, D2)
    assert len(expected) == 2 and normalized(found.collect()) == expected
    assert normalized(spark.newSession().table(warehouse.SUMMARY_VIEW).collect()) == expected
    assert spark.read.parquet(f"{store}/new/built/quality/not_null_report").count() == 52
    assert normalized(daily.daily_run(spark, root, f"{store}/new", D2).collect()) == expected
    quiet = daily.daily_run(spark, root, f"{store}/new", D2 + dt.timedelta(days=1))
    assert {r["total_birds_observed"] for r in quiet.collect()} == {r["total_birds_observed"] for r in found.collect()}


@pytest.mark.parametrize("step", ["tables.replace_days", "ingest.refresh_snapshot", "warehouse.build_models", "warehouse.run_quality_tests"])
def test_a_stopped_run_can_start_again(spark, root, monkeypatch, step):
    store = tempfile.mkdtemp(prefix="store-")
    daily.open_store(spark, root, f"{store}/new")
    module, name = step.split(".")
    with monkeypatch.context() as patched:
        real = getattr(getattr(daily, module), name)

        def stops(*args, **kwargs):
            real(*args, **kwargs)
            raise RuntimeError("stopped")

        patched.setattr(getattr(daily, module), name, stops)
        with pytest.raises(RuntimeError):
            daily.daily_run(spark, root, f"{store}/new", D2)
    assert normalized(daily.daily_run(spark, root, f"{store}/new", D2).collect()) == plain_rebuild(spark, root, D2)


def tables_shuffled(monkeypatch, build):
    """Names of the built tables for which sightings are shuffled by date."""
    found, write = [], tables.materialize_table

    def watched(df, root, layer, name, *rest):
        if "REBALANCE_PARTITIONS" in df._jdf.queryExecution().toString():
            found.append(name)
        return write(df, root, layer, name, *rest)

    with monkeypatch.context() as patched:
        patched.setattr(tables, "materialize_table", watched)
        build()
    return found


def test_a_build_shuffles_sightings_while_they_are_narrow(spark, root, monkeypatch):
    assert tables_shuffled(monkeypatch, lambda: warehouse.build_models(spark, root, tempfile.mkdtemp(prefix="built-"))) == ["stage_observations"]


def test_a_daily_run_leaves_sightings_where_the_store_has_them(spark, root, monkeypatch):
    store = tempfile.mkdtemp(prefix="store-")
    assert tables_shuffled(monkeypatch, lambda: daily.daily_run_from_scratch(spark, root, D2, f"{store}/new")) == []
