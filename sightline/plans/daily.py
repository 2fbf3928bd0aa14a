"""The whole day as one job: load, refresh, rebuild, test and publish.

Every step can run again after a failure. Most of them replace what they write. The load appends,
so the rows that the table held before are kept aside first; a repeated load starts from those and
gives the same table as a single one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sightline.operators.marts import as_date
from sightline.plans import ingest, warehouse
from sightline.plans.models import Models
from sightline.sources import tables


def kept_once(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """``rows`` stored at ``path``, unless an earlier run has completed that already."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def append_day(spark: SparkSession, root: str, sightings: str, journal: str, day: dt.date) -> None:
    """Append what the landed replies give for a request date to the sightings table, once.

    Repeated rows, and those that the table had for the date, stay. Only this date is rewritten.
    """
    stored = ingest.read_sightings(spark, sightings)
    before = kept_once(spark, stored.where(stored["request_date"] == day), f"{journal}/before")
    landed = ingest.day_rows(tables.scan_table(spark, root, "observation_responses"),
                             tables.scan_table(spark, root, "countries"), day)
    batch = kept_once(spark, landed, f"{journal}/batch")
    tables.replace_days(before.unionByName(batch), sightings, "request_date", [day], order=["obsDt"])


def daily_run(spark: SparkSession, root: str, store: str, request_date=None) -> DataFrame:
    """One day's run for a request date, by default yesterday in UTC; returns the published summary.

    ``root`` holds what has landed and the reference tables. ``store`` holds the sightings and the
    assessment snapshot, which the run updates, and gets the built tables, the journal of each day
    and the report of the not-NULL assertions. A day without replies adds nothing, an incomplete
    assessment fetch leaves the snapshot as it is, and failing assertions are only reported.
    """
    day = as_date(request_date) if request_date else as_date() - dt.timedelta(days=1)
    store = store.rstrip("/")
    append_day(spark, root, tables.table_path(store, "observations"), f"{store}/journal/{day}", day)
    ingest.refresh_snapshot(spark, tables.scan_table(spark, root, "assessment_pages"), tables.table_path(store, "assessments"))
    models = Models(spark, root, {"observations": store, "assessments": store})
    built = warehouse.build_models(spark, models, f"{store}/built", day + dt.timedelta(days=1), placed=True)
    warehouse.run_quality_tests(spark, built, f"{store}/built/quality/not_null_report")
    return built[warehouse.SUMMARY_VIEW][1]


def open_store(spark: SparkSession, root: str, store: str) -> None:
    """Start a store for daily runs from the sightings and assessments of ``root``."""
    tables.append_observations(tables.scan_table(spark, root, "observations"), tables.table_path(store, "observations"))
    tables.scan_table(spark, root, "assessments").write.parquet(tables.table_path(store, "assessments"))


def daily_run_from_scratch(spark: SparkSession, root: str, request_date=None, target: str | None = None) -> DataFrame:
    """:func:`daily_run` on a new store at ``target`` that starts from the tables of ``root``."""
    target = target or tables.fresh_folder(spark, "daily-run")
    open_store(spark, root, target)
    return daily_run(spark, root, target, request_date)
