"""Warehouse builds: stored models, quality runs, dated and incremental marts.

``build_models`` is the daily transform run: it fully replaces the seven
staged and intermediate tables (one folder per layer), each built from the
tables stored before it, and publishes the eight-day summary as a view over
the stored enriched sightings. The enriched sightings are stored partitioned
by observation date, so the summary's date filter prunes folders instead of
scanning history; the staged sightings already lie together by that date, so
each folder gets few files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import enrich, marts, quality, staging
from sightline.operators import sightings as S
from sightline.plans.models import Models, enriched_sightings, stored_sightings
from sightline.sources import schemas, tables

STAGING, INTERMEDIATE, MART = "staging", "intermediate", "mart"
SUMMARY_VIEW = "weekly_summary"


def _store(spark: SparkSession, df: DataFrame, root: str, layer: str, name: str,
           partition_by: str | None = None) -> DataFrame:
    """Fully replace one built table and return it as read back.

    Tables are written straight from their tasks: file sizes follow the input
    splits, without a shuffle. So a table partitioned by a column needs rows
    that lie together by it already, or each folder gets a file per task.
    """
    columns = df.columns
    path = tables.materialize_table(df, root, layer, name,
                                    [partition_by] if partition_by else None)
    return spark.read.parquet(path).select(*columns)


def publish_summary(spark: SparkSession, enriched: str, view: str, as_of=None) -> DataFrame:
    """Publish the eight-day summary of a stored table as a view in the catalog.

    The view outlives the session. Without ``as_of`` its window ends with
    yesterday (UTC) whenever it is read.
    """
    today = (f"DATE'{marts.as_date(as_of).isoformat()}'" if as_of
             else "CAST(to_utc_timestamp(current_timestamp(), current_timezone()) AS DATE)")
    keys = ", ".join(f"`{key}`" for key in marts.SUMMARY_KEYS)
    spark.sql(f"""
        CREATE OR REPLACE VIEW `{view}` AS
        WITH checklists AS (
            SELECT {keys}, sub_id, sum(individual_count) AS individuals FROM parquet.`{enriched}`
            WHERE observation_date BETWEEN date_sub({today}, {marts.WINDOW_DAYS}) AND date_sub({today}, 1)
            GROUP BY {keys}, sub_id),
        totals AS (
            SELECT {keys}, sum(individuals) AS total_individuals, nullif(count(sub_id), 0) AS checklists
            FROM checklists GROUP BY {keys}),
        days AS (
            SELECT observation_date, sum(individuals) AS total_birds_observed
            FROM checklists GROUP BY observation_date)
        SELECT {keys}, total_individuals,
               sign(total_individuals) * ((200 * abs(total_individuals) + checklists) DIV (2 * checklists)) / 100
                   AS individuals_per_checklist,
               total_birds_observed
        FROM totals JOIN days USING (observation_date)""")
    return spark.table(view)


def build_models(spark: SparkSession, raw: str | Models, built_root: str,
                 as_of=None, placed: bool = False) -> dict[str, tuple[str, DataFrame]]:
    """Rebuild every stored model from the raw tables; returns name -> (layer, table).

    Sightings are shuffled by observation date once, while they are staged and have few
    columns, and stay in place from then on. They are not shuffled at all if they are
    ``placed``, that is, read from a table with a folder per request date: those of an
    observation date lie in few of its folders.
    """
    m = Models(spark, raw) if isinstance(raw, str) else raw
    built: dict[str, tuple[str, DataFrame]] = {}
    staged = m.stage_observations if placed else m.stage_observations.hint("rebalance", "observation_date")
    m1 = _store(spark, staged, built_root, STAGING, "stage_observations")
    m2 = _store(spark, m.stage_assessments, built_root, STAGING, "stage_assessments")
    m3 = _store(spark, m.stage_taxonomy, built_root, STAGING, "stage_taxonomy")
    m4 = _store(spark, m.stage_crosswalk, built_root, STAGING, "stage_crosswalk")
    m5 = _store(spark, enrich.status_by_scope(m2), built_root, INTERMEDIATE, "status_by_scope")
    m6 = _store(spark, enrich.observations_with_taxonomy(m1, m4, m3), built_root, INTERMEDIATE,
                "observations_with_taxonomy")
    m7 = _store(spark, enrich.observations_with_status(m6, m5), built_root, INTERMEDIATE,
                "observations_with_status", partition_by="observation_date")
    summary = publish_summary(spark, f"{built_root.rstrip('/')}/{INTERMEDIATE}/observations_with_status",
                              SUMMARY_VIEW, as_of)
    for name, layer, df in (("stage_observations", STAGING, m1),
                            ("stage_assessments", STAGING, m2),
                            ("stage_taxonomy", STAGING, m3),
                            ("stage_crosswalk", STAGING, m4),
                            ("status_by_scope", INTERMEDIATE, m5),
                            ("observations_with_taxonomy", INTERMEDIATE, m6),
                            ("observations_with_status", INTERMEDIATE, m7),
                            (SUMMARY_VIEW, MART, summary)):
        built[name] = (layer, df)
    return built


def build_report(spark: SparkSession, built: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """One row per built object with its layer and row count."""
    rows = [(name, layer, df.count()) for name, (layer, df) in built.items()]
    return spark.createDataFrame(rows, "model STRING, layer STRING, row_count BIGINT")


def warehouse_model_build(spark: SparkSession, root: str, as_of=None,
                          target: str | None = None) -> DataFrame:
    target = target or tables.fresh_folder(spark, "warehouse")
    return build_report(spark, build_models(spark, root, target, as_of))


def run_quality_tests(spark: SparkSession, built: dict[str, tuple[str, DataFrame]],
                      report_path: str, raise_on_failure: bool = False) -> DataFrame:
    """Evaluate every not-NULL assertion on the built tables and store the report.

    All assertions are evaluated and stored before the run fails, so a
    failing run still reports every assertion.
    """
    models = {name: df for name, (_, df) in built.items() if name in quality.ASSERTED_COLUMNS}
    quality.not_null_report(models).write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    if raise_on_failure:
        failed = quality.failing_assertions(report).count()
        if failed:
            raise AssertionError(f"{failed} not-null assertions failed; see {report_path}")
    return report


def model_quality_tests(spark: SparkSession, root: str, as_of=None,
                        target: str | None = None, fail_on_error: bool = False) -> DataFrame:
    """Build the warehouse, then run and store every not-NULL assertion.

    With ``fail_on_error`` the run raises after storing the full report when
    any assertion fails, so a scheduler marks it failed.
    """
    target = target or tables.fresh_folder(spark, "warehouse")
    built = build_models(spark, root, target, as_of)
    return run_quality_tests(spark, built, f"{target}/quality/not_null_report", fail_on_error)


def write_daily_marts(spark: SparkSession, obs_status: DataFrame, first, last,
                      target: str) -> DataFrame:
    """Store the summary of every reference date in [first, last], one folder per date.

    Exactly the reference dates of this run are replaced, also those that now
    have no rows; stored dates outside the range keep their files.
    """
    first, last = marts.date_range(first, last)
    dated = S.dated_summaries(obs_status, first, last)
    days = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    tables.replace_days(dated, target, "as_of", days)
    return (spark.read.schema(dated.schema).parquet(target).select(*dated.columns)
            .filter(F.col("as_of").between(F.lit(first), F.lit(last))))


def daily_mart_snapshot(spark: SparkSession, root: str, first=None, last=None,
                        target: str | None = None, enriched: str | None = None) -> DataFrame:
    """Store and return the summaries of a range of reference dates.

    With ``enriched``, a table that :func:`refresh_enriched` keeps, only the dates that
    the summaries cover are read.
    """
    target = target or tables.fresh_folder(spark, 'daily-marts')
    return write_daily_marts(spark, enriched_sightings(spark, root, enriched), first, last, target)


# -- incremental tables ----------------------------------------------------------
#
# Both tables below are partitioned by request date and, within it, by observation
# date. Loading a request date replaces all that it gave before; reading a window of
# observation dates leaves the folders of all other dates unread.

PARTIAL_KEYS = marts.SUMMARY_KEYS + ("sub_id",)
BATCH = "request_date"
#: Sightings of one request date that are folded together in one place, about.
PIECE_ROWS = 250_000
#: Tasks for as many sightings. Chance gives some tasks several pieces; with more tasks, those stay small too.
PIECE_TASKS = 3


def batches(raw: DataFrame, request_dates=None) -> list[dt.date]:
    """The given request dates (also as comma-separated text), or all that ``raw`` holds."""
    if request_dates is None:
        return [row[0] for row in raw.select(BATCH).where(F.col(BATCH).isNotNull()).distinct().collect()]
    if isinstance(request_dates, str):
        request_dates = request_dates.split(",")
    return [marts.as_date(d) for d in request_dates]


def enriched_batches(m: Models, days) -> DataFrame:
    """Enriched sightings of some request dates, with their request date."""
    carry = (BATCH,)
    raw = m.raw("observations").filter(F.col(BATCH).isin(days))
    return enrich.observations_with_status(
        enrich.observations_with_taxonomy(staging.stage_observations(raw, carry),
                                          m.stage_crosswalk, m.stage_taxonomy, carry),
        m.status_by_scope, carry)


def add_summary_batches(spark: SparkSession, root: str, partials: str, request_dates=None) -> None:
    """Fold request dates into the stored partials: individuals per group and checklist.

    Sums add across batches, and distinct checklists are recovered by counting
    checklists after merging, so partials of different batches combine exactly.

    The sightings are shuffled once, by request date and, for large dates, by groups of
    checklists. That happens while they are staged and have few columns. They are enriched,
    folded and written where they then lie: the accepted species are stored first, so that
    their size is known to be small and joining them does not move the sightings again.
    """
    m = Models(spark, root)
    raw = m.raw("observations")
    days = batches(raw, request_dates)
    total, largest = raw.filter(F.col(BATCH).isin(days)).groupBy(BATCH).count().agg(F.sum("count"), F.max("count")).first()
    parts, pieces = 1 + PIECE_TASKS * (total or 0) // PIECE_ROWS, 1 + (largest or 0) // PIECE_ROWS
    carry = (BATCH, "_piece")
    staged = (staging.stage_observations(raw.filter(F.col(BATCH).isin(days)), (BATCH,))
              .filter(F.col("observation_date").isNotNull())
              .withColumn("_piece", F.pmod(F.xxhash64("sub_id"), F.lit(pieces)))
              .repartition(parts, *carry))
    species = tables.stored(m.stage_taxonomy, "accepted-species")
    dated = enrich.observations_with_status(
        enrich.observations_with_taxonomy(staged, m.stage_crosswalk, species, carry), m.status_by_scope, carry)
    tables.replace_days(marts.checklist_partials(dated, (BATCH, "_piece", *marts.SUMMARY_KEYS)).drop("_piece")
                        .withColumnRenamed("_individuals", "individuals"),
                        partials, BATCH, days, within=["observation_date"], placed=True)


def summary_from_partials(spark: SparkSession, partials: str, as_of=None,
                          days: int = marts.WINDOW_DAYS) -> DataFrame:
    """The eight-day summary from stored partials; only the window's folders are read."""
    schema = f"{schemas.picked(schemas.ENRICHED_OBSERVATIONS, PARTIAL_KEYS)}, individuals BIGINT, {BATCH} DATE"
    kept = marts.trailing_days(spark.read.schema(schema).parquet(partials), as_of, days)
    merged = kept.groupBy(*PARTIAL_KEYS).agg(F.sum("individuals").alias("_individuals"))
    return marts.summary_with_day_totals(merged).select(*marts.SUMMARY_COLUMNS)


def weekly_summary_incremental(spark: SparkSession, root: str, as_of=None,
                               target: str | None = None, request_dates=None) -> DataFrame:
    """Fold request dates into the partials stored at ``target``, then summarise for ``as_of``.

    A daily run names its new ``request_dates``; by default every request date
    is processed. The same partials serve any reference date.
    """
    target = target or tables.fresh_folder(spark, "summary-partials")
    add_summary_batches(spark, root, target, request_dates)
    return summary_from_partials(spark, target, as_of)


def refresh_enriched(spark: SparkSession, root: str, table: str, request_dates=None) -> DataFrame:
    """Enrich the raw sightings of the given request dates into ``table``.

    A daily run costs one day of sightings instead of a rebuild of all history,
    and rerunning a date is harmless. The dimensions are small and read whole;
    when they change, rebuild with :func:`build_models`.
    """
    m = Models(spark, root)
    days = batches(m.raw("observations"), request_dates)
    tables.replace_days(enriched_batches(m, days), table, BATCH, days, within=["observation_date"])
    return spark.read.schema(f"{schemas.ENRICHED_OBSERVATIONS}, {BATCH} DATE").parquet(table)


def summary_from_enriched(spark: SparkSession, table: str, as_of=None) -> DataFrame:
    """The eight-day summary read from a table kept by :func:`refresh_enriched`."""
    return marts.weekly_summary(stored_sightings(spark, table), as_of)


def weekly_summary_from_store(spark: SparkSession, root: str, as_of=None,
                              target: str | None = None, request_dates=None) -> DataFrame:
    """Bring the enriched table at ``target`` up to date, then summarise from it alone."""
    target = target or tables.fresh_folder(spark, "enriched")
    refresh_enriched(spark, root, target, request_dates)
    return summary_from_enriched(spark, target, as_of)
