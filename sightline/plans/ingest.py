"""Loading jobs: landed replies and pages into the raw tables.

Each job reads the landed tables with their declared schemas, applies the
loaders' rules from :mod:`sightline.sources.landed`, and writes Parquet:

* sightings are partitioned by ``request_date``; a daily load appends, a
  rerun replaces only its day, and a backfill writes every day at once from
  one scan of the landed replies;
* the assessment snapshot is replaced as a whole, and only from a complete
  paged fetch.

Jobs that write return the rows they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions import expressions as X
from sightline.operators import staging
from sightline.operators.marts import as_date
from sightline.sources import landed, schemas, tables


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.scan_table(spark, root, name)


# -- countries and requests --------------------------------------------------

def scan_countries(spark: SparkSession, root: str) -> DataFrame:
    return landed.scan_countries(_raw(spark, root, "countries"))


def load_country_list(spark: SparkSession, file: str, stored_list: str) -> DataFrame:
    """Replace the stored country list by the rows of a country file."""
    tables.replace_snapshot(landed.read_countries_csv(spark, file), stored_list)
    return spark.read.schema(schemas.COUNTRIES).parquet(stored_list)


def request_manifest(spark: SparkSession, root: str, as_of=None,
                     days: int = 1) -> DataFrame:
    """One request per country with a code and per day from as_of - days to as_of - 1."""
    as_of = as_date(as_of)
    lo, hi = as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)
    countries = landed.scan_countries(_raw(spark, root, "countries")).filter(
        F.col("country_code").isNotNull())
    d = F.col("request_date")
    return (countries.withColumn("request_date", F.explode(F.sequence(F.lit(lo), F.lit(hi))))
            .withColumn("path", F.format_string("%s/historic/%d/%d/%d", F.col("country_code"),
                                                F.year(d), F.month(d), F.dayofmonth(d))))


# -- landed observation replies ----------------------------------------------

def select_responses(spark: SparkSession, root: str) -> DataFrame:
    return landed.select_responses(_raw(spark, root, "observation_responses"))


def flatten_observations(spark: SparkSession, root: str) -> DataFrame:
    return landed.flatten_observations(select_responses(spark, root))


def distinct_replies(responses: DataFrame) -> DataFrame:
    """Landed replies with copies of one reply (same ``response_id``) removed."""
    return responses.dropDuplicates(["response_id"])


def response_retry_stats(spark: SparkSession, root: str) -> DataFrame:
    """Landed attempts by attempt number and status."""
    replies = distinct_replies(
        _raw(spark, root, "observation_responses")
        .select("response_id", "attempt", "status", "countryCode", "request_date"))
    return (replies.groupBy("attempt", "status")
            .agg(F.count("*").alias("attempts"),
                 F.count_distinct("countryCode").alias("countries"),
                 F.min("request_date").alias("first_date"),
                 F.max("request_date").alias("last_date")))


def request_outcomes(responses: DataFrame) -> DataFrame:
    """How each country-day request ended: data, empty, client_error or failed."""
    decisive = F.col("attempt").between(1, landed.MAX_ATTEMPTS) & landed.is_decisive()
    records = F.when(F.col("status") == landed.OK, F.json_array_length("body"))
    first = F.min_by(F.struct(F.col("status"), records.alias("records")),
                     F.when(decisive, F.col("attempt")))
    per_pair = (responses.groupBy("countryCode", "request_date")
                .agg(F.count_distinct("attempt").alias("attempts"), first.alias("_first")))
    status, n = F.col("_first.status"), F.col("_first.records")
    outcome = (F.when(status == landed.OK, F.when(n > 0, "data").otherwise("empty"))
               .when(status.isNotNull(), "client_error").otherwise("failed"))
    return per_pair.select("countryCode", "request_date", "attempts",
                           outcome.alias("outcome"),
                           F.when(status == landed.OK, n).otherwise(0).cast("bigint")
                           .alias("records"))


def country_daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    return request_outcomes(_raw(spark, root, "observation_responses"))


def silent_countries(spark: SparkSession, root: str, as_of=None,
                     days: int = 7) -> DataFrame:
    """Countries without sightings on any request date of the ``days`` before ``as_of``.

    One pass over the sightings' (code, request date) columns: a country is
    silent exactly when its last request date before ``as_of`` is missing or
    older than the window.
    """
    as_of = as_date(as_of)
    lo = as_of - dt.timedelta(days=days)
    last = (_raw(spark, root, "observations").select("countryCode", "request_date")
            .filter(F.col("request_date") < F.lit(as_of))
            .groupBy("countryCode").agg(F.max("request_date").alias("last_request_date")))
    countries = landed.scan_countries(_raw(spark, root, "countries")).filter(
        F.col("country_code").isNotNull())
    joined = countries.join(last, countries["country_code"] == last["countryCode"], "left")
    return (joined.filter(F.col("last_request_date").isNull()
                          | (F.col("last_request_date") < F.lit(lo)))
            .select("country_code", "country_name", "last_request_date"))


def latest_request_date(responses: DataFrame) -> Column:
    """Scalar subquery: the most recent request date among the landed replies."""
    return responses.agg(F.max("request_date")).scalar()


def day_rows(responses: DataFrame, countries: DataFrame, request_date=None) -> DataFrame:
    """Raw sighting rows one request date's landed replies give (latest date if None)."""
    day = latest_request_date(responses) if request_date is None else F.lit(as_date(request_date))
    return landed.load_observation_rows(responses.filter(F.col("request_date") == day),
                                        countries)


def read_sightings(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(schemas.OBSERVATIONS).parquet(path)
            .select(*landed.RAW_OBSERVATION_COLUMNS))


def observation_daily_load(spark: SparkSession, root: str, request_date=None,
                           target: str | None = None) -> DataFrame:
    """Append one request date's sightings to the raw table and return just these rows.

    ``request_date`` defaults to the latest landed date; ``target`` to a new
    table in the shared work folder.
    """
    target = target or f"{tables.fresh_folder(spark, 'daily-load')}/observations"
    responses = _raw(spark, root, "observation_responses")
    batch = day_rows(responses, _raw(spark, root, "countries"), request_date)
    tables.append_observations(batch, target)
    return batch


def replace_day(spark: SparkSession, responses: DataFrame, countries: DataFrame,
                request_date, table: str) -> DataFrame:
    """Idempotently reload one request date into a partitioned sightings table.

    Only that date's partition is replaced; when the new batch is empty its
    old rows are removed and every other day is still left untouched.
    """
    day = as_date(request_date)
    batch = day_rows(responses, countries, day)
    tables.replace_days(batch, table, "request_date", [day], order=["obsDt"])
    return read_sightings(spark, table)


def reload_day(spark: SparkSession, root: str, table: str, request_date) -> DataFrame:
    """:func:`replace_day` from the landed replies under ``root``."""
    return replace_day(spark, _raw(spark, root, "observation_responses"), _raw(spark, root, "countries"),
                       request_date, table)


def observation_backfill(spark: SparkSession, root: str, first=None, last=None,
                         target: str | None = None) -> DataFrame:
    """Load every request date in [first, last] from one scan of the landed replies.

    Each date is its own partition. The decisive-attempt choice is made per
    (country, date), so loading many dates at once gives the bag union of the
    daily loads. Without bounds every landed date is loaded.
    """
    target = target or f"{tables.fresh_folder(spark, 'backfill')}/observations"
    responses = _raw(spark, root, "observation_responses")
    if first is not None:
        responses = responses.filter(F.col("request_date") >= F.lit(as_date(first)))
    if last is not None:
        responses = responses.filter(F.col("request_date") <= F.lit(as_date(last)))
    batch = landed.load_observation_rows(responses, _raw(spark, root, "countries"))
    tables.append_observations(batch, target)
    return read_sightings(spark, target)


def observation_quarantine(spark: SparkSession, root: str,
                           target: str | None = None) -> DataFrame:
    """Write raw sightings failing the required-field rule to a quarantine table.

    Each set-aside row carries the names of its missing required columns;
    the remaining rows are what staging keeps.
    """
    target = target or f"{tables.fresh_folder(spark, 'quarantine')}/observations"
    raw = _raw(spark, root, "observations")
    rejected = (raw.filter(~staging.required_fields_present())
                .withColumn("reasons", staging.missing_field_reasons()))
    rejected.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# -- assessment pages ----------------------------------------------------------

def page_prefix(spark: SparkSession, root: str) -> DataFrame:
    return landed.page_prefix(_raw(spark, root, "assessment_pages"))


def flatten_assessments(spark: SparkSession, root: str) -> DataFrame:
    return landed.flatten_assessments(page_prefix(spark, root))


def fetch_is_complete(pages: DataFrame) -> Column:
    """Scalar subquery: the kept pages are 1..n and page n+1 is an empty 200 page."""
    stop = landed.first_stop(pages)
    n = landed.page_assessment_count()
    kept = F.col("page") < stop
    stats = pages.agg(
        F.count_if(kept).alias("kept"),
        F.coalesce(F.max(F.when(kept, F.col("page"))), F.lit(0)).alias("last_kept"),
        F.min(F.when(kept, F.col("page"))).alias("first_kept"),
        F.max(F.when(F.col("page") == stop, (F.col("status") == landed.OK) & (n == 0)))
        .alias("stop_is_end"),
        F.max(F.when(F.col("page") == stop, F.col("page"))).alias("stop_page"),
    )
    complete = (F.col("stop_page").isNotNull()
                & (F.col("kept") == F.col("last_kept"))
                & (F.col("first_kept").isNull() | (F.col("first_kept") == 1))
                & (F.col("stop_page") == F.col("last_kept") + 1)
                & F.coalesce(F.col("stop_is_end"), F.lit(False)))
    return stats.select(complete).scalar()


def assessment_page_audit(spark: SparkSession, root: str) -> DataFrame:
    pages = _raw(spark, root, "assessment_pages")
    stop = landed.first_stop(pages)
    return pages.select(
        "page", "status", landed.page_assessment_count().alias("n_assessments"),
        F.coalesce(F.col("page") < stop, F.lit(True)).alias("kept"),
        fetch_is_complete(pages).alias("publishable"))


def is_complete(pages: DataFrame) -> bool:
    """Whether a fetch may be published."""
    found = pages.select(fetch_is_complete(pages).alias("complete")).first()
    return bool(found and found["complete"])


def refresh_snapshot(spark: SparkSession, pages: DataFrame, snapshot: str) -> DataFrame:
    """Replace the assessment snapshot from a fetch, but only a complete one.

    Returns the published rows, or an empty typed result when the fetch is
    incomplete and the stored snapshot was left as it was.
    """
    if is_complete(pages):
        tables.replace_snapshot(landed.flatten_assessments(landed.page_prefix(pages)), snapshot)
        return spark.read.schema(schemas.ASSESSMENTS).parquet(snapshot)
    return spark.createDataFrame([], schemas.ASSESSMENTS)


def assessment_snapshot_refresh(spark: SparkSession, root: str,
                                snapshot: str | None = None) -> DataFrame:
    snapshot = snapshot or f"{tables.fresh_folder(spark, 'snapshot')}/assessments"
    return refresh_snapshot(spark, _raw(spark, root, "assessment_pages"), snapshot)


def current_statuses(assessments: DataFrame) -> DataFrame:
    """Per (name, scope) of the latest scoped assessments, the greatest current code."""
    return (assessments.filter(F.col("latest") & F.col("scopes").isNotNull())
            .groupBy("taxon_scientific_name", "scopes")
            .agg(F.max(X.normalize_status("red_list_category_code")).alias("code")))


def status_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs whose current code differs between two snapshots, NULL-safely."""
    o = current_statuses(old).withColumnRenamed("code", "old_code").withColumn("_o", F.lit(True))
    n = current_statuses(new).withColumnRenamed("code", "new_code").withColumn("_n", F.lit(True))
    both = o.join(n, ["taxon_scientific_name", "scopes"], "full")
    change = (F.when(F.col("_o").isNull(), "added").when(F.col("_n").isNull(), "removed")
              .otherwise("changed"))
    return (both.filter(~F.col("old_code").eqNullSafe(F.col("new_code")))
            .select("taxon_scientific_name", "scopes", change.alias("change"),
                    "old_code", "new_code"))


def upsert_assessments(old: DataFrame, new: DataFrame) -> DataFrame:
    """All new assessments, and the old ones that no new one supersedes.

    A new assessment supersedes the old ones of the same name, scope and
    ``latest`` flag.
    """
    keys = ("taxon_scientific_name", "scopes", "latest")
    superseded = new.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return new.unionByName(old.join(superseded, same, "left_anti"))


def assessment_snapshot_diff(spark: SparkSession, root: str,
                             snapshot: str | None = None) -> DataFrame:
    """Changes that a fresh complete fetch makes to a snapshot, which it then updates.

    ``snapshot`` is the table to compare with and to update. By default it is
    a new table that starts from the stored assessments. An incomplete fetch
    changes nothing.
    """
    old = (spark.read.schema(schemas.ASSESSMENTS).parquet(snapshot) if snapshot
           else _raw(spark, root, "assessments"))
    pages = _raw(spark, root, "assessment_pages")
    if not is_complete(pages):
        return status_changes(old.limit(0), old.limit(0))
    new = refresh_snapshot(spark, pages, tables.fresh_folder(spark, "fetched-assessments"))
    changes = tables.stored(status_changes(old, new), "status-changes")
    tables.replace_snapshot(upsert_assessments(old, new),
                            snapshot or tables.fresh_folder(spark, "assessments"))
    return changes
