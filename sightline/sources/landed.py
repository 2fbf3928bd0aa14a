"""Landed source replies: retry selection, payload flattening and paging.

The loaders store every reply of the sightings and assessment services as a
row (one per attempt or page). These functions apply the loaders' rules to
those tables, so any number of days or pages is processed in one job:

* a country-day's first *decisive* attempt decides its payload;
* each reply body is a JSON array of sighting records;
* assessment pages are consumed in order until the first stopping page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.sources import schemas

MAX_ATTEMPTS = 3
OK = 200
SERVER_ERROR = 500

RAW_OBSERVATION_COLUMNS = ("countryCode", "countryName", "regionName", "comName", "sciName",
                           "obsDt", "lat", "lng", "howMany", "obsValid", "obsReviewed",
                           "locationPrivate", "subId", "request_date")

RECORD_FIELDS = ("comName", "sciName", "obsDt", "lat", "lng", "howMany", "obsValid",
                 "obsReviewed", "locationPrivate", "subId")


def is_json_value(body) -> Column:
    """True when the text is one complete, valid JSON value and nothing else.

    The text must be the only element of an array and the only field of an
    object written around it, so text after the value never passes. Repeated
    field names and values of any size are accepted.
    """
    body = F.col(body) if isinstance(body, str) else body
    element = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    fields = F.size(F.json_object_keys(F.concat(F.lit('{"a":'), body, F.lit("}"))))
    return F.coalesce((element == 1) & (fields == 1), F.lit(False))


def is_json_array(body) -> Column:
    """True when the text is one complete, valid JSON array."""
    body = F.col(body) if isinstance(body, str) else body
    return F.json_array_length(body).isNotNull() & is_json_value(body)


def is_decisive(status="status", body="body") -> Column:
    """An attempt ends the retry loop: a 200 with a JSON array, or a non-retried error.

    NULL status (transport error), 5xx and a 200 with an unreadable body are
    retried.
    """
    s = F.col(status)
    ok = (s == OK) & is_json_array(body)
    client = s.isNotNull() & (s < SERVER_ERROR) & (s != OK)
    return F.coalesce(ok | client, F.lit(False))


def first_decisive_attempts(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per (countryCode, request_date) the first decisive attempt, whatever its status.

    A reply landed twice is the same row twice and cannot change which attempt
    comes first, so no deduplication is needed. ``min_by`` is combined
    map-side, so only one candidate per pair and task is shuffled.
    """
    candidates = responses.filter(F.col("attempt").between(1, max_attempts) & is_decisive())
    first = F.min_by(F.struct("attempt", "status", "body"), F.col("attempt"))
    return (candidates.groupBy("countryCode", "request_date").agg(first.alias("_first"))
            .select("countryCode", "request_date", "_first.attempt", "_first.status",
                    "_first.body"))


def select_responses(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """The payload of each country-day whose first decisive attempt succeeded."""
    return (first_decisive_attempts(responses, max_attempts)
            .filter(F.col("status") == OK)
            .select("countryCode", "request_date", "attempt", "body"))


def flatten_observations(selected: DataFrame) -> DataFrame:
    """One row per sighting record of each selected body.

    Field names match exactly, absent fields are NULL and extra fields are
    dropped; ``[]`` yields no rows.
    """
    records = F.from_json(F.col("body"), f"ARRAY<STRUCT<{schemas.OBSERVATION_RECORD}>>")
    return (selected.select("countryCode", "request_date", F.inline(records))
            .select("countryCode", "request_date", *RECORD_FIELDS))


def scan_countries(countries: DataFrame) -> DataFrame:
    """The code, name and region each load uses, from the stored country list."""
    return countries.select(F.col("iso_alpha2_code").alias("country_code"),
                            F.col("country_or_area").alias("country_name"),
                            F.col("region_name"))


def read_countries_csv(spark, path: str) -> DataFrame:
    """Read the semicolon-separated, BOM-prefixed country file as text columns.

    Every value is kept as text (codes keep leading zeros and ``NA`` stays a
    code); empty fields are NULL; quoted values may hold separators, doubled
    quotes and line breaks. Columns get the stored table's names.
    """
    raw = (spark.read.option("sep", ";").option("header", True).option("encoding", "UTF-8")
           .option("nullValue", "").option("mode", "PERMISSIVE")
           .option("multiLine", True).option("escape", '"')
           .schema(schemas.COUNTRIES_CSV).csv(path))
    stored = [c.split(" ")[0] for c in schemas.COUNTRIES.split(", ")]
    return raw.toDF(*stored)


def tag_country(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the requested country's name and region by exact code match."""
    dim = countries.select(F.col("iso_alpha2_code").alias("_code"),
                           F.col("country_or_area").alias("countryName"),
                           F.col("region_name").alias("regionName"))
    return records.join(dim, records["countryCode"] == dim["_code"], "left").drop("_code")


def conform_columns(df: DataFrame, columns=RAW_OBSERVATION_COLUMNS,
                    ddl: str = schemas.OBSERVATIONS) -> DataFrame:
    """Select the raw table's columns in order, adding absent ones as typed NULLs."""
    types = dict(part.rsplit(" ", 1) for part in ddl.split(", "))
    present = set(df.columns)
    return df.select(*[F.col(c).cast(types[c]) if c in present
                       else F.lit(None).cast(types[c]).alias(c) for c in columns])


def union_batches(*batches: DataFrame) -> DataFrame:
    """Bag union of separately built batches by column name; duplicates stay.

    Prefer one multi-file scan over many unions; this is for frames built
    apart (e.g. per-source batches with differing optional columns).
    """
    out = batches[0]
    for batch in batches[1:]:
        out = out.unionByName(batch, allowMissingColumns=True)
    return out


def sort_batch(df: DataFrame) -> DataFrame:
    """Order a batch by its raw date text, ascending, NULLs last (a total sort)."""
    return df.orderBy(F.col("obsDt").asc_nulls_last())


def load_observation_rows(responses: DataFrame, countries: DataFrame) -> DataFrame:
    """Typed raw sighting rows from landed replies: select, flatten, tag, conform."""
    return conform_columns(tag_country(flatten_observations(select_responses(responses)),
                                       countries))


# -- assessment pages -------------------------------------------------------

def page_assessments(body="body") -> Column:
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(body, schemas.ASSESSMENT_PAGE_BODY).getField("assessments")


def page_assessment_count(body="body") -> Column:
    """Length of the page's ``assessments`` array: 0 when empty or absent,
    NULL when the body is not valid JSON."""
    body = F.col(body) if isinstance(body, str) else body
    n = F.json_array_length(F.get_json_object(body, "$.assessments"))
    return F.when(is_json_value(body), F.coalesce(n, F.lit(0)).cast("bigint"))


def page_stops(status="status", body="body") -> Column:
    """A page ends the paging loop: not a 200, or no assessments to read."""
    n = page_assessment_count(body)
    return ~F.coalesce((F.col(status) == OK) & (n > 0), F.lit(False))


def first_stop(pages: DataFrame) -> Column:
    """Scalar subquery: the smallest stopping page number, NULL when none stops."""
    return pages.agg(F.min(F.when(page_stops(), F.col("page")))).scalar()


def page_prefix(pages: DataFrame) -> DataFrame:
    """Pages the loop consumed: every page before the first stopping page.

    The stopping page is found by a one-value scalar subquery, so no page is
    ever gathered into a single task.
    """
    stop = first_stop(pages)
    keep = F.coalesce(F.col("page") < stop, F.lit(True))
    return pages.filter(keep).select("page", "body")


def flatten_assessments(kept_pages: DataFrame) -> DataFrame:
    """One row per assessment of the kept pages, with only its first scope."""
    items = kept_pages.select(F.explode(page_assessments()).alias("a"))
    return items.select(
        F.col("a.taxon_scientific_name").alias("taxon_scientific_name"),
        F.col("a.year_published").alias("year_published"),
        F.col("a.red_list_category_code").alias("red_list_category_code"),
        F.get(F.col("a.scopes"), 0).getField("description").getField("en").alias("scopes"),
        F.col("a.latest").alias("latest"),
    )
