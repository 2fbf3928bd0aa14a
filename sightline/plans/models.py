"""The model graph over one set of raw tables.

``Models`` wires the staging, enrichment and mart functions together for the
raw tables stored under one root folder. Every attribute is a lazy DataFrame;
nothing runs until an action, so a query that uses only part of the graph
only scans and computes that part.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import enrich, marts, staging
from sightline.sources import schemas, tables


def stored_sightings(spark: SparkSession, table: str) -> DataFrame:
    """Enriched sightings from a table partitioned by request and observation date.

    A filter on either date leaves the folders of all other dates unread.
    """
    columns = [part.split(" ")[0].strip("`") for part in schemas.ENRICHED_OBSERVATIONS.split(", ")]
    return (spark.read.schema(f"{schemas.ENRICHED_OBSERVATIONS}, request_date DATE").parquet(table)
            .select(*columns))


def enriched_sightings(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Enriched sightings: read from ``table`` where one is kept, else built from the raw tables."""
    return stored_sightings(spark, table) if table else Models(spark, root).observations_with_status


class Models:
    """Raw tables under ``root`` and the models built from them.

    ``elsewhere`` gives other root folders for single tables, by table name.
    """

    def __init__(self, spark: SparkSession, root: str, elsewhere: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.elsewhere = elsewhere or {}

    def raw(self, name: str) -> DataFrame:
        return tables.scan_table(self.spark, self.elsewhere.get(name, self.root), name)

    @cached_property
    def stage_observations(self) -> DataFrame:
        return staging.stage_observations(self.raw("observations"))

    @cached_property
    def stage_assessments(self) -> DataFrame:
        return staging.stage_assessments(self.raw("assessments"))

    @cached_property
    def stage_taxonomy(self) -> DataFrame:
        return staging.stage_taxonomy(self.raw("taxonomy"))

    @cached_property
    def stage_crosswalk(self) -> DataFrame:
        return staging.stage_crosswalk(self.raw("crosswalk"))

    @cached_property
    def status_by_scope(self) -> DataFrame:
        return enrich.status_by_scope(self.stage_assessments)

    @cached_property
    def observations_with_taxonomy(self) -> DataFrame:
        return enrich.observations_with_taxonomy(self.stage_observations, self.stage_crosswalk,
                                                 self.stage_taxonomy)

    @cached_property
    def observations_with_status(self) -> DataFrame:
        return enrich.observations_with_status(self.observations_with_taxonomy,
                                               self.status_by_scope)

    def weekly_summary(self, as_of, days: int = marts.WINDOW_DAYS) -> DataFrame:
        return marts.weekly_summary(self.observations_with_status, as_of, days)
