"""Structured Streaming jobs over landed replies and the raw sightings table.

All three read a folder of Parquet files as a file stream with a declared
schema, keep their progress (and state, where there is any) in a checkpoint
folder, and write with sinks that make a replayed micro-batch harmless:

* ``dedup_replies``: streaming ``dropDuplicates`` on ``response_id``; the
  file sink's log commits each batch exactly once.
* ``ingest_replies``: for every request date a micro-batch touches, the
  date's sightings are recomputed from all replies landed so far and the
  date's partition is replaced; replaying a batch recomputes the same rows,
  and a lower attempt landing late simply replaces the earlier choice.
* ``daily_counts``: a stateful aggregation per (country, date) with no
  watermark, so late rows of any age count; its complete result overwrites
  the result table each trigger. State holds one row per country and date,
  which does not grow with the number of sightings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import staging
from sightline.sources import landed, schemas, tables


def stream_path(path: str) -> str:
    """A file-stream source path for a table stored as a folder or a single file.

    File streams read folders; a single file is addressed through a glob that
    matches only it.
    """
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        head, name = os.path.split(path.rstrip("/"))
        return f"{head}/{{{name}}}"
    return path


def read_stream(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.readStream.schema(ddl).parquet(stream_path(path))


def dedup_replies(spark: SparkSession, landing: str, target: str, checkpoint: str) -> DataFrame:
    """Pass each landed reply once to ``target``, however often or late it lands again."""
    replies = read_stream(spark, landing, schemas.OBSERVATION_RESPONSES)
    query = (replies.dropDuplicates(["response_id"]).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target))
    query.awaitTermination()
    return spark.read.schema(schemas.OBSERVATION_RESPONSES).parquet(target)


def ingest_replies(spark: SparkSession, landing: str, countries: DataFrame, target: str,
                   checkpoint: str) -> DataFrame:
    """Keep the raw sightings table in step with newly landed replies.

    Land the replies in folders by ``request_date``: a micro-batch then reads
    only the dates that it touches.
    """

    def load_dates(batch: DataFrame, batch_id: int) -> None:
        dates = [r["request_date"] for r in
                 batch.select("request_date").distinct().collect()]
        if not dates:
            return
        landed_so_far = spark.read.schema(schemas.OBSERVATION_RESPONSES).parquet(landing)
        touched = landed_so_far.filter(F.col("request_date").isin(dates))
        rows = landed.load_observation_rows(touched, countries)
        tables.replace_days(rows, target, "request_date", dates, order=["obsDt"])

    replies = read_stream(spark, landing, schemas.OBSERVATION_RESPONSES)
    query = (replies.select("request_date").writeStream.foreachBatch(load_dates)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return (spark.read.schema(schemas.OBSERVATIONS).parquet(target)
            .select(*landed.RAW_OBSERVATION_COLUMNS))


def daily_counts(spark: SparkSession, sightings: str, target: str,
                 checkpoint: str) -> DataFrame:
    """Sightings and individuals per country and observation date, kept current."""
    raw = read_stream(spark, sightings, schemas.OBSERVATIONS)
    counts = (staging.stage_observations(raw)
              .filter(F.col("observation_date").isNotNull())
              .groupBy("country_code", "observation_date")
              .agg(F.count("*").alias("sightings"),
                   F.sum("individual_count").alias("individuals")))

    def replace_result(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (counts.writeStream.outputMode("complete").foreachBatch(replace_result)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(target)


def unanswered_requests(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        wait_hours: int = 24) -> DataFrame:
    """Requests that failed and got no good reply within ``wait_hours`` of the first failure.

    State holds the few distinct attempts of each request. Every trigger derives all due
    alerts from it and replaces the result table, so a replayed batch or a restart neither
    loses nor repeats one. An alert is due once any later reply has landed after its deadline, and
    stays: replies after the deadline no longer count.
    """
    replies = read_stream(spark, landing, schemas.OBSERVATION_RESPONSES)
    good = F.coalesce((F.col("status") == landed.OK) & landed.is_json_array("body"), F.lit(False))
    attempts = (replies.select("countryCode", "request_date", F.struct("fetched_at", "response_id", good.alias("good")).alias("attempt"))
                .groupBy("countryCode", "request_date").agg(F.collect_set("attempt").alias("attempts")))

    def replace_alerts(batch: DataFrame, batch_id: int) -> None:
        first = F.array_min(F.filter("attempts", lambda a: ~a["good"]))["fetched_at"]
        deadline = F.col("first_failed_at") + F.make_dt_interval(hours=F.lit(wait_hours))
        in_time = F.filter("attempts", lambda a: a["fetched_at"] <= F.col("deadline"))
        now = batch.agg(F.max(F.array_max("attempts")["fetched_at"])).first()[0]
        (batch.withColumn("first_failed_at", first).withColumn("deadline", deadline).withColumn("in_time", in_time)
         .where((F.col("deadline") < F.lit(now).cast("timestamp_ntz")) & ~F.exists("in_time", lambda a: a["good"]))
         .select("countryCode", "request_date", "first_failed_at", F.size("in_time").cast("bigint").alias("failures"))
         .write.mode("overwrite").parquet(target))

    query = (attempts.writeStream.outputMode("complete").foreachBatch(replace_alerts)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("countryCode STRING, request_date DATE, first_failed_at TIMESTAMP_NTZ, failures BIGINT").parquet(target)


# -- jobs over a root of raw tables ------------------------------------------------

def streaming_response_dedup(spark: SparkSession, root: str) -> DataFrame:
    work = tables.fresh_folder(spark, "reply-dedup")
    return dedup_replies(spark, tables.table_path(root, "observation_responses"),
                         f"{work}/replies", f"{work}/checkpoint")


def observation_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    work = tables.fresh_folder(spark, "stream-ingest")
    countries = tables.scan_table(spark, root, "countries")
    return ingest_replies(spark, tables.table_path(root, "observation_responses"), countries,
                          f"{work}/observations", f"{work}/checkpoint")


def streaming_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    work = tables.fresh_folder(spark, "daily-counts")
    return daily_counts(spark, tables.table_path(root, "observations"), f"{work}/counts",
                        f"{work}/checkpoint")


def late_request_alerts(spark: SparkSession, root: str) -> DataFrame:
    work = tables.fresh_folder(spark, "request-alerts")
    return unanswered_requests(spark, tables.table_path(root, "observation_responses"), f"{work}/alerts", f"{work}/checkpoint")
