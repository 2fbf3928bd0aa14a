"""Streaming jobs stopped and restarted from their checkpoints.

Each test lands made-up files in two waves, runs the stream after each wave
with the same checkpoint, and compares with the batch result over everything
landed.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from sightline.sources import landed, schemas
from sightline.streaming import ingest as streaming
from tests.matching import normalized
from tests.tables import observation

D1, D2 = dt.date(2024, 1, 8), dt.date(2024, 1, 9)
COUNTRIES = [("001", "World", "150", "Europe", None, None, None, None, "France", "250", "FR",
              "FRA", None, None, None)]


def _body(sub):
    return ('[{"comName": "Alpha", "sciName": "Aus unus", "obsDt": "2024-01-09 06:00", '
            f'"lat": 1.0, "lng": 2.0, "howMany": 3, "subId": "{sub}"}}]')


def _reply(i, day, attempt, status, body):
    return (i, "FR", day, attempt, status, body, dt.datetime(2024, 1, 10))


def _land(spark, folder, name, rows, ddl):
    """Land one Parquet file directly in the landing folder, as a loader would."""
    staging = tempfile.mkdtemp(prefix="landing-part-")
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def test_stream_ingest_resumes_without_loss_or_doubling(spark):
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    landing, target, checkpoint = (os.path.join(work, p) for p in ("landing", "out", "ckpt"))
    countries = spark.createDataFrame(COUNTRIES, schemas.COUNTRIES)
    wave1 = [_reply(1, D1, 1, 200, _body("W1")), _reply(2, D2, 2, 200, _body("late-choice"))]
    # The lower attempt of D2 lands late and must replace the earlier choice.
    wave2 = [_reply(3, D2, 1, 200, _body("first-choice")), _reply(1, D1, 1, 200, _body("W1"))]
    _land(spark, landing, "wave1", wave1, schemas.OBSERVATION_RESPONSES)
    streaming.ingest_replies(spark, landing, countries, target, checkpoint)
    _land(spark, landing, "wave2", wave2, schemas.OBSERVATION_RESPONSES)
    streaming.ingest_replies(spark, landing, countries, target, checkpoint)
    result = streaming.ingest_replies(spark, landing, countries, target, checkpoint)
    replies = spark.read.schema(schemas.OBSERVATION_RESPONSES).parquet(landing)
    expected = landed.load_observation_rows(replies, countries)
    assert normalized(result.collect()) == normalized(expected.collect())
    assert sorted(r["subId"] for r in result.collect()) == ["W1", "first-choice"]


def test_stream_dedup_drops_late_repeats(spark):
    work = tempfile.mkdtemp(prefix="stream-dedup-")
    landing, target, checkpoint = (os.path.join(work, p) for p in ("landing", "out", "ckpt"))
    _land(spark, landing, "wave1", [_reply(1, D1, 1, 200, "[]"), _reply(2, D1, 1, 200, "[]"),
                                    _reply(2, D1, 1, 200, "[]")], schemas.OBSERVATION_RESPONSES)
    streaming.dedup_replies(spark, landing, target, checkpoint)
    _land(spark, landing, "wave2", [_reply(2, D1, 1, 200, "[]"), _reply(3, D2, 1, 200, "[]")],
          schemas.OBSERVATION_RESPONSES)
    result = streaming.dedup_replies(spark, landing, target, checkpoint)
    assert sorted(r["response_id"] for r in result.collect()) == [1, 2, 3]


def test_daily_counts_count_late_rows(spark):
    work = tempfile.mkdtemp(prefix="stream-counts-")
    landing, target, checkpoint = (os.path.join(work, p) for p in ("landing", "out", "ckpt"))
    wave1 = [observation("FR", "A", "Alpha", "Aus unus", "2024-01-08 06:00", 2.0, request_date=D1),
             observation("FR", "B", "Alpha", "Aus unus", "2024-01-09 06:00", None, request_date=D2)]
    late = [observation("FR", "C", "Alpha", "Aus unus", "2023-12-20 06:00", 5.0, request_date=D2),
            observation("FR", "A", "Alpha", "Aus unus", "2024-01-08 06:00", 2.0, request_date=D2)]
    _land(spark, landing, "wave1", wave1, schemas.OBSERVATIONS)
    streaming.daily_counts(spark, landing, target, checkpoint)
    _land(spark, landing, "wave2", late, schemas.OBSERVATIONS)
    result = streaming.daily_counts(spark, landing, target, checkpoint)
    got = {(r["observation_date"].isoformat(), r["sightings"], r["individuals"])
           for r in result.collect()}
    assert got == {("2024-01-08", 2, 4), ("2024-01-09", 1, 1), ("2023-12-20", 1, 5)}


def test_stream_jobs_match_batch_on_sample_tables(spark, medium):
    ingested = streaming.observation_stream_ingest(spark, medium)
    replies = spark.read.schema(schemas.OBSERVATION_RESPONSES).parquet(
        os.path.join(medium, "observation_responses.parquet"))
    countries = spark.read.schema(schemas.COUNTRIES).parquet(
        os.path.join(medium, "countries.parquet"))
    expected = landed.load_observation_rows(replies, countries)
    assert normalized(ingested.collect()) == normalized(expected.collect())
