"""The command-line runner finds every job and passes typed parameters."""

from __future__ import annotations

import os
import tempfile

from sightline import cli


def test_registry_lists_jobs():
    names = cli.available_jobs()
    for name in ("weekly_summary", "observation_backfill", "synonym_resolution",
                 "streaming_daily_counts", "warehouse_model_build", "validity_classifier"):
        assert name in names


def test_runs_a_job_to_parquet(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "manifest")
    cli.main(["request_manifest", "--root", small, "--output", out, "--as-of", "2024-07-01",
              "--days", "2"])
    rows = spark.read.parquet(out)
    assert rows.select("request_date").distinct().count() == 2
