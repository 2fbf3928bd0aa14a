"""Ranges, co-occurrence, stored sketches, repeated downloads and alerts against plain computations.

All sightings and replies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict

import pytest

from sightline.operators import ranges
from sightline.sources import schemas, tables
from sightline.streaming import ingest as streaming

AS_OF = dt.date(2024, 7, 1)


def plain_patches(rows):
    """Flood fill by merging touching groups of cells, one after the other."""
    seen = defaultdict(list)
    for r in rows:
        if r["scientific_name"] and r["latitude"] is not None and abs(r["latitude"]) <= 90 and abs(r["longitude"]) <= 180:
            lat, lng = int(r["latitude"] // 1), int(r["longitude"] // 1)
            seen[r["scientific_name"]].append(((lat, -180 if lng == 180 else lng), r))
    result = {}
    for name, own in seen.items():
        groups = []
        for cell in {cell for cell, _ in own}:
            near = [g for g in groups if any(abs(a - cell[0]) < 2 and (b - cell[1] + 1) % 360 < 3 for a, b in g)]
            groups = [g for g in groups if g not in near] + [set().union({cell}, *near)]
        for group in groups:
            inside = [r for cell, r in own if cell in group]
            result[name, *min(group)] = (len(group), len({r["sub_id"] for r in inside}), sum(r["individual_count"] for r in inside))
    return result


def test_checklists_that_stay_in_a_cell_are_counted_not_kept(spark):
    rows = [("Aus unus", 10.5, 20.5, f"A{k}", 1) for k in range(50)]
    rows += [("Aus unus", lat, lng, "W", 1) for lat, lng in ((10.5, 20.5), (10.5, 21.5), (50.5, 50.5))]
    sizes = []

    def stored(df):
        sizes.append(df.count())
        return df

    sightings = spark.createDataFrame(rows, "scientific_name string, latitude double, longitude double, sub_id string, individual_count bigint")
    found = {tuple(r) for r in ranges.range_patches(sightings, stored).select(
        "patch_lat", "patch_lng", "cells", "checklists", "individuals").collect()}
    assert found == {(10, 20, 2, 51, 52), (50, 50, 1, 1, 1)}
    assert sizes[0] == 4


def test_alerts_survive_a_restart(spark):
    folder = tempfile.mkdtemp(prefix="alerts-")
    start = dt.datetime(2024, 1, 10)

    def land(*replies):
        rows = [(i, code, start.date(), 1, status, "[]" if status == 200 else None, start + dt.timedelta(hours=h)) for i, code, status, h in replies]
        spark.createDataFrame(rows, schemas.OBSERVATION_RESPONSES).coalesce(1).write.mode("append").parquet(f"{folder}/replies")
        found = streaming.unanswered_requests(spark, f"{folder}/replies", f"{folder}/alerts", f"{folder}/checkpoint")
        return {r["countryCode"]: (r["first_failed_at"], r["failures"]) for r in found.collect()}

    assert land((1, "FR", 500, 0), (2, "FR", 500, 1), (2, "FR", 500, 1), (3, "DE", 500, 0), (4, "DE", 200, 24), (5, "ES", None, 20)) == {}
    alert = {"FR": (start, 2)}
    assert land((6, "IT", 200, 25)) == alert
    assert land((7, "FR", 200, 30), (8, "FR", 500, 31)) == alert
    assert land((9, "IT", 200, 45)) == alert | {"ES": (start + dt.timedelta(hours=20), 1)}
