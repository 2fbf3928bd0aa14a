"""Distinct checklists of groups that a checklist enters more than once."""

from __future__ import annotations

import datetime as dt

import pytest

from sightline.operators import sightings as S
from tests.test_plans import plan_text

DAY, NEXT, LATE = dt.date(2024, 3, 4), dt.date(2024, 3, 5), dt.date(2024, 12, 31)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([
        ("a", "Asia", "TR", "LC", "Pica pica", DAY, 1), ("a", "Europe", "TR", "LC", "Pica pica", NEXT, 2),
        ("a", "Europe", "TR", "VU", None, NEXT, 4), ("b", "Europe", "TR", "LC", "Pica pica", LATE, 8),
        ("b", "Europe", "TR", "LC", "Pica pica", LATE, 8), ("c", None, "AQ", "LC", "Pica pica", None, 16),
    ], "sub_id string, region_name string, country_code string, iucn_global_status string, "
       "scientific_name string, observation_date date, individual_count bigint")


def test_cube_counts_a_checklist_once_in_each_group(rows):
    cube = S.region_country_cube(rows)
    assert "Expand" not in plan_text(cube)
    found = {tuple(row)[:4]: tuple(row)[4:] for row in cube.collect()}
    assert len(found) == cube.count() == 22
    assert found[None, None, None, 7] == (39, 3)
    assert found["Europe", None, None, 3] == (22, 2)
    assert found[None, "TR", None, 5] == (23, 2)
    assert found[None, None, "LC", 6] == (35, 3)
    assert found[None, None, None, 3] == (16, 1)
    assert found["Europe", "TR", "LC", 0] == (18, 2)


def test_year_counts_checklists_and_days_once(rows):
    totals = S.yearly_species_totals(rows)
    assert "Expand" not in plan_text(totals)
    assert {tuple(row) for row in totals.collect()} == {(2024, "TR", "Pica pica", 19, 2, 3), (2024, "TR", None, 4, 1, 1)}
