"""Edge cases of the column rules and the landed-reply rules.

Every input row here is made up for the test, including the reply bodies
and the deliberately broken JSON.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sightline.functions import expressions as X
from sightline.operators import marts
from sightline.sources import landed, schemas, tables


def _single(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_datetime_parse_shapes(spark):
    values = ["2024-1-5 7:8", "  2024-01-05  ", "2024-02-30", "2024-01-05T07:08",
              "2024-01-05 07:08:09.5", "2024-01-05 24:00", "2024", "", None, "n/a"]
    dts = _single(spark, values, "s STRING", X.parse_datetime("s"))
    assert dts[0] == dt.datetime(2024, 1, 5, 7, 8)
    assert dts[1] == dt.datetime(2024, 1, 5)
    assert dts[2:] == [None] * 8


def test_wall_clock_time_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        df = spark.createDataFrame([("2024-03-31 02:30",)], "s STRING")
        dt_col = X.parse_datetime("s")
        row = df.select(X.datetime_date(dt_col), X.datetime_time(dt_col)).first()
        assert tuple(row) == (dt.date(2024, 3, 31), "02:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_polar_region_fill(spark):
    df = spark.createDataFrame([(None, "AQ"), (None, "FR"), ("Asia", "AQ")], "r STRING, c STRING")
    assert [r[0] for r in df.select(X.fill_region("r", "c")).collect()] == [
        "Antartica", None, "Asia"]


def test_default_count(spark):
    got = _single(spark, [None, float("nan"), 0.0, 2.4, 2.5, -2.5], "d DOUBLE",
                  X.default_count("d"))
    assert got == [1, 1, 0, 2, 3, -3]


def test_legacy_codes(spark):
    got = _single(spark, ["LR/lc", "LR/nt", "LR/cd", "nt", "NR", "T", "lc", None], "s STRING",
                  X.normalize_status("s"))
    assert got == ["LC", "NT", "NT", "NT", "NE", "NT", "lc", None]


def test_regional_status(spark):
    df = spark.createDataFrame([("Europe", "VU", None, None), ("Europe", None, None, "LC"),
                                ("Africa", "VU", "EN", "LC"), (None, "VU", None, "CR")],
                               "r STRING, e STRING, m STRING, g STRING")
    regional = X.fill_missing_status(X.regional_status("r", "e", "m", "g"))
    rows = [tuple(r) for r in df.select(X.fill_missing_status("g"), regional).collect()]
    assert rows == [("Missing data", "VU"), ("LC", "LC"), ("LC", "LC"), ("CR", "CR")]


def test_time_of_day_bands(spark):
    times = [f"{h:02d}:00:00" for h in (4, 5, 11, 12, 16, 17, 20, 21)] + [None]
    assert _single(spark, times, "t STRING", X.time_of_day("t")) == [
        "Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night",
        "Night"]


def test_ratio_rounds_exact_halves_away_from_zero(spark):
    df = spark.createDataFrame([(41, 40), (5, 2), (1, 3), (2, 3), (0, 4), (7, 0), (-41, 40)],
                               "s BIGINT, c BIGINT")
    got = [r[0] for r in df.select(marts.ratio_2dp("s", "c")).collect()]
    assert got == [1.03, 2.5, 0.33, 0.67, 0.0, None, -1.03]


def _replies(spark, rows):
    # Made-up landed replies: (country, attempt, status, body).
    day = dt.date(2024, 1, 9)
    data = [(i, c, day, a, s, b, dt.datetime(2024, 1, 10)) for i, (c, a, s, b) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.OBSERVATION_RESPONSES)


def test_first_decisive_attempt(spark):
    good = '[{"comName": "A", "sciName": "Aus unus", "howMany": 2}]'
    rows = [("P1", 1, 200, good),
            ("P2", 1, 500, None), ("P2", 2, 200, good),
            ("P3", 1, None, None), ("P3", 2, 503, None), ("P3", 3, 200, good),
            ("P4", 1, 200, '[{"comName": "A"'), ("P4", 2, 200, good),
            ("P5", 1, 404, None), ("P5", 2, 200, good),
            ("P6", 1, 500, None), ("P6", 2, 500, None), ("P6", 3, 500, None), ("P6", 4, 200, good)]
    selected = landed.select_responses(_replies(spark, rows))
    got = {r["countryCode"]: r["attempt"] for r in selected.collect()}
    assert got == {"P1": 1, "P2": 2, "P3": 3, "P4": 2}


def test_flatten_records(spark):
    body = ('[{"comName": "A", "sciName": "Aus unus", "obsDt": "2024-01-09", "lat": 1, '
            '"lng": 2.5, "obsValid": true, "subId": "S1", "speciesCode": "x"}, '
            '{"comname": "wrong case", "howMany": 3}]')
    selected = landed.select_responses(_replies(spark, [("P1", 1, 200, body), ("P2", 1, 200, "[]")]))
    rows = landed.flatten_observations(selected).collect()
    assert len(rows) == 2
    first, second = sorted(rows, key=lambda r: r["comName"] is None)
    assert (first["comName"], first["lat"], first["howMany"], first["obsValid"]) == (
        "A", 1.0, None, True)
    assert second["comName"] is None and second["howMany"] == 3.0


def test_empty_load_is_typed(spark):
    countries = spark.createDataFrame([], schemas.COUNTRIES)
    rows = landed.load_observation_rows(_replies(spark, [("P1", 1, 404, None)]), countries)
    assert rows.count() == 0
    assert rows.columns == list(landed.RAW_OBSERVATION_COLUMNS)


def _pages(spark, statuses_and_counts):
    rows = []
    for page, (status, n) in enumerate(statuses_and_counts, start=1):
        items = ",".join(
            '{"taxon_scientific_name": "S%d", "year_published": 2019, '
            '"red_list_category_code": "LC", "scopes": [{"description": {"en": "Global"}}, '
            '{"description": {"en": "Europe"}}], "latest": true}' % i for i in range(n))
        rows.append((page, status, '{"assessments": [%s]}' % items))
    return spark.createDataFrame(rows, schemas.ASSESSMENT_PAGES)


def test_page_prefix_stops_at_first_stopping_page(spark):
    pages = _pages(spark, [(200, 2), (200, 1), (200, 0), (200, 3)])
    assert sorted(r["page"] for r in landed.page_prefix(pages).collect()) == [1, 2]
    pages = _pages(spark, [(200, 2), (500, 0), (200, 3)])
    assert sorted(r["page"] for r in landed.page_prefix(pages).collect()) == [1]


def test_flatten_assessments_first_scope_and_year_text(spark):
    pages = _pages(spark, [(200, 2), (200, 0)])
    rows = landed.flatten_assessments(landed.page_prefix(pages)).collect()
    assert {(r["year_published"], r["scopes"], r["latest"]) for r in rows} == {
        ("2019", "Global", True)}
    no_scope = spark.createDataFrame(
        [(1, 200, '{"assessments": [{"taxon_scientific_name": "X", "scopes": []}, '
                  '{"taxon_scientific_name": "Y"}]}')], schemas.ASSESSMENT_PAGES)
    assert [r["scopes"] for r in landed.flatten_assessments(no_scope).collect()] == [None, None]


def test_countries_csv_keeps_codes_as_text(spark):
    folder = tempfile.mkdtemp(prefix="countries-")
    path = os.path.join(folder, "countries.csv")
    header = ";".join(c.split("`")[1] for c in schemas.COUNTRIES_CSV.split(", "))
    # Made-up country rows in the file's layout.
    lines = ['001;World;002;Africa;202;Sub-Saharan Africa;014;Eastern Africa;"Novia; the ""old"" land";516;NA;NVA;;;',
             "001;World;;;;;;;Polaria;010;AQ;PLA;;;"]
    with open(path, "w", encoding="utf-8-sig") as fh:
        fh.write(header + "\n" + "\n".join(lines) + "\n")
    df = landed.read_countries_csv(spark, path)
    assert df.columns[0] == "global_code"
    rows = landed.scan_countries(df).collect()
    assert [tuple(r) for r in rows] == [("NA", 'Novia; the "old" land', "Africa"), ("AQ", "Polaria", None)]
    assert df.select("m49_code").collect()[1][0] == "010"


def test_week_start_is_monday(spark):
    dates = [dt.date(2024, 1, d) for d in (1, 6, 7, 8)]
    got = _single(spark, dates, "d DATE", X.week_start(F.col("d")))
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 1, 1),
                   dt.date(2024, 1, 8)]


def test_union_and_sort_batches(spark):
    a = spark.createDataFrame([("2024-01-02", "A")], "obsDt STRING, subId STRING")
    b = spark.createDataFrame([(None, 3.0), ("2024-01-01", 1.0)], "obsDt STRING, howMany DOUBLE")
    rows = landed.sort_batch(landed.union_batches(a, b, a)).collect()
    assert [r["obsDt"] for r in rows] == ["2024-01-01", "2024-01-02", "2024-01-02", None]
    assert rows[0]["subId"] is None and rows[1]["howMany"] is None


@pytest.mark.parametrize(("body", "array"), [
    ('[]', True), ('[{"a": 1, "a": 2}]', True), (' [1, [2]] ', True), ('[{"a":1}] x', False), ('[{"a":1}', False), ('[1], [2]', False),
    ('[1]] , [[2]', False), ('[1], "b": [2]', False), ('{"a": []}', False), ('null', False), ('', False), (None, False)])
def test_only_one_whole_json_array_counts(spark, body, array):
    assert _single(spark, [body], "b STRING", landed.is_json_array("b")) == [array]


def test_replies_and_pages_of_any_size_are_read(spark):
    record = '{"taxon_scientific_name": "X", "note": "%s"}' % ("n" * 1000)
    large = spark.range(1).select(F.array_join(F.array_repeat(F.lit(record), 20000), ",").alias("items"))
    found = large.select(landed.is_json_array(F.concat(F.lit("["), "items", F.lit("]"))),
                         landed.page_assessment_count(F.concat(F.lit('{"assessments": ['), "items", F.lit("]}")))).first()
    assert tuple(found) == (True, 20000)


def test_pages_with_repeated_fields_count_and_broken_ones_do_not(spark):
    pages = ['{"x": 1, "x": 2, "assessments": [{}]}', '{"assessments": [{}]} x', '{"assessments": [{}', '{"y": 1}', None]
    assert _single(spark, pages, "b STRING", landed.page_assessment_count("b")) == [1, None, None, 0, None]


def test_nothing_may_follow_a_date_text(spark):
    found = _single(spark, ["2024-01-05", "2024-01-05\n", "2024-01-05 06:00\n"], "d STRING", X.datetime_date(X.parse_datetime("d")))
    assert found == [dt.date(2024, 1, 5), None, None]


def test_a_cluster_needs_a_shared_work_folder():
    class Cluster:
        """Stands in for a session on a cluster without a checkpoint folder."""
        class sparkContext:
            master = "yarn"
            getCheckpointDir = staticmethod(lambda: None)

        class conf:
            get = staticmethod(lambda key, default=None: default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        tables.work_root(Cluster)
