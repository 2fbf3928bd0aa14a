"""Block-list verdicts at the time of each capture. URLs and entries are made up for the test."""

from __future__ import annotations

import datetime as dt

from sightline.llm import url_lists

PAGES = "page_id long, url string, fetched_at timestamp"
ENTRIES = "domain string, since timestamp, listed boolean"


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def verdicts(spark, pages, entries):
    found = url_lists.with_list_verdicts(spark.createDataFrame(pages, PAGES), spark.createDataFrame(entries, ENTRIES))
    return {r["page_id"]: (r["verdict"]["blocked"], r["verdict"]["domain"]) for r in found.collect()}


def test_entries_hold_from_their_date_to_the_next_change(spark):
    entries = [("bad.example", day(5), True), ("BAD.example", day(10), False), ("bad.example", day(20), True),
               ("deep.bad.example", day(1), True), ("both.example", day(3), True), ("both.example", day(3), False),
               (None, day(1), True), ("undated.example", None, True)]
    pages = [(1, "http://bad.example/a", day(4)), (2, "http://bad.example/a", day(5)), (3, "https://user@WWW.bad.example:80/", day(9)),
             (4, "http://bad.example?q", day(10)), (5, "http://bad.example./", day(25)), (6, "http://deep.bad.example/", day(25)),
             (7, "http://notbad.example/", day(25)), (8, "http://both.example/", day(3)), (9, "no url", day(9)),
             (10, None, day(9)), (11, "http://bad.example/", None), (12, "http://undated.example/", day(9))]
    assert verdicts(spark, pages, entries) == {
        1: (False, None), 2: (True, "bad.example"), 3: (True, "bad.example"), 4: (False, None), 5: (True, "bad.example"),
        6: (True, "deep.bad.example"), 7: (False, None), 8: (True, "both.example"), 9: (False, None), 10: (False, None),
        11: (False, None), 12: (False, None)}


def test_empty_tables_and_clashing_columns(spark):
    assert verdicts(spark, [], []) == {}
    pages = spark.createDataFrame([(1, "http://a.example/", day(1), "x", "y")], PAGES + ", host string, domain string")
    found = url_lists.with_list_verdicts(pages, spark.createDataFrame([("example", day(1), True)], ENTRIES)).first()
    assert found["verdict"]["blocked"] and found["host"] == "x"
