"""Paged API scans over response tables built in the test (all records are made up)."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wageline.sources import odata as O

PAGE = 1000


def catalog(spark, resources):
    return spark.createDataFrame([(r, 2021 + i, f"t{i}", PAGE, datetime(2026, 1, 1)) for i, r in enumerate(resources)],
                                 "resource_id string, fiscal_year int, title string, page_size int, "
                                 "published_at timestamp")


def body(start, n, extra=None):
    recs = [{"_id": start + i, "Name": f"N{start + i}", "Base Pay": 1000.50 if i % 2 else "12", "Note": None}
            for i in range(n)]
    doc = {"odata.metadata": "x", "value": recs}
    if extra == "no_value":
        doc.pop("value")
    return json.dumps(doc).replace("1000.5", "1000.50")


def pages(spark, rows):
    t0 = datetime(2026, 11, 1)
    data = [(i, res, skip, PAGE, status, t0 + timedelta(minutes=minute), text)
            for i, (res, skip, status, minute, text) in enumerate(rows)]
    return spark.createDataFrame(data, "response_id long, resource_id string, page_skip long, page_top int, "
                                       "http_status int, fetched_at timestamp, body string")


def scan(total):
    rows, skip = [], 0
    while True:
        n = max(0, min(PAGE, total - skip))
        rows.append(("r", skip, 200, skip // PAGE, body(skip, n)))
        if n < PAGE:
            return rows
        skip += PAGE


@pytest.mark.parametrize("total,requests", [(0, 1), (999, 1), (1000, 2), (2001, 3)])
def test_scan_lengths(spark, total, requests):
    p, c = pages(spark, scan(total)), catalog(spark, ["r"])
    used = O.paged_scan_pages(p, c).collect()
    assert len(used) == requests
    assert sum(r["last"] for r in used) == 1
    recs = O.extract_landing(p, c).collect()
    assert sorted(r["record_index"] for r in recs) == list(range(total))
    assert len({r["fields"]["_id"] for r in recs}) == total


def test_numbers_keep_their_text_and_fiscal_year_is_stamped(spark):
    text = json.dumps({"value": [{"_id": 1, "fiscal_year": "FY2022", "Base Pay": 0}]}).replace(": 0}", ": 1000.50}")
    p, c = pages(spark, [("r", 0, 200, 0, text)]), catalog(spark, ["r"])
    rec = O.extract_landing(p, c).collect()[0]
    assert rec["fiscal_year"] == 2021 and rec["fields"] == {"_id": "1", "Base Pay": "1000.50"}
    assert O.page_records(p).collect()[0]["fields"]["fiscal_year"] == "FY2022"


def test_latest_response_wins_and_errors_are_counted(spark):
    rows = [("r", 0, 503, 0, "<html>down</html>"), ("r", 0, 200, 5, body(0, 10))]
    p, c = pages(spark, rows), catalog(spark, ["r", "missing"])
    assert O.extract_landing(p, c.where("resource_id = 'r'")).count() == 10
    audit = {r["resource_id"]: r for r in O.page_fetch_audit(p, c).collect()}
    assert (audit["r"]["error_responses"], audit["r"]["repeated_responses"], audit["r"]["complete"]) == (1, 1, True)
    assert (audit["missing"]["pages_used"], audit["missing"]["complete"]) == (0, False)


def test_missing_or_failed_page_fails_the_landing(spark):
    failed = pages(spark, [("r", 0, 200, 0, body(0, PAGE)), ("r", 1000, 500, 1, "oops")])
    with pytest.raises(Exception):
        O.extract_landing(failed, catalog(spark, ["r"])).collect()
    missing = pages(spark, [("r", 0, 200, 0, body(0, PAGE))])
    with pytest.raises(Exception):
        O.extract_landing(missing, catalog(spark, ["r"])).collect()
    used = O.paged_scan_pages(failed, catalog(spark, ["r"])).orderBy("page_skip").collect()
    assert [(r["page_skip"], r["http_status"], r["record_count"], r["last"]) for r in used] == \
        [(0, 200, PAGE, False), (1000, 500, 0, True)]


def test_body_without_value_or_not_an_object(spark):
    p = pages(spark, [("r", 0, 200, 0, body(0, 3, "no_value")), ("s", 0, 200, 0, "[1, 2]"), ("t", 0, 200, 0, "{bad")])
    assert O.page_records(p).count() == 0
    assert O.paged_scan_pages(p, catalog(spark, ["r"])).select("record_count", "last").collect()[0][:] == (0, True)
    assert p.select(F.size(O.body_records(F.col("body")))).collect()[1][0] in (None, -1)


def test_records_of_one_body_are_handed_on_before_the_next_is_parsed():
    found = O.body_records.func(iter([pa.array([body(0, 2), None, body(2, 1)])]))
    assert [part.to_pylist() and len(part.to_pylist()[0] or ()) for part in found] == [2, 0, 1]


def test_pages_to_fetch_again(spark):
    known = catalog(spark, ["whole", "short", "long", "unknown", "never"])
    fetched = pages(spark, [("whole", 0, 200, 0, body(0, 10)), ("short", 0, 200, 0, body(0, PAGE)), ("short", 1000, 500, 1, "error"),
                            ("long", 0, 200, 0, body(0, 7)), ("long", 1000, 200, 0, body(0, 2)), ("unknown", 0, 200, 0, body(0, 7))])
    at = datetime(2025, 1, 1)
    counts = spark.createDataFrame(
        [(1, "whole", at, 10), (2, "short", at, 5), (3, "short", at, 2003), (4, "short", at.replace(year=2026), None),
         (5, "long", at, 7), (6, "unknown", at, None), (7, "never", at, 1)],
        "count_id long, resource_id string, counted_at timestamp, record_count long")
    assert {tuple(r) for r in O.refetch_plan(fetched, known, counts).collect()} == {
        ("short", 1000, 500, 1000, 0), ("short", 2000, None, 3, 0), ("long", 1000, 200, 0, 2),
        ("unknown", None, None, None, None), ("never", 0, None, 1, 0)}
