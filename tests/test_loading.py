"""Landing, numbering and publishing on small made-up responses."""

import json
import re
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO

import pytest

from wageline.functions.text import title_case
from wageline.operators.warehouse import employee_years, loader_rows, new_rows, restated_facts
from wageline.plans.clean_queries import load_batch, restate_warehouse
from wageline.plans.pipeline import run_etl
from wageline.sources import odata
from wageline.sources.warehouse_store import (
    AuditFailed, published_loads, read_published, replaced_amounts, write_audited, write_load,
)

PAGES = ("response_id long, resource_id string, page_skip long, page_top int, http_status int, "
         "fetched_at timestamp, body string")
CATALOG = "resource_id string, fiscal_year int, title string, page_size int"


def response(number, resource, year):
    record = {"_id": 1, "Name": f"PERSON {number}", "Department": "Police",
              f"Job Title (as of 12/31/{year % 100})": "Clerk", "Total Cash Compensation": "10.00", "Base Pay": "10.00"}
    return number, resource, 0, 1000, 200, datetime(2025, 1, 1), json.dumps({"odata.metadata": "m", "value": [record]})


def test_any_number_of_datasets_gets_unique_ids(spark, tmp_path):
    datasets = [(f"r{n:04d}", 2021) for n in range(1001)] + [("next", 2022)]
    pages = spark.createDataFrame([response(n, r, y) for n, (r, y) in enumerate(datasets)], PAGES)
    catalog = spark.createDataFrame([(r, y, "t", 1000) for r, y in datasets], CATALOG)
    warehouse = run_etl(spark, pages.coalesce(4), catalog, str(tmp_path))
    assert warehouse.compensation.count() == warehouse.compensation.select("id").distinct().count() == 1002


def test_landing_fails_without_any_response(spark):
    catalog = spark.createDataFrame([("r", 2021, "t", 1000)], CATALOG)
    with pytest.raises(Exception, match="no response at skip 0"):
        odata.extract_landing(spark.createDataFrame([], PAGES), catalog).collect()


def test_a_scan_steps_by_the_page_size(spark):
    stray = (2, "r", 500, 1000, 500, datetime(2025, 1, 2), "error")
    catalog = spark.createDataFrame([("r", 2021, "t", 1000)], CATALOG)
    pages = spark.createDataFrame([response(1, "r", 2021), stray], PAGES)
    assert odata.extract_landing(pages, catalog).count() == 1


def test_a_load_counts_once_it_is_published(spark, tmp_path):
    root = str(tmp_path)
    assert published_loads(spark, root) is None
    load_batch(spark, spark.createDataFrame([(0, 2021, "Ann", "Fire", "Clerk", 10)], CLEAN), root)
    before = read_published(spark, root)
    write_load(before.as_dict(), root)  # stopped before it was audited
    assert {name: table.count() for name, table in read_published(spark, root).as_dict().items()} == dict.fromkeys(before.as_dict(), 1)


def test_new_facts_are_shuffled_with_their_amounts_once(spark, tmp_path):
    load_batch(spark, spark.createDataFrame([(0, 2021, "Ann", "Fire", "Clerk", 10)], CLEAN), f"{tmp_path}/stored")
    batch = [(1, 2021, "Ann", "Fire", "Clerk", 20), (2, 2022, "Ann", "Fire", "Clerk", 30), (3, 2021, "Bo", "Fire", "Clerk", 40)]
    employee_years(loader_rows(spark.createDataFrame(batch, CLEAN))).write.parquet(f"{tmp_path}/batch")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = read_published(spark, f"{tmp_path}/stored").as_dict()
        facts = new_rows(stored, spark.read.parquet(f"{tmp_path}/batch"))["compensation"]
        with redirect_stdout(StringIO()) as plan:
            facts.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*\bkept#", plan.getvalue())) == 1
    assert sorted(r["fiscal_year"] for r in facts.collect()) == [2021, 2022]


def test_title_case_of_letters_that_grow(spark):
    words = spark.createDataFrame([("ßa",), ("SSa",), ("straße",)], "w string")
    once = words.select(title_case(words["w"]).alias("w"))
    assert [r.w for r in once.collect()] == ["Ssa", "Ssa", "Straße"]
    assert [r[0] for r in once.select(title_case(once["w"])).collect()] == ["Ssa", "Ssa", "Straße"]


CLEAN = "row_seq long, fiscal_year int, name string, department string, job_title string, base_pay int"


def test_batches_join_the_published_warehouse(spark, tmp_path):
    root = str(tmp_path)
    first = spark.createDataFrame([(0, 2021, "Ann", "Fire", "Clerk", 10), (1, 2021, "Ann", "Fire", "Clerk", 11)],
                                  CLEAN)
    second = spark.createDataFrame([(0, 2021, "Ann", "Fire", "Clerk", 12), (1, 2022, "Ann", "Fire", "Clerk", 13),
                                    (2, 2022, "Bo", "Fire", None, 14)], first.schema)

    def load(rows):
        done = load_batch(spark, rows, root)
        return [done[c] for c in ("rows_read", "departments", "job_titles", "fiscal_years", "employees", "compensation")]

    assert load(first) == [2, 1, 1, 1, 1, 1]
    old = read_published(spark, root).compensation.collect()
    assert load(second) == [3, 0, 1, 1, 1, 2]
    assert load(second) == [3, 0, 0, 0, 0, 0]
    now = read_published(spark, root)
    assert set(old) < set(now.compensation.collect())
    assert sorted(int(r["base_pay"]) for r in now.compensation.collect()) == [10, 13, 14]
    restated = restated_facts(now.as_dict(), employee_years(loader_rows(second))).collect()
    assert [(r["fiscal_year"], r["column"], int(r["stored_amount"]), int(r["new_amount"])) for r in restated] == \
        [(2021, "base_pay", 10, 12)]


def test_landed_rows_correct_stored_facts(spark, tmp_path):
    first, second, third = (f"{tmp_path}/{n}" for n in range(3))
    stored = [(0, 2021, "Ann", "Fire", "Clerk", 10), (1, 2021, "Bo", "Fire", "Clerk", 20), (2, 2021, "Cy", "Fire", "Clerk", 30)]
    load_batch(spark, spark.createDataFrame(stored, CLEAN), first)
    # Made-up corrections: a new amount, a blank, junk, and a person not seen before without an amount.
    landed = spark.createDataFrame(
        [(0, "a", "2021", "ANN", "Fire", "Clerk", "$12.50"), (1, "a", "2021", "Ann", "Fire", "Clerk", "99"),
         (2, "a", "2021", "Bo", "Fire", "Clerk", ""), (3, "a", "2021", "Cy", "Fire", "Clerk", "TBD"),
         (4, "a", "2021", "Di", "Police", "Clerk", None)],
        "row_seq long, source_file string, fiscal_year string, name string, department string, "
        "job_title_as_of_123121 string, base_pay string")
    amounts = lambda root: sorted(float(r["base_pay"]) for r in read_published(spark, root).compensation.collect())
    changed = restate_warehouse(spark, landed, first, second).collect()
    assert [(r["column"], float(r["stored_amount"]), float(r["new_amount"])) for r in changed] == [("base_pay", 10, 12.5)]
    assert amounts(first) == [10, 20, 30] and amounts(second) == [0, 12.5, 20, 30]
    assert restate_warehouse(spark, landed, second, third).isEmpty()
    for name, table in read_published(spark, third).as_dict().items():
        assert sorted(table.collect()) == sorted(read_published(spark, second).as_dict()[name].collect())
    assert replaced_amounts(spark, third).collect() == changed


def test_a_failed_audit_leaves_the_published_warehouse(spark, tmp_path):
    root = str(tmp_path)
    load_batch(spark, spark.createDataFrame([(0, 2021, "Ann", "Fire", "Clerk", 10)],
                                            CLEAN), root)
    before = read_published(spark, root)
    with pytest.raises(AuditFailed, match="compensation_id_unique"):
        write_audited(spark, before.as_dict(), root)  # every row once more
    assert read_published(spark, root).compensation.count() == 1


def test_keys_that_clean_to_one_name_fail_before_landing(spark, tmp_path):
    number, *rest, text = response(1, "r", 2021)
    pages = spark.createDataFrame([(number, *rest, text.replace('"Base Pay"', '"Base pay": "1", "Base Pay"'))], PAGES)
    with pytest.raises(ValueError, match="both clean to 'base_pay'"):
        run_etl(spark, pages, spark.createDataFrame([("r", 2021, "t", 1000)], CATALOG), str(tmp_path))
    assert not (tmp_path / "landed").exists()


def test_the_chain_resumes_after_each_stage(spark, tmp_path):
    pages = spark.createDataFrame([response(1, "r", 2021), response(2, "s", 2022)], PAGES)
    catalog = spark.createDataFrame([("r", 2021, "t", 1000), ("s", 2022, "t", 1000)], CATALOG)
    for stage in ("extract", "transform"):
        assert run_etl(spark, pages, catalog, str(tmp_path), stop_after=stage) is None
    # Stages that are done do not read their input again.
    warehouse = run_etl(spark, pages.limit(0), catalog, str(tmp_path))
    assert sorted(r["name"] for r in warehouse.employees.collect()) == ["Person 1", "Person 2"]
