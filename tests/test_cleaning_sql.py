"""Cleaning and load jobs equal their reference SQL, on the regular and the odd tables."""

import pytest

from compare import assert_same_rows
from conftest import duck_for
from wageline.plans import clean_queries as cq

NAMES = [n[:-4].lower() for n in dir(cq)
         if n.endswith("_SQL") and not n.startswith("_") and hasattr(cq, n[:-4].lower() + "_query")]


@pytest.mark.parametrize("name", NAMES)
def test_cleaning_matches_sql(spark, sf001, name):
    rows = getattr(cq, name + "_query")(spark, sf001).collect()
    assert_same_rows(rows, duck_for(sf001).sql(getattr(cq, name.upper() + "_SQL")).fetchall())


@pytest.mark.parametrize("name", ["transform_clean", "clean_dedup", "load_warehouse", "stage_row_counts",
                                  "money_parse_quarantine", "warehouse_audit", "restate_warehouse"])
def test_cleaning_matches_sql_on_odd_tables(spark, odd, name):
    rows = getattr(cq, name + "_query")(spark, odd).collect()
    assert_same_rows(rows, duck_for(odd).sql(getattr(cq, name.upper() + "_SQL")).fetchall())


def test_clean_rows_plus_dropped_rows_are_the_landed_rows(spark, sf001):
    clean = {r["row_seq"] for r in cq.transform_clean_query(spark, sf001).select("row_seq").collect()}
    dropped = cq.clean_dedup_query(spark, sf001).collect()
    landed = {r["row_seq"] for r in spark.read.parquet(f"{sf001}/landed_pay.parquet").select("row_seq").collect()}
    assert all(r["duplicate_of"] < r["row_seq"] for r in dropped)
    assert clean | {r["row_seq"] for r in dropped} == landed
    assert not clean & {r["row_seq"] for r in dropped}


def test_literal_aliases_null_two_benefits_only(spark, sf001):
    literal = cq.load_warehouse_literal_aliases_query(spark, sf001)
    assert literal.where("defined_contribution_plan_contributions IS NOT NULL OR "
                         "retirement_contributions_normal_cost IS NOT NULL").count() == 0
    assert literal.count() == cq.load_warehouse_query(spark, sf001).count()
