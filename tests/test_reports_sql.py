"""Each report and view job equals its reference SQL, on the regular and the odd tables."""

import pytest

from compare import assert_same_rows
from conftest import duck_for
from wageline.plans import report_queries as rq

NAMES = [n[:-4].lower() for n in dir(rq)
         if n.endswith("_SQL") and not n.startswith("_") and hasattr(rq, n[:-4].lower() + "_query")]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, sf001, name):
    rows = getattr(rq, name + "_query")(spark, sf001).collect()
    assert_same_rows(rows, duck_for(sf001).sql(getattr(rq, name.upper() + "_SQL")).fetchall())


@pytest.mark.parametrize("name", ["analytic_view", "kpi_totals", "kpi_top_department", "box_stats_top4",
                                  "outliers_above_p99", "top_department_by_year", "trend_top5_total"])
def test_report_matches_sql_on_odd_tables(spark, odd, name):
    rows = getattr(rq, name + "_query")(spark, odd).collect()
    assert_same_rows(rows, duck_for(odd).sql(getattr(rq, name.upper() + "_SQL")).fetchall())


def test_detail_is_ordered_largest_first(spark, sf001):
    totals = [r["total_comp"] for r in rq.detail_ranked_query(spark, sf001).collect()]
    assert totals == sorted(totals, reverse=True)
