"""Reports under other filter choices than the default, and reports made from summaries."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wageline.plans import report_queries as rq
from wageline.plans import reports as R
from wageline.plans.views import Filters, apply_filters

CHOICES = [Filters(year=2022), Filters(departments=("Police", "Fire"), lo=50_000, hi=120_000), Filters(lo=None, hi=None),
           Filters(year=2021, departments=("No Such Department",))]


@pytest.fixture(scope="module")
def view(spark):
    # Made-up payroll rows; many totals lie exactly on a band's edge.
    total = F.expr("cast(case when id % 3 = 0 then (id % 13 - 1) * 10000 else id * 37.31 % 200000 - 9000 end as decimal(17,2))")
    rows = spark.range(3000).select(
        F.concat(F.lit("P"), "id").alias("name"), F.element_at(F.array(*map(F.lit, ["Police", "Fire", "Parks", ""])), (F.col("id") * F.col("id") % 7 % 4 + 1).cast("int")).alias("department"),
        F.lit("Clerk").alias("job_title"), (F.col("id") % 4 + 2021).cast("int").alias("fiscal_year"),
        *[(total * part).cast("decimal(12,2)").alias(c) for c, part in (("base_pay", 0.5), ("overtime", 0.1), ("total_benefits", 0.4))],
        total.alias("total_comp"))
    return rows.unionByName(rows.limit(50))


@pytest.mark.parametrize("filters", CHOICES)
def test_reports_from_the_cube_are_those_of_the_records(view, filters):
    cube, records = R.cube_rows(R.dashboard_cube(view), filters), apply_filters(view, filters)
    for name, report in R.SUMMARY_REPORTS.items():
        assert report(cube).collect() == report(records).collect(), name


def test_the_cube_rejects_bounds_inside_a_band(view):
    with pytest.raises(ValueError, match="does not fall on bands"):
        R.cube_rows(R.dashboard_cube(view), Filters(lo=5))


@pytest.mark.parametrize("filters", CHOICES)
def test_overview_shows_the_reports_of_its_choice(spark, view, filters):
    page = R.overview_page(spark, view, filters).cache()
    records = apply_filters(view, filters)

    def same(section, report, *renamed):
        columns = [renamed[0].get(c, c) if renamed else c for c in report.columns]
        found = page.where(F.col("section") == section).select(*columns)
        assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, map(tuple, report.collect())))

    same("trend", R.trend_top5_total(view))
    same("pay_mix", R.pay_mix_top5(records))
    same("top10", R.top10_departments(records))
    same("kpi", R.kpi_totals(records), {"total_comp_sum": "total_comp"})
    same("box", R.box_stats_top4(records))
    same("detail", records)


def test_report_queries_take_a_filter_choice(spark, sf001):
    filters = Filters(year=2022, departments=("Police",), lo=None)
    rows = apply_filters(rq.analytic_view_query(spark, sf001), filters)
    assert rq.kpi_totals_query(spark, sf001, filters).collect() == R.kpi_totals(rows).collect()
    assert [r.department for r in rq.department_summary_query(spark, sf001, filters).collect()] == ["Police"]


def test_report_tables_show_whole_dollars(spark):
    frame = spark.createDataFrame([("Fire", 2, 1234.5, Decimal("-1235.50")), ("Parks", 1, 2.5, Decimal("1000000"))],
                                  "department string, employee_count int, avg_compensation double, total_compensation decimal(38,2)")
    table = R.display_table(frame)
    assert table.columns == ["Department", "Employee Count", "Average Compensation", "Total Compensation"]
    assert [tuple(r) for r in table.collect()] == [("Fire", 2, "$1,234", "$-1,236"), ("Parks", 1, "$2", "$1,000,000")]
