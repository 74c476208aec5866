"""Report jobs over a folder of warehouse tables, with their reference SQL.

Each ``*_query(spark, folder)`` reads the warehouse tables of ``folder`` and
runs one report. Those of filtered rows take a filter choice, by default the
dashboard's (all years, all departments, total compensation from 0 to 500,000). The ``*_SQL`` constants
state the same results in plain SQL over tables named after the warehouse
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wageline.operators.ranking import rows_of_top_groups
from wageline.plans import reports as R
from wageline.plans.views import Filters, analytic_view, apply_filters
from wageline.sources.tables import Warehouse

DEFAULT_FILTERS = Filters()


def _view(spark: SparkSession, folder: str) -> DataFrame:
    return analytic_view(Warehouse.read(spark, folder))


def _filtered(spark: SparkSession, folder: str, filters: Filters = DEFAULT_FILTERS) -> DataFrame:
    return apply_filters(_view(spark, folder), filters)


def analytic_view_query(spark: SparkSession, folder: str) -> DataFrame:
    return _view(spark, folder)


def filtered_view_query(spark: SparkSession, folder: str, filters: Filters = DEFAULT_FILTERS) -> DataFrame:
    return _filtered(spark, folder, filters)


def kpi_totals_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    return R.kpi_totals(_filtered(spark, folder, filters))


def kpi_top_department_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    return R.kpi_top_department(_filtered(spark, folder, filters))


def department_summary_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    return R.department_summary(_filtered(spark, folder, filters))


def top10_departments_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    return R.top10_departments(_filtered(spark, folder, filters))


def trend_top5_total_query(spark, folder):
    return R.trend_top5_total(_view(spark, folder))


def trend_avg_query(spark, folder):
    return R.trend_avg(_view(spark, folder))


def pay_mix_top5_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    return R.pay_mix_top5(_filtered(spark, folder, filters))


def outliers_above_p99_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    return R.outliers_above_p99(_filtered(spark, folder, filters))


def p99_threshold_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    return R.p99_threshold(_filtered(spark, folder, filters))


def p99_by_department_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    return R.p99_by_department(_filtered(spark, folder, filters))


def department_pay_bands_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    return R.department_pay_bands(_filtered(spark, folder, filters))


def outliers_by_department_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    return R.outliers_by_department(_filtered(spark, folder, filters))


def box_stats_top4_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    return R.box_stats_top4(_filtered(spark, folder, filters))


def box_stats_top4_approx_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    return R.box_stats_top4_approx(_filtered(spark, folder, filters))


def box_outlier_points_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    return R.box_outlier_points(_filtered(spark, folder, filters))


def detail_ranked_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    return R.detail_ranked(_filtered(spark, folder, filters))


def filter_domains_query(spark, folder):
    return R.filter_domains(_view(spark, folder))


def default_departments_query(spark, folder):
    return R.default_departments(_view(spark, folder))


def rows_of_top_groups_query(spark, folder, source: str = "view", k: int = 5, filters: Filters = DEFAULT_FILTERS):
    """Every row of the k largest departments of the view (or of the filtered rows)."""
    rows = _view(spark, folder) if source == "view" else _filtered(spark, folder, filters)
    return rows_of_top_groups(rows, "department", "total_comp", k)


def kpi_by_year_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    return R.kpi_by_year(_filtered(spark, folder, filters.without_year()))


def top_department_by_year_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    return R.top_department_by_year(_filtered(spark, folder, filters.without_year()))


def department_summary_by_year_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    return R.department_summary_by_year(_filtered(spark, folder, filters.without_year()))


def kpi_cards_display_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    return R.kpi_cards_display(_filtered(spark, folder, filters))


def department_table_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    """The department summary as the page's table shows it."""
    return R.display_table(R.department_summary(_filtered(spark, folder, filters)))


def workforce_moves_query(spark, folder):
    return R.workforce_moves(_view(spark, folder))


def cash_total_mismatch_query(spark, folder):
    return R.cash_total_mismatch(Warehouse.read(spark, folder).compensation)


# ---------------------------------------------------------------------------
# Reference SQL over tables named departments, job_titles, employees and
# compensation. Means are double(sum) / count; quantiles are over doubles.
# ---------------------------------------------------------------------------

ANALYTIC_VIEW_SQL = """
WITH benefit AS (
    SELECT id, SUM(amount) AS benefits
    FROM (UNPIVOT compensation ON defined_contribution_plan_contributions, medical_dental_vision,
              retirement_contributions_normal_cost, long_term_disability_life_medicare,
              misc_employment_related_costs INTO NAME part VALUE amount)
    GROUP BY id
), person AS (
    SELECT employees.id AS employee_id, employees.name, departments.name AS department, title AS job_title
    FROM employees, departments, job_titles
    WHERE department_id = departments.id AND job_title_id = job_titles.id
)
SELECT name, department, job_title, fiscal_year, IFNULL(base_pay, 0) AS base_pay, IFNULL(overtime, 0) AS overtime,
       IFNULL(sick_and_vacation_payouts, 0) AS sick_vacation, IFNULL(other_cash_compensation, 0) AS other_cash,
       IFNULL(total_cash_compensation, 0) AS total_cash,
       CAST(IFNULL(benefits, 0) AS DECIMAL(17,2)) AS total_benefits,
       CAST(IFNULL(total_cash_compensation, 0) + IFNULL(benefits, 0) AS DECIMAL(17,2)) AS total_comp
FROM compensation JOIN person USING (employee_id) LEFT JOIN benefit USING (id)
"""

_VIEW = f"({ANALYTIC_VIEW_SQL})"
FILTERED_VIEW_SQL = f"SELECT * FROM {_VIEW} v WHERE total_comp BETWEEN 0 AND 500000"
_F = f"({FILTERED_VIEW_SQL})"

KPI_TOTALS_SQL = f"""
SELECT CAST(SUM(total_comp) AS DECIMAL(38,2)) AS total_comp_sum,
       CAST(SUM(total_comp) AS DOUBLE) / NULLIF(COUNT(*), 0) AS avg_total_comp,
       COUNT(*) AS record_count
FROM {_F} f
"""

KPI_TOP_DEPARTMENT_SQL = f"""
WITH s AS (SELECT department, CAST(SUM(total_comp) AS DECIMAL(38,2)) AS t FROM {_F} f GROUP BY department),
     a AS (SELECT SUM(t) AS total FROM s)
SELECT department, t AS department_total,
       CASE WHEN total <> 0 THEN 100.0 * CAST(t AS DOUBLE) / CAST(total AS DOUBLE) END AS share_pct
FROM s, a ORDER BY t DESC, department LIMIT 1
"""

DEPARTMENT_SUMMARY_SQL = f"""
SELECT department, COUNT(*) AS employee_count,
       CAST(SUM(total_comp) AS DOUBLE) / COUNT(*) AS avg_compensation,
       CAST(SUM(total_comp) AS DECIMAL(38,2)) AS total_compensation
FROM {_F} f GROUP BY department
"""

TOP10_DEPARTMENTS_SQL = f"""
SELECT department, CAST(SUM(total_comp) AS DECIMAL(38,2)) AS total_comp
FROM {_F} f GROUP BY department ORDER BY SUM(total_comp) DESC, department LIMIT 10
"""

_TOP5_ALL_TIME = f"""
SELECT department FROM {_VIEW} v GROUP BY department ORDER BY SUM(total_comp) DESC, department LIMIT 5
"""

TREND_TOP5_TOTAL_SQL = f"""
SELECT fiscal_year, department, CAST(SUM(total_comp) AS DECIMAL(38,2)) AS total_comp
FROM {_VIEW} v WHERE department IN ({_TOP5_ALL_TIME}) GROUP BY fiscal_year, department
"""

TREND_AVG_SQL = f"""
SELECT CAST(fiscal_year AS VARCHAR) AS fiscal_year, department,
       CAST(SUM(total_comp) AS DOUBLE) / COUNT(*) AS avg_total_comp
FROM {_VIEW} v GROUP BY fiscal_year, department
"""

PAY_MIX_TOP5_SQL = f"""
SELECT department, CAST(SUM(base_pay) AS DECIMAL(38,2)) AS base_pay,
       CAST(SUM(total_benefits) AS DECIMAL(38,2)) AS benefits,
       CAST(SUM(overtime) AS DECIMAL(38,2)) AS overtime
FROM {_F} f GROUP BY department ORDER BY SUM(base_pay) DESC, department LIMIT 5
"""

OUTLIERS_ABOVE_P99_SQL = f"""
WITH f AS {_F}, t AS (SELECT quantile_cont(CAST(total_comp AS DOUBLE), 0.99) AS q FROM f)
SELECT name, department, job_title, base_pay, overtime, total_comp
FROM f, t WHERE CAST(total_comp AS DOUBLE) > q
"""

P99_THRESHOLD_SQL = f"SELECT COUNT(*) AS n, quantile_cont(CAST(total_comp AS DOUBLE), 0.99) AS threshold FROM {_F} f"
P99_BY_DEPARTMENT_SQL = f"""
SELECT department, COUNT(*) AS n, quantile_cont(CAST(total_comp AS DOUBLE), 0.99) AS threshold
FROM {_F} f GROUP BY department
"""
DEPARTMENT_PAY_BANDS_SQL = f"""
SELECT department, CAST(FLOOR(total_comp / 10000) * 10000 AS BIGINT) AS band_start, COUNT(*) AS record_count
FROM {_F} f GROUP BY ALL
"""

OUTLIERS_BY_DEPARTMENT_SQL = f"""
WITH f AS {_F},
     t AS (SELECT department, quantile_cont(CAST(total_comp AS DOUBLE), 0.99) AS q FROM f GROUP BY department)
SELECT name, f.department, job_title, fiscal_year, total_comp, q AS threshold
FROM f JOIN t ON f.department = t.department WHERE CAST(total_comp AS DOUBLE) > q
"""

_BOX_BASE = f"""
WITH f AS {_F},
top AS (SELECT department FROM f GROUP BY department ORDER BY SUM(total_comp) DESC, department LIMIT 4),
r AS (SELECT name, department, job_title, fiscal_year, total_comp, CAST(total_comp AS DOUBLE) AS x
      FROM f WHERE department IN (SELECT department FROM top)),
rk AS (SELECT department, x, row_number() OVER (PARTITION BY department ORDER BY x) AS rn,
              COUNT(*) OVER (PARTITION BY department) AS n FROM r),
q AS (SELECT department, ANY_VALUE(n) AS n,
             SUM(x * GREATEST(0, 1 - ABS(rn - LEAST(GREATEST(n * 0.25 + 0.5, 1), n)))) AS q1,
             SUM(x * GREATEST(0, 1 - ABS(rn - LEAST(GREATEST(n * 0.5 + 0.5, 1), n)))) AS median,
             SUM(x * GREATEST(0, 1 - ABS(rn - LEAST(GREATEST(n * 0.75 + 0.5, 1), n)))) AS q3
      FROM rk GROUP BY department),
fz AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
"""

BOX_STATS_TOP4_SQL = _BOX_BASE + """
SELECT fz.department, ANY_VALUE(n) AS record_count, ANY_VALUE(q1) AS q1, ANY_VALUE(median) AS median,
       ANY_VALUE(q3) AS q3, MIN(x) FILTER (WHERE x >= lf) AS lower_whisker,
       MAX(x) FILTER (WHERE x <= uf) AS upper_whisker,
       COUNT(*) FILTER (WHERE x < lf OR x > uf) AS outlier_count
FROM fz JOIN r ON r.department = fz.department GROUP BY fz.department
"""

BOX_OUTLIER_POINTS_SQL = _BOX_BASE + """
SELECT name, r.department, job_title, fiscal_year, total_comp
FROM r JOIN fz ON r.department = fz.department WHERE x < lf OR x > uf
"""

DETAIL_RANKED_SQL = f"""
SELECT name, department, job_title, base_pay, overtime, total_comp FROM {_F} f
"""

FILTER_DOMAINS_SQL = f"""
SELECT 'fiscal_year' AS domain, CAST(fiscal_year AS VARCHAR) AS value,
       CAST(row_number() OVER (ORDER BY fiscal_year) AS INTEGER) AS position
FROM (SELECT DISTINCT fiscal_year FROM {_VIEW} v) y
UNION ALL
SELECT 'department', department, CAST(row_number() OVER (ORDER BY department) AS INTEGER)
FROM (SELECT DISTINCT department FROM {_VIEW} v) d
"""

DEFAULT_DEPARTMENTS_SQL = f"""
SELECT department, CAST(row_number() OVER (ORDER BY department) AS INTEGER) AS position
FROM (SELECT DISTINCT department FROM {_VIEW} v ORDER BY department LIMIT 4) d
"""

ROWS_OF_TOP_GROUPS_SQL = f"""
SELECT * FROM {_VIEW} v WHERE department IN ({_TOP5_ALL_TIME})
"""

KPI_BY_YEAR_SQL = f"""
SELECT fiscal_year, CAST(SUM(total_comp) AS DECIMAL(38,2)) AS total_comp_sum,
       CAST(SUM(total_comp) AS DOUBLE) / NULLIF(COUNT(*), 0) AS avg_total_comp,
       COUNT(*) AS record_count
FROM {_F} f GROUP BY fiscal_year
UNION ALL
SELECT NULL, CAST(SUM(total_comp) AS DECIMAL(38,2)), CAST(SUM(total_comp) AS DOUBLE) / NULLIF(COUNT(*), 0),
       COUNT(*)
FROM {_F} f
"""

TOP_DEPARTMENT_BY_YEAR_SQL = f"""
WITH s AS (SELECT fiscal_year, department, CAST(SUM(total_comp) AS DECIMAL(38,2)) AS t
           FROM {_F} f GROUP BY fiscal_year, department),
     a AS (SELECT fiscal_year, SUM(t) AS total FROM s GROUP BY fiscal_year),
     r AS (SELECT s.*, row_number() OVER (PARTITION BY fiscal_year ORDER BY t DESC, department) AS rk FROM s)
SELECT r.fiscal_year, department, t AS department_total,
       CASE WHEN total <> 0 THEN 100.0 * CAST(t AS DOUBLE) / CAST(total AS DOUBLE) END AS share_pct
FROM r JOIN a ON r.fiscal_year = a.fiscal_year WHERE rk = 1
"""

DEPARTMENT_SUMMARY_BY_YEAR_SQL = f"""
SELECT fiscal_year, department, COUNT(*) AS employee_count,
       CAST(SUM(total_comp) AS DOUBLE) / COUNT(*) AS avg_compensation,
       CAST(SUM(total_comp) AS DECIMAL(38,2)) AS total_compensation
FROM {_F} f GROUP BY fiscal_year, department
"""

KPI_CARDS_DISPLAY_SQL = f"""
WITH k AS ({KPI_TOTALS_SQL}), t AS ({KPI_TOP_DEPARTMENT_SQL})
SELECT '$' || printf('%.2f', CAST(total_comp_sum AS DOUBLE) / 1e9) || ' Billion' AS total_text,
       '$' || printf('%.1f', avg_total_comp / 1e3) || 'K' AS avg_text,
       department AS top_department,
       COALESCE(printf('%.1f', share_pct), 'nan') || '%' AS share_text
FROM k, t WHERE record_count > 0
"""

CASH_TOTAL_MISMATCH_SQL = """
SELECT id, employee_id, fiscal_year, total_cash_compensation,
       CAST(COALESCE(base_pay, 0) + COALESCE(overtime, 0) + COALESCE(sick_and_vacation_payouts, 0)
            + COALESCE(other_cash_compensation, 0) AS DECIMAL(16,2)) AS parts_sum,
       CAST(COALESCE(total_cash_compensation, 0) - (COALESCE(base_pay, 0) + COALESCE(overtime, 0)
            + COALESCE(sick_and_vacation_payouts, 0) + COALESCE(other_cash_compensation, 0))
            AS DECIMAL(17,2)) AS difference
FROM compensation
WHERE COALESCE(total_cash_compensation, 0) <> COALESCE(base_pay, 0) + COALESCE(overtime, 0)
      + COALESCE(sick_and_vacation_payouts, 0) + COALESCE(other_cash_compensation, 0)
"""


def overview_page_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    return R.overview_page(spark, _view(spark, folder), filters)


def dashboard_cube_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    """Write the summary of the view, and beside it the reports of one filter choice made from it alone."""
    from wageline.session import run_dir
    out = run_dir(spark, "dashboard_cube")
    R.dashboard_cube(_view(spark, folder)).write.parquet(f"{out}/cube")
    cube = spark.read.parquet(f"{out}/cube")
    for name, report in R.SUMMARY_REPORTS.items():
        report(R.cube_rows(cube, filters)).write.parquet(f"{out}/{name}")
    return cube


def spend_change_drivers_query(spark, folder):
    return R.spend_change_drivers(_view(spark, folder))


def filtered_export_query(spark, folder, filters: Filters = DEFAULT_FILTERS):
    """Export the filtered rows as CSV with a header; returns the rows read back from the files."""
    from wageline.session import run_dir
    from wageline.sources.csv_files import csv_round_trip
    rows = _filtered(spark, folder, filters)
    # View text columns are never null, so an empty field read back is the empty string.
    return csv_round_trip(spark, rows, f"{run_dir(spark, 'filtered_export')}/export",
                          text_as_empty=("name", "department", "job_title"))


FILTERED_EXPORT_SQL = FILTERED_VIEW_SQL


def warehouse_jdbc_publish_query(spark, folder):
    """Write the stored warehouse to a private database; row counts read back from it."""
    from wageline.sources import jdbc
    url = jdbc.private_database_url()
    jdbc.publish_tables(Warehouse.read(spark, folder).as_dict(), url)
    return jdbc.published_row_counts(spark, url)


def warehouse_jdbc_read_query(spark, folder):
    """Publish the warehouse to a private database, read it back in id ranges, build the view."""
    from wageline.sources import jdbc
    url = jdbc.private_database_url()
    jdbc.publish_tables(Warehouse.read(spark, folder).as_dict(), url)
    return analytic_view(jdbc.read_warehouse(spark, url))


WAREHOUSE_JDBC_READ_SQL = ANALYTIC_VIEW_SQL
WAREHOUSE_JDBC_PUBLISH_SQL = """
SELECT 'departments' AS table_name, COUNT(*) AS rows FROM departments
UNION ALL SELECT 'job_titles', COUNT(*) FROM job_titles
UNION ALL SELECT 'fiscal_years', COUNT(*) FROM fiscal_years
UNION ALL SELECT 'employees', COUNT(*) FROM employees
UNION ALL SELECT 'compensation', COUNT(*) FROM compensation
"""

WORKFORCE_MOVES_SQL = """
WITH once AS (
    SELECT name, fiscal_year, any_value(department) AS department, any_value(job_title) AS job_title,
           any_value(total_comp) AS total_comp
    FROM (""" + ANALYTIC_VIEW_SQL + """) v
    WHERE name <> '' AND name <> 'Name Withheld'
    GROUP BY name, fiscal_year HAVING COUNT(*) = 1)
SELECT n.fiscal_year, p.department AS from_department, n.department AS to_department, COUNT(*) AS people,
       COUNT(*) FILTER (WHERE n.job_title <> p.job_title) AS title_changes,
       CAST(SUM(n.total_comp) - SUM(p.total_comp) AS DECIMAL(38,2)) AS pay_change
FROM once n JOIN once p ON n.name = p.name AND n.fiscal_year = p.fiscal_year + 1
GROUP BY ALL
"""

DASHBOARD_CUBE_SQL = """
SELECT fiscal_year, department, CAST(floor(total_comp / 10000.0) * 10000 AS BIGINT) AS band_start,
       total_comp = CAST(floor(total_comp / 10000.0) * 10000 AS BIGINT) AS on_edge, COUNT(*) AS record_count,
       SUM(base_pay) AS base_pay, SUM(overtime) AS overtime, SUM(total_benefits) AS total_benefits, SUM(total_comp) AS total_comp
FROM (""" + ANALYTIC_VIEW_SQL + """) v GROUP BY ALL
"""

SPEND_CHANGE_DRIVERS_SQL = """
WITH view AS (""" + ANALYTIC_VIEW_SQL + """),
grid AS (
    SELECT fiscal_year, department FROM (SELECT DISTINCT fiscal_year FROM view), (SELECT DISTINCT department FROM view)
    WHERE fiscal_year - 1 IN (SELECT fiscal_year FROM view)),
sums AS (SELECT fiscal_year, department, COUNT(*) AS n, CAST(SUM(total_comp) * 100 AS HUGEINT) AS t FROM view GROUP BY ALL),
changes AS (
    SELECT g.*, COALESCE(b.n, 0) AS n1, COALESCE(a.n, 0) AS n0, COALESCE(b.t, 0) AS t1, COALESCE(a.t, 0) AS t0
    FROM grid g LEFT JOIN sums b USING (fiscal_year, department)
    LEFT JOIN sums a ON a.fiscal_year = g.fiscal_year - 1 AND a.department = g.department
    WHERE a.n IS NOT NULL OR b.n IS NOT NULL),
effects AS (
    SELECT *, CASE WHEN n0 = 0 THEN t1 - t0
                   ELSE sign((n1 - n0) * t0) * ((2 * abs((n1 - n0) * t0) + n0) // (2 * n0)) END AS effect FROM changes)
SELECT fiscal_year, department, n1 - n0 AS record_change, (t1 - t0) / 100.0 AS total_change,
       effect / 100.0 AS headcount_effect, (t1 - t0 - effect) / 100.0 AS pay_effect FROM effects
"""
