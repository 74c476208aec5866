"""Integrity checks and row accounting.

Parquet tables declare no keys or constraints, so the warehouse's rules are
checked as jobs that count violations before tables are published. Every
rule is an aggregate or an anti-join; none collects rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_RULES = (
    "departments_id_unique", "departments_name_unique", "job_titles_id_unique",
    "job_titles_title_unique", "employees_id_unique", "compensation_id_unique",
    "employees_natural_key_unique", "compensation_employee_year_unique",
    "employees_not_null", "compensation_not_null", "employees_department_fk",
    "employees_job_title_fk", "compensation_employee_fk", "compensation_year_fk",
)


def _rule(name: str, count_df: DataFrame) -> DataFrame:
    return count_df.select(F.lit(name).alias("rule"),
                           F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"))


def duplicates(df: DataFrame, cols) -> DataFrame:
    """Rows minus distinct values of ``cols``, ignoring rows with a null in ``cols``."""
    cols = list(cols)
    nonnull = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (df.where(nonnull).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.sum(F.col("n") - 1).alias("v")))


def nulls(df: DataFrame, cols) -> DataFrame:
    anynull = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return df.agg(F.count(F.when(anynull, 1)).alias("v"))


def orphans(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows whose non-null ``col`` matches no ``parent_col`` value."""
    keys = parent.select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull()).distinct()
    return (child.select(col).where(F.col(col).isNotNull()).join(keys, col, "left_anti")
            .agg(F.count(F.lit(1)).alias("v")))


def warehouse_audit(departments: DataFrame, job_titles: DataFrame, fiscal_years: DataFrame,
                    employees: DataFrame, compensation: DataFrame) -> DataFrame:
    """One row per rule (all fourteen), with its violation count."""
    checks = [
        ("departments_id_unique", duplicates(departments, ["id"])),
        ("departments_name_unique", duplicates(departments, ["name"])),
        ("job_titles_id_unique", duplicates(job_titles, ["id"])),
        ("job_titles_title_unique", duplicates(job_titles, ["title"])),
        ("employees_id_unique", duplicates(employees, ["id"])),
        ("compensation_id_unique", duplicates(compensation, ["id"])),
        ("employees_natural_key_unique", duplicates(employees, ["name", "department_id", "job_title_id"])),
        ("compensation_employee_year_unique", duplicates(compensation, ["employee_id", "fiscal_year"])),
        ("employees_not_null", nulls(employees, ["name", "department_id", "job_title_id"])),
        ("compensation_not_null", nulls(compensation, ["employee_id", "fiscal_year"])),
        ("employees_department_fk", orphans(employees, "department_id", departments, "id")),
        ("employees_job_title_fk", orphans(employees, "job_title_id", job_titles, "id")),
        ("compensation_employee_fk", orphans(compensation, "employee_id", employees, "id")),
        ("compensation_year_fk", orphans(compensation, "fiscal_year", fiscal_years, "year")),
    ]
    return reduce(DataFrame.unionByName, [_rule(name, df) for name, df in checks])


WAREHOUSE_AUDIT_SQL = """
SELECT 'departments_id_unique' AS rule, (SELECT COUNT(id) - COUNT(DISTINCT id) FROM departments) AS violations
UNION ALL SELECT 'departments_name_unique', (SELECT COUNT(name) - COUNT(DISTINCT name) FROM departments)
UNION ALL SELECT 'job_titles_id_unique', (SELECT COUNT(id) - COUNT(DISTINCT id) FROM job_titles)
UNION ALL SELECT 'job_titles_title_unique', (SELECT COUNT(title) - COUNT(DISTINCT title) FROM job_titles)
UNION ALL SELECT 'employees_id_unique', (SELECT COUNT(id) - COUNT(DISTINCT id) FROM employees)
UNION ALL SELECT 'compensation_id_unique', (SELECT COUNT(id) - COUNT(DISTINCT id) FROM compensation)
UNION ALL SELECT 'employees_natural_key_unique', (SELECT COUNT(*) - COUNT(DISTINCT (name, department_id, job_title_id))
    FROM employees WHERE name IS NOT NULL AND department_id IS NOT NULL AND job_title_id IS NOT NULL)
UNION ALL SELECT 'compensation_employee_year_unique', (SELECT COUNT(*) - COUNT(DISTINCT (employee_id, fiscal_year))
    FROM compensation WHERE employee_id IS NOT NULL AND fiscal_year IS NOT NULL)
UNION ALL SELECT 'employees_not_null', (SELECT COUNT(*) FROM employees
    WHERE name IS NULL OR department_id IS NULL OR job_title_id IS NULL)
UNION ALL SELECT 'compensation_not_null', (SELECT COUNT(*) FROM compensation
    WHERE employee_id IS NULL OR fiscal_year IS NULL)
UNION ALL SELECT 'employees_department_fk', (SELECT COUNT(*) FROM employees e
    WHERE department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.id = e.department_id))
UNION ALL SELECT 'employees_job_title_fk', (SELECT COUNT(*) FROM employees e
    WHERE job_title_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM job_titles j WHERE j.id = e.job_title_id))
UNION ALL SELECT 'compensation_employee_fk', (SELECT COUNT(*) FROM compensation c
    WHERE employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.id = c.employee_id))
UNION ALL SELECT 'compensation_year_fk', (SELECT COUNT(*) FROM compensation c
    WHERE fiscal_year IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fiscal_years y WHERE y.year = c.fiscal_year))
"""
