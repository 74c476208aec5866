"""The analytic view over the warehouse and the dashboard's filters.

The view joins each compensation fact to its employee, department and job
title and derives null-safe measures. Reports take the view (or a filtered
view) as an explicit input, so each report states which rows it reads.

Plan shape: the employee dimension is first joined to the two small
dimensions (departments and job titles are fixed-size lookups, broadcast by
the planner's size check), then the fact joins that on ``employee_id``. A
department filter therefore prunes employees before the one large join, the
year filter reaches the Parquet scan of the fact, and the compensation-range
filter (it reads only fact columns) is evaluated below the join.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wageline.schemas import BENEFIT_COLUMNS, VIEW_COLUMNS
from wageline.sources.tables import Warehouse

CASH_MEASURES = {
    "base_pay": "base_pay",
    "overtime": "overtime",
    "sick_vacation": "sick_and_vacation_payouts",
    "other_cash": "other_cash_compensation",
    "total_cash": "total_cash_compensation",
}
MONEY = "decimal(12,2)"
WIDE_MONEY = "decimal(17,2)"


def _zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0).cast(MONEY))


def total_benefits_expr() -> Column:
    """Sum of the five benefit columns, each null read as 0."""
    total = _zero(BENEFIT_COLUMNS[0])
    for name in BENEFIT_COLUMNS[1:]:
        total = total + _zero(name)
    return total.cast(WIDE_MONEY)


def total_comp_expr() -> Column:
    """Published total cash (null as 0) plus total benefits; never recomputed from cash parts."""
    return (_zero("total_cash_compensation") + total_benefits_expr()).cast(WIDE_MONEY)


def fact_measures(compensation: DataFrame) -> DataFrame:
    """Per fact: employee_id, fiscal_year and the seven view measures."""
    return compensation.select(
        "employee_id",
        "fiscal_year",
        *[_zero(src).cast(MONEY).alias(dst) for dst, src in CASH_MEASURES.items()],
        total_benefits_expr().alias("total_benefits"),
        total_comp_expr().alias("total_comp"),
    )


def named_employees(wh: Warehouse) -> DataFrame:
    """Employees with their department name and job title (inner joins)."""
    depts = wh.departments.select(F.col("id").alias("department_id"),
                                  F.col("name").alias("department"))
    titles = wh.job_titles.select(F.col("id").alias("job_title_id"),
                                  F.col("title").alias("job_title"))
    return (wh.employees.select(F.col("id").alias("employee_id"), "name",
                                "department_id", "job_title_id")
            .join(depts, "department_id")
            .join(titles, "job_title_id")
            .select("employee_id", "name", "department", "job_title"))


def analytic_view(wh: Warehouse) -> DataFrame:
    """One row per compensation fact with a matching employee, department and title."""
    return (fact_measures(wh.compensation)
            .join(named_employees(wh), "employee_id")
            .select(*VIEW_COLUMNS))


@dataclass(frozen=True)
class Filters:
    """The dashboard's filter choice.

    ``year``: one fiscal year, or None for all years. ``departments``: names to
    keep; an empty list keeps every department. ``lo``/``hi``: inclusive
    bounds on total_comp, either None for an open bound.
    """

    year: int | None = None
    departments: tuple[str, ...] = field(default_factory=tuple)
    lo: float | int | None = 0
    hi: float | int | None = 500_000

    def without_year(self) -> "Filters":
        return Filters(None, tuple(self.departments), self.lo, self.hi)


def keeps(filters: Filters) -> Column:
    """Whether a row of the view passes the filters."""
    tests = [F.lit(True)]
    if filters.year is not None:
        tests.append(F.col("fiscal_year") == F.lit(int(filters.year)))
    if filters.departments:
        tests.append(F.col("department").isin(list(filters.departments)))
    if filters.lo is not None:
        tests.append(F.col("total_comp") >= F.lit(filters.lo).cast(WIDE_MONEY))
    if filters.hi is not None:
        tests.append(F.col("total_comp") <= F.lit(filters.hi).cast(WIDE_MONEY))
    return reduce(Column.__and__, tests)


def apply_filters(view: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """Rows of ``view`` kept by ``filters``; columns unchanged, repeated rows kept."""
    return view.where(keeps(filters))


def filtered_view(wh: Warehouse, filters: Filters = Filters()) -> DataFrame:
    return apply_filters(analytic_view(wh), filters)
