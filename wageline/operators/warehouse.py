"""Loading the clean table into the five-table warehouse.

An employee is an exact (name, department, job_title); for each employee and
fiscal year the clean row with the smallest row_seq wins whole. Every table
derives from one partially aggregated table keyed by (employee, year), which a
load writes once: it has the winning row, the first row_seq and the row count per key, so a
hot key (say, thousands of redacted names in one job) collapses inside each
task before the shuffle. Departments, titles, years and employees are then
small aggregates of that table.

Surrogate ids are the smallest row_seq of a member (its first appearance):
unique, in order of first appearance, the same on every reload of the same
input, and computed without a global window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wageline.functions.text import strip_ws
from wageline.schemas import FACT_MONEY, FACT_OUTPUT_COLUMNS, MONEY_COLUMNS

FACT_MONEY_TYPE = "decimal(12,2)"
EMPLOYEE_KEY = ("name", "department", "job_title")


def loader_rows(clean: DataFrame, *more: str) -> DataFrame:
    """Clean rows as the loader reads them, with ``more`` columns as they are.

    Null name, department or job title read as the empty string (a real
    member), the name is stripped again, the year is fiscal_year or else
    fiscalyear (a row with neither fails the job), and a money column the
    table lacks is null.
    """
    year_sources = [F.col(c) for c in ("fiscal_year", "fiscalyear") if c in clean.columns]
    year = F.coalesce(*year_sources) if year_sources else F.lit(None)
    year = F.coalesce(year.cast("string"),
                      F.raise_error(F.lit("clean row without fiscal_year or fiscalyear")))
    money = [(F.col(m) if m in clean.columns else F.lit(None)).cast("decimal(38,10)").alias(m)
             for m in MONEY_COLUMNS]
    return clean.select(
        "row_seq",
        strip_ws(F.coalesce(F.col("name"), F.lit(""))).alias("name"),
        F.coalesce(F.col("department"), F.lit("")).alias("department"),
        F.coalesce(F.col("job_title"), F.lit("")).alias("job_title"),
        F.trim(year).cast("int").alias("fiscal_year"),
        *money, *more,
    )


def key_counts(rows: DataFrame) -> DataFrame:
    """The smallest row_seq and the number of rows of each (name, department, job_title, fiscal_year)."""
    return rows.groupBy(*EMPLOYEE_KEY, "fiscal_year").agg(
        F.min("row_seq").alias("kept_row_seq"), F.count(F.lit(1)).alias("rows"))


def employee_years(rows: DataFrame, *more: str) -> DataFrame:
    """One row per (name, department, job_title, fiscal_year).

    kept_row_seq: the smallest row_seq; rows: how many clean rows share the
    key; kept: the winning row's money columns and ``more`` of its columns.
    """
    return (rows.groupBy(*EMPLOYEE_KEY, "fiscal_year")
            .agg(F.min_by(F.struct(*MONEY_COLUMNS, *more), F.col("row_seq")).alias("kept"),
                 F.min("row_seq").alias("kept_row_seq"),
                 F.count(F.lit(1)).alias("rows")))


def fact_money(kept: str = "kept") -> list:
    """The winning row's money, renamed to fact columns and rounded to cents.

    The ANSI cast rounds half away from zero and fails the job on a value that
    does not fit ``decimal(12,2)``.
    """
    return [F.col(f"{kept}.{clean}").cast(FACT_MONEY_TYPE).alias(fact)
            for clean, fact in FACT_MONEY.items()]


def facts_by_name(ey: DataFrame) -> DataFrame:
    """Facts with names instead of ids, in the published column order."""
    return ey.select(*EMPLOYEE_KEY, "fiscal_year", *fact_money()).select(*FACT_OUTPUT_COLUMNS)


def department_members(ey: DataFrame) -> DataFrame:
    return ey.groupBy("department").agg(F.min("kept_row_seq").alias("first_row_seq"))


def job_title_members(ey: DataFrame) -> DataFrame:
    return ey.groupBy("job_title").agg(F.min("kept_row_seq").alias("first_row_seq"))


def fiscal_year_members(ey: DataFrame) -> DataFrame:
    return ey.groupBy("fiscal_year").agg(F.sum("rows").cast("long").alias("clean_rows")).select(
        F.col("fiscal_year").alias("year"), "clean_rows")


def employee_members(ey: DataFrame) -> DataFrame:
    return ey.groupBy(*EMPLOYEE_KEY).agg(F.min("kept_row_seq").alias("first_row_seq"),
                                         F.count(F.lit(1)).alias("years"))


def skipped_facts(rows: DataFrame, ey: DataFrame) -> DataFrame:
    """Clean rows the loader skips: row_seq, kept_row_seq, fiscal_year.

    Only keys with more than one row can skip anything, so the join reads the
    (usually tiny) set of repeated keys.
    """
    repeated = ey.where(F.col("rows") > 1).select(*EMPLOYEE_KEY, "fiscal_year", "kept_row_seq")
    return (rows.join(repeated, [*EMPLOYEE_KEY, "fiscal_year"])
            .where(F.col("row_seq") != F.col("kept_row_seq"))
            .select("row_seq", "kept_row_seq", "fiscal_year"))


def pay_by_stage(rows: DataFrame, copies: str) -> DataFrame:
    """Yearly totals of every money column at each stage, from loader rows with their number of copies.

    One row per (fiscal_year, column) that some file of the year has:
    landed_total, duplicate_total (copies dropped), clean_total, skipped_total
    (later rows of an employee's year) and fact_total. Amounts are rounded to
    cents, halves away from zero, before they are added up.
    """
    cents = [F.round(F.col(m), 2).cast("decimal(28,2)").alias(m) for m in MONEY_COLUMNS]
    total = lambda column: F.sum(column).cast("decimal(38,2)")
    # Employees' years first: each names the row that stays, whose amounts are its facts.
    years = (rows.select("row_seq", *EMPLOYEE_KEY, "fiscal_year", copies, *cents)
             .groupBy(*EMPLOYEE_KEY, "fiscal_year")
             .agg(F.min_by(F.struct(*MONEY_COLUMNS), "row_seq").alias("kept"),
                  *[total(m).alias(m) for m in MONEY_COLUMNS],
                  *[total(F.col(m) * F.col(copies)).alias(f"landed_{m}") for m in MONEY_COLUMNS]))
    by_column = F.array(*[F.struct(F.lit(FACT_MONEY[m]).alias("column"), F.col(f"landed_{m}").alias("landed"),
                                   F.col(m).alias("clean"), F.col(f"kept.{m}").alias("fact")) for m in MONEY_COLUMNS])
    sums = (years.select("fiscal_year", F.inline(by_column)).groupBy("fiscal_year", "column")
            .agg(*[total(c).alias(c) for c in ("landed", "clean", "fact")]).where("clean is not null"))
    value = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(38,2)")
    return sums.select(
        "fiscal_year", "column", value(F.col("landed")).alias("landed_total"),
        value(F.col("landed") - F.col("clean")).alias("duplicate_total"), value(F.col("clean")).alias("clean_total"),
        value(F.col("clean") - F.coalesce("fact", F.lit(0))).alias("skipped_total"), value(F.col("fact")).alias("fact_total"))


@dataclass(frozen=True)
class LoadedWarehouse:
    """The five warehouse tables built from one clean batch, plus the named facts."""

    departments: DataFrame
    job_titles: DataFrame
    fiscal_years: DataFrame
    employees: DataFrame
    compensation: DataFrame
    facts: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"departments": self.departments, "job_titles": self.job_titles,
                "fiscal_years": self.fiscal_years, "employees": self.employees,
                "compensation": self.compensation}


def build_warehouse(clean: DataFrame) -> LoadedWarehouse:
    """All five tables from one clean batch."""
    return warehouse_tables(employee_years(loader_rows(clean)))


def warehouse_tables(ey: DataFrame) -> LoadedWarehouse:
    """All five tables from ``employee_years`` (ids = first row_seq of each member)."""
    depts = department_members(ey).select(F.col("first_row_seq").alias("id"), F.col("department").alias("name"))
    titles = job_title_members(ey).select(F.col("first_row_seq").alias("id"), F.col("job_title").alias("title"))
    years = fiscal_year_members(ey).select("year")
    emps = (employee_members(ey)
            .join(depts.select(F.col("name").alias("department"), F.col("id").alias("department_id")), "department")
            .join(titles.select(F.col("title").alias("job_title"), F.col("id").alias("job_title_id")), "job_title")
            .select(F.col("first_row_seq").alias("id"), "name", "department_id", "job_title_id"))
    # An employee has at most one row per year here, so this window's
    # partitions stay small even for a heavily repeated name.
    by_employee = Window.partitionBy(*EMPLOYEE_KEY)
    comp = ey.select(F.col("kept_row_seq").alias("id"),
                     F.min("kept_row_seq").over(by_employee).alias("employee_id"),
                     "fiscal_year", *fact_money())
    return LoadedWarehouse(depts, titles, years, emps, comp, facts_by_name(ey))


def named_facts(departments: DataFrame, job_titles: DataFrame, employees: DataFrame,
                compensation: DataFrame) -> DataFrame:
    """Stored facts with their employee's name, department and job title (inner joins)."""
    named = (employees.select(F.col("id").alias("employee_id"), "name", "department_id", "job_title_id")
             .join(departments.select(F.col("id").alias("department_id"), F.col("name").alias("department")),
                   "department_id")
             .join(job_titles.select(F.col("id").alias("job_title_id"), F.col("title").alias("job_title")),
                   "job_title_id"))
    return compensation.join(named, "employee_id")


def facts_from_tables(departments: DataFrame, job_titles: DataFrame, employees: DataFrame,
                      compensation: DataFrame) -> DataFrame:
    """Facts of a stored warehouse with names instead of ids, in the published column order."""
    return named_facts(departments, job_titles, employees, compensation).select(*FACT_OUTPUT_COLUMNS)


def restated_facts(existing: dict[str, DataFrame], ey: DataFrame, stated: str | None = None) -> DataFrame:
    """Amounts that a new batch states differently from the facts already stored.

    One row per fact and money column: compensation_id, fiscal_year, column,
    stored_amount, new_amount. Null counts as 0. Of several stored facts for
    one employee and year, the one with the smallest id is compared. With
    ``stated``, a kept column of flags by money column, only flagged amounts count.
    """
    names = list(FACT_MONEY.values())
    counts = {fact: F.col(f"kept.{stated}.{clean}") if stated else F.lit(True) for clean, fact in FACT_MONEY.items()}
    stored = (named_facts(existing["departments"], existing["job_titles"], existing["employees"],
                          existing["compensation"])
              .groupBy(*EMPLOYEE_KEY, "fiscal_year")
              .agg(F.min("id").alias("compensation_id"), F.min_by(F.struct(*names), "id").alias("stored")))
    new = ey.select(*EMPLOYEE_KEY, "fiscal_year", F.struct(*fact_money()).alias("new"),
                    F.struct(*[c.alias(n) for n, c in counts.items()]).alias("counts"))
    amounts = F.array(*[F.struct(F.lit(n).alias("column"),
                                 F.col(f"stored.{n}").cast(FACT_MONEY_TYPE).alias("stored_amount"),
                                 F.col(f"new.{n}").alias("new_amount"),
                                 F.col(f"counts.{n}").alias("counts")) for n in names])
    return (stored.join(new, [*EMPLOYEE_KEY, "fiscal_year"])
            .select("compensation_id", "fiscal_year", F.inline(amounts))
            .where("counts and coalesce(stored_amount, 0) <> coalesce(new_amount, 0)").drop("counts"))


def corrected_facts(compensation: DataFrame, restated: DataFrame) -> DataFrame:
    """All stored facts, with the new amounts of ``restated_facts`` in place of the old ones."""
    changes = restated.groupBy(F.col("compensation_id").alias("id")).agg(
        *[F.max(F.when(F.col("column") == n, F.col("new_amount"))).alias(f"new_{n}") for n in FACT_MONEY.values()])
    amounts = {n: F.coalesce(f"new_{n}", n) for n in FACT_MONEY.values()}
    return compensation.join(changes, "id", "left").select(
        *[amounts[c].alias(c) if c in amounts else c for c in compensation.columns])


def new_rows(existing: dict[str, DataFrame], ey: DataFrame) -> dict[str, DataFrame]:
    """The rows that a batch, given by its ``employee_years``, adds to each table of a warehouse.

    Existing rows and ids never change. New ids are the batch's first
    row_seq shifted past the largest stored id, so they collide with none.
    """
    base = (existing["departments"].select(F.max("id").alias("m"))
            .unionByName(existing["job_titles"].select(F.max("id").alias("m")))
            .unionByName(existing["employees"].select(F.max("id").alias("m")))
            .unionByName(existing["compensation"].select(F.max("id").alias("m")))
            .agg(F.coalesce(F.max("m"), F.lit(0)).alias("_max_id")))
    first = ey.agg(F.min("kept_row_seq").alias("_min_seq"))
    shift = F.broadcast(base.crossJoin(first))

    def new_id(col):
        return (F.col("_max_id") + 1 + F.col(col) - F.col("_min_seq")).alias("id")

    old_d, old_t, old_y, old_e, old_c = (existing[k] for k in
                                         ("departments", "job_titles", "fiscal_years", "employees", "compensation"))
    add_d = (department_members(ey).join(old_d.select(F.col("name").alias("department")), "department", "left_anti")
             .crossJoin(shift).select(new_id("first_row_seq"), F.col("department").alias("name")))
    all_d = old_d.select("id", "name").unionByName(add_d)
    add_t = (job_title_members(ey).join(old_t.select(F.col("title").alias("job_title")), "job_title", "left_anti")
             .crossJoin(shift).select(new_id("first_row_seq"), F.col("job_title").alias("title")))
    all_t = old_t.select("id", "title").unionByName(add_t)
    add_y = fiscal_year_members(ey).select("year").join(old_y.select("year"), "year", "left_anti")

    named_old = (old_e.select(F.col("id").alias("employee_id"), "name", "department_id", "job_title_id")
                 .join(old_d.select(F.col("id").alias("department_id"), F.col("name").alias("department")),
                       "department_id")
                 .join(old_t.select(F.col("id").alias("job_title_id"), F.col("title").alias("job_title")),
                       "job_title_id"))
    members = employee_members(ey)
    add_e_named = (members.join(named_old.select(*EMPLOYEE_KEY), list(EMPLOYEE_KEY), "left_anti")
                   .crossJoin(shift).select(new_id("first_row_seq"), *EMPLOYEE_KEY))
    add_e = (add_e_named
             .join(all_d.select(F.col("name").alias("department"), F.col("id").alias("department_id")), "department")
             .join(all_t.select(F.col("title").alias("job_title"), F.col("id").alias("job_title_id")), "job_title")
             .select("id", "name", "department_id", "job_title_id"))
    # Every batch employee's id: an existing one (the smallest if the stored
    # natural key repeats) or the new one. The years that hold a fact stand
    # beside it, so that the batch's amounts are shuffled for one join only.
    years = old_c.groupBy("employee_id").agg(F.collect_set("fiscal_year").alias("years"))
    ids = (named_old.join(years, "employee_id", "left").groupBy(*EMPLOYEE_KEY)
           .agg(F.min("employee_id").alias("employee_id"), F.flatten(F.collect_list("years")).alias("years"))
           .unionByName(add_e_named.select(*EMPLOYEE_KEY, F.col("id").alias("employee_id"),
                                           F.array().cast("array<int>").alias("years"))))
    add_c = (ey.join(ids, list(EMPLOYEE_KEY)).where(~F.array_contains("years", F.col("fiscal_year")))
             .crossJoin(shift)
             .select(new_id("kept_row_seq"), "employee_id", "fiscal_year", *fact_money()))
    return {
        "departments": add_d,
        "job_titles": add_t,
        "fiscal_years": add_y,
        "employees": add_e,
        "compensation": add_c.select(*old_c.columns),
    }
